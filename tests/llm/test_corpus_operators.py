"""Corpus operations against brute force and exact round trips, on small made-up tables with odd rows."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lapsekit.llm import (
    chat_format,
    near_duplicates,
    neighbours,
    packing,
    phrase_fingerprint,
    sentencepiece_codec,
    sharding,
    token_files,
    toxicity,
)
from lapsekit.session import scratch_path
from tests.llm.helpers import SCHEMA, components, odd_documents, shingles, words


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_documents(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_hold_every_row_once_in_gapless_slots(spark, docs, empty):
    many = docs.union(spark.range(100, 1100).select("id", F.lit("same text"), F.lit(0), F.lit(0.0), F.lit(None).cast("long")))
    stored = sharding.write_shuffled_shards(many, scratch_path(spark, "shards"), 7, bucket_bytes=3000).collect()
    assert sorted((r["record"]["doc_id"], r["record"]["text"] or "") for r in stored) == sorted((r["doc_id"], r["text"] or "") for r in many.collect())
    for shard in range(7):
        slots = sorted(r["slot"] for r in stored if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    moved = many.select(sharding.shard_of("doc_id", 7, 17).alias("a"), sharding.shard_of("doc_id", 8, 17).alias("b")).where("a <> b")
    assert {r["b"] for r in moved.collect()} == {7}
    assert sharding.write_shuffled_shards(empty, scratch_path(spark, "shards"), 3).count() == 0


def test_near_duplicate_groups_match_all_pairs(spark, docs, empty):
    base = words(7, 120)
    copies = [(1000 + i, " ".join(base[:i] + ["x"] + base[i + 1 :]), 0, 0.0, None) for i in range(0, 120, 3)]
    rows = docs.union(spark.createDataFrame(copies, SCHEMA))
    for width in (4, 5):
        want = components({r["doc_id"]: shingles(r["text"], width) for r in rows.collect()}, 80)
        got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(rows, width).collect()}
        assert got == want
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_signatures_within_the_distance_share_a_key():
    rng = np.random.default_rng(3)
    one = rng.integers(0, 1 << 16, near_duplicates.PLACES).astype(np.uint16)
    for _ in range(300):
        other = one.copy()
        other[rng.choice(len(one), near_duplicates.MAX_DISTANCE, replace=False)] += 1
        keys = near_duplicates.chunk_keys(np.stack([one, other]))
        assert set(keys[0]) & set(keys[1])


def test_token_files_round_trip(spark, docs, empty):
    path = scratch_path(spark, "tokens")
    index = token_files.write_token_files(docs, path, frame_bytes=2000)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    start = 0
    for row in token_files.read_token_files(index, path).orderBy("doc_id").collect():
        text = {d[0]: d[1] for d in odd_documents()}[row["doc_id"]] or ""
        want = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert np.frombuffer(row["ids"], "<u4").tolist() == want
        assert (row["start"], row["n_tokens"]) == (start, len(want))
        start += len(want)
    some = token_files.read_token_files(index.where("doc_id IN (0, 39)"), path)
    assert some.count() == 2
    assert token_files.write_token_files(empty.limit(0), scratch_path(spark, "tokens")).count() == 0


def test_sentencepiece_ids_and_texts_match_the_library(docs):
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], sentencepiece_codec.MODEL_FILE))
    encoded = sentencepiece_codec.encode_texts(docs)
    texts = {d[0]: d[1] or "" for d in odd_documents()}
    for row in encoded.select("*", sentencepiece_codec.decode_ids("ids").alias("back")).collect():
        assert row["same_as_library"] and row["ids"] == library.encode(texts[row["doc_id"]])
        assert row["back"] == texts[row["doc_id"]]


def test_fingerprints_tell_likeness(docs):
    got = {r["doc_id"]: r["f"] for r in docs.select("doc_id", phrase_fingerprint.fingerprint("text").alias("f")).collect()}
    like = phrase_fingerprint.fingerprint_likeness
    assert got[0] == got[6] and got[9] == got[12] == ""
    assert like(got[0], got[3]) > 0.8 > 0.1 > like(got[0], got[33]) and like(got[0], "") == 0


def test_chat_masks_hold_exactly_the_assistant_texts(spark):
    # Made-up turns that hold control strings, escapes and odd white space.
    nasty = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", " \n lead", None, "", "tail.\n", "é🙂日本"]
    rows = [(c, t, ("user", "assistant", "assistant")[(c + t) % 3], nasty[(c * 3 + t) % 7]) for c in range(7) for t in range(5)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    for r in chat_format.read_back(chat_format.format_conversations(table)).collect():
        said = [(role, text or "") for c, _, role, text in rows if c == r["conv_id"]]
        assert [(t["role"], t["text"]) for t in r["turns"]] == said
        assert r["loss_text"] == "".join(text for role, text in said if role == "assistant")


def test_packing_places_every_token_once(spark):
    sizes = [0, None, 1, 16384, 16385, 50_000, 2048, 2048, -3] + [int(x) for x in np.random.default_rng(1).integers(1, 9000, 400)]
    table = spark.createDataFrame(list(enumerate(sizes)), "doc_id long, n_tokens long")
    rows = packing.pack_documents(table, pieces_per_task=150).toPandas()
    assert rows.groupby("doc_id")["n_tokens"].sum().tolist() == [max(0, s or 0) for s in sizes]
    for _, held in rows[rows["n_tokens"] > 0].groupby("sequence_id"):
        held = held.sort_values("sequence_start")
        assert held["sequence_start"].tolist() == [0, *held["n_tokens"].cumsum().tolist()[:-1]]
        assert held["n_tokens"].sum() <= held["capacity"].iloc[0]
    sequences = rows.drop_duplicates("sequence_id")
    assert sequences["filled"].sum() > 0.95 * sequences["capacity"].sum()


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    points = rng.standard_normal((800, 24))
    points[100:140] = points[0]
    rows = [(i, v.tolist()) for i, v in enumerate(points)]
    rows += [(900, None), (950, [0.0] * 24), (1000, [float("nan")] * 24), (1050, [None] * 24), (1100, [float("inf")] + [1.0] * 23)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_vectors(table, F.col("vec_id") % 50 == 0, rows_per_part=300).toPandas()
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    hits = 0
    for q in range(0, 800, 50):
        scores = np.round(unit @ unit[q], 12)
        scores[q] = -2
        want = np.lexsort((np.arange(800), -scores))[:5]
        hits += len(set(want) & set(got[got["query_id"] == q]["vec_id"]))
    assert set(got["query_id"]) == set(range(0, 800, 50)) and hits >= 0.95 * 16 * 5


def test_held_out_texts_are_scored_like_their_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    index = toxicity.fit_examples(docs, labels)
    scored = toxicity.score_texts(docs, index).join(labels, "doc_id").where(toxicity.held_out("doc_id")).toPandas()
    assert ((scored["score"] >= 0.5) == (scored["toxic"] == 1)).mean() > 0.9


def test_toxicity_without_examples_scores_zero(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r["score"] for r in toxicity.score_texts(docs, toxicity.fit_examples(docs, labels)).collect()} == {0.0}


def test_seek_table_checks_frames():
    import io

    sink = io.BytesIO()
    writer = token_files.FrameWriter(sink)
    for part in (b"a" * 1000, bytes(range(256))):
        writer.write(part)
    writer.close()
    data = bytearray(sink.getvalue())
    reader = token_files.FrameReader(io.BytesIO(data), len(data))
    assert reader.read(1) == bytes(range(256)) and zlib.crc32(reader.read(0)) == zlib.crc32(b"a" * 1000)
    data[-9 - 4] ^= 1  # the last checksum
    with pytest.raises(ValueError):
        token_files.FrameReader(io.BytesIO(data), len(data)).read(1)

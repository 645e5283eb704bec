"""Find near-duplicate documents through a Hamming join of MinHash signatures.

Documents are sets of word shingles.  Those with equal sets are one class from
the start.  Each class gets a signature of 16-bit minimum hashes, which is cut
into chunks.  By the pigeonhole principle, two signatures that differ in at
most ``2 * chunks - 1`` places differ in at most one place of some chunk, so
leaving out each place of each chunk in turn gives keys of which they share at
least one: no pair within that distance is missed.  At the defaults, two
documents with a similarity of 0.8 lie within it but for about one pair in
ten thousand, and pairs beyond 0.8 more surely still.

Classes that meet under a key and lie within that distance form clusters, and
in these, links are confirmed on the full shingle sets.  Large groups are
compared in cells of bounded size; copies that are connected already aren't
compared again, and what a cell returns grows with its members, not its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.llm.groups import cells_of, connected, linked_to_first, whole_groups
from lapsekit.llm.shingles import mix, shingle_hashes
from lapsekit.llm.tables import corpus_table, keyed_texts
from lapsekit.session import scratch_path

PLACES, CHUNKS = 64, 13
MAX_DISTANCE = 2 * CHUNKS - 1
BUCKET_CAPACITY = 50_000
CLUSTER_CAPACITY = 4_000_000
_random = np.random.default_rng(64)
_FACTORS = _random.integers(0, 1 << 63, (PLACES, 1), np.uint64) * np.uint64(2) + np.uint64(1)
_MASKS = _random.integers(0, 1 << 63, (PLACES, 1), np.uint64)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """Signature of a non-empty set: the 16-bit hash of the smallest element under each of 64 orders."""
    least = np.full(PLACES, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        least = np.minimum(least, ((shingles[at : at + 4096] ^ _MASKS) * _FACTORS).min(axis=1))
    return (mix(least) >> np.uint64(48)).astype(np.uint16)


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature (row), one key for each place left out of its chunk."""
    keys = np.empty(signatures.shape, np.uint64)
    wide = signatures.astype(np.uint64)
    for chunk in np.array_split(np.arange(PLACES), CHUNKS):
        for out in chunk:
            key = np.full(len(wide), np.uint64(out))
            for place in chunk[chunk != out]:
                key = mix(key) + wide[:, place]
            keys[:, out] = mix(key)
    return keys.view(np.int64)


def _sketches(texts: DataFrame, width: int) -> DataFrame:
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = np.unique(shingle_hashes(text, width))
                rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), minhash(found).tobytes()) if len(found) else (0, b"", b""))
            yield pd.DataFrame(rows, columns=["n_shingles", "set_hash", "signature"]).assign(doc_id=batch["doc_id"].to_numpy())

    return texts.mapInPandas(sketch, "n_shingles long, set_hash binary, signature binary, doc_id long")


def _clusters(classes: DataFrame) -> DataFrame:
    """Links that join all classes whose signatures lie within the distance."""

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = chunk_keys(np.frombuffer(b"".join(batch["signature"]), np.uint16).reshape(-1, PLACES))
                yield pd.DataFrame({"key": found.ravel(), "id": np.repeat(batch["id"].to_numpy(), PLACES)})

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, starts in whole_groups(batches, ["key", "cell"]):
            ids = frame["id"].to_numpy()
            signatures = np.frombuffer(b"".join(frame["signature"]), np.uint16).reshape(-1, PLACES)
            pairs = starts[:-1][np.diff(starts) == 2]
            close = pairs[(signatures[pairs] != signatures[pairs + 1]).sum(axis=1) <= MAX_DISTANCE]
            a, b = [ids[close]], [ids[close + 1]]
            for start, end in zip(starts[:-1], starts[1:], strict=True):
                if end - start > 2:
                    own = signatures[start:end]
                    first = linked_to_first(end - start, lambda i, left, s=own: (s[left] != s[i]).sum(axis=1) <= MAX_DISTANCE)
                    a.append(ids[start:end])
                    b.append(ids[start + first])
            links = pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})
            yield links[links["a"] != links["b"]].drop_duplicates()

    entries = classes.select("id", "signature").mapInPandas(keys, "key long, id long")
    shared = entries.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    return (
        entries.join(shared, "key").join(classes.select("id", "signature"), "id")
        .select("key", F.explode(cells_of(F.col("id"), F.col("size"), BUCKET_CAPACITY)).alias("cell"), "id", "signature")
        .repartition("key", "cell").sortWithinPartitions("key", "cell", "id")
        .mapInPandas(near, "a long, b long")
    )


def _confirmed(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between texts of a cell whose full shingle sets are similar enough; joins all that are."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, starts in whole_groups(batches, ["root", "cell"]):
            ids = frame["id"].to_numpy()
            for start, end in zip(starts[:-1], starts[1:], strict=True):
                sets = [np.unique(shingle_hashes(t, width)) for t in frame["text"].iloc[start:end]]
                sizes = np.array([len(s) for s in sets])
                _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
                bounds = np.concatenate(([0], np.cumsum(sizes)))
                held = np.zeros(numbers.max() + 1, bool)

                def similar(i: int, left: np.ndarray) -> np.ndarray:
                    own = numbers[bounds[i] : bounds[i + 1]]
                    held[own] = True
                    common = np.array([np.count_nonzero(held[numbers[bounds[j] : bounds[j + 1]]]) for j in left])
                    held[own] = False
                    return 100 * common >= percent * (sizes[i] + sizes[left] - common)

                first = linked_to_first(end - start, similar)
                moved = np.flatnonzero(first != np.arange(end - start))
                yield pd.DataFrame({"a": ids[start + moved], "b": ids[start + first[moved]]})

    return (
        members.repartition("root", "cell").sortWithinPartitions("root", "cell", "id")
        .mapInPandas(compare, "a long, b long")
    )


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that near-duplicate links connect.

    Two documents are linked when their sets of ``width``-word shingles have at
    least ``percent`` % in common (intersection over union).  One row per
    document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    that links lead to) and ``kept`` (true for that document).  Null texts and
    texts without words are linked with nothing and kept.  Ids must be unique
    whole numbers; rows without id are left out.
    """
    spark = docs.sparkSession
    texts = keyed_texts(docs, id_col, text_col).where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    path = scratch_path(spark, "near-duplicates")
    _sketches(texts, width).write.parquet(path)
    sketches = spark.read.parquet(path)
    classes = (
        sketches.where("n_shingles > 0").groupBy("set_hash")
        .agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles"))
        .checkpoint()
    )
    clusters = connected(_clusters(classes)).withColumnsRenamed({"node": "id"})
    sized = clusters.join(classes.select("id", "n_shingles"), "id")
    weights = sized.groupBy("root").agg(F.sum("n_shingles").alias("weight"))
    cells = sized.join(weights, "root").select("id", "root", F.explode(cells_of(F.col("id"), F.col("weight"), CLUSTER_CAPACITY)).alias("cell"))
    links = _confirmed(cells.join(texts.withColumnRenamed("doc_id", "id"), "id"), width, percent)
    roots = connected(links)
    class_roots = classes.select("set_hash", "id").join(roots.withColumnRenamed("node", "id"), "id", "left").select("set_hash", F.coalesce("root", "id").alias("class_root"))
    return sketches.select("doc_id", "n_shingles", "set_hash").join(class_roots, "set_hash", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("class_root", "doc_id").alias("component_id"),
        (F.coalesce("class_root", "doc_id") == F.col("doc_id")).alias("kept"),
    )


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by shingles of four words."""
    return near_duplicate_groups(corpus_table(spark, data_dir, "documents"), width=4)

"""Mixing sources: targets against a step-by-step reading, and the mix against what it promises."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lapsekit.llm import source_mix
from lapsekit.session import scratch_path
from tests.llm.helpers import words

SCHEMA = "doc_id long, text string, source string, slot int, size string, row string"  # the last three clash with columns that the mix makes


def documents() -> list[tuple]:
    sources = ["b", "a", None, "B", "é", "tiny", "bare"]
    rows = [(i, " ".join(words(i, i % 37)), sources[0] if i % 3 == 0 else sources[i % 5], 1, "x", None) for i in range(1, 700)]
    rows += [(700, "one", "tiny", 1, "x", None), (701, "", "bare", 1, "x", None), (702, None, "a", 1, "x", None), (None, "no id", "a", 1, "x", None), (None, "no id", "a", 1, "x", None)]
    return [*rows, (703, "  leading\tspace and\n\nlines " * 900, "a", 1, "x", None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA)


def shared_out(sizes: dict[str | None, int], weights: list[float], total: float, repeats: int) -> dict[str | None, float]:
    """Give by weight, cap, and give the excess again until there is none."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full: dict[str | None, float] = {}
    while True:
        rest = total - sum(full.values())
        free = [s for s in names if s not in full]
        given = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s: repeats * sizes[s] for s in free if given[s] > repeats * sizes[s]}
        if not over:
            return full | given
        full |= over


def test_mix_keeps_its_promises(spark, docs):
    sizes = source_mix.document_sizes(docs, scratch_path(spark, "sizes"))
    targets = source_mix.source_targets(sizes, [5, 2, 1]).checkpoint()
    counted = defaultdict(int)
    for _, text, source, *_ in documents():
        counted[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    want = shared_out(counted, [5, 2, 1], 1.5 * sum(counted.values()), 2)
    got = {r["source"]: r["target"] for r in targets.collect()}
    assert got == pytest.approx(want)

    pieces = source_mix.mix_sources(sizes, targets, block_words=64).collect()
    taken, of_source = defaultdict(int), defaultdict(int)
    for p in pieces:
        assert 0 <= p["first_word"] < p["end_word"]
        taken[p["row"], p["pass_no"]] += p["end_word"] - p["first_word"]
        of_source[p["source"]] += p["end_word"] - p["first_word"]
    assert of_source == {s: round(t) for s, t in want.items() if round(t)}
    size = {r["row"]: r["size"] for r in sizes.collect()}
    assert all(n <= size[row] for (row, _), n in taken.items())

    # Blocks have no gaps, and every stretch of the mix has about the final proportions.
    blocks = defaultdict(list)
    for p in sorted(pieces, key=lambda p: p["position"]):
        blocks[p["slot"], p["source"]].append(p)
    for block in blocks.values():
        assert [p["position"] for p in block] == [sum(q["end_word"] - q["first_word"] for q in block[:i]) for i in range(len(block))]
    half = max(p["slot"] for p in pieces) // 2
    early = sum(p["end_word"] - p["first_word"] for p in pieces if p["source"] == "b" and p["slot"] <= half)
    assert early == pytest.approx(of_source["b"] / 2, rel=0.05)
    # A second pass starts only after the first one has ended.
    for source in of_source:
        last = [max((p["slot"] for p in pieces if p["source"] == source and p["pass_no"] == n), default=-1) for n in (0, 1)]
        first = min((p["slot"] for p in pieces if p["source"] == source and p["pass_no"] == 1), default=last[0])
        assert first >= last[0]
    again = source_mix.mix_sources(sizes, targets, block_words=64).collect()
    assert sorted(again, key=str) == sorted(pieces, key=str)


def test_pieces_hold_the_words_of_their_documents(spark, docs):
    sizes = source_mix.document_sizes(docs, scratch_path(spark, "sizes"))
    pieces = source_mix.mix_sources(sizes, source_mix.source_targets(sizes, [1], share=1, max_repeats=1), block_words=50)
    cut = pieces.join(docs.select("doc_id", "text"), "doc_id").select("doc_id", "first_word", source_mix.piece_text("text").alias("words"))
    texts = defaultdict(str)
    for r in sorted(cut.collect(), key=lambda r: (r["doc_id"], r["first_word"])):
        texts[r["doc_id"]] += r["words"]
    assert texts == {i: t.lstrip() for i, t, *_ in documents() if i is not None and (t or "").strip()}


def test_empty_and_wordless_tables(spark, docs):
    for rows in (docs.limit(0), docs.where("source = 'bare'")):
        sizes = source_mix.document_sizes(rows, scratch_path(spark, "sizes"))
        targets = source_mix.source_targets(sizes, [5, 2, 1])
        assert source_mix.mix_sources(sizes, targets).count() == 0
        assert targets.agg(F.sum("target")).first()[0] in (None, 0)

"""Vector codes against plain integer arithmetic without limbs."""

import hashlib

import numpy as np
import pytest

from lapsekit.llm import vector_codes

SCHEMA = "id long, vector array<double>, code string, error string"  # the last two clash with columns that encoding makes


def plain_codes(vectors: list[list[float]], seeds: int, parts: int, rounds: int, scale: int) -> tuple[list[bytes], list[int], str]:
    """The same rules in Python integers, which never overflow."""
    length = len(vectors[0])
    edges = [length * i // parts for i in range(parts + 1)]
    cut = [[[int(np.floor(x * scale)) for x in v[a:b]] for a, b in zip(edges, edges[1:])] for v in vectors]
    books = [[v[p] for v in cut[:seeds]] for p in range(parts)]

    def nearest(v):
        distances = [[sum((x - y) ** 2 for x, y in zip(v[p], entry)) for entry in books[p]] for p in range(parts)]
        return [d.index(min(d)) for d in distances], sum(map(min, distances))

    for _ in range(rounds):
        codes = [nearest(v)[0] for v in cut]
        for p in range(parts):
            for k in range(len(books[p])):
                mine = [v[p] for v, c in zip(cut, codes) if c[p] == k]
                if mine:
                    books[p][k] = [sum(x) // len(mine) for x in zip(*mine)]
    found = [nearest(v) for v in cut]
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return [bytes(c) for c, _ in found], [e for _, e in found], hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(("length", "spread"), [(64, 0.3), (64, 1e5), (21, 2.0), (5, 1.0)])
def test_codes_equal_plain_arithmetic(spark, length, spread):
    rng = np.random.default_rng(length)
    vectors = np.round(rng.normal(0, spread, (150, length)), 2)
    vectors[100:130] = vectors[:30]  # ties
    rows = spark.createDataFrame([(i, v, "x", None) for i, v in enumerate(vectors.tolist())], SCHEMA)
    books = vector_codes.fit_codebooks(rows, entries=20)
    got = vector_codes.compress_vectors(rows.select("id", "vector"), books).orderBy("id").collect()
    codes, errors, digest = plain_codes(vectors.tolist(), 20, 16, 2, 256)
    assert [bytes(r["code"]) for r in got] == codes and [r["error"] for r in got] == errors
    assert books[length].sha256() == digest
    near = books[length].decode(np.array([list(c) for c in codes]))
    assert ((near - vectors) ** 2).mean() < vectors.var()


def test_products_of_large_integers_are_exact():
    rng = np.random.default_rng(2)
    a, b = rng.integers(-(1 << 29), 1 << 29, (3, 40, 4)), rng.integers(-(1 << 29), 1 << 29, (3, 4, 7))
    exact = np.array([[[sum(int(x) * int(y) for x, y in zip(row, column)) for column in q.T] for row in p] for p, q in zip(a, b)])
    assert (vector_codes.exact_products(a, b) == exact).all()


def test_odd_vectors(spark, tmp_path):
    inf, nan = float("inf"), float("nan")
    vectors = [[0.5] * 32, [0.25] * 32, None, [None] * 32, [nan] * 32, [inf] * 32, [1.0] * 16, [], [1e300] * 32, [0.5] * 32]
    rows = [(7 if i else 2**60 + 1, v, None if i % 2 else 3) for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = vector_codes.compressed_embeddings(spark, str(tmp_path)).collect()
    assert len(got) == 6 and {r["vec_id"] for r in got} == {7, 2**60 + 1}
    assert len({r["codebooks_sha256"] for r in got}) == 3  # one for each length
    assert all(r["error"] == 0 and r["label_error"] == 0 for r in got)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert vector_codes.compressed_embeddings(spark, str(tmp_path)).count() == 0

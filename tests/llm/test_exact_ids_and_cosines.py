"""Large ids beside null ones stay exact, and vectors of any size get their true cosine."""

import pytest
from pyspark.sql import functions as F

from lapsekit.llm import neighbours, packing, sentencepiece_codec, token_files, toxicity
from lapsekit.session import scratch_path

LARGE = 2**60 + 1


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(LARGE, "some words"), (None, "no id"), (3, None)], "doc_id long, text string").coalesce(1)


def test_ids_stay_exact(spark, docs):
    path = scratch_path(spark, "tokens")
    index = token_files.write_token_files(docs, path)
    results = [
        sentencepiece_codec.encode_texts(docs), packing.pack_documents(packing.token_lengths(docs)), index, token_files.read_token_files(index, path),
        toxicity.score_texts(docs, toxicity.ExampleIndex([], [], 0.0)),
    ]
    for result in results:
        assert {r["doc_id"] for r in result.select("doc_id").collect()} == {LARGE, None, 3}


def test_cosines_of_tiny_and_huge_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [1e-200, 1e-200]), (2, [3e200, 1e200]), (3, [0.0, 5.0])]
    got = neighbours.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0).collect()
    assert [(r["vec_id"], r["score"]) for r in sorted(got, key=lambda r: r["rank"])] == [(2, pytest.approx(3 / 10**0.5)), (1, pytest.approx(0.5**0.5)), (3, 0.0)]

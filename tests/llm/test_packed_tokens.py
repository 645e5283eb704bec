"""Packing goes by tokens, not by bytes."""

from lapsekit.llm import packing, token_files
from lapsekit.session import scratch_path
from tests.llm.helpers import SCHEMA, odd_documents


def test_documents_are_packed_by_their_tokens(spark, monkeypatch):
    docs = spark.createDataFrame([*odd_documents(), (99, "the house " * 3000, 1, 0.5, None)], SCHEMA)
    monkeypatch.setattr(packing, "corpus_table", lambda *_: docs)
    got = packing.packed_documents(spark, "").toPandas()
    want = token_files.write_token_files(docs, scratch_path(spark, "tokens")).toPandas().set_index("doc_id")["n_tokens"]
    assert got.groupby("doc_id")["n_tokens"].sum().to_dict() == want.to_dict()
    assert (got["doc_id"] == 99).sum() == 1  # 30,000 bytes, but 6,001 tokens or so

"""The whole pipeline on a small made-up corpus with copies, nulls and empty texts."""

import corpus_pipeline
from tests.llm.helpers import odd_documents, words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_pipeline_keeps_clean_documents_and_packs_all_their_tokens(spark, tmp_path):
    texts = [t for _, t, *_ in odd_documents() if t is None or len(t) < 10_000]
    texts += [" ".join(words(100 + i, 80)) + (" made up insult" if i % 4 == 0 else "") for i in range(60)]
    rows = [(i, t, "en", None, len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int((t or "").endswith("insult"))) for i, t in enumerate(texts)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all(r["filled"] <= r["capacity"] for r in packed)
    kept = {r["doc_id"] for r in packed}
    toxic = {i for i, t in enumerate(texts) if (t or "").endswith("insult")}
    assert not kept & toxic
    assert {i for i, t in enumerate(texts) if i >= len(texts) - 60 and i not in toxic} <= kept
    copies = [i for i, t in enumerate(texts) if t == texts[0]]
    assert kept & set(copies) == {copies[0]}


def test_pipeline_on_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

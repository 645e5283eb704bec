"""Learning from a handful of toxic examples."""

from lapsekit.llm import toxicity


def test_few_toxic_examples_still_mark_insults(spark, sf0001):
    docs, labels = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("documents", "labels"))
    scored = toxicity.score_texts(docs, toxicity.fit_examples(docs, labels)).join(labels, "doc_id").toPandas()
    found = scored["score"] >= 0.5
    assert found[scored["toxic"] == 1].sum() >= 7 and not found[scored["toxic"] == 0].any()

"""Round trips of the readers and writers: CSV records in, feature tables and models out."""

import os

from lapsekit.operators.skew import NO_SPLIT
from lapsekit.plans import feature_jobs
from lapsekit.session import scratch_path
from lapsekit.sources.tables import feed


def test_feature_table_csv_round_trip(spark, sf0001):
    out = scratch_path(spark, "features_csv")
    back = feature_jobs.build_feature_table(spark, feed(spark, sf0001), out, skew=NO_SPLIT, fmt="csv")
    direct = feature_jobs.feature_table(feed(spark, sf0001), skew=NO_SPLIT)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in direct.schema]
    assert back.exceptAll(direct).count() == 0 and direct.exceptAll(back).count() == 0


def test_exact_csv_keeps_every_text(spark):
    # Made-up texts for the test.
    texts = ["", None, " a ", 'q"uo"te', "back\\slash", "\\", "line\nbreak", "a,b", "naïve 日本", '"']
    table = spark.createDataFrame([(t, float(i) / 3) for i, t in enumerate(texts)], "t string, x double")
    back = feature_jobs.write_exact_csv(table, scratch_path(spark, "csv"))
    assert sorted(map(repr, back.collect())) == sorted(map(repr, table.collect()))

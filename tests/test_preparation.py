"""Model preparation and quartile profiles against DuckDB reference SQL; unit cases from hand values."""

import math

import pytest
from pyspark.sql import functions as F
from lapsekit.operators import preparation as P
from lapsekit.plans import prep_jobs as PJ
from lapsekit.schemas import PREDICTORS


def test_encode_in_code_point_order(spark):
    df = spark.createDataFrame([(1, "C2"), (2, "C10"), (3, "b"), (4, "C1"), (5, None), (6, "C2")], "row_id long, customer_id string")
    d = P.fit_dictionaries(df, ["customer_id"])
    got = {r["row_id"]: r["customer_id_code"] for r in P.apply_dictionaries(df, d, ["customer_id"]).collect()}
    assert got == {1: 2, 2: 1, 3: 3, 4: 0, 5: 4, 6: 2}
    unseen = spark.createDataFrame([(9, "zz")], "row_id long, customer_id string")
    assert P.apply_dictionaries(unseen, d, ["customer_id"]).first()["customer_id_code"] == 5


def test_rows_stream_past_a_large_dictionary_unsorted(spark):
    texts = F.format_string("C%05d", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")))
    df = spark.range(12_000).select(F.col("id").alias("row_id"), texts.alias("customer_id"))
    known = spark.range(12_000).select(
        F.lit("customer_id").alias("column"), F.format_string("C%05d", "id").alias("value"), F.col("id").cast("int").alias("code")
    )
    coded = P.apply_dictionaries(df, known, ["customer_id"])
    assert coded.filter("customer_id_code = int(substring(customer_id, 2, 5))").count() == 12_000
    plan = coded._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_mean_fill_and_scaling_by_hand(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 3.0), (3, float("inf")), (4, None)], "row_id long, x double")
    means = P.fit_means(df, ["x"])
    assert means == {"x": 2.0}
    assert [r["x"] for r in P.apply_means(df, means).orderBy("row_id").collect()] == [1.0, 3.0, 2.0, 2.0]
    stats = P.fit_scaler(df.filter("row_id <= 2"), ["x"])
    assert [r["x"] for r in P.apply_scaler(df.filter("row_id <= 2"), stats).orderBy("row_id").collect()] == [-1.0, 1.0]
    with pytest.raises(ValueError, match="y"):
        P.fit_means(spark.createDataFrame([(1, None)], "row_id long, y double"), ["y"])


def test_split_size_is_exact_and_partitioning_free(spark):
    df = spark.range(1, 1202).withColumnRenamed("id", "row_id")
    a = P.train_test_split(df.repartition(7))
    b = P.train_test_split(df.repartition(3, "row_id"))
    assert a.filter("is_test").count() == 241 and a.count() == 1201
    assert sorted(r.row_id for r in a.filter("is_test").collect()) == sorted(r.row_id for r in b.filter("is_test").collect())


def test_ordered_index_is_gap_free(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v")).repartition(9)
    got = P.ordered_index(df, [F.col("v")]).collect()
    assert sorted((r["_index"], r["v"]) for r in got) == [(i, i) for i in range(5000)]


def test_group_split_keeps_customers_whole(spark, sf0001):
    df = PJ.customer_group_split(spark, sf0001)
    mixed = df.groupBy("customer_id").agg(F.countDistinct("is_test").alias("sides")).filter("sides > 1")
    assert mixed.count() == 0
    customers = df.select("customer_id").distinct().count()
    assert df.filter("is_test").select("customer_id").distinct().count() == math.ceil(0.2 * customers)


def test_prepared_rows_are_coded_once(spark, capsys):
    features = spark.range(40).select(
        F.col("id").alias("row_id"),
        *[F.concat(F.lit("c"), F.col("id") % 5).alias(c) if c in ("customer_id", "plan_type") else (F.col("id") % 7).cast("double").alias(c) for c in PREDICTORS],
        (F.col("id") % 2).cast("int").alias("churn"),
    )
    rows = P.encode_and_fill(features).rows
    capsys.readouterr()
    rows.explain()
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan and "Join" not in plan  # later readers look no texts up again
    assert {(r["row_id"], r["plan_type"]) for r in rows.collect()} == {(i, float(i % 5)) for i in range(40)}

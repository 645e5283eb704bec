"""Model-preparation jobs over the churn feature table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.operators import preparation as P
from lapsekit.plans.feature_jobs import CHURN_FEATURE_BUILD_SQL, churn_feature_build, feature_table
from lapsekit.schemas import LABEL, PREDICTORS
from lapsekit.session import scratch_path
from lapsekit.sources.tables import feed


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table as a plan, for jobs that read a few of its columns once."""
    return feature_table(feed(spark, data_dir))


def label_encode(spark: SparkSession, data_dir: str, dictionary_path: str | None = None) -> DataFrame:
    """Integer codes of customer_id and plan_type (sorted texts 0..k-1, missing k); writes the dictionaries."""
    features = churn_feature_build(spark, data_dir)
    dictionaries = P.fit_dictionaries(features)
    path = dictionary_path or scratch_path(spark, "dictionaries")
    dictionaries.write.mode("overwrite").parquet(path)
    coded = P.apply_dictionaries(features, spark.read.parquet(path))
    return coded.select("row_id", "customer_id_code", "plan_type_code")


def impute_column_mean(spark: SparkSession, data_dir: str, means_path: str | None = None) -> DataFrame:
    """The fourteen predictors coded and mean-filled over all feature rows; writes the means."""
    prep = P.encode_and_fill(churn_feature_build(spark, data_dir))
    P.means_table(spark, prep.means).write.mode("overwrite").parquet(means_path or scratch_path(spark, "means"))
    return prep.rows.select("row_id", *PREDICTORS, LABEL)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-size seeded hold-out flag (fraction 0.2, seed 42) for the labelled feature rows."""
    labelled = _features(spark, data_dir).filter(F.col(LABEL).isNotNull()).select("row_id")
    return P.train_test_split(labelled).select("row_id", "is_test")


def customer_group_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded hold-out flag that keeps every customer's labelled rows on one side."""
    labelled = _features(spark, data_dir).filter(F.col(LABEL).isNotNull()).select("row_id", "customer_id")
    return P.customer_group_split(labelled).select("row_id", "customer_id", "is_test")


def split_rows(features: DataFrame, fraction: float = 0.2, seed: int = 42) -> tuple[DataFrame, P.Prepared]:
    """Labelled, model-ready rows of a stored feature table with ``is_test``, and the fitted state."""
    prep = P.encode_and_fill(features)
    labelled = F.col(LABEL).isNotNull()
    is_test = P.hold_out(features.filter(labelled), "row_id", fraction, seed)
    return prep.rows.filter(labelled).withColumn("is_test", is_test), prep


def prepared_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded, mean-filled labelled rows (codes and means over all rows) with the hold-out flag."""
    return split_rows(churn_feature_build(spark, data_dir))[0]


def standard_scale(spark: SparkSession, data_dir: str, stats_path: str | None = None) -> DataFrame:
    """Predictors z-scored with training means and population deviations; writes the statistics."""
    split = prepared_split(spark, data_dir)
    stats = P.fit_scaler(split.filter(~F.col("is_test")), PREDICTORS)
    P.scaler_table(spark, stats).write.mode("overwrite").parquet(stats_path or scratch_path(spark, "scaler"))
    return P.apply_scaler(split, stats).select("row_id", "is_test", *PREDICTORS)


def sample_instances(spark: SparkSession, data_dir: str, n: int = 1, seed: int = 42) -> DataFrame:
    """Seeded choice of n hold-out rows to explain, ranked from 1."""
    labelled = _features(spark, data_dir).filter(F.col(LABEL).isNotNull()).select("row_id")
    test = P.train_test_split(labelled).filter("is_test")
    return P.sample_instances(test, n, seed).select("row_id", "pick_rank")


# DuckDB reference SQL over the account_txns view.
_LABELLED = f"SELECT * FROM ({CHURN_FEATURE_BUILD_SQL}) WHERE churn IS NOT NULL"
TRAIN_TEST_SPLIT_SQL = f"""
SELECT row_id, rk <= ceil(0.2 * n) AS is_test FROM (
  SELECT row_id, row_number() OVER (ORDER BY md5('42:' || CAST(row_id AS VARCHAR)), row_id) AS rk,
         count(*) OVER () AS n
  FROM ({_LABELLED}))"""
CUSTOMER_GROUP_SPLIT_SQL = f"""
WITH c AS (SELECT DISTINCT customer_id FROM ({_LABELLED})),
r AS (SELECT customer_id, row_number() OVER (ORDER BY md5('42:' || customer_id), customer_id) AS rk,
             count(*) OVER () AS m FROM c)
SELECT l.row_id, l.customer_id, r.rk <= ceil(0.2 * r.m) AS is_test FROM ({_LABELLED}) l JOIN r USING (customer_id)"""
LABEL_ENCODE_SQL = f"""
WITH f AS ({CHURN_FEATURE_BUILD_SQL}),
c AS (SELECT customer_id, CAST(dense_rank() OVER (ORDER BY customer_id) - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT customer_id FROM f WHERE customer_id IS NOT NULL)),
p AS (SELECT plan_type, CAST(dense_rank() OVER (ORDER BY plan_type) - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT plan_type FROM f WHERE plan_type IS NOT NULL))
SELECT f.row_id,
       CAST(coalesce(c.code, (SELECT count(*) FROM c)) AS INTEGER) AS customer_id_code,
       CAST(coalesce(p.code, (SELECT count(*) FROM p)) AS INTEGER) AS plan_type_code
FROM f LEFT JOIN c USING (customer_id) LEFT JOIN p USING (plan_type)"""
_NUMERIC = [c for c in PREDICTORS if c not in ("customer_id", "plan_type")]
_CODED = f"""
SELECT row_id, CAST(customer_id_code AS DOUBLE) AS customer_id, {', '.join(f'CAST(f.{c} AS DOUBLE) AS {c}' for c in _NUMERIC)},
       CAST(plan_type_code AS DOUBLE) AS plan_type, CAST(f.churn AS DOUBLE) AS churn
FROM ({CHURN_FEATURE_BUILD_SQL}) f JOIN ({LABEL_ENCODE_SQL}) e USING (row_id)"""
IMPUTE_COLUMN_MEAN_SQL = f"""
WITH x AS ({_CODED})
SELECT row_id, {', '.join(f'coalesce({c}, (SELECT avg({c}) FROM x)) AS {c}' for c in PREDICTORS)}, churn FROM x"""
_SPLIT_ROWS = f"""
SELECT x.*, s.is_test FROM ({IMPUTE_COLUMN_MEAN_SQL}) x JOIN ({TRAIN_TEST_SPLIT_SQL}) s USING (row_id)"""
STANDARD_SCALE_SQL = f"""
WITH t AS ({_SPLIT_ROWS}),
st AS (SELECT {', '.join(f'avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}' for c in PREDICTORS)} FROM t WHERE NOT is_test)
SELECT row_id, is_test,
       {', '.join(f'({c} - m_{c}) / CASE WHEN s_{c} = 0 OR s_{c} IS NULL THEN 1 ELSE s_{c} END AS {c}' for c in PREDICTORS)}
FROM t, st"""
SAMPLE_INSTANCES_SQL = f"""
SELECT row_id, CAST(1 AS INTEGER) AS pick_rank FROM ({TRAIN_TEST_SPLIT_SQL}) WHERE is_test
ORDER BY md5('42:pick:' || CAST(row_id AS VARCHAR)), row_id LIMIT 1"""
PREPARED_TRAIN_SQL = f"SELECT * FROM ({_SPLIT_ROWS}) WHERE NOT is_test"

"""Reports over the transaction feed: quality, copies, lateness, plans and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.functions import finite_or_null, order_key, utc_date
from lapsekit.operators import quality
from lapsekit.operators.panel import DEFAULT_SKEW, customer_profile
from lapsekit.operators.skew import SkewSpec
from lapsekit.session import scratch_path
from lapsekit.sources.tables import feed, plan_catalog, raw_feed


def dedupe_redelivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per group of identical re-delivered records (smallest row_id) and the group size."""
    return quality.dedupe(raw_feed(spark, data_dir))


def panel_quality_report(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Rows failing each data-quality check, written as a table to ``output_path`` (or a fresh folder)."""
    output_path = output_path or scratch_path(spark, "quality_report")
    quality.quality_checks(raw_feed(spark, data_dir)).coalesce(1).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose records disagree on the churn label."""
    return quality.label_conflicts(raw_feed(spark, data_dir))


def late_rows_by_file(spark: SparkSession, data_dir: str, lateness_days: int = 7) -> DataFrame:
    """Per extract file: rows, rows without date, rows landing more than ``lateness_days`` late, worst delay."""
    df = raw_feed(spark, data_dir)
    delay = F.datediff(utc_date("loaded_at"), F.col("date"))
    return df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("date").isNull(), 1)).alias("null_date_rows"),
        F.count(F.when(delay > lateness_days, 1)).alias("late_rows"),
        F.max(delay).alias("max_delay_days"),
    )


def unknown_plan_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan texts that are not catalogue plans, their use, and the catalogue plan they likely mean."""
    df = raw_feed(spark, data_dir).filter(F.col("plan_type").isNotNull())
    # The catalogue is a fixed list of sold plans: small by construction.
    catalog = F.broadcast(plan_catalog(spark, data_dir).select("plan_type"))
    texts = df.join(catalog, "plan_type", "left_anti").groupBy("plan_type").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("customer_id").alias("customers")
    )

    def norm(c):
        return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))

    suggestions = catalog.select(F.col("plan_type").alias("suggested_plan"), norm(F.col("plan_type")).alias("_n"))
    return (
        texts.withColumn("_n", norm(F.col("plan_type")))
        .join(F.broadcast(suggestions), "_n", "left")
        .select("plan_type", "rows", "customers", "suggested_plan")
    )


def approx_active_customers_by_month(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per calendar month (HyperLogLog++, relative error ``rsd``)."""
    df = raw_feed(spark, data_dir).filter(F.col("date").isNotNull())
    return df.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers")
    )


def approx_amount_percentiles_by_plan(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of known amounts per raw plan text.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    rank error is at most n / ``accuracy`` without sorting any group.
    """
    amt = finite_or_null("transaction_amount")
    df = raw_feed(spark, data_dir).select("plan_type", amt.alias("amt")).filter(F.col("amt").isNotNull())
    q = F.percentile_approx("amt", [0.5, 0.9, 0.99], accuracy)
    return df.groupBy("plan_type").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "plan_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's most frequent known plan (ties to the smallest text) and its row count."""
    df = feed(spark, data_dir)
    per_plan = df.groupBy("customer_id", "plan_type").agg(F.count(F.lit(1)).alias("c"))
    known = F.col("plan_type").isNotNull()
    return per_plan.groupBy("customer_id").agg(
        F.min_by("plan_type", F.when(known, F.struct(-F.col("c"), F.col("plan_type")))).alias("mode_plan"),
        F.coalesce(F.max(F.when(known, F.col("c"))), F.lit(0)).cast("long").alias("plan_rows"),
    )


PROFILE_COLUMNS = [
    "customer_id", "n_rows", "first_transaction", "last_transaction_date", "total_transactions",
    "avg_transaction_amount", "std_transaction_amount", "max_transaction", "min_transaction",
    "plan_switch_count", "premium_ratio", "standard_ratio", "basic_ratio", "first_plan", "last_plan",
    "days_since_last_txn",
]


def customer_spend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer with the whole-history aggregates the per-record features repeat."""
    return customer_profile(feed(spark, data_dir)).select(*PROFILE_COLUMNS)


def churn_rate_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of churned customers by the plan each customer ended on (its last known filled plan)."""
    df = feed(spark, data_dir)
    labelled_key = F.when(F.col("churn").isNotNull(), order_key())
    labels = df.groupBy("customer_id").agg(F.max_by("churn", labelled_key).alias("label"))
    ends = customer_profile(df).select("customer_id", "last_plan")
    per_customer = ends.join(labels, "customer_id")
    return per_customer.groupBy("last_plan").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("label").alias("labelled"),
        F.count(F.when(F.col("label") == 1, 1)).alias("churned"),
    ).withColumn("churn_rate", F.try_divide(F.col("churned").cast("double"), F.col("labelled").cast("double")))


def customer_concentration(
    spark: SparkSession, data_dir: str, min_share: float = 0.01, skew: SkewSpec = DEFAULT_SKEW
) -> DataFrame:
    """Customers holding at least ``min_share`` of all records, and whether per-customer work splits them.

    ``split`` is true when the customer has more records than the effective
    hot threshold of ``skew``, so its ordered features are computed in chunks.
    At most 1 / ``min_share`` customers can qualify.
    """
    counts = raw_feed(spark, data_dir).groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.select(F.sum("rows")).scalar()
    floor = skew.min_hot_rows if skew.min_hot_rows is not None else None
    threshold = F.greatest(F.lit(floor), F.ceil(total / F.lit(skew.max_hot_keys))) if floor is not None else None
    out = counts.withColumn("share", F.col("rows") / total).filter(F.col("share") >= min_share)
    split = (F.col("rows") > threshold) if threshold is not None else F.lit(False)
    return out.select("customer_id", "rows", "share", split.alias("split"))


# DuckDB reference SQL over the account_txns and plan_catalog views.
DEDUPE_REDELIVERED_ROWS_SQL = """
SELECT min(row_id) AS row_id, customer_id, count(*) AS copies FROM account_txns
GROUP BY customer_id, date, transaction_amount, plan_type, issuing_date, churn"""
LABEL_CONFLICTS_SQL = """
SELECT customer_id, count(*) FILTER (WHERE churn = 0) AS zero_rows, count(*) FILTER (WHERE churn = 1) AS one_rows,
       count(*) FILTER (WHERE churn IS NULL) AS null_rows
FROM account_txns GROUP BY customer_id HAVING zero_rows > 0 AND one_rows > 0"""
LATE_ROWS_BY_FILE_SQL = """
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE date IS NULL) AS null_date_rows,
       count(*) FILTER (WHERE datediff('day', date, CAST(timezone('UTC', loaded_at) AS DATE)) > 7) AS late_rows,
       CAST(max(datediff('day', date, CAST(timezone('UTC', loaded_at) AS DATE))) AS INTEGER) AS max_delay_days
FROM account_txns GROUP BY source_file"""
UNKNOWN_PLAN_VALUES_SQL = """
SELECT t.plan_type, t.rows, t.customers, c.plan_type AS suggested_plan FROM (
  SELECT plan_type, count(*) AS rows, count(DISTINCT customer_id) AS customers FROM account_txns
  WHERE plan_type IS NOT NULL AND plan_type NOT IN (SELECT plan_type FROM plan_catalog) GROUP BY plan_type) t
LEFT JOIN plan_catalog c ON lower(regexp_replace(t.plan_type, '^\\s+|\\s+$', '', 'g')) = lower(c.plan_type)"""
GROUP_MODE_SQL = """
WITH c AS (SELECT customer_id, plan_type, count(*) AS n FROM account_txns GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY plan_type IS NULL, n DESC, plan_type) AS rk FROM c)
SELECT customer_id, plan_type AS mode_plan, CASE WHEN plan_type IS NULL THEN 0 ELSE n END AS plan_rows
FROM r WHERE rk = 1"""
PANEL_QUALITY_REPORT_SQL = f"""
WITH base AS (SELECT * FROM account_txns),
cust AS (SELECT customer_id, count(*) AS n, count(DISTINCT issuing_date) AS issued,
                count(*) FILTER (WHERE churn = 0) AS c0, count(*) FILTER (WHERE churn = 1) AS c1
         FROM base GROUP BY customer_id),
grp AS (SELECT count(*) AS n FROM base GROUP BY customer_id, date, transaction_amount, plan_type, issuing_date, churn)
SELECT 'rows' AS check, count(*) AS failing_rows FROM base
UNION ALL SELECT 'null_date', count(*) FILTER (WHERE date IS NULL) FROM base
UNION ALL SELECT 'future_date', count(*) FILTER (WHERE date > DATE '2024-03-01') FROM base
UNION ALL SELECT 'null_amount', count(*) FILTER (WHERE transaction_amount IS NULL) FROM base
UNION ALL SELECT 'nan_amount', count(*) FILTER (WHERE isnan(transaction_amount)) FROM base
UNION ALL SELECT 'negative_amount', count(*) FILTER (WHERE transaction_amount < 0 AND NOT isnan(transaction_amount)) FROM base
UNION ALL SELECT 'null_plan', count(*) FILTER (WHERE plan_type IS NULL) FROM base
UNION ALL SELECT 'unknown_plan', count(*) FILTER (WHERE plan_type NOT IN ('Basic', 'Standard', 'Premium')) FROM base
UNION ALL SELECT 'null_issuing_date', count(*) FILTER (WHERE issuing_date IS NULL) FROM base
UNION ALL SELECT 'date_before_issuing', count(*) FILTER (WHERE date < issuing_date) FROM base
UNION ALL SELECT 'null_churn', count(*) FILTER (WHERE churn IS NULL) FROM base
UNION ALL SELECT 'redelivered_copy', CAST(sum(n - 1) AS BIGINT) FROM grp
UNION ALL SELECT 'untrimmed_customer_id', count(*) FILTER (WHERE customer_id <> trim(customer_id)) FROM base
UNION ALL SELECT 'issuing_conflict', CAST(coalesce(sum(n) FILTER (WHERE issued >= 2), 0) AS BIGINT) FROM cust
UNION ALL SELECT 'churn_conflict', CAST(coalesce(sum(n) FILTER (WHERE c0 > 0 AND c1 > 0), 0) AS BIGINT) FROM cust"""
CUSTOMER_SPEND_PROFILE_SQL_TEMPLATE = """
SELECT customer_id, count(*) AS n_rows, any_value(first_transaction) AS first_transaction,
  any_value(last_transaction_date) AS last_transaction_date, any_value(total_transactions) AS total_transactions,
  any_value(avg_transaction_amount) AS avg_transaction_amount, any_value(std_transaction_amount) AS std_transaction_amount,
  any_value(max_transaction) AS max_transaction, any_value(min_transaction) AS min_transaction,
  any_value(plan_switch_count) AS plan_switch_count, any_value(premium_ratio) AS premium_ratio,
  any_value(standard_ratio) AS standard_ratio, any_value(basic_ratio) AS basic_ratio,
  any_value(first_plan) AS first_plan, any_value(last_plan) AS last_plan,
  any_value(days_since_last_txn) AS days_since_last_txn
FROM ({panel}) GROUP BY customer_id"""
CHURN_RATE_BY_PLAN_SQL_TEMPLATE = """
WITH p AS (SELECT * FROM ({panel})),
lab AS (SELECT customer_id, churn AS label FROM (
  SELECT customer_id, churn, row_number() OVER (PARTITION BY customer_id ORDER BY date DESC NULLS FIRST, row_id DESC) AS rk
  FROM p WHERE churn IS NOT NULL) WHERE rk = 1),
cust AS (SELECT DISTINCT customer_id, last_plan FROM p)
SELECT last_plan, count(*) AS customers, count(label) AS labelled, count(*) FILTER (WHERE label = 1) AS churned,
       count(*) FILTER (WHERE label = 1) / NULLIF(count(label), 0) AS churn_rate
FROM cust LEFT JOIN lab USING (customer_id) GROUP BY last_plan"""
MONTHLY_PLAN_MOVES_SQL_TEMPLATE = """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS rows,
       CAST(sum(is_upgraded) AS BIGINT) AS upgrades, CAST(sum(is_downgraded) AS BIGINT) AS downgrades
FROM ({panel}) WHERE date IS NOT NULL GROUP BY 1"""
MONTHLY_ACTIVITY_SUMMARY_SQL_TEMPLATE = """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS rows, count(DISTINCT customer_id) AS customers,
       sum(raw_amount) AS amount_sum, CAST(sum(high_churn_risk) AS BIGINT) AS high_risk_rows
FROM ({panel}) WHERE date IS NOT NULL GROUP BY 1"""
CUSTOMER_CONCENTRATION_SQL = """
SELECT customer_id, count(*) AS rows, count(*) / (SELECT count(*) FROM account_txns) AS share,
       count(*) > greatest(1000000, ceil((SELECT count(*) FROM account_txns) / 100000.0)) AS split
FROM account_txns GROUP BY customer_id
HAVING count(*) / (SELECT count(*) FROM account_txns) >= 0.01"""

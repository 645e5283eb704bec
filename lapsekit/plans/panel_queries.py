"""Per-record churn features and the cleaned panel, as jobs over a data folder.

Every job here reads ``account_txns``, cleans it on read (NaN and infinite
amounts become NULL; a NULL customer id fails the job), runs the panel
derivation of :func:`lapsekit.operators.panel.derive_panel` and projects the
columns it reports.  Catalyst prunes the window expressions a job does not
use.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.operators import point_in_time as pit
from lapsekit.operators.panel import DEFAULT_SKEW, derive_panel
from lapsekit.operators.skew import SkewSpec
from lapsekit.sources.tables import feed

PANEL_SQL = (Path(__file__).with_name("churn_panel.sql")).read_text()


def panel(spark: SparkSession, data_dir: str, skew: SkewSpec = DEFAULT_SKEW) -> DataFrame:
    """The full derived panel of the feed in ``data_dir``."""
    return derive_panel(feed(spark, data_dir), skew=skew)


def _per_record(name: str, summary: str) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return panel(spark, data_dir).select("row_id", "customer_id", name)

    job.__name__ = name
    job.__qualname__ = name
    job.__doc__ = f"{summary}\n\nOne row per record: row_id, customer_id, {name}."
    return job


def per_record_sql(name: str) -> str:
    """DuckDB reference SQL for one per-record feature, over the ``account_txns`` view."""
    return f"SELECT row_id, customer_id, {name} FROM ({PANEL_SQL})"


first_transaction = _per_record("first_transaction", "The customer's earliest transaction date.")
last_transaction_date = _per_record(
    "last_transaction_date", "The customer's latest transaction date, future-dated records included."
)
days_since_last_txn = _per_record(
    "days_since_last_txn", "Whole days from the customer's latest transaction to the as-of date."
)
customer_tenure_days = _per_record(
    "customer_tenure_days", "Whole days from the record's relationship start to its date."
)
total_transactions = _per_record(
    "total_transactions", "Known amounts of the customer after the gap fill (all rows, or 0)."
)
avg_transaction_amount = _per_record("avg_transaction_amount", "Mean filled amount of the customer.")
std_transaction_amount = _per_record(
    "std_transaction_amount", "Sample standard deviation of the customer's filled amounts (0 below two)."
)
max_transaction = _per_record("max_transaction", "Largest filled amount of the customer.")
min_transaction = _per_record("min_transaction", "Smallest filled amount of the customer, refunds included.")
plan_switch_count = _per_record("plan_switch_count", "Distinct known plans of the customer, minus one.")
premium_ratio = _per_record("premium_ratio", "Share of the customer's records on the Premium plan.")
standard_ratio = _per_record("standard_ratio", "Share of the customer's records on the Standard plan.")
basic_ratio = _per_record("basic_ratio", "Share of the customer's records on the Basic plan.")
first_plan = _per_record("first_plan", "The customer's first known filled plan.")
last_plan = _per_record("last_plan", "The customer's last known filled plan.")
prev_transaction = _per_record("prev_transaction", "Filled amount of the customer's preceding record.")
transaction_trend = _per_record("transaction_trend", "Change in filled amount from the preceding record.")
inactive_months = _per_record("inactive_months", "Days since the preceding record, over 30.")
transaction_amount_3m_avg = _per_record(
    "transaction_amount_3m_avg", "Mean filled amount over the record and up to two before it."
)
transaction_amount_6m_avg = _per_record(
    "transaction_amount_6m_avg", "Mean filled amount over the record and up to five before it."
)
is_downgraded = _per_record("is_downgraded", "1 when the record leaves Premium after the preceding record.")
is_upgraded = _per_record("is_upgraded", "1 when the record enters Premium (a first record on Premium counts).")
cumulative_transaction = _per_record("cumulative_transaction", "Running total of filled amounts.")
transaction_level = _per_record("transaction_level", "Running spend in right-closed 100-unit bins, capped at 32.")
transaction_gap = _per_record("transaction_gap", "Days since the last transaction over the record's tenure.")
spending_variability = _per_record("spending_variability", "Coefficient of variation of filled amounts.")
loyalty_score = _per_record("loyalty_score", "Tenure times running spend over the number of distinct plans.")
high_churn_risk = _per_record("high_churn_risk", "1 when the record follows the preceding one by 28+ days.")
transaction_trend_score = _per_record(
    "transaction_trend_score", "Short-run (3 record) minus long-run (6 record) mean amount."
)


def sort_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of every record in its customer's history (1-based, gap-free)."""
    return panel(spark, data_dir).select("row_id", "customer_id", "date", "seq")


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned panel: amounts and plans filled per customer, records numbered in order."""
    return panel(spark, data_dir).select(
        "row_id",
        "customer_id",
        "date",
        "transaction_amount",
        "plan_type",
        "issuing_date",
        "churn",
        "seq",
    )


def impute_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing amounts filled with the customer's mean known amount, with a fill flag."""
    return panel(spark, data_dir).select("row_id", "customer_id", "transaction_amount", "amount_filled")


def impute_group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing plans filled with the customer's most frequent known plan, with a fill flag."""
    return panel(spark, data_dir).select("row_id", "customer_id", "plan_type", "plan_filled")


def nonfinite_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with NaN and infinite amounts turned into NULL; other columns as stored."""
    return feed(spark, data_dir).select(
        "row_id", "customer_id", "date", "transaction_amount", "plan_type", "issuing_date", "churn"
    )


def monthly_plan_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upgrades into and downgrades out of Premium per calendar month of the record date."""
    p = panel(spark, data_dir).filter(F.col("date").isNotNull())
    return p.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("is_upgraded").cast("long").alias("upgrades"),
        F.sum("is_downgraded").cast("long").alias("downgrades"),
    )


def monthly_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month: records, distinct customers, raw spend and high-risk records."""
    p = panel(spark, data_dir).filter(F.col("date").isNotNull())
    return p.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("raw_amount").alias("amount_sum"),
        F.sum("high_churn_risk").cast("long").alias("high_risk_rows"),
    )


def point_in_time_features(spark: SparkSession, data_dir: str, skew: SkewSpec = DEFAULT_SKEW) -> DataFrame:
    """Leak-free running statistics per record, from the customer's records up to that record."""
    return pit.point_in_time_features(feed(spark, data_dir), skew=skew)


# DuckDB reference SQL over the account_txns view.
POINT_IN_TIME_FEATURES_SQL = """
WITH s AS (
  SELECT row_id, customer_id, date, plan_type,
         CASE WHEN isnan(transaction_amount) OR isinf(transaction_amount) THEN NULL ELSE transaction_amount END AS amt,
         CASE WHEN plan_type IS NOT NULL AND row_number() OVER (PARTITION BY customer_id, plan_type
              ORDER BY date ASC NULLS LAST, row_id) = 1 THEN 1 ELSE 0 END AS first_of_plan
  FROM account_txns)
SELECT row_id, customer_id,
       count(amt) OVER r AS known_amounts_so_far,
       avg(amt) OVER r AS avg_amount_so_far,
       coalesce(stddev_samp(amt) OVER r, 0.0) AS std_amount_so_far,
       CAST(datediff('day', lag(date) OVER o, date) AS INTEGER) AS days_since_prev,
       CAST(sum(first_of_plan) OVER r AS INTEGER) AS plans_so_far,
       avg(CASE WHEN plan_type = 'Premium' THEN 1.0 ELSE 0.0 END) OVER r AS premium_share_so_far
FROM s
WINDOW o AS (PARTITION BY customer_id ORDER BY date ASC NULLS LAST, row_id),
       r AS (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

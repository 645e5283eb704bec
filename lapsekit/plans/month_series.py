"""Customers and cohorts month by month, silent months included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsekit.sources.tables import feed


def month_of(date: str) -> Column:
    """The first day of a date's month."""
    return F.trunc(date, "month")


def fill_months(monthly: DataFrame, key: str, until: Column) -> DataFrame:
    """One row per key and calendar month in ``month``, without gaps, from its first month to ``until``.

    ``monthly`` has one row per key and ``active_month``.  Each row stands for
    its month and the silent ones behind it, so no calendar has to be joined.
    """
    following = F.lead("active_month").over(Window.partitionBy(key).orderBy("active_month"))
    last = F.coalesce(F.add_months(following, -1), F.greatest("active_month", until))
    return monthly.withColumn("_last", last).withColumn("month", F.explode(F.sequence("active_month", "_last", F.expr("interval 1 month")))).drop("_last")


def monthly_panel(records: DataFrame, until: str = "2024-02-01", short: int = 3, long: int = 6) -> DataFrame:
    """Spend, plan held and months of inactivity per customer and month.

    A series ends with the month of ``until`` or the customer's last record,
    whichever is later.  Means run over the months of the series up to this one.
    """
    plan = F.col("plan_type")
    latest_plan = F.max_by(plan, F.when(plan.isNotNull(), F.struct("date", "row_id")))
    monthly = records.filter(F.col("date").isNotNull()).groupBy("customer_id", month_of("date").alias("active_month")).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("transaction_amount"), F.lit(0.0)).alias("amount_sum"), latest_plan.alias("plan_type")
    )
    so_far = Window.partitionBy("customer_id").orderBy("active_month").rowsBetween(Window.unboundedPreceding, 0)
    held = monthly.withColumn("plan_type", F.last("plan_type", ignorenulls=True).over(so_far))
    active = F.col("month") == F.col("active_month")
    series = fill_months(held, "customer_id", F.lit(until).cast("date")).withColumns(
        {"rows": F.when(active, F.col("rows")).otherwise(0), "amount_sum": F.when(active, F.col("amount_sum")).otherwise(0.0)}
    )
    recent = Window.partitionBy("customer_id").orderBy("month")
    return series.select(
        "customer_id", "month", "rows", "amount_sum",
        F.avg("amount_sum").over(recent.rowsBetween(1 - short, 0)).alias("amount_3m_avg"),
        F.avg("amount_sum").over(recent.rowsBetween(1 - long, 0)).alias("amount_6m_avg"),
        "plan_type",
        F.months_between("month", "active_month").cast("int").alias("inactive_months"),
    )


def monthly_customer_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer-by-month series of the transaction feed, up to February 2024 at least."""
    return monthly_panel(feed(spark, data_dir))


def retention(records: DataFrame) -> DataFrame:
    """How many customers of each starting month have a record in every later month up to the newest one."""
    months = records.filter(F.col("date").isNotNull()).select("customer_id", month_of("date").alias("active_month")).distinct()
    cohorts = months.withColumn("cohort", F.min("active_month").over(Window.partitionBy("customer_id")))
    # From here on there is at most one row per cohort and month.
    counts = cohorts.groupBy("cohort", "active_month").agg(F.count(F.lit(1)).alias("active"))
    newest = F.max("active_month").over(Window.partitionBy())
    grid = fill_months(counts.withColumn("newest", newest), "cohort", F.col("newest"))
    active = F.when(F.col("month") == F.col("active_month"), F.col("active")).otherwise(0)
    customers = F.max(F.when(F.col("month") == F.col("cohort"), F.col("active"))).over(Window.partitionBy("cohort"))
    return grid.withColumn("active", active).withColumn("customers", customers).select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_since"), "customers", "active", (F.col("active") / F.col("customers")).alias("retention")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention by starting month over the transaction feed."""
    return retention(feed(spark, data_dir))


# DuckDB reference SQL over the account_txns view.
MONTHLY_CUSTOMER_PANEL_SQL = """
WITH t AS (SELECT *, CAST(date_trunc('month', date) AS DATE) AS m,
                  CASE WHEN isnan(transaction_amount) OR isinf(transaction_amount) THEN NULL ELSE transaction_amount END AS amount
           FROM account_txns WHERE date IS NOT NULL),
span AS (SELECT customer_id, min(m) AS a, greatest(max(m), DATE '2024-02-01') AS b FROM t GROUP BY 1),
grid AS (SELECT customer_id, CAST(unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS DATE) AS month FROM span),
sums AS (SELECT customer_id, m AS month, count(*) AS n, sum(amount) AS s, max(m) AS seen,
                arg_max(plan_type, (date, row_id)) FILTER (WHERE plan_type IS NOT NULL) AS plan FROM t GROUP BY 1, 2),
g AS (SELECT grid.*, coalesce(n, 0) AS rows, coalesce(s, 0) AS amount_sum, plan, seen FROM grid LEFT JOIN sums USING (customer_id, month))
SELECT customer_id, month, rows, amount_sum,
       avg(amount_sum) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS amount_3m_avg,
       avg(amount_sum) OVER (w ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS amount_6m_avg,
       last_value(plan IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS plan_type,
       CAST(date_diff('month', max(seen) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), month) AS INTEGER) AS inactive_months
FROM g WINDOW w AS (PARTITION BY customer_id ORDER BY month)"""
COHORT_RETENTION_SQL = """
WITH t AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', date) AS DATE) AS m FROM account_txns WHERE date IS NOT NULL),
c AS (SELECT customer_id, min(m) AS cohort FROM t GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS customers FROM c GROUP BY 1),
grid AS (SELECT cohort, customers, CAST(unnest(generate_series(cohort, (SELECT max(m) FROM t), INTERVAL 1 MONTH)) AS DATE) AS m FROM sizes),
n AS (SELECT cohort, m, count(*) AS active FROM t JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT cohort, CAST(date_diff('month', cohort, m) AS INTEGER) AS months_since, customers, coalesce(active, 0) AS active,
       coalesce(active, 0) / customers AS retention
FROM grid LEFT JOIN n USING (cohort, m)"""

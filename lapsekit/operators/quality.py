"""Data-quality operators for the transaction feed.

All of them are grouped aggregations (map-side combined), so a customer or a
group of copies holding a large share of the rows costs no single task more
than its partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns whose equality makes two records copies of one delivery.
CONTENT_COLUMNS = ["customer_id", "date", "transaction_amount", "plan_type", "issuing_date", "churn"]
# The plan names the business sells, exactly spelled.
KNOWN_PLANS = ["Basic", "Standard", "Premium"]


def copy_groups(df: DataFrame, content: list[str] = CONTENT_COLUMNS, tie: str = "row_id") -> DataFrame:
    """One row per group of identical records: the smallest ``tie`` value kept and the group size.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN.
    """
    return df.groupBy(*content).agg(F.min(tie).alias(tie), F.count(F.lit(1)).alias("copies"))


def dedupe(df: DataFrame, content: list[str] = CONTENT_COLUMNS, tie: str = "row_id") -> DataFrame:
    """Keep one record per group of copies (the smallest ``tie``), with the group's size."""
    return copy_groups(df, content, tie).select(tie, "customer_id", F.col("copies").cast("long"))


def label_conflicts(df: DataFrame, key: str = "customer_id", label: str = "churn") -> DataFrame:
    """Customers having records with label 0 and records with label 1, with counts per label value."""
    y = F.col(label)
    counts = df.groupBy(key).agg(
        F.count(F.when(y == 0, 1)).alias("zero_rows"),
        F.count(F.when(y == 1, 1)).alias("one_rows"),
        F.count(F.when(y.isNull(), 1)).alias("null_rows"),
    )
    return counts.filter((F.col("zero_rows") > 0) & (F.col("one_rows") > 0))


def quality_checks(df: DataFrame, as_of: str = "2024-03-01") -> DataFrame:
    """(check, failing_rows) for each data-quality check of the feed.

    Row checks are conditional counts over one pass; customer-level checks
    (conflicting issuing dates or labels) use one aggregate per customer; the
    re-delivery check uses the copy groups.  A NULL comparison fails no check.
    """
    amt, plan, d, issued = F.col("transaction_amount"), F.col("plan_type"), F.col("date"), F.col("issuing_date")

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, 1))

    per_row = df.agg(
        F.count(F.lit(1)).alias("rows"),
        n(d.isNull()).alias("null_date"),
        n(d > F.lit(as_of).cast("date")).alias("future_date"),
        n(amt.isNull()).alias("null_amount"),
        n(F.isnan(amt)).alias("nan_amount"),
        n(amt < 0).alias("negative_amount"),
        n(plan.isNull()).alias("null_plan"),
        n(plan.isNotNull() & ~plan.isin(*KNOWN_PLANS)).alias("unknown_plan"),
        n(issued.isNull()).alias("null_issuing_date"),
        n(d < issued).alias("date_before_issuing"),
        n(F.col("churn").isNull()).alias("null_churn"),
        n(F.col("customer_id") != F.trim(F.col("customer_id"))).alias("untrimmed_customer_id"),
    )
    per_customer = (
        df.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct(issued).alias("issued"),
            F.count(F.when(F.col("churn") == 0, 1)).alias("c0"),
            F.count(F.when(F.col("churn") == 1, 1)).alias("c1"),
        )
        .agg(
            F.sum(F.when(F.col("issued") >= 2, F.col("n")).otherwise(0)).alias("issuing_conflict"),
            F.sum(F.when((F.col("c0") > 0) & (F.col("c1") > 0), F.col("n")).otherwise(0)).alias("churn_conflict"),
        )
    )
    copies = copy_groups(df).agg(F.sum(F.col("copies") - 1).alias("redelivered_copy"))
    def stacked(one_row: DataFrame) -> DataFrame:
        cols = one_row.columns
        pairs = ", ".join(f"'{c}', CAST(coalesce(`{c}`, 0) AS BIGINT)" for c in cols)
        return one_row.select(F.expr(f"stack({len(cols)}, {pairs}) AS (check, failing_rows)"))

    return stacked(per_row).unionByName(stacked(copies)).unionByName(stacked(per_customer))

"""Leak-free per-record features: each uses only the customer's records up to that record.

Nothing is filled.  The running statistics of ordinary customers come from
one ordered window pass.  Hot customers (see :mod:`lapsekit.operators.skew`)
are cut into the same ordered chunks as in :mod:`lapsekit.operators.panel`:
counts and shifted sums (amount minus the customer's mean, which keeps the
variance free of cancellation) are carried into each chunk from a prefix
over one row per chunk, and the number of distinct plans so far is the
number of plans whose first record is not later than the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.operators.panel import DEFAULT_SKEW, DEFAULT_SPEC, PanelSpec, chunked, panel_window
from lapsekit.operators.skew import SkewSpec, split_hot

COLUMNS = [
    "row_id",
    "customer_id",
    "known_amounts_so_far",
    "avg_amount_so_far",
    "std_amount_so_far",
    "days_since_prev",
    "plans_so_far",
    "premium_share_so_far",
]


def _ordering(spec: PanelSpec):
    return F.struct(F.col(spec.date).isNull(), F.col(spec.date), F.col(spec.tie))


def _plain(df: DataFrame, spec: PanelSpec) -> DataFrame:
    w = panel_window(spec)
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    amt, plan = F.col(spec.amount), F.col(spec.plan)
    return df.select(
        F.col(spec.tie).alias("row_id"),
        F.col(spec.key).alias("customer_id"),
        F.count(amt).over(run).alias("known_amounts_so_far"),
        F.avg(amt).over(run).alias("avg_amount_so_far"),
        F.coalesce(F.stddev_samp(amt).over(run), F.lit(0.0)).alias("std_amount_so_far"),
        F.datediff(F.col(spec.date), F.lag(spec.date).over(w)).alias("days_since_prev"),
        F.size(F.collect_set(plan).over(run)).cast("int").alias("plans_so_far"),
        F.avg(F.when(plan == spec.premium, 1.0).otherwise(0.0)).over(run).alias("premium_share_so_far"),
    )


def _split(df: DataFrame, spec: PanelSpec, skew: SkewSpec, hot_total) -> DataFrame:
    key, amt, plan = spec.key, F.col(spec.amount), F.col(spec.plan)
    # One row per hot key (at most ``max_hot_keys``): broadcast.
    shift = df.groupBy(key).agg(F.avg(amt).alias("_c"))
    firsts = (
        df.filter(plan.isNotNull())
        .groupBy(key, spec.plan)
        .agg(F.min(_ordering(spec)).alias("_first"))
        .groupBy(key)
        .agg(F.collect_list("_first").alias("_firsts"))
    )
    prepared = (
        df.join(F.broadcast(shift), key)
        .join(F.broadcast(firsts), key, "left")
        .withColumn("_x", amt - F.coalesce(F.col("_c"), F.lit(0.0)))
    )
    parts = chunked(prepared, spec, skew, hot_total)
    w = panel_window(spec, spec.date, "_sub")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    premium = F.when(plan == spec.premium, 1)
    local = parts.withColumns(
        {
            "_r": F.row_number().over(w),
            "_n_all": F.count(F.lit(1)).over(whole),
            "_k_run": F.count(amt).over(run),
            "_a_run": F.sum("_x").over(run),
            "_b_run": F.sum(F.col("_x") * F.col("_x")).over(run),
            "_k_all": F.count(amt).over(whole),
            "_a_all": F.sum("_x").over(whole),
            "_b_all": F.sum(F.col("_x") * F.col("_x")).over(whole),
            "_p_run": F.count(premium).over(run),
            "_p_all": F.count(premium).over(whole),
            "_lag_date": F.lag(spec.date).over(w),
            "_last_date": F.last(spec.date).over(whole),
        }
    )
    cw = Window.partitionBy(key).orderBy(F.col(spec.date).asc_nulls_last(), F.col("_sub"))
    before = cw.rowsBetween(Window.unboundedPreceding, -1)
    carry = local.filter(F.col("_r") == 1).select(
        F.col(key).alias("_ck"),
        F.col(spec.date).alias("_cd"),
        F.col("_sub").alias("_cs"),
        F.coalesce(F.sum("_n_all").over(before), F.lit(0)).alias("_rows_b"),
        F.coalesce(F.sum("_k_all").over(before), F.lit(0)).alias("_k_b"),
        F.coalesce(F.sum("_a_all").over(before), F.lit(0.0)).alias("_a_b"),
        F.coalesce(F.sum("_b_all").over(before), F.lit(0.0)).alias("_b_b"),
        F.coalesce(F.sum("_p_all").over(before), F.lit(0)).alias("_p_b"),
        F.lag("_last_date").over(cw).alias("_prev_chunk_date"),
    )
    on = (local[key] == carry["_ck"]) & local[spec.date].eqNullSafe(carry["_cd"]) & (local["_sub"] == carry["_cs"])
    j = local.join(carry, on)
    k = F.col("_k_b") + F.col("_k_run")
    a = F.col("_a_b") + F.coalesce(F.col("_a_run"), F.lit(0.0))
    b = F.col("_b_b") + F.coalesce(F.col("_b_run"), F.lit(0.0))
    m2 = b - a * a / k
    prev_date = F.when(F.col("_r") == 1, F.col("_prev_chunk_date")).otherwise(F.col("_lag_date"))
    here = _ordering(spec)
    return j.select(
        F.col(spec.tie).alias("row_id"),
        F.col(key).alias("customer_id"),
        k.cast("long").alias("known_amounts_so_far"),
        F.when(k > 0, F.col("_c") + a / k).alias("avg_amount_so_far"),
        F.when(k >= 2, F.sqrt(F.greatest(m2 / (k - 1), F.lit(0.0)))).otherwise(F.lit(0.0)).alias("std_amount_so_far"),
        F.datediff(F.col(spec.date), prev_date).alias("days_since_prev"),
        F.coalesce(F.size(F.filter("_firsts", lambda f: f <= here)), F.lit(0)).cast("int").alias("plans_so_far"),
        ((F.col("_p_b") + F.col("_p_run")) / (F.col("_rows_b") + F.col("_r"))).alias("premium_share_so_far"),
    )


def point_in_time_features(rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC, skew: SkewSpec = DEFAULT_SKEW) -> DataFrame:
    """Running per-record statistics that never look past the record (columns of ``COLUMNS``)."""
    rows = rows.select(spec.tie, spec.key, spec.date, spec.amount, spec.plan)
    split = split_hot(rows, spec.key, skew)
    out = _plain(split.ordinary, spec)
    if split.hot is None:
        return out
    return out.unionByName(_split(split.hot, spec, skew, split.hot_total))

"""Per-record churn features over customer transaction panels.

A panel is a table of records keyed by customer; within a customer, records
are ordered by date (NULL dates last) and then by a unique tie-break column.
Gaps are filled per customer (mean amount, most frequent plan) and 29
features are derived: whole-customer aggregates repeated on every record,
ordered window features, and row-wise arithmetic on both.

Execution plan
--------------
* Ordinary customers: one hash exchange on the customer key; the aggregate
  layer and the ordered layer share one sort (same partition and order spec),
  so the whole feature set costs one shuffle.
* Hot customers (see :mod:`lapsekit.operators.skew`): aggregates use
  ``groupBy`` with map-side partial aggregation and are broadcast back (one
  row per hot key, bounded).  The ordered features are computed over ordered
  chunks, so one customer's history is spread over many
  tasks: each customer-date group is cut into chunks at sampled tie values.
  Each chunk then receives a small carry (rows and spend before it, and the
  last few records before it) from a prefix over the chunk summaries, which
  hold one row per chunk.
Both paths use the same expressions and produce the same columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.functions import safe_divide, spend_level
from lapsekit.operators.skew import SkewSpec, sample_modulus, split_hot, spread


@dataclass(frozen=True)
class PanelSpec:
    """Column names and parameters of the feature derivation."""

    key: str = "customer_id"
    date: str = "date"
    tie: str = "row_id"
    amount: str = "transaction_amount"
    plan: str = "plan_type"
    issuing: str = "issuing_date"
    label: str = "churn"
    as_of: str = "2024-03-01"
    short_rows: int = 3
    long_rows: int = 6
    risk_threshold: float = 0.933333333333333
    level_width: float = 100.0
    level_top: int = 32
    premium: str = "Premium"
    standard: str = "Standard"
    basic: str = "Basic"


DEFAULT_SPEC = PanelSpec()
DEFAULT_SKEW = SkewSpec()

# Internal column names of the filled values.
AMT = "_amt"
PLAN = "_plan"


def _order(spec: PanelSpec) -> list[Column]:
    return [F.col(spec.date).asc_nulls_last(), F.col(spec.tie).asc()]


def panel_window(spec: PanelSpec, *extra_partition: str) -> Window:
    """Customer order: partition by the key, date ascending with NULLs last, then tie."""
    return Window.partitionBy(spec.key, *extra_partition).orderBy(*_order(spec))


def _ordering_struct(spec: PanelSpec) -> Column:
    return F.struct(F.col(spec.date).isNull(), F.col(spec.date), F.col(spec.tie))


def customer_aggregates(spec: PanelSpec, windowed: bool) -> dict[str, Column]:
    """Raw per-customer aggregates; the same expressions serve windows and ``groupBy``.

    Everything the features need from a customer's whole history is derived
    from these, so one aggregation pass (or one window layer) suffices.
    """
    amt, plan = F.col(spec.amount), F.col(spec.plan)
    # The distinct plan texts of one customer are a handful of values, so a set
    # serves both windows (which reject DISTINCT) and grouping (no extra phases).
    return {
        "_n_rows": F.count(F.lit(1)),
        "_known": F.count(amt),
        "_mean": F.avg(amt),
        "_var_pop": F.var_pop(amt),
        "_max": F.max(amt),
        "_min": F.min(amt),
        "_mode": F.mode(plan, True),
        "_plan_set": F.collect_set(plan),
        "_premium_raw": F.count(F.when(plan == spec.premium, 1)),
        "_standard_raw": F.count(F.when(plan == spec.standard, 1)),
        "_basic_raw": F.count(F.when(plan == spec.basic, 1)),
        "_null_plans": F.count(F.when(plan.isNull(), 1)),
        "_first_date": F.min(spec.date),
        "_last_date": F.max(spec.date),
        "_first_raw_plan": F.min_by(plan, _ordering_struct(spec)),
        "_last_raw_plan": F.max_by(plan, _ordering_struct(spec)),
    }


def customer_features(spec: PanelSpec) -> dict[str, Column]:
    """Whole-customer features from the raw aggregates (values of the filled columns)."""
    n, known = F.col("_n_rows"), F.col("_known")

    def ratio(raw: str, plan_value: str) -> Column:
        filled_hits = F.when(F.col("_mode") == plan_value, F.col("_null_plans")).otherwise(0)
        return (F.col(raw) + filled_hits) / n

    # Filling with the mean adds zero-deviation values: the sum of squares stays,
    # only the count grows from the known amounts to all rows.
    sample_sd = F.sqrt(F.col("_var_pop") * known / (n - 1))
    return {
        "first_transaction": F.col("_first_date"),
        "last_transaction_date": F.col("_last_date"),
        "days_since_last_txn": F.datediff(F.lit(spec.as_of).cast("date"), F.col("_last_date")),
        "total_transactions": F.when(known > 0, n).otherwise(F.lit(0)).cast("long"),
        "avg_transaction_amount": F.col("_mean"),
        "std_transaction_amount": F.when((known > 0) & (n >= 2), sample_sd).otherwise(F.lit(0.0)),
        "max_transaction": F.col("_max"),
        "min_transaction": F.col("_min"),
        "plan_switch_count": F.size("_plan_set").cast("int") - 1,
        "premium_ratio": ratio("_premium_raw", spec.premium),
        "standard_ratio": ratio("_standard_raw", spec.standard),
        "basic_ratio": ratio("_basic_raw", spec.basic),
        "first_plan": F.coalesce(F.col("_first_raw_plan"), F.col("_mode")),
        "last_plan": F.coalesce(F.col("_last_raw_plan"), F.col("_mode")),
        "n_rows": n.cast("long"),
    }


def _fill(spec: PanelSpec) -> dict[str, Column]:
    amt, plan = F.col(spec.amount), F.col(spec.plan)
    return {
        AMT: F.coalesce(amt, F.col("_mean")),
        PLAN: F.coalesce(plan, F.col("_mode")),
        "amount_filled": amt.isNull() & F.col("_mean").isNotNull(),
        "plan_filled": plan.isNull() & F.col("_mode").isNotNull(),
    }


def _ordered_plain(df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Ordered features when a customer's rows sit in one window partition."""
    w = panel_window(spec)
    return df.withColumns(
        {
            "seq": F.row_number().over(w).cast("long"),
            "_prev_amt": F.lag(AMT).over(w),
            "_prev_date": F.lag(spec.date).over(w),
            "_prev_plan": F.lag(PLAN).over(w),
            "_avg_short": F.avg(AMT).over(w.rowsBetween(1 - spec.short_rows, 0)),
            "_avg_long": F.avg(AMT).over(w.rowsBetween(1 - spec.long_rows, 0)),
            "_cum": F.sum(AMT).over(w.rowsBetween(Window.unboundedPreceding, 0)),
        }
    )


def _halo_mean(local_sum: str, local_cnt: str, halo: Column, rank: Column, width: int) -> Column:
    """Mean over the last ``width`` rows when the first rows of a segment reach into the halo."""
    need = F.greatest(F.lit(width) - rank, F.lit(0))
    part = F.slice(halo, F.greatest(F.size(halo) - need + 1, F.lit(1)), need)
    part_sum = F.aggregate(part, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    part_cnt = F.size(F.filter(part, lambda x: x.isNotNull()))
    return F.try_divide(F.coalesce(F.col(local_sum), F.lit(0.0)) + part_sum, F.col(local_cnt) + part_cnt)


def chunked(df: DataFrame, spec: PanelSpec, skew: SkewSpec, hot_total) -> DataFrame:
    """Add ``_sub``: cuts a customer-date group into ordered chunks of about ``chunk_rows``.

    Cut points are tie values of a hash-selected sample (``xxhash64`` of the tie
    column), so every recomputation gives the same chunks.  A chunk
    (key, date, _sub) is a contiguous run of the customer's order.
    """
    every = skew.oversample
    sampled = df.filter(F.pmod(F.xxhash64(spec.tie), F.lit(sample_modulus(skew, hot_total))) == 0)
    cuts = (
        sampled.groupBy(spec.key, spec.date)
        .agg(F.sort_array(F.collect_list(spec.tie)).alias("_sample"))
        .select(
            F.col(spec.key).alias("_ck"),
            F.col(spec.date).alias("_cd"),
            F.filter("_sample", lambda x, i: (i + 1) % every == 0).alias("_cuts"),
        )
        .filter(F.size("_cuts") > 0)
    )
    # One row per sampled customer-date group: bounded by ``max_samples``.
    on = (df[spec.key] == cuts["_ck"]) & df[spec.date].eqNullSafe(cuts["_cd"])
    joined = df.join(F.broadcast(cuts), on, "left")
    sub = F.coalesce(F.size(F.filter("_cuts", lambda c: c < F.col(spec.tie))), F.lit(0))
    return spread(joined.withColumn("_sub", sub).drop("_ck", "_cd", "_cuts"), hot_total, skew, spec.key, spec.date, "_sub")


def _ordered_segmented(df: DataFrame, spec: PanelSpec, skew: SkewSpec, hot_total) -> DataFrame:
    """Ordered features for customers whose history is spread over many chunks."""
    halo_rows = max(spec.long_rows, spec.short_rows, 2) - 1
    parts = chunked(df, spec, skew, hot_total)
    w = panel_window(spec, spec.date, "_sub")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = parts.withColumns(
        {
            "_r": F.row_number().over(w),
            "_n_local": F.count(F.lit(1)).over(whole),
            "_sum_local": F.sum(AMT).over(whole),
            "_lag_amt": F.lag(AMT).over(w),
            "_lag_date": F.lag(spec.date).over(w),
            "_lag_plan": F.lag(PLAN).over(w),
            "_s_short": F.sum(AMT).over(w.rowsBetween(1 - spec.short_rows, 0)),
            "_c_short": F.count(AMT).over(w.rowsBetween(1 - spec.short_rows, 0)),
            "_s_long": F.sum(AMT).over(w.rowsBetween(1 - spec.long_rows, 0)),
            "_c_long": F.count(AMT).over(w.rowsBetween(1 - spec.long_rows, 0)),
            "_cum_local": F.sum(AMT).over(w.rowsBetween(Window.unboundedPreceding, 0)),
        }
    )
    # One row per chunk with its size, spend and last few records.
    tail = F.struct(F.col("_r"), F.col(AMT).alias("amt"), F.col(spec.date).alias("date"), F.col(PLAN).alias("plan"))
    chunks = (
        local.filter(F.col("_r") > F.col("_n_local") - halo_rows)
        .groupBy(spec.key, spec.date, "_sub")
        .agg(
            F.max("_n_local").alias("_n"),
            F.max("_sum_local").alias("_s"),
            F.array_sort(F.collect_list(tail)).alias("_tail"),
        )
    )
    cw = Window.partitionBy(spec.key).orderBy(F.col(spec.date).asc_nulls_last(), F.col("_sub"))
    before = cw.rowsBetween(Window.unboundedPreceding, -1)
    recent = F.flatten(F.collect_list("_tail").over(cw.rowsBetween(-halo_rows, -1)))
    carry = chunks.select(
        F.col(spec.key).alias("_ck"),
        F.col(spec.date).alias("_cd"),
        F.col("_sub").alias("_cs"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("_s").over(before).alias("_sum_before"),
        F.slice(recent, F.greatest(F.size(recent) - halo_rows + 1, F.lit(1)), halo_rows).alias("_halo"),
    )
    on = (local[spec.key] == carry["_ck"]) & local[spec.date].eqNullSafe(carry["_cd"]) & (local["_sub"] == carry["_cs"])
    joined = local.join(carry, on).drop("_ck", "_cd", "_cs")
    halo = F.col("_halo")
    last = F.try_element_at(halo, F.lit(-1))
    first_in_chunk = F.col("_r") == 1
    halo_amt = F.transform(halo, lambda x: x["amt"])
    return joined.withColumns(
        {
            "seq": (F.col("_rows_before") + F.col("_r")).cast("long"),
            "_prev_amt": F.when(first_in_chunk, last["amt"]).otherwise(F.col("_lag_amt")),
            "_prev_date": F.when(first_in_chunk, last["date"]).otherwise(F.col("_lag_date")),
            "_prev_plan": F.when(first_in_chunk, last["plan"]).otherwise(F.col("_lag_plan")),
            "_avg_short": _halo_mean("_s_short", "_c_short", halo_amt, F.col("_r"), spec.short_rows),
            "_avg_long": _halo_mean("_s_long", "_c_long", halo_amt, F.col("_r"), spec.long_rows),
            "_cum": F.coalesce(F.col("_sum_before"), F.lit(0.0)) + F.col("_cum_local"),
        }
    )


def _row_features(spec: PanelSpec) -> dict[str, Column]:
    premium = F.lit(spec.premium)
    prev_premium = F.col("_prev_plan").eqNullSafe(premium)
    now_premium = F.col(PLAN).eqNullSafe(premium)
    inactive = F.coalesce(F.datediff(F.col(spec.date), F.col("_prev_date")), F.lit(0)) / F.lit(30.0)
    tenure = F.datediff(F.col(spec.date), F.col(spec.issuing))
    return {
        "prev_transaction": F.col("_prev_amt"),
        "transaction_trend": F.col(AMT) - F.col("_prev_amt"),
        "inactive_months": inactive,
        "days_since_prev": F.datediff(F.col(spec.date), F.col("_prev_date")),
        "transaction_amount_3m_avg": F.col("_avg_short"),
        "transaction_amount_6m_avg": F.col("_avg_long"),
        "is_downgraded": (prev_premium & ~now_premium).cast("int"),
        "is_upgraded": (now_premium & ~prev_premium).cast("int"),
        "cumulative_transaction": F.col("_cum"),
        "customer_tenure_days": tenure,
    }


def _derived(spec: PanelSpec) -> dict[str, Column]:
    return {
        "transaction_level": spend_level("cumulative_transaction", spec.level_width, spec.level_top),
        "transaction_gap": safe_divide("days_since_last_txn", "customer_tenure_days"),
        "spending_variability": safe_divide("std_transaction_amount", "avg_transaction_amount"),
        "loyalty_score": safe_divide(
            F.col("customer_tenure_days") * F.col("cumulative_transaction"), F.col("plan_switch_count") + 1
        ),
        "high_churn_risk": (F.col("inactive_months") > F.lit(spec.risk_threshold)).cast("int"),
        "transaction_trend_score": F.col("_avg_short") - F.col("_avg_long"),
    }


PANEL_COLUMNS = [
    "row_id",
    "customer_id",
    "date",
    "issuing_date",
    "churn",
    "raw_amount",
    "raw_plan",
    "transaction_amount",
    "amount_filled",
    "plan_type",
    "plan_filled",
    "seq",
    "n_rows",
    "prev_transaction",
    "transaction_trend",
    "inactive_months",
    "days_since_prev",
    "first_transaction",
    "last_transaction_date",
    "days_since_last_txn",
    "customer_tenure_days",
    "total_transactions",
    "avg_transaction_amount",
    "std_transaction_amount",
    "max_transaction",
    "min_transaction",
    "transaction_amount_3m_avg",
    "transaction_amount_6m_avg",
    "first_plan",
    "last_plan",
    "plan_switch_count",
    "premium_ratio",
    "standard_ratio",
    "basic_ratio",
    "is_downgraded",
    "is_upgraded",
    "cumulative_transaction",
    "transaction_level",
    "transaction_gap",
    "spending_variability",
    "loyalty_score",
    "high_churn_risk",
    "transaction_trend_score",
]


def _finish(df: DataFrame, spec: PanelSpec) -> DataFrame:
    df = df.withColumns(_row_features(spec)).withColumns(_derived(spec))
    renamed = df.withColumns(
        {"raw_amount": F.col(spec.amount), "raw_plan": F.col(spec.plan)}
    ).withColumns({"transaction_amount": F.col(AMT), "plan_type": F.col(PLAN)})
    mapping = {
        "row_id": spec.tie,
        "customer_id": spec.key,
        "date": spec.date,
        "issuing_date": spec.issuing,
        "churn": spec.label,
    }
    return renamed.select(*[F.col(mapping.get(c, c)).alias(c) for c in PANEL_COLUMNS])


def derive_panel(
    rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC, skew: SkewSpec = DEFAULT_SKEW
) -> DataFrame:
    """Fill gaps and derive every churn feature, one output row per input row.

    ``rows`` must hold the key, date, tie, amount, plan, issuing and label
    columns named in ``spec``; amounts must already be finite or NULL.  The
    result has the columns of ``PANEL_COLUMNS``.  Results do not depend on the
    input order or partitioning.
    """
    needed = [spec.tie, spec.key, spec.date, spec.amount, spec.plan, spec.issuing, spec.label]
    rows = rows.select(*needed)
    split = split_hot(rows, spec.key, skew)
    ordinary, hot = split.ordinary, split.hot

    whole = panel_window(spec).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    agg = customer_aggregates(spec, windowed=True)
    plain = ordinary.withColumns({k: v.over(whole) for k, v in agg.items()})
    plain = plain.withColumns(customer_features(spec)).withColumns(_fill(spec))
    result = _finish(_ordered_plain(plain, spec), spec)
    if hot is None:
        return result

    stats = hot.groupBy(spec.key).agg(*[v.alias(k) for k, v in customer_aggregates(spec, windowed=False).items()])
    stats = stats.withColumns(customer_features(spec))
    # At most ``max_hot_keys`` rows: the hot-key bound makes this broadcast safe.
    filled = hot.join(F.broadcast(stats), spec.key).withColumns(_fill(spec))
    hot_result = _finish(_ordered_segmented(filled, spec, skew, split.hot_total), spec)
    return result.unionByName(hot_result)


def customer_profile(rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per customer with its whole-history aggregates (map-side combined)."""
    agg = customer_aggregates(spec, windowed=False)
    stats = rows.groupBy(spec.key).agg(*[v.alias(k) for k, v in agg.items()])
    feats = customer_features(spec)
    return stats.select(F.col(spec.key).alias("customer_id"), *[v.alias(k) for k, v in feats.items()])

"""Input drift of the churn model: how each predictor's quartile bins fill month by month.

The training rows' quartile profile (see :mod:`lapsekit.operators.explain`)
fixes the bins and their expected shares.  Each month's records are binned
the same way and compared with the population stability index,
``sum over bins of (share - expected) * ln(share / expected)``, with a small
floor on both shares so empty bins stay finite.  Records are binned and counted
where they are read; only counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsekit.operators.explain import bin_numbers
from lapsekit.schemas import PREDICTORS

SHARE_FLOOR = 1e-6


def profile_edges(profile: DataFrame) -> DataFrame:
    """(feature, edges) recovered from a profile's bin bounds."""
    bounds = profile.select("feature", F.explode(F.array("lower", "upper")).alias("e")).filter(F.col("e").isNotNull())
    return bounds.groupBy("feature").agg(F.array_sort(F.collect_set("e")).alias("edges"))


def bin_shares(rows: DataFrame, profile: DataFrame, period: str = "month", features: list[str] = PREDICTORS) -> DataFrame:
    """(period, feature, bin, rows, share): how the records of each period fill the profile's bins."""
    # One row per predictor: bounded.
    edges = {r["feature"]: r["edges"] for r in profile_edges(profile).collect() if r["feature"] in features}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            periods = batch[period].dictionary_encode(null_encoding="encode")
            own = periods.indices.to_numpy()
            for f, limits in edges.items():
                cells, n = np.unique(own.astype(np.int64) * (len(limits) + 1) + bin_numbers(batch[f], limits), return_counts=True)
                place, bins = np.divmod(cells, len(limits) + 1)
                found = {period: periods.dictionary.take(pa.array(place)), "feature": [f] * len(n), "bin": bins.astype(np.int32), "rows": n}
                yield pa.RecordBatch.from_pydict(found)

    schema = T.StructType([rows.schema[period], *T.StructType.fromDDL("feature string, bin int, rows long")])
    counted = rows.select(period, *[F.col(c).cast("double") for c in edges]).mapInArrow(count, schema)
    counts = counted.groupBy(period, "feature", "bin").agg(F.sum("rows").alias("rows"))
    totals = counts.groupBy(period, "feature").agg(F.sum("rows").alias("_n"))
    return counts.join(totals, [period, "feature"]).select(
        period, "feature", "bin", "rows", (F.col("rows") / F.col("_n")).alias("share")
    )


def stability_index(shares: DataFrame, profile: DataFrame, period: str = "month") -> DataFrame:
    """(period, feature, rows, psi): population stability index against the training shares."""
    # Bins that held no training row count too: rows there are the strongest drift.
    expected = (
        profile.select("feature", "bin", F.col("freq").alias("expected"))
        .unionByName(shares.select("feature", "bin", F.lit(0.0).alias("expected")).distinct())
        .groupBy("feature", "bin").agg(F.max("expected").alias("expected"))
    )
    cells = shares.groupBy(period, "feature").agg(F.sum("rows").alias("rows")).join(
        F.broadcast(expected), "feature"
    )
    full = cells.join(shares.select(period, "feature", "bin", "share"), [period, "feature", "bin"], "left")
    p = F.greatest(F.coalesce(F.col("share"), F.lit(0.0)), F.lit(SHARE_FLOOR))
    q = F.greatest(F.col("expected"), F.lit(SHARE_FLOOR))
    term = (p - q) * F.log(p / q)
    return full.groupBy(period, "feature").agg(F.first("rows").alias("rows"), F.sum(term).alias("psi"))

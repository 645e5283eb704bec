"""Hot-key detection for per-customer work.

One customer (a corporate account, a test account, a bot) can hold a large
share of all records.  Work that must see a customer's rows in order would put
all of them in one task.  The helpers here find such keys with a map-side
pre-aggregated count and return them as a table whose size has a proven bound,
so it can be broadcast safely; when no key is hot, the split path is skipped altogether.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class SkewSpec:
    """How per-customer work treats very large customers.

    ``min_hot_rows``: a customer with more rows than this is handled by the
    split path (the default is what one task windows comfortably in memory).  The effective threshold is ``max(min_hot_rows, total_rows /
    max_hot_keys)``, so at most ``max_hot_keys`` customers can ever be hot:
    that is the size bound of the broadcast key table.
    ``chunk_rows``: target size of the ordered chunks a hot customer's history
    is cut into; ``oversample`` sampled rows back each cut point and
    ``max_samples`` bounds the sample (and so the cut-point table).
    ``task_rows``: about how many rows one task sorts at most, unless one customer or chunk has more.
    ``None`` for ``min_hot_rows`` turns the split off.
    """

    min_hot_rows: int | None = 1_000_000
    max_hot_keys: int = 100_000
    chunk_rows: int = 1_000_000
    oversample: int = 8
    max_samples: int = 2_000_000
    task_rows: int = 500_000


NO_SPLIT = SkewSpec(min_hot_rows=None)


def hot_counts(rows: DataFrame, key: str, spec: SkewSpec) -> tuple[int, list[tuple]]:
    """The number of all rows, and (key, rows) of the keys above the effective hot threshold: at most ``max_hot_keys`` pairs.

    One map-side combined count per key gives the total and the largest
    count; only when the largest count crosses the threshold does a second
    job collect the keys above it.  Only bounded results reach the driver.
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    summary = counts.agg(F.sum("_rows").alias("total"), F.max("_rows").alias("top")).first()
    if not summary["total"]:
        return 0, []
    threshold = max(spec.min_hot_rows, math.ceil(summary["total"] / spec.max_hot_keys))
    if summary["top"] <= threshold:
        return summary["total"], []
    return summary["total"], [(r[key], r["_rows"]) for r in counts.filter(F.col("_rows") > threshold).collect()]


def spread(rows: DataFrame, total: int, spec: SkewSpec, *keys: str) -> DataFrame:
    """``rows`` by ``keys`` over more partitions than the session's, where a task would get more than ``task_rows`` of them."""
    parts = math.ceil(total / spec.task_rows)
    return rows.repartition(parts, *keys) if parts > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else rows


@dataclass
class HotSplit:
    """Rows of ordinary keys, rows of hot keys (None when no key is hot), and the hot rows' total."""

    ordinary: DataFrame
    hot: DataFrame | None
    hot_total: int = 0


def split_hot(rows: DataFrame, key: str, spec: SkewSpec) -> HotSplit:
    """Split rows by key heat.  The hot-key table is broadcast; its size is bounded by construction."""
    if spec.min_hot_rows is None:
        return HotSplit(rows, None)
    total, hot = hot_counts(rows, key, spec)
    if not hot:
        return HotSplit(spread(rows, total, spec, key), None)
    key_type = rows.schema[key].dataType
    keys = rows.sparkSession.createDataFrame([(k,) for k, _ in hot], T.StructType([T.StructField(key, key_type)]))
    table = F.broadcast(keys)
    hot_total = sum(n for _, n in hot)
    ordinary = spread(rows.join(table, key, "left_anti"), total - hot_total, spec, key)
    return HotSplit(ordinary, rows.join(table, key, "left_semi"), hot_total)


def sample_modulus(spec: SkewSpec, hot_total: int) -> int:
    """Keep one row in M for cut points: ``oversample`` per chunk, never above ``max_samples``."""
    per_chunk = max(1, spec.chunk_rows // spec.oversample)
    return max(per_chunk, math.ceil(hot_total / spec.max_samples))

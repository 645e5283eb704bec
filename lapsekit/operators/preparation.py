"""Model preparation: text coding, mean fill, seeded splits, scaling and sampling.

Global positions (the rank of a text among all texts, the first m rows of a
seeded order) are computed with :func:`ordered_index`: one distributed sort,
then each sorted partition is offset by the sizes of the partitions before
it.  No step moves data-sized input into one partition or to the driver;
what reaches the driver is one row of column statistics at most.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.functions import finite_or_null, md5_rank_key
from lapsekit.schemas import LABEL, PREDICTORS, TEXT_PREDICTORS
from lapsekit.session import checkpoint_root, stored

_PART_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def ordered_index(df: DataFrame, order: list[Column | str], name: str = "_index") -> DataFrame:
    """``df`` with a 0-based, gap-free position in the given order (ties broken by the order given).

    The sorted rows are checkpointed to the shared checkpoint folder, so the
    positions are fixed once computed, whatever is recomputed later.
    """
    checkpoint_root(df.sparkSession)
    ranked = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_mid"), _PART_BITS)
    sizes = ranked.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    # One row per sorted partition: bounded by the partition count, so broadcast.
    offsets = sizes.select("_p", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    joined = ranked.join(F.broadcast(offsets), part == F.col("_p"))
    position = F.col("_off") + F.col("_mid") - F.shiftleft(F.col("_p"), _PART_BITS)
    return joined.select(*df.columns, position.cast("long").alias(name))


def running_totals(df: DataFrame, order: list[str], totals: dict[str, str]) -> DataFrame:
    """``df`` with sums over all rows before each one in the given order; ``totals`` maps summed columns to new names.

    One distributed sort; each sorted partition adds up its own rows and starts
    where the partitions before it end.
    """
    checkpoint_root(df.sparkSession)
    placed = df.orderBy(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    sizes = placed.groupBy(F.col("_part").alias("_p")).agg(*[F.sum(c).alias(f"_n_{c}") for c in totals])
    before = (Window.unboundedPreceding, -1)
    parts, rows = Window.orderBy("_p").rowsBetween(*before), Window.partitionBy("_part").orderBy(*order).rowsBetween(*before)
    # One row per sorted partition: bounded by the partition count, so broadcast.
    offsets = sizes.select("_p", *[F.coalesce(F.sum(f"_n_{c}").over(parts), F.lit(0)).alias(f"_off_{c}") for c in totals])
    within = placed.withColumns({f"_in_{c}": F.coalesce(F.sum(c).over(rows), F.lit(0)) for c in totals})
    return within.join(F.broadcast(offsets), F.col("_part") == F.col("_p")).select(
        *df.columns, *[(F.col(f"_off_{c}") + F.col(f"_in_{c}")).alias(name) for c, name in totals.items()]
    )


# ---------------------------------------------------------------- text coding

BROADCAST_ENTRIES = 10_000  # dictionaries up to this size go to every task whole


def fit_dictionaries(df: DataFrame, columns: list[str] = TEXT_PREDICTORS) -> DataFrame:
    """(column, value, code): distinct non-NULL texts coded 0..k-1 in code-point order.

    The NULL code of a column is its k, and the code for a text never seen
    is k + 1 (see :func:`apply_dictionaries`).
    """
    parts = []
    for c in columns:
        values = df.select(F.col(c).cast("string").alias("value")).filter(F.col("value").isNotNull()).distinct()
        coded = ordered_index(values, [F.col("value")], "code")
        parts.append(coded.select(F.lit(c).alias("column"), "value", F.col("code").cast("int")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def apply_dictionaries(df: DataFrame, dictionaries: DataFrame, columns: list[str] = TEXT_PREDICTORS) -> DataFrame:
    """Replace each text column by ``<column>_code`` (NULL -> k, unseen text -> k + 1)."""
    out = df
    for c in columns:
        entries = dictionaries.filter(F.col("column") == c)
        k = entries.count()
        lookup = entries.select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_code_{c}"))
        # A large dictionary (one entry per customer) is hashed in parts, so the rows stream past it
        # unsorted and a customer with very many rows needs no more memory than any other.
        lookup = F.broadcast(lookup) if k <= BROADCAST_ENTRIES else lookup.hint("shuffle_hash")
        out = out.join(lookup, out[c] == lookup[f"_v_{c}"], "left")
        code = F.when(F.col(c).isNull(), k).otherwise(F.coalesce(F.col(f"_code_{c}"), F.lit(k + 1)))
        out = out.withColumn(f"{c}_code", code.cast("int")).drop(f"_v_{c}", f"_code_{c}")
    return out


# ------------------------------------------------------------------ mean fill


def fit_means(df: DataFrame, columns: list[str]) -> dict[str, float]:
    """Mean of each column's finite values; an error names any column without one."""
    row = df.agg(*[F.avg(finite_or_null(F.col(c).cast("double"))).alias(c) for c in columns]).first()
    empty = [c for c in columns if row[c] is None]
    if empty:
        raise ValueError(f"no finite value to fill from in column(s): {', '.join(empty)}")
    return {c: float(row[c]) for c in columns}


def apply_means(df: DataFrame, means: dict[str, float]) -> DataFrame:
    """Every listed column as double, with NULL, NaN and infinite values replaced by its mean."""
    return df.withColumns({c: F.coalesce(finite_or_null(F.col(c).cast("double")), F.lit(m)) for c, m in means.items()})


def means_table(spark, means: dict[str, float]) -> DataFrame:
    return spark.createDataFrame(list(means.items()), "column string, mean double")


# --------------------------------------------------------------------- splits


def hold_out(df: DataFrame, key: str, fraction: float = 0.2, seed: int = 42) -> Column:
    """Condition met by the ceil(fraction * n) rows of ``df`` with the smallest md5('<seed>:<key>').

    Counts per hash prefix (at most 65,536) tell in which prefix the last of
    these rows lies, and only the keys of that prefix are ranked.  All other rows need no
    more than a comparison, so the condition costs no shuffle of whole rows.
    ``key`` should be unique; rows that share a key fall on the same side.
    """
    place = F.struct(md5_rank_key(seed, key).alias("hash"), F.col(key).alias("key"))
    places = df.select(place.alias("place"))
    prefix = F.substring("place.hash", 1, 4)
    counts = places.groupBy(prefix.alias("prefix")).agg(F.count(F.lit(1)).alias("n")).orderBy("prefix").collect()
    left = math.ceil(sum(r["n"] for r in counts) * fraction)
    if left == 0:
        return F.lit(False)
    for row in counts:
        if row["n"] >= left:
            break
        left -= row["n"]
    last = ordered_index(places.filter(prefix == row["prefix"]), ["place"]).filter(F.col("_index") == left - 1).first()["place"]
    return place <= F.struct(F.lit(last["hash"]).alias("hash"), F.lit(last["key"]).cast(df.schema[key].dataType).alias("key"))


def train_test_split(labelled: DataFrame, fraction: float = 0.2, seed: int = 42, tie: str = "row_id") -> DataFrame:
    """Exact-size seeded hold-out: the test rows have the smallest md5('<seed>:<row_id>')."""
    return labelled.withColumn("is_test", hold_out(labelled, tie, fraction, seed))


def customer_group_split(
    labelled: DataFrame, fraction: float = 0.2, seed: int = 42, key: str = "customer_id"
) -> DataFrame:
    """Seeded split by customer: ceil(fraction * m) customers with the smallest md5('<seed>:<key>')."""
    test_customer = hold_out(labelled.select(key).distinct(), key, fraction, seed)
    return labelled.filter(F.col(key).isNotNull()).withColumn("is_test", test_customer)


def sample_instances(candidates: DataFrame, n: int = 1, seed: int = 42, tie: str = "row_id") -> DataFrame:
    """The n candidates with the smallest md5('<seed>:pick:<row_id>'), ranked from 1.

    ``orderBy().limit()`` plans as a per-partition top-n followed by one merge.
    """
    key = md5_rank_key(seed, F.lit("pick"), tie)
    top = candidates.withColumn("_key", key).orderBy("_key", tie).limit(n)
    return top.withColumn("pick_rank", F.row_number().over(Window.orderBy("_key", tie)).cast("int")).drop("_key")


# -------------------------------------------------------------------- scaling


def fit_scaler(train: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    """Training mean and population deviation per column (a deviation of 0 scales by 1)."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = train.agg(*aggs).first()
    stats = {}
    for c in columns:
        sd = row[f"s_{c}"] or 0.0
        stats[c] = (float(row[f"m_{c}"]), float(sd) if sd != 0 and not math.isnan(sd) else 1.0)
    return stats


def apply_scaler(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    return df.withColumns({c: (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in stats.items()})


def scaler_table(spark, stats: dict[str, tuple[float, float]]) -> DataFrame:
    return spark.createDataFrame([(c, m, s) for c, (m, s) in stats.items()], "column string, mean double, std double")


# --------------------------------------------------------- the whole recipe


@dataclass
class Prepared:
    """Model-ready rows and the fitted state that produced them."""

    rows: DataFrame  # row_id, 14 predictors as double, label as double
    dictionaries: DataFrame
    means: dict[str, float]


def encode_and_fill(features: DataFrame, predictors: list[str] = PREDICTORS, label: str = LABEL) -> Prepared:
    """Code the text predictors and fill every predictor with its mean over all rows.

    The coded rows are stored once, so whatever reads them later, and however
    often, neither looks up texts nor shuffles rows again.
    """
    dictionaries = stored(fit_dictionaries(features), "dictionaries")
    coded = apply_dictionaries(features, dictionaries)
    numeric = coded.select(
        "row_id",
        *[F.col(f"{c}_code").alias(c) if c in TEXT_PREDICTORS else F.col(c) for c in predictors],
        F.col(label).cast("double").alias(label),
    )
    numeric = stored(numeric, "coded")
    means = fit_means(numeric, predictors)
    return Prepared(apply_means(numeric, means), dictionaries, means)


def prepare_for_scoring(features: DataFrame, dictionaries: DataFrame, means: dict[str, float], label: str = LABEL) -> DataFrame:
    """Apply stored dictionaries and fill means to new feature rows."""
    coded = apply_dictionaries(features, dictionaries)
    numeric = coded.select(
        "row_id",
        *[F.col(f"{c}_code").alias(c) if c in TEXT_PREDICTORS else F.col(c) for c in PREDICTORS],
        F.col(label).cast("double").alias(label),
    )
    return apply_means(numeric, means)

"""Turn the raw transaction feed into one curated table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.functions import finite_or_null
from lapsekit.session import scratch_path
from lapsekit.sources.tables import plan_catalog, raw_feed, table_path

# All characters that Unicode counts as white space, and the four ASCII separators.
WHITE_SPACE = "".join(map(chr, [*range(9, 14), *range(28, 33), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
RECORD = ["customer_id", "date", "transaction_amount", "plan_type", "issuing_date", "churn"]


def tidy_text(text: str) -> Column:
    """The text without surrounding white space of any kind."""
    return F.btrim(F.col(text), F.lit(WHITE_SPACE))


def tidy_records(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Records with trimmed customer ids, catalogue plan names and finite amounts.

    A plan that isn't in the catalogue exactly takes the name it equals but for
    case and surrounding space, the smallest if there are several, else null.
    """
    loosely = F.lower(tidy_text("plan_type"))
    # The catalogue is small and doesn't grow.
    names = F.broadcast(catalog.select(F.col("plan_type").alias("_exact")).distinct())
    similar = F.broadcast(catalog.groupBy(loosely.alias("_key")).agg(F.min("plan_type").alias("_similar")))
    joined = records.join(names, F.col("plan_type") == F.col("_exact"), "left").join(similar, loosely == F.col("_key"), "left")
    return joined.withColumns(
        {"customer_id": tidy_text("customer_id"), "plan_type": F.coalesce("_exact", "_similar"), "transaction_amount": finite_or_null("transaction_amount")}
    ).select(*records.columns)


def merge_copies(records: DataFrame) -> DataFrame:
    """One row of each group of equal records, the one with the smallest row id, and the size of the group in ``copies``."""
    kept = F.min(F.struct("row_id", "source_file", "loaded_at")).alias("kept")
    return records.groupBy(*RECORD).agg(kept, F.count(F.lit(1)).alias("copies")).select(
        "kept.row_id", *RECORD, "kept.source_file", "kept.loaded_at", "copies"
    )


def curated_feed_build(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the curated feed to ``output_dir`` as a transaction table, and records without a customer id to ``quarantine`` beside it.

    ``output_dir`` can serve as the data folder of every job that reads transactions.
    Curating a curated feed changes nothing but ``copies``.
    """
    output_dir = output_dir or scratch_path(spark, "curated")
    tidy = tidy_records(raw_feed(spark, data_dir), plan_catalog(spark, data_dir))
    nameless = F.coalesce(F.col("customer_id"), F.lit("")) == ""
    tidy.filter(nameless).write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    path = table_path(output_dir, "account_txns")
    merge_copies(tidy.filter(~nameless)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_TRIMMED = "trim({}, '" + WHITE_SPACE + "')"
# DuckDB reference SQL over the account_txns and plan_catalog views.
CURATED_FEED_BUILD_SQL = f"""
WITH t AS (
  SELECT row_id, {_TRIMMED.format('customer_id')} AS customer_id, date,
         CASE WHEN isnan(transaction_amount) OR isinf(transaction_amount) THEN NULL ELSE transaction_amount END AS transaction_amount,
         coalesce((SELECT min(p.plan_type) FROM plan_catalog p WHERE p.plan_type = a.plan_type),
                  (SELECT min(p.plan_type) FROM plan_catalog p
                   WHERE lower({_TRIMMED.format('p.plan_type')}) = lower({_TRIMMED.format('a.plan_type')}))) AS plan_type,
         issuing_date, churn, source_file, loaded_at
  FROM account_txns a)
SELECT * FROM (
  SELECT *, count(*) OVER w AS copies FROM t WHERE customer_id <> ''
  WINDOW w AS (PARTITION BY customer_id, date, transaction_amount, plan_type, issuing_date, churn)
  QUALIFY row_number() OVER (PARTITION BY customer_id, date, transaction_amount, plan_type, issuing_date, churn ORDER BY row_id) = 1)"""

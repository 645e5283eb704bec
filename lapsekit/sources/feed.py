"""The transaction feed: typed reads of the record table and its clean-up on read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.functions import finite_or_null
from lapsekit.schemas import ACCOUNT_TXNS, EXPLAIN_REQUESTS, MODEL_SCORES, MODEL_TERMS, PLAN_CATALOG, TXN_CSV_LINES


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_account_txns(spark: SparkSession, path: str) -> DataFrame:
    """Transaction records, read with an explicit schema (no inference)."""
    return _read(spark, path, ACCOUNT_TXNS)


def read_txn_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Physical lines of delivered CSV files."""
    return _read(spark, path, TXN_CSV_LINES)


def read_model_scores(spark: SparkSession, path: str) -> DataFrame:
    """Stored churn-model scores."""
    return _read(spark, path, MODEL_SCORES)


def read_explain_requests(spark: SparkSession, path: str) -> DataFrame:
    """Requests to explain single scored records."""
    return _read(spark, path, EXPLAIN_REQUESTS)


def read_plan_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The catalogue of sold plans (small, fixed size)."""
    return _read(spark, path, PLAN_CATALOG)


def read_model_terms(spark: SparkSession, path: str) -> DataFrame:
    """The one-split terms of exported churn models (small, fixed size)."""
    return _read(spark, path, MODEL_TERMS)


def nonfinite_to_null(df: DataFrame, *columns: str) -> DataFrame:
    """Replace NaN and +-infinity by NULL in the given double columns."""
    return df.withColumns({c: finite_or_null(c) for c in columns})


def require_not_null(df: DataFrame, column: str) -> DataFrame:
    """Fail the job, naming ``column``, as soon as a NULL value in it is read.

    The check is a lazy ``raise_error`` expression, so it costs no extra pass.
    """
    guarded = F.when(
        F.col(column).isNull(),
        F.raise_error(F.lit(f"column '{column}' holds a NULL value; every record needs one")),
    ).otherwise(F.col(column))
    return df.withColumn(column, guarded)


def clean_feed(df: DataFrame, key: str = "customer_id", amount: str = "transaction_amount") -> DataFrame:
    """Feed as the feature jobs expect it: non-finite amounts NULL, keys guaranteed."""
    return require_not_null(nonfinite_to_null(df, amount), key)

"""Layout of a data folder: one Parquet table per name, ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsekit.sources.feed import (
    clean_feed,
    read_account_txns,
    read_explain_requests,
    read_model_scores,
    read_model_terms,
    read_plan_catalog,
    read_txn_csv_lines,
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction feed, cleaned on read (finite amounts, non-null keys)."""
    return clean_feed(read_account_txns(spark, table_path(data_dir, "account_txns")))


def raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction feed exactly as stored."""
    return read_account_txns(spark, table_path(data_dir, "account_txns"))


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_txn_csv_lines(spark, table_path(data_dir, "txn_csv_lines"))


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_model_scores(spark, table_path(data_dir, "model_scores"))


def explain_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_explain_requests(spark, table_path(data_dir, "explain_requests"))


def plan_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_plan_catalog(spark, table_path(data_dir, "plan_catalog"))


def model_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_model_terms(spark, table_path(data_dir, "model_terms"))

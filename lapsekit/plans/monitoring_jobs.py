"""Monitoring jobs for the churn model's inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.operators import explain as X
from lapsekit.operators import monitoring as MON
from lapsekit.plans.feature_jobs import churn_feature_build
from lapsekit.plans.prep_jobs import split_rows
from lapsekit.session import stored
from lapsekit.sources.tables import feed


def monthly_input_shares(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(bin shares per month, training profile) for the prepared predictors of every dated record."""
    split, prep = split_rows(churn_feature_build(spark, data_dir))
    profile = stored(X.quartile_profile(split.filter(~F.col("is_test"))), "profile")
    months = feed(spark, data_dir).filter(F.col("date").isNotNull()).select("row_id", F.trunc("date", "month").alias("month"))
    dated = prep.rows.join(months, "row_id")
    return MON.bin_shares(dated, profile), profile


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month and predictor: records and the stability index against the training profile."""
    shares, profile = monthly_input_shares(spark, data_dir)
    return MON.stability_index(shares, profile)

"""Forecast churn from the records before a date, and weigh what a churn model relies on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.functions import md5_rank_key, order_key
from lapsekit.operators import metrics as M
from lapsekit.operators import models
from lapsekit.operators import preparation as P
from lapsekit.operators.panel import PanelSpec, derive_panel
from lapsekit.plans import model_jobs
from lapsekit.plans.feature_jobs import model_columns
from lapsekit.schemas import LABEL, PREDICTORS
from lapsekit.session import scratch_path
from lapsekit.sources.tables import feed

# A customer has one row here, so its id can't tell anything about another row.
FORECAST_PREDICTORS = [c for c in PREDICTORS if c != "customer_id"]


def customers_before(records: DataFrame, as_of: str) -> DataFrame:
    """Each customer's newest record before ``as_of`` with its features, and the customer's latest known label.

    Features come from earlier records alone, as of that date; only the label
    looks at later ones.
    """
    past = records.filter(F.col("date") < F.lit(as_of).cast("date"))
    newest = derive_panel(past, PanelSpec(as_of=as_of)).filter(F.col("seq") == F.col("n_rows"))
    labels = records.filter(F.col(LABEL).isNotNull()).groupBy("customer_id").agg(F.max_by(LABEL, order_key()).alias(LABEL))
    return model_columns(newest).drop(LABEL).join(labels, "customer_id", "left")


def forecast(spark: SparkSession, records: DataFrame, run_path: str, as_of: str = "2024-01-01", fraction: float = 0.2, seed: int = 42, **params) -> DataFrame:
    """Fit on four fifths of the labelled customers and forecast every one.

    Below ``run_path`` lie the customers' ``features``, the preparation state
    (``dictionaries``, ``means``), the ``model``, the ``forecast`` and its
    ``report`` on the customers held out.
    """
    customers_before(records, as_of).write.mode("overwrite").parquet(f"{run_path}/features")
    customers = spark.read.parquet(f"{run_path}/features")
    P.fit_dictionaries(customers, ["plan_type"]).write.mode("overwrite").parquet(f"{run_path}/dictionaries")
    coded = P.apply_dictionaries(customers, spark.read.parquet(f"{run_path}/dictionaries"), ["plan_type"])
    numeric = coded.drop("plan_type").withColumnRenamed("plan_type_code", "plan_type")
    means = P.fit_means(numeric, FORECAST_PREDICTORS)
    P.means_table(spark, means).write.mode("overwrite").parquet(f"{run_path}/means")

    labelled = F.col(LABEL).isNotNull()
    held_out = P.hold_out(customers.filter(labelled).select("customer_id"), "customer_id", fraction, seed)
    rows = P.apply_means(numeric, means).withColumn("is_test", F.when(labelled, held_out))
    model = models.fit(rows.filter(~F.col("is_test")), predictors=FORECAST_PREDICTORS, seed=seed, **params)
    models.save(model, f"{run_path}/model")
    models.score(model, rows, keep=["customer_id", LABEL, "is_test"]).select(
        "customer_id", F.col(LABEL).alias("label"), "is_test", "churn_probability", F.col("prediction").cast("int").alias("prediction")
    ).write.mode("overwrite").parquet(f"{run_path}/forecast")
    scores = spark.read.parquet(f"{run_path}/forecast")
    counts = M.confusion_counts(scores.filter("is_test").withColumn("as_of", F.lit(as_of)), ["as_of"])
    M.accuracy_table(counts, ["as_of"]).join(M.f1_table(counts, ["as_of"]), "as_of").write.mode("overwrite").json(f"{run_path}/report")
    return scores


def churn_forecast(spark: SparkSession, data_dir: str, run_path: str | None = None) -> DataFrame:
    """Which customers churn in January and February 2024, from records before 2024 only."""
    return forecast(spark, feed(spark, data_dir), run_path or scratch_path(spark, "forecast"))


def with_shuffled_columns(rows: DataFrame, features: list[str], seed: int) -> DataFrame:
    """Every row once as it is (``feature`` null) and once per feature with that column shuffled among all rows.

    Rows stand in order of their id, and each column's values in a seeded random
    order; equal positions are paired.  So each value appears as often as before.
    """
    placed = P.ordered_index(rows.select("row_id", *features, LABEL), ["row_id"], "_place")
    values = placed.select("row_id", *[F.col(f).cast("double") for f in features]).unpivot(["row_id"], features, "feature", "_value")
    mixed = P.ordered_index(values, [F.col("feature"), md5_rank_key(seed, "feature", "row_id"), F.col("row_id")], "_at")
    count = placed.count()
    taken = mixed.select("feature", "_value", F.pmod("_at", F.lit(max(1, count))).alias("_place"))  # every feature has as many values as there are rows
    swapped = placed.join(taken, "_place").withColumns({f: F.when(F.col("feature") == f, F.col("_value")).otherwise(F.col(f)) for f in features})
    return placed.withColumn("feature", F.lit(None).cast("string")).drop("_place").unionByName(swapped.drop("_place", "_value"))


def importance(model, rows: DataFrame, features: list[str] = PREDICTORS, seed: int = 42) -> DataFrame:
    """By how much the F1 of churners falls when one predictor is shuffled, per predictor."""
    scored = models.score(model, with_shuffled_columns(rows, features, seed), keep=["feature", LABEL])
    f1 = M.f1_table(M.confusion_counts(scored, ["feature"], label=LABEL), ["feature"]).checkpoint()  # a row a predictor
    baseline = f1.filter(F.col("feature").isNull()).select(F.col("f1_score").alias("baseline_f1"))
    return f1.filter(F.col("feature").isNotNull()).join(F.broadcast(baseline)).select(
        "feature", "baseline_f1", F.col("f1_score").alias("shuffled_f1"), (F.col("baseline_f1") - F.col("f1_score")).alias("importance")
    )


def permutation_importance(spark: SparkSession, data_dir: str, run_path: str | None = None) -> DataFrame:
    """Train the default churn model and weigh its fourteen predictors on the rows held out."""
    run = model_jobs.train(spark, model_jobs.feature_rows(spark, data_dir), run_path or scratch_path(spark, "training"))
    return importance(run.model, run.test_rows)

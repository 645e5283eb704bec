"""Who stays, and whom to call: survival curves and a worklist of customers at risk."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsekit.functions import order_key
from lapsekit.operators import explain as X
from lapsekit.operators import preparation as P
from lapsekit.operators.panel import customer_profile
from lapsekit.plans.feature_jobs import churn_feature_build
from lapsekit.plans.panel_queries import PANEL_SQL, transaction_amount_6m_avg
from lapsekit.schemas import LABEL, PREDICTORS
from lapsekit.session import scratch_path
from lapsekit.sources.tables import feed, model_terms


def survival_curve(records: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of customers left after each month, by first plan.

    A customer whose latest known label is 1 churned with its last record; all
    others count as long as they were seen.
    """
    left = records.groupBy("customer_id").agg(F.max_by(LABEL, F.when(F.col(LABEL).isNotNull(), order_key())).alias("_left"))
    seen = customer_profile(records).filter(F.col("first_transaction").isNotNull()).join(left, "customer_id")
    length = F.floor(F.datediff("last_transaction_date", "first_transaction") / 30).cast("int")
    # At most one row per plan and length from here on.
    ends = seen.groupBy("first_plan", length.alias("length")).agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("_left") == 1, 1)).alias("gone"))
    plan = Window.partitionBy("first_plan")
    at_risk = F.sum("n").over(plan.orderBy("length").rowsBetween(0, Window.unboundedFollowing))
    since = F.coalesce(F.lag("length").over(plan.orderBy("length")) + 1, F.lit(0))
    months = ends.withColumns({"at_risk": at_risk, "_since": since}).withColumn("month", F.explode(F.sequence("_since", "length")))
    churned = F.when(F.col("month") == F.col("length"), F.col("gone")).otherwise(0)
    survival = F.product(1 - F.col("churned") / F.col("at_risk")).over(plan.orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    return months.withColumn("churned", churned).select("first_plan", "month", "at_risk", "churned", survival.alias("survival"))


def customer_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival of the transaction feed's customers by starting plan."""
    return survival_curve(feed(spark, data_dir))


def current_customers(records: DataFrame) -> DataFrame:
    """Customers that haven't left, each with its last dated record: ``customer_id`` and ``row_id``."""
    dated = F.when(F.col("date").isNotNull(), F.struct("date", "row_id"))
    latest = records.groupBy("customer_id").agg(F.max_by(LABEL, F.when(F.col(LABEL).isNotNull(), order_key())).alias("_left"), F.max(dated).alias("_last"))
    return latest.filter(F.col("_last").isNotNull() & ~F.col("_left").eqNullSafe(1)).select("customer_id", "_last.row_id")


def risk_by_model(rows: DataFrame, models: dict[str, X.TermModel]) -> DataFrame:
    """``row_id``, ``model_name``, ``churn_probability`` and what each used predictor's terms add up to, in ``sums``."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch[PREDICTORS].to_numpy(dtype=float)
            for name, model in models.items():
                yield pd.DataFrame({"row_id": batch["row_id"], "model_name": name, "churn_probability": model.probability(values), "sums": list(model.sums(values))})

    return rows.select("row_id", *[F.col(c).cast("double") for c in PREDICTORS]).mapInPandas(score, "row_id long, model_name string, churn_probability double, sums array<double>")


def main_drivers(risks: DataFrame, models: dict[str, X.TermModel]) -> DataFrame:
    """Add ``main_driver``: the predictor whose terms lie furthest above their average over all rows of the model."""
    most = max((len(m.used) for m in models.values()), default=0)
    averages = {r["model_name"]: r for r in risks.groupBy("model_name").agg(*[F.avg(F.get("sums", F.lit(i))).alias(f"a{i}") for i in range(most)], F.count(F.lit(1)).alias("n")).collect()}
    driver = F.lit(None).cast("string")
    for name, row in averages.items():
        used = [PREDICTORS[i] for i in models[name].used]
        if used:
            # Rounding keeps sums that differ by a constant apart from noise; the first of equals in name order wins.
            above = {f: F.round(F.get("sums", F.lit(i)) - row[f"a{i}"], 9) for i, f in enumerate(used)}
            highest = F.greatest(*above.values(), F.lit(-np.inf))
            first = F.coalesce(*[F.when(above[f] == highest, F.lit(f)) for f in sorted(used)])
            driver = F.when(F.col("model_name") == name, first).otherwise(driver)
    return risks.withColumn("main_driver", driver)


def retention_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current customer with each exported model's churn probability, the spend at risk and what drives the risk."""
    models = X.term_models(model_terms(spark, data_dir))
    listed = current_customers(feed(spark, data_dir))
    rows = P.encode_and_fill(churn_feature_build(spark, data_dir)).rows.join(listed.select("row_id"), "row_id", "left_semi")
    path = scratch_path(spark, "risks")
    risk_by_model(rows, models).write.parquet(path)
    spend = transaction_amount_6m_avg(spark, data_dir).select("row_id", F.col("transaction_amount_6m_avg").alias("recent_spend"))
    return main_drivers(spark.read.parquet(path), models).join(listed, "row_id").join(spend, "row_id").select(
        "model_name", "customer_id", "row_id", "churn_probability", "recent_spend", (F.col("churn_probability") * F.col("recent_spend")).alias("spend_at_risk"), "main_driver"
    )


# DuckDB reference SQL over the account_txns view.
CUSTOMER_SURVIVAL_CURVE_SQL = f"""
WITH c AS (SELECT customer_id, any_value(first_plan) AS first_plan, date_diff('day', min(date), max(date)) // 30 AS len,
                  coalesce(arg_max(churn, (date IS NULL, date, row_id)) FILTER (WHERE churn IS NOT NULL), 0) AS gone
           FROM ({PANEL_SQL}) GROUP BY 1 HAVING min(date) IS NOT NULL),
g AS (SELECT first_plan, unnest(generate_series(0, max(len))) AS month FROM c GROUP BY 1),
m AS (SELECT g.first_plan, g.month, count(*) AS at_risk, count(*) FILTER (WHERE len = month AND gone = 1) AS churned
      FROM g JOIN c ON g.first_plan IS NOT DISTINCT FROM c.first_plan AND len >= month GROUP BY 1, 2)
SELECT first_plan, CAST(month AS INTEGER) AS month, at_risk, churned,
       product(1 - churned / at_risk) OVER (PARTITION BY first_plan ORDER BY month) AS survival FROM m"""

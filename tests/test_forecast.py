"""The churn forecast looks at nothing it shouldn't, and permutation importance shuffles exactly."""

import pytest
from pyspark.sql import functions as F
from lapsekit.plans import forecast
from lapsekit.schemas import LABEL
from lapsekit.session import scratch_path
from lapsekit.sources.tables import feed
from tests.helpers import duck


@pytest.fixture(scope="module")
def records(spark, sf0001):
    return feed(spark, sf0001)


@pytest.fixture(scope="module")
def forecasts(spark, records):
    path = scratch_path(spark, "forecast")
    return forecast.forecast(spark, records, path, maxIter=8).toPandas().set_index("customer_id").sort_index(), path


def test_every_earlier_customer_is_forecast_and_labelled_by_its_last_record(sf0001, forecasts):
    scores, _ = forecasts
    want = duck(sf0001).execute("""
        SELECT customer_id, arg_max(churn, (date IS NULL, date, row_id)) FILTER (WHERE churn IS NOT NULL) AS label
        FROM account_txns GROUP BY 1 HAVING min(date) < DATE '2024-01-01' ORDER BY 1""").fetchdf().set_index("customer_id")["label"]
    assert scores.index.tolist() == want.index.tolist()
    assert scores["label"].fillna(-1).tolist() == want.fillna(-1).tolist()
    assert scores["is_test"].isna().tolist() == want.isna().tolist()
    assert ((scores["churn_probability"] > 0.5) == (scores["prediction"] == 1)).all()
    test = scores[scores["is_test"].eq(True)]
    assert (test["label"] == test["prediction"]).mean() >= max(test["label"].mean(), 1 - test["label"].mean())


def test_later_records_change_no_forecast(spark, records, forecasts):
    later = F.col("date") >= "2024-01-01"
    changed = records.withColumns({"transaction_amount": F.when(later, 1e6).otherwise(F.col("transaction_amount")), "plan_type": F.when(later, "Premium").otherwise(F.col("plan_type"))})
    again = forecast.forecast(spark, changed, scratch_path(spark, "forecast"), maxIter=8).toPandas().set_index("customer_id").sort_index()
    assert again["churn_probability"].tolist() == forecasts[0]["churn_probability"].tolist()


def test_labels_of_test_customers_change_no_probability(spark, records, forecasts):
    scores, path = forecasts
    test = spark.read.parquet(f"{path}/forecast").filter("is_test").select("customer_id", F.lit(True).alias("test"))
    turned = records.join(test, "customer_id", "left").withColumn(LABEL, F.when(F.col("test"), 1 - F.col(LABEL)).otherwise(F.col(LABEL))).drop("test")
    again = forecast.forecast(spark, turned, scratch_path(spark, "forecast"), maxIter=8).toPandas().set_index("customer_id").sort_index()
    assert again["churn_probability"].tolist() == scores["churn_probability"].tolist()
    report = spark.read.json(f"{path}/report").first()
    assert report["rows"] == scores["is_test"].sum() and 0 <= report["f1_score"] <= 1

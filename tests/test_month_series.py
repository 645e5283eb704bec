"""Month series, retention, gains and curation on small tables with results worked out by hand."""

from datetime import date

import pytest

from lapsekit.plans import curation, month_series, score_queries
from lapsekit.schemas import ACCOUNT_TXNS, PLAN_CATALOG
from lapsekit.sources.tables import plan_catalog

RECORDS = "customer_id string, date date, row_id long, transaction_amount double, plan_type string"


def test_silent_months_keep_the_plan_and_lower_the_means(spark):
    rows = [("a", date(2023, 9, 30), 2, 30.0, None), ("a", date(2023, 9, 30), 1, 30.0, "Basic"), ("a", date(2023, 12, 1), 3, None, "Premium"), ("b", date(2024, 4, 2), 4, 8.0, None), ("a", None, 5, 99.0, "Standard")]
    got = month_series.monthly_panel(spark.createDataFrame(rows, RECORDS)).orderBy("customer_id", "month").collect()
    assert [tuple(r)[1:] for r in got if r["customer_id"] == "a"] == [
        (date(2023, 9, 1), 2, 60.0, 60.0, 60.0, "Basic", 0),
        (date(2023, 10, 1), 0, 0.0, 30.0, 30.0, "Basic", 1),
        (date(2023, 11, 1), 0, 0.0, 20.0, 20.0, "Basic", 2),
        (date(2023, 12, 1), 1, 0.0, 0.0, 15.0, "Premium", 0),
        (date(2024, 1, 1), 0, 0.0, 0.0, 12.0, "Premium", 1),
        (date(2024, 2, 1), 0, 0.0, 0.0, 10.0, "Premium", 2),
    ]
    assert [tuple(r) for r in got if r["customer_id"] == "b"] == [("b", date(2024, 4, 1), 1, 8.0, 8.0, 8.0, None, 0)]


def test_a_month_without_activity_is_in_the_cohort(spark):
    rows = [("a", date(2023, 1, 5), 1, 1.0, None), ("b", date(2023, 1, 6), 2, 1.0, None), ("a", date(2023, 3, 5), 3, 1.0, None), ("c", date(2023, 4, 1), 4, 1.0, None)]
    got = month_series.retention(spark.createDataFrame(rows * 2, RECORDS)).orderBy("cohort", "months_since").collect()
    assert [tuple(r) for r in got] == [
        (date(2023, 1, 1), 0, 2, 2, 1.0), (date(2023, 1, 1), 1, 2, 0, 0.0), (date(2023, 1, 1), 2, 2, 1, 0.5), (date(2023, 1, 1), 3, 2, 0, 0.0),
        (date(2023, 4, 1), 0, 1, 1, 1.0),
    ]


@pytest.mark.parametrize("n", [1, 9, 10, 23])
def test_tenths_differ_by_at_most_one_row(spark, n):
    rows = [("m", i, int(i % 3 == 0), 0.5 if i % 2 else i / n) for i in range(n)] + [("none", 1, 0, 0.2)]
    scores = spark.createDataFrame(rows, "model_name string, row_id long, label int, churn_probability double")
    got = score_queries.gain_table(scores).filter("model_name = 'm'").orderBy("tenth").collect()
    assert sum(r["rows"] for r in got) == n and max(r["rows"] for r in got) - min(r["rows"] for r in got) <= 1
    assert [r["gain"] for r in got] == sorted(r["gain"] for r in got) and got[-1]["gain"] == 1
    assert score_queries.gain_table(scores).filter("model_name = 'none'").first()["gain"] is None


def test_curating_again_changes_nothing_but_the_copies(spark, odd, tmp_path):
    first = curation.curated_feed_build(spark, odd, str(tmp_path / "once"))
    plan_catalog(spark, odd).write.parquet(str(tmp_path / "once" / "plan_catalog.parquet"))
    again = curation.curated_feed_build(spark, str(tmp_path / "once"), str(tmp_path / "twice"))
    assert again.agg({"copies": "max"}).first()[0] == 1 < first.agg({"copies": "max"}).first()[0]
    assert first.drop("copies").exceptAll(again.drop("copies")).count() == 0 and first.count() == again.count()


def test_curation_tidies_names_and_sets_nameless_records_apart(spark, tmp_path):
    # Made-up records: ids and plans with unusual white space around them.
    plans = [("Premium", 3, 9.0, None), ("Basic", 1, 1.0, None), ("basic ", 1, 1.0, None)]
    ids = [" C1\t", "C1", " 　", "c1", "C1"]
    given = ["premium", "Premium ", "Basic", "BASIC", "gold"]
    rows = [(i, c, None, float("nan"), p, None, 0, "f", None) for i, (c, p) in enumerate(zip(ids, given))]
    spark.createDataFrame(rows, ACCOUNT_TXNS).write.parquet(str(tmp_path / "account_txns.parquet"))
    spark.createDataFrame(plans, PLAN_CATALOG).write.parquet(str(tmp_path / "plan_catalog.parquet"))
    got = curation.curated_feed_build(spark, str(tmp_path), str(tmp_path / "out")).orderBy("row_id").collect()
    assert [(r["row_id"], r["customer_id"], r["plan_type"], r["transaction_amount"], r["copies"]) for r in got] == [(0, "C1", "Premium", None, 2), (3, "c1", "Basic", None, 1), (4, "C1", None, None, 1)]
    assert [r["row_id"] for r in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()] == [2]

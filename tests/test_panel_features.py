"""Per-record churn features against the DuckDB reference SQL and hand-derived values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lapsekit.operators.panel import derive_panel
from lapsekit.operators.skew import NO_SPLIT, SkewSpec, split_hot
from lapsekit.plans import panel_queries as pq
from lapsekit.sources.tables import feed
from tests.helpers import assert_matches_sql, duck, frames_equal

FEATURES = [
    "first_transaction", "last_transaction_date", "days_since_last_txn", "customer_tenure_days",
    "total_transactions", "avg_transaction_amount", "std_transaction_amount", "max_transaction",
    "min_transaction", "plan_switch_count", "premium_ratio", "standard_ratio", "basic_ratio",
    "first_plan", "last_plan", "prev_transaction", "transaction_trend", "inactive_months",
    "transaction_amount_3m_avg", "transaction_amount_6m_avg", "is_downgraded", "is_upgraded",
    "cumulative_transaction", "transaction_level", "transaction_gap", "spending_variability",
    "loyalty_score", "high_churn_risk", "transaction_trend_score",
]
CHECKED = ["row_id", "customer_id", "seq", "transaction_amount", "plan_type", *FEATURES]

SPLITS = {
    "one-window": NO_SPLIT,
    # Every customer above 20 rows takes the range-split path, over many small segments.
    "split": SkewSpec(min_hot_rows=20, chunk_rows=16, oversample=2),
    # As above, and both paths use more partitions than the session has.
    "many-tasks": SkewSpec(min_hot_rows=20, chunk_rows=16, oversample=2, task_rows=300),
}


@pytest.mark.parametrize("name", list(SPLITS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_panel_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    got = derive_panel(feed(spark, data_dir), skew=SPLITS[name]).select(*CHECKED).toPandas()
    want = duck(data_dir).execute(f"SELECT {', '.join(CHECKED)} FROM ({pq.PANEL_SQL})").fetchdf()
    problems = frames_equal(got, want, ["row_id"], CHECKED)
    assert not problems, "\n".join(problems)


def test_tasks_get_no_more_rows_as_the_feed_grows(spark):
    session = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for customers in (40 * session, 160 * session):
        rows = spark.range(10 * customers).select((F.col("id") % customers).alias("customer_id"))
        ordinary = split_hot(rows, "customer_id", SkewSpec(task_rows=100)).ordinary
        sizes = ordinary.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()
        assert sizes[0] <= 300


def test_registered_feature_job_shape(spark, sf0001):
    df = pq.transaction_level(spark, sf0001)
    assert df.columns == ["row_id", "customer_id", "transaction_level"]
    assert_matches_sql(df, sf0001, pq.per_record_sql("transaction_level"), ["row_id"])


HAND = [
    (1, "A", "2023-01-01", 100.0, "Premium", "2023-01-01", 0),
    (2, "A", "2023-02-01", None, "Basic", "2023-01-01", 0),
    (3, "A", "2023-03-01", 200.0, None, "2023-01-01", 0),
    (4, "A", "2023-03-28", 300.0, "Premium", "2023-01-01", 0),
    (5, "B", "2023-12-01", 50.0, "Standard", "2023-11-01", 1),
    (6, "C", "2023-06-01", 3200.0, "Standard", "2023-05-02", 1),
    (7, "C", "2023-07-01", 100.0, "Basic", "2023-05-02", 1),
    (8, "C", "2023-08-01", 300.0, None, "2023-05-02", 1),
]
# row_id: tenure, days since last, cumulative, level, gap, switch count, loyalty, risk, trend score,
# downgraded, upgraded, premium ratio
EXPECTED = {
    1: (0, 339, 100, 0, None, 1, 0, 0, 0, 0, 1, 0.75),
    2: (31, 339, 300, 2, 10.9355, 1, 4650, 1, 0, 1, 0, 0.75),
    3: (59, 339, 500, 4, 5.7458, 1, 14750, 1, 0, 0, 1, 0.75),
    4: (86, 339, 800, 7, 3.9419, 1, 34400, 0, 33.3333, 0, 0, 0.75),
    5: (30, 91, 50, 0, 3.0333, 0, 1500, 0, 0, 0, 0, 0.0),
    6: (30, 213, 3200, 31, 7.1, 1, 48000, 0, 0, 0, 0, 0.0),
    7: (60, 213, 3300, 32, 3.55, 1, 99000, 1, 0, 0, 0, 0.0),
    8: (91, 213, 3600, 32, 2.3407, 1, 163800, 1, 0, 0, 0, 0.0),
}
HAND_COLS = [
    "customer_tenure_days", "days_since_last_txn", "cumulative_transaction", "transaction_level",
    "transaction_gap", "plan_switch_count", "loyalty_score", "high_churn_risk",
    "transaction_trend_score", "is_downgraded", "is_upgraded", "premium_ratio",
]


def _hand_frame(spark, rows=HAND):
    schema = "row_id long, customer_id string, date string, transaction_amount double, plan_type string, issuing_date string, churn int"
    return spark.createDataFrame(rows, schema).withColumns(
        {"date": F.to_date("date"), "issuing_date": F.to_date("issuing_date")}
    )


@pytest.mark.parametrize("skew", [NO_SPLIT, SkewSpec(min_hot_rows=1, chunk_rows=2, oversample=1)])
def test_hand_derived_panel(spark, skew):
    # Shuffled input: the result must not depend on physical order.
    df = _hand_frame(spark, list(reversed(HAND))).repartition(3)
    got = {r["row_id"]: r for r in derive_panel(df, skew=skew).collect()}
    for row_id, expected in EXPECTED.items():
        for col, want in zip(HAND_COLS, expected):
            value = got[row_id][col]
            if want is None:
                assert value is None, (row_id, col, value)
            else:
                assert value == pytest.approx(want, abs=1e-4), (row_id, col, value)
    assert got[2]["transaction_amount"] == 200.0 and got[2]["amount_filled"]
    assert got[3]["plan_type"] == "Premium" and got[3]["plan_filled"]
    assert got[8]["plan_type"] == "Basic"


def test_edge_customers(spark):
    rows = [
        # Customer with no known amount and no known plan.
        (1, "X", "2023-01-01", None, None, "2023-01-01", 0),
        (2, "X", "2023-02-01", None, None, "2023-01-01", 0),
        # Two records on one date and a NULL date (sorted last).
        (3, "Y", "2023-01-01", 10.0, "Basic", "2022-12-01", 1),
        (5, "Y", "2023-01-01", 20.0, "Basic", "2022-12-01", 1),
        (4, "Y", None, 30.0, "Basic", "2022-12-01", 1),
        # A running total that is not positive.
        (6, "Z", "2023-01-01", -5.0, "Standard", "2023-01-01", 0),
    ]
    for skew in (NO_SPLIT, SkewSpec(min_hot_rows=1, chunk_rows=2, oversample=1)):
        got = {r["row_id"]: r for r in derive_panel(_hand_frame(spark, rows), skew=skew).collect()}
        assert got[1]["transaction_amount"] is None and got[1]["transaction_level"] is None
        assert got[1]["total_transactions"] == 0 and got[1]["std_transaction_amount"] == 0.0
        assert got[1]["plan_switch_count"] == -1 and got[1]["loyalty_score"] is None
        assert got[1]["premium_ratio"] == 0.0
        assert [got[i]["seq"] for i in (3, 5, 4)] == [1, 2, 3]
        assert got[5]["inactive_months"] == 0.0 and got[4]["inactive_months"] == 0.0
        assert got[4]["last_transaction_date"] == dt.date(2023, 1, 1)
        assert got[6]["transaction_level"] is None


def test_null_customer_id_fails_with_column_named(spark):
    from lapsekit.sources.feed import clean_feed

    df = _hand_frame(spark, [(1, None, "2023-01-01", 1.0, "Basic", "2023-01-01", 0)])
    with pytest.raises(Exception, match="customer_id"):
        derive_panel(clean_feed(df)).collect()


@pytest.mark.parametrize("name", list(SPLITS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_point_in_time_matches_reference_sql(spark, request, folder, name):
    from lapsekit.operators.point_in_time import point_in_time_features

    data_dir = request.getfixturevalue(folder)
    got = point_in_time_features(feed(spark, data_dir), skew=SPLITS[name]).toPandas()
    want = duck(data_dir).execute(pq.POINT_IN_TIME_FEATURES_SQL).fetchdf()
    problems = frames_equal(got, want, ["row_id"], list(want.columns))
    assert not problems, "\n".join(problems)

"""Report and score jobs against DuckDB reference SQL over the same tables."""

import json

import pytest

from lapsekit.plans import curation, month_series
from lapsekit.plans import panel_queries as pq
from lapsekit.plans import report_queries as rq
from lapsekit.plans import retention
from lapsekit.plans import score_queries as sq
from tests.helpers import assert_matches_sql, duck

CASES = [
    (sq.accuracy, sq.ACCURACY_SQL, ["model_name"]),
    (sq.f1_score, sq.F1_SCORE_SQL, ["model_name"]),
    (sq.confusion_matrix, sq.CONFUSION_MATRIX_SQL, ["model_name", "label", "prediction"]),
    (sq.classification_report, sq.CLASSIFICATION_REPORT_SQL, ["model_name", "row_label"]),
    (sq.top_churn_risk_customers, sq.TOP_CHURN_RISK_CUSTOMERS_SQL, ["model_name", "customer_id"]),
    (sq.latest_model_scores, sq.LATEST_MODEL_SCORES_SQL, ["model_name", "row_id"]),
    (rq.dedupe_redelivered_rows, rq.DEDUPE_REDELIVERED_ROWS_SQL, ["row_id"]),
    (rq.label_conflicts, rq.LABEL_CONFLICTS_SQL, ["customer_id"]),
    (rq.late_rows_by_file, rq.LATE_ROWS_BY_FILE_SQL, ["source_file"]),
    (rq.unknown_plan_values, rq.UNKNOWN_PLAN_VALUES_SQL, ["plan_type"]),
    (rq.group_mode, rq.GROUP_MODE_SQL, ["customer_id"]),
    (rq.panel_quality_report, rq.PANEL_QUALITY_REPORT_SQL, ["check"]),
    (rq.customer_spend_profile, rq.CUSTOMER_SPEND_PROFILE_SQL_TEMPLATE.format(panel=pq.PANEL_SQL), ["customer_id"]),
    (rq.churn_rate_by_plan, rq.CHURN_RATE_BY_PLAN_SQL_TEMPLATE.format(panel=pq.PANEL_SQL), ["last_plan"]),
    (rq.customer_concentration, rq.CUSTOMER_CONCENTRATION_SQL, ["customer_id"]),
    (pq.monthly_plan_moves, rq.MONTHLY_PLAN_MOVES_SQL_TEMPLATE.format(panel=pq.PANEL_SQL), ["month"]),
    (sq.churn_gain_table, sq.CHURN_GAIN_TABLE_SQL, ["model_name", "tenth"]),
    (sq.churn_threshold_choice, sq.CHURN_THRESHOLD_CHOICE_SQL, ["model_name"]),
    (retention.customer_survival_curve, retention.CUSTOMER_SURVIVAL_CURVE_SQL, ["first_plan", "month"]),
    (month_series.monthly_customer_panel, month_series.MONTHLY_CUSTOMER_PANEL_SQL, ["customer_id", "month"]),
    (month_series.cohort_retention, month_series.COHORT_RETENTION_SQL, ["cohort", "months_since"]),
    (curation.curated_feed_build, curation.CURATED_FEED_BUILD_SQL, ["row_id"]),
    (pq.monthly_activity_summary, rq.MONTHLY_ACTIVITY_SUMMARY_SQL_TEMPLATE.format(panel=pq.PANEL_SQL), ["month"]),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, request, folder, job, sql, key):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql, key)


def test_published_metrics_reproduced(spark):
    # Scores rebuilt from the published confusion counts: 161 TN, 3 FP, 14 FN, 62 TP.
    rows = [(0, 0)] * 161 + [(0, 1)] * 3 + [(1, 0)] * 14 + [(1, 1)] * 62
    df = spark.createDataFrame([("m", y, p) for y, p in rows], "model_name string, label int, prediction int")
    doc = json.loads(sq.metrics_documents(df).collect()[0]["metrics_json"])
    assert doc["accuracy"] == pytest.approx(0.9291666666666667, abs=1e-12)
    assert doc["f1_score"] == pytest.approx(0.8794326241134751, abs=1e-12)
    assert doc["0.0"]["precision"] == pytest.approx(0.92, abs=1e-12)
    assert doc["0.0"]["recall"] == pytest.approx(0.9817073170731707, abs=1e-12)
    assert doc["1.0"]["f1-score"] == pytest.approx(0.8794326241134751, abs=1e-12)
    assert doc["macro avg"]["f1-score"] == pytest.approx(0.9146425657440531, abs=1e-12)
    assert doc["weighted avg"]["precision"] == pytest.approx(0.9307179487179487, abs=1e-12)
    assert doc["weighted avg"]["f1-score"] == pytest.approx(0.9275528776752651, abs=1e-12)
    assert doc["macro avg"]["support"] == 240.0 and doc["1.0"]["support"] == 76.0


def test_one_class_model_has_no_absent_class(spark):
    df = spark.createDataFrame([("m", 1, 1), ("m", 1, 1), ("m", None, 0)], "model_name string, label int, prediction int")
    doc = json.loads(sq.metrics_documents(df).collect()[0]["metrics_json"])
    assert "0.0" not in doc and doc["1.0"]["precision"] == 1.0 and doc["accuracy"] == 1.0


def test_approximate_reports_within_bounds(spark, sf001):
    con = duck(sf001)
    got = {r["month"]: r["approx_customers"] for r in rq.approx_active_customers_by_month(spark, sf001).collect()}
    exact = dict(con.execute(
        "SELECT CAST(date_trunc('month', date) AS DATE), count(DISTINCT customer_id) FROM account_txns "
        "WHERE date IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n
    rows = rq.approx_amount_percentiles_by_plan(spark, sf001).collect()
    for r in rows:
        where = "plan_type IS NULL" if r["plan_type"] is None else f"plan_type = '{r['plan_type']}'"
        amounts = sorted(x for (x,) in con.execute(
            f"SELECT transaction_amount FROM account_txns WHERE {where} AND transaction_amount IS NOT NULL "
            "AND NOT isnan(transaction_amount) AND NOT isinf(transaction_amount)").fetchall())
        assert r["n"] == len(amounts)
        for p, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            import math
            exact_rank = math.ceil(p * len(amounts))
            ranks = [i + 1 for i, a in enumerate(amounts) if a == v]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, 0.001 * len(amounts))


def test_metrics_json_files_per_model(spark, sf001, tmp_path):
    out = str(tmp_path / "metrics")
    docs = {r["model_name"]: json.loads(r["metrics_json"]) for r in sq.metrics_json_export(spark, sf001, out).collect()}
    names = {r["model_name"] for r in sq.accuracy(spark, sf001).collect()}
    assert set(docs) == names
    import os

    for name, doc in docs.items():
        files = [f for f in os.listdir(os.path.join(out, f"model_name={name}")) if f.startswith("part-")]
        assert len(files) == 1
        assert {"accuracy", "macro avg", "weighted avg", "f1_score"} <= set(doc)
        assert doc["macro avg"]["support"] == sum(doc[c]["support"] for c in ("0.0", "1.0") if c in doc)

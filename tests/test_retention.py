"""The retention worklist against a plain reading, and cut-offs worked out by hand."""

import math

import pytest

from lapsekit.plans import prep_jobs, retention, score_queries
from lapsekit.plans.panel_queries import per_record_sql
from lapsekit.schemas import PREDICTORS
from tests.helpers import duck


def test_worklist_equals_a_plain_reading(spark, sf0001):
    got = retention.retention_worklist(spark, sf0001).toPandas().set_index(["model_name", "customer_id"])
    con = duck(sf0001)
    values = con.execute(prep_jobs.IMPUTE_COLUMN_MEAN_SQL).fetchdf().set_index("row_id")
    spend = con.execute(per_record_sql("transaction_amount_6m_avg")).fetchdf().set_index("row_id")["transaction_amount_6m_avg"]
    listed = con.execute("""
        SELECT customer_id, arg_max(row_id, (date, row_id)) FILTER (WHERE date IS NOT NULL) AS row_id FROM account_txns GROUP BY 1
        HAVING max(date) IS NOT NULL AND coalesce(arg_max(churn, (date IS NULL, date, row_id)) FILTER (WHERE churn IS NOT NULL), 0) <> 1""").fetchall()
    terms = con.execute(f"SELECT * FROM read_parquet('{sf0001}/model_terms.parquet')").fetchdf()
    assert len(got) == len(listed) * terms.model_name.nunique()
    for model, own in terms.groupby("model_name"):
        sums = {f: {r: sum(t.above if values.at[r, f] > t.threshold else t.at_or_below for t in own[own.feature == f].itertuples()) for _, r in listed} for f in sorted(set(own.feature) & set(PREDICTORS))}
        means = {f: sum(s.values()) / len(listed) for f, s in sums.items()}
        for customer, row in listed:
            found = got.loc[(model, customer)]
            assert found["row_id"] == row
            assert found["churn_probability"] == pytest.approx(1 / (1 + math.exp(-sum(s[row] for s in sums.values()))))
            assert found["recent_spend"] == pytest.approx(spend[row], nan_ok=True)
            assert found["spend_at_risk"] == pytest.approx(found["churn_probability"] * spend[row], nan_ok=True)
            above = {f: round(sums[f][row] - means[f], 7) for f in sums}
            assert above[found["main_driver"]] == pytest.approx(max(above.values()), abs=1e-6)


def test_thresholds_by_hand(spark):
    rows = [("m", 0.9, 1), ("m", 0.8, 0), ("m", 0.4, 1), ("m", 0.4, 0), ("m", 0.1, 0), ("clean", 0.7, 0), ("low", 0.2, 1)]
    scores = spark.createDataFrame(rows, "model_name string, churn_probability double, label int")
    got = {r["model_name"]: r for r in score_queries.best_thresholds(scores).collect()}
    # Churners at 0.9 and 0.4: of six pairs with a non-churner, 0.9 wins three, 0.4 wins one and halves one.
    assert got["m"]["threshold"] == 0.9 and got["m"]["best_f1"] == pytest.approx(2 / 3) and got["m"]["default_f1"] == pytest.approx(0.5)
    assert got["m"]["roc_auc"] == pytest.approx(4.5 / 6) and got["m"]["recall"] == 0.5
    assert got["clean"]["best_f1"] == 0 and got["clean"]["recall"] is None and got["clean"]["roc_auc"] is None
    assert got["low"]["best_f1"] == 1 and got["low"]["default_f1"] == 0

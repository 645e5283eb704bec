"""Plan shape: per-record features cost one shuffle, stay in the JVM and never use a global window."""

from lapsekit.plans import panel_queries as pq
from lapsekit.plans import report_queries as rq


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_job_has_one_exchange_and_no_python(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(pq.transaction_trend_score(spark, sf001))
        stats = _plan(rq.customer_spend_profile(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1, plan
    assert "SinglePartition" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert stats.count("Exchange") == 1 and "SinglePartition" not in stats


def test_feature_scan_reads_only_needed_columns(spark, sf001):
    plan = pq.transaction_amount_3m_avg(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "plan_type" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_top_k_limits_each_partition_before_the_shuffle(spark, sf001):
    from lapsekit.plans import score_queries as sq

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(sq.top_churn_risk_customers(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan and "Partial" in plan

"""Column helpers."""

import datetime as dt


from lapsekit.functions import finite_or_null, safe_divide, spend_level, utc_date


def test_utc_date_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT TIMESTAMP '2024-03-01 02:00:00 UTC' AS ts")
        assert df.select(utc_date("ts")).first()[0] == dt.date(2024, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_scalar_helpers(spark):
    df = spark.createDataFrame(
        [(float("nan"), 1.0, 0.0), (float("inf"), 2.0, 4.0), (3.0, None, 2.0), (-1.0, 100.0, 0.0)],
        "x double, running double, d double",
    )
    rows = df.select(
        finite_or_null("x").alias("f"), safe_divide("x", "d").alias("q"), spend_level("running").alias("lvl")
    ).collect()
    assert [r["f"] for r in rows] == [None, None, 3.0, -1.0]
    assert rows[2]["q"] == 1.5 and rows[3]["q"] is None
    assert [r["lvl"] for r in rows] == [0, 0, None, 0]
    more = spark.createDataFrame([(100.0,), (100.01,), (3200.0,), (3200.5,), (0.0,)], "running double")
    assert [r[0] for r in more.select(spend_level("running")).collect()] == [0, 1, 31, 32, None]

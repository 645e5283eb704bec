"""Property: the chunked path for large customers gives exactly the single-window results."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lapsekit.operators.panel import derive_panel
from lapsekit.operators.point_in_time import point_in_time_features
from lapsekit.operators.skew import NO_SPLIT, SkewSpec

PLANS = [None, "Basic", "Standard", "Premium", "premium"]
record = st.tuples(
    st.sampled_from(["A", "B", "C "]),
    st.one_of(st.none(), st.integers(0, 40)),
    st.one_of(st.none(), st.sampled_from([-5.0, 0.0, 10.0, 99.5, 250.0, 1e6])),
    st.sampled_from(PLANS),
    st.one_of(st.none(), st.integers(-10, 10)),
    st.one_of(st.none(), st.integers(0, 1)),
)


def _frame(spark, recs):
    base = dt.date(2023, 1, 1)
    rows = [
        (i + 1, c, None if d is None else base + dt.timedelta(days=7 * d), a, p,
         None if s is None else base + dt.timedelta(days=30 * s), y)
        for i, (c, d, a, p, s, y) in enumerate(recs)
    ]
    schema = "row_id long, customer_id string, date date, transaction_amount double, plan_type string, issuing_date date, churn int"
    return spark.createDataFrame(rows, schema)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(record, min_size=1, max_size=40))
def test_split_equals_single_window(spark, recs):
    df = _frame(spark, recs)
    split = SkewSpec(min_hot_rows=1, chunk_rows=2, oversample=1)
    cols = [c for c in derive_panel(df, skew=NO_SPLIT).columns]
    a = derive_panel(df, skew=NO_SPLIT).select(*cols)
    b = derive_panel(df.repartition(3), skew=split).select(*cols)
    ra, rb = _rows(a), _rows(b)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= 1e-9 * max(1.0, abs(u)), (x, y)
            else:
                assert u == v, (x, y)
    pa = _rows(point_in_time_features(df, skew=NO_SPLIT))
    pb = _rows(point_in_time_features(df.repartition(2), skew=split))
    for x, y in zip(pa, pb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= 1e-9 * max(1.0, abs(u)), (x, y)
            else:
                assert u == v, (x, y)

"""Input drift: bin shares add up, and the stability index follows its formula."""

import math

from lapsekit.operators import monitoring as MON
from lapsekit.plans import monitoring_jobs as MJ


def test_drift_index_matches_shares(spark, sf0001):
    shares, profile = MJ.monthly_input_shares(spark, sf0001)
    shares = shares.cache()
    s = shares.toPandas()
    totals = s.groupby(["month", "feature"])["share"].sum()
    assert ((totals - 1.0).abs() < 1e-9).all()
    expected = {(r["feature"], r["bin"]): r["freq"] for r in profile.collect()}
    psi = MON.stability_index(shares, profile).toPandas()
    for _, row in psi.sample(20, random_state=1).iterrows():
        got = s[(s["month"] == row["month"]) & (s["feature"] == row["feature"])].set_index("bin")["share"].to_dict()
        want = 0.0
        for (feature, b), q in expected.items():
            if feature != row["feature"]:
                continue
            p = max(got.get(b, 0.0), MON.SHARE_FLOOR)
            q = max(q, MON.SHARE_FLOOR)
            want += (p - q) * math.log(p / q)
        assert abs(row["psi"] - want) < 1e-9 and row["psi"] >= 0

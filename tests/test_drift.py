"""Feature drift against the same index computed in plain Python."""

from __future__ import annotations

import datetime as dt
import math

from paylens.config import FEATURES, Splits
from paylens.operators.drift import feature_drift
from paylens.plans import evaluation, panel


def _index(before, now):
    known = sorted(x for x in before if x is not None)
    edges = [known[(len(known) - 1) * k // 10] for k in range(1, 10)] if known else []
    share = lambda values, b: max(0.0001, sum((11 if x is None else 1 + sum(e < x for e in edges)) == b for x in values) / len(values))
    return sum((share(now, b) - share(before, b)) * math.log(share(now, b) / share(before, b)) for b in range(1, 12))


def test_equals_plain_python(spark, odd_dir):
    splits = dict(Splits().items())
    rows = panel.build_features(spark, odd_dir).collect()
    value = lambda r, f: None if r[f] is None else math.copysign(math.floor(abs(r[f]) * 1e6 + 0.5) / 1e6, r[f])
    got = {(r["feature"], r["month"]): r for r in evaluation.feature_drift(spark, odd_dir).collect()}
    months = {r["month"] for r in rows if splits["validation"][0] <= r["month"] <= splits["test"][1]}
    assert set(got) == {(f, m) for f in FEATURES for m in months}
    for feature in FEATURES:
        before = [value(r, feature) for r in rows if splits["train"][0] <= r["month"] <= splits["train"][1]]
        for month in months:
            now = [value(r, feature) for r in rows if r["month"] == month]
            found = got[feature, month]
            assert found["rows"] == len(now) and math.isclose(found["null_share"], now.count(None) / len(now))
            assert math.isclose(found["psi"], _index(before, now), abs_tol=1e-9), (feature, month)


def test_feature_without_known_values(spark):
    rows = spark.createDataFrame([(dt.date(2025, 1, 1), None, 1)] * 3 + [(dt.date(2025, 9, 1), 2.0, 0)], "month date, x double, old int")
    found = feature_drift(rows, ("x",), rows.old == 1, rows.old == 0).collect()
    assert [(r["rows"], r["null_share"]) for r in found] == [(1, 0.0)] and found[0]["psi"] > 10

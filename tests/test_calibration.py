"""Isotonic calibration against the max-min formula over all stretches of scores."""

from __future__ import annotations

import random

import numpy as np
import pytest

from paylens.operators.calibration import calibrate, fit_isotonic
from paylens.plans import evaluation


def _least_squares(scores, labels):
    """Distinct scores and fitted values: the greatest, over all starts, of the least mean over all ends."""
    xs = sorted(set(scores))
    n = [scores.count(x) for x in xs]
    s = [sum(y for a, y in zip(scores, labels) if a == x) for x in xs]
    mean = lambda a, b: sum(s[a : b + 1]) / sum(n[a : b + 1])
    return xs, [max(min(mean(a, b) for b in range(i, len(xs))) for a in range(i + 1)) for i in range(len(xs))]


@pytest.mark.parametrize("buckets", [1, 2, 7])
def test_equals_all_stretches(spark, buckets):
    rng = random.Random(buckets)
    scores = [rng.choice([round(rng.random(), 2), 0.5]) for _ in range(120)]
    labels = [int(rng.random() < x) for x in scores]
    odd = [(None, 1), (float("nan"), 0), (0.3, None)]
    rows = spark.createDataFrame([*zip(scores, labels), *odd], "score double, label int").repartition(3)
    pieces = fit_isotonic(rows, buckets)
    xs, want = _least_squares(scores, labels)
    asked = [*xs, *(x + 0.003 for x in xs), -1.0, 2.0]
    got = calibrate(spark.createDataFrame([(k, x) for k, x in enumerate(asked)], "k int, score double"), pieces)
    found = [r["calibrated_score"] for r in got.orderBy("k").collect()]
    assert np.allclose(found, np.interp(asked, xs, want))
    missing = calibrate(spark.createDataFrame([(None,), (float("nan"),)], "score double"), pieces)
    assert [r["calibrated_score"] for r in missing.collect()] == [None, None]
    assert calibrate(rows, fit_isotonic(rows.limit(0))).where("calibrated_score is not null").count() == 0


def test_test_rows_get_rising_probabilities(spark, odd_dir):
    rows = sorted((r["score"], r["calibrated_score"]) for r in evaluation.calibrate_scores(spark, odd_dir).collect())
    assert rows and all(0 <= a[1] <= b[1] <= 1 for a, b in zip(rows, rows[1:]))

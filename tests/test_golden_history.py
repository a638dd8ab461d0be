"""A seven-instalment history of one made-up customer (surrogate ids), with
feature values worked out by hand, under the single-customer rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paylens.config import EXPLAIN, FEATURES
from paylens.operators.history import customer_history, feature_panel, latest_rows
from paylens.operators.scoring import next_due_dates

D = dt.date
ROWS = [  # expected_date, expected, paid, days_late, balance, payment count, payment amount
    (D(2025, 9, 2), 4999.0, 4999.0, 0.0, 0.0, 1, 4999.0),
    (D(2025, 10, 25), 3809.0, 3809.0, 0.0, 0.0, 1, 3810.0),
    (D(2025, 11, 25), 3809.0, 3809.0, 29.0, 0.0, 1, 3810.0),
    (D(2025, 12, 25), 3809.0, 3809.0, 29.0, 0.0, 1, 3810.0),
    (D(2026, 1, 25), 3809.0, 3809.0, 30.0, 0.0, 1, 3810.0),
    (D(2026, 2, 25), 3809.0, 4.0, 14.0, 3805.0, 1, 3810.0),
    (D(2026, 3, 25), 3809.0, 0.0, 0.0, 7614.0, None, None),
]
N = None
EXPECTED = {
    "par30": [0, 0, 0, 0, 1, 0, 0],
    "missed_payment": [0, 0, 0, 0, 0, 0, 1],
    "partial_payment": [0, 0, 0, 0, 0, 1, 1],
    "payment_ratio_1m": [N, 1, 1, 1, 1, 1, 0.0010501443948542925],
    "avg_payment_ratio_3m": [N, N, N, 1, 1, 1, 0.6670167147982848],
    "avg_payment_ratio_6m": [N, N, N, N, N, N, 0.8335083573991424],
    "missed_payments_3m": [N, N, N, 0, 0, 0, 0],
    "missed_payments_6m": [N, N, N, N, N, N, 0],
    "partial_payments_3m": [N, N, N, 0, 0, 0, 1],
    "avg_gap_3m": [N, N, N, 0, 0, 0, 1268.3333333333333],
    "avg_balance_3m": [N, N, N, 0, 0, 0, 1268.3333333333333],
    "payment_count_3m": [N, N, N, 3, 3, 3, 3],
    "payment_amount_3m": [N, N, N, 12619, 11430, 11430, 11430],
    "days_late_last_month": [N, 0, 0, 29, 29, 30, 14],
    "max_days_late_3m": [N, N, N, 29, 29, 30, 30],
    "max_days_late_6m": [N, N, N, N, N, N, 30],
}


@pytest.fixture(scope="module")
def inputs(spark):
    credit = spark.createDataFrame(
        [
            (1, 1, 100 + i, D(e.year, e.month, 1), e, x, p, dl, b, "kenya", "PAYG")
            for i, (e, x, p, dl, b, _, _) in enumerate(ROWS + [(D(2026, 4, 25), 3809.0, 0.0, 0.0, 11423.0, None, None)])
        ],
        "customer_id long, account_id long, schedule_id long, month date, expected_date date, expected_amount double, "
        "final_amount_paid double, days_late double, total_balance double, country string, account_type string",
    )
    payments = spark.createDataFrame(
        [("kenya", 1, D(e.year, e.month, 1), c, a) for e, _, _, _, _, c, a in ROWS if c is not None],
        "country string, customer_id long, payment_month date, total_payment_count long, total_payment_amount double",
    )
    chosen = spark.createDataFrame([(1, 1)], "customer_id long, account_id long")
    return chosen, credit, payments


def test_history_flags_and_features(spark, inputs):
    chosen, credit, payments = inputs
    hist = customer_history(chosen, credit, payments, D(2026, 3, 1), EXPLAIN)
    panel = feature_panel(hist, keep=("par30", "missed_payment", "partial_payment")).orderBy("seq").collect()
    assert [r["seq"] for r in panel] == list(range(1, 8))
    for col, want in EXPECTED.items():
        got = [r[col] for r in panel]
        for g, w in zip(got, want):
            if w is None:
                assert g is None, (col, got)
            else:
                assert g == pytest.approx(w, abs=1e-9), (col, got)


def test_last_row_is_scored_and_due_date(spark, inputs):
    chosen, credit, payments = inputs
    hist = customer_history(chosen, credit, payments, D(2026, 3, 1), EXPLAIN)
    last = latest_rows(feature_panel(hist)).collect()
    assert len(last) == 1 and last[0]["seq"] == 7
    assert last[0]["max_days_late_6m"] == 30
    due = next_due_dates(credit, D(2026, 4, 1)).collect()
    assert due[0]["next_due_date"] == D(2026, 4, 25)


def test_deployed_rules_drop_the_unlabelled_row(spark, inputs):
    chosen, credit, payments = inputs
    svc = EXPLAIN.with_(missed_is_partial=False, drop_unlabelled=True)
    hist = customer_history(chosen, credit, payments, D(2026, 3, 1), svc)
    rows = feature_panel(hist, keep=("partial_payment",)).orderBy("seq").collect()
    assert rows[6]["partial_payment"] == 0
    scored = latest_rows(feature_panel(hist), drop_unlabelled=True).collect()
    assert scored[0]["seq"] == 6
    assert set(FEATURES) <= set(scored[0].asDict())

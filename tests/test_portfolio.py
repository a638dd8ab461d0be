"""Portfolio reports judge only instalments that could be late enough; the rest of the small repairs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paylens.functions import payment_ratio
from paylens.operators import portfolio as pf
from paylens.operators.ledger import allocate_unmatched_payments
from paylens.plans import model
from paylens.sources.ingest import drop_all_null_columns

EXTRACTED = dt.datetime(2026, 3, 11)


@pytest.fixture(scope="module")
def credit(spark):
    """Two customers of one month: due 40 days before extraction and late, and due 10 days before."""
    day = EXTRACTED.date()
    rows = [
        (1, 11, 101, "kenya", day - dt.timedelta(40), 1, 1.0, 40.0, 100.0, EXTRACTED),
        (2, 12, 102, "kenya", day - dt.timedelta(10), 1, 1.0, 10.0, 300.0, EXTRACTED),
    ]
    return spark.createDataFrame(
        rows,
        "schedule_id long, customer_id long, account_id long, country string, expected_date date, payment_sequence long,"
        " is_due double, days_late double, total_balance double, sync_timestamp timestamp",
    )


def test_young_instalments_are_not_judged(spark, credit):
    risk = pf.portfolio_at_risk(credit).collect()
    assert [(r["month"], r["accounts"], r["par30_ratio"]) for r in risk] == [(dt.date(2026, 1, 1), 1, 1.0)]
    accounts = credit.select("account_id", F.lit(EXTRACTED).alias("account_created_at"), F.lit("kenya").alias("company_region"))
    assert [(r["accounts"], r["fpd_accounts"]) for r in pf.first_payment_default(credit, accounts).collect()] == [(1, 1)]
    log = credit.select("customer_id", F.trunc("expected_date", "month").alias("prediction_month"), F.lit("Low").alias("risk_segment"), F.lit(0.2).alias("par30_probability"), F.lit(EXTRACTED).alias("created_at"))
    assert [(r["customers"], r["defaulted"]) for r in pf.stored_tier_outcomes(log, credit).collect()] == [(1, 1)]
    assert [(r["customers"], r["defaulted"]) for r in pf.tier_calibration(log, credit).collect()] == [(1, 1)]


def test_null_paid_amount_keeps_a_null_ratio(spark):
    df = spark.createDataFrame([(None, 10.0), (5.0, 0.0), (5.0, None), (5.0, 10.0)], "final_amount_paid double, expected_amount double")
    assert [r[0] for r in df.select(payment_ratio()).collect()] == [None, 0.0, 0.0, 0.5]


def test_empty_table_keeps_its_columns(spark):
    df = spark.createDataFrame([(1, None)], "a int, b int")
    assert drop_all_null_columns(df).columns == ["a"]
    assert drop_all_null_columns(df.limit(0)).columns == ["a", "b"]


def test_damaged_model_is_reported_and_left_alone(spark, tmp_path, monkeypatch):
    broken = tmp_path / "model"
    broken.mkdir()
    (broken / "note.txt").write_text("left as it was")
    monkeypatch.setattr(model, "model_path", lambda *a, **k: str(broken))
    monkeypatch.setattr(model, "training_job", lambda *a, **k: pytest.fail("trained over an existing model"))
    with pytest.raises(Exception):
        model.saved_model(spark, "unused")
    assert [p.name for p in broken.iterdir()] == ["note.txt"]


def test_cured_accounts(spark):
    """Three accounts late in January: one catches up in April, one in May, one has only two later months."""
    month = lambda m: dt.date(2025, m, 10)
    late = {1: [40, 35, 31, 0, 0], 2: [40, 40, 40, 40, 0], 3: [40, 0, 0]}
    rows = [(a, "kenya" if m else None, 1.0, month(m + 1), 10.0, 10.0, float(d)) for a, days in late.items() for m, d in enumerate(days)]
    credit = spark.createDataFrame(
        rows, "account_id long, country string, is_due double, expected_date date, expected_amount double, final_amount_paid double, days_late double"
    )
    found = {r["month"].month: (r["country"], r["late_accounts"], r["cured_accounts"]) for r in pf.cure_rates(credit).collect()}
    assert found == {1: ("kenya", 2, 1), 2: ("kenya", 2, 2)}


def test_unmatched_payments_fill_oldest_instalments(spark):
    """Instalments of 10 with 4 already paid on the first: 13 unmatched units fill it, then 7 of the next."""
    credit = spark.createDataFrame(
        [(1, 9, dt.date(2025, 1, 1), 10.0), (2, 9, dt.date(2025, 2, 1), 10.0)],
        "schedule_id long, account_id long, expected_date date, expected_amount double",
    )
    day = dt.date(2025, 3, 1)
    payments = spark.createDataFrame(
        [(1, 9, 1, 4.0, day), (2, 9, None, 13.0, day), (3, 9, None, 5.5, day), (4, 8, None, 2.0, day), (5, 9, None, None, day)],
        "payment_id long, account_id long, schedule_id long, amount_paid double, paid_date date",
    )
    found = {(r[0], r[1]): r[3] for r in allocate_unmatched_payments(payments, credit).collect()}
    assert found == {(2, 1): 6.0, (2, 2): 7.0, (3, 2): 3.0, (3, None): 2.5, (4, None): 2.0}

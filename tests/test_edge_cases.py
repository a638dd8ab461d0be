"""Hand-built inputs for the rules that silently give plausible numbers when
done wrong: strict windows, row steps, tie-breaks, duplicates, dirty ids."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paylens.config import DEFAULT, SCRIPT
from paylens.functions import digits_to_long, par30_flag, risk_segment, round_half_even, suggested_action
from paylens.operators.accounts import latest_account
from paylens.operators.history import customer_history, feature_panel, latest_rows
from paylens.operators.telemetry import telemetry_in_service
from paylens.sources.credit import current_credit

D = dt.date
CREDIT = (
    "customer_id long, account_id long, schedule_id long, month date, expected_date date, expected_amount double, "
    "final_amount_paid double, days_late double, total_balance double, country string"
)
PAY = "country string, customer_id long, payment_month date, total_payment_count long, total_payment_amount double"


def _credit(spark, rows):
    return spark.createDataFrame(
        [(c, c, s, D(e.year, e.month, 1), e, x, p, dl, 0.0, "kenya") for c, s, e, x, p, dl in rows], CREDIT
    )


def _panel(spark, rows, pays, preset=DEFAULT, cutoff=D(2030, 1, 1)):
    credit = _credit(spark, rows)
    chosen = credit.select("customer_id", "account_id").distinct()
    payments = spark.createDataFrame(pays, PAY)
    return feature_panel(customer_history(chosen, credit, payments, cutoff, preset), keep=("par30", "payment_ratio"))


def _monthly(c, n, start=0, paid=100.0, late=0.0):
    return [(c, c * 1000 + i, D(2024, 1 + (start + i) % 12, 10 + (start + i) // 12), 100.0, paid, late) for i in range(n)]


def test_no_value_crosses_customers_and_short_frames_are_null(spark):
    rows = _monthly(1, 2, late=40.0) + _monthly(2, 7)
    pays = [("kenya", c, D(2024, m, 1), 1, 100.0) for c in (1, 2) for m in range(1, 13)]
    p = {(r["customer_id"], r["seq"]): r for r in _panel(spark, rows, pays).collect()}
    assert p[(2, 1)]["days_late_last_month"] is None
    assert p[(2, 3)]["max_days_late_3m"] is None
    assert p[(2, 4)]["max_days_late_3m"] == 0.0
    assert p[(2, 6)]["avg_payment_ratio_6m"] is None and p[(2, 7)]["avg_payment_ratio_6m"] == 1.0
    assert p[(1, 2)]["max_days_late_3m"] is None


def test_null_lateness_voids_following_maxima_but_par30_is_zero(spark):
    rows = _monthly(1, 8)
    rows[2] = rows[2][:5] + (None,)
    pays = [("kenya", 1, D(2024, m, 1), 1, 100.0) for m in range(1, 13)]
    p = {r["seq"]: r for r in _panel(spark, rows, pays).collect()}
    assert p[3]["par30"] == 0
    assert [p[s]["max_days_late_3m"] for s in (4, 5, 6, 7)] == [None, None, None, 0.0]
    assert all(p[s]["max_days_late_6m"] is None for s in range(4, 9))


def test_rows_are_steps_and_missing_payment_month_voids_sums(spark):
    rows = [
        (1, 1, D(2024, 1, 5), 100.0, 100.0, 0.0),
        (1, 2, D(2024, 1, 20), 100.0, 100.0, 0.0),
        (1, 3, D(2024, 3, 5), 100.0, 100.0, 0.0),
        (1, 4, D(2024, 4, 5), 100.0, 100.0, 0.0),
        (1, 5, D(2024, 5, 5), 100.0, 100.0, 0.0),
    ]
    pays = [("kenya", 1, D(2024, 1, 1), 2, 200.0), ("kenya", 1, D(2024, 4, 1), 1, 100.0), ("kenya", 1, D(2024, 5, 1), 1, 100.0)]
    p = {r["seq"]: r for r in _panel(spark, rows, pays).collect()}
    assert p[2]["month"] == D(2024, 1, 1) and p[2]["payment_ratio_1m"] == 1.0
    assert p[4]["payment_count_3m"] is None
    assert p[5]["payment_count_3m"] is None


def test_conflicting_payment_rows_fan_out_identical_ones_collapse(spark):
    rows = _monthly(1, 2)
    pays = [
        ("kenya", 1, D(2024, 1, 1), 1, 100.0),
        ("kenya", 1, D(2024, 1, 1), 1, 100.0),
        ("kenya", 1, D(2024, 2, 1), 1, 100.0),
        ("kenya", 1, D(2024, 2, 1), 2, 150.0),
        ("uganda", 1, D(2024, 2, 1), 9, 900.0),
    ]
    p = _panel(spark, rows, pays).orderBy("seq").collect()
    assert len(p) == 3


def test_zero_expected_amount_ratio_by_preset(spark):
    rows = [(1, 1, D(2024, 1, 5), 0.0, 0.0, 0.0), (1, 2, D(2024, 2, 5), 100.0, 50.0, 0.0)]
    pays = [("kenya", 1, D(2024, m, 1), 1, 1.0) for m in (1, 2)]
    dflt = {r["seq"]: r for r in _panel(spark, rows, pays, DEFAULT).collect()}
    script = {r["seq"]: r for r in _panel(spark, rows, pays, SCRIPT).collect()}
    assert dflt[1]["payment_ratio"] == 0.0 and script[1]["payment_ratio"] is None
    assert dflt[2]["payment_ratio_1m"] == 0.0 and script[2]["payment_ratio_1m"] is None


def test_nan_lateness_is_not_late(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (30.0,), (29.9,)], "d double")
    assert [r[0] for r in df.select(par30_flag("d")).collect()] == [0, 0, 1, 0]


def test_one_row_customer_is_scored_with_null_features(spark):
    p = _panel(spark, _monthly(1, 1), [])
    last = latest_rows(p).collect()
    assert len(last) == 1 and last[0]["payment_ratio_1m"] is None


def test_account_ties_go_to_greater_id_and_repeats_count_once(spark):
    rows = [
        (10, " 5", "Current", "PAYG", dt.datetime(2025, 1, 1), "kenya", dt.datetime(2024, 1, 1), "p1"),
        (11, "5", "Arrears", "PAYG", dt.datetime(2025, 1, 1), "kenya", dt.datetime(2024, 1, 1), "p2"),
        (11, "5", "Arrears", "PAYG", dt.datetime(2025, 1, 1), "kenya", dt.datetime(2024, 1, 1), "p2"),
        (12, "5", "Current", "PAYG", None, "kenya", dt.datetime(2024, 1, 1), "p3"),
        (13, "5", "Current", "PAYG", dt.datetime(2026, 1, 1), "Kenya", dt.datetime(2024, 1, 1), "p4"),
        (14, "x6", "Current", "PAYG", dt.datetime(2026, 1, 1), "kenya", dt.datetime(2024, 1, 1), "p5"),
    ]
    acc = spark.createDataFrame(
        rows,
        "account_id long, customer_id string, current_account_status string, account_type string, updated_at timestamp_ntz, "
        "company_region string, account_created_at timestamp_ntz, phone_number string",
    )
    got = latest_account(acc).collect()
    assert [(r["customer_id"], r["account_id"]) for r in got] == [(5, 11)]


def test_dirty_ids(spark):
    df = spark.createDataFrame([("12",), ("A12",), ("12x",), ("abc",), ("12-3",), (None,), (" 12 ",)], "s string")
    assert [r[0] for r in df.select(digits_to_long("s")).collect()] == [12, None, None, None, None, None, 12]


def test_tiers_at_the_cut_points(spark):
    df = spark.createDataFrame([(0.3,), (0.6,), (None,), (0.29,)], "p double")
    got = df.select(risk_segment("p"), suggested_action("p")).collect()
    assert [tuple(r) for r in got] == [
        ("Medium", "SMS Reminder"),
        ("High", "Follow Up Gentle Call"),
        (None, None),
        ("Low", "Soft SMS Reminder"),
    ]


def test_rounding_is_half_even_on_the_binary_value(spark):
    df = spark.createDataFrame([(1.015,), (2.675,), (0.125,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x")).collect()] == [1.01, 2.68, 0.12]


def test_service_period_bounds_are_inclusive(spark):
    tel = spark.createDataFrame(
        [(1, D(2024, m, 1), 1, 1, 1.0, 1.0, 1.0) for m in (1, 2, 3, 4, 5)] + [(2, D(2024, 1, 1), 1, 1, 1.0, 1.0, 1.0)],
        "customer_id long, device_timestamp_month date, days_with_data long, total_time_interval_mins long, "
        "avg_time_interval_mins double, avg_energy_consumption_kwh double, total_energy_consumption_kwh double",
    )
    per = spark.createDataFrame([(7, 1, D(2024, 4, 1), D(2024, 2, 1))], "account_id long, customer_id long, repossession_month date, created_month date")
    got = sorted((r["customer_id"], r["device_timestamp_month"].month) for r in telemetry_in_service(tel, per).collect())
    assert got == [(1, 2), (1, 3), (1, 4), (2, 1)]


def test_current_credit_keeps_newest_version_and_quarantines_ownerless(spark):
    from paylens.sources.schemas import CREDIT_HISTORY

    base = {f.name: None for f in CREDIT_HISTORY.fields}

    def row(**kw):
        r = dict(base, **kw)
        return tuple(r[f.name] for f in CREDIT_HISTORY.fields)

    t = dt.datetime
    rows = [
        row(schedule_id=1, customer_id=5, expected_date=D(2024, 1, 3), final_amount_paid=10.0, days_late=float("nan"), sync_timestamp=t(2026, 3, 1)),
        row(schedule_id=1, customer_id=5, expected_date=D(2024, 1, 3), final_amount_paid=5.0, sync_timestamp=t(2026, 2, 1)),
        row(schedule_id=2, customer_id=None, expected_date=D(2024, 1, 3), sync_timestamp=t(2026, 3, 1)),
        row(schedule_id=2, customer_id=6, expected_date=D(2024, 1, 3), sync_timestamp=t(2026, 1, 1)),
    ]
    cur = current_credit(spark.createDataFrame(rows, CREDIT_HISTORY)).collect()
    assert len(cur) == 1 and cur[0]["final_amount_paid"] == 10.0 and cur[0]["days_late"] is None
    assert cur[0]["month"] == D(2024, 1, 1)


def test_conform_columns_casts_and_fills_absent(spark):
    from pyspark.sql import types as T

    from paylens.sources.ingest import conform_columns, drop_all_null_columns, blank_to_null

    df = spark.createDataFrame([("7", "2024-01-05", "x", None), ("bad", None, "", None)], "id string, d string, extra string, e string")
    target = T.StructType([T.StructField("id", T.LongType()), T.StructField("d", T.DateType()), T.StructField("missing", T.DoubleType())])
    got = conform_columns(df, target).collect()
    assert [tuple(r) for r in got] == [(7, D(2024, 1, 5), None), (None, None, None)]
    cleaned = blank_to_null(drop_all_null_columns(df))
    assert cleaned.columns == ["id", "d", "extra"]
    assert [r["extra"] for r in cleaned.collect()] == ["x", None]

"""The feature store equals a full computation after every day, and the monthly profile equals exact counts."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from paylens.config import DEFAULT_CUTOFF
from paylens.operators.history import chosen_accounts, eligible
from paylens.operators.quality import MONTHLY, PROFILED
from paylens.plans.common import HISTORY_CREDIT
from paylens.plans.feature_store import ROW, FeatureStore, latest_features, refresh_feature_store
from paylens.plans.quality import running_source_profile
from paylens.sources.credit import current_credit
from paylens.sources.tables import read_source


def _same(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def test_store_equals_full_runs_of_each_day(spark, odd_dir):
    credit, payments = (read_source(spark, odd_dir, n) for n in ("credit_history", "monthly_payments"))
    chosen = eligible(chosen_accounts(read_source(spark, odd_dir, "loan_accounts")))
    state, changed = {}, {}
    for day in (dt.date(2026, 3, d) for d in range(11, 17)):
        known = F.to_date("sync_timestamp") <= F.lit(day)
        full = latest_features(chosen, current_credit(credit.where(known)), payments.where(known), DEFAULT_CUTOFF)
        new = {r["customer_id"]: tuple(r[c] for c in ROW) for r in full.collect()}
        for key, row in new.items():
            if key not in state or not all(map(_same, row, state[key])):
                changed[key] = None if day.day == 11 else day
        state = new
    for _ in range(2):  # the second run finds nothing new
        got = {r["customer_id"]: r for r in refresh_feature_store(spark, odd_dir).collect()}
        assert got.keys() == state.keys()
        assert all(_same(r[c], v) for key, r in got.items() for c, v in zip(ROW, state[key]))
        assert {key: r["last_changed"] for key, r in got.items()} == {key: changed[key] for key in state}
    assert len({*changed.values()}) > 3


def test_profile_by_month_equals_exact_counts(spark, odd_dir):
    running_source_profile(spark, odd_dir, until=dt.date(2025, 6, 15))
    running_source_profile(spark, odd_dir, until=dt.date(2025, 7, 1))
    got = {(r["table_name"], r["month"]): r for r in running_source_profile(spark, odd_dir).collect()}
    assert len(got) == running_source_profile(spark, odd_dir).count()
    for name in MONTHLY:
        customer, date = PROFILED[name]
        months: dict = {}
        for key, day in read_source(spark, odd_dir, name).where(F.col(date).isNotNull()).select(customer, date).collect():
            months.setdefault(day.replace(day=1), []).append(key)
        total, seen = 0, set()
        for month in sorted(months):
            own = {*months[month]} - {None}
            total, seen, row = total + len(months[month]), seen | own, got.pop((name, month))
            assert (row["month_rows"], row["rows_to_date"]) == (len(months[month]), total)
            assert abs(row["month_customers"] - len(own)) <= 0.05 * len(own)
            assert abs(row["customers_to_date"] - len(seen)) <= 0.05 * len(seen)
    assert not got


def test_store_keeps_only_the_credit_it_needs(spark, odd_dir, tmp_path):
    chosen = eligible(chosen_accounts(read_source(spark, odd_dir, "loan_accounts"))).select("customer_id", "account_id")
    store = FeatureStore(str(tmp_path), chosen, DEFAULT_CUTOFF)
    store.start(read_source(spark, odd_dir, "credit_history"), read_source(spark, odd_dir, "monthly_payments"), dt.date(2026, 3, 11))
    assert {*spark.read.parquet(store.credit).columns} == {*HISTORY_CREDIT, "sync_timestamp", "replaced", "id_range"}

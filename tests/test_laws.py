"""Laws the jobs promise: results ignore input order and partitioning, a later
history row never changes an earlier row's features, and approximate jobs
stay within their stated error of the exact ones."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from paylens.config import FEATURES
from paylens.operators.accounts import latest_account
from paylens.operators.history import customer_history, feature_panel
from paylens.plans import evaluation, quality
from paylens.sources.credit import credit_table
from paylens.sources.tables import read_source

from .oracle import rows


def _same(a, b):
    pa, pb = a.toPandas(), b.select(*a.columns).toPandas()
    return rows(pa, list(pa.columns)) == rows(pb, list(pb.columns))


def test_current_credit_ignores_order_and_partitioning(spark, odd_dir):
    raw = read_source(spark, odd_dir, "credit_history")
    shuffled = raw.repartition(13, F.rand(3)).sortWithinPartitions(F.rand(5))
    assert _same(credit_table(raw), credit_table(shuffled))


def test_chosen_account_ignores_order(spark, odd_dir):
    raw = read_source(spark, odd_dir, "loan_accounts")
    assert _same(latest_account(raw), latest_account(raw.repartition(7, F.rand(11)).orderBy(F.rand(2))))


def test_later_rows_never_change_earlier_features(spark, odd_dir):
    credit = credit_table(read_source(spark, odd_dir, "credit_history"))
    accounts = latest_account(read_source(spark, odd_dir, "loan_accounts"))
    payments = read_source(spark, odd_dir, "monthly_payments")
    full = feature_panel(customer_history(accounts, credit, payments, dt.date(2026, 3, 1)))
    cut = feature_panel(customer_history(accounts, credit, payments, dt.date(2025, 9, 1)))
    keys = ["customer_id", "seq"]
    a = full.where(F.col("month") <= F.lit(dt.date(2025, 9, 1))).select(*keys, *FEATURES)
    b = cut.select(*keys, *FEATURES)
    assert _same(a, b)


def test_approximate_profile_within_five_percent(spark, odd_dir):
    exact = {r["table_name"]: r for r in quality.table_profile(spark, odd_dir).collect()}
    approx = {r["table_name"]: r for r in quality.approx_table_profile(spark, odd_dir).collect()}
    assert set(exact) == set(approx)
    for t, e in exact.items():
        a = approx[t]
        assert (a["row_count"], a["first_date"], a["last_date"]) == (e["row_count"], e["first_date"], e["last_date"])
        assert abs(a["approx_customers"] - e["customer_count"]) <= 0.05 * e["customer_count"]


def test_approximate_deciles_differ_only_near_edges(spark, odd_dir):
    exact = {(r["customer_id"], r["seq"]): r for r in evaluation.risk_deciles(spark, odd_dir).collect()}
    approx = {(r["customer_id"], r["seq"]): r for r in evaluation.approx_risk_deciles(spark, odd_dir).collect()}
    assert set(exact) == set(approx)
    scores = sorted(r["score"] for r in exact.values())
    n = len(scores)
    for k, r in exact.items():
        d = approx[k]["risk_decile"] - r["risk_decile"]
        assert abs(d) <= 1
        if d:
            rank = sum(1 for s in scores if s < r["score"])
            # the row's score lies within the allowed rank slack of some decile edge
            assert any(abs(rank - (n - 1) * j / 10) <= 0.01 * n + 1 for j in range(1, 10))


def test_approximate_auc_within_one_percent(spark, odd_dir):
    exact = {r["dataset"]: r for r in evaluation.roc_auc(spark, odd_dir).collect()}
    approx = {r["dataset"]: r for r in evaluation.approx_roc_auc(spark, odd_dir).collect()}
    for ds, e in exact.items():
        a = approx[ds]
        assert (a["rows"], a["positives"]) == (e["rows"], e["positives"])
        if e["auc"] is None:
            assert a["auc"] is None
        else:
            assert abs(a["auc"] - e["auc"]) <= 0.01 * e["auc"]

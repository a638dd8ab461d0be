"""Jobs that fit models of their own: growing history, and the script run from raw tables to CSV."""

from __future__ import annotations

import datetime as dt
import threading

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from paylens.config import SCRIPT
from paylens.modeling.gbt import BoostingParams, MissingClassError
from paylens.operators import evaluation
from paylens.plans import jobs, model, panel
from paylens.plans.common import credit_now
from paylens.sources.tables import read_source

QUICK = BoostingParams(rounds=5)
STARTS = (dt.date(2025, 6, 1), dt.date(2025, 9, 1))


def test_windows_grow_and_ignore_later_rows(spark, small_dir, monkeypatch):
    full = [tuple(r) for r in model.walk_forward_validation(spark, small_dir, STARTS, params=QUICK).collect()]
    months = panel.build_features(spark, small_dir).groupBy("month").agg(F.count("*").alias("n"), F.sum("par30_next_month").alias("p")).collect()
    rows = lambda low, high, c: sum(r[c] for r in months if low <= r["month"] < high)
    for (start, train, test, positives, _, auc, first), end in zip(full, (dt.date(2025, 9, 1), dt.date(2025, 12, 1))):
        assert (train, test, positives) == (rows(dt.date(2023, 1, 1), start, "n"), rows(start, end, "n"), rows(start, end, "p"))
        assert auc > 0.6 and first > 0.6
    assert full[0][5] == full[0][6]
    whole = panel.build_features
    monkeypatch.setattr(model, "build_features", lambda *a: whole(*a).where("month < '2025-09-01'"))
    early = [tuple(r) for r in model.walk_forward_validation(spark, small_dir, STARTS, params=QUICK).collect()]
    assert early[0] == pytest.approx(full[0])
    assert early[1][2:4] == (0, 0) and early[1][5:] == (None, None)
    monkeypatch.setattr(model, "build_features", lambda *a: whole(*a).where("par30_next_month = 0"))
    with pytest.raises(MissingClassError):
        model.walk_forward_validation(spark, small_dir, STARTS, params=QUICK)


def test_windows_are_fitted_at_the_same_time(spark, small_dir, monkeypatch):
    together, fit = threading.Barrier(len(STARTS), timeout=60), model.fit_classifier

    def wait_and_fit(*args):
        together.wait()  # fails if another fit has to end first
        return fit(*args)

    monkeypatch.setattr(model, "fit_classifier", wait_and_fit)
    assert model.walk_forward_validation(spark, small_dir, STARTS, params=BoostingParams(rounds=1)).count() == len(STARTS)


def test_fresh_model_scores_to_csv(spark, tiny_dir):
    got = jobs.train_and_score_job(spark, tiny_dir, params=QUICK)
    eligible = panel.features_as_of(spark, tiny_dir, preset=SCRIPT).select("customer_id", "account_id")
    april = credit_now(spark, tiny_dir, ("customer_id", "account_id", "expected_date")).where("expected_date between '2026-04-01' and '2026-04-30'")
    due = eligible.join(april, ["customer_id", "account_id"], "left").groupBy("customer_id").agg(F.min("expected_date").alias("expected_date"))
    assert {tuple(r) for r in got.select("customer_id", "expected_date").collect()} == {tuple(r) for r in due.collect()}
    assert got.where("par30_probability not between 0 and 1").count() == 0
    folder = jobs.export_root(spark, tiny_dir)
    assert spark.read.option("header", True).csv(f"{folder}/fresh_predictions").count() == got.count()
    assert float(spark.read.option("header", True).csv(f"{folder}/training_report").first()["validation_auc"]) > 0.5


def test_best_setting_is_saved_and_replays_stored_predictions(spark, small_dir):
    settings = {"shallow": QUICK, "deep": BoostingParams(rounds=8, depth=5)}
    rows = model.model_selection_job(spark, small_dir, settings).collect()
    assert [(r["setting"], r["rounds"], r["depth"]) for r in rows] == [("shallow", 5, 3), ("deep", 8, 5)]
    (chosen,) = [r for r in rows if r["selected"]]
    assert chosen["validation_auc"] == max(r["validation_auc"] for r in rows) > 0.6
    assert len(PipelineModel.load(model.selected_model_path(spark, small_dir)).stages[-1].trees) == chosen["rounds"]

    history: dict = {}
    for r in panel.customer_history(spark, small_dir).orderBy("seq").collect():
        history.setdefault(r["customer_id"], []).append(r)
    newest: dict = {}
    for r in read_source(spark, small_dir, "prediction_log").orderBy("created_at").collect():
        newest[r["customer_id"], r["prediction_month"]] = (r["par30_probability"], r["risk_segment"])
    got = model.replay_stored_predictions(spark, small_dir, params=QUICK).collect()
    assert len(got) == len(newest)
    for r in got:
        mine = history.get(r["customer_id"], [])
        due = [h["par30"] for h in mine if h["month"] == r["prediction_month"]]
        known = any(h["month"] < r["prediction_month"] for h in mine)
        assert newest[r["customer_id"], r["prediction_month"]] == (r["stored_probability"], r["stored_segment"])
        assert r["went_late"] == (max(due) if due and r["prediction_month"] <= dt.date(2026, 1, 1) else None)
        assert (r["new_probability"] is not None) == known == (r["new_segment"] is not None)
    report = spark.read.parquet(model.replay_report_path(spark, small_dir)).collect()
    judged = sum(r["went_late"] is not None and r["new_probability"] is not None for r in got)
    assert sorted((r["dataset"], r["rows"]) for r in report) == [("new_probability", judged), ("stored_probability", judged)]


def test_replay_uses_the_last_row_before_the_month(spark):
    day = lambda m: dt.date(2025, m, 1)
    rows = [(1, 1, day(1), 0), (1, 2, day(2), 1), (1, 3, day(2), 0), (1, 4, day(5), 1)]  # made up for the test
    found = spark.createDataFrame(rows, "customer_id long, seq int, month date, par30 int")
    stored = [(c, day(m), 0.5, "Medium", 1) for c, m in ((1, 1), (1, 2), (1, 3), (1, 5), (1, 9), (2, 3))]
    stored = spark.createDataFrame(stored, "customer_id long, prediction_month date, par30_probability double, risk_segment string, created_at int")
    got = {(r["customer_id"], r["prediction_month"].month): (r["seq"], r["went_late"]) for r in evaluation.replayed_predictions(stored, found).collect()}
    assert got == {(1, 1): (None, 0), (1, 2): (1, 1), (1, 3): (3, None), (1, 5): (3, 1), (1, 9): (4, None), (2, 3): (None, None)}

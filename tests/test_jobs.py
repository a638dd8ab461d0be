"""End-to-end jobs with a short booster: store reruns are idempotent, tiers
agree with probabilities, and the explainer writes its three CSV tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from paylens.config import SERVICE
from paylens.functions import risk_segment, suggested_action
from paylens.modeling import gbt
from paylens.plans import jobs
from paylens.plans.panel import features_as_of

SHORT = gbt.BoostingParams(rounds=8, min_rows_per_node=5)


def _sorted(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_monthly_rerun_leaves_stores_equal(spark, tiny_dir):
    first = jobs.monthly_scoring_job(spark, tiny_dir, params=SHORT)
    root = jobs.store_root(spark, tiny_dir)
    feats1 = spark.read.parquet(f"{root}/features").drop("created_at")
    cols = [c for c in feats1.columns]
    snap_f, snap_p = _sorted(feats1, cols), _sorted(first, first.columns)
    second = jobs.monthly_scoring_job(spark, tiny_dir, params=SHORT)
    assert _sorted(spark.read.parquet(f"{root}/features").drop("created_at"), cols) == snap_f
    assert _sorted(second, second.columns) == snap_p
    bad = second.where(
        (F.col("risk_segment") != risk_segment("par30_probability")) | (F.col("action") != suggested_action("par30_probability"))
    )
    assert bad.count() == 0
    assert second.where((F.col("par30_probability") < 0) | (F.col("par30_probability") > 1)).count() == 0
    keys = second.groupBy("customer_id").count().where(F.col("count") > 1).count()
    assert keys == 0


def test_explainer_writes_three_tables(spark, tiny_dir):
    pred = jobs.explain_customers(spark, tiny_dir, params=SHORT)
    out = f"{jobs.export_root(spark, tiny_dir)}/explain"
    for name in ("prediction", "features_used", "history"):
        t = spark.read.option("header", True).csv(f"{out}/{name}")
        assert t.count() > 0
    assert pred.where(~F.col("risk_segment").isin("Low", "Medium", "High")).count() == 0
    got = pred.select("risk_segment", "par30_probability").collect()
    for r in got:
        p = r["par30_probability"]
        assert r["risk_segment"] == ("Low" if p < 0.2 else "Medium" if p < 0.5 else "High")


def test_script_scoring_keeps_advance_and_current(spark, tiny_dir):
    out = jobs.score_to_csv_job(spark, tiny_dir, params=SHORT)
    assert set(r[0] for r in out.select("current_account_status").distinct().collect()) <= {"Advance", "Current"}
    csv = spark.read.option("header", True).csv(f"{jobs.export_root(spark, tiny_dir)}/script_predictions")
    assert csv.count() == out.count()


def test_deployed_rule_scores_the_row_before_the_newest(spark, tiny_dir):
    out = {r["customer_id"]: r for r in jobs.deployed_scoring_job(spark, tiny_dir, params=SHORT).collect()}
    monthly = jobs.monthly_scoring_job(spark, tiny_dir, params=SHORT).collect()
    assert {r["customer_id"] for r in monthly} == set(out)
    assert all(out[r["customer_id"]]["newest_probability"] == pytest.approx(r["par30_probability"]) for r in monthly)
    service = {r["customer_id"]: r["month"] for r in features_as_of(spark, tiny_dir, preset=SERVICE).collect()}
    assert {c: r["deployed_month"] for c, r in out.items() if r["deployed_month"]} == service
    stored = spark.read.parquet(f"{jobs.store_root(spark, tiny_dir)}/deployed_predictions")
    assert {r["customer_id"]: r["par30_probability"] for r in stored.collect()} == {
        c: r["deployed_probability"] for c, r in out.items() if r["deployed_month"]
    }

"""The bucketed rank operators against brute force on small random tables,
including a value held by a third of all rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from paylens.operators import evaluation as ev
from paylens.operators.ranking import cumulative_by_value, exact_quantiles


@pytest.fixture(scope="module")
def scored(spark):
    rng = np.random.default_rng(7)
    n = 600
    score = np.round(rng.random(n), 2)
    score[: n // 3] = 0.5
    pdf = pd.DataFrame(
        {
            "customer_id": rng.integers(1, 50, n),
            "seq": np.arange(n),
            "dataset": rng.choice(["train", "validation", "test"], n),
            "label": (rng.random(n) < score).astype(int),
            "score": score,
        }
    )
    return pdf, spark.createDataFrame(pdf)


def test_running_totals_match_brute_force(spark, scored):
    pdf, df = scored
    cum = cumulative_by_value(df, "score", {"n": F.lit(1).cast("bigint"), "d": F.col("label").cast("bigint")}, group=("dataset",), descending=True, n_buckets=5)
    got = {(r["dataset"], r["score"]): (r["cum_n"], r["cum_d"]) for r in cum.table.collect()}
    for (ds, s), (cn, cd) in got.items():
        sub = pdf[(pdf.dataset == ds) & (pdf.score >= s)]
        assert (cn, cd) == (len(sub), int(sub.label.sum()))
    assert len(got) == pdf.groupby(["dataset", "score"]).ngroups


def test_exact_quantiles_match_linear_interpolation(spark, scored):
    pdf, df = scored
    probs = [k / 10 for k in range(1, 10)]
    got = exact_quantiles(df, "score", probs, n_buckets=7)
    want = np.quantile(pdf.score.to_numpy(), probs, method="linear")
    assert np.allclose(got, want)


def test_auc_matches_pair_count_and_ignores_monotone_transform(spark, scored):
    pdf, df = scored
    got = {r["dataset"]: r["auc"] for r in ev.roc_auc(df).collect()}
    for ds, sub in pdf.groupby("dataset"):
        pos = sub[sub.label == 1].score.to_numpy()
        neg = sub[sub.label == 0].score.to_numpy()
        want = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
        assert got[ds] == pytest.approx(want, abs=1e-12)
    t = {r["dataset"]: r["auc"] for r in ev.roc_auc(df.withColumn("score", F.exp(F.col("score") * 3))).collect()}
    assert t == pytest.approx(got)
    approx = {r["dataset"]: r["auc"] for r in ev.approx_roc_auc(df).collect()}
    for ds in got:
        assert abs(approx[ds] - got[ds]) <= 0.01 * got[ds]


def test_auc_is_null_without_both_classes(spark):
    df = spark.createDataFrame([("a", 1, 0.2), ("a", 1, 0.3)], "dataset string, label int, score double")
    assert ev.roc_auc(df).collect()[0]["auc"] is None


def test_gains_end_at_one_and_rise(spark, scored):
    _, df = scored
    g = ev.cumulative_gains(df).orderBy(F.col("score").desc()).collect()
    shares = [r["share_of_rows"] for r in g]
    assert shares == sorted(shares) and shares[-1] == 1.0 and g[-1]["share_of_defaults"] == 1.0


def test_deciles_share_bins_for_equal_scores(spark, scored):
    pdf, df = scored
    d = ev.risk_deciles(df).toPandas()
    assert d.groupby("score").risk_decile.nunique().max() == 1
    assert d.risk_decile.between(1, 10).all()


def test_quantile_positions_are_exact(spark):
    df = spark.range(91).select(F.col("id").cast("double").alias("score"), F.lit("test").alias("dataset"), F.lit(0).alias("label"))
    assert exact_quantiles(df, "score", ev.DECILE_PROBS, n_buckets=5) == [9.0 * k for k in range(1, 10)]
    deciles = {r["score"]: r["risk_decile"] for r in ev.risk_deciles(df).collect()}
    assert deciles[63.0] == 7 and deciles[64.0] == 8


def test_empty_input_and_one_bucket(spark, scored):
    _, df = scored
    assert not exact_quantiles(df.limit(0), "score", [0.5])
    assert ev.cumulative_gains(df.limit(0)).count() == 0
    assert ev.roc_auc(df.limit(0)).count() == 0
    one = cumulative_by_value(df, "score", {"n": F.lit(1).cast("bigint")}, n_buckets=1)
    assert one.table.agg(F.max("cum_n")).first()[0] == df.count()


def test_null_group_keeps_its_rows(spark, scored):
    _, df = scored
    part = df.withColumn("dataset", F.when(F.col("dataset") != "train", F.col("dataset")))
    cum = cumulative_by_value(part, "score", {"n": F.lit(1).cast("bigint")}, group=("dataset",))
    assert cum.table.agg(F.sum("n")).first()[0] == df.count()


def test_auc_of_billions_of_pairs(spark):
    n = 4_000_000_000
    counts = spark.createDataFrame([("test", 0.1, 0, n, n), ("test", 0.9, n, 0, n)], "dataset string, score double, pos long, neg long, cum_neg long")
    rows = spark.createDataFrame([("test", 1, 0.9)], "dataset string, label int, score double")
    assert ev._auc_rows(rows, ev._auc_from_counts(counts, "dataset"), "dataset").first()["auc"] == 1.0

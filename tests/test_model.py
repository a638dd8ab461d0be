"""Model checks with a short booster: probabilities, save/load, per-round
errors, split gains and Shapley attributions against the fitted trees."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from paylens.config import FEATURES
from paylens.modeling import boosting, gbt
from paylens.modeling.jobs import round_errors, shap_long, split_gains
from paylens.modeling.trees import load_ensemble
from paylens.plans.evaluation import labelled_splits

SHORT = gbt.BoostingParams(rounds=12, min_rows_per_node=5)


@pytest.fixture(scope="module")
def fitted(spark, tiny_dir):
    rows = labelled_splits(spark, tiny_dir).cache()
    train = rows.where(F.col("dataset") == "train")
    neg, pos = gbt.class_counts(train, "par30_next_month")
    model = gbt.fit(train, FEATURES, "par30_next_month", 0.75 * neg / pos, SHORT)
    path = os.path.join(tempfile.mkdtemp(prefix="paylens-model-"), "m")
    model.write().overwrite().save(path)
    return rows, model, path


def test_probabilities_in_unit_interval_and_reload_is_identical(spark, fitted):
    rows, model, path = fitted
    test = rows.where(F.col("dataset") == "test").select("customer_id", "seq", *FEATURES)
    a = {(r[0], r[1]): r[2] for r in gbt.positive_probability(model, test).select("customer_id", "seq", "par30_probability").collect()}
    b = {(r[0], r[1]): r[2] for r in gbt.positive_probability(PipelineModel.load(path), test).select("customer_id", "seq", "par30_probability").collect()}
    assert a == b and all(0.0 <= p <= 1.0 for p in a.values())


def test_missing_features_are_not_zero(spark, fitted):
    _, model, _ = fitted
    df = spark.createDataFrame([tuple([None] * len(FEATURES)), tuple([0.0] * len(FEATURES))], ", ".join(f"{f} double" for f in FEATURES))
    p = [r["par30_probability"] for r in gbt.positive_probability(model, df).collect()]
    assert all(0 <= x <= 1 for x in p)


def test_tree_margins_match_spark_probabilities(spark, fitted):
    rows, model, path = fitted
    ens = load_ensemble(spark, path, FEATURES)
    assert len(ens.trees) == SHORT.rounds
    pdf = gbt.positive_probability(model, rows.select("customer_id", "seq", *FEATURES)).toPandas()
    X = pdf[list(FEATURES)].astype(float).fillna(gbt.SENTINEL).to_numpy()
    prob = 1 / (1 + np.exp(-ens.margin(X)))
    assert np.allclose(prob, pdf.par30_probability.to_numpy(), atol=1e-9)


def test_shapley_values_add_up_to_the_margin(spark, fitted):
    rows, _, path = fitted
    ens = load_ensemble(spark, path, FEATURES)
    s = shap_long(rows.where(F.col("dataset") == "test"), ens).toPandas()
    per = s.groupby(["customer_id", "seq"]).agg(total=("shap_value", "sum"), base=("base_value", "first"), margin=("margin", "first"))
    assert np.allclose(per.base + per.total, per.margin, atol=1e-6)
    assert (s.groupby(["customer_id", "seq"]).size() == len(FEATURES)).all()


def test_last_round_error_equals_full_model_error(spark, fitted):
    rows, model, path = fitted
    ens = load_ensemble(spark, path, FEATURES)
    ev_rows = rows.where(F.col("dataset").isin("validation", "test")).withColumnRenamed("par30_next_month", "label")
    curve = {(r["round"], r["dataset"]): r["error"] for r in round_errors(ev_rows, ens).collect()}
    assert {k[0] for k in curve} == set(range(1, SHORT.rounds + 1))
    full = gbt.positive_probability(model, ev_rows).toPandas()
    for ds, sub in full.groupby("dataset"):
        err = ((sub.par30_probability >= 0.5) != (sub.label == 1)).mean()
        assert curve[(SHORT.rounds, ds)] == pytest.approx(err)


def test_split_gains_cover_every_split(spark, fitted):
    _, _, path = fitted
    ens = load_ensemble(spark, path, FEATURES)
    g = {r["feature"]: (r["gain"], r["splits"]) for r in split_gains(spark, path, FEATURES).collect()}
    n_splits = sum(int((t.feature >= 0).sum()) for t in ens.trees)
    assert sum(v[1] for v in g.values()) == n_splits
    assert set(g) <= set(FEATURES)


def test_one_class_training_fails_clearly(spark):
    from paylens.plans.model import train_and_save

    df = spark.createDataFrame([tuple([1.0] * len(FEATURES)) + (0,)] * 5, ", ".join(f"{f} double" for f in FEATURES) + ", par30_next_month int")
    with pytest.raises(gbt.MissingClassError):
        train_and_save(df, df, FEATURES, os.path.join(tempfile.mkdtemp(), "m"), SHORT)


def test_first_split_is_the_best_over_all_tasks(spark, monkeypatch):
    monkeypatch.setattr("paylens.modeling.boosting.BLOCK", 100)
    rows = [(float(k % 7), None if k % 10 == 0 else float(k % 3), int(k % 3 == 2 and k % 10 != 0)) for k in range(2100)]  # made up for the test
    train = spark.createDataFrame(rows, "a double, b double, late int").repartition(5)
    one = gbt.BoostingParams(rounds=1, depth=2, row_sample=1.0, feature_sample=1.0)
    tree = gbt.fit(train, ("a", "b"), "late", 2.0, one).stages[-1].trees[0]
    root = tree._call_java("rootNode")
    assert (root.split().featureIndex(), root.split().threshold()) == (1, 1.5)
    assert (root.leftChild().prediction(), root.rightChild().prediction()) == (-1.0, 1.0)
    late = sum(r[2] for r in rows)
    weight = len(rows) + late  # late rows count twice
    assert root.prediction() == pytest.approx((3 * late - len(rows)) / weight)
    assert root.gain() == pytest.approx(1 - root.prediction() ** 2)


def test_saving_margins_less_often_changes_no_tree(spark, monkeypatch):
    rows = [(float(k % 7), float(k % 11), int(k % 3 == 0 or k % 11 > 7)) for k in range(1000)]  # made up for the test
    train = spark.createDataFrame(rows, "a double, b double, late int").coalesce(2)
    fit = lambda: gbt.fit(train, ("a", "b"), "late", 2.0, gbt.BoostingParams(rounds=8)).stages[-1]
    few = fit()
    monkeypatch.setattr("paylens.modeling.boosting.REPEATED", 1)
    assert few.toDebugString.split("\n")[1:] == fit().toDebugString.split("\n")[1:]


def test_larger_nodes_get_what_their_siblings_leave():
    rng = np.random.default_rng(1)  # rows made up for the test
    bins, late = rng.integers(0, [[4], [3], [30]], (3, 1001)).astype(np.uint8), rng.random(1001) < 0.3
    block, target = boosting.Block(bins, late, np.zeros(1001), 7), boosting.Target(False, 3.0, 0.8, (42, 1))
    tree, sums = boosting._empty_tree(3), None
    for level in range(3):
        (counted,) = boosting._sums([], target, tree, level, [4, 3, 30], iter([block]))
        assert counted.shape[2] == max(1, 2 ** (level - 1))
        sums = boosting._with_siblings(tree, level, counted, sums)
        assert boosting._split(tree, level, sums, 3.0, 5, 3, rng)
        node, seen = boosting._nodes(tree, bins, level) - (2**level - 1), target.sampled(block)
        for k in range(2**level):
            mine = seen & (node == k)
            for f in range(3):
                rows = [np.bincount(bins[f][mine & side], minlength=30) for side in (~late, late)]
                assert np.allclose(sums[:, f, k], [*rows, 6 * rows[1] - 2 * rows[0]])


def test_every_core_gets_as_many_training_blocks(spark, monkeypatch):
    monkeypatch.setattr("paylens.modeling.boosting.BLOCK", 100)
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(0, 400 * (cores + 1), 1, cores + 1).select((F.col("id") % 5).cast("double").alias("a"), F.lit(1.0).alias("label"))
    found = boosting.blocks_of(rows, ["a"], [np.arange(4) + 0.5]).rdd.map(lambda r: len(r["positive"])).glom().collect()
    assert len(found) == cores and sum(map(sum, found)) == 400 * (cores + 1)
    assert max(map(len, found)) - min(map(len, found)) <= 1

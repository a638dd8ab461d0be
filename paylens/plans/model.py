"""Model training, scoring and explanation jobs.

A trained model is stored under the shared folder, keyed by the input folder,
cutoff and booster settings; jobs that need "the saved model" load it, and
train it first when it does not exist yet.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import __version__
from ..config import DEFAULT_CUTOFF, FEATURES, Splits
from ..functions import risk_segment
from ..modeling import gbt
from ..modeling.jobs import round_errors, shap_long, split_gains
from ..modeling.trees import load_ensemble
from ..operators import evaluation as ev
from ..operators.history import feature_panel
from ..workspace import data_key, exists, path, stage
from .common import history_for, raw
from .evaluation import labelled_splits
from .panel import build_features


def model_path(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = DEFAULT_CUTOFF,
    params: gbt.BoostingParams = gbt.BoostingParams(),
    kind: str = "par30",
) -> str:
    return path(spark, "models", kind, data_key(data_dir, cutoff, params, __version__))


def _split(spark: SparkSession, data_dir: str, name: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    return labelled_splits(spark, data_dir, cutoff).where(F.col("dataset") == name)


class Fitted(NamedTuple):
    model: PipelineModel
    rows: int
    positive_weight: float


def fit_classifier(train: DataFrame, features: tuple[str, ...], params: gbt.BoostingParams, label: str = "par30_next_month") -> Fitted:
    """Fit the class-weighted booster on ``train``.

    The rows are stored first, so the boosting passes re-read a stored table instead of recomputing the
    feature plan. They are dealt over all cores, or more tasks if there are more files, in a fixed order: the
    booster samples rows by their place, and equal rows shall give equal models."""
    keys = [c for c in ("customer_id", "seq") if c in train.columns] or [*features, label]
    cores = max(train.sparkSession.sparkContext.defaultParallelism, 1)
    rows = stage(train.select(*dict.fromkeys([*keys, *features, label])), "training-rows")
    dealt = rows.repartition(max(cores, rows.rdd.getNumPartitions()), *keys).sortWithinPartitions(*keys)
    train = stage(dealt.select(*features, label), "training-rows")
    negatives, positives = gbt.class_counts(train, label)
    if negatives == 0 or positives == 0:
        raise gbt.MissingClassError(
            f"training rows need both classes: {negatives} negative and {positives} positive rows"
        )
    weight = 0.75 * negatives / positives
    return Fitted(gbt.fit(train, features, label, weight, params), negatives + positives, float(weight))


def train_and_save(
    train: DataFrame,
    validation: DataFrame,
    features: tuple[str, ...],
    out_path: str,
    params: gbt.BoostingParams = gbt.BoostingParams(),
    label: str = "par30_next_month",
) -> DataFrame:
    """Fit on ``train``, save to ``out_path`` and report validation AUC."""
    fitted = fit_classifier(train, features, params, label)
    fitted.model.write().overwrite().save(out_path)
    val = gbt.positive_probability(PipelineModel.load(out_path), validation.select(*features, label))
    scored = val.select(F.lit("validation").alias("dataset"), F.col(label).alias("label"), F.col("par30_probability").alias("score"))
    auc = ev.roc_auc(stage(scored, "validation-scores")).select("rows", "auc").first()
    return train.sparkSession.createDataFrame(
        [(fitted.rows, int(auc["rows"]) if auc else 0, fitted.positive_weight, None if not auc else auc["auc"])],
        "train_rows bigint, validation_rows bigint, positive_weight double, validation_auc double",
    )


def walk_forward_validation(
    spark: SparkSession,
    data_dir: str,
    starts: tuple[dt.date, ...] = (dt.date(2025, 3, 1), dt.date(2025, 6, 1), dt.date(2025, 9, 1), dt.date(2025, 12, 1)),
    months: int = 3,
    params: gbt.BoostingParams = gbt.BoostingParams(),
) -> DataFrame:
    """Train on all months before each of ``starts`` and test on the ``months`` after it, with that model and with
    the first one, to see whether the ranking holds and whether retraining pays. The panel is stored by month, so
    each fit reads only its own months. The models are fitted at the same time: each is a long row of short jobs,
    which leave cores idle."""
    label = "par30_next_month"
    first_month = Splits().train[0]
    panel = stage(build_features(spark, data_dir).select("customer_id", "seq", label, *FEATURES, "month").repartition("month"), "panel-by-month", ("month",))

    def fit(start: dt.date) -> Fitted:
        return fit_classifier(panel.where((F.col("month") >= F.lit(first_month)) & (F.col("month") < F.lit(start))), FEATURES, params)

    with ThreadPoolExecutor(max(1, len(starts))) as pool:
        models = list(pool.map(inheritable_thread_target(spark)(fit), starts))
    out = []
    for start, fitted in zip(starts, models):
        first = models[0].model
        test = panel.where((F.col("month") >= F.lit(start)) & (F.col("month") < F.add_months(F.lit(start), months)))
        scored = gbt.positive_probability(first, gbt.positive_probability(fitted.model, test, "own"), "first")
        scored = stage(scored.select(F.col(label).alias("label"), "own", "first"), "window-scores")
        found = {r["dataset"]: r for r in ev.roc_auc(scored.unpivot(["label"], ["own", "first"], "dataset", "score")).collect()}
        counts = (found["own"]["rows"], found["own"]["positives"]) if found else (0, 0)
        out.append((start, fitted.rows, *counts, fitted.positive_weight, *(found[m]["auc"] if found else None for m in ("own", "first"))))
    return spark.createDataFrame(
        out,
        "test_start date, train_rows bigint, test_rows bigint, test_positives bigint, positive_weight double, auc double, first_model_auc double",
    )


def training_job(spark: SparkSession, data_dir: str, params: gbt.BoostingParams = gbt.BoostingParams()) -> DataFrame:
    """Train the class-weighted boosted-tree model on the training months,
    report validation AUC and save the model with its feature order. The panel is stored, as both sets of months need it."""
    label = "par30_next_month"
    panel = labelled_splits(spark, data_dir).where("dataset in ('train', 'validation')")
    panel = stage(panel.select("customer_id", "seq", "dataset", label, *FEATURES), "training-panel")
    return train_and_save(
        panel.where("dataset = 'train'"),
        panel.where("dataset = 'validation'"),
        FEATURES,
        model_path(spark, data_dir, params=params),
        params,
    )


def saved_model(spark: SparkSession, data_dir: str, params: gbt.BoostingParams = gbt.BoostingParams()) -> tuple[PipelineModel, str]:
    """The saved model for this input folder, trained first if absent."""
    p = model_path(spark, data_dir, params=params)
    if not exists(spark, p):
        training_job(spark, data_dir, params)
    return PipelineModel.load(p), p


def score_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model probability of next-month 30-day delinquency for the test months."""
    model, _ = saved_model(spark, data_dir)
    rows = _split(spark, data_dir, "test").select("customer_id", "seq", "schedule_id", "month", *FEATURES)
    return gbt.positive_probability(model, rows).select("customer_id", "seq", "schedule_id", "month", "par30_probability")


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error rate at 0.5 after every boosting round on validation and test."""
    _, p = saved_model(spark, data_dir)
    ens = load_ensemble(spark, p, FEATURES)
    rows = labelled_splits(spark, data_dir).where(F.col("dataset").isin("validation", "test"))
    return round_errors(rows.withColumnRenamed("par30_next_month", "label"), ens).select(
        F.col("round").cast("int"), "dataset", "error"
    )


def gain_importance(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Mean split gain per feature of the saved model, largest first."""
    _, p = saved_model(spark, data_dir)
    return split_gains(spark, p, FEATURES).orderBy(F.col("gain").desc(), "feature").limit(top)


def shap_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row Shapley attribution of the model's log-odds on the test months."""
    _, p = saved_model(spark, data_dir)
    ens = load_ensemble(spark, p, FEATURES)
    rows = _split(spark, data_dir, "test")
    return shap_long(rows, ens)


def importance_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain importance beside mean absolute Shapley value, gaps as zero."""
    gain = gain_importance(spark, data_dir).select("feature", "gain")
    shap = shap_attribution(spark, data_dir).groupBy("feature").agg(F.avg(F.abs("shap_value")).alias("mean_abs_shap"))
    return (
        gain.join(shap, "feature", "full_outer")
        .select(
            "feature",
            F.coalesce(F.col("gain"), F.lit(0.0)).alias("gain"),
            F.coalesce(F.col("mean_abs_shap"), F.lit(0.0)).alias("mean_abs_shap"),
        )
        .orderBy(F.col("mean_abs_shap").desc(), "feature")
    )


def replay_stored_predictions(
    spark: SparkSession, data_dir: str, judged_until: dt.date = dt.date(2026, 1, 1), params: gbt.BoostingParams = gbt.BoostingParams()
) -> DataFrame:
    """Repeat every stored prediction with the saved model, from what was known before its month, and set both
    beside what happened. Months after ``judged_until`` are too recent to judge. The ROC AUC of both scores on the
    judged rows is stored under ``replay_report_path``."""
    model, _ = saved_model(spark, data_dir, params)
    panel = feature_panel(history_for(spark, data_dir), keep=("par30",)).select("customer_id", "seq", "month", "par30", *FEATURES)
    rows = ev.replayed_predictions(raw(spark, data_dir, "prediction_log"), panel)
    known = F.col("seq").isNotNull()
    scored = gbt.positive_probability(model, rows, "new_probability")
    scored = scored.withColumn("new_probability", F.when(known, F.col("new_probability")))
    judged = F.when(F.col("prediction_month") <= F.lit(judged_until), F.col("went_late"))
    out = stage(
        scored.select(
            "customer_id", "prediction_month", "stored_probability", "stored_segment", "new_probability",
            risk_segment("new_probability").alias("new_segment"), judged.alias("went_late"),
        ),
        "replayed-predictions",
    )
    both = out.where("went_late is not null and new_probability is not null").withColumnRenamed("went_late", "label")
    report = ev.roc_auc(both.unpivot(["label"], ["stored_probability", "new_probability"], "dataset", "score"))
    report.write.mode("overwrite").parquet(replay_report_path(spark, data_dir))
    return out


def replay_report_path(spark: SparkSession, data_dir: str) -> str:
    return path(spark, "tables", "replay-report", data_key(data_dir))


SETTINGS = {"shallow": gbt.BoostingParams(), "deep": gbt.BoostingParams(rounds=500, depth=5)}


def model_selection_job(spark: SparkSession, data_dir: str, settings: dict[str, gbt.BoostingParams] = SETTINGS) -> DataFrame:
    """Fit each of ``settings`` on the training months, select the one that ranks the validation months best, and
    save it under ``selected_model_path``. The test months are scored for the report only. The first setting wins
    ties, and where the validation rows lack a class."""
    label = "par30_next_month"
    panel = stage(labelled_splits(spark, data_dir).select("customer_id", "seq", "dataset", label, *FEATURES), "selection-panel")
    rest = panel.where("dataset in ('validation', 'test')")
    models, out = {}, []
    for name, params in settings.items():
        models[name] = fit_classifier(panel.where("dataset = 'train'"), FEATURES, params).model
        scored = gbt.positive_probability(models[name], rest).select("dataset", F.col(label).alias("label"), F.col("par30_probability").alias("score"))
        auc = {r["dataset"]: r["auc"] for r in ev.roc_auc(stage(scored, "selection-scores")).collect()}
        out.append((name, params.rounds, params.depth, auc.get("validation"), auc.get("test")))
    best = max(out, key=lambda r: -1.0 if r[3] is None else r[3])[0]
    models[best].write().overwrite().save(selected_model_path(spark, data_dir))
    columns = "setting string, rounds int, depth int, validation_auc double, test_auc double, selected boolean"
    return spark.createDataFrame([(*r, r[0] == best) for r in out], columns)


def selected_model_path(spark: SparkSession, data_dir: str) -> str:
    return path(spark, "models", "selected", data_key(data_dir, __version__))

"""End-to-end jobs: monthly scoring, CSV scoring, customer explanations,
the research watchlist and the backtest.

Each job builds one lazy plan up to the table it scores, checkpoints that
table into the shared folder (so the writes and reports that follow re-read
it instead of recomputing the joins and windows), and writes its outputs
under the shared folder.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import (
    DEFAULT,
    DEFAULT_CUTOFF,
    EXPLAIN,
    FEATURES,
    RESEARCH,
    RESEARCH_FEATURES,
    SCRIPT,
    SERVICE,
    Preset,
    prediction_month,
    scheduled_cutoff,
)
from ..modeling import gbt
from ..operators import evaluation as ev
from ..operators.accounts import eligible_customers, newest_account
from ..operators.history import last_rows, latest_as_of
from ..operators.quality import value_counts
from ..operators.research import labelled_research_rows, research_panel, with_usage
from ..operators.scoring import with_tiers
from ..operators.telemetry import telemetry_usage_rollup
from ..sources.sinks import export_csv, write_feature_store, write_predictions
from ..workspace import data_key, exists, path, stage
from .common import HISTORY_CREDIT, credit_now, history_for, raw
from .evaluation import labelled_splits
from .model import model_path, saved_model, train_and_save
from .panel import build_features, features_as_of, scoring_panel
from .telemetry import telemetry_in_service

PREDICTION_COLUMNS = (
    "customer_id",
    "phone_number",
    "account_type",
    "current_account_status",
    "prediction_month",
    "expected_date",
    "par30_probability",
    "risk_segment",
    "action",
)


def store_root(spark: SparkSession, data_dir: str) -> str:
    """Folder of the feature store and the prediction store for an input folder."""
    return path(spark, "stores", data_key(data_dir))


def export_root(spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULT_CUTOFF) -> str:
    return path(spark, "exports", data_key(data_dir, cutoff))


def _predictions(scored: DataFrame, month: dt.date) -> DataFrame:
    """Scored rows in the columns of the prediction store."""
    named = {"prediction_month": F.lit(month), "expected_date": F.col("next_due_date")}
    return scored.withColumns(named).select(*PREDICTION_COLUMNS)


def monthly_scoring_job(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date = dt.date(2026, 4, 1),
    params: gbt.BoostingParams = gbt.BoostingParams(),
    preset: Preset = DEFAULT,
) -> DataFrame:
    """Score every eligible customer as of last month and write the feature and
    prediction stores; returns the stored predictions of this run's month.
    ``preset`` SERVICE scores each customer's last labelled row instead of the last one."""
    cutoff = scheduled_cutoff(run_date)
    month = prediction_month(cutoff)
    model, _ = saved_model(spark, data_dir, params)
    latest = stage(features_as_of(spark, data_dir, cutoff, preset), "scoring-rows")
    stores = store_root(spark, data_dir)
    write_feature_store(latest.select("customer_id", "account_id", "month", *FEATURES), f"{stores}/features")
    scored = with_tiers(gbt.positive_probability(model, latest), "par30_probability", preset.low_cut, preset.high_cut)
    write_predictions(_predictions(scored, month), f"{stores}/predictions")
    stored = spark.read.parquet(f"{stores}/predictions").where(F.col("prediction_month") == F.lit(month))
    return stored.select(*PREDICTION_COLUMNS)


def deployed_scoring_job(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = DEFAULT_CUTOFF,
    params: gbt.BoostingParams = gbt.BoostingParams(),
) -> DataFrame:
    """Each customer's score by the deployed service's rule, which takes the newest labelled history row,
    beside the score of the newest row of all. The rule's features and predictions are written to stores
    of their own; customers with a single history row have no labelled one and are not in them."""
    model, _ = saved_model(spark, data_dir, params)
    panel, due = scoring_panel(spark, data_dir, cutoff, SERVICE)
    rows = last_rows(panel, 2).join(due, "customer_id", "left")
    scored = with_tiers(gbt.positive_probability(model, rows), "par30_probability", SERVICE.low_cut, SERVICE.high_cut)
    scored = stage(scored, "deployed-scores")
    deployed = scored.where("recency = 2")
    stores = store_root(spark, data_dir)
    write_feature_store(deployed.select("customer_id", "account_id", "month", *FEATURES), f"{stores}/deployed_features")
    month = prediction_month(cutoff)
    write_predictions(_predictions(deployed, month), f"{stores}/deployed_predictions")
    of = lambda column, recency: F.max(F.when(F.col("recency") == recency, F.col(column)))
    names = {"month": "month", "probability": "par30_probability", "segment": "risk_segment"}
    return scored.groupBy("customer_id").agg(
        *(of(column, recency).alias(f"{rule}_{name}") for name, column in names.items() for rule, recency in (("deployed", 2), ("newest", 1)))
    )


def _script_predictions(spark: SparkSession, data_dir: str, cutoff: dt.date, model: PipelineModel, preset: Preset, name: str) -> DataFrame:
    """Customers that ``preset`` scores, in the script's columns; also written as a CSV table ``name`` with a header."""
    latest = features_as_of(spark, data_dir, cutoff, preset)
    scored = with_tiers(gbt.positive_probability(model, latest), "par30_probability", preset.low_cut, preset.high_cut)
    columns = ("customer_id", "prediction_month", "expected_date", "product_type", "current_account_status", "par30_probability", "risk_segment")
    named = {"prediction_month": F.lit(prediction_month(cutoff)), "expected_date": F.col("next_due_date")}
    out = stage(scored.withColumns(named).select(*columns), name.replace("_", "-"))
    export_csv(out, f"{export_root(spark, data_dir, cutoff)}/{name}")
    return out


def score_to_csv_job(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = DEFAULT_CUTOFF,
    params: gbt.BoostingParams = gbt.BoostingParams(),
) -> DataFrame:
    """Scoring under the script rules (unguarded ratios; Advance and Current
    accounts only), written as a CSV table with a header."""
    model, _ = saved_model(spark, data_dir, params)
    return _script_predictions(spark, data_dir, cutoff, model, SCRIPT, "script_predictions")


def train_and_score_job(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = DEFAULT_CUTOFF,
    params: gbt.BoostingParams = gbt.BoostingParams(),
) -> DataFrame:
    """Script run from raw tables to CSV: train a new model under the script rules, save it with a report of its
    validation AUC, and score next month. Due dates come from the chosen account only."""
    preset = SCRIPT.with_(own_due_dates=True)
    panel = stage(ev.tag_splits(build_features(spark, data_dir, cutoff, preset), preset.splits), "script-panel")
    of = lambda name: panel.where(F.col("dataset") == name)
    saved = model_path(spark, data_dir, cutoff, params, "script")
    report = train_and_save(of("train"), of("validation"), FEATURES, saved, params)
    export_csv(report, f"{export_root(spark, data_dir, cutoff)}/training_report")
    return _script_predictions(spark, data_dir, cutoff, PipelineModel.load(saved), preset, "fresh_predictions")


def flagged_customers(log: DataFrame, month: dt.date = dt.date(2026, 3, 1), segment: str = "High") -> DataFrame:
    """Customers stored with ``segment`` for ``month``."""
    return (
        log.where((F.col("prediction_month") == F.lit(month)) & (F.col("risk_segment") == segment))
        .select("customer_id")
        .distinct()
    )


def explain_customers(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = DEFAULT_CUTOFF,
    params: gbt.BoostingParams = gbt.BoostingParams(),
) -> DataFrame:
    """Prediction, features scored and ordered history of the customers stored
    as High for the cutoff month, under the single-customer rules; the three
    tables are written as CSV."""
    ids = flagged_customers(raw(spark, data_dir, "prediction_log"), cutoff)
    model, _ = saved_model(spark, data_dir, params)
    latest = stage(features_as_of(spark, data_dir, cutoff, EXPLAIN, customer_ids=ids), "explain-rows")
    scored = with_tiers(gbt.positive_probability(model, latest), "par30_probability", EXPLAIN.low_cut, EXPLAIN.high_cut)
    prediction = stage(
        scored.select(
            "customer_id",
            F.lit(prediction_month(cutoff)).alias("prediction_month"),
            F.col("next_due_date").alias("expected_date"),
            "par30_probability",
            "risk_segment",
        ),
        "explain-prediction",
    )
    out = f"{export_root(spark, data_dir, cutoff)}/explain"
    export_csv(prediction, f"{out}/prediction")
    export_csv(latest.select("customer_id", "account_id", "month", *FEATURES), f"{out}/features_used")
    chosen = newest_account(raw(spark, data_dir, "loan_accounts"), EXPLAIN.region).join(ids, "customer_id", "left_semi")
    history = history_for(spark, data_dir, cutoff, EXPLAIN, chosen=chosen)
    export_csv(history.orderBy("customer_id", "seq"), f"{out}/history")
    return prediction


def research_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Research panel over the whole history: chosen account is the newest over
    all regions, kept only when Kenyan; usage features from device telemetry
    inside service periods."""
    chosen = newest_account(raw(spark, data_dir, "loan_accounts")).where(F.col("company_region") == RESEARCH.region)
    history = history_for(spark, data_dir, None, RESEARCH, chosen=chosen, credit=credit_now(spark, data_dir, HISTORY_CREDIT))
    rollup = telemetry_usage_rollup(telemetry_in_service(spark, data_dir))
    return research_panel(with_usage(history, rollup))


def build_research_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled research panel with 14 tenure-scaled model features."""
    return labelled_research_rows(research_rows(spark, data_dir))


def research_model(spark: SparkSession, data_dir: str, params: gbt.BoostingParams = gbt.BoostingParams()):
    """The research model for this input folder, trained first if absent."""
    p = model_path(spark, data_dir, params=params, kind="research")
    if not exists(spark, p):
        tagged = stage(ev.tag_splits(build_research_features(spark, data_dir)), "research-panel")
        train_and_save(
            tagged.where(F.col("dataset") == "train"),
            tagged.where(F.col("dataset") == "validation"),
            RESEARCH_FEATURES,
            p,
            params,
        )
    return PipelineModel.load(p)


def watchlist(spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULT_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """(tier counts, outreach list) of currently eligible customers scored with
    the research model on their last row at or before the cutoff."""
    model = research_model(spark, data_dir)
    ids = eligible_customers(raw(spark, data_dir, "loan_accounts"), RESEARCH.region, "PAYG", RESEARCH.eligible_statuses)
    panel = research_rows(spark, data_dir).join(ids.select("customer_id"), "customer_id", "left_semi")
    latest = latest_as_of(panel, cutoff)
    scored = stage(
        with_tiers(gbt.positive_probability(model, latest, "risk_score"), "risk_score", RESEARCH.low_cut, RESEARCH.high_cut),
        "watchlist",
    )
    counts = value_counts(scored, "risk_segment")
    outreach = scored.where(F.col("risk_segment").isin("Medium", "High")).select(
        "customer_id", "account_id", "month", "risk_score", "risk_segment", "action"
    )
    return counts, outreach


def watchlist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medium and High customers of the research watchlist, largest risk first.
    The tier counts are written beside the list."""
    counts, outreach = watchlist(spark, data_dir)
    counts.write.mode("overwrite").parquet(path(spark, "reports", data_key(data_dir), "watchlist_tier_counts"))
    return outreach.orderBy(F.col("risk_score").desc(), "customer_id")


def _long(report: str, df: DataFrame, dataset: str | None, metrics: list[str], label: str | None = None) -> DataFrame:
    ds = F.col("dataset") if dataset is None else F.lit(dataset)
    name = (lambda m: F.concat_ws(".", F.col(label).cast("string"), F.lit(m))) if label else (lambda m: F.lit(m))
    parts = [
        df.select(F.lit(report).alias("report"), ds.alias("dataset"), name(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in metrics
    ]
    return reduce(DataFrame.unionByName, parts)


def backtest_job(spark: SparkSession, data_dir: str, params: gbt.BoostingParams = gbt.BoostingParams()) -> DataFrame:
    """Score all three splits with the saved model once, then derive every
    evaluation report from that one stored table. Full reports are written
    under the shared folder; the result is a long table of their figures."""
    model, _ = saved_model(spark, data_dir, params)
    rows = labelled_splits(spark, data_dir)
    scored = stage(
        gbt.positive_probability(model, rows).select(
            "customer_id", "seq", "month", "dataset", F.col("par30_next_month").alias("label"), F.col("par30_probability").alias("score")
        ),
        "backtest-scored",
    )
    tiered = ev.tiers(scored)
    test = tiered.where(F.col("dataset") == "test")
    deciled = ev.risk_deciles(scored)
    reports = {
        "roc_auc": ev.roc_auc(scored),
        "classification_report": ev.classification_report(tiered),
        "segment_summary": ev.segment_summary(tiered),
        "decile_summary": ev.decile_summary(deciled),
        "decile_curve": ev.decile_curve(deciled),
        "cumulative_gains": ev.cumulative_gains(scored.where(F.col("dataset") == "test")),
        "outreach_outcomes": ev.outreach_outcomes(test),
        "capture_rate": ev.capture_rate(test),
    }
    out = path(spark, "reports", data_key(data_dir), "backtest")
    for name, df in reports.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    r = {n: spark.read.parquet(f"{out}/{n}") for n in reports}
    parts = [
        _long("roc_auc", r["roc_auc"], None, ["rows", "positives", "auc"]),
        _long("classification_report", r["classification_report"], None, ["precision", "recall", "f1", "support"], "entry"),
        _long("segment_summary", r["segment_summary"], None, ["rows", "default_rate"], "risk_segment"),
        _long("decile_summary", r["decile_summary"], "all", ["customers", "mean_score", "default_rate"], "risk_decile"),
        _long("capture_rate", r["capture_rate"], "test", ["total_defaults", "reached_defaults", "missed_defaults", "capture_rate"]),
        _long(
            "outreach_outcomes",
            r["outreach_outcomes"].withColumn("cell", F.concat_ws(".", F.col("reached").cast("string"), F.col("defaulted").cast("string"))),
            "test",
            ["rows", "customers"],
            "cell",
        ),
    ]
    return reduce(DataFrame.unionByName, parts)

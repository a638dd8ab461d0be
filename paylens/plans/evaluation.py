"""Backtest reports on scored panel rows.

``scored_rows`` stacks the train, validation and test months of the labelled
panel and attaches a fixed, model-free stand-in score, so every report here can
be checked exactly. ``backtest_job`` produces the same reports from the
trained model's probabilities.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CUTOFF, FEATURES, Splits
from ..operators import calibration
from ..operators import drift
from ..operators import evaluation as ev
from ..operators.scoring import with_tiers
from ..workspace import stage
from .panel import build_features, features_as_of


def labelled_splits(spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULT_CUTOFF, splits: Splits = Splits()) -> DataFrame:
    return ev.tag_splits(build_features(spark, data_dir, cutoff), splits)


def scored_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validation and test panel rows with the stand-in score."""
    return labelled_splits(spark, data_dir).select(
        "customer_id",
        "seq",
        "schedule_id",
        "month",
        "dataset",
        F.col("par30_next_month").alias("label"),
        ev.stand_in_score().alias("score"),
    )


def _tiered(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.tiers(scored_splits(spark, data_dir))


def _test(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tiered(spark, data_dir).where(F.col("dataset") == "test")


def risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk tier, follow-up action and predicted class of every scored row."""
    return _tiered(spark, data_dir).select(
        "customer_id", "seq", "dataset", "score", "risk_segment", "action", "predicted_class"
    )


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed default rate and row count per dataset and tier."""
    return ev.segment_summary(_tiered(spark, data_dir))


def _stored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows written once: decile edges and decile assignment both read
    them, and re-reading is far cheaper than rebuilding the feature panel."""
    return stage(scored_splits(spark, data_dir), "scored-rows")


def risk_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled exact-quantile risk decile of every scored row."""
    return ev.risk_deciles(_stored_scores(spark, data_dir)).select(
        "customer_id", "seq", "dataset", "score", "risk_decile"
    )


def approx_risk_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk deciles from approximate quantile edges, for very large tables."""
    return ev.risk_deciles(_stored_scores(spark, data_dir), exact=False).select(
        "customer_id", "seq", "dataset", "score", "risk_decile"
    )


def decile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean score and default rate per pooled decile."""
    return ev.decile_summary(ev.risk_deciles(_stored_scores(spark, data_dir)))


def decile_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per dataset and pooled decile."""
    return ev.decile_curve(ev.risk_deciles(_stored_scores(spark, data_dir)))


def cumulative_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative gains on the test months by descending score."""
    return ev.cumulative_gains(scored_splits(spark, data_dir).where(F.col("dataset") == "test"))


def outreach_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reached x defaulted cells on the test months."""
    return ev.outreach_outcomes(_test(spark, data_dir))


def capture_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of test-month defaults reached by the Medium and High tiers."""
    return ev.capture_rate(_test(spark, data_dir))


def outcome_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test-month defaulter with its tier and outreach outcome."""
    return ev.outcome_drilldown(_test(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the score per dataset."""
    return ev.roc_auc(_stored_scores(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC per dataset from binned scores."""
    return ev.approx_roc_auc(_stored_scores(spark, data_dir))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with their score turned into a default probability, as fitted on the validation rows."""
    scored = _stored_scores(spark, data_dir)
    pieces = calibration.fit_isotonic(scored.where(F.col("dataset") == "validation"))
    return calibration.calibrate(scored.where(F.col("dataset") == "test").select("customer_id", "seq", "score"), pieces)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support at threshold 0.6, per dataset."""
    return ev.classification_report(_tiered(spark, data_dir))


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, positives, customers, month range and default rate per split."""
    return ev.split_profile(labelled_splits(spark, data_dir))


def class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-class training weight: 0.75 x negatives / positives."""
    return ev.class_weight(labelled_splits(spark, data_dir).where(F.col("dataset") == "train"))


def outreach_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medium and High customers by latest features, with phone and next due
    date, ranked by the stand-in score."""
    latest = features_as_of(spark, data_dir)
    scored = latest.withColumn("score", ev.stand_in_score("customer_id"))
    return (
        with_tiers(scored, "score")
        .where(F.col("risk_segment").isin("Medium", "High"))
        .select("customer_id", "phone_number", "next_due_date", "score", "risk_segment", "action")
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly shift of each model feature against the training months, to tell when to retrain. Values are
    compared to 6 decimals."""
    rows = labelled_splits(spark, data_dir).select("month", "dataset", *(F.round(f, 6).alias(f) for f in FEATURES))
    training = F.col("dataset") == "train"
    return drift.feature_drift(stage(rows, "rounded-features"), FEATURES, training, ~training)

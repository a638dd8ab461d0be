"""Research feature panel: the deployed features plus device usage, scaled by
tenure, with a payment-ratio trend.

Tenure scaling divides a rolling feature by the customer's number of history
rows (floored at 1) raised to a per-feature power. The powers reproduce the
research panel as it was used: the 6-row mean ratio is divided twice, the
3-row mean ratio and the one-row lags never, every other rolling feature once.
``months_active`` counts all of a customer's rows, later ones included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import RESEARCH_FEATURES
from .history import by_customer, feature_columns, strict_rolling

# Power of months_active that divides each research feature.
TENURE_POWER = {
    "payment_ratio_1m": 0,
    "avg_payment_ratio_3m": 0,
    "avg_payment_ratio_6m": 2,
    "missed_payments_3m": 1,
    "missed_payments_6m": 1,
    "partial_payments_3m": 1,
    "avg_gap_3m": 1,
    "avg_balance_3m": 1,
    "payment_count_3m": 1,
    "payment_amount_3m": 1,
    "days_late_last_month": 0,
    "max_days_late_3m": 1,
    "max_days_late_6m": 1,
    "avg_energy_3m": 1,
    "inactive_days_3m": 1,
}


def with_usage(history: DataFrame, rollup: DataFrame) -> DataFrame:
    """History rows with that account-month's mean energy and inactive days."""
    r = rollup.select(
        "customer_id",
        "account_id",
        F.col("device_timestamp_month").alias("month"),
        "mean_energy",
        "inactive_days",
    )
    return history.join(r, ["customer_id", "account_id", "month"], "left")


def research_panel(history_with_usage: DataFrame) -> DataFrame:
    """All rows with the 14 research features (scaled), the two usage
    features, months_active, the next-row label and a last-row marker."""
    w = by_customer()
    raw = history_with_usage.select(
        "customer_id",
        "seq",
        "account_id",
        "schedule_id",
        "month",
        *feature_columns(w),
        strict_rolling(F.avg, "mean_energy", 3, w).alias("avg_energy_3m"),
        strict_rolling(F.avg, "inactive_days", 3, w).alias("inactive_days_3m"),
        F.lead("par30").over(w).cast("int").alias("par30_next_month"),
        F.lead("seq").over(w).isNull().alias("is_last"),
        F.count("month").over(Window.partitionBy("customer_id")).alias("months_active"),
    )
    tenure = F.greatest(F.col("months_active"), F.lit(1)).cast("double")
    scaled = raw.select(
        *[c for c in raw.columns if c not in TENURE_POWER],
        *[(F.col(c) / F.pow(tenure, p)).alias(c) if p else F.col(c) for c, p in TENURE_POWER.items()],
    )
    return scaled.withColumn("payment_ratio_trend", F.col("avg_payment_ratio_3m") - F.col("avg_payment_ratio_6m"))


def labelled_research_rows(panel: DataFrame) -> DataFrame:
    return panel.where(F.col("par30_next_month").isNotNull()).select(
        "customer_id",
        "seq",
        "account_id",
        "schedule_id",
        "month",
        *RESEARCH_FEATURES,
        "avg_energy_3m",
        "inactive_days_3m",
        "months_active",
        "par30_next_month",
    )

"""Scoring-side operators: due dates, tiers and actions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import risk_segment, suggested_action, threshold_class


def next_due_dates(credit: DataFrame, month: dt.date, by: tuple[str, ...] = ("customer_id",)) -> DataFrame:
    """Earliest ``expected_date`` per customer inside calendar ``month``, over
    all of the customer's accounts, or per combination of ``by``. A plain min aggregate, combined map-side,
    so a customer with many accounts does not skew the shuffle."""
    start = F.lit(month)
    return (
        credit.where((F.col("expected_date") >= start) & (F.col("expected_date") < F.add_months(start, 1)))
        .groupBy(*by)
        .agg(F.min("expected_date").alias("next_due_date"))
    )


def with_tiers(df: DataFrame, p: str, low_cut: float = 0.3, high_cut: float = 0.6, threshold: float = 0.6) -> DataFrame:
    """Add risk_segment, action and predicted_class for probability column ``p``."""
    return df.withColumns(
        {
            "risk_segment": risk_segment(p, low_cut, high_cut),
            "action": suggested_action(p, low_cut, high_cut),
            "predicted_class": threshold_class(p, threshold),
        }
    )

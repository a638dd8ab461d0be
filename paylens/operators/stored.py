"""Lookups over the stored monthly predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .history import last_rows


def latest_stored_segment(
    log: DataFrame, customer_ids: DataFrame | list[int] | None = None, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Latest stored prediction per customer: greatest prediction month, reruns
    of one month resolved by the latest ``created_at``.

    ``customer_ids`` (a list or a one-column DataFrame of ids) limits the
    lookup; the filter is applied before the aggregation. ``extra`` names further
    columns to take from the same row."""
    if isinstance(customer_ids, list):
        log = log.where(F.col("customer_id").isin(customer_ids))
    elif customer_ids is not None:
        log = log.join(customer_ids.select("customer_id"), "customer_id", "left_semi")
    cols = ["prediction_month", "created_at", "par30_probability", "risk_segment", "action", *extra]
    best = log.groupBy("customer_id").agg(F.max(F.struct(*cols)).alias("_p"))
    return best.select(
        "customer_id",
        "_p.prediction_month",
        "_p.par30_probability",
        "_p.risk_segment",
        "_p.action",
        "_p.created_at",
        *(f"_p.{c}" for c in extra),
    )


def final_monthly_predictions(log: DataFrame) -> DataFrame:
    """One prediction per customer and month: the latest rerun."""
    return log.groupBy("customer_id", "prediction_month").agg(
        F.max_by("risk_segment", "created_at").alias("risk_segment")
    )


def segment_migration(log: DataFrame) -> DataFrame:
    """Customers moving between stored tiers from one calendar month to the
    next; a gap month breaks the chain."""
    final = final_monthly_predictions(log)
    w = Window.partitionBy("customer_id").orderBy("prediction_month")
    prev = final.select(
        "customer_id",
        "prediction_month",
        F.lag("prediction_month").over(w).alias("prev_month"),
        F.lag("risk_segment").over(w).alias("from_segment"),
        F.col("risk_segment").alias("to_segment"),
    )
    return (
        prev.where(F.col("prev_month") == F.add_months("prediction_month", -1))
        .groupBy("prediction_month", "from_segment", "to_segment")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def collections_call_sheet(log: DataFrame, history: DataFrame, rows: int = 5) -> DataFrame:
    """Customers whose latest stored tier is Medium or High, each with the last ``rows`` rows of its
    repayment history (recency 1 is the newest). A customer without history has one row, recency 0."""
    flagged = latest_stored_segment(log, extra=("phone_number", "expected_date")).where(F.col("risk_segment").isin("Medium", "High"))
    flagged = flagged.select("customer_id", "phone_number", "risk_segment", "action", F.col("expected_date").alias("next_due_date"))
    recent = last_rows(history, rows).select(
        "customer_id", "recency", "expected_date", "expected_amount", "final_amount_paid", "days_late"
    )
    return flagged.join(recent, "customer_id", "left").select(
        "customer_id",
        F.coalesce("recency", F.lit(0)).alias("recency"),
        *flagged.columns[1:],
        *recent.columns[2:],
    )


def risk_dashboard(log: DataFrame, credit: DataFrame) -> DataFrame:
    """Customers and money at risk by prediction month, account status and risk tier, with subtotals where
    status, tier or both are NULL. The newest prediction of each customer and month counts; its due amount
    is what the customer's current instalments of that month expect, over all accounts."""
    cols = ("current_account_status", "risk_segment", "par30_probability")
    newest = log.groupBy("customer_id", "prediction_month").agg(F.max_by(F.struct(*cols), "created_at").alias("row"))
    due = credit.groupBy("customer_id", F.col("month").alias("prediction_month")).agg(F.sum("expected_amount").alias("due"))
    rows = newest.select("customer_id", "prediction_month", "row.*").join(due, ["customer_id", "prediction_month"], "left")
    rows = rows.withColumn("due", F.coalesce("due", F.lit(0.0)))
    month, status, segment = "prediction_month", "current_account_status", "risk_segment"
    sets = [[F.col(c) for c in by] for by in ((month, status, segment), (month, status), (month, segment), (month,))]
    return rows.groupingSets(sets, month, status, segment).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("par30_probability").alias("mean_probability"),
        F.sum("due").alias("due_amount"),
        F.sum(F.col("par30_probability") * F.col("due")).alias("amount_at_risk"),
    )

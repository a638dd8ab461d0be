"""Streaming jobs over the credit, payment and status-event feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import EXTRACTED
from ..functions import month_start
from ..operators.point_in_time import MONEY
from ..sources.credit import conform_current
from ..sources.ingest import clean_status_changes
from ..sources.schemas import CREDIT_HISTORY, CURRENT_CREDIT_COLUMNS, INSTALLMENT_PAYMENTS, STATUS_CHANGES
from ..sources.tables import read_source
from .. import __version__
from ..workspace import data_key, path
from .keyed_table import KeyedStream, feed_path


def _root(spark: SparkSession, name: str, data_dir: str, updates: DataFrame) -> str:
    """Stream folder keyed by input, library version and the shape of the
    running state, so a changed job never resumes from an incompatible
    checkpoint."""
    return path(spark, "streams", name, data_key(data_dir, __version__, updates.schema.simpleString()))


def _source(spark: SparkSession, data_dir: str, name: str, schema, max_files: int | None) -> DataFrame:
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(feed_path(data_dir, name))


def credit_updates(feed: DataFrame) -> DataFrame:
    """Newest version per instalment; an arriving version changes the state
    only when its sync time is greater, so late stale copies never win."""
    cols = [c for c in CURRENT_CREDIT_COLUMNS if c not in ("schedule_id", "month")]
    return feed.groupBy("schedule_id").agg(F.max_by(F.struct(*cols), "sync_timestamp").alias("v")).select(
        "schedule_id", *[F.col(f"v.{c}").alias(c) for c in cols]
    )


def finish_credit(table: DataFrame) -> DataFrame:
    """The published current-credit table: owners only, month added, NaN
    lateness as NULL."""
    return conform_current(table).where(F.col("customer_id").isNotNull()).select(*CURRENT_CREDIT_COLUMNS)


def credit_quarantine(table: DataFrame) -> DataFrame:
    """Current versions without an owner: kept in the keyed table, but not published. They leave the quarantine
    as soon as a newer version names an owner."""
    return conform_current(table).where(F.col("customer_id").isNull()).select(*CURRENT_CREDIT_COLUMNS)


def credit_stream(spark: SparkSession, data_dir: str, root: str | None = None, max_files: int | None = None) -> KeyedStream:
    updates = credit_updates(_source(spark, data_dir, "credit_history", CREDIT_HISTORY, max_files))
    return KeyedStream(root or _root(spark, "credit", data_dir, updates), ["schedule_id"], updates)


def stream_credit_upsert(spark: SparkSession, data_dir: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Keep the current credit table up to date from the credit feed. ``credit_quarantine`` gives the current
    versions that are held back because they have no owner."""
    stream = credit_stream(spark, data_dir, root, max_files)
    stream.run()
    return finish_credit(stream.read(spark))


def payment_month_updates(feed: DataFrame) -> DataFrame:
    """Running payment count and amount per account and payment month. No
    watermark: a payment for any past month still updates its total."""
    return feed.groupBy("account_id", month_start("paid_date").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount_paid").alias("amount")
    )


def stream_payment_month_totals(spark: SparkSession, data_dir: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Payment totals per account and month from the raw payment feed."""
    updates = payment_month_updates(_source(spark, data_dir, "installment_payments", INSTALLMENT_PAYMENTS, max_files))
    stream = KeyedStream(root or _root(spark, "payments", data_dir, updates), ["account_id", "month"], updates)
    stream.run()
    amount = F.coalesce(F.col("amount"), F.lit(0.0)).alias("amount")
    return stream.read(spark).select("account_id", "month", F.col("payments").cast("bigint"), amount)


def default_alert_updates(feed: DataFrame) -> DataFrame:
    """First default date and number of default events per account."""
    return (
        clean_status_changes(feed)
        .where(F.col("account_status_in_default") == 1)
        .groupBy("account_id")
        .agg(F.min("status_date").alias("first_default_date"), F.count(F.lit(1)).alias("default_events"))
    )


def stream_repossession_alerts(spark: SparkSession, data_dir: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Accounts that entered a default status, from the status event feed."""
    updates = default_alert_updates(_source(spark, data_dir, "status_changes", STATUS_CHANGES, max_files))
    stream = KeyedStream(root or _root(spark, "alerts", data_dir, updates), ["account_id"], updates)
    stream.run()
    return stream.read(spark).select("account_id", "first_default_date", F.col("default_events").cast("bigint"))


def paid_in_time_updates(feed: DataFrame, schedules: DataFrame, days: int) -> DataFrame:
    """Amount paid on each scheduled instalment before it is ``days`` late. No watermark: a payment that arrives
    late still counts by its own date."""
    due = schedules.select("schedule_id", "expected_date")
    given = feed.where("schedule_id is not null and amount_paid is not null").join(due, "schedule_id")
    in_time = given.where(F.col("paid_date") < F.date_add("expected_date", days))
    return in_time.groupBy("schedule_id").agg(F.sum(F.col("amount_paid").cast(MONEY)).alias("paid"))


def unpaid_alerts(schedules: DataFrame, paid: DataFrame, today: dt.date, days: int) -> DataFrame:
    """An alert for each instalment that is ``days`` late by ``today`` and wasn't paid in full before. Those without
    any payment are in ``schedules`` alone."""
    alert = F.date_add("expected_date", days)
    late = schedules.where(alert <= F.lit(today)).join(paid, "schedule_id", "left")
    unpaid = F.col("expected_amount").cast(MONEY) - F.coalesce("paid", F.lit(0))
    return late.where(unpaid > 0).select("schedule_id", "customer_id", alert.alias("alert_date"), unpaid.cast("double").alias("unpaid_amount"))


def stream_par30_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None, max_files: int | None = None, today: dt.date = EXTRACTED, days: int = 30
) -> DataFrame:
    """Instalments still unpaid 30 days after their due date, from the payment feed. Each run takes in the payments
    that have arrived; an alert is lowered or withdrawn by a payment that was made in time."""
    schedules = read_source(spark, data_dir, "installment_schedules")
    updates = paid_in_time_updates(_source(spark, data_dir, "installment_payments", INSTALLMENT_PAYMENTS, max_files), schedules, days)
    stream = KeyedStream(root or _root(spark, "par30", data_dir, updates), ["schedule_id"], updates)
    stream.run()
    return unpaid_alerts(schedules, stream.read(spark), today, days)

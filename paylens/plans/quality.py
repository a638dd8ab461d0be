"""Source ingestion and data-quality jobs."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality as q
from ..sources import ingest
from ..workspace import data_key, exists, path
from .common import raw


def ingest_monthly_payments(spark: SparkSession, data_dir: str, country: str = "kenya") -> DataFrame:
    """One country's monthly payment totals, all-NULL columns dropped and empty
    strings nulled."""
    return ingest.monthly_payments_for(raw(spark, data_dir, "monthly_payments"), country)


def ingest_device_telemetry(spark: SparkSession, data_dir: str, country: str = "kenya") -> DataFrame:
    """One country's monthly device usage, cleaned the same way."""
    return ingest.device_telemetry_for(raw(spark, data_dir, "device_telemetry"), country)


def ingest_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status events with malformed account ids dropped and a default flag."""
    return ingest.clean_status_changes(raw(spark, data_dir, "status_changes"))


def _profiled(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {n: raw(spark, data_dir, n).select(*q.PROFILED[n]) for n in q.PROFILED}


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, distinct customers and date range of each raw source."""
    return q.profiles(_profiled(spark, data_dir))


def approx_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same profile with an approximate (HyperLogLog) customer count."""
    return q.profiles(_profiled(spark, data_dir), approx=True)


def account_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each account status, largest first."""
    return q.value_counts(raw(spark, data_dir, "loan_accounts"), "current_account_status", "status")


def duplicate_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows and conflicting keys in each raw source."""
    parts = [q.duplicate_audit(n, raw(spark, data_dir, n), key) for n, key in q.AUDIT_KEYS.items()]
    return reduce(DataFrame.unionByName, parts)


def running_source_profile(spark: SparkSession, data_dir: str, until: dt.date | None = None) -> DataFrame:
    """Rows and distinct customers of each source by month and to date.

    Only months after the last one stored are read (up to ``until``, if given). Each leaves a summary with a
    sketch of its customers, and the totals to date come from the summaries."""
    root = path(spark, "tables", "source-profiles", data_key(data_dir))
    for name in q.MONTHLY:
        column = q.PROFILED[name][1]
        table, rows = f"{root}/table_name={name}", raw(spark, data_dir, name).where(F.col(column).isNotNull())
        if exists(spark, f"{table}/_SUCCESS"):
            last = spark.read.schema("month date").parquet(table).agg(F.max("month")).first()[0]
            if last is not None:
                rows = rows.where(F.col(column) >= F.add_months(F.lit(last), 1))
        if until is not None:
            rows = rows.where(F.col(column) < F.add_months(F.trunc(F.lit(until), "MM"), 1))
        summary = q.month_summaries(rows, column)
        summary.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(table)
    return q.running_profile(spark.read.schema(q.SUMMARY).parquet(root))

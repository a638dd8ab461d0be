"""Repossession and device-usage jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import EXTRACTED
from ..operators import telemetry as tm
from ..sources import ingest
from .common import raw


def _clean_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.clean_status_changes(raw(spark, data_dir, "status_changes"))


def _clean_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.device_telemetry_for(raw(spark, data_dir, "device_telemetry"))


def last_repossession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest repossession date per account."""
    return tm.last_repossession(_clean_status(spark, data_dir))


def repossession_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation-to-repossession months of repossessed Kenyan accounts."""
    return tm.repossession_periods(last_repossession(spark, data_dir), raw(spark, data_dir, "loan_accounts"))


def telemetry_in_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device usage months inside service periods."""
    return tm.telemetry_in_service(_clean_telemetry(spark, data_dir), repossession_periods(spark, data_dir))


def telemetry_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage share, normalised time, inactive days and energy per account month."""
    return tm.telemetry_usage_rollup(telemetry_in_service(spark, data_dir))


def monthly_telemetry_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with data, minutes and energy per customer and month."""
    return tm.monthly_telemetry_totals(_clean_telemetry(spark, data_dir))


def device_usage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device usage of each customer over its whole observed span."""
    return tm.device_usage_profile(telemetry_in_service(spark, data_dir))


def repossession_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of accounts still in service by region and months since opening."""
    accounts = raw(spark, data_dir, "loan_accounts")
    return tm.repossession_survival(accounts, last_repossession(spark, data_dir), EXTRACTED.replace(day=1))

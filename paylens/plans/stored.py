"""Jobs over the stored prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import stored as st
from ..workspace import data_key, path
from .common import credit_now, history_for, raw


def latest_stored_segment(spark: SparkSession, data_dir: str, customer_ids: list[int] | None = None) -> DataFrame:
    """Latest stored prediction per customer, for all or for given ids."""
    return st.latest_stored_segment(raw(spark, data_dir, "prediction_log"), customer_ids)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month movement between stored tiers."""
    return st.segment_migration(raw(spark, data_dir, "prediction_log"))


def collections_call_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers stored as Medium or High risk, with phone, action and last five instalments."""
    return st.collections_call_sheet(raw(spark, data_dir, "prediction_log"), history_for(spark, data_dir))


def risk_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table that the risk dashboard reads, and return it."""
    table = path(spark, "tables", "risk-dashboard", data_key(data_dir))
    credit = credit_now(spark, data_dir, ("customer_id", "month", "expected_amount"))
    rows = st.risk_dashboard(raw(spark, data_dir, "prediction_log"), credit)
    rows.write.mode("overwrite").parquet(table)
    return spark.read.schema(rows.schema).parquet(table)

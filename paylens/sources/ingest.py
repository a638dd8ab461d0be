"""Cleaning steps applied when a raw source is read.

Upstream extracts carry columns that are never filled, empty strings standing
for missing text, and free-text ids. These steps normalise them before any job
uses the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import blank_to_null as _blank, default_status_flag, digits_to_long


def conform_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in its order, cast to its types; a column
    the input lacks comes back as NULL and extra input columns are dropped.
    Casts that fail (such as text that is not a number) give NULL."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).try_cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def drop_all_null_columns(df: DataFrame) -> DataFrame:
    """Remove columns that hold no value in any row; a table without rows keeps all.

    One aggregate of non-NULL counts decides; its single result row is the
    only thing collected."""
    n, *counts = df.agg(F.count(F.lit(1)), *[F.count(F.col(c)) for c in df.columns]).first()
    return df.select(*[c for c, filled in zip(df.columns, counts) if filled or not n])


def blank_to_null(df: DataFrame) -> DataFrame:
    """Turn exactly-empty strings into NULL in every text column."""
    return df.select(
        *[_blank(c).alias(c) if isinstance(df.schema[c].dataType, T.StringType) else F.col(c) for c in df.columns]
    )


def clean_source(df: DataFrame) -> DataFrame:
    """All-NULL columns dropped first, then empty strings nulled."""
    return blank_to_null(drop_all_null_columns(df))


def monthly_payments_for(payments: DataFrame, country: str = "kenya") -> DataFrame:
    """One country's monthly payment totals, cleaned; repeated and conflicting
    rows are all kept."""
    clean = clean_source(payments).where(F.col("country") == country)
    keep = ["customer_id", "payment_month", "customer_type", "total_payment_count", "total_payment_amount"]
    return clean.select(*[c for c in keep if c in clean.columns])


TELEMETRY_COLUMNS = (
    "customer_id",
    "device_timestamp_month",
    "days_with_data",
    "total_time_interval_mins",
    "avg_time_interval_mins",
    "avg_energy_consumption_kwh",
    "total_energy_consumption_kwh",
)


def device_telemetry_for(telemetry: DataFrame, country: str = "kenya") -> DataFrame:
    """One country's monthly device usage, cleaned ("clean telemetry")."""
    clean = clean_source(telemetry).where(F.col("country") == country)
    return clean.select(*[c for c in TELEMETRY_COLUMNS if c in clean.columns])


def clean_status_changes(status: DataFrame) -> DataFrame:
    """Status events with a well-formed account id, typed as an integer, and a
    flag for statuses that mean default ("clean status events")."""
    return (
        status.withColumn("account_id", digits_to_long("account_id"))
        .where(F.col("account_id").isNotNull())
        .select(
            "account_id",
            "current_status",
            "status_date",
            default_status_flag("current_status").alias("account_status_in_default"),
        )
    )

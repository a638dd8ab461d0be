"""Profiles and audits of the raw sources, run before any job trusts them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import digits_to_long, month_start

# Customer column and date column profiled for each source.
PROFILED = {
    "credit_history": ("customer_id", "expected_date"),
    "monthly_payments": ("customer_id", "payment_month"),
    "device_telemetry": ("customer_id", "device_timestamp_month"),
    "loan_accounts": ("customer_id", "account_created_at"),
}

# Key of each source that later jobs rely on.
AUDIT_KEYS = {
    "credit_history": ("schedule_id",),
    "monthly_payments": ("customer_id", "payment_month"),
    "device_telemetry": ("customer_id", "device_timestamp_month"),
    "loan_accounts": ("account_id",),
    "status_changes": ("account_id", "status_date"),
}


def _customer(name: str, df: DataFrame) -> Column:
    c = PROFILED[name][0]
    return digits_to_long(c) if name == "loan_accounts" else F.col(c)


def profile(name: str, df: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Row count, distinct customers and date range of one source."""
    cust = _customer(name, df)
    d = F.to_date(F.col(PROFILED[name][1]))
    distinct = F.approx_count_distinct(cust, rsd).cast("double") if approx else F.count_distinct(cust)
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        distinct.alias("approx_customers" if approx else "customer_count"),
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date"),
    )


def profiles(tables: dict[str, DataFrame], approx: bool = False) -> DataFrame:
    return reduce(DataFrame.unionByName, [profile(n, df, approx) for n, df in tables.items()])


def value_counts(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Frequency of each non-NULL value, largest first, then by value."""
    a = alias or column
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias(a))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col(a).asc())
    )


def duplicate_audit(name: str, df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Rows, distinct rows, repeated rows and key values held by two or more
    distinct rows. Grouping treats NULL as equal to NULL and NaN to NaN."""
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct.groupBy(*key).agg(F.count(F.lit(1)).alias("_versions"), F.sum("_copies").alias("_rows"))
    return per_key.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("_versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        (F.coalesce(F.sum("_rows"), F.lit(0)) - F.coalesce(F.sum("_versions"), F.lit(0))).cast("bigint").alias("repeated_rows"),
        F.count_if(F.col("_versions") >= 2).alias("conflicting_keys"),
    )


MONTHLY = ("credit_history", "monthly_payments", "device_telemetry")  # sources profiled month by month
SUMMARY = "table_name string, month date, month_rows long, customers binary"
SKETCH_BITS = 14  # a sketch takes 16 KB at most, with a standard error below 1 %


def month_summaries(rows: DataFrame, date_column: str) -> DataFrame:
    """Row count and a HyperLogLog sketch of the customers of each month."""
    return rows.groupBy(month_start(date_column).alias("month")).agg(
        F.count(F.lit(1)).alias("month_rows"), F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers")
    )


def running_profile(summaries: DataFrame) -> DataFrame:
    """Counts of each table's months, alone and together with all earlier months. ``summaries`` has one
    row per table and month; a customer seen in several months counts once to date."""
    so_far = Window.partitionBy("table_name").orderBy("month")
    return summaries.select(
        "table_name",
        "month",
        "month_rows",
        F.sum("month_rows").over(so_far).alias("rows_to_date"),
        F.hll_sketch_estimate("customers").cast("double").alias("month_customers"),
        F.hll_sketch_estimate(F.hll_union_agg("customers").over(so_far)).cast("double").alias("customers_to_date"),
    )

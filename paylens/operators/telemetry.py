"""Repossession periods and device usage inside them.

A repossessed account's service period runs from its creation month to its
repossession month. Device usage outside that period belongs to nobody's loan
and is removed before usage features are rolled up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import month_start, round_half_even
from .accounts import newest_account


def last_repossession(clean_status: DataFrame) -> DataFrame:
    """Latest repossession date per account; the status is compared
    lower-cased, so 'Pending Repossession' does not count."""
    return (
        clean_status.where((F.lower("current_status") == "repossession") & F.col("status_date").isNotNull())
        .groupBy("account_id")
        .agg(F.max("status_date").alias("repossession_date"))
    )


def repossession_periods(last_repo: DataFrame, accounts: DataFrame, region: str = "kenya") -> DataFrame:
    """Service period of each repossessed account that is its customer's newest
    account (over all regions) and lies in ``region``."""
    newest = newest_account(accounts).where(F.col("company_region") == region)
    return last_repo.join(newest.select("account_id", "customer_id", "account_created_at"), "account_id").select(
        "account_id",
        "customer_id",
        month_start("repossession_date").alias("repossession_month"),
        month_start("account_created_at").alias("created_month"),
    )


def telemetry_in_service(clean_telemetry: DataFrame, periods: DataFrame) -> DataFrame:
    """Usage months inside a service period of the customer, or every month of
    a customer without a period. The bounds are applied after the left join:
    inside the join condition they would keep unmatched rows with NULLs."""
    p = periods.select("customer_id", "account_id", "created_month", "repossession_month")
    j = clean_telemetry.join(p, "customer_id", "left")
    m = F.col("device_timestamp_month")
    inside = (F.col("created_month") <= m) & (m <= F.col("repossession_month"))
    return j.where(F.col("account_id").isNull() | inside).select(*clean_telemetry.columns, *p.columns[1:])


def telemetry_usage_rollup(in_service: DataFrame) -> DataFrame:
    """Per customer, account and month: usage share, normalised usage time,
    inactive days and energy, each rounded half-to-even to 2 places.

    Month is a group key, so the observation span is always zero and counts as
    one day and one minute."""
    g = in_service.where(F.col("account_id").isNotNull()).groupBy("customer_id", "account_id", "device_timestamp_month")
    r = g.agg(
        F.coalesce(F.sum("days_with_data"), F.lit(0)).alias("d"),
        F.coalesce(F.sum("total_time_interval_mins"), F.lit(0)).alias("m"),
        F.stddev_samp("days_with_data").alias("s"),
        F.avg("total_energy_consumption_kwh").alias("e"),
    )
    span_days, span_mins = 1.0, 1.0
    return r.select(
        "customer_id",
        "account_id",
        "device_timestamp_month",
        round_half_even("s").alias("std_dayswithdata"),
        round_half_even("e").alias("mean_energy"),
        round_half_even(F.col("d") / span_days).alias("pct_times_used"),
        round_half_even(F.col("m") / span_mins).alias("normalized_time_usage"),
        round_half_even(span_days - F.col("d")).alias("inactive_days"),
    )


def monthly_telemetry_totals(clean_telemetry: DataFrame) -> DataFrame:
    return clean_telemetry.groupBy("customer_id", "device_timestamp_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("days_with_data"), F.lit(0)).cast("bigint").alias("days_with_data"),
        F.coalesce(F.sum("total_time_interval_mins"), F.lit(0)).cast("bigint").alias("total_time_interval_mins"),
        F.coalesce(F.sum("total_energy_consumption_kwh"), F.lit(0.0)).alias("total_energy_consumption_kwh"),
    )


def device_usage_profile(in_service: DataFrame) -> DataFrame:
    """Usage share, normalised usage time, inactive days and energy of each customer and account over the
    whole span of its usage months; customers never repossessed have a NULL account."""
    r = in_service.groupBy("customer_id", "account_id").agg(
        F.min("device_timestamp_month").alias("first_month"),
        F.max("device_timestamp_month").alias("last_month"),
        F.sum("days_with_data").alias("d"),
        F.sum("total_time_interval_mins").alias("m"),
        F.stddev_samp("days_with_data").alias("s"),
        F.avg("total_energy_consumption_kwh").alias("e"),
    )
    span = F.datediff("last_month", "first_month")
    days, minutes = F.greatest(span, F.lit(1)), F.greatest(span * 1440, F.lit(1))
    return r.select(
        "customer_id",
        "account_id",
        "first_month",
        "last_month",
        round_half_even(F.col("d") / days).alias("pct_times_used"),
        round_half_even(F.col("m") / minutes).alias("normalized_time_usage"),
        round_half_even((days - F.col("d")).cast("double")).alias("inactive_days"),
        round_half_even("s").alias("std_dayswithdata"),
        round_half_even("e").alias("mean_energy"),
    )


def repossession_survival(accounts: DataFrame, last_repo: DataFrame, last_month: dt.date) -> DataFrame:
    """Share of PAYG accounts still in service by months since opening, per region (Kaplan-Meier estimate).

    Accounts not repossessed by ``last_month`` are followed until then: they count as in service for as long
    as they were seen, and not at all after that."""
    payg = accounts.where(F.col("account_type") == "PAYG").dropDuplicates(["account_id"])
    end = last_repo.select("account_id", month_start("repossession_date").alias("end")).where(F.col("end") <= F.lit(last_month))
    months = F.months_between(F.coalesce("end", F.lit(last_month)), month_start("account_created_at")).cast("int")
    seen = payg.join(end, "account_id", "left").select("company_region", months.alias("months_in_service"), F.col("end").isNotNull().alias("ended"))
    counts = seen.where("months_in_service >= 0").groupBy("company_region", "months_in_service").agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if("ended").alias("repossessed")
    )
    region = Window.partitionBy("company_region")  # one row per month of service
    at_risk = F.sum("accounts").over(region.orderBy(F.desc("months_in_service")))
    ends = counts.withColumn("at_risk", at_risk).where("repossessed > 0")
    share = F.product(1 - F.col("repossessed") / F.col("at_risk")).over(region.orderBy("months_in_service"))
    return ends.select("company_region", "months_in_service", "at_risk", "repossessed", share.alias("in_service_share"))

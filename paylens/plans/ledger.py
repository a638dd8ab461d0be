"""Ledger and portfolio delinquency jobs on current credit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import ledger as lg
from ..operators import portfolio as pf
from .common import credit_now, raw


def derived_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported and date-derived lateness per instalment, and a balance flag."""
    cols = ("schedule_id", "days_late", "final_paid_date", "expected_date", "total_balance")
    return lg.derived_lateness(credit_now(spark, data_dir, cols))


def monthly_credit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected, paid and balance sums and median lateness per customer and month."""
    cols = ("customer_id", "month", "expected_amount", "final_amount_paid", "total_balance", "days_late")
    return lg.monthly_credit_rollup(credit_now(spark, data_dir, cols))


def installment_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw payments with their schedule row and the instalment's current state."""
    return lg.installment_ledger(
        raw(spark, data_dir, "installment_payments"),
        raw(spark, data_dir, "installment_schedules"),
        credit_now(spark, data_dir, ("schedule_id", "final_amount_paid", "days_late")),
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw payments per instalment against its current paid amount."""
    return lg.payment_reconciliation(
        raw(spark, data_dir, "installment_payments"),
        credit_now(spark, data_dir, ("schedule_id", "final_amount_paid")),
    )


def delinquency_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio delinquency per due month."""
    cols = ("is_due", "expected_date", "days_late", "final_amount_paid", "expected_amount")
    return lg.delinquency_by_month(credit_now(spark, data_dir, cols))


def vintage_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delinquency by account opening cohort and instalment number."""
    cols = ("account_id", "is_due", "payment_sequence", "expected_date", "days_late", "sync_timestamp")
    return lg.vintage_delinquency(credit_now(spark, data_dir, cols), raw(spark, data_dir, "loan_accounts"))


def roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movement of consecutive due instalments between lateness buckets."""
    cols = ("schedule_id", "account_id", "is_due", "payment_sequence", "expected_date", "days_late")
    return pf.roll_rates(credit_now(spark, data_dir, cols))


def first_payment_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-instalment 30+ day default by opening cohort and region."""
    cols = ("account_id", "is_due", "payment_sequence", "expected_date", "days_late", "sync_timestamp")
    return pf.first_payment_default(credit_now(spark, data_dir, cols), raw(spark, data_dir, "loan_accounts"))


def collection_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid over expected amount of due instalments per country and month."""
    cols = ("country", "is_due", "expected_date", "expected_amount", "final_amount_paid")
    return pf.collection_efficiency(credit_now(spark, data_dir, cols))


def portfolio_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """PAR30 share of outstanding balance per country and month."""
    cols = ("schedule_id", "account_id", "country", "expected_date", "total_balance", "days_late", "sync_timestamp")
    return pf.portfolio_at_risk(credit_now(spark, data_dir, cols))


def stored_tier_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored tiers against the realised 30+ day lateness of that month."""
    cols = ("customer_id", "expected_date", "days_late", "sync_timestamp")
    return pf.stored_tier_outcomes(raw(spark, data_dir, "prediction_log"), credit_now(spark, data_dir, cols))


def tier_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stored probability against the realised 30+ day rate per band and month."""
    cols = ("customer_id", "expected_date", "days_late", "sync_timestamp")
    return pf.tier_calibration(raw(spark, data_dir, "prediction_log"), credit_now(spark, data_dir, cols))


def arrears_aging(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Unpaid amount of due instalments per country and lateness bucket."""
    cols = ("account_id", "country", "is_due", "expected_date", "expected_amount", "final_amount_paid", "days_late")
    return pf.arrears_aging(credit_now(spark, data_dir, cols), as_of)


def cure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late accounts that are current again within three due months, per country and month."""
    cols = ("account_id", "country", "is_due", "expected_date", "expected_amount", "final_amount_paid", "days_late")
    return pf.cure_rates(credit_now(spark, data_dir, cols))


def allocate_unmatched_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments without an instalment, assigned to open instalments, oldest first."""
    cols = ("schedule_id", "account_id", "expected_date", "expected_amount")
    return lg.allocate_unmatched_payments(raw(spark, data_dir, "installment_payments"), credit_now(spark, data_dir, cols))

"""Account snapshot, repayment history and feature panel jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, DEFAULT_CUTOFF, EXTRACTED, FEATURES, Preset, prediction_month
from ..operators import accounts as acc
from ..operators.history import build_features as _build_features
from ..operators.history import chosen_accounts, eligible, feature_panel, latest_rows
from ..operators import point_in_time as pit
from ..operators.scoring import next_due_dates
from .common import HISTORY_CREDIT, credit_now, history_for, raw


def latest_account(spark: SparkSession, data_dir: str, region: str = "kenya") -> DataFrame:
    """Newest account row per customer within one region."""
    return acc.latest_account(raw(spark, data_dir, "loan_accounts"), region)


def eligible_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose newest account is Kenyan and who hold a PAYG account in
    a status the watchlist may score."""
    return acc.eligible_customers(raw(spark, data_dir, "loan_accounts"))


def register_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register entries without accounts and account owners missing from the register."""
    return acc.register_coverage(raw(spark, data_dir, "customer_register"), raw(spark, data_dir, "loan_accounts"))


def customer_history(spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Ordered repayment history of each customer's chosen account."""
    return history_for(spark, data_dir, cutoff)


def build_features(spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULT_CUTOFF, preset: Preset = DEFAULT) -> DataFrame:
    """Labelled 13-feature panel for next-month 30-day delinquency."""
    return _build_features(history_for(spark, data_dir, cutoff, preset))


def next_due_date(spark: SparkSession, data_dir: str, month: dt.date = prediction_month(DEFAULT_CUTOFF)) -> DataFrame:
    """Earliest due date per customer within the prediction month, from uncut
    current credit over all accounts."""
    return next_due_dates(credit_now(spark, data_dir, ("customer_id", "expected_date")), month)


def scoring_panel(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = DEFAULT_CUTOFF,
    preset: Preset = DEFAULT,
    customer_ids: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Feature rows of every eligible customer's whole history, with the chosen
    account's status, type and phone, and the next due date per customer.
    ``customer_ids`` limits the job to those customers, applied to the account
    snapshot before any history is built."""
    chosen = chosen_accounts(raw(spark, data_dir, "loan_accounts"), preset)
    if customer_ids is not None:
        chosen = chosen.join(customer_ids.select("customer_id").distinct(), "customer_id", "left_semi")
    chosen = eligible(chosen, preset)
    credit = credit_now(spark, data_dir, (*HISTORY_CREDIT, "account_type"))
    carried = ("phone_number", "current_account_status", "product_type")
    history = history_for(
        spark, data_dir, cutoff, preset, chosen=chosen, credit=credit, extra=("account_type",), chosen_extra=carried
    )
    if preset.credit_country is not None:
        credit = credit.where(F.col("country") == preset.credit_country)
    by = ("customer_id", "account_id") if preset.own_due_dates else ("customer_id",)
    return feature_panel(history, keep=("account_type", *carried)), next_due_dates(credit, prediction_month(cutoff), by)


def features_as_of(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = DEFAULT_CUTOFF,
    preset: Preset = DEFAULT,
    customer_ids: DataFrame | None = None,
) -> DataFrame:
    """The row of ``scoring_panel`` that ``preset`` scores for each customer, and the next due date."""
    panel, due = scoring_panel(spark, data_dir, cutoff, preset, customer_ids)
    return latest_rows(panel, preset.drop_unlabelled).join(due, [c for c in due.columns if c != "next_due_date"], "left")


def risk_features_as_of(spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """For each eligible customer, the 13 risk features as of the cutoff month
    and the next instalment due date."""
    return features_as_of(spark, data_dir, cutoff).select(
        "customer_id", "account_id", "month", *FEATURES, "next_due_date", "phone_number"
    )


def point_in_time_panel(spark: SparkSession, data_dir: str, extracted: dt.date = EXTRACTED) -> DataFrame:
    """Training panel that holds only what was known before each instalment's due month."""
    credit = credit_now(spark, data_dir, ("schedule_id", "account_id", "customer_id", "expected_date", "expected_amount"))
    return pit.point_in_time_panel(credit, raw(spark, data_dir, "installment_payments"), extracted)

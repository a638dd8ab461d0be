"""Shared inputs of the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT, DEFAULT_CUTOFF, Preset
from ..operators.history import chosen_accounts, customer_history
from ..sources.credit import current_credit
from ..sources.tables import read_source


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_source(spark, data_dir, name)


HISTORY_CREDIT = (
    "customer_id",
    "account_id",
    "schedule_id",
    "month",
    "expected_date",
    "expected_amount",
    "final_amount_paid",
    "days_late",
    "total_balance",
    "country",
)


def credit_now(spark: SparkSession, data_dir: str, columns=HISTORY_CREDIT) -> DataFrame:
    """Current credit rebuilt from the raw extract, limited to ``columns``."""
    return current_credit(raw(spark, data_dir, "credit_history"), columns)


def history_for(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date | None = DEFAULT_CUTOFF,
    preset: Preset = DEFAULT,
    chosen: DataFrame | None = None,
    credit: DataFrame | None = None,
    extra: tuple[str, ...] = (),
    chosen_extra: tuple[str, ...] = (),
) -> DataFrame:
    """Repayment history of every customer's chosen account."""
    if chosen is None:
        chosen = chosen_accounts(raw(spark, data_dir, "loan_accounts"), preset)
    if credit is None:
        credit = credit_now(spark, data_dir)
    return customer_history(chosen, credit, raw(spark, data_dir, "monthly_payments"), cutoff, preset, extra, chosen_extra)

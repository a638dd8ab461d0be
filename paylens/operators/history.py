"""Repayment histories and the lag / rolling-row features computed on them.

A customer's history is the ordered list of current instalments of the chosen
account, each carrying that month's payment totals. Features look back over
*rows*, not calendar months: two instalments in one month are two steps and a
skipped month is no step. An n-row feature reads the n rows just before the
current one and is NULL unless all n rows exist and carry a value.

All windows share one ``WindowSpec``, so the whole feature panel is one
shuffle on ``customer_id``, one sort and one window operator. A customer's
history is bounded by one account's schedule, so a window partition stays
small even for a customer owning many accounts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, FEATURES, Preset
from ..functions import missed_payment, par30_flag, partial_payment, payment_gap, payment_ratio
from .accounts import latest_account

HISTORY_COLUMNS = (
    "customer_id",
    "seq",
    "account_id",
    "schedule_id",
    "month",
    "expected_date",
    "expected_amount",
    "final_amount_paid",
    "days_late",
    "total_balance",
    "total_payment_count",
    "total_payment_amount",
    "par30",
    "missed_payment",
    "partial_payment",
    "payment_ratio",
    "payment_gap",
)


def by_customer() -> Window:
    """A customer's rows in history order."""
    return Window.partitionBy("customer_id").orderBy("seq")


def kenyan_payments(payments: DataFrame, country: str = "kenya") -> DataFrame:
    """Monthly payment totals of one country, identical matches counted once."""
    return (
        payments.where(F.col("country") == country)
        .select("customer_id", "payment_month", "total_payment_count", "total_payment_amount")
        .distinct()
    )


def customer_history(
    chosen: DataFrame,
    credit: DataFrame,
    payments: DataFrame,
    cutoff: dt.date | None,
    preset: Preset = DEFAULT,
    extra: tuple[str, ...] = (),
    chosen_extra: tuple[str, ...] = (),
) -> DataFrame:
    """History rows of each customer's chosen account up to ``cutoff``.

    ``chosen``: one row per customer with ``customer_id`` and ``account_id``.
    ``credit``: current credit. ``payments``: raw monthly payment totals.
    ``extra``: further current-credit columns to carry along;
    ``chosen_extra``: chosen-account columns to carry along.
    Flags are computed per instalment before anything is rolled.
    """
    cr = credit
    if cutoff is not None:
        cr = cr.where(F.col("month") <= F.lit(cutoff))
    if preset.credit_country is not None:
        cr = cr.where(F.col("country") == preset.credit_country)
    cr = cr.select(
        "customer_id",
        "account_id",
        "schedule_id",
        "month",
        "expected_date",
        "expected_amount",
        "final_amount_paid",
        "days_late",
        "total_balance",
        *extra,
    )
    rows = cr.join(chosen.select("customer_id", "account_id", *chosen_extra), ["customer_id", "account_id"], "inner")
    pay = kenyan_payments(payments, preset.payments_country).withColumnRenamed("payment_month", "month")
    rows = rows.join(pay, ["customer_id", "month"], "left")
    return _numbered(rows).select(
        "customer_id",
        "seq",
        "account_id",
        "schedule_id",
        "month",
        "expected_date",
        "expected_amount",
        "final_amount_paid",
        "days_late",
        "total_balance",
        "total_payment_count",
        "total_payment_amount",
        par30_flag("days_late").alias("par30"),
        missed_payment().alias("missed_payment"),
        partial_payment(include_missed=preset.missed_is_partial).alias("partial_payment"),
        payment_ratio(guard=preset.guard_ratio).alias("payment_ratio"),
        payment_gap().alias("payment_gap"),
        *extra,
        *chosen_extra,
    )


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``seq``: 1, 2, ... per customer by month, due date, instalment id,
    then payment amount and count (NULLs first). A history is one account's
    schedule, so one customer's rows always fit in a task."""
    order = Window.partitionBy("customer_id").orderBy(
        "month", "expected_date", "schedule_id", "total_payment_amount", "total_payment_count"
    )
    return rows.where(F.col("month").isNotNull()).withColumn("seq", F.row_number().over(order))


def strict_rolling(fn, c: str, n: int, w: Window | None = None) -> Column:
    """``fn`` over the n rows before the current one, NULL unless all n hold a value."""
    fr = (w or by_customer()).rowsBetween(-n, -1)
    return F.when(F.count(c).over(fr) == n, fn(c).over(fr))


def feature_columns(w: Window | None = None) -> list[Column]:
    """The 13 model features as window expressions over one customer's rows."""
    w = w or by_customer()
    def lag(c: str) -> Column:
        return F.lag(c).over(w)

    return [
        lag("payment_ratio").cast("double").alias("payment_ratio_1m"),
        strict_rolling(F.avg, "payment_ratio", 3, w).alias("avg_payment_ratio_3m"),
        strict_rolling(F.avg, "payment_ratio", 6, w).alias("avg_payment_ratio_6m"),
        strict_rolling(F.sum, "missed_payment", 3, w).cast("double").alias("missed_payments_3m"),
        strict_rolling(F.sum, "missed_payment", 6, w).cast("double").alias("missed_payments_6m"),
        strict_rolling(F.sum, "partial_payment", 3, w).cast("double").alias("partial_payments_3m"),
        strict_rolling(F.avg, "payment_gap", 3, w).alias("avg_gap_3m"),
        strict_rolling(F.avg, "total_balance", 3, w).alias("avg_balance_3m"),
        strict_rolling(F.sum, "total_payment_count", 3, w).cast("double").alias("payment_count_3m"),
        strict_rolling(F.sum, "total_payment_amount", 3, w).cast("double").alias("payment_amount_3m"),
        lag("days_late").cast("double").alias("days_late_last_month"),
        strict_rolling(F.max, "days_late", 3, w).cast("double").alias("max_days_late_3m"),
        strict_rolling(F.max, "days_late", 6, w).cast("double").alias("max_days_late_6m"),
    ]


def feature_panel(history: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every history row with its 13 features, next-row label and a last-row
    marker. The windows share the partitioning that numbered the rows."""
    w = by_customer()
    return history.select(
        "customer_id",
        "seq",
        "account_id",
        "schedule_id",
        "month",
        *keep,
        *feature_columns(w),
        F.lead("par30").over(w).cast("int").alias("par30_next_month"),
        F.lead("seq").over(w).isNull().alias("is_last"),
    )


def build_features(history: DataFrame) -> DataFrame:
    """Labelled panel: rows without a next row are dropped."""
    panel = feature_panel(history)
    return panel.where(F.col("par30_next_month").isNotNull()).select(
        "customer_id", "seq", "account_id", "schedule_id", "month", *FEATURES, "par30_next_month"
    )


def latest_rows(panel: DataFrame, drop_unlabelled: bool = False) -> DataFrame:
    """The last history row of each customer. With ``drop_unlabelled`` the last
    *labelled* row is taken instead, which lags the features by one step."""
    if not drop_unlabelled:
        return panel.where(F.col("is_last"))
    return last_per_customer(panel.where(F.col("par30_next_month").isNotNull()))


def last_per_customer(rows: DataFrame) -> DataFrame:
    """Each customer's row with the greatest ``seq``, as a map-side-combined
    aggregate rather than a window over all of a customer's rows."""
    rest = [c for c in rows.columns if c not in ("customer_id", "seq")]
    best = rows.groupBy("customer_id").agg(F.max_by(F.struct("seq", *rest), "seq").alias("_r"))
    return best.select("customer_id", *[F.col(f"_r.{c}").alias(c) for c in ("seq", *rest)]).select(*rows.columns)


def latest_as_of(panel: DataFrame, cutoff: dt.date) -> DataFrame:
    """Last row of each customer at or before ``cutoff``, however old."""
    return last_per_customer(panel.where(F.col("month") <= F.lit(cutoff)))


def chosen_accounts(accounts: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    return latest_account(accounts, preset.region)


def eligible(chosen: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """Chosen accounts that may be scored under ``preset``."""
    out = chosen
    if preset.product_type is not None:
        out = out.where(F.col("product_type") == preset.product_type)
    if preset.eligible_statuses is not None:
        out = out.where(F.col("current_account_status").isin(*preset.eligible_statuses))
    return out


def last_rows(history: DataFrame, n: int) -> DataFrame:
    """The last ``n`` history rows of each customer, numbered from the newest by ``recency``."""
    newest_first = Window.partitionBy("customer_id").orderBy(F.desc("seq"))
    return history.withColumn("recency", F.row_number().over(newest_first)).where(F.col("recency") <= n)

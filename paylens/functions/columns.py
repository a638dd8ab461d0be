"""Scalar column expressions used across the jobs.

All are built from ``pyspark.sql.functions`` so they compile into whole-stage
code; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import ACTIONS, DEFAULT_STATUSES

__all__ = [
    "col_of",
    "month_start",
    "add_months_lit",
    "digits_to_long",
    "nan_to_null",
    "blank_to_null",
    "par30_flag",
    "missed_payment",
    "partial_payment",
    "payment_ratio",
    "payment_gap",
    "default_status_flag",
    "risk_segment",
    "suggested_action",
    "threshold_class",
    "round_half_even",
    "safe_ratio",
]


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(col_of(c)), "MM")


def add_months_lit(d, n: int) -> Column:
    return F.add_months(F.lit(d), n)


def digits_to_long(c: str | Column) -> Column:
    """Integer id from text: surrounding white space removed, then one or more
    ASCII digits; anything else (letters, signs, dashes, NULL) gives NULL."""
    t = F.regexp_replace(col_of(c), r"^\s+|\s+$", "")
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("bigint"))


def nan_to_null(c: str | Column) -> Column:
    x = col_of(c)
    return F.when(~F.isnan(x), x)


def blank_to_null(c: str | Column) -> Column:
    """Exactly-empty text becomes NULL; other values are kept as they are."""
    return F.nullif(col_of(c), F.lit(""))


def par30_flag(days_late: str | Column = "days_late", threshold: float = 30) -> Column:
    """1 when the instalment is ``threshold`` or more days late; NULL and NaN give 0."""
    d = col_of(days_late)
    return F.when(~F.isnan(d) & (d >= threshold), 1).otherwise(0).cast("int")


def missed_payment(paid: str | Column = "final_amount_paid") -> Column:
    return F.when(col_of(paid) == 0, 1).otherwise(0).cast("int")


def partial_payment(
    paid: str | Column = "final_amount_paid",
    expected: str | Column = "expected_amount",
    include_missed: bool = False,
) -> Column:
    """1 when less than expected was paid; a zero payment counts only when
    ``include_missed``."""
    p, e = col_of(paid), col_of(expected)
    cond = p < e if include_missed else (p != 0) & (p < e)
    return F.when(cond, 1).otherwise(0).cast("int")


def payment_ratio(
    paid: str | Column = "final_amount_paid",
    expected: str | Column = "expected_amount",
    guard: bool = True,
) -> Column:
    """paid / expected. With ``guard`` a zero or NULL divisor gives 0,
    otherwise NULL. A NULL paid amount keeps a NULL ratio."""
    p, e = col_of(paid), col_of(expected)
    ratio = F.when(e.isNotNull() & (e != 0), p / e)
    return ratio.otherwise(0.0) if guard else ratio


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when the divisor is zero or NULL."""
    n, d = col_of(num), col_of(den)
    return F.when(d != 0, n.cast("double") / d)


def payment_gap(expected: str | Column = "expected_amount", paid: str | Column = "final_amount_paid") -> Column:
    return col_of(expected) - col_of(paid)


def default_status_flag(status: str | Column) -> Column:
    """1 when the lower-cased status means default, else 0."""
    return F.when(F.lower(col_of(status)).isin(*DEFAULT_STATUSES), 1).otherwise(0).cast("int")


def risk_segment(p: str | Column, low_cut: float = 0.3, high_cut: float = 0.6) -> Column:
    """Low below ``low_cut``, Medium below ``high_cut``, else High; NULL stays NULL."""
    x = col_of(p)
    return (
        F.when(x.isNull() | F.isnan(x), F.lit(None).cast("string"))
        .when(x < low_cut, "Low")
        .when(x < high_cut, "Medium")
        .otherwise("High")
    )


def suggested_action(p: str | Column, low_cut: float = 0.3, high_cut: float = 0.6) -> Column:
    x = col_of(p)
    return (
        F.when(x.isNull() | F.isnan(x), F.lit(None).cast("string"))
        .when(x < low_cut, ACTIONS["Low"])
        .when(x < high_cut, ACTIONS["Medium"])
        .otherwise(ACTIONS["High"])
    )


def threshold_class(p: str | Column, threshold: float = 0.6) -> Column:
    x = col_of(p)
    return F.when(x.isNotNull() & ~F.isnan(x), (x >= threshold).cast("int"))


def round_half_even(c: str | Column, places: int = 2) -> Column:
    """Round the scaled binary value half to even: rint(x * 10^p) / 10^p."""
    s = float(10**places)
    return F.rint(col_of(c) * s) / s

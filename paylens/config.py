"""Business settings shared by the jobs.

The scoring rules exist in four variants that differ in a handful of switches
(see ``Preset``). Dates and cut points are the deployed defaults and can be
overridden per call.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# Feature columns of the delinquency model, in model order.
FEATURES: tuple[str, ...] = (
    "payment_ratio_1m",
    "avg_payment_ratio_3m",
    "avg_payment_ratio_6m",
    "missed_payments_3m",
    "missed_payments_6m",
    "partial_payments_3m",
    "avg_gap_3m",
    "avg_balance_3m",
    "payment_count_3m",
    "payment_amount_3m",
    "days_late_last_month",
    "max_days_late_3m",
    "max_days_late_6m",
)

# The research panel inserts the ratio trend after payment_amount_3m.
RESEARCH_FEATURES: tuple[str, ...] = FEATURES[:10] + ("payment_ratio_trend",) + FEATURES[10:]

# Account statuses that mean the loan is in default (compared lower-cased).
DEFAULT_STATUSES: tuple[str, ...] = (
    "repossession",
    "pending repossession",
    "rejected",
    "write off",
    "refunded",
    "arrears",
)

# Follow-up action for each risk tier.
ACTIONS: dict[str, str] = {
    "Low": "Soft SMS Reminder",
    "Medium": "SMS Reminder",
    "High": "Follow Up Gentle Call",
}

# Extraction day of the main credit snapshot; versions synced later are restatements.
RESTATEMENT_START = dt.datetime(2026, 3, 12, 0, 0, 0)

# Day of that snapshot: instalments and alerts are judged as of this date.
EXTRACTED = dt.date(2026, 3, 11)

DEFAULT_CUTOFF = dt.date(2026, 3, 1)


@dataclass(frozen=True)
class Splits:
    """Out-of-time split bounds on the panel month, both ends inclusive."""

    train: tuple[dt.date, dt.date] = (dt.date(2023, 1, 1), dt.date(2025, 8, 1))
    validation: tuple[dt.date, dt.date] = (dt.date(2025, 9, 1), dt.date(2025, 11, 1))
    test: tuple[dt.date, dt.date] = (dt.date(2025, 12, 1), dt.date(2026, 2, 1))

    def items(self):
        return (("train", self.train), ("validation", self.validation), ("test", self.test))


@dataclass(frozen=True)
class Preset:
    """Switches that distinguish the deployed service, the CSV script, the
    single-customer explainer and the research notebook.

    region            region whose newest account rows are chosen
    payments_country  country of the monthly payment totals joined to history
    credit_country    limit current credit to this country (None: no limit)
    guard_ratio       payment ratio is 0 (True) or NULL (False) for a zero/NULL divisor
    missed_is_partial a fully missed instalment also counts as partial
    eligible_statuses chosen-account statuses that may be scored (None: all)
    low_cut/high_cut  tier cut points on the probability
    own_due_dates     take the next due date from the chosen account only, not from any of the customer's
    drop_unlabelled   score the last *labelled* row, as the deployed service did
    """

    name: str = "default"
    region: str = "kenya"
    payments_country: str = "kenya"
    credit_country: str | None = None
    guard_ratio: bool = True
    missed_is_partial: bool = False
    eligible_statuses: tuple[str, ...] | None = ("Advance", "Current", "Arrears", "Pending Repossession")
    product_type: str | None = "PAYG"
    low_cut: float = 0.3
    high_cut: float = 0.6
    own_due_dates: bool = False
    drop_unlabelled: bool = False
    splits: Splits = field(default_factory=Splits)

    def with_(self, **kw) -> "Preset":
        return replace(self, **kw)


DEFAULT = Preset()
SERVICE = Preset(name="service", drop_unlabelled=True)
SCRIPT = Preset(name="script", guard_ratio=False, eligible_statuses=("Advance", "Current"))
EXPLAIN = Preset(
    name="explain",
    credit_country="kenya",
    guard_ratio=False,
    missed_is_partial=True,
    eligible_statuses=None,
    product_type=None,
    low_cut=0.2,
    high_cut=0.5,
)
RESEARCH = Preset(
    name="research",
    guard_ratio=False,
    eligible_statuses=("Current", "Arrears", "Pending Repossession"),
)

PRESETS = {p.name: p for p in (DEFAULT, SERVICE, SCRIPT, EXPLAIN, RESEARCH)}


def prediction_month(cutoff: dt.date) -> dt.date:
    """First day of the month after the cutoff month."""
    y, m = cutoff.year, cutoff.month + 1
    if m == 13:
        y, m = y + 1, 1
    return dt.date(y, m, 1)


def scheduled_cutoff(run_date: dt.date) -> dt.date:
    """A scheduled monthly run scores as of the first day of the previous month."""
    y, m = run_date.year, run_date.month - 1
    if m == 0:
        y, m = y - 1, 12
    return dt.date(y, m, 1)

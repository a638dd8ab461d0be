"""Portfolio reports used by collections and credit teams: roll rates between
lateness buckets, first-payment default by cohort, collection efficiency,
portfolio at risk, arrears aging, and how stored tiers and probabilities fared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import month_start, safe_ratio

# Lateness buckets of a due instalment, by days late (NULL counts as current).
BUCKETS = ((1, "1-29"), (30, "30-59"), (60, "60-89"), (90, "90+"))


def lateness_bucket(days_late: str = "days_late") -> Column:
    d = F.col(days_late)
    expr = F.when(d.isNull() | (d < BUCKETS[0][0]), "current")
    for (lo, name), (hi, _) in zip(BUCKETS, BUCKETS[1:]):
        expr = expr.when(d < hi, name)
    return expr.otherwise(BUCKETS[-1][1])


def old_enough(threshold: float) -> Column:
    """Whether an instalment could be ``threshold`` days late when it was extracted."""
    return F.date_add("expected_date", int(threshold)) <= F.to_date("sync_timestamp")


def roll_rates(credit: DataFrame) -> DataFrame:
    """Transitions of each account's consecutive due instalments between
    lateness buckets, counted per due month of the later instalment. The
    window runs over one account's schedule, which is bounded."""
    due = credit.where((F.col("is_due") == 1) & (F.col("payment_sequence") >= 1))
    w = Window.partitionBy("account_id").orderBy("payment_sequence", "expected_date", "schedule_id")
    steps = due.select(
        "account_id",
        month_start("expected_date").alias("month"),
        F.lag(lateness_bucket()).over(w).alias("from_bucket"),
        lateness_bucket().alias("to_bucket"),
    )
    return (
        steps.where(F.col("from_bucket").isNotNull())
        .groupBy("month", "from_bucket", "to_bucket")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def first_payment_default(credit: DataFrame, accounts: DataFrame, threshold: float = 30) -> DataFrame:
    """Share of accounts whose first due instalment (sequence 1) is
    ``threshold`` or more days late, by opening month and region. Instalments
    too young to be that late are not judged."""
    acc = accounts.select(
        "account_id", month_start("account_created_at").alias("cohort"), F.col("company_region").alias("region")
    ).distinct()
    first = credit.where((F.col("payment_sequence") == 1) & (F.col("is_due") == 1) & old_enough(threshold)).select("account_id", "days_late")
    j = first.join(acc, "account_id")
    n = F.count(F.lit(1))
    bad = F.count_if(F.col("days_late") >= threshold)
    return j.groupBy("cohort", "region").agg(
        n.alias("accounts"), bad.alias("fpd_accounts"), safe_ratio(bad, n).alias("fpd_rate")
    )


def collection_efficiency(credit: DataFrame) -> DataFrame:
    """Amount paid over amount expected of due instalments, per country and
    due month."""
    due = credit.where(F.col("is_due") == 1)
    exp, paid = F.sum("expected_amount"), F.sum("final_amount_paid")
    return due.groupBy("country", month_start("expected_date").alias("month")).agg(
        F.count(F.lit(1)).alias("instalments"),
        exp.alias("expected_total"),
        paid.alias("paid_total"),
        safe_ratio(paid, exp).alias("efficiency"),
    )


def portfolio_at_risk(credit: DataFrame, threshold: float = 30) -> DataFrame:
    """Share of outstanding balance on accounts that are ``threshold`` or more
    days late, per country and due month. Each account counts once per month,
    with its balance and lateness at its latest instalment due that month.
    Instalments too young to be that late are not judged."""
    per = credit.where(old_enough(threshold)).groupBy("account_id", "country", month_start("expected_date").alias("month")).agg(
        F.max_by(F.struct("total_balance", "days_late"), F.struct("expected_date", "schedule_id")).alias("_s")
    )
    bal = F.col("_s.total_balance")
    late = F.col("_s.days_late") >= threshold
    at_risk = F.sum(F.when(late, bal).otherwise(F.lit(0.0)))
    total = F.sum(bal)
    return per.groupBy("country", "month").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(late).alias("accounts_at_risk"),
        total.alias("balance"),
        at_risk.alias("balance_at_risk"),
        safe_ratio(at_risk, total).alias("par30_ratio"),
    )


def _month_outcome(credit: DataFrame, threshold: float) -> DataFrame:
    """Per customer and due month, 1 when an instalment due that month went
    ``threshold`` or more days late, else 0. Instalments too young to be that
    late are not judged."""
    return credit.where(old_enough(threshold)).groupBy("customer_id", month_start("expected_date").alias("prediction_month")).agg(
        F.max(F.when(F.col("days_late") >= threshold, 1).otherwise(0)).alias("defaulted")
    )


def _latest_rerun(log: DataFrame, column: str) -> DataFrame:
    """One stored value per customer and prediction month: the latest rerun's."""
    return log.groupBy("customer_id", "prediction_month").agg(F.max_by(column, "created_at").alias(column))


def stored_tier_outcomes(log: DataFrame, credit: DataFrame, threshold: float = 30) -> DataFrame:
    """How stored tiers fared: per prediction month and tier, the customers
    scored and how many had an instalment due in that month go ``threshold``
    or more days late. The latest rerun of each customer-month counts; only
    customers with an instalment due that month are judged."""
    j = _latest_rerun(log, "risk_segment").join(_month_outcome(credit, threshold), ["customer_id", "prediction_month"])
    n = F.count(F.lit(1))
    bad = F.sum("defaulted")
    return j.groupBy("prediction_month", "risk_segment").agg(
        n.alias("customers"), bad.cast("bigint").alias("defaulted"), safe_ratio(bad, n).alias("default_rate")
    )


def tier_calibration(log: DataFrame, credit: DataFrame, threshold: float = 30, bands: int = 10) -> DataFrame:
    """Calibration of stored probabilities: per prediction month and
    probability band of width ``1 / bands``, the mean stored probability
    against the realised share of customers with an instalment due that
    month going ``threshold`` or more days late. A well calibrated model has
    the two close in every band; a drift shows which tier cut points no
    longer fit. Latest rerun per customer-month; unscored rows are left out."""
    p = F.col("par30_probability")
    final = _latest_rerun(log, "par30_probability").where(p.isNotNull())
    band = F.least(F.floor(p * bands), F.lit(bands - 1)) / F.lit(float(bands))
    j = final.join(_month_outcome(credit, threshold), ["customer_id", "prediction_month"])
    n = F.count(F.lit(1))
    bad = F.sum("defaulted")
    return j.groupBy("prediction_month", band.alias("band_low")).agg(
        n.alias("customers"),
        F.avg(p).alias("mean_probability"),
        bad.cast("bigint").alias("defaulted"),
        safe_ratio(bad, n).alias("default_rate"),
    )


def arrears_aging(credit: DataFrame, as_of: str | None = None) -> DataFrame:
    """Aging of arrears: the unpaid part of each due instalment (expected less
    paid, when positive) per country and lateness bucket, with the bucket's
    share of the country's arrears. ``as_of`` keeps instalments due on or
    before that date. Accounts are counted after a first aggregation keyed by
    account, which spreads even a country holding most rows over all tasks."""
    due = credit.where(F.col("is_due") == 1)
    if as_of is not None:
        due = due.where(F.col("expected_date") <= F.to_date(F.lit(as_of)))
    gap = F.col("expected_amount") - F.coalesce(F.col("final_amount_paid"), F.lit(0.0))
    owed = due.select("account_id", "country", lateness_bucket().alias("bucket"), gap.alias("arrears")).where(
        F.col("arrears") > 0
    )
    per_account = owed.groupBy("country", "bucket", "account_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("arrears").alias("owed")
    )
    aged = per_account.groupBy("country", "bucket").agg(
        F.sum("n").alias("instalments"), F.count("account_id").alias("accounts"), F.sum("owed").alias("arrears")
    )
    # The aged table has at most five rows per country, so this window is small.
    country_total = F.sum("arrears").over(Window.partitionBy("country"))
    return aged.withColumn("arrears_share", safe_ratio(F.col("arrears"), country_total))


def cure_rates(credit: DataFrame, threshold: float = 30, months: int = 3) -> DataFrame:
    """Share of accounts late in a month that are current again within their next ``months`` due months.

    An account is late in a month when any instalment due then is ``threshold`` or more days late, and
    current when all are paid in full and on time. Accounts with fewer later due months are too recent to
    judge. The windows run over one account's months, which its payment plan bounds."""
    settled = (F.col("days_late") < 1) & (F.col("final_amount_paid") >= F.col("expected_amount"))
    monthly = credit.where(F.col("is_due") == 1).groupBy("account_id", month_start("expected_date").alias("month")).agg(
        F.min("country").alias("country"),
        F.max(F.coalesce(F.col("days_late") >= threshold, F.lit(False))).alias("late"),
        F.min(F.coalesce(settled, F.lit(False))).alias("current"),
    )
    account = Window.partitionBy("account_id")
    later = account.orderBy("month")
    judged = monthly.select(
        "month",
        "late",
        F.min("country").over(account).alias("country"),
        F.lead("month", months).over(later).isNotNull().alias("old_enough"),
        F.max("current").over(later.rowsBetween(1, months)).alias("cured"),
    ).where("late and old_enough")
    n, cured = F.count(F.lit(1)), F.count_if("cured")
    return judged.groupBy("country", "month").agg(
        n.alias("late_accounts"), cured.alias("cured_accounts"), safe_ratio(cured, n).alias("cure_rate")
    )

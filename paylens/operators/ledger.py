"""Instalment-level ledgers and portfolio delinquency tables on current credit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import month_start, safe_ratio


def derived_lateness(credit: DataFrame) -> DataFrame:
    """Reported lateness beside lateness recomputed from the dates, and a flag
    for a balance left on the account."""
    return credit.select(
        "schedule_id",
        F.col("days_late").alias("dpd"),
        F.datediff("final_paid_date", "expected_date").alias("derived_dpd"),
        F.when(F.col("total_balance") > 0, "Yes").otherwise("No").alias("late_payment"),
    )


def monthly_credit_rollup(credit: DataFrame) -> DataFrame:
    """Sums of expected, paid and balance amounts and the median lateness per
    customer and month. The exact median keeps a value-count map per group,
    which merges map-side, so a large customer does not sit in one task."""
    return credit.groupBy("customer_id", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("expected_amount").alias("expected_total"),
        F.sum("final_amount_paid").alias("paid_total"),
        F.sum("total_balance").alias("balance_total"),
        F.median("days_late").cast("double").alias("median_days_late"),
    )


def installment_ledger(payments: DataFrame, schedules: DataFrame, credit: DataFrame) -> DataFrame:
    """Every raw payment with the schedule row it settles and that
    instalment's current paid amount and lateness.

    Unallocated payments (NULL schedule id) bypass both joins, so they never
    gather in the one shuffle partition that NULL keys hash to."""
    sched = schedules.select("schedule_id", "customer_id", "expected_amount", "expected_date")
    cur = credit.select("schedule_id", "final_amount_paid", "days_late")
    cols = ["payment_id", "account_id", "schedule_id", "amount_paid", "paid_date"]
    known = payments.where(F.col("schedule_id").isNotNull()).select(*cols)
    unknown = payments.where(F.col("schedule_id").isNull()).select(*cols)
    joined = known.join(sched, "schedule_id", "left").join(cur, "schedule_id", "left")
    nulls = unknown.select(
        *cols,
        F.lit(None).cast("bigint").alias("customer_id"),
        F.lit(None).cast("double").alias("expected_amount"),
        F.lit(None).cast("date").alias("expected_date"),
        F.lit(None).cast("double").alias("final_amount_paid"),
        F.lit(None).cast("double").alias("days_late"),
    )
    out = joined.select(*cols, "customer_id", "expected_amount", "expected_date", "final_amount_paid", "days_late")
    return out.unionByName(nulls).select(
        *cols,
        "customer_id",
        "expected_amount",
        "expected_date",
        month_start("expected_date").alias("month"),
        "final_amount_paid",
        "days_late",
    )


def payment_reconciliation(payments: DataFrame, credit: DataFrame) -> DataFrame:
    """Raw payments per instalment against its current paid amount."""
    per = (
        payments.where(F.col("schedule_id").isNotNull())
        .groupBy("schedule_id")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount_paid").alias("paid_in_payments"))
    )
    cur = credit.select("schedule_id", "final_amount_paid")
    j = cur.join(per, "schedule_id", "left")
    n = F.coalesce(F.col("payments"), F.lit(0)).cast("bigint")
    paid = F.coalesce(F.col("paid_in_payments"), F.lit(0.0))
    return j.where((F.col("final_amount_paid") > 0) | (n > 0)).select(
        "schedule_id",
        n.alias("payments"),
        paid.alias("paid_in_payments"),
        "final_amount_paid",
        (F.col("final_amount_paid") - paid).alias("difference"),
        ((F.col("final_amount_paid") - paid) == 0).alias("matched"),
    )


def delinquency_by_month(credit: DataFrame) -> DataFrame:
    """Due instalments per due month with 30+ late, missed and partial counts."""
    due = credit.where(F.col("is_due") == 1)
    paid, exp = F.col("final_amount_paid"), F.col("expected_amount")
    n = F.count(F.lit(1))
    par = F.count_if(F.col("days_late") >= 30)
    return due.groupBy(month_start("expected_date").alias("month")).agg(
        n.alias("instalments"),
        par.alias("par30"),
        F.count_if(paid == 0).alias("missed"),
        F.count_if((paid > 0) & (paid < exp)).alias("partial"),
        F.sum(exp).alias("expected_total"),
        F.sum(paid).alias("paid_total"),
        (par / n).alias("par30_rate"),
    )


def vintage_delinquency(credit: DataFrame, accounts: DataFrame) -> DataFrame:
    """Delinquency by account opening month and instalment number."""
    cohorts = accounts.select("account_id", month_start("account_created_at").alias("cohort")).distinct()
    due = credit.where((F.col("is_due") == 1) & (F.col("payment_sequence") >= 1)).select(
        "account_id", "payment_sequence", "days_late"
    )
    n = F.count(F.lit(1))
    par = F.count_if(F.col("days_late") >= 30)
    return (
        due.join(cohorts, "account_id")
        .groupBy("cohort", "payment_sequence")
        .agg(n.alias("due_rows"), par.alias("par30_rows"), safe_ratio(par, n).alias("par30_rate"))
    )


def allocate_unmatched_payments(payments: DataFrame, credit: DataFrame) -> DataFrame:
    """Payments that name no instalment, assigned to their account's open instalments, oldest first.

    Payments and open amounts each become stretches of one running total per account; where two
    stretches overlap, that payment settles that instalment. An endless last stretch without an
    instalment takes what is left over. Sums are decimals, so no sliver of a unit is ever allocated."""
    money = "decimal(28,6)"
    paid = payments.where("schedule_id is not null").groupBy("schedule_id").agg(F.sum(F.col("amount_paid").cast(money)).alias("paid"))
    unmatched = payments.where("schedule_id is null and amount_paid > 0").select(
        "payment_id", "account_id", "paid_date", F.col("amount_paid").cast(money).alias("amount")
    )
    left = F.col("expected_amount").cast(money) - F.coalesce("paid", F.lit(0))
    open_ = credit.join(paid, "schedule_id", "left").select("account_id", "schedule_id", "expected_date", left.cast(money).alias("open")).where("open > 0")
    endless = unmatched.select("account_id").distinct().selectExpr(
        "account_id", "cast(null as bigint) schedule_id", "cast(null as date) expected_date", f"cast(1e18 as {money}) open"
    )
    by_account = Window.partitionBy("account_id")
    in_turn = by_account.orderBy(F.col("expected_date").asc_nulls_last(), "schedule_id").rowsBetween(Window.unboundedPreceding, 0)
    as_paid = by_account.orderBy("paid_date", "payment_id").rowsBetween(Window.unboundedPreceding, 0)
    owed = open_.unionByName(endless).select("account_id", "schedule_id", "open", F.sum("open").over(in_turn).alias("owed_to"))
    given = unmatched.select("account_id", "payment_id", "amount", F.sum("amount").over(as_paid).alias("paid_to"))
    share = F.least("paid_to", "owed_to") - F.greatest(F.col("paid_to") - F.col("amount"), F.col("owed_to") - F.col("open"))
    return (
        given.join(owed, "account_id")
        .select("payment_id", "schedule_id", "account_id", share.cast("double").alias("allocated_amount"))
        .where("allocated_amount > 0")
    )

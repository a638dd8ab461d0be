"""What was known about an account at the end of a month, rebuilt from dated payments.

Today's credit extract holds the amounts paid and the lateness of today. A model trained on them sees the
future of every instalment. Here each instalment is followed through the months instead: it becomes known in the
month in which it falls due, and every later payment changes what is overdue. These changes are summed per
account and month, and running sums over an account's months give its state at each month's end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(28,6)"  # sums of decimals don't depend on their order


def month_number(date: str | Column) -> Column:
    """Months since year 0, so that neighbours differ by 1."""
    return F.year(date) * 12 + F.month(date)


def known_payments(payments: DataFrame) -> DataFrame:
    """Payments that name an instalment and an amount."""
    rows = payments.where("schedule_id is not null and amount_paid is not null")
    return rows.select("schedule_id", "account_id", "paid_date", F.col("amount_paid").cast(MONEY).alias("amount"))


def instalment_months(credit: DataFrame, payments: DataFrame) -> DataFrame:
    """Each instalment's due month and later months with a payment: ``paid`` by the end of the month, and
    ``unpaid``, what is then left of its expected amount."""
    due = credit.select("schedule_id", "account_id", "expected_date", F.col("expected_amount").cast(MONEY).alias("expected"))
    nothing_yet = due.withColumns({"amount": F.lit(0).cast(MONEY), "at": month_number("expected_date")})
    given = due.join(payments.select("schedule_id", "paid_date", "amount"), "schedule_id")
    given = given.withColumn("at", F.greatest(month_number("paid_date"), month_number("expected_date"))).drop("paid_date")
    months = given.unionByName(nothing_yet).groupBy("schedule_id", "account_id", "expected_date", "expected", "at").agg(F.sum("amount").alias("amount"))
    so_far = Window.partitionBy("schedule_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    months = months.withColumn("paid", F.sum("amount").over(so_far))
    return months.withColumn("unpaid", F.greatest(F.col("expected") - F.col("paid"), F.lit(0)))


def earliest_unpaid(months: DataFrame) -> DataFrame:
    """Spells in which one due date is the earliest that an account hasn't paid in full: it starts in month
    ``at`` and ends before month ``settled`` (NULL: not yet). Spells of an account never overlap."""
    never = F.lit(1 << 30)
    each = months.groupBy("account_id", "expected_date", "schedule_id").agg(F.min(F.when(F.col("unpaid") == 0, F.col("at"))).alias("settled"))
    dates = each.groupBy("account_id", "expected_date").agg(F.max(F.coalesce("settled", never)).alias("settled"))
    earlier = Window.partitionBy("account_id").orderBy("expected_date").rowsBetween(Window.unboundedPreceding, -1)
    start = F.greatest(month_number("expected_date"), F.coalesce(F.max("settled").over(earlier), F.lit(0)))
    return dates.withColumn("at", start).where("at < settled")


def account_states(credit: DataFrame, payments: DataFrame, wanted: DataFrame) -> DataFrame:
    """State of each account at the end of each month in ``wanted`` (account_id, at): number of instalments due so
    far, amount overdue, days since the earliest unpaid due date, and payments of the last three months.

    Payments are taken to be positive: an instalment once paid in full stays so."""
    months = instalment_months(credit, payments)
    before = F.lag("unpaid").over(Window.partitionBy("schedule_id").orderBy("at"))
    changes = months.select(
        "account_id", "at", F.when(before.isNull(), 1).otherwise(0).alias("instalments"), (F.col("unpaid") - F.coalesce(before, F.lit(0))).alias("overdue")
    )
    none = {"instalments": F.lit(0), "overdue": F.lit(0).cast(MONEY), "paid": F.lit(0).cast(MONEY), "spell": F.lit(None).cast("struct<since: date, settled: int>")}
    columns = ["account_id", "at", *none]
    parts = [
        changes,
        payments.select("account_id", month_number("paid_date").alias("at"), F.col("amount").alias("paid")),
        earliest_unpaid(months).select("account_id", "at", F.struct(F.col("expected_date").alias("since"), "settled").alias("spell")),
        wanted.select("account_id", "at").distinct().withColumn("wanted", F.lit(True)),
    ]
    none["wanted"] = F.lit(False)
    rows = None
    for part in parts:
        part = part.withColumns({c: v for c, v in none.items() if c not in part.columns}).select(*columns, "wanted")
        rows = part if rows is None else rows.unionByName(part)
    # One row per account and month: what follows never meets more rows than there are months.
    monthly = rows.groupBy("account_id", "at").agg(
        F.sum("instalments").alias("instalments"), F.sum("overdue").alias("overdue"), F.sum("paid").alias("paid"), F.max("spell").alias("spell"), F.max("wanted").alias("wanted")
    )
    by_month = Window.partitionBy("account_id").orderBy("at")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    last = F.last("spell", ignorenulls=True).over(so_far)
    return monthly.select(
        "account_id",
        "at",
        "wanted",
        F.sum("instalments").over(so_far).alias("known_instalments"),
        F.sum("overdue").over(so_far).cast("double").alias("overdue_amount"),
        F.sum("paid").over(by_month.rangeBetween(-2, 0)).cast("double").alias("paid_3m"),
        F.when(last["settled"] > F.col("at"), last["since"]).alias("unpaid_since"),
    ).where("wanted")


def point_in_time_panel(credit: DataFrame, payments: DataFrame, extracted: dt.date, days: int = 30) -> DataFrame:
    """One row per instalment due at least ``days`` before ``extracted``: what was known of its account on the last
    day of the month before it fell due, and whether it was still unpaid ``days`` after its due date."""
    payments = known_payments(payments)
    judged = credit.where(F.date_add("expected_date", days) <= F.lit(extracted))
    judged = judged.select("schedule_id", "account_id", "customer_id", "expected_date", F.col("expected_amount").cast(MONEY).alias("expected"), (month_number("expected_date") - 1).alias("at"))
    in_time = judged.join(payments.select("schedule_id", "paid_date", "amount"), "schedule_id").where(F.col("paid_date") < F.date_add("expected_date", days))
    in_time = in_time.groupBy("schedule_id").agg(F.sum("amount").alias("in_time"))
    rows = judged.join(in_time, "schedule_id", "left").join(account_states(credit, payments, judged), ["account_id", "at"])
    as_of = F.date_sub(F.trunc("expected_date", "month"), 1)
    return rows.select(
        "schedule_id",
        "account_id",
        "customer_id",
        as_of.alias("as_of"),
        "known_instalments",
        "overdue_amount",
        F.coalesce(F.datediff(as_of, "unpaid_since"), F.lit(0)).alias("max_days_late"),
        "paid_3m",
        (F.coalesce("in_time", F.lit(0)) < F.col("expected")).cast("int").alias("par30"),
    )

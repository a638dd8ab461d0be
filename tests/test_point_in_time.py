"""The point-in-time panel sees nothing that was paid after its date."""

from __future__ import annotations

from pyspark.sql import functions as F

from paylens.config import EXTRACTED
from paylens.operators.point_in_time import point_in_time_panel
from paylens.plans.common import credit_now
from paylens.sources.tables import read_source


def test_later_payments_change_only_the_label(spark, odd_dir):
    credit = credit_now(spark, odd_dir, ("schedule_id", "account_id", "customer_id", "expected_date", "expected_amount"))
    payments = read_source(spark, odd_dir, "installment_payments")
    full = point_in_time_panel(credit, payments, EXTRACTED)
    day = F.lit("2025-06-30").cast("date")
    early = point_in_time_panel(credit, payments.where(F.col("paid_date") <= day), EXTRACTED)
    features = [c for c in full.columns if c != "par30"]
    known = full.where(F.col("as_of") <= day).select(features)
    assert known.count() > 100
    assert known.exceptAll(early.select(features)).count() == 0
    assert full.join(early.select("schedule_id", F.col("par30").alias("seen")), "schedule_id").where("par30 > seen").count() == 0


def test_no_payments_and_no_credit(spark, odd_dir):
    credit = credit_now(spark, odd_dir, ("schedule_id", "account_id", "customer_id", "expected_date", "expected_amount"))
    payments = read_source(spark, odd_dir, "installment_payments").limit(0)
    unpaid = point_in_time_panel(credit, payments, EXTRACTED)
    assert unpaid.where("par30 = 0 and paid_3m != 0").count() == 0 and unpaid.count() > 0
    assert point_in_time_panel(credit.limit(0), payments, EXTRACTED).count() == 0

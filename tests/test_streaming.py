"""Streaming tables reach the batch result whatever the micro-batch sizes,
and a stop and restart neither loses nor double-counts input."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from paylens.sources.credit import credit_table
from paylens.sources.tables import read_source
from paylens.streaming import feeds

from .oracle import rows


def _feed(spark, src_dir, name, parts):
    """A feed folder holding the table split into ``parts`` files, in file order."""
    d = tempfile.mkdtemp(prefix="paylens-feed-")
    df = read_source(spark, src_dir, name)
    df.repartition(parts).write.parquet(os.path.join(d, f"{name}.parquet"))
    return d


def _sorted(df):
    pdf = df.toPandas()
    return rows(pdf, list(pdf.columns))


def _quarantine(spark, feed, root):
    return feeds.credit_quarantine(feeds.credit_stream(spark, feed, root).read(spark)).collect()


def test_credit_upsert_survives_restart_and_batch_sizes(spark, odd_dir):
    feed = _feed(spark, odd_dir, "credit_history", 6)
    want = _sorted(credit_table(read_source(spark, odd_dir, "credit_history")))
    root = tempfile.mkdtemp(prefix="paylens-stream-")
    files = sorted(f for f in os.listdir(os.path.join(feed, "credit_history.parquet")) if f.endswith(".parquet"))
    # first run sees only half of the files, the restart sees the rest
    partial = tempfile.mkdtemp(prefix="paylens-feed-")
    os.makedirs(os.path.join(partial, "credit_history.parquet"))
    for f in files[:3]:
        shutil.copy(os.path.join(feed, "credit_history.parquet", f), os.path.join(partial, "credit_history.parquet", f))
    feeds.stream_credit_upsert(spark, partial, root=root, max_files=1)
    for f in files[3:]:
        shutil.copy(os.path.join(feed, "credit_history.parquet", f), os.path.join(partial, "credit_history.parquet", f))
    got = _sorted(feeds.stream_credit_upsert(spark, partial, root=root, max_files=2))
    assert got == want
    again = _sorted(feeds.stream_credit_upsert(spark, partial, root=root, max_files=2))
    assert again == want
    newest = read_source(spark, odd_dir, "credit_history").groupBy("schedule_id").agg(F.max_by(F.struct("customer_id"), "sync_timestamp")["customer_id"].alias("owner"))
    ownerless = {r[0] for r in newest.where("owner is null").select("schedule_id").collect()}
    assert ownerless and {r["schedule_id"] for r in _quarantine(spark, partial, root)} == ownerless
    # A made-up newer version gives every instalment an owner.
    owned = read_source(spark, odd_dir, "credit_history").join(newest.where("owner is null").select("schedule_id"), "schedule_id", "left_semi")
    owned = owned.withColumns({"customer_id": F.lit(7).cast("long"), "sync_timestamp": F.lit("2027-01-01").cast("timestamp_ntz")})
    owned.select(read_source(spark, odd_dir, "credit_history").columns).write.mode("append").parquet(os.path.join(partial, "credit_history.parquet"))
    after = feeds.stream_credit_upsert(spark, partial, root=root)
    assert _quarantine(spark, partial, root) == [] and {r["schedule_id"] for r in after.where("customer_id = 7").collect()} == ownerless


def test_payment_totals_count_each_payment_once(spark, odd_dir):
    feed = _feed(spark, odd_dir, "installment_payments", 4)
    root = tempfile.mkdtemp(prefix="paylens-stream-")
    got = feeds.stream_payment_month_totals(spark, feed, root=root, max_files=1)
    got = _sorted(feeds.stream_payment_month_totals(spark, feed, root=root, max_files=3))
    p = read_source(spark, odd_dir, "installment_payments")
    want = _sorted(
        p.groupBy("account_id", F.trunc("paid_date", "MM").alias("month")).agg(
            F.count(F.lit(1)).alias("payments"), F.coalesce(F.sum("amount_paid"), F.lit(0.0)).alias("amount")
        )
    )
    assert got == want


def test_default_alerts_keep_first_date_and_event_count(spark, odd_dir):
    feed = _feed(spark, odd_dir, "status_changes", 3)
    root = tempfile.mkdtemp(prefix="paylens-stream-")
    got = _sorted(feeds.stream_repossession_alerts(spark, feed, root=root, max_files=1))
    once = _sorted(feeds.stream_repossession_alerts(spark, odd_dir, root=tempfile.mkdtemp(prefix="paylens-stream-")))
    assert got == once


def test_late_payments_withdraw_alerts(spark, tmp_path):
    day = dt.date(2025, 1, 1)
    schedules = [(1, 10, 50.0, day), (2, 20, 50.0, day), (3, 30, None, day), (4, 40, 50.0, dt.date(2026, 3, 1)), (5, 50, 50.0, day)]
    spark.createDataFrame(schedules, "schedule_id long, customer_id long, expected_amount double, expected_date date").write.parquet(f"{tmp_path}/installment_schedules.parquet")

    def arrive(*payments):
        rows = [(k, 9, schedule, amount, day + dt.timedelta(late)) for k, (schedule, amount, late) in enumerate(payments)]
        kinds = "payment_id long, account_id long, schedule_id long, amount_paid double, paid_date date"
        spark.createDataFrame(rows, kinds).write.mode("append").parquet(f"{tmp_path}/installment_payments.parquet")
        found = feeds.stream_par30_alerts(spark, str(tmp_path), root=f"{tmp_path}/stream", max_files=1).collect()
        return {r["schedule_id"]: (r["customer_id"], r["unpaid_amount"], r["alert_date"]) for r in found}

    alert = dt.date(2025, 1, 31)
    assert arrive((1, 20.0, 0), (2, 50.0, 30), (None, 9.0, 0), (5, None, 0)) == {1: (10, 30.0, alert), 2: (20, 50.0, alert), 5: (50, 50.0, alert)}
    assert arrive((1, 30.0, 29), (2, 10.0, -3)) == {2: (20, 40.0, alert), 5: (50, 50.0, alert)}

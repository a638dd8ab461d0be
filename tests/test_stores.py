"""Store writes: key checks, month-scoped replacement and idempotent reruns;
the credit store rewrites only what a batch changes."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from paylens.config import RESTATEMENT_START
from paylens.plans.credit import merge_late_restatements
from paylens.sources import credit as cr
from paylens.sources.credit_store import merge_versions, read_store, replaced_since
from paylens.sources.schemas import CURRENT_CREDIT_COLUMNS
from paylens.sources.sinks import DuplicateKeyError, write_feature_store, write_predictions
from paylens.sources.tables import read_source

from .oracle import rows


def _preds(spark, month, ids, p):
    return spark.createDataFrame(
        [(i, dt.date(2026, month, 1), p) for i in ids], "customer_id long, prediction_month date, par30_probability double"
    )


def test_prediction_store_replaces_only_its_month(spark):
    d = os.path.join(tempfile.mkdtemp(prefix="paylens-store-"), "predictions")
    write_predictions(_preds(spark, 3, [1, 2], 0.1), d)
    write_predictions(_preds(spark, 4, [1, 2, 3], 0.2), d)
    write_predictions(_preds(spark, 4, [1, 2, 3], 0.3), d)
    got = spark.read.parquet(d).groupBy("prediction_month").agg(F.count(F.lit(1)).alias("n"), F.max("par30_probability").alias("p"))
    assert sorted((r["prediction_month"].month, r["n"], r["p"]) for r in got.collect()) == [(3, 2, 0.1), (4, 3, 0.3)]


def test_duplicate_keys_are_refused(spark):
    d = os.path.join(tempfile.mkdtemp(prefix="paylens-store-"), "features")
    df = spark.createDataFrame([(1, 7, 0.5), (1, 7, 0.6)], "customer_id long, account_id long, x double")
    with pytest.raises(DuplicateKeyError):
        write_feature_store(df, d)


def _files(table):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(table) for f in names if f.startswith("part-")}


def test_credit_store_merges_batches_and_leaves_other_folders_alone(spark, odd_dir):
    raw = read_source(spark, odd_dir, "credit_history")
    table = os.path.join(tempfile.mkdtemp(prefix="paylens-merge-"), "credit")

    def synced(first, end):
        at = F.col("sync_timestamp")
        return raw.where((at >= F.lit(first).cast("timestamp_ntz")) & (at < F.lit(end).cast("timestamp_ntz")))

    days = [dt.datetime(2000, 1, 1), RESTATEMENT_START, dt.datetime(2026, 3, 14), dt.datetime(2100, 1, 1)]
    batches = [synced(a, b) for a, b in zip(days, days[1:])]
    for batch in batches:
        merge_versions(batch, table, ids_per_folder=500)
    cols = list(CURRENT_CREDIT_COLUMNS)
    want = cr.current_versions(raw, CURRENT_CREDIT_COLUMNS).select(*cols)
    assert rows(read_store(spark, table).select(*cols).toPandas(), cols) == rows(want.toPandas(), cols)
    before = _files(table)
    assert [merge_versions(batch, table, ids_per_folder=500) for batch in batches] == [[], [], []]
    assert _files(table) == before

    one = raw.where("schedule_id is not null").limit(1).withColumn("sync_timestamp", F.lit(days[-1]).cast("timestamp_ntz"))
    one = spark.createDataFrame(one.collect(), one.schema)
    assert len(merge_versions(one, table, ids_per_folder=500)) == 1
    after = _files(table)
    assert len(before) > 20 and len(set(before.items()) & set(after.items())) >= len(before) - 2
    changed = replaced_since(spark, table, days[-1]).collect()
    assert [(r["schedule_id"], r["new_sync"]) for r in changed] == [(one.first()["schedule_id"], days[-1])]


def test_restatement_report_repeats(spark, odd_dir):
    first, again = (merge_late_restatements(spark, odd_dir).toPandas() for _ in range(2))
    assert len(first) and (first["new_sync"] > first["old_sync"]).all()
    assert rows(first, list(first.columns)) == rows(again, list(first.columns))

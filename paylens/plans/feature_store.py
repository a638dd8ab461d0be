"""The feature store between monthly runs: each day's sync updates only the customers it touches.

The store is a folder per day that holds the customers whose row that day changed; a customer's newest row
counts. A day is written once, so a repeated day changes nothing, and one that was cut short is redone.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CUTOFF, FEATURES, RESTATEMENT_START
from ..operators.history import chosen_accounts, customer_history, eligible, feature_panel, latest_rows
from ..sources.credit_store import merge_versions, read_store
from ..workspace import data_key, exists, path, stage
from .common import HISTORY_CREDIT, raw

CREDIT = (*HISTORY_CREDIT, "sync_timestamp")  # what the store keeps of each instalment
ROW = ("account_id", "month", *FEATURES)
_STORED = ", ".join(["customer_id long, present boolean, account_id long, month date", *[f"{c} double" for c in FEATURES], "day date"])


def latest_features(chosen: DataFrame, credit: DataFrame, payments: DataFrame, cutoff: dt.date) -> DataFrame:
    """Newest history row of each chosen account, with its features."""
    return latest_rows(feature_panel(customer_history(chosen, credit, payments, cutoff))).select("customer_id", *ROW)


def _differs(column: str) -> Column:
    """Whether a value changed by more than rounding; from or to NULL is a change."""
    old, new = F.col(f"old.{column}"), F.col(f"new.{column}")
    if column not in FEATURES:
        return ~old.eqNullSafe(new)
    apart = F.abs(old - new) > 1e-9 * F.greatest(F.lit(1.0), F.abs(old), F.abs(new))
    return ~old.eqNullSafe(new) & F.coalesce(apart, F.lit(True))


class FeatureStore:
    """Features of ``chosen`` accounts (customer_id, account_id) as of ``cutoff``, stored under ``root``."""

    def __init__(self, root: str, chosen: DataFrame, cutoff: dt.date):
        self.spark, self.chosen, self.cutoff = chosen.sparkSession, chosen, cutoff
        self.credit, self.days = f"{root}/credit", f"{root}/days"

    def _done(self, day: dt.date) -> bool:
        return exists(self.spark, f"{self.days}/day={day}/_SUCCESS")

    def _write(self, rows: DataFrame, day: dt.date) -> None:
        rows.write.mode("overwrite").parquet(f"{self.days}/day={day}")

    def _owned_credit(self) -> DataFrame:
        return read_store(self.spark, self.credit, CREDIT).where(F.col("customer_id").isNotNull())

    def start(self, credit: DataFrame, payments: DataFrame, day: dt.date) -> None:
        """Fill the store with what was known at the end of ``day``."""
        if not self._done(day):
            merge_versions(credit, self.credit, columns=CREDIT)
            rows = latest_features(self.chosen, self._owned_credit(), payments, self.cutoff)
            self._write(rows.withColumn("present", F.lit(True)), day)

    def touched(self, credit: DataFrame, payments: DataFrame) -> DataFrame:
        """Customers who own an instalment of the batch or owned it before, or have a new payment row."""
        rows = read_store(self.spark, self.credit, CREDIT).join(credit.select("schedule_id"), "schedule_id", "left_semi")
        owners = rows.select(F.explode(F.array("customer_id", "replaced.customer_id")).alias("customer_id"))
        return owners.union(payments.select("customer_id")).where(F.col("customer_id").isNotNull()).distinct()

    def take_in(self, credit: DataFrame, payments: DataFrame, day: dt.date, known_payments: DataFrame) -> None:
        """Update the store with the credit and payment rows synced on ``day``, the next after those it has.
        ``known_payments``: all payment rows synced by then."""
        if self._done(day):
            return
        merge_versions(credit, self.credit, columns=CREDIT)
        customers = stage(self.touched(credit, payments), "touched-customers")

        def of_these(rows: DataFrame) -> DataFrame:
            return rows.join(customers, "customer_id", "left_semi")

        rows = latest_features(of_these(self.chosen), self._owned_credit(), of_these(known_payments), self.cutoff)
        old = of_these(self.read(before=day)).select("customer_id", F.struct(*ROW).alias("old"))
        both = old.join(rows.select("customer_id", F.struct(*ROW).alias("new")), "customer_id", "full")
        changed = both.where(F.col("old").isNull() | F.col("new").isNull() | reduce(Column.__or__, map(_differs, ROW)))
        self._write(changed.select("customer_id", F.col("new").isNotNull().alias("present"), "new.*"), day)

    def read(self, before: dt.date | None = None) -> DataFrame:
        """One row per customer in the store, with the ``day`` that last changed it."""
        log = self.spark.read.schema(_STORED).parquet(self.days)
        if before is not None:
            log = log.where(F.col("day") < F.lit(before))
        newest = log.groupBy("customer_id").agg(F.max_by(F.struct("present", *ROW, "day"), "day").alias("row"))
        return newest.where("row.present").select("customer_id", *[f"row.{c}" for c in (*ROW, "day")])


def refresh_feature_store(
    spark: SparkSession, data_dir: str, first_batch: dt.datetime = RESTATEMENT_START, cutoff: dt.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Bring the feature store up to date, one day of newly synced credit and payment rows after the other.

    The store starts with all rows synced before ``first_batch``. ``last_changed`` is the day whose rows last
    changed a customer's features, NULL for those unchanged since the start."""
    credit, payments = raw(spark, data_dir, "credit_history"), raw(spark, data_dir, "monthly_payments")
    chosen = stage(eligible(chosen_accounts(raw(spark, data_dir, "loan_accounts"))).select("customer_id", "account_id"), "chosen-accounts")
    store = FeatureStore(path(spark, "tables", "daily-features", data_key(data_dir, first_batch, cutoff)), chosen, cutoff)
    start = first_batch.date() - dt.timedelta(days=1)

    def synced(rows: DataFrame, low: dt.date | None, high: dt.date | None) -> DataFrame:
        """Rows synced from ``low`` to the day before ``high``."""
        for bound, test in ((low, Column.__ge__), (high, Column.__lt__)):
            if bound is not None:
                rows = rows.where(test(F.col("sync_timestamp"), F.lit(bound).cast("timestamp_ntz")))
        return rows

    first = first_batch.date()
    store.start(synced(credit, None, first), synced(payments, None, first), start)
    later = [synced(rows, first, None).select(F.to_date("sync_timestamp").alias("day")) for rows in (credit, payments)]
    for row in later[0].union(later[1]).distinct().orderBy("day").collect():  # one row per calendar day
        day, after = row["day"], row["day"] + dt.timedelta(days=1)
        store.take_in(synced(credit, day, after), synced(payments, day, after), day, synced(payments, None, after))
    return store.read().select("customer_id", *ROW, F.when(F.col("day") > F.lit(start), F.col("day")).alias("last_changed"))

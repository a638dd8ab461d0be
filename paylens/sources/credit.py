"""Current credit: the newest version of every scheduled instalment.

The credit extract holds one row per *version* of an instalment: stale copies
with an earlier sync time, restatements synced after the main extraction, and
exact duplicates. Every job works on the current version, so the loader keeps,
per ``schedule_id``, the row with the greatest ``sync_timestamp``.

The pick is a ``max_by`` aggregation, which Spark combines map-side before the
shuffle on ``schedule_id``; no window or sort over the whole table is needed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import month_start, nan_to_null
from .schemas import CREDIT_HISTORY, CURRENT_CREDIT_COLUMNS
from .tables import table_path


def newest_versions(
    credit: DataFrame,
    key: str = "schedule_id",
    order: str = "sync_timestamp",
    columns: list[str] | tuple[str, ...] | None = None,
) -> DataFrame:
    """One row per key: the version with the greatest ``order`` value.

    Only ``columns`` (default: all) are carried through the aggregation, so the
    Parquet scan reads just those. Rows equal in key and order are identical
    copies, so ties are harmless."""
    cols = [c for c in (columns or credit.columns) if c != key]
    if order not in cols:
        cols.append(order)
    picked = credit.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_v"))
    return picked.select(key, *[F.col(f"_v.{c}").alias(c) for c in cols])


def conform_current(versions: DataFrame) -> DataFrame:
    """Add the month of the due date and turn NaN lateness into NULL."""
    out = versions
    if "days_late" in out.columns:
        out = out.withColumn("days_late", nan_to_null("days_late"))
    if "expected_date" in out.columns:
        out = out.withColumn("month", month_start("expected_date"))
    return out


def current_versions(credit: DataFrame, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Newest version of every instalment, owners missing or not."""
    cols = None if columns is None else list(dict.fromkeys(["customer_id", *[c for c in columns if c != "month"]]))
    if columns is not None and "month" in columns and "expected_date" not in cols:
        cols.append("expected_date")
    return conform_current(newest_versions(credit, columns=cols))


def current_credit(credit: DataFrame, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Current version of every instalment that has an owner ("current credit").

    ``columns`` limits what is read and carried; ``month`` may be requested and
    is derived from ``expected_date``."""
    cur = current_versions(credit, columns).where(F.col("customer_id").isNotNull())
    return cur if columns is None else cur.select(*columns)


def credit_table(credit: DataFrame) -> DataFrame:
    """The typed current-credit table, in its published column order."""
    return current_credit(credit, CURRENT_CREDIT_COLUMNS)


def read_credit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(CREDIT_HISTORY).parquet(table_path(data_dir, "credit_history"))


def write_current_credit(credit: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the current-credit table and its quarantine in one pass.

    Current versions land in ``out_dir/state=current`` and those without a
    customer id in ``out_dir/state=quarantine``. The write replaces earlier
    contents, so rerunning on the same input writes the same table."""
    cur = current_versions(credit, CURRENT_CREDIT_COLUMNS).select(*CURRENT_CREDIT_COLUMNS)
    state = F.when(F.col("customer_id").isNull(), "quarantine").otherwise("current")
    cur.withColumn("state", state).write.mode("overwrite").partitionBy("state").parquet(out_dir)
    return os.path.join(out_dir, "state=current"), os.path.join(out_dir, "state=quarantine")


def read_current_credit(spark: SparkSession, cur_path: str) -> DataFrame:
    from pyspark.sql import types as T

    fields = {f.name: f for f in CREDIT_HISTORY.fields}
    schema = T.StructType(
        [T.StructField("month", T.DateType(), True) if c == "month" else fields[c] for c in CURRENT_CREDIT_COLUMNS]
    )
    return spark.read.schema(schema).parquet(cur_path)

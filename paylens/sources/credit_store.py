"""The lasting table of current credit: one row per instalment, kept up to date by merges.

Instalments lie in folders by ranges of ``schedule_id``. Ids are given out in order, so those that a day's
sync restates are mostly neighbours, and a merge rewrites only the folders that hold one of them. Each row
also carries what it replaced, so the effect of a merge can be read from the table itself.

A merge that is cut short can be run again: folders that it finished need no further change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..workspace import exists, stage
from .credit import current_versions
from .schemas import CREDIT_HISTORY, CURRENT_CREDIT_COLUMNS

IDS_PER_FOLDER = 1_000_000
REPLACED = ("customer_id", "final_amount_paid", "days_late", "sync_timestamp")


def _schema(columns: tuple[str, ...] = CURRENT_CREDIT_COLUMNS) -> T.StructType:
    types = {f.name: f.dataType for f in CREDIT_HISTORY.fields} | {"month": T.DateType()}
    schema = T.StructType([T.StructField(c, types[c]) for c in columns])
    return schema.add("replaced", T.StructType([T.StructField(c, types[c]) for c in REPLACED])).add("id_range", T.LongType())


def read_store(spark: SparkSession, table: str, columns: tuple[str, ...] = CURRENT_CREDIT_COLUMNS) -> DataFrame:
    """Current version of every instalment, owners missing or not, with ``replaced``: some columns of the
    version before it, NULL for an instalment that never changed."""
    return spark.read.schema(_schema(columns)).parquet(table)


def _folders(rows: DataFrame) -> list[int]:
    """Ranges that ``rows`` fall into; there are no more than the table has folders."""
    return [r["id_range"] for r in rows.select("id_range").distinct().collect()]


def merge_versions(
    versions: DataFrame, table: str, ids_per_folder: int = IDS_PER_FOLDER, columns: tuple[str, ...] = CURRENT_CREDIT_COLUMNS
) -> list[int]:
    """Bring ``versions`` (rows of the credit extract) into ``table`` and return the ranges rewritten.

    An instalment's newest version wins, so older and equal ones change nothing and no folder is written
    for them. The first merge creates the table. ``ids_per_folder`` and ``columns``, those that the table keeps,
    must stay the same for one table."""
    spark = versions.sparkSession
    newest = current_versions(versions, columns).select(*columns)
    newest = newest.withColumn("id_range", F.expr(f"schedule_id div {ids_per_folder}"))
    if exists(spark, f"{table}/_SUCCESS"):
        newest = stage(newest, "credit-batch")
        stored = read_store(spark, table, columns).where(F.col("id_range").isin(_folders(newest)))
        before = stored.select("schedule_id", F.struct(*REPLACED).alias("replaced"))
        newer = F.col("replaced").isNull() | (F.col("sync_timestamp") > F.col("replaced.sync_timestamp"))
        changes = stage(newest.join(before, "schedule_id", "left").where(newer), "credit-changes")
        touched = _folders(changes)
        same = stored.where(F.col("id_range").isin(touched)).join(changes.select("schedule_id"), "schedule_id", "left_anti")
        rows = same.unionByName(changes)
    else:
        rows = newest.withColumn("replaced", F.lit(None).cast(_schema()["replaced"].dataType))
        touched = None
    if touched != []:
        out = rows.hint("rebalance", "id_range").write.mode("overwrite").partitionBy("id_range")
        out.option("partitionOverwriteMode", "static" if touched is None else "dynamic").parquet(table)
    return _folders(read_store(spark, table)) if touched is None else touched


def replaced_since(spark: SparkSession, table: str, since) -> DataFrame:
    """Instalments whose version from before ``since`` was replaced by one synced since then: old and new
    paid amount, lateness and sync time."""
    since = F.lit(since).cast("timestamp_ntz")
    rows = read_store(spark, table).where((F.col("sync_timestamp") >= since) & (F.col("replaced.sync_timestamp") < since))
    return rows.select(
        "schedule_id",
        F.col("replaced.final_amount_paid").alias("old_paid"),
        F.col("final_amount_paid").alias("new_paid"),
        F.col("replaced.days_late").alias("old_days_late"),
        F.col("days_late").alias("new_days_late"),
        F.col("replaced.sync_timestamp").alias("old_sync"),
        F.col("sync_timestamp").alias("new_sync"),
    )

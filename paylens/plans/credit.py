"""Credit loading and late-restatement merge jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import RESTATEMENT_START
from ..sources import credit as cr
from ..sources.credit_store import merge_versions, replaced_since
from ..workspace import data_key, exists, path
from .common import raw


def load_credit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of each instalment, written as the typed credit table;
    current versions without a customer go to a quarantine folder beside it."""
    out = path(spark, "tables", "credit", data_key(data_dir))
    cur_path, _ = cr.write_current_credit(raw(spark, data_dir, "credit_history"), out)
    return cr.read_current_credit(spark, cur_path)


def merge_late_restatements(
    spark: SparkSession, data_dir: str, extraction_end: dt.datetime = RESTATEMENT_START
) -> DataFrame:
    """Merge versions synced after the main extraction into the lasting credit table and report every
    instalment that they replaced. A repeated run changes no file and reports the same."""
    table = path(spark, "tables", "credit-store", data_key(data_dir, extraction_end))
    versions = raw(spark, data_dir, "credit_history")
    late = F.col("sync_timestamp") >= F.lit(extraction_end).cast("timestamp_ntz")
    if not exists(spark, f"{table}/_SUCCESS"):
        merge_versions(versions.where(~late), table)
    merge_versions(versions.where(late), table)
    return replaced_since(spark, table, extraction_end)

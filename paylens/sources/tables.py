"""Scans of the raw source tables.

Each table is a Parquet dataset ``<data_dir>/<name>.parquet`` read with its
declared schema. Callers select the columns they need; Spark prunes the rest at
the scan and pushes filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .schemas import SOURCES


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw source with its declared schema."""
    return spark.read.schema(SOURCES[name]).parquet(table_path(data_dir, name))

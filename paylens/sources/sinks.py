"""Writers for the feature store, the prediction store and CSV exports.

Stores are Parquet folders. The feature store is replaced on every run; the
prediction store is partitioned by prediction month and a run replaces only
its own month, so earlier months stay as history and a rerun is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """A store's key appears on more than one row."""


def assert_unique(df: DataFrame, keys: list[str]) -> None:
    """Fail when any key value is held by two rows; only one offending key is
    fetched."""
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"duplicate key {dict((k, dup[0][k]) for k in keys)}")


def write_feature_store(features: DataFrame, path: str, keys: list[str] = ["customer_id", "account_id"]) -> None:
    assert_unique(features, keys)
    features.withColumn("created_at", F.current_timestamp()).write.mode("overwrite").parquet(path)


def write_predictions(predictions: DataFrame, path: str) -> None:
    """Replace only the prediction months present in ``predictions``."""
    assert_unique(predictions, ["customer_id", "prediction_month"])
    (
        predictions.withColumn("created_at", F.current_timestamp())
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("prediction_month")
        .parquet(path)
    )


def export_csv(df: DataFrame, path: str) -> None:
    """CSV dataset with a header line, written in parallel (one part file per
    task); readers load the folder as one table."""
    df.write.mode("overwrite").option("header", True).csv(path)

"""A keyed table maintained by a streaming aggregation.

The running state (newest version, totals, first dates) lives in Spark's checkpointed state store. Every
micro-batch emits the keys it changed (update mode); ``foreachBatch`` writes them to ``<table>/batch_id=<n>``,
replacing that folder if the batch is replayed after a failure, so each batch lands exactly once. Reading the
table takes each key's row from the latest batch that changed it. A restart resumes from the checkpoint: no input
row is lost or counted twice, whatever the micro-batch sizes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import exists


def feed_path(data_dir: str, name: str) -> str:
    """Streaming path of a source: matches a single Parquet file or a folder
    of Parquet files that grows over time."""
    return os.path.join(data_dir, f"{name}.parquet*")


class KeyedStream:
    """A streaming table with the columns of ``updates``, kept under the folder ``root``."""

    def __init__(self, root: str, keys: list[str], updates: DataFrame):
        self.keys = keys
        self.updates = updates
        self.table_dir = os.path.join(root, "table")
        self.checkpoint_dir = os.path.join(root, "checkpoint")

    def run(self) -> None:
        """Process everything available now, then stop (a scheduled run)."""

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(os.path.join(self.table_dir, f"batch_id={batch_id}"))

        query = self.updates.writeStream.outputMode("update").foreachBatch(write_batch)
        query.option("checkpointLocation", self.checkpoint_dir).trigger(availableNow=True).start().awaitTermination()

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table; empty before the first row has arrived."""
        if not exists(spark, self.table_dir):
            return spark.createDataFrame([], self.updates.schema)
        log = spark.read.parquet(self.table_dir)
        cols = [c for c in self.updates.columns if c not in self.keys]
        newest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("_r"))
        return newest.select(*self.keys, *[F.col(f"_r.{c}").alias(c) for c in cols])

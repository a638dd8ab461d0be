"""Helpers shared by the corpus operators: staged tables and row groups inside a task."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens import workspace

WORD = r"[^\x20\x09-\x0D]+"
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # of staged tables that ``discard`` may delete


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Spark deletes the shuffle files of a finished write when the driver collects its garbage, which may
    take half an hour. Asking for that here keeps a job of many steps from filling the executors' disks."""
    spark = df.sparkSession
    folder = workspace.path(spark, "stages", spark.sparkContext.applicationId, f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(folder)
    out = spark.read.schema(df.schema).parquet(folder)
    _FOLDERS[out] = folder
    spark.sparkContext._jvm.System.gc()
    return out


def discard(*tables: DataFrame) -> None:
    """Delete tables made by ``staged`` in this session that nothing will read again: all that was derived
    from them must have been staged itself."""
    for table in tables:
        spark = table.sparkSession
        folder = spark._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stored_ids(df: DataFrame, label: str, key: str = "doc_id") -> DataFrame:
    """Distinct values of ``key`` as a table of their own. Spark knows its size before it plans a join, so
    it broadcasts a short list and leaves the texts where they are; a long one is shuffled."""
    return staged(df.select(key).distinct(), label)


def mapped(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package made importable in the Python workers."""
    workspace.ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def held_out(key: str = "doc_id") -> Column:
    """True for the third of the rows that no model may learn from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def row_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of consecutive rows that agree in ``keys``, from batches sorted by them.
    Only the group being read is held."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows - 1, dtype=bool)
        for c in columns:
            change |= c[1:] != c[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        if held and last != tuple(c[0] for c in columns):
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(cuts[:-2], cuts[1:-1]):
            yield pa.Table.from_batches([*held, batch.slice(start, end - start)])
            held = []
        held.append(batch.slice(cuts[-2]))
        last = tuple(c[-1] for c in columns)
    if held:
        yield pa.Table.from_batches(held)

"""Random order and even shards for a corpus, by a two-pass external shuffle.

Pass one deals records into buckets that fit in memory, by a seeded hash. Pass two shuffles each
bucket in memory (Fisher-Yates) and writes it. Bucket order and the order inside buckets together are
one random order of the corpus, which is cut into shards of equal row counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from pyspark.sql.window import Window

from paylens import workspace

BUCKET_BYTES = 32 << 20


def _offsets(counts: DataFrame) -> DataFrame:
    """(bucket, n, start): rows before each bucket. Running sums are taken inside runs of 1024 buckets
    and over the runs' totals, so no task sees all buckets of a large corpus."""
    runs = counts.withColumn("run", F.floor(F.col("bucket") / 1024))
    before = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("run").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = runs.groupBy("run").agg(F.sum("n").alias("total")).select("run", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    return runs.join(totals, "run").select("bucket", (F.col("base") + F.coalesce(F.sum("n").over(inside), F.lit(0))).alias("start"))


def _shuffle(seed: int, shards: int, rows: int):
    def shuffle(records: pa.Table, offset: pa.Table) -> pa.Table:
        bucket, start = offset["bucket"][0].as_py(), offset["start"][0].as_py()
        records = records.sort_by([("tie_a", "ascending"), ("tie_b", "ascending")])
        records = pa.Table.from_struct_array(records["row"])
        order = np.arange(records.num_rows)
        np.random.default_rng([seed, bucket]).shuffle(order)
        place = start + np.arange(records.num_rows)
        shard = place * shards // rows
        slot = place - -(-shard * rows // shards)
        return records.take(pa.array(order)).append_column("shard", pa.array(shard.astype(np.int32))).append_column("slot", pa.array(slot))

    return shuffle


def write_shards(docs: DataFrame, path: str, shards: int = 16, seed: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write ``docs`` to ``path`` as ``shard=N`` folders in one random order and return them with ``shard`` and ``slot``.

    Shards differ by one row at most, and ``slot`` numbers each shard's rows from 0. The order depends
    on the seed, the rows and the number of buckets. All columns are kept, except that given columns
    named shard or slot are replaced. Null keys and texts are dealt like any others; rows equal in
    both are interchangeable. An empty table writes no rows."""
    spark = docs.sparkSession
    workspace.ship_package(spark)
    docs = docs.drop("shard", "slot")
    schema = StructType([*docs.schema, StructField("shard", IntegerType()), StructField("slot", LongType())])
    size = F.coalesce(F.octet_length(text), F.lit(0)) + 64
    rows, volume = docs.agg(F.count("*"), F.coalesce(F.sum(size), F.lit(0))).first()
    buckets = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-volume // BUCKET_BYTES))
    bucket = F.pmod(F.xxhash64(F.lit(seed), key, text), F.lit(buckets)).alias("bucket")
    counts = docs.select(bucket).groupBy("bucket").agg(F.count("*").alias("n"))
    dealt = docs.select(F.struct("*").alias("row"), bucket, F.xxhash64(F.lit(seed + 1), F.col(key)).alias("tie_a"), F.xxhash64(text).alias("tie_b"))
    shuffled = dealt.groupBy("bucket").cogroup(_offsets(counts).groupBy("bucket")).applyInArrow(_shuffle(seed, shards, rows), schema)
    shuffled.write.partitionBy("shard").parquet(path)
    return spark.read.schema(schema).parquet(path)

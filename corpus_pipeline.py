"""From raw documents to shuffled training shards, one stored table per stage.

``run(spark, data_dir)`` applies the stages to the documents table. Each stage is a function of the
session, the documents left by the stage before it and the folder of input tables. Documents without an
id are judged like others, and keep their null. Further columns are kept, whatever their names. An empty table
stays empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens import workspace
from paylens.llm import benchmark, jaccard, mixing, quality, sharding
from paylens.llm.common import discard, staged, stored_ids


def known_id() -> Column:
    """doc_id, or for a null one a number made from the text, above all that are given out."""
    return F.coalesce("doc_id", F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)).alias("doc_id")


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``known_id`` is not among the doc_id of ``dropped``."""
    return docs.join(dropped.select(F.col("doc_id").alias("dropped_id")), known_id() == F.col("dropped_id"), "left_anti")


def one_row_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per ``known_id``. Only rows whose id is repeated are moved."""
    repeated = stored_ids(docs.groupBy(known_id()).count().filter("count > 1"), "repeated-documents")
    row = F.min_by(F.struct(*docs.columns), F.xxhash64(*docs.columns)).alias("row")
    again = docs.join(repeated.select(F.col("doc_id").alias("repeated_id")), known_id() == F.col("repeated_id"), "left_semi")
    return without(docs, repeated).unionByName(staged(again.groupBy(known_id()).agg(row).select("row.*"), "rows-of-repeated"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model, learned from the labelled ones, rejects."""
    rows = staged(quality.describe(docs.withColumn("doc_id", known_id())), "text-statistics")
    model = quality.fit_discriminant(rows.join(spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality"), "doc_id"))
    rejected = stored_ids(rows.filter(quality.score(model) < 0.5), "rejected-documents")
    return without(docs, rejected)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row per document, and the first document of each group that shares at least 80 % of its
    five-word shingles."""
    docs = one_row_each(docs)
    later = stored_ids(jaccard.near_duplicates(docs.select(known_id(), "text"), size=5, percent=80).filter("component_id < doc_id"), "near-copies")
    return without(docs, later)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item of 24 characters or more. Shorter ones, such as an answer of one
    word, stand in many texts that have nothing to do with the benchmark."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    leaks = stored_ids(benchmark.find_benchmark_items(docs.select(known_id(), "text"), items, shortest=24), "leaking-documents")
    return without(docs, leaks)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring sources to their target weights; a document that the mix uses twice has two rows."""
    whole = F.struct(*docs.columns).alias("row")
    sized = mixing.word_counts(docs.select(known_id(), "text", F.array("source").alias("sources"), whole)).drop("text")
    taken = mixing.mix(sized).filter("copies_taken > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies_taken")))).select("row.*")


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents in random order to 16 shards; the result adds ``shard`` and ``slot``."""
    return sharding.write_shards(docs, workspace.path(spark, "shards", uuid.uuid4().hex))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", shuffle_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training shards from the documents table in ``data_dir``, as the last stage wrote them."""
    docs, before = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
        discard(*before)
        before = [docs]
    shards = STAGES[-1][1](spark, docs, data_dir)
    discard(*before)
    return shards

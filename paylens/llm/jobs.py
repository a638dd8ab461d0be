"""Runnable jobs over a folder of Parquet tables: each reads its whole table and returns one row per record."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens import workspace
from paylens.llm import alignment, benchmark, jaccard, language, mixing, privacy, quality, repeats, sharding, toxicity, urls, vectors
from paylens.llm.common import held_out, staged

URL_RULES = (
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL: page_id, host, path, rule (null if none fits), verdict and the
    model's probability that the URL should be blocked."""
    pages = urls.split_urls(_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)
    return urls.judge_urls(pages, urls.learn_from_rules(pages)).select("page_id", "host", "path", "rule", "verdict", "blocked")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind and a digest of the strict formats, and all spans."""
    found = privacy.find_personal_data(_table(spark, data_dir, "documents"))
    counts = [privacy.count_kind("strict", k).alias(f"n_{name}") for k, name in enumerate(privacy.KINDS)]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(privacy.span_list("strict").cast("binary"), 256).alias("base_sha256"),
        privacy.span_list(F.sort_array(F.concat("strict", "added"))).alias("spans"),
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, learned from two thirds of the labelled ones."""
    rows = staged(quality.describe(_table(spark, data_dir, "documents")), "text-statistics")
    labels = _table(spark, data_dir, "labels").select("doc_id", "quality")
    model = quality.fit_discriminant(rows.filter(~held_out()).join(labels, "doc_id"))
    scored = rows.select("doc_id", held_out().alias("held_out"), quality.score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents in random order to 16 shards of equal row counts; return where each one went."""
    path = workspace.path(spark, "shards", uuid.uuid4().hex)
    shards = sharding.write_shards(_table(spark, data_dir, "documents"), path)
    return shards.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return jaccard.near_duplicates(_table(spark, data_dir, "documents"), size=4, percent=85)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of at least 0.93."""
    return vectors.near_duplicate_vectors(_table(spark, data_dir, "embeddings"), threshold=0.93)


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that quote a benchmark item, with the item and the edits between them."""
    return benchmark.find_benchmark_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from each document by a mix that weighs its source."""
    docs = mixing.word_counts(_table(spark, data_dir, "documents").select("doc_id", "text", "source")).drop("text")
    mixed = mixing.mix(staged(docs, "word-counts").withColumn("sources", F.array("source")))
    target = F.map_values("targets")[0]
    return mixed.select(
        "doc_id", "size", target["size"].alias("source_size"), target["target"].alias("target"), (F.col("size") * F.col("copies_taken")).alias("taken")
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps once passages of 50 or more words from earlier documents are removed."""
    return repeats.kept_words(*repeats.remove_repeats(_table(spark, data_dir, "documents"), size=50))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from two thirds of those that name theirs."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = language.identify_languages(docs, language.train_languages(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def align_tokenizers(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE and a SentencePiece model meet in each document. ``tokenizers``: the
    folder of their files, by default the one that TOKENIZER_DIR names."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    return alignment.align_tokenizers(_table(spark, data_dir, "documents"), *files)[0]


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    kept_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic").filter(~kept_out)
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs.join(labels, "doc_id")))
    return scored.select("doc_id", kept_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))

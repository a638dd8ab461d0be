"""The corpus pipeline's stages take effect: its shards hold no near copies and no benchmark items, in even shares."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from paylens.llm.benchmark import find_benchmark_items
from paylens.llm.jaccard import near_duplicates


def test_shards_hold_clean_documents(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    shards = corpus_pipeline.run(spark, tiny_dir)
    assert {*docs.columns, "shard", "slot"} == set(shards.columns)
    counts = [r["count"] for r in shards.groupBy("shard").count().collect()]
    assert len(counts) == 16 and max(counts) - min(counts) <= 1
    kept = shards.select("doc_id", "text").distinct()
    assert kept.join(docs, ["doc_id", "text"], "left_anti").count() == 0
    assert near_duplicates(kept).filter("component_id != doc_id").count() == 0
    assert find_benchmark_items(kept, spark.read.parquet(f"{tiny_dir}/benchmark.parquet")).count() == 0


def test_repeated_rows_and_rows_without_id(spark, tiny_dir):
    # Made-up texts: document 1 has three equal rows, and two rows without an id differ.
    texts = {k: " ".join(f"w{k}x{i}" for i in range(30)) for k in range(12)}
    rows = [(k or None, texts[k], "a") for k in range(10)] + [(1, texts[1], "a")] * 2 + [(None, texts[10], "a"), (None, texts[5], "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    mixed = Counter((r["doc_id"], r["text"]) for r in corpus_pipeline.mix_sources(spark, docs, tiny_dir).collect())
    given = Counter((k, t) for k, t, _ in rows)
    assert set(mixed) == set(given) and all(given[r] <= n <= 2 * given[r] for r, n in mixed.items())
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, tiny_dir)
    assert kept.columns == docs.columns
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter((k or None, texts[k]) for k in range(10)) + Counter([(None, texts[10])])


def test_leaks_in_rows_without_id_are_dropped(spark, tiny_dir):
    item = spark.read.parquet(f"{tiny_dir}/benchmark.parquet").first()["text"]
    docs = spark.createDataFrame([(None, f"so {item} on", "a"), (None, "nothing of the kind", "a"), (3, item, "a")], "doc_id long, text string, source string")
    assert [r["text"] for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, tiny_dir).collect()] == ["nothing of the kind"]


def test_clashing_columns_are_kept(spark, tiny_dir):
    rows = [(k, f"{'word ' * 9}{k}", "ab"[k % 2], 7, "x", k) for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int, `set` string, step long")
    mixed = corpus_pipeline.mix_sources(spark, docs, tiny_dir)
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} <= set(rows)
    assert corpus_pipeline.mix_sources(spark, docs.limit(0), tiny_dir).count() == 0

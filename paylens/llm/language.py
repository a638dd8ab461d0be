"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts, up to five bytes deep where the language has them often enough. A
byte costs what its longest known context says; a context that has never seen it pays an escape and asks the next shorter one. The language whose
frozen tree encodes a text in the fewest bits is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.common import mapped
from paylens.llm.words import raw, small_parts

DOCS_PER_LANGUAGE = 5000  # training documents of a language, about
DEPTH = 5  # bytes of context at most
SEEN = 100  # times that a language must have a context of three or more bytes for it to get a node
_FOLD = np.arange(256, dtype=np.int64)
_FOLD[65:91] += 32


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every byte, its DEPTH predecessors and itself as one number, A-Z read as a-z; and each text's
    first byte. Line breaks stand before every text."""
    data, offsets = raw(texts)
    data = _FOLD[data]
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    codes = data.copy()
    for k in range(1, DEPTH + 1):
        codes[k:] |= data[:-k] << 8 * k
        early = np.flatnonzero(place < k)
        codes[early] = codes[early] & ~(255 << 8 * k) | 10 << 8 * k
    return codes, offsets


class Order(NamedTuple):
    """What a language says about contexts of one length."""

    grams: np.ndarray  # contexts with the byte after them, ascending
    bits: np.ndarray
    contexts: np.ndarray  # ascending
    escape: np.ndarray  # bits to leave each context


class Trees(NamedTuple):
    languages: list[str]
    orders: list[list[Order]]  # by language, then by length of context


def _order(found: np.ndarray, n: np.ndarray) -> Order:
    contexts, at, kinds = np.unique(found >> 8, return_inverse=True, return_counts=True)
    total = np.bincount(at, weights=n, minlength=len(contexts)) + kinds
    bits = np.log2(total)[at] - np.log2(n)
    return Order(found, bits.astype(np.float32), contexts, np.log2(total / kinds).astype(np.float32))


def grow_trees(counts: pa.Table) -> Trees:
    """Frozen statistics from rows (lang, size, gram, n): how often a language has a context with the byte
    after it, ``size`` bytes in all."""
    counts = counts.sort_by([("lang", "ascending"), ("size", "ascending"), ("gram", "ascending")])
    names = np.array(counts["lang"].to_pylist(), dtype=object)
    size, gram, n = (counts[c].to_numpy() for c in ("size", "gram", "n"))
    languages = sorted(set(names))
    parts = [[(names == name) & (size == k) for k in range(1, DEPTH + 2)] for name in languages]
    return Trees(languages, [[_order(gram[own], n[own]) for own in row] for row in parts])


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, other: np.ndarray | float) -> np.ndarray:
    if not len(keys):
        return np.broadcast_to(other, len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], other)


def code_lengths(trees: Trees, texts: pa.Array) -> np.ndarray:
    """Bits that each language (column) needs for each text (row).

    A byte not seen after a context costs the escape and what the next shorter one says; a context without a
    node costs nothing to leave. Every different gram is looked up once."""
    codes, offsets = grams(texts)
    out = np.zeros((len(texts), len(trees.languages)))
    filled = np.flatnonzero(np.diff(offsets))
    if not len(filled):
        return out
    different, place = np.unique(codes, return_inverse=True)
    levels = [different]
    shorter = []  # where each gram's last bytes are among those of the level below
    for size in range(DEPTH, 0, -1):
        below, at = np.unique(levels[-1] & ((1 << 8 * size) - 1), return_inverse=True)
        levels, shorter = [*levels, below], [*shorter, at]
    for k, orders in enumerate(trees.orders):
        bits = np.full(len(levels[-1]), 8.0)
        for order, level, at in zip(orders, reversed(levels), [slice(None), *reversed(shorter)]):
            left = bits[at] + _look_up(order.contexts, order.escape, level >> 8, 0.0)
            bits = _look_up(order.grams, order.bits, level, left)
        out[filled, k] = np.add.reduceat(bits[place], offsets[filled])
    return out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in small_parts(batch):
            codes, offsets = grams(part.column("text"))
            names = part.column("lang").dictionary_encode()
            language = np.repeat(names.indices.to_numpy().astype(np.int64), np.diff(offsets))
            found, n = np.unique(language << 48 | codes, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [names.dictionary.take(pa.array(found >> 48)), pa.array(found & ((1 << 48) - 1)), pa.array(n)], ["lang", "code", "n"]
            )


def train_languages(docs: DataFrame, per_language: int = DOCS_PER_LANGUAGE) -> Trees:
    """Context trees of every ``lang`` in ``docs`` (doc_id, text, lang), from about ``per_language``
    documents each, chosen by a hash of doc_id. Rows without text or language are not used."""
    docs = docs.select("doc_id", "text", "lang").filter("length(text) > 0 and lang is not null")
    sizes = docs.groupBy("lang").count().collect()
    share = F.lit(0.0)
    for r in sizes:
        share = F.when(F.col("lang") == r["lang"], min(1.0, per_language / r["count"])).otherwise(share)
    docs = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    counts = mapped(docs.select("text", "lang"), _count, "lang string, code long, n long")
    longest = counts.groupBy("lang", "code").agg(F.sum("n").alias("n"))
    sizes = longest.select("lang", "code", "n", F.explode(F.sequence(F.lit(1), F.lit(DEPTH + 1))).alias("size"))
    every = sizes.groupBy("lang", "size", F.expr("code & (shiftleft(1L, 8 * size) - 1)").alias("gram")).agg(F.sum("n").alias("n"))
    nodes = every.groupBy("lang", "size", F.shiftright("gram", 8)).agg(F.sum("n").alias("seen"), F.collect_list(F.struct("gram", "n")).alias("after"))
    return grow_trees(nodes.filter((F.col("size") <= 3) | (F.col("seen") >= SEEN)).select("lang", "size", F.inline("after")).toArrow())


def identify_languages(docs: DataFrame, trees: Trees, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(doc_id, lang_pred, score) for each row. The score is the predicted language's share of the
    posterior probability. Texts that are null or hold no letter are ``und`` with score 0, and so is
    every text if ``trees`` knows no language. Ties go to the first language by name."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(trees.languages, pa.string())
        for batch in batches:
            for part in small_parts(batch):
                bits = code_lengths(trees, part.column("text"))
                best = bits.argmin(axis=1)
                score = 1 / np.exp2(bits.min(axis=1)[:, None] - bits).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), names.take(pa.array(best)), pa.array(score), part.column("letters")],
                    ["doc_id", "lang_pred", "score", "letters"],
                )

    docs = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    if trees.languages:
        docs = mapped(docs, judge, f"doc_id {kind}, lang_pred string, score double, letters boolean")
    else:
        docs = docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), "letters")
    return docs.select("doc_id", F.when(F.col("letters"), F.col("lang_pred")).otherwise("und").alias("lang_pred"), F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"))

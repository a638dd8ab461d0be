"""Remove passages that an earlier document already has, by parsing documents relative to earlier text.

A document is read as a sequence of factors: stretches of words copied from some document with a smaller
id, and words of its own. The reference text is an index of word windows as long as the shortest factor
that counts. It lies in blocks, one for each partition of window hashes, and every document is matched
against all of them. Runs of matching windows are the factors; windows that cross a factor's boundary
are looked up like any other, so no copied stretch is missed where two sources meet.

Most windows occur once and never enter the index: a window's anchor, the smallest hash among its short
word groups, is equal wherever the window is, so only windows whose anchor two documents share are sent.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.common import discard, mapped, staged, stored_ids
from paylens.llm.words import small_parts, split_words, windows

GROUP = 8  # words in the groups that anchors are chosen from
NOTHING = hashlib.sha256(b"").hexdigest()


def anchored_windows(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and anchor of each window of ``size`` words, and where each text's windows begin."""
    words = split_words(texts)
    hashes, at = windows(words, size)
    group = min(GROUP, size)
    groups, from_ = windows(words, group)
    lowest = groups
    step, reach = 1, size - group + 1  # minimum of ``reach`` neighbours, by doubling
    while len(at) and step < reach:  # without a window there may be fewer groups than ``reach``
        move = min(step, reach - step)
        lowest = np.minimum(lowest[: len(lowest) - move], lowest[move:])
        step += move
    where = np.searchsorted(from_, at)
    return hashes, at - np.repeat(words.first[:-1], np.diff(np.searchsorted(at, words.first))), lowest[where] if len(at) else groups[:0], np.searchsorted(at, words.first)


def _profiles(size: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_parts(batch):
                _, _, anchors, cut = anchored_windows(part.column("text"), size)
                own = [np.unique(anchors[a:b]).view(np.int64) for a, b in zip(cut, cut[1:])]
                words = [(t.as_py() or "").encode().split() for t in part.column("text")]
                ends = np.cumsum([0, *map(len, own)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([len(w) for w in words], pa.int64()),
                        pa.array([hashlib.sha256(b" ".join(w)).digest() for w in words]),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(own))),
                    ],
                    ["doc_id", "n_words", "print", "anchors"],
                )

    return profile


def _windows(size: int):
    """Windows of each text whose anchor is in the row's ``shared``."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_parts(batch):
                hashes, at, anchors, cut = anchored_windows(part.column("text"), size)
                keep = np.zeros(len(at), dtype=bool)
                for d, shared in enumerate(part.column("shared")):
                    own = slice(cut[d], cut[d + 1])
                    keep[own] = np.isin(anchors[own], shared.values.to_numpy().view(np.uint64))
                ids = np.repeat(part.column("doc_id").to_numpy(), np.diff(cut))[keep]
                yield pa.RecordBatch.from_arrays([pa.array(hashes[keep].view(np.int64)), pa.array(ids), pa.array(at[keep].astype(np.int32))], ["window", "doc_id", "at"])

    return send


def factors(starts: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Copied stretches (first word, end) that windows of ``size`` words at ``starts`` cover together."""
    starts = np.sort(starts)
    breaks = np.flatnonzero(np.diff(starts) > size) + 1
    return [(int(run[0]), int(run[-1]) + size) for run in np.split(starts, breaks)]


def _cut(size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, text, starts in zip(batch.column("doc_id"), batch.column("text"), batch.column("starts")):
                words, kept, at = (text.as_py() or "").encode().split(), [], 0
                for first, end in factors(starts.values.to_numpy(), size):
                    kept += words[at:first]
                    at = end
                kept += words[at:]
                out.append((key.as_py(), len(words) - len(kept), b" ".join(kept).decode()))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.string()))], ["doc_id", "n_removed", "kept"])

    return cut


def remove_repeats(docs: DataFrame, size: int = 50) -> tuple[DataFrame, DataFrame]:
    """Word counts of all ``docs`` (doc_id, text), and the texts that lose words.

    First table: doc_id, n_words, print (SHA-256 of the words joined by a space), whole_copy (every word
    is in an earlier document with the same words). Second: doc_id, n_removed and the kept text of
    documents that share some passages of at least ``size`` words with documents of smaller ids. Words
    are compared unchanged; null texts have none. doc_id must be unique; rows with a null id are neither
    changed nor used as a reference. Other columns are ignored."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    anchored = staged(mapped(docs, _profiles(size), "doc_id long, n_words long, print binary, anchors array<long>"), "passage-anchors")
    profile = staged(anchored.drop("anchors"), "passage-profiles")
    classes = profile.filter(F.col("n_words") >= size).groupBy("print").agg(F.min("doc_id").alias("first"))
    compared = stored_ids(classes.select(F.col("first").alias("doc_id")), "compared-documents")
    anchors = anchored.join(compared, "doc_id", "left_semi").select("doc_id", F.explode("anchors").alias("anchor"))
    common = anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high")
    shared = staged(anchors.join(common.select("anchor"), "anchor").groupBy("doc_id").agg(F.collect_list("anchor").alias("shared")), "shared-anchors")
    discard(anchored, compared)
    sharing = stored_ids(shared, "sharing-documents")
    sent = staged(mapped(docs.join(sharing, "doc_id", "left_semi").join(shared, "doc_id"), _windows(size), "window long, doc_id long, at int"), "passage-windows")
    discard(shared, sharing)
    index = sent.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high")
    index = staged(index.drop("high"), "passage-index")
    copied = sent.join(index, "window").filter("doc_id > low")
    copied = staged(copied.groupBy("doc_id").agg(F.collect_list("at").alias("starts")), "copied-passages")
    discard(sent, index)
    copying = stored_ids(copied, "copying-documents")
    changed = mapped(docs.join(copying, "doc_id", "left_semi").join(copied, "doc_id"), _cut(size), "doc_id long, n_removed long, kept string")
    counts = profile.join(classes, "print", "left").select("doc_id", "n_words", "print", F.coalesce(F.col("first") < F.col("doc_id"), F.lit(False)).alias("whole_copy"))
    return counts, changed


def kept_words(counts: DataFrame, changed: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256) of every document, from ``remove_repeats``."""
    changed = changed.select("doc_id", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("rest"))
    return counts.join(changed, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.when(F.col("whole_copy"), F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(F.col("whole_copy"), NOTHING).otherwise(F.coalesce("rest", F.lower(F.hex("print")))).alias("kept_sha256"),
    )

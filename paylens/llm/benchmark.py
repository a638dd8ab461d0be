"""Find benchmark items quoted in documents, up to a few changed characters.

An item with an error budget of k edits is split into k + 1 pieces. Wherever the item occurs with at
most k edits, one piece occurs unchanged, so an exact search for all pieces finds every place to look
at. Each place is verified with Myers' bit-parallel edit distance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.common import mapped, staged

ITEMS = 20_000  # benchmark items searched for in one pass over the documents
SHORT = 24  # normalised characters below which an item must be quoted exactly, as whole words
PIECE = 12  # normalised characters that a piece has at least
_OTHER = re.compile(r"[\W_]+")


def normalised(text: str | None) -> str:
    """Lower-case letters and digits, anything else as one space."""
    return _OTHER.sub(" ", (text or "").lower()).strip()


def edit_budget(length: int, share: float) -> int:
    return max(0, min(int(length * share), length // PIECE - 1))


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """Offset and text of ``budget + 1`` pieces of nearly equal length."""
    cuts = [k * len(item) // (budget + 1) for k in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def nearest(item: str, masks: dict[str, int], text: str) -> tuple[int, int]:
    """Fewest edits between ``item`` and any part of ``text``, and where the first such part ends.
    ``masks``: for each character, a bit for every place where the item has it."""
    m = len(item)
    every, last = (1 << m) - 1, 1 << m - 1
    up, down, distance = every, 0, m
    best = m, 0
    for k, c in enumerate(text):
        same = masks.get(c, 0)
        x = same | down
        d0 = (((same & up) + up) ^ up) | x
        rise, fall = down | (every & ~(d0 | up)), up & d0
        if rise & last:
            distance += 1
        elif fall & last:
            distance -= 1
        rise, fall = rise << 1 & every, fall << 1 & every
        up, down = fall | (every & ~(d0 | rise)), rise & d0
        if distance < best[0]:
            best = distance, k + 1
    return best


class Finder:
    """Searches texts for all given items at once."""

    def __init__(self, items: list[tuple[int, str]], share: float):
        self.items, self.tree = {}, ahocorasick.Automaton()
        found: dict[str, list[tuple[int, int, int]]] = {}
        for key, item in items:
            budget = edit_budget(len(item), share)
            masks: dict[str, int] = {}
            for k, c in enumerate(item):
                masks[c] = masks.get(c, 0) | 1 << k
            self.items[key] = item, masks, budget
            for offset, piece in pieces(item, budget):
                found.setdefault(piece, []).append((key, offset, len(piece)))
        for piece, places in found.items():
            self.tree.add_word(piece, places)
        self.tree.make_automaton()

    def search(self, text: str) -> Iterator[tuple[int, int, int]]:
        """(item, fewest edits, end of the match) for every item within its budget."""
        if not self.items:
            return
        text = normalised(text)
        best: dict[int, tuple[int, int]] = {}
        seen: set[tuple[int, int]] = set()
        for end, places in self.tree.iter(text):
            for key, offset, size in places:
                start = end + 1 - size - offset
                if (key, start) in seen or best.get(key, (1,))[0] == 0:
                    continue
                seen.add((key, start))
                item, masks, budget = self.items[key]
                if len(item) < SHORT:
                    if text[start - 1 : start] in ("", " ") and text[end + 1 : end + 2] in ("", " "):
                        best[key] = 0, end + 1
                    continue
                low = max(0, start - budget)
                edits, stop = nearest(item, masks, text[low : max(0, start + len(item) + budget)])
                if edits <= budget and edits < best.get(key, (budget + 1,))[0]:
                    best[key] = edits, low + stop
        for key, (edits, stop) in best.items():
            yield key, edits, stop


def _search(items: list[tuple[int, str]], share: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(items, share)
        for batch in batches:
            found = [(i, *hit) for i, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")) for hit in finder.search(text.as_py())]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["doc_id", "item_id", "edits", "match_end"])

    return search


def _normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [normalised(text.as_py()) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(texts, pa.string())], ["item_id", "text"])


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, share: float = 0.05, shortest: int = 1) -> DataFrame:
    """(doc_id, item_id, edits, match_end) for each document that holds a benchmark item.

    Texts are compared as ``normalised``; an item may differ in ``share`` of its characters, less if its
    pieces would get shorter than PIECE. match_end counts normalised characters. Items under SHORT
    characters match exact whole words only, and those under ``shortest``, null texts and texts without a letter or
    digit match nothing. Of items that are equal as compared the smallest id is reported. Items are searched for in
    blocks of about ITEMS, each with a pass over ``docs``, so any number of them fits."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("text <> ''")
    benchmark = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("item_id is not null")
    items = mapped(benchmark, _normalise, "item_id long, text string").filter(F.length("text") >= max(1, shortest))
    items = staged(items.groupBy("text").agg(F.min("item_id").alias("item_id")), "benchmark-items")
    blocks = max(1, -(-items.count() // ITEMS))
    out = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id").collect()
        found = mapped(docs, _search([(r["item_id"], r["text"]) for r in rows], share), "doc_id long, item_id long, edits long, match_end long")
        out = found if out is None else out.unionByName(found)
    return out

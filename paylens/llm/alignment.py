"""Alignment of two tokenizers on the same texts, and how often their tokens meet in a corpus.

A byte-level BPE and a SentencePiece model cut a text at different places. The spans that both libraries
report are the coarse cuts. They count characters, so tokens that share one character, and single bytes, get
their ends from the bytes that they decode to. Places where both models end a token split the text into
groups; tokens whose byte ranges overlap are linked.

Neither model has a token that goes on after the end of a word: a space between two other characters always
starts a new one. So each distinct word of a block of documents is encoded once. Blocks then send only their
distinct pairs of tokens to be counted, not every occurrence.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import chain, count, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paylens.llm.common import mapped, staged
from paylens.llm.words import small_parts

TOGETHER = 64  # words that are encoded as one string
LOOKUP = 2_000_000  # counted pairs that are sent to every task, at most
WORDS = 150_000  # words that a worker remembers, about; each takes some 600 bytes
PAIRS = 500_000  # pairs of tokens sorted at a time
_WORD_END = re.compile(r"(?<=\S) (?=\S)")

_BLOCK = {
    "block": "string", "pairs": "array<long>", "pair_docs": "array<int>", "word_first": "array<int>", "word_pairs": "array<int>",
    "doc_id": "array<long>", "n_a": "array<long>", "n_b": "array<long>", "n_groups": "array<long>", "n_links": "array<long>",
    "groups_sha256": "array<string>", "doc_first": "array<int>", "doc_words": "array<int>", "times": "array<int>",
}
_COUNTED = ("n_a", "n_b", "n_groups", "n_links")


class Alignment(NamedTuple):
    """Tokens of a list of words. ``fits`` is False for words that a model doesn't give back byte by byte."""

    fits: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: list[str]  # 'a1,a2|b1;a3|b2,b3' for each word
    pairs: np.ndarray  # a << 32 | b of every link
    first: np.ndarray  # index of each word's first link, and the number of links at the end


def _byte_alphabet() -> dict[str, int]:
    """Byte that each character of a byte-level vocabulary stands for: printable ones for themselves, the
    others for the characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def _numbered(words: list[str]) -> defaultdict[str, int]:
    """Places of ``words``; any other word gets the next one when it is looked up."""
    return defaultdict(count(len(words)).__next__, zip(words, range(len(words))))


def _joined(parts: list[Alignment]) -> Alignment:
    """One alignment of all words of ``parts``."""
    columns = {c: np.concatenate([getattr(p, c) for p in parts]) for c in ("fits", "n_a", "n_b", "n_groups", "pairs")}
    links = np.concatenate([np.diff(p.first) for p in parts])
    return Alignment(**columns, groups=[g for p in parts for g in p.groups], first=np.concatenate([[0], np.cumsum(links)]))


class Aligner:
    """Both models, given as the contents of their files, and the words that they have split."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.known = _numbered([])
        self.uses = np.zeros(0, dtype=np.int64)
        self.a = Tokenizer.from_str(byte_level.decode())
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        stands_for = _byte_alphabet()
        entries = sorted(json.loads(byte_level)["model"]["vocab"].items(), key=lambda e: e[1])
        self.a_bytes = [bytes(stands_for.get(c, 0) for c in text) for text, _ in entries]
        every = range(self.b.get_piece_size())
        self.text = [str(i) for i in range(max(len(entries), len(every)))]
        self.single = np.array([self.b.is_byte(i) for i in every])
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.single[i] else p.replace("▁", " ").encode() for i, p in ((i, self.b.id_to_piece(i)) for i in every)]
        self.found = self.align([])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids and byte ends of both models' tokens for a space and ``text``; None if bytes are changed."""
        spaced = " " + text
        data = spaced.encode()
        one = self.a.encode(spaced, add_special_tokens=False)
        two = self.b.encode(text, return_type="offset_mapping")
        a, b = one.ids, two["ids"]
        if b"".join([self.a_bytes[i] for i in a]) != data or b"".join([self.b_bytes[i] for i in b]) != data:
            return None
        ends = np.arange(len(spaced) + 1)
        if len(data) > len(spaced):
            code = np.frombuffer(spaced.encode("utf-32-le"), dtype=np.uint32)
            ends[1:] = np.cumsum(1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF))
        a_spans, b_spans = (np.fromiter(chain.from_iterable(spans), np.int64).reshape(-1, 2) for spans in (one.offsets, two["offsets"]))
        a_end, b_end = ends[a_spans[:, 1]], ends[b_spans[:, 1] + 1]
        for k in np.flatnonzero(a_spans[:-1, 1] > a_spans[1:, 0]):  # the next token starts within the same character
            a_end[k] = (a_end[k - 1] if k else 0) + len(self.a_bytes[a[k]])
        for k in np.flatnonzero(self.single[b]):
            b_end[k] = (b_end[k - 1] if k else 0) + 1
        return np.array(a), a_end, np.array(b), b_end

    def _strings(self, words: list[str]) -> Iterator[tuple[list[int], tuple | None]]:
        """Encoded words, many at once where they join without a change: (their places, tokens)."""
        plain, alone = [], []
        for k, w in enumerate(words):
            (plain if not w[0].isspace() and not w[-1].isspace() else alone).append(k)
        for at in range(0, len(plain), TOGETHER):
            places = plain[at : at + TOGETHER]
            found = self.encode(" ".join([words[k] for k in places]))
            if found is None:
                alone += places
            else:
                yield places, found
        for k in alone:
            yield [k], self.encode(words[k])

    def _groups(self, a: np.ndarray, b: np.ndarray, a_to: np.ndarray, b_to: np.ndarray) -> list[str]:
        """'a1,a2|b1' for each group, which ends before the tokens ``a_to`` and ``b_to``. Most groups are one of few
        pairs of single tokens, whose text is made once."""
        a_from, b_from, text = np.concatenate([[0], a_to[:-1]])[: len(a_to)], np.concatenate([[0], b_to[:-1]])[: len(b_to)], self.text
        single = (a_to - a_from == 1) & (b_to - b_from == 1)
        pairs, place = np.unique(a[a_from[single]] << 32 | b[b_from[single]], return_inverse=True)
        out = np.empty(len(a_to), dtype=object)
        out[single] = np.array([f"{text[p >> 32]}|{text[p & 0xFFFFFFFF]}" for p in pairs.tolist()], dtype=object)[place]
        a_text, b_text = [text[x] for x in a.tolist()], [text[x] for x in b.tolist()]
        rest = np.flatnonzero(~single)
        for k, i, j, m, n in zip(rest.tolist(), *(c[rest].tolist() for c in (a_from, a_to, b_from, b_to))):
            out[k] = f"{','.join(a_text[i:j])}|{','.join(b_text[m:n])}"
        return out.tolist()

    def align(self, words: list[str]) -> Alignment:
        """``words``: non-empty texts without a single space between two other characters."""
        order, lengths, parts, base = [], [], [], 0
        fits = np.ones(len(words), dtype=bool)
        for places, found in self._strings(words):
            if found is None:
                fits[places] = False
                continue
            order += places
            sizes = [len(words[k].encode()) + 1 for k in places]
            lengths += sizes
            a, a_end, b, b_end = found
            parts.append((a, a_end + base, b, b_end + base))
            base += sum(sizes)
        a, a_end, b, b_end = (np.concatenate(c) if parts else np.empty(0, dtype=np.int64) for c in (zip(*parts) if parts else [()] * 4))
        word_end, order = np.cumsum(np.array(lengths, dtype=np.int64)), np.array(order, dtype=np.int64)

        def per_word(ends: np.ndarray) -> np.ndarray:
            out = np.zeros(len(words), dtype=np.int64)
            out[order] = np.diff(np.searchsorted(ends, word_end, side="right"), prepend=0)
            return out

        cuts = np.intersect1d(a_end, b_end, assume_unique=True)
        groups = self._groups(a, b, np.searchsorted(a_end, cuts, side="right"), np.searchsorted(b_end, cuts, side="right"))
        of_word, at = [""] * len(words), 0
        for k, to in zip(order.tolist(), np.searchsorted(cuts, word_end, side="right").tolist()):
            of_word[k] = ";".join(groups[at:to])
            at = to
        low = np.searchsorted(b_end, np.concatenate([[0], a_end[:-1]])[: len(a)], side="right")
        links = np.searchsorted(b_end, a_end, side="left") + 1 - low
        pairs = np.repeat(a, links) << 32 | b[np.repeat(low - np.cumsum(links) + links, links) + np.arange(links.sum())]
        own = np.searchsorted(word_end, np.repeat(a_end, links), side="left")
        place = order[own] if len(own) else own
        turned = np.argsort(place, kind="stable")
        first = np.searchsorted(place[turned], np.arange(len(words) + 1))
        return Alignment(fits, per_word(a_end), per_word(b_end), per_word(cuts), of_word, pairs[turned], first)


    def look_up(self, texts: list[str | None]) -> tuple[list[list[int]], Alignment]:
        """The words of each text as places in an alignment of all known words. Once there are more than WORDS,
        those met only once are forgotten."""
        if len(self.known) > WORDS:
            kept = np.flatnonzero(self.uses > 1 + (np.count_nonzero(self.uses > 1) > WORDS // 2))
            words, old = list(self.known), self.found
            self.known, self.uses = _numbered([words[k] for k in kept.tolist()]), self.uses[kept]
            where, size = _slices(old.first, kept)
            columns = {c: getattr(old, c)[kept] for c in ("fits", "n_a", "n_b", "n_groups")}
            self.found = Alignment(**columns, groups=[old.groups[k] for k in kept], pairs=old.pairs[where], first=np.concatenate([[0], np.cumsum(size)]))
        known, before = self.known, len(self.known)
        codes = [list(map(known.__getitem__, _WORD_END.split(t))) if t else [] for t in texts]
        new = list(islice(known, before, None))
        self.found = _joined([self.found, *(self.align(new[at : at + 500 * TOGETHER]) for at in range(0, len(new), 500 * TOGETHER))])
        uses = np.bincount(np.fromiter(chain.from_iterable(codes), np.int64), minlength=len(known))
        uses[:before] += self.uses
        self.uses = uses
        return [own if self.found.fits[own].all() else [] for own in codes], self.found


def _slices(first: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the slices ``first[r]`` to ``first[r + 1]`` one after another, and the size of each."""
    size = first[rows + 1] - first[rows]
    return np.repeat(first[rows] - np.cumsum(size) + size, size) + np.arange(size.sum()), size


def _count_block(model: Aligner, part: pa.RecordBatch) -> dict[str, object]:
    texts = part.column("text").to_pylist()
    codes, found = model.look_up(texts)
    sizes = np.array([len(c) for c in codes])
    code, doc = np.fromiter(chain.from_iterable(codes), np.int64), np.repeat(np.arange(len(texts)), sizes)
    counts = {"n_a": found.n_a, "n_b": found.n_b, "n_groups": found.n_groups, "n_links": np.diff(found.first)}
    shas = [hashlib.sha256(";".join([found.groups[c] for c in own]).encode()).hexdigest() if own else "" for own in codes]
    key, times = np.unique(doc * max(1, len(found.fits)) + code, return_counts=True)
    doc, word = np.divmod(key, max(1, len(found.fits)))
    used, word = np.unique(word, return_inverse=True)
    where, size = _slices(found.first, used)
    first = np.concatenate([[0], np.cumsum(size)])
    pairs, of_link = np.unique(found.pairs[where], return_inverse=True)
    doc_first, pair_docs, at = np.searchsorted(doc, np.arange(len(texts) + 1)), np.zeros(len(pairs), dtype=np.int64), 0
    links = np.concatenate([[0], np.cumsum(size[word])])
    while at < len(texts):  # whole documents, in parts of a bounded number of pairs
        to = max(at + 1, int(np.searchsorted(links[doc_first], links[doc_first[at]] + PAIRS, side="right")) - 1)
        rows = slice(doc_first[at], doc_first[to])
        where, size = _slices(first, word[rows])
        once = np.unique(np.repeat(doc[rows] - at, size) * len(pairs) + of_link[where])
        pair_docs += np.bincount(once % max(1, len(pairs)), minlength=len(pairs))
        at = to
    per_doc = {c: np.bincount(np.repeat(np.arange(len(texts)), sizes), weights=n[code], minlength=len(texts)).astype(np.int64) for c, n in counts.items()}
    return per_doc | {
        "block": uuid.uuid4().hex, "pairs": pairs, "pair_docs": pair_docs, "word_first": first, "word_pairs": of_link,
        "doc_id": part.column("doc_id"), "groups_sha256": shas, "doc_first": doc_first, "doc_words": word, "times": times,
    }


def _count_blocks(byte_level: bytes, pieces: bytes, size: int):
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Aligner(byte_level, pieces)
        for batch in batches:
            for part in small_parts(batch, limit=size):
                row = _count_block(model, part)
                block = row.pop("block")
                values = [pa.array(row[c], kinds[t[6:-1]]) for c, t in _BLOCK.items() if c != "block"]
                lists = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in values]
                yield pa.RecordBatch.from_arrays([pa.array([block]), *lists], list(_BLOCK))

    return count


def _add_up(counted: Broadcast | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each block, with the corpus-wide counts of its pairs added up over their links. The counts
    are looked up in ``counted`` (pairs, docs, best) or else come with the block."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = {c: batch.column(c)[k].values for c in batch.schema.names if c != "block"}
            if counted:
                pairs, docs, best = counted.value
                place = np.searchsorted(pairs, row["pairs"].to_numpy())
                counts = best[place], docs[place]
            else:
                counts = (row[c].to_numpy(zero_copy_only=False) for c in ("best", "totals"))
            first, words, times = (row[c].to_numpy() for c in ("doc_first", "doc_words", "times"))
            links, at = row["word_pairs"].to_numpy(), row["word_first"].to_numpy()
            sums = []
            for value in counts:
                by_word = np.diff(np.concatenate([[0], np.cumsum(value[links].astype(np.int64))])[at])
                sums.append(np.diff(np.concatenate([[0], np.cumsum(by_word[words] * times)])[first]))
            given = [row[c] for c in ("doc_id", *_COUNTED)]
            names = ["doc_id", *_COUNTED, "n_best", "count_sum", "groups_sha256"]
            yield pa.RecordBatch.from_arrays([*given, *map(pa.array, sums), row["groups_sha256"]], names)


def count_pairs(blocks: DataFrame) -> DataFrame:
    """(pair, docs, best): documents that hold each pair of tokens linked, and whether no other partner of its
    first token has more."""
    pairs = blocks.select(F.explode(F.arrays_zip("pairs", "pair_docs")).alias("p")).groupBy(F.col("p.pairs").alias("pair"))
    totals = staged(pairs.agg(F.sum("p.pair_docs").alias("docs")).withColumn("first_id", F.shiftright("pair", 32)), "token-pairs")
    most = totals.groupBy("first_id").agg(F.max("docs").alias("most"))
    return totals.join(most, "first_id").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str, block: int = 2 << 20, lookup: int = LOOKUP) -> tuple[DataFrame, DataFrame]:
    """Align the byte-level BPE in the file ``byte_level`` (A) with the SentencePiece model ``pieces`` (B).

    Returns two tables. Documents: doc_id, tokens of each model, groups, links, links whose pair is the most
    common one of its A token (n_best), the counts of all linked pairs added up (count_sum) and a digest of the
    groups. Pairs: first_id, second_id and the number of documents that link them.

    Every row of ``docs`` gives one row, repeated rows and null ids included; other columns are ignored. Texts
    that are null or empty, or that a model doesn't give back byte by byte, have no tokens. A document's texts
    are encoded whole, with a space before them and no special tokens. The two files lie on the driver, which
    sends their few megabytes to the tasks. ``block``: bytes of text whose pairs are counted together.
    Up to ``lookup`` counted pairs are sent to every task; more are joined to the blocks that need them."""
    files = Path(byte_level).read_bytes(), Path(pieces).read_bytes()
    schema = ", ".join(f"{c} {t}" for c, t in _BLOCK.items())
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    blocks = staged(mapped(docs, _count_blocks(*files, block), schema), "aligned-blocks")
    pairs = staged(count_pairs(blocks), "counted-pairs")
    counted = None
    if pairs.count() <= lookup:
        columns = pairs.orderBy("pair").toArrow()
        counted = docs.sparkSession.sparkContext.broadcast(tuple(columns.column(c).to_numpy() for c in ("pair", "docs", "best")))
    else:
        own = blocks.select("block", F.explode("pairs").alias("pair")).join(pairs, "pair").groupBy("block")
        sums = own.agg(F.sort_array(F.collect_list(F.struct("pair", "docs", "best"))).alias("p"))
        sums = sums.select("block", F.col("p.docs").alias("totals"), F.col("p.best").alias("best"))
        none = {"totals": F.coalesce("totals", F.array().cast("array<long>")), "best": F.coalesce("best", F.array().cast("array<boolean>"))}
        blocks = blocks.join(sums, "block", "left").withColumns(none)
    schema = f"doc_id long, {', '.join(f'{c} long' for c in _COUNTED)}, n_best long, count_sum long, groups_sha256 string"
    found = mapped(blocks.drop("pair_docs"), partial(_add_up, counted), schema)
    ids = F.shiftright("pair", 32).cast("int"), F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int")
    return found, pairs.select(ids[0].alias("first_id"), ids[1].alias("second_id"), "docs")

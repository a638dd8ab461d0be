"""Find personal data in texts: strict formats, and boosted trees for what nearly has one.

Generators with high recall propose spans that may be an address, a number or both. Strict formats decide
some of them, and failed checks rule out others; both teach gradient-boosted trees how such spans look and
what stands around them, without the check digits and markers that the formats rest on. Undecided spans that
score above a threshold are added to those of the strict formats. It is calibrated for precision on all decided
spans, each scored by trees that have not seen its document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice, takewhile

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.common import mapped, staged

KINDS = ("email", "ip", "card", "phone")
TRAINING_DOCS = 50_000  # documents that the trees learn from, about
PRECISION = 0.99
CERTAINTY = 1.645  # standard deviations by which the counted precision must exceed it, so that few spans set no threshold

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9])+")
_DATE = re.compile(r"(?:19|20)[0-9]{2}([.-])[01]?[0-9]\1[0-3]?[0-9](?![0-9])|[0-3]?[0-9]([.-])[0-3]?[0-9]\2(?:19|20)[0-9]{2}(?![0-9])")
_AT = re.compile(r"@|[(\[]at[)\]]")
FEATURES = ("kind", "length", "digits", "letters", "groups", "longest", "shortest", "dots", "dashes", "spaces", "brackets", "glued_before", "glued_after", "word_before")


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        if m := _DOMAIN.match(text, at + 1):
            start = at
            while start > end and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                end = m.end()
                yield start, end
        at = text.find("@", max(at + 1, end))


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every span in one of the strict formats, in order."""
    out = [(a, 0, b) for a, b in _emails(text)]
    out += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    out += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if m.end() - m.start() > 13 and 14 <= len(d := digits_of(m[0])) <= 19 and luhn(d)]
    out += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15]
    return sorted(out)


def _candidates(text: str) -> Iterator[tuple[int, int, int]]:
    """Spans that might be personal data, each for every kind it could be."""
    for m in _NUMBER.finditer(text):
        if m.end() - m.start() >= 7 and 7 <= len(digits_of(m[0])) <= 19:
            yield from ((m.start(), kind, m.end()) for kind in (1, 2, 3))
    for m in _AT.finditer(text):
        start, end = m.span()
        while start and m.start() - start < 64 and not text[start - 1].isspace():
            start -= 1
        while end < len(text) and end - m.end() < 255 and not text[end].isspace():
            end += 1
        if start < m.start() and end > m.end():
            yield start, 0, end


def ruled_out(text: str, start: int, kind: int, end: int) -> bool:
    """Whether a span without a strict form cannot be of ``kind``: it fails a check that does not hang on how
    the span is written, such as the check digit, or is part of a longer word or a date."""
    span = text[start:end]
    if kind == 0:
        return "@" in span
    if text[start - 1 : start].isalnum() or text[end : end + 1].isalnum():
        return True
    digits = digits_of(span)
    if kind == 1:
        parts = re.findall("[0-9]+", span)
        return len(parts) != 4 or any(len(p) > 3 or int(p) > 255 for p in parts)
    if kind == 2:
        return len(digits) < 14 or not luhn(digits)
    return len(digits) > 15 or text[start - 1 : start] == "+" or bool(_DATE.match(span))


def _features(text: str, start: int, kind: int, end: int) -> list[float]:
    span = text[start:end]
    groups = [len(g) for g in re.split(r"[^0-9A-Za-z]+", span) if g] or [0]
    before = text[max(0, start - 24) : start].rstrip(" +(:=\"'").rpartition(" ")[2]
    return [
        kind, len(span), len(digits_of(span)), sum(c.isalpha() for c in span), len(groups), max(groups), min(groups),
        span.count("."), span.count("-"), span.count(" "), span.count("(") + span.count(")"),
        float(start > 0 and text[start - 1].isalnum()), float(end < len(text) and text[end].isalnum()), float(len(before)),
    ]


def _propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
    guess = pa.struct([*kind, ("strict", pa.int32()), ("features", pa.list_(pa.float64()))])
    for batch in batches:
        strict, guesses = [], []
        for value in batch.column("text"):
            text = value.as_py() or ""
            found = strict_spans(text)
            strict.append([{"start": a, "kind": k, "end": b} for a, k, b in found])
            mine = []
            at = 0
            for a, k, b in sorted(_candidates(text)) if found or _AT.search(text) or _NUMBER.search(text) else ():
                while at < len(found) and found[at][2] <= a:
                    at += 1
                over = [s for s in takewhile(lambda s: s[0] < b, islice(found, at, None)) if s[2] > a]
                mine.append({"start": a, "kind": k, "end": b, "strict": 2 if any(s[1] == k for s in over) else int(bool(over) or ruled_out(text, a, k, b)), "features": _features(text, a, k, b)})
            guesses.append(mine)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(strict, pa.list_(kind)), pa.array(guesses, pa.list_(guess))], ["doc_id", "strict", "guesses"])


def _scored(guesses: DataFrame, training: DataFrame) -> DataFrame:
    """``guesses`` with the trees' probability, learned from ``training`` rows that are decided; 0 if the training rows have one class only."""
    training = training.filter("guess.strict > 0").withColumn("label", (F.col("guess.strict") == 2).cast("double"))
    parts = [F.col("guess.features")[k].alias(f) for k, f in enumerate(FEATURES)]
    if training.select("label").distinct().count() < 2:
        return guesses.withColumn("probability", F.lit(0.0))
    assembler = VectorAssembler(inputCols=[*FEATURES], outputCol="vector")
    trees = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=15, maxDepth=4, stepSize=0.3, seed=1)
    model = trees.fit(assembler.transform(training.select("label", *parts)))
    scored = model.transform(assembler.transform(guesses.select("*", *parts)))
    return scored.select(*guesses.columns, vector_to_array("probability")[1].alias("probability"))


def surely(right: int, n: int) -> float:
    """Share of right spans that ``right`` of ``n`` show at least (lower end of Wilson's interval)."""
    z = CERTAINTY**2
    share = right / n
    return (share + z / (2 * n) - CERTAINTY * (share * (1 - share) / n + z / (4 * n * n)) ** 0.5) / (1 + z / n)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, strict, added) for each row of ``docs`` (doc_id, text).

    Both columns are arrays of (start, kind, end) in order: positions are characters, end exclusive, and
    kind is an index into KINDS. ``strict`` holds the leftmost spans of each format; ``added`` holds
    further spans that the trees select, none overlapping a strict one. Null and empty texts have no
    spans. doc_id must be unique and not null for added spans. Other columns are ignored."""
    span = "struct<start: int, kind: int, end: int>"
    found = staged(
        mapped(
            docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"),
            _propose,
            f"doc_id long, strict array<{span}>, guesses array<struct<start: int, kind: int, end: int, strict: int, features: array<double>>>",
        ),
        "personal-data",
    )
    guesses = found.filter("size(guesses) > 0").select("doc_id", F.explode("guesses").alias("guess"))
    share = min(1.0, TRAINING_DOCS / max(1, found.count()))
    place: Column = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    first, second = guesses.filter(place < 0.5 * share), guesses.filter((place >= 0.5 * share) & (place < share))
    scored = _scored(guesses.filter(place >= 0.5 * share), first).unionByName(_scored(first, second))
    scored = staged(scored, "personal-data-scores")
    judged = scored.filter("guess.strict > 0").groupBy(F.col("guess.kind").alias("kind"), F.floor(F.col("probability") * 100).alias("bin"))
    bins = judged.agg(F.count("*").alias("n"), F.sum((F.col("guess.strict") == 2).cast("int")).alias("right")).collect()
    passes = F.lit(False)
    for kind in range(len(KINDS)):
        n = right = 0
        threshold = None
        for r in sorted((r for r in bins if r["kind"] == kind), key=lambda r: -r["bin"]):
            n, right = n + r["n"], right + r["right"]
            if surely(right, n) >= PRECISION and r["bin"] >= 50:
                threshold = r["bin"] / 100
        if threshold is not None:
            passes = passes | ((F.col("guess.kind") == kind) & (F.col("probability") >= threshold))
    best = scored.filter((F.col("guess.strict") == 0) & passes).groupBy("doc_id", "guess.start", "guess.end").agg(F.max_by("guess.kind", "probability").alias("kind"))
    added = best.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("added"))
    return found.select("doc_id", "strict").join(added, "doc_id", "left").withColumn("added", F.coalesce("added", F.array().cast(f"array<{span}>")))


def span_list(spans: str | Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def count_kind(spans: str, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

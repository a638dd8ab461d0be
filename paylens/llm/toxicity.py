"""Toxicity by a weighted finite-state grammar of clauses.

Small machines watch each clause for an insult, a threat, a target, a negation and reported speech; composed,
they are one machine whose state at the end of a clause says what was matched: an insult aimed at someone, a
denied or quoted one, a threat with a target. Insults are word beginnings learned from labelled texts, and their
log odds are the weights of the matches. A logistic model turns a text's matched clauses into a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.common import mapped

TRAINING = 10_000  # labelled texts that are learned from, about
STEMS = 2_000  # insults known, at most
STEM = range(3, 11)  # characters of a word's beginning
WORDS = 500_000  # words that a worker remembers, about

# Words that stand around insults and threats in English, German, French and Spanish.
TARGETS = "you your he she him her they them du dich dir ihr euch er sie tu toi vous il elle ils usted ustedes él ella ellos"
NEGATIONS = "not no never isn aren wasn don nicht kein keine nie pas jamais aucun aucune nunca jamás"
REPORTING = "said says wrote writes called calls claimed quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó"
THREATS = "kill hurt destroy burn shoot stab töten umbringen verbrennen tuer frapper brûler matar golpear quemar"

_TOKEN = re.compile(r"[^\W_]+|[.,;:!?\n]")
END, INSULT, THREAT, TARGET, NEGATION, REPORT = range(1, 7)
MATCHES = ("insult", "aimed", "denied", "quoted", "threat")


class Machine(NamedTuple):
    """A finite-state machine that starts in state 0; a symbol without a move leaves the state as it is."""

    states: int
    moves: dict[tuple[int, int], int]


HIT = Machine(3, {(0, INSULT): 1, (0, THREAT): 2, (2, INSULT): 1})
AIM = Machine(2, {(0, TARGET): 1})
DENIED = Machine(3, {(0, NEGATION): 1, (1, INSULT): 2, (1, THREAT): 2, (0, INSULT): 0})  # the negation comes first
QUOTED = Machine(3, {(0, REPORT): 1, (1, INSULT): 2, (1, THREAT): 2})


@cache
def grammar() -> tuple[list[list[int]], list[str | None]]:
    """The machines composed: the next state by state and symbol, and what each state has matched."""
    machines = HIT, AIM, DENIED, QUOTED
    states = list(product(*(range(m.states) for m in machines)))
    place = {s: k for k, s in enumerate(states)}
    table = [[place[tuple(m.moves.get((q, symbol), q) for m, q in zip(machines, s))] for symbol in range(REPORT + 1)] for s in states]

    def match(hit: int, aim: int, denied: int, quoted: int) -> str | None:
        if not hit or (hit == 2 and not aim):
            return None
        return "quoted" if quoted == 2 else "denied" if denied == 2 else "threat" if hit == 2 else "aimed" if aim else "insult"

    return table, [match(*s) for s in states]


class Lexicon(dict):
    """(symbol, weight) of a word; known insults are word beginnings with their log odds."""

    def __init__(self, stems: dict[str, float]):
        self.stems = stems
        self.given = {w: (s, 1.0) for s, words in ((TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTING), (THREAT, THREATS)) for w in words.split()}
        self.given |= {mark: (END, 0.0) for mark in ".,;:!?\n"}

    def __missing__(self, word: str) -> tuple[int, float] | None:
        if len(self) > WORDS:
            self.clear()
        weight = max((self.stems.get(word[:n], 0.0) for n in STEM if n <= len(word)), default=0.0)
        self[word] = found = (INSULT, weight) if weight else self.given.get(word)
        return found


def matched_clauses(lexicon: Lexicon, text: str) -> np.ndarray:
    """Weight of the matched clauses of each kind in MATCHES, and the number of words."""
    table, matches = grammar()
    tokens = _TOKEN.findall(text.lower())
    out, state, weight, ends = dict.fromkeys(MATCHES, 0.0), 0, 0.0, 0
    for found in [f for f in map(lexicon.__getitem__, tokens) if f] + [(END, 0.0)]:
        symbol, w = found
        if symbol != END:
            state, weight = table[state][symbol], max(weight, w)
        else:
            if matches[state]:
                out[matches[state]] += weight
            state, weight, ends = 0, 0.0, ends + 1
    return np.array([*out.values(), len(tokens) - ends + 1])


def describe(clauses: np.ndarray) -> np.ndarray:
    """Inputs of the logistic model from rows of ``matched_clauses``: amounts and shares of each kind, in total too."""
    amounts = np.column_stack([clauses[:, :-1], clauses[:, :-1].sum(axis=1)])
    return np.column_stack([np.ones(len(clauses)), np.log1p(amounts), np.log1p(100 * amounts / np.maximum(clauses[:, -1:], 20))])


class Model(NamedTuple):
    stems: dict[str, float]
    weights: np.ndarray


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter(), Counter()
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = set(_TOKEN.findall(text.lower()))
            counts[toxic].update({w[:n] for w in words for n in STEM if n <= len(w)})
        stems = list(counts[1])  # a stem that no toxic text has can't be an insult
        yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), *(pa.array([c[s] for s in stems], pa.int64()) for c in counts)], ["stem", "clean", "toxic"])
        rest = [s for s, n in counts[0].items() if s not in counts[1]]
        yield pa.RecordBatch.from_arrays([pa.array(rest, pa.string()), pa.array([counts[0][s] for s in rest], pa.int64()), pa.array([0] * len(rest), pa.int64())], ["stem", "clean", "toxic"])


def learn_insults(rows: DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """Log odds of the word beginnings that toxic texts have far more often than others, STEMS at most. ``toxic``
    and ``clean``: the number of texts of either kind in ``rows``."""
    counts = mapped(rows, _count_stems, "stem string, clean long, toxic long").groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    least = max(3, toxic // 100)
    best = counts.filter(F.col("toxic") >= least).withColumn("odds", odds).filter(F.col("odds") > 1.5)
    return {r["stem"]: r["odds"] for r in best.orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "stem").limit(STEMS).collect()}


def fit_logistic(inputs: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    weights = np.zeros(inputs.shape[1])
    penalty = ridge * np.eye(len(weights))
    penalty[0, 0] = 1e-3
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (labels - p) - penalty @ weights
        weights = weights + np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + penalty, slope)
    return weights


def _clauses(stems: dict[str, float]):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(stems)
        for batch in batches:
            rows = [matched_clauses(lexicon, t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array([r.tolist() for r in rows], pa.list_(pa.float64()))], ["toxic", "clauses"])

    return find


def train_toxicity(docs: DataFrame) -> Model | None:
    """Learn from texts with a label ``toxic`` of 0 or 1, about TRAINING of them, chosen by a hash of the text.
    Equal texts count once. None if one of the labels is missing."""
    rows = docs.filter(F.col("toxic").isin(0, 1) & F.col("text").isNotNull()).select("text", F.col("toxic").cast("int").alias("toxic"))
    n = rows.count()
    if n > TRAINING:
        rows = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < (TRAINING << 20) // n)
    rows = rows.groupBy(F.xxhash64("text").alias("key")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic")).drop("key")
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    stems = learn_insults(rows, sizes[1], sizes[0])
    found = mapped(rows, _clauses(stems), "toxic int, clauses array<double>").collect()
    return Model(stems, fit_logistic(describe(np.array([r["clauses"] for r in found])), np.array([r["toxic"] for r in found])))


def score_toxicity(docs: DataFrame, model: Model | None) -> DataFrame:
    """doc_id and score (0 to 1) of every whole text in ``docs``; other columns are ignored. Null and empty texts
    are scored as texts without a match. Repeated rows each give a row. Without a model every score is 0."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(model.stems if model else {})
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            if model and batch.num_rows:
                clauses = np.array([matched_clauses(lexicon, t or "") for t in batch.column("text").to_pylist()])
                scores = 1 / (1 + np.exp(-np.clip(describe(clauses) @ model.weights, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return mapped(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), score, "doc_id long, score double")

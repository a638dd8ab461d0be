"""Repaired conversations against a search through all edits. All conversations are made up."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest

from paylens.llm import conversations as conv


def _all_edits(messages):
    """Cheapest (cost, audit, repaired), by trying every edit in every place."""
    next_ = {0: 2, 1: 2, 3: 2, 2: 3}

    @cache
    def best(i, state, inserts):
        options = []
        if i == len(messages) and state in (0, 3):
            options.append((0, "", ()))
        if inserts < 2:
            cost, audit, rest = best(i, next_[state], inserts + 1)
            options.append((2 + cost, "I" + audit, (("user" if next_[state] == 2 else "assistant", ""), *rest)))
        if i < len(messages):
            role, text, fault = messages[i]
            cost, audit, rest = best(i + 1, state, 0)
            options.append((3 + cost, "D" + audit, rest))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                cost, audit, rest = best(i + 1, next_[state], 0)
                options.append((2 + extra + cost, "R" + audit, (("user" if next_[state] == 2 else "assistant", text), *rest)))
                to = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}.get((role[:1], state))
                if to:
                    cost, audit, rest = best(i + 1, to, 0)
                    options.append((extra + cost, "K" + audit, ((role, text), *rest)))
        return min(options, default=(10**9, "", ()))

    return best(0, 0, 0)


def _summary(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    seen, messages = set(), []
    for _, role, text in rows:
        role, text = " " if role is None else role, " " if text is None else text
        last = re.findall(r"[^\x20\x09-\x0D]", text)
        messages.append((role, text, "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last[-1] not in ".!?" else ""))
        seen.add((role, text))
    cost, audit, repaired = _all_edits(tuple(messages))
    turns = {t for t, *_ in rows if t is not None}
    counts = [sum(m[2] == f for m in messages) for f in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(messages, messages[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *counts, illegal, cost, audit, digest)


@pytest.fixture(scope="module")
def given():
    rng = random.Random(5)
    texts = ["Yes.", "No!", "Why?", "It breaks off", "", " \n", "Fine. ", "a", None]
    made = {k: [(t, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""]), rng.choice(texts)) for t in sorted(rng.sample(range(12), rng.randint(1, 7)))] for k in range(150)}
    made[200] = [(t, ("user", "assistant")[t % 2], f"Line {t // 3}.") for t in range(90)]
    made[201] = [(None, "user", "Yes."), (3, "user", "Yes."), (3, "user", "Yes.")]
    made[None] = [(0, "user", "Hello."), (1, "assistant", "Hello.")]
    return made


@pytest.mark.parametrize("size", [128, 3, 1])
def test_repairs_equal_all_edits(spark, given, size):
    rows = [(k, *m, "extra") for k, messages in given.items() for m in messages]
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string").repartition(3)
    ids = spark.createDataFrame([(k,) for k in [*given, 999, 999]], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in conv.summarise_repairs(conv.repair_conversations(frame, size), ids).collect()}
    assert got.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {k: _summary(m) for k, m in given.items()}


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conv.summarise_repairs(conv.repair_conversations(none), none).count() == 0

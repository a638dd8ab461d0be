"""Clauses matched by the grammar, and a model learned from made-up texts with made-up insults."""

from __future__ import annotations

import random

import pytest

from paylens.llm import toxicity

STEMS = {"glorp": 3.0, "snee": 2.0}


@pytest.mark.parametrize(
    "text, kinds",
    [
        ("What a glorp", {"insult": 3.0}),
        ("You utter glorphead!", {"aimed": 3.0}),
        ("A sneering glorp, you said. Fine", {"insult": 3.0}),
        ("You are not a glorp.", {"denied": 3.0}),
        ("A glorp, not a friend", {"insult": 3.0}),
        ("He said you are a snee", {"quoted": 2.0}),
        ("I will kill you", {"threat": 1.0}),
        ("They kill time. You don't", {"threat": 1.0}),
        ("The shops kill time", {}),
        ("glorp. You snee!", {"insult": 3.0, "aimed": 2.0}),
        ("not at all,\nglorp", {"insult": 3.0}),
        ("", {}),
    ],
)
def test_clauses(text, kinds):
    found = toxicity.matched_clauses(toxicity.Lexicon(STEMS), text)
    assert {k: w for k, w in zip(toxicity.MATCHES, found) if w} == kinds


def test_learned_insults_carry_over(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("aeioukmnprst") for _ in range(6)) for _ in range(300)]

    def text(toxic: int) -> str:
        own = rng.choices(words, k=60)
        for _ in range(4 * toxic):
            own[rng.randrange(60)] = "glorp" + rng.choice(["", "head", "ish"])
        return " ".join(own)

    labels = [int(k % 5 == 0) for k in range(300)]
    rows = [(k, text(t), t, "extra") for k, t in enumerate(labels)] + [(900, None, 1, ""), (901, "x", None, ""), (901, "x", 7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string").repartition(3)
    model = toxicity.train_toxicity(docs)
    assert max(model.stems, key=model.stems.get).startswith("glo")
    fresh = [(k, text(k % 2)) for k in range(100)] + [(None, None), (100, ""), (102, "a " * 100_000)]
    scores = [(r["doc_id"], r["score"]) for r in toxicity.score_toxicity(spark.createDataFrame(fresh, "doc_id long, text string"), model).collect()]
    assert len(scores) == 103 and all((s >= 0.3) == bool(k and k < 100 and k % 2) for k, s in scores)


def test_too_few_labels(spark):
    docs = spark.createDataFrame([(1, "some text", 0)], "doc_id long, text string, toxic int")
    assert toxicity.train_toxicity(docs) is None and toxicity.train_toxicity(docs.limit(0)) is None
    assert [r["score"] for r in toxicity.score_toxicity(docs, None).collect()] == [0.0]
    assert toxicity.score_toxicity(docs.limit(0), None).count() == 0

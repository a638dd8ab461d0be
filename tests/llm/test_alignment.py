"""Aligned tokens against whole texts encoded at once. All texts are made up."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from paylens.llm import alignment

TEXTS = [
    "héllo  日本 😀 <s> a\tb\n\n <|endoftext|> </s>   é ﬁ \x00 z", "a literal ▁ is lost", "  a b  ", "\n", "", None, " ", "a b c",
    "👩‍👩‍👧 🇩🇪 x", "don't we'll 3 4", "\x1c a \x85 b", "क्षि नमस्ते দ", "a  b", "é é ́ x", "<0x41> b", "x\r\ny z", "don't we'll 3 4", "word " * 3000,
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def _links(model, text):
    """Token ids, groups and links of one text, from the bytes of its tokens alone."""
    a, b = model.a.encode(" " + text, add_special_tokens=False).ids, model.b.encode(text)
    parts = [model.a_bytes[i] for i in a], [model.b_bytes[i] for i in b]
    if any(b"".join(p) != (" " + text).encode() for p in parts):
        return None
    a_end, b_end = (np.cumsum([len(x) for x in p]).tolist() for p in parts)
    groups, low = [], 0
    for cut in sorted({*a_end} & {*b_end}):
        inside = [",".join(str(t) for t, e in zip(ids, ends) if low < e <= cut) for ids, ends in ((a, a_end), (b, b_end))]
        groups, low = [*groups, "|".join(inside)], cut
    links, at = [], 0
    for i, (x, e) in enumerate(zip(a, a_end)):
        s = a_end[i - 1] if i else 0
        while b_end[at] <= s:
            at += 1
        k = at
        while k < len(b) and (b_end[k - 1] if k else 0) < e:
            links.append((x, b[k]))
            k += 1
    return len(a), len(b), groups, links


@pytest.mark.parametrize("block, lookup", [(8 << 20, 10**6), (60, 10**6), (60, 5)])
def test_documents_equal_whole_texts(spark, files, block, lookup):
    model = alignment.Aligner(*(Path(f).read_bytes() for f in files))
    want = [_links(model, t) if t else None for t in TEXTS]
    counts = Counter(pair for w in want if w for pair in set(w[3]))
    most: dict[int, int] = {}
    for (a, _), n in counts.items():
        most[a] = max(most.get(a, 0), n)
    docs = spark.createDataFrame([(k if k else None, t, "extra") for k, t in enumerate(TEXTS)], "doc_id long, text string, pairs string")
    found, pairs = alignment.align_tokenizers(docs.repartition(3), *files, block, lookup)
    got = {r["doc_id"] or 0: r for r in found.collect()}
    assert len(got) == len(TEXTS)
    for k, w in enumerate(want):
        n_a, n_b, groups, links = w or (0, 0, [], [])
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if w else ""
        best = sum(counts[p] == most[p[0]] for p in links)
        assert tuple(got[k])[1:] == (n_a, n_b, len(groups), len(links), best, sum(counts[p] for p in links), digest), TEXTS[k]
    assert {(r["first_id"], r["second_id"]): r["docs"] for r in pairs.collect()} == counts
    assert want[1] is None and want[5] is None and want[0] is not None


def test_empty_table(spark, files):
    found, pairs = alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert found.count() == pairs.count() == 0


def test_words_met_once_are_forgotten(files):
    model = alignment.Aligner(*(Path(f).read_bytes() for f in files))
    model.look_up([" ".join(f"w{k}" for k in range(200_000)), "again again"])
    codes, found = model.look_up(["again w7 new"])
    assert len(model.known) == len(found.groups) == 3
    assert [found.groups[c] for c in codes[0]] == alignment.Aligner(*(Path(f).read_bytes() for f in files)).look_up(["again w7 new"])[1].groups

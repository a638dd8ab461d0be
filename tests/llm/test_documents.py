"""Operators on texts against brute force, on small rows that include odd ones. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylens.llm import benchmark, jaccard, language, mixing, privacy, quality, repeats, sharding
from paylens.llm.components import connected_components

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "pu", "ra", "so", "ti") for b in "abcdefghijklmnop"]


@pytest.fixture(scope="module")
def texts():
    """Unrelated texts, chains of edited copies, shared passages, repeats, nulls and blanks."""
    rng = random.Random(3)
    fresh = lambda n: [rng.choice(WORDS) for _ in range(n)]
    shared, out = fresh(70), {}
    for k in range(40):
        out[k] = fresh(rng.randint(1, 150))
    for k in range(40, 70):
        out[k] = [*out[k - 30 if k < 50 else k - 1]]
        if len(out[k]) > 4:
            out[k][rng.randrange(len(out[k]))] = "edited"
    for k in range(70, 90):
        out[k] = fresh(30) + shared[: rng.choice([49, 50, 70])] + fresh(20)
    found = {k: rng.choice([" ", "\n", "\x0b "]).join(w) for k, w in out.items()}
    return found | {90: None, 91: "", 92: " \t\n", 93: "One Two", 94: "one two", 95: "x" * 50_000, 96: "é à\u2003ü", 97: found[0]}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "extra") for k, t in texts.items()], "doc_id long, text string, component_id string").repartition(4)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("size, percent, block", [(4, 85, 256), (5, 80, 3), (2, 50, 2)])
def test_near_duplicates_equal_all_pairs(docs, texts, monkeypatch, size, percent, block):
    monkeypatch.setattr(jaccard, "BLOCK", block)
    sets = {}
    for k, t in texts.items():
        w = _words(t.lower() if t and t.isascii() else t)
        sets[k] = {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    root = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.near_duplicates(docs, size, percent).collect()}
    assert got == {k: (len(sets[k]), root[k]) for k in sets}


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(100, 140)] + [(5, k) for k in range(50, 90)] + [(7, 7), (1, 2), (2, 1), (None, 3)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 100 for k in range(100, 141)} | {k: 5 for k in [5, *range(50, 90)]} | {1: 1, 2: 1}


def test_repeated_passages_equal_all_windows(docs, texts):
    size, first = 50, {}
    words = {k: _words(t) for k, t in texts.items()}
    for k in sorted(words):
        for i in range(len(words[k]) - size + 1):
            first.setdefault(tuple(words[k][i : i + size]), k)
    want = {}
    for k, w in words.items():
        gone = {j for i in range(len(w) - size + 1) if first[tuple(w[i : i + size])] < k for j in range(i, i + size)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        want[k] = len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()
    got = {r[0]: tuple(r)[1:] for r in repeats.kept_words(*repeats.remove_repeats(docs, size)).collect()}
    assert got == want and any(n for _, n, _ in want.values())


@pytest.mark.parametrize("n", [13, 20])
def test_a_short_text_alone_in_its_partition_is_kept(spark, n):
    text = " ".join(WORDS[:n])
    alone = spark.createDataFrame([(1, text)], "doc_id long, text string").coalesce(1)
    got = repeats.kept_words(*repeats.remove_repeats(alone, 50)).collect()
    assert [tuple(r) for r in got] == [(1, n, 0, hashlib.sha256(text.encode()).hexdigest())]


def test_edit_distance_and_benchmark_search(spark, docs):
    rng = random.Random(5)
    item = " ".join(rng.choice(WORDS) for _ in range(30))
    changed = item[:40] + "#" + item[41:90] + item[92:]
    rows = [(1, f"Before it. {item.upper()}, and after"), (2, f"so {changed} on"), (3, item[:60]), (4, None), (5, "")]
    found = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(8, item), (9, item), (10, "short one"), (11, None)], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["edits"] for r in benchmark.find_benchmark_items(found, items).collect()}
    assert set(got) == {(1, 8), (2, 8)} and got[1, 8] == 0 and 0 < got[2, 8] <= 4
    assert benchmark.find_benchmark_items(docs, items.limit(0)).count() == 0
    for _ in range(300):
        a, b = ("".join(rng.choice("ab ") for _ in range(rng.randint(1, 70))) for _ in range(2))
        row, best = list(range(len(a) + 1)), len(a)
        for c in b:
            new = [0]
            for i, x in enumerate(a):
                new.append(min(row[i] + (x != c), row[i + 1] + 1, new[i] + 1))
            row, best = new, min(best, new[-1])
        masks = {c: sum(1 << i for i, x in enumerate(a) if x == c) for c in set(a)}
        assert benchmark.nearest(a, masks, b)[0] == best


def test_short_benchmark_items_and_any_number_of_blocks(spark, monkeypatch):
    long = "what is the capital of the smallest country"
    texts = ["He asked: Blue whale, sir?", "bluewhale blue whales", f"so {long}", "Blue  WHALE", "\u9be8\u306f\u9b5a"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    items = [(5, "blue whale"), (3, "Blue-whale!"), (7, "BLUE WHALE"), (8, long), (9, long.upper() + "?"), (4, "\u9be8\u306f\u9b5a"), (6, "?!"), (None, long)]
    items = spark.createDataFrame(items, "item_id long, text string")
    for block in (20_000, 1):
        monkeypatch.setattr(benchmark, "ITEMS", block)
        got = sorted((r["doc_id"], r["item_id"], r["edits"], r["match_end"]) for r in benchmark.find_benchmark_items(docs, items).collect())
        assert got == [(0, 3, 0, 19), (2, 8, 0, 3 + len(long)), (3, 3, 0, 10), (4, 4, 0, 3)]
    assert [r["doc_id"] for r in benchmark.find_benchmark_items(docs, items, shortest=24).collect()] == [2]


def test_strict_personal_data_equals_plain_patterns():
    # Invented addresses and numbers; the card numbers are well-known test values.
    parts = ["a.b@c.example.org", "x@y", "@@", "a@b.co_x@y.com", "10.0.0.255", "1.2.3.4.5", "999.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+12", "+((((", "12", ".", "é ", "+49 30 1234567 "]
    patterns = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", r"[0-9](?:[ -]?[0-9])+", r"\+[0-9][ ().0-9-]+[0-9]")
    keep = (
        lambda s: True,
        lambda s: max(map(int, s.split("."))) <= 255,
        lambda s: 14 <= len(privacy.digits_of(s)) <= 19 and privacy.luhn(privacy.digits_of(s)),
        lambda s: 10 <= len(privacy.digits_of(s)) <= 15,
    )
    rng = random.Random(11)
    for _ in range(2000):
        text = "".join(rng.choice(parts) + rng.choice(["", " ", "  "]) for _ in range(rng.randint(0, 8)))
        want = sorted((m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if keep[k](m[0]))
        assert privacy.strict_spans(text) == want, text


def test_personal_data_of_odd_rows(docs, texts):
    got = privacy.find_personal_data(docs).collect()
    assert len(got) == len(texts) and not any(r["strict"] or r["added"] for r in got)
    assert privacy.find_personal_data(docs.limit(0)).count() == 0


def test_addresses_spelled_out_are_proposed_and_few_spans_decide_nothing():
    import pyarrow as pa

    # Invented addresses.
    texts = pa.array(["write to jo[at]host.example", "nothing here", None])
    (out,) = privacy._propose(iter([pa.RecordBatch.from_arrays([pa.array([1, 2, 3]), texts], ["doc_id", "text"])]))
    assert [[(g["start"], g["kind"], g["end"]) for g in row] for row in out.column("guesses").to_pylist()] == [[(9, 0, 27)], [], []]
    assert privacy.surely(200, 200) < privacy.PRECISION < privacy.surely(300, 300)
    assert privacy.surely(980, 1000) < 0.98 < privacy.surely(9_900, 10_000)


@pytest.mark.parametrize("count", [60, 600])
def test_trees_add_phones_without_a_plus_sign(spark, count):
    # Invented numbers; every tenth text has a phone number without a plus sign, and all have failed check digits.
    rng = random.Random(4)
    phone = lambda: f"1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    rows = []
    for k in range(count):
        parts = [f"+{phone()}" for _ in range(15)] + [str(rng.randint(10**15, 10**16 - 1)) for _ in range(15)] + [phone()] * (k % 10 == 0)
        rng.shuffle(parts)
        rows.append((k, " and ".join(parts)))
    got = privacy.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = {r["doc_id"]: [rows[r["doc_id"]][1][s["start"] : s["end"]] for s in r["added"]] for r in got}
    want = {k: re.findall(r"(?<!\+)\b1 \([0-9]+\) 555-[0-9]{4}", t) for k, t in rows}
    assert found == want and sum(map(len, want.values())) == count // 10


def test_shards_hold_every_row_once(spark, docs, texts, tmp_path):
    repeated = docs.unionByName(docs.filter("doc_id < 3")).unionByName(docs.filter("doc_id = 4").withColumn("doc_id", F.lit(None).cast("long")))
    out = sharding.write_shards(repeated, str(tmp_path / "a"), shards=7)
    rows = out.collect()
    assert sorted((r["doc_id"] if r["doc_id"] is not None else -1, r["text"] or "") for r in rows) == sorted((r["doc_id"] if r["doc_id"] is not None else -1, r["text"] or "") for r in repeated.collect())
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = sharding.write_shards(repeated.repartition(2), str(tmp_path / "b"), shards=7)
    assert {(r["doc_id"], r["shard"], r["slot"]) for r in again.collect()} == {(r["doc_id"], r["shard"], r["slot"]) for r in rows}
    assert sharding.write_shards(docs.limit(0), str(tmp_path / "c")).count() == 0
    named = spark.range(40).selectExpr("cast(null as long) doc_id", "concat('t', id) text", "id bucket", "-id tie_a")
    assert sorted((r["text"], r["bucket"], r["tie_a"]) for r in sharding.write_shards(named, str(tmp_path / "d")).collect()) == sorted((f"t{k}", k, -k) for k in range(40))


def test_flow_serves_overlapping_sources(spark):
    # 100 words only in source 0, 100 in both, 0 only in source 1: source 1 must get the shared ones first.
    shares = mixing.route([100, 100], [[0], [0, 1]], [100, 100], copies=2)
    assert shares == [[(0, 100)], [(1, 100)]]
    sources = spark.createDataFrame([("=b", 10), ("", 100), ("=a", 100)], "source string, size long")
    goals = {r["source"]: r["target"] for r in mixing.quotas(sources, (5, 2, 1), 150, 2).collect()}
    assert goals == pytest.approx({"=a": 130 * 5 / 6, "=b": 20, "": 130 / 6})


def test_mix_of_many_sources_and_sets(spark):
    hosts = [(k, 10, [f"host{k // 2}"]) for k in range(12_000)]
    overlapping = [(12_000 + k, 10, [f"topic{b}" for b in range(13) if k >> b & 1]) for k in range(1, 1 << 13)]
    sized = spark.createDataFrame(hosts + overlapping, "doc_id long, size long, sources array<string>")
    rows = mixing.mix(sized, weights=(1,), total=1.0).collect()
    assert len(rows) == len(hosts) + len(overlapping)
    words = sum(r["size"] * r["copies_taken"] for r in rows)
    goals = {s: t["target"] for r in rows for s, t in r["targets"].items()}
    assert len(goals) == 6013 and sum(goals.values()) == pytest.approx(10 * len(rows))
    assert 0 < words <= sum(goals.values()) + len(goals)


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(k, rng.randint(0, 40), [rng.choice(["a", "b", "c", None])]) for k in range(3000)] + [(3000, None, ["a"]), (3001, 5, None)]
    sized = spark.createDataFrame(rows, "doc_id long, size long, sources array<string>")
    mixed = mixing.mix(sized)
    taken: dict = {}
    for r in mixed.filter("sources is not null").collect():
        goal = next(iter(r["targets"].values()))["target"]
        total = taken.setdefault(r["sources"][0], [0, goal])
        total[0] += (r["size"] or 0) * r["copies_taken"]
        assert 0 <= r["copies_taken"] <= 2
    assert all(abs(n - goal) <= 45 for n, goal in taken.values())
    assert sorted(map(str, mixing.mix(sized.repartition(3)).collect())) == sorted(map(str, mixed.collect()))
    assert mixing.mix(sized.limit(0)).count() == 0


def test_language_trees_cost_what_a_plain_reading_costs(spark):
    import pyarrow as pa

    rows = [(k, "der die das und nicht " * 3, "de") for k in range(20)] + [(k, "the and of that with " * 3, "en") for k in range(20, 40)]
    trees = language.train_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert trees.languages == ["de", "en"]
    counts: dict = {}
    text = b"\n" * 5 + rows[0][1].encode()
    for i in range(5, len(text)):
        for order in range(6):
            at = counts.setdefault(text[i - order : i], {})
            at[text[i]] = at.get(text[i], 0) + 1

    def bits(context, byte):
        at = counts.get(context)
        shorter = lambda: bits(context[1:], byte) if context else 8.0
        if not at or len(context) > 2 and sum(at.values()) * 20 < language.SEEN:
            return shorter()
        total = sum(at.values()) * 20 + len(at)
        return np.log2(total / (at[byte] * 20)) if byte in at else np.log2(total / len(at)) + shorter()

    samples = ["Undo the das", "d", "nicht der die das und", "\u00e9t\u00e9"]
    got = language.code_lengths(trees, pa.array([None, *samples, ""]))
    for sample, row in zip(samples, got[1:]):
        read = b"\n" * 5 + sample.lower().encode()
        assert row[0] == pytest.approx(sum(bits(read[i - 5 : i], read[i]) for i in range(5, len(read))), rel=1e-5)
    assert not got[[0, -1]].any()
    odd = spark.createDataFrame([(1, None), (2, "12 34"), (3, "nicht das"), (4, "that of the")], "doc_id long, text string")
    assert {r[0]: r[1] for r in language.identify_languages(odd, trees).collect()} == {1: "und", 2: "und", 3: "de", 4: "en"}


def test_quality_separates_held_out_texts(spark):
    rng = random.Random(9)
    rows = []
    for k in range(400):
        words = [rng.choice(WORDS) for _ in range(rng.randint(20, 80))]
        rows.append((k, " ".join(words) if k % 2 else " ".join(w + rng.choice(["###", "%%%", ""]) for w in words), k % 2))
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    stats = quality.describe(frame).join(frame.select("doc_id", "quality"), "doc_id")
    scored = stats.withColumn("score", quality.score(quality.fit_discriminant(stats.filter("doc_id < 200"))))
    assert scored.filter("doc_id >= 200 and (score >= 0.5) = (quality = 1)").count() >= 195
    empty = quality.describe(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"))
    assert all(0 <= r["s"] <= 1 for r in empty.select(quality.score(quality.fit_discriminant(stats)).alias("s")).collect())
    assert quality.fit_discriminant(stats.limit(0)) == {}

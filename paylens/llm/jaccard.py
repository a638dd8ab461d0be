"""Near-duplicate documents by exact Jaccard similarity of their word shingles.

1. Every text becomes a sorted array of distinct shingle hashes. Equal arrays form one class,
   and only its document with the smallest id is compared.
2. Two sets as similar as asked for share some of the first shingles of each, in any fixed order of
   shingles: at least SPARE % of their size, if that much more is looked at than one match needs.
   The order puts widespread shingles last, as they say little about similarity.
3. The smallest document that holds such a shared shingle leads a group. A group is cut into
   tiles of similar set size, large tiles into pairs of blocks.
4. In a tile, bit counts of hashed bitmaps bound overlaps from above. This is done first with the
   shared first shingles alone, so that only texts with a possible partner are sent on, then with
   whole sets. Pairs that could still qualify are intersected exactly. A tile returns a spanning
   forest, never all pairs.
5. Members of a large group are first compared with its leader alone, which connects most copies.
6. A text may belong to many groups. It is first compared in the one with the smallest leader only,
   which connects most of what is similar. The other groups then need only texts that might still
   join two components, and each pair is looked at in one group only.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.common import discard, mapped, row_groups, staged, stored_ids
from paylens.llm.components import connected_components
from paylens.llm.words import mixed, powers, small_parts, split_words, windows

BLOCK = 256  # documents on one side of a tile
SPARE = 5  # % of a set's shingles looked at beyond those that must hold one match
TILE = ["leader", "band", "low", "high"]
WIDESPREAD = 0.005  # share of documents from which a shingle counts as widespread


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text. A text of fewer words is one shingle; one without words has none."""
    words = split_words(texts, fold_case=True)
    hashes, at = windows(words, size)
    cut = np.searchsorted(at, words.first)
    for d in range(len(texts)):
        own = hashes[cut[d] : cut[d + 1]]
        if not len(own) and words.first[d] < words.first[d + 1]:
            few = words.hash[words.first[d] : words.first[d + 1]]
            own = mixed(np.array([(few * powers(len(few))[0]).sum()]) ^ np.uint64(len(few)))
        own = np.sort(own)
        yield own[np.append(True, own[1:] != own[:-1])] if len(own) else own


def _frequent(size: int):
    """Shingles found in a notable share of one part of the texts, with their counts. A shingle of a
    higher share over all texts has it in at least one part, so none is missed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_parts(batch):
                found, n = np.unique(np.concatenate([*shingle_sets(part.column("text"), size)]), return_counts=True)
                keep = n >= max(3, WIDESPREAD * part.num_rows)
                yield pa.RecordBatch.from_arrays([pa.array(found[keep].view(np.int64)), pa.array(n[keep])], ["shingle", "n"])

    return count


def _profiles(size: int, percent: int, common: np.ndarray):
    """Set size, fingerprint of the whole set, and the shingles that any similar set must share one of."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_parts(batch):
                sizes, marks, keys = [], [], []
                for own in shingle_sets(part.column("text"), size):
                    sizes.append(len(own))
                    marks.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                    need = int(looked_at(np.int64(len(own)), percent))
                    if len(common) and need:
                        at = np.minimum(np.searchsorted(common, own), len(common) - 1)
                        wide = common[at] == own
                        own = np.concatenate([own[~wide][:need], own[wide]])
                    keys.append(own[:need].view(np.int64))
                ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
                marks = np.frombuffer(b"".join(marks), dtype=np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(sizes, pa.int64()),
                        pa.array(marks[:, 0]),
                        pa.array(marks[:, 1]),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys))),
                    ],
                    ["doc_id", "n_shingles", "mark_a", "mark_b", "keys"],
                )

    return profile


def bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """One row of bits for each set, as many as the largest set has members or more."""
    bits = max(64, 1 << max(map(len, sets)).bit_length())
    flags = np.zeros((len(sets), bits), dtype=bool)
    for k, own in enumerate(sets):
        flags[k, own & np.uint64(bits - 1)] = True
    return np.packbits(flags, axis=1).view(np.uint64)


def most_shared(maps: np.ndarray, n: np.ndarray, k: int, rest: np.ndarray) -> np.ndarray:
    """Upper bound on the overlap of set ``k`` with each of ``rest``: a bit that only one of two sets has
    stands for at least one member that the other lacks."""
    alone = np.bitwise_count(maps[k] & ~maps[rest]).sum(axis=1, dtype=np.int64)
    other = np.bitwise_count(maps[rest] & ~maps[k]).sum(axis=1, dtype=np.int64)
    return np.minimum(n[k] - alone, n[rest] - other)


def looked_at(n: np.ndarray, percent: int) -> np.ndarray:
    """How many of a set's ``n`` shingles are compared first."""
    return np.minimum(n, n - -(-n * percent // 100) + 1 + n * SPARE // 100)


def with_partner(
    sizes: np.ndarray, sides: np.ndarray, known: np.ndarray, here: np.ndarray, keys: list[np.ndarray], leaders: list[list[int]] | None, leader: int, percent: int
) -> np.ndarray:
    """Whether each set of a tile could be similar to one of another ``known`` component, judged by the
    first shingles they share.

    Sets may meet in several tiles; a pair counts in one of them only. That is the one of the larger set's own
    band (``here``) and, if ``leaders`` are given, of the least leader that both sets have. Sets with the same
    first leader have been compared before."""
    order = np.argsort(sizes, kind="stable")
    sizes, sides, known, here, keys = sizes[order], sides[order], known[order], here[order], [keys[k] for k in order]
    groups = leaders and [frozenset(leaders[k]) for k in order]
    first = leaders and np.array([leaders[k][0] for k in order])
    n, maps, found = np.array([len(s) for s in keys]), bitmaps(keys), np.zeros(len(keys), dtype=bool)
    unseen = sizes - looked_at(sizes, percent)
    for k in range(len(keys) - 1):
        rest = np.arange(k + 1, int(np.searchsorted(sizes, sizes[k] * 100 // percent, side="right")))
        rest = rest[((sides[rest] != sides[k]) | (sides[rest] == 2)) & (known[rest] != known[k]) & here[rest]]
        if leaders:
            rest = rest[first[rest] != first[k]]
        if len(rest):
            # Beyond the first shingles of both, only what one of the sets has left can be shared.
            most = most_shared(maps, n, k, rest) + np.maximum(unseen[k], unseen[rest])
            rest = rest[(100 + percent) * most >= percent * (sizes[k] + sizes[rest])]
            if leaders:
                rest = np.array([j for j in rest if not (found[k] and found[j]) and min(groups[k] & groups[j]) == leader], dtype=np.int64)
            found[rest] = True
            found[k] |= len(rest) > 0
    out = np.empty_like(found)
    out[order] = found
    return out


def tile_links(ids: np.ndarray, sides: np.ndarray, known: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect the similar sets of one tile, beyond the ``known`` components. ``sides`` 0 and 1
    are compared with each other, 2 with all."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, sides, sets = ids[order], sides[order], [sets[k] for k in order]
    n = np.array([len(s) for s in sets])
    maps = bitmaps(sets)
    root = known[order]
    for k in range(len(sets) - 1):
        end = int(np.searchsorted(n, n[k] * 100 // percent, side="right"))
        rest = np.arange(k + 1, end)
        rest = rest[(root[rest] != root[k]) & ((sides[rest] != sides[k]) | (sides[rest] == 2))]
        if not len(rest):
            continue
        most = most_shared(maps, n, k, rest)
        for j in rest[(100 + percent) * most >= percent * (n[k] + n[rest])]:
            if root[j] == root[k]:
                continue
            both = len(np.intersect1d(sets[k], sets[j], assume_unique=True))
            if (100 + percent) * both >= percent * (n[k] + n[j]):
                yield int(ids[k]), int(ids[j])
                root[root == root[j]] = root[k]


def _sides(tile: pa.Table) -> np.ndarray:
    low, high = tile["low"][0].as_py(), tile["high"][0].as_py()
    return np.full(tile.num_rows, 2) if low == high else (tile["block"].to_numpy() == high).astype(int)


def _filter(percent: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in row_groups(batches, TILE):
            keys = [k.values.to_numpy().view(np.uint64) for k in tile["keys"]]
            here = tile["own"].to_numpy() == tile["band"][0].as_py()
            leaders = tile["leaders"].to_pylist() if tile["leaders"][0].is_valid else None
            found = with_partner(tile["n_shingles"].to_numpy(), _sides(tile), tile["known"].to_numpy(), here, keys, leaders, tile["leader"][0].as_py(), percent)
            if found.any():
                yield from tile.drop_columns(["n_shingles", "keys", "own", "leaders"]).filter(pa.array(found)).to_batches()

    return keep


def _compare(size: int, percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in row_groups(batches, TILE):
            sets = [s for column in tile["text"].chunks for s in shingle_sets(column, size)]
            if links := [*tile_links(tile["doc_id"].to_numpy(), _sides(tile), tile["known"].to_numpy(), sets, percent)]:
                a, b = zip(*links)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return compare


def _with_leader(members: DataFrame) -> DataFrame:
    """Tiles that compare each member of a large group with the group's leader alone."""
    large = members.groupBy("leader", "band").agg(F.count("*").alias("n")).filter(F.col("n") > BLOCK)
    leads = F.col("doc_id") == F.col("leader")
    last = F.ceil(F.col("n") / BLOCK)
    mine = F.pmod(F.xxhash64("doc_id"), last)
    placed = members.join(large, ["leader", "band"]).withColumn("low", F.explode(F.when(leads, F.sequence(F.lit(0), last - 1)).otherwise(F.array(mine))))
    return placed.withColumns({"high": last, "block": F.when(leads, last).otherwise(F.col("low"))})


def _with_all(members: DataFrame) -> DataFrame:
    """Tiles that compare the members of a group in different ``known`` components. Members of a large group's
    main component are not compared with each other, only with the others."""
    first = F.col("leaders")[0]
    parts = members.groupBy("leader", "band", "known").agg(F.count("*").alias("n"), F.min(first).alias("low"), F.max(first).alias("high"))
    groups = parts.groupBy("leader", "band").agg(
        F.max_by("known", "n").alias("main"), F.max("n").alias("n_main"), F.sum("n").alias("n"), F.count("*").alias("parts"), F.min("low").alias("low"), F.max("high").alias("high")
    )
    # Members with the same first leader have been compared before.
    groups = groups.filter("parts > 1 and (low is null or low < high)")
    small = F.col("n") <= BLOCK
    groups = groups.select(
        "leader", "band", F.when(~small, F.col("main")).alias("main"),
        F.when(small, 1).otherwise(F.ceil((F.col("n") - F.col("n_main")) / BLOCK)).cast("long").alias("others"),
        F.when(small, 1).otherwise(F.ceil(F.col("n_main") / BLOCK)).cast("long").alias("mains"),
    )
    in_main = F.coalesce(F.col("known") == F.col("main"), F.lit(False))
    key = F.xxhash64("doc_id")
    block = F.when(in_main, F.col("others") + F.pmod(key, "mains")).otherwise(F.pmod(key, "others"))
    last = F.col("others") - 1 + F.when(in_main | F.col("main").isNull(), 0).otherwise(F.col("mains"))
    placed = members.join(groups, ["leader", "band"]).withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), last)))
    return placed.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})


def _links(docs: DataFrame, members: DataFrame, size: int, percent: int, place: Callable[[DataFrame], DataFrame] = _with_all) -> DataFrame:
    """Links (a, b) between texts of the same leader in different ``known`` components."""
    width = 4 * math.log(100 / percent) or 1.0
    band = lambda n: F.floor(F.log(n) / width)
    reach = F.col("n_shingles") * (100 / percent) + 0.001
    members = members.withColumn("own", band(F.col("n_shingles"))).withColumn("band", F.explode(F.array_distinct(F.array(F.col("own"), band(reach)))))
    tiles = place(members).select(*TILE, "block", "doc_id", "known", "n_shingles", "own", "leaders", "keys").repartition(*TILE).sortWithinPartitions(*TILE)
    tiles = staged(mapped(tiles, _filter(percent), "leader long, band long, low long, high long, block long, doc_id long, known long"), "tiles")
    wanted = stored_ids(tiles, "tile-members")
    texts = docs.join(wanted, "doc_id", "left_semi").join(tiles, "doc_id").repartition(*TILE).sortWithinPartitions(*TILE)
    links = staged(mapped(texts, _compare(size, percent), "a long, b long"), "links")
    discard(tiles, wanted)
    return links


def _known(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with the component that ``links`` put them in as ``known``."""
    found = connected_components(links)
    return members.join(found, F.col("doc_id") == F.col("id"), "left").withColumn("known", F.coalesce("component", "doc_id")).drop("id", "component")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text).

    Texts link when 100 * shared shingles >= ``percent`` * all shingles of both; component_id is the
    smallest doc_id reachable by links, the document's own included. Null and blank texts have no
    shingles and link with nothing. Rows with the same id are one document; a null id has a null
    component. Other columns are ignored, and an empty table gives an empty result."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = mapped(docs.select("text"), _frequent(size), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    # At most (mean set size / WIDESPREAD) shingles can pass, whatever the number of documents.
    common = np.array([r[0] for r in counts.filter(F.col("n") >= WIDESPREAD * docs.count()).collect()], dtype=np.int64)
    keyed = staged(
        mapped(
            docs,
            _profiles(size, percent, np.sort(common.view(np.uint64))),
            "doc_id long, n_shingles long, mark_a long, mark_b long, keys array<long>",
        ),
        "shingle-keys",
    )
    profile = staged(keyed.drop("keys"), "shingle-profiles")
    classes = profile.filter("n_shingles > 0").groupBy("mark_a", "mark_b").agg(F.min("doc_id").alias("first"))
    compared = stored_ids(classes.select(F.col("first").alias("doc_id")), "compared-documents")
    # The others are few as a rule, so Spark can send their ids to the keys and leave those where they are.
    others = stored_ids(profile.join(compared, "doc_id", "left_anti"), "other-documents")
    firsts = staged(keyed.filter("doc_id is not null").join(others, "doc_id", "left_anti").select("doc_id", "n_shingles", "keys"), "shingle-classes")
    discard(keyed, compared, others)
    keys = firsts.withColumn("key", F.explode("keys")).drop("keys")
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")).filter("leader < last")
    shared = staged(shared.drop("last"), "shared-shingles")
    members = (
        keys.join(shared, "key").groupBy("doc_id", "n_shingles")
        .agg(F.collect_list("key").alias("keys"), F.collect_set("leader").alias("leaders"))
        .filter(F.size("keys") >= F.floor(F.col("n_shingles") * SPARE / 100))
    )
    members = staged(members, "shingle-groups")
    discard(firsts, shared)
    first = members.select("*", F.array_min("leaders").alias("leader")).withColumn("leaders", F.lit(None).cast("array<long>"))
    links = _links(docs, first.withColumn("known", F.col("doc_id")), size, percent, _with_leader)
    links = links.unionByName(_links(docs, _known(first, links), size, percent))
    again = _known(members.withColumn("leaders", F.array_sort("leaders")), links).withColumn("leader", F.explode("leaders"))
    links = links.unionByName(_links(docs, again, size, percent))
    discard(members)
    groups = connected_components(links)
    named = classes.join(groups, F.col("first") == F.col("id"), "left").select("mark_a", "mark_b", F.coalesce("component", "first").alias("component"))
    return profile.join(named, ["mark_a", "mark_b"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id")
    )

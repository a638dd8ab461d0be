"""Mix sources to target weights by min-cost flow.

Documents are summed by the set of sources they belong to. Their words flow from these sets to the
sources' quotas: the first use of a word is free, each repetition costs more than the last, so text is
repeated only where a quota needs it. Documents for each set's share are then picked in a seeded order.

A source that shares no document with another one gets its quota as it is. The flow is solved only for
sources that overlap, for each connected group of them on its own.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens import workspace
from paylens.llm.common import WORD, staged, text_or_empty
from paylens.llm.components import connected_components

STEPS = 1024  # ranges of the seeded order among which a set's last, partly taken copy is cut


def quotas(sources: DataFrame, weights: tuple[int, ...], total: float, most: float) -> DataFrame:
    """``sources`` (source, size) with a number ``place`` and their ``target`` of ``total`` words: shared by
    weight, none above ``most`` times its size; what a source cannot take is shared again among the others.
    Weights repeat over the sources in code point order, the empty name last."""
    spark = sources.sparkSession
    named = staged(sources.orderBy(F.col("source") == "", "source").withColumn("place", F.monotonically_increasing_id()), "sources")
    part, start, starts = F.shiftright("place", 33), 0, []  # the place has the sorted part and the row in it
    for r in named.groupBy(part.alias("part")).count().orderBy("part").collect():
        starts.append((r["part"], start))
        start += r["count"]
    rank = F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
    starts = F.broadcast(spark.createDataFrame(starts, "part long, start long"))
    named = staged(named.join(starts, part == F.col("part")).select("source", "size", "place", weight.alias("weight")), "source-weights")
    unit, before = 0.0, None
    while unit != before:
        before, full = unit, F.col("weight") * F.lit(unit) > most * F.col("size")
        taken, open_ = named.agg(F.sum(F.when(full, most * F.col("size"))), F.sum(F.when(~full, F.col("weight")))).first()
        unit = max(unit, (total - (taken or 0)) / open_) if open_ else unit  # rounding must not lower it
    return named.withColumn("target", F.when(full, most * F.col("size")).otherwise(F.col("weight") * F.lit(unit)).cast("double"))


def _distances(graph: list[list[int]], to: list[int], room: list[int], source: int) -> dict[int, int]:
    """Edges from ``source`` to each node that can be reached."""
    far, queue = {source: 0}, [source]
    for a in queue:
        for e in graph[a]:
            if room[e] and to[e] not in far:
                far[to[e]] = far[a] + 1
                queue.append(to[e])
    return far


def _block(graph: list[list[int]], to: list[int], room: list[int], far: dict[int, int], source: int, sink: int) -> None:
    """Fill shortest paths until each has a full edge."""
    tried, path, node = [0] * len(graph), [], source
    while True:
        if node == sink:
            step = min(room[e] for e in path)
            for e in path:
                room[e] -= step
                room[e ^ 1] += step
            path, node = [], source
        elif tried[node] < len(graph[node]):
            e = graph[node][tried[node]]
            if room[e] and far.get(to[e]) == far[node] + 1:
                path.append(e)
                node = to[e]
            else:
                tried[node] += 1
        elif path:
            node = to[path.pop() ^ 1]
            tried[node] += 1
        else:
            return


def route(supply: list[int], members: list[list[int]], demand: list[int], copies: int) -> list[list[tuple[int, int]]]:
    """Min-cost flow from membership sets to sources: for each set its (source, words) shares.

    ``supply`` words of a set may be used ``copies`` times, the k-th time at cost k. As only the use of a
    set costs, the cheapest flow is a maximum flow of first uses, extended by second uses, and so on. The
    graph has a node for each set and source, none for documents."""
    sets, ends = len(supply), len(supply) + len(demand)
    source, sink = ends, ends + 1
    graph: list[list[int]] = [[] for _ in range(ends + 2)]
    to: list[int] = []
    room: list[int] = []

    def edge(a: int, b: int, most: int) -> None:
        for x, y, r in ((a, b, most), (b, a, 0)):
            graph[x].append(len(to))
            to.append(y)
            room.append(r)

    for k in range(sets):
        edge(source, k, 0)
    for k, words in enumerate(supply):
        for s in members[k]:
            edge(k, sets + s, copies * words)
    for s, words in enumerate(demand):
        edge(sets + s, sink, words)
    for _ in range(copies):
        for k, words in enumerate(supply):
            room[2 * k] += words
        while sink in (far := _distances(graph, to, room, source)):
            _block(graph, to, room, far, source, sink)
    return [[(to[e] - sets, room[e ^ 1]) for e in graph[k] if not e % 2 and sets <= to[e] < ends and room[e ^ 1]] for k in range(sets)]


def word_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("size", F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long"))


def _flow(copies: int):
    """Words used of each set in one group of overlapping sources."""

    def flow(sets: pa.Table) -> pa.Table:
        rows = sorted((tuple(r["set"]), r["words"], tuple(r["goals"])) for r in sets.to_pylist())
        goal = {s: round(g) for names, _, goals in rows for s, g in zip(names, goals)}
        index = {s: k for k, s in enumerate(goal)}
        shares = route([words for _, words, _ in rows], [[index[s] for s in names] for names, _, _ in rows], [*goal.values()], copies)
        used = [sum(n for _, n in share) for share in shares]
        return pa.table({"set": pa.array([[*names] for names, _, _ in rows], pa.list_(pa.string())), "used": pa.array(used, pa.int64())})

    return flow


def _chosen() -> Column:
    """Steps of one set that make up its last copy: in order, each that still fits into ``part`` words."""
    none = F.struct(F.first("part").alias("room"), F.array().cast("array<long>").alias("chosen"))
    add = lambda got, s: F.struct((got["room"] - s["words"]).alias("room"), F.array_append(got["chosen"], s["step"]).alias("chosen"))
    steps = F.sort_array(F.collect_list(F.struct("step", "words")))
    return F.aggregate(steps, none, lambda got, s: F.when(s["words"] <= got["room"], add(got, s)).otherwise(got))["chosen"]


def mix(sized: DataFrame, weights: tuple[int, ...] = (5, 2, 1), total: float = 1.5, copies: int = 2, seed: int = 1) -> DataFrame:
    """Rows of ``sized`` (doc_id, size, sources array<string>) with how many ``copies_taken`` the mix holds.

    All sources together take ``total`` times all words, shared by weight; no document is used more than
    ``copies`` times. Adds ``targets``, a map from each of the row's sources to (size, target). A null
    source is a source of its own; empty texts are taken like others of their place in the order, and a
    row with no sources is not taken. Reruns pick the same documents."""
    spark = sized.sparkSession
    workspace.ship_package(spark)
    label = lambda c: F.coalesce(F.concat(F.lit("="), c), F.lit(""))
    sized = sized.withColumn("set", F.array_sort(F.array_distinct(F.transform("sources", label))))
    sized = sized.withColumn("step", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(STEPS)))
    steps = staged(sized.groupBy("set", "step").agg(F.sum("size").alias("words")), "mix-steps")
    sets = staged(steps.filter("size(set) > 0").groupBy("set").agg(F.coalesce(F.sum("words"), F.lit(0)).alias("words")), "source-sets")
    members = sets.withColumn("source", F.explode("set"))
    words = sets.agg(F.sum("words")).first()[0] or 0
    sources = quotas(members.groupBy("source").agg(F.sum("words").alias("size")), weights, total * words, copies)
    entries = F.sort_array(F.collect_list(F.struct("source", "size", "target", "place"))).alias("entries")
    sets = staged(members.join(sources, "source").groupBy("set", "words").agg(entries), "source-targets")
    links = sets.filter("size(set) > 1").select(F.explode("entries.place").alias("a"), F.array_min("entries.place").alias("b"))
    place = F.col("entries")[0]["place"]
    connected = sets.join(connected_components(links), place == F.col("id"), "left").withColumn("component", F.coalesce("component", place))
    solved = connected.select("component", "set", "words", F.col("entries.target").alias("goals")).groupBy("component").applyInArrow(_flow(copies), "set array<string>, used long")
    used = F.coalesce("used", F.lit(0))
    target = F.transform("entries", lambda s: F.struct(s["source"], F.struct(s["size"].alias("size"), s["target"].alias("target"))))
    plan = sets.join(solved, "set", "left").select(
        "set",
        F.when(F.col("words") > 0, F.floor(used / F.col("words"))).otherwise(1).alias("whole"),
        F.when(F.col("words") > 0, used % F.col("words")).otherwise(0).alias("part"),
        F.map_from_entries(target).alias("targets"),
    )
    plan = staged(plan, "source-plan")
    parts = steps.join(plan.filter("part > 0").select("set", "part"), "set").groupBy("set").agg(_chosen().alias("chosen"))
    plan = staged(plan.join(parts, "set", "left"), "mix-plan")
    taken = F.col("whole") + F.coalesce(F.array_contains("chosen", F.col("step")), F.lit(False)).cast("int")
    return sized.join(plan, "set", "left").withColumn("copies_taken", F.coalesce(taken, F.lit(0)).cast("int")).drop("set", "step", "whole", "part", "chosen")

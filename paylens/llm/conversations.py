"""Repair of damaged conversations with the fewest edits.

A sound conversation is an optional system message and then pairs of a user's and an assistant's message, or
nothing. The edits that turn a conversation into a sound one are the paths through a lattice: a node says how
many messages were read and whose was written last. The cheapest path is found by a search from both ends that
goes on until every crossing of that cost is known; among equals the least audit wins.

Messages are sorted over all tasks and cut into parts, so that no task holds a long conversation. A part that
may have neighbours is searched once for each way to enter and leave it, and the parts are then joined at the
least cost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from heapq import heappop, heappush
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.common import mapped, staged

KEEP, REROLE, DELETE, INSERT, UNFINISHED = 0, 2, 3, 2, 1  # costs
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)  # faults

# What was written last: nothing, a system's, a user's or an assistant's message.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
_WRITE = {"s": {EMPTY: SYSTEM}, "u": {EMPTY: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
_NEXT = _WRITE["u"] | _WRITE["a"]
_ROLE = {USER: "user", ASSISTANT: "assistant"}
_TO_END = {EMPTY: (0, ""), SYSTEM: (2 * INSERT, "II"), USER: (INSERT, "I"), ASSISTANT: (0, "")}
_SPACE = " \t\n\x0b\x0c\r"

_PART = "conv_id long, part long, whole boolean, turns array<long>, roles array<string>, texts array<string>, faults array<int>, ways array<struct<enter: int, leave: int, cost: long, audit: string>>"
_REPAIRED = (
    "conv_id long, part long, whole boolean, turns array<long>, roles array<string>, faults array<int>, "
    "cost long, audit string, messages array<struct<role: string, text: string>>"
)


def _edits(initial: str, fault: int, state: int) -> Iterator[tuple[int, str, int]]:
    """(cost, letter, state after it) of every edit that reads a message."""
    yield DELETE, "D", state
    if fault not in (BLANK, DUPLICATE):
        extra = UNFINISHED if fault == TRUNCATED else 0
        if state in _WRITE.get(initial, ()):
            yield KEEP + extra, "K", _WRITE[initial][state]
        yield REROLE + extra, "R", _NEXT[state]


def cheapest_edits(messages: list[tuple[str, int]], enter: int = EMPTY, leave: dict[int, tuple[int, str]] = _TO_END) -> tuple[int, str] | None:
    """Cost and least audit (K keep, R change the role, D delete, I insert) of the cheapest way from the state
    ``enter`` through ``messages``, given as (initial of the role, fault), to a state in ``leave``, which
    gives what remains to be done there. None if there is no way.

    Costs never fall along a path and only edits that read a message are free, so nodes of equal cost are
    taken in the order of their messages. An audit is never the beginning of another one of equal cost that
    ends in the same node, so the least audit of a path is made of the least audits of its halves."""
    n = len(messages)
    ahead = {(0, enter): (0, "")}
    behind = {(n, state): rest for state, rest in leave.items()}
    heaps = [(0, 0, "", enter)], [(cost, -n, audit, state) for state, (cost, audit) in sorted(leave.items())]
    heaps[1].sort()
    done: tuple[set, set] = set(), set()
    found = min((behind[k][0] for k in ahead if k in behind), default=None)
    back = [[(cost, letter, state, to) for state in range(4) for cost, letter, to in _edits(*m, state)] for m in messages]

    while heaps[0] and heaps[1] and (found is None or heaps[0][0][0] + heaps[1][0][0] <= found):
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, at, audit, state = heappop(heaps[side])
        at = abs(at)
        if (at, state) in done[side]:
            continue
        done[side].add((at, state))
        if side == 0:
            near = [(at + 1, to, c, audit + letter) for c, letter, to in _edits(*messages[at], state)] if at < n else []
            if at < n:
                near.append((at, _NEXT[state], INSERT, audit + "I"))
        else:
            near = [(at - 1, frm, c, letter + audit) for c, letter, frm, to in back[at - 1] if to == state] if at else []
            if at < n:
                near += [(at, frm, INSERT, "I" + audit) for frm, to in _NEXT.items() if to == state]
        mine, other = (ahead, behind) if side == 0 else (behind, ahead)
        for place, to, extra, text in near:
            label = cost + extra, text
            if (place, to) not in mine or label < mine[place, to]:
                mine[place, to] = label
                heappush(heaps[side], (label[0], place if side == 0 else -place, text, to))
                if (place, to) in other:
                    whole = label[0] + other[place, to][0]
                    found = whole if found is None else min(found, whole)
    if found is None:
        return None
    return found, min(a + behind[k][1] for k, (c, a) in ahead.items() if k in behind and c + behind[k][0] == found)


def _fault(text: str, repeated: bool) -> int:
    text = text.rstrip(_SPACE)
    return BLANK if not text else DUPLICATE if repeated else TRUNCATED if text[-1] not in ".!?" else SOUND


def _solve(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted messages into parts of ``size`` at most and search each. Conversations at the ends of a
    partition, and those of several parts, get all ways through each part."""
    places = count(TaskContext.get().partitionId() << 32)
    schema = pa.schema([
        ("conv_id", pa.int64()), ("part", pa.int64()), ("whole", pa.bool_()), ("turns", pa.list_(pa.int64())), ("roles", pa.list_(pa.string())),
        ("texts", pa.list_(pa.string())), ("faults", pa.list_(pa.int32())),
        ("ways", pa.list_(pa.struct([("enter", pa.int32()), ("leave", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))),
    ])

    def part(rows: list[tuple], whole: bool) -> dict:
        conv_id, turns, roles, texts, faults = (list(c) for c in zip(*rows))
        messages = [(r[:1], f) for r, f in zip(roles, faults)]
        if whole:
            ways = [(EMPTY, EMPTY, *cheapest_edits(messages))]
        else:
            ends = [(a, b, cheapest_edits(messages, a, {b: (0, "")})) for a in range(4) for b in range(4)]
            ways = [(a, b, *way) for a, b, way in ends if way]
        names = "enter", "leave", "cost", "audit"
        return dict(conv_id=conv_id[0], part=next(places), whole=whole, turns=turns, roles=roles, texts=texts, faults=faults, ways=[dict(zip(names, w)) for w in ways])

    held: list[tuple] = []
    before, cut = None, True  # cut: the conversation being read may have begun earlier
    for batch in batches:
        out = []
        for conv_id, turn, role, text, later in zip(*(c.to_pylist() for c in batch.columns)):
            same = before is not None and before[0] == conv_id
            if held and (not same or len(held) == size):
                out.append(part(held, not same and not cut))
                held, cut = [], same
            fault = _fault(text, later or before == (conv_id, turn, role, text))
            before = conv_id, turn, role, text
            held.append((conv_id, turn, role, text, fault))
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)
    if held:
        yield pa.RecordBatch.from_pylist([part(held, False)], schema)


def _join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The way through each part that belongs to the cheapest edits of the whole conversation."""
    for batch in batches:
        for parts in batch.column("parts").to_pylist():
            best, steps = dict(_TO_END), []
            for part in reversed(parts):
                found: dict[int, tuple] = {}
                for way in part["ways"]:
                    if way["leave"] in best:
                        # Audits of one part are equal or differ before either ends, so what follows needs no comparison.
                        label = way["cost"] + best[way["leave"]][0], way["audit"], way["leave"], way["cost"]
                        found[way["enter"]] = min(found.get(way["enter"], label), label)
                best = found
                steps.append((part["part"], found))
            state, out = EMPTY, []
            for place, found in reversed(steps):
                _, audit, leave, cost = found[state]
                out.append({"part": place, "enter": state, "cost": cost, "audit": audit})
                state = leave
            out[-1]["cost"] += _TO_END[state][0]
            out[-1]["audit"] += _TO_END[state][1]
            yield pa.RecordBatch.from_pylist(out, pa.schema([("part", pa.int64()), ("enter", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    message = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    for batch in batches:
        repaired = []
        for roles, texts, state, audit in zip(*(batch.column(c).to_pylist() for c in ("roles", "texts", "enter", "audit"))):
            given, out = iter(zip(roles, texts)), []
            for edit in audit:
                role, text = next(given) if edit != "I" else ("", "")
                if edit == "D":
                    continue
                state = _WRITE[role[0]][state] if edit == "K" else _NEXT[state]
                out.append({"role": role if edit == "K" else _ROLE[state], "text": text})
            repaired.append(out)
        kept = [batch.column(c) for c in ("conv_id", "part", "whole", "turns", "roles", "faults", "cost", "audit")]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(repaired, message)], ["conv_id", "part", "whole", "turns", "roles", "faults", "cost", "audit", "messages"])


def repair_conversations(rows: DataFrame, size: int = 128) -> DataFrame:
    """Repair the conversations in ``rows`` (conv_id, turn, role, text; other columns are ignored), searching
    ``size`` messages at a time.

    A message is at fault if it is blank, repeats the role and text of an earlier one, or doesn't end in a full
    stop, exclamation or question mark. Blank and repeated ones are deleted, others are kept, given another role
    or deleted, and empty ones are inserted, at the least cost. Messages are taken by turn, those without one
    first; of equal turns by role and then by a hash of the text. A null role or text counts as a space, a null
    conv_id as one conversation. An empty table gives no rows.

    Returns one row for each part of a conversation, in the order of ``part``; ``whole`` ones have only one. turns,
    roles and faults are those of the given messages, ``messages`` are the repaired ones."""
    space = F.lit(" ")
    rows = rows.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    rows = rows.withColumns({"digest": F.xxhash64("text"), "size": F.length("text")})
    same = ["conv_id", "role", "digest", "size"]
    again = rows.groupBy(same).agg(F.count("*").alias("n"), F.min(F.struct("turn")).alias("first")).filter("n > 1")
    again = staged(again.select(*(F.col(c).alias(f"of_{c}") for c in same), F.col("first.turn").alias("first_turn")), "repeated-messages")
    matches = [rows[c].eqNullSafe(again[f"of_{c}"]) if c == "conv_id" else rows[c] == again[f"of_{c}"] for c in same]
    later = F.col("of_digest").isNotNull() & F.col("turn").isNotNull() & (F.col("first_turn").isNull() | (F.col("turn") > F.col("first_turn")))
    marked = rows.join(again, matches, "left").withColumn("later", F.coalesce(later, F.lit(False)))
    ordered = marked.orderBy("conv_id", "turn", "role", "digest").select("conv_id", "turn", "role", "text", "later")
    parts = staged(mapped(ordered, partial(_solve, size), _PART), "conversation-parts")
    split = parts.filter("not whole").groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "ways"))).alias("parts")).select("parts")
    chosen = mapped(split, _join_parts, "part long, enter int, cost long, audit string").withColumnRenamed("part", "of_part")
    way = F.col("ways")[0]
    alone = parts.filter("whole").withColumns({"enter": way["enter"], "cost": way["cost"], "audit": way["audit"]})
    joined = parts.filter("not whole").join(chosen, F.col("part") == F.col("of_part")).select(alone.columns)
    return mapped(alone.unionByName(joined).drop("ways"), _apply, _REPAIRED)


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation from its parts in order. A long text is hashed part by part."""
    names = "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"
    schema = pa.schema([(c, pa.string() if c in ("audit", "repaired_sha256") else pa.int64()) for c in names])
    held = None

    def finished() -> dict:
        turns = held["n_turns"] and held["last_turn"] - held["first_turn"] + 1 - held["n_turns"]
        derived = {"gaps": turns, "audit": "".join(held["audits"]), "repaired_sha256": held["digest"] or held["sha"].hexdigest()}
        return {c: held.get(c) for c in names} | derived

    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if held is not None and held["conv_id"] != row["conv_id"]:
                out.append(finished())
                held = None
            if held is None:
                held = row | {"audits": [], "sha": hashlib.sha256(), "empty": True}
            else:
                for c in ("blank", "duplicate", "truncated", "illegal", "cost"):
                    held[c] += row[c]
                held["illegal"] += held["last_initial"] + row["first_initial"] not in ("su", "ua", "au")
                held["n_turns"] += row["n_turns"] - (row["n_turns"] > 0 and held["last_turn"] == row["first_turn"])
                held["first_turn"] = row["first_turn"] if held["first_turn"] is None else held["first_turn"]
                held["last_turn"] = held["last_turn"] if row["last_turn"] is None else row["last_turn"]
                held["last_initial"] = row["last_initial"]
            held["audits"].append(row["audit"])
            if row["text"]:
                held["sha"].update(("" if held["empty"] else "\n").encode() + row["text"].encode())
                held["empty"] = False
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)
    if held is not None:
        yield pa.RecordBatch.from_pylist([finished()], schema)


def summarise_repairs(repaired: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conv_id of ``conversations``: faults found, missing turns (gaps), pairs of neighbours in
    an illegal order, cost and audit of the edits, and a digest of the repaired messages as role:text lines.
    A conversation without messages has zeros, an empty audit and the digest of nothing."""
    lines = F.array_join(F.transform("messages", lambda m: F.concat(m["role"], F.lit(":"), m["text"])), "\n")
    initials = F.transform("roles", lambda r: F.substring(r, 1, 1))
    pairs = F.zip_with(F.slice(initials, 1, F.size("roles") - 1), F.slice(initials, 2, F.size("roles") - 1), lambda a, b: F.concat(a, b))
    turns = F.array_compact("turns")
    faults = {c: F.size("faults") - F.size(F.array_remove("faults", k)) for c, k in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))}
    parts = repaired.select(
        "conv_id", "part", "cost", "audit",
        *(n.cast("long").alias(c) for c, n in faults.items()),
        F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        initials[0].alias("first_initial"), F.element_at(initials, -1).alias("last_initial"),
        F.array_min(turns).alias("first_turn"), F.array_max(turns).alias("last_turn"), F.size(F.array_distinct(turns)).cast("long").alias("n_turns"),
        F.when(F.col("whole"), F.sha2(lines, 256)).alias("digest"), F.when(~F.col("whole"), lines).alias("text"),
    )
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = f"conv_id long, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string"
    found = mapped(parts.repartition("conv_id").sortWithinPartitions("conv_id", "part"), _summarise, schema).withColumnRenamed("conv_id", "of_conv_id")
    every = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    return every.join(found, F.col("conv_id").eqNullSafe(F.col("of_conv_id")), "left").select(
        "conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts),
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )

"""Repair of the turn order of conversations at the least cost.

A sound conversation is empty, or an optional system turn and then user and assistant in
turn. Blank and repeated turns have to go; others may be kept, given another role or
deleted, and empty turns may be inserted. The cheapest edits are found by divide and
conquer (Hirschberg): the costs of reaching each of four states from the front meet the
costs of finishing from the back in the middle of a conversation, the best crossing is
fixed, and both halves are solved in the same way. Long conversations are cut into blocks
first, so their turns spread over tasks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.llm.tables import stored

# What has been read so far: nothing, the system turn, a user turn, an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
#: The role that an inserted or changed turn takes after each state.
_WANTED = ["user", "user", "assistant", "user"]
#: Empty turns to insert after the last one.
_MISSING = np.array([0, 2, 1, 0])

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
_COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
_NEVER = 1 << 40

# Kinds of turns: role initial (s, u, a, other), 4 more if cut off, and one that has to go.
_MUST_GO = 8


def _turn_tables() -> tuple[np.ndarray, np.ndarray, list]:
    """For each kind of turn, state before and state after it: the least cost, the order
    of the cheapest edits among all states after, and these edits (inserts come first)."""
    cost, order = np.full((9, 4, 4), _NEVER), np.zeros((9, 4, 4), np.int64)
    edits = [[[""] * 4 for _ in range(4)] for _ in range(9)]
    for kind in range(9):
        for before in range(4):
            best: dict[int, tuple[int, str]] = {}
            state = before
            for inserts in range(3):
                ways = [(DELETE, state, 0)]
                if kind != _MUST_GO:
                    ways.append((REROLE, _AFTER[state, _WANTED[state][0]], kind // 4))
                    if (state, "sua?"[kind % 4]) in _AFTER:
                        ways.append((KEEP, _AFTER[state, "sua?"[kind % 4]], kind // 4))
                for edit, after, extra in ways:
                    way = (inserts * _COST[INSERT] + _COST[edit] + extra, INSERT * inserts + edit)
                    best[after] = min(way, best.get(after, way))
                state = _AFTER[state, _WANTED[state][0]]
            for place, after in enumerate(sorted(best, key=lambda s: best[s][1])):
                cost[kind, before, after], edits[kind][before][after] = best[after]
                order[kind, before, after] = place
    return cost, order, edits


_TURN_COST, _TURN_ORDER, _TURN_EDITS = _turn_tables()


def _joined(left: tuple, right: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Costs and orders of pairs of neighbouring stretches taken as one."""
    (cost, order), (cost2, order2) = left, right
    total = np.minimum(cost[:, :, :, None] + cost2[:, None], _NEVER)
    middle = (total * 4 + order[:, :, :, None]).argmin(2)
    place = np.take_along_axis(order, middle, 2) * 4 + np.take_along_axis(order2, middle, 1)
    return total.min(2), place.argsort(2).argsort(2)


def _halves(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of runs of stretches: the first of each pair, and whether it has a second."""
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    first = np.flatnonzero(place % 2 == 0)
    return first, (place + 1 < np.repeat(lengths, lengths))[first]


def _pyramid(cost: np.ndarray, order: np.ndarray, lengths: np.ndarray) -> list[tuple]:
    """The stretches, joined two by two until each run is one stretch."""
    levels = [(cost, order, lengths)]
    while lengths.max(initial=0) > 1:
        first, paired = _halves(lengths)
        a, b = first[paired], first[paired] + 1
        both = _joined((cost[a], order[a]), (cost[b], order[b]))
        cost, order = cost[first], order[first]
        cost[paired], order[paired] = both
        lengths = (lengths + 1) // 2
        levels.append((cost, order, lengths))
    return levels


def _crossings(levels: list[tuple], before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The states before and after each stretch of the lowest level on the best way from
    `before` to `after` each run: halve, choose where the costs meet, and go on."""
    for cost, order, lengths in levels[-2::-1]:
        first, paired = _halves(lengths)
        a, entry, exit = first[paired], before[paired], after[paired]
        forward, backward = cost[a, entry], cost[a + 1, :, exit]
        middle = ((forward + backward) * 4 + order[a, entry]).argmin(1)
        lower = np.empty((2, lengths.sum()), np.int64)
        lower[0, first], lower[1, first] = before, after
        lower[1, a], lower[0, a + 1], lower[1, a + 1] = middle, middle, exit
        before, after = lower
    return before, after


def _runs(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lengths of the runs of equal values."""
    codes = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).dictionary_encode().indices.to_numpy()
    return np.diff(np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1], [True]])))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns in order (conv_id, kind, initial, n) as one row for each conversation in a batch."""
    number = TaskContext.get().partitionId() << 40
    for batch in filter(len, batches):
        kind, initial, n = (batch.column(c).to_numpy().astype(np.int64) for c in (1, 2, 3))
        turns = _runs(batch.column(0))
        at = np.cumsum(turns) - turns
        lengths = np.add.reduceat(n, at)
        ends = np.cumsum(lengths)
        first_copy = np.zeros(ends[-1], bool)
        first_copy[np.cumsum(n) - n] = True
        kind, initial = np.where(first_copy, np.repeat(kind, n), _MUST_GO), np.repeat(initial, n)
        wrong = np.ones(len(kind), np.int64)
        wrong[1:] = ~np.isin(initial[:-1] * 4 + initial[1:], _SOUND_PAIRS)
        wrong[ends - lengths] = 0
        cost, order, _ = _pyramid(_TURN_COST[kind], _TURN_ORDER[kind], lengths)[-1]
        offsets = pa.py_buffer(np.append(0, ends).astype(np.int32))
        kinds = pa.Array.from_buffers(pa.binary(), len(at), [None, offsets, pa.py_buffer(kind.astype(np.uint8))])
        sums = np.concatenate([cost.reshape(-1, 16), order.reshape(-1, 16)], axis=1)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).take(pa.array(at)),
                pa.array(number + np.arange(len(at))),
                kinds,
                pa.array(list(sums), pa.list_(pa.int64())),
                pa.array(np.add.reduceat(wrong, ends - lengths)),
                pa.array(initial[ends - lengths]),
                pa.array(initial[ends - 1]),
            ],
            ["conv_id", "number", "kinds", "sums", "illegal", "first", "last"],
        )
        number += len(at)


_SOUND_PAIRS = [0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1]  # su, ua, au


def _whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in tables that end where a conversation ends."""
    held = []
    for batch in filter(len, batches):
        tail = int(_runs(batch.column(0))[-1])
        if held and (tail < len(batch) or held[-1].column(0)[-1] != batch.column(0)[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, len(batch) - tail)])
            held = []
        elif tail < len(batch):
            yield pa.Table.from_batches([batch.slice(0, len(batch) - tail)])
        held.append(batch.slice(len(batch) - tail))
    if held:
        yield pa.Table.from_batches(held)


def _ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From the sums of the blocks of each conversation, in order: the states before and
    after each block on the cheapest way through, and what the conversation costs."""
    for table in _whole_conversations(batches):
        blocks = _runs(table.column(0))
        sums = np.array(table.column(2).combine_chunks().flatten()).reshape(-1, 2, 4, 4)
        illegal, first, last = (table.column(c).to_numpy() for c in (3, 4, 5))
        levels = _pyramid(sums[:, 0], sums[:, 1], blocks)
        cost, order, _ = levels[-1]
        total = cost[:, _START] + _MISSING * _COST[INSERT]
        end = (total * 4 + order[:, _START]).argmin(1)
        before, after = _crossings(levels, np.full(len(blocks), _START), end)
        heads, tails = np.cumsum(blocks) - blocks, np.cumsum(blocks) - 1
        missing, costs, wrong = (np.zeros(len(before), np.int64) for _ in range(3))
        missing[tails], costs[heads] = _MISSING[end], total.min(1)
        wrong[1:] = ~np.isin(last[:-1] * 4 + first[1:], _SOUND_PAIRS)
        wrong[heads] = 0
        columns = [table.column(1).combine_chunks(), *map(pa.array, (before, after, missing, costs, illegal + wrong))]
        yield pa.RecordBatch.from_arrays(columns, ["number", "before", "after", "missing", "cost", "illegal"])


_EDITS = np.array(_TURN_EDITS, object).reshape(-1)
_TURNS_AT_ONCE = 1 << 17


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each block, given the states before and after it."""
    for batch in batches:
        sizes, at = np.array([len(x.as_buffer()) for x in batch.column(2)], np.int64), 0
        texts = []
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(np.cumsum(sizes[at:]), _TURNS_AT_ONCE, side="right")) + at)
            kinds = np.frombuffer(b"".join(batch.column(2)[at:to].to_pylist()), np.uint8).astype(np.int64)
            before, after, missing = (batch.column(c)[at:to].to_numpy() for c in (3, 4, 5))
            levels = _pyramid(_TURN_COST[kinds], _TURN_ORDER[kinds], sizes[at:to])
            before, after = _crossings(levels, before, after)
            edits = _EDITS[kinds * 16 + before * 4 + after].tolist()
            ends = np.cumsum(sizes[at:to])
            texts += ["".join(edits[e - s : e]) + INSERT * m for s, e, m in zip(sizes[at:to], ends, missing)]
            at = to
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["conv_id", "number", "edits"])


def _digest(text: str):
    return F.unhex(F.sha2(text, 256))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation of (conv_id, turn, role, text), stored:
    (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit).

    Turns are blank (no visible character), else duplicates (role and text came earlier),
    else truncated (the last visible character isn't . ! or ?), else sound. `gaps` counts
    the numbers missing between the lowest and the highest turn, `illegal` the neighbours
    other than system-user, user-assistant and assistant-user. Keeping a turn costs 0,
    changing its role 2, deleting it 3, inserting an empty one 2, and each truncated turn
    that stays 1. `audit` holds the initials of these edits in order; among the cheapest
    repairs it is the least text.

    Turns without a number come first; those of one number go by role, then by a digest of
    the text. Null roles and texts are empty. Rows without conv_id are left out."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    seen = F.rtrim(text, F.lit(" \t\n\x0b\x0c\r"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    facts = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), _digest(text).alias("digest"),
        (seen == "").alias("blank"), (~F.right(seen, F.lit(1)).isin(".", "!", "?")).alias("open"),
    )
    # Equal rows of one turn are counted, not carried.
    facts = stored(facts.groupBy("conv_id", "turn", "role", "digest", "blank", "open").agg(F.count(F.lit(1)).alias("n")), "turns")
    texts = ["conv_id", "role", "digest"]
    repeated = facts.groupBy(texts).agg(F.min(F.struct("turn")).alias("since"), F.count(F.lit(1)).alias("times"))
    facts = facts.join(repeated.where(F.col("times") > 1), texts, "left")
    late = F.col("since").isNotNull() & ~F.col("turn").eqNullSafe(F.col("since.turn"))
    initial = F.coalesce(F.array_position(F.array(*map(F.lit, "sua")), F.left("role", F.lit(1))), F.lit(0)).cast("long")
    facts = facts.withColumns({
        "initial": F.when(initial == 0, 3).otherwise(initial - 1),
        "duplicates": F.when(F.col("blank"), 0).when(late, F.col("n")).otherwise(F.col("n") - 1),
    })
    facts = facts.withColumn("kind", F.when(F.col("blank") | late, _MUST_GO).otherwise(F.col("initial") + 4 * F.col("open").cast("int")))
    counts = facts.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        F.sum(F.when(F.col("blank"), F.col("n")).otherwise(0)).alias("blank"),
        F.sum("duplicates").alias("duplicate"),
        F.sum(F.when(~F.col("blank") & F.col("open"), F.col("n") - F.col("duplicates")).otherwise(0)).alias("truncated"),
    )

    in_order = facts.repartitionByRange("conv_id", "turn", "role", "digest").sortWithinPartitions("conv_id", "turn", "role", "digest")
    blocks = in_order.select("conv_id", "kind", "initial", "n").mapInArrow(
        _blocks, f"conv_id {kind}, number bigint, kinds binary, sums array<bigint>, illegal bigint, first bigint, last bigint"
    )
    blocks = stored(blocks, "blocks")
    sums = blocks.select("conv_id", "number", "sums", "illegal", "first", "last")
    ways = sums.repartition("conv_id").sortWithinPartitions("conv_id", "number").mapInArrow(
        _ways, "number bigint, before bigint, after bigint, missing bigint, cost bigint, illegal bigint"
    )
    ways = stored(ways, "ways")
    edits = blocks.select("conv_id", "number", "kinds").join(ways, "number").select("conv_id", "number", "kinds", "before", "after", "missing")
    edits = edits.mapInArrow(_audits, f"conv_id {kind}, number bigint, edits string").join(ways.select("number", "cost", "illegal"), "number")
    audits = edits.groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
        F.array_join(F.array_sort(F.collect_list(F.struct("number", "edits"))).getField("edits"), "").alias("audit"),
    )
    return stored(counts.join(audits, "conv_id"), "repairs")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conv_id, edit, role, text) of each turn left, from the rows of each conversation:
    first its audit, then its turns in order."""
    rows = (row for batch in batches for row in zip(*(batch.column(c) for c in range(4))))
    for conv_id, own in groupby(rows, key=lambda row: row[0].as_py()):
        state, audit = _START, next(own)[1].as_py()
        for edit in audit:
            role, text = ("", "") if edit == INSERT else (x.as_py() for x in next(own)[2:])
            if edit == DELETE:
                continue
            role = role if edit == KEEP else _WANTED[state]
            state = _AFTER[state, role[0]]
            yield conv_id, edit, role, text


def _with_audits(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """Audits and turns together, in the order in which `_repaired` reads them. A task
    holds one row at a time, however long the conversation."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.lit(None).cast("string").alias("audit"), role.alias("role"), text.alias("text"),
        F.col("turn").cast("long").alias("turn"), _digest(text).alias("digest"),
    )
    rows = repairs.select("conv_id", "audit").unionByName(rows, allowMissingColumns=True)
    order = ["conv_id", F.col("audit").isNull(), "turn", "role", "digest"]
    return rows.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "audit", "role", "text")


_SENT = 4096


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns left by the edits that `plan_repairs` found for the same rows: (conv_id,
    place, edit, role, text), with places from 0 in each conversation."""
    names = ["conv_id", "place", "edit", "role", "text"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (conv_id, place, *turn[1:]) for conv_id, own in groupby(_repaired(batches), key=lambda turn: turn[0]) for place, turn in enumerate(own)
        )
        while some := list(islice(rows, _SENT)):
            yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*some))))

    kind = turns.schema["conv_id"].dataType.simpleString()
    return _with_audits(turns, repairs).mapInArrow(work, f"conv_id {kind}, place bigint, edit string, role string, text string")


def _chained(turns: Iterator[tuple]) -> str:
    digest, line_end = hashlib.sha256(), b""
    for _, _, role, text in turns:
        digest.update(line_end + f"{role}:{text}".encode())
        line_end = b"\n"
    return digest.hexdigest()


def repaired_digests(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, its turns written as role:text on lines of
    their own: (conv_id, repaired_sha256). One without any turn left has no row.

    A digest is a chain over the whole conversation, so one task reads it from front to
    back; the texts pass through and aren't kept."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = ((conv_id, _chained(own)) for conv_id, own in groupby(_repaired(batches), key=lambda turn: turn[0]))
        while some := list(islice(digests, _SENT)):
            yield pa.RecordBatch.from_pydict(dict(zip(["conv_id", "repaired_sha256"], zip(*some))))

    kind = turns.schema["conv_id"].dataType.simpleString()
    return _with_audits(turns, repairs).mapInArrow(work, f"conv_id {kind}, repaired_sha256 string")

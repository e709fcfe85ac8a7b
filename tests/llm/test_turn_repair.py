"""Conversation repair against a search through all edits."""

import hashlib
import random
import re
from heapq import heappop, heappush

from delayscope.llm.turn_repair import plan_repairs, repaired_digests, repaired_turns

SOUND = re.compile(r"(s?(ua)+)?")


def could_go_on(roles):
    return any(SOUND.fullmatch(roles + rest) for rest in ("", "a", "ua"))


def plain_repair(turns):
    """The cheapest edits of (role, text) turns by best-first search over whole roles."""
    faults, seen = [], set()
    for turn in turns:
        visible = turn[1].strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not visible else "duplicate" if turn in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add(turn)
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, roles, out = heappop(queue)
        if at == len(turns) and SOUND.fullmatch(roles):
            return faults, cost, audit, out
        state = (at, roles[-1:])
        if state in done:
            continue
        done.add(state)
        ways = [(2, "I", at, r, "") for r in ("user", "assistant")]
        if at < len(turns):
            (role, text), fault = turns[at], faults[at]
            ways.append((3, "D", at + 1, None, None))
            if fault not in ("blank", "duplicate"):
                cut = fault == "truncated"
                ways += [(2 + cut, "R", at + 1, r, text) for r in ("user", "assistant")] + [(cut, "K", at + 1, role, text)]
        for more, edit, to, role, text in ways:
            longer = roles if role is None else roles + (role[:1] or "?")
            if could_go_on(longer):
                heappush(queue, (cost + more, audit + edit, to, longer, out if role is None else (*out, (role, text))))


def check(spark, rows):
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "role as kind", "text as n", "turn as number")
    df = df.repartition(7)
    repairs = plan_repairs(df)
    found = {r.conv_id: r for r in repairs.collect()}
    left = {}
    for r in sorted(repaired_turns(df, repairs).collect()):
        left.setdefault(r.conv_id, []).append((r.role, r.text))
    digests = dict(map(tuple, repaired_digests(df, repairs).collect()))
    order = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", hashlib.sha256((r[3] or "").encode()).digest())
    for conv in {r[0] for r in rows} - {None}:
        own = sorted((r for r in rows if r[0] == conv), key=order)
        turns = [(r[2] or "", r[3] or "") for r in own]
        faults, cost, audit, out = plain_repair(turns)
        got = found.pop(conv)
        assert (got.audit, got.cost) == (audit, cost)
        assert [got.blank, got.duplicate, got.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        initials = [t[0][:1] for t in turns]
        assert got.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        numbers = {r[1] for r in own} - {None}
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert tuple(left.get(conv, [])) == out
        assert digests.get(conv) == (hashlib.sha256("\n".join(map(":".join, out)).encode()).hexdigest() if out else None)
    assert not found


def made_up_turns(seed, n, texts=("Yes.", "No!", "Why?", "well", " \t", "", None, "So. \n", "x,")):
    """Invented chat turns for the tests: odd roles, repeats, gaps and cut-off texts."""
    pick = random.Random(seed)
    roles = ["user", "assistant"] * 6 + ["system", "tool", "", None]
    return [(seed, None if pick.random() < 0.05 else i + pick.choice([0, 0, 1]), pick.choice(roles), (pick.choice(texts) or "") + pick.choice(["", "", f"{i}."])) for i in range(n)]


def test_against_search(spark):
    rows = [row for seed in range(300) for row in made_up_turns(seed, seed % 12)]
    rows += [(1000, 1, "system", "Only this."), (1001, 5, "user", None), (None, 1, "user", "Lost."), (1002, 3, None, None)]
    check(spark, rows)


def test_long_conversation_in_many_blocks(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        check(spark, made_up_turns(1, 1500) + made_up_turns(2, 40) + [(3, 7, "user", "Again.")] * 130)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_no_rows(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    repairs = plan_repairs(df)
    assert repairs.collect() == repaired_turns(df, repairs).collect() == repaired_digests(df, repairs).collect() == []

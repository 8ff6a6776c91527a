"""Conversation repair against a plain search over all edits. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from meritgrid.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string"
FOLLOWS = {"": {"s": "system", "u": "user"}, "s": {"u": "user"}, "u": {"a": "assistant"}, "a": {"u": "user"}}


def faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        body = text.strip(repair.WHITE)
        found.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(turns):
    """Cost, edits and remaining turns of the best repair, by trying all edits in order of cost and spelling."""
    found, done, queue = faults(turns), set(), [(0, "", 0, "", ())]
    while True:
        cost, edits, i, state, kept = heapq.heappop(queue)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(turns) and state in ("", "a"):
            return cost, edits, "\n".join(kept)
        new = [r for r in FOLLOWS[state] if r != "s"]
        for r in new:
            heapq.heappush(queue, (cost + 2, edits + "I", i, r, (*kept, f"{FOLLOWS[state][r]}:")))
        if i < len(turns):
            _, role, text = turns[i]
            heapq.heappush(queue, (cost + 3, edits + "D", i + 1, state, kept))
            if found[i] in ("", "truncated"):
                more = found[i] == "truncated"
                if role[:1] in FOLLOWS[state] and role:
                    heapq.heappush(queue, (cost + more, edits + "K", i + 1, role[0], (*kept, f"{role}:{text}")))
                for r in new:
                    heapq.heappush(queue, (cost + 2 + more, edits + "R", i + 1, r, (*kept, f"{FOLLOWS[state][r]}:{text}")))


def expected(turns):
    found = faults(turns)
    numbers = {t for t, _, _ in turns if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, edits, text = cheapest(turns)
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *(found.count(k) for k in ("blank", "duplicate", "truncated")), illegal, cost, edits, hashlib.sha256(text.encode()).hexdigest())


def chats():
    draw = random.Random(5)
    for conv in range(150):
        size = draw.choice([1, 2, 3, 5, 8, 13, 40])
        roles = draw.choice([["user", "assistant"], ["user"], ["system", "user", "assistant", "tool", ""]])
        turn = 0
        for k in range(size):
            turn += draw.choice([1, 1, 1, 3])
            text = draw.choice(["", " \n", "Yes.", f"Made up {k}.", f"Made up {k}!", f"Cut off {k}", f"Fine {k}? "])
            yield from [(conv, turn, roles[k % len(roles)] if draw.random() < 0.8 else draw.choice(roles), text)] * draw.choice([1, 1, 1, 1, 2, 3])


@pytest.mark.parametrize("stretch", [3, 4096])
def test_equals_a_search_over_all_edits(spark, stretch):
    rows = [*chats(), (1000, None, "user", "No number."), (1000, None, "assistant", "None here"), (1000, 4, "user", "Four.")]
    found = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(3), stretch).collect()}
    talks = {}
    for conv, *turn in rows:
        talks.setdefault(conv, []).append(tuple(turn))
    assert found.keys() == talks.keys()
    for conv, turns in talks.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        assert found[conv] == expected(turns), turns


def test_odd_rows(spark):
    rows = [(None, 1, "user", "Hi."), (None, 2, None, "Yes."), (1, 1, "user", None), (2, 1, None, None), (2, None, None, None)]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'other' AS edits", "1 AS number", "'x' AS symbol")
    found = {r.conv_id: r for r in repair.repair_report(df).collect()}
    assert found[None].audit == "KR" and found[None].cost == 2
    assert found[1].audit == "D" and found[1].blank == 1
    assert found[2].audit == "DD" and found[2].blank == 2 and found[2].gaps == 0
    assert repair.repair_report(df.limit(0)).isEmpty()


def test_one_very_long_conversation(spark):
    n = 60_000
    turns = spark.range(n).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.expr("if(id % 2 = 0, 'user', 'assistant')").alias("role"), F.expr("if(id < 20000, 'Same.', concat(id, '.'))").alias("text"))
    verdicts, edits = repair.repair(turns)
    (found,) = verdicts.collect()
    assert (found.duplicate, found.illegal, found.gaps, found.cost) == (19_998, 0, 0, 3 * 19_998)
    assert edits.count() > 10
    left = repair.repaired_turns(edits)
    assert left.count() == n - 19_998
    assert left.where("turn % 2 = 0").select("role").distinct().collect() == [("user",)]

"""Repair of the turn structure of logged conversations, by the cheapest edits.

A well-formed conversation is empty, or an optional system turn and then pairs of
a user and an assistant turn. Every turn of a damaged one can be kept (free),
given the role user or assistant (2) or deleted (3), and an empty user or
assistant turn can be inserted anywhere (2). Blank and repeated turns must go; a
truncated one that stays costs 1 more. Of equally cheap repairs the one whose
edits (D, I, K, R) spell the first string in alphabetical order is taken.

What a stretch of turns costs is a 4 x 4 min-plus matrix between the states
"nothing yet", "after system", "after user" and "after assistant". Equal
consecutive turns form a run, whose matrix is put together from cached powers for
1, 2, 4, 8, ... turns. Matrices of neighbouring stretches multiply, so one
conversation may spread over many tasks: each stretch yields its matrix, the few
matrices of a conversation settle the states at their ends, and every stretch
then unrolls its own edits.
"""

from __future__ import annotations

from functools import lru_cache, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritgrid.llm.components import stored

WHITE = " \t\n\x0b\x0c\r"
KEEP, RENAME, DELETE, INSERT = 0, 2, 3, 2
TRUNCATED = 1
NEVER = 1 << 50

START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a user or assistant turn that is put where the structure needs it.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}
#: Inserted turns that complete a conversation from each state.
TAIL = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
INITIALS = "sua"


def _after_keeping(state: int, initial: str) -> int | None:
    if initial == "s":
        return SYSTEM if state == START else None
    after = NEXT[state]
    return after if initial == ROLE[after][0] else None


def _ranked(entries: list[tuple]) -> tuple[tuple[int, int], ...]:
    """(cost, rank) of entries (cost, key), where ranks follow the order of the keys."""
    rank = {key: r for r, key in enumerate(sorted({x[1] for x in entries}))}
    return tuple((min(cost, NEVER), rank[key]) for cost, key in entries)


@lru_cache(None)
def _turn(symbol: str) -> tuple[tuple, tuple[str, ...]]:
    """Matrix of one turn, and the edits of each entry. ``symbol``: its role's initial, in upper case if truncated, or d if it must go.

    Insertions count towards the turn that follows them, so every entry's edits
    end with the edit of the turn, and no entry's edits begin another's.
    """
    best = {(i, j): (NEVER, "~") for i in range(4) for j in range(4)}
    for i in range(4):
        state, before = i, 0
        for before in range(3):
            choices = [(state, DELETE, "D")]
            if symbol != "d":
                more = TRUNCATED if symbol.isupper() else 0
                choices += [(NEXT[state], RENAME + more, "R"), (_after_keeping(state, symbol.lower()), KEEP + more, "K")]
            for after, cost, edit in choices:
                if after is not None:
                    best[i, after] = min(best[i, after], (cost + before * INSERT, "I" * before + edit))
            state = NEXT[state]
    return _ranked(list(best.values())), tuple(x[1] for x in best.values())


@lru_cache(1 << 16)
def _product(a: tuple, b: tuple) -> tuple[tuple, tuple[int, ...]]:
    """Matrix of two neighbouring stretches, and the state between them for each entry."""
    best = [min((a[i + m][0] + b[4 * m + j][0], (a[i + m][1], b[4 * m + j][1]), m) for m in range(4)) for i in (0, 4, 8, 12) for j in range(4)]
    return _ranked([x[:2] for x in best]), tuple(x[2] for x in best)


@lru_cache(None)
def _power(symbol: str, k: int) -> tuple[tuple, tuple]:
    """Matrix of 2**k equal turns, and the state in the middle for each entry."""
    return _turn(symbol) if k == 0 else _product(_power(symbol, k - 1)[0], _power(symbol, k - 1)[0])


@lru_cache(1 << 14)
def _edits(symbol: str, k: int, i: int, j: int) -> str:
    """The edits of 2**k equal turns from state ``i`` to state ``j``."""
    how = _power(symbol, k)[1][4 * i + j]
    return how if k == 0 else _edits(symbol, k - 1, i, how) + _edits(symbol, k - 1, how, j)


def _pieces(symbols: list[str], copies: list[int]) -> list[tuple[str, int]]:
    """The runs of a stretch as (symbol, k) for 2**k equal turns each. A repeated row is followed by its copies, which must go."""
    turns = (x for s, n in zip(symbols, copies) for x in ((s, 1), ("d", n - 1)) if x[1])
    runs = ((s, sum(n for _, n in group)) for s, group in groupby(turns, lambda x: x[0]))
    return [(s, k) for s, n in runs for k in range(n.bit_length()) if n >> k & 1]


def _path(matrices: list[tuple], end: list[tuple]) -> list[int]:
    """The states before, between and after the matrices on the best way from each state, given (cost, rank) of what follows.

    Returns a list for each matrix: where each of the four states leads.
    """
    leads = []
    for a in reversed(matrices):
        best = [min((a[4 * i + j][0] + end[j][0], (a[4 * i + j][1], end[j][1]), j) for j in range(4)) for i in range(4)]
        end = _ranked([x[:2] for x in best])
        leads.append([x[2] for x in best])
    return leads[::-1]


def _stretch_edits(symbols: list[str], copies: list[int], enter: int, leave: int) -> str:
    pieces, state, out = _pieces(symbols, copies), enter, []
    end = [(0 if j == leave else NEVER, 0) for j in range(4)]
    for (symbol, k), leads in zip(pieces, _path([_power(*p)[0] for p in pieces], end)):
        out.append(_edits(symbol, k, state, leads[state]))
        state = leads[state]
    return "".join(out)


def _text_or_space(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(" "))


def judged_turns(turns: DataFrame) -> DataFrame:
    """Every different turn once, with its faults.

    Returns conv_id, turn, role, text, copies (rows equal to it), initial (of the
    role: s, u, a or x), blank, again (an earlier turn has this role and text) and
    symbol (the initial, in upper case if the text is truncated, or d if the turn
    must go).
    """
    plain = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), _text_or_space("role").alias("role"), _text_or_space("text").alias("text"))
    once = plain.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    said = [F.xxhash64(F.lit(k), F.col("conv_id").isNull(), "conv_id", "role", F.lit(k), "text").alias(f"k{k}") for k in (1, 2)]
    once = once.select("*", *said)
    # Not a window: one sentence may make up most of a long conversation.
    first = once.groupBy("k1", "k2").agg(F.min(F.struct("turn")).alias("first"))
    once = once.join(first, ["k1", "k2"])
    body = F.rtrim("text", F.lit(WHITE))
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin(*INITIALS), initial).otherwise("x")
    blank, again = body == "", ~F.col("turn").eqNullSafe(F.col("first.turn"))
    whole = F.substring(body, -1, 1).isin(".", "!", "?")
    return once.select(
        "conv_id", "turn", "role", "text", "copies", initial.alias("initial"), blank.alias("blank"), again.alias("again"),
        F.when(blank | again, "d").when(whole, initial).otherwise(F.upper(initial)).alias("symbol"),
    )


def _stretches(batches, size: int):
    """Cut sorted turns into stretches of one conversation each, with what each one adds to the verdict."""
    legal = np.zeros((4, 4), bool)
    legal[[0, 1, 2], [1, 2, 1]] = True  # system-user, user-assistant, assistant-user
    number = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        column = {n: batch.column(k) for k, n in enumerate(batch.schema.names)}
        ids = column["conv_id"].dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
        new = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1))
        cuts = [c for a, b in zip(new, [*new[1:], len(ids)]) for c in range(a, b, size)]
        ends = np.array([*cuts, len(ids)])
        copies = column["copies"].to_numpy()
        symbols, blank, again = column["symbol"].to_pylist(), *(column[k].to_numpy(zero_copy_only=False) for k in ("blank", "again"))
        initial = np.array(["suax".index(x) for x in column["initial"].to_pylist()])
        wrong = copies - 1 + ~legal[np.roll(initial, 1), initial]
        wrong[cuts] = copies[cuts] - 1
        known = column["turn"].is_valid().to_numpy(zero_copy_only=False)
        turn = column["turn"].fill_null(0).to_numpy()
        fresh = known & ((turn != np.roll(turn, 1)) | ~np.roll(known, 1))
        fresh[cuts] = known[cuts]
        total = lambda x: pa.array(np.add.reduceat(x.astype(np.int64), cuts))
        matrices = []
        for a, b in zip(ends[:-1], ends[1:]):
            pieces = _pieces(symbols[a:b], copies[a:b].tolist())
            whole = _power(*pieces[0])[0]
            for p in pieces[1:]:
                whole = _product(whole, _power(*p)[0])[0]
            matrices.append([y for x in whole for y in x])
        has = np.logical_or.reduceat(known, cuts)
        rows = pa.StructArray.from_arrays([column[n] for n in ("turn", "role", "text", "symbol", "copies")], ["turn", "role", "text", "symbol", "copies"])
        yield pa.RecordBatch.from_pydict({
            "conv_id": column["conv_id"].take(pa.array(cuts)),
            "part": column["part"].take(pa.array(cuts)),
            "number": pa.array(np.arange(number, number + len(cuts)), pa.int64()),
            "blank": total(copies * blank),
            "duplicate": total((copies - ~again) * ~blank),
            "truncated": total(np.array([x.isupper() for x in symbols])),
            "illegal": total(wrong),
            "n_turns": total(fresh),
            "low": pa.array(np.minimum.reduceat(np.where(known, turn, np.iinfo(np.int64).max), cuts), mask=~has),
            "high": pa.array(np.maximum.reduceat(np.where(known, turn, np.iinfo(np.int64).min), cuts), mask=~has),
            "first": pa.array(initial[cuts], pa.int64()),
            "last": pa.array(initial[ends[1:] - 1], pa.int64()),
            "matrix": pa.array(matrices, pa.list_(pa.int64())),
            "rows": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows),
        })
        number += len(cuts)


def _settle(batches):
    """Verdict of each conversation, and the states in which its stretches begin and end."""
    for batch in batches:
        out = []
        for parts in batch.column(1).to_pylist():
            matrices = [tuple(zip(x["matrix"][::2], x["matrix"][1::2])) for x in parts]
            end = [(TAIL[s] * INSERT, TAIL[s]) for s in range(4)]
            state, cost, ways = START, 0, []
            for x, matrix, leads in zip(parts, matrices, _path(matrices, end)):
                after = leads[state]
                cost += matrix[4 * state + after][0]
                ways.append({"part": x["part"], "number": x["number"], "enter": state, "leave": after, "tail": 0})
                state = after
            ways[-1]["tail"] = TAIL[state]
            sums = {k: sum(x[k] for x in parts) for k in ("blank", "duplicate", "truncated", "illegal", "n_turns")}
            for a, b in zip(parts, parts[1:]):
                sums["illegal"] += (a["last"], b["first"]) not in ((0, 1), (1, 2), (2, 1))
                sums["n_turns"] -= a["high"] is not None and a["high"] == b["low"]
            known = [x for x in parts if x["low"] is not None]
            gaps = known[-1]["high"] - known[0]["low"] + 1 - sums.pop("n_turns") if known else 0
            out.append(sums | {"gaps": gaps, "cost": cost + TAIL[state] * INSERT, "ways": ways})
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([x[k] for x in out], t) for k, t in _VERDICT.items())], ["conv_id", *_VERDICT])


_INT = pa.int64()
_VERDICT = {k: _INT for k in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")} | {
    "ways": pa.list_(pa.struct([(k, _INT) for k in ("part", "number", "enter", "leave", "tail")]))
}
_EDITS = "part long, number long, audit string, edits array<struct<edit:string,turn:long,role:string,text:string>>"


def _unroll(batches):
    """Write out the edits of every stretch."""
    for batch in batches:
        column = {n: batch.column(k) for k, n in enumerate(batch.schema.names)}
        rows = column["rows"]
        base, flat = rows.offsets.to_numpy(), rows.values
        symbols, copies, roles = (flat.field(n).to_pylist() for n in ("symbol", "copies", "role"))
        audits, taken, edited, ends = [], [], [], [0]
        for a, b, enter, leave, tail in zip(base[:-1], base[1:], *(column[k].to_pylist() for k in ("enter", "leave", "tail"))):
            audit = _stretch_edits(symbols[a:b], copies[a:b], enter, leave) + "I" * tail
            each = (i for i in range(a, b) for _ in range(copies[i]))
            state = enter
            for edit in audit:
                i = None if edit == "I" else next(each)
                if edit in "IR":
                    state = NEXT[state]
                elif edit == "K":
                    state = _after_keeping(state, symbols[i].lower())
                taken.append(i)
                edited.append(ROLE[state] if edit in "IR" else roles[i])
            audits.append(audit)
            ends.append(len(taken))
        at = pa.array(taken, pa.int64())
        edits = pa.StructArray.from_arrays(
            [pa.array([*"".join(audits)], pa.string()), flat.field("turn").take(at), pa.array(edited, pa.string()), flat.field("text").take(at).fill_null("")],
            ["edit", "turn", "role", "text"],
        )
        yield pa.RecordBatch.from_arrays(
            [column["conv_id"], column["part"], column["number"], pa.array(audits, pa.string()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), edits)],
            ["conv_id", "part", "number", "audit", "edits"],
        )


def repair(turns: DataFrame, stretch: int = 4096) -> tuple[DataFrame, DataFrame]:
    """Repair every conversation of ``turns`` (conv_id, turn, role, text; other columns are ignored).

    Turns run in order of turn, those without a number first, ties by role and
    text. A null role or text reads as one space, so a null text is blank; rows
    without a conv_id form one conversation; a repeated row is a repeated turn. An
    empty table gives two empty tables. A stretch holds up to ``stretch`` different
    turns of a conversation; its size doesn't change the result.

    Returns two tables. The first has a row for each conversation: conv_id, gaps
    (turn numbers missing between the smallest and the largest), blank, duplicate
    and truncated (turns by their first fault), illegal (neighbours whose roles
    can't follow each other) and cost. The second has the edits, a row for each
    stretch of a conversation in order of part and number: audit (their letters)
    and edits (edit, turn, role and text, deleted turns included).
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    keys = ["conv_id", "turn", "role", "text"]
    ordered = judged_turns(turns).repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("part", F.spark_partition_id().cast("long"))
    facts = "blank long, duplicate long, truncated long, illegal long"
    stretches = stored(
        ordered.mapInArrow(partial(_stretches, size=stretch), f"conv_id {kind}, part long, number long, {facts}, n_turns long, low long, high long, first long, last long, matrix array<long>, rows array<struct<turn:long,role:string,text:string,symbol:string,copies:long>>"),
        "stretches",
    )
    gathered = stretches.drop("rows").groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "number", *(c for c in stretches.columns if c not in ("conv_id", "part", "number", "rows"))))).alias("parts"))
    way = "array<struct<part:long,number:long,enter:long,leave:long,tail:long>>"
    verdicts = stored(gathered.mapInArrow(_settle, f"conv_id {kind}, gaps long, {facts}, cost long, ways {way}"), "verdicts")
    ways = verdicts.select(F.explode("ways").alias("w")).select("w.*")
    edits = stretches.select("conv_id", "part", "number", "rows").join(ways, ["part", "number"]).mapInArrow(_unroll, f"conv_id {kind}, {_EDITS}")
    return verdicts.drop("ways"), edits


def repaired_turns(edits: DataFrame) -> DataFrame:
    """The turns that remain after the ``edits`` of ``repair``: conv_id, part, number, place (their order), turn (null if inserted), role and text."""
    each = edits.select("conv_id", "part", "number", F.posexplode("edits").alias("place", "e"))
    return each.where("e.edit <> 'D'").select("conv_id", "part", "number", "place", "e.turn", "e.role", "e.text")


def repair_report(turns: DataFrame, stretch: int = 4096) -> DataFrame:
    """The verdicts of ``repair`` with each conversation's whole audit and the SHA-256 of its repaired turns (``role:text``, joined by newlines)."""
    verdicts, edits = repair(turns, stretch)
    left = F.transform(F.filter("edits", lambda e: e["edit"] != "D"), lambda e: F.concat(e["role"], F.lit(":"), e["text"]))
    pieces = edits.select("conv_id", F.struct("part", "number", "audit", left.alias("lines")).alias("p"))
    whole = pieces.groupBy(F.col("conv_id").alias("_conv")).agg(F.sort_array(F.collect_list("p")).alias("p"))
    digest = F.sha2(F.array_join(F.flatten("p.lines"), "\n").cast("binary"), 256)
    whole = whole.select("_conv", F.array_join("p.audit", "").alias("audit"), digest.alias("repaired_sha256"))
    return verdicts.join(whole, F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv")

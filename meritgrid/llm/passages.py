"""Substring dedup by hashing units: passages that an earlier document already holds are removed.

The unit is a line, or a sentence within a longer line. Each unit's letters and
digits are hashed; the earliest unit of each hash, by doc_id and then position,
stays. Runs of the others grow over the words that their neighbours share with the
neighbours of the earliest unit, because passages also begin and end within
sentences. They go if they then have at least ``min_words`` words, so that short
phrases that many texts share by chance are left alone.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meritgrid.llm.components import stored
from meritgrid.llm.rolling import FOLD, WHITE, RangeHash, slices
from meritgrid.llm.rows import distinct_ids, own_ids
from meritgrid.llm.skew import most_common, split_join

_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?\n")] = True
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_WORD = re.compile(r"[^ \t-\r]*[0-9A-Za-z\x80-\U0010ffff][^ \t-\r]*")
_PLAIN = {c: chr(FOLD[c]) if _LETTERS[c] else None for c in range(128)}


def cut_units(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Units of a buffer of texts: text number, first and last character (exclusive) in the text, words, hash.

    A unit begins at a text's first letter and after each line end, or sentence
    end that white space follows; it reaches to the next one.
    """
    content = np.flatnonzero(_LETTERS[data])
    if not len(content):
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    text = np.searchsorted(bounds, content, "right") - 1
    ended = np.cumsum(_ENDS[data])[content]
    white = np.cumsum(WHITE[data])[content]
    new = np.ones(len(content), bool)
    new[1:] = (text[1:] != text[:-1]) | ((ended[1:] != ended[:-1]) & (white[1:] != white[:-1]))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(content))
    owner = text[first]
    begin = content[first]
    end = np.append(begin[1:], len(data))
    end = np.minimum(end, bounds[owner + 1])
    gaps = np.ones(len(content), np.int64)
    gaps[1:] = (white[1:] != white[:-1]) | new[1:]
    n_words = np.add.reduceat(gaps, first)
    chars = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=chars[1:])
    at = chars[bounds[owner]]
    return owner, chars[begin] - at, chars[end] - at, n_words, RangeHash(FOLD[data[content]]).ranges(first, last)


def shared_words(own: str, other: str, backwards: bool) -> tuple[int, int]:
    """How many words two texts share from their beginning, or backwards from their end, and their characters in ``own``."""
    mine, theirs = list(_WORD.finditer(own)), _WORD.findall(other)
    if backwards:
        mine.reverse()
        theirs.reverse()
    n = 0
    while n < min(len(mine), len(theirs)) and mine[n][0].translate(_PLAIN) == theirs[n].translate(_PLAIN):
        n += 1
    return n, 0 if not n else len(own) - mine[n - 1].start() if backwards else mine[n - 1].end()


def _grown(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """``runs`` with start, end and n after they grow on both sides; those without a doc_id stay as they are."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    side = lambda back, low, high, of, a, b: F.struct(F.lit(back).alias("back"), low.alias("low"), high.alias("high"), of.alias("of"), a.alias("a"), b.alias("b"))
    c = F.col
    left = side(True, c("left.before"), c("start"), c("left.first.doc_id"), c("left.first.before"), c("left.first.start"))
    right = side(False, c("end"), c("right.after"), c("right.first.doc_id"), c("right.first.end"), c("right.first.after"))
    sides = runs.select("doc_id", "run", "start", "end", "n", F.explode(F.array(left, right)).alias("s")).select("doc_id", "run", "start", "end", "n", "s.*")
    wanted = sides.select("doc_id", "low", "high").union(sides.select("of", "a", "b")).where("doc_id is not null and low < high")
    wanted = wanted.groupBy("doc_id").agg(F.collect_set(F.struct("low", "high")).alias("places"))
    cut = F.transform("places", lambda p: F.struct(p["low"].alias("low"), p["high"].alias("high"), F.substring("text", p["low"] + 1, p["high"] - p["low"]).alias("edge")))
    edges = docs.select("doc_id", "text").join(wanted, "doc_id").select("doc_id", F.explode(cut).alias("e")).select("doc_id", "e.*")
    # Different texts with one doc_id have no certain neighbours.
    edges = stored(edges.groupBy("doc_id", "low", "high").agg(F.min("edge").alias("edge"), F.max("edge").alias("_other")).where("edge = _other").drop("_other"), "edges")

    def compared(batches):
        for batch in batches:
            found = [shared_words(x or "", y or "", b) for x, y, b in zip(*(batch.column(k).to_pylist() for k in (5, 6, 7)))]
            n, size = (np.array(x, np.int32) for x in zip(*found)) if found else (np.zeros(0, np.int32),) * 2
            back = batch.column(7).to_numpy(zero_copy_only=False)
            start, end = batch.column(2).to_numpy() - size * back, batch.column(3).to_numpy() + size * ~back
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), batch.column(4), pa.array(n)], ["doc_id", "run", "start", "end", "n", "more"])

    # Every copy of a common passage asks for the edges of the same first occurrence.
    place = ["of", "a", "b"]
    common = most_common(sides.where("of is not null").groupBy(*place).agg(F.count("*").alias("held")), place)
    both = sides.join(edges.withColumnRenamed("edge", "own"), ["doc_id", "low", "high"], "left")
    both = split_join(both, edges.toDF(*place, "other"), place, common, "left")
    both = both.select("doc_id", "run", "start", "end", "n", "own", "other", "back").mapInArrow(compared, f"doc_id {kind}, run long, start int, end int, n long, more int")
    return both.groupBy("doc_id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"), (F.max("n") + F.sum("more")).alias("n"))


def remove_repeats(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove from each text the passages that an earlier one holds; all columns stay.

    Adds removed, an array of (start, end) in characters of the original text.
    Null and empty texts stay as they are. Rows run in order of doc_id, those
    without one first; rows that share a doc_id, or have none, count each by itself.
    """
    docs = distinct_ids(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def units(batches):
        for batch in batches:
            for row, data, bounds in slices(batch.column(1)):
                owner, start, end, n, digest = cut_units(data, bounds)
                same = owner[1:] == owner[:-1]
                before, after = start.copy(), end.copy()
                before[1:][same], after[:-1][same] = start[:-1][same], end[1:][same]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner + row)), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(digest.view(np.int64)), pa.array(before.astype(np.int32)), pa.array(after.astype(np.int32))],
                    ["doc_id", "start", "end", "n", "digest", "before", "after"],
                )

    cut = docs.select("doc_id", "text").mapInArrow(units, f"doc_id {kind}, start int, end int, n int, digest long, before int, after int")
    place = F.struct("doc_id", "start")
    whole = F.struct("doc_id", "start", "end", "before", "after")
    first = cut.groupBy("digest").agg(F.min(whole).alias("first"), F.max(whole).alias("last"), F.count("*").alias("held")).where("first < last")
    first = stored(first.select("digest", "first", "held"), "first")
    later = split_join(cut, first.drop("held"), ["digest"], most_common(first, ["digest"])).where(place > F.struct("first.doc_id", "first.start"))
    later = later.groupBy("doc_id", "start", "end", "n").agg(F.min(F.struct("before", "after", "first")).alias("near"))
    order = Window.partitionBy("doc_id").orderBy("start")
    later = later.withColumn("new", (F.lag("end", 1, -1).over(order) != F.col("start")).cast("int"))
    later = later.withColumn("run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = later.groupBy("doc_id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").alias("n"), F.min_by("near", "start").alias("left"), F.max_by("near", "start").alias("right"))
    runs = _grown(docs, stored(runs, "runs")).where(F.col("n") >= min_words)
    # Runs that grew into each other are one span.
    order = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.withColumn("new", F.coalesce((F.col("start") > reached).cast("int"), F.lit(1)))
    runs = runs.withColumn("span", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = runs.groupBy("doc_id", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    spans = runs.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("_spans")).withColumnRenamed("doc_id", "_of")
    joined = docs.join(spans, F.col("doc_id").eqNullSafe(F.col("_of")), "left")
    before = F.transform("_spans", lambda x, i: F.substring("text", F.coalesce(F.get("_spans", i - 1)["end"], F.lit(0)) + 1, x["start"] - F.coalesce(F.get("_spans", i - 1)["end"], F.lit(0))))
    rest = F.substring("text", F.element_at("_spans", -1)["end"] + 1, F.length("text"))
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.concat(F.array_join(before, ""), rest))
    removed = F.coalesce("_spans", F.array().cast("array<struct<start:int,end:int>>"))
    return own_ids(joined.select(*(text.alias("text") if c == "text" else F.col(c) for c in docs.columns if c != "removed"), removed.alias("removed")))

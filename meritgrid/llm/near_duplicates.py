"""Near-duplicate documents by bottom-k sketches from a single hash function.

Every text is the set of its five-word shingles; its sketch holds the smallest
shingle hashes. Texts with equal sets form one class first. Then:

1. Inverted lists of the retained values give the candidates. Two similar texts
   share many values, so each text is listed only under its rarest ones, and
   long lists of a common passage do not arise.
2. Every text is compared with the most typical one of each of its lists, which
   joins large groups of near copies by a number of pairs that grows with the
   texts and not with their square.
3. Texts that such a list still holds in separate groups are compared across
   the groups, where the rarest shingles of their full sets allow a match.

The sketch of the union estimates each pair's similarity and drops clear
misses; the full sets decide.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from meritgrid.llm.components import components, discard, stored
from meritgrid.llm.rolling import FOLD, RangeHash, shingles, slices, words
from meritgrid.llm.rows import distinct_ids, own_ids

#: Values in a sketch.
RETAINED = 64
#: Bits of the fixed-size filter that keeps other texts out of a shuffle.
FILTER_BITS = 1 << 23
_KEEP_BYTES = 5
_TOP = np.uint64(1 << 63)  # flipped, it gives signed numbers the order of the unsigned hashes


def _sets(texts: pa.Array, length: int):
    """The sorted shingle hashes of each text."""
    for _, data, bounds in slices(texts):
        start, end, first = words(data, bounds)
        for own in shingles(RangeHash(FOLD[data]).ranges(start, end), first, length):
            yield np.unique(own)


def _pack(values: np.ndarray) -> bytes:
    """Sorted hashes by their upper 40 bits, which tell the shingles of two texts apart."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 8 - _KEEP_BYTES :].tobytes()


def _unpack(packed: memoryview) -> np.ndarray:
    raw = np.frombuffer(packed, np.uint8).reshape(-1, _KEEP_BYTES)
    full = np.zeros((len(raw), 8), np.uint8)
    full[:, :_KEEP_BYTES] = raw
    return full.view("<u8").ravel()


def sketch(docs: DataFrame, length: int = 5) -> DataFrame:
    """doc_id, n (shingles), digest (of the whole set; null if empty) and retained (the smallest hashes) of each row."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sketches(batches):
        for batch in batches:
            own = [(len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None, (s[:RETAINED] ^ _TOP).view(np.int64)) for s in _sets(batch.column(1), length)]
            n, digest, least = zip(*own) if own else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int32()), pa.array(digest, pa.binary()), pa.array(least, pa.list_(pa.int64()))], ["doc_id", "n", "digest", "retained"])

    return docs.select("doc_id", "text").mapInArrow(sketches, f"doc_id {kind}, n int, digest binary, retained array<long>")


def _full_sets(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """id and packed set of the texts whose id is in ``wanted`` (id), and of few others.

    The ids are folded into a bit table of fixed size, which every task gets;
    once it is full, it lets more texts through but never loses one.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER_BITS)).cast("int")
    bits = wanted.select(place("id").alias("p")).groupBy(F.shiftright("p", 5).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, p % 32)")).alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 32, np.uint32)
    table[bits["word"].to_numpy()] = bits["bits"].to_numpy().astype(np.uint32)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def sets(batches):
        for batch in batches:
            at = batch.column(2).to_numpy()
            some = batch.filter(pa.array((shared.value[at >> 5] >> (at & 31).astype(np.uint32) & 1).astype(bool)))
            yield pa.RecordBatch.from_arrays([some.column(0), pa.array(map(_pack, _sets(some.column(1), length)), pa.binary())], ["id", "shingles"])

    return docs.where("doc_id is not null").select("doc_id", "text", place("doc_id").alias("place")).mapInArrow(sets, f"id {kind}, shingles binary").dropDuplicates(["id"])


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    kind = pairs.schema["a"].dataType.simpleString()

    def verified(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = _unpack(x.as_buffer()), _unpack(y.as_buffer())
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left, right = sets.toDF("a", "sa"), sets.toDF("b", "sb")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "sa", "sb").mapInArrow(verified, f"a {kind}, b {kind}")


def _may_match(x: Column, y: Column, similarity: float) -> Column:
    """Whether the sketch of the union, made of two sketches, allows ``similarity`` (six standard deviations below)."""
    union = F.slice(F.sort_array(F.array_union(x, y)), 1, RETAINED)
    shared = F.size(F.array_intersect(F.array_intersect(x, y), union))
    slack = 6 * math.sqrt(similarity * (1 - similarity))
    return shared >= similarity * F.size(union) - slack * F.sqrt(F.size(union))


def find_groups(docs: DataFrame, percent: int = 75, length: int = 5) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) that near copies link.

    Two documents are linked if their sets of ``length``-word shingles (A-Z
    lower-cased) have a similarity of at least ``percent`` in a hundred; a
    shorter text is one shingle. Returns doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links) and kept (true for that document),
    one row per input row. Null, empty and blank texts have no shingles and
    link with nothing. Rows that repeat a doc_id count as one document; rows
    without one stay by themselves unless they copy another text.
    """
    similarity = percent / 100
    sketches = stored(sketch(docs, length), "sketches")
    classes = sketches.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("rep"))
    reps = sketches.join(classes.select(F.col("rep").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    reps = stored(reps.where("n > 0").select(F.col("doc_id").alias("id"), "n", "retained"), "classes")

    # Inverted lists of values that several classes retain; each class under its rarest ones only.
    listed = reps.select("id", "n", F.size("retained").alias("m"), F.explode("retained").alias("value"))
    counts = listed.groupBy("value").agg(F.count("*").alias("held")).where("held > 1")
    listed = listed.join(counts, "value")
    own = Window.partitionBy("id")
    needed = F.ceil(0.42 * F.col("m"))  # values shared by similar sketches, with a chance below 1e-9 of fewer
    listed = listed.select("id", "n", "value", (F.col("m") - F.count("*").over(own)).alias("alone"), F.row_number().over(own.orderBy("held", "value")).alias("k"), "m")
    listed = stored(listed.where(F.col("k") + F.col("alone") <= F.col("m") - needed + 1).select("id", "n", "value", "alone"), "lists")

    # The most typical class of each list has the fewest values of its own.
    heads = listed.groupBy("value").agg(F.min(F.struct("alone", "id", "n")).alias("head"), F.count("*").alias("held")).where("held > 1").select("value", F.col("head.id").alias("b"), F.col("head.n").alias("nb"))
    sizes_fit = lambda a, b: (F.least(a, b) >= similarity * F.greatest(a, b))
    near = listed.join(heads, "value").where((F.col("id") != F.col("b")) & sizes_fit(F.col("n"), F.col("nb"))).select(F.col("id").alias("a"), "b").distinct()
    x, y = reps.select(F.col("id").alias("a"), F.col("retained").alias("ra")), reps.select(F.col("id").alias("b"), F.col("retained").alias("rb"))
    near = stored(near.join(x, "a").join(y, "b").where(_may_match(F.col("ra"), F.col("rb"), similarity)).select("a", "b"), "pairs")
    sets = stored(_full_sets(docs, listed.select("id"), length), "sets")
    links = stored(_linked(near, sets, percent), "links")
    groups = components(links)

    # Lists that still hold separate groups: their texts are compared again, by their full sets.
    grouped = lambda t: t.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("g", F.coalesce("component", "id")).drop("component")
    apart = grouped(listed).groupBy("value").agg(F.min("g").alias("g"), F.max("g").alias("other")).where("g <> other").select("value")
    doubt = grouped(listed.join(apart, "value", "left_semi").select("id").distinct())
    cross = _across_groups(sets.join(doubt, "id"), similarity)
    cross = cross.join(x, "a").join(y, "b").where(_may_match(F.col("ra"), F.col("rb"), similarity)).select("a", "b")
    groups = components(links.union(_linked(cross, sets, percent)))
    discard(reps, listed, near, sets, links)

    named = classes.join(groups, F.col("rep") == F.col("node"), "left").select("digest", F.coalesce("component", "rep").alias("group"))
    joined = sketches.select("doc_id", "n", "digest").join(named, "digest", "left")
    component = F.coalesce("group", "doc_id")
    return joined.select("doc_id", F.col("n").cast("long").alias("n_shingles"), component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def _across_groups(sets: DataFrame, similarity: float) -> DataFrame:
    """All pairs (a, b) from different groups that can be similar; ``sets`` has id, shingles and g (the group).

    With its shingles in order of how many texts hold them, rarest first, a text
    must share one of the first few with every similar text. How few follows
    from the two sizes, so a text with many shingles of its own meets no other.
    """
    kind = sets.schema["id"].dataType.simpleString()

    def each(batches):
        for batch in batches:
            for part in (batch.slice(k, 200) for k in range(0, batch.num_rows, 200)):
                own = [_unpack(s.as_buffer()).view(np.int64) for s in part.column(2)]
                sizes = [len(s) for s in own]
                who = pa.array(np.repeat(np.arange(len(own)), sizes))
                n = pa.array(np.repeat(sizes, sizes).astype(np.int32))
                yield pa.RecordBatch.from_arrays([part.column(0).take(who), part.column(1).take(who), n, pa.array(np.concatenate(own))], ["id", "g", "n", "shingle"])

    held = sets.select("id", "g", "shingles").mapInArrow(each, f"id {kind}, g {kind}, n int, shingle long")
    counts = held.groupBy("shingle").agg(F.count("*").alias("held")).where("held > 1")
    own = Window.partitionBy("id")
    rank = F.col("n") - F.count("*").over(own) + F.row_number().over(own.orderBy("held", "shingle"))
    first = held.join(counts, "shingle").select("id", "g", "n", "shingle", rank.alias("k")).where(F.col("k") <= F.col("n") - F.ceil(similarity * F.col("n") - 1e-9) + 1)
    first = stored(first, "first")
    largest = first.groupBy("shingle", "g").agg(F.count("*").alias("c")).groupBy("shingle").agg(F.max(F.struct("c", "g")).alias("most"), F.count("*").alias("groups"))
    outside = first.join(largest.where("groups > 1"), "shingle").where("g <> most.g").select("shingle", F.col("id").alias("a"), F.col("g").alias("ga"), F.col("n").alias("na"), F.col("k").alias("ka"))
    rest = first.select(F.col("shingle").alias("same"), F.col("id").alias("b"), F.col("g").alias("gb"), F.col("n").alias("nb"), F.col("k").alias("kb"))
    overlap = F.ceil(similarity / (1 + similarity) * (F.col("na") + F.col("nb")) - 1e-9)
    fits = (F.col("ga") != F.col("gb")) & (F.col("ka") <= F.col("na") - overlap + 1) & (F.col("kb") <= F.col("nb") - overlap + 1)
    return outside.join(rest, (F.col("shingle") == F.col("same")) & fits).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def drop_near_duplicates(docs: DataFrame, percent: int = 75, length: int = 5) -> DataFrame:
    """One document of each group stays, with all its columns; so does every text without words.

    Each row counts by itself: of repeated rows one stays, and rows without a
    doc_id, or with that of another text, go only if their own text is a copy.
    """
    docs = distinct_ids(docs)
    gone = find_groups(docs, percent, length).where("not kept").select(F.col("doc_id").alias("_gone")).distinct()
    return own_ids(docs.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti"))

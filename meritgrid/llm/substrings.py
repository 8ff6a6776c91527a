"""Exact substring dedup: every byte of a long string that occurs earlier in the corpus is removed.

Sorting the suffixes of a whole corpus would move each text many times over, so
only the places that can repeat are sorted. Each window of ``length`` bytes is
filed under the smallest hash of the short grams inside it; equal windows are
always filed alike. Neighbouring windows with the same hash form a stretch:

1. a stretch that equals an earlier one as a whole is a repeat;
2. a stretch whose hash no other has is unique;
3. the suffixes of all other stretches, a few in a hundred, are sorted
   (``suffixes``), and windows that equal an earlier one are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritgrid.llm.components import stored
from meritgrid.llm.rolling import RangeHash, mix, slices
from meritgrid.llm.suffixes import equal_suffixes

GRAM = 24
#: Bytes of stretches whose suffixes are sorted at a time.
SORT_BYTES = 1 << 20
_ROW = "doc long, start int, n int"


def _sliding(values: np.ndarray, span: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of each ``span`` neighbours."""
    done = 1
    while done * 2 <= span:
        values, done = pick(values[:-done], values[done:]), done * 2
    return pick(values[: len(values) - (span - done)], values[span - done :]) if span > done else values


def stretches(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut the windows of a buffer of texts into stretches.

    Returns for each its text, first window, number of windows, smallest gram
    hash, hash of all its bytes, and whether it may repeat a part of itself.
    """
    n, span = len(data) - length + 1, length - GRAM + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, bool),)
    ranges = RangeHash(data)
    grams = ranges.windows(GRAM)
    least = _sliding(grams, span, np.minimum)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:n]
    inside = np.arange(n) + length <= bounds[text + 1]
    new = np.ones(n, bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    last = np.minimum(np.append(first[1:], n) - 1, bounds[text[first] + 1] - length)
    # A gram that is the smallest of some window twice: the text may repeat itself there.
    most = _sliding(np.concatenate([np.zeros(span - 1, np.uint64), least, np.zeros(span - 1, np.uint64)]), span, np.maximum)
    chosen = np.flatnonzero(most == grams)
    twice = np.flatnonzero((grams[chosen[1:]] == grams[chosen[:-1]]) & (np.diff(chosen) <= span))
    itself = np.zeros(len(first), bool)
    if len(twice):
        number = np.cumsum(new) - 1
        for edge in (chosen[twice], np.maximum(chosen[twice + 1] - span + 1, 0)):
            itself[number[np.minimum(edge, n - 1)]] = True
    keep = inside[first]
    first, last, itself = first[keep], last[keep], itself[keep]
    return text[first], first - bounds[text[first]], last - first + 1, least[first], ranges.ranges(first, last + length), itself


def _columns(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray] | None:
    """All rows of a partition, by column."""
    table = [b for b in batches if b.num_rows]
    return [np.concatenate([b.column(k).to_numpy(zero_copy_only=False) for b in table]) for k in range(table[0].num_columns)] if table else None


def _batches(names: list[str], *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    for k in range(0, len(columns[0]), 50_000):
        yield pa.RecordBatch.from_arrays([pa.array(c[k : k + 50_000]) for c in columns], names)


def _identified(docs: DataFrame) -> DataFrame:
    return docs.where("text is not null").select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"), F.col("text").cast("binary").alias("text"))


def _packed(texts: DataFrame) -> DataFrame:
    """The texts compressed, for a shuffle."""

    def packed(batches):
        codec = pa.Codec("zstd")
        for batch in batches:
            blobs = [codec.compress(t.as_buffer(), asbytes=True) if len(t.as_buffer()) else b"" for t in batch.column(1)]
            sizes = [len(t.as_buffer()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(blobs, pa.binary())], ["doc", "size", "packed"])

    return texts.mapInArrow(packed, "doc long, size long, packed binary")


def _unpacked(batch: pa.RecordBatch) -> Iterator[bytes]:
    codec = pa.Codec("zstd")
    for size, blob in zip(batch.column("size").to_pylist(), batch.column("packed")):
        yield codec.decompress(blob.as_buffer(), size, asbytes=True) if size else b""


def _repeats(doc: np.ndarray, start: np.ndarray, n: np.ndarray, parts: pa.ChunkedArray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows in some stretches that equal an earlier window in any of them: document, start and number."""
    order = np.lexsort((start, doc))
    doc, start, n = doc[order], start[order], n[order].astype(np.int64)
    data = np.frombuffer(b"".join(x.as_buffer() for x in parts.take(pa.array(order))), np.uint8)
    size = n + length - 1
    begin = np.cumsum(size) - size
    places = np.arange(n.sum()) + np.repeat(begin - (np.cumsum(n) - n), n)  # every window, in order of document and start
    later = np.sort(np.array([p for same in equal_suffixes(data, places, length) for p in sorted(same)[1:]], np.int64))
    owner = np.searchsorted(begin, later, "right") - 1
    new = np.ones(len(later), bool)
    new[1:] = (np.diff(later) != 1) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    at = owner[first]
    return doc[at], (start[at] + later[first] - begin[at]).astype(np.int32), np.diff(np.append(first, len(later))).astype(np.int32)


def repeated_windows(docs: DataFrame, length: int = 100) -> DataFrame:
    """Runs of windows that occur earlier: doc, start and n; each covers the bytes from start to start + n + length - 1.

    Earlier means a smaller doc_id, or a smaller start in the same document.
    """
    texts = _identified(docs)

    def filed(batches):
        for batch in batches:
            ids, parts = batch.column(0).to_numpy(), []
            for row, data, bounds in slices(batch.column(1), SORT_BYTES // 2):
                text, start, n, least, whole, itself = stretches(data, bounds, length)
                parts.append((ids[row + text], start, n, least, whole, itself))
            doc, start, n, least, whole, itself = map(np.concatenate, zip(*parts))
            # Repeats within the batch are settled here, and travel with their document instead of their hash.
            order = np.lexsort((start, doc, whole))
            again = np.zeros(len(order), bool)
            again[order[1:]] = (whole[order[1:]] == whole[order[:-1]]) & ((doc[order[1:]] != doc[order[:-1]]) | (start[order[1:]] != start[order[:-1]]))
            key = np.where(again, mix(doc.astype(np.uint64)), least)
            kind = np.where(again, 2, itself).astype(np.int8)
            yield from _batches(["key", "whole", "doc", "start", "n", "kind"], key.view(np.int64), whole.view(np.int64), doc, start.astype(np.int32), n.astype(np.int32), kind)

    def compared(batches):
        if (columns := _columns(batches)) is None:
            return
        key, whole, doc, start, n, kind = columns
        order = np.lexsort((start, doc, whole, key, kind == 2))
        key, whole, doc, start, n, kind = (c[order] for c in columns)
        settled, same_key, same = kind == 2, np.zeros(len(key), bool), np.zeros(len(key), bool)
        same_key[1:] = (key[1:] == key[:-1]) & ~settled[1:]
        same[1:] = same_key[1:] & (whole[1:] == whole[:-1]) & ((doc[1:] != doc[:-1]) | (start[1:] != start[:-1]))
        repeat = settled | same
        # Of each hash, the first of every different stretch is still open if there are several, or if it repeats itself.
        rest = np.flatnonzero(~repeat)
        other = np.zeros(len(rest) + 1, bool)
        other[1:-1] = key[rest[1:]] == key[rest[:-1]]
        is_open = np.zeros(len(key), bool)
        is_open[rest] = other[:-1] | other[1:] | (kind[rest] == 1)
        keep = repeat | is_open
        yield from _batches(["doc", "start", "n", "key", "open"], doc[keep], start[keep], n[keep], key[keep], is_open[keep])

    rows = texts.mapInArrow(filed, "key long, whole long, doc long, start int, n int, kind byte")
    found = stored(rows.repartition("key").mapInArrow(compared, f"{_ROW}, key long, open boolean"), "stretches")

    def cut(batches):
        for batch in batches:
            keys, docs_, starts, ns, parts = [], [], [], [], []
            for doc, spots, text in zip(batch.column("doc").to_pylist(), batch.column("spots").to_pylist(), _unpacked(batch)):
                for s in spots:
                    keys.append(s["key"]), docs_.append(doc), starts.append(s["start"]), ns.append(s["n"])
                    parts.append(text[s["start"] : s["start"] + s["n"] + length - 1])
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(docs_, pa.int64()), pa.array(starts, pa.int32()), pa.array(ns, pa.int32()), pa.array(parts, pa.binary())], ["key", "doc", "start", "n", "bytes"])

    def sorted_out(batches):
        table = [b for b in batches if b.num_rows]
        if not table:
            return
        rows = pa.Table.from_batches(table).sort_by([("key", "ascending"), ("doc", "ascending"), ("start", "ascending")]).combine_chunks()
        key, doc, start, n = (rows[c].to_numpy() for c in ("key", "doc", "start", "n"))
        once = np.ones(len(key), bool)  # rows that repeat a document give each of its stretches again
        once[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1]) | (start[1:] != start[:-1])
        filled = np.cumsum(n.astype(np.int64) + length - 1) // SORT_BYTES
        edges, last = [0], 0
        for k in np.flatnonzero(key[1:] != key[:-1]) + 1:  # all stretches of a hash are sorted together
            if filled[k - 1] > last:
                edges.append(int(k))
                last = filled[k - 1]
        for a, b in zip(edges, [*edges[1:], len(key)]):
            own = a + np.flatnonzero(once[a:b])
            yield from _batches(["doc", "start", "n"], *_repeats(doc[own], start[own], n[own], rows["bytes"].take(pa.array(own)), length))

    spots = found.where("open").groupBy("doc").agg(F.collect_set(F.struct("start", "n", "key")).alias("spots"))
    parts = _packed(texts).join(spots, "doc").mapInArrow(cut, f"key long, {_ROW}, bytes binary")
    return found.where("not open").select("doc", "start", "n").union(parts.repartition("key").mapInArrow(sorted_out, _ROW))


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte inside a string of ``length`` bytes that starts earlier too.

    ``docs`` has an integer doc_id and a text, which is treated as UTF-8. Returns
    doc_id, spans (start and end of each removed run, in bytes) and kept (the
    remaining bytes) of the documents that lose something; all others, null and
    short texts among them, stay as they are. A doc_id should name one text:
    rows that repeat both count once. Documents without an id count as one that
    comes before all others.
    """

    def removed(batches):
        for batch in batches:
            spans, kept = [], []
            for runs, text in zip(batch.column("runs").to_pylist(), _unpacked(batch)):
                merged, pieces, reach = [], [], 0
                for start, end in sorted((r["start"], min(r["start"] + r["n"] + length - 1, len(text))) for r in runs):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(end, merged[-1][1])
                    else:
                        merged.append([start, end])
                for start, end in merged:
                    pieces.append(text[reach:start])
                    reach = end
                spans.append([{"start": a, "end": b} for a, b in merged])
                kept.append(b"".join(pieces) + text[reach:])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())], ["doc", "spans", "kept"]
            )

    runs = repeated_windows(docs, length).groupBy("doc").agg(F.collect_set(F.struct("start", "n")).alias("runs"))
    cut = _packed(_identified(docs)).join(runs, "doc").mapInArrow(removed, "doc long, spans array<struct<start: long, end: long>>, kept binary")
    return cut.dropDuplicates(["doc"]).select(F.nullif("doc", F.lit(-(1 << 63))).cast(docs.schema["doc_id"].dataType).alias("doc_id"), "spans", "kept")

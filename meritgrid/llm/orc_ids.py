"""Token ids in ORC files: run-length encoded integers, row indexes and Bloom filters on the document id.

ORC stores a list of integers as run-length encoded streams, cut into stripes
that separate tasks read. Files and rows run in order of doc_id, so the minimum
and maximum kept for each file, stripe and row group, and the Bloom filters,
let a lookup by doc_id skip nearly everything.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meritgrid.llm.tokens import codec

#: Words whose ids each worker keeps while it writes; about 200 bytes each.
KEEP_PIECES = 1_200_000


def write_token_ids(docs: DataFrame, path: str, vocabulary: str, end_id: int, stripe_bytes: int = 64 << 20) -> None:
    """Encode every document's whole text, append ``end_id``, and write doc_id, n_ids and ids under ``path``.

    Replaces what an earlier call wrote there. A null text has the end id only;
    rows that repeat a doc_id are written each; rows without one come first.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def ids(batches):
        own, last = codec(vocabulary, KEEP_PIECES), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
                each = [own.encode_bytes(t or "") + last for t in part.column(1).to_pylist()]
                sizes = np.array([len(x) // 4 for x in each], np.int32)
                lists = pa.ListArray.from_arrays(pa.array(np.append(np.int32(0), sizes.cumsum(dtype=np.int32))), pa.array(np.frombuffer(b"".join(each), "<i4")))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes), lists], ["doc_id", "n_ids", "ids"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (
        ordered.mapInArrow(ids, f"doc_id {kind}, n_ids int, ids array<int>")
        .write.mode("overwrite")
        .options(**{"compression": "zstd", "orc.stripe.size": stripe_bytes, "orc.row.index.stride": 1000, "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": 0.01})
        .orc(path)
    )


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """The written rows: doc_id, n_ids, ids, and the file that holds them. A filter on doc_id reads only what can match."""
    return spark.read.orc(path).select("doc_id", "n_ids", "ids", F.col("_metadata.file_name").alias("file"))


def token_positions(written: DataFrame) -> DataFrame:
    """Where each document lies in the running sequence of all ids.

    Returns doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (of its ids as little-endian unsigned 32-bit integers). Running
    sums stay within a file; only one total for each file, from n_ids, is summed across files.
    """
    kind = written.schema["doc_id"].dataType.simpleString()

    def digests(batches):
        for batch in batches:
            lists = batch.column(1)
            values, ends = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False), lists.offsets.to_numpy()
            crc = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(np.diff(ends).astype(np.int64)), pa.array(crc, pa.int64())], ["doc_id", "file", "n_tokens", "ids_crc32"])

    sizes = written.select("doc_id", "ids", "file").mapInArrow(digests, f"doc_id {kind}, file string, n_tokens long, ids_crc32 long")
    files = written.groupBy("file").agg(F.sum("n_ids").alias("total"), F.min("doc_id").alias("first"))
    before = Window.orderBy(F.col("first").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("file").orderBy(F.col("doc_id").asc_nulls_first(), "ids_crc32", "n_tokens").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("offset") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    return sizes.join(files, "file").select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")

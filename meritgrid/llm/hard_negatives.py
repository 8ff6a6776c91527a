"""Hard negatives for contrastive training: vectors of another label that score almost as high as a positive.

The anchors are a stated part of the rows and are compared with all rows. Rows are
dealt into shards and anchors into blocks of bounded size; each pair of them is one
small task, which builds a cover tree over its shard and searches it for every
anchor of its block. Only the few best of each task meet again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meritgrid.llm.components import stored
from meritgrid.llm.cover_tree import CoverTree

_WANTED = "array<struct<positive_id:long,positive_score:long>>"


def _matrix(vectors: pa.ChunkedArray, scale: float, width: int) -> np.ndarray:
    """The vectors as whole numbers, one in each row; short ones end in zeros."""
    lists = vectors.combine_chunks()
    values = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    out[np.repeat(np.arange(len(lists)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


def _width(*tables: pa.Table) -> int:
    return max(int(np.diff(t["embedding"].combine_chunks().offsets.to_numpy()).max(initial=0)) for t in tables)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label and embedding of the rows that take part: without nulls, and with finite numbers only.

    Of rows that share a vec_id, the one with the smallest label and vector counts.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding")
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("r")).select("vec_id", "r.label", "r.embedding")


def _search(rows: DataFrame, anchors: DataFrame, sizes: tuple[int, int], scale: float, task, schema: str) -> DataFrame:
    """Run ``task(tree, ids, labels, anchor)`` for every anchor on the tree of every shard; it yields the rows of ``schema``."""
    shards, blocks = sizes
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.select("*", deal(shards).alias("shard"), every(blocks).alias("block"))
    right = anchors.select("*", deal(blocks).alias("block"), every(shards).alias("shard"))
    names = [c.split(" ")[0] for c in schema.split(", ")]

    def tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if shard.num_rows and block.num_rows:
            width = _width(shard, block)
            tree = CoverTree(_matrix(shard["embedding"], scale, width))
            ids, labels = shard["vec_id"].to_numpy(), shard["label"].to_numpy()
            queries = _matrix(block["embedding"], scale, width)
            for query, anchor in zip(queries, block.drop_columns("embedding").to_pylist()):
                found.extend(task(tree, ids, labels, query, anchor))
        columns = list(zip(*found)) or [()] * len(names)
        return pa.table([pa.array(map(int, c), pa.int64()) for c in columns], names=names)

    return left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(tile, schema)


def _first(df: DataFrame, keys: list[str], score: str, key: str, n: int) -> DataFrame:
    """The first ``n`` rows of each group by falling score, ties by smaller key, numbered from 1 as rank."""
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), key)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: float = 256.0,
    shard_rows: int = 4096,
    block_rows: int = 2048,
) -> DataFrame:
    """Hard negatives of the anchors among ``vectors`` (vec_id, label, embedding).

    A component x counts as floor(``scale`` * x), so scores (inner products) are whole
    numbers, exact up to 2**53. An anchor's positives are its first ``positives``
    other rows of the same label; for each, the first ``negatives`` rows of other
    labels that score from ``least_percent`` percent of it up to all of it are
    returned. Higher scores come first, ties by smaller vec_id. ``is_anchor`` is a
    condition on vec_id and label.

    ``usable_vectors`` says which rows take part; short vectors count as ending in
    zeros. Anchors without positives or negatives have no rows. Returns anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score.
    """
    rows = stored(usable_vectors(vectors), "vectors")
    anchors = rows.where(is_anchor)
    sizes = -(-rows.count() // shard_rows) or 1, -(-anchors.count() // block_rows) or 1

    def same(tree, ids, labels, query, anchor):
        allowed = (labels == anchor["label"]) & (ids != anchor["vec_id"])
        for score, other in tree.search(query, ids, allowed, positives):
            yield anchor["vec_id"], other, score

    near = _search(rows, anchors, sizes, scale, same, "anchor_id long, positive_id long, positive_score long")
    near = _first(near, ["anchor_id"], "positive_score", "positive_id", positives)
    wanted = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).cast(_WANTED).alias("wanted"))

    def others(tree, ids, labels, query, anchor):
        allowed = labels != anchor["label"]
        for p in anchor["wanted"]:
            high = p["positive_score"]
            for score, other in tree.search(query, ids, allowed, negatives, -(-least_percent * high // 100), high):
                yield anchor["vec_id"], p["positive_id"], other, high, score

    pairs = _search(rows, stored(anchors.join(wanted, "vec_id"), "anchors"), sizes, scale, others, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    best = _first(pairs, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

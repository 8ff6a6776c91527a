"""Rows that can be told apart, whatever their doc_id.

Crawled tables have rows without an id, different texts under one id, and rows that
are repeated as a whole. Operators that join verdicts back by doc_id would then cut
or drop the wrong text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritgrid.llm.components import stored

_OWN = "_own_doc_id"


def distinct_ids(docs: DataFrame) -> DataFrame:
    """``docs`` as it is if every row has a doc_id of its own; else with numbers as ids, in order of the old ones.

    The numbered table is stored, so that every later read sees the same numbers.
    """
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs
    order = docs.withColumn(_OWN, F.col("doc_id")).repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    return stored(order.withColumn("doc_id", F.monotonically_increasing_id()), "numbered")


def own_ids(result: DataFrame) -> DataFrame:
    """``result`` with the doc_ids that ``distinct_ids`` replaced, each in its old place."""
    if _OWN not in result.columns:
        return result
    return result.select(*(F.col(_OWN).alias(c) if c == "doc_id" else F.col(c) for c in result.columns if c != _OWN))

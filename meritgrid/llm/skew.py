"""Joins on keys of which a few hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritgrid.llm.components import stored

#: Keys that are split. Any other key then holds less than a thousandth of all rows.
SPLIT = 1000
#: Parts that each of them is split into.
PARTS = 32


def most_common(counts: DataFrame, keys: list[str]) -> DataFrame:
    """The ``SPLIT`` keys with the highest ``held`` in ``counts`` (one row for each key), stored so that every join sees the same."""
    return stored(counts.orderBy(F.desc("held"), *keys).select(*keys).limit(SPLIT), "common")


def split_join(rows: DataFrame, table: DataFrame, keys: list[str], common: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``table``; rows of a key in ``common`` are dealt over several tasks, which all get its rows of ``table``.

    The result is that of ``rows.join(table, keys, how)`` for an inner or left join.
    """
    marks = F.broadcast(common.withColumn("_common", F.lit(True)))

    def in_parts(side: DataFrame, part: Column) -> DataFrame:
        return side.join(marks, keys, "left").select(*side.columns, part.alias("_part"))

    dealt = F.when(F.col("_common"), F.pmod(F.xxhash64(*rows.columns), F.lit(PARTS)).cast("int")).otherwise(0)
    copies = F.explode(F.when(F.col("_common"), F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0))))
    return in_parts(rows, dealt).join(in_parts(table, copies), [*keys, "_part"], how).drop("_part")

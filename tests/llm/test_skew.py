"""Joins that split common keys give the rows of a plain join."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from meritgrid.llm import skew


@pytest.mark.parametrize("how", ["inner", "left"])
def test_split_join_equals_plain_join(spark, monkeypatch, how):
    monkeypatch.setattr(skew, "SPLIT", 3)
    key = F.when(F.col("n") % 3 == 0, 0).when(F.col("n") % 50 == 1, None).otherwise(F.col("n") % 40)
    rows = spark.range(2000).toDF("n").select("n", key.alias("k"), (F.col("n") % 2).alias("j"))
    table = spark.createDataFrame([(k, j, f"{k}/{j}/{x}") for k in range(0, 40, 2) for j in (0, 1) for x in range(1 + k % 4)] + [(None, 0, "none")], "k int, j long, value string")
    common = skew.most_common(rows.groupBy("k", "j").agg(F.count("*").alias("held")), ["k", "j"])
    assert common.count() == 3 and {r["k"] for r in common.collect()} >= {0}
    found = skew.split_join(rows, table, ["k", "j"], common, how)
    plain = rows.join(table, ["k", "j"], how)
    assert found.columns == plain.columns
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, plain.collect()))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "k int, held long")
    assert skew.split_join(empty, empty.withColumnRenamed("held", "x"), ["k"], skew.most_common(empty, ["k"])).count() == 0

"""Hard-negative mining against plain sorting of all products. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from meritgrid.llm.cover_tree import CoverTree
from meritgrid.llm.hard_negatives import mine

SCHEMA = "vec_id long, label int, embedding array<float>"


def clusters(seed: int, n: int, width: int) -> np.ndarray:
    """Whole numbers around a few centres, with copies, shorter vectors and zeros among them."""
    draw = np.random.default_rng(seed)
    points = np.rint(draw.normal(0, 60, (6, width))[draw.integers(0, 6, n)] + draw.normal(0, draw.choice([1, 40]), (n, width)))
    points[: n // 5] = points[0]
    points[n // 5 : n // 4] *= 0.25
    points[-3:] = 0
    return np.floor(points)


@pytest.mark.parametrize("seed", range(6))
def test_the_tree_finds_what_sorting_finds(seed):
    points = clusters(seed, 900, 12)
    tree, draw = CoverTree(points, leaf=1 + 8 * (seed % 3)), np.random.default_rng(seed)
    assert sorted(tree.order.tolist()) == list(range(900))
    keys, allowed = draw.permutation(900), draw.random(900) < 0.7
    for query in [*points[::90], np.zeros(12), -points[1]]:
        products = points @ query
        for low, high in ((-np.inf, np.inf), (0, float(np.median(products))), (products.max() + 1, np.inf)):
            fits = np.flatnonzero(allowed & (products >= low) & (products <= high))
            best = fits[np.lexsort((keys[fits], -products[fits]))][:7]
            assert tree.search(query, keys, allowed, 7, low, high) == [(products[i], keys[i]) for i in best]


def plain(rows, anchors):
    """The same negatives by sorting all products of each anchor."""
    ids, labels, points = (np.array(x) for x in zip(*rows))
    for a in np.flatnonzero(np.isin(ids, anchors)):
        products = points @ points[a]
        order = np.lexsort((ids, -products))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 80 * products[p] <= 100 * products[i] <= 100 * products[p]]
            yield from ((ids[a], ids[p], k + 1, i_, products[p], s) for k, (i_, s) in enumerate((ids[i], products[i]) for i in fits[:5]))


def test_equals_sorting_all_products(spark):
    points = clusters(9, 400, 8)
    rows = [(3 * k, int(k * k % 4), (p / 256).tolist()) for k, p in enumerate(points)]
    found = mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 30 == 0, shard_rows=90, block_rows=15).collect()
    expected = {tuple(map(int, r)) for r in plain([(i, l, np.array(p) * 256) for i, l, p in rows], range(0, 1200, 30))}
    assert len(found) == len(expected) > 100
    assert {tuple(r) for r in found} == expected


def test_odd_rows(spark):
    rows = [(0, 1, [1.0, 0.5]), (1, 1, [1.0]), (2, 2, [0.875, 0.0]), (2, 2, [0.875, 0.0]), (3, None, [1.0, 1.0]), (4, 2, None), (5, 2, [1.0, None]), (None, 2, [1.0, 0.0]), (6, 2, [float("nan"), 1.0]), (7, 2, [float("inf"), 1.0]), (8, 2, [])]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'other' AS shard", "'other' AS rank", "0 AS block")
    assert [tuple(r) for r in mine(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 57344)]
    assert mine(df, F.lit(False)).isEmpty() and mine(df.limit(0), F.lit(True)).isEmpty()

"""Sketch-based jobs against exact answers computed by DuckDB over the same files.

The load-duration quantiles must land within 1% of the country's hour count
of the exact quantile rank; the meter counts must be within 5% of the exact
distinct count for at least 95% of (country, period) rows.
"""

from __future__ import annotations

import bisect
import os
from collections import defaultdict

import pytest

from meritgrid.plans import jobs, reference_sql
from tests.test_reference_sql import _duck

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_duration_quantiles_rank_error(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    hourly = defaultdict(list)
    for country, _ts, mwh in _duck(root, reference_sql.HOURLY_NATIONAL_DEMAND):
        hourly[country].append(mwh)
    for values in hourly.values():
        values.sort()
    rows = jobs.load_duration_quantiles(spark, root).collect()
    assert {r["country"] for r in rows} == set(hourly)
    per_country = defaultdict(set)
    for r in rows:
        per_country[r["country"]].add(r["q"])
        values = hourly[r["country"]]
        n = len(values)
        # Ranks (1-based) the returned value occupies in the sorted hours. The
        # two engines add an hour's readings in different orders, so values
        # match to a relative 1e-9.
        v = r["demand_mwh"]
        eps = 1e-9 * max(1.0, abs(v))
        lo = bisect.bisect_left(values, v - eps) + 1
        hi = bisect.bisect_right(values, v + eps)
        assert hi >= lo, f"{r} is not one of the country's hourly values"
        target = r["q"] * n
        slack = 0.01 * n + 1
        assert lo - slack <= target <= hi + slack, (r, lo, hi, n)
    for qs in per_country.values():
        assert sorted(qs) == [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_meter_count_error(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    exact = {(c, p): m for c, p, m in _duck(root, reference_sql.DISTINCT_METERS)}
    rows = jobs.approx_meter_count(spark, root).collect()
    got = {(r["country"], r["period"]): r["meters"] for r in rows}
    assert len(got) == len(rows)
    assert set(got) == set(exact)
    close = sum(1 for k, m in exact.items() if abs(got[k] - m) <= 0.05 * m)
    assert close >= 0.95 * len(exact)

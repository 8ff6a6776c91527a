"""Table-level laws of the line-limit sensitivity report.

Trading over lines can only lower the cost of meeting demand, so the saving
is never negative, is zero when no line capacity is allowed, and the
isolated cost is exactly the merit-order system cost of the scenario.
"""

from __future__ import annotations

import math
import os

import pytest

from meritgrid.plans import jobs

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_line_limit_sensitivity_laws(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = jobs.line_limit_sensitivity(spark, root).collect()
    system = {r["scenario"]: r["total_cost"] for r in jobs.system_cost(spark, root).collect()}
    assert sorted(r["scenario"] for r in rows) == sorted(system)
    for r in rows:
        scale = max(1.0, abs(r["isolated_cost"]))
        assert math.isclose(r["isolated_cost"], system[r["scenario"]], rel_tol=1e-9)
        assert r["saving"] >= -1e-9 * scale
        assert r["trade_cost"] <= r["isolated_cost"] + 1e-9 * scale
        if r["line_limit_mwh"] == 0:
            assert r["saving"] == 0.0
        else:
            assert math.isclose(r["saving"], r["isolated_cost"] - r["trade_cost"], rel_tol=1e-6, abs_tol=1e-6 * scale)

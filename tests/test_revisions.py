"""Deliveries revise published demand month by month."""

from __future__ import annotations

from datetime import date
from pathlib import Path

from meritgrid.streaming.revisions import RevisedDemand

READINGS = "reading_id long, country string, period int, mwh double"


def files(root, period: int) -> set[tuple[str, int]]:
    return {(p.name, p.stat().st_mtime_ns) for p in Path(root, "monthly", f"period={period}").glob("part-*")}


def test_only_changed_months_are_rewritten(spark, tmp_path):
    store = RevisedDemand(spark, str(tmp_path))
    assert store.current().isEmpty() and store.revisions().isEmpty()
    store.apply(spark.createDataFrame([(1, "XA", 1, 5.0), (1, "XA", 1, 5.0), (2, "XB", 1, 1.0), (3, "XA", 2, 7.0)], READINGS), date(2023, 2, 1))
    january, february = files(tmp_path, 1), files(tmp_path, 2)
    late = spark.createDataFrame([(4, "XA", 1, 10.0), (5, "XA", 3, 0.0)], READINGS)
    store.apply(late, date(2023, 3, 1))
    assert files(tmp_path, 2) == february and files(tmp_path, 1) != january
    demand = {("XA", 1, 15.0), ("XB", 1, 1.0), ("XA", 2, 7.0), ("XA", 3, 0.0)}
    log = {
        (date(2023, 2, 1), "XA", 1, 1, None, 5.0), (date(2023, 2, 1), "XB", 1, 1, None, 1.0), (date(2023, 2, 1), "XA", 2, 1, None, 7.0),
        (date(2023, 3, 1), "XA", 1, 1, 5.0, 15.0), (date(2023, 3, 1), "XA", 3, 1, None, 0.0),
    }
    assert {tuple(r) for r in store.current().collect()} == demand
    assert {tuple(r) for r in store.revisions().collect()} == log
    # A delivery that is repeated after a failure changes nothing.
    store.apply(late, date(2023, 3, 1))
    store.apply(late.limit(0), date(2023, 4, 1))
    assert {tuple(r) for r in store.current().collect()} == demand
    assert {tuple(r) for r in store.revisions().collect()} == log

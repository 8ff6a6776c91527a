"""Dispatch over weeks and other periods, on hand-worked rows."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from meritgrid.operators import periods, reports


def at(*when: int) -> datetime:
    return datetime(*when, tzinfo=timezone.utc)


def seconds(df, *names):
    return {tuple(r) for r in df.select(*(F.unix_seconds(n) if n in ("start", "end") else n for n in names)).collect()}


@pytest.fixture(scope="module")
def hours(spark):
    rows = [("XA", at(2023, 1, 1, 23), 5.0), ("XA", at(2023, 1, 2), 7.0), ("XA", at(2023, 1, 8, 23), 1.0), ("XB", at(2023, 1, 9), 2.0)]
    return spark.createDataFrame(rows, "country string, ts timestamp, mwh double")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_weeks_begin_on_monday_utc(spark, hours, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        weeks = periods.calendar_weeks(hours)
        starts = [int(at(2022, 12, 26).timestamp()) + k * periods.WEEK for k in range(3)]
        assert seconds(weeks, "start", "end") == {(s, s + periods.WEEK) for s in starts}
        assert seconds(periods.total_in_periods(hours, "mwh", weeks), "country", "start", "mwh") == {("XA", starts[0], 5.0), ("XA", starts[1], 8.0), ("XB", starts[2], 2.0)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_months_spread_over_their_hours(spark):
    monthly = spark.createDataFrame([("XA", 1, 744.0), ("XA", 2, 2 * 672.0), ("XA", 12, 3 * 744.0)], "country string, period int, generation_mwh double")
    chosen = [(at(2023, 1, 30), at(2023, 2, 6)), (at(2022, 12, 31, 12), at(2023, 1, 1, 6)), (at(2023, 2, 10), at(2023, 2, 10, 1))]
    frame = spark.createDataFrame(chosen, "start timestamp, end timestamp")
    found = {k: v for k, v in seconds(periods.spread_months(monthly, "generation_mwh", frame), "start", "generation_mwh")}
    assert found == pytest.approx({int(a.timestamp()): v for (a, _), v in zip(chosen, [48 + 2 * 120, 3 * 12 + 6, 2])})


def test_dispatch_uses_the_true_length_of_a_period(spark):
    chosen = spark.createDataFrame([(at(2023, 1, 1), at(2023, 1, 1, 10)), (at(2023, 1, 1, 10), at(2023, 1, 1, 12))], "start timestamp, end timestamp")
    countries = spark.createDataFrame([("XA",), ("XB",)], "country string")
    demand = spark.createDataFrame([("XA", at(2023, 1, 1, 3), 25.0), ("XA", at(2023, 1, 1, 11), 25.0)], "country string, ts timestamp, demand_mwh double")
    output = spark.createDataFrame([("XA", at(2023, 1, 1, 3), 5.0), ("XB", at(2023, 1, 1, 3), 5.0)], "country string, ts timestamp, renewable_mwh double")
    hydro = spark.createDataFrame([("XA", 1, 0.0)], "country string, period int, generation_mwh double")
    net = periods.net_demand_in_periods(demand, output, hydro, countries, chosen)
    capacity = spark.createDataFrame([(c, f, mw) for c in ("XA", "XB") for f, mw in (("Gas", 1.0), ("Coa", 0.5), ("imports", 1e8))], "country string, fuel string, capacity_mw double")
    costs = spark.createDataFrame([("s", "Gas", 10.0), ("s", "Coa", 20.0), ("s", "imports", 1e6)], "scenario string, fuel string, cost_per_mwh double")
    report = periods.period_report(periods.dispatch_periods(net, capacity, costs)).drop("scenario", "start")
    assert sorted(tuple(r) for r in report.collect()) == [("XA", 25.0, 20.0, 5.0, 200.0), ("XA", 25.0, 25.0, 22.0, 40.0), ("XB", 0.0, -5.0, 0.0, 0.0), ("XB", 0.0, 0.0, 0.0, 0.0)]


def test_emissions_by_level_adds_up(spark):
    report = spark.createDataFrame([("s", "XA", "Coa", 1.0, 10.0), ("s", "XA", "Gas", 2.0, 4.0), ("s", "xa", "Gas", 4.0, 8.0), ("s", "XB", "Gas", 8.0, 16.0)], "scenario string, country string, fuel string, mwh double, kg_co2 double")
    codes = spark.createDataFrame([("XA", "NA"), ("XB", None)], "country string, continent string")
    found = {tuple(r)[1:] for r in reports.emissions_by_level(report, codes).collect()}
    assert found == {
        ("world", "all", 15.0, 38.0), ("continent", "NA", 3.0, 14.0), ("continent", "none", 12.0, 24.0), ("country", "XA", 3.0, 14.0),
        ("country", "xa", 4.0, 8.0), ("country", "XB", 8.0, 16.0), ("fuel", "Coa", 1.0, 10.0), ("fuel", "Gas", 14.0, 28.0),
    }

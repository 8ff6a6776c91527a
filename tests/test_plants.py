"""Dispatch of single generators, shortages by random outages and reading forecasts, against plain restatements on made-up rows."""

from __future__ import annotations

import itertools
import math
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from meritgrid.operators.capacity import plant_sheet
from meritgrid.operators.forecast import forecast_readings
from meritgrid.operators.plants import dispatch_plants, plant_costs
from meritgrid.operators.readings import valid_load_readings
from meritgrid.operators.reliability import loss_of_load
from meritgrid.plans import jobs


def test_sheet_takes_one_untagged_heat_rate(spark):
    rows = []
    for name, rates in {"XA_Gas_1": [(8.0, None), (8.0, None), (9.0, "Low Hydro Year")], "XA_Gas_2": [(8.0, None), (9.0, None)], "XA-QA_Coa_3": [(None, None)], "XA_Sol_4": [(8.0, None)], "XB_Coa_5": []}.items():
        rows += [("Generator", name, "Max Capacity", 10.0, None), ("Generator", name, "Units", 2.0, None), ("Generator", name, "Units", 9.0, "Exclude CSP")]
        rows += [("Generator", name, "Heat Rate", rate, tag) for rate, tag in rates]
    sheet = plant_sheet(spark.createDataFrame(rows, "child_class string, child_object string, property string, value double, scenario string"))
    assert {tuple(r) for r in sheet.collect()} == {
        ("XA_Gas_1", "XA", "Gas", 20.0, 8.0), ("XA_Gas_2", "XA", "Gas", 20.0, None), ("XA-QA_Coa_3", "XA", "Coa", 20.0, None), ("XB_Coa_5", "XB", "Coa", 20.0, None),
    }


def test_cost_falls_back_to_the_fuel_sheet(spark):
    plants = [("a", "XA", "Gas", 1.0, 8.0), ("b", "XA", "Gas", 1.0, None), ("c", "XB", "Gas", 1.0, 8.0), ("d", "XA", "Gas", 0.0, 8.0), ("e", "XA", "Gas", None, 8.0), ("f", "XA", "Odd", 1.0, 8.0), ("g", "XA", None, 1.0, 8.0)]
    plants = spark.createDataFrame(plants, "asset string, country string, fuel string, capacity_mw double, heat_rate double")
    params = spark.createDataFrame([("Gas", 50.0, 400.0)], "fuel string, price_per_mwh double, kg_co2_per_mwh double")
    prices = spark.createDataFrame([("XA", "Gas", 3.0), ("XB", "Gas", None)], "country string, fuel string, price double")
    scenarios = spark.createDataFrame([("s", 0.0), ("t", 50.0)], "scenario string, carbon_per_tonne double")
    found = {(r["scenario"], r["asset"]): r["cost_per_mwh"] for r in plant_costs(plants, params, prices, scenarios).collect()}
    assert found == {("s", "a"): 24.0, ("s", "b"): 50.0, ("s", "c"): 50.0, ("t", "a"): 44.0, ("t", "b"): 70.0, ("t", "c"): 70.0}


def test_generators_run_in_order_of_cost(spark):
    rng = random.Random(5)
    offers = [(s, f"{c}_{k:02}", c, "Gas", rng.choice([1.0, 2.5, 40.0]), rng.choice([5.0, 5.0000001, 5.2, 7.0, 30.0, 30.4])) for s in "st" for c in ("XA", "XB") for k in range(25)]
    net = {(c, p): rng.uniform(-50_000, 400_000) for c in ("XA", "XB") for p in range(1, 13)}
    expected = {}
    for (scenario, country), own in itertools.groupby(offers, key=lambda o: (o[0], o[2])):
        own = sorted(own, key=lambda o: (round(o[5], 6), o[1]))
        for period in range(1, 13):
            left = max(0.0, net[country, period])
            for o in own:
                mwh = min(left, o[4] * 730)
                left -= mwh
                expected[scenario, o[1]] = expected.get((scenario, o[1]), 0.0) + mwh
    frame = spark.createDataFrame(offers, "scenario string, asset string, country string, fuel string, capacity_mw double, cost_per_mwh double")
    needs = spark.createDataFrame([(*k, v) for k, v in net.items()], "country string, period int, net_mwh double")
    found = dispatch_plants(frame, needs).collect()
    assert {(r["scenario"], r["asset"]): r["mwh"] for r in found} == pytest.approx(expected, abs=1e-3)
    cost = {(o[0], o[1]): (o[4], o[5]) for o in offers}
    for r in found:
        capacity, price = cost[r["scenario"], r["asset"]]
        assert r["cost"] == pytest.approx(r["mwh"] * price) and r["capacity_factor"] == pytest.approx(r["mwh"] / capacity / 8760)


@pytest.mark.parametrize("outage", [0.05, 0.4])
def test_shortage_equals_the_sum_over_all_outages(spark, outage):
    rng = random.Random(7)
    plants = {"XA": [rng.uniform(5, 60) for _ in range(9)], "XB": [900.0] + [rng.choice([3.3, 4.1]) for _ in range(10)], "XC": [5.0], "XD": [7.0, 7.0]}
    demand = {"XA": [rng.uniform(100, 260) for _ in range(300)], "XB": [rng.uniform(10, 50) for _ in range(300)], "XD": [0.0, -3.0], "XE": [1.0]}
    start = datetime(2023, 1, 1, tzinfo=timezone.utc)
    own = spark.createDataFrame([(c, x) for c, xs in plants.items() for x in xs] + [("XA", None), ("XA", 0.0)], "country string, capacity_mw double")
    hours = spark.createDataFrame([(c, start + timedelta(hours=h), x) for c, xs in demand.items() for h, x in enumerate(xs)], "country string, ts timestamp, demand_mwh double")
    found = {r["country"]: tuple(r)[1:] for r in loss_of_load(own, hours, outage).collect()}
    assert set(found) == {"XA", "XB", "XD"} and found["XD"] == (2, 0.0, 0.0)
    for country in ("XA", "XB"):
        lost = short = 0.0
        for on in itertools.product((0, 1), repeat=len(plants[country])):
            running = sum(x for x, up in zip(plants[country], on) if up)
            chance = math.prod(1 - outage if up else outage for up in on)
            lost += chance * sum(d > running for d in demand[country])
            short += chance * sum(max(0.0, d - running) for d in demand[country])
        assert found[country] == (300, pytest.approx(lost, rel=0.01, abs=0.2), pytest.approx(short, rel=0.005))


def test_many_equal_generators(spark):
    """With very many generators the available capacity is close to its mean."""
    own = spark.range(200_000).selectExpr("'XA' AS country", "0.001D AS capacity_mw")
    hours = spark.range(1000).selectExpr("'XA' AS country", "150D + id / 10 AS demand_mwh")
    (row,) = loss_of_load(own, hours).collect()
    assert row["loss_hours"] == pytest.approx(600, abs=2) and row["short_mwh"] == pytest.approx(sum(150 + k / 10 - 190 for k in range(400, 1000)), rel=0.005)


def test_forecast_follows_cycles_and_ignores_later_values(spark):
    rng = random.Random(3)
    start, since = datetime(2023, 1, 1, tzinfo=timezone.utc), datetime(2023, 12, 1, tzinfo=timezone.utc)
    rows = []
    for k in range(6000):
        ts = start + timedelta(hours=rng.randrange(8760))
        node, level = rng.choice([("NA-XA", 100.0), ("NA.XA", 100.0), ("NA-xa", 5.0)])
        cycle = math.exp(0.3 * math.sin(2 * math.pi * ts.hour / 24) + 0.2 * math.cos(2 * math.pi * ts.timetuple().tm_yday / 365))
        rows.append((k, node, ts, level * cycle * rng.uniform(0.95, 1.05)))
    rows += [(9001, "NA-XZ", start, 0.0), (9002, "NA-XZ", since, 3.0), (9003, "NA-XY", since, 3.0), (9004, "NA-XX", since - timedelta(seconds=1), 8.0)]
    schema = "reading_id long, node string, ts timestamp, mwh double"
    forecast = lambda own: {r["reading_id"]: (r["mwh"], r["forecast_mwh"]) for r in forecast_readings(spark.createDataFrame(own, schema), since).collect()}
    found = forecast(rows)
    assert set(found) == {r[0] for r in rows if r[2] >= since}
    assert found.pop(9002) == (3.0, 0.0) and found.pop(9003) == (3.0, None)
    errors = sorted(abs(a - b) / a for a, b in found.values())
    assert errors[len(errors) // 2] < 0.04 and errors[-1] < 0.12
    changed = forecast([(*r[:3], r[3] * 7 if r[2] >= since else r[3]) for r in rows])
    assert all(changed[k][1] == pytest.approx(v[1]) for k, v in found.items())


def test_forecast_of_empty_tables(spark):
    empty = spark.createDataFrame([], "reading_id long, node string, ts timestamp, mwh double")
    assert forecast_readings(empty, datetime(2023, 12, 1, tzinfo=timezone.utc)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_beats_the_median_of_the_node(spark, data_dir, folder):
    found = jobs.load_forecast(spark, f"{data_dir}/{folder}").toPandas()
    known = valid_load_readings(spark.read.parquet(f"{data_dir}/{folder}/load_readings.parquet")).where("ts < timestamp'2023-12-01 00:00:00+00:00'")
    plain = known.groupBy(F.translate("node", ".", "-").alias("place")).agg(F.median("mwh").alias("plain")).toPandas()
    both = found.assign(place=found["node"].str.replace(".", "-")).merge(plain, "left", "place")
    assert found["reading_id"].is_unique and (both["plain"].isna() == both["forecast_mwh"].isna()).all()
    both = both[(both["mwh"] > 0) & both["plain"].notna()]
    error = lambda c: ((both["mwh"] - both[c]).abs() / both["mwh"]).median()
    assert error("forecast_mwh") <= 0.8 * error("plain")

"""Reports, dimensions and rollups on hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest

from meritgrid import schemas
from meritgrid.operators import capacity, dispatch, prepare, reports, reshape, validate
from meritgrid.sources.files import write_csv

SOLD = "scenario string, country string, fuel string, period int, mwh double"


def rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.fixture(scope="module")
def production(spark):
    """Two scenarios, of which ``s`` runs short in country XB."""
    return spark.createDataFrame([
        ("s", "XA", "Gas", 1, 10.0), ("s", "XA", "imports", 1, 0.0), ("s", "XB", "Gas", 1, 4.0), ("s", "XB", "imports", 1, 6.0),
        ("s", "XA", "Gas", 2, 5.0), ("t", "XA", "Nuc", 1, 10.0),
    ], SOLD)


@pytest.fixture(scope="module")
def costs(spark):
    params = spark.createDataFrame([("Gas", 20.0, 400.0), ("Nuc", 30.0, 0.0), ("imports", 1000.0, 0.0)], "fuel string, price_per_mwh double, kg_co2_per_mwh double")
    return dispatch.marginal_cost(params, spark.createDataFrame([("s", 50.0), ("t", 0.0)], "scenario string, carbon_per_tonne double"))


def test_country_capacity_keeps_plants_without_a_fuel(spark):
    plants = spark.createDataFrame([("XA_Gas_P", 5.0), ("XA-N1_Gas_Q", 2.0), ("XA_oil_P", 9.0), ("XB", 3.0), ("XC_Coa_P", None), ("XC_Coa_Q", 4.0), ("XD_Sol_P", 1.0)], "asset string, capacity_mw double")
    found = rows(capacity.country_capacity(plants, backstop_mw=7.0))
    cells = {("XA", "Gas"): 7.0, ("XB", None): 3.0}
    assert found == {(c, f, 7.0 if f == "imports" else cells.get((c, f), 0.0)) for c in ("XA", "XB", "XC") for f in ("Gas", "Coa", None, "imports")}
    assert ("XC", "Coa", 4.0) in rows(capacity.country_capacity(plants, skip_nulls=True))
    assert capacity.country_capacity(plants.limit(0)).isEmpty()


def test_dimensions_and_energy(spark):
    table = spark.createDataFrame([("XA", "Gas", 12.0), ("XA", "imports", 1.0), ("XB", "Gas", 0.0)], "country string, fuel string, capacity_mw double")
    assert rows(capacity.model_dimensions(table)) == {(2, 2, 12)}
    assert rows(capacity.energy_capacity(table, 4).select("country", "fuel", "capacity_mwh")) == {("XA", "Gas", 12 * 2190.0), ("XA", "imports", 2190.0), ("XB", "Gas", 0.0)}


def test_net_demand_keeps_surpluses_and_fills_gaps(spark):
    countries = spark.createDataFrame([("XA",), ("XB",)], "country string")
    demand = spark.createDataFrame([("XA", 1, 10.0), ("XZ", 1, 99.0)], "country string, period int, demand_mwh double")
    output = spark.createDataFrame([("XA", "Sol", 1, 4.0), ("XA", "Hyd", 1, 1.0), ("XB", "Win", 2, 3.0)], "country string, tech string, period int, generation_mwh double")
    found = rows(dispatch.net_demand(demand, output, countries))
    assert {r for r in found if r[2]} == {("XA", 1, 5.0), ("XB", 2, -3.0)} and len(found) == 24


def test_wide_with_fill_and_dense_grid(spark):
    long = spark.createDataFrame([("XA", "a", 1.0), ("XA", "b", None), ("XB", "a", 2.0)], "country string, k string, v double")
    assert rows(reshape.to_wide(long, ["country"], "k", "v", ["b", "a", "c"], fill=0.0)) == {("XA", 0.0, 1.0, 0.0), ("XB", 0.0, 2.0, 0.0)}
    dims = [spark.createDataFrame([(c,) for c in "xy"], "p string"), spark.createDataFrame([(1,), (2,)], "q int")]
    facts = spark.createDataFrame([("x", 2, 5.0), ("z", 1, 9.0)], "p string, q int, v double")
    assert rows(reshape.densify(dims, facts, ["p", "q"], "v")) == {("x", 1, 0.0), ("x", 2, 5.0), ("y", 1, 0.0), ("y", 2, 0.0)}


def test_emissions_and_intensity(production, costs):
    assert rows(reports.emissions_report(production, costs)) == {
        ("s", "XA", "Gas", 15.0, 6000.0), ("s", "XA", "imports", 0.0, 0.0), ("s", "XB", "Gas", 4.0, 1600.0), ("s", "XB", "imports", 6.0, 0.0), ("t", "XA", "Nuc", 10.0, 0.0),
    }
    idle = production.where("period = 2").withColumn("mwh", production["mwh"] * 0)
    assert rows(reports.emission_intensity(production, costs)) == {("s", "XA", 15.0, 6000.0, 400.0), ("s", "XB", 4.0, 1600.0, 400.0), ("t", "XA", 10.0, 0.0, 0.0)}
    assert rows(reports.emission_intensity(idle, costs)) == {("s", "XA", 0.0, 0.0, None)}


def test_scenarios_and_shortages(spark, production, costs):
    scenarios = spark.createDataFrame([("s", 50.0), ("t", 0.0)], "scenario string, carbon_per_tonne double")
    assert rows(reports.scenario_sweep(production, costs, scenarios)) == {("s", 50.0, 19 * 40.0 + 6000.0, 7600.0, 6.0), ("t", 0.0, 300.0, 0.0, 0.0)}
    net = spark.createDataFrame([("XA", 1, 10.0), ("XB", 1, 10.0)], "country string, period int, net_mwh double")
    assert rows(reports.unserved_energy(production, net)) == {("s", "XB", 1, 6.0, 0.6)}


def test_production_and_shipment_tables_are_dense(spark, production):
    table = spark.createDataFrame([("XA", "Gas", 1.0), ("XB", "imports", 1.0)], "country string, fuel string, capacity_mw double")
    found = rows(reports.production_table(production, table, "s"))
    assert len(found) == 2 * 2 * 12 and {r for r in found if r[0]} == {(10.0, "XA", "Gas", 1), (5.0, "XA", "Gas", 2), (4.0, "XB", "Gas", 1), (6.0, "XB", "imports", 1)}
    shipments = spark.createDataFrame([("s", "XA", "XB", 3, 7.0), ("t", "XB", "XA", 3, 9.0)], "scenario string, src string, dst string, period int, mwh double")
    dense = reports.shipment_table(shipments, table.select("country"), "s")
    assert dense.columns == ["x1", "from", "to", "period"]
    found = rows(dense)
    assert len(found) == 2 * 2 * 12 and {r for r in found if r[0]} == {(7.0, "XA", "XB", 3)} and (0.0, "XA", "XA", 1) in found


def test_annual_production(production):
    assert rows(validate.annual_production(production.where("scenario = 's'"))) == {("XA", "Gas", 15.0), ("XA", "imports", 0.0), ("XB", "Gas", 4.0), ("XB", "imports", 6.0)}


def test_pooled_continents_share_their_plants(spark):
    offers = spark.createDataFrame([("s", c, f, 1, mwh, cost) for c, f, mwh, cost in (("XA", "Nuc", 10.0, 1.0), ("XA", "imports", 1e9, 100.0), ("XB", "Gas", 5.0, 2.0), ("XB", "imports", 1e9, 100.0))], "scenario string, country string, fuel string, period int, capacity_mwh double, cost_per_mwh double")
    net = spark.createDataFrame([("XA", 1, -2.0), ("XB", 1, 16.0)], "country string, period int, net_mwh double")
    together, apart = (spark.createDataFrame([("XA", "E"), ("XB", e)], "country string, region string") for e in "EF")
    assert rows(dispatch.pooled_dispatch(offers, net, together)) == {("s", "E", 1, 14.0, 18.0)}
    assert rows(dispatch.pooled_dispatch(offers, net, apart)) == {("s", "E", 1, -2.0, 0.0), ("s", "F", 1, 16.0, 1110.0)}


def test_peak_and_adequacy(spark):
    hours = [dt.datetime(2023, 1, 1, h, tzinfo=dt.timezone.utc) for h in range(3)]
    hourly = spark.createDataFrame([("XA", hours[0], 1, 4.0), ("XA", hours[2], 1, 9.0), ("XA", hours[1], 1, 9.0), ("XB", hours[0], 1, 0.0)], "country string, ts timestamp, period int, demand_mwh double")
    peaks = reports.peak_demand_monthly(hourly)
    found = {r.country: r for r in peaks.collect()}
    assert (found["XA"].peak_mwh, found["XA"].hours, found["XA"].peak_ts.timestamp()) == (9.0, 3, hours[1].timestamp())
    table = spark.createDataFrame([("XA", "Gas", 6.0), ("XA", "imports", 1e8), ("XB", "Gas", 1.0)], "country string, fuel string, capacity_mw double")
    found = {r.country: (r.firm_mw, r.margin, r.short) for r in reports.capacity_adequacy(table, peaks).collect()}
    assert found == {"XA": (6.0, pytest.approx(-1 / 3), True), "XB": (1.0, None, False)}


T0 = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)


def test_state_demand(spark):
    load = [(1, 1, "01/02/2023 00:00", "NA-XA-QA", 5.0, T0), (1, 1, "01/02/2023 00:00", "NA-XA-QA", 5.0, T0), (2, 1, "1/2/2023 1:00", "NA.XA.QA", 2.0, T0), (3, 1, "01/02/2023 00:00", "NA-XA", 9.0, T0), (4, 1, "01/02/2023 00:00", "NA-XA-QB", None, T0)]
    assert rows(prepare.state_demand_monthly(spark.createDataFrame(load, schemas.LOAD_READINGS))) == {("XA", "QA", 2, 7.0)}


def test_plant_output_loses_whole_hours(spark):
    output = [(1, "solar", "01/02/2023 10:00", "XA_Sol_P", 5.0, T0), (2, "solar", "1/2/2023 10:00", "XB_Sol_Q", None, T0), (3, "wind", "01/02/2023 10:00", "XA_Win_P", 4.0, T0), (4, "solar", "01/02/2023 11:00", "XA_Sol_P", 3.0, T0), (4, "solar", "01/02/2023 11:00", "XA_Sol_P", 3.0, T0)]
    raw = spark.createDataFrame(output, schemas.PLANT_OUTPUT)
    assert rows(prepare.plant_monthly_output(raw)) == {("wind", "XA_Win_P", 2, 4.0), ("solar", "XA_Sol_P", 2, 3.0)}
    assert {(r.country, r.ts.timestamp() % 86_400 / 3600, r.renewable_mwh) for r in prepare.hourly_renewables(raw).collect()} == {("XA", 10.0, 4.0), ("XA", 11.0, 3.0)}


def test_exports_read_back_in_order(spark, tmp_path):
    table = spark.createDataFrame([(k * 37 % 100, k % 3) for k in range(100)], "a int, b int").repartition(5)
    write_csv(table, str(tmp_path / "t"), order_by=["b", "a"])
    lines = [tuple(map(int, line.split(","))) for part in sorted((tmp_path / "t").glob("part-*")) for line in part.read_text().splitlines()[1:]]
    assert lines == sorted(lines, key=lambda r: (r[1], r[0])) and len(lines) == 100

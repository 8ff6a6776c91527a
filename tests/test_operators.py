"""Operators on small invented rows whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from meritgrid import schemas
from meritgrid.operators import capacity as cap
from meritgrid.operators import dispatch, network, prepare, prices, readings, reports, validate

UTC = dt.timezone.utc
ARRIVED = dt.datetime(2015, 3, 1, tzinfo=UTC)


def _props(spark, rows):
    return spark.createDataFrame(rows, schemas.ASSET_PROPERTIES)


CAPACITY_ROWS = [
    ("Generator", "AAA_Gas_North1", "Max Capacity", 100.0, None),
    ("Generator", "AAA_Gas_North1", "Units", 2.0, None),
    ("Generator", "AAA-XX_Gas_Ridge2", "Max Capacity", 50.0, None),
    ("Generator", "AAA-XX_Gas_Ridge2", "Units", 1.0, None),
    ("Generator", "AAA_Csp_Dune3", "Max Capacity", 30.0, "Exclude CSP"),
    ("Generator", "AAA_Csp_Dune3", "Units", 1.0, "Exclude CSP"),
    ("Generator", "AAA_Sol_Field4", "Max Capacity", 10.0, None),
    ("Generator", "AAA_Sol_Field4", "Units", 1.0, None),
    ("Generator", "BBB_Oil_Port5", "Max Capacity", 40.0, None),
    ("Generator", "BBB_Oil_Port5", "Units", 1.0, None),
    ("Generator", "BBB_oil_Small6", "Max Capacity", 5.0, None),
    ("Generator", "BBB_oil_Small6", "Units", 1.0, None),
    ("Generator", "BBB_Gas_East7", "Max Capacity", 70.0, None),
    ("Generator", "BBB_Gas_East7", "Units", 1.0, None),
    ("Generator", "BBB_Gas_West8", "Max Capacity", 60.0, None),
    # An exact repeated row changes nothing.
    ("Generator", "BBB_Gas_East7", "Units", 1.0, None),
    # Lower-case class: ignored by the capacity job, reported as an issue.
    ("generator", "CCC_Gas_Odd9", "Max Capacity", 9.0, None),
]


def test_country_capacity_hand_case(spark):
    plants = cap.plant_capacity(_props(spark, CAPACITY_ROWS))
    got = {(r.country, r.fuel): r.capacity_mw for r in cap.country_capacity(plants).collect()}
    assert got == {
        ("AAA", "Gas"): 250.0, ("AAA", "Oil"): 0.0, ("AAA", "imports"): 1e8,
        ("BBB", "Gas"): 0.0, ("BBB", "Oil"): 40.0, ("BBB", "imports"): 1e8,
    }
    skipped = {(r.country, r.fuel): r.capacity_mw for r in cap.country_capacity(plants, skip_nulls=True).collect()}
    assert skipped[("BBB", "Gas")] == 70.0
    assert skipped[("AAA", "Gas")] == 250.0


def test_plant_capacity_nulls_and_conflicts(spark):
    rows = CAPACITY_ROWS + [
        ("Generator", "DDD_Coa_Two1", "Max Capacity", 10.0, None),
        ("Generator", "DDD_Coa_Two1", "Max Capacity", 12.0, "High Demand Case"),
        ("Generator", "DDD_Coa_Two1", "Units", 1.0, None),
        ("Generator", "DDD_Nuc_Null2", "Max Capacity", None, None),
        ("Generator", "DDD_Nuc_Null2", "Units", 1.0, None),
    ]
    got = {r.asset: r.capacity_mw for r in cap.plant_capacity(_props(spark, rows)).collect()}
    assert got["AAA_Gas_North1"] == 200.0
    assert got["BBB_Gas_West8"] is None
    assert got["DDD_Coa_Two1"] is None
    assert got["DDD_Nuc_Null2"] is None
    assert "AAA_Csp_Dune3" not in got
    issues = {r.asset: r.reason for r in cap.property_sheet_issues(_props(spark, rows)).collect()}
    assert issues == {
        "CCC_Gas_Odd9": "class_case", "BBB_Gas_West8": "no_units",
        "DDD_Nuc_Null2": "null_value", "DDD_Coa_Two1": "conflict",
    }


def test_asset_attributes_keep_plant_underscores(spark):
    rows = [("Generator", "XBB-QA_Hyd_Big_Blue_Dam3", "Units", 1.0, None),
            ("Generator", "XBB_oil_P1", "Units", 1.0, None)]
    got = {r.asset: r for r in cap.asset_attributes(_props(spark, rows)).collect()}
    dam = got["XBB-QA_Hyd_Big_Blue_Dam3"]
    assert (dam.country, dam.state, dam.fuel, dam.plant) == ("XBB", "QA", "Hyd", "Big_Blue_Dam3")
    assert got["XBB_oil_P1"].fuel == "oil" and got["XBB_oil_P1"].state is None


def test_country_prices_hand_case(spark):
    quotes_rows = [
        ("Fuel", "North America_Gas", "Price", 3.0, None),
        ("Fuel", "NA-AAA Oil", "Price", 4.0, None),
        ("Fuel", "NA-BBB Oil", "Price", 7.0, None),
        ("Fuel", "Asia-CHN-XX Coa", "Price", 9.0, None),
        ("Fuel", "NA-BBB Oil", "Price", 7.0, None),
    ]
    quotes = prices.price_quotes(_props(spark, quotes_rows))
    decoded = sorted(tuple(r) for r in quotes.collect())
    assert ("Asia", "default", "CHN", 9.0) in decoded
    assert len(decoded) == 4
    codes = spark.createDataFrame([("AAA", "NA"), ("BBB", "NA"), ("CCC", "NA"), ("DDD", None)], schemas.COUNTRY_CODES)
    continents = spark.createDataFrame([("North America", "NA"), ("Asia", "AS")], schemas.CONTINENT_CODES)
    defaults = prices.continent_prices(quotes, continents)
    assert sorted(tuple(r) for r in defaults.collect()) == [("NA", "Gas", 3.0), ("NA", "Oil", 5.5)]
    fuels = spark.createDataFrame([("Gas",), ("Oil",), ("Nuc",), ("imports",)], "fuel string")
    got = {(r.country, r.fuel): r.price for r in prices.country_prices(codes, fuels, quotes, defaults).collect()}
    assert got[("AAA", "Oil")] == 4.0 and got[("BBB", "Oil")] == 7.0 and got[("CCC", "Oil")] == 5.5
    assert got[("AAA", "Gas")] == 3.0 and got[("CCC", "Nuc")] is None
    assert got[("DDD", "Gas")] is None and got[("DDD", "imports")] == 1000.0
    geo = {r.country: r.continent_name for r in prices.geography(codes, continents).collect()}
    assert geo["AAA"] == "North America" and geo["DDD"] is None


TIMES = ["31/01/2015 22:00", "31/01/2015 23:00", "01/02/2015 00:00", "02/02/2015"]
SERIES = [(10.0, 4.0, 1.0), (20.0, 5.0, None), (30.0, 6.0, 3.0), (99.0, 99.0, 99.0)]


def _long(headers):
    rid = 0
    for t, values in zip(TIMES, SERIES):
        for h, v in zip(headers, values):
            rid += 1
            yield rid, h, t, v


def test_demand_monthly_hand_case(spark):
    rows = [(rid, rid % 7, t, h, v, ARRIVED) for rid, h, t, v in _long(["NA-AAA", "NA-AAA-XX", "NA.BBB"])]
    rows.append(rows[0])  # a re-delivered reading counts once
    load = spark.createDataFrame(rows, schemas.LOAD_READINGS)
    countries = spark.createDataFrame([("AAA",), ("BBB",)], "country string")
    got = {(r.country, r.period): r.demand_mwh for r in prepare.demand_monthly(load, countries).collect()}
    assert got == {("AAA", 1): 30.0, ("AAA", 2): 30.0, ("BBB", 1): 1.0, ("BBB", 2): 3.0}
    quarantine = {r.reason for r in readings.quarantined_load_readings(load).collect()}
    assert quarantine == {"bad_datetime", "null_mwh"}


def test_solar_drops_whole_hours(spark):
    rows = [(rid, "solar", t, h, v, ARRIVED) for rid, h, t, v in _long(["AAA_Sol_P1", "AAA_Sol_P2", "BBB_Sol_P3"])]
    plant = spark.createDataFrame(rows, schemas.PLANT_OUTPUT)
    got = {(r.country, r.period): r.generation_mwh for r in prepare.renewable_monthly(plant, "solar").collect()}
    assert got == {("AAA", 1): 14.0, ("AAA", 2): 36.0, ("BBB", 1): 1.0, ("BBB", 2): 3.0}
    outages = prepare.outage_hours(plant).collect()
    assert [(r.n_missing, r.n_dropped) for r in outages] == [(1, 3)]


def test_hydro_keeps_states_and_aligns(spark):
    months = {f"M{m}": 0.0 for m in range(2, 13)}
    rows = [dict(NAME=n, M1=v, **months) for n, v in [("AAA_Hyd_D1", 5.0), ("AAA_Hyd_D2", 7.0), ("AAA-XX_Hyd_D3", 2.0)]]
    profiles = spark.createDataFrame(rows, schemas.HYDRO_PROFILES)
    monthly = prepare.hydro_monthly(profiles)
    jan = {r.place: r.generation_mwh for r in monthly.where("period = 1").collect()}
    assert jan == {"AAA": 12.0, "AAA-XX": 2.0}
    countries = spark.createDataFrame([("AAA",), ("BBB",)], "country string")
    aligned = {r.country: r.generation_mwh for r in prepare.hydro_aligned(monthly, countries).where("period = 1").collect()}
    assert aligned == {"AAA": 12.0, "BBB": 0.0}


@pytest.mark.parametrize(
    "text, expected",
    [
        ("31/01/2015 22:00", dt.datetime(2015, 1, 31, 22, 0, tzinfo=UTC)),
        ("5/3/2023 7:05", dt.datetime(2023, 3, 5, 7, 5, tzinfo=UTC)),
        ("05/03/2023 07:05:09", dt.datetime(2023, 3, 5, 7, 5, 9, tzinfo=UTC)),
        ("29/02/2023 23:00", None),
        ("31/04/2023 11:00", None),
        ("00/01/2023 00:00", None),
        ("02/02/2015", None),
        (" 15/06/2023 12:00", None),
        ("15/06/2023 12:00 ", None),
        ("15/06/2023  12:00", None),
        ("2023-03-05 10:00", None),
        ("n/a", None),
        ("", None),
        (None, None),
        ("15/06/2023 24:00", None),
        ("15/06/2023 12:00:60", None),
    ],
)
def test_reading_time_rules(spark, text, expected):
    from meritgrid.functions import reading_period, reading_time

    row = spark.createDataFrame([(text,)], "t string").select(
        reading_time("t").alias("ts"), reading_period("t").alias("p")
    ).first()
    got = row.ts.astimezone(UTC) if row.ts is not None else None
    assert got == expected
    assert (row.p is None) == (expected is None)


def _dispatch_case(spark, limit):
    net = spark.createDataFrame([("A", 1, 120.0), ("B", 1, 70.0), ("C", 1, -15.0)], "country string, period int, net_mwh double")
    offer_rows = [("A", "Nuc", 50.0), ("A", "Gas", 100.0), ("A", "Coa", 100.0), ("B", "Oil", 40.0), ("C", "Gas", 10.0)]
    offer_rows += [(c, "imports", 7.3e10) for c in "ABC"]
    energy = spark.createDataFrame(offer_rows, "country string, fuel string, capacity_mwh double")
    params = spark.createDataFrame(
        [("Nuc", 19.9, 0.0), ("Gas", 20.0, 400.0), ("Coa", 22.0, 850.0), ("Oil", 50.0, 750.0), ("imports", 1e6, 0.0)],
        "fuel string, price_per_mwh double, kg_co2_per_mwh double",
    )
    scen = spark.createDataFrame([("s", 50.0, 0.02, float(limit))], schemas.SCENARIO_PARAMS)
    costs = dispatch.marginal_cost(params, scen)
    offers = dispatch.supply_offers(energy, costs, n_periods=1)
    edges = spark.createDataFrame(
        [("A", "B", 1.0, 100.0), ("B", "A", 1.0, 100.0), ("A", "C", 1.0, 50.0), ("C", "A", 1.0, 50.0)],
        schemas.GRID_LINKS,
    )
    return net, offers, edges, scen, costs


def test_merit_order_hand_case(spark):
    net, offers, _, scen, costs = _dispatch_case(spark, 0)
    production = dispatch.merit_order_dispatch(offers, net)
    got = {(r.country, r.fuel): r.mwh for r in production.collect() if r.mwh > 0}
    assert got == {("A", "Nuc"): 50.0, ("A", "Gas"): 70.0, ("B", "Oil"): 40.0, ("B", "imports"): 30.0}
    total = reports.system_cost(production, costs).first()
    assert math.isclose(total.fuel_cost, 30_004_395.0) and math.isclose(total.carbon_cost, 2_900.0)
    assert math.isclose(total.total_cost, 30_007_295.0)
    balance = reports.node_balance(production, net, scen).collect()
    assert not any(r.violated for r in balance)
    assert not any(r.violated for r in reports.capacity_check(production, offers).collect())


@pytest.mark.parametrize("limit, total", [(0, 30_007_295.0), (20, 10_007_550.0)])
def test_network_dispatch_hand_case(spark, limit, total):
    net, offers, edges, scen, costs = _dispatch_case(spark, limit)
    solved = network.network_dispatch(net, offers, edges, scen).cache()
    status = network.status_of(solved).first()
    assert status.status == "optimal" and math.isclose(status.total_cost, total)
    production = network.production_of(solved)
    shipments = network.shipments_of(solved)
    terms = reports.system_cost(production, costs, reports.shipment_cost(shipments, edges, scen)).first()
    assert math.isclose(terms.total_cost, total)
    if limit:
        moved = {(r.src, r.dst): r.mwh for r in shipments.collect() if r.mwh > 0}
        assert moved == {("C", "A"): 15.0, ("A", "B"): 20.0}
        assert math.isclose(terms.line_cost, 55.0)
    balance = reports.node_balance(production, net, scen, shipments, edges).collect()
    assert not any(r.violated for r in balance)
    assert not any(r.violated for r in reports.line_check(shipments, scen).collect())


@pytest.mark.parametrize("limit, expected", [(0, {"A": 40.0, "B": 1e6, "C": 0.0}), (20, {"A": 40.0, "B": 1e6, "C": 39.0})])
def test_network_prices_hand_case(spark, limit, expected):
    # With the line A-B full, B can only add backstop energy; C's export to A
    # can shrink by one MWh for A's gas (40) less the saved line cost (1).
    net, offers, edges, scen, _ = _dispatch_case(spark, limit)
    solved = network.network_dispatch(net, offers, edges, scen)
    got = {r.country: r.price_per_mwh for r in network.prices_of(solved).collect()}
    assert got.keys() == expected.keys()
    for country, price in expected.items():
        assert math.isclose(got[country], price, abs_tol=1e-9), (country, got[country])


def test_trade_flows_annual_hand_case(spark):
    net, offers, edges, scen, _ = _dispatch_case(spark, 20)
    shipments = network.shipments_of(network.network_dispatch(net, offers, edges, scen))
    got = {(r.country_a, r.country_b): (r.a_to_b_mwh, r.b_to_a_mwh, r.net_export_mwh)
           for r in reports.trade_flows_annual(shipments, edges).collect()}
    assert got == {("A", "B"): (20.0, 0.0, 20.0), ("A", "C"): (0.0, 15.0, -15.0)}


def test_compare_to_history_hand_case(spark):
    fuels = schemas.FUELS + [schemas.BACKSTOP]
    hist = dict.fromkeys(fuels, 0.0)
    hist.update(Bio=100.0, Coa=100.0, Cog=1.0, Csp=0.0, Gas=100.0, Geo=0.0, Hyd=0.0, Nuc=None)
    history = spark.createDataFrame([dict(iso="AAA", year=2020, **hist)], schemas.POWER_HISTORY)
    annual = spark.createDataFrame(
        [("AAA", "Bio", 80.0), ("AAA", "Coa", 0.0), ("AAA", "Cog", 10.0), ("AAA", "Csp", 5.0), ("AAA", "Geo", 0.0)],
        "country string, fuel string, modelled double",
    )
    comparison = validate.compare_to_history(history, annual)
    got = {r.fuel: r.ratio for r in comparison.collect()}
    assert got["Bio"] == 0.8 and got["Coa"] == 0.0 and got["Cog"] == 10.0
    assert got["Csp"] == float("inf") and got["Gas"] is None and got["Nuc"] is None
    assert "Geo" not in got and "Hyd" not in got and "Oil" not in got
    points = {r.fuel for r in validate.accuracy_points(comparison).collect()}
    assert points == {"Bio", "Coa"}
    matrix = validate.ratio_matrix(comparison, fuels).first()
    assert matrix.Bio == 0.8 and matrix.Geo is None


def test_fuel_params_keeps_backstop(spark):
    fuel_costs = spark.createDataFrame(
        [tuple(["Price"] + [float(i) for i in range(15)] + [1e6]),
         tuple(["Emissions"] + [10.0 * i for i in range(15)] + [0.0])],
        schemas.FUEL_COSTS,
    )
    got = {r.fuel: (r.price_per_mwh, r.kg_co2_per_mwh) for r in dispatch.fuel_params(fuel_costs).collect()}
    assert got["imports"] == (1e6, 0.0) and got["Coa"] == (1.0, 10.0) and len(got) == 16


def test_transmission_edges_drop_self_and_dead_lines(spark):
    links = spark.createDataFrame(
        [("A", "B", 1.0, 5.0), ("B", "A", 0.0, 5.0), ("A", "A", 1.0, 0.0), ("B", "C", 2.0, 7.0)], schemas.GRID_LINKS
    )
    assert sorted((r.src, r.dst) for r in network.transmission_edges(links).collect()) == [("A", "B"), ("B", "C")]


def test_hourly_merit_order_matches_per_hour_sort(spark):
    capacity = spark.createDataFrame([("A", "Gas", 10.0), ("A", "Nuc", 5.0), ("A", "imports", 1e8)],
                                     "country string, fuel string, capacity_mw double")
    params = spark.createDataFrame([("Gas", 20.0, 400.0), ("Nuc", 19.9, 0.0), ("imports", 1e6, 0.0)],
                                   "fuel string, price_per_mwh double, kg_co2_per_mwh double")
    scen = spark.createDataFrame([("s", 50.0, 0.02, 0.0)], schemas.SCENARIO_PARAMS)
    costs = dispatch.marginal_cost(params, scen)
    t0 = dt.datetime(2023, 1, 1, tzinfo=UTC)
    hourly = spark.createDataFrame(
        [("A", t0 + dt.timedelta(hours=h), 1, v) for h, v in enumerate([3.0, 12.0, 20.0, -4.0])],
        "country string, ts timestamp, period int, net_mwh double",
    )
    got = {r.fuel: r.mwh for r in dispatch.hourly_merit_order_dispatch(hourly, capacity, costs).collect()}
    assert got == {"Nuc": 3.0 + 5.0 + 5.0, "Gas": 7.0 + 10.0, "imports": 5.0}


def test_duplicate_and_late_reports(spark):
    late = dt.datetime(2023, 1, 3, 0, 0, tzinfo=UTC)
    load = spark.createDataFrame(
        [(1, 1, "01/01/2023 00:00", "NA-AAA", 1.0, late), (1, 1, "01/01/2023 00:00", "NA-AAA", 1.0, late),
         (2, 2, "01/01/2023 00:00", "NA-AAA", 2.0, dt.datetime(2023, 1, 1, 1, 0, tzinfo=UTC))],
        schemas.LOAD_READINGS,
    )
    plant = spark.createDataFrame([(9, "wind", "01/01/2023 00:00", "AAA_Win_P", 1.0, late)], schemas.PLANT_OUTPUT)
    from meritgrid.operators import quality

    dup = {r.feed: (r.n_rows, r.n_ids, r.n_repeated) for r in quality.duplicate_reading_report(load, plant).collect()}
    assert dup == {"load": (3, 2, 1), "wind": (1, 1, 0)}
    rep = quality.late_reading_report(load).first()
    assert (rep.node, rep.period, rep.n_late, rep.max_delay_hours) == ("NA-AAA", 1, 1, 48.0)
    cov = quality.meter_coverage(load).first()
    assert (cov.n_meters, cov.n_readings, cov.n_late) == (2, 2, 1)

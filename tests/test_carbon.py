"""Carbon-price steps: one dispatch for each order of the fuels answers every price."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from meritgrid.operators import carbon, reports
from meritgrid.operators.dispatch import marginal_cost, merit_order_dispatch, supply_offers
from tests.conftest import assert_same_rows

FUELS = [("Coa", 20.0, 900.0), ("Gas", 30.0, 400.0), ("Nuc", 50.0, 0.0), ("Oil", 50.0, 0.0), ("imports", 1000.0, 0.0)]


@pytest.fixture(scope="module")
def params(spark):
    return spark.createDataFrame(FUELS, "fuel string, price_per_mwh double, kg_co2_per_mwh double")


def test_steps_lie_where_two_fuels_cost_the_same(params):
    steps = [tuple(r) for r in carbon.carbon_steps(params).orderBy("step").collect()]
    switches = sorted([20.0, 1000 * 30 / 900, 50.0, 1000 * 980 / 900, 1000 * 970 / 400])
    assert [s[0] for s in steps] == [1, 2, 3, 4, 5, 6]
    assert [s[1] for s in steps] == pytest.approx([0.0, *switches])
    assert [s[2] for s in steps[:-1]] == pytest.approx(switches) and steps[-1][2] is None


def test_a_fuel_sheet_without_emissions_has_one_step(spark):
    clean = spark.createDataFrame([("Nuc", 5.0, 0.0), ("Bio", 7.0, 0.0)], "fuel string, price_per_mwh double, kg_co2_per_mwh double")
    assert [tuple(r) for r in carbon.carbon_steps(clean).collect()] == [(1, 0.0, None)]


def test_any_price_equals_its_own_dispatch(spark, params):
    draw = random.Random(2)
    energy = spark.createDataFrame([(c, f, 1e9 if f == "imports" else draw.uniform(0, 60)) for c in ("XA", "XB") for f, _, _ in FUELS], "country string, fuel string, capacity_mwh double")
    net = spark.createDataFrame([(c, p, draw.uniform(-20, 250)) for c in ("XA", "XB") for p in range(1, 13)], "country string, period int, net_mwh double")
    curve = carbon.carbon_price_curve(carbon.carbon_steps(params), params, energy, net).persist()
    rows = sorted(curve.collect())
    assert len(rows) == 6 and all(a.kg_co2 >= b.kg_co2 for a, b in zip(rows, rows[1:]))
    prices = spark.range(10_000).select((F.col("id") / 3).alias("carbon_per_tonne"))
    found = carbon.cost_at_prices(curve, prices, params).persist()
    assert found.count() == 10_000
    some = spark.createDataFrame([("a", 0.0), ("b", 7.0), ("c", 34.0), ("d", 100.0), ("e", 3000.0)], "scenario string, carbon_per_tonne double")
    costs = marginal_cost(params, some)
    direct = reports.scenario_sweep(merit_order_dispatch(supply_offers(energy, costs), net), costs, some).drop("scenario")
    assert_same_rows(found.join(some.select("carbon_per_tonne"), "carbon_per_tonne").collect(), direct.collect())

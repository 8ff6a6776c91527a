"""Reports of the trade dispatch against each other, on the small test tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from meritgrid.operators import prices
from meritgrid.plans import jobs


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_trade_cost_terms_add_up(spark, root):
    split = {r.scenario: r for r in jobs.trade_system_cost(spark, root).collect()}
    least = {r.scenario: r.total_cost for r in jobs.network_dispatch_cost(spark, root).collect()}
    limits = {r.scenario: r.line_limit_mwh for r in spark.read.parquet(f"{root}/scenario_params.parquet").collect()}
    assert split.keys() == least.keys() == limits.keys()
    for name, r in split.items():
        assert r.fuel_cost + r.carbon_cost + r.line_cost == pytest.approx(r.total_cost)
        assert r.total_cost == pytest.approx(least[name])
        assert limits[name] > 0 or r.line_cost == 0


def test_shipment_matrix_has_every_origin(spark, root):
    found = jobs.shipment_matrix(spark, root)
    countries = [c for c in found.columns if c not in ("scenario", "period", "src")]
    scenarios = spark.read.parquet(f"{root}/scenario_params.parquet").count()
    assert found.count() == found.select("scenario", "period", "src").distinct().count() == scenarios * 12 * len(countries)
    assert found.where(" OR ".join(f"`{c}` IS NULL" for c in countries)).isEmpty()


def test_trade_validation_covers_the_history(spark, root):
    found = jobs.trade_compare_to_history(spark, root)
    assert not found.isEmpty()
    ratio = F.col("modelled") / F.col("historical")
    assert found.where((F.col("historical") > 0) & (F.abs(F.col("ratio") - ratio) > 1e-9 * ratio)).isEmpty()


def test_quotes_without_a_price_give_no_default(spark):
    quotes = spark.createDataFrame(
        [("North Arc", "default", "Oil", 7.0), ("NA", "XAA", "Oil", None), ("North Arc", "default", "Hyd", None)], "continent string, country string, fuel string, price double"
    )
    codes = spark.createDataFrame([("North Arc", "NA")], "continent string, abbrev string")
    assert [tuple(r) for r in prices.continent_prices(quotes, codes).collect()] == [("NA", "Oil", 7.0)]

"""Least-cost dispatch of single generators, each at its own heat rate and local fuel price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meritgrid import schemas


def plant_costs(plants: DataFrame, params: DataFrame, prices: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Cost per MWh of each generator in each scenario.

    That is heat rate times the fuel price in its country, or the fuel sheet's
    price per MWh if either is unknown, plus the price of its carbon. Generators
    without capacity, or with a fuel that the sheet doesn't list, are left out.
    ``params`` and ``scenarios`` are fixed sheets, so both are broadcast.
    Columns: scenario, asset, country, fuel, capacity_mw, cost_per_mwh.
    """
    running = plants.where("capacity_mw > 0").join(F.broadcast(params), "fuel").join(prices, ["country", "fuel"], "left")
    fuel_cost = F.coalesce(F.col("heat_rate") * F.col("price"), F.col("price_per_mwh"))
    carbon = F.col("kg_co2_per_mwh") * F.col("carbon_per_tonne") / 1000
    priced = running.crossJoin(F.broadcast(scenarios.select("scenario", "carbon_per_tonne")))
    return priced.select("scenario", "asset", "country", "fuel", "capacity_mw", (fuel_cost + carbon).alias("cost_per_mwh"))


def dispatch_plants(offers: DataFrame, net: DataFrame, n_periods: int = schemas.N_PERIODS) -> DataFrame:
    """Run each country's generators from the cheapest upward until its net demand of every period is met.

    A generator's place in the order is the same in all periods, so it is found
    once and then compared with each period's demand. Costs within one unit of
    money form a band; what cheaper bands offer comes from their totals, so that a
    country with very many generators is not sorted in one task. Costs that agree
    to six decimals are ordered by asset. Demand beyond all offers stays unmet.
    Columns: scenario, asset, country, fuel, mwh, cost, capacity_factor.
    """
    hours = schemas.HOURS_PER_YEAR / n_periods
    place = F.round("cost_per_mwh", 6)
    offers = offers.withColumn("offer", F.col("capacity_mw") * hours).withColumn("place", place).withColumn("band", F.floor("place"))
    band = ["scenario", "country", "band"]
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    cheaper = F.sum("total").over(earlier(Window.partitionBy("scenario", "country").orderBy("band")))
    bands = offers.groupBy(*band).agg(F.sum("offer").alias("total")).select(*band, F.coalesce(cheaper, F.lit(0.0)).alias("below"))
    within = F.sum("offer").over(earlier(Window.partitionBy(*band).orderBy("place", "asset")))
    stacked = offers.withColumn("within", F.coalesce(within, F.lit(0.0))).join(bands, band)
    needs = net.groupBy("country").agg(F.sort_array(F.collect_list("net_mwh")).alias("needs"))
    before = F.col("below") + F.col("within")
    run = lambda total, need: total + F.least(F.col("offer"), F.greatest(F.lit(0.0), need - before))
    sold = stacked.join(needs, "country").withColumn("mwh", F.aggregate("needs", F.lit(0.0), run))
    factor = F.col("mwh") / (F.col("capacity_mw") * schemas.HOURS_PER_YEAR)
    return sold.select("scenario", "asset", "country", "fuel", "mwh", (F.col("mwh") * F.col("cost_per_mwh")).alias("cost"), factor.alias("capacity_factor"))

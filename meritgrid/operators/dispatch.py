"""Least-cost dispatch without trade: costs, offers and the merit order.

Without lines the least-cost dispatch of a node is a merit order: offers are
filled from the cheapest upward until net demand is met. That is a running
sum over offers sorted by cost, i.e. one window per (scenario, node, period)
group. The offer table is bounded by scenarios x countries x fuels x periods
(model dimensions, independent of the reading volume).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meritgrid import schemas
from meritgrid.operators.reshape import period_grid, to_long


def fuel_params(fuel_costs: DataFrame) -> DataFrame:
    """One row per fuel of the two-row wide cost sheet.

    The backstop column ``Imports`` becomes fuel ``imports``.
    Columns: fuel, price_per_mwh, kg_co2_per_mwh.
    """
    fuel_cols = [c for c in fuel_costs.columns if c != "country"]
    long = to_long(fuel_costs, ["country"], fuel_cols, "fuel", "value")
    fuel = F.when(F.col("fuel") == schemas.BACKSTOP_SHEET_LABEL, F.lit(schemas.BACKSTOP)).otherwise(F.col("fuel"))
    return long.groupBy(fuel.alias("fuel")).agg(
        F.max(F.when(F.col("country") == "Price", F.col("value"))).alias("price_per_mwh"),
        F.max(F.when(F.col("country") == "Emissions", F.col("value"))).alias("kg_co2_per_mwh"),
    )


def marginal_cost(params: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Cost per MWh of each fuel in each scenario: price plus carbon cost.

    Both inputs are small fixed tables, so the product is broadcast.
    Columns: scenario, fuel, cost_per_mwh, price_per_mwh, kg_co2_per_mwh,
    carbon_per_tonne.
    """
    cost = F.col("price_per_mwh") + F.col("kg_co2_per_mwh") * F.col("carbon_per_tonne") / F.lit(1000.0)
    return (
        scenarios.select("scenario", "carbon_per_tonne")
        .crossJoin(F.broadcast(params))
        .select("scenario", "fuel", cost.alias("cost_per_mwh"), "price_per_mwh", "kg_co2_per_mwh", "carbon_per_tonne")
    )


def net_demand(demand: DataFrame, renewables: DataFrame, countries: DataFrame) -> DataFrame:
    """Demand left for dispatchable plants per modelled country and period.

    Missing demand and renewables count as 0; negative values are kept.
    Columns: country, period, net_mwh.
    """
    grid = period_grid(countries.select("country").distinct())
    techs = schemas.RENEWABLE_TECHS
    ren = renewables.groupBy("country", "period").agg(
        *[F.sum(F.when(F.col("tech") == t, F.col("generation_mwh"))).alias(f"_{t}") for t in techs]
    )
    dem = demand.select("country", "period", F.col("demand_mwh").alias("_d"))
    joined = grid.join(dem, ["country", "period"], "left").join(ren, ["country", "period"], "left")
    # Subtract in a fixed order so the result does not depend on partitioning.
    net = F.coalesce("_d", F.lit(0.0))
    for t in techs:
        net = net - F.coalesce(f"_{t}", F.lit(0.0))
    return joined.select("country", "period", net.alias("net_mwh"))


def supply_offers(energy: DataFrame, costs: DataFrame, n_periods: int = schemas.N_PERIODS) -> DataFrame:
    """Every offer the dispatch can use, per scenario, country, fuel and period.

    Fuels without a cost get no offer.
    Columns: scenario, country, fuel, period, capacity_mwh, cost_per_mwh.
    """
    priced = energy.select("country", "fuel", "capacity_mwh").join(
        F.broadcast(costs.select("scenario", "fuel", "cost_per_mwh")), "fuel", "inner"
    )
    return period_grid(priced, n_periods).select(
        "scenario", "country", "fuel", "period", "capacity_mwh", "cost_per_mwh"
    )


def merit_order(offers: DataFrame, demand: DataFrame, keys: list[str], need: str = "net_mwh") -> DataFrame:
    """Fill ``need`` from the cheapest offers upward within each ``keys`` group.

    ``offers`` has the group keys, ``fuel``, ``capacity_mwh`` and
    ``cost_per_mwh``; ``demand`` has the non-scenario part of the keys and
    ``need``. Ties in cost break by fuel name, so the result is unique. Each
    offer gets ``least(capacity, greatest(0, need - capacity before it))``;
    the running total stops at the previous row, so the backstop's huge
    capacity never enters a subtraction. A negative need dispatches nothing.
    Returns the offer rows with ``mwh`` and ``need`` added.
    """
    demand_keys = [k for k in keys if k in demand.columns]
    joined = offers.join(demand.select(*demand_keys, need), demand_keys, "inner")
    order = Window.partitionBy(*keys).orderBy("cost_per_mwh", "fuel").rowsBetween(
        Window.unboundedPreceding, -1
    )
    before = F.coalesce(F.sum("capacity_mwh").over(order), F.lit(0.0))
    mwh = F.least(F.col("capacity_mwh"), F.greatest(F.lit(0.0), F.col(need) - before))
    return joined.withColumn("mwh", mwh)


def merit_order_dispatch(offers: DataFrame, net: DataFrame) -> DataFrame:
    """Least-cost generation without trade, per scenario, country and period.

    Null demand, capacity or cost would make ``least``/``greatest`` skip the
    term silently, so such rows raise an error instead.
    Columns: scenario, country, fuel, period, mwh, capacity_mwh, cost_per_mwh.
    """
    checked_net = net.withColumn(
        "net_mwh",
        F.when(F.col("net_mwh").isNull(), F.raise_error(F.lit("null net demand"))).otherwise(F.col("net_mwh")),
    )
    checked_offers = offers.withColumn(
        "capacity_mwh",
        F.when(
            F.col("capacity_mwh").isNull() | F.col("cost_per_mwh").isNull(),
            F.raise_error(F.lit("offer without capacity or cost")),
        ).otherwise(F.col("capacity_mwh")),
    )
    dispatched = merit_order(checked_offers, checked_net, ["scenario", "country", "period"])
    return dispatched.select("scenario", "country", "fuel", "period", "mwh", "capacity_mwh", "cost_per_mwh")


def pooled_dispatch(offers: DataFrame, net: DataFrame, regions: DataFrame) -> DataFrame:
    """Merit order over pooled regions with free, unlimited internal lines.

    ``regions`` maps each country to a ``region``. Offers of one fuel in one
    region pool into one offer (they share a cost), so the result does not
    depend on how equal-cost offers are ordered.
    ``regions`` has one row per country (three-letter codes, so at most
    26 x 26 rows) and is broadcast.
    Columns: scenario, region, period, net_mwh, cost.
    """
    pooled_offers = (
        offers.join(F.broadcast(regions), "country", "inner")
        .groupBy("scenario", "region", "period", "fuel", "cost_per_mwh")
        .agg(F.sum("capacity_mwh").alias("capacity_mwh"))
    )
    pooled_net = (
        net.join(F.broadcast(regions), "country", "inner")
        .groupBy("region", "period")
        .agg(F.sum("net_mwh").alias("net_mwh"))
    )
    dispatched = merit_order(pooled_offers, pooled_net, ["scenario", "region", "period"])
    return dispatched.groupBy("scenario", "region", "period").agg(
        F.first("net_mwh").alias("net_mwh"),
        F.sum(F.col("mwh") * F.col("cost_per_mwh")).alias("cost"),
    )


def merit_stack(offers: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` group, each offer with the capacity stacked below it.

    Computing the stack once per group lets any number of demand points
    (hours) be dispatched by a join plus arithmetic, with no per-hour sort.
    Columns: keys, fuel, capacity, cost_per_mwh, before.
    """
    order = Window.partitionBy(*keys).orderBy("cost_per_mwh", "fuel").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return offers.withColumn("before", F.coalesce(F.sum("capacity").over(order), F.lit(0.0)))


def hourly_merit_order_dispatch(
    hourly_net: DataFrame, capacity: DataFrame, costs: DataFrame
) -> DataFrame:
    """No-trade merit order per hour, summed to months.

    Each hour a country's offers are its capacity in MW times one hour at the
    scenario's marginal cost. The stack of offers per (scenario, country) is
    broadcast into the hourly rows: it has at most one row per scenario
    (a fixed sheet), fuel with a cost (the fixed fuel sheet) and country
    (three-letter codes, so at most 26 x 26), whatever the reading volume.
    Broadcasting keeps the hourly rows where their aggregation left them;
    a shuffled join would move them by country, putting a national node
    that holds a large share of all hours, times every offer, into one task.
    The per-hour dispatch is plain arithmetic followed by a partial
    aggregation.
    ``hourly_net`` has country, ts, period, net_mwh.
    Columns: scenario, country, fuel, period, mwh.
    """
    offers = capacity.select("country", "fuel", F.col("capacity_mw").alias("capacity")).join(
        F.broadcast(costs.select("scenario", "fuel", "cost_per_mwh")), "fuel", "inner"
    )
    stack = merit_stack(offers, ["scenario", "country"])
    joined = hourly_net.join(F.broadcast(stack), "country", "inner")
    mwh = F.least(F.col("capacity"), F.greatest(F.lit(0.0), F.col("net_mwh") - F.col("before")))
    return joined.groupBy("scenario", "country", "fuel", "period").agg(F.sum(mwh).alias("mwh"))

"""Reports over a dispatch: cost, emissions, balance, checks and exports.

``production`` rows are (scenario, country, fuel, period, mwh) and
``shipments`` rows are (scenario, src, dst, period, mwh). Fuel and
scenario parameters are small fixed tables and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritgrid import schemas
from meritgrid.operators.reshape import densify, period_grid, to_wide


def _with_costs(production: DataFrame, costs: DataFrame) -> DataFrame:
    extra = [c for c in ("price_per_mwh", "kg_co2_per_mwh", "carbon_per_tonne", "cost_per_mwh", "capacity_mwh")
             if c in production.columns]
    return production.drop(*extra).join(
        F.broadcast(costs.select("scenario", "fuel", "price_per_mwh", "kg_co2_per_mwh", "carbon_per_tonne", "cost_per_mwh")),
        ["scenario", "fuel"],
        "left",
    )


def shipment_cost(shipments: DataFrame, edges: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Line cost per scenario: shipped MWh times distance times the km rate.

    Columns: scenario, line_cost.
    """
    priced = shipments.join(F.broadcast(edges.select("src", "dst", "distance_km")), ["src", "dst"], "inner").join(
        F.broadcast(scenarios.select("scenario", "cost_per_mwh_km")), "scenario", "inner"
    )
    return priced.groupBy("scenario").agg(
        F.sum(F.col("mwh") * F.col("distance_km") * F.col("cost_per_mwh_km")).alias("line_cost")
    )


def system_cost(production: DataFrame, costs: DataFrame, line_cost: DataFrame | None = None) -> DataFrame:
    """Fuel, carbon and line cost per scenario, and their sum.

    Columns: scenario, fuel_cost, carbon_cost, line_cost, total_cost.
    """
    priced = _with_costs(production, costs)
    terms = priced.groupBy("scenario").agg(
        F.sum(F.col("mwh") * F.col("price_per_mwh")).alias("fuel_cost"),
        F.sum(F.col("mwh") * F.col("kg_co2_per_mwh") / F.lit(1000.0) * F.col("carbon_per_tonne")).alias("carbon_cost"),
    )
    if line_cost is None:
        terms = terms.withColumn("line_cost", F.lit(0.0))
    else:
        terms = terms.join(line_cost, "scenario", "left").withColumn("line_cost", F.coalesce("line_cost", F.lit(0.0)))
    total = F.col("fuel_cost") + F.col("carbon_cost") + F.col("line_cost")
    return terms.select("scenario", "fuel_cost", "carbon_cost", "line_cost", total.alias("total_cost"))


def emissions_report(production: DataFrame, costs: DataFrame) -> DataFrame:
    """CO2 per scenario, country and fuel over all periods (zeros kept).

    Columns: scenario, country, fuel, mwh, kg_co2.
    """
    annual = production.groupBy("scenario", "country", "fuel").agg(F.sum("mwh").alias("mwh"))
    priced = _with_costs(annual, costs)
    return priced.select("scenario", "country", "fuel", "mwh", (F.col("mwh") * F.col("kg_co2_per_mwh")).alias("kg_co2"))


def emissions_by_level(report: DataFrame, country_codes: DataFrame) -> DataFrame:
    """The rows of ``emissions_report`` summed for the world, each continent, each country and each fuel, in one pass.

    Countries without a continent code add up under the name ``none``.
    Columns: scenario, level, name, mwh, kg_co2.
    """
    codes = country_codes.select("country", "continent")
    placed = report.join(codes, "country", "left").withColumn("continent", F.coalesce("continent", F.lit("none")))
    levels = ["continent", "country", "fuel"]
    sums = placed.groupingSets([["scenario"], *(["scenario", c] for c in levels)], "scenario", *levels).agg(
        *(F.grouping(c).alias(f"_{c}") for c in levels), F.sum("mwh").alias("mwh"), F.sum("kg_co2").alias("kg_co2")
    )
    level, name = F.lit("world"), F.lit("all")
    for c in levels:
        level, name = (F.when(F.col(f"_{c}") == 0, x).otherwise(y) for x, y in ((F.lit(c), level), (F.col(c), name)))
    return sums.select("scenario", level.alias("level"), name.alias("name"), "mwh", "kg_co2")


def emission_intensity(production: DataFrame, costs: DataFrame) -> DataFrame:
    """Average kg CO2 per MWh of real (non-backstop) generation per scenario and country.

    Columns: scenario, country, mwh, kg_co2, kg_per_mwh (null without generation).
    """
    real = _with_costs(production.where(F.col("fuel") != schemas.BACKSTOP), costs)
    totals = real.groupBy("scenario", "country").agg(
        F.sum("mwh").alias("mwh"), F.sum(F.col("mwh") * F.col("kg_co2_per_mwh")).alias("kg_co2")
    )
    return totals.withColumn(
        "kg_per_mwh", F.when(F.col("mwh") != 0, F.col("kg_co2") / F.col("mwh"))
    )


def node_balance(
    production: DataFrame,
    net: DataFrame,
    scenarios: DataFrame,
    shipments: DataFrame | None = None,
    edges: DataFrame | None = None,
) -> DataFrame:
    """Energy balance per scenario, country and period.

    surplus = generated + inflow - outflow - net demand; a line multiplier
    scales what a shipment delivers and draws. Violations use a relative
    tolerance of 1e-6.
    Columns: scenario, country, period, generated, inflow, outflow, surplus, violated.
    """
    entries = production.select("scenario", "country", "period", F.col("mwh").alias("generated"),
                                F.lit(0.0).alias("inflow"), F.lit(0.0).alias("outflow"))
    if shipments is not None and edges is not None:
        lines = shipments.join(F.broadcast(edges.select("src", "dst", "line")), ["src", "dst"], "inner")
        moved = F.col("mwh") * F.col("line")
        inflow = lines.select("scenario", F.col("dst").alias("country"), "period", F.lit(0.0).alias("generated"),
                              moved.alias("inflow"), F.lit(0.0).alias("outflow"))
        outflow = lines.select("scenario", F.col("src").alias("country"), "period", F.lit(0.0).alias("generated"),
                               F.lit(0.0).alias("inflow"), moved.alias("outflow"))
        entries = entries.unionByName(inflow).unionByName(outflow)
    sums = entries.groupBy("scenario", "country", "period").agg(
        F.sum("generated").alias("generated"), F.sum("inflow").alias("inflow"), F.sum("outflow").alias("outflow")
    )
    grid = net.crossJoin(F.broadcast(scenarios.select("scenario")))
    joined = grid.join(sums, ["scenario", "country", "period"], "left").select(
        "scenario", "country", "period", "net_mwh",
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("generated", "inflow", "outflow")],
    )
    surplus = F.col("generated") + F.col("inflow") - F.col("outflow") - F.col("net_mwh")
    tol = F.lit(1e-6) * F.greatest(F.lit(1.0), F.abs("net_mwh"))
    return joined.select(
        "scenario", "country", "period", "generated", "inflow", "outflow",
        surplus.alias("surplus"), (surplus < -tol).alias("violated"),
    )


def trade_flows_annual(shipments: DataFrame, edges: DataFrame) -> DataFrame:
    """Energy delivered each way between two countries over the year, and the net.

    Each unordered pair appears once, as (country_a, country_b) with
    country_a < country_b; a shipment delivers its MWh times the line
    multiplier. One grouped aggregation over the shipments, whose size is
    set by lines and periods.
    Columns: scenario, country_a, country_b, a_to_b_mwh, b_to_a_mwh,
    net_export_mwh (a_to_b - b_to_a, exports of country_a).
    """
    lines = shipments.join(F.broadcast(edges.select("src", "dst", "line")), ["src", "dst"], "inner")
    delivered = F.col("mwh") * F.col("line")
    paired = lines.select(
        "scenario",
        F.least("src", "dst").alias("country_a"),
        F.greatest("src", "dst").alias("country_b"),
        (F.col("src") < F.col("dst")).alias("_a_sends"),
        delivered.alias("_mwh"),
    )
    sums = paired.groupBy("scenario", "country_a", "country_b").agg(
        F.sum(F.when(F.col("_a_sends"), F.col("_mwh")).otherwise(F.lit(0.0))).alias("a_to_b_mwh"),
        F.sum(F.when(~F.col("_a_sends"), F.col("_mwh")).otherwise(F.lit(0.0))).alias("b_to_a_mwh"),
    )
    return sums.withColumn("net_export_mwh", F.col("a_to_b_mwh") - F.col("b_to_a_mwh"))


def capacity_check(production: DataFrame, offers: DataFrame) -> DataFrame:
    """Every dispatched amount against its offer: never negative, never above capacity.

    Columns: scenario, country, fuel, period, mwh, capacity_mwh, headroom, violated.
    """
    keys = ["scenario", "country", "fuel", "period"]
    joined = production.select(*keys, "mwh").join(offers.select(*keys, "capacity_mwh"), keys, "left")
    headroom = F.col("capacity_mwh") - F.col("mwh")
    return joined.select(
        *keys, "mwh", "capacity_mwh", headroom.alias("headroom"),
        ((F.col("mwh") < 0) | (headroom < 0) | headroom.isNull()).alias("violated"),
    )


def line_check(shipments: DataFrame, scenarios: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Every shipment against zero and the scenario's per-direction line limit.

    Columns: scenario, src, dst, period, mwh, line_limit_mwh, headroom, violated.
    """
    joined = shipments.join(F.broadcast(scenarios.select("scenario", "line_limit_mwh")), "scenario", "inner")
    headroom = F.col("line_limit_mwh") - F.col("mwh")
    tol = F.lit(tolerance) * F.greatest(F.lit(1.0), F.col("line_limit_mwh"))
    return joined.select(
        "scenario", "src", "dst", "period", "mwh", "line_limit_mwh", headroom.alias("headroom"),
        ((F.col("mwh") < -tol) | (headroom < -tol)).alias("violated"),
    )


def production_table(production: DataFrame, capacity: DataFrame, scenario: str) -> DataFrame:
    """Dense generation export of one scenario: every country, fuel and period.

    Columns: x1, iso, fuel, period.
    """
    countries = capacity.select(F.col("country").alias("iso")).distinct()
    fuels = capacity.select("fuel").distinct()
    facts = production.where(F.col("scenario") == scenario).select(F.col("country").alias("iso"), "fuel", "period", "mwh")
    dense = densify([period_grid(countries), fuels], facts, ["iso", "fuel", "period"], "mwh")
    return dense.select(F.col("mwh").alias("x1"), "iso", "fuel", "period")


def shipment_table(shipments: DataFrame, countries: DataFrame, scenario: str) -> DataFrame:
    """Dense trade export of one scenario: every ordered country pair and period.

    Self pairs and zeros are included, as in the model's output layout.
    Columns: x1, from, to, period.
    """
    src = countries.select(F.col("country").alias("src")).distinct()
    dst = countries.select(F.col("country").alias("dst")).distinct()
    facts = shipments.where(F.col("scenario") == scenario).select("src", "dst", "period", "mwh")
    dense = densify([period_grid(src), dst], facts, ["src", "dst", "period"], "mwh")
    return dense.select(F.col("mwh").alias("x1"), F.col("src").alias("from"), F.col("dst").alias("to"), "period")


def shipment_matrix(shipments: DataFrame, scenarios: DataFrame, countries: list[str]) -> DataFrame:
    """Origin by destination matrix per scenario and period, one column per destination.

    Every scenario, period and origin has a row, those that ship nothing too.

    Columns: scenario, period, src, then one double column per country.
    """
    wide = to_wide(shipments, ["scenario", "period", "src"], "dst", "mwh", countries, fill=0.0)
    origins = scenarios.sparkSession.createDataFrame([(c,) for c in countries], "src string")
    grid = period_grid(origins).crossJoin(scenarios.select("scenario"))
    return grid.join(wide, ["scenario", "period", "src"], "left").fillna(0.0, countries).select(wide.columns)


def scenario_sweep(production: DataFrame, costs: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Total cost, emissions and unserved energy per scenario.

    Columns: scenario, carbon_per_tonne, total_cost, kg_co2, unserved_mwh.
    """
    priced = _with_costs(production, costs)
    totals = priced.groupBy("scenario").agg(
        F.sum(F.col("mwh") * F.col("cost_per_mwh")).alias("total_cost"),
        F.sum(F.col("mwh") * F.col("kg_co2_per_mwh")).alias("kg_co2"),
        F.sum(F.when(F.col("fuel") == schemas.BACKSTOP, F.col("mwh")).otherwise(F.lit(0.0))).alias("unserved_mwh"),
    )
    return scenarios.select("scenario", "carbon_per_tonne").join(totals, "scenario", "inner").select(
        "scenario", "carbon_per_tonne", "total_cost", "kg_co2", "unserved_mwh"
    )


def unserved_energy(production: DataFrame, net: DataFrame) -> DataFrame:
    """Energy taken from the backstop, per scenario, country and period.

    Columns: scenario, country, period, unserved_mwh, share (of net demand).
    """
    backstop = production.where((F.col("fuel") == schemas.BACKSTOP) & (F.col("mwh") > 0))
    joined = backstop.join(net, ["country", "period"], "left")
    return joined.select(
        "scenario", "country", "period", F.col("mwh").alias("unserved_mwh"),
        F.try_divide(F.col("mwh"), F.col("net_mwh")).alias("share"),
    )


def peak_demand_monthly(hourly: DataFrame) -> DataFrame:
    """Highest hourly demand per country and period, its hour (earliest on ties)
    and the number of hours with data.

    ``hourly`` has country, ts, period, demand_mwh.
    Columns: country, period, peak_mwh, peak_ts, hours.
    """
    best = F.min(F.struct((-F.col("demand_mwh")).alias("neg"), F.col("ts").alias("ts")))
    agg = hourly.groupBy("country", "period").agg(best.alias("_b"), F.count(F.lit(1)).alias("hours"))
    return agg.select("country", "period", (-F.col("_b.neg")).alias("peak_mwh"), F.col("_b.ts").alias("peak_ts"), "hours")


def capacity_adequacy(capacity: DataFrame, peaks: DataFrame) -> DataFrame:
    """Reserve margin of real dispatchable capacity over peak hourly demand.

    Columns: country, period, firm_mw, peak_mwh, margin, short.
    """
    firm = capacity.where(F.col("fuel") != schemas.BACKSTOP).groupBy("country").agg(
        F.sum("capacity_mw").alias("firm_mw")
    )
    joined = firm.join(peaks.select("country", "period", "peak_mwh"), "country", "inner")
    margin = F.when(F.col("peak_mwh") != 0, F.col("firm_mw") / F.col("peak_mwh") - F.lit(1.0))
    return joined.select(
        "country", "period", "firm_mw", "peak_mwh", margin.alias("margin"),
        (F.col("firm_mw") < F.col("peak_mwh")).alias("short"),
    )


def load_duration_quantiles(hourly: DataFrame, quantiles: list[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of hourly demand per country (a load-duration curve).

    ``percentile_approx`` keeps a bounded sketch per country and merges
    partial sketches, so no country's hours are gathered in one place; its
    rank error is at most 1/accuracy of the country's hour count.
    Columns: country, q, demand_mwh.
    """
    qs = [float(q) for q in quantiles]
    agg = hourly.groupBy("country").agg(F.percentile_approx("demand_mwh", qs, accuracy).alias("_v"))
    zipped = agg.select("country", F.posexplode("_v").alias("_i", "demand_mwh"))
    q_of = F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1)
    return zipped.select("country", q_of.alias("q"), "demand_mwh")

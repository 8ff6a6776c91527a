"""Runnable jobs: each reads the raw tables under ``root`` and returns a DataFrame.

Every function here takes ``(spark, root)``; jobs that publish tables also
take ``out``, a folder for their outputs (by default a fresh run folder
under ``spark.checkpoint.dir``). Written outputs replace earlier output,
and the DataFrame returned by a publishing job is read back from what it
wrote, which cuts the lineage: a lost executor later re-reads files instead
of recomputing the whole plan.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritgrid import schemas
from meritgrid.operators import capacity as cap
from meritgrid.operators import carbon, dispatch, forecast, network, periods, plants, prepare, prices, quality, readings, reliability, reports, validate
from meritgrid.operators.reshape import to_wide
from meritgrid.plans.model import ALL_TABLES, DISPATCH_TABLES, ISOLATED, DispatchModel
from meritgrid.sources.files import write_csv, write_parquet
from meritgrid.workspace import run_folder

# Quantiles of the load-duration curve.
LOAD_DURATION_QUANTILES = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]
MONTH_COLUMNS = [f"m{m:02d}" for m in range(1, schemas.N_PERIODS + 1)]
WIDE_FUELS = schemas.FUELS + [schemas.BACKSTOP]


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out.rstrip("/") if out else run_folder(spark, name)


def _publish(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet (replacing earlier output) and read it back."""
    write_parquet(df, path, partition_by)
    back = spark.read.parquet(path)
    return back.select(*df.columns)


def _dispatched(spark: SparkSession, root: str) -> DispatchModel:
    """A model whose capacity and net demand are written once, since dispatch and its reports read both several times."""
    return DispatchModel(spark, root, materialize=True, tables=frozenset({"capacity", "net_demand"}))


# Lookups and reshaping ------------------------------------------------------

def geography(spark: SparkSession, root: str) -> DataFrame:
    return DispatchModel(spark, root).geography


def fuel_params(spark: SparkSession, root: str) -> DataFrame:
    return DispatchModel(spark, root).params


def transmission_edges(spark: SparkSession, root: str) -> DataFrame:
    return DispatchModel(spark, root).edges


def history_long(spark: SparkSession, root: str) -> DataFrame:
    return validate.history_long(DispatchModel(spark, root).raw.power_history)


def hydro_profiles_long(spark: SparkSession, root: str) -> DataFrame:
    return prepare.hydro_profiles_long(DispatchModel(spark, root).raw.hydro_profiles)


# Capacity -------------------------------------------------------------------

def asset_attributes(spark: SparkSession, root: str) -> DataFrame:
    return cap.asset_attributes(DispatchModel(spark, root).raw.asset_properties)


def plant_capacity(spark: SparkSession, root: str) -> DataFrame:
    return DispatchModel(spark, root).plants


def country_capacity(spark: SparkSession, root: str) -> DataFrame:
    return DispatchModel(spark, root).capacity


def country_capacity_skip_nulls(spark: SparkSession, root: str) -> DataFrame:
    return cap.country_capacity(DispatchModel(spark, root).plants, skip_nulls=True)


def model_dimensions(spark: SparkSession, root: str) -> DataFrame:
    return cap.model_dimensions(DispatchModel(spark, root).capacity)


def energy_capacity(spark: SparkSession, root: str) -> DataFrame:
    return DispatchModel(spark, root).energy


def property_sheet_issues(spark: SparkSession, root: str) -> DataFrame:
    return cap.property_sheet_issues(DispatchModel(spark, root).raw.asset_properties)


def capacity_wide(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Country capacity as the model's wide input, also written as headed CSV."""
    m = DispatchModel(spark, root)
    wide = to_wide(m.capacity, ["country"], "fuel", "capacity_mw", WIDE_FUELS, fill=0.0)
    folder = _out(spark, out, "capacity_wide")
    result = _publish(spark, wide, f"{folder}/parquet")
    write_csv(result, f"{folder}/capacity_wide.csv", order_by=["country"])
    return result


# Prices ---------------------------------------------------------------------

def price_quotes(spark: SparkSession, root: str) -> DataFrame:
    return DispatchModel(spark, root).quotes


def continent_prices(spark: SparkSession, root: str) -> DataFrame:
    return DispatchModel(spark, root).continent_prices


def country_prices(spark: SparkSession, root: str) -> DataFrame:
    return DispatchModel(spark, root).country_prices


def country_prices_wide(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-country fuel prices as the prepared wide price table, also written as CSV."""
    m = DispatchModel(spark, root)
    wide = to_wide(m.country_prices, ["country"], "fuel", "price", WIDE_FUELS)
    every = m.raw.country_codes.select("country").distinct().join(wide, "country", "left")
    folder = _out(spark, out, "country_prices_wide")
    result = _publish(spark, every.select("country", *WIDE_FUELS), f"{folder}/parquet")
    write_csv(result, f"{folder}/country_prices_wide.csv", order_by=["country"])
    return result


# Readings and monthly inputs -------------------------------------------------

def _ingest(spark: SparkSession, checked: DataFrame, folder: str, clean_cols: list[str],
            quarantine_cols: list[str], partition_by: list[str]) -> DataFrame:
    """Write checked readings once, partitioned by outcome, and return the clean table.

    Under ``folder/readings`` the ``outcome=clean`` folder is the clean table
    (partitioned further by ``partition_by``) and ``outcome=quarantine``
    holds the rejected readings with their reason.
    """
    path = f"{folder}/readings"
    columns = list(dict.fromkeys(clean_cols + quarantine_cols)) + ["outcome"]
    checked = checked.select(*columns)
    # Rebalancing gives each partition folder few files, and splits the large ones.
    write_parquet(checked.hint("rebalance", "outcome", *partition_by), path, partition_by=["outcome"] + partition_by)
    return spark.read.schema(checked.schema).parquet(path).where("outcome = 'clean'").select(*clean_cols)


def ingest_load_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean long table of meter readings, plus a quarantine of rejected ones, from one pass."""
    raw = DispatchModel(spark, root).raw.load_readings
    folder = _out(spark, out, "ingest_load_readings")
    return _ingest(spark, readings.checked_load_readings(readings.dealt_by_reading(raw)), folder, readings.LOAD_CLEAN_COLUMNS,
                   readings.LOAD_QUARANTINE_COLUMNS, ["period"])


def load_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return readings.quarantined_load_readings(DispatchModel(spark, root).raw.load_readings)


def ingest_plant_output(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean long table of plant readings, plus a quarantine of unparseable ones, from one pass."""
    raw = DispatchModel(spark, root).raw.plant_output
    folder = _out(spark, out, "ingest_plant_output")
    return _ingest(spark, readings.checked_plant_output(readings.dealt_by_reading(raw)), folder, readings.PLANT_CLEAN_COLUMNS,
                   readings.PLANT_QUARANTINE_COLUMNS, ["source", "period"])


def demand_monthly(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    m = DispatchModel(spark, root)
    return _publish(spark, m.demand, f"{_out(spark, out, 'demand_monthly')}/demand")


def state_demand_monthly(spark: SparkSession, root: str) -> DataFrame:
    return prepare.state_demand_monthly(DispatchModel(spark, root).raw.load_readings)


def hourly_national_demand(spark: SparkSession, root: str) -> DataFrame:
    return DispatchModel(spark, root).hourly_demand.select("country", "ts", "demand_mwh")


def solar_monthly(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    m = DispatchModel(spark, root)
    return _publish(spark, m.solar, f"{_out(spark, out, 'solar_monthly')}/solar")


def wind_monthly(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    m = DispatchModel(spark, root)
    return _publish(spark, m.wind, f"{_out(spark, out, 'wind_monthly')}/wind")


def plant_monthly_output(spark: SparkSession, root: str) -> DataFrame:
    return prepare.plant_monthly_output(DispatchModel(spark, root).raw.plant_output)


def outage_hours(spark: SparkSession, root: str) -> DataFrame:
    return prepare.outage_hours(DispatchModel(spark, root).raw.plant_output)


def hydro_monthly(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    m = DispatchModel(spark, root)
    return _publish(spark, m.hydro, f"{_out(spark, out, 'hydro_monthly')}/hydro")


def hydro_aligned(spark: SparkSession, root: str) -> DataFrame:
    return DispatchModel(spark, root).hydro_by_country


def renewables_aligned(spark: SparkSession, root: str) -> DataFrame:
    return DispatchModel(spark, root).renewables


def net_demand(spark: SparkSession, root: str) -> DataFrame:
    return _dispatched(spark, root).net


def demand_wide(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Monthly demand as the model's wide input (m01..m12), also written as CSV."""
    m = DispatchModel(spark, root)
    wide = to_wide(m.demand, ["country"], "period", "demand_mwh", list(range(1, schemas.N_PERIODS + 1)), MONTH_COLUMNS)
    folder = _out(spark, out, "demand_wide")
    result = _publish(spark, wide, f"{folder}/parquet")
    write_csv(result, f"{folder}/demand_wide.csv", order_by=["country"])
    return result


def prepare_model_inputs(
    spark: SparkSession, root: str, out: str | None = None, model: DispatchModel | None = None
) -> DataFrame:
    """The whole preparation job: write every monthly model input.

    Writes demand, capacity, prices, hydro, solar and wind (and the aligned
    renewables and fuel parameters) as Parquet under ``out``, and the
    model's wide files as headed CSV under ``out/csv``; returns one row per
    written table with its path and row count. The tables are those of one
    materialised model, so a caller that goes on to dispatch passes the
    same ``model`` and its later stages start from these files.
    """
    folder = _out(spark, out, "prepare_model_inputs")
    m = model or DispatchModel(spark, root, materialize=True, folder=folder, tables=ALL_TABLES)
    tables = {
        "demand": m.demand,
        "capacity": m.capacity,
        "prices": m.country_prices,
        "hydro": m.hydro,
        "hydro_aligned": m.hydro_by_country,
        "solar": m.solar,
        "wind": m.wind,
        "renewables": m.renewables,
        "fuel_params": m.params,
    }
    write_csv(
        to_wide(tables["demand"], ["country"], "period", "demand_mwh", list(range(1, schemas.N_PERIODS + 1)), MONTH_COLUMNS),
        f"{folder}/csv/demand", order_by=["country"],
    )
    write_csv(to_wide(tables["capacity"], ["country"], "fuel", "capacity_mw", WIDE_FUELS, fill=0.0),
              f"{folder}/csv/generator", order_by=["country"])
    write_csv(to_wide(tables["prices"], ["country"], "fuel", "price", WIDE_FUELS), f"{folder}/csv/price",
              order_by=["country"])
    counts = None
    for name, df in tables.items():
        path = m.written.get(name, f"{folder}/{name}")
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), F.lit(path).alias("path"), "rows"
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts


# No-trade dispatch and its reports --------------------------------------------

def marginal_cost(spark: SparkSession, root: str) -> DataFrame:
    return DispatchModel(spark, root).costs.select("scenario", "fuel", "cost_per_mwh")


def supply_offers(spark: SparkSession, root: str) -> DataFrame:
    return _dispatched(spark, root).offers


def merit_order_dispatch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """No-trade dispatch of every scenario, written partitioned by scenario."""
    m = _dispatched(spark, root)
    production = m.production.select("scenario", "country", "fuel", "period", "mwh")
    return _publish(spark, production, f"{_out(spark, out, 'merit_order_dispatch')}/production", ["scenario"])


def system_cost(spark: SparkSession, root: str) -> DataFrame:
    m = _dispatched(spark, root)
    return reports.system_cost(m.production, m.costs)


def emissions_report(spark: SparkSession, root: str) -> DataFrame:
    m = _dispatched(spark, root)
    return reports.emissions_report(m.production, m.costs)


def emission_intensity(spark: SparkSession, root: str) -> DataFrame:
    m = _dispatched(spark, root)
    return reports.emission_intensity(m.production, m.costs)


def node_balance(spark: SparkSession, root: str) -> DataFrame:
    m = _dispatched(spark, root)
    return reports.node_balance(m.production, m.net, m.scenarios)


def capacity_check(spark: SparkSession, root: str) -> DataFrame:
    m = _dispatched(spark, root)
    return reports.capacity_check(m.production, m.offers)


def production_table(spark: SparkSession, root: str, scenario: str = ISOLATED, out: str | None = None) -> DataFrame:
    """Dense generation export of one scenario, written as CSV ordered by period, fuel, iso."""
    m = _dispatched(spark, root)
    dense = reports.production_table(m.production, m.capacity, scenario)
    folder = _out(spark, out, "production_table")
    result = _publish(spark, dense, f"{folder}/parquet")
    write_csv(result, f"{folder}/production.csv", order_by=["period", "fuel", "iso"])
    return result


def scenario_sweep(spark: SparkSession, root: str) -> DataFrame:
    m = _dispatched(spark, root)
    return reports.scenario_sweep(m.production, m.costs, m.scenarios)


def unserved_energy(spark: SparkSession, root: str) -> DataFrame:
    m = _dispatched(spark, root)
    return reports.unserved_energy(m.production, m.net)


def pooled_continent_dispatch(spark: SparkSession, root: str) -> DataFrame:
    """Merit order over each continent as one market; a country without a code is its own market."""
    m = _dispatched(spark, root)
    regions = m.countries.join(m.raw.country_codes, "country", "left").select(
        "country", F.coalesce("continent", "country").alias("region")
    )
    pooled = dispatch.pooled_dispatch(m.offers, m.net, regions)
    return pooled.select("scenario", F.col("region").alias("continent"), "period", "net_mwh", "cost")


def hourly_merit_order_dispatch(spark: SparkSession, root: str) -> DataFrame:
    m = _dispatched(spark, root)
    hourly_net = prepare.hourly_net_demand(
        m.hourly_demand, prepare.hourly_renewables(m.raw.plant_output), m.countries
    )
    return dispatch.hourly_merit_order_dispatch(hourly_net, m.capacity, m.costs)


def emissions_by_level(spark: SparkSession, root: str) -> DataFrame:
    m = DispatchModel(spark, root, materialize=True)
    return reports.emissions_by_level(reports.emissions_report(m.production, m.costs), m.raw.country_codes)


def carbon_price_curve(spark: SparkSession, root: str) -> DataFrame:
    """One dispatch for each order of the fuels by cost, over all carbon prices from 0 upward."""
    m = DispatchModel(spark, root, materialize=True)
    params = m.params.join(m.capacity.select("fuel").distinct(), "fuel", "left_semi")
    return carbon.carbon_price_curve(carbon.carbon_steps(params), params, m.energy, m.net)


def weekly_dispatch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """No-trade dispatch of calendar weeks; generation per fuel is written partitioned by scenario."""
    m = DispatchModel(spark, root, materialize=True, tables=DISPATCH_TABLES | {"hourly_demand"})
    demand = m.hourly_demand.join(m.countries, "country", "left_semi")
    net = periods.net_demand_in_periods(
        demand, prepare.hourly_renewables(m.raw.plant_output), m.hydro_by_country, m.countries, periods.calendar_weeks(demand)
    )
    folder = _out(spark, out, "weekly_dispatch")
    sold = periods.dispatch_periods(_publish(spark, net, f"{folder}/net_demand"), m.capacity, m.costs)
    report = periods.period_report(_publish(spark, sold, f"{folder}/generation", ["scenario"]))
    week = F.date_from_unix_date((F.unix_seconds("start") / periods.DAY).cast("int"))
    return report.select("scenario", "country", week.alias("week_start"), "demand_mwh", "net_mwh", "unserved_mwh", "cost")


def plant_dispatch(spark: SparkSession, root: str) -> DataFrame:
    """Which generators run over the year, by heat rate and local fuel price, per scenario."""
    m = _dispatched(spark, root)
    offers = plants.plant_costs(cap.plant_sheet(m.raw.asset_properties), m.params, m.country_prices, m.scenarios)
    return plants.dispatch_plants(offers, m.net)


def loss_of_load(spark: SparkSession, root: str) -> DataFrame:
    """Expected hours and energy short per country when generators fail at random."""
    m = DispatchModel(spark, root, materialize=True, tables=frozenset({"hourly_demand"}))
    return reliability.loss_of_load(cap.dispatchable_plants(m.plants), m.hourly_demand)


def load_forecast(spark: SparkSession, root: str, since: datetime = datetime(2023, 12, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Forecast the meter readings from ``since`` on, beside what was then measured."""
    return forecast.forecast_readings(readings.valid_load_readings(DispatchModel(spark, root).raw.load_readings), since)


def peak_demand_monthly(spark: SparkSession, root: str) -> DataFrame:
    return reports.peak_demand_monthly(DispatchModel(spark, root).hourly_demand)


def capacity_adequacy(spark: SparkSession, root: str) -> DataFrame:
    m = _dispatched(spark, root)
    return reports.capacity_adequacy(m.capacity, reports.peak_demand_monthly(m.hourly_demand))


def load_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.load_duration_quantiles(DispatchModel(spark, root).hourly_demand, LOAD_DURATION_QUANTILES)


# Feed monitoring --------------------------------------------------------------

def late_reading_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_reading_report(DispatchModel(spark, root).raw.load_readings)


def meter_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.meter_coverage(DispatchModel(spark, root).raw.load_readings)


def approx_meter_count(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_meter_count(DispatchModel(spark, root).raw.load_readings)


def duplicate_reading_report(spark: SparkSession, root: str) -> DataFrame:
    raw = DispatchModel(spark, root).raw
    return quality.duplicate_reading_report(raw.load_readings, raw.plant_output)


# Trade dispatch --------------------------------------------------------------

class TradeRun:
    """One run of the trade dispatch, written once and read by every report.

    The solver's tagged output is written once, partitioned by kind, and the
    production and shipment tables are written from it (partitioned by
    scenario); the small status table is read from its own ``kind``
    partition. ``model`` lets a caller share the model (and its written
    inputs) with the other stages of a run.
    """

    def __init__(
        self, spark: SparkSession, root: str, out: str | None = None, model: DispatchModel | None = None
    ):
        self.model = model or DispatchModel(spark, root, materialize=True)
        self.folder = _out(spark, out, "network_dispatch")
        m = self.model
        solved = network.network_dispatch(m.net, m.offers, m.edges, m.scenarios)
        self.solved = _publish(spark, solved, f"{self.folder}/solved", ["kind"])
        self.production = _publish(spark, network.production_of(self.solved), f"{self.folder}/production", ["scenario"])
        self.shipments = _publish(spark, network.shipments_of(self.solved), f"{self.folder}/shipments", ["scenario"])
        self.status = network.status_of(self.solved)


def network_dispatch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole trade dispatch job; returns the solver status per scenario and period."""
    return TradeRun(spark, root, out).status


def network_dispatch_cost(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    run = TradeRun(spark, root, out)
    return run.status.groupBy("scenario").agg(F.sum("total_cost").alias("total_cost"))


def line_check(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    run = TradeRun(spark, root, out)
    return reports.line_check(run.shipments, run.model.scenarios)


def shipment_table(spark: SparkSession, root: str, scenario: str = "base", out: str | None = None) -> DataFrame:
    """Dense trade export of one scenario, written as CSV ordered by period, to, from."""
    run = TradeRun(spark, root, out)
    dense = reports.shipment_table(run.shipments, run.model.countries, scenario)
    result = _publish(spark, dense, f"{run.folder}/shipment_table")
    write_csv(result, f"{run.folder}/shipments.csv", order_by=["period", "to", "from"])
    return result


def shipment_matrix(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Origin by destination matrix per scenario and period.

    The destination columns are the sorted model countries; this one small
    list (bounded by the number of countries) is read on the driver to fix
    the output schema.
    """
    run = TradeRun(spark, root, out)
    countries = sorted(r["country"] for r in run.model.countries.collect())
    return reports.shipment_matrix(run.shipments, run.model.scenarios, countries)


def trade_system_cost(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cost of the trade dispatch per scenario, split into fuel, carbon and lines."""
    run = TradeRun(spark, root, out)
    m = run.model
    return reports.system_cost(run.production, m.costs, reports.shipment_cost(run.shipments, m.edges, m.scenarios))


def trade_compare_to_history(spark: SparkSession, root: str, scenario: str = "base", out: str | None = None) -> DataFrame:
    """Annual generation of the trade dispatch against historical generation, to validate the model with trade."""
    run = TradeRun(spark, root, out)
    annual = validate.annual_production(run.production.where(F.col("scenario") == scenario))
    return validate.compare_to_history(run.model.raw.power_history, annual)


def trade_node_balance(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Energy balance of the trade dispatch per scenario, country and period.

    As ``node_balance``, with inflow and outflow the delivered shipments
    (MWh times the line multiplier); a negative surplus marks unmet demand.
    """
    run = TradeRun(spark, root, out)
    m = run.model
    return reports.node_balance(run.production, m.net, m.scenarios, run.shipments, m.edges)


def trade_flows_annual(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Annual energy exchanged per country pair and scenario in the trade dispatch, with the net."""
    run = TradeRun(spark, root, out)
    return reports.trade_flows_annual(run.shipments, run.model.edges)


def marginal_price(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Marginal price of energy per scenario, country and period in the trade dispatch.

    The cost of serving one more MWh of demand in that country and month,
    given the least-cost dispatch with trade: the price zones of the model.
    """
    return network.prices_of(TradeRun(spark, root, out).solved)


def line_limit_sensitivity(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Least cost with trade against the no-trade cost, per scenario."""
    run = TradeRun(spark, root, out)
    m = run.model
    trade = run.status.groupBy("scenario").agg(F.sum("total_cost").alias("trade_cost"))
    isolated = reports.system_cost(m.production, m.costs).select("scenario", F.col("total_cost").alias("isolated_cost"))
    joined = m.scenarios.select("scenario", "line_limit_mwh").join(trade, "scenario").join(isolated, "scenario")
    return joined.select(
        "scenario", "line_limit_mwh", "trade_cost", "isolated_cost",
        F.when(F.col("line_limit_mwh") == 0, F.lit(0.0))
        .otherwise(F.col("isolated_cost") - F.col("trade_cost")).alias("saving"),
    )


# Validation --------------------------------------------------------------------

def annual_production(spark: SparkSession, root: str) -> DataFrame:
    return _dispatched(spark, root).annual


def compare_to_history(spark: SparkSession, root: str) -> DataFrame:
    return _dispatched(spark, root).comparison


def ratio_matrix(spark: SparkSession, root: str) -> DataFrame:
    m = _dispatched(spark, root)
    return validate.ratio_matrix(m.comparison, validate.history_fuels(m.raw.power_history))


def accuracy_points(spark: SparkSession, root: str) -> DataFrame:
    return validate.accuracy_points(_dispatched(spark, root).comparison)


def history_validation(
    spark: SparkSession, root: str, out: str | None = None, model: DispatchModel | None = None
) -> DataFrame:
    """The whole validation job: compare, then write the ratio matrix and chart points."""
    m = model or _dispatched(spark, root)
    folder = _out(spark, out, "history_validation")
    comparison = _publish(spark, m.comparison, f"{folder}/comparison")
    fuels = validate.history_fuels(m.raw.power_history)
    write_csv(validate.ratio_matrix(comparison, fuels), f"{folder}/ratio_matrix", order_by=["country", "year"])
    write_csv(validate.accuracy_points(comparison), f"{folder}/accuracy_points", order_by=["country", "year", "fuel"])
    return comparison


def full_model_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Prepare inputs, dispatch every scenario with trade, validate: one scheduled job.

    Returns one row per scenario: least cost with trade, unserved energy,
    number of periods solved to optimality, and the no-trade cost.
    """
    folder = _out(spark, out, "full_model_run")
    m = DispatchModel(spark, root, materialize=True, folder=f"{folder}/inputs", tables=ALL_TABLES)
    prepare_model_inputs(spark, root, f"{folder}/inputs", model=m)
    run = TradeRun(spark, root, f"{folder}/dispatch", model=m)
    history_validation(spark, root, f"{folder}/validation", model=m)
    summary = run.status.groupBy("scenario").agg(
        F.sum("total_cost").alias("trade_cost"),
        F.sum("unserved_mwh").alias("unserved_mwh"),
        F.count_if(F.col("status") == "optimal").alias("periods_optimal"),
    )
    isolated = reports.system_cost(m.production, m.costs).select("scenario", F.col("total_cost").alias("isolated_cost"))
    return summary.join(isolated, "scenario", "left")

"""The dispatch model's derived tables, built lazily from the raw tables.

``DispatchModel`` wires the operators together once, so every job reuses
the same plan fragments (capacity, demand, offers, dispatch) instead of
restating them. Nothing is computed until a job runs an action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritgrid.operators import capacity as cap
from meritgrid.operators import dispatch, network, prepare, prices, validate
from meritgrid.sources.tables import RawTables
from meritgrid.workspace import run_folder

# Scenario with no trade (line limit 0) that validation compares with history.
ISOLATED = "isolated"

# Tables a materialised model writes by default: the ones every dispatch
# report reads. Preparation jobs also write the monthly inputs.
DISPATCH_TABLES = frozenset({"capacity", "net_demand", "marginal_cost", "merit_order_production"})
INPUT_TABLES = frozenset({
    "demand", "feeds", "solar", "wind", "hydro", "hydro_aligned", "renewables", "fuel_params", "prices",
})
ALL_TABLES = DISPATCH_TABLES | INPUT_TABLES


class DispatchModel:
    """Derived inputs and results of the dispatch model over one set of raw tables.

    With ``materialize=True`` the model-sized tables that many results
    share (monthly demand and renewables, capacity, prices, costs, net
    demand and the no-trade dispatch) are written once, when first used, as
    Parquet tables named after the attribute under ``folder`` (by default a
    run folder under ``spark.checkpoint.dir``) and read back; ``tables``
    names which ones (``DISPATCH_TABLES`` unless given). Each is then
    computed once per run, the raw readings are scanned once per rollup, and
    later plans start from files instead of re-deriving them (this also cuts
    their lineage). Jobs that publish many results from one run pass
    ``materialize=True`` and share one model between their stages;
    single-result jobs stay lazy, where one optimised plan is cheaper than
    writing and re-reading its parts.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fmt: str = "parquet",
        materialize: bool = False,
        folder: str | None = None,
        tables: frozenset[str] = DISPATCH_TABLES,
    ):
        self.spark = spark
        self.raw = RawTables(spark, root, fmt)
        self.materialize = materialize
        self.tables = tables
        self._folder = folder.rstrip("/") if folder else None
        self.written: dict[str, str] = {}

    def _shared(self, df: DataFrame, name: str) -> DataFrame:
        if not self.materialize or name not in self.tables:
            return df
        if self._folder is None:
            self._folder = run_folder(self.spark, "model")
        path = f"{self._folder}/{name}"
        df.write.mode("overwrite").parquet(path)
        self.written[name] = path
        return self.spark.read.parquet(path).select(*df.columns)

    # Capacity and dimensions -------------------------------------------------
    @cached_property
    def plants(self) -> DataFrame:
        return cap.plant_capacity(self.raw.asset_properties)

    @cached_property
    def capacity(self) -> DataFrame:
        return self._shared(cap.country_capacity(self.plants), "capacity")

    @cached_property
    def countries(self) -> DataFrame:
        return cap.model_countries(self.capacity)

    @cached_property
    def energy(self) -> DataFrame:
        return cap.energy_capacity(self.capacity)

    # Demand and renewables ---------------------------------------------------
    @cached_property
    def demand(self) -> DataFrame:
        return self._shared(prepare.demand_monthly(self.raw.load_readings, self.countries), "demand")

    @cached_property
    def feeds(self) -> DataFrame:
        """Solar and wind per source, country and period, from one pass over plant output."""
        return self._shared(prepare.renewable_monthly_by_source(self.raw.plant_output), "feeds")

    def _feed(self, source: str) -> DataFrame:
        return self.feeds.where(F.col("source") == source).select("country", "period", "generation_mwh")

    @cached_property
    def solar(self) -> DataFrame:
        return self._shared(self._feed("solar"), "solar")

    @cached_property
    def wind(self) -> DataFrame:
        return self._shared(self._feed("wind"), "wind")

    @cached_property
    def hydro(self) -> DataFrame:
        return self._shared(prepare.hydro_monthly(self.raw.hydro_profiles), "hydro")

    @cached_property
    def hydro_by_country(self) -> DataFrame:
        return self._shared(prepare.hydro_aligned(self.hydro, self.countries), "hydro_aligned")

    @cached_property
    def renewables(self) -> DataFrame:
        return self._shared(prepare.renewables_by_feed(self.feeds, self.hydro_by_country, self.countries), "renewables")

    @cached_property
    def net(self) -> DataFrame:
        return self._shared(dispatch.net_demand(self.demand, self.renewables, self.countries), "net_demand")

    @cached_property
    def hourly_demand(self) -> DataFrame:
        return self._shared(prepare.hourly_national_demand(self.raw.load_readings), "hourly_demand")

    # Costs and offers --------------------------------------------------------
    @cached_property
    def params(self) -> DataFrame:
        return self._shared(dispatch.fuel_params(self.raw.fuel_costs), "fuel_params")

    @cached_property
    def scenarios(self) -> DataFrame:
        return self.raw.scenario_params

    @cached_property
    def costs(self) -> DataFrame:
        return self._shared(dispatch.marginal_cost(self.params, self.scenarios), "marginal_cost")

    @cached_property
    def offers(self) -> DataFrame:
        return dispatch.supply_offers(self.energy, self.costs)

    # Dispatch ----------------------------------------------------------------
    @cached_property
    def production(self) -> DataFrame:
        """No-trade merit-order dispatch of every scenario."""
        return self._shared(dispatch.merit_order_dispatch(self.offers, self.net), "merit_order_production")

    def scenario_production(self, scenario: str = ISOLATED) -> DataFrame:
        return self.production.where(F.col("scenario") == scenario)

    @cached_property
    def edges(self) -> DataFrame:
        return network.transmission_edges(self.raw.grid_links)

    # Prices ------------------------------------------------------------------
    @cached_property
    def geography(self) -> DataFrame:
        return prices.geography(self.raw.country_codes, self.raw.continent_codes)

    @cached_property
    def quotes(self) -> DataFrame:
        return prices.price_quotes(self.raw.asset_properties)

    @cached_property
    def continent_prices(self) -> DataFrame:
        return prices.continent_prices(self.quotes, self.raw.continent_codes)

    @cached_property
    def country_prices(self) -> DataFrame:
        priced = prices.country_prices(
            self.raw.country_codes, self.capacity.select("fuel"), self.quotes, self.continent_prices
        )
        return self._shared(priced, "prices")

    # Validation --------------------------------------------------------------
    @cached_property
    def annual(self) -> DataFrame:
        return validate.annual_production(self.scenario_production(ISOLATED))

    @cached_property
    def comparison(self) -> DataFrame:
        return validate.compare_to_history(self.raw.power_history, self.annual)

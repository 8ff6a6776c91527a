"""Dispatch from prepared monthly inputs: text files that people can read and edit.

Each file has one row per country. Demand, solar, wind and hydro have one column
per month, capacity and prices one per fuel. Countries, months and fuels are
matched by their labels, so rows and columns may be reordered.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritgrid import schemas
from meritgrid.operators.reshape import to_long, to_wide
from meritgrid.plans.jobs import MONTH_COLUMNS, TradeRun
from meritgrid.plans.model import DispatchModel
from meritgrid.sources.files import write_csv
from meritgrid.workspace import run_folder

TECHS = {"solar": "Sol", "wind": "Win", "hydro": "Hyd"}


def write_inputs(model: DispatchModel, folder: str) -> None:
    """Write demand, solar, wind, hydro, capacity and prices as headed text under ``folder``, replacing earlier files."""
    months = list(range(1, schemas.N_PERIODS + 1))
    monthly = {"demand": (model.demand, "demand_mwh"), "solar": (model.solar, "generation_mwh"), "wind": (model.wind, "generation_mwh"), "hydro": (model.hydro_by_country, "generation_mwh")}
    for name, (table, value) in monthly.items():
        write_csv(to_wide(table, ["country"], "period", value, months, MONTH_COLUMNS), f"{folder}/{name}", order_by=["country"])
    fuels = sorted(r["fuel"] for r in model.capacity.select("fuel").distinct().collect())  # the fuels of the model
    for name, table, value in (("capacity", model.capacity, "capacity_mw"), ("prices", model.country_prices, "price")):
        write_csv(to_wide(table, ["country"], "fuel", value, fuels), f"{folder}/{name}", order_by=["country"])


def read_wide(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """Read a headed wide file as country, ``key`` and ``value``; a blank cell is 0.

    The countries stand under ``country``, or else in the first column, whose
    header may be blank. A byte-order mark does not matter.
    """
    raw = spark.read.option("header", True).csv(path)
    names = [c.strip("\ufeff\" ") for c in raw.columns]
    names[names.index("country") if "country" in names else 0] = "country"
    cells = [c for c in names if c != "country"]
    number = F.coalesce(F.nullif(F.trim(value), F.lit("")).cast("double"), F.lit(0.0))
    return to_long(raw.toDF(*names), ["country"], cells, key, value).withColumn(value, number)


class PreparedModel(DispatchModel):
    """A dispatch model whose demand, renewables and capacity come from the files of ``write_inputs``."""

    def __init__(self, spark: SparkSession, root: str, inputs: str):
        super().__init__(spark, root, materialize=True)
        self.inputs = inputs

    def _monthly(self, name: str, value: str) -> DataFrame:
        month = F.regexp_extract("period", r"(\d+)", 1).cast("int")
        return read_wide(self.spark, f"{self.inputs}/{name}", "period", value).withColumn("period", month)

    @cached_property
    def capacity(self) -> DataFrame:
        return self._shared(read_wide(self.spark, f"{self.inputs}/capacity", "fuel", "capacity_mw"), "capacity")

    @cached_property
    def demand(self) -> DataFrame:
        return self._monthly("demand", "demand_mwh")

    @cached_property
    def renewables(self) -> DataFrame:
        feeds = [self._monthly(name, "generation_mwh").withColumn("tech", F.lit(tech)) for name, tech in TECHS.items()]
        return feeds[0].unionByName(feeds[1]).unionByName(feeds[2])


def dispatch_prepared(spark: SparkSession, root: str, inputs: str, out: str) -> DataFrame:
    """Dispatch from the files in ``inputs``: returns the no-trade dispatch, and writes the trade dispatch under ``out``."""
    model = PreparedModel(spark, root, inputs)
    TradeRun(spark, root, out, model)
    return model.production.select("scenario", "country", "fuel", "period", "mwh")


def dispatch_prepared_inputs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the monthly inputs as text files, then dispatch from those files instead of the raw readings."""
    folder = out or run_folder(spark, "dispatch_prepared_inputs")
    write_inputs(DispatchModel(spark, root, materialize=True), f"{folder}/inputs")
    return dispatch_prepared(spark, root, f"{folder}/inputs", f"{folder}/trade")

"""Raw input tables of the dispatch model, always read with declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meritgrid import schemas
from meritgrid.sources.text import FORMAT, header_labels


def read_raw(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read raw table ``name`` stored as ``{root}/{name}.{fmt}`` with its declared schema.

    Parquet is the default; ``fmt="csv"`` reads headed text files. Columns match by
    name. A table with missing or unknown columns, or with text that doesn't fit its
    column, raises an error rather than giving nulls; ``read_deliveries`` sets such
    records aside instead.
    """
    schema = schemas.RAW_TABLES[name]
    path = f"{root.rstrip('/')}/{name}.{fmt}"
    if fmt == "csv":
        labels = header_labels(spark, path)
    else:
        labels = spark.read.format(fmt).load(path).columns
    found, declared = {c.lower() for c in labels}, {c.lower(): c for c in schema.names}
    if fmt == "csv" and labels[0] == "" and len(declared.keys() - found) == 1:  # row labels often have a blank header
        labels[0] = (declared.keys() - found).pop()
        found = {c.lower() for c in labels}
    if found != declared.keys():
        raise ValueError(f"{path}: missing columns {sorted(declared.keys() - found)}, unknown columns {sorted(found - declared.keys())}")
    if fmt != "csv":
        return spark.read.schema(schema).format(fmt).load(path)
    ordered = StructType([schema[declared[c.lower()]] for c in labels])
    return spark.read.schema(ordered).options(header=True, mode="FAILFAST", **FORMAT).csv(path).select(*schema.names)


class RawTables:
    """Lazily opened raw tables under one folder.

    Each attribute is a DataFrame over the file; nothing is read until an
    action runs, and Catalyst prunes columns and pushes filters into the scan.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt

    def _read(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name, self.fmt)

    @cached_property
    def country_codes(self) -> DataFrame:
        return self._read("country_codes")

    @cached_property
    def continent_codes(self) -> DataFrame:
        return self._read("continent_codes")

    @cached_property
    def fuel_costs(self) -> DataFrame:
        return self._read("fuel_costs")

    @cached_property
    def scenario_params(self) -> DataFrame:
        return self._read("scenario_params")

    @cached_property
    def grid_links(self) -> DataFrame:
        return self._read("grid_links")

    @cached_property
    def power_history(self) -> DataFrame:
        return self._read("power_history")

    @cached_property
    def asset_properties(self) -> DataFrame:
        return self._read("asset_properties")

    @cached_property
    def load_readings(self) -> DataFrame:
        return self._read("load_readings")

    @cached_property
    def plant_output(self) -> DataFrame:
        return self._read("plant_output")

    @cached_property
    def hydro_profiles(self) -> DataFrame:
        return self._read("hydro_profiles")

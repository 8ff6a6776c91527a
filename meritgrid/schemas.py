"""Declared schemas and fixed vocabularies of the dispatch model.

Raw tables are always read with these schemas, so a file that drifts (a new
column, a changed type) fails loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Fuel columns of the wide fuel cost sheet and of the wide history table, in
# the order the model's wide files use.
FUELS = [
    "Bio", "Coa", "Cog", "Csp", "Gas", "Geo", "Hyd", "Nuc",
    "Oil", "Oth", "Pet", "Sto", "Was", "Wav", "Wof",
]

# The unserved-energy backstop is a pseudo fuel. The cost sheet spells it
# "Imports"; every other table spells it "imports".
BACKSTOP = "imports"
BACKSTOP_SHEET_LABEL = "Imports"
BACKSTOP_MW = 1e8
BACKSTOP_PRICE = 1000.0

# Technologies the capacity job treats as non-dispatchable. The lower-case
# "oil" is a deliberate, case-sensitive entry: "Oil" stays dispatchable.
NON_DISPATCHABLE = ["Sol", "Win", "oil"]

# Scenario tags whose property rows the capacity job ignores.
EXCLUDED_TAGS = [
    "Exclude CSP",
    "Exclude 2016-2019 Generators",
    "Include Nuclear Constraint",
]

# Renewable technologies subtracted from demand, in model order.
RENEWABLE_TECHS = ["Sol", "Win", "Hyd"]

HOURS_PER_YEAR = 8760.0
N_PERIODS = 12

COUNTRY_CODES = StructType([
    StructField("country", StringType()),
    StructField("continent", StringType()),
])

CONTINENT_CODES = StructType([
    StructField("continent", StringType()),
    StructField("abbrev", StringType()),
])

FUEL_COSTS = StructType(
    [StructField("country", StringType())]
    + [StructField(f, DoubleType()) for f in FUELS]
    + [StructField(BACKSTOP_SHEET_LABEL, DoubleType())]
)

SCENARIO_PARAMS = StructType([
    StructField("scenario", StringType()),
    StructField("carbon_per_tonne", DoubleType()),
    StructField("cost_per_mwh_km", DoubleType()),
    StructField("line_limit_mwh", DoubleType()),
])

GRID_LINKS = StructType([
    StructField("src", StringType()),
    StructField("dst", StringType()),
    StructField("line", DoubleType()),
    StructField("distance_km", DoubleType()),
])

POWER_HISTORY = StructType(
    [StructField("iso", StringType()), StructField("year", IntegerType())]
    + [StructField(f, DoubleType()) for f in FUELS]
    + [StructField(BACKSTOP, DoubleType())]
)

ASSET_PROPERTIES = StructType([
    StructField("child_class", StringType()),
    StructField("child_object", StringType()),
    StructField("property", StringType()),
    StructField("value", DoubleType()),
    StructField("scenario", StringType()),
])

LOAD_READINGS = StructType([
    StructField("reading_id", LongType()),
    StructField("meter_id", LongType()),
    StructField("datetime", StringType()),
    StructField("node", StringType()),
    StructField("mwh", DoubleType()),
    StructField("received_at", TimestampType()),
])

PLANT_OUTPUT = StructType([
    StructField("reading_id", LongType()),
    StructField("source", StringType()),
    StructField("datetime", StringType()),
    StructField("asset", StringType()),
    StructField("mwh", DoubleType()),
    StructField("received_at", TimestampType()),
])

HYDRO_PROFILES = StructType(
    [StructField("NAME", StringType())]
    + [StructField(f"M{m}", DoubleType()) for m in range(1, N_PERIODS + 1)]
)

RAW_TABLES = {
    "country_codes": COUNTRY_CODES,
    "continent_codes": CONTINENT_CODES,
    "fuel_costs": FUEL_COSTS,
    "scenario_params": SCENARIO_PARAMS,
    "grid_links": GRID_LINKS,
    "power_history": POWER_HISTORY,
    "asset_properties": ASSET_PROPERTIES,
    "load_readings": LOAD_READINGS,
    "plant_output": PLANT_OUTPUT,
    "hydro_profiles": HYDRO_PROFILES,
}

"""Generator capacity from the entity-attribute-value property sheet.

Per-asset values come from one grouped aggregation with conditional
aggregates (no pivot, no distinct pass): repeated identical rows cannot
change a min, a max or a null test, so exact copies need no deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meritgrid import schemas
from meritgrid.functions import generator_parts, matches_none

MAX_CAPACITY = "Max Capacity"
UNITS = "Units"
HEAT_RATE = "Heat Rate"
GENERATOR = "Generator"


def _usable_rows(properties: DataFrame) -> DataFrame:
    """Generator rows for capacity and units whose scenario tag is not excluded."""
    return properties.where(
        (F.col("child_class") == GENERATOR)
        & F.col("property").isin(MAX_CAPACITY, UNITS)
        & matches_none("scenario", schemas.EXCLUDED_TAGS)
    )


def _property_stats(prop: str) -> list[Column]:
    is_prop = F.col("property") == prop
    value = F.when(is_prop, F.col("value"))
    key = prop.lower().replace(" ", "_")
    return [
        F.count_if(is_prop).alias(f"{key}_rows"),
        F.count(value).alias(f"{key}_values"),
        F.min(value).alias(f"{key}_min"),
        F.max(value).alias(f"{key}_max"),
    ]


def _single_value(prop: str) -> Column:
    """The property's one value, or null if missing, null or conflicting."""
    key = prop.lower().replace(" ", "_")
    rows, values = F.col(f"{key}_rows"), F.col(f"{key}_values")
    lo, hi = F.col(f"{key}_min"), F.col(f"{key}_max")
    return F.when((rows > 0) & (rows == values) & (lo == hi), lo)


def _asset_stats(properties: DataFrame) -> DataFrame:
    return (
        _usable_rows(properties)
        .groupBy(F.col("child_object").alias("asset"))
        .agg(*_property_stats(MAX_CAPACITY), *_property_stats(UNITS))
    )


def plant_capacity(properties: DataFrame) -> DataFrame:
    """Installed MW per generator: maximum capacity times number of units.

    Null when either property is missing or null, or when one property keeps
    two different values after excluded scenario rows are dropped.
    Columns: asset, capacity_mw.
    """
    stats = _asset_stats(properties)
    return stats.select("asset", (_single_value(MAX_CAPACITY) * _single_value(UNITS)).alias("capacity_mw"))


def plant_sheet(properties: DataFrame) -> DataFrame:
    """Installed MW and heat rate of each dispatchable generator, from one pass over the sheet.

    Capacity is that of ``plant_capacity``. Only heat rates without a scenario tag
    count; the rate is null when it is missing, null or conflicting.
    Columns: asset, country, fuel, capacity_mw, heat_rate.
    """
    is_rate = F.col("property") == HEAT_RATE
    used = (is_rate & F.col("scenario").isNull()) | (F.col("property").isin(MAX_CAPACITY, UNITS) & matches_none("scenario", schemas.EXCLUDED_TAGS))
    rows = properties.where((F.col("child_class") == GENERATOR) & used)
    stats = rows.groupBy(F.col("child_object").alias("asset")).agg(*(c for p in (MAX_CAPACITY, UNITS, HEAT_RATE) for c in _property_stats(p)))
    parts = generator_parts("asset")
    megawatts = _single_value(MAX_CAPACITY) * _single_value(UNITS)
    plants = stats.select("asset", parts["country"].alias("country"), parts["fuel"].alias("fuel"), megawatts.alias("capacity_mw"), _single_value(HEAT_RATE).alias("heat_rate"))
    return plants.where(~F.coalesce(F.col("fuel").isin(*schemas.NON_DISPATCHABLE), F.lit(False)))


def asset_attributes(properties: DataFrame) -> DataFrame:
    """Decode every generator name ``COUNTRY[-STATE]_Fuel_Plant``.

    Columns: asset, country, state, fuel, plant. Fuel case is kept.
    """
    assets = properties.where(F.col("child_class") == GENERATOR).select(
        F.col("child_object").alias("asset")
    ).distinct()
    parts = generator_parts("asset")
    return assets.select(
        "asset",
        parts["country"].alias("country"),
        parts["state"].alias("state"),
        parts["fuel"].alias("fuel"),
        parts["plant"].alias("plant"),
    )


def dispatchable_plants(plants: DataFrame) -> DataFrame:
    """Plants with their country and fuel, non-dispatchable technologies removed. A name without a fuel stays, with a null.

    Columns: asset, country, fuel, capacity_mw.
    """
    parts = generator_parts("asset")
    decoded = plants.select(
        "asset", parts["country"].alias("country"), parts["fuel"].alias("fuel"), "capacity_mw"
    )
    return decoded.where(~F.coalesce(F.col("fuel").isin(*schemas.NON_DISPATCHABLE), F.lit(False)))


def country_capacity(
    plants: DataFrame,
    skip_nulls: bool = False,
    backstop_mw: float = schemas.BACKSTOP_MW,
) -> DataFrame:
    """Dispatchable MW per country and fuel, zero-filled, plus the backstop.

    States add into their country. The grid is every country with a
    dispatchable plant times every fuel of those plants; a cell with no plant
    is 0. By default a cell with any plant of unknown capacity is 0 (the
    spreadsheet rule: an unknown term makes the sum unknown, then the gap is
    filled); with ``skip_nulls`` unknown plants are skipped instead. Every
    country also gets ``imports`` at ``backstop_mw``.
    Columns: country, fuel, capacity_mw.
    """
    usable = dispatchable_plants(plants)
    total = F.sum("capacity_mw")
    if not skip_nulls:
        total = F.when(F.count("capacity_mw") == F.count(F.lit(1)), total)
    cells = usable.groupBy("country", "fuel").agg(F.coalesce(total, F.lit(0.0)).alias("capacity_mw"))
    rows = cells.groupBy("country").agg(F.collect_list(F.struct("fuel", "capacity_mw")).alias("own"))
    # From here on there is one row for each country, so one task can list the fuels
    # of all; the property sheet, which grows, is read once.
    everywhere = Window.partitionBy(F.lit(0))
    rows = rows.withColumn("fuels", F.array_distinct(F.flatten(F.collect_list("own.fuel").over(everywhere))))
    grid = rows.select("country", "own", F.size("fuels").alias("backstop"), F.posexplode(F.array_append("fuels", F.lit(schemas.BACKSTOP))).alias("place", "fuel"))
    own = F.get(F.filter("own", lambda x: x["fuel"].eqNullSafe(F.col("fuel"))), F.lit(0))["capacity_mw"]
    value = F.when(F.col("place") == F.col("backstop"), float(backstop_mw)).otherwise(F.coalesce(own, F.lit(0.0)))
    return grid.select("country", "fuel", value.alias("capacity_mw"))


def model_countries(capacity: DataFrame) -> DataFrame:
    """The countries of the dispatch model (those with capacity rows)."""
    return capacity.select("country").distinct()


def energy_capacity(capacity: DataFrame, n_periods: int = schemas.N_PERIODS) -> DataFrame:
    """Energy each country and fuel can produce per period: MW times hours per period.

    Columns: country, fuel, capacity_mw, capacity_mwh.
    """
    hours = schemas.HOURS_PER_YEAR / n_periods
    return capacity.select("country", "fuel", "capacity_mw", (F.col("capacity_mw") * F.lit(hours)).alias("capacity_mwh"))


def model_dimensions(capacity: DataFrame, n_periods: int = schemas.N_PERIODS) -> DataFrame:
    """One row: distinct countries and fuels of the capacity table, and the period count.

    Columns: n_countries, n_fuels, n_periods.
    """
    return capacity.agg(
        F.count_distinct("country").alias("n_countries"),
        F.count_distinct("fuel").alias("n_fuels"),
    ).select("n_countries", "n_fuels", F.lit(n_periods).cast("int").alias("n_periods"))


def property_sheet_issues(properties: DataFrame) -> DataFrame:
    """Generators the capacity job ignores or cannot use, with the first reason.

    Reasons, in order: ``class_case`` (class is "Generator" in another case),
    ``no_units`` (capacity without units), ``null_value`` (a used value is
    null), ``conflict`` (a property keeps two values). Only rows whose
    scenario tag is not excluded count.
    Columns: asset, reason.
    """
    rows = properties.where(
        (F.lower("child_class") == GENERATOR.lower())
        & F.col("property").isin(MAX_CAPACITY, UNITS)
        & matches_none("scenario", schemas.EXCLUDED_TAGS)
    )
    exact = F.col("child_class") == GENERATOR
    mc = exact & (F.col("property") == MAX_CAPACITY)
    un = exact & (F.col("property") == UNITS)
    stats = rows.groupBy(F.col("child_object").alias("asset")).agg(
        F.count_if(~exact).alias("wrong_case"),
        F.count_if(mc).alias("mc_rows"),
        F.count_if(un).alias("un_rows"),
        F.count_if(exact & F.col("value").isNull()).alias("null_values"),
        F.min(F.when(mc, F.col("value"))).alias("mc_min"),
        F.max(F.when(mc, F.col("value"))).alias("mc_max"),
        F.min(F.when(un, F.col("value"))).alias("un_min"),
        F.max(F.when(un, F.col("value"))).alias("un_max"),
    )
    reason = (
        F.when(F.col("wrong_case") > 0, F.lit("class_case"))
        .when((F.col("mc_rows") > 0) & (F.col("un_rows") == 0), F.lit("no_units"))
        .when(F.col("null_values") > 0, F.lit("null_value"))
        .when(
            (F.col("mc_min") != F.col("mc_max")) | (F.col("un_min") != F.col("un_max")),
            F.lit("conflict"),
        )
    )
    return stats.select("asset", reason.alias("reason")).where(F.col("reason").isNotNull())

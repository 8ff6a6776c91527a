"""Preparation: hourly readings and plant profiles to monthly model inputs.

All monthly rollups aggregate with partial (map-side) aggregation, so the
shuffle after the per-reading deduplication carries at most one row per
group and map task, however skewed the nodes are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meritgrid import schemas
from meritgrid.functions import month_of_label, name_place, strict_sum
from meritgrid.operators.readings import (
    national_load,
    one_per_reading,
    parse_load_readings,
    parse_plant_output,
)
from meritgrid.operators.reshape import period_grid, to_long


def _measured_load(load_raw: DataFrame) -> DataFrame:
    parsed = parse_load_readings(load_raw)
    return parsed.where(F.col("ts").isNotNull() & F.col("mwh").isNotNull())


def demand_monthly(load_raw: DataFrame, countries: DataFrame) -> DataFrame:
    """Monthly national demand per modelled country.

    Rows of sub-national (state) nodes are dropped, not added in; only
    countries listed in ``countries`` (a one-column ``country`` frame, the
    countries with dispatchable capacity) are kept. The semi join runs after
    the aggregation, on at most countries x 12 rows.
    Columns: country, period, demand_mwh.
    """
    national = national_load(_measured_load(load_raw)).select("reading_id", "country", "period", "mwh")
    monthly = (
        one_per_reading(national)
        .groupBy("country", "period")
        .agg(F.sum("mwh").alias("demand_mwh"))
    )
    return monthly.join(countries.select("country").distinct(), "country", "left_semi")


def state_demand_monthly(load_raw: DataFrame) -> DataFrame:
    """Monthly demand per sub-national state node.

    Columns: country, state, period, demand_mwh.
    """
    states = _measured_load(load_raw).where(F.col("state").isNotNull())
    return (
        one_per_reading(states.select("reading_id", "country", "state", "period", "mwh"))
        .groupBy("country", "state", "period")
        .agg(F.sum("mwh").alias("demand_mwh"))
    )


def hourly_national_demand(load_raw: DataFrame) -> DataFrame:
    """Hourly demand per country, summed over the meters of national nodes.

    Columns: country, ts, period, demand_mwh (period is carried from the
    parsed text, so it never depends on the session time zone).
    """
    national = national_load(_measured_load(load_raw)).select("reading_id", "country", "ts", "period", "mwh")
    return (
        one_per_reading(national)
        .groupBy("country", "ts", "period")
        .agg(F.sum("mwh").alias("demand_mwh"))
    )


def _parsed_plant(plant_raw: DataFrame, source: str | None) -> DataFrame:
    parsed = parse_plant_output(plant_raw).where(F.col("ts").isNotNull())
    if source is not None:
        parsed = parsed.where(F.col("source") == source)
    return parsed


def complete_hour_output(plant_raw: DataFrame, source: str | None = None) -> DataFrame:
    """Distinct plant readings of hours in which every reading has a value.

    A single missing reading discards the whole hour of its source, for all
    plants. The readings are moved by source and hour, which serves both the
    deduplication and this test, so they are read, parsed and shuffled once.
    Columns: reading_id, source, ts, period, asset, country, mwh.
    """
    hour = ["source", "ts"]
    parsed = _parsed_plant(plant_raw, source).select("reading_id", *hour, "period", "asset", "country", "mwh")
    gap = F.max(F.col("mwh").isNull()).over(Window.partitionBy(*hour))
    return one_per_reading(parsed.repartition(*hour)).withColumn("_gap", gap).where(~F.col("_gap")).drop("_gap")


def renewable_monthly_by_source(plant_raw: DataFrame) -> DataFrame:
    """Monthly generation of every feed per country, in one pass over the readings.

    The readings are summed per hour and country first, with a flag for a
    missing value; whole hours are dropped from that small table.
    Columns: source, country, period, generation_mwh.
    """
    parsed = _parsed_plant(plant_raw, None).select("reading_id", "source", "ts", "period", "country", "mwh")
    return monthly_from_hours(hourly_generation(one_per_reading(parsed)))


def hourly_generation(readings: DataFrame) -> DataFrame:
    """Output per feed, hour and country, and whether a reading of it was missing.

    Columns: source, ts, period, country, mwh, has_missing.
    """
    return readings.groupBy("source", "ts", "period", "country").agg(
        F.sum("mwh").alias("mwh"), F.max(F.col("mwh").isNull()).alias("has_missing")
    )


def complete_hours(hours: DataFrame) -> DataFrame:
    """The rows of ``hourly_generation`` for hours in which no reading of the feed was missing."""
    gap = F.max("has_missing").over(Window.partitionBy("source", "ts"))
    return hours.withColumn("_gap", gap).where(~F.col("_gap")).drop("_gap")


def monthly_from_hours(hours: DataFrame) -> DataFrame:
    """Monthly totals of hourly generation, without hours in which any reading of the feed was missing.

    Columns: source, country, period, generation_mwh.
    """
    return complete_hours(hours).groupBy("source", "country", "period").agg(F.sum("mwh").alias("generation_mwh"))


def renewable_monthly(plant_raw: DataFrame, source: str) -> DataFrame:
    """Monthly generation of one feed (``solar`` or ``wind``) per country.

    Columns: country, period, generation_mwh.
    """
    by_source = renewable_monthly_by_source(plant_raw.where(F.col("source") == source))
    return by_source.select("country", "period", "generation_mwh")


def plant_monthly_output(plant_raw: DataFrame) -> DataFrame:
    """Monthly output per plant and feed, after the whole-hour drop.

    Columns: source, asset, period, generation_mwh.
    """
    return (
        complete_hour_output(plant_raw)
        .groupBy("source", "asset", "period")
        .agg(F.sum("mwh").alias("generation_mwh"))
    )


def outage_hours(plant_raw: DataFrame) -> DataFrame:
    """Hours the renewable rollups discard, per feed.

    Columns: source, ts, n_missing (distinct readings without a value),
    n_dropped (all distinct readings of that feed and hour).
    """
    parsed = _parsed_plant(plant_raw, None).select("reading_id", "source", "ts", "mwh")
    per_hour = (
        one_per_reading(parsed)
        .groupBy("source", "ts")
        .agg(
            F.count_if(F.col("mwh").isNull()).alias("n_missing"),
            F.count(F.lit(1)).alias("n_dropped"),
        )
    )
    return per_hour.where(F.col("n_missing") > 0)


def hydro_profiles_long(profiles: DataFrame) -> DataFrame:
    """One row per distinct plant profile and month, nulls kept.

    Columns: name, period, place, generation_mwh.
    """
    months = [f"M{m}" for m in range(1, schemas.N_PERIODS + 1)]
    distinct = profiles.dropDuplicates(["NAME"])
    long = to_long(distinct, ["NAME"], months, "label", "generation_mwh")
    return long.select(
        F.col("NAME").alias("name"),
        month_of_label("label").alias("period"),
        name_place("NAME").alias("place"),
        "generation_mwh",
    )


def hydro_monthly(profiles: DataFrame) -> DataFrame:
    """Monthly hydro generation per place (country or country-state).

    Null when any profile of the place is null in that month.
    Columns: place, period, generation_mwh.
    """
    return (
        hydro_profiles_long(profiles)
        .groupBy("place", "period")
        .agg(strict_sum("generation_mwh").alias("generation_mwh"))
    )


def hydro_aligned(hydro: DataFrame, countries: DataFrame) -> DataFrame:
    """Hydro per modelled country and period, zero-filled.

    Only places equal to a country match; state places are not added in.
    Columns: country, period, generation_mwh.
    """
    grid = period_grid(countries.select("country").distinct())
    values = hydro.select(F.col("place").alias("country"), "period", F.col("generation_mwh").alias("_g"))
    return grid.join(values, ["country", "period"], "left").select(
        "country", "period", F.coalesce("_g", F.lit(0.0)).alias("generation_mwh")
    )


def renewables_aligned(
    solar: DataFrame, wind: DataFrame, hydro_by_country: DataFrame, countries: DataFrame
) -> DataFrame:
    """Solar, wind and hydro per modelled country, technology and period, zero-filled.

    Columns: country, tech, period, generation_mwh.
    """
    parts = [
        solar.select("country", F.lit("Sol").alias("tech"), "period", "generation_mwh"),
        wind.select("country", F.lit("Win").alias("tech"), "period", "generation_mwh"),
        hydro_by_country.select("country", F.lit("Hyd").alias("tech"), "period", "generation_mwh"),
    ]
    # Each part holds at most one row per key, so the union joins directly.
    values = parts[0].unionByName(parts[1]).unionByName(parts[2]).withColumnRenamed("generation_mwh", "_g")
    techs = F.array(*[F.lit(t) for t in schemas.RENEWABLE_TECHS])
    grid = period_grid(countries.select("country").distinct()).select(
        "country", F.explode(techs).alias("tech"), "period"
    )
    return grid.join(values, ["country", "tech", "period"], "left").select(
        "country", "tech", "period", F.coalesce("_g", F.lit(0.0)).alias("generation_mwh")
    )


def renewables_by_feed(feeds: DataFrame, hydro_by_country: DataFrame, countries: DataFrame) -> DataFrame:
    """As ``renewables_aligned``, from the per-source table of ``renewable_monthly_by_source``.

    Columns: country, tech, period, generation_mwh.
    """
    tech = F.when(F.col("source") == "solar", F.lit("Sol")).when(F.col("source") == "wind", F.lit("Win"))
    values = feeds.select("country", tech.alias("tech"), "period", "generation_mwh").where(F.col("tech").isNotNull())
    hydro = hydro_by_country.select("country", F.lit("Hyd").alias("tech"), "period", "generation_mwh")
    values = values.unionByName(hydro).withColumnRenamed("generation_mwh", "_g")
    techs = F.array(*[F.lit(t) for t in schemas.RENEWABLE_TECHS])
    grid = period_grid(countries.select("country").distinct()).select(
        "country", F.explode(techs).alias("tech"), "period"
    )
    return grid.join(values, ["country", "tech", "period"], "left").select(
        "country", "tech", "period", F.coalesce("_g", F.lit(0.0)).alias("generation_mwh")
    )


def hourly_renewables(plant_raw: DataFrame) -> DataFrame:
    """Solar plus wind output per country and hour, after the whole-hour drop.

    Columns: country, ts, renewable_mwh.
    """
    parsed = _parsed_plant(plant_raw, None).select("reading_id", "source", "ts", "period", "country", "mwh")
    hours = complete_hours(hourly_generation(one_per_reading(parsed)))
    return hours.groupBy("country", "ts").agg(F.sum("mwh").alias("renewable_mwh"))


def hourly_net_demand(hourly_demand: DataFrame, hourly_ren: DataFrame, countries: DataFrame) -> DataFrame:
    """Hourly national demand of modelled countries minus that hour's solar and wind.

    Only hours with demand appear. Columns: country, ts, period, net_mwh.
    """
    modelled = hourly_demand.join(countries.select("country").distinct(), "country", "left_semi")
    joined = modelled.join(hourly_ren, ["country", "ts"], "left")
    net = F.col("demand_mwh") - F.coalesce("renewable_mwh", F.lit(0.0))
    return joined.select("country", "ts", "period", net.alias("net_mwh"))

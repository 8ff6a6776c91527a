"""Fuel price quotes and per-country fuel prices.

Quote rows are a small, fixed part of the property sheet; the joins here
are against lookup tables of a few hundred rows, which the planner
broadcasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritgrid import schemas


def geography(country_codes: DataFrame, continent_codes: DataFrame) -> DataFrame:
    """Country lookup with continent code and full continent name.

    The code ``NA`` is a real continent code, never a missing marker. A code
    without an entry, or a null code, gives a null name.
    Columns: country, continent, continent_name.
    """
    names = continent_codes.select(F.col("abbrev").alias("continent"), F.col("continent").alias("continent_name"))
    return country_codes.join(F.broadcast(names), "continent", "left").select(
        "country", "continent", "continent_name"
    )


def price_quotes(properties: DataFrame) -> DataFrame:
    """Decode ``Fuel``/``Price`` rows into continent, country (or ``default``) and fuel.

    The name splits at every '-' or '_'. The first piece is the continent;
    the second is ``COUNTRY Fuel`` when it holds a space (country before the
    first space, fuel after the last), otherwise a continent-wide quote for
    that fuel. Identical rows count once; false fuels are kept here.
    Columns: continent, country, fuel, price.
    """
    rows = properties.where((F.col("child_class") == "Fuel") & (F.col("property") == "Price")).distinct()
    pieces = F.split(F.col("child_object"), "[-_]")
    second = F.get(pieces, 1)
    has_space = second.contains(" ")
    country = F.when(has_space, F.substring_index(second, " ", 1)).otherwise(F.lit("default"))
    fuel = F.when(has_space, F.substring_index(second, " ", -1)).otherwise(second)
    return rows.select(
        F.get(pieces, 0).alias("continent"),
        country.alias("country"),
        fuel.alias("fuel"),
        F.col("value").alias("price"),
    )


def continent_prices(quotes: DataFrame, continent_codes: DataFrame) -> DataFrame:
    """Default fuel price per continent code.

    Oil takes the exact median of the continent's country quotes. Other
    fuels, and Oil where a continent has no country quote, take the median
    of the continent-wide quotes whose continent is a full name, under its
    code. Quotes without a price and fuels outside the fuel sheet are dropped.
    Columns: continent, fuel, price.
    """
    fuels = quotes.where(F.col("fuel").isin(*schemas.FUELS) & F.col("price").isNotNull())
    oil = (
        fuels.where((F.col("fuel") == "Oil") & (F.col("country") != "default"))
        .groupBy("continent", "fuel")
        .agg(F.median("price").alias("price"))
    )
    names = continent_codes.select(F.col("continent").alias("name"), F.col("abbrev"))
    defaults = (
        fuels.where(F.col("country") == "default")
        .join(F.broadcast(names), F.col("continent") == F.col("name"), "inner")
        .groupBy(F.col("abbrev").alias("continent"), "fuel")
        .agg(F.median("price").alias("price"))
    )
    default_only = defaults.join(oil.select("continent", "fuel"), ["continent", "fuel"], "left_anti")
    return oil.unionByName(default_only)


def country_prices(
    country_codes: DataFrame,
    fuels: DataFrame,
    quotes: DataFrame,
    defaults: DataFrame,
    backstop_price: float = schemas.BACKSTOP_PRICE,
) -> DataFrame:
    """Fuel price per country and fuel.

    The country's own quotes (their median) come first, then the default of
    its continent code, else null. The backstop fuel is always
    ``backstop_price``. A country with a null continent gets only its own
    quotes.
    Columns: country, fuel, price.
    """
    own = (
        quotes.where(F.col("country") != "default")
        .select("country", "fuel", "price")
        .distinct()
        .groupBy("country", "fuel")
        .agg(F.median("price").alias("own_price"))
    )
    grid = country_codes.select("country", "continent").crossJoin(fuels.select("fuel").distinct())
    continent_default = defaults.select("continent", "fuel", F.col("price").alias("default_price"))
    priced = grid.join(own, ["country", "fuel"], "left").join(continent_default, ["continent", "fuel"], "left")
    price = (
        F.when(F.col("fuel") == schemas.BACKSTOP, F.lit(float(backstop_price)))
        .otherwise(F.coalesce("own_price", "default_price"))
    )
    return priced.select("country", "fuel", price.alias("price"))

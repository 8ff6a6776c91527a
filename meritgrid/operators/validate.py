"""Validation of modelled generation against annual history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritgrid.functions import ratio
from meritgrid.operators.reshape import to_long, to_wide


def history_fuels(history: DataFrame) -> list[str]:
    """Fuel columns of the wide history table (all but iso and year)."""
    return [c for c in history.columns if c not in ("iso", "year")]


def history_long(history: DataFrame) -> DataFrame:
    """One row per country, year and fuel column of the history, nulls kept.

    Fuel names are kept as written (no remapping between Pet and Oil).
    Columns: country, year, fuel, mwh.
    """
    distinct = history.dropDuplicates(["iso", "year"])
    long = to_long(distinct, ["iso", "year"], history_fuels(history), "fuel", "mwh")
    return long.select(F.col("iso").alias("country"), "year", "fuel", "mwh")


def annual_production(production: DataFrame) -> DataFrame:
    """Modelled generation per country and fuel summed over the periods.

    Columns: country, fuel, modelled.
    """
    return production.groupBy("country", "fuel").agg(F.sum("mwh").alias("modelled"))


def compare_to_history(history: DataFrame, annual: DataFrame) -> DataFrame:
    """Ratio of modelled to historical generation per country, year and fuel.

    The year is carried, not joined: the model has one year. Pairs where both
    are 0, or history is 0 and the model has no row, are dropped. The ratio is
    Infinity when history is 0 and the model is positive, null when the
    model has no row.
    Columns: country, year, fuel, historical, modelled, ratio.
    """
    hist = history_long(history).withColumnRenamed("mwh", "historical")
    joined = hist.join(annual, ["country", "fuel"], "left")
    both_zero = (F.col("historical") == 0) & (F.coalesce(F.col("modelled"), F.lit(0.0)) == 0)
    kept = joined.where(~F.coalesce(both_zero, F.lit(False)))
    return kept.select(
        "country", "year", "fuel", "historical", "modelled",
        ratio("modelled", "historical").alias("ratio"),
    )


def ratio_matrix(comparison: DataFrame, fuels: list[str]) -> DataFrame:
    """One row per country and year, one ratio column per fuel (null where dropped).

    Columns: country, year, then one double column per fuel.
    """
    return to_wide(comparison, ["country", "year"], "fuel", "ratio", fuels)


def accuracy_points(comparison: DataFrame, max_ratio: float = 10.0) -> DataFrame:
    """Points of the accuracy chart: finite ratios strictly below ``max_ratio``.

    Columns: country, year, fuel, ratio, historical.
    """
    finite = F.col("ratio").isNotNull() & ~F.isnan("ratio") & (F.col("ratio") != float("inf"))
    return comparison.where(finite & (F.col("ratio") < max_ratio)).select(
        "country", "year", "fuel", "ratio", "historical"
    )

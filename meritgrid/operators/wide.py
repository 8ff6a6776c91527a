"""Monthly model inputs, and the trade network, from wide text tables.

The sources deliver hourly files with one column for each node or plant, and
the network as square matrices. Which columns there are is known only from the
header. Every cell becomes a row next to its label, so nothing depends on order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritgrid.functions import name_place, node_parts, reading_time, utc_month
from meritgrid.operators.network import transmission_edges
from meritgrid.operators.prepare import hourly_generation, monthly_from_hours
from meritgrid.sources.text import WideText


def _timed(table: WideText) -> DataFrame:
    timed = table.rows.select(reading_time("key").alias("ts"), "cells").where(F.col("ts").isNotNull())
    return timed.withColumn("period", utc_month("ts"))


def demand_from_wide(load: WideText, countries: DataFrame) -> DataFrame:
    """Monthly demand of the national nodes of ``countries``, from hourly demand with a column for each node.

    Missing cells, and rows whose time doesn't parse, are left out.
    Columns: country, period, demand_mwh.
    """
    cells = _timed(load).select("period", F.posexplode("cells").alias("place", "mwh")).where(F.col("mwh").isNotNull())
    by_place = cells.groupBy("place", "period").agg(F.sum(F.col("mwh").cast("double")).alias("mwh"))
    by_node = by_place.join(F.broadcast(load.columns("node")), "place")
    _, country, state = node_parts("node")
    monthly = by_node.where(state.isNull()).groupBy(country.alias("country"), "period").agg(F.sum("mwh").alias("demand_mwh"))
    return monthly.join(countries.select("country").distinct(), "country", "left_semi")


def generation_from_wide(output: WideText, source: str) -> DataFrame:
    """Monthly generation of one feed, from hourly output with a column for each plant.

    A missing cell discards its whole hour, in every row whose time names that hour,
    however it is spelled. A row is judged before its cells become rows: one with a
    gap only adds a mark to its hour. Every country with a column has a row for
    each month with an hour left.
    Columns: source, country, period, generation_mwh.
    """
    whole = F.forall("cells", lambda c: c.isNotNull())
    gap = F.array(F.lit(None).cast("string"))
    cells = _timed(output).select("ts", "period", F.posexplode(F.when(whole, F.col("cells")).otherwise(gap)).alias("place", "mwh"))
    countries = output.columns("asset").select("place", name_place("asset").alias("country"))
    readings = cells.join(F.broadcast(countries), "place").select(F.lit(source).alias("source"), "ts", "period", "country", F.col("mwh").cast("double").alias("mwh"))
    return monthly_from_hours(hourly_generation(readings))


def _require_same(names: dict[str, set[str]]) -> None:
    """Stop if a label is missing from any of the named sets."""
    every = set().union(*names.values())
    lacking = {where: sorted(every - found) for where, found in names.items() if every - found}
    if lacking:
        raise ValueError("labels without a counterpart: " + "; ".join(f"{where} lack {labels}" for where, labels in lacking.items()))


def edges_from_matrices(lines: WideText, distances: WideText) -> DataFrame:
    """The directed edges for trade, from a matrix of line multipliers and one of distances (row: from, column: to).

    Cells match by both labels. A label that only one matrix has, or that stands
    only among the rows or the columns, raises an error that names it; the labels
    are countries, so they are compared on the driver.
    Columns: src, dst, line, distance_km.
    """
    tables = {"lines": lines, "distances": distances}
    names = {f"columns of {n}": set(t.labels) for n, t in tables.items()}
    names |= {f"rows of {n}": {r["key"] for r in t.rows.select("key").distinct().collect()} for n, t in tables.items()}
    _require_same(names)
    cells = []
    for table, value in ((lines, "line"), (distances, "distance_km")):
        placed = table.rows.select(F.col("key").alias("src"), F.posexplode("cells").alias("place", "cell"))
        cells.append(placed.join(F.broadcast(table.columns("dst")), "place").select("src", "dst", F.col("cell").cast("double").alias(value)))
    return transmission_edges(cells[0].join(cells[1], ["src", "dst"]))

"""Forecast of hourly meter readings from the level of their node and the common daily and yearly cycles."""

from __future__ import annotations

import math
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY = 86_400.0
YEAR = 365.2425 * DAY
#: Length in seconds of each cycle that is fitted: a year, a day and half a day.
CYCLES = (YEAR, DAY, DAY / 2)


def _waves() -> list[Column]:
    angles = [F.unix_seconds("ts") % F.lit(c) * (2 * math.pi / c) for c in CYCLES]
    return [f(a) for a in angles for f in (F.sin, F.cos)]


def forecast_readings(readings: DataFrame, since: datetime) -> DataFrame:
    """Forecast every reading with ``ts`` from ``since`` on, learning only from those before.

    The logarithm of a reading is its node's level plus waves that all nodes share,
    fitted by least squares. One aggregation gathers the sums for this per node;
    only the totals over all nodes, whose number is fixed, reach the driver. A node
    without an earlier reading above zero gets the mean of its earlier readings, one
    without any gets null. '.' and '-' in node names are the same.
    Columns: reading_id, node, ts, mwh, forecast_mwh.
    """
    key = F.translate("node", ".", "-").alias("place")
    waves = [f"w{k}" for k in range(2 * len(CYCLES))]
    cycled = readings.select("reading_id", "node", "ts", "mwh", key, *(w.alias(n) for w, n in zip(_waves(), waves)))
    start = F.lit(since).cast("timestamp")
    usable = (F.col("mwh") > 0) & (F.col("mwh") < math.inf)
    earlier = cycled.where(F.col("ts") < start).withColumn("y", F.when(usable, F.ln("mwh")))
    terms = [*waves, "y"]
    pairs = [(a, b) for i, a in enumerate(terms) for b in terms[i:]]
    sums = [F.sum(F.when(usable, F.col(t))).alias(t) for t in terms] + [F.sum(F.when(usable, F.col(a) * F.col(b))).alias(f"{a}_{b}") for a, b in pairs]
    nodes = earlier.groupBy("place").agg(F.count("y").alias("n"), F.avg("mwh").alias("mean"), *sums)
    # Products of deviations from the node's own means, so that levels don't disturb the waves.
    total = nodes.where("n > 0").agg(*(F.sum(F.col(f"{a}_{b}") - F.col(a) * F.col(b) / F.col("n")).alias(f"{a}_{b}") for a, b in pairs)).first()
    products = np.array([[total[f"{a}_{b}" if (a, b) in pairs else f"{b}_{a}"] or 0.0 for b in terms] for a in terms])
    weights = np.linalg.lstsq(products[:-1, :-1], products[:-1, -1], rcond=1e-9)[0]
    cycle = sum((F.col(w) * float(x) for w, x in zip(waves, weights)), F.lit(0.0))
    levels = nodes.select("place", "mean", ((F.col("y") - cycle) / F.nullif("n", F.lit(0))).alias("level"))
    later = cycled.where(F.col("ts") >= start).join(levels, "place", "left")
    return later.select("reading_id", "node", "ts", "mwh", F.coalesce(F.exp(F.col("level") + cycle), "mean").alias("forecast_mwh"))

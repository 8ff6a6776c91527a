"""Expected shortages when generators fail at random.

A country's demand and capacities are placed on a grid from zero to its peak
demand, and the rows of each grid step are counted before they move. One country
is then at most two small tables, however many generators and hours it has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Steps between zero and the peak demand.
LEVELS = 1 << 14
RESULT = pa.schema([("country", pa.string()), ("hours", pa.int64()), ("loss_hours", pa.float64()), ("short_mwh", pa.float64())])


def _with_units(chance: np.ndarray, size: int, n: int, outage: float) -> np.ndarray:
    """The chance of each capacity after ``n`` more generators of ``size`` steps; what exceeds the grid is left out."""
    i = np.arange(1, min(n, (len(chance) - 1) // size) + 1)
    running = np.exp(n * np.log(outage) + np.append(0, np.cumsum(np.log((n - i + 1) / i) + np.log(1 / outage - 1))))
    total = chance * running[0]
    for k in i[running[1:] > 1e-18]:
        total[k * size :] += running[k] * chance[: len(chance) - k * size]
    return total


def available_capacity(sizes: np.ndarray, n: np.ndarray, steps: np.ndarray, outage: float, levels: int = LEVELS) -> np.ndarray:
    """Chance that exactly 0, 1, ... ``levels`` - 1 steps of capacity are running.

    There are ``n`` generators of ``sizes`` whole steps and up to one more, together
    ``steps``. So many of them are rounded up that the total stays right.
    """
    order = np.argsort(sizes)
    sizes, n, steps = sizes[order], n[order], steps[order]
    up = np.diff(np.round(np.cumsum(steps - n * sizes)), prepend=0)
    counts = np.bincount(np.append(sizes, sizes + 1), np.append(n - up, up)).round().astype(int)
    chance = np.zeros(levels)
    chance[0] = outage ** counts[levels:].sum()  # any of these alone meets the peak
    for size in np.flatnonzero(counts[:levels]):
        if size:
            chance = _with_units(chance, size, counts[size], outage)
    return chance


def loss_of_load(plants: DataFrame, demand: DataFrame, outage: float = 0.05) -> DataFrame:
    """Expected hours and energy short per country, without imports.

    In any hour each generator of ``plants`` (country, capacity_mw) is out with
    chance ``outage``, independently, and else gives its full capacity. ``demand``
    has one row per country and hour with demand_mwh. Countries without a
    generator or without demand are left out. Capacities are exact to 1 / ``LEVELS`` of the peak.
    Columns: country, hours, loss_hours, short_mwh.
    """
    peak = F.max("demand_mwh")
    steps = demand.groupBy("country").agg((F.when(peak > 0, peak).otherwise(1.0) / LEVELS).alias("step"))
    size = F.least(F.col("capacity_mw") / F.col("step"), F.lit(float(LEVELS)))
    sized = plants.where("capacity_mw > 0").join(steps, "country").select("country", size.alias("steps"))
    sized = sized.groupBy("country", F.floor("steps").alias("size")).agg(F.count("*").alias("n"), F.sum("steps").alias("steps"))
    level = F.greatest(F.lit(0), F.least(F.ceil(F.col("demand_mwh") / F.col("step")), F.lit(LEVELS)))
    hours = demand.join(steps, "country").groupBy("country", "step", level.alias("level")).agg(F.count("*").alias("n"), F.sum("demand_mwh").alias("mwh"))

    def expected(own: pa.Table, hours: pa.Table) -> pa.Table:
        if not own.num_rows or not hours.num_rows:
            return RESULT.empty_table()
        chance = available_capacity(*(own[c].to_numpy() for c in ("size", "n", "steps")), outage)
        level, n, mwh = (hours[c].to_numpy() for c in ("level", "n", "mwh"))
        # What runs with less capacity than the level: how likely, and its expected steps.
        below = np.append(0, np.cumsum(chance))[level]
        running = np.append(0, np.cumsum(chance * np.arange(LEVELS)))[level]
        short = (mwh * below - n * hours["step"][0].as_py() * running).sum()
        return pa.Table.from_pylist([{"country": hours["country"][0].as_py(), "hours": n.sum(), "loss_hours": (n * below).sum(), "short_mwh": max(short, 0.0)}], RESULT)

    return sized.groupBy("country").cogroup(hours.groupBy("country")).applyInArrow(expected, "country string, hours long, loss_hours double, short_mwh double")

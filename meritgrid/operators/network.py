"""Least-cost dispatch with cross-border trade, as a partitioned Spark job.

Periods and scenarios never share a constraint, so ``(scenario, period)``
is an exact partition key: the job tags net demand, offers, lines and the
scenario's line parameters into one table, groups it by that key and
solves each group in a Pandas UDF (``applyInPandas``). A group holds one
model instance (countries x fuels offers and the line list), whose size is
set by the model, never by the number of readings, so groups always fit in
one worker while the number of groups (scenarios x periods, or x hours)
spreads the work over the cluster.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from meritgrid.operators.flow import solve_dispatch

TAGGED = StructType([
    StructField("scenario", StringType()),
    StructField("period", IntegerType()),
    StructField("kind", StringType()),
    StructField("node", StringType()),
    StructField("other", StringType()),
    StructField("amount", DoubleType()),
    StructField("price", DoubleType()),
])

SOLVED = StructType([
    StructField("kind", StringType()),
    StructField("scenario", StringType()),
    StructField("period", IntegerType()),
    StructField("node", StringType()),
    StructField("other", StringType()),
    StructField("mwh", DoubleType()),
    StructField("cost", DoubleType()),
    StructField("status", StringType()),
])


def transmission_edges(links: DataFrame) -> DataFrame:
    """Directed edges usable for trade: real lines between different countries.

    Rows with line multiplier 0 and self pairs are dropped; direction is kept.
    Columns: src, dst, line, distance_km.
    """
    return links.where((F.col("line") != 0) & (F.col("src") != F.col("dst"))).select(
        "src", "dst", "line", "distance_km"
    )


def _tagged_inputs(net: DataFrame, offers: DataFrame, edges: DataFrame, scenarios: DataFrame) -> DataFrame:
    keys = offers.select("scenario", "period").distinct()
    need = net.join(keys, "period", "inner").select(
        "scenario", "period", F.lit("need").alias("kind"), F.col("country").alias("node"),
        F.lit(None).cast("string").alias("other"), F.col("net_mwh").alias("amount"),
        F.lit(None).cast("double").alias("price"),
    )
    offer = offers.select(
        "scenario", "period", F.lit("offer").alias("kind"), F.col("country").alias("node"),
        F.col("fuel").alias("other"), F.col("capacity_mwh").alias("amount"), F.col("cost_per_mwh").alias("price"),
    )
    # Lines are a fixed dimension of a few hundred rows, repeated per group key.
    line = keys.crossJoin(F.broadcast(edges)).select(
        "scenario", "period", F.lit("line").alias("kind"), F.col("src").alias("node"),
        F.col("dst").alias("other"), F.col("line").alias("amount"), F.col("distance_km").alias("price"),
    )
    param = keys.join(F.broadcast(scenarios), "scenario", "inner").select(
        "scenario", "period", F.lit("param").alias("kind"), F.lit(None).cast("string").alias("node"),
        F.lit(None).cast("string").alias("other"), F.col("line_limit_mwh").alias("amount"),
        F.col("cost_per_mwh_km").alias("price"),
    )
    return need.unionByName(offer).unionByName(line).unionByName(param)


def solve_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """Solve one (scenario, period) instance given as tagged rows."""
    scenario = pdf["scenario"].iloc[0]
    period = int(pdf["period"].iloc[0])
    params = pdf[pdf["kind"] == "param"]
    limit = float(params["amount"].iloc[0]) if len(params) else 0.0
    rate = float(params["price"].iloc[0]) if len(params) else 0.0

    needs = pdf[pdf["kind"] == "need"].sort_values("node")
    nodes = list(needs["node"])
    index = {c: i for i, c in enumerate(nodes)}
    need = [float(x) for x in needs["amount"]]

    offers_df = pdf[(pdf["kind"] == "offer") & pdf["node"].isin(index)]
    offers_df = offers_df.sort_values(["node", "price", "other"])
    offers: list[list[tuple[float, float]]] = [[] for _ in nodes]
    fuels: list[list[str]] = [[] for _ in nodes]
    for node, fuel, cap, cost in zip(offers_df["node"], offers_df["other"], offers_df["amount"], offers_df["price"]):
        offers[index[node]].append((float(cap), float(cost)))
        fuels[index[node]].append(fuel)

    lines_df = pdf[(pdf["kind"] == "line") & pdf["node"].isin(index) & pdf["other"].isin(index)]
    lines_df = lines_df.sort_values(["node", "other"])
    arcs, meta = [], []
    for src, dst, k, dist in zip(lines_df["node"], lines_df["other"], lines_df["amount"], lines_df["price"]):
        k = float(k)
        if k == 0 or limit <= 0:
            continue
        u, v = (index[src], index[dst]) if k > 0 else (index[dst], index[src])
        arcs.append((u, v, abs(k) * limit, float(dist) * rate / abs(k)))
        meta.append((src, dst, abs(k), float(dist) * rate))

    result = solve_dispatch(need, offers, arcs)

    rows = []
    total = 0.0
    for i, node in enumerate(nodes):
        for (cap, cost), fuel, used in zip(offers[i], fuels[i], result.used[i]):
            rows.append(("production", scenario, period, node, fuel, used, used * cost, None))
            total += used * cost
    for (src, dst, k, unit), flow in zip(meta, result.shipped):
        shipped = flow / k
        rows.append(("shipment", scenario, period, src, dst, shipped, shipped * unit, None))
        total += shipped * unit
    for node, price in zip(nodes, result.prices):
        rows.append(("price", scenario, period, node, None, None, price, None))
    rows.append(("status", scenario, period, None, None, result.total_need - result.served, total, result.status))
    return pd.DataFrame(rows, columns=[f.name for f in SOLVED.fields])


def network_dispatch(net: DataFrame, offers: DataFrame, edges: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Least-cost generation and shipments for every scenario and period.

    Returns tagged rows: ``production`` (node = country, other = fuel),
    ``shipment`` (node = src, other = dst; mwh is the shipment before the line
    multiplier), ``price`` (node = country, cost = the marginal price: what
    one more MWh of demand there would add to the least cost) and one
    ``status`` row per group (mwh = unserved energy, cost = the group's
    least total cost, status = ``optimal`` or ``unserved``). Persist the
    result (it feeds several tables).
    """
    tagged = _tagged_inputs(net, offers, edges, scenarios)
    return tagged.groupBy("scenario", "period").applyInPandas(solve_group, SOLVED)


def production_of(solved: DataFrame) -> DataFrame:
    """Production rows: scenario, country, fuel, period, mwh."""
    return solved.where(F.col("kind") == "production").select(
        "scenario", F.col("node").alias("country"), F.col("other").alias("fuel"), "period", "mwh"
    )


def shipments_of(solved: DataFrame) -> DataFrame:
    """Shipment rows: scenario, src, dst, period, mwh."""
    return solved.where(F.col("kind") == "shipment").select(
        "scenario", F.col("node").alias("src"), F.col("other").alias("dst"), "period", "mwh"
    )


def prices_of(solved: DataFrame) -> DataFrame:
    """Marginal price per node: scenario, country, period, price_per_mwh."""
    return solved.where(F.col("kind") == "price").select(
        "scenario", F.col("node").alias("country"), "period", F.col("cost").alias("price_per_mwh")
    )


def status_of(solved: DataFrame) -> DataFrame:
    """Solver status per scenario and period: scenario, period, status, unserved_mwh, total_cost."""
    return solved.where(F.col("kind") == "status").select(
        "scenario", "period", "status", F.col("mwh").alias("unserved_mwh"), F.col("cost").alias("total_cost")
    )


def dispatch_cost(solved: DataFrame) -> DataFrame:
    """Least total cost per scenario, summed over periods: scenario, total_cost."""
    return status_of(solved).groupBy("scenario").agg(F.sum("total_cost").alias("total_cost"))

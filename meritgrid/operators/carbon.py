"""The no-trade dispatch over the whole range of carbon prices.

The dispatch changes only at prices where two fuels cost the same, so one dispatch
for each interval between such prices answers every carbon price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meritgrid import schemas
from meritgrid.operators.dispatch import marginal_cost, merit_order_dispatch, supply_offers


def carbon_steps(params: DataFrame, apart: float = 1e-6) -> DataFrame:
    """The intervals of carbon prices within which the order of the fuels in ``params`` stays the same.

    Prices less than ``apart`` from the one before count as the same. The fuel
    sheet bounds the number of pairs, so one task can order them.
    Columns: step (from 1 at price 0), from_price, to_price (null in the last).
    """
    a, b = (params.select(*(F.col(c).alias(f"{c}_{x}") for c in ("fuel", "price_per_mwh", "kg_co2_per_mwh"))) for x in "ab")
    differ = (F.col("fuel_a") < F.col("fuel_b")) & (F.col("kg_co2_per_mwh_a") != F.col("kg_co2_per_mwh_b"))
    price = F.try_divide(1000 * (F.col("price_per_mwh_a") - F.col("price_per_mwh_b")), F.col("kg_co2_per_mwh_b") - F.col("kg_co2_per_mwh_a"))
    switches = a.join(F.broadcast(b), differ).select(price.alias("from_price")).where("from_price > 0")
    zero = params.sparkSession.createDataFrame([(0.0,)], "from_price double")
    order = Window.orderBy("from_price")
    # The first interval always starts at 0, however close the first switch is.
    new = switches.withColumn("before", F.lag("from_price").over(order)).where(F.col("before").isNull() | (F.col("from_price") - F.col("before") >= apart))
    starts = zero.union(new.select("from_price"))
    return starts.select(F.row_number().over(order).alias("step"), "from_price", F.lead("from_price").over(order).alias("to_price"))


def carbon_price_curve(steps: DataFrame, params: DataFrame, energy: DataFrame, net: DataFrame) -> DataFrame:
    """Fuel cost, emissions and unserved energy of the no-trade dispatch within each of the ``carbon_steps``.

    Columns: step, from_price, to_price, fuel_cost (without the backstop), kg_co2, unserved_mwh.
    """
    inside = F.coalesce((F.col("from_price") + F.col("to_price")) / 2, F.col("from_price") + 1)
    costs = marginal_cost(params, steps.select(F.col("step").alias("scenario"), inside.alias("carbon_per_tonne")))
    sold = merit_order_dispatch(supply_offers(energy, costs), net).groupBy("scenario", "fuel").agg(F.sum("mwh").alias("mwh"))
    backstop = F.col("fuel") == schemas.BACKSTOP
    totals = sold.join(F.broadcast(params), "fuel").groupBy(F.col("scenario").alias("step")).agg(
        F.sum(F.when(backstop, 0.0).otherwise(F.col("mwh") * F.col("price_per_mwh"))).alias("fuel_cost"),
        F.sum(F.col("mwh") * F.col("kg_co2_per_mwh")).alias("kg_co2"),
        F.sum(F.when(backstop, F.col("mwh")).otherwise(0.0)).alias("unserved_mwh"),
    )
    return steps.join(totals, "step")


def cost_at_prices(curve: DataFrame, prices: DataFrame, params: DataFrame) -> DataFrame:
    """Total cost and emissions at any carbon prices (``prices``: carbon_per_tonne, 0 or more), without another dispatch.

    At a price where fuels swap places both dispatches cost the same; the one above it is reported.
    Columns: carbon_per_tonne, total_cost, kg_co2, unserved_mwh.
    """
    backstop = params.where(F.col("fuel") == schemas.BACKSTOP).select(F.col("price_per_mwh").alias("backstop_price"))
    price = F.col("carbon_per_tonne")
    inside = (price >= F.col("from_price")) & (F.col("to_price").isNull() | (price < F.col("to_price")))
    # Both broadcast tables have a few rows for each fuel of the sheet at most.
    found = prices.join(F.broadcast(curve), inside).crossJoin(F.broadcast(backstop))
    total = F.col("fuel_cost") + price * F.col("kg_co2") / 1000 + F.col("unserved_mwh") * F.col("backstop_price")
    return found.select("carbon_per_tonne", total.alias("total_cost"), "kg_co2", "unserved_mwh")

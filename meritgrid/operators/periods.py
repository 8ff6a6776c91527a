"""No-trade dispatch over periods of the caller's choice, with their true length in hours.

``periods`` has a start and an end (exclusive) for each period, as instants, and
its periods don't overlap. Months and days are those of UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritgrid import schemas
from meritgrid.functions import utc_date
from meritgrid.operators.dispatch import merit_order

DAY, WEEK = 86_400, 604_800
#: The first Monday, in seconds from the start of 1970.
MONDAY = 4 * DAY


def calendar_weeks(hours: DataFrame) -> DataFrame:
    """The weeks from Monday 00:00 UTC in which ``hours`` has a ``ts``: start, end."""
    start = F.floor((F.unix_seconds("ts") - MONDAY) / WEEK) * WEEK + MONDAY
    return hours.select(start.alias("s")).distinct().select(F.timestamp_seconds("s").alias("start"), F.timestamp_seconds(F.col("s") + WEEK).alias("end"))


def total_in_periods(hours: DataFrame, value: str, periods: DataFrame) -> DataFrame:
    """Sum of ``value`` (of country, ts) per country and period: country, start and ``value``.

    Periods and hours meet by day, so the join stays an equi-join for any number of periods.
    """
    last = F.unix_micros("end") / 1_000_000 - 1e-6
    days = periods.select("start", "end", F.explode(F.sequence(utc_date(F.unix_seconds("start")), utc_date(last))).alias("day"))
    placed = hours.withColumn("day", utc_date(F.unix_seconds("ts"))).join(days, "day").where("ts >= start and ts < end")
    return placed.groupBy("country", "start").agg(F.sum(value).alias(value))


def spread_months(monthly: DataFrame, value: str, periods: DataFrame) -> DataFrame:
    """Monthly energy (country, period, ``value``) spread evenly over the hours of its month: country, start and ``value``."""
    first = F.trunc(utc_date(F.unix_seconds("start")), "month")
    months = periods.select("start", "end", F.explode(F.sequence(first, utc_date(F.unix_seconds("end")), F.expr("interval 1 month"))).alias("month"))
    begin, finish = (F.unix_date(d).cast("long") * DAY for d in (F.col("month"), F.add_months("month", 1)))
    overlap = F.least(F.unix_seconds("end"), finish) - F.greatest(F.unix_seconds("start"), begin)
    shares = months.select("start", F.month("month").alias("period"), (overlap / (finish - begin)).alias("share")).where("share > 0")
    return monthly.join(shares, "period").groupBy("country", "start").agg(F.sum(F.col(value) * F.col("share")).alias(value))


def net_demand_in_periods(hourly_demand: DataFrame, hourly_renewables: DataFrame, hydro: DataFrame, countries: DataFrame, periods: DataFrame) -> DataFrame:
    """Demand, and demand minus solar, wind and hydro, of every country in every period; missing parts count 0.

    Columns: country, start, end, demand_mwh, net_mwh.
    """
    parts = [total_in_periods(hourly_demand, "demand_mwh", periods), total_in_periods(hourly_renewables, "renewable_mwh", periods), spread_months(hydro, "generation_mwh", periods)]
    grid = countries.select("country").distinct().crossJoin(periods)  # model dimensions
    for part in parts:
        grid = grid.join(part, ["country", "start"], "left")
    demand, renewable, water = (F.coalesce(c, F.lit(0.0)) for c in ("demand_mwh", "renewable_mwh", "generation_mwh"))
    return grid.select("country", "start", "end", demand.alias("demand_mwh"), (demand - renewable - water).alias("net_mwh"))


def dispatch_periods(net: DataFrame, capacity: DataFrame, costs: DataFrame) -> DataFrame:
    """Merit order of each scenario, country and period; an offer is the capacity times the hours of the period.

    Columns: scenario, country, start, end, fuel, demand_mwh, net_mwh, mwh, cost_per_mwh.
    """
    priced = capacity.join(F.broadcast(costs.select("scenario", "fuel", "cost_per_mwh")), "fuel")
    hours = (F.unix_micros("end") - F.unix_micros("start")) / 3.6e9
    lengths = net.select("country", "start", "end", "demand_mwh", hours.alias("hours"))
    offers = priced.join(lengths, "country").withColumn("capacity_mwh", F.col("capacity_mw") * F.col("hours"))
    sold = merit_order(offers, net, ["scenario", "country", "start"])
    return sold.select("scenario", "country", "start", "end", "fuel", "demand_mwh", "net_mwh", "mwh", "cost_per_mwh")


def period_report(sold: DataFrame) -> DataFrame:
    """Demand, shortage and cost (of all fuels but the backstop) per scenario, country and period of ``dispatch_periods``."""
    backstop = F.col("fuel") == schemas.BACKSTOP
    return sold.groupBy("scenario", "country", "start").agg(
        F.first("demand_mwh").alias("demand_mwh"),
        F.first("net_mwh").alias("net_mwh"),
        F.sum(F.when(backstop, F.col("mwh")).otherwise(0.0)).alias("unserved_mwh"),
        F.sum(F.when(backstop, 0.0).otherwise(F.col("mwh") * F.col("cost_per_mwh"))).alias("cost"),
    )

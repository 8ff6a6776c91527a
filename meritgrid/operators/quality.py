"""Data-quality reports over the raw reading feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritgrid.functions import hours_between
from meritgrid.operators.readings import one_per_reading, parse_load_readings

LATE_AFTER_HOURS = 24.0


def _timed_load(load_raw: DataFrame) -> DataFrame:
    parsed = parse_load_readings(load_raw).where(F.col("ts").isNotNull())
    return parsed.withColumn("delay_hours", hours_between("received_at", "ts"))


def late_reading_report(load_raw: DataFrame, late_after_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Readings that arrived more than ``late_after_hours`` after the hour they measure.

    Columns: node, period, n_late, max_delay_hours.
    """
    late = _timed_load(load_raw).where(F.col("delay_hours") > late_after_hours)
    return (
        one_per_reading(late.select("reading_id", "node", "period", "delay_hours"))
        .groupBy("node", "period")
        .agg(F.count(F.lit(1)).alias("n_late"), F.max("delay_hours").alias("max_delay_hours"))
    )


def meter_coverage(load_raw: DataFrame, late_after_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Distinct meters, readings and late readings per node and period.

    Readings without a value count; only the time must parse.
    Columns: node, period, n_meters, n_readings, n_late.
    """
    timed = _timed_load(load_raw).select("reading_id", "meter_id", "node", "period", "delay_hours")
    per_meter = (
        one_per_reading(timed)
        .groupBy("node", "period", "meter_id")
        .agg(
            F.count(F.lit(1)).alias("_readings"),
            F.count_if(F.col("delay_hours") > late_after_hours).alias("_late"),
        )
    )
    return per_meter.groupBy("node", "period").agg(
        F.count(F.lit(1)).alias("n_meters"),
        F.sum("_readings").alias("n_readings"),
        F.sum("_late").alias("n_late"),
    )


def approx_meter_count(load_raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct meters per country and period (HyperLogLog++).

    A re-delivered reading cannot change a distinct count, so no
    deduplication pass is needed; partial sketches merge across tasks.
    Columns: country, period, meters.
    """
    parsed = parse_load_readings(load_raw).where(F.col("ts").isNotNull())
    return parsed.groupBy("country", "period").agg(F.approx_count_distinct("meter_id", rsd).alias("meters"))


def duplicate_reading_report(load_raw: DataFrame, plant_raw: DataFrame) -> DataFrame:
    """Rows, distinct reading ids and re-deliveries per feed.

    Feeds: ``load`` for meter readings, and each plant ``source``.
    Columns: feed, n_rows, n_ids, n_repeated.
    """
    feeds = load_raw.select(F.lit("load").alias("feed"), "reading_id").unionByName(
        plant_raw.select(F.col("source").alias("feed"), "reading_id")
    )
    per_id = feeds.groupBy("feed", "reading_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_id.groupBy("feed").agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_ids")
    ).select("feed", "n_rows", "n_ids", (F.col("n_rows") - F.col("n_ids")).alias("n_repeated"))

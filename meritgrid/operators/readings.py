"""Cleaning of raw hourly readings: parse, decode, deduplicate, quarantine.

Re-delivered readings repeat their ``reading_id`` with identical values, so
one row per id is kept. Every filter here is a pure function of the row, so
copies pass or fail together and the filters run *before* the
deduplication shuffle, which then moves only the narrow projected columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritgrid.functions import name_place, node_parts, reading_time, utc_month


def parse_load_readings(raw: DataFrame) -> DataFrame:
    """Add ``ts`` (UTC instant or null), ``period`` and the decoded node pieces."""
    continent, country, state = node_parts("node")
    timed = raw.withColumn("ts", reading_time("datetime"))
    return timed.select(
        "reading_id",
        "meter_id",
        "ts",
        utc_month("ts").alias("period"),
        continent.alias("continent"),
        country.alias("country"),
        state.alias("state"),
        "node",
        "mwh",
        "received_at",
        "datetime",
    )


def one_per_reading(df: DataFrame) -> DataFrame:
    """Keep one row per ``reading_id``.

    A re-delivered reading repeats its id with identical values, so any
    projection that keeps ``reading_id`` is deduplicated exactly by a plain
    ``distinct``, which runs as a hash aggregate (with map-side
    deduplication before the shuffle) rather than the sort-based aggregate
    that ``dropDuplicates`` needs for its string columns.
    """
    return df.distinct()


def dealt_by_reading(raw: DataFrame, per_task: int = 500_000) -> DataFrame:
    """Deal the rows out by ``reading_id``, to more tasks the more rows there are.

    The copies of a reading then lie together, so a ``distinct`` that follows keeps
    the readings of one part in memory, about ``per_task``, and not those of a whole
    input split, of which nearly all differ.
    """
    tasks = max(raw.count() // per_task + 1, raw.sparkSession.sparkContext.defaultParallelism)
    return raw.repartition(tasks, "reading_id")


def valid_load_readings(raw: DataFrame) -> DataFrame:
    """Distinct readings with a parsed time and a measured value.

    Columns: reading_id, meter_id, ts, period, continent, country, state,
    node, mwh, received_at.
    """
    parsed = parse_load_readings(raw).where(F.col("ts").isNotNull() & F.col("mwh").isNotNull())
    return one_per_reading(parsed.drop("datetime"))


def quarantined_load_readings(raw: DataFrame) -> DataFrame:
    """Distinct readings that ingestion rejects, with the reason.

    ``bad_datetime`` wins over ``null_mwh`` when a row has both faults.
    Columns: reading_id, node, datetime, reason.
    """
    rejected = parse_load_readings(raw).select(*LOAD_QUARANTINE_COLUMNS[:-1], _load_reason().alias("reason"))
    return one_per_reading(rejected.where(F.col("reason").isNotNull()))


LOAD_CLEAN_COLUMNS = [
    "reading_id", "meter_id", "ts", "period", "continent", "country", "state", "node", "mwh", "received_at",
]
LOAD_QUARANTINE_COLUMNS = ["reading_id", "node", "datetime", "reason"]


def _load_reason() -> Column:
    return F.when(F.col("ts").isNull(), F.lit("bad_datetime")).when(F.col("mwh").isNull(), F.lit("null_mwh"))


def checked_load_readings(raw: DataFrame) -> DataFrame:
    """Every distinct reading once, parsed, with its outcome and rejection reason.

    ``outcome`` is ``clean`` or ``quarantine``; ``reason`` is null for clean
    rows. One scan, one parse and one deduplication shuffle serve both the
    clean table and the quarantine: an ingestion job writes this once,
    partitioned by outcome, instead of reading the raw table twice. Rows are
    parsed once they are distinct, while they are still narrow.
    Columns: the clean columns, then datetime (as read), reason, outcome.
    """
    tagged = parse_load_readings(one_per_reading(raw)).withColumn("reason", _load_reason())
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    return tagged.withColumn("outcome", outcome)


def national_load(readings: DataFrame) -> DataFrame:
    """Rows of national nodes (no state piece)."""
    return readings.where(F.col("state").isNull())


def parse_plant_output(raw: DataFrame) -> DataFrame:
    """Add ``ts``, ``period`` and the decoded ``COUNTRY_Tech_Plant`` asset name."""
    pieces = F.split(F.col("asset"), "_", 3)
    timed = raw.withColumn("ts", reading_time("datetime"))
    return timed.select(
        "reading_id",
        "source",
        "ts",
        utc_month("ts").alias("period"),
        "asset",
        name_place("asset").alias("country"),
        F.get(pieces, 1).alias("tech"),
        F.get(pieces, 2).alias("plant"),
        "mwh",
        "received_at",
        "datetime",
    )


def valid_plant_output(raw: DataFrame) -> DataFrame:
    """Distinct plant readings with a parsed time; a null ``mwh`` is kept.

    Columns: reading_id, source, ts, period, asset, country, tech, plant,
    mwh, received_at.
    """
    parsed = parse_plant_output(raw).where(F.col("ts").isNotNull())
    return one_per_reading(parsed.drop("datetime"))


PLANT_CLEAN_COLUMNS = [
    "reading_id", "source", "ts", "period", "asset", "country", "tech", "plant", "mwh", "received_at",
]
PLANT_QUARANTINE_COLUMNS = ["reading_id", "source", "asset", "datetime", "reason"]


def checked_plant_output(raw: DataFrame) -> DataFrame:
    """Every distinct plant reading once, parsed, with its outcome and rejection reason.

    As ``checked_load_readings``: only an unparseable time rejects a plant
    reading (a null ``mwh`` is kept for the rollups to judge).
    Columns: the clean columns, then datetime (as read), reason, outcome.
    """
    parsed = parse_plant_output(one_per_reading(raw))
    reason = F.when(F.col("ts").isNull(), F.lit("bad_datetime"))
    outcome = F.when(F.col("ts").isNull(), F.lit("quarantine")).otherwise(F.lit("clean"))
    return parsed.withColumn("reason", reason).withColumn("outcome", outcome)


def quarantined_plant_output(raw: DataFrame) -> DataFrame:
    """Distinct plant readings whose time does not parse.

    Columns: reading_id, source, asset, datetime, reason.
    """
    rejected = raw.where(reading_time("datetime").isNull()).select(
        "reading_id", "source", "asset", "datetime", F.lit("bad_datetime").alias("reason")
    )
    return one_per_reading(rejected)

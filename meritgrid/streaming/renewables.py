"""Monthly solar and wind generation kept current from a stream of plant readings.

A missing reading discards its whole hour for its feed, even when the null
arrives after the hour's other readings were counted. The stream therefore
keeps per (feed, hour, country) state: the summed output and whether any
reading of that hour was missing (state bounded by hours x countries, not
by readings). Every micro-batch re-derives the monthly table from that
state, dropping flagged hours, as the next version of the published table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritgrid import schemas
from meritgrid.operators.prepare import hourly_generation, monthly_from_hours
from meritgrid.operators.readings import parse_plant_output
from meritgrid.streaming.demand import StreamPaths, distinct_readings, read_landing, use_disk_backed_state
from meritgrid.streaming.versions import VersionedTable


def hourly_state(readings: DataFrame) -> DataFrame:
    """Streaming aggregate per feed, hour and country, with a missing-reading flag."""
    parsed = parse_plant_output(readings).where(F.col("ts").isNotNull())
    distinct = distinct_readings(parsed.select("reading_id", "source", "ts", "period", "country", "mwh"))
    return hourly_generation(distinct)


def _published(spark: SparkSession, paths: StreamPaths) -> VersionedTable:
    return VersionedTable(spark, paths.result, "source string, country string, period int, generation_mwh double")


def run_renewable_stream(
    spark: SparkSession,
    landing: str,
    paths: StreamPaths,
    files_per_batch: int | None = None,
) -> None:
    """Process every file now in ``landing`` and stop; call again to resume."""
    use_disk_backed_state(spark)

    query = (
        hourly_state(read_landing(spark, landing, schemas.PLANT_OUTPUT, files_per_batch))
        .writeStream.outputMode("complete")
        .option("checkpointLocation", f"{paths.checkpoint}/renewables")
        .foreachBatch(lambda batch, _: _published(batch.sparkSession, paths).publish(monthly_from_hours(batch)))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def published_renewables(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The current snapshot: source, country, period, generation_mwh."""
    return _published(spark, paths).current()

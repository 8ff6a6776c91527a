"""Monthly national demand kept current from a stream of meter readings.

Readings land as Parquet files in a folder. A Structured Streaming query
deduplicates them by ``reading_id`` across all batches, keeps
valid national rows of modelled countries and sums them per country and
period in streaming state.
After every micro-batch the complete (country x period sized) result
becomes the next version of the published table. A second query appends rejected rows to a
quarantine table. Both resume from their checkpoints after a stop without
double counting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritgrid import schemas
from meritgrid.operators.readings import parse_load_readings
from meritgrid.streaming.versions import VersionedTable

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass
class StreamPaths:
    """Folders of one streaming job: the state checkpoints and the published tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoints"

    @property
    def result(self) -> str:
        return f"{self.root}/result"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, so large dedup state spills to disk, unless set."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def read_landing(spark: SparkSession, landing: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files that arrive in ``landing``, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def distinct_readings(stream: DataFrame) -> DataFrame:
    """One row per ``reading_id`` over the whole stream.

    The state keeps every id: a copy is dropped however late it lands, and no
    first reading is ever dropped for lateness. The state grows with the stream
    and lies on disk (RocksDB).
    """
    return stream.dropDuplicates(["reading_id"])


def monthly_demand_updates(readings: DataFrame, countries: DataFrame) -> DataFrame:
    """Streaming aggregate of national demand per country and period."""
    parsed = parse_load_readings(readings)
    valid = parsed.where(F.col("ts").isNotNull() & F.col("mwh").isNotNull() & F.col("state").isNull())
    distinct = distinct_readings(valid.select("reading_id", "country", "period", "mwh"))
    # Streaming runs without adaptive execution, so the model's country list
    # is broadcast explicitly: it is one row per country code (three-letter
    # codes, so at most 26 x 26 rows), and the stream is never reshuffled by
    # country, where one national node holds a large share of the rows.
    modelled = distinct.join(F.broadcast(countries.select("country")), "country", "left_semi")
    return modelled.groupBy("country", "period").agg(F.sum("mwh").alias("demand_mwh"))


def rejected_readings(readings: DataFrame) -> DataFrame:
    """Streaming rows of readings with an unparseable time or no value, with the reason."""
    parsed = parse_load_readings(readings)
    reason = F.when(F.col("ts").isNull(), F.lit("bad_datetime")).when(F.col("mwh").isNull(), F.lit("null_mwh"))
    rejected = parsed.select("reading_id", "node", "datetime", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
    return distinct_readings(rejected)


def _published(spark: SparkSession, paths: StreamPaths) -> VersionedTable:
    return VersionedTable(spark, paths.result, "country string, period int, demand_mwh double")


def run_demand_stream(
    spark: SparkSession,
    landing: str,
    countries: DataFrame,
    paths: StreamPaths,
    files_per_batch: int | None = None,
) -> None:
    """Process every file now in ``landing`` and stop; call again to resume."""
    use_disk_backed_state(spark)
    readings = read_landing(spark, landing, schemas.LOAD_READINGS, files_per_batch)
    totals = (
        monthly_demand_updates(readings, countries)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", f"{paths.checkpoint}/demand")
        .foreachBatch(lambda batch, _: _published(batch.sparkSession, paths).publish(batch))
        .trigger(availableNow=True)
        .start()
    )
    rejects = (
        rejected_readings(readings)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", paths.quarantine)
        .option("checkpointLocation", f"{paths.checkpoint}/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    totals.awaitTermination()
    rejects.awaitTermination()


def published_demand(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The current snapshot: country, period, demand_mwh."""
    return _published(spark, paths).current()

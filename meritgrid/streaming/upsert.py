"""Merge batches of meter readings into a stored monthly demand table.

The store keeps the id of every reading it has applied, sorted by arrival date in UTC. A
re-delivered reading repeats its arrival time, so each batch is compared with
the ids of just the dates it holds, however late it lands. A merge adds one folder
of ids, not one for each date, so finding them stays quick after many merges. What is new is
reduced to a (country, period) delta and merged by key. A merge writes a new
version of the table, then the ids it applied, then a commit marker. A batch that
is replayed after a stop, or after the stream's own checkpoint was lost, finds
its ids in the store and changes nothing. The stored table is bounded by
countries x periods, so each merge is a small full outer join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from meritgrid import schemas
from meritgrid.functions import utc_date
from meritgrid.operators.readings import parse_load_readings
from meritgrid.streaming.demand import read_landing

MONTHLY_SCHEMA = "country string, period int, demand_mwh double"


class MonthlyDemandStore:
    """A versioned monthly demand table with a commit log, under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, path: str, schema: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException:
            return None

    def last_commit(self) -> int | None:
        commits = self._read(f"{self.root}/commits", "version long")
        if commits is None:
            return None
        return commits.agg(F.max("version")).first()[0]

    def current(self) -> DataFrame:
        """The stored table as of the last committed batch."""
        last = self.last_commit()
        if last is None:
            return self.spark.createDataFrame([], MONTHLY_SCHEMA)
        return self.spark.read.schema(MONTHLY_SCHEMA).parquet(f"{self.root}/monthly/v={last}")

    def applied_ids(self) -> DataFrame:
        """Reading ids that committed versions hold: reading_id, arrived (date), v (version)."""
        schema = "reading_id long, v long, arrived date"
        ids, last = self._read(f"{self.root}/ids", schema), self.last_commit()
        if ids is None or last is None:
            return self.spark.createDataFrame([], schema)
        return ids.where(F.col("v") <= last)

    def merge(self, readings: DataFrame) -> bool:
        """Merge readings (reading_id, country, period, mwh, received_at); False if the store holds them all."""
        last = self.last_commit()
        version = 0 if last is None else last + 1
        readings = readings.dropDuplicates(["reading_id"]).withColumn("arrived", utc_date(F.unix_seconds("received_at")))
        readings = readings.persist()
        try:
            dates = [r[0] for r in readings.select("arrived").distinct().collect()]  # the arrival dates of one batch
            known = self.applied_ids().where(F.col("arrived").isin(dates)).select("reading_id", "arrived")
            new = readings.join(known, ["reading_id", "arrived"], "left_anti").persist()
            if new.isEmpty():
                return False
            delta = new.groupBy("country", "period").agg(F.sum("mwh").alias("_delta"))
            merged = self.current().join(delta, ["country", "period"], "full_outer").select(
                "country", "period",
                (F.coalesce("demand_mwh", F.lit(0.0)) + F.coalesce("_delta", F.lit(0.0))).alias("demand_mwh"),
            )
            merged.write.mode("overwrite").parquet(f"{self.root}/monthly/v={version}")
            ids = new.select("reading_id", "arrived").sortWithinPartitions("arrived")
            ids.write.mode("overwrite").parquet(f"{self.root}/ids/v={version}")
            marker = self.spark.createDataFrame([(version,)], "version long")
            marker.write.mode("append").parquet(f"{self.root}/commits")
            new.unpersist()
        finally:
            readings.unpersist()
        return True


def national_readings(readings: DataFrame, countries: DataFrame) -> DataFrame:
    """Valid national readings of modelled countries: reading_id, country, period, mwh, received_at."""
    parsed = parse_load_readings(readings)
    valid = parsed.where(F.col("ts").isNotNull() & F.col("mwh").isNotNull() & F.col("state").isNull())
    # One row per country code (at most 26 x 26), broadcast so the batch is
    # never reshuffled by country; see monthly_demand_updates.
    return valid.select("reading_id", "country", "period", "mwh", "received_at").join(
        F.broadcast(countries.select("country")), "country", "left_semi"
    )


def run_upsert_stream(
    spark: SparkSession,
    landing: str,
    countries: DataFrame,
    store: MonthlyDemandStore,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Merge every batch now in ``landing`` into ``store`` and stop; call again to resume."""
    query = (
        national_readings(read_landing(spark, landing, schemas.LOAD_READINGS, files_per_batch), countries)
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _: store.merge(batch))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

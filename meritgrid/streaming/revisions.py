"""Published monthly demand that deliveries revise, month by month.

The table has a partition for each period. A delivery rewrites only the periods it
changes, and the files of all others stay as they are. Each row remembers the
delivery that changed it last and the value before, so a delivery that is
repeated after a failure gives the same table. Every change is also logged.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

TABLE = "country string, demand_mwh double, before_mwh double, changed_by date, period int"
LOG = "country string, period int, n_readings long, before_mwh double, after_mwh double, batch date"


class RevisedDemand:
    """Monthly demand and the log of its revisions, under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException:  # nothing written yet
            return self.spark.createDataFrame([], schema)

    def _replace(self, df: DataFrame, name: str, partition: str) -> None:
        """Write the partitions that ``df`` has rows for, and no others."""
        df.repartition(partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(f"{self.root}/{name}")

    def current(self) -> DataFrame:
        """country, period and demand_mwh as of the last delivery."""
        return self._read("monthly", TABLE).select("country", "period", "demand_mwh")

    def revisions(self) -> DataFrame:
        """What each delivery changed: batch, country, period, n_readings, before_mwh (null if new) and after_mwh."""
        return self._read("revisions", LOG).select("batch", "country", "period", "n_readings", "before_mwh", "after_mwh")

    def apply(self, readings: DataFrame, batch: date) -> None:
        """Add the ``readings`` (reading_id, country, period, mwh) of the delivery ``batch``, each id once.

        Deliveries come in order and share no readings; only the last one may be repeated.
        """
        new = readings.dropDuplicates(["reading_id"]).groupBy("country", "period").agg(F.count("*").alias("n_readings"), F.sum("mwh").alias("added"))
        known = self._read("monthly", TABLE)
        before = F.when(F.col("changed_by") == F.lit(batch), F.col("before_mwh")).otherwise(F.col("demand_mwh"))
        changes = new.join(known, ["country", "period"], "left").select(
            "country", "period", "n_readings", before.alias("before_mwh"),
            (F.coalesce(before, F.lit(0.0)) + F.col("added")).alias("after_mwh"), F.lit(batch).alias("batch"),
        )
        self._replace(changes, "revisions", "batch")
        changes = self._read("revisions", LOG).where(F.col("batch") == F.lit(batch))
        periods = [r["period"] for r in changes.select("period").distinct().collect()]  # months of the year
        if not periods:
            return
        revised = changes.select("country", F.col("after_mwh").alias("demand_mwh"), "before_mwh", F.col("batch").alias("changed_by"), "period")
        rest = known.where(F.col("period").isin(periods)).join(changes, ["country", "period"], "left_anti").select(revised.columns)
        self._replace(rest.unionByName(revised), "monthly", "period")

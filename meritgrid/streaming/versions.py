"""Tables that are replaced as a whole while others read them.

Each write makes a new version, which counts only once its marker is written. A
reader gets the last such version, complete, whatever is being written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class VersionedTable:
    """The versions of one table, in the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def last(self) -> int | None:
        """The number of the newest complete version; None before the first."""
        try:
            markers = self.spark.read.schema("version long").parquet(f"{self.root}/complete")
        except AnalysisException:  # nothing written yet
            return None
        return markers.agg(F.max("version")).first()[0]

    def publish(self, df: DataFrame) -> None:
        """Write ``df`` as the next version. What a failed attempt left behind is replaced."""
        last = self.last()
        version = 0 if last is None else last + 1
        df.write.mode("overwrite").parquet(f"{self.root}/v={version}")
        self.spark.createDataFrame([(version,)], "version long").write.mode("append").parquet(f"{self.root}/complete")

    def current(self) -> DataFrame:
        """The newest complete version; an empty table before the first."""
        last = self.last()
        if last is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v={last}")

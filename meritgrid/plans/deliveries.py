"""Jobs over text files as their sources deliver them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meritgrid.operators import wide
from meritgrid.sources.files import write_parquet
from meritgrid.sources.text import read_deliveries, read_wide


def prepare_from_wide(spark: SparkSession, files: dict[str, str], countries: DataFrame, out: str) -> DataFrame:
    """Monthly demand, solar and wind from raw hourly text files with one column for each node or plant.

    ``files`` has the paths of load, solar and wind. Each monthly table is written
    under ``out`` with its name, replacing earlier output. Returns all three, read
    back: source, country, period and mwh.
    """
    monthly = {"load": wide.demand_from_wide(read_wide(spark, files["load"]), countries).withColumnRenamed("demand_mwh", "mwh")}
    for source in ("solar", "wind"):
        monthly[source] = wide.generation_from_wide(read_wide(spark, files[source]), source).withColumnRenamed("generation_mwh", "mwh")
    written = []
    for source, table in monthly.items():
        write_parquet(table.select("country", "period", "mwh"), f"{out}/{source}")
        written.append(spark.read.parquet(f"{out}/{source}").select(F.lit(source).alias("source"), "country", "period", "mwh"))
    return written[0].unionByName(written[1]).unionByName(written[2])


def network_from_matrices(spark: SparkSession, lines: str, distances: str) -> DataFrame:
    """The trade network from two square text matrices with countries as labels: line multipliers and distances."""
    return wide.edges_from_matrices(read_wide(spark, lines), read_wide(spark, distances))


def load_deliveries(spark: SparkSession, path: str, schema: StructType, out: str) -> DataFrame:
    """Load the text files under ``path`` as one table, and set their broken records aside.

    Good records go to ``out/outcome=loaded`` and broken ones, whole and with the
    name of their file, to ``out/outcome=broken``, replacing earlier output. Returns
    what was written: the columns of ``schema``, file, record and outcome.
    """
    records = read_deliveries(spark, path, schema)
    outcome = F.when(F.col("record").isNull(), "loaded").otherwise("broken")
    records = records.withColumn("outcome", outcome)
    write_parquet(records, out, ["outcome"])
    return spark.read.schema(records.schema).parquet(out)


def delivery_report(written: DataFrame, value: str) -> DataFrame:
    """What became of each file of ``load_deliveries``: file, records, loaded, broken, and the sum of ``value`` over loaded records."""
    loaded = F.col("outcome") == "loaded"
    return written.groupBy("file").agg(
        F.count("*").alias("records"), F.count_if(loaded).alias("loaded"), F.count_if(~loaded).alias("broken"),
        F.coalesce(F.sum(F.when(loaded, F.col(value))), F.lit(0.0)).alias(value),
    )

"""Connected components of a table of links, by spreading the smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritgrid.workspace import run_folder


#: Folders that this process has written.
_WRITTEN: set[str] = set()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into the shared run folder and read it back, so that a lost executor costs no recomputation."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _WRITTEN.update(f.rpartition("/")[0] for f in table.inputFiles()[:1])
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that ``stored`` wrote in this run and that nothing reads any more."""
    for table in tables:
        for folder in {f.rpartition("/")[0] for f in table.inputFiles()} & _WRITTEN:
            path = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            _WRITTEN.discard(folder)


def components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node that it reaches) of every node in ``links`` (a, b).

    Each step takes the smallest label among the neighbours and then the label
    of that label, so the number of steps grows with the logarithm of the
    longest path. Work and memory are spread by node; nothing is collected.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("component")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).select(F.col("a").alias("node"), "component")
        spread = labels.union(near).groupBy("node").agg(F.min("component").alias("component"))
        onward = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        new = spread.join(onward, "component", "left").select("node", F.least("component", F.coalesce("further", "component")).alias("component"))
        new = stored(new, "labels")
        done = new.exceptAll(labels).isEmpty()
        discard(labels)
        if done:
            discard(both)
            return new
        labels = new

"""Where jobs put their tables.

Jobs write into a run folder under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never into a machine-local temporary folder, so
an executor that is lost mid-job leaves nothing behind that others need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Where it is unset, a session whose executors run in this process gets a
    scratch folder; on a cluster that is an error.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not (context.master == "local" or context.master.startswith("local[")):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="run-")
        context.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/meritgrid/{name}-{uuid.uuid4().hex[:12]}"

"""Session-level settings the library relies on.

Intermediate tables, stream checkpoints and job outputs that a query makes for
itself go under the shared folder named by ``spark.checkpoint.dir``, which a
cluster points at storage every executor can reach.  Only a local-mode session
with no such setting gets a private scratch folder, as tests do.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session; when it is unset and the session runs in local
    mode, a fresh scratch folder is made and recorded in the session.  On a
    cluster an unset value is an error, since a machine-local folder would not
    survive the loss of that machine.
    """
    base = spark.conf.get(CHECKPOINT_KEY, None)
    sc = spark.sparkContext
    if not base:
        base = sc.getCheckpointDir()
        if not base:
            if not sc.master.startswith("local"):
                raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
            # The setting itself cannot change in a running session; the
            # context's checkpoint folder records the scratch folder instead.
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="thermoflow-"))
            base = sc.getCheckpointDir()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder path for one run of ``name`` under the shared folder.

    Each call returns a path nobody has used, so reruns never mix outputs.
    """
    return f"{shared_dir(spark)}/thermoflow/{name}/{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))

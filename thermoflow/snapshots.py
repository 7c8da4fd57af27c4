"""Tables whose reruns replace them: one complete snapshot per run, readers take the newest.

Nothing is deleted, so a reader never meets a half-written table and an
earlier run can still be read; whoever runs the jobs removes old snapshots.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def new_run() -> str:
    """A run id that sorts by time: the UTC time to the microsecond."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


def write_snapshot(df: DataFrame, table_path: str, run_id: str | None = None) -> DataFrame:
    """Write ``df`` as the snapshot ``run=<run_id>`` of a table and return what was written."""
    path = f"{table_path.rstrip('/')}/run={run_id or new_run()}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def latest_snapshot(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows of the newest snapshot of a table; files of earlier ones are listed, not read."""
    files = spark.read.parquet(table_path).inputFiles()
    newest = max(re.findall(r"/run=([^/]+)/[^/]*$", file)[0] for file in files)
    return spark.read.parquet(f"{table_path.rstrip('/')}/run={newest}")

"""Streaming queries over the readings tables, served as streams by ``seq`` range.

Each query streams its input table through the ``seq_range`` source in
several micro-batches (``seq`` rising from batch to batch), runs until the
source has nothing more, and returns what the sink holds.  Work folders come
from the shared checkpoint folder of the session, one new folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermoflow.functions.status import DEFAULT_THRESHOLD, alert_status, high_low_conditions
from thermoflow.operators import fold, routing
from thermoflow.session import read_table, table_path
from thermoflow.sources.custom import order_bounds, stream_seq_range
from thermoflow.streaming.microbatch import MicroBatchJob, run_append, run_job, start_batches
from thermoflow.streaming.operators import (
    late_rows_step,
    printed_readings_step,
    reduce_step,
    rolling_step,
    running_level_step,
    state_upsert_step,
    status_changes_step,
)

READING_COLS = ["seq", "sensor_id", "ts_ms", "temperature"]
MICRO_BATCHES = 4


def table_stream(
    spark: SparkSession,
    tables_dir: str,
    table: str,
    micro_batches: int = MICRO_BATCHES,
    where=(),
    num_partitions: int | None = None,
) -> DataFrame:
    """A table served as a stream in about ``micro_batches`` ranges of ``seq``, each read by ``num_partitions`` tasks."""
    path = table_path(tables_dir, table)
    bounds = order_bounds(path, "seq")
    span = None
    if bounds is not None:
        span = max(1, -(-(bounds[1] - bounds[0] + 1) // micro_batches))
    return stream_seq_range(spark, path, "seq", num_partitions=num_partitions, seq_per_batch=span, where=where)


def _readings_stream(spark: SparkSession, tables_dir: str, where=()) -> DataFrame:
    return table_stream(spark, tables_dir, "sensor_readings", where=where).select(*READING_COLS)


def stream_split_tags_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings streamed through the high/low tagging, record by record."""
    return run_append(spark, routing.split_tags(_readings_stream(spark, tables_dir)), "stream_split_tags")


def stream_select_high_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The high readings of a reading stream, routed to their own sink."""
    readings = _readings_stream(spark, tables_dir, [("temperature", ">", DEFAULT_THRESHOLD)])
    return run_append(spark, routing.select_tags(readings, ["high"]), "stream_select_high")


def stream_select_high_pushdown_query(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """High readings that the source itself selects, then all readings of the same source."""
    above_threshold = [("temperature", ">", threshold)]
    high = routing.select_tags(
        _readings_stream(spark, tables_dir, above_threshold), ["high"], high_low_conditions("temperature", threshold)
    )
    branches = [("high", high), ("all", _readings_stream(spark, tables_dir))]
    told = [run_append(spark, df.select(F.lit(b).alias("branch"), "*"), f"pushdown_{b}", restarts=1) for b, df in branches]
    return told[0].unionByName(told[1])


STREAM_SELECT_HIGH_PUSHDOWN_SQL = """
SELECT 'all' AS branch, seq, sensor_id, ts_ms, temperature FROM sensor_readings
UNION ALL
SELECT 'high', seq, sensor_id, ts_ms, temperature FROM sensor_readings
WHERE temperature > 30 AND CAST(temperature AS VARCHAR) <> 'nan'
"""


def stream_alert_changes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An alert for each reading that turns its sensor high or low, stopped and resumed once."""
    job = run_job(
        spark, _readings_stream(spark, tables_dir), status_changes_step(), "stream_alert_changes", restarts=1
    )
    return job.read_output(spark, "rows").select(*READING_COLS, "status")


STREAM_ALERT_CHANGES_SQL = """
SELECT seq, sensor_id, ts_ms, temperature, status FROM (
  SELECT *, lag(status) OVER (PARTITION BY sensor_id ORDER BY seq) AS earlier FROM (
    SELECT *, CASE WHEN temperature > 30 AND CAST(temperature AS VARCHAR) <> 'nan'
      THEN 'this is high temperature!!' ELSE 'this is low temperature!!' END AS status
    FROM sensor_readings WHERE temperature IS NOT NULL
  )
) WHERE earlier IS DISTINCT FROM status
"""


def custom_source_job(readings: DataFrame, name: str = "custom_source_job", restarts: int = 0) -> DataFrame:
    """Print every reading of a stream to text files and the console; return the rows with their ``text``.

    It runs to the end of what the source has now.  ``start_printed_readings`` runs until stopped.
    """
    job = run_job(
        readings.sparkSession, readings, printed_readings_step(), name, (), restarts=restarts, formats={"text": "text"}
    )
    return job.read_output(readings.sparkSession, "rows")


def start_printed_readings(readings: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Print every reading of a stream until stopped; ``root/out/text`` holds the lines."""
    job = MicroBatchJob(root, printed_readings_step(), formats={"text": "text"})
    return start_batches(readings, job, checkpoint)


def stream_temperature_alerts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A high or low status for every reading of a stream."""
    alerts = routing.temperature_alerts(_readings_stream(spark, tables_dir))
    return run_append(spark, alerts, "stream_temperature_alerts")


def stream_co_map_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two reading streams of different shapes merged into one alert stream."""
    left = _readings_stream(spark, tables_dir)
    right = table_stream(spark, tables_dir, "manual_readings")

    def narrow(df):
        return df.select(F.lit("left").alias("side"), "seq", "sensor_id", "temperature")

    def full(df):
        return df.select(F.lit("right").alias("side"), "seq", "sensor_id", F.col("temperature").cast("double"))

    merged = routing.co_map(left, right, narrow, full)
    alerts = merged.select("side", "seq", "sensor_id", "temperature", alert_status(F.col("temperature")).alias("status"))
    return run_append(spark, alerts, "stream_co_map")


def stream_custom_source_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings served by the user-defined seq-range source, stopped and resumed once."""
    return run_append(spark, _readings_stream(spark, tables_dir), "stream_custom_source", restarts=1)


def _rolling_stream(spark: SparkSession, tables_dir: str, kind: str, name: str, restarts: int = 0) -> DataFrame:
    job = run_job(spark, _readings_stream(spark, tables_dir), rolling_step(kind), name, restarts=restarts)
    return job.read_output(spark, "rows")


def stream_rolling_max_latest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running maximum with own timestamp over a reading stream."""
    return _rolling_stream(spark, tables_dir, "max_latest", "stream_rolling_max_latest").select(*READING_COLS)


def stream_rolling_max_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running maximum with the sensor's first-reading fields over a reading stream."""
    return _rolling_stream(spark, tables_dir, "max", "stream_rolling_max").select(*READING_COLS)


def stream_rolling_max_by_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest reading holding the running maximum, over a reading stream."""
    return _rolling_stream(spark, tables_dir, "max_by", "stream_rolling_max_by").select(*READING_COLS, "max_seq")


def stream_rolling_restart_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running maximum with own timestamp, stopped twice midway and resumed from its checkpoint."""
    return _rolling_stream(spark, tables_dir, "max_latest", "stream_rolling_restart", restarts=2).select(*READING_COLS)


def stream_rolling_reduce_query(spark: SparkSession, tables_dir: str, restarts: int = 0) -> DataFrame:
    """A user fold per sensor over a reading stream, emitted after every record."""
    step = reduce_step(fold.lowest_temperature)
    job = run_job(spark, _readings_stream(spark, tables_dir), step, "stream_rolling_reduce", restarts=restarts)
    return job.read_output(spark, "folded").select(*READING_COLS)


def stream_late_readings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose timestamp goes back against arrival order, watched on a reading stream.

    Each sensor's latest timestamp so far is carried between micro-batches,
    so a reading late against an earlier micro-batch is reported too.
    """
    job = run_job(spark, _readings_stream(spark, tables_dir), late_rows_step(), "stream_late_readings")
    return job.read_output(spark, "rows").select("seq", "sensor_id", "ts_ms", "latest_ts_ms", "lateness_ms")


def stream_running_level_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start level plus running sum of changes, over a stream of level changes."""
    changes = table_stream(spark, tables_dir, "level_changes").select("seq", "sensor_id", "ts_ms", "delta")
    baselines = read_table(spark, tables_dir, "sensor_baselines")
    job = run_job(spark, changes, running_level_step(baselines), "stream_running_level")
    return job.read_output(spark, "rows").select("seq", "sensor_id", "ts_ms", "level")


def stream_state_upsert_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-sensor state table merged from a reading stream, one merge per micro-batch."""
    job = run_job(spark, _readings_stream(spark, tables_dir), state_upsert_step(), "stream_state_upsert", ("table",))
    return job.read_latest_state(spark, "table").select("sensor_id", "last_seq", "ts_ms", "max_temperature")

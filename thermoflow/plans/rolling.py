"""Rolling queries over the readings table, with SQL that states their results.

Each query takes the Spark session and the folder of tables.  Rows are one
per reading; per sensor (exact text, a null id being one key of its own)
they follow ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.functions.status import alert_status
from thermoflow.operators import fold, rolling
from thermoflow.operators.logs import reading_messages
from thermoflow.operators.state import merge_latest_state
from thermoflow.plans.sql import running_max_sql, status_sql
from thermoflow.session import read_table

READING_COLS = ["seq", "sensor_id", "ts_ms", "temperature"]

_RUNNING = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_readings").select(*READING_COLS)


def rolling_max_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running maximum temperature; ts_ms stays that of the sensor's first reading."""
    return rolling.rolling_max(readings(spark, tables_dir))


ROLLING_MAX_SQL = f"""
SELECT seq, sensor_id,
  first_value(ts_ms) OVER (PARTITION BY sensor_id ORDER BY seq {_RUNNING}) AS ts_ms,
  {running_max_sql('temperature', 'sensor_id', 'seq')} AS temperature
FROM sensor_readings
"""


def rolling_max_by_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest reading holding the running maximum, for every reading."""
    return rolling.rolling_max_by(readings(spark, tables_dir))


ROLLING_MAX_BY_SQL = f"""
WITH prev AS (
  SELECT seq, sensor_id, temperature,
    max(temperature) OVER (PARTITION BY sensor_id ORDER BY seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM sensor_readings
), holder AS (
  SELECT seq, sensor_id,
    max(CASE WHEN temperature IS NOT NULL AND (prev_max IS NULL OR temperature > prev_max) THEN seq END)
      OVER (PARTITION BY sensor_id ORDER BY seq {_RUNNING}) AS max_seq
  FROM prev
)
SELECT h.seq, h.sensor_id, r.ts_ms, r.temperature, h.max_seq
FROM holder h LEFT JOIN sensor_readings r ON r.seq = h.max_seq
"""


def rolling_max_latest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running maximum temperature beside each reading's own timestamp."""
    return rolling.rolling_max_latest(readings(spark, tables_dir))


ROLLING_MAX_LATEST_SQL = f"""
SELECT seq, sensor_id, ts_ms,
  {running_max_sql('temperature', 'sensor_id', 'seq')} AS temperature
FROM sensor_readings
"""


def key_by_normalized_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running maximum with own timestamp, keyed by the trimmed, lower-cased id."""
    keyed, keys = rolling.key_by(
        readings(spark, tables_dir), sensor_key=F.lower(F.trim(F.col("sensor_id")))
    )
    out = rolling.rolling_max_latest(keyed.drop("sensor_id"), keys=keys)
    return out.select("seq", "sensor_key", "ts_ms", "temperature")


KEY_BY_NORMALIZED_SQL = f"""
SELECT seq, lower(trim(sensor_id, ' ')) AS sensor_key, ts_ms,
  {running_max_sql('temperature', "lower(trim(sensor_id, ' '))", 'seq')} AS temperature
FROM sensor_readings
"""


def rolling_reduce_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user fold (the lowest temperature, the newest timestamp) emitted after every reading."""
    lowest = fold.lowest_temperature  # merges two stretches as it merges two readings
    return fold.rolling_reduce(readings(spark, tables_dir), lowest, combine=lowest)


ROLLING_REDUCE_SQL = f"""
SELECT seq, sensor_id, ts_ms,
  CASE WHEN bool_or(isnan(temperature)) OVER w THEN 'NaN'::DOUBLE ELSE min(temperature) OVER w END AS temperature
FROM sensor_readings
WINDOW w AS (PARTITION BY sensor_id ORDER BY seq {_RUNNING})
"""


def running_level_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change's level: start level plus the exact running sum of changes."""
    changes = read_table(spark, tables_dir, "level_changes").select("seq", "sensor_id", "ts_ms", "delta")
    baselines = read_table(spark, tables_dir, "sensor_baselines")
    out = rolling.running_level(changes, baselines)
    return out.select("seq", "sensor_id", "ts_ms", "level")


RUNNING_LEVEL_SQL = f"""
SELECT c.seq, c.sensor_id, c.ts_ms,
  b.start_level + CAST(coalesce(sum(c.delta) OVER (PARTITION BY c.sensor_id ORDER BY c.seq {_RUNNING}), 0) AS DOUBLE)
    AS level
FROM level_changes c LEFT JOIN sensor_baselines b ON b.sensor_id = c.sensor_id
"""


def latest_state_upsert_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-sensor state table of last reading and maximum, merged from empty."""
    return merge_latest_state(None, readings(spark, tables_dir))


LATEST_STATE_UPSERT_SQL = """
WITH s AS (
  SELECT sensor_id, max(seq) AS last_seq,
    CASE WHEN max(temperature) = 0 AND bool_or(temperature = 0 AND NOT signbit(temperature))
      THEN 0.0::DOUBLE ELSE max(temperature) END AS max_temperature
  FROM sensor_readings WHERE sensor_id IS NOT NULL GROUP BY sensor_id
)
SELECT s.sensor_id, s.last_seq, r.ts_ms, s.max_temperature
FROM s JOIN sensor_readings r ON r.seq = s.last_seq
"""


def rolling_max_alerts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running maximum with an alert status telling whether it is above 30."""
    out = rolling.rolling_max_latest(readings(spark, tables_dir))
    return out.select(
        "seq",
        "sensor_id",
        "ts_ms",
        F.col("temperature").alias("max_temperature"),
        alert_status(F.col("temperature")).alias("status"),
    )


ROLLING_MAX_ALERTS_SQL = f"""
SELECT seq, sensor_id, ts_ms, m AS max_temperature, {status_sql('m')} AS status
FROM (SELECT *, {running_max_sql('temperature', 'sensor_id', 'seq')} AS m FROM sensor_readings)
"""


def late_readings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, the readings whose timestamp goes back against arrival order, and by how much.

    Keyed operators here never drop an old-timestamped reading; this report
    shows where such late data occurs so that it can be watched.
    """
    late = rolling.late_rows(readings(spark, tables_dir))
    return late.select("seq", "sensor_id", "ts_ms", "latest_ts_ms", "lateness_ms")


LATE_READINGS_SQL = """
SELECT seq, sensor_id, ts_ms, latest_ts_ms, latest_ts_ms - ts_ms AS lateness_ms
FROM (
  SELECT *, max(ts_ms) OVER (PARTITION BY sensor_id ORDER BY seq
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_ts_ms
  FROM sensor_readings
)
WHERE ts_ms < latest_ts_ms
"""


def kafka_rolling_max_latest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running maximum with own timestamp over reading messages, in log order."""
    messages = read_table(spark, tables_dir, "kafka_messages")
    good = reading_messages(messages).good
    out = rolling.rolling_max_latest(good, keys=["sensor_id"], order=["partition", "offset"])
    return out.select("partition", "offset", "sensor_id", "ts_ms", "temperature")

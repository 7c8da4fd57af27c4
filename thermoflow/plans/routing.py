"""Routing queries: tags, tag selection, feed merging and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.operators import routing
from thermoflow.plans.sql import status_sql
from thermoflow.session import read_table
from thermoflow.sources.collections import to_milliseconds

READING_COLS = ["seq", "sensor_id", "ts_ms", "temperature"]


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_readings").select(*READING_COLS)


def split_tags_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with its routing tags: ['high'], ['low'] or [] for null."""
    return routing.split_tags(_readings(spark, tables_dir))


SPLIT_TAGS_SQL = """
SELECT seq, sensor_id, ts_ms, temperature,
  CASE WHEN temperature IS NULL THEN []::VARCHAR[]
       WHEN temperature > 30 AND NOT isnan(temperature) THEN ['high'] ELSE ['low'] END AS tags
FROM sensor_readings
"""


def select_tags_high_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the readings tagged high."""
    return routing.select_tags(_readings(spark, tables_dir), ["high"])


SELECT_TAGS_HIGH_SQL = """
SELECT seq, sensor_id, ts_ms, temperature FROM sensor_readings
WHERE temperature > 30 AND NOT isnan(temperature)
"""


def _narrow_left(df: DataFrame) -> DataFrame:
    return df.select(F.lit("left").alias("side"), "seq", "sensor_id", "temperature")


def _full_right(df: DataFrame) -> DataFrame:
    return df.select(F.lit("right").alias("side"), "seq", "sensor_id", F.col("temperature").cast("double"))


def co_map_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings narrowed to id and temperature, merged with full manual readings."""
    left = read_table(spark, tables_dir, "sensor_readings").select("seq", "sensor_id", "temperature")
    right = to_milliseconds(read_table(spark, tables_dir, "manual_readings"), "ts_s", "seconds")
    return routing.co_map(left, right, _narrow_left, _full_right)


CO_MAP_SQL = """
SELECT 'left' AS side, seq, sensor_id, temperature FROM sensor_readings
UNION ALL
SELECT 'right' AS side, seq, sensor_id, temperature FROM manual_readings
"""


def temperature_alerts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with its high or low status at 30 degrees."""
    return routing.temperature_alerts(_readings(spark, tables_dir))


TEMPERATURE_ALERTS_SQL = f"""
SELECT seq, sensor_id, temperature, {status_sql('temperature')} AS status FROM sensor_readings
"""


STREAM_CO_MAP_SQL = f"""
SELECT side, seq, sensor_id, temperature, {status_sql('temperature')} AS status FROM ({CO_MAP_SQL})
"""

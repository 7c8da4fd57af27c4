"""Ingest queries: parse and validate reading lines, order lines, load tables.

Reading lines are given as a table of ``file_name, line_no, line`` (what
:func:`thermoflow.sources.text_files.read_lines` returns for a folder of
files), message-log captures as a table of Kafka-shaped rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.operators.logs import dedupe_positions, reading_messages
from thermoflow.operators.ordering import order_lines
from thermoflow.operators.readings import split_readings, validate_lines
from thermoflow.plans.sql import good_readings_sql, parsed_lines_sql, running_max_sql
from thermoflow.session import read_table, run_dir, table_path
from thermoflow.snapshots import new_run, write_snapshot
from thermoflow.sources.collections import readings_from_table
from thermoflow.sources.custom import read_seq_range
from thermoflow.sources.kafka import message_lines

POSITION = ["file_name", "line_no"]


def reading_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reading_lines")


def parse_readings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good tab-separated reading lines as typed readings; bad lines quarantined."""
    return split_readings(reading_lines(spark, tables_dir)).good


PARSE_READINGS_SQL = good_readings_sql("reading_lines")


def parse_readings_whitespace_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading lines whose fields are separated by runs of any whitespace."""
    return split_readings(reading_lines(spark, tables_dir), delimiter="whitespace").good


_WS_FIELDS = "string_split_regex(regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '\\s+')"

PARSE_READINGS_WHITESPACE_SQL = f"""
SELECT file_name, line_no, f[1] AS sensor_id, CAST(f[2] AS BIGINT) AS ts_ms,
  CASE WHEN regexp_replace(f[3], '^[+-]', '') = 'NaN' THEN 'NaN'::DOUBLE
       WHEN f[3] = '-Infinity' THEN '-Infinity'::DOUBLE
       WHEN regexp_replace(f[3], '^[+]', '') = 'Infinity' THEN 'Infinity'::DOUBLE
       ELSE CAST(f[3] AS DOUBLE) END AS temperature
FROM (SELECT file_name, line_no, {_WS_FIELDS} AS f FROM reading_lines)
WHERE len(f) >= 3
  AND regexp_matches(f[2], '^[+-]?[0-9]+$') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
  AND regexp_matches(f[3], '^[+-]?(NaN|Infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)$')
"""


def validate_reading_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status of every reading line: ok or its first fault."""
    return validate_lines(reading_lines(spark, tables_dir))


VALIDATE_READING_LINES_SQL = f"""
SELECT file_name, line_no, status FROM ({parsed_lines_sql('reading_lines')})
"""


def order_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A dense arrival sequence over lines of many files."""
    return order_lines(reading_lines(spark, tables_dir))


ORDER_LINES_SQL = """
SELECT row_number() OVER (ORDER BY file_name, line_no) AS seq, file_name, line_no, line FROM reading_lines
"""


def ingest_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The readings table and the quarantine of bad lines, from numbered lines.

    ``seq`` ranks every line (good or bad) by file name and line number.
    """
    ordered = order_lines(lines)
    good = split_readings(ordered, position=POSITION, keep=["seq"]).good
    good = good.select("seq", *POSITION, "sensor_id", "ts_ms", "temperature")
    # Bad lines are keyed by file and line, so they need no arrival order.
    return good, split_readings(lines, position=POSITION).bad


def load_lines(lines: DataFrame, table_path: str, quarantine_path: str, run_id: str | None = None) -> DataFrame:
    """Write the readings and the quarantine as the newest snapshots of their tables; return the readings."""
    run_id = run_id or new_run()
    good, bad = ingest_lines(lines)
    write_snapshot(bad, quarantine_path, run_id)
    return write_snapshot(good, table_path, run_id)


def ingest_reading_files_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed readings table bulk-loaded from reading lines, bad lines in a table of their own."""
    root = run_dir(spark, "ingest_reading_files")
    return load_lines(reading_lines(spark, tables_dir), f"{root}/readings", f"{root}/quarantine")


INGEST_READING_FILES_SQL = f"""
SELECT seq, file_name, line_no, sensor_id, ts_ms, temperature FROM (
  SELECT * FROM ({good_readings_sql("(SELECT row_number() OVER (ORDER BY file_name, line_no) AS seq, * FROM reading_lines)", extra="seq, file_name, line_no")})
)
"""


def merge_reading_feeds_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, hand-keyed, file and message-log readings in one feed with their origin."""
    cols = ["sensor_id", "ts_ms", "temperature"]
    table = read_table(spark, tables_dir, "sensor_readings").select(
        F.lit("table").alias("source"), F.col("seq").cast("string").alias("ref"), *cols
    )
    manual = readings_from_table(read_table(spark, tables_dir, "manual_readings"), "seconds", "ts_s").select(
        F.lit("manual").alias("source"), F.col("seq").cast("string").alias("ref"), *cols
    )
    files = split_readings(reading_lines(spark, tables_dir)).good.select(
        F.lit("file").alias("source"),
        F.concat_ws(":", "file_name", F.col("line_no").cast("string")).alias("ref"),
        *cols,
    )
    log = reading_messages(read_table(spark, tables_dir, "kafka_messages")).good.select(
        F.lit("log").alias("source"),
        F.concat_ws("/", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("ref"),
        *cols,
    )
    return table.unionByName(manual).unionByName(files).unionByName(log)


def from_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand-keyed readings in list order, timestamps converted from seconds."""
    return readings_from_table(read_table(spark, tables_dir, "manual_readings"), "seconds", "ts_s")


FROM_RECORDS_SQL = """
SELECT seq, sensor_id, ts_s * 1000 AS ts_ms, temperature FROM manual_readings
"""


def read_custom_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings table served by the user-defined seq-range source."""
    return read_seq_range(spark, table_path(tables_dir, "sensor_readings"), "seq").select(
        "seq", "sensor_id", "ts_ms", "temperature"
    )


READ_CUSTOM_SQL = """
SELECT seq, sensor_id, ts_ms, temperature FROM sensor_readings
"""


def read_kafka_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured message-log rows as decoded text lines, keys dropped."""
    return message_lines(read_table(spark, tables_dir, "kafka_messages"))


def dedupe_kafka_replays_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per log position: replayed copies removed."""
    messages = read_table(spark, tables_dir, "kafka_messages")
    return dedupe_positions(messages).select(
        "topic", "partition", "offset", "key", "value", "timestamp", "timestamp_type"
    )


# The log timestamp is stated as UTC wall-clock time, as a UTC session shows it.
DEDUPE_KAFKA_REPLAYS_SQL = """
SELECT DISTINCT topic, partition, "offset", key, value, timezone('UTC', "timestamp") AS "timestamp", timestamp_type
FROM kafka_messages
"""


FILE_ROLLING_MAX_LATEST_SQL = f"""
SELECT file_name, line_no, sensor_id, ts_ms,
  {running_max_sql('temperature', 'sensor_id', 'file_name, line_no')} AS temperature
FROM ({good_readings_sql('reading_lines')})
"""

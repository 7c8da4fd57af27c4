"""Queries over note lines and reading records: length, tokens, prefix, rendering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.functions.status import alert_status
from thermoflow.operators import text
from thermoflow.operators.readings import project_temperature, render_records, tuple_text
from thermoflow.plans.sql import java_text_sql, reading_text_sql, status_sql
from thermoflow.session import read_table, run_dir
from thermoflow.sinks import write_text

NOTE_PREFIX = "ops_note"


def word_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "word_lines")


def line_length_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each note line's length in UTF-16 code units."""
    return text.line_length(word_lines(spark, tables_dir))


LINE_LENGTH_SQL = """
SELECT file_name, line_no,
  CAST(length(line) + len(regexp_extract_all(line, '[\\x{10000}-\\x{10FFFF}]')) AS INTEGER) AS length
FROM word_lines
"""


def tokenize_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Note lines split at single spaces, one row per token."""
    return text.tokenize(word_lines(spark, tables_dir))


SPACE_TOKENS_SQL = """
CASE WHEN line = '' THEN ['']
     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
     ELSE string_split(rtrim(line, ' '), ' ') END
"""

TOKENIZE_SQL = f"""
SELECT file_name, line_no, CAST(i AS INTEGER) AS token_no, toks[i] AS token
FROM (SELECT file_name, line_no, {SPACE_TOKENS_SQL} AS toks FROM word_lines) t,
     LATERAL (SELECT unnest(range(1, len(toks) + 1)) AS i)
"""


def filter_prefix_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Note lines starting with the literal prefix ``ops_note``."""
    return text.filter_prefix(word_lines(spark, tables_dir), NOTE_PREFIX)


FILTER_PREFIX_SQL = """
SELECT file_name, line_no, line FROM word_lines WHERE starts_with(line, 'ops_note')
"""


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_readings")


def project_temperature_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading narrowed to its sensor id and temperature."""
    return project_temperature(_readings(spark, tables_dir))


PROJECT_TEMPERATURE_SQL = """
SELECT seq, sensor_id, temperature FROM sensor_readings
"""


def render_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading in the record's text form."""
    return render_records(_readings(spark, tables_dir))


RENDER_RECORDS_SQL = f"""
SELECT seq, {reading_text_sql('sensor_id', 'ts_ms', 'temperature')} AS text FROM sensor_readings
"""


def render_tuples_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert tuples ``(id,temperature,status)`` as text."""
    df = _readings(spark, tables_dir)
    status = alert_status(F.col("temperature"))
    return df.select("seq", tuple_text(F.col("sensor_id"), F.col("temperature"), status).alias("text"))


RENDER_TUPLES_SQL = f"""
SELECT seq, '(' || coalesce(sensor_id, 'null') || ',' || {java_text_sql('temperature')} || ',' ||
  coalesce({status_sql('temperature')}, 'null') || ')' AS text
FROM sensor_readings
"""


def write_labelled_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings written as labelled text lines (``reading> SensorReader{...}``).

    The rows go to Parquet and their text to text files under a fresh folder;
    the written rows are returned.
    """
    out_dir = run_dir(spark, "write_labelled")
    render_records(_readings(spark, tables_dir), label="reading").write.parquet(f"{out_dir}/rows")
    written = spark.read.parquet(f"{out_dir}/rows")
    write_text(written, f"{out_dir}/text")
    return written


WRITE_LABELLED_SQL = f"""
SELECT seq, 'reading> ' || {reading_text_sql('sensor_id', 'ts_ms', 'temperature')} AS text FROM sensor_readings
"""


READ_LINES_SQL = """
SELECT file_name, line_no, line FROM word_lines
"""

TEXT_FILE_ECHO_SQL = """
SELECT file_name, line_no, 'dataStreamSource value is:> ' || line AS text FROM word_lines
"""

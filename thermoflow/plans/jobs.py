"""End-to-end jobs: read, transform and write text, as a data team runs them.

Every job takes its inputs as DataFrames (or paths), writes its outputs under
a new output folder, and returns the rows it wrote.  A job never replaces or
deletes data: writing into a folder that already holds output is an error,
so each run gets its own folder.
Rows go to Parquet first; the text files are rendered from that written
table, so nothing is computed twice.  The ``*_query`` functions run each job
on the tables of a folder into a fresh folder under the shared checkpoint
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.functions.numbers import java_text
from thermoflow.functions.status import DEFAULT_THRESHOLD, alert_status, high_low_conditions
from thermoflow.functions.text import space_tokens, starts_with, utf16_length
from thermoflow.operators import rolling
from thermoflow.operators.ordering import order_lines
from thermoflow.operators.readings import parse_readings, reading_text, require_readings, split_readings, tuple_text
from thermoflow.operators.routing import select_tags
from thermoflow.plans.ingest import load_lines
from thermoflow.plans.lines import LINE_LENGTH_SQL, TOKENIZE_SQL
from thermoflow.plans.sql import good_readings_sql, java_text_sql, reading_text_sql, running_max_sql, status_sql
from thermoflow.session import read_table, run_dir
from thermoflow.sinks import write_text
from thermoflow.sources.collections import from_values
from thermoflow.sources.text_files import read_lines

POSITION = ["file_name", "line_no"]
READING_COLS = ["seq", "sensor_id", "ts_ms", "temperature"]


def _save(df: DataFrame, out_dir: str, partition_by=()) -> DataFrame:
    """Write the job's rows as Parquet and its ``text`` column as text files."""
    spark = df.sparkSession
    rows_path, text_path = f"{out_dir}/rows", f"{out_dir}/text"
    df.write.parquet(rows_path)
    written = spark.read.parquet(rows_path)
    write_text(written, text_path, partition_by=partition_by)
    return written


def _good_readings(lines: DataFrame, out_dir: str, quarantine: bool, stage: bool = False) -> DataFrame:
    """Readings with ``seq`` (rank over all lines); bad lines fail or go to quarantine.

    With ``stage``, the typed readings are written once to ``readings`` under
    ``out_dir`` and read back: the arrival numbering and the parsing then run
    once, the rolling operators' key statistics and window read a few typed
    columns instead of the text again, and a lost executor recomputes from
    that table rather than from the text.
    """
    ordered = order_lines(lines)
    if not quarantine:
        require_readings(lines)  # before anything is written
        good = parse_readings(ordered, keep=["seq"]).select(*READING_COLS)
    else:
        # Bad lines are keyed by file and line, so they need no arrival order.
        split_readings(lines).bad.write.parquet(f"{out_dir}/quarantine")
        good = split_readings(ordered, keep=["seq"]).good.select(*READING_COLS)
    if not stage:
        return good
    good.write.parquet(f"{out_dir}/readings")
    return lines.sparkSession.read.parquet(f"{out_dir}/readings")


# ---------------------------------------------------------------------------
# Echo jobs: print inputs with a label.

RECORDS_LABEL = "dataStream is"
VALUES_LABEL = "dataStream2 is"


def collection_echo_job(spark: SparkSession, records: DataFrame, values: DataFrame, out_dir: str) -> DataFrame:
    """Write labelled text for a list of readings and a list of integers, in one job.

    ``records`` has ``seq, sensor_id, ts, temperature`` with the timestamp
    printed as given; ``values`` has ``seq, value``.  Each list goes to its own
    folder (``stream=records``, ``stream=values``).
    """
    rec = records.select(
        F.lit("records").alias("stream"),
        F.col("seq").cast("bigint").alias("seq"),
        F.concat(F.lit(f"{RECORDS_LABEL} :> "), reading_text("sensor_id", "ts", "temperature")).alias("text"),
    )
    val = values.select(
        F.lit("values").alias("stream"),
        F.col("value").cast("bigint").alias("seq"),
        F.concat(F.lit(f"{VALUES_LABEL} :> "), java_text(F.col("value"))).alias("text"),
    )
    return _save(rec.unionByName(val), out_dir, partition_by=["stream"])


def collection_echo_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hand-keyed readings (seconds as given) and the integers 1 to 5, labelled."""
    records = read_table(spark, tables_dir, "manual_readings").select(
        "seq", "sensor_id", F.col("ts_s").alias("ts"), "temperature"
    )
    values = from_values(spark, range(1, 6))
    return collection_echo_job(spark, records, values, run_dir(spark, "collection_echo_job"))


COLLECTION_ECHO_JOB_SQL = f"""
SELECT 'records' AS stream, seq, 'dataStream is :> ' || {reading_text_sql('sensor_id', 'ts_s', 'temperature')} AS text
FROM manual_readings
UNION ALL
SELECT 'values', v, 'dataStream2 is :> ' || CAST(v AS VARCHAR) FROM range(1, 6) t(v)
"""

FILE_LABEL = "dataStreamSource value is"


def text_file_echo(lines: DataFrame, out_dir: str) -> DataFrame:
    """Every line with the label ``dataStreamSource value is:> ``, written as text."""
    out = lines.select(*POSITION, F.concat(F.lit(f"{FILE_LABEL}:> "), F.col("line")).alias("text"))
    return _save(out, out_dir)


def text_file_echo_job(spark: SparkSession, input_dir: str, out_dir: str) -> DataFrame:
    """Read every file of ``input_dir`` line by line and write the labelled lines."""
    return text_file_echo(read_lines(spark, input_dir), out_dir)


# ---------------------------------------------------------------------------
# Line basics: length, tokens and prefix from one read.

LENGTH_LABEL = "mapDataStream value is"
TOKEN_LABEL = "flatMapDataSource value is"
PREFIX_LABEL = "filterDataSource value is"


def line_branches(lines: DataFrame, prefix: str, labels=(LENGTH_LABEL, TOKEN_LABEL, PREFIX_LABEL)) -> DataFrame:
    """The three branches of every line in one pass: ``branch, …, token_no, text``.

    Each line expands into its length row, its token rows and, if it starts
    with ``prefix``, its prefix row; one generator over one scan, no cache.
    Labels of ``None`` leave the values bare.
    """

    def tag(label, value):
        return value if label is None else F.concat(F.lit(f"{label}:> "), value)

    line = F.col("line")
    length = F.array(
        F.struct(
            F.lit("length").alias("branch"), F.lit(0).alias("token_no"),
            tag(labels[0], utf16_length(line).cast("string")).alias("text"),
        )
    )
    tokens = F.transform(
        space_tokens(line),
        lambda t, i: F.struct(
            F.lit("token").alias("branch"), (i + 1).alias("token_no"), tag(labels[1], t).alias("text")
        ),
    )
    prefixed = F.when(
        starts_with(line, prefix),
        F.array(F.struct(F.lit("prefix").alias("branch"), F.lit(0).alias("token_no"), tag(labels[2], line).alias("text"))),
    ).otherwise(F.array().cast("array<struct<branch:string,token_no:int,text:string>>"))
    rows = lines.select(*POSITION, F.explode(F.concat(length, tokens, prefixed)).alias("_r"))
    return rows.select(
        F.col("_r.branch").alias("branch"), *POSITION, F.col("_r.token_no").cast("int").alias("token_no"),
        F.col("_r.text").alias("text"),
    )


def line_basics_job(lines: DataFrame, out_dir: str, prefix: str = "ops_note") -> DataFrame:
    """Write line lengths, tokens and prefixed lines, labelled, one folder per branch."""
    return _save(line_branches(lines, prefix), out_dir, partition_by=["branch"])


def line_basics_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line basics of the note lines."""
    return line_basics_job(read_table(spark, tables_dir, "word_lines"), run_dir(spark, "line_basics_job"))


LINE_BASICS_JOB_SQL = f"""
SELECT 'length' AS branch, file_name, line_no, 0 AS token_no, 'mapDataStream value is:> ' || CAST(length AS VARCHAR) AS text
FROM ({LINE_LENGTH_SQL})
UNION ALL
SELECT 'token', file_name, line_no, token_no, 'flatMapDataSource value is:> ' || token FROM ({TOKENIZE_SQL})
UNION ALL
SELECT 'prefix', file_name, line_no, 0, 'filterDataSource value is:> ' || line FROM word_lines
WHERE starts_with(line, 'ops_note')
"""


# ---------------------------------------------------------------------------
# Reading-file jobs.


def rolling_max_job(
    lines: DataFrame, out_dir: str, key: str = "sensor_id", quarantine: bool = False
) -> DataFrame:
    """Parse reading lines, keep a running maximum with first-reading fields, write text."""
    good = _good_readings(lines, out_dir, quarantine, stage=True)
    rolled = rolling.rolling_max(good, keys=[key])
    return _save(rolled.withColumn("text", reading_text()), out_dir)


def rolling_max_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running-maximum job over the reading lines, bad lines quarantined."""
    lines = read_table(spark, tables_dir, "reading_lines")
    return rolling_max_job(lines, run_dir(spark, "rolling_max_job"), quarantine=True)


_RUNNING = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_RANKED = "(SELECT row_number() OVER (ORDER BY file_name, line_no) AS seq, * FROM reading_lines)"
_GOOD = f"({good_readings_sql(_RANKED, extra='seq')})"

ROLLING_MAX_JOB_SQL = f"""
SELECT seq, sensor_id, ts_ms, temperature, {reading_text_sql('sensor_id', 'ts_ms', 'temperature')} AS text
FROM (
  SELECT seq, sensor_id,
    first_value(ts_ms) OVER (PARTITION BY sensor_id ORDER BY seq {_RUNNING}) AS ts_ms,
    {running_max_sql('temperature', 'sensor_id', 'seq')} AS temperature
  FROM {_GOOD}
)
"""


def rolling_reduce_job(lines: DataFrame, out_dir: str, quarantine: bool = False) -> DataFrame:
    """Parse reading lines; per sensor, the highest temperature so far with each reading's time."""
    good = _good_readings(lines, out_dir, quarantine, stage=True)
    rolled = rolling.rolling_max_latest(good)
    return _save(rolled.withColumn("text", reading_text()), out_dir)


def rolling_reduce_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rolling-reduce job over the reading lines, bad lines quarantined."""
    lines = read_table(spark, tables_dir, "reading_lines")
    return rolling_reduce_job(lines, run_dir(spark, "rolling_reduce_job"), quarantine=True)


ROLLING_REDUCE_JOB_SQL = f"""
SELECT seq, sensor_id, ts_ms, temperature, {reading_text_sql('sensor_id', 'ts_ms', 'temperature')} AS text
FROM (
  SELECT seq, sensor_id, ts_ms,
    {running_max_sql('temperature', 'sensor_id', 'seq')} AS temperature
  FROM {_GOOD}
)
"""


def high_split_job(
    lines: DataFrame,
    out_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    tag: str = "high",
    quarantine: bool = False,
) -> DataFrame:
    """Parse reading lines, tag high or low at ``threshold``, write the ``tag`` readings."""
    good = _good_readings(lines, out_dir, quarantine)
    chosen = select_tags(good, [tag], high_low_conditions("temperature", threshold))
    return _save(chosen.withColumn("text", reading_text()), out_dir)


def high_split_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The high readings of the reading lines, as text."""
    lines = read_table(spark, tables_dir, "reading_lines")
    return high_split_job(lines, run_dir(spark, "high_split_job"), quarantine=True)


HIGH_SPLIT_JOB_SQL = f"""
SELECT seq, sensor_id, ts_ms, temperature, {reading_text_sql('sensor_id', 'ts_ms', 'temperature')} AS text
FROM {_GOOD} WHERE temperature > 30 AND NOT isnan(temperature)
"""


def connect_alerts_job(
    lines: DataFrame, right: DataFrame, out_dir: str, quarantine: bool = False, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Merge narrowed file readings and full readings into one alert feed, written as text."""
    if quarantine:
        parsed = split_readings(lines)
        parsed.bad.write.parquet(f"{out_dir}/quarantine")
        good = parsed.good
    else:
        require_readings(lines)
        good = parse_readings(lines)
    left = good.select(F.lit("left").alias("side"), "sensor_id", "temperature")
    full = right.select(F.lit("right").alias("side"), "sensor_id", F.col("temperature").cast("double"))
    merged = left.unionByName(full)
    status = alert_status(F.col("temperature"), threshold)
    out = merged.select(
        "side", "sensor_id", "temperature", status.alias("status"),
        tuple_text(F.col("sensor_id"), F.col("temperature"), status).alias("text"),
    )
    return _save(out, out_dir)


def connect_alerts_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts from the good reading lines and the hand-keyed readings."""
    lines = read_table(spark, tables_dir, "reading_lines")
    manual = read_table(spark, tables_dir, "manual_readings")
    return connect_alerts_job(lines, manual, run_dir(spark, "connect_alerts_job"), quarantine=True)


CONNECT_ALERTS_JOB_SQL = f"""
SELECT side, sensor_id, temperature, {status_sql('temperature')} AS status,
  '(' || coalesce(sensor_id, 'null') || ',' || {java_text_sql('temperature')} || ',' ||
  coalesce({status_sql('temperature')}, 'null') || ')' AS text
FROM (
  SELECT 'left' AS side, sensor_id, temperature FROM ({good_readings_sql('reading_lines')})
  UNION ALL
  SELECT 'right', sensor_id, temperature FROM manual_readings
)
"""


def ingest_reading_files(
    spark: SparkSession, input_dir: str, table_path: str, quarantine_path: str, run_id: str | None = None
) -> DataFrame:
    """Bulk-load a folder of reading files into a readings table and a quarantine table.

    Each run writes a complete snapshot of both tables under ``run=<run_id>``
    (by default the UTC time of the run).  A rerun adds a new snapshot with
    the same rows; it never appends to or deletes an earlier one, so the
    current table is the snapshot of the latest run (:func:`thermoflow.snapshots.latest_snapshot`).
    """
    return load_lines(read_lines(spark, input_dir), table_path, quarantine_path, run_id)


def late_readings_job(readings: DataFrame, out_dir: str) -> DataFrame:
    """Write the readings whose timestamp goes back per sensor, with the gap, as Parquet.

    ``readings`` needs ``seq, sensor_id, ts_ms``; ``out_dir`` must be new.
    """
    late = rolling.late_rows(readings.select("seq", "sensor_id", "ts_ms"))
    late.write.parquet(out_dir)
    return readings.sparkSession.read.parquet(out_dir)


FAN_OUT_SQL = f"""
SELECT 'length' AS branch, file_name, line_no, 0 AS token_no, CAST(length AS VARCHAR) AS value
FROM ({LINE_LENGTH_SQL})
UNION ALL
SELECT 'token', file_name, line_no, token_no, token FROM ({TOKENIZE_SQL})
UNION ALL
SELECT 'prefix', file_name, line_no, 0, line FROM word_lines WHERE starts_with(line, 'ops_note')
"""

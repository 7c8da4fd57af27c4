"""Report tables over readings and notes: hourly summaries, high episodes, manual checks, word counts.

Each job writes a complete snapshot of its table; a rerun's snapshot takes the
place of the one before (:func:`thermoflow.snapshots.latest_snapshot`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.functions.status import DEFAULT_THRESHOLD, above
from thermoflow.functions.text import space_tokens
from thermoflow.operators.events import episodes, latest_at
from thermoflow.operators.rolling import spread
from thermoflow.operators.search import search_index, write_index
from thermoflow.session import read_table, run_dir
from thermoflow.snapshots import write_snapshot
from thermoflow.sources.collections import readings_from_table

HOUR_MS = 3_600_000


def hourly_summary(readings: DataFrame) -> DataFrame:
    """Temperatures per sensor and UTC hour of event time.

    Readings with no sensor or time are left out.  A reading delivered again
    counts once.  ``measured`` counts those with a temperature that is not NaN;
    the lowest, highest and mean temperature are theirs.
    """
    known = readings.where(F.col("sensor_id").isNotNull() & F.col("ts_ms").isNotNull())
    hour = F.col("ts_ms") - F.pmod("ts_ms", F.lit(HOUR_MS))
    rows = known.select("sensor_id", hour.alias("hour_ms"), "ts_ms", "temperature")
    # An hour's copies meet in one task; looking for them before the shuffle would hold nearly every row in memory.
    once = spread(rows, ["sensor_id", "hour_ms"]).distinct()
    measured = F.when(~F.isnan("temperature"), F.col("temperature"))
    return once.groupBy("sensor_id", "hour_ms").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(measured).alias("measured"),
        F.min(measured).alias("min_temperature"),
        F.max(measured).alias("max_temperature"),
        F.avg(measured).alias("mean_temperature"),
    )


def hourly_summary_job(readings: DataFrame, table_path: str) -> DataFrame:
    """Write the hourly summary as the newest snapshot of ``table_path``."""
    return write_snapshot(hourly_summary(readings), table_path)


def hourly_summary_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly summary of the readings table."""
    return hourly_summary_job(read_table(spark, tables_dir, "sensor_readings"), run_dir(spark, "hourly_summary"))


HOURLY_SUMMARY_SQL = """
SELECT sensor_id, ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS hour_ms, count(*) AS readings,
  count(t) AS measured, min(t) AS min_temperature, max(t) AS max_temperature, avg(t) AS mean_temperature
FROM (
  SELECT DISTINCT sensor_id, ts_ms, temperature + 0.0 AS temperature,
    CASE WHEN NOT isnan(temperature) THEN temperature + 0.0 END AS t
  FROM sensor_readings WHERE sensor_id IS NOT NULL AND ts_ms IS NOT NULL
)
GROUP BY ALL
"""


def high_episodes(readings: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Every episode above ``threshold`` per sensor, in event time; readings with nulls are left out."""
    whole = readings.select("seq", "sensor_id", "ts_ms", "temperature").dropna(subset=["sensor_id", "ts_ms"])
    whole = whole.where(F.col("temperature").isNotNull())  # dropna would drop NaN too, which ends an episode
    return episodes(whole, above("temperature", threshold), source=whole).select(
        "sensor_id",
        F.col("first").alias("first_seq"),
        F.col("start").alias("start_ms"),
        F.col("rows").alias("readings"),
        F.col("peak").alias("peak_temperature"),
        F.col("cleared").alias("cleared_ms"),
    )


def high_episodes_job(readings: DataFrame, table_path: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Write the episodes as the newest snapshot of ``table_path``."""
    return write_snapshot(high_episodes(readings, threshold), table_path)


def high_episodes_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The high episodes of the readings table."""
    return high_episodes_job(read_table(spark, tables_dir, "sensor_readings"), run_dir(spark, "high_episodes"))


# NaN is told by its text: file statistics ignore NaN, and DuckDB drops isnan() where they show none.
HIGH_EPISODES_SQL = """
SELECT sensor_id, arg_min(seq, n) AS first_seq, arg_min(ts_ms, n) AS start_ms, count(*) AS readings,
  max(temperature) AS peak_temperature, arg_max({'ms': next_ms}, n).ms AS cleared_ms
FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY n) AS nth FROM (
    SELECT *, row_number() OVER w AS n, lead(ts_ms) OVER w AS next_ms,
      CASE WHEN CAST(temperature AS VARCHAR) = 'nan' THEN FALSE ELSE temperature > 30 END AS high
    FROM sensor_readings WHERE sensor_id IS NOT NULL AND ts_ms IS NOT NULL AND temperature IS NOT NULL
    WINDOW w AS (PARTITION BY sensor_id ORDER BY ts_ms, seq)
  ) WHERE high
)
GROUP BY sensor_id, n - nth
"""


def manual_check(manual: DataFrame, readings: DataFrame) -> DataFrame:
    """Each hand-keyed reading beside the sensor's own latest reading at that time, and their difference.

    Readings with no time, or with no temperature or NaN, are passed over, so
    an older one may be the counterpart.
    """
    measured = readings.select("seq", "sensor_id", "ts_ms", "temperature").where(
        F.col("ts_ms").isNotNull() & F.col("temperature").isNotNull() & ~F.isnan("temperature")
    )
    asked = manual.select("seq", "sensor_id", "ts_ms", F.col("temperature").cast("double").alias("manual_temperature"))
    return latest_at(asked, measured).select(
        *asked.columns,
        F.col("reading.seq").alias("sensor_seq"),
        F.col("reading.ts_ms").alias("sensor_ts_ms"),
        F.col("reading.temperature").alias("sensor_temperature"),
        (F.col("reading.temperature") - F.col("manual_temperature")).alias("difference"),
    )


def manual_check_job(manual: DataFrame, readings: DataFrame, table_path: str) -> DataFrame:
    """Write the comparison as the newest snapshot of ``table_path``."""
    return write_snapshot(manual_check(manual, readings), table_path)


def manual_check_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hand-keyed readings, timestamps in seconds, against the readings table."""
    manual = readings_from_table(read_table(spark, tables_dir, "manual_readings"), "seconds", "ts_s")
    return manual_check_job(manual, read_table(spark, tables_dir, "sensor_readings"), run_dir(spark, "manual_check"))


MANUAL_CHECK_SQL = """
SELECT m.seq, m.sensor_id, m.ts_s * 1000 AS ts_ms, m.temperature AS manual_temperature, r.seq AS sensor_seq,
  r.ts_ms AS sensor_ts_ms, r.temperature AS sensor_temperature, r.temperature - m.temperature AS difference
FROM manual_readings m LEFT JOIN sensor_readings r ON r.sensor_id = m.sensor_id AND r.ts_ms <= m.ts_s * 1000
  AND r.temperature IS NOT NULL AND NOT isnan(r.temperature)
QUALIFY row_number() OVER (PARTITION BY m.seq ORDER BY r.ts_ms DESC NULLS LAST, r.seq DESC) = 1
"""


def word_counts(lines: DataFrame) -> DataFrame:
    """How often each word occurs, and in how many lines; words stand between single spaces, as written."""
    words = F.filter(space_tokens("line"), lambda w: w != "")
    # One element per occurrence and one per distinct word of a line, so a single pass counts both.
    both = F.concat(
        F.transform(words, lambda w: F.struct(w.alias("word"), F.lit(1).alias("occurrence"), F.lit(0).alias("line"))),
        F.transform(
            F.array_distinct(words),
            lambda w: F.struct(w.alias("word"), F.lit(0).alias("occurrence"), F.lit(1).alias("line")),
        ),
    )
    return lines.select(F.inline(both)).groupBy("word").agg(
        F.sum("occurrence").alias("occurrences"), F.sum("line").alias("lines")
    )


def word_count_job(lines: DataFrame, table_path: str) -> DataFrame:
    """Write the word counts as the newest snapshot of ``table_path``.

    ``lines`` come from :func:`thermoflow.sources.text_files.read_lines` for a folder of files.
    """
    return write_snapshot(word_counts(lines), table_path)


def word_count_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word counts of the note lines."""
    return word_count_job(read_table(spark, tables_dir, "word_lines"), run_dir(spark, "word_count"))


WORD_COUNT_SQL = """
SELECT word, count(*) AS occurrences, count(DISTINCT n) AS lines
FROM (SELECT n, unnest(string_split(line, ' ')) AS word FROM (SELECT row_number() OVER () AS n, line FROM word_lines))
WHERE word <> '' GROUP BY word
"""


NOTE_SEARCHES = ("ka lo mi", "ops_note su", "温度计")


def note_search_job(lines: DataFrame, index_path: str, searches: Sequence[str], best: int = 10) -> DataFrame:
    """Index all notes in a new folder, then answer ``searches`` from it.

    Later searches need :func:`thermoflow.operators.search.search_index` alone.
    """
    write_index(lines, index_path)
    return search_index(lines.sparkSession, index_path, searches, best)


def note_search_job_query(spark: SparkSession, tables_dir: str, searches: Sequence[str] = NOTE_SEARCHES) -> DataFrame:
    """The ten notes that match each search text best."""
    return note_search_job(read_table(spark, tables_dir, "word_lines"), run_dir(spark, "note_index"), searches)


NOTE_SEARCH_SQL = """
WITH lines AS (
  SELECT file_name, line_no, line, list_filter(string_split(line, ' '), lambda w: w <> '') AS words FROM word_lines
), held AS (SELECT *, len(words) AS l FROM lines WHERE len(words) > 0
), totals AS (SELECT count(*) AS n_lines, avg(l) AS a FROM held
), found AS (
  SELECT file_name, line_no, line, l, word, count(*) AS f FROM (SELECT *, unnest(words) AS word FROM held) GROUP BY ALL
), rare AS (
  SELECT word, ln(1 + (n_lines - n + 0.5) / (n + 0.5)) AS idf FROM (SELECT word, count(*) AS n FROM found GROUP BY word), totals
), asked AS (
  SELECT DISTINCT search, unnest(string_split(search, ' ')) AS word
  FROM (VALUES ('ka lo mi'), ('ops_note su'), ('温度计')) AS s(search)
), scored AS (
  SELECT search, file_name, line_no, line, sum(idf * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * l / a)) ORDER BY word) AS score
  FROM asked JOIN found USING (word) JOIN rare USING (word), totals GROUP BY ALL
)
SELECT search, row_number() OVER (PARTITION BY search ORDER BY round(score, 10) DESC, file_name, line_no)::INT AS rank,
  file_name, line_no, line, score FROM scored QUALIFY rank <= 10
"""

"""Report tables over all sensors: hot together, percentiles, hourly grid, unusual days, inventory.

Each job writes a complete snapshot of its table; a rerun's snapshot takes the
place of the one before (:func:`thermoflow.snapshots.latest_snapshot`).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.functions.status import DEFAULT_THRESHOLD, above
from thermoflow.operators.events import episodes
from thermoflow.operators.rolling import Accumulator, count_rows, running_accumulate
from thermoflow.operators.timeline import (
    DAY_MS,
    HOUR_MS,
    daily_curves,
    hourly_grid,
    most_similar_day,
    one_per_moment,
    start_of,
)
from thermoflow.session import read_table, run_dir, shared_dir
from thermoflow.snapshots import write_snapshot

# Retained items of a sketch: ranks are then off by about 0.0025, four times less than 0.01.
SKETCH_ITEMS = 2000
SHARES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def hot_together(spans: DataFrame, hours: DataFrame) -> DataFrame:
    """How many sensors were hot in each of ``hours`` (``hour_ms``), and when most were at once.

    ``spans`` hold ``sensor_id, start, cleared``: when a sensor turned hot and
    when it no longer was, null if it still is.  Columns ``hour_ms,
    hot_sensors, most_hot, most_hot_ms``.

    A span adds a few entries to one timeline, however long it lasts, so
    sensors that stay hot for years cost no more than others.
    """
    first, last = start_of("start", HOUR_MS), start_of(F.col("cleared") - 1, HOUR_MS)

    def entry(rows: DataFrame, ms: Column, **counts) -> DataFrame:
        names = ("hot", "carried", "fresh", "asked")
        return rows.select(ms.alias("ms"), *[F.lit(counts.get(n, 0)).cast("bigint").alias(n) for n in names])

    cleared = spans.where(F.col("cleared").isNotNull())
    # A sensor counts once an hour: as carried into it or, if it was not, as fresh at its first span there.
    touched = spans.select("sensor_id", first.alias("hour_ms"), F.lit(False).alias("carried")).unionByName(
        cleared.where(last > first).select("sensor_id", last.alias("hour_ms"), F.lit(True).alias("carried"))
    )
    fresh = touched.groupBy("sensor_id", "hour_ms").agg(F.max("carried").alias("carried")).where(~F.col("carried"))
    entries = [
        entry(spans, F.col("start"), hot=1),
        entry(cleared, F.col("cleared"), hot=-1),
        entry(spans, first + HOUR_MS, carried=1),
        entry(cleared, last + HOUR_MS, carried=-1),
        entry(fresh, F.col("hour_ms"), fresh=1),
        entry(hours, F.col("hour_ms"), asked=1),
    ]
    timeline = reduce(DataFrame.unionByName, entries).groupBy("ms").agg(*[F.sum(c).alias(c) for c in ("hot", "carried", "fresh", "asked")])
    shared_dir(spans.sparkSession)  # names the folder that checkpoints go to
    timeline = timeline.checkpoint()  # read once to count its rows and again for the levels
    levels = [Accumulator("hot_now", F.col("hot"), "sum"), Accumulator("carried_now", F.col("carried"), "sum")]
    running = running_accumulate(timeline.withColumn("all", F.lit(0)), ["all"], "ms", levels)
    most = F.max(F.struct(F.col("hot_now").cast("bigint").alias("hot"), (-F.col("ms")).alias("earliest")))
    per_hour = running.groupBy(start_of("ms", HOUR_MS).alias("hour_ms")).agg(
        (F.max("carried_now") + F.sum("fresh")).cast("bigint").alias("hot_sensors"), most.alias("_most"), F.max("asked").alias("_asked")
    )
    return per_hour.where("_asked > 0").select(
        "hour_ms", "hot_sensors", F.col("_most.hot").alias("most_hot"), (-F.col("_most.earliest")).alias("most_hot_ms")
    )


def hot_together_job(readings: DataFrame, table_path: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Write, for every hour with a reading, how many sensors were above ``threshold`` at the same time.

    A sensor is as hot as its latest reading by event time, however old; readings with nulls are left out.
    """
    shared_dir(readings.sparkSession)  # names the folder that checkpoints go to
    whole = readings.where(F.col("sensor_id").isNotNull() & F.col("temperature").isNotNull() & F.col("ts_ms").isNotNull())
    counts = count_rows(whole, ["sensor_id"])
    hot = episodes(one_per_moment(readings, counts), above("temperature", threshold), order="ts_ms", source=whole, counts=counts)
    # Several branches of the timeline read the spans, which are far fewer than the readings.
    spans = hot.select("sensor_id", "start", "cleared").checkpoint()
    hours = whole.select(start_of("ts_ms", HOUR_MS).alias("hour_ms")).distinct()
    return write_snapshot(hot_together(spans, hours), table_path)


def hot_together_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors above 30 degrees at the same time, per hour of the readings table."""
    return hot_together_job(read_table(spark, tables_dir, "sensor_readings"), run_dir(spark, "hot_together"))


# NaN is told by its text: file statistics ignore NaN, and DuckDB drops isnan() where they show none.
HOT_TOGETHER_SQL = """
WITH moments AS (
  SELECT sensor_id, ts_ms, arg_max(CASE WHEN CAST(temperature AS VARCHAR) = 'nan' THEN FALSE ELSE temperature > 30 END, seq) AS high
  FROM sensor_readings WHERE sensor_id IS NOT NULL AND ts_ms IS NOT NULL AND temperature IS NOT NULL GROUP BY ALL
), spans AS (
  SELECT sensor_id, ts_ms AS a, coalesce(next_ms, 9e18::BIGINT) AS b FROM (
    SELECT *, lead(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ts_ms) AS next_ms FROM moments) WHERE high
), hours AS (
  SELECT DISTINCT ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS hour_ms FROM moments
), changes AS (
  SELECT ms, sum(d) AS d FROM (
    SELECT a AS ms, 1 AS d FROM spans UNION ALL SELECT b, -1 FROM spans UNION ALL SELECT hour_ms, 0 FROM hours) GROUP BY ms
), levels AS (
  SELECT ms, ms - ((ms % 3600000) + 3600000) % 3600000 AS hour_ms, sum(d) OVER (ORDER BY ms) AS hot FROM changes
), peaks AS (
  SELECT hour_ms, max(hot)::BIGINT AS most_hot, arg_min(ms, (-hot, ms)) AS most_hot_ms FROM levels GROUP BY hour_ms
)
SELECT hour_ms, (SELECT count(DISTINCT sensor_id) FROM spans WHERE a < hour_ms + 3600000 AND b > hour_ms) AS hot_sensors,
  most_hot, most_hot_ms FROM hours JOIN peaks USING (hour_ms)
"""


def hourly_sketches(readings: DataFrame, items: int = SKETCH_ITEMS) -> DataFrame:
    """``hour_ms, measured, sketch``: the temperatures of each UTC hour, all sensors together, as a mergeable sketch.

    Readings with no time, or with no temperature or NaN, are left out.
    Sketches are filled before the shuffle, so an hour's readings never meet
    in one task.
    """
    measured = readings.where(F.col("ts_ms").isNotNull() & F.col("temperature").isNotNull() & ~F.isnan("temperature"))
    return measured.groupBy(start_of("ts_ms", HOUR_MS).alias("hour_ms")).agg(
        F.count(F.lit(1)).alias("measured"), F.kll_sketch_agg_double("temperature", items).alias("sketch")
    )


def span_percentiles(sketches: DataFrame, start_ms: Column, shares: dict[str, float] | None = None) -> DataFrame:
    """Percentiles of longer spans from hourly sketches alone: ``start_ms, measured`` and a column for each of ``shares``.

    ``start_ms`` gives the start of the span to which an hour belongs, for
    example ``start_of("hour_ms", DAY_MS)``, or a literal for all hours that
    ``sketches`` hold.
    """
    merged = sketches.groupBy(start_ms.cast("bigint").alias("start_ms")).agg(
        F.sum("measured").alias("measured"), F.kll_merge_agg_double("sketch").alias("sketch")
    )
    return _percentiles(merged, shares)


def _percentiles(sketches: DataFrame, shares: dict[str, float] | None = None) -> DataFrame:
    asked = (shares or SHARES).items()
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(float(s))).alias(name) for name, s in asked]
    return sketches.select("start_ms", "measured", *quantiles)


def temperature_percentiles_job(readings: DataFrame, table_path: str) -> DataFrame:
    """Write the hourly sketches as a table; return percentiles per hour and, merged from them, per day."""
    sketches = write_snapshot(hourly_sketches(readings), table_path)
    hours = _percentiles(sketches.withColumnRenamed("hour_ms", "start_ms"))
    days = span_percentiles(sketches, start_of("hour_ms", DAY_MS))
    return hours.select(F.lit("hour").alias("span"), "*").unionByName(days.select(F.lit("day").alias("span"), "*"))


def temperature_percentiles_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly and daily percentiles of the readings table."""
    return temperature_percentiles_job(read_table(spark, tables_dir, "sensor_readings"), run_dir(spark, "hourly_sketches"))


def temperature_grid_job(readings: DataFrame, table_path: str) -> DataFrame:
    """Write every sensor's temperature at each full hour (:func:`thermoflow.operators.timeline.hourly_grid`)."""
    return write_snapshot(hourly_grid(readings), table_path)


def temperature_grid_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly grid of the readings table."""
    return temperature_grid_job(read_table(spark, tables_dir, "sensor_readings"), run_dir(spark, "temperature_grid"))


TEMPERATURE_GRID_SQL = """
WITH moments AS (
  SELECT sensor_id, ts_ms, arg_max(temperature, seq) AS t FROM sensor_readings
  WHERE sensor_id IS NOT NULL AND ts_ms IS NOT NULL AND CAST(temperature AS VARCHAR) NOT IN ('nan', 'inf', '-inf') GROUP BY ALL
), pairs AS (
  SELECT *, lag(ts_ms) OVER w AS before_ms, lag(t) OVER w AS before_t FROM moments WINDOW w AS (PARTITION BY sensor_id ORDER BY ts_ms)
), between_readings AS (
  SELECT *, unnest(range(before_ms - ((before_ms % 3600000) + 3600000) % 3600000 + 3600000, ts_ms, 3600000)) AS hour_ms
  FROM pairs WHERE ts_ms - before_ms <= 86400000
)
SELECT sensor_id, hour_ms, before_t + (t - before_t) * ((hour_ms - before_ms) / (ts_ms - before_ms)) AS temperature,
  before_ms, ts_ms AS after_ms FROM between_readings
UNION ALL
SELECT sensor_id, ts_ms, t, ts_ms, ts_ms FROM moments WHERE ts_ms % 3600000 = 0
"""


def unusual_days_job(readings: DataFrame, table_path: str) -> DataFrame:
    """Write how far each sensor's daily curve lies from its most similar other day; unusual days lie far off."""
    return write_snapshot(most_similar_day(daily_curves(hourly_grid(readings))), table_path)


def unusual_days_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between the daily curves of the readings table."""
    return unusual_days_job(read_table(spark, tables_dir, "sensor_readings"), run_dir(spark, "unusual_days"))


UNUSUAL_DAYS_SQL = f"""
WITH grid AS ({TEMPERATURE_GRID_SQL}), curves AS (
  SELECT sensor_id, hour_ms - ((hour_ms % 86400000) + 86400000) % 86400000 AS day_ms, list(temperature ORDER BY hour_ms) AS curve
  FROM grid GROUP BY ALL HAVING count(*) = 24
)
SELECT a.sensor_id, a.day_ms, min(list_distance(a.curve, b.curve)) AS distance
FROM curves a LEFT JOIN curves b ON a.sensor_id = b.sensor_id AND a.day_ms <> b.day_ms GROUP BY ALL
"""


def sensor_inventory(register: DataFrame, feeds: dict[str, tuple[DataFrame, Column]]) -> DataFrame:
    """One row per sensor in the register or any feed, matched by id without outer spaces and case.

    ``feeds`` maps a column name for the number of rows to a feed and its
    event time in milliseconds.  Columns: ``sensor_key, registered,
    spellings``, the counts, ``first_ms, last_ms``.
    """
    names: Sequence[str] = list(feeds)
    sources = [(None, register, F.lit(None)), *[(name, *feed) for name, feed in feeds.items()]]
    rows = [
        df.select("sensor_id", F.lit(name).cast("string").alias("feed"), ms.cast("bigint").alias("ms")) for name, df, ms in sources
    ]
    known = reduce(DataFrame.unionByName, rows).where(F.col("sensor_id").isNotNull())
    counts = [F.count_if(F.col("feed") == n).alias(n) for n in names]
    # First per spelling, which leaves few rows to count distinct spellings in.
    spelt = known.groupBy("sensor_id").agg(
        F.max(F.col("feed").isNull()).alias("registered"), *counts, F.min("ms").alias("first_ms"), F.max("ms").alias("last_ms")
    )
    return spelt.groupBy(F.lower(F.trim("sensor_id")).alias("sensor_key")).agg(
        F.max("registered").alias("registered"),
        F.count(F.lit(1)).alias("spellings"),
        *[F.sum(n).alias(n) for n in names],
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
    )


def sensor_inventory_job(register: DataFrame, feeds: dict[str, tuple[DataFrame, Column]], table_path: str) -> DataFrame:
    """Write the inventory as the newest snapshot of ``table_path``."""
    return write_snapshot(sensor_inventory(register, feeds), table_path)


def sensor_inventory_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The register of sensors against readings, manual readings and level changes."""
    feeds = {
        "readings": (read_table(spark, tables_dir, "sensor_readings"), F.col("ts_ms")),
        "manual_readings": (read_table(spark, tables_dir, "manual_readings"), F.col("ts_s") * 1000),
        "level_changes": (read_table(spark, tables_dir, "level_changes"), F.col("ts_ms")),
    }
    return sensor_inventory_job(read_table(spark, tables_dir, "sensor_baselines"), feeds, run_dir(spark, "sensor_inventory"))


SENSOR_INVENTORY_SQL = """
SELECT lower(trim(sensor_id, ' ')) AS sensor_key, bool_or(feed = 'register') AS registered, count(DISTINCT sensor_id) AS spellings,
  count(*) FILTER (feed = 'readings') AS readings, count(*) FILTER (feed = 'manual') AS manual_readings,
  count(*) FILTER (feed = 'changes') AS level_changes, min(ms) AS first_ms, max(ms) AS last_ms
FROM (
  SELECT sensor_id, 'register' AS feed, NULL::BIGINT AS ms FROM sensor_baselines
  UNION ALL SELECT sensor_id, 'readings', ts_ms FROM sensor_readings
  UNION ALL SELECT sensor_id, 'manual', ts_s * 1000 FROM manual_readings
  UNION ALL SELECT sensor_id, 'changes', ts_ms FROM level_changes
) WHERE sensor_id IS NOT NULL GROUP BY 1
"""

"""Readings as values over time: one reading a moment, values on an hourly grid, daily curves.

Time here is event time.  Running values come from
:mod:`thermoflow.operators.rolling`, so a sensor with very many readings is
spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.operators.rolling import DEFAULT_ROWS_PER_BUCKET, Accumulator, RowCounts, count_rows, running_accumulate, spread

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS


def start_of(ms, span_ms: int) -> Column:
    """Start of the UTC span (hour, day) that holds ``ms``, also before 1970."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return ms - F.pmod(ms, F.lit(span_ms))


def one_per_moment(readings: DataFrame, counts: RowCounts | None = None) -> DataFrame:
    """``sensor_id, ts_ms, temperature``: of a sensor's readings at one time, the one that arrived last.

    Readings that lack one of the three are left out first.  ``counts`` are
    those of the readings by sensor, if they were counted before.  With no
    large sensor among them, a sensor's moments then come in one task and in
    order of time, so that a running value over them needs no other shuffle or sort.
    """
    whole = readings.where(F.col("sensor_id").isNotNull() & F.col("ts_ms").isNotNull() & F.col("temperature").isNotNull())
    whole_sensors = counts is not None and not counts.large
    # Nearly every row is a group of its own, so grouping before the shuffle would only fill memory.
    dealt = spread(whole, ["sensor_id"] if whole_sensors else ["sensor_id", "ts_ms"], counts and counts.total)
    # The maximum of a struct is found in sorted rows, one group at a time, and not in a hash table of all groups.
    last = F.max(F.when(F.col("seq").isNotNull(), F.struct("seq", "temperature")))
    return dealt.groupBy("sensor_id", "ts_ms").agg(last["temperature"].alias("temperature"))


def hourly_grid(
    readings: DataFrame, longest_gap_ms: int = DAY_MS, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Each sensor's temperature at every full UTC hour, on the straight line between the readings around it.

    Columns ``sensor_id, hour_ms, temperature, before_ms, after_ms``.  A
    reading exactly at the hour is taken as it is.  Hours between readings
    more than ``longest_gap_ms`` apart have no row, nor has an hour before the
    first or after the last reading.  NaN and infinite temperatures are left out.

    Every reading fills the hours since the one before it, so a single running
    value forward in time serves both neighbours of an hour.
    """
    finite = ~F.isnan("temperature") & (F.abs("temperature") < float("inf"))
    measured = readings.where(finite)
    counts = count_rows(measured, ["sensor_id"], rows_per_bucket)
    moments = one_per_moment(measured, counts)
    latest = Accumulator("_before", F.struct("ts_ms", "temperature"), "max")
    pairs = running_accumulate(
        moments, ["sensor_id"], "ts_ms", [latest], rows_per_bucket, before=True, source=measured, counts=counts
    )
    before_ms, after_ms = F.col("_before.ts_ms"), F.col("ts_ms")
    this_hour = start_of(after_ms, HOUR_MS)
    near = after_ms - before_ms <= longest_gap_ms
    first_hour = F.when(near, start_of(before_ms, HOUR_MS) + HOUR_MS).otherwise(this_hour)
    # With no neighbour near enough, only a reading exactly at the hour has a row.
    hours = F.when((near & (first_hour <= this_hour)) | (this_hour == after_ms), F.sequence(first_hour, this_hour, F.lit(HOUR_MS)))
    filled = pairs.select("sensor_id", "ts_ms", "temperature", "_before", F.explode(hours).alias("hour_ms"))
    exact = F.col("hour_ms") == after_ms
    share = (F.col("hour_ms") - before_ms) / (after_ms - before_ms)
    line = F.col("_before.temperature") * (1 - share) + F.col("temperature") * share
    return filled.select(
        "sensor_id",
        "hour_ms",
        F.when(exact, F.col("temperature")).otherwise(line).alias("temperature"),
        F.when(exact, after_ms).otherwise(before_ms).alias("before_ms"),
        after_ms.alias("after_ms"),
    )


def daily_curves(grid: DataFrame) -> DataFrame:
    """``sensor_id, day_ms, curve``: the 24 temperatures of each UTC day that has them all."""
    points = F.sort_array(F.collect_list(F.struct("hour_ms", "temperature")))
    days = grid.groupBy("sensor_id", start_of("hour_ms", DAY_MS).alias("day_ms")).agg(points.alias("_points"))
    return days.where(F.size("_points") == 24).select("sensor_id", "day_ms", F.col("_points.temperature").alias("curve"))


def nearest_distances(curves):
    """For each row of a numpy matrix, the Euclidean distance to the nearest other row; NaN for a single row.

    Rows are sorted by mean.  Two curves of ``m`` values are at least
    ``sqrt(m)`` times the difference of their means apart, so rows are compared
    with ever farther neighbours in that order until no bound is below the
    best distance found.
    """
    import numpy as np

    n, m = curves.shape
    best = np.full(n, np.inf)
    means = curves.mean(axis=1)
    order = np.argsort(means, kind="stable")
    rows, bound = curves[order], means[order] * np.sqrt(m)
    for step in range(1, n):
        # The slack keeps a pair whose bound equals its distance but for rounding.
        apart = (bound[step:] - bound[:-step]) * (1 - 1e-9)
        left = np.flatnonzero(apart <= np.maximum(best[:-step], best[step:]))
        if not len(left):
            break
        distance = np.sqrt(((rows[left] - rows[left + step]) ** 2).sum(axis=1))
        np.minimum.at(best, left, distance)
        np.minimum.at(best, left + step, distance)
    out = np.empty(n)
    out[order] = best
    return np.where(np.isinf(out), np.nan, out)


def most_similar_day(curves: DataFrame) -> DataFrame:
    """``sensor_id, day_ms, distance``: how far each daily curve lies from the sensor's most similar other day.

    The distance is null where a sensor has one curve only.  A task holds one
    sensor's curves: at most one for each calendar day, however many readings
    the sensor sent.
    """
    from thermoflow.shipping import ship_executor_code

    ship_executor_code()

    def search(table):
        import numpy as np
        import pyarrow as pa

        matrix = np.array(table["curve"].to_pylist(), dtype="float64").reshape(table.num_rows, -1)
        distance = pa.array(nearest_distances(matrix), from_pandas=True)
        return pa.table({"sensor_id": table["sensor_id"], "day_ms": table["day_ms"], "distance": distance})

    return curves.groupBy("sensor_id").applyInArrow(search, "sensor_id string, day_ms long, distance double")

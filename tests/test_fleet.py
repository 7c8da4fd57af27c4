"""Reports over all sensors: values within their stated error, and hot sensors split over tasks."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import data_dir, duckdb_rows, normalize
from thermoflow.operators.timeline import hourly_grid, nearest_distances
from thermoflow.plans import fleet
from thermoflow.session import read_table


def assert_near(df, sql, tables, keys, error):
    """Equal rows by their first ``keys`` columns, other values within ``error``."""
    got = {tuple(r)[:keys]: tuple(r)[keys:] for r in df.collect()}
    expected = {r[:keys]: r[keys:] for r in duckdb_rows(sql, tables)}
    assert got.keys() == expected.keys() and len(got) > 0
    for key, values in expected.items():
        for a, b in zip(got[key], values, strict=True):
            assert a == b or (None not in (a, b) and math.isclose(a, b, rel_tol=1e-12, abs_tol=error)), (key, got[key], values)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_grid_and_unusual_days(spark, sf):
    tables = data_dir(sf)
    assert_near(fleet.temperature_grid_job_query(spark, tables), fleet.TEMPERATURE_GRID_SQL, tables, 2, 1e-9)
    assert_near(fleet.unusual_days_job_query(spark, tables), fleet.UNUSUAL_DAYS_SQL, tables, 2, 1e-6)


def watched(df):
    """``df``, and an accumulator of how many of its rows were read so far."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def pass_on(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return df.mapInArrow(pass_on, df.schema), seen


def test_grid_reads_the_readings_twice(spark, tmp_path):
    """Once to count them and once for the grid."""
    df = read_table(spark, data_dir("sf0.001"), "sensor_readings")
    readings, seen = watched(df)
    fleet.temperature_grid_job(readings, str(tmp_path / "grid"))
    assert seen.value == 2 * df.count()


def test_grid_of_a_hot_sensor_is_the_same_in_parts(spark):
    df = read_table(spark, data_dir("sf0.001"), "sensor_readings")
    whole, parts = (normalize(map(tuple, hourly_grid(df, rows_per_bucket=n).collect())) for n in (10**6, 50))
    assert whole == parts


def test_hot_together_reads_the_readings_three_times(spark, tmp_path):
    """Once to count them, once for the hot spans and once for the hours."""
    df = read_table(spark, data_dir("sf0.001"), "sensor_readings")
    readings, seen = watched(df)
    fleet.hot_together_job(readings, str(tmp_path / "report"))
    assert seen.value == 3 * df.count()


def test_hot_together_of_odd_readings(spark, tmp_path):
    """Made-up readings: nulls, NaN, a repeated time, a sensor that stays hot and none at all."""
    hour = 3_600_000
    rows = [(1, "a", 5, 31.0), (2, "a", 9, 50.0), (3, "a", 9, 30.0), (4, "b", 7, 40.0), (5, "b", 2 * hour, math.nan)]
    rows += [(6, "c", hour + 1, 99.0), (7, None, 6, 99.0), (8, "d", None, 99.0), (9, "d", 5 * hour, None)]
    df = spark.createDataFrame(rows, "seq bigint, sensor_id string, ts_ms bigint, temperature double")
    report = fleet.hot_together_job(df, str(tmp_path / "report"))
    assert sorted(map(tuple, report.collect())) == [(0, 2, 2, 7), (hour, 2, 2, hour + 1), (2 * hour, 1, 1, 2 * hour)]
    assert fleet.hot_together_job(df.where("seq < 0"), str(tmp_path / "empty")).count() == 0


def test_grid_shuffles_and_sorts_once(spark):
    df = read_table(spark, data_dir("sf0.001"), "sensor_readings")
    plan = hourly_grid(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1


def test_grid_of_odd_readings(spark):
    """Made-up readings: nulls, NaN, infinite values, repeated times and a sensor with one reading; then none at all."""
    hour = 3_600_000
    rows = [(1, "a", 0, 10.0), (2, "a", 2 * hour, 30.0), (3, "a", 2 * hour, 20.0), (4, "a", hour, None), (5, "a", hour, math.nan)]
    rows += [(6, "a", None, 5.0), (7, None, 0, 5.0), (8, None, hour, 6.0), (9, "b", hour + 1, 7.0), (10, "a", hour, math.inf)]
    rows += [(None, "c", 0, 8.0), (None, "d", 0, 8.0), (11, "d", 0, 9.0)]
    df = spark.createDataFrame(rows, "seq bigint, sensor_id string, ts_ms bigint, temperature double")
    expected = [("a", 0, 10.0, 0, 0), ("a", hour, 15.0, 0, 2 * hour), ("a", 2 * hour, 20.0, 2 * hour, 2 * hour)]
    expected += [("c", 0, None, 0, 0), ("d", 0, 9.0, 0, 0)]
    for rows_per_bucket in (10**6, 1):
        assert sorted(map(tuple, hourly_grid(df, rows_per_bucket=rows_per_bucket).collect())) == expected
    assert hourly_grid(df.where("seq < 0")).count() == 0


def test_nearest_curve_equals_all_pairs():
    rng = np.random.default_rng(1)
    for n in (1, 2, 3, 200):
        curves = np.round(rng.normal(20, 5, (n, 1)) + rng.normal(0, 1, (n, 24)), 1)
        curves[n // 2 :: 7] = curves[0]  # equal curves
        apart = np.sqrt(((curves[:, None] - curves[None]) ** 2).sum(axis=2))
        np.fill_diagonal(apart, np.inf)
        expected = apart.min(axis=1)
        np.testing.assert_allclose(nearest_distances(curves), np.where(np.isinf(expected), np.nan, expected), atol=1e-9)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_percentiles_are_within_a_hundredth_in_rank(spark, sf):
    tables = data_dir(sf)
    rows = duckdb_rows("SELECT ts_ms, temperature FROM sensor_readings WHERE ts_ms IS NOT NULL AND temperature IS NOT NULL", tables)
    ms, values = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    ms, values = ms[~np.isnan(values)], values[~np.isnan(values)]
    told = fleet.temperature_percentiles_job_query(spark, tables).collect()
    spans = {"hour": 3_600_000, "day": 86_400_000}
    assert len(told) == sum(len(np.unique(ms // s)) for s in spans.values())
    for row in told:
        held = values[ms // spans[row.span] == row.start_ms // spans[row.span]]
        assert row.measured == len(held)
        for name, share in fleet.SHARES.items():
            assert (held < row[name]).mean() <= share + 0.01 and (held <= row[name]).mean() >= share - 0.01


def test_percentiles_of_any_span_come_from_the_hourly_table(spark):
    """Made-up readings: 0 to 999 degrees over ten hours."""
    readings = spark.range(1000).select((F.col("id") * 36_000).alias("ts_ms"), F.col("id").cast("double").alias("temperature"))
    sketches = fleet.hourly_sketches(readings).where("hour_ms >= 18000000")
    row = fleet.span_percentiles(sketches, F.lit(0), {"median": 0.5}).first()
    assert row.measured == 500 and abs(row["median"] - 750) <= 5

"""Status changes, episodes and latest readings: plain windows against split hot keys, and hand-worked rows."""

import math

from compare import normalize
from pyspark.sql import functions as F

from thermoflow.functions.status import above, alert_status
from thermoflow.operators.events import episodes, latest_at, status_changes
from thermoflow.snapshots import latest_snapshot, write_snapshot

SCHEMA = "seq bigint, sensor_id string, ts_ms bigint, temperature double"


def rows(df):
    return normalize(map(tuple, df.collect()))


def test_status_changes_skip_nulls_and_keep_a_null_key(spark):
    readings = [(1, "a", 9, None), (2, "a", 8, 30.0), (3, "a", 7, math.nan), (4, "a", 6, 31.0), (5, "a", 5, None)]
    readings += [(6, "a", 4, 40.0), (7, "a", 3, 1.0), (8, None, 2, 50.0), (9, None, 1, 51.0)]
    df = spark.createDataFrame(readings, SCHEMA).withColumn("status", alert_status("temperature"))
    assert sorted(r["seq"] for r in status_changes(df).collect()) == [2, 4, 7, 8]


def test_episodes_by_event_time(spark):
    readings = [(5, "a", 10, 31.0), (1, "a", 10, 35.0), (2, "a", 20, 30.0), (3, "a", 30, math.nan), (4, "a", 40, 50.0)]
    df = spark.createDataFrame(readings, SCHEMA)
    got = sorted(map(tuple, episodes(df, above("temperature")).collect()))
    assert got == [("a", 1, 10, 2, 35.0, 20), ("a", 4, 40, 1, 50.0, None)]
    assert episodes(df.limit(0), above("temperature")).count() == 0


def test_latest_at_takes_ties_by_order_and_keeps_every_row(spark):
    readings = spark.createDataFrame([(1, "a", 10, 1.0), (3, "a", 10, 3.0), (2, "a", 10, 2.0), (4, "a", 11, 4.0)], SCHEMA)
    asked = spark.createDataFrame([(1, "a", 9), (2, "a", 10), (3, "a", 99), (4, "b", 10)], "seq long, sensor_id string, ts_ms long")
    got = {r["seq"]: r["reading"] and r["reading"]["seq"] for r in latest_at(asked, readings).collect()}
    assert got == {1: None, 2: 3, 3: 4, 4: None}


def test_hot_keys_give_the_same_events(spark):
    df = spark.range(4000).select(
        F.col("id").alias("seq"),
        F.when(F.col("id") % 3 > 0, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 7)).alias("sensor_id"),
        (F.col("id") * 37 % 1000).alias("ts_ms"),
        F.when(F.col("id") % 11 > 0, (F.col("id") * 7919 % 50).cast("double")).alias("temperature"),
    )
    told = df.withColumn("status", alert_status("temperature"))
    assert rows(status_changes(told)) == rows(status_changes(told, rows_per_bucket=90))
    high = above("temperature", 10.0)
    assert rows(episodes(df, high)) == rows(episodes(df, high, rows_per_bucket=90))
    asked = df.where("seq % 10 = 0").drop("temperature")
    assert rows(latest_at(asked, df)) == rows(latest_at(asked, df, rows_per_bucket=90))


def test_a_rerun_takes_the_place_of_the_table_even_when_empty(spark, tmp_path):
    table = str(tmp_path / "table")
    write_snapshot(spark.range(3), table)
    write_snapshot(spark.range(2), table)
    assert latest_snapshot(spark, table).count() == 2
    write_snapshot(spark.range(0), table)
    assert latest_snapshot(spark, table).count() == 0

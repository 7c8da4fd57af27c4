"""Hand-worked cases: text, parsing, rolling operators, tags and rendering."""

import math

import pytest
from pyspark.sql import functions as F

from thermoflow.functions import java_text, space_tokens, utf16_length
from thermoflow.operators import fold, rolling
from thermoflow.operators.readings import parse_readings, split_readings, validate_lines
from thermoflow.operators.routing import select_tags, split_tags, temperature_alerts
from thermoflow.sources.collections import from_records, from_values

ROLLING_ROWS = [
    (1, "a", 100, -5.0),
    (2, "b", 150, 30.0),
    (3, "a", 200, -7.0),
    (4, "a", 300, 40.0),
    (5, "a", 400, 40.0),
    (6, "a", 50, 10.0),
]
SCHEMA = "seq bigint, sensor_id string, ts_ms bigint, temperature double"


def _by_seq(df, *cols):
    return {r["seq"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_text_cases(spark):
    lines = ["a  b ", " a", "", "   ", "a\U0001F600"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    out = df.select("line", utf16_length("line").alias("n"), space_tokens("line").alias("t")).collect()
    got = {r["line"]: (r["n"], r["t"]) for r in out}
    assert got["a  b "] == (5, ["a", "", "b"])
    assert got[" a"] == (2, ["", "a"])
    assert got[""] == (0, [""])
    assert got["   "] == (3, [])
    assert got["a\U0001F600"] == (3, ["a\U0001F600"])


def test_parse_cases(spark):
    # Made-up lines for the parser, including malformed ones.
    rows = [
        ("f", 1, "a\t1\t2.5 "),
        ("f", 2, "a\t1\t2.5\textra"),
        ("f", 3, "a\t1"),
        ("f", 4, ""),
        ("f", 5, "a\t1.5\t2"),
        ("f", 6, "a\t1\thot"),
        ("f", 7, "a   1   30  "),
        ("f", 8, "a\t+7\t-Infinity\r"),
        ("f", 9, "a\t 12\t1"),
        ("f", 10, "a\t1\tNaN\t\t"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    status = {r["line_no"]: r["status"] for r in validate_lines(lines).collect()}
    assert status == {
        1: "ok", 2: "ok", 3: "too_few_fields", 4: "too_few_fields", 5: "bad_timestamp",
        6: "bad_temperature", 7: "too_few_fields", 8: "ok", 9: "bad_timestamp", 10: "ok",
    }
    good = {r["line_no"]: (r["sensor_id"], r["ts_ms"], r["temperature"]) for r in split_readings(lines).good.collect()}
    assert good[1] == ("a", 1, 2.5) and good[2] == ("a", 1, 2.5)
    assert good[8] == ("a", 7, -math.inf)
    assert math.isnan(good[10][2])
    ws = {r["line_no"]: r for r in split_readings(lines, delimiter="whitespace").good.collect()}
    assert (ws[7]["sensor_id"], ws[7]["ts_ms"], ws[7]["temperature"]) == ("a", 1, 30.0)
    bad = {r["line_no"]: r["reason"] for r in split_readings(lines).bad.collect()}
    assert bad[6] == "bad_temperature"
    with pytest.raises(Exception, match="bad reading line f:3"):
        parse_readings(lines.where("line_no = 3")).collect()


def test_rolling_table(spark):
    df = spark.createDataFrame(ROLLING_ROWS, SCHEMA)
    mx = _by_seq(rolling.rolling_max(df), "ts_ms", "temperature")
    by = _by_seq(rolling.rolling_max_by(df), "ts_ms", "temperature", "max_seq")
    latest = _by_seq(rolling.rolling_max_latest(df), "ts_ms", "temperature")
    assert mx == {1: (100, -5), 2: (150, 30), 3: (100, -5), 4: (100, 40), 5: (100, 40), 6: (100, 40)}
    assert by == {1: (100, -5, 1), 2: (150, 30, 2), 3: (100, -5, 1), 4: (300, 40, 4), 5: (300, 40, 4), 6: (300, 40, 4)}
    assert latest == {1: (100, -5), 2: (150, 30), 3: (200, -5), 4: (300, 40), 5: (400, 40), 6: (50, 40)}
    tags = {r["seq"]: r["tags"] for r in split_tags(df).collect()}
    assert tags == {1: ["low"], 2: ["low"], 3: ["low"], 4: ["high"], 5: ["high"], 6: ["low"]}


def test_nan_and_null(spark):
    rows = [(1, "k", 1, None), (2, "k", 2, 5.0), (3, "k", 3, math.nan), (4, "k", 4, 99.0), (5, None, 5, 31.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    latest = _by_seq(rolling.rolling_max_latest(df), "temperature")
    assert latest[1] == (None,) and latest[2] == (5.0,)
    assert math.isnan(latest[3][0]) and math.isnan(latest[4][0])
    assert latest[5] == (31.0,)
    by = _by_seq(rolling.rolling_max_by(df), "temperature", "max_seq")
    assert by[1] == (None, None) and by[4][1] == 3
    tags = {r["seq"]: r["tags"] for r in split_tags(df).collect()}
    assert tags[1] == [] and tags[3] == ["low"]
    status = {r["seq"]: r["status"] for r in temperature_alerts(df).collect()}
    assert status[1] is None and status[3] == "this is low temperature!!"
    assert [r["seq"] for r in select_tags(df, ["high"]).collect()] == [4, 5]


def test_rolling_reduce_matches_python_fold(spark):
    rows = [(i, "k" if i % 3 else "j", i * 10, float((i * 7) % 11) if i % 5 else None) for i in range(1, 40)]
    rows.append((40, "j", 400, math.nan))
    df = spark.createDataFrame(rows, SCHEMA)
    out = _by_seq(fold.rolling_reduce(df, fold.lowest_temperature), "sensor_id", "ts_ms", "temperature")
    accs = {}
    for seq, key, ts, t in rows:
        row = {"sensor_id": key, "ts_ms": ts, "temperature": t}
        accs[key] = row if key not in accs else fold.lowest_temperature(accs[key], row)
        got = out[seq]
        exp = accs[key]
        assert got[0] == exp["sensor_id"] and got[1] == exp["ts_ms"]
        assert (got[2] is None and exp["temperature"] is None) or (
            math.isnan(exp["temperature"]) and math.isnan(got[2])
        ) or got[2] == exp["temperature"]


def test_running_level(spark):
    changes = spark.createDataFrame(
        [(1, "a", 1, "1.10"), (2, "a", 2, None), (3, "b", 3, "2.00"), (4, "a", 4, "-0.10"), (5, "c", 5, "1.00")],
        "seq bigint, sensor_id string, ts_ms bigint, delta string",
    ).withColumn("delta", F.col("delta").cast("decimal(18,2)"))
    base = spark.createDataFrame([("a", 10.0), ("b", None)], "sensor_id string, start_level double")
    got = _by_seq(rolling.running_level(changes, base), "level")
    assert got[1] == (11.1,) and got[2] == (11.1,) and got[4] == (11.0,)
    assert got[3] == (None,) and got[5] == (None,)


def test_render(spark):
    df = spark.createDataFrame([(30.0,), (-0.0,), (1e7,), (math.nan,), (None,), (0.0001,)], "t double")
    assert [r[0] for r in df.select(java_text("t")).collect()] == ["30.0", "-0.0", "1.0E7", "NaN", "null", "1.0E-4"]


def test_collections(spark):
    # Made-up in-memory readings with timestamps in seconds.
    recs = from_records(spark, [("s1", 1547718199, 35.8), ("s6", 1547718201, 15.4)], unit="seconds")
    assert [tuple(r) for r in recs.collect()] == [(1, "s1", 1547718199000, 35.8), (2, "s6", 1547718201000, 15.4)]
    assert [tuple(r) for r in from_values(spark, [1, 2, 3]).collect()] == [(1, 1), (2, 2), (3, 3)]
    with pytest.raises(ValueError):
        from_records(spark, [], unit="minutes")


def test_positive_zero_wins_running_max(spark):
    rows = [(1, "p", 1, 0.0), (2, "p", 2, -0.0), (3, "n", 3, -0.0), (4, "n", 4, 0.0), (5, "z", 5, -0.0), (6, "z", 6, -1.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    text = {r["seq"]: r["t"] for r in rolling.rolling_max_latest(df).select("seq", java_text("temperature").alias("t")).collect()}
    assert text == {1: "0.0", 2: "0.0", 3: "-0.0", 4: "0.0", 5: "-0.0", 6: "-0.0"}
    holder = _by_seq(rolling.rolling_max_by(df), "max_seq")
    assert holder[2] == (1,) and holder[4] == (3,)


def test_late_rows(spark):
    # Times going back, repeating, null, and a null sensor id as a key of its own.
    rows = [
        (1, "a", 100, 1.0),
        (2, "a", 90, 1.0),
        (3, "a", 100, 1.0),
        (4, "a", None, 1.0),
        (5, "a", 120, 1.0),
        (6, "a", 95, 1.0),
        (7, None, 50, 1.0),
        (8, None, 40, 1.0),
        (9, "b", 40, 1.0),
        (10, "A", 10, 1.0),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = _by_seq(rolling.late_rows(df), "sensor_id", "ts_ms", "latest_ts_ms", "lateness_ms")
    assert got == {2: ("a", 90, 100, 10), 6: ("a", 95, 120, 25), 8: (None, 40, 50, 10)}

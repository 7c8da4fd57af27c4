"""Streaming queries equal their batch results, across micro-batches and restarts."""

import functools
import math
import os

import pytest

from compare import assert_same, data_dir, normalize
from thermoflow.plans import ingest, rolling, routing, streams
from thermoflow.sources.custom import SeqSlice, read_slice
from thermoflow.sources.text_files import lines_reader, read_lines, with_file_columns
from thermoflow.sources.user_function import stream_function
from thermoflow.streaming.microbatch import MicroBatchJob
from thermoflow.streaming.operators import file_readings_rolling_step

PAIRS = {
    "stream_split_tags": (streams.stream_split_tags_query, routing.SPLIT_TAGS_SQL),
    "stream_select_high": (streams.stream_select_high_query, routing.SELECT_TAGS_HIGH_SQL),
    "stream_temperature_alerts": (streams.stream_temperature_alerts_query, routing.TEMPERATURE_ALERTS_SQL),
    "stream_co_map": (streams.stream_co_map_query, routing.STREAM_CO_MAP_SQL),
    "stream_custom_source": (streams.stream_custom_source_query, ingest.READ_CUSTOM_SQL),
    "stream_rolling_max_latest": (streams.stream_rolling_max_latest_query, rolling.ROLLING_MAX_LATEST_SQL),
    "stream_rolling_max": (streams.stream_rolling_max_query, rolling.ROLLING_MAX_SQL),
    "stream_rolling_max_by": (streams.stream_rolling_max_by_query, rolling.ROLLING_MAX_BY_SQL),
    "stream_rolling_restart": (streams.stream_rolling_restart_query, rolling.ROLLING_MAX_LATEST_SQL),
    "stream_rolling_reduce": (streams.stream_rolling_reduce_query, rolling.ROLLING_REDUCE_SQL),
    "stream_running_level": (streams.stream_running_level_query, rolling.RUNNING_LEVEL_SQL),
    "stream_state_upsert": (streams.stream_state_upsert_query, rolling.LATEST_STATE_UPSERT_SQL),
    "stream_late_readings": (streams.stream_late_readings_query, rolling.LATE_READINGS_SQL),
    "stream_alert_changes": (streams.stream_alert_changes_query, streams.STREAM_ALERT_CHANGES_SQL),
    "stream_select_high_pushdown": (streams.stream_select_high_pushdown_query, streams.STREAM_SELECT_HIGH_PUSHDOWN_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_stream_matches_batch_sql(spark, name):
    fn, sql = PAIRS[name]
    tables = data_dir("sf0.001")
    assert_same(fn(spark, tables), sql, tables)


def test_stream_odd_rolling(spark):
    tables = data_dir("odd")
    assert_same(streams.stream_rolling_max_by_query(spark, tables), rolling.ROLLING_MAX_BY_SQL, tables)
    assert_same(streams.stream_late_readings_query(spark, tables), rolling.LATE_READINGS_SQL, tables)
    assert_same(streams.stream_alert_changes_query(spark, tables), streams.STREAM_ALERT_CHANGES_SQL, tables)


def test_read_lines_round_trip(spark, tmp_path):
    # Made-up files: CR, tabs, empty lines, emoji, no final newline.
    files = {
        "a/one.txt": "x\ty \r\n\n  \nlast\U0001F600",
        "b.txt": "only\n",
        "a/two.txt": "",
    }
    for name, text in files.items():
        path = tmp_path / name
        os.makedirs(path.parent, exist_ok=True)
        path.write_bytes(text.encode("utf-8"))
    got = normalize(tuple(r) for r in read_lines(spark, str(tmp_path)).collect())
    exp = []
    for name, text in files.items():
        parts = text.split("\n")
        if parts and parts[-1] == "":
            parts = parts[:-1]
        exp += [(name, i + 1, line) for i, line in enumerate(parts)]
    assert got == normalize(exp)


@pytest.mark.parametrize("micro_batches", [1, 3, 9])
def test_stream_equals_batch_for_any_batch_size(spark, micro_batches):
    from thermoflow.streaming.microbatch import run_job
    from thermoflow.streaming.operators import rolling_step

    tables = data_dir("sf0.001")
    stream = streams.table_stream(spark, tables, "sensor_readings", micro_batches=micro_batches, num_partitions=3)
    job = run_job(spark, stream.select(*streams.READING_COLS), rolling_step("max_by"), f"any_batch_{micro_batches}")
    out = job.read_output(spark, "rows").select(*streams.READING_COLS, "max_seq")
    assert_same(out, rolling.ROLLING_MAX_BY_SQL, tables)


def test_line_numbers_exact_across_many_splits(spark, tmp_path):
    # Made-up files large enough to be cut into many splits.
    lines_a = [f"a{i}" + " x" * (i % 7) for i in range(3000)]
    lines_b = ["", "b\r", "\t"] * 400
    (tmp_path / "a.txt").write_text("\n".join(lines_a) + "\n", encoding="utf-8")
    (tmp_path / "b.txt").write_text("\n".join(lines_b), encoding="utf-8")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        df = read_lines(spark, str(tmp_path))
        assert df.rdd.getNumPartitions() > 10
        got = normalize(tuple(r) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    exp = [("a.txt", i + 1, s) for i, s in enumerate(lines_a)] + [("b.txt", i + 1, s) for i, s in enumerate(lines_b)]
    assert got == normalize(exp)


def test_retried_micro_batch_counts_once(spark, tmp_path):
    from pyspark.sql import functions as F

    from thermoflow.streaming.microbatch import MicroBatchJob
    from thermoflow.streaming.operators import rolling_step

    df = spark.createDataFrame(
        [(1, "a", 1, 5.0), (2, "a", 2, 7.0), (3, "b", 3, None), (4, "a", 4, 6.0)],
        "seq bigint, sensor_id string, ts_ms bigint, temperature double",
    )
    job = MicroBatchJob(str(tmp_path / "job"), rolling_step("max_latest"), ("carry",))
    first, second = df.where("seq <= 2"), df.where("seq > 2")
    job(first, 0)
    job(first, 0)  # the same micro-batch delivered again after a failure
    job(second, 1)
    got = sorted(tuple(r) for r in job.read_output(spark, "rows").orderBy(F.col("seq")).collect())
    assert got == [(1, "a", 1, 5.0), (2, "a", 2, 7.0), (3, "b", 3, None), (4, "a", 4, 7.0)]


@pytest.mark.parametrize("parts", [1, 4, 13])
def test_seq_range_source_reads_every_row_once(spark, tmp_path, parts):
    import math

    from thermoflow.sources.custom import read_seq_range

    # Made-up readings spread over several files with overlapping and disjoint seq ranges.
    rows = [(s, f"k{s % 5}" if s % 11 else None, s * 10, math.nan if s % 17 == 0 else float(s % 40)) for s in range(1, 901)]
    df = spark.createDataFrame(rows, "seq bigint, sensor_id string, ts_ms bigint, temperature double")
    path = str(tmp_path / "table")
    df.repartitionByRange(3, "seq").unionByName(df.where("seq > 2000")).write.parquet(path)
    df.where("seq % 7 = 0").limit(0).write.mode("append").parquet(path)
    got = read_seq_range(spark, path, num_partitions=parts)
    assert normalize(tuple(r) for r in got.collect()) == normalize(rows)


def test_user_function_supplies_any_number_of_rows(spark):
    # A made-up device: every third position has no reading, the others have as many as the remainder says.
    def supply(low, high):
        for position in range(low, high + 1):
            for copy in range(position % 3):
                yield position, f"s{copy}", position * 10, 1.5

    schema = "seq long, sensor_id string, ts_ms long, temperature double"
    stream = stream_function(spark, supply, lambda: 20, schema, first=3, per_batch=4, num_partitions=3)
    got = streams.custom_source_job(stream, "device", restarts=1)
    assert sorted((r["seq"], r["sensor_id"]) for r in got.collect()) == [(p, f"s{c}") for p in range(3, 21) for c in range(p % 3)]
    assert got.where("seq = 4").first()["text"] == "SensorReader{id='s0', timeStamp=40, temperature=1.5}"
    assert stream_function(spark, supply, lambda: None, schema).isStreaming


def test_source_filter_leaves_out_rows_but_keeps_nan(spark, tmp_path):
    # Spark ranks NaN above all numbers, so the source must hand it over for the query to judge.
    rows = [(1, 10.0), (2, 31.0), (3, math.nan), (4, None), (5, 30.0)]
    spark.createDataFrame(rows, "seq long, temperature double").coalesce(1).write.parquet(str(tmp_path / "t"))
    names = ["seq", "temperature"]
    kept = read_slice(str(tmp_path / "t"), "seq", names, SeqSlice(1, 5), [("temperature", ">", 30.0)])
    assert [s for batch in kept for s in batch["seq"].to_pylist()] == [2, 3]
    everything = read_slice((tmp_path / "t").as_uri(), "seq", names, SeqSlice(1, 5))
    assert sum(batch.num_rows for batch in everything) == 5


def test_landed_lines_are_parsed_once_for_all_outputs(spark, tmp_path):
    """Made-up lines: bad ones, an empty one, a carriage return, a sensor without a name and an empty file."""
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.txt").write_bytes(b"s\t5\t-0.0\nbad\n\n\t6\t7.5\ns\t6\t0.0\r\ns\t7\t-3\textra\n")
    (folder / "b.txt").write_bytes(b"s\t8\t-1\ns\tx\t1\ns\t9\thot\ns\t9\tNaN\ns\t9\t50")
    (folder / "c.txt").write_bytes(b"")
    rolling_step, plans = file_readings_rolling_step(), []

    @functools.wraps(rolling_step)
    def step(batch, states):
        outputs, kept = rolling_step(batch, states)
        plans.extend(df._jdf.queryExecution().executedPlan().toString() for df in (*outputs.values(), *kept.values()))
        return outputs, kept

    job = MicroBatchJob(str(tmp_path / "out"), step, ("carry",))
    for batch_id, names in enumerate((["a.txt"], ["b.txt", "c.txt"])):
        lines = with_file_columns(lines_reader(spark).load([str(folder / name) for name in names]), str(folder))
        job(lines, batch_id)
    columns = ["file_name", "line_no", "sensor_id", "ts_ms", "temperature"]
    readings = sorted((*r[:4], str(r[4])) for r in job.read_output(spark, "readings").select(columns).collect())
    assert readings == [
        ("a.txt", 1, "s", 5, "-0.0"),
        ("a.txt", 4, "", 6, "7.5"),
        ("a.txt", 5, "s", 6, "0.0"),
        ("a.txt", 6, "s", 7, "0.0"),
        ("b.txt", 1, "s", 8, "0.0"),
        ("b.txt", 4, "s", 9, "nan"),
        ("b.txt", 5, "s", 9, "nan"),
    ]
    bad = job.read_output(spark, "quarantine").select("file_name", "line_no", "line", "reason")
    assert sorted(map(tuple, bad.collect())) == [
        ("a.txt", 2, "bad", "too_few_fields"),
        ("a.txt", 3, "", "too_few_fields"),
        ("b.txt", 2, "s\tx\t1", "bad_timestamp"),
        ("b.txt", 3, "s\t9\thot", "bad_temperature"),
    ]
    # What stands before the stored micro-batch in a plan runs for each output.
    assert len(plans) == 6 and all("RLIKE" not in plan.split("InMemoryRelation")[0] for plan in plans)

"""Bad lines, odd file names and replays over several micro-batches; the lines below are made up for the test."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from thermoflow.operators.readings import parse_readings, validate_lines
from thermoflow.plans.jobs import high_split_job
from thermoflow.sources.text_files import read_lines
from thermoflow.streaming.logs import dedupe_log, reading_stream, running_maximum

LINES = "file_name string, line_no bigint, line string"


def test_line_ends_are_part_of_the_line(spark):
    rows = [("f", 1, "a\t12\r\t3"), ("f", 2, "a\t2\t\r"), ("f", 3, "a\t12\t3 "), ("f", 4, "a\t12\n\t3"), ("f", 5, "a\t1\t3\r")]
    lines = spark.createDataFrame(rows, LINES)
    status = [r.status for r in validate_lines(lines).orderBy("line_no").collect()]
    assert status == ["bad_timestamp", "bad_temperature", "bad_temperature", "bad_timestamp", "ok"]
    spaced = [r.status for r in validate_lines(lines.where("line_no = 3"), delimiter="whitespace").collect()]
    assert spaced == ["bad_temperature"]


def test_bad_lines_stop_every_use(spark, tmp_path):
    rows = [("f", n, f"a\t{n}\t{n % 50}") for n in range(1, 200)] + [("f", 300, "late"), ("f", 250, "first bad")]
    lines = spark.createDataFrame(rows, LINES).repartition(4)
    for use in (lambda d: d.count(), lambda d: d.where("temperature > 30").collect(), lambda d: d.select("ts_ms").collect()):
        with pytest.raises(Exception, match="bad reading line f:"):
            use(parse_readings(lines))
    with pytest.raises(ValueError, match="bad reading line f:250 .*first bad"):
        high_split_job(lines, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_file_names_are_kept(spark, tmp_path, monkeypatch):
    names = ["a+b.txt", "a b.txt", "100%25.txt", "é😀.txt", "sub dir/x.txt"]
    for i, name in enumerate(names):
        path = tmp_path / "in put" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(f"line {i}\n")
    expected = {(name, 1, f"line {i}") for i, name in enumerate(names)}
    folder = str(tmp_path / "in put")
    for given in (folder, folder + "/", os.path.relpath(folder)):
        assert {tuple(r) for r in read_lines(spark, given).collect()} == expected


def test_replays_in_later_batches(spark, odd, tmp_path):
    messages = pq.read_table(f"{odd}/kafka_messages.parquet")
    order = list(range(len(messages)))
    random.Random(4).shuffle(order)  # positions arrive in no order at all
    for i in range(4):
        part = messages.take(pa.array(order[i::4] + order[:50]))
        pq.write_table(part, tmp_path / f"{i}.parquet")
        os.utime(tmp_path / f"{i}.parquet", (1_700_000_000 + i,) * 2)
    schema = spark.read.parquet(str(tmp_path)).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path))
    positions = {(r["topic"], r["partition"], r["offset"]) for r in messages.to_pylist()}
    out = dedupe_log(spark, stream, "replays", restarts=1)
    assert sorted((r.topic, r.partition, r.offset) for r in out.collect()) == sorted(positions)
    readings, bad = reading_stream(spark, stream, "replayed-readings", restarts=1)
    assert len(set(f.split("/batch=")[1].split("/")[0] for f in readings.inputFiles())) > 1
    assert readings.count() + bad.count() == sum(t == "sensor.readings.raw" for t, _, _ in positions)
    assert running_maximum(readings).count() == readings.count()

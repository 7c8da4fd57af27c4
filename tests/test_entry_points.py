"""Command-line jobs, sinks and connector options."""

import os

from pyspark.sql import functions as F

from thermoflow.cli import main
from thermoflow.sinks import fan_out, show_labelled, start_console, write_labelled
from thermoflow.snapshots import latest_snapshot
from thermoflow.sources.kafka import kafka_options, message_lines, topic_lines


def _write(root, name, text):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_cli_rolling_reduce_and_ingest(spark, tmp_path):
    # Made-up reading files with one bad line and a late reading.
    src = tmp_path / "in"
    _write(str(src), "s/1.tsv", "a\t10\t1.5\nb\t11\t40\nbad line\n")
    _write(str(src), "s/2.tsv", "a\t5\t3.0\na\t12\t2.0\n")
    out = tmp_path / "out"
    main(["rolling-reduce", str(src), str(out), "--quarantine"], spark)
    rows = sorted(tuple(r) for r in spark.read.parquet(f"{out}/rows").collect())
    assert rows == [
        (1, "a", 10, 1.5, "SensorReader{id='a', timeStamp=10, temperature=1.5}"),
        (2, "b", 11, 40.0, "SensorReader{id='b', timeStamp=11, temperature=40.0}"),
        (4, "a", 5, 3.0, "SensorReader{id='a', timeStamp=5, temperature=3.0}"),
        (5, "a", 12, 3.0, "SensorReader{id='a', timeStamp=12, temperature=3.0}"),
    ]
    texts = sorted(r[0] for r in spark.read.text(f"{out}/text").collect())
    assert len(texts) == 4 and texts[0].startswith("SensorReader{id='a'")
    bad = [tuple(r) for r in spark.read.parquet(f"{out}/quarantine").select("line", "reason").collect()]
    assert bad == [("bad line", "too_few_fields")]
    table, quarantine = tmp_path / "table", tmp_path / "q"
    for _ in range(2):
        main(["ingest-files", str(src), str(table), str(quarantine)], spark)
    snapshots = spark.read.parquet(str(table))
    assert snapshots.select("run").distinct().count() == 2
    latest = latest_snapshot(spark, str(table))
    assert sorted(r["seq"] for r in latest.collect()) == [1, 2, 4, 5]
    assert latest_snapshot(spark, str(quarantine)).count() == 1
    late = tmp_path / "late"
    main(["late-readings", "--latest-run", str(table), str(late)], spark)
    assert [tuple(r) for r in spark.read.parquet(str(late)).collect()] == [(4, "a", 5, 10, 5)]


def test_sinks(spark, tmp_path, capsys):
    df = spark.createDataFrame([(1, "x"), (2, "y")], "seq bigint, text string")
    write_labelled(df, str(tmp_path / "labelled"), label="reading")
    assert sorted(r[0] for r in spark.read.text(str(tmp_path / "labelled")).collect()) == ["reading> x", "reading> y"]
    write_labelled(df, str(tmp_path / "bare"))
    assert sorted(r[0] for r in spark.read.text(str(tmp_path / "bare")).collect()) == ["x", "y"]
    paths = fan_out(
        df,
        {"odd": lambda d: d.where("seq % 2 = 1"), "even": lambda d: d.where("seq % 2 = 0")},
        str(tmp_path / "fan"),
    )
    assert {k: spark.read.parquet(v).count() for k, v in paths.items()} == {"odd": 1, "even": 1}
    show_labelled(df, "reading")
    assert "reading> x" in capsys.readouterr().out


def test_kafka_options_and_decoding(spark):
    capped = kafka_options("broker:9092", "t", max_offsets_per_trigger=1000, extra={"maxOffsetsPerTrigger": "5"})
    assert capped["maxOffsetsPerTrigger"] == "5"
    assert kafka_options("broker:9092", "t", max_offsets_per_trigger=1000)["maxOffsetsPerTrigger"] == "1000"
    opts = kafka_options("broker:9092", "sensor.readings.raw", "latest", group_id="g1")
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "sensor.readings.raw",
        "startingOffsets": "latest",
        "kafka.group.id": "g1",
    }
    # Made-up captured messages, one with invalid UTF-8 and one tombstone.
    msgs = spark.createDataFrame(
        [(b"k", b"a\xff\xfeb", "notes.text", 0, 1), (None, None, "notes.text", 0, 2), (b"k", b"ok", "other", 1, 3)],
        "key binary, value binary, topic string, partition int, offset bigint",
    )
    lines = {r["offset"]: r["line"] for r in message_lines(msgs).collect()}
    assert lines == {1: "a��b", 2: None, 3: "ok"}
    assert [r["offset"] for r in topic_lines(msgs, "notes.text").orderBy(F.col("offset")).collect()] == [1]


def test_stream_to_console(spark, tmp_path):
    (tmp_path / "a.txt").write_text("made-up line\n")
    query = start_console(spark.readStream.text(str(tmp_path)), label="note", text_col="value")
    query.processAllAvailable()
    query.stop()
    assert query.exception() is None
    # The JVM prints by itself, so the test asks the query what went where.
    printed = [p for p in query.recentProgress if p.numInputRows]
    assert sum(p.numInputRows for p in printed) == 1 and "ConsoleTable" in printed[0].sink.description

"""Command-line entry points for the jobs: ``python -m thermoflow <job> ...``.

Run under ``spark-submit`` (or plain Python for a local session); every path
may be any file system Spark can reach.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from thermoflow.plans import jobs
from thermoflow.snapshots import latest_snapshot
from thermoflow.sources.text_files import read_lines


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="thermoflow", description="Sensor reading and note line jobs on Spark.")
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("ingest-files", help="load reading files into a readings table and a quarantine table")
    s.add_argument("input"), s.add_argument("table"), s.add_argument("quarantine")

    s = sub.add_parser("text-echo", help="write every line of the files with a label")
    s.add_argument("input"), s.add_argument("output")

    s = sub.add_parser("line-basics", help="line lengths, tokens and prefixed lines, one folder each")
    s.add_argument("input"), s.add_argument("output")
    s.add_argument("--prefix", default="ops_note")

    for name, text in (
        ("rolling-max", "running maximum with first-reading fields"),
        ("rolling-reduce", "running maximum with each reading's own timestamp"),
        ("high-split", "only the readings above the threshold"),
    ):
        s = sub.add_parser(name, help=text)
        s.add_argument("input"), s.add_argument("output")
        s.add_argument("--quarantine", action="store_true", help="keep bad lines apart instead of failing")
        if name == "rolling-max":
            s.add_argument("--key", default="sensor_id")
        if name == "high-split":
            s.add_argument("--threshold", type=float, default=30.0)
            s.add_argument("--tag", default="high", choices=["high", "low"])

    s = sub.add_parser("late-readings", help="readings whose timestamp goes back per sensor, with the gap")
    s.add_argument("table", help="readings table (Parquet with seq, sensor_id, ts_ms)")
    s.add_argument("output")
    s.add_argument("--latest-run", action="store_true", help="read the newest run= snapshot of an ingest-files table")

    s = sub.add_parser("connect-alerts", help="alerts from reading files merged with a readings table")
    s.add_argument("input"), s.add_argument("right_table"), s.add_argument("output")
    s.add_argument("--quarantine", action="store_true")

    s = sub.add_parser("kafka-echo", help="echo a topic as labelled text until stopped")
    s.add_argument("--bootstrap", required=True), s.add_argument("--topic", required=True)
    s.add_argument("--group", required=True), s.add_argument("output"), s.add_argument("checkpoint")

    s = sub.add_parser("kafka-ingest", help="ingest reading messages until stopped")
    s.add_argument("--bootstrap", required=True), s.add_argument("--topic", default="sensor.readings.raw")
    s.add_argument("output"), s.add_argument("checkpoint")
    return p


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"thermoflow-{args.job}").getOrCreate()
    if args.job == "ingest-files":
        jobs.ingest_reading_files(spark, args.input, args.table, args.quarantine)
    elif args.job == "text-echo":
        jobs.text_file_echo_job(spark, args.input, args.output)
    elif args.job == "line-basics":
        jobs.line_basics_job(read_lines(spark, args.input), args.output, args.prefix)
    elif args.job == "rolling-max":
        jobs.rolling_max_job(read_lines(spark, args.input), args.output, args.key, args.quarantine)
    elif args.job == "rolling-reduce":
        jobs.rolling_reduce_job(read_lines(spark, args.input), args.output, args.quarantine)
    elif args.job == "high-split":
        jobs.high_split_job(read_lines(spark, args.input), args.output, args.threshold, args.tag, args.quarantine)
    elif args.job == "late-readings":
        table = latest_snapshot(spark, args.table) if args.latest_run else spark.read.parquet(args.table)
        jobs.late_readings_job(table, args.output)
    elif args.job == "connect-alerts":
        right = spark.read.parquet(args.right_table)
        jobs.connect_alerts_job(read_lines(spark, args.input), right, args.output, args.quarantine)
    elif args.job in ("kafka-echo", "kafka-ingest"):
        from thermoflow.streaming import logs

        if args.job == "kafka-echo":
            query = logs.start_kafka_echo(spark, args.bootstrap, args.topic, args.group, args.output, args.checkpoint)
        else:
            query, _ = logs.start_kafka_ingest(spark, args.bootstrap, args.output, args.checkpoint, args.topic)
        query.awaitTermination()

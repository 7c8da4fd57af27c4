"""Message-log queries against a plain-Python model of decoding and parsing."""

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from compare import data_dir, normalize
from model import decode, parse_line, running_max
from thermoflow.plans import ingest, rolling


def _messages(sf):
    return pq.read_table(f"{data_dir(sf)}/kafka_messages.parquet").to_pylist()


def _good_log_readings(rows):
    seen, out = set(), []
    for r in rows:
        if r["topic"] != "sensor.readings.raw" or (r["partition"], r["offset"]) in seen:
            continue
        seen.add((r["partition"], r["offset"]))
        parsed = parse_line(decode(r["value"]))
        if isinstance(parsed, tuple):
            out.append((r["partition"], r["offset"], *parsed))
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_read_kafka(spark, sf):
    got = normalize(tuple(r) for r in ingest.read_kafka_query(spark, data_dir(sf)).collect())
    exp = normalize((r["topic"], r["partition"], r["offset"], decode(r["value"])) for r in _messages(sf))
    assert got == exp


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_kafka_rolling_max_latest(spark, sf):
    good = sorted(_good_log_readings(_messages(sf)), key=lambda r: (r[0], r[1]))
    by_key = {}
    for r in good:
        by_key.setdefault(r[2], []).append(r)
    exp = []
    for rows in by_key.values():
        for r, m in zip(rows, running_max([r[4] for r in rows])):
            exp.append((r[0], r[1], r[2], r[3], m))
    got = rolling.kafka_rolling_max_latest_query(spark, data_dir(sf)).collect()
    assert normalize(tuple(r) for r in got) == normalize(exp)


def test_merge_reading_feeds_log_and_counts(spark, sf001):
    out = ingest.merge_reading_feeds_query(spark, sf001)
    counts = Counter(r["source"] for r in out.select("source").collect())
    log = [tuple(r) for r in out.where("source = 'log'").select("ref", "sensor_id", "ts_ms", "temperature").collect()]
    exp = [(f"{p}/{o}", i, t, v) for p, o, i, t, v in _good_log_readings(_messages("sf0.01"))]
    assert normalize(log) == normalize(exp)
    assert counts["table"] == pq.read_metadata(f"{sf001}/sensor_readings.parquet").num_rows
    assert counts["manual"] == pq.read_metadata(f"{sf001}/manual_readings.parquet").num_rows
    assert counts["file"] == ingest.parse_readings_query(spark, sf001).count()


def test_model_agrees_on_layout_samples():
    assert parse_line("a\t1\t2.5 ") == ("a", 1, 2.5)
    assert parse_line("a\t 12\t1") == "bad_timestamp"
    assert math.isnan(parse_line("a\t1\t-NaN")[2])
    assert decode(bytes([0x61, 0xFF, 0xFE])) == "a��"

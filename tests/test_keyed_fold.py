"""Folds in keyed state: equal to the batch fold over restarts, and only the keys of a micro-batch are written."""

import json

import pytest

from compare import assert_same, data_dir
from thermoflow.operators.fold import lowest_temperature
from thermoflow.plans import rolling, streams
from thermoflow.session import run_dir
from thermoflow.streaming.keyed_fold import rocksdb_state, stream_fold
from thermoflow.streaming.microbatch import drain, start_append


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_equals_batch_after_restart(spark, sf):
    tables = data_dir(sf)
    assert_same(streams.stream_rolling_reduce_query(spark, tables, restarts=1), rolling.ROLLING_REDUCE_SQL, tables)


def test_one_key_updates_one_state(spark, tmp_path):
    """Made-up readings: many sensors first, then a single one."""
    source, root = str(tmp_path / "readings"), run_dir(spark, "one_key")
    schema = "seq long, sensor_id string, ts_ms long, temperature double"
    spark.createDataFrame([(i, f"s{i}", i, float(i)) for i in range(40)], schema).coalesce(1).write.parquet(source)
    for more in (False, True):
        if more:
            spark.createDataFrame([(99, "s7", 99, 3.0)], schema).coalesce(1).write.mode("append").parquet(source)
        stream = stream_fold(spark.readStream.schema(schema).parquet(source), lowest_temperature)
        with rocksdb_state(spark):
            query = start_append(stream, f"{root}/out", f"{root}/checkpoint")
        drain(query)
        state = [json.loads(p.json)["stateOperators"][0] for p in query.recentProgress if p.numInputRows]
        assert [s["numRowsUpdated"] for s in state] == ([1] if more else [40])
    last = spark.read.parquet(f"{root}/out").where("seq = 99").first()
    assert (last.sensor_id, last.ts_ms, last.temperature) == ("s7", 99, 3.0)

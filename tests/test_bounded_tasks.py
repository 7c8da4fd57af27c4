"""Work over very many readings or a very busy sensor is dealt out to enough tasks."""

import pytest

from compare import data_dir
from thermoflow.operators import rolling
from thermoflow.operators.timeline import one_per_moment
from thermoflow.plans import streams
from thermoflow.plans.reports import high_episodes, hourly_summary


@pytest.mark.parametrize("report", [hourly_summary, one_per_moment, high_episodes])
def test_more_readings_take_more_tasks(spark, monkeypatch, report):
    """Made-up readings of 50 sensors."""
    rows = spark.range(3000).selectExpr(
        "id AS seq", "concat('s', id % 50) AS sensor_id", "id * 60000 AS ts_ms", "CAST(id % 40 AS DOUBLE) AS temperature"
    )
    expected = sorted(report(rows).collect())
    monkeypatch.setattr(rolling, "ROWS_PER_TASK", 100)
    spread = report(rows)
    assert spread.rdd.getNumPartitions() == 30
    assert sorted(spread.collect()) == expected


def test_busy_sensors_are_looked_for_in_every_micro_batch(spark, monkeypatch):
    asked, found = [], rolling.hot_keys
    monkeypatch.setattr(rolling, "hot_keys", lambda *args: asked.append(args) or found(*args))
    streams.stream_rolling_max_latest_query(spark, data_dir("sf0.001"))
    assert len(asked) >= streams.MICRO_BATCHES

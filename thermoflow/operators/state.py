"""A per-sensor state table of the last reading and the highest temperature.

The table is merged in place: each new batch of readings is summarised per
sensor and combined with the current table by taking, per sensor, the larger
``(last_seq, ts_ms)`` pair and the larger maximum.  Both merges are
idempotent, so merging a batch twice changes nothing, and the order in which
batches arrive does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.operators.rolling import max_value, positive_zero

STATE_SCHEMA = "sensor_id string, last_seq bigint, ts_ms bigint, max_temperature double"


def _summary(readings: DataFrame, key: str, order: str) -> DataFrame:
    return readings.where(F.col(key).isNotNull()).select(
        F.col(key).alias("sensor_id"),
        F.struct(F.col(order).alias("last_seq"), F.col("ts_ms")).alias("_last"),
        F.col("temperature").alias("max_temperature"),
    )


def merge_latest_state(
    state: DataFrame | None, readings: DataFrame, key: str = "sensor_id", order: str = "seq"
) -> DataFrame:
    """The state table after merging ``readings`` into ``state`` (None: empty).

    Rows with a null sensor id are left out.  ``max_temperature`` skips nulls,
    is NaN once any NaN was seen, and is 0.0 rather than -0.0 when a 0.0 was
    seen, as the JVM compares doubles; a stored 0.0 keeps that across merges.
    """
    rows = _summary(readings, key, order)
    if state is not None:
        rows = rows.unionByName(
            state.select(
                "sensor_id",
                F.struct("last_seq", "ts_ms").alias("_last"),
                "max_temperature",
            )
        )
    merged = rows.groupBy("sensor_id").agg(
        F.max("_last").alias("_last"),
        F.max("max_temperature").alias("_max"),
        F.max(positive_zero("max_temperature")).alias("_pz"),
    )
    return merged.select(
        "sensor_id",
        F.col("_last.last_seq").alias("last_seq"),
        F.col("_last.ts_ms").alias("ts_ms"),
        max_value("_max", "_pz").alias("max_temperature"),
    )

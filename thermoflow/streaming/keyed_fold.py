"""A user's fold over a stream, with every key's accumulator in Spark's own keyed state.

A micro-batch reads and writes the accumulators of the keys that it holds and
no others, however many keys the stream has seen.  Accumulators live in the
RocksDB state store, on disk beside the executors and in the query's
checkpoint, so a restarted query goes on where it stopped.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructField, StructType

from thermoflow.operators.fold import Fold, highest_temperature_first, highest_temperature_latest, hottest_reading

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession):
    """Queries started inside keep their state in RocksDB, which keyed folds need; the session's setting comes back after."""
    before = spark.conf.get(_PROVIDER, None)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_PROVIDER)
        else:
            spark.conf.set(_PROVIDER, before)


class _FoldRows(StatefulProcessor):
    def __init__(self, fold: Fold, order: str, fields: list[str], state: StructType):
        self.fold, self.order, self.fields, self.schema = fold, order, fields, state

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.accumulator = handle.getValueState("accumulator", self.schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        held = self.accumulator.get()
        acc = None if held is None else dict(zip(self.fields, held, strict=True))
        for row in sorted(rows, key=lambda r: r[self.order]):
            reading = {f: row[f] for f in self.fields}
            acc = reading if acc is None else self.fold(acc, reading)
            yield Row(**{self.order: row[self.order]}, **{f: acc.get(f) for f in self.fields})
        self.accumulator.update(tuple(acc.get(f) for f in self.fields))

    def close(self) -> None:
        pass


def stream_fold(
    stream: DataFrame,
    fold: Fold,
    keys: Sequence[str] = ("sensor_id",),
    order: str = "seq",
    fields: Sequence[str] = ("sensor_id", "ts_ms", "temperature"),
) -> DataFrame:
    """Emit ``order`` and the accumulated ``fields`` after every row of each key, like ``operators.fold.rolling_reduce``.

    Rows must arrive with ``order`` rising from micro-batch to micro-batch; within
    one they may come in any order.  A task holds one key's rows of one
    micro-batch at a time.  Start the query inside :func:`rocksdb_state`.
    """
    from thermoflow.shipping import ship_executor_code

    ship_executor_code()
    fields = list(fields)
    state = StructType([StructField(f"_{f}", stream.schema[f].dataType) for f in fields])
    output = StructType([stream.schema[order], *(StructField(f, stream.schema[f].dataType) for f in fields)])
    processor = _FoldRows(fold, order, fields, state)
    return stream.groupBy(*keys).transformWithState(processor, output, "append", "none")


def stream_rolling_max(readings: DataFrame) -> DataFrame:
    """Running maximum per sensor with the other fields of its first reading, like ``operators.rolling.rolling_max``."""
    return stream_fold(readings, highest_temperature_first)


def stream_rolling_max_latest(readings: DataFrame) -> DataFrame:
    """Running maximum per sensor with each reading's own time, like ``operators.rolling.rolling_max_latest``."""
    return stream_fold(readings, highest_temperature_latest)


def stream_rolling_max_by(readings: DataFrame) -> DataFrame:
    """The reading that holds each sensor's running maximum, like ``operators.rolling.rolling_max_by``.

    ``max_seq`` is the holder's ``seq``; all but ``seq`` and ``sensor_id`` are null until a temperature was seen.
    """
    measured = F.col("temperature").isNotNull()
    holders = readings.select(
        "seq",
        "sensor_id",
        F.when(measured, F.col("ts_ms")).alias("ts_ms"),
        "temperature",
        F.when(measured, F.col("seq")).alias("max_seq"),
    )
    return stream_fold(holders, hottest_reading, fields=["sensor_id", "ts_ms", "temperature", "max_seq"])

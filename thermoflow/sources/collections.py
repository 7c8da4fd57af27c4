"""Bounded in-memory sources: typed records and plain values.

A list handed to the session becomes a table in list order: the position in
the list is kept as ``seq`` because a Spark table has no order of its own.
Timestamps can arrive in seconds or milliseconds; the unit is an argument and
is never guessed from the values.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

READING_SCHEMA = "seq bigint, sensor_id string, ts_ms bigint, temperature double"

_UNIT_TO_MS = {"ms": 1, "milliseconds": 1, "s": 1000, "seconds": 1000}


def unit_factor(unit: str) -> int:
    """Milliseconds per unit for ``'s'``/``'seconds'`` or ``'ms'``/``'milliseconds'``."""
    try:
        return _UNIT_TO_MS[unit]
    except KeyError:
        raise ValueError(f"unknown time unit {unit!r}; use 'seconds' or 'milliseconds'") from None


def to_milliseconds(df: DataFrame, ts_col: str, unit: str, out_col: str = "ts_ms") -> DataFrame:
    """Replace the time column ``ts_col`` by ``out_col`` in milliseconds."""
    factor = unit_factor(unit)
    ts = F.col(ts_col).cast("bigint") * F.lit(factor) if factor != 1 else F.col(ts_col).cast("bigint")
    cols = [ts.alias(out_col) if c == ts_col else F.col(c) for c in df.columns]
    return df.select(*cols)


def from_records(
    spark: SparkSession,
    records: Iterable[Sequence],
    unit: str = "milliseconds",
) -> DataFrame:
    """A readings table from ``(sensor_id, timestamp, temperature)`` tuples.

    ``seq`` is the 1-based list position; timestamps are converted to
    milliseconds from ``unit``.
    """
    factor = unit_factor(unit)
    rows = [
        (i, r[0], None if r[1] is None else int(r[1]) * factor, None if r[2] is None else float(r[2]))
        for i, r in enumerate(records, start=1)
    ]
    return spark.createDataFrame(rows, READING_SCHEMA)


def from_values(spark: SparkSession, values: Iterable, value_type: str = "int") -> DataFrame:
    """A table of scalars with ``seq`` as the 1-based list position."""
    rows = [(i, v) for i, v in enumerate(values, start=1)]
    return spark.createDataFrame(rows, f"seq bigint, value {value_type}")


def readings_from_table(df: DataFrame, unit: str, ts_col: str) -> DataFrame:
    """Typed readings from a table holding a list of readings in ``seq`` order.

    Used when the list is too large for the driver: the table already carries
    the list position in ``seq``; only the time unit is converted.
    """
    out = to_milliseconds(df, ts_col, unit)
    return out.select("seq", "sensor_id", "ts_ms", F.col("temperature").cast("double"))

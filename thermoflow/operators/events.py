"""What happened to each key over time: changes of status, episodes, and the latest reading at a time.

All three are running aggregates (:mod:`thermoflow.operators.rolling`), so a
key with very many rows is spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.operators.rolling import DEFAULT_ROWS_PER_BUCKET, Accumulator, RowCounts, running_accumulate


def last_status(order: str = "seq", status: str = "status") -> list[Accumulator]:
    """The status of the latest row, as a running maximum by ``order``."""
    latest = F.struct(F.col(order).alias("at"), F.col(status).alias("status"))
    return [Accumulator("_last", F.when(F.col(status).isNotNull(), latest), "max")]


def status_changes(
    rows: DataFrame,
    keys: Sequence[str] = ("sensor_id",),
    order: str = "seq",
    status: str = "status",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Rows whose status differs from their key's status before, the first one included.

    Rows with a null status are left out and change nothing; a null key is one
    key of its own.  ``initial`` carries each key's last status (column
    ``_last``) from earlier input.
    """
    told = rows.where(F.col(status).isNotNull())
    out = running_accumulate(told, keys, order, last_status(order, status), rows_per_bucket, initial, before=True)
    return out.where(~F.col(status).eqNullSafe(F.col("_last.status"))).select(*rows.columns)


def episodes(
    rows: DataFrame,
    inside: Column,
    keys: Sequence[str] = ("sensor_id",),
    time: str = "ts_ms",
    order: str = "seq",
    value: str = "temperature",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    source: DataFrame | None = None,
    counts: RowCounts | None = None,
) -> DataFrame:
    """One row per longest run of a key's rows, by ``time`` then ``order``, for which ``inside`` holds.

    Columns: the keys, ``first`` and ``start`` (``order`` and ``time`` of the
    run's first row), ``rows``, ``peak`` (highest ``value``) and ``cleared``
    (``time`` of the next row after the run, null if none follows).

    A row outside closes the run since the row outside before it.  So all rows
    are grouped by the latest earlier row outside, which needs no order within
    a group: a run as long as the input is aggregated in parts.  ``source`` and
    ``counts`` are those of :func:`~thermoflow.operators.rolling.running_accumulate`.
    For rows with no two at one time, ``order`` may be ``time`` itself.
    """
    at = F.struct(F.col(time).alias("time"), F.col(order).alias("order"))
    marked = rows.withColumn("_in", F.coalesce(inside, F.lit(False)))
    outside = [Accumulator("_since", F.when(~F.col("_in"), at), "max")]
    in_order = [time] if order == time else [time, order]
    placed = running_accumulate(
        marked, keys, in_order, outside, rows_per_bucket, cut=time, before=True, source=source, counts=counts
    )
    runs = placed.groupBy(*keys, "_since").agg(
        F.min(F.when(F.col("_in"), at)).alias("_first"),
        F.count_if("_in").alias("rows"),
        F.max(F.when(F.col("_in"), F.col(value))).alias("peak"),
        F.max(F.when(~F.col("_in"), F.col(time))).alias("cleared"),
    )
    return runs.where("rows > 0").select(
        *keys, F.col("_first.order").alias("first"), F.col("_first.time").alias("start"), "rows", "peak", "cleared"
    )


def latest_at(
    asked: DataFrame,
    readings: DataFrame,
    key: str = "sensor_id",
    time: str = "ts_ms",
    order: str = "seq",
    found: str = "reading",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Each row of ``asked`` with the latest reading of its key that is not after its time.

    ``found`` is a struct of the reading's columns, null where there is none;
    among readings of one time the one with the highest ``order`` counts.
    Both inputs have ``key``, ``time`` and ``order``, the latter unique in
    each.  They are merged by time and read once, so neither is repeated per
    match.
    """
    whole = F.struct(time, order, *[c for c in readings.columns if c not in (key, time, order)])
    held = readings.select(key, time, order, F.lit(0).alias("_side"), whole.alias(found))
    merged = held.unionByName(asked.withColumn("_side", F.lit(1)), allowMissingColumns=True)
    latest = [Accumulator("_latest", F.col(found), "max")]
    out = running_accumulate(merged, [key], [time, "_side", order], latest, rows_per_bucket, cut=time)
    return out.where("_side = 1").select(*asked.columns, F.col("_latest").alias(found))

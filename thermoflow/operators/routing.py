"""Routing: tag readings, select by tag, merge differently shaped feeds, alerts.

Tags come from a ``{tag: condition}`` mapping.  Selecting by tag filters on
the OR of the chosen tags' *conditions*, not on the derived tag array, so the
comparison reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.functions.status import (
    DEFAULT_THRESHOLD,
    alert_status,
    any_condition,
    high_low_conditions,
    tags_column,
)


def split_tags(readings: DataFrame, conditions: Mapping[str, Column] | None = None, out_col: str = "tags") -> DataFrame:
    """Add the array of tags whose condition holds, in declaration order.

    The default routing is ``high`` above 30 degrees and ``low`` otherwise;
    NaN is low and a null temperature gets no tag.
    """
    conditions = conditions if conditions is not None else high_low_conditions("temperature")
    return readings.withColumn(out_col, tags_column(conditions))


def select_tags(
    readings: DataFrame, tags: Sequence[str], conditions: Mapping[str, Column] | None = None
) -> DataFrame:
    """Keep the readings that carry any of ``tags``."""
    conditions = conditions if conditions is not None else high_low_conditions("temperature")
    return readings.where(any_condition(conditions, list(tags)))


def temperature_alerts(
    readings: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    keep: Sequence[str] = ("seq", "sensor_id", "temperature"),
    temperature: str = "temperature",
    out_col: str = "status",
) -> DataFrame:
    """Each reading with its high/low alert text; null temperature, null status."""
    return readings.select(*keep, alert_status(F.col(temperature), threshold).alias(out_col))


def co_map(
    left: DataFrame,
    right: DataFrame,
    map_left: Callable[[DataFrame], DataFrame],
    map_right: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge two feeds of different shapes, mapping each side with its own function.

    Both mapped sides must have the same column names; rows are neither merged
    nor dropped, and no shuffle is involved.  Both sides are batch, or both
    streaming.
    """
    return map_left(left).unionByName(map_right(right))

"""Threshold predicates, alert texts and routing tags.

Spark orders NaN above every number, so ``NaN > 30`` is true in SQL; a JVM
``double`` comparison says false.  Every threshold test here adds
``NOT isnan`` so that NaN readings are low, and every test leaves a null
temperature with no status and no tag rather than calling it low.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermoflow.functions.columns import as_column

# Alert texts of the temperature status feed.
HIGH_STATUS = "this is high temperature!!"
LOW_STATUS = "this is low temperature!!"

DEFAULT_THRESHOLD = 30.0


def above(temperature, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Strictly above ``threshold`` and not NaN; null for a null temperature."""
    t = as_column(temperature)
    return (t > F.lit(threshold)) & ~F.isnan(t)


def at_or_below(temperature, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """At or below ``threshold``, or NaN; null for a null temperature."""
    t = as_column(temperature)
    return (t <= F.lit(threshold)) | F.isnan(t)


def alert_status(
    temperature,
    threshold: float = DEFAULT_THRESHOLD,
    high: str = HIGH_STATUS,
    low: str = LOW_STATUS,
) -> Column:
    """``high`` above the threshold, ``low`` at or below it or for NaN, else null."""
    t = as_column(temperature)
    return F.when(above(t, threshold), F.lit(high)).when(t.isNotNull(), F.lit(low))


def high_low_conditions(temperature, threshold: float = DEFAULT_THRESHOLD) -> dict[str, Column]:
    """The ``{tag: condition}`` routing of readings into ``high`` and ``low``."""
    return {"high": above(temperature, threshold), "low": at_or_below(temperature, threshold)}


def tags_column(conditions: Mapping[str, Column]) -> Column:
    """Array of the tags whose condition holds, in declaration order.

    A condition that is false or null contributes nothing, so a reading can
    carry no tag at all.
    """
    if not conditions:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(cond, F.lit(tag)) for tag, cond in conditions.items()]))


def any_condition(conditions: Mapping[str, Column], tags) -> Column:
    """OR of the chosen tags' conditions.

    Used as a filter, where a null condition already drops the row; the
    predicates stay plain comparisons so that Parquet scans receive them.
    """
    chosen = [conditions[t] for t in tags]
    out = chosen[0]
    for c in chosen[1:]:
        out = out | c
    return out

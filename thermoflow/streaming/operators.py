"""Streaming forms of the keyed and message-log operators.

Each ``*_step`` builds the per-micro-batch function of a
:class:`~thermoflow.streaming.microbatch.MicroBatchJob`.  The output of every
micro-batch continues the previous ones exactly: a stream delivered in any
micro-batch sizes, with the order column rising from batch to batch, gives
the same rows as the batch operator over the whole input.  The order column
must therefore be global (like ``seq``) wherever an operator compares order
values across micro-batches (first row, holder of the maximum); the running
maximum with the row's own fields needs order only within a micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.functions.status import DEFAULT_THRESHOLD, alert_status
from thermoflow.operators import events, fold, rolling
from thermoflow.operators.logs import POSITION
from thermoflow.operators.readings import parsed_lines, reading_text, split_readings
from thermoflow.operators.state import merge_latest_state
from thermoflow.sinks import show_labelled
from thermoflow.sources.kafka import utf8_text
from thermoflow.sources.text_files import number_lines

ROLLING_KINDS = ("max_latest", "max", "max_by")


def _rolling_parts(kind: str, batch: DataFrame, keys, order, field):
    if kind == "max_latest":
        accs = rolling.max_accumulators(field)
        op = rolling.rolling_max_latest
    elif kind == "max":
        accs = rolling.first_row_accumulators(batch, keys, order, field)
        op = rolling.rolling_max
    elif kind == "max_by":
        accs = rolling.holder_accumulators(batch, order, field)
        op = rolling.rolling_max_by
    else:
        raise ValueError(f"unknown rolling kind {kind!r}; use one of {ROLLING_KINDS}")
    return accs, op


def continue_rolling(
    kind: str,
    batch: DataFrame,
    prev: DataFrame | None,
    keys: Sequence[str] = ("sensor_id",),
    order="seq",
    field: str = "temperature",
) -> tuple[DataFrame, DataFrame]:
    """One micro-batch of a rolling operator: its rows and the keys' new state."""
    keys = list(keys)
    accs, op = _rolling_parts(kind, batch, keys, order, field)
    out = op(batch, keys=keys, order=order, field=field, initial=prev)
    state = rolling.final_state(batch, keys, accs, initial=prev)
    return out, state


def rolling_step(kind: str, keys=("sensor_id",), order: str = "seq", field: str = "temperature", output="rows"):
    """Micro-batch function for ``rolling_max_latest``, ``rolling_max`` or ``rolling_max_by``."""

    def step(batch, states):
        out, state = continue_rolling(kind, batch, states["carry"], keys, order, field)
        return {output: out}, {"carry": state}

    return step


def late_rows_step(keys=("sensor_id",), order: str = "seq", time_col: str = "ts_ms"):
    """Micro-batch function for ``late_rows``: the carried state is each key's latest time."""
    accs = [rolling.Accumulator("_latest", F.col(time_col), "max")]

    def step(batch, states):
        prev = states["carry"]
        out = rolling.late_rows(batch, keys, order, time_col, initial=prev)
        state = rolling.final_state(batch, list(keys), accs, initial=prev)
        return {"rows": out}, {"carry": state}

    return step


def status_changes_step(threshold: float = DEFAULT_THRESHOLD, keys=("sensor_id",), order: str = "seq"):
    """Micro-batch function for alerts only when a key turns high or low; each key's status is carried."""

    def step(batch, states):
        told = batch.withColumn("status", alert_status("temperature", threshold)).where(F.col("status").isNotNull())
        prev = states["carry"]
        out = events.status_changes(told, keys, order, initial=prev)
        return {"rows": out}, {"carry": rolling.final_state(told, list(keys), events.last_status(order), initial=prev)}

    return step


def printed_readings_step(console: bool = True):
    """Micro-batch function printing every reading as a text line: ``rows``, ``text`` and, a few at a time, the console."""

    def step(batch, states):
        rows = batch.withColumn("text", reading_text())
        if console:
            show_labelled(rows)
        return {"rows": rows, "text": rows.select("text")}, {}

    return step


def running_level_step(baselines: DataFrame, key: str = "sensor_id", order: str = "seq", delta: str = "delta"):
    """Micro-batch function for the running level of level changes."""
    accs = [rolling.Accumulator("_sum", F.col(delta), "sum")]

    def step(batch, states):
        prev = states["carry"]
        out = rolling.running_level(batch, baselines, key, order, delta, initial=prev)
        state = rolling.final_state(batch, [key], accs, initial=prev)
        return {"rows": out}, {"carry": state}

    return step


def reduce_step(
    user_fold: fold.Fold,
    keys=("sensor_id",),
    order: str = "seq",
    fields=("sensor_id", "ts_ms", "temperature"),
):
    """Micro-batch function for a rolling reduce with any user fold.

    The accumulator after each key's last row is the carried state; keys
    absent from a micro-batch keep their accumulator from earlier ones.
    """
    key_names = [f"_k{i}" for i in range(len(keys))]

    def step(batch, states):
        prev = states["carry"]
        folded = fold.fold_with_keys(batch, user_fold, keys, order, fields, initial=prev)

        def new_state(written):
            last = fold.last_accumulators(written["folded"], keys, order, fields)
            if prev is None:
                return last
            same = [prev[k].eqNullSafe(last[k]) for k in key_names]
            cond = same[0]
            for c in same[1:]:
                cond = cond & c
            kept = prev.join(last, cond, "left_anti")
            return kept.unionByName(last)

        return {"folded": folded}, {"carry": new_state}

    return step


def state_upsert_step(key: str = "sensor_id", order: str = "seq"):
    """Micro-batch function merging readings into the per-sensor state table."""

    def step(batch, states):
        return {}, {"table": merge_latest_state(states["table"], batch, key, order)}

    return step


def first_deliveries(messages: DataFrame, position=POSITION) -> DataFrame:
    """A message stream without replays: each log position once, in whatever order positions arrive.

    Spark keeps the positions seen in the query's checkpoint, so a replay is
    dropped in later micro-batches and after restarts too.  They are kept for
    good; on a large log, set the session's state store to RocksDB, which keeps
    them on disk.
    """
    return messages.dropDuplicates(list(position))


def log_readings_step():
    """Micro-batch function for reading messages without replays: parse and quarantine.

    Outputs ``readings`` (``partition, offset, sensor_id, ts_ms,
    temperature``) and ``quarantine``.
    """

    def step(batch, states):
        lines = batch.select("partition", "offset", utf8_text("value").alias("line"))
        parsed = split_readings(lines, position=["partition", "offset"])
        return {"readings": parsed.good, "quarantine": parsed.bad}, {}

    return step


def file_lines_step(transform: Callable[[DataFrame], dict[str, DataFrame]]):
    """Micro-batch function numbering the lines of newly landed files, then ``transform``.

    A file is taken whole by one micro-batch, so its line numbers are
    complete within the batch.
    """

    def step(batch, states):
        return transform(number_lines(batch)), {}

    return step


def file_readings_rolling_step(kind: str = "max_latest"):
    """Micro-batch function parsing landed reading files and continuing a rolling maximum.

    Lines are ordered by file name then line number, files arriving in name
    order; bad lines go to ``quarantine``.
    """

    def step(batch, states):
        lines = number_lines(batch, stored=True)
        parsed = split_readings(lines)
        order = ["file_name", "line_no"]
        out, carry = continue_rolling(kind, parsed.good, states["carry"], ["sensor_id"], order)
        return {"readings": out, "quarantine": parsed.bad}, {"carry": carry}

    step.prepare = parsed_lines
    return step

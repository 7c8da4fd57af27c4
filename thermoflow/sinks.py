"""Sinks: labelled text files, console inspection and multi-branch fan-out.

Printing a record stream becomes writing text lines: each record's text,
prefixed by ``label> `` when a label is given.  Files scale; the console form
is for looking at a few rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermoflow.functions.text import with_label


def labelled(df: DataFrame, text_col: str = "text", label: str | None = None, keep=()) -> DataFrame:
    """``keep`` columns plus ``text`` prefixed by ``label> `` (no prefix for no label)."""
    return df.select(*keep, with_label(F.col(text_col), label).alias("text"))


def write_text(df: DataFrame, path: str, text_col: str = "text", partition_by=()) -> None:
    """Write one text line per row into the new folder ``path`` (an existing one is an error)."""
    writer = df.select(*partition_by, text_col).write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def write_labelled(df: DataFrame, path: str, label: str | None = None, text_col: str = "text") -> None:
    """Write each row's text, prefixed by ``label> ``, as text files under ``path``."""
    write_text(labelled(df, text_col, label), path)


def show_labelled(df: DataFrame, label: str | None = None, text_col: str = "text", n: int = 20) -> None:
    """Print a few labelled lines to the console for inspection."""
    labelled(df, text_col, label).show(n, truncate=False)


def start_console(stream: DataFrame, label: str | None = None, text_col: str = "text", n: int = 20) -> StreamingQuery:
    """Print up to ``n`` labelled lines of every micro-batch of a stream to the console, until stopped."""
    writer = labelled(stream, text_col, label).writeStream.format("console")
    return writer.option("numRows", n).option("truncate", "false").start()


def fan_out(source: DataFrame, branches: Mapping[str, Callable[[DataFrame], DataFrame]], root: str) -> dict[str, str]:
    """Feed several branches from one read of ``source``, each to its own folder.

    The source is persisted once and every branch reads the cached rows, so
    the input is scanned a single time; branch folders must not exist yet.
    """
    cached = source.persist()
    paths = {}
    try:
        for name, branch in branches.items():
            path = f"{root.rstrip('/')}/{name}"
            branch(cached).write.parquet(path)
            paths[name] = path
    finally:
        cached.unpersist()
    return paths

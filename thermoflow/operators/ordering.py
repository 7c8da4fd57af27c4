"""Dense sequence numbers in a given order, computed in parallel.

``row_number() OVER (ORDER BY …)`` with no partition pulls every row into one
task.  Here the order is ``(prefix…, n)`` with ``n`` a bigint (a file name and
a line number; a log partition and an offset).  Rows are grouped by the
prefix and by a bucket of ``n`` (``n div width``), so no group holds more than
``width`` rows when ``n`` is unique within a prefix, however large one file
or partition is:

1. the size of every group is counted (partially aggregated);
2. prefix totals give each prefix its starting offset, and within a prefix
   the bucket sizes give each bucket its offset; both run over the small
   table of group sizes;
3. ``row_number`` within each group plus the group's offset is the sequence.

Everything is defined by the data, not by how Spark happened to partition
it, so a recomputed task after a lost executor gets the same numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 16


def dense_sequence(
    df: DataFrame,
    order: Sequence[str],
    out_col: str = "seq",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``out_col``: the 1-based rank of each row by ``order``, with no gaps.

    The last order column must be a non-null integer; the others (the prefix)
    non-null values of any orderable type.  The order should be unique; ties
    get distinct numbers in arbitrary order.
    """
    *prefix, last = list(order)
    bucketed = df.withColumn("_b", F.floor(F.col(last) / F.lit(bucket_width)).cast("bigint"))
    groups = [*prefix, "_b"]
    sizes = bucketed.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"))
    if prefix:
        totals = sizes.groupBy(*prefix).agg(F.sum("_n").alias("_t"))
        # One row per prefix value (per file or log partition), numbered in order.
        across = Window.orderBy(*prefix).rowsBetween(Window.unboundedPreceding, -1)
        prefix_start = totals.select(*prefix, F.coalesce(F.sum("_t").over(across), F.lit(0)).alias("_p0"))
        within = Window.partitionBy(*prefix).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        bucket_start = sizes.select(*groups, F.coalesce(F.sum("_n").over(within), F.lit(0)).alias("_p1"))
        starts = bucket_start.join(prefix_start, prefix).select(
            *groups, (F.col("_p0") + F.col("_p1")).alias("_start")
        )
    else:
        across = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        starts = sizes.select("_b", F.coalesce(F.sum("_n").over(across), F.lit(0)).alias("_start"))
    in_group = Window.partitionBy(*groups).orderBy(*order)
    ranked = bucketed.withColumn("_r", F.row_number().over(in_group))
    numbered = ranked.join(starts, groups)
    return numbered.select((F.col("_start") + F.col("_r")).cast("bigint").alias(out_col), *df.columns)


def order_lines(lines: DataFrame, out_col: str = "seq") -> DataFrame:
    """Arrival order of lines from many files: rank by file name, then line number."""
    return dense_sequence(lines, ["file_name", "line_no"], out_col)

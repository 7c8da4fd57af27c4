"""Line operators: length, tokens and prefix filter.

Each takes a frame with a ``line`` column and keeps its position columns, so
they apply unchanged to batch tables and to streams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.functions.text import space_tokens, starts_with, utf16_length

POSITION = ("file_name", "line_no")


def line_length(lines: DataFrame, position: Sequence[str] = POSITION, line_col: str = "line") -> DataFrame:
    """Length of each line in UTF-16 code units (emoji count two)."""
    return lines.select(*position, utf16_length(F.col(line_col)).alias("length"))


def tokenize(lines: DataFrame, position: Sequence[str] = POSITION, line_col: str = "line") -> DataFrame:
    """One row per space-separated token, with its 1-based ``token_no``.

    Empty tokens inside a line are kept, those at its end are dropped; a line
    of only spaces gives no rows and an empty line one empty token.
    """
    exploded = lines.select(*position, F.posexplode(space_tokens(F.col(line_col))).alias("_pos", "token"))
    return exploded.select(*position, (F.col("_pos") + 1).cast("int").alias("token_no"), "token")


def filter_prefix(
    lines: DataFrame, prefix: str, position: Sequence[str] = POSITION, line_col: str = "line"
) -> DataFrame:
    """Lines that start with the literal ``prefix``, case-sensitively and untrimmed."""
    return lines.where(starts_with(F.col(line_col), prefix)).select(*position, line_col)

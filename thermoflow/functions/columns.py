"""Small helpers shared by the column-expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(c) -> Column:
    """Accept a column name or a ``Column``."""
    return F.col(c) if isinstance(c, str) else c

"""Column expressions over text lines.

Every function returns a Spark ``Column`` so that it runs inside the JVM and
whole-stage code generation; nothing here calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermoflow.functions.columns import as_column


def utf16_length(line) -> Column:
    """Length of ``line`` in UTF-16 code units.

    Characters above U+FFFF (emoji and other supplementary characters) count
    twice, every other character once; nothing is trimmed.  Spark's ``length``
    counts code points, so the line is encoded as UTF-16 and its bytes halved.
    """
    c = as_column(line)
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")


def space_tokens(line) -> Column:
    """Split ``line`` at every single space, dropping empty tokens at the end.

    Matches the split of a string on one space character with trailing empty
    strings removed: ``'a  b '`` gives ``['a', '', 'b']``, ``' a'`` gives
    ``['', 'a']``, an empty line gives ``['']`` and a line of only spaces gives
    ``[]``.  Tabs and other whitespace are ordinary characters.
    """
    c = as_column(line)
    # rtrim strips only the space character, which is exactly the separator.
    stripped = F.rtrim(c)
    empty = F.array().cast("array<string>")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", empty)
        .otherwise(F.split(stripped, " ", -1))
    )


def starts_with(line, prefix: str) -> Column:
    """True when ``line`` begins with the literal ``prefix`` (case-sensitive).

    Uses ``startswith`` rather than ``LIKE`` so that ``_`` and ``%`` in the
    prefix are plain characters; Parquet scans receive it as a pushed
    ``StringStartsWith`` filter.
    """
    return as_column(line).startswith(prefix)


def with_label(text, label: str | None) -> Column:
    """Prefix ``text`` with ``label + '> '``; no prefix when the label is empty."""
    c = as_column(text)
    if not label:
        return c
    return F.concat(F.lit(f"{label}> "), c)

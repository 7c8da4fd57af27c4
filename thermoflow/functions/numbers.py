"""Strict number parsing and Java-style number text, as Column expressions.

The reading layout is ``id TAB ts_ms TAB temperature``.  A timestamp field is
an optional sign and digits that fit a signed 64-bit integer; a temperature
field, once trimmed, is a decimal number (exponent allowed), ``NaN`` or
``Infinity`` with an optional sign.  Spark's own casts are more lenient (they
trim, accept ``'12.0'`` for a long, ``'inf'`` for a double), so every parse is
guarded by an exact pattern first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermoflow.functions.columns import as_column

# An optional sign followed by ASCII digits only. (In these patterns \z is the very
# end; $ would also match before a line terminator that ends the text.)
LONG_PATTERN = r"^[+-]?[0-9]+\z"

# An optional sign, then NaN, Infinity, or digits with an optional point and
# an optional exponent.
DOUBLE_PATTERN = r"^[+-]?(NaN|Infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)\z"

# Control characters and the space: what Java's String.trim removes.
_EDGE_BLANKS = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def trim_blanks(c) -> Column:
    """Remove spaces, tabs, CR and other control characters at both ends."""
    return F.regexp_replace(as_column(c), _EDGE_BLANKS, "")


def is_long_text(c) -> Column:
    """True when the text is a sign and digits that fit a bigint."""
    c = as_column(c)
    return c.rlike(LONG_PATTERN) & c.try_cast("bigint").isNotNull()


def parse_long(c) -> Column:
    """The bigint value of a strict integer text, else null."""
    c = as_column(c)
    return F.when(c.rlike(LONG_PATTERN), c.try_cast("bigint"))


def is_double_text(c) -> Column:
    """True when the trimmed text is a decimal number, NaN or Infinity."""
    return trim_blanks(c).rlike(DOUBLE_PATTERN)


def parse_double(c) -> Column:
    """The double value of a strict decimal text, else null.

    ``NaN`` and ``Infinity`` keep their sign handling explicit, because
    Spark's cast does not accept every signed spelling of them.
    """
    t = trim_blanks(c)
    unsigned = F.regexp_replace(t, r"^[+-]", "")
    negative = t.startswith("-")
    return (
        F.when(~t.rlike(DOUBLE_PATTERN), F.lit(None).cast("double"))
        .when(unsigned == "NaN", F.lit(float("nan")))
        .when((unsigned == "Infinity") & negative, F.lit(float("-inf")))
        .when(unsigned == "Infinity", F.lit(float("inf")))
        .otherwise(t.try_cast("double"))
    )


def java_text(c) -> Column:
    """The text Java's string concatenation gives a value; null prints ``null``.

    Doubles print as the JVM's ``Double.toString``: at least one fraction
    digit (``30.0``, ``-0.0``), E-notation outside [0.001, 10^7) (``1.0E7``),
    ``NaN`` and ``Infinity``.  Spark's cast of a double to string uses that same
    routine, so no Python is involved.  Integers print plainly.
    """
    return F.coalesce(as_column(c).cast("string"), F.lit("null"))

"""Reading records: parse text lines, validate them, narrow and render readings.

The text layout of a reading is ``id TAB ts_ms TAB temperature``.  A line is
split at every TAB and empty fields at its end are dropped, the way the JVM's
``String.split`` behaves.  It is good when at least three fields remain, the
second is a strict bigint and the third, trimmed, a decimal number, NaN or
Infinity.  Extra fields are ignored.  With the ``whitespace`` delimiter the
trimmed line is split at each run of whitespace instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.functions.columns import as_column
from thermoflow.functions.numbers import is_double_text, is_long_text, java_text, parse_double, parse_long, trim_blanks
from thermoflow.functions.text import with_label

OK = "ok"
TOO_FEW_FIELDS = "too_few_fields"
BAD_TIMESTAMP = "bad_timestamp"
BAD_TEMPERATURE = "bad_temperature"
NULL_VALUE = "null_value"

READING_COLUMNS = ("sensor_id", "ts_ms", "temperature")


def reading_fields(line, delimiter: str = "tab") -> Column:
    """The fields of a reading line as an array of strings."""
    c = as_column(line)
    if delimiter == "tab":
        return F.split(F.regexp_replace(c, r"\t+\z", ""), "\t", -1)
    if delimiter == "whitespace":
        return F.split(trim_blanks(c), r"\s+", -1)
    raise ValueError(f"unknown delimiter {delimiter!r}; use 'tab' or 'whitespace'")


def line_status(line, delimiter: str = "tab") -> Column:
    """``ok`` or the first fault: too few fields, bad timestamp, bad temperature.

    A null line (a message without a value) is ``null_value``.
    """
    c = as_column(line)
    fields = reading_fields(c, delimiter)
    return (
        F.when(c.isNull(), F.lit(NULL_VALUE))
        .when(F.size(fields) < 3, F.lit(TOO_FEW_FIELDS))
        .when(~is_long_text(F.get(fields, 1)), F.lit(BAD_TIMESTAMP))
        .when(~is_double_text(F.get(fields, 2)), F.lit(BAD_TEMPERATURE))
        .otherwise(F.lit(OK))
    )


def with_reading(df: DataFrame, line_col: str = "line", delimiter: str = "tab") -> DataFrame:
    """Add ``_status`` and the parsed ``sensor_id, ts_ms, temperature`` (null unless ok)."""
    fields = reading_fields(F.col(line_col), delimiter)
    return df.select(
        "*",
        line_status(F.col(line_col), delimiter).alias("_status"),
        F.get(fields, 0).alias("_f1"),
        parse_long(F.get(fields, 1)).alias("_f2"),
        parse_double(F.get(fields, 2)).alias("_f3"),
    )


def parsed_lines(lines: DataFrame, line_col: str = "line", delimiter: str = "tab") -> DataFrame:
    """Lines parsed ahead for :func:`split_readings`, to be stored and read several times.

    Only bad lines keep their text.
    """
    parsed = with_reading(lines, line_col, delimiter)
    return parsed.withColumn(line_col, F.when(F.col("_status") != OK, F.col(line_col)))


class ParsedReadings(NamedTuple):
    """Good readings and the quarantined bad lines with their reason."""

    good: DataFrame
    bad: DataFrame


def split_readings(
    lines: DataFrame,
    position: Sequence[str] = ("file_name", "line_no"),
    line_col: str = "line",
    delimiter: str = "tab",
    keep: Sequence[str] = (),
) -> ParsedReadings:
    """Parse lines into readings, keeping bad lines apart with a reason.

    ``good`` has the position columns, any ``keep`` columns, then
    ``sensor_id, ts_ms, temperature``; ``bad`` has the position columns, the
    line and ``reason``.  Lines from :func:`parsed_lines` aren't parsed again.
    """
    position = list(position)
    keep = [k for k in keep if k not in position]
    parsed = lines if "_status" in lines.columns else with_reading(lines, line_col, delimiter)
    good = parsed.where(F.col("_status") == OK).select(
        *position,
        *keep,
        F.col("_f1").alias("sensor_id"),
        F.col("_f2").alias("ts_ms"),
        F.col("_f3").alias("temperature"),
    )
    bad = parsed.where(F.col("_status") != OK).select(
        *position, *keep, F.col(line_col).alias("line"), F.col("_status").alias("reason")
    )
    return ParsedReadings(good, bad)


def parse_readings(
    lines: DataFrame,
    position: Sequence[str] = ("file_name", "line_no"),
    line_col: str = "line",
    delimiter: str = "tab",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse lines into readings; the job fails on a bad line, naming it.

    The error gives the line's position, the reason and the line itself.
    """
    position = list(position)
    keep = [k for k in keep if k not in position]
    parsed = with_reading(lines, line_col, delimiter)
    where = F.concat_ws(":", *[java_text(F.col(p)) for p in position])
    failure = F.raise_error(
        F.concat(F.lit("bad reading line "), where, F.lit(" ("), F.col("_status"), F.lit("): "), java_text(F.col(line_col)))
    )
    # A filter stays in the plan whichever columns and rows a later step asks for.
    checked = parsed.where(F.when(F.col("_status") == OK, True).otherwise(failure.cast("boolean")))
    return checked.select(
        *position,
        *keep,
        F.col("_f1").alias("sensor_id"),
        F.col("_f2").alias("ts_ms"),
        F.col("_f3").alias("temperature"),
    )


def require_readings(
    lines: DataFrame, position: Sequence[str] = ("file_name", "line_no"), line_col: str = "line", delimiter: str = "tab"
) -> None:
    """Raise an error that names the first bad line by position, if there is one."""
    bad = split_readings(lines, position, line_col, delimiter).bad
    first = bad.orderBy(*position).first()
    if first is not None:
        where = ":".join(str(first[p]) for p in position)
        raise ValueError(f"bad reading line {where} ({first['reason']}): {first['line']}")


def validate_lines(
    lines: DataFrame,
    position: Sequence[str] = ("file_name", "line_no"),
    line_col: str = "line",
    delimiter: str = "tab",
) -> DataFrame:
    """The status of every line: ``ok`` or its first fault."""
    return lines.select(*position, line_status(F.col(line_col), delimiter).alias("status"))


def project_temperature(readings: DataFrame, keep: Sequence[str] = ("seq",)) -> DataFrame:
    """Narrow readings to ``sensor_id, temperature`` (plus ``keep`` columns)."""
    return readings.select(*keep, "sensor_id", "temperature")


def reading_text(sensor_id="sensor_id", ts_ms="ts_ms", temperature="temperature") -> Column:
    """A reading in the record's text form: ``SensorReader{id='…', timeStamp=…, temperature=…}``."""
    return F.concat(
        F.lit("SensorReader{id='"),
        java_text(as_column(sensor_id)),
        F.lit("', timeStamp="),
        java_text(as_column(ts_ms)),
        F.lit(", temperature="),
        java_text(as_column(temperature)),
        F.lit("}"),
    )


def tuple_text(*cols) -> Column:
    """Values in tuple text form: ``(a,b,c)`` with no spaces; null prints ``null``."""
    return F.concat(F.lit("("), F.concat_ws(",", *[java_text(as_column(c)) for c in cols]), F.lit(")"))


def render_records(readings: DataFrame, keep: Sequence[str] = ("seq",), label: str | None = None) -> DataFrame:
    """One ``text`` per reading in the record's text form, optionally labelled."""
    return readings.select(*keep, with_label(reading_text(), label).alias("text"))

"""Shared fragments for the SQL that states what the queries return.

That SQL is written for DuckDB with each table registered as a view
under its own name; tests run it beside the Spark query and compare results.
"""

from __future__ import annotations

HIGH = "'this is high temperature!!'"
LOW = "'this is low temperature!!'"


def java_text_sql(x: str) -> str:
    """Java's text of a double for values printed without an exponent."""
    return (
        f"CASE WHEN {x} IS NULL THEN 'null' WHEN isnan({x}) THEN 'NaN' "
        f"WHEN {x} = 'Infinity'::DOUBLE THEN 'Infinity' WHEN {x} = '-Infinity'::DOUBLE THEN '-Infinity' "
        f"ELSE CAST({x} AS VARCHAR) END"
    )


def status_sql(t: str) -> str:
    """The high/low alert text of a temperature, null for null."""
    return f"CASE WHEN {t} IS NULL THEN NULL WHEN {t} > 30 AND NOT isnan({t}) THEN {HIGH} ELSE {LOW} END"


def reading_text_sql(i: str, ts: str, t: str) -> str:
    """The record text form of a reading."""
    return (
        f"'SensorReader{{id=''' || coalesce({i}, 'null') || ''', timeStamp=' || "
        f"coalesce(CAST({ts} AS VARCHAR), 'null') || ', temperature=' || {java_text_sql(t)} || '}}'"
    )


def parsed_lines_sql(table: str, line: str = "line", extra: str = "file_name, line_no") -> str:
    """A query adding ``status`` and parsed fields to each line of ``table``."""
    return f"""
SELECT {extra}, {line} AS line, f,
  CASE WHEN len(f) < 3 THEN 'too_few_fields'
       WHEN NOT (regexp_matches(f[2], '^[+-]?[0-9]+$') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL) THEN 'bad_timestamp'
       WHEN NOT regexp_matches(regexp_replace(f[3], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'),
            '^[+-]?(NaN|Infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)$') THEN 'bad_temperature'
       ELSE 'ok' END AS status
FROM (SELECT *, string_split(regexp_replace({line}, '\\t+$', ''), chr(9)) AS f FROM {table})
"""


def good_readings_sql(table: str, extra: str = "file_name, line_no") -> str:
    """Good lines of ``table`` parsed into ``sensor_id, ts_ms, temperature``."""
    t3 = "regexp_replace(f[3], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    return f"""
SELECT {extra}, f[1] AS sensor_id, CAST(f[2] AS BIGINT) AS ts_ms,
  CASE WHEN regexp_replace({t3}, '^[+-]', '') = 'NaN' THEN 'NaN'::DOUBLE
       WHEN {t3} LIKE '-Infinity' THEN '-Infinity'::DOUBLE
       WHEN regexp_replace({t3}, '^[+]', '') = 'Infinity' THEN 'Infinity'::DOUBLE
       ELSE CAST({t3} AS DOUBLE) END AS temperature
FROM ({parsed_lines_sql(table, extra=extra)}) WHERE status = 'ok'
"""


def running_max_sql(t: str, partition: str, order: str) -> str:
    """Running maximum of ``t`` in which 0.0 ranks above -0.0, as the JVM compares doubles."""
    w = f"(PARTITION BY {partition} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    return (
        f"CASE WHEN max({t}) OVER {w} = 0 AND bool_or({t} = 0 AND NOT signbit({t})) OVER {w} "
        f"THEN 0.0::DOUBLE ELSE max({t}) OVER {w} END"
    )

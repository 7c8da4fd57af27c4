"""Compare a Spark result with DuckDB SQL over the same Parquet tables.

Rows are compared as multisets.  Doubles compare after rounding, with NaN
equal to NaN and -0.0 equal to 0.0; timestamps compare in UTC.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

TABLES = [
    "sensor_readings",
    "reading_lines",
    "word_lines",
    "kafka_messages",
    "level_changes",
    "sensor_baselines",
    "manual_readings",
]


def data_dir(sf: str) -> str:
    """The folder of tables for ``sf`` (e.g. ``'sf0.01'`` or ``'odd'``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        r = round(v, 9)
        return 0.0 if r == 0 else r
    if isinstance(v, Decimal):
        return _norm(float(v))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(sql: str, tables_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def diff(expected: Counter, actual: Counter, limit: int = 5) -> str:
    missing = list((expected - actual).items())[:limit]
    extra = list((actual - expected).items())[:limit]
    return f"missing={missing}\nextra={extra}"


def assert_same(df, sql: str, tables_dir: str) -> int:
    """Assert the Spark frame equals the SQL result; return the row count."""
    actual = normalize(spark_rows(df))
    expected = normalize(duckdb_rows(sql, tables_dir))
    assert actual == expected, diff(expected, actual)
    return sum(actual.values())

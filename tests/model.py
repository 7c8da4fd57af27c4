"""Plain-Python statements of the reading layout and log decoding, for tests.

These run on the driver over small test tables only; they state the rules
once more, independently of the Spark expressions under test.
"""

from __future__ import annotations

import math
import re

LONG = re.compile(r"[+-]?[0-9]+\Z")
DOUBLE = re.compile(r"[+-]?(NaN|Infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)\Z")


def java_trim(s: str) -> str:
    start, end = 0, len(s)
    while start < end and ord(s[start]) <= 0x20:
        start += 1
    while end > start and ord(s[end - 1]) <= 0x20:
        end -= 1
    return s[start:end]


def split_tab(line: str) -> list[str]:
    fields = line.split("\t")
    while fields and fields[-1] == "":
        fields.pop()
    return fields if line != "" else [""]


def parse_line(line: str | None):
    """(sensor_id, ts_ms, temperature) for a good line, else the fault name."""
    if line is None:
        return "null_value"
    f = split_tab(line)
    if len(f) < 3:
        return "too_few_fields"
    if not LONG.match(f[1]) or not (-(2**63) <= int(f[1]) < 2**63):
        return "bad_timestamp"
    t = java_trim(f[2])
    if not DOUBLE.match(t):
        return "bad_temperature"
    body = t.lstrip("+-")
    if body == "NaN":
        value = math.nan
    elif body == "Infinity":
        value = -math.inf if t.startswith("-") else math.inf
    else:
        value = float(t)
    return (f[0], int(f[1]), value)


def decode(value: bytes | None) -> str | None:
    return None if value is None else value.decode("utf-8", "replace")


def running_max(values):
    """Running maximum with nulls skipped and NaN sticky."""
    out, cur = [], None
    for v in values:
        if v is not None:
            if cur is None or math.isnan(v) or (not math.isnan(cur) and v > cur):
                cur = v
        out.append(cur)
    return out

"""Column expressions used by the operators: text, numbers, thresholds."""

from thermoflow.functions.numbers import (
    is_double_text,
    is_long_text,
    java_text,
    parse_double,
    parse_long,
    trim_blanks,
)
from thermoflow.functions.status import (
    HIGH_STATUS,
    LOW_STATUS,
    above,
    alert_status,
    at_or_below,
    high_low_conditions,
    tags_column,
)
from thermoflow.functions.text import space_tokens, starts_with, utf16_length, with_label

__all__ = [
    "HIGH_STATUS",
    "LOW_STATUS",
    "above",
    "alert_status",
    "at_or_below",
    "high_low_conditions",
    "is_double_text",
    "is_long_text",
    "java_text",
    "parse_double",
    "parse_long",
    "space_tokens",
    "starts_with",
    "tags_column",
    "trim_blanks",
    "utf16_length",
    "with_label",
]

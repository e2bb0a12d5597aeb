"""Column expressions shared by the operators (all JVM-side built-ins)."""

from marketframe.functions.columns import (
    BAR_FIELDS,
    clean_ticker,
    div,
    format_day,
    nan_to_null,
    normalized_ticker,
    round_half_even,
    year_start,
)

__all__ = [
    "BAR_FIELDS",
    "clean_ticker",
    "div",
    "format_day",
    "nan_to_null",
    "normalized_ticker",
    "round_half_even",
    "year_start",
]

"""Scalar column helpers.

All of these build Catalyst expressions, so they stay inside whole-stage
codegen; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six value fields of a price bar, in storage order.
BAR_FIELDS = ("open", "high", "low", "close", "adj_close", "volume")


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; Spark otherwise sorts NaN above every number."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def div(a: Column, b: Column) -> Column:
    """Division that yields null for a zero divisor instead of failing under ANSI mode."""
    return F.try_divide(a, b)


def clean_ticker(c: Column | str) -> Column:
    """Ticker with surrounding white space removed; case is kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trim(c)


def normalized_ticker(c: Column | str) -> Column:
    """Ticker trimmed and upper-cased, as venues send mixed spellings."""
    return F.upper(clean_ticker(c))


def round_half_even(c: Column | str, digits: int = 4) -> Column:
    """Round a double to ``digits`` decimals with ties to even, like ``numpy.round``.

    ``rint`` rounds half to even on the scaled binary value, which is what the
    dashboard tables have always shown; nulls stay null.
    """
    c = F.col(c) if isinstance(c, str) else c
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def format_day(c: Column | str) -> Column:
    """Date as ``yyyy-MM-dd`` text."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, "yyyy-MM-dd")


def year_start(year: Column | str) -> Column:
    """1 January of a year number."""
    year = F.col(year) if isinstance(year, str) else year
    return F.make_date(year, F.lit(1), F.lit(1))

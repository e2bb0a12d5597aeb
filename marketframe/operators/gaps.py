"""Calendars and gap filling.

Gap filling never joins series to a global calendar. Each series is sorted
once by date (one shuffle on its key), its columns are forward-filled with a
running ``last(ignorenulls)``, and every row is then expanded with
``sequence`` up to the day before the next row (or to the end date). Work and
output both grow with the filled history only, and a series never waits on
another series' calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions import BAR_FIELDS


def as_date(value) -> Column:
    """A date literal from a ``datetime.date``, an ISO string, or a Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def date_spine(df: DataFrame, date_col: str, end) -> DataFrame:
    """One row per calendar day from the least ``date_col`` of ``df`` to ``end``, both included.

    No rows when ``df`` is empty or its first date is after ``end``.
    """
    bounds = df.agg(F.min(date_col).alias("start")).withColumn("end", as_date(end))
    return bounds.where(F.col("start") <= F.col("end")).select(
        F.explode(F.sequence("start", "end")).alias("date")
    )


def fill_calendar(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    value_cols: list[str],
    end,
    step: str = "1 day",
    flag_col: str | None = "is_filled",
) -> DataFrame:
    """Expand each series to every step from its first row to ``end``, carrying values forward.

    Each value column takes, on its own, the latest non-null value at or
    before the step. ``flag_col`` marks steps without an input row. Rows
    after ``end`` are ignored. Input rows must be unique per ``keys`` and
    ``time_col``.
    """
    end_col = as_date(end) if step.endswith("day") else end
    w = Window.partitionBy(*keys).orderBy(time_col)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    interval = F.expr(f"INTERVAL {step}")
    rows = df.where(F.col(time_col) <= end_col).select(
        *keys,
        time_col,
        *[F.last(c, ignorenulls=True).over(running).alias(c) for c in value_cols],
        F.lead(time_col).over(w).alias("_next"),
    )
    stop = F.coalesce(F.col("_next") - interval, end_col)
    expanded = rows.select(
        *keys,
        F.col(time_col).alias("_src"),
        F.explode(F.sequence(F.col(time_col), stop, interval)).alias(time_col),
        *value_cols,
    )
    out = [*keys, time_col, *value_cols]
    if flag_col:
        expanded = expanded.withColumn(flag_col, F.col(time_col) != F.col("_src"))
        out.append(flag_col)
    return expanded.select(*out)


def daily_history(clean_bars: DataFrame, as_of, key: str = "symbol") -> DataFrame:
    """Gap-free daily history from each symbol's first clean bar to ``as_of``.

    Weekends and holidays are filled for every asset class; ``is_filled``
    marks days without a clean bar. Filling the output again changes nothing.
    """
    return fill_calendar(clean_bars, [key], "date", list(BAR_FIELDS), as_of)


def filled_on(clean_bars: DataFrame, day, key: str = "symbol") -> DataFrame:
    """The daily-history row of every symbol on ``day``, without building the history.

    Each value column is the latest non-null value on or before ``day`` and
    ``is_filled`` tells whether the symbol has a bar on ``day`` itself. One
    aggregate per symbol (partial, so combined before the shuffle) replaces
    the window and calendar expansion that the full history needs.
    """
    end = as_date(day)
    rows = clean_bars.where(F.col("date") <= end)
    latest = [
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("date"))).alias(c) for c in BAR_FIELDS
    ]
    per_symbol = rows.groupBy(key).agg(F.max("date").alias("_last"), *latest)
    return per_symbol.select(
        key, end.alias("date"), *BAR_FIELDS, (F.col("_last") != end).alias("is_filled")
    )


def _weekend_days_before(day: Column) -> Column:
    """Saturdays and Sundays strictly before ``day``, counted from Monday 1970-01-05."""
    n = F.datediff(day, F.lit(dt.date(1970, 1, 5)))
    return F.floor(n / 7) * 2 + F.greatest(F.pmod(n, F.lit(7)) - 5, F.lit(0))


def is_weekend(day: Column) -> Column:
    return F.dayofweek(day).isin(1, 7)


def missing_days_report(clean_bars: DataFrame, as_of, key: str = "symbol") -> DataFrame:
    """Per symbol, days between its first clean bar and ``as_of`` that had to be filled.

    Computed with calendar arithmetic from one aggregate per symbol, without
    materializing the calendar.
    """
    end = as_date(as_of)
    per_symbol = (
        clean_bars.where(F.col("date") <= end)
        .groupBy(key)
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_distinct("date").alias("bar_days"),
            F.count_distinct(F.when(is_weekend(F.col("date")), F.col("date"))).alias("_bar_weekend"),
        )
    )
    calendar_days = F.datediff(end, F.col("first_date")) + 1
    weekend_days = _weekend_days_before(F.date_add(end, 1)) - _weekend_days_before(F.col("first_date"))
    return per_symbol.select(
        key,
        "first_date",
        "last_date",
        calendar_days.cast("int").alias("calendar_days"),
        F.col("bar_days").cast("int").alias("bar_days"),
        (calendar_days - weekend_days - (F.col("bar_days") - F.col("_bar_weekend"))).cast("int").alias(
            "missing_weekdays"
        ),
        (weekend_days - F.col("_bar_weekend")).cast("int").alias("missing_weekend_days"),
        F.datediff(end, F.col("last_date")).cast("int").alias("stale_days"),
    )

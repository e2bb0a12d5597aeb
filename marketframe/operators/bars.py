"""Price bars: validating vendor deliveries and building bars from trades.

Vendor deliveries and trades both arrive dirty: repeated copies, corrections,
bad ticks and late arrivals. The functions here reduce them to one bar per
``(symbol, date)``, always with partial (map-side) aggregation so that a hot
symbol or a day with many corrections never lands in one task as raw rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions import BAR_FIELDS, clean_ticker, nan_to_null, normalized_ticker

PRICE_FIELDS = ("open", "high", "low", "close", "adj_close")
CLEAN_BAR_COLUMNS = ("symbol", "date", *BAR_FIELDS, "loaded_at")
TRADE_BAR_COLUMNS = ("symbol", "date", *BAR_FIELDS, "trade_count")


# ---------------------------------------------------------------- vendor bars


def normalize_deliveries(raw: DataFrame) -> DataFrame:
    """Vendor rows with NaN as null, the ticker trimmed and ``bar_date`` renamed to ``date``."""
    return raw.select(
        clean_ticker("symbol").alias("symbol"),
        F.col("bar_date").alias("date"),
        *[nan_to_null(c).alias(c) for c in BAR_FIELDS],
        "loaded_at",
    )


def rejection_reason(df: DataFrame) -> Column:
    """Why a priced delivery cannot be used, or null when it is valid.

    A present price that is zero or negative, or a high below the low, is a
    vendor error; missing prices alone are not.
    """
    non_positive = reduce(lambda a, b: a | b, [F.coalesce(F.col(c) <= 0, F.lit(False)) for c in PRICE_FIELDS])
    inverted = F.coalesce(F.col("high") < F.col("low"), F.lit(False))
    return F.when(non_positive, F.lit("non_positive_price")).when(inverted, F.lit("high_below_low"))


def is_priced(df: DataFrame) -> Column:
    return F.col("adj_close").isNotNull()


def latest_delivery(rows: DataFrame, key=("symbol", "date")) -> DataFrame:
    """One row per key: the greatest ``loaded_at``, ties broken by the greater close (null lowest).

    The remaining fields only break ties between different rows with equal
    time and close, which makes the choice deterministic. ``max_by`` over a
    struct is a partial aggregate, so repeated copies and corrections are
    combined before the shuffle.
    """
    key = list(key)
    values = [c for c in rows.columns if c not in key]
    order = F.struct("loaded_at", "close", "adj_close", "open", "high", "low", "volume")
    picked = rows.groupBy(*key).agg(F.max_by(F.struct(*values), order).alias("_w"))
    return picked.select(*key, *[F.col(f"_w.{c}").alias(c) for c in values])


def clean_daily_bars(raw: DataFrame) -> DataFrame:
    """Clean bars: the latest valid priced delivery per symbol and day.

    Unpriced rows (no adjusted close) are dropped and invalid rows are left
    out, so a later bad delivery never replaces an earlier good one.
    """
    rows = normalize_deliveries(raw)
    valid = rows.where(is_priced(rows) & rejection_reason(rows).isNull())
    return latest_delivery(valid).select(*CLEAN_BAR_COLUMNS)


def quarantined_deliveries(raw: DataFrame) -> DataFrame:
    """Every priced delivery that fails validation, repeats included, with its reason."""
    rows = normalize_deliveries(raw)
    return rows.where(is_priced(rows)).withColumn("reason", rejection_reason(rows)).where(
        F.col("reason").isNotNull()
    )


def bar_corrections(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Symbol-days delivered more than once with differing values.

    ``clean`` is the output of :func:`clean_daily_bars`, joined back to report
    which close was kept. Deliveries are distinct rows; a day whose copies are
    all equal in the six values is not a correction.
    """
    rows = normalize_deliveries(raw).distinct()
    values = F.struct(*BAR_FIELDS)
    per_day = rows.groupBy("symbol", "date").agg(
        F.count("*").alias("deliveries"),
        F.count_distinct(values).alias("_variants"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min_by("close", F.struct(F.col("loaded_at"), -F.coalesce(F.col("close"), F.lit(float("-inf"))))).alias(
            "first_close"
        ),
    )
    corrected = per_day.where(F.col("_variants") > 1).drop("_variants")
    kept = clean.select("symbol", "date", F.col("close").alias("kept_close"))
    return corrected.join(kept, ["symbol", "date"], "left").select(
        "symbol",
        "date",
        "deliveries",
        "first_loaded_at",
        "last_loaded_at",
        "first_close",
        "kept_close",
    )


def point_in_time_closes(raw: DataFrame, as_of: Column) -> DataFrame:
    """Per symbol and day up to ``as_of``, the latest close known that evening, and its final value.

    A valid delivery is known from its bar's day or the day it was loaded, whichever is
    later, until the next delivery of that bar. Once a newer bar has a close that is never
    withdrawn, older bars no longer matter, so each delivery is spread over the few days
    on which its bar can be the latest one, not over the rest of the history. A day without
    any known close has no row; a correction that withdraws the close brings back the bar before.
    """
    rows = normalize_deliveries(raw)
    valid = rows.where(is_priced(rows) & rejection_reason(rows).isNull())
    known = F.greatest("date", F.to_date("loaded_at"))
    versions = latest_delivery(valid.withColumn("known", known), ["symbol", "date", "known"])
    # One shuffle by symbol serves every window and the last aggregate.
    versions = versions.select("symbol", "date", "known", "close").repartition("symbol")
    bar = Window.partitionBy("symbol", "date")
    versions = versions.select(
        "*",
        F.lead("known").over(bar.orderBy("known")).alias("replaced"),
        F.max_by(F.struct("close"), "known").over(bar)["close"].alias("final_close"),
        F.max(F.when(F.col("close").isNull(), F.col("known"))).over(bar).alias("withdrawn"),
    )
    lasting = F.col("close").isNotNull() & (F.col("withdrawn").isNull() | (F.col("known") > F.col("withdrawn")))
    newer = Window.partitionBy("symbol").orderBy(F.unix_date("date").desc()).rangeBetween(Window.unboundedPreceding, -1)
    versions = versions.withColumn("outdated", F.min(F.when(lasting, F.col("known"))).over(newer))
    until = F.least(F.date_sub("replaced", 1), F.date_sub("outdated", 1), as_of)
    days = versions.where(F.col("close").isNotNull() & (F.col("known") <= until)).select(
        "symbol", F.explode(F.sequence("known", until)).alias("day"), "date", "close", "final_close"
    )
    latest = days.groupBy("symbol", "day").agg(F.max_by(F.struct("date", "close", "final_close"), "date").alias("_b"))
    return latest.select(
        "symbol",
        F.col("day").alias("date"),
        F.col("_b.date").alias("bar_date"),
        F.col("_b.close").alias("known_close"),
        F.col("_b.final_close").alias("final_close"),
    )


# ---------------------------------------------------------------- trade feed


def late_cutoff(ts: Column) -> Column:
    """Latest arrival time that still counts: 00:00 two days after the trade's calendar day."""
    return F.to_timestamp_ntz(F.date_add(F.to_date(ts), 2))


def normalize_trades(raw: DataFrame) -> DataFrame:
    return raw.withColumn("symbol", normalized_ticker("symbol"))


def unique_trades(trades: DataFrame) -> DataFrame:
    """One row per ``trade_id``: the first copy by arrival, then exchange time."""
    cols = [c for c in trades.columns if c != "trade_id"]
    picked = trades.groupBy("trade_id").agg(
        F.min_by(F.struct(*cols), F.struct("received_at", "ts")).alias("_t")
    )
    return picked.select("trade_id", *[F.col(f"_t.{c}").alias(c) for c in cols])


def is_valid_trade() -> Column:
    return F.col("price").isNotNull() & (F.col("price") > 0) & (F.col("qty") > 0)


def valid_trades(raw: DataFrame) -> DataFrame:
    """Trades that can enter bars: normalized ticker, one row per id, positive price and quantity."""
    return unique_trades(normalize_trades(raw).select("trade_id", "symbol", "ts", "price", "qty", "received_at")).where(
        is_valid_trade()
    )


def _bar_aggregates(vwap: bool = False) -> list[Column]:
    order = F.struct("ts", "trade_id")
    aggs = [
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("qty").alias("volume"),
        F.count("*").alias("trade_count"),
    ]
    if vwap:
        aggs.append(F.sum(F.col("price") * F.col("qty")).alias("_pq"))
    return aggs


def trades_to_daily_bars(trades: DataFrame) -> DataFrame:
    """Daily bars per symbol from valid trades (see :func:`valid_trades`).

    Open and close are the first and last trade by ``(ts, trade_id)``. All
    aggregates are partial, so a coin holding a large share of the feed is
    combined map-side before the shuffle on ``(symbol, date)``.
    """
    bars = trades.groupBy("symbol", F.to_date("ts").alias("date")).agg(*_bar_aggregates())
    return bars.withColumn("adj_close", F.col("close")).select(*TRADE_BAR_COLUMNS)


def trades_to_interval_bars(trades: DataFrame, minutes: int = 5) -> DataFrame:
    """Bars over aligned ``minutes``-long windows of exchange time, with volume-weighted price.

    Windows are tumbling and aligned to multiples of ``minutes`` since
    midnight; an interval without trades produces no row.
    """
    window = F.window("ts", f"{minutes} minutes")
    bars = trades.groupBy("symbol", window.alias("w")).agg(*_bar_aggregates(vwap=True))
    return bars.select(
        "symbol",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        (F.col("_pq") / F.col("volume")).alias("vwap"),
        "trade_count",
    )


def late_trade_summary(late: DataFrame) -> DataFrame:
    """Per symbol and trade day: how many trades arrived too late, and how late.

    ``late`` holds trade rows set aside for arriving after their cutoff
    (see :func:`late_cutoff`), copies included; each trade id counts once,
    by its first copy. Lateness is measured in hours past the cutoff. The
    aggregates are partial, so a symbol-day with many late trades is combined
    before the shuffle.
    """
    trades = unique_trades(late.select("trade_id", "symbol", "ts", "received_at"))
    hours = F.timestamp_diff("MICROSECOND", late_cutoff(F.col("ts")), F.col("received_at")) / 3.6e9
    return trades.groupBy("symbol", F.to_date("ts").alias("date")).agg(
        F.count("*").alias("late_trades"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.avg(hours).alias("mean_hours_late"),
        F.max(hours).alias("max_hours_late"),
    )


def trade_rejections(raw: DataFrame) -> DataFrame:
    """Trades set aside for the feed operators, each with the first reason that applies.

    Reasons in order: missing_price, bad_price, zero_qty, missing_side, late.
    Trades rejected only as missing_side or late still enter daily bars.
    """
    t = unique_trades(normalize_trades(raw))
    reason = (
        F.when(F.col("price").isNull(), "missing_price")
        .when(F.col("price") <= 0, "bad_price")
        .when(F.col("qty") <= 0, "zero_qty")
        .when(F.col("side").isNull(), "missing_side")
        .when(F.col("received_at") > late_cutoff(F.col("ts")), "late")
    )
    return (
        t.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("trade_id", "symbol", "ts", "price", "qty", "received_at", "reason")
    )

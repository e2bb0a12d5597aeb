"""Jobs over the raw trade feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import bars as bar_ops
from marketframe.operators.joins import asof_join
from marketframe.operators.trade_sizes import daily_trade_sizes, trade_sizes
from marketframe.plans.common import clean_bars, out_path
from marketframe.sources import landing, sinks


def trades_to_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars per coin from all valid trades, written keyed by symbol and date."""
    bars = bar_ops.trades_to_daily_bars(bar_ops.valid_trades(landing.trades(spark, data_dir)))
    return sinks.write_partitioned_by_year(
        bars, out_path(spark, data_dir, "trade_bars"), sort_within=["symbol", "date"]
    )


def trades_to_interval_bars(spark: SparkSession, data_dir: str, minutes: int = 5) -> DataFrame:
    """Five-minute bars per coin with volume-weighted price."""
    return bar_ops.trades_to_interval_bars(bar_ops.valid_trades(landing.trades(spark, data_dir)), minutes)


def trade_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades set aside with the reason, written to a side table (a rerun overwrites it)."""
    rejected = bar_ops.trade_rejections(landing.trades(spark, data_dir))
    return sinks.write_table(rejected, out_path(spark, data_dir, "trade_quarantine"))


def trades_with_last_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid trade with its coin's last daily close before the trade's day, and the change since in percent.

    A close becomes known at the end of its day, so no trade sees the bar of its own day.
    """
    raw = landing.trades(spark, data_dir)
    trades = bar_ops.valid_trades(raw).select("trade_id", "symbol", "ts", "price")
    closes = clean_bars(spark, data_dir).where("close is not null").select(
        "symbol",
        F.date_add("date", 1).cast("timestamp_ntz").alias("known_at"),
        F.col("date").alias("close_date"),
        F.col("close").alias("last_close"),
    )
    last = raw.select(F.max("ts")).scalar()
    joined = asof_join(trades, closes, ["symbol"], "ts", "known_at", ["close_date", "last_close"], last)
    return joined.withColumn("change_pct", 100 * (F.col("price") / F.col("last_close") - 1))


def trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and large trade sizes per coin and month, answered from stored daily summaries."""
    daily = daily_trade_sizes(bar_ops.valid_trades(landing.trades(spark, data_dir)))
    stored = sinks.write_partitioned_by_year(daily, out_path(spark, data_dir, "trade_sizes"))
    return trade_sizes(stored, F.trunc("date", "month").alias("month"))

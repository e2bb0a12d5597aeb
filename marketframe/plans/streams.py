"""Streaming jobs over the landing folder: trade bars, vendor bar upserts and silent instruments.

All run with an available-now trigger: they process every landed file not
yet committed in their checkpoint, then stop. Scheduled repeatedly they keep
the bar tables current.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import bars as bar_ops
from marketframe.plans.common import out_path, resolve_as_of
from marketframe.sources.landing import landing_path
from marketframe.streaming import bar_upserts, silent_instruments, trade_bars


def landing_stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern to stream one landed table from.

    A table landed as a folder of files streams that folder; a table landed
    as a single file streams the landing folder filtered to that file name.
    """
    path = landing_path(data_dir, name)
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(location).isDirectory():
        return path, "*.parquet"
    return data_dir, posixpath.basename(path)


def stream_trade_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars per coin kept current from the streamed trade feed; late trades set aside."""
    source, pattern = landing_stream_source(spark, data_dir, "trades")
    return trade_bars.run_trade_bars(spark, source, out_path(spark, data_dir, "stream_trade_bars"), pattern)


def stream_bar_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bars table kept current from streamed vendor deliveries."""
    source, pattern = landing_stream_source(spark, data_dir, "daily_bars")
    return bar_upserts.run_bar_upserts(spark, source, out_path(spark, data_dir, "stream_bars"), pattern)


def stream_trade_bars_late_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and trade day, the trades the trade-bar stream set aside as late, and how late.

    Runs a stream of its own, with its own checkpoint and tables, so that it can
    run while ``stream_trade_bars`` does. Files already committed there are not
    read again. A trade that also came on time is in its bar and does not count. A
    feed without late trades gives no rows.
    """
    source, pattern = landing_stream_source(spark, data_dir, "trades")
    tables = out_path(spark, data_dir, "stream_late_trades")
    trade_bars.run_trade_bars(spark, source, tables, pattern)
    return bar_ops.late_trade_summary(trade_bars.missed_trades(spark, tables))


def stream_silent_instruments(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """One alert per instrument that got no newer bar for five days, raised up to the end of ``as_of``.

    Without it the dashboard silently repeats the instrument's last values.
    """
    source, pattern = landing_stream_source(spark, data_dir, "daily_bars")
    tables = out_path(spark, data_dir, "stream_silent_instruments")
    alerts = silent_instruments.run_silence_watch(spark, source, tables, pattern)
    return alerts.where(F.to_date("alert_at") <= resolve_as_of(spark, data_dir, as_of))

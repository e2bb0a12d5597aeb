"""Stream the trade feed into daily bars, setting late trades aside.

A trade is late when it arrives after 00:00 two days past its calendar day.
Late trades go to a side table and never touch a bar. Accepted trades are
stored partitioned by trade date (and batch id, so a replayed batch
overwrites its own files), and every batch notes the days it touched. Once all
waiting files are stored, the bars of the days touched since they were last built
are recomputed from all stored trades of those days, with repeated trade ids
counted once. However many batches hold trades of a day, its trades are thus read once
in a run. Bars carry the last batch they hold, so a run that
stops early leaves its days to the next one; and because bars are
recomputed rather than incremented, the result does not depend on how the feed
was cut into batches or on replays.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import bars as bar_ops
from marketframe.sources import schemas, sinks


#: Tasks that share the rows of one partition when a batch is written.
WRITERS = 4


def _overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], spread: str = "symbol") -> None:
    """Replace the partitions ``df`` touches, with at most ``WRITERS`` files per partition and batch.

    Rows are clustered on the partition columns and a hash of ``spread``, so a
    batch in any order writes few files, and one that holds a single day is still
    written by several tasks.
    """
    (
        df.repartition(*partition_by, F.pmod(F.hash(spread), F.lit(WRITERS)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def store_trade_batch(batch: DataFrame, batch_id: int, tables: str) -> None:
    """Divert late trades, store accepted ones and note the days they touch."""
    trades = bar_ops.normalize_trades(batch).persist()
    try:
        late = F.col("received_at") > bar_ops.late_cutoff(F.col("ts"))
        _overwrite_partitions(
            trades.where(late).withColumn("batch_id", F.lit(batch_id)),
            posixpath.join(tables, "late_trades"),
            ["batch_id"],
        )
        accepted = trades.where(~late & bar_ops.is_valid_trade()).select(
            "trade_id", "symbol", "ts", "price", "qty", "received_at"
        )
        accepted = accepted.withColumns({"date": F.to_date("ts"), "batch_id": F.lit(batch_id)})
        _overwrite_partitions(accepted, posixpath.join(tables, "accepted_trades"), ["date", "batch_id"])
        touched = accepted.select("date", "batch_id").distinct()
        _overwrite_partitions(touched, posixpath.join(tables, "touched_days"), ["batch_id"], spread="date")
    finally:
        trades.unpersist()


def rebuild_bars(spark: SparkSession, tables: str) -> None:
    """Recompute the bars of every day that has stored trades of a later batch than its bars."""
    touched, bars = posixpath.join(tables, "touched_days"), posixpath.join(tables, "bars")
    if not sinks.table_exists(spark, touched):
        return
    due = spark.read.parquet(touched).groupBy("date").agg(F.max("batch_id").cast("long").alias("last_batch"))
    if sinks.table_exists(spark, bars):
        built = spark.read.schema("last_batch long, day date").parquet(bars)
        built = built.groupBy(F.col("day").alias("date")).agg(F.max("last_batch").alias("built"))
        due = due.join(built, "date", "left").where("built is null or built < last_batch").drop("built")
    due = sinks.write_table(due, posixpath.join(tables, "due_days"))
    if due.isEmpty():
        return
    trades = spark.read.parquet(posixpath.join(tables, "accepted_trades")).join(due, "date", "left_semi").drop("date", "batch_id")
    rebuilt = bar_ops.trades_to_daily_bars(bar_ops.unique_trades(trades)).join(due, "date")
    _overwrite_partitions(rebuilt.withColumn("day", F.col("date")), bars, ["day"])


def run_trade_bars(
    spark: SparkSession,
    source_dir: str,
    tables: str,
    pattern: str = "*.parquet",
    files_per_batch: int = 16,
) -> DataFrame:
    """Process every trade file in ``source_dir`` not yet seen and return the daily bars table."""
    stream = (
        spark.readStream.schema(schemas.TRADES)
        .option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: store_trade_batch(df, bid, tables))
        .option("checkpointLocation", posixpath.join(tables, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    rebuild_bars(spark, tables)
    bars = posixpath.join(tables, "bars")
    if not sinks.table_exists(spark, bars):
        return bar_ops.trades_to_daily_bars(spark.createDataFrame([], schemas.TRADES)).select(*bar_ops.TRADE_BAR_COLUMNS)
    return spark.read.parquet(bars).select(*bar_ops.TRADE_BAR_COLUMNS)


def late_trades(spark: SparkSession, tables: str) -> DataFrame:
    """The side output of trades that arrived too late to change a bar."""
    return spark.read.schema(schemas.TRADES).parquet(posixpath.join(tables, "late_trades"))


def missed_trades(spark: SparkSession, tables: str) -> DataFrame:
    """Late trades that no bar holds: those without a copy that came on time, in any batch."""
    accepted = spark.read.schema("trade_id long").parquet(posixpath.join(tables, "accepted_trades"))
    return late_trades(spark, tables).join(accepted.select("trade_id"), "trade_id", "left_anti")

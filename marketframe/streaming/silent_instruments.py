"""Watch the vendor deliveries as a stream for instruments that stop getting newer bars.

The stream keeps one row per instrument: its newest bar date, when that date first came,
and whether an alert was raised since. Time is the load time of the deliveries, so a
batch only raises alerts that the deliveries seen so far prove, and the alerts do not depend
on how the stream is cut. The state alternates between two folders: a batch reads the
one of the batch before and overwrites the other, and its alerts have a folder of their own. A
batch repeated after a failure thus gives the same alerts again in the same place.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.functions import clean_ticker, nan_to_null
from marketframe.sources import schemas, sinks

STATE = "symbol string, loaded_at timestamp_ntz, bar_date date, alerted boolean, clock timestamp_ntz"
ALERTS = "symbol string, silent_since timestamp_ntz, last_date date, alert_at timestamp_ntz"


def newest_bars(batch: DataFrame, state: DataFrame, patience_days: int) -> DataFrame:
    """Every moment at which an instrument's newest bar date rose, with ``silent`` where it then stood still.

    Rows without an adjusted close do not count as bars, but move the clock. A row that arrives
    out of order counts from the load time that the stream had already reached.
    """
    before = state.select(F.max("clock")).scalar()
    clock = F.greatest(before, batch.select(F.max("loaded_at")).scalar())
    bars = batch.where(nan_to_null("adj_close").isNotNull()).select(
        clean_ticker("symbol").alias("symbol"),
        F.greatest("loaded_at", before).alias("loaded_at"),
        "bar_date",
        F.lit(False).alias("alerted"),
    )
    moments = (
        bars.unionByName(state.drop("clock"))
        .groupBy("symbol", "loaded_at")
        .agg(F.max("bar_date").alias("bar_date"), F.max("alerted").alias("alerted"))
    )
    series = Window.partitionBy("symbol").orderBy("loaded_at")
    earlier = F.max("bar_date").over(series.rowsBetween(Window.unboundedPreceding, -1))
    rises = moments.withColumn("earlier", earlier).where("earlier is null or bar_date > earlier").drop("earlier")
    alert_at = F.col("loaded_at") + F.make_dt_interval(F.lit(patience_days))
    return rises.select(
        "*",
        clock.alias("clock"),
        alert_at.alias("alert_at"),
        F.lead("loaded_at").over(series).alias("next_rise"),
    ).withColumn("silent", F.coalesce("next_rise", "clock") > F.col("alert_at"))


def watch_batch(batch: DataFrame, batch_id: int, tables: str, patience_days: int) -> None:
    """Store the alerts that this batch proves, and the state for the next one."""
    spark = batch.sparkSession
    slots = [posixpath.join(tables, f"state_{i}") for i in range(2)]
    state = spark.read.schema(STATE).parquet(slots[(batch_id - 1) % 2]) if batch_id else spark.createDataFrame([], STATE)
    found = newest_bars(batch, state, patience_days).persist()
    try:
        alerts = found.where("silent and not alerted").select(
            "symbol", F.col("loaded_at").alias("silent_since"), F.col("bar_date").alias("last_date"), "alert_at"
        )
        alerts.write.mode("overwrite").parquet(posixpath.join(tables, "alerts", f"batch_id={batch_id}"))
        latest = found.where("next_rise is null").withColumn("alerted", F.col("alerted") | F.col("silent"))
        latest.select("symbol", "loaded_at", "bar_date", "alerted", "clock").write.mode("overwrite").parquet(
            slots[batch_id % 2]
        )
    finally:
        found.unpersist()


def run_silence_watch(
    spark: SparkSession,
    source_dir: str,
    tables: str,
    pattern: str = "*.parquet",
    files_per_batch: int = 16,
    patience_days: int = 5,
) -> DataFrame:
    """Process every delivery file in ``source_dir`` not yet seen and return all alerts so far."""
    stream = (
        spark.readStream.schema(schemas.DAILY_BARS)
        .option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: watch_batch(df, bid, tables, patience_days))
        .option("checkpointLocation", posixpath.join(tables, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    alerts = posixpath.join(tables, "alerts")
    if not sinks.table_exists(spark, alerts):
        return spark.createDataFrame([], ALERTS)
    return spark.read.schema(ALERTS).parquet(alerts).drop("batch_id")

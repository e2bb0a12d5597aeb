"""Stream vendor daily-bar deliveries into the bars table.

Each micro-batch is validated and merged with the stored bars by the same
rule as the batch ingest: per symbol and day the valid delivery with the
greatest ``loaded_at`` wins (ties: greater close). That rule is idempotent
and independent of arrival order, so the table after the whole input equals
the batch result however the stream is cut, and a batch replayed after a
failure (between the sink write and the checkpoint commit) changes nothing.
Invalid rows go to a quarantine table partitioned by batch id, which a
replay overwrites instead of duplicating.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import bars as bar_ops
from marketframe.sources import schemas, sinks


def _merge(rows: DataFrame) -> DataFrame:
    return bar_ops.latest_delivery(rows.drop("year")).withColumn("year", F.year("date"))


def merge_delivery_batch(batch: DataFrame, batch_id: int, tables: str) -> None:
    """Quarantine the batch's invalid rows and upsert its valid ones into ``tables``/bars."""
    quarantine = bar_ops.quarantined_deliveries(batch).withColumn("batch_id", F.lit(batch_id))
    (
        quarantine.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(posixpath.join(tables, "quarantine"))
    )
    incoming = bar_ops.clean_daily_bars(batch).withColumn("year", F.year("date"))
    sinks.upsert_table(incoming, posixpath.join(tables, "bars"), _merge, partition_by=["year"])


def run_bar_upserts(
    spark: SparkSession,
    source_dir: str,
    tables: str,
    pattern: str = "*.parquet",
    files_per_batch: int = 16,
) -> DataFrame:
    """Process every delivery file in ``source_dir`` not yet seen and return the bars table.

    Progress is checkpointed under ``tables``; a restart resumes after the
    last committed batch.
    """
    stream = (
        spark.readStream.schema(schemas.DAILY_BARS)
        .option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: merge_delivery_batch(df, bid, tables))
        .option("checkpointLocation", posixpath.join(tables, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    bars = spark.read.parquet(posixpath.join(tables, "bars"))
    return _merge(bars).select(*bar_ops.CLEAN_BAR_COLUMNS)

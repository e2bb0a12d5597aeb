"""Table sinks: where result tables live and how they are written.

Result tables go under one root folder per landing folder. The root is the
session setting ``spark.marketframe.tables.dir`` when present, else a
``marketframe`` folder in ``spark.sql.warehouse.dir``; on a cluster both name
shared storage. Writes overwrite, so a rerun replaces a table instead of
appending to it.
"""

from __future__ import annotations

import hashlib
import os
import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES_DIR_CONF = "spark.marketframe.tables.dir"
#: Tasks, and so files, that share the rows of one partition when a table is written.
WRITERS = 4


def tables_root(spark: SparkSession) -> str:
    root = spark.conf.get(TABLES_DIR_CONF, None)
    if not root:
        root = posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "marketframe")
    return root


def tables_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder for the result tables derived from one landing folder.

    The name joins the landing folder's base name with a short digest of its
    full path, so two landing folders never share result tables.
    """
    full = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    tag = hashlib.sha1(full.encode()).hexdigest()[:10]
    base = posixpath.basename(full.rstrip("/")) or "data"
    return posixpath.join(tables_root(spark), f"{base}-{tag}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one under the tables root only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or posixpath.join(tables_root(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a readable table. Only a missing or still empty folder counts as none; other errors are raised."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    sort_within: list[str] | None = None,
) -> DataFrame:
    """Overwrite a Parquet table and return it read back.

    Reading the written files back cuts the lineage, so later steps of a job
    reuse the stored rows instead of recomputing them. ``sort_within`` orders
    rows inside each file, which keeps min/max statistics tight for pushed-down
    filters on the key columns.
    """
    spark = df.sparkSession
    columns = df.columns
    out = df
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path).select(*columns)


def write_partitioned_by_year(df: DataFrame, path: str, date_col: str = "date", sort_within=None) -> DataFrame:
    """Write with a ``year`` partition column derived from ``date_col``; return the rows without it."""
    columns = df.columns
    rows = df.withColumn("year", F.year(date_col))
    # Clustered rows give few files a year, however many tasks made them.
    rows = rows.repartition("year", F.pmod(F.hash("symbol" if "symbol" in columns else date_col), F.lit(WRITERS)))
    stored = write_table(
        rows, path, partition_by=["year"], sort_within=sort_within
    )
    return stored.select(*columns)


def upsert_table(
    incoming: DataFrame,
    path: str,
    merge,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Merge ``incoming`` rows into the table at ``path`` and return the merged table.

    ``merge(rows)`` reduces any mix of rows to one winner per key; it must be
    idempotent and independent of arrival order. New rows are only ever added, and
    the winner is picked on reading, so a job that stops at any point loses nothing
    that was stored before. Rows that the touched partitions already hold are not
    added again, which makes a rerun or a replayed batch a no-op.
    """
    spark = incoming.sparkSession
    columns = incoming.columns
    new = merge(incoming).select(*columns)
    if table_exists(spark, path):
        current = spark.read.parquet(path).select(*columns)
        if partition_by:
            current = current.join(new.select(*partition_by).distinct(), partition_by, "left_semi").select(*columns)
        new = new.subtract(current)
    if partition_by:
        new = new.repartition(*partition_by, F.pmod(F.hash(*columns), F.lit(WRITERS)))
    writer = new.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return merge(spark.read.schema(new.schema).parquet(path).select(*columns)).select(*columns)


def write_text_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one string column as text lines (for example JSON records), replacing the folder."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(path)

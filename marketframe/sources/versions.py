"""Tables that change together, kept as a list of versions.

A run writes its rows to a new folder and then adds one line to the list. Readers
follow the list, so they see all of a run or nothing of it, and a run that stops
half-way leaves a folder that nobody reads. Rows replace those with the same key in earlier
versions; rows that did not change are never written again. When the list grows
long, :meth:`compact` writes the tables as one version, from which reading starts.
One writer at a time may change the tables; two that finish at once are detected on reading.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketframe.sources.sinks import table_exists

VERSION_LIST = "version long, folder string, is_whole boolean, facts map<string, string>"
#: Versions after which a writer should compact.
MOST_VERSIONS = 32


class VersionedTables:
    """The tables under one folder, as the latest listed version shows them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.list_path = posixpath.join(path, "versions")
        self.refresh()

    def refresh(self) -> None:
        """Read the list again."""
        rows: list[Row] = []
        if table_exists(self.spark, self.list_path):
            rows = sorted(self.spark.read.schema(VERSION_LIST).parquet(self.list_path).collect(), key=lambda r: r.version)
        if len({r.version for r in rows}) < len(rows):
            raise RuntimeError(f"Two runs changed the tables in {self.path} at the same time")
        first = max((i for i, r in enumerate(rows) if r.is_whole), default=0)
        self.versions = rows[first:]

    @property
    def facts(self) -> dict[str, str]:
        """What the last run noted about the state it left."""
        return dict(self.versions[-1].facts) if self.versions else {}

    def read(self, name: str, schema: StructType, keys: list[str] | None = None) -> DataFrame:
        """One table. With ``keys``, the newest version's row of each key counts; without, every row."""
        stored = StructType([*schema.fields, StructField("_version", LongType())])
        folders = [posixpath.join(v.folder, name) for v in self.versions]
        if not folders:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(stored).parquet(*folders)
        if not keys or len(folders) == 1:
            return rows.drop("_version")
        values = [f.name for f in schema if f.name not in keys]
        newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "_version").alias("_newest"))
        return newest.select(*keys, *(F.col("_newest")[v].alias(v) for v in values)).select(*schema.names)

    def start(self) -> "NewVersion":
        return NewVersion(self)

    def compact(self, tables: dict[str, tuple[StructType, list[str] | None]]) -> None:
        """Write all ``tables`` (name to schema and keys) as one version with the same rows. Older folders stay, unread."""
        new = self.start()
        for name, (schema, keys) in tables.items():
            new.write(name, self.read(name, schema, keys), sort_within=keys)
        new.finish(self.facts, is_whole=True)


class NewVersion:
    """Rows of one run, unseen until :meth:`finish`. Every table must be written, if need be without rows."""

    def __init__(self, tables: VersionedTables):
        self.tables = tables
        self.number = tables.versions[-1].version + 1 if tables.versions else 1
        self.folder = posixpath.join(tables.path, f"{self.number:08d}-{uuid.uuid4().hex}")

    def write(self, name: str, rows: DataFrame, sort_within: list[str] | None = None) -> DataFrame:
        """Store a table's new rows and return them read back."""
        path, schema = posixpath.join(self.folder, name), rows.schema
        if sort_within:
            rows = rows.sortWithinPartitions(*sort_within)
        rows.withColumn("_version", F.lit(self.number).cast("long")).write.parquet(path)
        return self.tables.spark.read.schema(schema).parquet(path)

    def finish(self, facts: dict[str, str], is_whole: bool = False) -> None:
        """Make the new rows the tables' state, in one step."""
        line = [(self.number, self.folder, is_whole or self.number == 1, facts)]
        self.tables.spark.createDataFrame(line, VERSION_LIST).coalesce(1).write.mode("append").parquet(self.tables.list_path)
        self.tables.refresh()

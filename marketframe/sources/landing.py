"""Readers for the landing tables.

Every reader takes the folder that holds the landed tables and returns a
DataFrame with the declared schema. Filters and projections applied by the
callers are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketframe.sources import schemas


FORMAT_CONF = "spark.marketframe.landing.format"


def landing_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of one landed table inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.{fmt}")


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read files of any supported format with a declared schema.

    Parquet, ORC, CSV and JSON landings all come out with the same columns
    and types; CSV and JSON are read with headers and without inference.
    """
    reader = spark.read.schema(schema).options(**(options or {}))
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.format(fmt).load(path)


def landing_format(spark: SparkSession, name: str) -> str:
    """File format in which a table lands.

    The session setting ``spark.marketframe.landing.format.<table>`` names it, or
    ``spark.marketframe.landing.format`` for all tables; without either it is Parquet.
    """
    general = spark.conf.get(FORMAT_CONF, "parquet")
    return spark.conf.get(f"{FORMAT_CONF}.{name}", general)


def read_landing(spark: SparkSession, data_dir: str, name: str, fmt: str | None = None) -> DataFrame:
    """One of the tables in ``schemas.LANDING``, in the format ``fmt`` or else the session's."""
    fmt = fmt or landing_format(spark, name)
    return read_table(spark, landing_path(data_dir, name, fmt), schemas.LANDING[name], fmt)


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing(spark, data_dir, "daily_bars")


def trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing(spark, data_dir, "trades")


def macro_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing(spark, data_dir, "macro_bars")


def ticker_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing(spark, data_dir, "ticker_lists")


def chart_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing(spark, data_dir, "chart_requests")


def bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing(spark, data_dir, "bar_files")

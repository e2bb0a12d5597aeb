"""Shared building blocks of the jobs: landing reads and their first derived tables.

Every job takes the landing folder and optional parameters and builds its
plan from the landing tables, so each one can run on its own. ``as_of``
defaults to the last bar date landed in ``daily_bars``: the day the data
describes, not the wall clock, so reruns give the same answer.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import bars as bar_ops
from marketframe.operators import catalog as catalog_ops
from marketframe.operators import gaps
from marketframe.sources import landing, sinks


def out_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Location of one result table derived from ``data_dir``."""
    return posixpath.join(sinks.tables_dir(spark, data_dir), table)


def resolve_as_of(spark: SparkSession, data_dir: str, as_of=None) -> Column:
    """``as_of`` as a date column; by default the last landed bar date."""
    if as_of is not None:
        return gaps.as_date(as_of)
    raw = landing.daily_bars(spark, data_dir)
    return raw.select(F.max("bar_date")).scalar()


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return bar_ops.clean_daily_bars(landing.daily_bars(spark, data_dir))


def clean_bars_of(spark: SparkSession, data_dir: str, symbols: list[str]) -> DataFrame:
    """Clean bars of the listed instruments only, with the ticker test pushed into the scan.

    Landed tickers may carry surrounding spaces, so the exact test runs on the
    trimmed ticker; a raw ticker equal to a listed one once trimmed always
    contains it, and that weaker test goes to the Parquet reader as pushed
    string filters, so other instruments' rows are dropped in the scan.
    """
    raw = landing.daily_bars(spark, data_dir)
    mentions = reduce(lambda a, b: a | b, [F.col("symbol").contains(s) for s in symbols], F.lit(False))
    bars = bar_ops.clean_daily_bars(raw.where(mentions))
    return bars.where(F.col("symbol").isin(list(symbols)))


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_ops.instrument_catalog(landing.ticker_lists(spark, data_dir))


def history(spark: SparkSession, data_dir: str, as_of=None, symbols: DataFrame | None = None) -> DataFrame:
    """Daily history; with ``symbols`` (one column ``symbol``) only those series are filled.

    The symbol filter is applied to the clean bars before the fill, so the
    other series are never shuffled or expanded.
    """
    bars = clean_bars(spark, data_dir)
    if symbols is not None:
        bars = bars.join(symbols, "symbol", "left_semi")
    return gaps.daily_history(bars, resolve_as_of(spark, data_dir, as_of))


def class_symbols(catalog_df: DataFrame, asset_class: str) -> DataFrame:
    """Symbols of one asset class; the catalog holds one row per ticker of the universe."""
    return catalog_df.where(F.col("asset_class") == asset_class).select("symbol")


def crypto_history(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Daily history of the catalog's crypto symbols only."""
    return history(spark, data_dir, as_of, symbols=class_symbols(catalog(spark, data_dir), "crypto"))

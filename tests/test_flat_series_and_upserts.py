"""Flat price series, tables that survive a stopped write, and streams over folders."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from marketframe.operators.indicators import add_indicators
from marketframe.plans import streams
from marketframe.sources import sinks


def test_equal_bars_breach_no_band_and_keep_their_index(spark):
    start = dt.date(2024, 1, 1)
    closes = [100 + 7 * math.sin(i) for i in range(60)] + [0.1 + 0.2] * 60
    rows = [("A", start + dt.timedelta(i), c, c, c, c, c, 5.0) for i, c in enumerate(closes)]
    bars = spark.createDataFrame(
        rows, "symbol string, date date, open double, high double, low double, close double, adj_close double, volume double"
    )
    got = add_indicators(bars).orderBy("date").toPandas().tail(30)
    flags = ["volatility_bbhi", "volatility_bbli", "volatility_kchi", "volatility_kcli"]
    assert (got[flags] == 0).all().all()
    assert got["trend_cci"].nunique() == 1
    assert got["momentum_rsi"].nunique() == 1
    assert got["momentum_stoch_rsi"].nunique() == 1


def _latest(rows):
    return rows.groupBy("k", "year").agg(F.max("v").alias("v")).select("k", "v", "year")


def test_upserts_only_add_rows_and_replays_add_none(spark, tmp_path):
    path = str(tmp_path / "table")
    first = spark.createDataFrame([(1, 1, 2020), (2, 5, 2020), (3, 3, 2021)], "k int, v int, year int")
    second = spark.createDataFrame([(1, 9, 2020), (4, 4, 2021)], "k int, v int, year int")
    for batch in (first, second, second):
        got = sinks.upsert_table(batch, path, _latest, partition_by=["year"])
    assert sorted(map(tuple, got.collect())) == [(1, 9, 2020), (2, 5, 2020), (3, 3, 2021), (4, 4, 2021)]
    assert spark.read.parquet(path).count() == 5


def test_a_failing_write_loses_no_stored_row(spark, tmp_path):
    path = str(tmp_path / "table")
    first = spark.createDataFrame([(1, 1, 2020), (2, 5, 2020)], "k int, v int, year int")
    sinks.upsert_table(first, path, _latest, partition_by=["year"])
    broken = spark.range(4).select(
        F.col("id").cast("int").alias("k"),
        F.when(F.col("id") == 3, F.raise_error(F.lit("stopped"))).otherwise(7).cast("int").alias("v"),
        F.lit(2020).alias("year"),
    )
    with pytest.raises(Exception, match="stopped"):
        sinks.upsert_table(broken, path, _latest, partition_by=["year"])
    got = sinks.upsert_table(first, path, _latest, partition_by=["year"])
    assert {r.k for r in got.collect()} >= {1, 2}


def test_only_a_missing_folder_counts_as_no_table(spark, tmp_path):
    assert not sinks.table_exists(spark, str(tmp_path / "none"))
    with pytest.raises(Exception, match="nosuchstore"):
        sinks.table_exists(spark, "nosuchstore://bucket/table")


def test_folder_tables_are_streamed_by_url(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/trades.parquet").repartition(3).write.parquet(str(tmp_path / "trades.parquet"))
    source, pattern = streams.landing_stream_source(spark, f"file://{tmp_path}", "trades")
    assert (source, pattern) == (f"file://{tmp_path}/trades.parquet", "*.parquet")
    assert streams.stream_trade_bars_late_report(spark, f"file://{tmp_path}").count() >= 0

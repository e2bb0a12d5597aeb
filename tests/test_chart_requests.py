"""Chart requests and panels of a large universe: what is asked for is never broadcast, and any ticker text works."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketframe.functions import BAR_FIELDS
from marketframe.operators import reshape


def _history(spark):
    days = spark.sql("select explode(sequence(date'2019-12-30', date'2022-01-03', interval 1 day)) date")
    symbols = spark.createDataFrame([("AAA",), ("BBB",)], "symbol string")
    return days.crossJoin(symbols).withColumn("close", F.dayofyear("date").cast("double"))


def _requests(spark, n):
    return spark.range(n).selectExpr("id request_id", "array('AAA', 'none', 'AAA') symbols", "2020 first_year", "2022 last_year")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_takes_tickers_with_dots_and_backticks(spark):
    tickers = ["BRK.B", "100005.QS", "a`b"]
    cells = [F.lit(float(10 * i + k)).alias(reshape.panel_column(f, t)) for i, t in enumerate(tickers) for k, f in enumerate(BAR_FIELDS)]
    panel = spark.range(1).select(F.lit(dt.date(2024, 1, 2)).alias("date"), *cells)
    rows = {r.symbol: tuple(r[f] for f in BAR_FIELDS) for r in reshape.panel_to_bars(panel, tickers).collect()}
    assert rows == {t: tuple(10.0 * i + k for k in range(6)) for i, t in enumerate(tickers)}

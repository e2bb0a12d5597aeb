"""The stored year chunks hold exactly the daily history's closes, sorted, one year per chunk."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketframe.plans import daily
from marketframe.plans.common import history


def test_chunks_round_trip_on_landed_tables(spark, sf0001):
    chunks = daily.history_year_chunks(spark, sf0001)
    closes = history(spark, sf0001).select("symbol", "date", "close")
    back = chunks.select("symbol", "year", F.inline("chunk"))
    assert back.where(F.year("date") != F.col("year")).isEmpty()
    back = back.drop("year")
    assert back.exceptAll(closes).isEmpty() and closes.exceptAll(back).isEmpty()
    assert chunks.where(F.col("chunk") != F.sort_array("chunk")).isEmpty()
    assert chunks.groupBy("symbol", "year").count().where("count > 1").isEmpty()

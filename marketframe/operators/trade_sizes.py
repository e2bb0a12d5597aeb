"""Trade sizes (price times quantity) as mergeable daily summaries.

One summary per coin and day holds a quantile sketch, whose size stays bounded
however many trades a day has. Any range of days is answered by merging summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sketch accuracy: ranks are off by about 0.3 % of the trades at this size.
SKETCH_SIZE = 2000


def daily_trade_sizes(trades: DataFrame) -> DataFrame:
    """Summarise valid trades per ``symbol`` and ``date``: count, turnover and a sketch of the sizes."""
    size = F.col("price") * F.col("qty")
    return trades.groupBy("symbol", F.to_date("ts").alias("date")).agg(
        F.count("*").alias("trades"), F.sum(size).alias("turnover"), F.kll_sketch_agg_double(size, SKETCH_SIZE).alias("sizes")
    )


def trade_sizes(summaries: DataFrame, period: Column) -> DataFrame:
    """Median and 95th percentile size per symbol and ``period``, a named expression over ``date``."""
    merged = summaries.groupBy("symbol", period).agg(
        F.sum("trades").alias("trades"), F.sum("turnover").alias("turnover"), F.kll_merge_agg_double("sizes", SKETCH_SIZE).alias("sizes")
    )
    at = lambda q: F.kll_sketch_get_quantile_double("sizes", F.lit(q))
    return merged.withColumns({"median_size": at(0.5), "p95_size": at(0.95)}).drop("sizes")

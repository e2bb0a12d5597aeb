"""Jobs that study the market: breadth, watchlists, macro sensitivity and the worth of indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.operators import forecast, studies
from marketframe.operators import indicators as ind
from marketframe.plans.common import catalog, clean_bars, crypto_history, history, resolve_as_of
from marketframe.plans.indicators import LONG_COLUMNS
from marketframe.sources import landing

#: First rows of a series, where indicators may still show fill values.
WARM_UP_ROWS = 100


def market_breadth(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Rising and falling instruments, yearly highs and lows, and the mean return per asset class and day."""
    bars = clean_bars(spark, data_dir).where("close is not null")
    bars = bars.where(F.col("date") <= resolve_as_of(spark, data_dir, as_of))
    return studies.market_breadth(bars, catalog(spark, data_dir))


def watchlist_performance(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Return and worst fall of every ticker of every chart request over its whole years."""
    requests = landing.chart_requests(spark, data_dir)
    asked = requests.select(F.explode("symbols").alias("symbol")).distinct()
    return studies.watchlist_performance(history(spark, data_dir, as_of, symbols=asked), requests)


def macro_sensitivity(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Correlation and beta of every coin with every macro series over the latest 60 moves."""
    return studies.macro_sensitivity(crypto_history(spark, data_dir, as_of), landing.macro_bars(spark, data_dir))


def indicator_predictiveness(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """How well each indicator foretells the coins' next daily return, on the training days only."""
    rows = forecast.chrono_split(ind.add_indicators(crypto_history(spark, data_dir, as_of), LONG_COLUMNS))
    following = F.lead("close").over(Window.partitionBy("symbol").orderBy("date"))
    rows = rows.withColumn("target", F.try_divide(following, F.col("close")) - 1)
    rows = rows.where((F.col("split") == "train") & (F.col("row_index") >= WARM_UP_ROWS))
    return studies.indicator_predictiveness(rows, LONG_COLUMNS)

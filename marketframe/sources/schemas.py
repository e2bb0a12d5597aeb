"""Declared schemas of the landing tables.

Reading with a declared schema keeps a changed vendor file from silently
changing column types, and lets Spark skip schema inference on large folders.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DAILY_BARS = StructType(
    [
        StructField("symbol", StringType()),
        StructField("bar_date", DateType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("adj_close", DoubleType()),
        StructField("volume", DoubleType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)

TRADES = StructType(
    [
        StructField("trade_id", LongType()),
        StructField("symbol", StringType()),
        StructField("ts", TimestampNTZType()),
        StructField("price", DoubleType()),
        StructField("qty", DoubleType()),
        StructField("side", StringType()),
        StructField("venue", StringType()),
        StructField("conditions", ArrayType(StringType())),
        StructField("received_at", TimestampNTZType()),
    ]
)

MACRO_BARS = StructType(
    [
        StructField("series_code", StringType()),
        StructField("obs_date", DateType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("adj_close", DoubleType()),
        StructField("volume", DoubleType()),
    ]
)

TICKER_LISTS = StructType(
    [
        StructField("list_id", LongType()),
        StructField("asset_class", StringType()),
        StructField("tickers", StringType()),
        StructField("published_at", TimestampNTZType()),
    ]
)

CHART_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("requested_at", TimestampNTZType()),
        StructField("panel", StringType()),
        StructField("symbols", ArrayType(StringType())),
        StructField("first_year", IntegerType()),
        StructField("last_year", IntegerType()),
    ]
)

BAR_FILES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("format", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

LANDING = {
    "daily_bars": DAILY_BARS,
    "trades": TRADES,
    "macro_bars": MACRO_BARS,
    "ticker_lists": TICKER_LISTS,
    "chart_requests": CHART_REQUESTS,
    "bar_files": BAR_FILES,
}

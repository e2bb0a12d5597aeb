"""Jobs over the vendor daily bars, ticker lists and chart requests.

Each job takes a SparkSession and the landing folder, builds its plan from
the landing tables, writes the result tables its consumers read (where it
has any) and returns the result as a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions import BAR_FIELDS, nan_to_null
from marketframe.operators import bars as bar_ops
from marketframe.operators import catalog as catalog_ops
from marketframe.operators import gaps, reports, reshape
from marketframe.plans.common import (
    catalog,
    clean_bars,
    clean_bars_of,
    history,
    out_path,
    resolve_as_of,
)
from marketframe.sources import landing, schemas, sinks
from marketframe.sources.text_records import parse_lines

# Tickers and field of the dashboard's comparison matrix.
MATRIX_TICKERS = ("KXB-USD", "QRN-USD", "^TRV30", "EURQZL=X")
MATRIX_FIELD = "close"
# Instrument loaded by the single-series view.
SERIES_SYMBOL = "KXB-USD"
# First delivery that the vendor also sends as text files.
FILES_SINCE = "2024-01-01"


def _merge_bars(rows: DataFrame) -> DataFrame:
    return bar_ops.latest_delivery(rows.drop("year")).withColumn("year", F.year("date"))


def ingest_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land vendor bars: validate, quarantine bad rows, upsert the latest valid delivery.

    Writes ``quarantine_daily_bars`` (every invalid priced row with its reason)
    and upserts the clean rows into ``bars``, partitioned by year. The upsert
    keeps, per symbol and day, the greatest ``loaded_at`` (ties: greater
    close), so rerunning on the same landing changes nothing.
    """
    raw = landing.daily_bars(spark, data_dir)
    sinks.write_table(bar_ops.quarantined_deliveries(raw), out_path(spark, data_dir, "quarantine_daily_bars"))
    incoming = bar_ops.clean_daily_bars(raw).withColumn("year", F.year("date"))
    stored = sinks.upsert_table(incoming, out_path(spark, data_dir, "bars"), _merge_bars, partition_by=["year"])
    return stored.select(*bar_ops.CLEAN_BAR_COLUMNS)


def daily_history(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Gap-free daily history to ``as_of``, written partitioned by year."""
    rows = history(spark, data_dir, as_of)
    return sinks.write_partitioned_by_year(
        rows, out_path(spark, data_dir, "history"), sort_within=["symbol", "date"]
    )


def instrument_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered, classified instrument universe, written as a dimension table."""
    return sinks.write_table(catalog(spark, data_dir).coalesce(1), out_path(spark, data_dir, "catalog"))


def symbol_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropdown options per asset class, in catalog order."""
    return catalog_ops.symbol_options(catalog(spark, data_dir))


def latest_history_rows(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The daily-history row of every instrument on ``as_of``, the history's last date.

    Every series of the history runs to ``as_of``, so its latest date is
    ``as_of``; the rows come from one aggregate over the clean bars.
    """
    return gaps.filled_on(clean_bars(spark, data_dir), resolve_as_of(spark, data_dir, as_of))


def index_snapshot(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Latest bar of every world index, rounded for the dashboard table."""
    return reports.snapshot(latest_history_rows(spark, data_dir, as_of), catalog(spark, data_dir), "world_index")


def currency_snapshot(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Latest bar of every currency pair, without volume."""
    return reports.snapshot(
        latest_history_rows(spark, data_dir, as_of), catalog(spark, data_dir), "currency", with_volume=False
    )


def requested_history(spark: SparkSession, data_dir: str, requests: DataFrame, as_of=None) -> DataFrame:
    """Daily history of the instruments that any chart request names; others are dropped before the fill."""
    symbols = reports.requested_tickers(requests).select("symbol").distinct()
    return history(spark, data_dir, as_of, symbols=symbols)


def price_history(spark: SparkSession, data_dir: str, as_of=None, whole_end_year: bool = False) -> DataFrame:
    """Daily closes answering every chart request, to 1 January of its last year or to that year's end."""
    requests = landing.chart_requests(spark, data_dir)
    return reports.price_history(requested_history(spark, data_dir, requests, as_of), requests, whole_end_year)


def history_traces(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """One date-ordered close trace per chart request and requested ticker."""
    requests = landing.chart_requests(spark, data_dir)
    return reports.history_traces(requested_history(spark, data_dir, requests, as_of), requests)


def history_year_chunks(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The daily closes as one sorted array per instrument and year, written as the chunk table.

    This is the stored form chart traces are cut from: a request for a year
    range reads one row per instrument and year instead of one per day.
    """
    chunks = reports.year_chunks(history(spark, data_dir, as_of))
    return sinks.write_table(chunks, out_path(spark, data_dir, "history_chunks"), sort_within=["symbol", "year"])


def last_bars(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` latest clean bars of every instrument."""
    return reports.last_rows(clean_bars(spark, data_dir), n).select("symbol", "date", "close", "rank")


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last clean bar date and bar count per instrument."""
    return reports.date_bounds(clean_bars(spark, data_dir))


def scan_series(spark: SparkSession, data_dir: str, symbol: str = SERIES_SYMBOL) -> DataFrame:
    """Clean bars of one named instrument, read with the ticker test pushed into the scan."""
    rows = clean_bars_of(spark, data_dir, [symbol])
    return rows.select("symbol", "date", "open", "high", "low", "close", "adj_close", "volume")


def date_spine(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every calendar day from the first landed bar date to ``as_of``."""
    raw = landing.daily_bars(spark, data_dir)
    return gaps.date_spine(raw, "bar_date", resolve_as_of(spark, data_dir, as_of))


def missing_days_report(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Filled weekdays and weekend days per instrument, and days since its last bar."""
    return gaps.missing_days_report(clean_bars(spark, data_dir), resolve_as_of(spark, data_dir, as_of))


def bar_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol-days that the vendor delivered with differing values."""
    raw = landing.daily_bars(spark, data_dir)
    return bar_ops.bar_corrections(raw, bar_ops.clean_daily_bars(raw))


def profile_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, type and present values per column of the landed daily bars."""
    return reshape.profile_columns(landing.daily_bars(spark, data_dir))


def field_matrix(
    spark: SparkSession, data_dir: str, field: str = MATRIX_FIELD, tickers=MATRIX_TICKERS
) -> DataFrame:
    """One field of clean bars as a date-by-ticker matrix; only the listed tickers' rows are read."""
    return reshape.field_matrix(clean_bars_of(spark, data_dir, list(tickers)), field, list(tickers))


def scan_bars_formats(spark: SparkSession, data_dir: str, since: str = FILES_SINCE) -> DataFrame:
    """Vendor bars from CSV and JSON lines, each told whether the ``daily_bars`` landing has the same delivery.

    Writes ``bar_files_parsed`` (every line with its typed fields), ``quarantine_bar_files`` (malformed lines with file name and line number)
    and ``bars_without_file`` (deliveries loaded from ``since`` on that no file holds).
    """
    columns = schemas.DAILY_BARS.names
    lines = landing.bar_files(spark, data_dir)
    parsed = parse_lines(lines, schemas.DAILY_BARS, required=["symbol", "bar_date", "loaded_at"])
    parsed = sinks.write_table(parsed, out_path(spark, data_dir, "bar_files_parsed"))
    sinks.write_table(
        parsed.where("is_malformed").select("file_name", "line_no", "format", "line"), out_path(spark, data_dir, "quarantine_bar_files")
    )
    rows = parsed.where("not is_malformed").select("line_id", *columns)
    landed = landing.daily_bars(spark, data_dir).withColumns({c: nan_to_null(c) for c in BAR_FIELDS}).distinct()

    def same(a: DataFrame, b: DataFrame):
        return reduce(lambda x, y: x & y, (a[c].eqNullSafe(b[c]) for c in columns))

    recent = landed.where(F.col("loaded_at") >= F.lit(since).cast("timestamp_ntz"))
    sinks.write_table(recent.join(rows, same(recent, rows), "left_anti"), out_path(spark, data_dir, "bars_without_file"))
    marked = landed.withColumn("_found", F.lit(True))
    joined = rows.join(marked, same(rows, marked), "left")
    return joined.select("line_id", *(rows[c] for c in columns), F.coalesce("_found", F.lit(False)).alias("in_parquet"))


def point_in_time_closes(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The latest close of every instrument as it was known on the evening of each day, for backtests."""
    return bar_ops.point_in_time_closes(landing.daily_bars(spark, data_dir), resolve_as_of(spark, data_dir, as_of))

"""Market studies: breadth, watchlist performance, macro sensitivity and the predictive worth of indicators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions import nan_to_null
from marketframe.operators.reports import requested_tickers


def market_breadth(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per asset class and day: how many instruments rose, fell, or left their one-year range.

    ``bars`` has one row per symbol and date with a close; each is compared with the
    symbol's previous bar, however long ago. A yearly high (low) lies above (below) all
    closes of the 365 days before.
    """
    series = Window.partitionBy("symbol").orderBy(F.unix_date("date"))
    year = series.rangeBetween(-365, -1)
    compared = bars.select(
        "symbol",
        "date",
        "close",
        F.lag("close").over(series).alias("previous"),
        F.max("close").over(year).alias("year_max"),
        F.min("close").over(year).alias("year_min"),
    ).where("previous is not null")
    classed = compared.join(instruments.select("symbol", "asset_class"), "symbol")
    return classed.groupBy("asset_class", "date").agg(
        F.count("*").alias("instruments"),
        F.count_if(F.col("close") > F.col("previous")).alias("advancers"),
        F.count_if(F.col("close") < F.col("previous")).alias("decliners"),
        F.count_if(F.col("close") == F.col("previous")).alias("unchanged"),
        F.avg(100 * (F.col("close") / F.col("previous") - 1)).alias("mean_return_pct"),
        F.count_if(F.col("close") > F.col("year_max")).alias("year_highs"),
        F.count_if(F.col("close") < F.col("year_min")).alias("year_lows"),
    )


def symbol_years(history: DataFrame) -> DataFrame:
    """One row per symbol and year: first and last close with their dates, extremes, and the worst fall.

    ``fall`` is the least ratio of a close to the greatest close of its year so far.
    """
    so_far = Window.partitionBy("symbol", "year").orderBy("date")
    rows = history.where("close is not null").select("symbol", "date", "close", F.year("date").alias("year"))
    rows = rows.withColumn("ratio", F.col("close") / F.max("close").over(so_far))
    return rows.groupBy("symbol", "year").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min_by("close", "date").alias("first_close"),
        F.max_by("close", "date").alias("last_close"),
        F.min("close").alias("least"),
        F.max("close").alias("greatest"),
        F.min("ratio").alias("fall"),
    )


def watchlist_performance(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Return and worst fall of every requested ticker from 1 January of the first to 31 December of the last year.

    A range is put together from whole years, and each distinct range is worked out
    once, however many requests ask for it.
    """
    wanted = requested_tickers(requests).where("first_year <= last_year and symbol is not null")
    span = ["symbol", "first_year", "last_year"]
    years = wanted.select(*span).distinct().join(symbol_years(history), "symbol").where("year between first_year and last_year")
    before = Window.partitionBy(*span).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    # Closes of a year also fall from the greatest close of the years before it.
    fall = F.least("fall", F.col("least") / F.max("greatest").over(before))
    ranges = years.withColumn("fall", fall).groupBy(*span).agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.min_by("first_close", "year").alias("first_close"),
        F.max_by("last_close", "year").alias("last_close"),
        F.min("fall").alias("fall"),
    )
    return wanted.join(ranges, span).select(
        "request_id",
        "position",
        "symbol",
        "first_date",
        "last_date",
        "first_close",
        "last_close",
        (100 * (F.col("last_close") / F.col("first_close") - 1)).alias("return_pct"),
        (100 * (F.col("fall") - 1)).alias("max_drawdown_pct"),
    )


def _correlation(x: str, y: str, over=lambda aggregate: aggregate) -> Column:
    """Pearson's correlation of two columns without nulls; null if all values of either are equal."""
    varies = (over(F.min(x)) < over(F.max(x))) & (over(F.min(y)) < over(F.max(y)))
    # ``corr`` itself stops the job on equal values, as it divides by zero.
    return F.when(varies, F.try_divide(over(F.covar_pop(x, y)), over(F.stddev_pop(x)) * over(F.stddev_pop(y))))


def macro_sensitivity(history: DataFrame, macro: DataFrame, pairs: int = 60) -> DataFrame:
    """Rolling correlation and beta of each symbol's returns with each macro series' returns.

    Both returns run from one observation of the series to the next, so moves over
    weekends count on both sides. A row needs ``pairs`` pairs up to its date; both
    figures are null while either side stands still.
    """
    seen = macro.select("series_code", F.col("obs_date").cast("date").alias("date"), nan_to_null("close").alias("level"))
    seen = seen.where("level is not null").dropDuplicates(["series_code", "date"])
    series = Window.partitionBy("series_code").orderBy("date")
    moves = seen.select(
        "series_code",
        "date",
        F.lag("date").over(series).alias("since"),
        (F.col("level") / F.lag("level").over(series) - 1).alias("m"),
    )
    each = Window.partitionBy("symbol", "series_code").orderBy("date")
    joined = history.select("symbol", "date", "close").join(moves, "date")
    both = joined.select(
        "symbol",
        "series_code",
        "date",
        "m",
        F.when(F.lag("date").over(each) == F.col("since"), F.col("close") / F.lag("close").over(each) - 1).alias("c"),
    ).where("m is not null and c is not null")
    latest = each.rowsBetween(1 - pairs, 0)
    correlation = _correlation("c", "m", lambda aggregate: aggregate.over(latest))
    rolled = both.select(
        "symbol",
        "series_code",
        "date",
        F.count("*").over(latest).alias("n"),
        correlation.alias("correlation"),
        F.when(
            correlation.isNotNull(), F.try_divide(F.covar_pop("c", "m").over(latest), F.var_pop("m").over(latest))
        ).alias("beta"),
    )
    return rolled.where(F.col("n") == pairs).drop("n")


def indicator_predictiveness(values: DataFrame, names: list[str]) -> DataFrame:
    """How well each indicator goes with ``target``: its correlation per symbol, averaged over the symbols.

    ``values`` has ``symbol``, ``target`` and one column per name. A symbol whose values or
    targets are all equal has no correlation and is not counted.
    """
    long = values.unpivot(["symbol", "target"], names, "indicator", "value")
    long = long.where("value is not null and target is not null")
    each = long.groupBy("indicator", "symbol").agg(_correlation("value", "target").alias("r")).where("r is not null")
    return each.groupBy("indicator").agg(
        F.count("*").alias("coins"), F.avg("r").alias("mean_r"), F.avg(F.abs("r")).alias("mean_abs_r")
    )

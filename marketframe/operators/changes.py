"""What new deliveries change in the clean bars, and the part of the daily history that follows from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions import BAR_FIELDS
from marketframe.operators import bars as bar_ops
from marketframe.operators.gaps import as_date, fill_calendar

BAR_KEYS = ["symbol", "date"]


def bar_changes(deliveries: DataFrame, known: DataFrame) -> DataFrame:
    """Every change of a clean bar, by the day on which it was delivered.

    ``deliveries`` are raw vendor rows, all loaded after those behind ``known`` (symbol,
    date and values of the clean bars so far). A delivery that is unpriced, invalid or
    repeats the bar's values changes nothing. Returns ``load_date``, symbol, date, the new values and
    ``is_new`` (the bar did not exist before). The result does not depend on how many load dates come at once.
    """
    rows = bar_ops.normalize_deliveries(deliveries)
    valid = rows.where(bar_ops.is_priced(rows) & bar_ops.rejection_reason(rows).isNull())
    by_day = bar_ops.latest_delivery(valid.withColumn("load_date", F.to_date("loaded_at")), key=(*BAR_KEYS, "load_date"))
    arrived = by_day.select("load_date", *BAR_KEYS, *BAR_FIELDS)
    before = known.select(F.lit(None).cast("date").alias("load_date"), *BAR_KEYS, *BAR_FIELDS)
    before = before.join(arrived.select(*BAR_KEYS).distinct(), BAR_KEYS, "left_semi").select(*arrived.columns)
    in_time = Window.partitionBy(*BAR_KEYS).orderBy(F.asc_nulls_first("load_date"))
    steps = arrived.unionByName(before).withColumns(
        {"_before": F.lag(F.struct(*BAR_FIELDS)).over(in_time), "is_new": F.row_number().over(in_time) == 1}
    )
    changed = F.col("is_new") | ~F.struct(*BAR_FIELDS).eqNullSafe(F.col("_before"))
    return steps.where(F.col("load_date").isNotNull() & changed).drop("_before")


def change_log(changes: DataFrame) -> DataFrame:
    """One row per load date and symbol with changed bars: the earliest date, and how many bars are new and changed."""
    return changes.groupBy("load_date", "symbol").agg(
        F.min("date").alias("from_date"),
        F.count_if("is_new").alias("new_bars"),
        F.count_if(~F.col("is_new")).alias("changed_bars"),
    )


def history_from(bars: DataFrame, since: DataFrame, as_of) -> DataFrame:
    """The daily history of the symbols in ``since`` (symbol, since), each from its own date to ``as_of``.

    Bars before that date are folded into one row on the day before it, which holds the
    last known value of each column, so only the wanted days are filled.
    """
    known = bars.join(since, "symbol").withColumn("_day", F.greatest("date", F.date_sub("since", 1)))
    latest = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("date"))).alias(c) for c in BAR_FIELDS]
    folded = known.groupBy("symbol", "since", F.col("_day").alias("day")).agg(*latest)
    filled = fill_calendar(folded, ["symbol", "since"], "day", list(BAR_FIELDS), as_of)
    return filled.where(F.col("day") >= F.col("since")).select("symbol", F.col("day").alias("date"), *BAR_FIELDS, "is_filled")


def carried_on(last_day: DataFrame, after, as_of) -> DataFrame:
    """History rows of the day ``after``, repeated for every later day to ``as_of``."""
    days = F.explode(F.sequence(F.date_add(as_date(after), 1), as_date(as_of)))
    return last_day.select("symbol", days.alias("date"), *BAR_FIELDS, F.lit(True).alias("is_filled"))

"""Keeping the stored daily history up to date without building it again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, StringType, StructField, StructType

from marketframe.functions import BAR_FIELDS
from marketframe.operators import changes as ch
from marketframe.plans.common import out_path
from marketframe.sources import landing
from marketframe.sources.versions import MOST_VERSIONS, VersionedTables

_BAR = [StructField("symbol", StringType()), StructField("date", DateType()), *(StructField(c, DoubleType()) for c in BAR_FIELDS)]
CHANGES = StructType([StructField("load_date", DateType()), *_BAR, StructField("is_new", BooleanType())])
HISTORY = StructType([*_BAR, StructField("is_filled", BooleanType())])
TABLES = {"changes": (CHANGES, None), "history": (HISTORY, ch.BAR_KEYS)}


def stored_history(tables: VersionedTables) -> DataFrame:
    """The daily history as the last update left it."""
    return tables.read("history", HISTORY, ch.BAR_KEYS)


def current_bars(tables: VersionedTables) -> DataFrame:
    """The clean bars that the last update knew: the latest change of each."""
    rows = tables.read("changes", CHANGES)
    latest = rows.groupBy(*ch.BAR_KEYS).agg(F.max_by(F.struct(*BAR_FIELDS), "load_date").alias("_bar"))
    return latest.select(*ch.BAR_KEYS, "_bar.*")


def update_history(tables: VersionedTables, deliveries: DataFrame, through: dt.date | None = None, as_of: dt.date | None = None) -> bool:
    """Bring the stored history up to date with the deliveries loaded up to ``through``, by default all; tell whether it changed.

    A load date counts as complete once it was taken in. ``as_of``, the history's last day, is by default the last bar date
    delivered by then. Only symbols with changed bars are built again, each from its
    first changed day on; the others get rows for new days. With nothing new, nothing is written.
    """
    loaded, done = F.to_date("loaded_at"), tables.facts
    taken, last_day = (dt.date.fromisoformat(done[k]) if done else None for k in ("loaded_through", "as_of"))
    if through:
        deliveries = deliveries.where(loaded <= F.lit(through))
    bounds = deliveries.agg(F.max(loaded).alias("through"), F.max("bar_date").alias("as_of")).first()
    if bounds.through is None:
        return False
    as_of = max(as_of or bounds.as_of, last_day or dt.date.min)
    if taken and bounds.through <= taken and as_of == last_day:
        return False
    if len(tables.versions) >= MOST_VERSIONS:
        tables.compact(TABLES)
    new = tables.start()
    fresh = deliveries.where(F.col("loaded_at") >= F.lit(taken + dt.timedelta(1)).cast("timestamp_ntz")) if taken else deliveries
    bars = current_bars(tables)
    changes = new.write("changes", ch.bar_changes(fresh, bars).select(*CHANGES.names))
    arrived = changes.groupBy(*ch.BAR_KEYS).agg(F.max_by(F.struct(*BAR_FIELDS), "load_date").alias("_bar"))
    since = changes.groupBy("symbol").agg(F.min("date").alias("since"))
    if taken:
        bars = bars.join(arrived, ch.BAR_KEYS, "left_anti").unionByName(arrived.select(*ch.BAR_KEYS, "_bar.*"))
        if as_of > last_day:
            # Bars that lay beyond the history's end until now, and the end of every symbol that is built again.
            beyond = bars.where(F.col("date").between(last_day + dt.timedelta(1), as_of)).select("symbol", F.col("date").alias("since"))
            since = since.unionByName(beyond).groupBy("symbol").agg(F.least(F.min("since"), F.lit(last_day + dt.timedelta(1))).alias("since"))
    else:
        bars = arrived.select(*ch.BAR_KEYS, "_bar.*")
    rebuilt = ch.history_from(bars, since, as_of)
    if taken and as_of > last_day:
        quiet = stored_history(tables).where(F.col("date") == F.lit(last_day)).join(since, "symbol", "left_anti")
        rebuilt = rebuilt.unionByName(ch.carried_on(quiet, last_day, as_of))
    new.write("history", rebuilt.select(*HISTORY.names), sort_within=ch.BAR_KEYS)
    new.finish({"loaded_through": max(bounds.through, taken or dt.date.min).isoformat(), "as_of": as_of.isoformat()})
    return True


def history_tables(spark: SparkSession, data_dir: str) -> VersionedTables:
    return VersionedTables(spark, out_path(spark, data_dir, "history_versions"))


def incremental_history_update(spark: SparkSession, data_dir: str, through: dt.date | None = None, as_of: dt.date | None = None) -> DataFrame:
    """Take in the deliveries since the last run and return the log of all changes, one row per load date and symbol.

    See :func:`update_history`; :func:`stored_history` reads the result.
    """
    tables = history_tables(spark, data_dir)
    update_history(tables, landing.daily_bars(spark, data_dir), through, as_of)
    return ch.change_log(tables.read("changes", CHANGES))

"""Instrument universe built from published ticker lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def list_tokens(lists: DataFrame) -> DataFrame:
    """One row per ticker occurrence: normalized ticker, class, list and 0-based token position."""
    tokens = lists.select(
        "list_id",
        F.lower(F.trim("asset_class")).alias("asset_class"),
        "published_at",
        F.posexplode(F.split(F.trim("tickers"), r"\s+")).alias("token_pos", "token"),
    )
    return tokens.select(
        "list_id",
        "asset_class",
        "published_at",
        "token_pos",
        F.upper(F.trim("token")).alias("symbol"),
    ).where(F.col("symbol") != "")


def instrument_catalog(lists: DataFrame) -> DataFrame:
    """One row per ticker from its first occurrence, with a global 0-based position.

    Occurrences are ordered by ``(published_at, list_id, token position)``.
    The position is computed in two levels so that no step needs all tickers
    in one task: a running count over the list versions (one row per
    published list) gives each list its offset, and a rank inside each list
    gives the rest.
    """
    tokens = list_tokens(lists)
    order = F.struct("published_at", "list_id", "token_pos")
    first = tokens.groupBy("symbol").agg(
        F.min_by(F.struct("asset_class", "list_id", "published_at", "token_pos"), order).alias("f")
    ).select("symbol", "f.*")

    per_list = first.groupBy("list_id", "published_at").agg(F.count("*").alias("n_first"))
    list_order = Window.orderBy("published_at", "list_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_list.select(
        "list_id", "published_at", F.coalesce(F.sum("n_first").over(list_order), F.lit(0)).alias("offset")
    )
    in_list = Window.partitionBy("list_id", "published_at").orderBy("token_pos")
    ranked = first.withColumn("rank_in_list", F.row_number().over(in_list) - 1)
    return ranked.join(offsets, ["list_id", "published_at"]).select(
        "symbol",
        "asset_class",
        (F.col("offset") + F.col("rank_in_list")).cast("int").alias("position"),
        "list_id",
        F.col("published_at").alias("listed_at"),
    )


def symbol_options(catalog: DataFrame) -> DataFrame:
    """Dropdown options per asset class: ``(label, value)`` structs in catalog order."""
    options = catalog.groupBy("asset_class").agg(
        F.sort_array(F.collect_list(F.struct("position", "symbol"))).alias("_o")
    )
    return options.select(
        "asset_class",
        F.transform("_o", lambda o: F.struct(o["symbol"].alias("label"), o["symbol"].alias("value"))).alias(
            "options"
        ),
        F.size("_o").cast("int").alias("option_count"),
    )

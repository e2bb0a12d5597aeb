"""Reshaping between long bar tables, wide matrices and profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, TimestampNTZType

from marketframe.functions import BAR_FIELDS


def field_matrix(bars: DataFrame, field: str, tickers: list[str], key: str = "symbol") -> DataFrame:
    """One field as a date-by-ticker matrix, columns ``ticker_1..ticker_k`` in list order.

    A conditional aggregate per listed ticker (what ``pivot`` plans to) after
    filtering to the listed tickers, so only their rows are shuffled. Rows are
    dates on which at least one listed ticker has a row.
    """
    wanted = bars.where(F.col(key).isin(list(tickers)))
    cells = [
        F.max(F.when(F.col(key) == t, F.col(field))).alias(f"ticker_{i}") for i, t in enumerate(tickers, start=1)
    ]
    return wanted.groupBy("date").agg(*cells)


def panel_column(field: str, ticker: str) -> str:
    """Name of a wide-panel column: the field and the ticker joined by a colon."""
    return f"{field}:{ticker}"


def panel_to_bars(
    panel: DataFrame, tickers: list[str], fields=BAR_FIELDS, key: str = "symbol", index=("date",)
) -> DataFrame:
    """Unpivot a wide panel (one column per field and ticker) into long bars.

    Each field is taken by its column name, never by position. A row is kept
    when at least one of its fields is present. ``index`` names the columns that tell the panel's rows apart.
    """
    fields = list(fields)

    def bar(ticker: str) -> Column:
        names = {f: panel_column(f, ticker).replace("`", "``") for f in fields}
        return F.struct(F.lit(ticker).alias(key), *[F.col(f"`{n}`").cast("double").alias(f) for f, n in names.items()])

    # Tickers are values here, never column names of their own, so they may hold dots and other signs.
    long = panel.select(*index, F.inline(F.array(*[bar(t) for t in tickers])))
    return long.where(F.coalesce(*fields).isNotNull()).select(key, *index, *fields)


def simple_type_name(data_type) -> str:
    """Spark's simple type name; timestamps with and without a time zone both read ``timestamp``."""
    if isinstance(data_type, TimestampNTZType):
        return "timestamp"
    return data_type.simpleString()


def profile_columns(df: DataFrame) -> DataFrame:
    """Row count, type and number of present values per column, in one pass over the table.

    A value is present when it is neither null nor NaN.
    """
    counts = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (DoubleType, FloatType)):
            c = F.nanvl(c, F.lit(None).cast(f.dataType))
        counts.append(F.count(c).alias(f.name))
    totals = df.agg(F.count("*").alias("_rows"), *counts)
    stacked = totals.select(
        "_rows",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.lit(simple_type_name(f.dataType)).alias("data_type"),
                        F.col(f"`{f.name}`").alias("non_null"),
                    )
                    for f in df.schema.fields
                ]
            )
        ).alias("_c"),
    )
    return stacked.select("_c.column_name", "_c.data_type", "_c.non_null", F.col("_rows").alias("row_count"))


def melt(df: DataFrame, ids: list[str], value_cols: list[str], name_col: str, value_col: str) -> DataFrame:
    """Wide to long: one row per id and value column."""
    return df.unpivot(ids, value_cols, name_col, value_col)

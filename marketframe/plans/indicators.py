"""Indicator jobs: one per indicator family, plus the whole set.

Each family job returns ``symbol``, ``date`` and the family's filled columns
for every row of the daily history of every instrument. The scan and the
windows run on the history's own partitioning by symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators import indicators as ind
from marketframe.plans.common import history, out_path
from marketframe.sources import sinks


def indicator_family(spark: SparkSession, data_dir: str, family: str, as_of=None) -> DataFrame:
    """One indicator family over the daily history of all instruments."""
    names = ind.columns_of(family)
    rows = ind.add_indicators(history(spark, data_dir, as_of), names)
    return rows.select("symbol", "date", *names)


# Columns of the long indicator table: everything except the parabolic SAR,
# whose levels and flags live in the wide table only.
LONG_COLUMNS = [c for c in ind.ALL_COLUMNS if not c.startswith("trend_psar")]


def all_indicators(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The whole indicator set for every instrument and day.

    Writes the wide table (one column per indicator, parabolic SAR included)
    partitioned by year, then returns it unpivoted to one row per symbol,
    date and indicator.
    """
    wide = ind.add_indicators(history(spark, data_dir, as_of))
    stored = sinks.write_partitioned_by_year(
        wide.select("symbol", "date", *ind.ALL_COLUMNS),
        out_path(spark, data_dir, "indicators"),
        sort_within=["symbol", "date"],
    )
    return stored.unpivot(["symbol", "date"], LONG_COLUMNS, "indicator", "value")


def indicators_unfilled(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """All indicators, one column each, with nulls in warm-up rows and wherever a value is undefined."""
    rows = ind.add_indicators(history(spark, data_dir, as_of), fill=False)
    return rows.select("symbol", "date", *ind.ALL_COLUMNS)


def acc_dist(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``acc_dist`` per instrument and day."""
    return indicator_family(spark, data_dir, "acc_dist", as_of)


def on_balance_volume(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``on_balance_volume`` per instrument and day."""
    return indicator_family(spark, data_dir, "on_balance_volume", as_of)


def chaikin_money_flow(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``chaikin_money_flow`` per instrument and day."""
    return indicator_family(spark, data_dir, "chaikin_money_flow", as_of)


def force_index(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``force_index`` per instrument and day."""
    return indicator_family(spark, data_dir, "force_index", as_of)


def ease_of_movement(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``ease_of_movement`` per instrument and day."""
    return indicator_family(spark, data_dir, "ease_of_movement", as_of)


def volume_price_trend(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``volume_price_trend`` per instrument and day."""
    return indicator_family(spark, data_dir, "volume_price_trend", as_of)


def rolling_vwap(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``rolling_vwap`` per instrument and day."""
    return indicator_family(spark, data_dir, "rolling_vwap", as_of)


def money_flow_index(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``money_flow_index`` per instrument and day."""
    return indicator_family(spark, data_dir, "money_flow_index", as_of)


def negative_volume_index(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``negative_volume_index`` per instrument and day."""
    return indicator_family(spark, data_dir, "negative_volume_index", as_of)


def bollinger_bands(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``bollinger_bands`` per instrument and day."""
    return indicator_family(spark, data_dir, "bollinger_bands", as_of)


def keltner_channel(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``keltner_channel`` per instrument and day."""
    return indicator_family(spark, data_dir, "keltner_channel", as_of)


def donchian_channel(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``donchian_channel`` per instrument and day."""
    return indicator_family(spark, data_dir, "donchian_channel", as_of)


def average_true_range(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``average_true_range`` per instrument and day."""
    return indicator_family(spark, data_dir, "average_true_range", as_of)


def ulcer_index(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``ulcer_index`` per instrument and day."""
    return indicator_family(spark, data_dir, "ulcer_index", as_of)


def macd(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``macd`` per instrument and day."""
    return indicator_family(spark, data_dir, "macd", as_of)


def simple_moving_averages(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``simple_moving_averages`` per instrument and day."""
    return indicator_family(spark, data_dir, "simple_moving_averages", as_of)


def exponential_moving_averages(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``exponential_moving_averages`` per instrument and day."""
    return indicator_family(spark, data_dir, "exponential_moving_averages", as_of)


def vortex(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``vortex`` per instrument and day."""
    return indicator_family(spark, data_dir, "vortex", as_of)


def trix(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``trix`` per instrument and day."""
    return indicator_family(spark, data_dir, "trix", as_of)


def mass_index(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``mass_index`` per instrument and day."""
    return indicator_family(spark, data_dir, "mass_index", as_of)


def detrended_price(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``detrended_price`` per instrument and day."""
    return indicator_family(spark, data_dir, "detrended_price", as_of)


def know_sure_thing(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``know_sure_thing`` per instrument and day."""
    return indicator_family(spark, data_dir, "know_sure_thing", as_of)


def ichimoku(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``ichimoku`` per instrument and day."""
    return indicator_family(spark, data_dir, "ichimoku", as_of)


def schaff_trend_cycle(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``schaff_trend_cycle`` per instrument and day."""
    return indicator_family(spark, data_dir, "schaff_trend_cycle", as_of)


def adx(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``adx`` per instrument and day."""
    return indicator_family(spark, data_dir, "adx", as_of)


def commodity_channel(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``commodity_channel`` per instrument and day."""
    return indicator_family(spark, data_dir, "commodity_channel", as_of)


def aroon(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``aroon`` per instrument and day."""
    return indicator_family(spark, data_dir, "aroon", as_of)


def parabolic_sar(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``parabolic_sar`` per instrument and day."""
    return indicator_family(spark, data_dir, "parabolic_sar", as_of)


def rsi(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``rsi`` per instrument and day."""
    return indicator_family(spark, data_dir, "rsi", as_of)


def stochastic_rsi(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``stochastic_rsi`` per instrument and day."""
    return indicator_family(spark, data_dir, "stochastic_rsi", as_of)


def true_strength(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``true_strength`` per instrument and day."""
    return indicator_family(spark, data_dir, "true_strength", as_of)


def ultimate_oscillator(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``ultimate_oscillator`` per instrument and day."""
    return indicator_family(spark, data_dir, "ultimate_oscillator", as_of)


def stochastic(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``stochastic`` per instrument and day."""
    return indicator_family(spark, data_dir, "stochastic", as_of)


def williams_r(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``williams_r`` per instrument and day."""
    return indicator_family(spark, data_dir, "williams_r", as_of)


def awesome_oscillator(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``awesome_oscillator`` per instrument and day."""
    return indicator_family(spark, data_dir, "awesome_oscillator", as_of)


def rate_of_change(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``rate_of_change`` per instrument and day."""
    return indicator_family(spark, data_dir, "rate_of_change", as_of)


def price_oscillator(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``price_oscillator`` per instrument and day."""
    return indicator_family(spark, data_dir, "price_oscillator", as_of)


def volume_oscillator(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``volume_oscillator`` per instrument and day."""
    return indicator_family(spark, data_dir, "volume_oscillator", as_of)


def kama(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``kama`` per instrument and day."""
    return indicator_family(spark, data_dir, "kama", as_of)


def daily_return(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``daily_return`` per instrument and day."""
    return indicator_family(spark, data_dir, "daily_return", as_of)


def daily_log_return(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``daily_log_return`` per instrument and day."""
    return indicator_family(spark, data_dir, "daily_log_return", as_of)


def cumulative_return(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Indicator family ``cumulative_return`` per instrument and day."""
    return indicator_family(spark, data_dir, "cumulative_return", as_of)

"""Technical indicators over daily bars, for every symbol at once.

``add_indicators`` appends the whole set (86 columns) or the named ones to a
DataFrame of daily rows keyed by ``(symbol, date)``. Rolling, cumulative and
lagged indicators are native window expressions over one window
specification, ``partitionBy(symbol).orderBy(date)``, so they share a single
shuffle and sort. Recursive ones (exponential and Wilder averages, KAMA,
parabolic SAR) come from one grouped pandas pass per symbol placed in front
of the windows, so only the bar columns travel to Python and back. Spark
cannot tell that the grouped output is still clustered by symbol, so the
windows shuffle it once more by symbol; placing the pass after the windows
would save that shuffle but send the roughly fifty window columns through
Python in both directions, which measured about 40% slower over the whole
set.

Conventions: ``X[k]`` is the value k rows earlier; n-row windows end at the
row, use the rows available at the start and skip nulls. An undefined value
(missing input, zero divisor, short history) takes the column's latest
earlier defined value, else the column's fill default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.functions import div
from marketframe.operators import recurrences
from marketframe.operators.recurrences import scan_symbol

# Native families: output columns with their fill default
# (a number, or "close" for the row's own close).
WINDOW_FAMILIES = {
    "acc_dist": {"volume_adi": 0.0},
    "on_balance_volume": {"volume_obv": 0.0},
    "chaikin_money_flow": {"volume_cmf": 0.0},
    "ease_of_movement": {"volume_em": 0.0, "volume_sma_em": 0.0},
    "volume_price_trend": {"volume_vpt": 0.0},
    "rolling_vwap": {"volume_vwap": 0.0},
    "money_flow_index": {"volume_mfi": 50.0},
    "negative_volume_index": {"volume_nvi": 1000.0},
    "bollinger_bands": {
        "volatility_bbm": 0.0,
        "volatility_bbh": 0.0,
        "volatility_bbl": 0.0,
        "volatility_bbw": 0.0,
        "volatility_bbp": 0.0,
        "volatility_bbhi": 0.0,
        "volatility_bbli": 0.0,
    },
    "keltner_channel": {
        "volatility_kcc": 0.0,
        "volatility_kch": 0.0,
        "volatility_kcl": 0.0,
        "volatility_kcw": 0.0,
        "volatility_kcp": 0.0,
        "volatility_kchi": 0.0,
        "volatility_kcli": 0.0,
    },
    "donchian_channel": {
        "volatility_dcl": 0.0,
        "volatility_dch": 0.0,
        "volatility_dcm": 0.0,
        "volatility_dcw": 0.0,
        "volatility_dcp": 0.0,
    },
    "ulcer_index": {"volatility_ui": 0.0},
    "simple_moving_averages": {"trend_sma_fast": "close", "trend_sma_slow": "close"},
    "vortex": {"trend_vortex_ind_pos": 1.0, "trend_vortex_ind_neg": 1.0, "trend_vortex_ind_diff": 0.0},
    "detrended_price": {"trend_dpo": 0.0},
    "know_sure_thing": {"trend_kst": 0.0, "trend_kst_sig": 0.0, "trend_kst_diff": 0.0},
    "ichimoku": {
        "trend_ichimoku_conv": "close",
        "trend_ichimoku_base": "close",
        "trend_ichimoku_a": "close",
        "trend_ichimoku_b": "close",
        "trend_visual_ichimoku_a": "close",
        "trend_visual_ichimoku_b": "close",
    },
    "commodity_channel": {"trend_cci": 0.0},
    "aroon": {"trend_aroon_up": 0.0, "trend_aroon_down": 0.0, "trend_aroon_ind": 0.0},
    "ultimate_oscillator": {"momentum_uo": 50.0},
    "stochastic": {"momentum_stoch": 50.0, "momentum_stoch_signal": 50.0},
    "williams_r": {"momentum_wr": -50.0},
    "awesome_oscillator": {"momentum_ao": 0.0},
    "rate_of_change": {"momentum_roc": 0.0},
    "daily_return": {"others_dr": 0.0},
    "daily_log_return": {"others_dlr": 0.0},
    "cumulative_return": {"others_cr": 0.0},
}

FAMILIES = {**WINDOW_FAMILIES, **recurrences.FAMILIES}

# Every indicator column in the canonical order: volume, volatility, trend, momentum, others.
_PREFIX_ORDER = ("volume_", "volatility_", "trend_", "momentum_", "others_")
ALL_COLUMNS = [
    name
    for prefix in _PREFIX_ORDER
    for family in FAMILIES.values()
    for name in family
    if name.startswith(prefix)
]
COLUMN_FAMILY = {name: fam for fam, cols in FAMILIES.items() for name in cols}
FILL_DEFAULTS = {name: default for cols in FAMILIES.values() for name, default in cols.items()}

# First row of a series on which all windows of an indicator are full, by family or by column
# where its columns differ. Averages of averages start once the inner ones are complete.
# Families left out need no more than their previous row.
FULL_FROM_ROW = {
    "chaikin_money_flow": 20,
    "volume_sma_em": 15,
    "rolling_vwap": 14,
    "money_flow_index": 15,
    "force_index": 14,
    "bollinger_bands": 20,
    "keltner_channel": 10,
    "donchian_channel": 20,
    "ulcer_index": 14,
    "average_true_range": 10,
    "trend_sma_fast": 12,
    "trend_sma_slow": 26,
    "trend_ema_fast": 12,
    "trend_ema_slow": 26,
    "macd": 34,
    "trend_macd": 26,
    "vortex": 15,
    "trix": 44,
    "mass_index": 41,
    "detrended_price": 20,
    "know_sure_thing": 53,
    "trend_kst": 45,
    "trend_ichimoku_conv": 9,
    "trend_ichimoku_base": 26,
    "trend_ichimoku_a": 26,
    "trend_ichimoku_b": 52,
    "trend_visual_ichimoku_a": 52,
    "trend_visual_ichimoku_b": 78,
    "schaff_trend_cycle": 72,
    "adx": 15,
    "trend_adx": 28,
    "commodity_channel": 20,
    "aroon": 25,
    "rsi": 14,
    "momentum_stoch_rsi": 27,
    "momentum_stoch_rsi_k": 29,
    "momentum_stoch_rsi_d": 31,
    "true_strength": 38,
    "ultimate_oscillator": 29,
    "momentum_stoch": 14,
    "momentum_stoch_signal": 16,
    "williams_r": 14,
    "awesome_oscillator": 34,
    "price_oscillator": 34,
    "momentum_ppo": 26,
    "volume_oscillator": 34,
    "momentum_pvo": 26,
    "kama": 10,
}


def full_from_row(name: str) -> int:
    return FULL_FROM_ROW.get(name, FULL_FROM_ROW.get(COLUMN_FAMILY[name], 1))


def columns_of(family: str) -> list[str]:
    return list(FAMILIES[family])


# The 26 indicator columns that feed the forecast feature table.
MODEL_INDICATORS = [
    "volume_cmf",
    "volume_fi",
    "volume_em",
    "volume_sma_em",
    "volume_vpt",
    "volume_mfi",
    "volatility_bbw",
    "volatility_bbhi",
    "volatility_bbli",
    "volatility_kcw",
    "volatility_kcli",
    "volatility_ui",
    "trend_macd",
    "trend_vortex_ind_pos",
    "trend_trix",
    "trend_mass_index",
    "trend_dpo",
    "trend_kst_diff",
    "trend_adx",
    "trend_aroon_up",
    "trend_aroon_down",
    "trend_psar_up_indicator",
    "trend_psar_down_indicator",
    "momentum_pvo",
    "momentum_pvo_hist",
    "others_dr",
]


def _window(key: str, date_col: str):
    w = Window.partitionBy(key).orderBy(date_col)
    return w, w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _roll(w, n: int):
    return w.rowsBetween(-(n - 1), Window.currentRow)


def _steady_mean(value: Column, window) -> Column:
    """Rolling mean; where all values are equal it is exactly that value, free of rounding."""
    least = F.min(value).over(window)
    return F.when(least == F.max(value).over(window), least).otherwise(F.avg(value).over(window))


def _flag(cond: Column) -> Column:
    """1.0 / 0.0 for a condition; null when the condition is unknown."""
    return cond.cast("double")


def _windowed(df: DataFrame, families: set[str], key: str, date_col: str) -> tuple[DataFrame, list[str]]:
    """Raw (unfilled) native indicators, in four projection stages over one window spec."""
    w, cum = _window(key, date_col)
    C, H, L, V = F.col("close"), F.col("high"), F.col("low"), F.col("volume")
    base = list(df.columns)

    def need(*names):
        return bool(families & set(names))

    # Stage 1: row-level inputs and lags.
    s1: dict[str, Column] = {
        "_c1": F.lag(C, 1).over(w),
        "_h1": F.lag(H, 1).over(w),
        "_l1": F.lag(L, 1).over(w),
        "_v1": F.lag(V, 1).over(w),
        "_rn": F.row_number().over(w),
    }
    if need("detrended_price"):
        s1["_c11"] = F.lag(C, 11).over(w)
    if need("rate_of_change"):
        s1["_c12"] = F.lag(C, 12).over(w)
    if need("know_sure_thing"):
        for r in (10, 15, 20, 30):
            s1[f"_c{r}"] = F.lag(C, r).over(w)
    if need("cumulative_return"):
        s1["_first_c"] = F.first(C, ignorenulls=True).over(cum)
    if need("money_flow_index"):
        s1["_tp1"] = F.lag((H + L + C) / 3.0, 1).over(w)
    df = df.withColumns(s1)

    c1, h1, l1, v1 = F.col("_c1"), F.col("_h1"), F.col("_l1"), F.col("_v1")
    tp = (H + L + C) / 3.0
    tr = F.greatest(H - L, F.abs(H - c1), F.abs(L - c1))
    clv = F.when(H == L, F.lit(0.0)).otherwise(div(2.0 * C - H - L, H - L))

    # Stage 2: windows over the inputs.
    s2: dict[str, Column] = {}
    if need("acc_dist"):
        s2["volume_adi"] = F.sum(clv * V).over(cum)
    if need("on_balance_volume"):
        s2["volume_obv"] = F.sum(F.when(C < c1, -V).otherwise(V)).over(cum)
    if need("chaikin_money_flow"):
        s2["volume_cmf"] = div(F.sum(clv * V).over(_roll(w, 20)), F.sum(V).over(_roll(w, 20)))
    if need("ease_of_movement"):
        s2["volume_em"] = div(1e8 * ((H - h1) + (L - l1)) * (H - L), 2.0 * V)
    if need("volume_price_trend"):
        s2["volume_vpt"] = F.sum(div(V * (C - c1), c1)).over(cum)
    if need("rolling_vwap"):
        s2["volume_vwap"] = div(F.sum(tp * V).over(_roll(w, 14)), F.sum(V).over(_roll(w, 14)))
    if need("money_flow_index"):
        mf, tp1 = tp * V, F.col("_tp1")
        pos = F.sum(F.when(tp > tp1, mf).otherwise(F.lit(0.0))).over(_roll(w, 14))
        neg = F.sum(F.when(tp < tp1, mf).otherwise(F.lit(0.0))).over(_roll(w, 14))
        s2["_mf_pos"], s2["_mf_neg"] = pos, neg
    if need("negative_volume_index"):
        factor = F.when(V < v1, div(C, c1)).otherwise(F.lit(1.0))
        s2["volume_nvi"] = 1000.0 * F.product(factor).over(cum)
    if need("bollinger_bands"):
        s2["volatility_bbm"] = _steady_mean(C, _roll(w, 20))
        s2["_bb_sd"] = F.stddev_pop(C).over(_roll(w, 20))
    if need("keltner_channel"):
        s2["volatility_kcc"] = _steady_mean(tp, _roll(w, 10))
        s2["_kc_range"] = F.avg(H - L).over(_roll(w, 10))
    if need("donchian_channel"):
        s2["volatility_dcl"] = F.min(L).over(_roll(w, 20))
        s2["volatility_dch"] = F.max(H).over(_roll(w, 20))
        s2["_dc_mean"] = F.avg(C).over(_roll(w, 20))
    if need("ulcer_index"):
        s2["_ui_max"] = F.max(C).over(_roll(w, 14))
    if need("simple_moving_averages"):
        s2["trend_sma_fast"] = F.avg(C).over(_roll(w, 12))
        s2["trend_sma_slow"] = F.avg(C).over(_roll(w, 26))
    if need("vortex"):
        tr_sum = F.sum(tr).over(_roll(w, 14))
        s2["trend_vortex_ind_pos"] = div(F.sum(F.abs(H - l1)).over(_roll(w, 14)), tr_sum)
        s2["trend_vortex_ind_neg"] = div(F.sum(F.abs(L - h1)).over(_roll(w, 14)), tr_sum)
    if need("detrended_price"):
        s2["trend_dpo"] = F.when(F.col("_c11").isNotNull(), F.col("_c11") - F.avg(C).over(_roll(w, 20)))
    if need("know_sure_thing"):
        smooth = {10: 10, 15: 10, 20: 10, 30: 15}
        for r, m in smooth.items():
            s2[f"_kst{r}"] = F.avg(div(C, F.col(f"_c{r}")) - 1.0).over(_roll(w, m))
    if need("ichimoku"):
        for n in (9, 26, 52):
            s2[f"_mid{n}"] = (F.max(H).over(_roll(w, n)) + F.min(L).over(_roll(w, n))) / 2.0
    if need("commodity_channel"):
        s2["_tp_list"] = F.collect_list(tp).over(_roll(w, 20))
    if need("aroon"):
        s2["_c_list"] = F.collect_list(F.struct(C.alias("c"))).over(_roll(w, 25))
    if need("ultimate_oscillator"):
        bp = C - F.least(L, c1)
        for n in (7, 14, 28):
            s2[f"_uo{n}"] = div(F.sum(bp).over(_roll(w, n)), F.sum(tr).over(_roll(w, n)))
    if need("stochastic", "williams_r"):
        s2["_ll14"] = F.min(L).over(_roll(w, 14))
        s2["_hh14"] = F.max(H).over(_roll(w, 14))
    if need("awesome_oscillator"):
        mid = (H + L) / 2.0
        s2["momentum_ao"] = F.avg(mid).over(_roll(w, 5)) - F.avg(mid).over(_roll(w, 34))
    if need("rate_of_change"):
        s2["momentum_roc"] = 100.0 * (div(C, F.col("_c12")) - 1.0)
    if need("daily_return"):
        s2["others_dr"] = 100.0 * (div(C, c1) - 1.0)
    if need("daily_log_return"):
        s2["others_dlr"] = 100.0 * F.log(div(C, c1))
    if need("cumulative_return"):
        s2["others_cr"] = 100.0 * (div(C, F.col("_first_c")) - 1.0)
    df = df.withColumns(s2)

    # Stage 3: expressions over stage-2 windows.
    s3: dict[str, Column] = {}
    if need("money_flow_index"):
        p, n = F.col("_mf_pos"), F.col("_mf_neg")
        s3["volume_mfi"] = 100.0 * div(p, p + n)
    if need("bollinger_bands"):
        m, sd = F.col("volatility_bbm"), F.col("_bb_sd")
        hi, lo = m + 2.0 * sd, m - 2.0 * sd
        s3["volatility_bbh"], s3["volatility_bbl"] = hi, lo
        s3["volatility_bbw"] = 100.0 * div(hi - lo, m)
        s3["volatility_bbp"] = div(C - lo, hi - lo)
        s3["volatility_bbhi"] = _flag(C > hi)
        s3["volatility_bbli"] = _flag(C < lo)
    if need("keltner_channel"):
        m, r = F.col("volatility_kcc"), F.col("_kc_range")
        hi, lo = m + r, m - r
        s3["volatility_kch"], s3["volatility_kcl"] = hi, lo
        s3["volatility_kcw"] = 100.0 * div(hi - lo, m)
        s3["volatility_kcp"] = div(C - lo, hi - lo)
        s3["volatility_kchi"] = _flag(C > hi)
        s3["volatility_kcli"] = _flag(C < lo)
    if need("donchian_channel"):
        lo, hi = F.col("volatility_dcl"), F.col("volatility_dch")
        s3["volatility_dcm"] = (hi + lo) / 2.0
        s3["volatility_dcw"] = 100.0 * div(hi - lo, F.col("_dc_mean"))
        s3["volatility_dcp"] = div(C - lo, hi - lo)
    if need("ulcer_index"):
        s3["_ui_r"] = 100.0 * (div(C, F.col("_ui_max")) - 1.0)
    if need("vortex"):
        s3["trend_vortex_ind_diff"] = F.col("trend_vortex_ind_pos") - F.col("trend_vortex_ind_neg")
    if need("know_sure_thing"):
        s3["trend_kst"] = 100.0 * (
            F.col("_kst10") + 2.0 * F.col("_kst15") + 3.0 * F.col("_kst20") + 4.0 * F.col("_kst30")
        )
    if need("ichimoku"):
        s3["trend_ichimoku_conv"] = F.col("_mid9")
        s3["trend_ichimoku_base"] = F.col("_mid26")
        s3["trend_ichimoku_a"] = (F.col("_mid9") + F.col("_mid26")) / 2.0
        s3["trend_ichimoku_b"] = F.col("_mid52")
    if need("commodity_channel"):
        values = F.col("_tp_list")
        size = F.size(values).cast("double")
        mean = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x) / size
        mad = F.aggregate(F.transform(values, lambda x: F.abs(x - mean)), F.lit(0.0), lambda acc, x: acc + x) / size
        moved = F.array_min(values) < F.array_max(values)
        s3["trend_cci"] = F.when(tp.isNotNull() & moved, div(tp - mean, 0.015 * mad))
    if need("aroon"):
        closes = F.transform(F.col("_c_list"), lambda s: s["c"])
        up = F.array_position(closes, F.array_max(closes)).cast("double")
        down = F.array_position(closes, F.array_min(closes)).cast("double")
        s3["trend_aroon_up"] = F.when(up > 0, 100.0 * up / 25.0)
        s3["trend_aroon_down"] = F.when(down > 0, 100.0 * down / 25.0)
    if need("ultimate_oscillator"):
        s3["momentum_uo"] = 100.0 * (4.0 * F.col("_uo7") + 2.0 * F.col("_uo14") + F.col("_uo28")) / 7.0
    if need("stochastic"):
        s3["momentum_stoch"] = 100.0 * div(C - F.col("_ll14"), F.col("_hh14") - F.col("_ll14"))
    if need("williams_r"):
        s3["momentum_wr"] = -100.0 * div(F.col("_hh14") - C, F.col("_hh14") - F.col("_ll14"))
    df = df.withColumns(s3)

    # Stage 4: windows over stage-3 values.
    s4: dict[str, Column] = {}
    if need("ease_of_movement"):
        s4["volume_sma_em"] = F.avg("volume_em").over(_roll(w, 14))
    if need("ulcer_index"):
        s4["volatility_ui"] = F.when(
            F.col("_rn") >= 14, F.sqrt(F.avg(F.col("_ui_r") * F.col("_ui_r")).over(_roll(w, 14)))
        )
    if need("know_sure_thing"):
        s4["trend_kst_sig"] = F.avg("trend_kst").over(_roll(w, 9))
    if need("ichimoku"):
        s4["trend_visual_ichimoku_a"] = F.lag("trend_ichimoku_a", 26).over(w)
        s4["trend_visual_ichimoku_b"] = F.lag("trend_ichimoku_b", 26).over(w)
    if need("aroon"):
        s4["trend_aroon_ind"] = F.col("trend_aroon_up") - F.col("trend_aroon_down")
    if need("stochastic"):
        s4["momentum_stoch_signal"] = F.avg("momentum_stoch").over(_roll(w, 3))
    if s4:
        df = df.withColumns(s4)
    if need("know_sure_thing"):
        df = df.withColumn("trend_kst_diff", F.col("trend_kst") - F.col("trend_kst_sig"))

    produced = [c for fam in families for c in WINDOW_FAMILIES[fam]]
    return df.select(*base, *produced), produced


def _fill(df: DataFrame, columns: list[str], key: str, date_col: str) -> DataFrame:
    """Undefined values take the latest earlier defined value, else the fill default."""
    _, cum = _window(key, date_col)
    filled = {}
    for name in columns:
        default = FILL_DEFAULTS[name]
        fallback = F.col("close") if default == "close" else F.lit(float(default))
        value = F.when(~F.isnan(F.col(name)), F.col(name))
        filled[name] = F.coalesce(F.last(value, ignorenulls=True).over(cum), fallback)
    return df.withColumns(filled)


def _scan(df: DataFrame, families: list[str], key: str, fill: bool) -> DataFrame:
    """Recursive families from one grouped pandas pass per symbol (rows sorted by ``date`` inside)."""
    passthrough = df.columns
    new_fields = [T.StructField(name, T.DoubleType()) for fam in families for name in recurrences.FAMILIES[fam]]
    schema = T.StructType([*df.schema.fields, *new_fields])

    def run(pdf):
        return scan_symbol(pdf, families, passthrough, fill)

    return df.groupBy(key).applyInPandas(run, schema)


def add_indicators(
    df: DataFrame,
    names: list[str] | None = None,
    key: str = "symbol",
    date_col: str = "date",
    fill: bool = True,
) -> DataFrame:
    """Append indicator columns (all 86, or the named columns and their families).

    ``df`` needs ``high``, ``low``, ``close`` and ``volume`` and one row per
    key and date. Output columns are filled (see the module docstring);
    with ``fill=False``, rows whose windows are not yet full and undefined values are null instead.
    """
    wanted = ALL_COLUMNS if names is None else list(names)
    families = {COLUMN_FAMILY[n] for n in wanted}
    scan_families = [f for f in recurrences.FAMILIES if f in families]
    window_families = {f for f in families if f in WINDOW_FAMILIES}
    base = list(df.columns)
    out = df if date_col == "date" else df.withColumnRenamed(date_col, "date")
    if scan_families:
        out = _scan(out, scan_families, key, fill)
    if window_families:
        out, produced = _windowed(out, window_families, key, "date")
        if fill:
            out = _fill(out, produced, key, "date")
    if not fill:
        row = F.row_number().over(Window.partitionBy(key).orderBy("date"))
        out = out.withColumn("_row", row)
        out = out.withColumns({n: F.when((F.col("_row") >= full_from_row(n)) & ~F.isnan(n), F.col(n)) for n in wanted})
    if date_col != "date":
        out = out.withColumnRenamed("date", date_col)
    return out.select(*base, *wanted)

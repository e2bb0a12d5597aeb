"""Market studies and unfilled indicators on small or landed tables, against plain Python."""

from __future__ import annotations

import numpy as np

from marketframe.operators import indicators as ind
from marketframe.operators import recurrences, studies
from marketframe.plans import indicators, studies as study_jobs
from marketframe.plans.common import crypto_history, history


def test_unfilled_values_are_null_and_the_rest_equals_the_filled_ones(spark, sf0001):
    rows = history(spark, sf0001).cache()
    names = ["momentum_rsi", "volatility_bbm", "trend_macd", "trend_psar_up", "trend_cci"]
    keys = ["symbol", "date"]
    filled = ind.add_indicators(rows, names).select(*keys, *names).toPandas().sort_values(keys, ignore_index=True)
    bare = ind.add_indicators(rows, names, fill=False).select(*keys, *names).toPandas().sort_values(keys, ignore_index=True)
    for name in names:
        known = bare[name].notna()
        assert 0 < known.sum() < len(bare)
        assert np.allclose(bare[name][known], filled[name][known])
    assert bare.groupby("symbol").head(19)["volatility_bbm"].isna().all()
    assert bare.groupby("symbol").nth(19)["volatility_bbm"].notna().all()


def test_stops_start_at_the_first_complete_bar():
    nan = np.nan
    high, low, close = np.array([10.0, 11, 12, 13, 9]), np.array([8.0, 9, 10, 11, 5]), np.array([9.0, 10, 11, 12, 6])
    short = recurrences.parabolic_sar(high, low, close)
    late = recurrences.parabolic_sar(*(np.concatenate([[nan, nan], x]) for x in (high, low, close)))
    for a, b in zip(short, late):
        assert np.array_equal(a, b[2:], equal_nan=True)
    # Row 3: 10 + 0.02 * (10 - 10), capped at the lows 8 and 9; its high of 12 is the new extreme.
    assert short[0][2] == 8.0 and short[2][2] == 1.0
    assert np.isclose(short[0][3], 8.0 + 0.04 * (12 - 8))
    assert short[1][4] == 13.0 and short[3][4] == 1.0


def test_predictiveness_equals_numpy(spark, sf0001):
    found = {r.indicator: r for r in study_jobs.indicator_predictiveness(spark, sf0001).collect()}
    names = ["momentum_rsi", "others_dr"]
    rows = ind.add_indicators(crypto_history(spark, sf0001), names).toPandas().sort_values(["symbol", "date"])
    for name in names:
        each = []
        for _, coin in rows.groupby("symbol"):
            close, value = coin["close"].to_numpy(), coin[name].to_numpy()
            last = int(np.floor(0.7 * len(coin)))
            at = np.arange(100, min(last, len(coin) - 2) + 1)
            if len(at) < 2:
                continue
            target = close[at + 1] / close[at] - 1
            if np.ptp(target) > 0 and np.ptp(value[at]) > 0:
                each.append(np.corrcoef(value[at], target)[0, 1])
        assert found[name].coins == len(each)
        assert np.isclose(found[name].mean_r, np.mean(each)) and np.isclose(found[name].mean_abs_r, np.mean(np.abs(each)))


def test_equal_values_have_no_correlation(spark):
    rows = [("A", 0.1, 5.0, 1.0), ("A", 0.2, 5.0, 2.0), ("A", None, 6.0, 9.0), ("B", 0.3, 5.0, 2.0), ("B", 0.1, 5.0, None)]
    values = spark.createDataFrame(rows, "symbol string, target double, x double, y double")
    found = studies.indicator_predictiveness(values, ["x", "y"]).collect()
    assert [(r.indicator, r.coins, round(r.mean_r, 9)) for r in found] == [("y", 1, 1.0)]


def test_a_coin_that_stands_still_has_no_sensitivity(spark):
    days = "sequence(date'2024-01-01', date'2024-03-31')"
    closes = spark.sql(f"select explode(array('A', 'B')) symbol, d date from (select explode({days}) d)")
    closes = closes.selectExpr("symbol", "date", "if(symbol = 'A', 5D, 10D + day(date)) close")
    macro = spark.sql(f"select 'S' series_code, d obs_date, 20D + 2 * day(d) close from (select explode({days}) d)")
    rows = studies.macro_sensitivity(closes, macro).toPandas()
    assert rows.groupby("symbol").size().to_dict() == {"A": 31, "B": 31}
    assert rows[rows.symbol == "A"][["correlation", "beta"]].isna().all().all()
    assert np.allclose(rows[rows.symbol == "B"][["correlation", "beta"]], 1.0)


def test_the_unfilled_job_has_every_indicator(spark, sf0001):
    assert indicators.indicators_unfilled(spark, sf0001).columns == ["symbol", "date", *ind.ALL_COLUMNS]

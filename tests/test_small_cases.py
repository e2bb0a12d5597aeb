"""Small hand-checked cases for the operators."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from marketframe.functions import round_half_even
from marketframe.operators import forecast as fc
from marketframe.operators import gaps
from marketframe.operators.indicators import add_indicators

D = dt.date
BAR = "symbol string, date date, open double, high double, low double, close double, adj_close double, volume double"


def test_gap_fill_carries_each_column_forward(spark):
    nan = float("nan")
    rows = [
        ("A", D(2022, 1, 6), 9.0, 9.0, 9.0, 9.0, None, 50.0),
        ("A", D(2022, 1, 7), 10.0, 10.0, 10.0, 10.0, 10.0, 100.0),
        ("A", D(2022, 1, 9), 99.0, 99.0, 99.0, 99.0, nan, 999.0),
        ("A", D(2022, 1, 10), 12.0, 12.0, 12.0, 12.0, 12.0, None),
    ]
    raw = spark.createDataFrame(
        [(s, d, o, h, low, c, a, v, dt.datetime(2022, 1, 12)) for s, d, o, h, low, c, a, v in rows],
        "symbol string, bar_date date, open double, high double, low double, close double, "
        "adj_close double, volume double, loaded_at timestamp_ntz",
    )
    from marketframe.operators.bars import clean_daily_bars

    out = gaps.daily_history(clean_daily_bars(raw), "2022-01-11").orderBy("date").collect()
    assert [r.date for r in out] == [D(2022, 1, d) for d in range(7, 12)]
    assert [r.close for r in out] == [10.0, 10.0, 10.0, 12.0, 12.0]
    assert [r.volume for r in out] == [100.0] * 5
    assert [r.is_filled for r in out] == [False, True, True, False, True]


def test_gap_fill_is_idempotent_and_filled_on_matches(spark):
    rows = [("A", D(2022, 1, 3), 1.0, 2.0, 0.5, 1.5, 1.5, None), ("A", D(2022, 1, 6), None, 3.0, 1.0, 2.5, 2.5, 7.0)]
    bars = spark.createDataFrame(rows, BAR)
    once = gaps.daily_history(bars, "2022-01-09")
    twice = gaps.daily_history(once.drop("is_filled"), "2022-01-09")
    assert sorted(once.drop("is_filled").collect()) == sorted(twice.drop("is_filled").collect())
    last = gaps.filled_on(bars, "2022-01-09").collect()[0]
    expected = once.where(F.col("date") == D(2022, 1, 9)).collect()[0]
    assert last.asDict() == expected.asDict()


def test_indicator_table(spark):
    rows = [(11, 9, 10, 100), (13, 10, 12, 200), (12, 10, 11, 100), (12, 12, 12, 0), (16, 12, 15, 400)]
    df = spark.createDataFrame(
        [("A", D(2022, 1, i + 1), float(h), float(low), float(c), float(v)) for i, (h, low, c, v) in enumerate(rows)],
        "symbol string, date date, high double, low double, close double, volume double",
    )
    cols = ["others_dr", "volume_obv", "volume_cmf", "volume_em", "volume_fi", "volatility_bbw", "trend_macd"]
    got = [[r[c] for c in cols] for r in add_indicators(df, cols).orderBy("date").collect()]
    expected = [
        [0, 100, 0, 0, 0, 0, 0],
        [20, 300, 0.222222, 2250000, 400, 36.363636, 0.159544],
        [-8.333333, 200, 0.166667, -1000000, 328.571429, 29.690785, 0.202953],
        [9.090909, 200, 0.166667, -1000000, 281.632653, 29.481109, 0.314422],
        [25, 600, 0.333333, 2000000, 412.827988, 55.777335, 0.637488],
    ]
    for g, e in zip(got, expected):
        assert g == pytest.approx(e, abs=1e-6)


@pytest.mark.parametrize(
    "n, sizes, samples",
    [
        (90, (63, 14, 13), (3, 0, 0)),
        (406, (285, 61, 60), (225, 1, 0)),
        (407, (285, 61, 61), (225, 1, 1)),
        (1000, (701, 149, 150), (641, 89, 90)),
        (2499, (1750, 375, 374), (1690, 315, 314)),
    ],
)
def test_split_and_sample_counts(spark, n, sizes, samples):
    start = D(2000, 1, 1)
    df = spark.createDataFrame(
        [("A", start + dt.timedelta(days=i), float(i % 17)) for i in range(n)], "symbol string, date date, close double"
    )
    series = fc.scaled_series(df)
    split = {r.split: r["count"] for r in series.groupBy("split").count().collect()}
    assert (split.get("train", 0), split.get("validation", 0), split.get("test", 0)) == sizes
    got = {r.split: r["count"] for r in fc.lag_samples(series).groupBy("split").count().collect()}
    assert (got.get("train", 0), got.get("validation", 0), got.get("test", 0)) == samples


def test_fit_residuals_are_orthogonal_to_lags(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    x = np.zeros(900)
    for i in range(2, 900):
        x[i] = 0.6 * x[i - 1] - 0.2 * x[i - 2] + rng.normal()
    df = spark.createDataFrame(
        [("A", D(2000, 1, 1) + dt.timedelta(days=i), float(v)) for i, v in enumerate(x)],
        "symbol string, date date, close double",
    )
    samples = fc.lag_samples(fc.scaled_series(df))
    model = fc.fit_autoregression(samples).collect()[0]
    train = samples.where(F.col("split") == "train").select("lags", "label").toPandas()
    lags = np.vstack(train["lags"].to_numpy())
    resid = train["label"].to_numpy() - (model.intercept + lags @ np.array(model.coefficients))
    assert abs(resid.sum()) < 1e-8
    assert np.abs(lags.T @ resid).max() < 1e-8
    assert model.coefficients[-1] == pytest.approx(0.6, abs=0.1)


def test_minmax_scaling_round_trip(spark):
    df = spark.createDataFrame([("A", 10.0, 7.0), ("A", 15.0, 7.0), ("A", 20.0, 7.0)], "symbol string, x double, k double")
    got = fc.minmax_scale(df, ["x", "k"]).orderBy("x").collect()
    assert [r.x for r in got] == [0.0, 0.5, 1.0]
    assert [r.k for r in got] == [0.0, 0.0, 0.0]
    back = spark.range(1).select(fc.unscale(F.lit(1.2), F.lit(10.0), F.lit(20.0)).alias("v")).collect()[0].v
    assert back == pytest.approx(22.0)


def test_round_half_even(spark):
    got = spark.createDataFrame([(0.03125,), (0.09375,), (1.23456,), (None,)], "x double").select(
        round_half_even("x").alias("r")
    )
    assert [r.r for r in got.collect()] == [0.0312, 0.0938, 1.2346, None]


def test_nan_prices_count_as_missing(spark):
    from marketframe.operators.bars import clean_daily_bars

    raw = spark.createDataFrame(
        [
            (" A ", D(2022, 1, 3), math.nan, 2.0, 1.0, 1.5, 1.5, 1.0, dt.datetime(2022, 1, 4)),
            ("A", D(2022, 1, 3), 1.0, 2.0, 1.0, 1.7, math.nan, 1.0, dt.datetime(2022, 1, 9)),
            ("A", D(2022, 1, 4), 1.0, 0.5, 1.0, 1.7, 1.7, 1.0, dt.datetime(2022, 1, 9)),
        ],
        "symbol string, bar_date date, open double, high double, low double, close double, "
        "adj_close double, volume double, loaded_at timestamp_ntz",
    )
    rows = clean_daily_bars(raw).collect()
    assert len(rows) == 1
    assert rows[0].symbol == "A" and rows[0].open is None and rows[0].close == 1.5

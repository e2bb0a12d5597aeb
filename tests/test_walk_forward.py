"""The monthly backtest against direct fits on all earlier samples. The price series are made up for the test."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from marketframe.operators.forecast import feature_ranges, minmax_scale

DAYS = pd.date_range("2021-01-17", periods=640)
NOISE = np.random.default_rng(5).normal(size=len(DAYS))
SERIES = {
    "walk": 50 * np.exp(np.cumsum(NOISE) / 50),
    "tiny": 1e-6 * np.exp(np.cumsum(NOISE) / 30),
    "flat": np.full(len(DAYS), 7.1),
    "ramp": 3.0 + 0.1 * np.arange(len(DAYS)),
    "wave": 100 + 5 * np.sin(np.arange(len(DAYS)) / 9),
    "step": np.where(np.arange(len(DAYS)) < 300, 2.0, 5.5),
}


def direct(closes: np.ndarray) -> list[tuple]:
    """Month by month: scale by the earlier days' range, fit all earlier samples at once, predict the month."""
    out = []
    months = DAYS.to_period("M")
    for month in months.unique():
        own = np.flatnonzero(months == month)
        train = closes[: own[0]]
        if len(train) - 60 < 365:
            continue
        lo, hi = train.min(), train.max()
        scaled = (closes - lo) / (hi - lo) if hi > lo else np.zeros(len(closes))
        x = np.array([scaled[i - 60 : i] for i in range(60, len(train))])
        y = scaled[60 : len(train)]
        coef = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=None)[0]
        guess = [y.mean() + (scaled[i - 60 : i] - x.mean(axis=0)) @ coef for i in own]
        error = np.abs(np.array(guess) * (hi - lo) + lo - closes[own]).mean()
        out.append((month.start_time.date(), len(y), len(own), error, np.abs(closes[own - 1] - closes[own]).mean()))
    return out


def frame(spark, days=len(DAYS)):
    rows = [(s, d.date(), float(c)) for s, closes in SERIES.items() for d, c in zip(DAYS[:days], closes)]
    rows += [("late", DAYS[0].date(), None), ("late", DAYS[1].date(), 4.0)]
    return spark.createDataFrame(rows, "symbol string, date date, close double")


def test_scaling_by_given_ranges(spark):
    df = frame(spark)
    ranges = feature_ranges(df.where("date < '2021-06-01' and symbol in ('walk', 'flat')"), ["close"])
    got = minmax_scale(df, ["close"], ranges=ranges).where("date = '2022-01-01'").collect()
    got = {r.symbol: r.close for r in got}
    train = SERIES["walk"][DAYS < "2021-06-01"]
    now = SERIES["walk"][np.flatnonzero(DAYS == "2022-01-01")[0]]
    assert got["walk"] == pytest.approx((now - train.min()) / (train.max() - train.min()))
    assert got["flat"] == 0.0 and got["ramp"] is None

"""The forecasting chain against NumPy code written from its definition.

Two made-up random-walk series: samples, per-coin fits, test-split scoring,
the backtest table and the error table must match the by-hand results.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketframe.operators import forecast as fc

LOOKBACK = 60


def _walk(n, seed):
    rng = np.random.default_rng(seed)
    return 100.0 + np.cumsum(rng.normal(size=n))


def _by_hand(closes):
    n = len(closes)
    lo, hi = closes.min(), closes.max()
    s = (closes - lo) / (hi - lo)
    split = ["train" if i <= 0.7 * n else "test" if i >= 0.85 * n else "validation" for i in range(n)]
    start = {}
    for i, name in enumerate(split):
        start.setdefault(name, i)
    samples = [i for i in range(n) if i - start[split[i]] >= LOOKBACK]
    train = [i for i in samples if split[i] == "train"]
    x = np.array([s[i - LOOKBACK : i] for i in train])
    y = s[train]
    coef, *_ = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=None)
    intercept = y.mean() - x.mean(axis=0) @ coef
    predicted = {i: intercept + s[i - LOOKBACK : i] @ coef for i in samples}
    return s, split, samples, predicted, lo, hi


@pytest.fixture(scope="module")
def series_data():
    return {"A": _walk(600, 1), "B": _walk(450, 2)}


@pytest.fixture(scope="module")
def scaled(spark, series_data):
    start = dt.date(2001, 1, 1)
    rows = [
        (sym, start + dt.timedelta(days=i), float(v)) for sym, closes in series_data.items() for i, v in enumerate(closes)
    ]
    return fc.scaled_series(spark.createDataFrame(rows, "symbol string, date date, close double"))


def test_samples_fit_and_scores(spark, series_data, scaled):
    samples = fc.lag_samples(scaled)
    fitted = fc.fit_autoregression(samples)
    models = {r.symbol: r for r in fitted.collect()}
    backtest = fc.backtest_table(fc.predict(samples.where(F.col("split") == "test"), fitted)).collect()
    held_out = fc.predict(samples.where(F.col("split") != "train"), fitted)
    errors = {(r.symbol, r.split): r for r in fc.forecast_errors(held_out).collect()}
    got_samples = {(r.symbol, r.date): r for r in samples.collect()}
    start = dt.date(2001, 1, 1)
    for sym, closes in series_data.items():
        s, split, idx, predicted, lo, hi = _by_hand(closes)
        mine = {k: v for k, v in got_samples.items() if k[0] == sym}
        assert sorted(d for _, d in mine) == [start + dt.timedelta(days=i) for i in idx]
        for i in idx:
            row = mine[(sym, start + dt.timedelta(days=i))]
            assert row.split == split[i]
            assert row.lags == pytest.approx(list(s[i - LOOKBACK : i]), abs=1e-12)
            assert row.label == pytest.approx(s[i], abs=1e-12)
        assert models[sym].n_train == sum(1 for i in idx if split[i] == "train")
        test_days = [i for i in idx if split[i] == "test"]
        rows = sorted((r for r in backtest if r.symbol == sym), key=lambda r: r.day)
        assert [r.day for r in rows] == list(range(1, len(test_days) + 1))
        for r, i in zip(rows, test_days):
            assert r.date == start + dt.timedelta(days=i)
            assert r.predicted_scaled == pytest.approx(predicted[i], abs=1e-9)
            assert r.predicted == pytest.approx(predicted[i] * (hi - lo) + lo, abs=1e-7)
            assert r.actual == pytest.approx(closes[i], abs=1e-9)
        for name in ("validation", "test"):
            days = [i for i in idx if split[i] == name]
            err = np.array([predicted[i] * (hi - lo) + lo - closes[i] for i in days])
            row = errors[(sym, name)]
            assert row.n == len(days)
            assert row.mse == pytest.approx(float(np.mean(err**2)), rel=1e-7)
            assert row.mae == pytest.approx(float(np.mean(np.abs(err))), rel=1e-7)


def test_next_day_forecast_uses_the_last_sixty_closes(spark, series_data, scaled):
    models = fc.fit_autoregression(fc.lag_samples(scaled))
    got = {
        r.symbol: r.p
        for r in fc.predict(fc.recent_lags(scaled), models)
        .select("symbol", fc.unscale("predicted_scaled", "min_value", "max_value").alias("p"))
        .collect()
    }
    for sym, closes in series_data.items():
        s, split, idx, _, lo, hi = _by_hand(closes)
        train = [i for i in idx if split[i] == "train"]
        x = np.array([s[i - LOOKBACK : i] for i in train])
        y = s[train]
        coef, *_ = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=None)
        nxt = (y.mean() - x.mean(axis=0) @ coef) + s[-LOOKBACK:] @ coef
        assert got[sym] == pytest.approx(nxt * (hi - lo) + lo, abs=1e-7)

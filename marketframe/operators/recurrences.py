"""Recursive indicators computed per symbol inside one grouped pandas pass.

A SQL window cannot read its own previous output, which exponential and
Wilder averages, KAMA and the parabolic stop-and-reverse all need. These are
computed here on NumPy arrays of one symbol's rows, sorted by date. A group
is one symbol's daily history, so its size is bounded by the number of
calendar days covered (about 36,500 rows per century), not by data volume.

Missing inputs are NaN. Every average skips them: its state is left
unchanged on a missing input, which is the same as running it over the
present values only and carrying the result forward.
"""

from __future__ import annotations

import sys
import warnings

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Grouped-map bodies from this module run in Python workers; ship their code
# with each task so that workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def shift(x: np.ndarray, k: int = 1) -> np.ndarray:
    out = np.full_like(x, np.nan)
    if k < len(x):
        out[k:] = x[: len(x) - k]
    return out


def safe_div(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a / b with NaN where b is 0 or either side is missing."""
    with np.errstate(divide="ignore", invalid="ignore"):
        out = np.where(b == 0, np.nan, a / np.where(b == 0, 1.0, b))
    return out


def ema(x: np.ndarray, n: int | None = None, alpha: float | None = None) -> np.ndarray:
    """Exponential average e = (1-a)*e[1] + a*x, seeded with the first present x."""
    a = alpha if alpha is not None else 2.0 / (n + 1)
    out = np.full(len(x), np.nan)
    e = None
    for i, v in enumerate(x.tolist()):
        if v == v:
            e = v if e is None else (1.0 - a) * e + a * v
        if e is not None:
            out[i] = e
    return out


def wilder(x: np.ndarray, n: int, literal_weights: bool = False) -> np.ndarray:
    """Wilder average seeded with the mean of its first ``n`` present inputs.

    After the seed, w = w[1] + (x - w[1])/n, or (w[1]*(n-1) + x)/n with
    ``literal_weights``; both are the same average written two ways.
    """
    out = np.full(len(x), np.nan)
    seed: list[float] = []
    w = None
    for i, v in enumerate(x.tolist()):
        if v == v:
            if w is None:
                seed.append(v)
                if len(seed) == n:
                    w = sum(seed) / n
            elif literal_weights:
                w = (w * (n - 1) + v) / n
            else:
                w = w + (v - w) / n
        if w is not None:
            out[i] = w
    return out


def _windows(x: np.ndarray, n: int) -> np.ndarray:
    padded = np.concatenate([np.full(n - 1, np.nan), x])
    return np.lib.stride_tricks.sliding_window_view(padded, n)


def rolling_sum(x: np.ndarray, n: int) -> np.ndarray:
    """Sum of the present values among the last ``n`` rows; NaN when none is present."""
    win = _windows(x, n)
    present = (~np.isnan(win)).sum(axis=1)
    return np.where(present > 0, np.nansum(win, axis=1), np.nan)


def rolling_mean(x: np.ndarray, n: int) -> np.ndarray:
    """Mean of the present values among the last ``n`` rows; NaN when none is present."""
    win = _windows(x, n)
    present = (~np.isnan(win)).sum(axis=1)
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.where(present > 0, np.nansum(win, axis=1) / np.maximum(present, 1), np.nan)


def full_stochastic(x: np.ndarray, n: int, scale: float = 100.0) -> np.ndarray:
    """scale*(x - min)/(max - min) over the last ``n`` rows, only when all ``n`` are present."""
    win = _windows(x, n)
    full = (~np.isnan(win)).all(axis=1)
    with warnings.catch_warnings():
        warnings.simplefilter("ignore", RuntimeWarning)
        lo = np.nanmin(win, axis=1)
        hi = np.nanmax(win, axis=1)
    value = scale * safe_div(x - lo, hi - lo)
    return np.where(full, value, np.nan)


def true_range(h: np.ndarray, low: np.ndarray, c1: np.ndarray) -> np.ndarray:
    """Greatest of H-L, |H-C[1]| and |L-C[1]| over the terms present."""
    with warnings.catch_warnings():
        warnings.simplefilter("ignore", RuntimeWarning)
        return np.fmax(np.fmax(h - low, np.abs(h - c1)), np.abs(low - c1))


def average_true_range(tr: np.ndarray, n: int = 10) -> np.ndarray:
    """Undefined before row n, the mean of the first n true ranges on row n, then Wilder's update."""
    return wilder(tr, n, literal_weights=True)


def adx(h, low, tr, n: int = 14):
    """Average directional index and the two directional indicators (Wilder).

    Directional movement and the true range enter from the second row on.
    """
    dh = h - shift(h)
    dl = low - shift(low)
    missing = np.isnan(dh) | np.isnan(dl)
    with np.errstate(invalid="ignore"):
        plus = np.where(dh > np.maximum(-dl, 0.0), dh, 0.0)
        minus = np.where(-dl > np.maximum(dh, 0.0), -dl, 0.0)
    plus[missing] = np.nan
    minus[missing] = np.nan
    tr_in = tr.copy()
    if len(tr_in):
        tr_in[0] = np.nan
    w_tr = wilder(tr_in, n)
    pos = 100.0 * safe_div(wilder(plus, n), w_tr)
    neg = 100.0 * safe_div(wilder(minus, n), w_tr)
    dx = 100.0 * safe_div(np.abs(pos - neg), pos + neg)
    return wilder(dx, n), pos, neg


def kama(c: np.ndarray, n: int = 10, fast: int = 2, slow: int = 30) -> np.ndarray:
    """Kaufman adaptive average, started with the close on the first row that has C[n]."""
    dc = np.abs(c - shift(c))
    change = np.abs(c - shift(c, n))
    volatility = rolling_sum(dc, n)
    er = np.where(volatility == 0, 0.0, safe_div(change, volatility))
    fast_a, slow_a = 2.0 / (fast + 1), 2.0 / (slow + 1)
    alpha = (er * (fast_a - slow_a) + slow_a) ** 2
    out = np.full(len(c), np.nan)
    k = None
    start = np.isnan(shift(c, n))
    for i in range(len(c)):
        if k is None:
            if not start[i] and c[i] == c[i]:
                k = float(c[i])
        elif c[i] == c[i] and alpha[i] == alpha[i]:
            k = k + alpha[i] * (c[i] - k)
        if k is not None:
            out[i] = k
    return out


def parabolic_sar(h, low, c, step: float = 0.02, max_step: float = 0.2):
    """Wilder's parabolic stop and reverse.

    Starts on the third row, counted from the first with high, low and close, in an up trend, with the stop at the second close
    and the extreme point at the first high. Each row moves the stop toward the
    extreme point by the acceleration factor; a price through the stop reverses
    the trend, puts the stop at the old extreme point and resets the factor.
    A new extreme raises the factor by ``step`` up to ``max_step``, and the stop
    never enters the two previous bars' range. Returns the stop level in up
    trends, in down trends, and flags on the first row of each trend.
    """
    n = len(c)
    up_level = np.full(n, np.nan)
    down_level = np.full(n, np.nan)
    up_flag = np.full(n, np.nan)
    down_flag = np.full(n, np.nan)
    complete = np.flatnonzero(np.isfinite(h) & np.isfinite(low) & np.isfinite(c))
    first = int(complete[0]) if len(complete) else n
    if n - first < 3:
        return up_level, down_level, up_flag, down_flag
    rising = True
    sar = c[first + 1]
    ep = h[first]
    af = step
    previous_trend = None
    for i in range(first + 2, n):
        if not (h[i] == h[i] and low[i] == low[i]) or sar != sar or ep != ep:
            if sar != sar:
                sar = c[i]
            if ep != ep:
                ep = h[i] if rising else low[i]
            continue
        sar = sar + af * (ep - sar)
        # The stop may not lie inside the range of the two bars before; only then is it tested.
        if rising:
            sar = np.fmin(sar, np.fmin(low[i - 1], low[i - 2]))
            if low[i] < sar:
                rising, sar, ep, af = False, ep, low[i], step
            else:
                if h[i] > ep:
                    ep = h[i]
                    af = min(af + step, max_step)
        else:
            sar = np.fmax(sar, np.fmax(h[i - 1], h[i - 2]))
            if h[i] > sar:
                rising, sar, ep, af = True, ep, h[i], step
            else:
                if low[i] < ep:
                    ep = low[i]
                    af = min(af + step, max_step)
        if rising:
            up_level[i] = sar
        else:
            down_level[i] = sar
        up_flag[i] = 1.0 if rising and previous_trend is not True else 0.0
        down_flag[i] = 1.0 if (not rising) and previous_trend is not False else 0.0
        previous_trend = rising
    return up_level, down_level, up_flag, down_flag


# Columns produced by each recursive family, with their fill default:
# a number, or "close" for the row's own close.
FAMILIES = {
    "force_index": {"volume_fi": 0.0},
    "average_true_range": {"volatility_atr": 0.0},
    "macd": {"trend_macd": 0.0, "trend_macd_signal": 0.0, "trend_macd_diff": 0.0},
    "exponential_moving_averages": {"trend_ema_fast": "close", "trend_ema_slow": "close"},
    "trix": {"trend_trix": 0.0},
    "mass_index": {"trend_mass_index": 0.0},
    "schaff_trend_cycle": {"trend_stc": 0.0},
    "adx": {"trend_adx": 0.0, "trend_adx_pos": 0.0, "trend_adx_neg": 0.0},
    "parabolic_sar": {
        "trend_psar_up": "close",
        "trend_psar_down": "close",
        "trend_psar_up_indicator": 0.0,
        "trend_psar_down_indicator": 0.0,
    },
    "rsi": {"momentum_rsi": 50.0},
    "stochastic_rsi": {"momentum_stoch_rsi": 0.0, "momentum_stoch_rsi_k": 0.0, "momentum_stoch_rsi_d": 0.0},
    "true_strength": {"momentum_tsi": 0.0},
    "price_oscillator": {"momentum_ppo": 0.0, "momentum_ppo_signal": 0.0, "momentum_ppo_hist": 0.0},
    "volume_oscillator": {"momentum_pvo": 0.0, "momentum_pvo_signal": 0.0, "momentum_pvo_hist": 0.0},
    "kama": {"momentum_kama": "close"},
}

# Stop levels and trend-start flags are not carried into the opposite trend:
# an undefined level shows the close and an undefined flag is 0.
NO_CARRY = {"trend_psar_up", "trend_psar_down", "trend_psar_up_indicator", "trend_psar_down_indicator"}


def _rsi(dc: np.ndarray, n: int = 14) -> np.ndarray:
    gain = np.where(np.isnan(dc), np.nan, np.maximum(dc, 0.0))
    loss = np.where(np.isnan(dc), np.nan, np.maximum(-dc, 0.0))
    if len(dc):
        gain[0] = 0.0
        loss[0] = 0.0
    up = ema(gain, alpha=1.0 / n)
    down = ema(loss, alpha=1.0 / n)
    index = np.where(down == 0, 100.0, 100.0 * safe_div(up, up + down))
    # Both averages shrink alike while the close stands still, so the index stays as it is.
    changed = np.flatnonzero(~(dc == 0) | (np.arange(len(dc)) == 0))
    return index[changed[np.searchsorted(changed, np.arange(len(dc)), "right") - 1]] if len(dc) else index


def compute_families(pdf: pd.DataFrame, families: list[str]) -> dict[str, np.ndarray]:
    """Raw (unfilled) values of the requested families for one symbol, rows sorted by date."""
    h = pdf["high"].to_numpy(dtype="float64", na_value=np.nan)
    low = pdf["low"].to_numpy(dtype="float64", na_value=np.nan)
    c = pdf["close"].to_numpy(dtype="float64", na_value=np.nan)
    v = pdf["volume"].to_numpy(dtype="float64", na_value=np.nan)
    c1 = shift(c)
    dc = c - c1
    out: dict[str, np.ndarray] = {}
    cache: dict = {}

    def close_ema(n):
        if ("c", n) not in cache:
            cache[("c", n)] = ema(c, n)
        return cache[("c", n)]

    want = set(families)
    if "force_index" in want:
        out["volume_fi"] = ema(dc * v, 13)
    if want & {"average_true_range", "adx"}:
        tr = true_range(h, low, c1)
        if "average_true_range" in want:
            out["volatility_atr"] = average_true_range(tr, 10)
        if "adx" in want:
            out["trend_adx"], out["trend_adx_pos"], out["trend_adx_neg"] = adx(h, low, tr, 14)
    if "macd" in want:
        line = close_ema(12) - close_ema(26)
        signal = ema(line, 9)
        out["trend_macd"], out["trend_macd_signal"], out["trend_macd_diff"] = line, signal, line - signal
    if "exponential_moving_averages" in want:
        out["trend_ema_fast"], out["trend_ema_slow"] = close_ema(12), close_ema(26)
    if "trix" in want:
        triple = ema(ema(close_ema(15), 15), 15)
        out["trend_trix"] = 100.0 * (safe_div(triple, shift(triple)) - 1.0)
    if "mass_index" in want:
        single = ema(h - low, 9)
        out["trend_mass_index"] = rolling_sum(safe_div(single, ema(single, 9)), 25)
    if "schaff_trend_cycle" in want:
        m = close_ema(23) - close_ema(50)
        k = ema(full_stochastic(m, 10), 3)
        out["trend_stc"] = ema(full_stochastic(k, 10), 3)
    if "parabolic_sar" in want:
        (
            out["trend_psar_up"],
            out["trend_psar_down"],
            out["trend_psar_up_indicator"],
            out["trend_psar_down_indicator"],
        ) = parabolic_sar(h, low, c)
    if want & {"rsi", "stochastic_rsi"}:
        r = _rsi(dc, 14)
        if "rsi" in want:
            out["momentum_rsi"] = r
        if "stochastic_rsi" in want:
            st = full_stochastic(r, 14, scale=1.0)
            k = rolling_mean(st, 3)
            out["momentum_stoch_rsi"], out["momentum_stoch_rsi_k"], out["momentum_stoch_rsi_d"] = (
                st,
                k,
                rolling_mean(k, 3),
            )
    if "true_strength" in want:
        num = ema(ema(dc, 25), 13)
        den = ema(ema(np.abs(dc), 25), 13)
        out["momentum_tsi"] = 100.0 * safe_div(num, den)
    if "price_oscillator" in want:
        ppo = 100.0 * (safe_div(close_ema(12), close_ema(26)) - 1.0)
        sig = ema(ppo, 9)
        out["momentum_ppo"], out["momentum_ppo_signal"], out["momentum_ppo_hist"] = ppo, sig, ppo - sig
    if "volume_oscillator" in want:
        pvo = 100.0 * (safe_div(ema(v, 12), ema(v, 26)) - 1.0)
        sig = ema(pvo, 9)
        out["momentum_pvo"], out["momentum_pvo_signal"], out["momentum_pvo_hist"] = pvo, sig, pvo - sig
    if "kama" in want:
        out["momentum_kama"] = kama(c, 10, 2, 30)
    return out


def fill_column(values: np.ndarray, default, close: np.ndarray, carry: bool = True) -> np.ndarray:
    """Undefined values take the latest earlier defined value, else the default."""
    s = pd.Series(np.where(np.isfinite(values), values, np.nan))
    if carry:
        s = s.ffill()
    fallback = close if default == "close" else np.full(len(s), float(default))
    return np.where(s.isna().to_numpy(), fallback, s.to_numpy())


def scan_symbol(pdf: pd.DataFrame, families: list[str], passthrough: list[str], fill: bool = True) -> pd.DataFrame:
    """Grouped-map body: one symbol's rows in, the same rows with recursive columns out, filled if asked for."""
    pdf = pdf.sort_values("date", kind="stable").reset_index(drop=True)
    raw = compute_families(pdf, families)
    close = pdf["close"].to_numpy(dtype="float64", na_value=np.nan)
    result = pdf[passthrough].copy()
    for family in families:
        for name, default in FAMILIES[family].items():
            if fill:
                result[name] = fill_column(raw[name], default, close, carry=name not in NO_CARRY)
            else:
                result[name] = np.where(np.isfinite(raw[name]), raw[name], np.nan)
    return result

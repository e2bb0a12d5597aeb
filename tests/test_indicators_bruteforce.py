"""Indicators against plain-Python loops written from their definitions.

The input is a made-up series with awkward rows: a missing first close, flat
bars, zero volume and repeated prices.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from marketframe.operators.indicators import add_indicators


def _series(n=160, seed=3):
    rng = random.Random(seed)
    rows, price = [], 100.0
    for i in range(n):
        price = max(1.0, price + rng.uniform(-3, 3))
        hi, lo = price + rng.uniform(0, 2), price - rng.uniform(0, 2)
        vol = float(rng.choice([0, 0, 50, 120, 300, 800]))
        if i % 17 == 5:  # flat bar
            hi = lo = price
        rows.append([hi, lo, price, vol])
    rows[0][2] = None  # missing first close
    return rows


def _avail(x, i, n):
    return [v for v in x[max(0, i - n + 1) : i + 1] if v is not None]


def _lag(x, i, k):
    return x[i - k] if i - k >= 0 else None


def _div(a, b):
    if a is None or b is None or b == 0:
        return None
    return a / b


def _fill(raw, default):
    out, last = [], None
    for i, v in enumerate(raw):
        if v is not None and not (isinstance(v, float) and math.isnan(v)):
            last = v
        out.append(last if last is not None else (default[i] if isinstance(default, list) else default))
    return out


def _ema(x, n=None, a=None):
    a = a if a is not None else 2 / (n + 1)
    out, e = [], None
    for v in x:
        if v is not None:
            e = v if e is None else (1 - a) * e + a * v
        out.append(e)
    return out


def _wilder(x, n):
    out, seed, w = [], [], None
    for v in x:
        if v is not None:
            if w is None:
                seed.append(v)
                if len(seed) == n:
                    w = sum(seed) / n
            else:
                w = w + (v - w) / n
        out.append(w)
    return out


def _tr(H, L, C, i):
    c1 = _lag(C, i, 1)
    terms = [H[i] - L[i]] + ([abs(H[i] - c1), abs(L[i] - c1)] if c1 is not None else [])
    return max(terms)


def _expected(rows):
    H = [r[0] for r in rows]
    L = [r[1] for r in rows]
    C = [r[2] for r in rows]
    V = [r[3] for r in rows]
    n = len(rows)
    ex = {}
    dC = [None if i == 0 or C[i] is None or C[i - 1] is None else C[i] - C[i - 1] for i in range(n)]

    # RSI and stochastic RSI
    G = [0.0 if i == 0 else (None if dC[i] is None else max(dC[i], 0.0)) for i in range(n)]
    Dn = [0.0 if i == 0 else (None if dC[i] is None else max(-dC[i], 0.0)) for i in range(n)]
    U, W = _ema(G, a=1 / 14), _ema(Dn, a=1 / 14)
    rsi = [None if w is None else (100.0 if w == 0 else 100 * u / (u + w)) for u, w in zip(U, W)]
    ex["momentum_rsi"] = _fill(rsi, 50.0)
    st = []
    for i in range(n):
        win = rsi[max(0, i - 13) : i + 1]
        if i < 13 or any(v is None for v in win):
            st.append(None)
        else:
            st.append(_div(rsi[i] - min(win), max(win) - min(win)))
    k = [(lambda a: sum(a) / len(a) if a else None)(_avail(st, i, 3)) for i in range(n)]
    d = [(lambda a: sum(a) / len(a) if a else None)(_avail(k, i, 3)) for i in range(n)]
    ex["momentum_stoch_rsi"], ex["momentum_stoch_rsi_d"] = _fill(st, 0.0), _fill(d, 0.0)
    ex["momentum_stoch_rsi_k"] = _fill(k, 0.0)

    # ATR
    TR = [_tr(H, L, C, i) for i in range(n)]
    atr, w = [], None
    for i in range(n):
        if i == 9:
            w = sum(TR[:10]) / 10
        elif i > 9:
            w = (w * 9 + TR[i]) / 10
        atr.append(w)
    ex["volatility_atr"] = _fill(atr, 0.0)

    # ADX
    pdm, mdm = [None], [None]
    for i in range(1, n):
        dh, dl = H[i] - H[i - 1], L[i] - L[i - 1]
        pdm.append(dh if dh > max(-dl, 0) else 0.0)
        mdm.append(-dl if -dl > max(dh, 0) else 0.0)
    wtr = _wilder([None] + TR[1:], 14)
    pos = [None if a is None or b is None or b == 0 else 100 * a / b for a, b in zip(_wilder(pdm, 14), wtr)]
    neg = [None if a is None or b is None or b == 0 else 100 * a / b for a, b in zip(_wilder(mdm, 14), wtr)]
    dx = [None if p is None or q is None or p + q == 0 else 100 * abs(p - q) / (p + q) for p, q in zip(pos, neg)]
    ex["trend_adx"], ex["trend_adx_pos"] = _fill(_wilder(dx, 14), 0.0), _fill(pos, 0.0)
    ex["trend_adx_neg"] = _fill(neg, 0.0)

    # KAMA
    kama, kv = [], None
    for i in range(n):
        c10 = _lag(C, i, 10)
        if kv is None:
            if c10 is not None and C[i] is not None:
                kv = C[i]
        else:
            vol = sum(abs(v) for v in _avail(dC, i, 10))
            er = 0.0 if vol == 0 else abs(C[i] - c10) / vol
            a = (er * (2 / 3 - 2 / 31) + 2 / 31) ** 2
            kv = kv + a * (C[i] - kv)
        kama.append(kv)
    ex["momentum_kama"] = _fill(kama, C)

    # CCI
    TP = [None if C[i] is None else (H[i] + L[i] + C[i]) / 3 for i in range(n)]
    cci = []
    for i in range(n):
        win = _avail(TP, i, 20)
        if TP[i] is None or not win:
            cci.append(None)
            continue
        m = sum(win) / len(win)
        mad = sum(abs(v - m) for v in win) / len(win)
        cci.append(_div(TP[i] - m, 0.015 * mad))
    ex["trend_cci"] = _fill(cci, 0.0)

    # Aroon
    up, down = [], []
    for i in range(n):
        win = C[max(0, i - 24) : i + 1]
        vals = [v for v in win if v is not None]
        up.append(100 * (win.index(max(vals)) + 1) / 25 if vals else None)
        down.append(100 * (win.index(min(vals)) + 1) / 25 if vals else None)
    ex["trend_aroon_up"], ex["trend_aroon_down"] = _fill(up, 0.0), _fill(down, 0.0)

    # Ultimate oscillator
    BP = [None if C[i] is None else C[i] - min([L[i]] + ([C[i - 1]] if i and C[i - 1] is not None else [])) for i in range(n)]
    uo = []
    for i in range(n):
        a = [_div(sum(_avail(BP, i, m)) if _avail(BP, i, m) else None, sum(_avail(TR, i, m))) for m in (7, 14, 28)]
        uo.append(None if None in a else 100 * (4 * a[0] + 2 * a[1] + a[2]) / 7)
    ex["momentum_uo"] = _fill(uo, 50.0)

    # Ulcer index
    R = []
    for i in range(n):
        m = _avail(C, i, 14)
        R.append(None if C[i] is None or not m else 100 * (C[i] / max(m) - 1))
    ui = []
    for i in range(n):
        sq = [r * r for r in _avail(R, i, 14)]
        ui.append(math.sqrt(sum(sq) / len(sq)) if i >= 13 and sq else None)
    ex["volatility_ui"] = _fill(ui, 0.0)

    # KST
    def roc(r):
        return [None if C[i] is None or _lag(C, i, r) is None else C[i] / _lag(C, i, r) - 1 for i in range(n)]

    def sm(x, m):
        return [(lambda a: sum(a) / len(a) if a else None)(_avail(x, i, m)) for i in range(n)]

    parts = [sm(roc(10), 10), sm(roc(15), 10), sm(roc(20), 10), sm(roc(30), 15)]
    kst = [None if any(p[i] is None for p in parts) else 100 * (parts[0][i] + 2 * parts[1][i] + 3 * parts[2][i] + 4 * parts[3][i]) for i in range(n)]
    sig = sm(kst, 9)
    ex["trend_kst"], ex["trend_kst_sig"] = _fill(kst, 0.0), _fill(sig, 0.0)
    ex["trend_kst_diff"] = _fill([None if a is None or b is None else a - b for a, b in zip(kst, sig)], 0.0)

    # Money flow index
    mfi = []
    for i in range(n):
        p = q = 0.0
        for j in range(max(0, i - 13), i + 1):
            if j == 0 or TP[j] is None or TP[j - 1] is None:
                continue
            if TP[j] > TP[j - 1]:
                p += TP[j] * V[j]
            elif TP[j] < TP[j - 1]:
                q += TP[j] * V[j]
        mfi.append(_div(100 * p, p + q))
    ex["volume_mfi"] = _fill(mfi, 50.0)

    # Vortex
    vp, vn = [], []
    for i in range(n):
        lo = max(0, i - 13)
        plus = [abs(H[j] - L[j - 1]) for j in range(max(1, lo), i + 1)]
        minus = [abs(L[j] - H[j - 1]) for j in range(max(1, lo), i + 1)]
        trs = sum(TR[lo : i + 1])
        vp.append(_div(sum(plus), trs) if plus else None)
        vn.append(_div(sum(minus), trs) if minus else None)
    ex["trend_vortex_ind_pos"], ex["trend_vortex_ind_neg"] = _fill(vp, 1.0), _fill(vn, 1.0)
    ex["trend_vortex_ind_diff"] = _fill([None if a is None or b is None else a - b for a, b in zip(vp, vn)], 0.0)

    # TRIX, mass index, TSI, STC
    e3 = _ema(_ema(_ema(C, 15), 15), 15)
    ex["trend_trix"] = _fill([None if i == 0 or e3[i - 1] in (None, 0) or e3[i] is None else 100 * (e3[i] / e3[i - 1] - 1) for i in range(n)], 0.0)
    e1 = _ema([h - lo for h, lo in zip(H, L)], 9)
    e2 = _ema(e1, 9)
    ratio = [_div(a, b) for a, b in zip(e1, e2)]
    ex["trend_mass_index"] = _fill([sum(_avail(ratio, i, 25)) if _avail(ratio, i, 25) else None for i in range(n)], 0.0)
    num = _ema(_ema(dC, 25), 13)
    den = _ema(_ema([None if v is None else abs(v) for v in dC], 25), 13)
    ex["momentum_tsi"] = _fill([None if a is None else _div(100 * a, b) for a, b in zip(num, den)], 0.0)

    def full_st(x):
        out = []
        for i in range(n):
            win = x[max(0, i - 9) : i + 1]
            if i < 9 or any(v is None for v in win):
                out.append(None)
            else:
                out.append(_div(100 * (x[i] - min(win)), max(win) - min(win)))
        return out

    macd = [None if a is None else a - b for a, b in zip(_ema(C, 23), _ema(C, 50))]
    kk = _ema(full_st(macd), 3)
    ex["trend_stc"] = _fill(_ema(full_st(kk), 3), 0.0)

    # DPO, NVI, VPT
    ex["trend_dpo"] = _fill([None if _lag(C, i, 11) is None else _lag(C, i, 11) - sum(_avail(C, i, 20)) / len(_avail(C, i, 20)) for i in range(n)], 0.0)
    nvi, val = [], 1000.0
    for i in range(n):
        if i > 0 and V[i] < V[i - 1]:
            f = _div(C[i], C[i - 1])
            if f is not None:
                val *= f
        nvi.append(val)
    ex["volume_nvi"] = nvi
    vpt, acc = [], None
    for i in range(n):
        t = None if dC[i] is None else _div(V[i] * dC[i], C[i - 1])
        if t is not None:
            acc = t if acc is None else acc + t
        vpt.append(acc)
    ex["volume_vpt"] = _fill(vpt, 0.0)
    return ex


def test_indicators_match_plain_loops(spark):
    rows = _series()
    df = spark.createDataFrame(
        [("Z", dt.date(2020, 1, 1) + dt.timedelta(days=i), h, lo, c, v) for i, (h, lo, c, v) in enumerate(rows)],
        "symbol string, date date, high double, low double, close double, volume double",
    )
    expected = _expected(rows)
    got = add_indicators(df, sorted(expected)).orderBy("date").toPandas()
    for name, values in expected.items():
        want = [math.nan if v is None else v for v in values]
        have = [math.nan if v is None else v for v in got[name].tolist()]
        assert have == pytest.approx(want, rel=1e-9, abs=1e-9, nan_ok=True), name


def _mean(values):
    return sum(values) / len(values) if values else None


def _roll(x, i, n, f):
    """``f`` over the present values of the ``n`` rows ending at ``i``; None when there are none."""
    values = _avail(x, i, n)
    return f(values) if values else None


def _pstdev(values):
    m = sum(values) / len(values)
    return math.sqrt(sum((v - m) ** 2 for v in values) / len(values))


def _flag(cond_value):
    return None if cond_value is None else (1.0 if cond_value else 0.0)


def _sub(a, b):
    return None if a is None or b is None else a - b


def _band_family(prefix, C, mid, half, i_range, ex_raw):
    """Centre, bands, width, position and breach flags for one band indicator."""
    m, hi, lo, w, p, fh, fl = ([] for _ in range(7))
    for i in i_range:
        c, h = mid[i], half[i]
        up = None if c is None or h is None else c + h
        dn = None if c is None or h is None else c - h
        m.append(c)
        hi.append(up)
        lo.append(dn)
        w.append(None if up is None else _div(100 * (up - dn), c))
        p.append(None if up is None or C[i] is None else _div(C[i] - dn, up - dn))
        fh.append(None if up is None or C[i] is None else _flag(C[i] > up))
        fl.append(None if dn is None or C[i] is None else _flag(C[i] < dn))
    for suffix, values in zip(("c", "h", "l", "w", "p", "hi", "li"), (m, hi, lo, w, p, fh, fl)):
        ex_raw[f"{prefix}{suffix}"] = values


def _expected_window_and_average_families(rows):
    H = [r[0] for r in rows]
    L = [r[1] for r in rows]
    C = [r[2] for r in rows]
    V = [r[3] for r in rows]
    n = len(rows)
    idx = range(n)
    c1 = [_lag(C, i, 1) for i in idx]
    dC = [_sub(C[i], c1[i]) for i in idx]
    TP = [None if C[i] is None else (H[i] + L[i] + C[i]) / 3 for i in idx]
    CLV = [0.0 if H[i] == L[i] else (None if C[i] is None else (2 * C[i] - H[i] - L[i]) / (H[i] - L[i])) for i in idx]
    ex = {}

    # Volume family: accumulation/distribution, Chaikin money flow, force index, ease of movement, VWAP.
    mfv = [None if CLV[i] is None else CLV[i] * V[i] for i in idx]
    adi, acc = [], None
    for v in mfv:
        if v is not None:
            acc = v if acc is None else acc + v
        adi.append(acc)
    ex["volume_adi"] = _fill(adi, 0.0)
    ex["volume_cmf"] = _fill([_div(_roll(mfv, i, 20, sum), sum(V[max(0, i - 19) : i + 1])) for i in idx], 0.0)
    ex["volume_fi"] = _fill(_ema([None if d is None else d * V[i] for i, d in enumerate(dC)], 13), 0.0)
    em = [None if i == 0 else _div(1e8 * ((H[i] - H[i - 1]) + (L[i] - L[i - 1])) * (H[i] - L[i]), 2 * V[i]) for i in idx]
    ex["volume_em"] = _fill(em, 0.0)
    ex["volume_sma_em"] = _fill([_roll(em, i, 14, _mean) for i in idx], 0.0)
    tpv = [None if TP[i] is None else TP[i] * V[i] for i in idx]
    ex["volume_vwap"] = _fill([_div(_roll(tpv, i, 14, sum), sum(V[max(0, i - 13) : i + 1])) for i in idx], 0.0)

    # Bollinger (20 days, 2 deviations) and Keltner (10 days) bands.
    raw = {}
    bb_mid = [_roll(C, i, 20, _mean) for i in idx]
    bb_half = [_roll(C, i, 20, lambda v: 2 * _pstdev(v)) for i in idx]
    _band_family("volatility_bb", C, bb_mid, bb_half, idx, raw)
    raw["volatility_bbm"] = raw.pop("volatility_bbc")
    kc_mid = [_roll(TP, i, 10, _mean) for i in idx]
    kc_half = [_mean([H[j] - L[j] for j in range(max(0, i - 9), i + 1)]) for i in idx]
    _band_family("volatility_kc", C, kc_mid, kc_half, idx, raw)
    for name, values in raw.items():
        ex[name] = _fill(values, 0.0)

    # Donchian channel (20 days).
    dcl = [min(L[max(0, i - 19) : i + 1]) for i in idx]
    dch = [max(H[max(0, i - 19) : i + 1]) for i in idx]
    ex["volatility_dcl"], ex["volatility_dch"] = dcl, dch
    ex["volatility_dcm"] = [(a + b) / 2 for a, b in zip(dch, dcl)]
    ex["volatility_dcw"] = _fill([_div(100 * (dch[i] - dcl[i]), _roll(C, i, 20, _mean)) for i in idx], 0.0)
    ex["volatility_dcp"] = _fill([None if C[i] is None else _div(C[i] - dcl[i], dch[i] - dcl[i]) for i in idx], 0.0)

    # Ichimoku lines; undefined values fall back to the row's close.
    def mid(k):
        return [(max(H[max(0, i - k + 1) : i + 1]) + min(L[max(0, i - k + 1) : i + 1])) / 2 for i in idx]

    m9, m26, m52 = mid(9), mid(26), mid(52)
    span_a = [(a + b) / 2 for a, b in zip(m9, m26)]
    ex["trend_ichimoku_conv"], ex["trend_ichimoku_base"] = m9, m26
    ex["trend_ichimoku_a"], ex["trend_ichimoku_b"] = span_a, m52
    ex["trend_visual_ichimoku_a"] = _fill([_lag(span_a, i, 26) for i in idx], C)
    ex["trend_visual_ichimoku_b"] = _fill([_lag(m52, i, 26) for i in idx], C)

    # Stochastic oscillator, Williams %R, awesome oscillator, rate of change, Aroon difference.
    ll = [min(L[max(0, i - 13) : i + 1]) for i in idx]
    hh = [max(H[max(0, i - 13) : i + 1]) for i in idx]
    stoch = [None if C[i] is None else _div(100 * (C[i] - ll[i]), hh[i] - ll[i]) for i in idx]
    ex["momentum_stoch"] = _fill(stoch, 50.0)
    ex["momentum_stoch_signal"] = _fill([_roll(stoch, i, 3, _mean) for i in idx], 50.0)
    ex["momentum_wr"] = _fill([None if C[i] is None else _div(-100 * (hh[i] - C[i]), hh[i] - ll[i]) for i in idx], -50.0)
    mids = [(H[i] + L[i]) / 2 for i in idx]
    ex["momentum_ao"] = [_mean(mids[max(0, i - 4) : i + 1]) - _mean(mids[max(0, i - 33) : i + 1]) for i in idx]
    ex["momentum_roc"] = _fill(
        [None if _lag(C, i, 12) is None or C[i] is None else 100 * (_div(C[i], _lag(C, i, 12)) - 1) for i in idx], 0.0
    )

    def first_position(window, pick):
        present = [v for v in window if v is not None]
        return None if not present else window.index(pick(present)) + 1

    up = [first_position(C[max(0, i - 24) : i + 1], max) for i in idx]
    down = [first_position(C[max(0, i - 24) : i + 1], min) for i in idx]
    ex["trend_aroon_ind"] = _fill([None if u is None else 100 * u / 25 - 100 * d / 25 for u, d in zip(up, down)], 0.0)

    # Averages of close: simple and exponential, undefined values falling back to the close.
    ex["trend_sma_fast"] = _fill([_roll(C, i, 12, _mean) for i in idx], C)
    ex["trend_sma_slow"] = _fill([_roll(C, i, 26, _mean) for i in idx], C)
    e12, e26 = _ema(C, 12), _ema(C, 26)
    ex["trend_ema_fast"], ex["trend_ema_slow"] = _fill(e12, C), _fill(e26, C)

    # MACD and the percentage price and volume oscillators with their 9-day signals.
    line = [_sub(a, b) for a, b in zip(e12, e26)]
    signal = _ema(line, 9)
    ex["trend_macd"], ex["trend_macd_signal"] = _fill(line, 0.0), _fill(signal, 0.0)
    ex["trend_macd_diff"] = _fill([_sub(a, b) for a, b in zip(line, signal)], 0.0)
    for name, x in (("momentum_ppo", C), ("momentum_pvo", V)):
        fast, slow = _ema(x, 12), _ema(x, 26)
        osc = [None if a is None or b is None else _div(100 * (a - b), b) for a, b in zip(fast, slow)]
        sig = _ema(osc, 9)
        ex[name], ex[f"{name}_signal"] = _fill(osc, 0.0), _fill(sig, 0.0)
        ex[f"{name}_hist"] = _fill([_sub(a, b) for a, b in zip(osc, sig)], 0.0)

    # Returns.
    ex["others_dr"] = _fill([None if c1[i] is None or C[i] is None else 100 * (_div(C[i], c1[i]) - 1) for i in idx], 0.0)
    ex["others_dlr"] = _fill(
        [None if c1[i] is None or C[i] is None else 100 * math.log(C[i] / c1[i]) for i in idx], 0.0
    )
    first = next(v for v in C if v is not None)
    ex["others_cr"] = _fill([None if C[i] is None else 100 * (C[i] / first - 1) for i in idx], 0.0)
    return ex


@pytest.mark.parametrize("seed", [3, 11])
def test_window_and_average_families_match_plain_loops(spark, seed):
    rows = _series(n=140, seed=seed)
    df = spark.createDataFrame(
        [("Z", dt.date(2020, 1, 1) + dt.timedelta(days=i), h, lo, c, v) for i, (h, lo, c, v) in enumerate(rows)],
        "symbol string, date date, high double, low double, close double, volume double",
    )
    expected = _expected_window_and_average_families(rows)
    got = add_indicators(df, sorted(expected)).orderBy("date").toPandas()
    for name, values in expected.items():
        want = [math.nan if v is None else v for v in values]
        have = [math.nan if v is None else v for v in got[name].tolist()]
        assert have == pytest.approx(want, rel=1e-9, abs=1e-9, nan_ok=True), name

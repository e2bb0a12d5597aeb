"""Parabolic stop and reverse on the landed histories, checked against Wilder's rules.

The levels are not fixed by a published table, so the test checks the rules
every correct implementation obeys: trends alternate, a stop inside an up
trend stays at or below the row's low and the two previous lows, and a stop
inside a down trend stays at or above the row's high and the two previous
highs.
"""

from __future__ import annotations

from marketframe.plans import indicators
from marketframe.plans.common import history


def test_stops_obey_wilders_rules(spark, sf001):
    levels = indicators.parabolic_sar(spark, sf001).join(
        history(spark, sf001).select("symbol", "date", "high", "low"), ["symbol", "date"]
    )
    frame = levels.toPandas().sort_values(["symbol", "date"])
    checked = 0
    for _, rows in frame.groupby("symbol"):
        rows = rows.reset_index(drop=True)
        assert not ((rows.trend_psar_up_indicator == 1) & (rows.trend_psar_down_indicator == 1)).any()
        starts = [
            "up" if u == 1 else "down"
            for u, d in zip(rows.trend_psar_up_indicator, rows.trend_psar_down_indicator)
            if u == 1 or d == 1
        ]
        assert all(a != b for a, b in zip(starts, starts[1:]))
        up_start = rows.trend_psar_up_indicator.to_numpy()
        down_start = rows.trend_psar_down_indicator.to_numpy()
        up, down = rows.trend_psar_up.to_numpy(), rows.trend_psar_down.to_numpy()
        high, low = rows.high.to_numpy(), rows.low.to_numpy()
        trend = None
        for i in range(len(rows)):
            if up_start[i] == 1 or down_start[i] == 1:
                trend = "up" if up_start[i] == 1 else "down"
                continue
            if trend is None or i < 2:
                continue
            if trend == "up":
                assert up[i] <= min(low[i - 2 : i + 1]) + 1e-9
            else:
                assert down[i] >= max(high[i - 2 : i + 1]) - 1e-9
            checked += 1
    assert checked > 1000

"""Closes as known on each evening, alerts for silent instruments and feature drift, on small rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marketframe.operators import bars as bar_ops
from marketframe.operators import forecast
from marketframe.sources import schemas
from marketframe.streaming import silent_instruments

DAY = dt.timedelta(days=1)
START = dt.date(2024, 1, 1)


def _deliveries(spark, rows):
    """Made-up vendor rows from (symbol, bar date, load time, close, adjusted close)."""
    short = spark.createDataFrame(
        rows, "symbol string, bar_date date, loaded_at timestamp_ntz, close double, adj_close double"
    )
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.DAILY_BARS if f.name not in short.columns]
    return short.select("*", *missing).select(*schemas.DAILY_BARS.fieldNames())


def _random_rows(seed: int, days: int = 25):
    rng = random.Random(seed)
    rows = []
    for symbol in ("AAA", " BBB"):
        for _ in range(60):
            bar = START + rng.randrange(days) * DAY
            loaded = dt.datetime.combine(bar, dt.time()) + dt.timedelta(hours=rng.choice([-30, 3, 23, 24, 40, 200, 400]))
            close = rng.choice([None, float("nan"), -1.0, *map(float, range(1, 9))])
            rows.append((symbol, bar, loaded, close, rng.choice([None, 1.0, 1.0, 1.0])))
    return rows + rows[:10]


def _known_by_hand(rows, end):
    """The definition itself: for each day, build the clean bars from what was there that evening."""

    def clean(known):
        best = {}
        for symbol, bar, loaded, close, adjusted in known:
            close = None if close != close else close
            if adjusted is None or (close is not None and close <= 0):
                continue
            key, value = (symbol.strip(), bar), (loaded, close is not None, close or 0.0)
            best[key] = max(best.get(key, value), value)
        return {k: v[2] if v[1] else None for k, v in best.items()}

    final, found, day = clean(rows), {}, min(r[1] for r in rows) - 2 * DAY
    while day <= end:
        evening = clean([r for r in rows if r[1] <= day and r[2] < dt.datetime.combine(day + DAY, dt.time())])
        for symbol, bar in sorted(k for k, close in evening.items() if close is not None):
            found[symbol, day] = (bar, evening[symbol, bar], final[symbol, bar])
        day += DAY
    return found


@pytest.mark.parametrize("seed", range(4))
def test_known_closes_equal_the_bars_rebuilt_every_evening(spark, seed):
    rows, end = _random_rows(seed), START + 40 * DAY
    got = bar_ops.point_in_time_closes(_deliveries(spark, rows), F.lit(end)).collect()
    expected = _known_by_hand(rows, end)
    assert len(got) == len(expected) > 50
    assert {(r.symbol, r.date): (r.bar_date, r.known_close, r.final_close) for r in got} == expected


def test_no_deliveries_give_no_known_closes(spark):
    assert bar_ops.point_in_time_closes(_deliveries(spark, []), F.lit(START)).isEmpty()


def _silences_by_hand(rows):
    end, found = max(r[2] for r in rows), set()
    for symbol in {r[0].strip() for r in rows}:
        own = [r for r in rows if r[0].strip() == symbol and r[4] is not None]
        newest, rises = None, []
        for t in sorted({r[2] for r in own}):
            now = max(r[1] for r in own if r[2] <= t)
            if newest is None or now > newest:
                newest = now
                rises.append((t, now))
        for (t, last), following in zip(rises, [*(t for t, _ in rises[1:]), end]):
            if following > t + 5 * DAY:
                found.add((symbol, t, last, t + 5 * DAY))
    return found


@pytest.mark.parametrize("cuts", [1, 2, 7])
def test_alerts_do_not_depend_on_batches_and_survive_a_repeat(spark, tmp_path, cuts):
    rows = sorted(_random_rows(5, days=90), key=lambda r: r[2])
    expected = _silences_by_hand(rows)
    assert len(expected) > 3
    tables = str(tmp_path)
    size = -(-len(rows) // cuts)
    for i in range(cuts):
        batch = _deliveries(spark, rows[i * size : (i + 1) * size])
        # The second call stands for a restart before the batch was marked as done.
        silent_instruments.watch_batch(batch, i, tables, 5)
        silent_instruments.watch_batch(batch, i, tables, 5)
    got = spark.read.parquet(f"{tables}/alerts").drop("batch_id").collect()
    assert len(got) == len(expected)
    assert {tuple(r) for r in got} == expected


def test_a_restarted_watch_raises_no_alert_twice(spark, tmp_path):
    rows = sorted(_random_rows(6, days=90), key=lambda r: r[2])
    source, tables = str(tmp_path / "landing"), str(tmp_path / "tables")
    for part in (rows[:70], rows[70:]):
        _deliveries(spark, part).coalesce(1).write.mode("append").parquet(source)
        got = silent_instruments.run_silence_watch(spark, source, tables).collect()
        assert len(got) == len(set(got)) and {tuple(r) for r in got} == _silences_by_hand(part if part[0] == rows[0] else rows)
    assert silent_instruments.run_silence_watch(spark, source, tables).count() == len(got)


def test_drift_counts_values_outside_the_training_range(spark):
    later = [("A", "test", 5.0, 1.0), ("A", "validation", -1.0, None), ("A", "test", 4.0 + 1e-10, 2.0)]
    rows = [("A", "train", 0.0, None), ("A", "train", 4.0, None), *later, ("B", "train", 3.0, 3.0)]
    table = spark.createDataFrame(rows, "symbol string, split string, x double, y double")
    got = {(r.symbol, r.feature): tuple(r)[2:] for r in forecast.feature_drift(table, ["x", "y"]).collect()}
    assert got == {
        ("A", "x"): (0.0, 4.0, 3, 1, 1, -0.25, 1.25),
        ("A", "y"): (None, None, 2, 0, 0, None, None),
        ("B", "x"): (3.0, 3.0, 0, 0, 0, None, None),
        ("B", "y"): (3.0, 3.0, 0, 0, 0, None, None),
    }

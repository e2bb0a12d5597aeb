"""Incremental updates of the stored history against building it in one go. The deliveries are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from marketframe.operators.bars import clean_daily_bars
from marketframe.operators.changes import change_log
from marketframe.operators.gaps import daily_history
from marketframe.plans.updates import CHANGES, TABLES, current_bars, stored_history, update_history
from marketframe.sources import schemas
from marketframe.sources.versions import VersionedTables

START = dt.date(2024, 3, 1)


def deliveries(seed: int) -> list[tuple]:
    """Bars with late deliveries, corrections back and forth, gaps, bad and unpriced rows, and a symbol that falls silent."""
    rng = random.Random(seed)
    price = lambda: rng.choice([None, float("nan"), 1.0, 2.0, 3.0])
    rows = []
    for day in range(24):
        for symbol in ("AA", "BB ", "CC"):
            if rng.random() < 0.3 or (symbol == "CC" and day > 9):
                continue
            for _ in range(rng.choice([1, 1, 2, 3])):
                at = dt.datetime.combine(START, dt.time(rng.randrange(24))) + dt.timedelta(day + rng.choice([0, 1, 1, 4, 9]))
                close = rng.choice([-1.0, None, 1.0, 2.0, 2.0, 2.0])
                rows.append((symbol, START + dt.timedelta(day), price(), 3.0, 1.0, close, rng.choice([None, 2.0, 2.0]), price(), at))
    return rows + rows[:5]


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_any_cut_of_load_dates_gives_the_whole_history(spark, tmp_path):
    raw = spark.createDataFrame(deliveries(1), schemas.DAILY_BARS)
    clean = clean_daily_bars(raw)
    logs = []
    for name, step in (("once", 40), ("parts", 9)):
        tables = VersionedTables(spark, str(tmp_path / name))
        for day in range(0, 40 + step, step):
            through = START + dt.timedelta(day)
            if update_history(tables, raw, through):
                known = clean_daily_bars(raw.where(f"loaded_at < '{through + dt.timedelta(1)}'"))
                end = raw.where(f"loaded_at < '{through + dt.timedelta(1)}'").agg({"bar_date": "max"}).first()[0]
                assert same_rows(stored_history(tables), daily_history(known, end))
        assert same_rows(current_bars(tables), clean.drop("loaded_at"))
        logs.append(sorted(change_log(tables.read("changes", CHANGES)).collect()))
        # A rerun writes nothing.
        count = len(tables.versions)
        assert not update_history(tables, raw) and len(VersionedTables(spark, tables.path).versions) == count
        before = stored_history(tables).collect()
        tables.compact(TABLES)
        assert len(tables.versions) == 1 and sorted(map(str, stored_history(tables).collect())) == sorted(map(str, before))
    assert logs[0] == logs[1]


def test_only_changed_days_are_written_and_a_stopped_run_is_unseen(spark, tmp_path):
    at = lambda day, hour=1: dt.datetime(2024, 3, day, hour)
    bar = lambda s, day, close, loaded: (s, dt.date(2024, 3, day), close, close, close, close, close, 1.0, loaded)
    rows = [bar(s, d, 1.0, at(d)) for s in ("AA", "BB", "CC") for d in range(1, 9)]
    tables = VersionedTables(spark, str(tmp_path))
    update_history(tables, spark.createDataFrame(rows, schemas.DAILY_BARS))
    # AA is corrected on the 5th, BB repeats its value, CC gets nothing.
    rows += [bar("AA", 5, 2.0, at(9)), bar("BB", 5, 1.0, at(9))]
    raw = spark.createDataFrame(rows, schemas.DAILY_BARS)
    stopped = tables.start()
    stopped.write("history", stored_history(tables).limit(1))
    assert update_history(tables, raw)
    newest = spark.read.parquet(f"{tables.versions[-1].folder}/history").collect()
    assert sorted((r.symbol, r.date.day) for r in newest) == [("AA", d) for d in range(5, 9)]
    assert same_rows(stored_history(tables), daily_history(clean_daily_bars(raw), "2024-03-08"))
    # A later end adds days to every symbol and rewrites none.
    assert update_history(tables, raw, as_of=dt.date(2024, 3, 10))
    newest = spark.read.parquet(f"{tables.versions[-1].folder}/history").collect()
    assert sorted((r.symbol, r.date.day) for r in newest) == [(s, d) for s in ("AA", "BB", "CC") for d in (9, 10)]


def test_no_deliveries(spark, tmp_path):
    tables = VersionedTables(spark, str(tmp_path))
    assert not update_history(tables, spark.createDataFrame([], schemas.DAILY_BARS))
    assert stored_history(tables).isEmpty() and tables.facts == {}

"""Streaming jobs give the batch result whatever the batch boundaries, and survive reruns."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from marketframe.operators import bars as bar_ops
from marketframe.sources import landing, schemas
from marketframe.streaming import bar_upserts, trade_bars


def _split_into_files(df, folder: str, order_col: str, parts: int = 4) -> None:
    """Write the (small) table as ``parts`` Parquet files in arrival order, so a stream reads several batches."""
    import pyarrow.parquet as pq

    table = df.orderBy(order_col).toArrow()
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"batch{i + 1}.parquet"))


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_trade_stream_matches_batch_bars(spark, sf0001):
    raw = landing.trades(spark, sf0001)
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _split_into_files(raw, src, "received_at")
    streamed = trade_bars.run_trade_bars(spark, src, tables, "*.parquet")
    on_time = raw.where(~(F.col("received_at") > bar_ops.late_cutoff(F.col("ts"))))
    expected = bar_ops.trades_to_daily_bars(bar_ops.valid_trades(on_time))
    cols = list(bar_ops.TRADE_BAR_COLUMNS)
    got_rows = _rows(streamed, cols)
    assert got_rows == _rows(expected, cols)
    late = trade_bars.late_trades(spark, tables)
    assert late.count() == raw.where(F.col("received_at") > bar_ops.late_cutoff(F.col("ts"))).count()
    # A restart finds nothing new and changes nothing.
    again = trade_bars.run_trade_bars(spark, src, tables, "*.parquet")
    assert _rows(again, cols) == got_rows


def test_bar_upsert_stream_matches_batch_ingest(spark, sf0001):
    raw = landing.daily_bars(spark, sf0001)
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _split_into_files(raw, src, "loaded_at")
    streamed = bar_upserts.run_bar_upserts(spark, src, tables, "*.parquet")
    cols = list(bar_ops.CLEAN_BAR_COLUMNS)
    got_rows = _rows(streamed, cols)
    assert got_rows == _rows(bar_ops.clean_daily_bars(raw), cols)
    again = bar_upserts.run_bar_upserts(spark, src, tables, "*.parquet")
    assert _rows(again, cols) == got_rows


def _late_report_by_hand(rows) -> dict:
    """Per (symbol, trade day): late trade count, first and last arrival, mean and max hours late."""
    import datetime as dt

    first_copy = {}
    for r in rows:
        cutoff = dt.datetime.combine(r.ts.date() + dt.timedelta(days=2), dt.time())
        if r.received_at > cutoff:
            best = first_copy.get(r.trade_id)
            if best is None or (r.received_at, r.ts) < (best.received_at, best.ts):
                first_copy[r.trade_id] = r
    groups: dict = {}
    for r in first_copy.values():
        cutoff = dt.datetime.combine(r.ts.date() + dt.timedelta(days=2), dt.time())
        hours = (r.received_at - cutoff) / dt.timedelta(hours=1)
        groups.setdefault((r.symbol.strip().upper(), r.ts.date()), []).append((r.received_at, hours))
    return {
        key: (len(v), min(a for a, _ in v), max(a for a, _ in v), sum(h for _, h in v) / len(v), max(h for _, h in v))
        for key, v in groups.items()
    }


def test_late_report_matches_a_hand_count_over_split_files(spark):
    import pytest

    from marketframe.plans.streams import stream_trade_bars_late_report

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    raw = landing.trades(spark, odd)
    # A landing folder whose trade table is a folder of four files, streamed as four batches.
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.mkdir(landing.landing_path(src, "trades"))
    _split_into_files(raw, landing.landing_path(src, "trades"), "received_at")
    expected = _late_report_by_hand(raw.select("trade_id", "symbol", "ts", "received_at").collect())
    assert expected
    for _ in range(2):  # the second run finds nothing new and reports the same
        got = {
            (r.symbol, r.date): (
                r.late_trades, r.first_received_at, r.last_received_at, r.mean_hours_late, r.max_hours_late
            )
            for r in stream_trade_bars_late_report(spark, src).collect()
        }
        assert set(got) == set(expected)
        for key, (n, first, last, mean, top) in expected.items():
            assert got[key][:3] == (n, first, last)
            assert got[key][3] == pytest.approx(mean, rel=1e-9)
            assert got[key][4] == pytest.approx(top, rel=1e-9)


def test_a_trade_sent_again_too_late_is_not_missed(spark, tmp_path):
    from marketframe.plans.streams import stream_trade_bars_late_report

    # Made-up trades: the first came on time and again five days later, the second only late.
    spark.sql(
        """
        select id trade_id, 'AAA' symbol, timestamp_ntz'2024-05-01 10:00:00' ts, price, qty, 'buy' side, 'X' venue,
               array('') conditions, received_at
        from values (1L, timestamp_ntz'2024-05-01 10:00:01', 2D, 3D), (1L, timestamp_ntz'2024-05-06 00:00:00', 2D, 3D),
                    (2L, timestamp_ntz'2024-05-03 12:00:00', 2D, 3D) as t(id, received_at, price, qty)
        """
    ).to(schemas.TRADES).repartition(3).write.parquet(str(tmp_path / "trades.parquet"))
    (row,) = stream_trade_bars_late_report(spark, str(tmp_path)).collect()
    assert (row.late_trades, row.mean_hours_late) == (1, 12.0)


def test_days_of_many_batches_are_built_once_and_a_stopped_run_is_made_up_for(spark, monkeypatch):
    # Made-up trades: every file holds trades of the same two days, and one trade comes twice.
    def land(src, n):
        spark.sql(
            f"""
            select id trade_id, 'AAA' symbol, ts, {n + 1}D price, 1D qty, 'buy' side, 'X' venue, array('') conditions, ts received_at
            from values (0L, timestamp_ntz'2024-05-01 10:00:00'), ({n + 1}L, timestamp_ntz'2024-05-02 10:00:0{n}') as t(id, ts)
            """
        ).to(schemas.TRADES).coalesce(1).write.mode("append").parquet(src)

    src, tables = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    reads = []
    build = bar_ops.trades_to_daily_bars
    monkeypatch.setattr(bar_ops, "trades_to_daily_bars", lambda trades: reads.append(trades.count()) or build(trades))
    for n in range(3):
        land(src, n)
    with monkeypatch.context() as stopped:
        stopped.setattr(trade_bars, "rebuild_bars", lambda *_: None)
        trade_bars.run_trade_bars(spark, src, tables, files_per_batch=1)
    reads.clear()
    cols = ["date", "close", "trade_count"]
    got = _rows(trade_bars.run_trade_bars(spark, src, tables, files_per_batch=1), cols)
    assert [(str(d), n) for d, _, n in got] == [("2024-05-01", 1), ("2024-05-02", 3)] and got[1][1] == 3.0
    assert reads == [4]
    land(src, 3)
    got = _rows(trade_bars.run_trade_bars(spark, src, tables, files_per_batch=1), cols)
    assert [n for _, _, n in got] == [1, 4] and reads == [4, 5]

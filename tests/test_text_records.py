"""Lines of CSV and JSON landings: every kind of whole, missing and malformed record. The bars are made up for the test."""

from __future__ import annotations

import datetime as dt

from marketframe.plans import daily
from marketframe.plans.common import out_path
from marketframe.sources import landing, schemas
from marketframe.sources.text_records import parse_lines

DAY, AT = dt.date(2024, 5, 6), dt.datetime(2024, 5, 7, 21, 0, 9)
WHOLE = ("AB-USD", DAY, 1.0, 2.5, None, -1.0, 1e3, 0.0, AT)

GOOD = [
    ("csv", "AB-USD,2024-05-06,1,2.5,,-1.0,1e3,0,2024-05-07 21:00:09"),
    ("csv", '"AB-USD","2024-05-06","1.0",2.5,"NaN",-1,1000.,.0,"2024-05-07T21:00:09"'),
    ("CSV", "AB-USD,2024-05-06,1,2.5,null,-1.0,1E+3,0,2024-05-07T21:00:09"),
    ("json", '{"symbol":"AB-USD","bar_date":"2024-05-06","open":1,"high":2.5,"low":null,"close":-1.0,"adj_close":1e3,"volume":0,"loaded_at":"2024-05-07T21:00:09"}'),
    ("json", ' {"loaded_at": "2024-05-07 21:00:09", "volume": 0.0, "adj_close": 1000, "close": -1, "high": "2.5", "open": 1.0, "bar_date": "2024-05-06", "symbol": "AB-USD"} '),
    ("json", '{"symbol": "AB-USD", "bar_date": "2024-05-06", "open": 1, "high": 2.5, "low": NaN, "close": -1.0, "adj_close": 1e3, "volume": 0, "loaded_at": "2024-05-07T21:00:09"}'),
    ("json", '{"symbol": "AB-USD", "bar_date": "2024-05-06", "open": 1, "high": 2.5, "low": "", "close": -1.0, "adj_close": 1e3, "volume": 0, "loaded_at": "2024-05-07T21:00:09"}'),
]
SKIPPED = [("csv", ""), ("json", ""), ("csv", "symbol,bar_date,open,high,low,close,adj_close,volume,loaded_at"),
           ("csv", '"symbol",bar_date,open,high,low,close,adj_close,volume,"loaded_at"')]
BAD = [
    ("csv", "AB-USD,2024-05-06,1,2.5,,-1.0,1e3,0,2024-05-07 21:0"),
    ("csv", "AB-USD,2024-05-06,1,2.5,,-1.0,1e3"),
    ("csv", "AB-USD,2024-05-06,1,2.5,,-1.0,1e3,0,2024-05-07 21:00:09,"),
    ("csv", ",2024-05-06,1,2.5,,-1.0,1e3,0,2024-05-07 21:00:09"),
    ("csv", "AB-USD,,1,2.5,,-1.0,1e3,0,2024-05-07 21:00:09"),
    ("csv", "AB-USD,2024-05-06,1,2.5,,-1.0,1e3,0,"),
    ("csv", "AB-USD,2024-05-06,N/A,2.5,,-1.0,1e3,0,2024-05-07 21:00:09"),
    ("csv", "AB-USD,2024-05-06,1d,2.5,,-1.0,1e3,0,2024-05-07 21:00:09"),
    ("csv", "AB-USD,2024-02-30,1,2.5,,-1.0,1e3,0,2024-05-07 21:00:09"),
    ("csv", "AB-USD,2024-5-6,1,2.5,,-1.0,1e3,0,2024-05-07 21:00:09"),
    ("csv", "AB-USD,2024-05-06,1,2.5,,-1.0,1e3,0,2024-05-07 25:00:09"),
    ("csv", '"AB-USD,2024-05-06,1,2.5,,-1.0,1e3,0,2024-05-07 21:00:09'),
    ("csv", 'A"B,2024-05-06,1,2.5,,-1.0,1e3,0,2024-05-07 21:00:09'),
    ("json", '{"symbol": "AB-USD", "bar_date": "2024-05-06", "loaded_at": "2024-05-07T21:00:09"'),
    ("json", '{"symbol": "AB-USD", "bar_date": "2024-05-06", "open": "N/A", "loaded_at": "2024-05-07T21:00:09"}'),
    ("json", '{"symbol": "AB-USD", "bar_date": "2024-05-06"}'),
    ("json", '{"bar_date": "2024-05-06", "loaded_at": "2024-05-07T21:00:09"}'),
    ("json", '{"symbol": "AB-USD", "bar_date": "2024-05-06", "open": [1], "loaded_at": "2024-05-07T21:00:09"}'),
    ("json", '{"symbol": "AB-USD", "bar_date": "2024-05-06", "loaded_at": "2024-05-07T21:00:09"} {}'),
    ("json", "{'symbol': 'AB-USD', 'bar_date': '2024-05-06', 'loaded_at': '2024-05-07T21:00:09'}"),
    ("json", "null"),
    ("json", " "),
    ("xml", "AB-USD,2024-05-06,1,2.5,,-1.0,1e3,0,2024-05-07 21:00:09"),
]


def test_each_kind_of_line(spark):
    lines = spark.createDataFrame([(i, *x) for i, x in enumerate(GOOD + SKIPPED + BAD)], "n int, format string, line string")
    got = {r.n: r for r in parse_lines(lines, schemas.DAILY_BARS, ["symbol", "bar_date", "loaded_at"]).collect()}
    assert [tuple(got[i])[3:] for i in range(len(GOOD))] == [(*WHOLE, False)] * len(GOOD)
    first_bad = len(GOOD) + len(SKIPPED)
    assert sorted(got) == [*range(len(GOOD)), *range(first_bad, first_bad + len(BAD))]
    for i in range(first_bad, first_bad + len(BAD)):
        assert tuple(got[i])[3:] == (*[None] * 9, True), got[i].line


def test_side_tables_name_bad_lines_and_unsent_deliveries(spark, sf001):
    found = daily.scan_bars_formats(spark, sf001)
    bad = spark.read.parquet(out_path(spark, sf001, "quarantine_bar_files"))
    lines = landing.bar_files(spark, sf001)
    assert bad.count() > 0 and bad.join(lines, ["file_name", "line_no", "line"], "left_anti").isEmpty()
    unsent = spark.read.parquet(out_path(spark, sf001, "bars_without_file"))
    landed = landing.daily_bars(spark, sf001).where("loaded_at >= '2024-01-01'").distinct().count()
    assert unsent.count() + found.where("in_parquet").select(*schemas.DAILY_BARS.names).distinct().count() == landed


def test_jobs_read_other_landing_formats(spark, sf0001, tmp_path):
    want = daily.last_bars(spark, sf0001).collect()
    for fmt in ("csv", "json"):
        landing.daily_bars(spark, sf0001).write.option("header", True).format(fmt).save(str(tmp_path / f"daily_bars.{fmt}"))
        setting = f"{landing.FORMAT_CONF}.daily_bars"
        spark.conf.set(setting, fmt)
        try:
            assert sorted(daily.last_bars(spark, str(tmp_path)).collect()) == sorted(want)
        finally:
            spark.conf.unset(setting)

"""Landed tables read the same from Parquet, ORC, JSON and CSV files with the declared schemas."""

from __future__ import annotations

import os
import tempfile

import pytest

from marketframe.operators.bars import clean_daily_bars
from marketframe.sources import landing

# CSV has no array type, so the trade feed (with its list of conditions) is not landed as CSV.
CASES = [
    ("daily_bars", "csv"),
    ("daily_bars", "json"),
    ("daily_bars", "orc"),
    ("macro_bars", "csv"),
    ("macro_bars", "json"),
    ("trades", "json"),
    ("trades", "orc"),
]


@pytest.fixture(scope="module")
def odd() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def other_formats(spark, odd) -> str:
    """The odd-row landing folder copied into each other format, under the usual table names."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, fmt in CASES:
        df = landing.read_landing(spark, odd, name)
        writer = df.write.mode("overwrite").format(fmt)
        if fmt in ("csv", "json"):
            # Text files carry timestamps with all six fractional digits, as the feed stamps them.
            writer = writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        if fmt == "csv":
            writer = writer.option("header", "true")
        writer.save(landing.landing_path(folder, name, fmt))
    return folder


def _same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("name,fmt", CASES)
def test_other_formats_read_like_parquet(spark, odd, other_formats, name, fmt):
    parquet = landing.read_landing(spark, odd, name)
    other = landing.read_landing(spark, other_formats, name, fmt)
    assert other.schema == parquet.schema
    assert other.count() == parquet.count()
    assert _same_rows(parquet, other)


@pytest.mark.parametrize("fmt", ["csv", "json", "orc"])
def test_clean_bars_do_not_depend_on_the_landing_format(spark, odd, other_formats, fmt):
    from_parquet = clean_daily_bars(landing.read_landing(spark, odd, "daily_bars"))
    from_other = clean_daily_bars(landing.read_landing(spark, other_formats, "daily_bars", fmt))
    assert _same_rows(from_parquet, from_other)

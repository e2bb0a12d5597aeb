"""Dashboard tables: the scheduled run, the JSON export, dropdown options and the column profile.

Each is checked against the jobs it is built from or against a direct count
over the landed file.
"""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketframe.plans import daily
from marketframe.sources import landing


@pytest.fixture(scope="module")
def odd() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_options_follow_catalog_order(spark, sf0001):
    catalog = daily.instrument_catalog(spark, sf0001).collect()
    for row in daily.symbol_options(spark, sf0001).collect():
        members = sorted((c.position, c.symbol) for c in catalog if c.asset_class == row.asset_class)
        assert [o.value for o in row.options] == [s for _, s in members]
        assert [o.label for o in row.options] == [s for _, s in members]
        assert row.option_count == len(members)


def test_profile_counts_match_a_direct_count(spark, odd):
    table = pq.read_table(landing.landing_path(odd, "daily_bars")).to_pandas()
    got = {r.column_name: r for r in daily.profile_daily_bars(spark, odd).collect()}
    assert list(got) == list(table.columns)
    for name in table.columns:
        present = table[name].notna().sum()  # pandas counts NaN as missing, as the profile does
        assert got[name].non_null == present, name
        assert got[name].row_count == len(table)
    assert got["close"].data_type == "double" and got["bar_date"].data_type == "date"
    assert got["symbol"].data_type == "string" and got["loaded_at"].data_type == "timestamp"
    assert daily.profile_daily_bars(spark, odd).where(F.col("non_null") > F.col("row_count")).isEmpty()

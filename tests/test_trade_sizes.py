"""Trade-size quantiles from merged daily summaries against the ranks of all trades."""

import pytest
from pyspark.sql import functions as F

from marketframe.operators.bars import valid_trades
from marketframe.plans import trades
from marketframe.sources import landing


def test_quantiles_lie_within_one_percent_of_their_rank(spark, sf001):
    sizes = valid_trades(landing.trades(spark, sf001)).select(
        "symbol", F.trunc("ts", "month").alias("month"), (F.col("price") * F.col("qty")).alias("size")
    )
    want = {key: group["size"] for key, group in sizes.toPandas().groupby(["symbol", "month"])}
    got = trades.trade_size_quantiles(spark, sf001).collect()
    assert {(r.symbol, r.month) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        size = want[r.symbol, r.month]
        assert r.trades == len(size) and r.turnover == pytest.approx(size.sum())
        for q, value in ((0.5, r.median_size), (0.95, r.p95_size)):
            assert (size < value).mean() <= q + 0.01 and (size <= value).mean() >= q - 0.01

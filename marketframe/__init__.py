"""marketframe: market time-series analytics on Spark DataFrames.

Every operator takes and returns DataFrames keyed by ``(symbol, date)`` and
works for any number of instruments at once. Subpackages:

- ``sources``    landing-table readers with declared schemas, and table sinks
- ``functions``  column expressions shared by the operators
- ``operators``  bars, gap filling, as-of joins, reshaping, indicators, forecasting, reports
- ``plans``      end-to-end jobs that read the landing tables and write result tables
- ``streaming``  Structured Streaming jobs that keep bar tables up to date
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

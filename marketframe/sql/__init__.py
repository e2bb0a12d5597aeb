"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file reads the landed tables as views named after them
(``daily_bars``, ``trades``, ``ticker_lists``, ...). The test suite runs each
file and compares its rows with the Spark job of the same name.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, one entry per ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))

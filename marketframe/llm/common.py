"""Helpers shared by the text operators: landed tables, stored steps, caches of a Python worker."""

from __future__ import annotations

import sys
import types
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.sources.sinks import ensure_checkpoint_dir

#: Largest table, in rows, that is broadcast by a hint; beyond it the join is left to the planner.
BROADCAST_ROWS = 200_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a new folder beside the session's checkpoints and read it back.

    The rows then survive lost executors and no later step computes them again.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/steps-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``rows`` rows, else unchanged."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def text_key(text: Column) -> Column:
    """Tells rows apart that share an id but not their text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def worker_cache(name: str, make: Callable[[], object]) -> object:
    """The object that ``make`` built on the first call in this process; later tasks of a worker reuse it."""
    holder = sys.modules.setdefault("marketframe_worker_cache", types.ModuleType("marketframe_worker_cache"))
    if name not in holder.__dict__:
        holder.__dict__[name] = make()
    return holder.__dict__[name]


def release_worker_caches() -> None:
    """Forget what earlier tasks of this process kept; for tasks that need the memory and none of it."""
    holder = sys.modules.get("marketframe_worker_cache")
    if holder:
        for name in [n for n in vars(holder) if not n.startswith("__")]:
            delattr(holder, name)

"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.common import stored


def _stars(links: DataFrame, both_ways: bool) -> DataFrame:
    """Hang neighbours of each node onto the smallest of them: the larger neighbours, or the smaller ones."""
    edges = links.select("u", "v")
    if both_ways:
        edges = edges.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    joined = edges.join(least, "u")
    if both_ways:
        moved = joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.select("u", F.col("m").alias("v"))
        )
    return moved.where("u <> v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, root) for every node of ``links`` (two long columns): root is its component's smallest node.

    Each pass replaces the links by stars that grow towards the smallest node, so
    the number of passes follows the logarithm of the longest chain. Only two
    totals per pass reach the driver. A table without links gives no rows.
    """
    a, b = links.columns
    edges = stored(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    )
    state = None
    while True:
        total = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if tuple(total) == state or total[0] == 0:
            break
        state = tuple(total)
        edges = stored(_stars(_stars(edges, both_ways=True), both_ways=False))
    roots = edges.select(F.col("v").alias("node")).distinct().withColumn("root", F.col("node"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)

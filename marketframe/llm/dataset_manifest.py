"""Merkle manifest of a dataset: one hash tree for each group of rows and one over the groups.

A node has up to ``WIDTH`` children. Rows are placed by a range sort, never by a window over a whole
group, and cut into aligned blocks of ``BLOCK`` places. Inside a block, every level of
the tree is one string of hash values of equal length: substrings of fixed width are hashed to
get the next level, and the substrings beside a node are its siblings. The
blocks' tops are the leaves of the next, much smaller tree, and so on to the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.llm.common import small, stored

WIDTH = 3
HEIGHT = 5
#: Leaves of one block, and so the most rows that are ever gathered in one group.
BLOCK = WIDTH**HEIGHT
#: Characters of a hash value.
HASH = 64
#: Trees, each with a path of a few kilobytes, that are broadcast; more are joined by the planner's choice.
BROADCAST_TREES = 20_000
SIBLINGS = "array<struct<left:string,right:string>>"


def leaf_hash(*values: Column) -> Column:
    """Hash of one row: each value as its length in bytes, a colon and its text; ``-`` for null."""
    texts = (v.cast("string") for v in values)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, a row's number from 0 within its ``tree`` in the given order, and ``size``, the rows of its tree."""
    keys = ["tree", *order]
    at = F.monotonically_increasing_id()  # task number above 33 bits of row number
    ranked = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", at))
    ranked = ranked.withColumn("_part", F.shiftright("_at", 33))
    parts = ranked.groupBy("tree", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")  # one row for each task that holds rows of the tree
    parts = parts.select(
        "tree",
        "_part",
        (F.sum("_n").over(tree.orderBy("_part")) - F.col("_n") - F.col("_first")).alias("_shift"),
        F.sum("_n").over(tree).alias("size"),
    )
    placed = ranked.join(small(stored(parts)), ["tree", "_part"])
    return placed.withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")


def _parents(level: Column) -> Column:
    run = WIDTH * HASH
    starts = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / run).cast("int"))
    return F.array_join(F.transform(starts, lambda i: F.sha2(F.substring(level, i * run + 1, F.lit(run)), 256)), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of all trees over ``nodes`` (tree, place, size, hash, item), with the path above each.

    ``levels`` are the block's own levels, ``above`` the siblings from its top to the
    tree's, ``top`` the hash of the whole tree.
    """
    block = F.floor(F.col("place") / BLOCK).cast("long").alias("block")
    members = F.sort_array(F.collect_list(F.struct("place", "hash", "item")))
    rows = nodes.groupBy("tree", block).agg(F.first("size").alias("size"), members.alias("members"))
    height = F.size(F.filter(F.array(*(F.lit(WIDTH**k) for k in range(HEIGHT))), lambda p: p < F.col("size")))
    leaves = F.array(F.array_join("members.hash", ""))
    levels = F.aggregate(
        F.array_repeat(F.lit(0), height), leaves, lambda done, _: F.concat(done, F.array(_parents(F.element_at(done, -1))))
    )
    rows = stored(rows.select("tree", "block", "size", F.col("members.item").alias("items"), levels.alias("levels")))
    top = F.element_at("levels", -1)
    none = F.array().cast(SIBLINGS)
    tops = rows.where(F.col("size") > BLOCK).select(
        "tree",
        F.col("block").alias("place"),
        F.ceil(F.col("size") / BLOCK).cast("long").alias("size"),
        top.alias("hash"),
        F.struct("block").alias("item"),
    )
    if tops.isEmpty():
        return rows.select("tree", "items", "levels", none.alias("above"), top.alias("top"))
    upper = _members(_blocks(tops)).select("tree", "item.block", "siblings", F.col("top").alias("_top"))
    rows = rows.join(small(stored(upper), BROADCAST_TREES), ["tree", "block"], "left")
    above = F.coalesce("siblings", none)
    return rows.select("tree", "items", "levels", above.alias("above"), F.coalesce("_top", top).alias("top"))


def _members(blocks: DataFrame) -> DataFrame:
    """One row for each leaf: its ``item``, ``leaf`` hash and ``siblings`` up to the ``top``."""
    sizes = F.array(*(F.lit(WIDTH**k) for k in range(HEIGHT)))
    below_top = F.slice("levels", F.lit(1), F.size("levels") - 1)

    def sibling_pair(level: Column, size: Column, i: Column) -> Column:
        node = F.floor(i / size).cast("int")
        place = node % WIDTH
        return F.struct(
            F.substring(level, (node - place) * HASH + 1, place * HASH).alias("left"),
            F.substring(level, (node + 1) * HASH + 1, (WIDTH - 1 - place) * HASH).alias("right"),
        )

    def path(i: Column) -> Column:
        own = F.transform(below_top, lambda level, k: sibling_pair(level, F.get(sizes, k), i))
        return F.concat(own, F.col("above"))

    leaf = lambda i: F.substring(F.get("levels", F.lit(0)), i * HASH + 1, F.lit(HASH))
    rows = F.transform("items", lambda x, i: F.struct(x.alias("item"), leaf(i).alias("leaf"), path(i).alias("siblings")))
    return blocks.select("tree", "top", F.inline(rows))


def manifest(docs: DataFrame, leaf: Column, group: str, order: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Hash trees over ``docs``: one for each value of ``group``, its leaves by rising ``order``, and one over all groups.

    ``leaf`` is each row's own hash (:func:`leaf_hash`). Returns ``order``, ``group`` and the columns
    named in ``carry`` with ``leaf``, ``subroot`` (the group's hash), ``root`` (the hash of all rows) and
    ``siblings``, the nodes from which leaf and root can be linked (:func:`folded`).

    Groups are ordered by the bytes of their text, null first; rows without an ``order`` value
    come first in their group. Rows that tie there take places by their leaf hashes, and equal
    rows have a place each. An empty table gives no rows.
    """
    item = F.struct(*(F.col(c) for c in dict.fromkeys([order, group, *carry])))
    # A letter before each name keeps null apart from the empty text, and first.
    tree = F.coalesce(F.concat(F.lit("g"), F.col(group).cast("string")), F.lit("")).alias("tree")
    leaves = stored(docs.select(tree, F.col(order).alias("order"), leaf.alias("hash"), item.alias("item")))
    blocks = _blocks(_placed(leaves, ["order", "hash"]))
    groups = blocks.select("tree", "top").distinct()
    named = groups.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("hash"))
    roots = _members(_blocks(_placed(named.withColumn("item", F.struct("name")), ["name"])))
    roots = roots.select(
        F.col("item.name").alias("tree"), F.col("siblings").alias("_upper"), F.col("top").alias("root")
    )
    whole = blocks.join(small(stored(roots), BROADCAST_TREES), "tree")
    rooted = whole.withColumns({"above": F.concat("above", "_upper"), "top": F.struct(F.col("top").alias("subroot"), "root")})
    return _members(rooted).select("item.*", "leaf", "top.subroot", "top.root", "siblings")


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a row's hash and the siblings kept in the manifest."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def proof_hash(siblings: Column) -> Column:
    """Hash of all siblings of a row, level by level, each level from left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), ""), 256)

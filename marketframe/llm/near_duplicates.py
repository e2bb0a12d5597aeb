"""Near-duplicate documents by min-max hashing of word shingles.

Every hash function is evaluated once per shingle and gives two signature values,
its least and its greatest hash, so a signature costs half the evaluations of
plain MinHash. Either value of two sets agrees with a probability equal to their
Jaccard similarity. Bands of five values name buckets; documents that share a
bucket are candidates, and a link counts only after the full shingle sets agree.

Large groups of copies never meet as pairs. Documents with equal sets are one node,
and each bucket first links its nodes to one hub. What this leaves apart, though its
sketches are near, is compared in blocks of full sets, and a block returns just the links
that join its components. Only nodes that share a bucket by chance are left to meet as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.common import read_table, small, stored, text_key
from marketframe.llm.components import connected_components
from marketframe.llm.words import WordHasher, mix

HASHES = 64
BAND_VALUES = 5
BANDS = 2 * HASHES // BAND_VALUES
#: Differing bits, of 2 * HASHES, up to which a pair goes on to the exact test. At a similarity of 0.8
#: a bit differs with probability 0.1; more than 36 differ once in about ten million pairs.
SKETCH_BITS = 36
#: Nodes on either side of a block.
BLOCK = 512

SIGNATURE = "doc_id long, text_key long, n_shingles long, node long, low long, high long, bands array<long>"


def _shingle_sets(texts: pa.Array, words: int, hasher: WordHasher) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, set size of each row, sorted fingerprints of the rows' distinct shingles)."""
    for first, counts, hashes in hasher.slices(texts):
        row_ends = np.cumsum(counts)
        row_starts = row_ends - counts
        n = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
        rows = np.repeat(np.arange(len(counts)), n)
        starts = np.arange(len(rows)) - np.repeat(np.cumsum(n) - n, n) + row_starts[rows]
        shingles = hasher.rolling(hashes, starts, np.minimum(starts + words, row_ends[rows]))
        order = np.lexsort((shingles, rows))
        shingles = shingles[order]
        new = np.ones(len(rows), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (rows[1:] != rows[:-1])
        yield first, np.bincount(rows[new], minlength=len(counts)), shingles[new]


def _signatures(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=True)
        seeds = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64)).astype(np.uint32)
        for batch in batches:
            for first, sizes, shingles in _shingle_sets(batch.column(2), words, hasher):
                full = np.flatnonzero(sizes)
                starts = (np.cumsum(sizes) - sizes)[full]
                values = np.zeros((2 * HASHES, len(full)), np.uint32)
                nodes = np.zeros(len(sizes), np.uint64)
                if len(full):
                    short = (shingles >> np.uint64(32)).astype(np.uint32)
                    for k in range(HASHES):
                        hashed = (short ^ seeds[k]) * (seeds[HASHES + k] | np.uint32(1))
                        values[k] = np.minimum.reduceat(hashed, starts)
                        values[HASHES + k] = np.maximum.reduceat(hashed, starts)
                    nodes[full] = mix(np.add.reduceat(mix(shingles), starts) + sizes[full].astype(np.uint64))
                values = mix(values.astype(np.uint64))
                bands = np.zeros((BANDS, len(full)), np.uint64)
                for k in range(BANDS * BAND_VALUES):
                    bands[k // BAND_VALUES] = mix(bands[k // BAND_VALUES] + values[k] + np.uint64(k // BAND_VALUES))
                bits = np.packbits((values & np.uint64(1)).astype(np.uint8), axis=0).T.copy().view(np.int64)
                sketch = np.zeros((len(sizes), 2), np.int64)
                sketch[full] = bits.reshape(len(full), -1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(sizes)).cast(pa.int64()),
                        batch.column(1).slice(first, len(sizes)),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(nodes.view(np.int64), mask=sizes == 0),
                        pa.array(sketch[:, 0]),
                        pa.array(sketch[:, 1]),
                        pa.ListArray.from_arrays(
                            pa.array(np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]).astype(np.int32)),
                            pa.array(bands.T.reshape(-1).view(np.int64)),
                        ),
                    ],
                    ["doc_id", "text_key", "n_shingles", "node", "low", "high", "bands"],
                )

    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=True)
        for batch in batches:
            for _, sizes, shingles in _shingle_sets(batch.column(1), words, hasher):
                full = np.flatnonzero(sizes)
                if len(full):
                    starts = (np.cumsum(sizes) - sizes)[full]
                    nodes = mix(np.add.reduceat(mix(shingles), starts) + sizes[full].astype(np.uint64))
                    ends = np.concatenate([[0], np.cumsum(sizes[full])]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(nodes.view(np.int64)),
                            pa.ListArray.from_arrays(pa.array(ends), pa.array(shingles.view(np.int64))),
                        ],
                        ["node", "shingles"],
                    )

    return run


def _alike(pairs: DataFrame, percent: int) -> DataFrame:
    """Drop pairs whose set sizes or sketches rule out the wanted similarity."""
    return pairs.where(
        (100 * F.least("a_size", "b_size") >= percent * F.greatest("a_size", "b_size"))
        & (
            F.bit_count(F.col("a_low").bitwiseXOR(F.col("b_low")))
            + F.bit_count(F.col("a_high").bitwiseXOR(F.col("b_high")))
            <= SKETCH_BITS
        )
    )


def _sets_of(docs: DataFrame, nodes: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(node, shingles) for the wanted nodes, read from one document of each."""
    owners = stored(nodes.join(wanted.select("node").distinct(), "node", "left_semi").select("doc_id").distinct())
    texts = docs.join(small(owners), "doc_id", "left_semi").select("doc_id", "text")
    return stored(texts.mapInArrow(_sets(words), "node long, shingles array<long>").dropDuplicates(["node"]))


def _confirmed(docs: DataFrame, pairs: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b"))
    sets = _sets_of(docs, nodes, wanted, words)
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("a_set"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("b_set"))
    both = F.size(F.array_intersect("a_set", "b_set"))
    return (
        pairs.select("a", "b")
        .join(a, "a")
        .join(b, "b")
        .where(100 * both >= percent * (F.size("a_set") + F.size("b_set") - both))
        .select("a", "b")
    )


def _links_in_blocks(docs: DataFrame, near: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between components that lie in one cluster; ``near`` has node, root and cluster.

    In each cluster, the nodes outside its largest component are compared with all
    others. Both sides are dealt into blocks, and small clusters share blocks. A block
    leaves out only links between components that its other links already join.
    """
    sizes = near.groupBy("cluster", "root").agg(F.count("*").alias("n"))
    sizes = sizes.groupBy("cluster").agg(F.sum("n").alias("n"), F.max("n").alias("most"), F.max_by("root", "n").alias("main"))
    mixed = stored(near.join(sizes.where("n > most"), "cluster"))
    bins = mixed.where(F.col("n") <= BLOCK).count() // BLOCK + 1
    place = F.when(F.col("n") <= BLOCK, F.pmod(F.xxhash64("cluster"), F.lit(bins))).otherwise(F.col("cluster"))
    blocks = lambda n: F.ceil(n / F.lit(float(BLOCK))).cast("int")
    own = lambda n: F.pmod(F.xxhash64("node"), blocks(n)).cast("int")
    across = lambda n: F.explode(F.sequence(F.lit(0), blocks(n) - 1))
    rest = F.col("n") - F.col("most")
    facts = [place.alias("place"), (F.col("n") > BLOCK).alias("large"), "cluster", "node", "root"]
    asked = mixed.where("root <> main").select(F.lit(True).alias("asks"), *facts, own(rest).alias("i"), across(F.col("n")).alias("j"))
    others = mixed.select(F.lit(False).alias("asks"), *facts, own(F.col("n")).alias("j"), across(rest).alias("i"))
    rows = asked.unionByName(others).join(_sets_of(docs, nodes, mixed, words), "node")

    def compare(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        node, root, cluster = (table.column(c).to_numpy() for c in ("node", "root", "cluster"))
        sets = table.column("shingles").combine_chunks()
        sets = sets.chunk(0) if isinstance(sets, pa.ChunkedArray) else sets
        sizes = np.diff(sets.offsets.to_numpy())
        values, index = np.unique(sets.flatten().to_numpy(), return_inverse=True)
        ends = np.cumsum(sizes)
        links = []
        joined = {r: r for r in root.tolist()}

        def top(r: int) -> int:
            while joined[r] != r:
                joined[r] = r = joined[joined[r]]
            return r

        held = np.zeros(len(values), np.int32)
        for a in np.flatnonzero(asks).tolist():
            mine = index[ends[a] - sizes[a] : ends[a]]
            held[mine] = 1
            both = np.add.reduceat(held[index], ends - sizes)
            held[mine] = 0
            hit = 100 * both >= percent * (sizes + sizes[a] - both)
            hit &= ~asks & (cluster == cluster[a]) & (root != root[a])
            hits = np.flatnonzero(hit)
            for b in hits[np.unique(root[hits], return_index=True)[1]].tolist():
                x, y = top(int(root[a])), top(int(root[b]))
                if x != y:
                    joined[y] = x
                    links.append((node[a], node[b]))
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    return rows.groupBy("place", "large", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents whose sets of ``words``-word shingles are at least ``percent`` % alike.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per document: ``doc_id``, ``n_shingles`` (distinct shingles), ``component_id``
    (the smallest doc_id reachable over links, itself included), ``text_key`` (a hash that
    tells rows with one id apart) and ``kept`` (``doc_id = component_id``). Letters A-Z count as lower case. A text with fewer
    words is one shingle. Null texts and texts without words have no shingles and
    no links. Rows that repeat a doc_id are judged each by its own text. An empty
    table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    signed = stored(docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text").mapInArrow(_signatures(words), SIGNATURE))
    nodes = stored(
        signed.where("n_shingles > 0")
        .groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"), *(F.min(c).alias(c) for c in ("n_shingles", "low", "high")))
    )
    entries = signed.where("n_shingles > 0").select("node", F.explode("bands").alias("band")).distinct()
    hubs = entries.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub <> last")
    members = stored(entries.join(hubs.drop("last"), "band"))

    def facts(side: str) -> DataFrame:
        return nodes.select(
            F.col("node").alias(side),
            F.col("n_shingles").alias(f"{side}_size"),
            F.col("low").alias(f"{side}_low"),
            F.col("high").alias(f"{side}_high"),
        )

    to_hubs = members.where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    first = stored(_alike(to_hubs.join(facts("a"), "a").join(facts("b"), "b"), percent).select("a", "b"))
    links = stored(_confirmed(docs, first, nodes, words, percent))
    roots = connected_components(links).withColumnRenamed("node", "_node")
    clusters = stored(connected_components(first).withColumnRenamed("root", "cluster"))
    near = clusters.join(roots, F.col("node") == F.col("_node"), "left")
    near = stored(near.select("node", "cluster", F.coalesce("root", "node").alias("root")))
    links = stored(links.unionByName(_links_in_blocks(docs, near, nodes, words, percent)))

    # Nodes of one bucket that are in different clusters have met no common hub.
    placed = members.join(near.select("node", "cluster"), "node", "left")
    placed = stored(placed.select("band", "node", F.coalesce("cluster", "node").alias("cluster")))
    mixed = placed.groupBy("band").agg(
        F.min("cluster").alias("c"), F.max("cluster").alias("d"), F.count("*").alias("n"), F.mode("cluster").alias("main")
    )
    apart = placed.join(mixed.where("c <> d and n > 2").select("band", "main"), "band")
    left = apart.where("cluster <> main").select("band", F.col("node").alias("a"), F.col("cluster").alias("a_cluster")).join(facts("a"), "a")
    right = apart.select("band", F.col("node").alias("b"), F.col("cluster").alias("b_cluster")).join(facts("b"), "b")
    second = _alike(left.join(right, "band").where("a_cluster <> b_cluster"), percent)
    second = stored(second.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    links = links.unionByName(_confirmed(docs, second, nodes, words, percent))
    roots = connected_components(links)

    grouped = nodes.join(roots, "node", "left").select("node", "doc_id", F.coalesce("root", "node").alias("root"))
    heads = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    heads = grouped.join(heads, "root").select("node", "component_id")
    return (
        signed.select("doc_id", "n_shingles", "node", "text_key")
        .join(heads, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_key")
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their two-word shingles."""
    found = near_duplicates(read_table(spark, folder, "documents"), words=2, percent=80)
    return found.select("doc_id", "n_shingles", "component_id", "kept")

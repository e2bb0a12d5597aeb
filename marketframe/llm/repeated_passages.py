"""Removal of passages that repeat across documents, by prefix-partitioned suffix trees.

Every word of the corpus starts a suffix, and only the first ``window`` words of a
suffix matter. The tree over all of them is split into subtrees that each fit one
task's memory:

1. In every window, the word sequence of ``ANCHOR_WORDS`` words with the smallest
   fingerprint is its anchor. Equal windows have equal anchors, and neighbouring
   windows mostly share one, so a passage reaches few subtrees and its words travel about three times.
2. The anchor is the prefix that names a window's subtree. Where more windows share
   anchors than a task can hold, the prefix grows to the whole window.
3. A subtree grows level by level on the words themselves, not on fingerprints. Suffixes
   alone in their node stop growing. The nodes that reach ``window`` words hold the repeats;
   their neighbouring starts join to maximal ranges, and all but the earliest place of a node are removed.

Each task first grows the tree of its own documents and sends on only the first place of
a node, so a passage that stands in a large part of all documents stays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.common import read_table, stored, text_key
from marketframe.llm.words import BASE, WordHasher, mix

#: Windows that one subtree holds, and words that a task gathers before it sends them on.
GROUP_WINDOWS = 500_000
GATHERED_WORDS = 1_000_000
ANCHOR_WORDS = 4
#: Place of documents without an id: after all others.
NO_ID = (1 << 63) - 1

#: Runs of windows: ``counts[i]`` windows from ``starts[i]`` on; ``words`` holds their words, null if they are known repeats.
RUNS = "part long, docs array<long>, texts array<long>, starts array<int>, counts array<int>, words binary"
RANGES = "id long, key long, start int, n int"


def _numbered(values: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Number equal values, which stand at the places ``at``; -1 elsewhere and for values that occur once."""
    # A value alone in its hash bucket occurs once and needs no sorting.
    bits = len(values).bit_length() + 2
    buckets = ((values.astype(np.uint64) * np.uint64(BASE)) >> np.uint64(64 - bits)).astype(np.int64)
    shared = np.bincount(buckets, minlength=1)[buckets] > 1
    values, at = values[shared], at[shared]
    order = np.argsort(values)
    ranked = values[order]
    new = np.ones(len(ranked) + 1, bool)
    new[1:-1] = ranked[1:] != ranked[:-1]
    numbers = np.where(new[:-1] & new[1:], -1, np.cumsum(new[:-1]) - 1)
    out = np.full(size, -1, np.int64)
    out[at[order]] = numbers
    return out


def deep_nodes(words: np.ndarray, window: int) -> np.ndarray:
    """The tree node at depth ``window`` of the suffix at each place, -1 if no other suffix reaches it.

    ``words`` numbers the words. Each level joins two nodes of the level before, so depth doubles.
    """
    nodes, depth = np.where(np.bincount(words, minlength=1)[words] > 1, words, -1), 1
    while depth < window:
        step = min(depth, window - depth)
        at = np.flatnonzero((nodes[:-step] >= 0) & (nodes[step:] >= 0))
        nodes = _numbered(nodes[at] * (len(words) + 1) + nodes[at + step], at, len(words))
        depth += step
    return nodes


def _repeats(nodes: np.ndarray, ranks: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the places later than the first of their node, and of all but one place of each node."""
    shared = np.flatnonzero(nodes >= 0)
    order = shared[np.lexsort((starts[shared], ranks[shared], nodes[shared]))]
    new = np.ones(len(order), bool)
    new[1:] = nodes[order][1:] != nodes[order][:-1]
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(order) else order
    later, others = np.zeros(len(nodes), bool), np.zeros(len(nodes), bool)
    later[order] = (ranks[order] != ranks[first]) | (starts[order] != starts[first])
    others[order] = ~new
    return later, others


def _ranks(docs: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The order of documents by id, then text; repeated rows share a place."""
    order = np.lexsort((texts, docs))
    new = np.ones(len(order), bool)
    new[1:] = (docs[order][1:] != docs[order][:-1]) | (texts[order][1:] != texts[order][:-1])
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


def _joined(starts: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of consecutive starts whose other values stay the same."""
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] != starts[:-1] + 1
    for values in same:
        new[1:] |= values[1:] != values[:-1]
    firsts = np.flatnonzero(new)
    return firsts, np.diff(np.append(firsts, len(starts)))


def _words(data: bytes) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Borders and numbers of the words in ``data``, where a space ends each word, and the numbered words."""
    borders = np.append(0, np.flatnonzero(np.frombuffer(data, np.uint8) == 32) + 1)
    words = pa.Array.from_buffers(pa.large_binary(), len(borders) - 1, [None, pa.py_buffer(borders), pa.py_buffer(data)])
    words = words.dictionary_encode()
    return borders, words.indices.to_numpy().astype(np.int64), words.dictionary


class _Block:
    """Some whole documents: their words, and the place and anchor of each window."""

    def __init__(self, texts: list[bytes], counts: list[int], window: int, hasher: WordHasher):
        self.data = b"".join(texts)
        self.borders, self.words, known = _words(self.data)
        counts = np.array(counts, np.int64)
        n = np.maximum(counts - window + 1, 0)
        self.owner = np.repeat(np.arange(len(counts)), n)
        self.starts = np.arange(len(self.owner)) - np.repeat(np.cumsum(n) - n, n)
        self.at = self.starts + (np.cumsum(counts) - counts)[self.owner]
        edges = np.frombuffer(known.buffers()[1], np.int64)[: len(known) + 1]
        codes = hasher.codes[np.frombuffer(known.buffers()[2] or b"", np.uint8)]
        self.hashes = hasher.rolling(codes, edges[:-1], edges[1:])[self.words]
        length = min(ANCHOR_WORDS, window)
        ends = np.minimum(np.arange(len(self.words)) + length, len(self.words))
        prefixes = hasher.rolling(self.hashes, np.arange(len(self.words)), ends)
        # The smallest upper half wins, then the leftmost place, which the lower half holds.
        least = (prefixes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(self.words), dtype=np.uint64)
        covered = 1
        while covered < window - length + 1:
            step = min(covered, window - length + 1 - covered)
            least[:-step] = np.minimum(least[:-step], least[step:])
            covered += step
        self.anchor = (least[self.at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        self.prefix = prefixes[self.anchor]


def _blocks(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple[np.ndarray, np.ndarray, _Block]]:
    """Yield (ids, text keys, block) for batches of id, key and text."""
    hasher = WordHasher(lower=False)
    docs, keys, texts, counts, total = [], [], [], [], 0
    for batch in batches:
        for doc, key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            words = (text.as_py() or "").encode().split()
            if len(words) < window:
                continue
            docs.append(doc)
            keys.append(key)
            texts.append(b" ".join(words) + b" ")
            counts.append(len(words))
            total += len(words)
            if total >= GATHERED_WORDS:
                yield np.array(docs), np.array(keys), _Block(texts, counts, window, hasher)
                docs, keys, texts, counts, total = [], [], [], [], 0
    if docs:
        yield np.array(docs), np.array(keys), _Block(texts, counts, window, hasher)


def _crowded(docs: DataFrame, window: int, tasks: int) -> dict[int, int]:
    """Over how many subtrees to deal each anchor that has too many windows for one.

    A task reports only anchors that exceed its even share of a subtree. What all
    ``tasks`` leave out is less than one subtree, so no larger anchor stays unseen.
    """
    share = GROUP_WINDOWS / tasks

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, totals = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for _, _, block in _blocks(batches, window):
            firsts, n = _joined(block.starts, block.anchor)
            anchors, place = np.unique(np.concatenate([anchors, block.prefix[firsts]]), return_inverse=True)
            totals = np.bincount(place, np.concatenate([totals, n]), len(anchors)).astype(np.int64)
        many = totals > share
        yield pa.RecordBatch.from_arrays([pa.array(anchors[many].view(np.int64)), pa.array(totals[many])], ["anchor", "n"])

    counted = docs.mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    return {r.anchor: -(-r.n // GROUP_WINDOWS) + 1 for r in counted.where(F.col("n") > GROUP_WINDOWS).collect()}


def repeated_ranges(docs: DataFrame, window: int) -> DataFrame:
    """Find the places whose next ``window`` words also start earlier in the corpus.

    ``docs`` has ``id``, ``key`` (tells rows with one id apart) and ``text``. Returns
    ``id``, ``key``, ``start`` and ``n``: the ``n`` places from ``start`` on.
    """
    sizes = docs.select(F.spark_partition_id().alias("task"), F.octet_length("text").alias("size"))
    found = sizes.groupBy("task").agg(F.sum("size").alias("size")).agg(F.sum("size").alias("size"), F.count("*").alias("tasks")).first()
    groups = (found["size"] or 0) // (4 * GROUP_WINDOWS) + 1
    crowded = _crowded(docs, window, max(found.tasks, 1))
    hot = np.array(sorted(crowded), np.int64)
    spread = np.array([crowded[c] for c in hot.tolist()], np.uint64)
    first_part = groups + np.cumsum(spread).astype(np.int64) - spread.astype(np.int64)
    split = docs.sparkSession.sparkContext.broadcast((hot, spread, first_part))

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot, spread, first_part = split.value
        hasher = WordHasher(lower=False)
        for docs, keys, block in _blocks(batches, window):
            nodes = deep_nodes(block.words, window)[block.at]
            later, others = _repeats(nodes, _ranks(docs, keys)[block.owner], block.starts)
            rows = []
            if later.any():
                owner, starts = block.owner[later], block.starts[later]
                firsts, n = _joined(starts, owner)
                own = int(mix(np.array([docs[0] ^ keys[0]]).view(np.uint64))[0] >> np.uint64(1))
                rows.append([-1 - own, docs[owner[firsts]], keys[owner[firsts]], starts[firsts], n, None])
            sent = np.flatnonzero(~others)
            prefix = block.prefix[sent]
            part = (prefix % np.uint64(groups)).astype(np.int64)
            if len(hot):
                near = np.minimum(np.searchsorted(hot, prefix.view(np.int64)), len(hot) - 1)
                split_up = np.flatnonzero(hot[near] == prefix.view(np.int64))
                at, near = block.at[sent[split_up]], near[split_up]
                paths = hasher.rolling(block.hashes, at, at + window)
                part[split_up] = first_part[near] + (paths % spread[near]).astype(np.int64)
            owner, starts, at = block.owner[sent], block.starts[sent], block.at[sent]
            firsts, n = _joined(starts, owner, part)
            order = np.argsort(part[firsts], kind="stable")
            firsts, n = firsts[order], n[order]
            begins, ends = block.borders[at[firsts]].tolist(), block.borders[at[firsts] + n + window - 1].tolist()
            bounds = np.flatnonzero(np.diff(part[firsts], prepend=-1)).tolist() + [len(firsts)]
            view = memoryview(block.data)
            for a, b in zip(bounds, bounds[1:]):
                run = firsts[a:b]
                words = b"".join([view[i:j] for i, j in zip(begins[a:b], ends[a:b])])
                rows.append([int(part[run[0]]), docs[owner[run]], keys[owner[run]], starts[run], n[a:b], words])
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary()]
            names = ["part", "docs", "texts", "starts", "counts", "words"]
            for i in range(0, len(rows), 64):
                columns = [pa.array(c, t) for c, t in zip(zip(*rows[i : i + 64]), kinds)]
                yield pa.RecordBatch.from_arrays(columns, names)

    def grow(table: pa.Table) -> pa.Table:
        docs, keys, starts, counts = (
            pa.concat_arrays([c.flatten() for c in table.column(n).chunks]).to_numpy() for n in ("docs", "texts", "starts", "counts")
        )
        if table.column("part")[0].as_py() >= 0:
            counts = counts.astype(np.int64)
            _, words, _ = _words(b"".join(table.column("words").to_pylist()))
            run = np.repeat(np.arange(len(counts)), counts)
            offset = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
            lengths = counts + window - 1
            nodes = deep_nodes(words, window)[(np.cumsum(lengths) - lengths)[run] + offset]
            places = starts[run] + offset
            later, _ = _repeats(nodes, _ranks(docs, keys)[run], places)
            run, places = run[later], places[later]
            firsts, counts = _joined(places, run)
            docs, keys, starts = docs[run[firsts]], keys[run[firsts]], places[firsts]
        return pa.table(
            {"id": docs, "key": keys, "start": pa.array(starts, pa.int32()), "n": pa.array(counts, pa.int32())}
        )

    return docs.mapInArrow(scatter, RUNS).groupBy("part").applyInArrow(grow, RANGES)


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word that lies in ``window`` consecutive words which also start earlier in the corpus.

    Earlier means a smaller ``doc_id`` or an earlier start in the same document; all
    windows are judged on the input. ``docs`` needs ``doc_id`` and ``text``; other
    columns are ignored. Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``,
    the words that stay, joined by one space. Null and empty texts have no words. Rows
    that repeat an id with another text count as documents in an order of their own;
    fully repeated rows are one document and get equal results. Documents without an id come last.
    """
    doc_id = F.col("doc_id").cast("long")
    docs = docs.select(doc_id.alias("doc_id"), F.coalesce(doc_id, F.lit(NO_ID)).alias("id"), text_key(F.col("text")).alias("key"), "text")
    found = repeated_ranges(docs.select("id", "key", "text"), window)
    found = stored(found.groupBy("id", "key").agg(F.collect_set(F.struct("start", "n")).alias("ranges")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, total, kept = [], [], []
            for text, ranges in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode().split()
                stays = np.ones(len(words), bool)
                if ranges.is_valid:
                    starts, n = (ranges.values.field(i).to_numpy() for i in (0, 1))
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + n + window - 1, -1)
                    stays = np.cumsum(edges[:-1]) == 0
                total.append(len(words))
                removed.append(len(words) - int(stays.sum()))
                kept.append(b" ".join(compress(words, stays.tolist())).decode())
            columns = [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])

    marked = docs.join(found, ["id", "key"], "left").select("doc_id", "text", "ranges")
    return marked.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document once repeated passages of 20 words and more are gone, as a digest."""
    kept = without_repeats(read_table(spark, folder, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

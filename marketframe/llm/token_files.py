"""Token-id files: whole documents as ids in Simple-8b words, in ascending document order.

A file is a Parquet part written by one task; each of its rows is a chunk of whole
documents. A chunk holds the ids it uses, the most frequent first, and the ranks of
its tokens in that list as Simple-8b words with the start of every block, so the
common tokens of a corpus take few bits and a reader decodes whole chunks at once.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.llm import simple8b
from marketframe.llm.common import read_table, stored
from marketframe.llm.pieces import text_runs, worker_tokenizer

CHUNK = "part int, chunk int, doc_ids array<long>, lengths array<int>, used binary, words binary, blocks binary"


def pack_chunk(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(ids in use by falling frequency, Simple-8b words of ranks, block starts) as little-endian bytes."""
    counts = np.bincount(ids) if len(ids) else np.zeros(0, np.int64)
    used = np.flatnonzero(counts)
    used = used[np.argsort(-counts[used], kind="stable")]
    ranks = np.zeros(len(counts), np.uint64)
    ranks[used] = np.arange(len(used), dtype=np.uint64)
    words, blocks = simple8b.encode(ranks[ids])
    return used.astype("<u4").tobytes(), words.astype("<u8").tobytes(), blocks.astype("<u4").tobytes()


def unpack_chunk(used: bytes, words: bytes, blocks: bytes, n: int) -> np.ndarray:
    """The ``n`` ids of a chunk as unsigned 32-bit integers."""
    ranks = simple8b.decode(np.frombuffer(words, "<u8"), np.frombuffer(blocks, "<u4").astype(np.int64), n)
    return np.frombuffer(used, "<u4")[ranks.astype(np.int64)]


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int = 0, partitions: int | None = None) -> DataFrame:
    """Write the token ids of every text, each followed by ``end_id``, and return the files' chunks.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null and empty
    texts are just ``end_id``. Rows that repeat a doc_id follow one another. An
    empty table gives no chunks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(definition.value)
        part, chunk = TaskContext.get().partitionId(), 0
        end = np.array([end_id], np.uint32)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, stop in text_runs(texts):
                ids = [np.concatenate([x, end]) for x in tokenizer.encode(texts[start:stop])]
                row = [
                    [part],
                    [chunk],
                    [batch.column(0).slice(start, stop - start).to_pylist()],
                    [[len(x) for x in ids]],
                    *([x] for x in pack_chunk(np.concatenate(ids))),
                ]
                chunk += 1
                kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), *[pa.binary()] * 3]
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, kinds)], names)

    names = [c.split()[0] for c in CHUNK.split(", ")]
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    order = ["doc_id", F.xxhash64("text")]
    n = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = docs.repartitionByRange(n, *order).sortWithinPartitions(*order)
    return stored(ranged.mapInArrow(encode, CHUNK))


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            lengths = np.array(row["lengths"], np.int64)
            ids = unpack_chunk(row["used"], row["words"], row["blocks"], int(lengths.sum())).astype("<u4", copy=False)
            ends = np.cumsum(lengths)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
            k = len(lengths)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(k, row["part"], np.int32)),
                    pa.array(np.full(k, row["chunk"], np.int32)),
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(ends - lengths),
                    pa.array(lengths),
                    pa.array(sums, pa.int64()),
                ],
                ["part", "chunk", "doc_id", "inside", "n_tokens", "ids_crc32"],
            )


def document_index(chunks: DataFrame) -> DataFrame:
    """Decode token files into one row per document: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it. Running totals are taken
    inside each file, then over the files' totals, so no task sees all documents.
    """
    sizes = chunks.select("part", "chunk", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    files = sizes.groupBy("part").agg(F.sum("n").alias("file_n"))
    before_file = F.sum("file_n").over(Window.orderBy("part")) - F.col("file_n")
    files = files.select("part", before_file.alias("file_start"))
    before_chunk = F.sum("n").over(Window.partitionBy("part").orderBy("chunk")) - F.col("n")
    bases = sizes.select("part", "chunk", before_chunk.alias("chunk_start")).join(files, "part")
    rows = chunks.mapInArrow(
        _read_documents, "part int, chunk int, doc_id long, inside long, n_tokens long, ids_crc32 long"
    )
    start = F.col("file_start") + F.col("chunk_start") + F.col("inside")
    return rows.join(bases, ["part", "chunk"]).select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as byte-level token ids and list, from the files, where each one lies."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return document_index(write_token_files(read_table(spark, folder, "documents"), path))

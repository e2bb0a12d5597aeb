"""Packing documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum of
squared piece lengths). Pieces go in falling length; each goes to the open sequence
that fits under every capacity and is best by the chosen rule: the least weighted
norm of what stays free, or the greatest weighted dot product of the piece with
what is free. Pieces are dealt to groups of bounded size, each packed by one task;
a group leaves at most about one sequence part-filled.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.common import read_table, stored
from marketframe.llm.pieces import text_runs, worker_tokenizer

#: Pieces that one task packs together.
GROUP_PIECES = 8_000
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def best_fit(
    lengths: np.ndarray,
    tokens: int,
    documents: int | None = None,
    attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
    rule: str = "norm",
) -> tuple[np.ndarray, np.ndarray]:
    """Return (bin, offset) of each piece; capacities left out never bind.

    A piece that alone exceeds the attention capacity gets a sequence of its own.
    """
    capacity = np.array([tokens, documents or tokens, attention or tokens**2], float)
    scale = np.array(weights)[:, None]
    order = np.argsort(-lengths, kind="stable")
    least = int(lengths.min(initial=tokens))
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free = np.zeros((3, 1024))  # shares of the capacities that open bins have left
    names = np.zeros(1024, np.int64)
    count = made = 0
    smallest = np.array([least, 1, least**2]) / capacity
    for i in order.tolist():
        need = np.array([lengths[i], 1, float(lengths[i]) ** 2]) / capacity
        room = free[:, :count]
        rest = room - need[:, None]
        fits = rest.min(axis=0) >= -1e-12 if count else np.zeros(0, bool)
        if fits.any():
            if rule == "norm":
                score = (scale * rest**2).sum(axis=0)
            else:
                score = -(scale * need[:, None] * room).sum(axis=0)
            at = int(np.argmin(np.where(fits, score, np.inf)))
        else:
            if count == free.shape[1]:
                free = np.concatenate([free, np.zeros_like(free)], axis=1)
                names = np.concatenate([names, np.zeros_like(names)])
            at, count = count, count + 1
            free[:, at], names[at] = 1.0, made
            made += 1
        bins[i] = names[at]
        offsets[i] = round((1.0 - free[0, at]) * tokens)
        free[:, at] -= need
        if (free[:, at] < smallest - 1e-12).any():  # nothing fits any more
            count -= 1
            free[:, at], names[at] = free[:, count], names[count]
    return bins, offsets


def token_pieces(docs: DataFrame, tokenizer_file: str, tokens: int, end_id: int) -> DataFrame:
    """Cut each document's ids, followed by ``end_id``, into pieces of at most ``tokens`` ids."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(definition.value)
        end = np.array([end_id], "<u4")
        for batch in batches:
            texts, names = batch.column(1).to_pylist(), batch.column(0).to_pylist()
            for first, last in text_runs(texts):
                rows = []
                for name, ids in zip(names[first:last], tokenizer.encode(texts[first:last])):
                    ids = np.concatenate([ids, end])
                    for k, start in enumerate(range(0, len(ids), tokens)):
                        part = ids[start : start + tokens]
                        rows.append((name, k, start, len(part), zlib.crc32(part)))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECE)


def pack(
    pieces: DataFrame,
    tokens: int,
    documents: int | None = None,
    attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
    rule: str = "norm",
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table of pieces with a ``length`` of at most ``tokens``.

    Offsets in a sequence run from 0 without gaps. An empty table stays empty.
    """
    pieces = stored(pieces)
    groups = -(-pieces.count() // GROUP_PIECES)

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "ids_crc32"], kind="stable", ignore_index=True)
        bins, offsets = best_fit(rows["length"].to_numpy(), tokens, documents, attention, weights, rule)
        return rows.assign(sequence_id=rows["group"].to_numpy() * (1 << 32) + bins, offset=offsets).drop(columns="group")

    fields = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes) + ", sequence_id long, offset long"
    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(max(groups, 1)).cast("long"))
    return pieces.withColumn("group", group).groupBy("group").applyInPandas(fill, fields)


def packed_documents(
    docs: DataFrame, tokenizer_file: str, tokens: int = 4096, end_id: int = 1, **limits
) -> DataFrame:
    """Tokenize every text, end it with ``end_id`` and pack all of them into sequences of ``tokens`` ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Only documents
    longer than a sequence are cut. Null and empty texts are just ``end_id``.
    Returns ``doc_id``, ``piece``, ``start`` (ids of the document before the piece),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``. ``limits`` are those of ``pack``.
    """
    return pack(token_pieces(docs, tokenizer_file, tokens, end_id), tokens, **limits)


def document_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents in as few sequences of 4,096 tokens as best-fit finds."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_documents(read_table(spark, folder, "documents"), path)

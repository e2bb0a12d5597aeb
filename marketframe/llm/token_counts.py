"""Token counts of whole texts by a two-tier lookup on the map side.

The lengths of the corpus' most frequent pieces (words with the space before
them) are broadcast as one bounded table. What it lacks is tokenized once per
worker and remembered there. No piece is ever shuffled to be counted; only each
task's own most frequent pieces are, to build the table.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.common import read_table
from marketframe.llm.pieces import PieceTokenizer, pieces_of, text_runs, worker_tokenizer

#: Entries of the broadcast table, and of what each task proposes for it.
FREQUENT_PIECES = 1 << 15
#: Distinct pieces that a task counts before it forgets the rare ones.
COUNTED_PIECES = 1 << 18


def _frequent_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()
    for batch in batches:
        for text in batch.column(0):
            counts.update(pieces_of(text.as_py() or "")[1:])
            if len(counts) > COUNTED_PIECES:
                counts = Counter(dict(counts.most_common(COUNTED_PIECES // 4)))
    top = counts.most_common(FREQUENT_PIECES)
    yield pa.RecordBatch.from_arrays(
        [pa.array([p for p, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["piece", "n"]
    )


def frequent_lengths(docs: DataFrame, definition: str) -> dict[str, int]:
    """Token count of each of the most frequent pieces of all texts, at most ``FREQUENT_PIECES`` of them."""
    counted = docs.select("text").mapInArrow(_frequent_in_task, "piece string, n long")
    top = counted.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(FREQUENT_PIECES)
    pieces = [r.piece for r in top.collect()]
    tokenizer = PieceTokenizer(definition)
    tokenizer.prepare([["", *pieces]])
    return {p: len(tokenizer.known[p]) // 4 for p in pieces}


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """Count the tokens of every text as the tokenizer gives them, without any added begin or end token.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens), one row per input row. Null and empty texts have 0 of each.
    A special token's string inside a text counts as that one token.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    frequent = docs.sparkSession.sparkContext.broadcast((definition, frequent_lengths(docs, definition)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, lengths = frequent.value
        tokenizer = worker_tokenizer(definition)
        for batch in batches:
            texts = batch.column(2).to_pylist()
            totals = []
            for start, end in text_runs(texts):
                cut = [pieces_of(t or "") for t in texts[start:end]]
                rest = [[t[0], *(p for p in t[1:] if p not in lengths)] for t in cut]
                tokenizer.prepare(rest)
                for t, rare in zip(cut, rest):
                    known = sum(lengths[p] for p in t[1:] if p in lengths)
                    size = len(tokenizer.bare[t[0]]) + sum(len(tokenizer.known[p]) for p in rare[1:])
                    totals.append(known + size // 4)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(totals, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    kind = dict(docs.dtypes)["doc_id"]
    counted = sized.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document under the byte-level vocabulary of 50,257 ids; flags those over 1,024."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(read_table(spark, folder, "documents"), path)

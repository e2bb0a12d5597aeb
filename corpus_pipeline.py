"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the
folder of landed tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.benchmark_overlap import benchmark_overlap
from marketframe.llm.common import read_table, small, stored, text_key
from marketframe.llm.language import UNKNOWN, identify, train
from marketframe.llm.near_duplicates import near_duplicates
from marketframe.llm.packing import packed_documents
from marketframe.llm.personal_data import personal_data, sanitised


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Drop the rows that ``dropped`` names by ``doc_id`` and ``text_key``."""
    names = small(stored(dropped.select("doc_id", F.col("text_key").alias("_text_key")).distinct()))
    marked = docs.withColumn("_text_key", text_key(F.col("text")))
    return marked.join(names, ["doc_id", "_text_key"], "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` to the predicted language; documents without any (null, no letters) go."""
    found = identify(docs, train(docs)).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id, once.

    Rows that share an id but not their text are different documents, and all stay.
    """
    found = stored(near_duplicates(docs))
    rest = _without(docs, found.where(~F.col("kept")))
    repeated = found.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return rest
    once = rest.join(repeated, "doc_id", "left_semi").withColumn("_text_key", text_key(F.col("text")))
    once = once.dropDuplicates(["doc_id", "_text_key"])
    return rest.join(repeated, "doc_id", "left_anti").unionByName(once.select(*rest.columns))


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages beyond the allowed share."""
    return _without(docs, benchmark_overlap(docs, read_table(spark, folder, "benchmark")).where("contaminated"))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and the words that reveal it; every document stays."""
    found = personal_data(docs).withColumn("text", sanitised(F.col("text"), F.col("spans")))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 4,096 tokens; returns one row per piece of a document."""
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark overlap", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the landed documents; each result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs

"""Benchmark text inside training documents, found through a positional inverted index.

A benchmark item is searched as its phrases of ``window`` words. The corpus is counted
once for the words that phrases use; each phrase is then looked up by its rarest
words only. Their postings (word, document, position) are stored, shifted by the
word's place in the phrase, and intersected: where all shifted positions agree, a
phrase may start. The document's own words confirm it. A phrase with a word that no
document has is never searched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.llm.common import read_table, small, stored, text_key

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: All ASCII characters other than letters and digits part words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Rarest words of a phrase whose postings are intersected before the text is read again.
RAREST = 3


def words_of(text: Column) -> Column:
    """Words as written; ``ascii_lower`` makes them comparable."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, CAPITALS, CAPITALS.lower())


def phrases_of(items: DataFrame, window: int) -> DataFrame:
    """(item_id, phrase, words): every run of ``window`` words, or the whole item if it has fewer."""
    cut = items.select("item_id", words_of(ascii_lower(F.col("text"))).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    runs = cut.select("item_id", "all", F.explode(starts).alias("at"))
    runs = runs.select("item_id", F.slice("all", F.col("at"), F.lit(window)).alias("words")).distinct()
    return runs.select("item_id", F.xxhash64("words").alias("phrase"), "words")


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, doc_id, key, at): each place of the given lower-case words, counted from 0 in its document."""
    tokens = docs.select("doc_id", text_key(F.col("text")).alias("key"), F.posexplode(words_of(F.col("text"))).alias("at", "word"))
    # ``lower`` also folds other letters than A-Z, so it only narrows the search; the second test is exact.
    tokens = tokens.withColumn("folded", F.lower("word"))
    found = tokens.join(small(terms.select("term", F.lower("term").alias("folded"))), "folded")
    return found.where(ascii_lower(F.col("word")) == F.col("term")).select("term", "doc_id", "key", "at")


def phrase_places(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """(doc_id, key, phrase, at, length): every exact occurrence of the phrases."""
    phrases = phrases.select("phrase", "words").dropDuplicates(["phrase"])
    used = phrases.select("phrase", F.posexplode("words").alias("shift", "term"))
    counts = stored(postings(docs, stored(used.select("term").distinct())).groupBy("term").count())
    ranked = used.join(counts, "term", "left").withColumn(
        "rank", F.row_number().over(Window.partitionBy("phrase").orderBy(F.col("count").asc_nulls_first(), "shift"))
    )
    missing = ranked.where("count is null").select("phrase").distinct()
    rare = stored(ranked.where(F.col("rank") <= RAREST).join(missing, "phrase", "left_anti").select("phrase", "shift", "term"))
    index = stored(postings(docs, stored(rare.select("term").distinct())))
    starts = index.join(small(rare), "term").select("doc_id", "key", "phrase", (F.col("at") - F.col("shift")).alias("at"))
    agreed = starts.where("at >= 0").groupBy("doc_id", "key", "phrase", "at").agg(F.count("*").alias("n"))
    wanted = phrases.select("phrase", "words", F.least(F.size("words"), F.lit(RAREST)).alias("least"))
    maybe = stored(agreed.join(small(wanted), "phrase").where("n >= least").select("doc_id", "key", "phrase", "at"))
    texts = docs.join(small(maybe.select("doc_id").distinct()), "doc_id", "left_semi")
    texts = texts.select("doc_id", text_key(F.col("text")).alias("key"), words_of(ascii_lower(F.col("text"))).alias("all"))
    per_text = maybe.groupBy("doc_id", "key", "phrase").agg(F.collect_set("at").alias("places"))
    per_text = per_text.join(small(wanted), "phrase")
    checked = texts.dropDuplicates(["doc_id", "key"]).join(per_text, ["doc_id", "key"])
    exact = F.filter("places", lambda at: F.slice("all", at + 1, F.size("words")) == F.col("words"))
    return checked.select("doc_id", "key", "phrase", F.size("words").alias("length"), F.explode(exact).alias("at"))


def near_matches(docs: DataFrame, items: DataFrame, terms: int = 3, distance: int = 20) -> DataFrame:
    """(doc_id, key, item_id): documents where an item's ``terms`` rarest words lie within ``distance`` words.

    A looser test than phrases, for reworded items. An item with fewer different words
    needs all of them.
    """
    words = F.array_distinct(words_of(ascii_lower(F.col("text"))))
    used = items.select("item_id", F.explode(words).alias("term"))
    counts = stored(postings(docs, stored(used.select("term").distinct())).groupBy("term").count())
    order = Window.partitionBy("item_id").orderBy("count", "term")
    rare = used.join(counts, "term", "left").fillna(0, ["count"]).withColumn("rank", F.row_number().over(order))
    rare = stored(rare.where(F.col("rank") <= terms).select("item_id", "term", "rank"))
    needed = rare.groupBy("item_id").agg(F.count("*").alias("needed"))
    places = stored(postings(docs, rare.select("term").distinct()).join(small(rare), "term"))
    first = places.where("rank = 1").select("doc_id", "key", "item_id", F.col("at").alias("near"))
    close = first.join(places, ["doc_id", "key", "item_id"]).where(F.abs(F.col("at") - F.col("near")) <= distance)
    found = close.groupBy("doc_id", "key", "item_id", "near").agg(F.count_distinct("rank").alias("n"))
    return found.join(needed, "item_id").where("n = needed").select("doc_id", "key", "item_id").distinct()


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 13, share: int = 20) -> DataFrame:
    """Judge every document by the benchmark phrases it holds.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``;
    other columns are ignored. Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside a
    phrase), ``n_items`` and ``items`` (the items found, sorted as strings), ``contaminated``
    (at least one word in ``share`` is hit) and ``text_key`` (a hash that tells rows with
    one id apart). Letters A-Z count as lower
    case. Null or empty texts and items have no words and match nothing. Rows that repeat
    an id are judged each by its own text.
    """
    docs, items = docs.select("doc_id", "text"), items.select("item_id", "text")
    phrases = stored(phrases_of(items, window))
    places = stored(phrase_places(docs, phrases))
    covered = places.select("doc_id", "key", F.explode(F.sequence("at", F.col("at") + F.col("length") - 1)).alias("at"))
    hits = covered.distinct().groupBy("doc_id", "key").agg(F.count("*").alias("n_hit"))
    found = places.select("doc_id", "key", "phrase").distinct().join(small(phrases.select("phrase", "item_id")), "phrase")
    found = found.groupBy("doc_id", "key").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    sizes = docs.select("doc_id", text_key(F.col("text")).alias("key"), F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    judged = sizes.join(hits.join(found, ["doc_id", "key"]), ["doc_id", "key"], "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    named = F.coalesce("items", F.array().cast("array<string>"))
    return judged.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(named).cast("long").alias("n_items"),
        named.alias("items"),
        ((n_hit > 0) & (share * n_hit >= F.col("n_words"))).alias("contaminated"),
        F.col("key").alias("text_key"),
    )


def benchmark_overlap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold benchmark passages, with a digest of the items found."""
    judged = benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return judged.select("doc_id", "n_words", "n_hit", "n_items", digest, "contaminated")

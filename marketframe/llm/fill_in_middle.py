"""Turns texts into fill-in-the-middle training samples.

A text is cut into units, by default code points. Two cuts drawn from a hash of the
document's id give prefix, middle and suffix. A pattern made for each row counts the
units off with possessive quantifiers, so a single match that never backtracks captures all three parts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.common import read_table

#: Any code point, line breaks included.
CODE_POINT = r"(?s:.)"
#: Units that are counted off in one match, which keeps the list of matches short in long texts.
RUN = 1000
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


@dataclass(frozen=True)
class Mix:
    """Percentages: texts left plain, and suffix-first forms among the rest."""

    plain: int = 10
    suffix_first: int = 20


def unit_count(text: Column, unit: str = CODE_POINT) -> Column:
    """Number of units in a text."""
    run = F.lit(f"(?:{unit}){{{RUN}}}+")
    rest = F.regexp_replace(text, run, F.lit(""))
    return F.regexp_count(text, run).cast("long") * RUN + F.regexp_count(rest, F.lit(unit))


def draw(key: Column, seed: int, k: int) -> Column:
    """The ``k``-th number, from 0 to 2^32 - 1, that belongs to a key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, key: str = "doc_id", seed: int = 1, mix: Mix = Mix(), unit: str = CODE_POINT) -> DataFrame:
    """Rewrite every ``text`` as prefix, suffix and middle behind their marks, or leave it plain.

    ``unit`` is a regular expression whose matches follow each other without gaps. Returns the ``key`` column with ``n``
    (units), ``form`` (``psm``: prefix, suffix, middle; ``spm``: suffix, prefix, middle; ``plain``), ``prefix_units``,
    ``middle_units`` (null if plain) and ``output``. Null texts count as empty; empty texts
    and texts that already hold a mark stay plain. Rows with equal keys are cut at the same shares of chance.
    """
    text = F.coalesce("text", F.lit(""))
    drawn = [draw(F.col(key), seed, k).alias(f"h{k + 1}") for k in range(4)]
    rows = docs.select(key, text.alias("text"), *drawn).withColumn("n", unit_count(F.col("text"), unit))
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("text", F.lit(mark))
    plain = (F.col("n") == 0) | marked | (F.col("h3") % 100 >= 100 - mix.plain)
    form = F.when(plain, "plain").when(F.col("h4") % 100 < mix.suffix_first, "spm").otherwise("psm")
    cuts = [F.col(h) % (F.col("n") + 1) for h in ("h1", "h2")]
    rows = rows.select(key, "text", "n", form.alias("form"), F.least(*cuts).alias("a"), F.greatest(*cuts).alias("b"))
    part = lambda n: F.concat(F.lit(f"((?:{unit}){{"), n, F.lit("}+)"))
    pattern = F.concat(F.lit(r"\A"), part(F.col("a")), part(F.col("b") - F.col("a")), F.lit(r"((?s:.*+))\z"))
    order = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    cut = F.col("form") != "plain"
    return rows.select(
        key,
        "n",
        "form",
        F.when(cut, F.col("a")).alias("prefix_units"),
        F.when(cut, F.col("b") - F.col("a")).alias("middle_units"),
        F.when(cut, F.regexp_replace("text", pattern, order)).otherwise(F.col("text")).alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The exact text from which :func:`fill_in_middle` made ``output``."""
    parts = lambda first, second: rf"(?s)\A{first}(.*?){second}(.*?){MIDDLE}(.*+)\z"
    return (
        F.when(form == "psm", F.regexp_replace(output, parts(PREFIX, SUFFIX), "$1$3$2"))
        .when(form == "spm", F.regexp_replace(output, parts(SUFFIX, PREFIX), "$2$3$1"))
        .otherwise(output)
    )


def document_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Make a fill-in-the-middle sample of every document, with checksums of the sample and of the text rebuilt from it."""
    made = fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id",
        "n",
        "form",
        F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )

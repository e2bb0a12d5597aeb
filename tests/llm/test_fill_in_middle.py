"""Fill-in-the-middle samples against cuts made in plain Python. The texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
import time

import pytest
from pyspark.sql import functions as F

from marketframe.llm.fill_in_middle import Mix, document_samples, fill_in_middle, restored

TEXTS = [
    None,
    "",
    "a",
    "two\nlines\r\nand a tail\n",
    "ends with a newline\n",
    "Grüße, 世界 \U0001f600\U0001f680 é",
    "cash $1 and \\2 and ${name}",
    "holds <P> already",
    "holds <M>",
    "nearly <P <S <M >",
    "<<<PSM>>>",
    "word " * 5000,
    "\U0001f600" * 2500,
]


def expected(key, text, unit=r"(?s:.)", plain=10, suffix_first=20):
    text = text or ""
    units = re.findall(unit, text)
    n = len(units)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 100 - plain:
        return key, n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, n)))
    if h[3] % 100 < suffix_first:
        return key, n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return key, n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_samples_equal_plain_cuts(spark):
    rows = [(17 * i + j, t) for i in range(8) for j, t in enumerate(TEXTS)]
    rows += [(None, "no id"), rows[5], rows[5]]
    # Columns named like the new ones must not get in the way.
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in rows], "doc_id long, text string, n int, form string")
    made = fill_in_middle(docs).withColumn("again", restored(F.col("output"), F.col("form")))
    got = [tuple(r) for r in made.collect()]
    want = [(*expected(k, t), t or "") for k, t in rows]
    order = lambda r: (r[0] is None, r[0] or 0, r[5])
    assert sorted(got, key=order) == sorted(want, key=order)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_other_units_and_shares(spark):
    unit = r"(?:[^ ]* |[^ ]+$)"
    rows = [(i, "some words in a row " * (i % 5) + "end") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = fill_in_middle(docs, mix=Mix(plain=0, suffix_first=50), unit=unit).collect()
    assert sorted(map(tuple, got)) == sorted(expected(k, t, unit, 0, 50) for k, t in rows)


def test_very_long_text_and_empty_table(spark):
    docs = spark.createDataFrame([(2, "x\n" * 3_000_000)], "doc_id long, text string")
    start = time.time()
    row = fill_in_middle(docs).first()
    assert tuple(row) == expected(2, "x\n" * 3_000_000)
    assert time.time() - start < 60
    assert fill_in_middle(docs.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table_is_restored(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    texts = spark.read.parquet(f"{path}/documents.parquet")
    want = texts.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256))
    got = document_samples(spark, path).select("doc_id", "restored_sha256")
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()

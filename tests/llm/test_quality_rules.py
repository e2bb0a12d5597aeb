"""Quality rules: counts against plain Python, planted rules, held-out accuracy. The texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from marketframe.llm import quality_rules
from marketframe.llm.quality_rules import COUNTS, learn, learn_rules, text_statistics, unwanted

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    text = text or ""
    words = WORD.findall(text)
    passages = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(passages)
    repeated = {i + k for i, p in enumerate(passages) if often[p] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    letters = re.findall("[A-Za-z]", text)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated),
        len(letters),
        sum(c.isupper() for c in letters),
    )


def test_counts_equal_plain_python(spark):
    rng = random.Random(8)
    texts = [None, "", " ", "\n", "\n\n", "a\n", "\na\na\na", "a\n\na", "a b c a b c", "a a a a", "x y", "é世\U0001f600 #|", " line\nline", "a\rb c\x0bd"]
    texts += ["".join(rng.choices(["a", "B", "é", " ", " ", "\n", "#", "\t"], k=rng.randint(1, 60))) for _ in range(400)]
    texts += ["one two\n" * 90_000, " ".join(rng.choices(["up", "Down", "x|"], k=200_000))]
    rng.shuffle(texts)
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    rows.append(rows[7])
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    got = text_statistics(docs)
    assert got.columns == ["doc_id", *COUNTS]
    assert sorted(map(tuple, got.collect())) == sorted((i, *counted(t)) for i, t, _ in rows)
    assert text_statistics(docs.limit(0)).collect() == []


def test_planted_rules_are_found_in_order():
    rng = np.random.default_rng(2)
    table = pd.DataFrame(rng.random((3000, 3)), columns=["symbols_per_word", "capitals", "words"])
    bad = (table.symbols_per_word > 0.6).to_numpy() | ((table.capitals > 0.7) & (table.words <= 0.5)).to_numpy()
    rules = learn(table, bad)
    covered = np.zeros(len(table), bool)
    for rule in rules:
        covered |= quality_rules._covers(table, rule.conditions)
    assert (covered == bad).mean() > 0.99
    assert [{m for m, *_ in r.conditions} for r in rules[:2]] == [{"symbols_per_word"}, {"capitals", "words"}]


def test_nothing_is_learned_from_noise_or_from_one_class():
    rng = np.random.default_rng(3)
    table = pd.DataFrame(rng.random((900, 2)), columns=["capitals", "words"])
    assert learn(table, rng.random(900) < 0.3) == []
    assert learn(table, np.zeros(900, bool)) == [] and learn(table[:0], np.zeros(0, bool)) == []


def test_held_out_labels(spark, sf001):
    found = text_statistics(spark.read.parquet(f"{sf001}/documents.parquet"))
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    unseen = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    rules = learn_rules(found, labels.where(~unseen))
    right = found.join(labels.where(unseen), "doc_id").agg(F.avg((unwanted(rules) == (F.col("quality") == 0)).cast("int")))
    assert rules and right.first()[0] > 0.97
    # Repeated, null and missing labels.
    odd = labels.unionByName(labels).unionByName(labels.limit(3).withColumn("quality", F.lit(None).cast("int")))
    assert learn_rules(found, odd.where(~unseen)) == rules
    assert learn_rules(found, labels.limit(0)) == []

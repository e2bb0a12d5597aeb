"""The corpus pipeline stage by stage, with nulls, repeated ids and an empty table. The texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

ENGLISH = "the of and that with this from have which their about would there these other into could".split()
GERMAN = "der die und nicht auch werden eine einer durch haben wurde sind noch einem über sich dass".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra int"


def text(rng, words, n=80):
    return " ".join(rng.choice(words) + rng.choice(["", "", "er", "s"]) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(21)
    rows = [(i, text(rng, GERMAN if i % 2 else ENGLISH), "de" if i % 2 else "en") for i in range(60)]
    item = " ".join(f"quiz{i}" for i in range(20))
    rows += [(100, rows[0][1], None), (101, rows[1][1] + " end", "de"), (102, None, "en"), (103, "", "en"), (104, "12 34", None)]
    rows += [(105, item, "en"), (106, text(rng, ENGLISH) + " write to jo@x.org", "en")]
    # One id with two texts, and one row twice.
    rows += [(107, text(rng, ENGLISH), "en"), (107, text(rng, GERMAN), "de"), rows[5]]
    path = tmp_path_factory.mktemp("corpus")
    docs = spark.createDataFrame([(i, t, lang, "s", len(t or ""), 1) for i, t, lang in rows], SCHEMA)
    docs.write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def test_each_stage_works_on_what_the_one_before_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, {}
    for name, stage in pipeline.STAGES:
        docs = pipeline.stored(stage(spark, docs, folder))
        ids[name] = sorted(r.doc_id for r in docs.select("doc_id").collect())
        assert name == "packing" or docs.columns == columns
        if name == "personal data":
            clean = {r.doc_id: r for r in docs.collect()}
    plain = sorted([*range(60), 107, 107])
    assert ids["language"] == sorted([*plain, 5, 100, 101, 105, 106])
    assert ids["near duplicates"] == sorted([*plain, 105, 106])
    assert ids["benchmark overlap"] == sorted([*plain, 106]) == ids["personal data"]
    assert clean[106].text.endswith("write to [EMAIL]") and clean[106].n_chars == len(clean[106].text)
    assert set(ids["packing"]) == set(ids["personal data"])


def test_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES:
        docs = pipeline.stored(stage(spark, docs, folder))
    assert docs.count() == 0

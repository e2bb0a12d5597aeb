"""Text operators against brute force, exact round trips and held-out accuracy, odd rows included.

All texts, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketframe.llm import (
    benchmark_overlap,
    fingerprints,
    language,
    near_duplicates,
    packing,
    personal_data,
    repeated_passages,
    simple8b,
    token_counts,
    token_files,
    url_filter,
)

DOCS = "doc_id long, text string, key string, base string"
WORDS = [a + b for a in ("ka", "lo", "mi", "Né", "to") for b in ("ra", "su", "ti", "vö", "x,")]


def texts(seed: int = 1, n: int = 120) -> list[tuple]:
    """Random texts with copies, edited copies, null, empty and white texts, one long text and repeated rows."""
    rng = random.Random(seed)
    out = [" ".join(rng.choices(WORDS, k=rng.randint(1, 90))) for _ in range(n)]
    for i in range(0, n, 4):
        words = out[rng.randrange(n)].split(" ")
        words[rng.randrange(len(words))] = "edit"
        out.append(" ".join(words))
    out += [None, None, "", "  \n ", "one", "one", " ".join(rng.choices(WORDS, k=6000))]
    rows = [(i, t, "k", None) for i, t in enumerate(out)]
    return [*rows, rows[3], rows[3]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(texts(), DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shingles(text: str | None, n: int) -> frozenset:
    words = (text or "").split()
    return frozenset(tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))) if words else frozenset()


def test_near_duplicates_match_all_pairs(docs, nothing):
    sets = {i: shingles((t or "").lower().replace("É", "é"), 2) for i, t, *_ in texts()}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    got = near_duplicates.near_duplicates(docs, words=2).collect()
    assert len(got) == len(texts())
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), find(i), find(i) == i) for i in sets
    }
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_a_large_near_copy_group_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    rng = random.Random(5)
    start = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(60):
        words = list(start)
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(60)] = f"x{rng.random()}"
        rows.append((i, " ".join(words)))
    sets = [shingles(t, 2) for _, t in rows]
    links = {(a, b) for a in range(60) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    root = list(range(60))
    for _ in range(60):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=2).collect()
    assert [r.component_id for r in sorted(got)] == root


def test_a_node_is_linked_to_every_component_it_matches(spark):
    base = [f"w{i}" for i in range(60)]
    edited = lambda *at: " ".join(f"x{i}" if i in at else w for i, w in enumerate(base))
    # Text 0 is like all others; texts 1 to 9 are like it alone, and 10 and 11 are the largest component.
    rows = [(0, edited()), *((i, edited(3 * i, 3 * i + 1, 3 * i + 2)) for i in range(1, 10)), (10, edited(40, 44)), (11, edited(40, 44, 45))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    signed = docs.selectExpr("doc_id", "0L AS text_key", "text").mapInArrow(near_duplicates._signatures(2), near_duplicates.SIGNATURE)
    nodes = signed.select("node", "doc_id").toPandas()
    node = dict(zip(nodes.doc_id, nodes.node.tolist()))
    near = spark.createDataFrame([(node[i], 1, node[min(i, 10)]) for i, _ in rows], "node long, cluster long, root long")
    found = near_duplicates._links_in_blocks(docs, near, spark.createDataFrame(nodes), 2, 85).collect()
    doc = {n: i for i, n in node.items()}
    assert {frozenset((min(doc[r.a], 10), min(doc[r.b], 10))) for r in found} == {frozenset((0, i)) for i in range(1, 11)}


def test_token_counts_and_files_match_the_tokenizer(docs, nothing):
    path = vocabulary("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t, *_ in texts()}
    counted = token_counts.token_counts(docs, path).collect()
    assert {r.doc_id: r.n_tokens for r in counted} == {i: len(x) for i, x in ids.items()}
    chunks = token_files.write_token_files(docs, path, partitions=5)
    start = 0
    for r in sorted(token_files.document_index(chunks).collect()):
        assert (r.start, r.n_tokens) == (start, len(ids[r.doc_id]) + 1)
        start += r.n_tokens
    assert token_counts.token_counts(nothing, path).count() == 0
    assert token_files.document_index(token_files.write_token_files(nothing, path)).count() == 0


@pytest.mark.parametrize("top", [1, 2, 300, 1 << 20, 1 << 62])
def test_simple8b_round_trip(top):
    rng = np.random.default_rng(top % 97)
    for n in (0, 1, 255, 257, 3000):
        values = (rng.random(n) ** 5 * top).astype(np.uint64)
        values[: min(n, 2)] = np.uint64((1 << 64) - 1)
        assert (simple8b.decode(*simple8b.encode(values), n) == values).all()


def test_packing_keeps_every_capacity(docs, nothing):
    path = vocabulary("word_bpe_49k.json")
    for rule in ("norm", "dot"):
        got = packing.packed_documents(docs, path, tokens=256, documents=5, attention=40_000, rule=rule).toPandas()
        assert len(got) >= len(texts())
        for _, rows in got.sort_values("offset").groupby("sequence_id"):
            assert rows.length.sum() <= 256 and len(rows) <= 5
            assert len(rows) == 1 or (rows.length**2).sum() <= 40_000
            assert (rows.length.cumsum() - rows.length == rows.offset).all()
    assert packing.packed_documents(nothing, path).count() == 0


def test_repeated_passages_match_brute_force(docs, nothing, monkeypatch):
    monkeypatch.setattr(repeated_passages, "GROUP_WINDOWS", 500)
    monkeypatch.setattr(repeated_passages, "GATHERED_WORDS", 900)
    seen, want = set(), {}
    for i, t, *_ in texts()[:-2]:
        words = (t or "").split()
        gone = [False] * len(words)
        for at in range(len(words) - 4):
            run = tuple(words[at : at + 5])
            if run in seen:
                gone[at : at + 5] = [True] * 5
            seen.add(run)
        want[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    got = repeated_passages.without_repeats(docs, window=5).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == want and len(got) == len(texts())
    assert repeated_passages.without_repeats(nothing).count() == 0


def test_fingerprints_estimate_weighted_likeness(spark):
    rng = random.Random(3)
    pairs = []
    for i in range(150):
        a = rng.choices(WORDS, k=80)
        pairs.append((i, " ".join(a), " ".join(a[: i % 80] + rng.choices(WORDS, k=80 - i % 80))))
    df = spark.createDataFrame(pairs, "doc_id long, a string, b string")
    a = fingerprints.fingerprints(df, ["doc_id"], "a").withColumnRenamed("samples", "x")
    b = fingerprints.fingerprints(df, ["doc_id"], "b").withColumnRenamed("samples", "y")
    got = {r.doc_id: r.s for r in a.join(b, "doc_id").select("doc_id", fingerprints.likeness(F.col("x"), F.col("y")).alias("s")).collect()}
    errors = []
    for i, x, y in pairs:
        x, y = Counter(x.split(" ")), Counter(y.split(" "))
        errors.append(got[i] - sum((x & y).values()) / sum((x | y).values()))
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.12


def test_benchmark_phrases_are_found_exactly(spark, docs, nothing):
    items = spark.createDataFrame(
        [(1, "alpha beta gamma delta epsilon"), (2, "Short One"), (3, None), (4, ""), (5, "never seen anywhere")],
        "item_id long, text string",
    )
    held = spark.createDataFrame(
        [(900, "x ALPHA beta, gamma delta y"), (901, "beta gamma delta epsilon short one"), (902, "alpha gamma beta delta"), (903, "epsilon delta so gamma beta alpha")],
        "doc_id long, text string",
    )
    all_docs = docs.select("doc_id", "text").unionByName(held)
    got = {r.doc_id: r for r in benchmark_overlap.benchmark_overlap(all_docs, items, window=4).collect()}
    assert (got[900].n_hit, got[900]["items"]) == (4, ["1"])
    assert (got[901].n_hit, got[901]["items"]) == (6, ["1", "2"])
    assert got[902].n_hit == 0 and not got[902].contaminated
    assert sum(r.contaminated for r in got.values()) == 2
    near = benchmark_overlap.near_matches(all_docs, items, terms=3, distance=5).where("item_id = 1").collect()
    assert {r.doc_id for r in near} == {903}  # the only text with all of the item's rarest words
    assert benchmark_overlap.benchmark_overlap(nothing, items).count() == 0


def test_personal_data_and_words_that_reveal_it(spark, docs, nothing):
    rng = random.Random(4)
    filler = lambda k: " ".join(rng.choices(WORDS, k=k))
    rows = [(i, f"{filler(6)} zorblatt jo@mail.example.com {filler(6)}") for i in range(8)]
    rows += [(8, "call +1 (415) 555-0100, card 4111 1111 1111 1111, host 10.0.0.256 or 010.1.2.3"), (9, filler(30)), (10, None)]
    got = {r.doc_id: r for r in personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).withColumn(
        "clean", personal_data.sanitised(F.col("text"), F.col("spans"))
    ).collect()}
    assert "zorblatt" not in got[0].clean and "[EMAIL]" in got[0].clean
    assert [s.kind for s in got[8].base] == ["ip", "card", "phone"]
    assert got[8].clean == "call [PHONE], card [CARD], host 10.0.0.256 or [IP]"
    assert got[9].clean == rows[9][1] and got[10].clean is None
    assert personal_data.personal_data(docs).count() == len(texts())
    assert personal_data.personal_data(nothing).count() == 0


def test_copies_do_not_hide_a_revealing_word(spark):
    rng = random.Random(6)
    filler = lambda k: " ".join(rng.choices(WORDS, k=k))
    passages = [f"{filler(9)} zorblatt jo@mail.example.com {filler(9)}" for _ in range(5)]
    rows = [(i, t) for i, t in enumerate(passages * 30 + [filler(20) for _ in range(50)])]
    got = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id < 150").collect()
    assert all("zorblatt" in [s.value for s in r.spans] for r in got)


def test_a_word_beside_a_rare_value_is_judged(spark):
    rng = random.Random(7)
    filler = lambda k: " ".join(rng.choices(WORDS, k=k))
    rows = [(i, f"{filler(9)} zorblatt zorblatt@mail.example.com {filler(9)}") for i in range(2)]
    rows += [(i, filler(40)) for i in range(2, 60)]
    got = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: r for r in got.withColumn("clean", personal_data.sanitised(F.col("text"), F.col("spans"))).collect()}
    for i in range(2):
        assert [s.value for s in got[i].spans] == ["zorblatt@mail.example.com", "zorblatt"]
        assert got[i].clean == rows[i][1].replace("zorblatt zorblatt@mail.example.com", "[WORD] [EMAIL]")


def test_urls_are_judged_by_rule_then_list(spark):
    pages = [(1, "http://WWW.Bad.example.com/a/?utm_source=x#t"), (2, "https://bad.example.com/b"), (3, "http://x.org/a"), (4, None), (5, "no scheme")]
    df = spark.createDataFrame(pages, "page_id long, url string")
    listed = spark.createDataFrame([("http://bad.example.com/a",), (None,)], "url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.filter_urls(df, listed, {"org/": "block"}).collect()}
    assert got == {1: (None, "block"), 2: (None, "allow"), 3: ("org/", "block"), 4: (None, "allow"), 5: (None, "allow")}
    assert url_filter.filter_urls(df, listed.limit(0), {"org/": "block"}).where("verdict = 'block'").count() == 1


def test_language_of_unseen_documents(spark, sf001, docs, nothing):
    rows = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.train(rows.where(~language.held_out(F.col("doc_id"))))
    unseen = rows.where(language.held_out(F.col("doc_id")) & F.col("lang").isNotNull() & (F.length("text") > 100))
    right = language.identify(unseen, model).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    odd = {r.doc_id: r.lang_pred for r in language.identify(docs, model).collect()}
    assert [odd[i] for i, t, *_ in texts() if not (t or "").strip()] == ["und"] * 4
    assert language.identify(nothing, model).count() == 0

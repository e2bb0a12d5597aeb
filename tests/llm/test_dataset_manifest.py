"""The dataset manifest against a hash tree built in plain Python. The rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from marketframe.llm.dataset_manifest import folded, leaf_hash, manifest, proof_hash

FIELDS = ("doc_id", "source", "n_chars", "text")
SCHEMA = "doc_id long, source string, n_chars int, text string, root string, size int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:4]))


def tree(leaves: list[str]) -> tuple[str, list[str]]:
    """Root, and for every leaf its siblings joined level by level."""
    level, members, proofs = leaves, [[i] for i in range(len(leaves))], [""] * len(leaves)
    while len(level) > 1:
        runs = [range(i, min(i + 3, len(level))) for i in range(0, len(level), 3)]
        for run in runs:
            for node in run:
                for leaf in members[node]:
                    proofs[leaf] += "".join(level[k] for k in run if k != node)
        members = [[leaf for k in run for leaf in members[k]] for run in runs]
        level = [sha("".join(level[k] for k in run)) for run in runs]
    return level[0], proofs


def expected(rows) -> list[tuple]:
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    subtrees = {}
    for name in names:
        ordered = sorted(by_source[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        subtrees[name] = [ordered, *tree([leaf_of(r) for r in ordered])]
    root, above = tree([subtrees[name][1] for name in names])
    return [
        (row[0], leaf_of(row), subroot, root, sha(proof + upper))
        for name, upper in zip(names, above)
        for (ordered, subroot, proofs) in [subtrees[name]]
        for row, proof in zip(ordered, proofs)
    ]


def made(docs):
    rows = manifest(docs, leaf_hash(*map(F.col, FIELDS)), "source", "doc_id", carry=("text",))
    return rows.withColumn("folded", folded(F.col("leaf"), F.col("siblings")))


def row(i, source, rng):
    text = rng.choice([None, "", "-", "1:a", "línea\n" * rng.randint(1, 4), str(i)])
    return i, source, None if text is None else len(text), text, "x", 1


@pytest.mark.parametrize(
    "sizes",
    [
        {"one": 1},
        {"hot": 800, None: 244, "": 243, "é": 1, "z": 2, "Z": 3, "a": 4, "b": 82},
        {f"site{k}": 1 + k % 3 for k in range(300)},
    ],
)
def test_manifest_equals_plain_tree(spark, sizes):
    rng = random.Random(4)
    ids = rng.sample(range(10**6), sum(sizes.values()))
    rows = [row(ids.pop(), source, rng) for source, n in sizes.items() for _ in range(n)]
    if len(rows) > 1:
        rows += [rows[0], rows[0], (None, rows[0][1], 3, "no id", "x", 1)]
    rng.shuffle(rows)
    got = made(spark.createDataFrame(rows, SCHEMA)).withColumn("proof", proof_hash(F.col("siblings"))).collect()
    assert all(r.folded == r.root for r in got)
    key = lambda r: tuple(map(str, r))
    got = [(r.doc_id, r.leaf, r.subroot, r.root, r.proof) for r in got]
    assert sorted(got, key=key) == sorted(expected(rows), key=key)


def test_changed_rows_do_not_fold_to_the_root(spark):
    rng = random.Random(5)
    docs = spark.createDataFrame([row(i, f"s{i % 2}", rng) for i in range(50)], SCHEMA)
    changed = folded(leaf_hash(F.col("doc_id"), F.col("source"), F.lit(7), F.lit("other")), F.col("siblings"))
    assert made(docs).where(changed == F.col("root")).isEmpty()


def test_empty_table(spark):
    assert made(spark.createDataFrame([], SCHEMA)).collect() == []

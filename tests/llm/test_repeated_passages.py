"""Repeated passages against a plain scan over all windows, on small texts with crowded prefixes."""

import random

import numpy as np
import pytest

from marketframe.llm import repeated_passages

COMMON = "all rights are reserved by the owner of this text"


def scanned(rows: list[tuple], window: int) -> dict:
    """(words, removed, kept) by id; rows have different ids."""
    seen, want = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            if run in seen:
                gone[i : i + window] = [True] * window
            seen.add(run)
        want[doc_id] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    return want


@pytest.mark.parametrize("window", [1, 3, 8, 13])
def test_deep_nodes_name_equal_word_sequences(window):
    words = np.array(random.Random(window).choices(range(3), k=400))
    nodes = repeated_passages.deep_nodes(words, window)
    paths = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
    for i, path in enumerate(paths):
        same = [j for j, other in enumerate(paths) if other == path]
        if len(same) == 1:
            assert nodes[i] == -1 or nodes[i] not in np.delete(nodes, i)
        else:
            assert {nodes[j] for j in same} == {nodes[i]} and nodes[i] >= 0


@pytest.mark.parametrize("window", [3, 12])
def test_crowded_prefixes_grow_and_nothing_is_lost(spark, monkeypatch, window):
    rng = random.Random(7)
    passages = [" ".join(rng.choices("abcdefgh", k=rng.randint(5, 40))) for _ in range(12)]
    rows = [(None, "  ".join(passages[:4])), (500, None), (501, ""), (502, "\t\n "), (503, "é " * 60)]
    for i in range(120):
        parts = [rng.choice([COMMON, rng.choice(passages), " ".join(rng.choices("abcdefghé", k=9))]) for _ in range(rng.randint(0, 9))]
        rows.append((i, "\n".join(parts)))
    rows += [(600 + i, COMMON + " " + passages[0]) for i in range(60)]
    monkeypatch.setattr(repeated_passages, "GROUP_WINDOWS", 40)
    monkeypatch.setattr(repeated_passages, "GATHERED_WORDS", 150)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert repeated_passages._crowded(docs.selectExpr("coalesce(doc_id, 0)", "0L", "text"), window, 5)
    got = repeated_passages.without_repeats(docs, window).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: tuple(r)[1:] for r in got} == scanned(rows, window)

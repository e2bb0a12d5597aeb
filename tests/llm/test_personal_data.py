"""Personal data: spans against regular expressions in Python, odd texts, and planted names.

All names, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from marketframe.llm.personal_data import KINDS, listed, personal_data, sanitised

SYLLABLES = [a + b for a in ("ka", "lo", "mi", "ne", "to", "ru", "si") for b in ("ra", "su", "ti", "vo", "xe", "ly")]
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    turned = [int(d) for d in reversed(digits)]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(turned)) % 10 == 0


def expected(text: str | None) -> str:
    text, out = text or "", []
    for kind, pattern in zip(KINDS, (EMAIL, IP, CARD, PHONE)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 13 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(out)


def found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = personal_data(docs).select("doc_id", listed(F.col("base")).alias("base"), "spans", sanitised(F.col("text"), F.col("spans")).alias("clean"))
    return {r.doc_id: r for r in rows.collect()}


def test_base_spans_equal_plain_patterns(spark):
    rng = random.Random(9)
    parts = ["a@b.c", "@", ".", "é\U0001f600", "1", "4111 1111 1111 1111", "-", " ", "+", "255", "10.0.0.1", "(", "x", "\n", "0", "+1 415 555 0100"]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(1500))]
    got = found(spark, texts)
    assert [got[i].base for i in range(len(texts))] == [expected(t) for t in texts]


def test_long_texts_take_linear_time(spark):
    many = " ".join(f"u{i}@x.org" for i in range(60_000))
    texts = ["me@" + "a." * 200_000 + "org", many, "1" * 300_000, "+1" + " 2" * 100_000, "a@" * 100_000, "1.2." * 100_000]
    start = time.time()
    got = found(spark, texts)
    assert time.time() - start < 90
    assert [got[i].base for i in (0, 1)] == [expected(t) for t in texts[:2]]
    assert got[0].clean == "[EMAIL]" and got[1].clean == " ".join(["[EMAIL]"] * 60_000)


def test_planted_names_are_hidden_and_rare_words_are_not(spark):
    """Precision and recall do not fall when the corpus grows by texts without data."""
    for more in (100, 6000):
        rng = random.Random(10)
        word = lambda: "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))
        filler = lambda k: " ".join(word() for _ in range(k))
        names = [f"owner{chr(97 + i)}" for i in range(20)]
        texts = [f"{filler(8)} {n} mail{i}@x.org {filler(8)}" for i, n in enumerate(names) for _ in range(4)]
        # Addresses seen once, and edited copies of one passage, reveal nothing.
        texts += [f"{filler(8)} once{i}@x.org {filler(8)}" for i in range(100)]
        passage = filler(8).split() + ["copied@x.org"] + filler(8).split()
        for _ in range(30):
            copy = list(passage)
            copy[rng.choice([3, 6, 10, 12])] = word()
            texts.append(" ".join(copy))
        texts += [filler(40) for _ in range(more)]
        hidden = [s.value for r in found(spark, texts).values() for s in r.spans if s.kind not in KINDS]
        right = [w for w in hidden if w in names]
        assert len(set(right)) == len(names) and len(right) == 4 * len(names)
        assert len(hidden) - len(right) <= 0.05 * len(right)


def test_added_spans_follow_by_kind(spark):
    rng = random.Random(12)
    filler = lambda: " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(7))
    texts = [f"{filler()} zorb jo@x.org {filler()}" for _ in range(12)] + [f"{filler()} quaz al@x.org {filler()}" for _ in range(3)]
    texts += [f"{filler()} quaz al@x.org {filler()} zorb jo@x.org {filler()} quaz"]
    kinds = [s.kind for s in found(spark, texts)[15].spans]
    assert kinds == ["email", "email", "word", "word", "removed"]


def test_many_words_that_reveal_one_value_are_all_hidden(spark):
    rng = random.Random(13)
    filler = lambda k: " ".join("".join(rng.choices(SYLLABLES, k=2)) for _ in range(k))
    names = [f"alias{chr(97 + i)}" for i in range(7)]
    texts = [f"{filler(8)} {n} shared@x.org {filler(8)}" for n in names for _ in range(60)]
    texts += [filler(40) for _ in range(3000)]
    hidden = {s.value for r in found(spark, texts).values() for s in r.spans if s.kind not in KINDS}
    assert hidden == set(names)


def test_names_in_one_phrase_keep_their_other_passages(spark):
    """A phrase that many names share, and passages at the edge of a text, take no sighting from a name."""
    rng = random.Random(14)
    filler = lambda k: " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(k))
    names = [f"agent{chr(97 + i)}" for i in range(8)]
    texts = [f"{filler(8)} please write to {n} desk@x.org about any open order {filler(8)}" for n in names]
    texts += [f"{filler(8)} {n} desk@x.org {filler(8)}" for n in names[:4]]
    texts += [f"{filler(1)} {n} desk@x.org" for n in names[4:]]
    texts += [f"please write to someone about any open order {filler(20)}" for _ in range(100)]
    hidden = {s.value for r in found(spark, texts).values() for s in r.spans if s.kind not in KINDS}
    assert hidden == set(names)

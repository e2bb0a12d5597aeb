"""Quality rules for texts: a decision list learned from labelled documents.

Every text is measured once: words, symbols, capitals, repeated lines and passages. On
the labelled ones, sequential covering looks for conjunctions of thresholds that
single out the unwanted texts: a rule grows by the condition with the greatest gain, is
pruned on rows that it has not seen, and the texts it covers are set aside
before the next one is sought. The list is plain text for a reader and one chain of
conditional expressions for Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.common import read_table, stored
from marketframe.llm.words import WordHasher, mix

SYMBOLS = b"#*$%&|<>"
#: Words of a passage that counts as repeated.
PASSAGE = 3
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letters", "n_capitals")
#: Labelled documents that the rules are learned from, at most; the only bounded sample here.
SAMPLE_DOCUMENTS = 20_000
#: Thresholds tried for each measure, conditions of a rule, and rules of a list, at most.
THRESHOLDS, CONDITIONS, RULES = 64, 4, 12
#: Share of unwanted texts among those a rule covers, on rows it has not seen, from which it is kept.
PRECISION = 0.9


@dataclass(frozen=True)
class Rule:
    """Texts that meet all ``conditions``, each (measure, ``>`` or ``<=``, threshold), are unwanted."""

    conditions: tuple[tuple[str, str, float], ...]
    precision: float

    def __str__(self) -> str:
        return " and ".join(f"{m} {sign} {x:.4g}" for m, sign, x in self.conditions) + f" ({self.precision:.0%} unwanted)"


def measures() -> dict[str, Column]:
    """What the rules look at, from the columns of :func:`text_statistics`; 0 where a text has no words or lines."""
    share = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
    return {
        "words": F.col("n_words").cast("double"),
        "word_length": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "capitals": share("n_capitals", "n_letters"),
    }


def _measure(data: np.ndarray, offsets: np.ndarray, counts: np.ndarray, words: np.ndarray, hasher: WordHasher) -> list[np.ndarray]:
    """The ``COUNTS`` of a few texts: their bytes, where each starts, and their words' number and fingerprints."""
    rows = len(counts)

    def total(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags))[offsets])

    inside = ~hasher.is_space[data]
    capital, small_letter = (data >= 65) & (data <= 90), (data >= 97) & (data <= 122)
    # Lines run from a text's start or a line break to the next one; only those with a word count.
    breaks = np.flatnonzero(data == 10)
    starts = np.concatenate([offsets[:-1], breaks + 1])
    line_owner = np.concatenate([np.arange(rows), np.searchsorted(offsets, breaks, "right") - 1])
    order = np.lexsort((starts, line_owner))
    starts, line_owner = starts[order], line_owner[order]
    ends = np.minimum(np.append(starts[1:], len(data)), offsets[line_owner + 1])
    ends -= (ends > starts) & (data[np.maximum(ends - 1, 0)] == 10) if len(data) else 0
    filled = np.append(0, np.cumsum(inside))
    worded = filled[ends] > filled[starts]
    line_owner = line_owner[worded]
    lines = mix(hasher.rolling(hasher.codes[data], starts[worded], ends[worded]) + line_owner.astype(np.uint64))
    firsts = np.unique(lines, return_index=True)[1]
    n_lines, n_different = (np.bincount(o, minlength=rows) for o in (line_owner, line_owner[firsts]))

    owner = np.repeat(np.arange(rows), counts)
    at = np.flatnonzero(owner[PASSAGE - 1 :] == owner[: len(owner) - PASSAGE + 1]) if len(owner) >= PASSAGE else np.zeros(0, np.int64)
    passages = mix(hasher.rolling(words, at, at + PASSAGE) + owner[at].astype(np.uint64))
    _, which, often = np.unique(passages, return_inverse=True, return_counts=True)
    again = at[often[which] > 1]
    repeated = np.zeros(len(owner), bool)
    for k in range(PASSAGE):
        repeated[again + k] = True
    return [
        counts,
        total(inside & ((data & 0xC0) != 0x80)),
        total(np.isin(data, np.frombuffer(SYMBOLS, np.uint8))),
        n_lines,
        n_lines - n_different,
        np.bincount(owner[repeated], minlength=rows),
        total(capital | small_letter),
        total(capital),
    ]


def text_statistics(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Measure every whole ``text``; returns the ``key`` column and the counts named in ``COUNTS``.

    Words are runs of characters other than spaces and control characters 9 to 13. ``n_repeat_words`` are words inside a
    passage of ``PASSAGE`` words that the text holds twice or more, ``n_dup_lines`` lines that equal an earlier one, lines
    without a word left out. Null and empty texts have zeros. Other columns are ignored; repeated rows stay.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=False)
        for batch in batches:
            found = [[np.zeros(0, np.int64)] * len(COUNTS)]
            for first, counts, words in hasher.slices(batch.column(1)):
                part = batch.column(1).slice(first, len(counts)).cast(pa.large_string()).fill_null("")
                offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
                data = np.frombuffer(part.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
                found.append(_measure(data, offsets - offsets[0], counts, words, hasher))
            columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [key, *COUNTS])

    fields = ", ".join([f"`{key}` {dict(docs.dtypes)[key]}", *(f"{c} long" for c in COUNTS)])
    return docs.select(key, "text").mapInArrow(measured, fields)


def _covers(table: pd.DataFrame, conditions) -> np.ndarray:
    out = np.ones(len(table), bool)
    for measure, sign, x in conditions:
        out &= (table[measure] > x).to_numpy() if sign == ">" else (table[measure] <= x).to_numpy()
    return out


def _best_condition(table: pd.DataFrame, bad: np.ndarray, inside: np.ndarray, measures: list[str]) -> tuple | None:
    """The condition that tells most about the rows ``inside``, or None if none helps."""
    was, best, found = np.log2(bad[inside].mean()), 1e-9, None
    for measure in measures:
        values = table[measure].to_numpy()[inside]
        hits, others = np.sort(values[bad[inside]]), np.sort(values[~bad[inside]])
        for x in np.unique(np.quantile(hits, np.linspace(0, 1, THRESHOLDS), method="nearest")):
            # A threshold lies halfway to the nearest wanted row, so that it fits new texts too.
            under, over = np.searchsorted(others, x), np.searchsorted(others, x, "right")
            tried = [(">", (x + others[under - 1]) / 2)] if under else []
            tried += [("<=", (x + others[over]) / 2)] if over < len(others) else []
            for sign, cut in tried:
                p, n = np.searchsorted(hits, cut, "right"), np.searchsorted(others, cut, "right")
                p, n = (len(hits) - p, len(others) - n) if sign == ">" else (p, n)
                gain = p * (np.log2(p / (p + n)) - was) if p else 0.0
                if gain > best:
                    best, found = gain, (measure, sign, float(cut))
    return found


def _grown(table: pd.DataFrame, bad: np.ndarray, first: str) -> tuple:
    """Conditions, one on ``first`` before all, until only unwanted rows are covered or nothing helps."""
    conditions, inside = (), np.ones(len(table), bool)
    while len(conditions) < CONDITIONS and (inside & ~bad).any():
        found = _best_condition(table, bad, inside, list(table.columns) if conditions else [first])
        if found is None:
            break
        # A new threshold for the same side of a measure is always the tighter one.
        conditions = (*(c for c in conditions if c[:2] != found[:2]), found)
        inside = _covers(table, conditions)
    return conditions


def learn(table: pd.DataFrame, bad: np.ndarray) -> list[Rule]:
    """Learn a decision list from labelled rows: one column for each measure, and whether a row is unwanted.

    Two thirds of the rows grow a rule from each measure; the others prune them and
    choose the one that is most surely right. The list ends with the first rule that is not
    precise enough; what no rule covers is wanted. Without unwanted rows there are no rules.
    """
    bad = np.asarray(bad, bool)
    grow = np.arange(len(table)) % 3 < 2
    left, rules = np.ones(len(table), bool), []
    while len(rules) < RULES and (left & grow & bad).any() and (left & ~grow & bad).any():
        unseen, truth = table[left & ~grow], bad[left & ~grow]

        def sure(rule) -> float:
            covered = truth[_covers(unseen, rule)]
            return (covered.sum() + 1) / (len(covered) + 2)

        grown = [_grown(table[left & grow], bad[left & grow], m) for m in table.columns]
        best = max((g[:n] for g in grown for n in range(1, len(g) + 1)), key=lambda c: (sure(c), -len(c)), default=None)
        if best is None:
            break
        covered = truth[_covers(unseen, best)]
        if not len(covered) or covered.mean() < PRECISION:
            break
        rules.append(Rule(best, float(covered.mean())))
        left &= ~_covers(table, best)
    return rules


def unwanted(rules: list[Rule]) -> Column:
    """The list as one expression over :func:`text_statistics`: true for texts that a rule covers."""
    measured, verdict = measures(), None
    for rule in rules:
        meets = F.lit(True)
        for measure, sign, x in rule.conditions:
            meets = meets & (measured[measure] > x if sign == ">" else measured[measure] <= x)
        verdict = F.when(meets, True) if verdict is None else verdict.when(meets, True)
    return F.lit(False) if verdict is None else verdict.otherwise(False)


def learn_rules(statistics: DataFrame, labels: DataFrame, key: str = "doc_id", sample: int = SAMPLE_DOCUMENTS) -> list[Rule]:
    """Learn from ``labels`` (``key`` and ``quality``, 0 for unwanted) of at most ``sample`` measured documents, the same on every run.

    Null labels teach nothing; of several labels for one document the least counts.
    """
    chance = F.xxhash64(key)
    labels = labels.where("quality is not null").groupBy(key).agg(F.min("quality").alias("quality"))
    labels = labels.orderBy(chance, key).limit(sample)
    named = [c.alias(n) for n, c in measures().items()]
    rows = statistics.join(F.broadcast(labels), key).select(chance.alias("_at"), "quality", *named)
    rows = rows.orderBy(*rows.columns).limit(sample).toPandas()
    return learn(rows[list(measures())], (rows["quality"] == 0).to_numpy())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and drop those that fail two fixed limits or a learned rule."""
    found = stored(text_statistics(read_table(spark, folder, "documents")))
    rules = learn_rules(found, read_table(spark, folder, "labels"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & ~unwanted(rules)).alias("kept"),
    )

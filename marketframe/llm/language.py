"""Language of documents from a linear-chain conditional random field over their words.

Every word gets a label, so text that switches languages is followed word by word. A
word's features are its hashed character n-grams of 2 to 4 bytes; those that reach over
its border are its affixes. The whole word is a lexicon feature. Learned transitions
tie neighbouring labels together, and forward-backward gives each word's probabilities,
whose mean over a document decides its language. A chain has at most ``CHAIN`` words;
longer texts are cut into several chains and read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.common import read_table, release_worker_caches
from marketframe.llm.words import WordHasher, mix

CHAIN = 64
TABLE = 1 << 17
GRAMS = (2, 3, 4)
#: Labelled documents of each language that the model learns from, about; the only bounded sample here.
SAMPLE_DOCUMENTS = 150
STEPS = 40
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # feature, language
    transitions: np.ndarray  # from, to


class WordFeatures:
    """Feature numbers of all words of a text column: ``at[i]`` to ``at[i + 1]`` belong to word i."""

    def __init__(self):
        self.hasher = WordHasher(lower=True)
        fold = np.arange(256, dtype=np.uint64)
        fold[65:91] += 32
        fold[:65] = fold[91:97] = fold[123:128] = 32  # marks, digits and spaces all end a run of letters
        self.codes = mix(fold + np.uint64(1))

    def slices(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        for first, counts, hashes in self.hasher.slices(texts):
            words = b" ".join(w for t in texts.slice(first, len(counts)) for w in (t.as_py() or "").encode().split())
            data = np.frombuffer(b" " + words + b"    ", np.uint8)
            n = len(data) - 4
            codes, rows = self.codes[data], []
            rolled = codes[:n].copy()
            for k in range(1, max(GRAMS)):
                rolled = rolled * np.uint64(0x100000001B3) + codes[k : n + k]
                if k + 1 in GRAMS:
                    rows.append((mix(rolled) & np.uint64(TABLE - 1)).astype(np.int32))
            starts = np.flatnonzero(data[:n] == 32)[: len(hashes)]
            yield first, counts, np.stack(rows), starts, (mix(hashes) & np.uint64(TABLE - 1)).astype(np.int32)


def emissions(weights: np.ndarray, grams: np.ndarray, starts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Score of each label for each word."""
    if not len(words):
        return np.zeros((0, weights.shape[1]), np.float32)
    total = weights[grams[0]]
    for row in grams[1:]:
        total += weights[row]
    return np.add.reduceat(total, starts, axis=0) + weights[words]


def chains(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """(chain, place in it) of every word, and the number of chains."""
    place = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
    per_text = -(-counts // CHAIN)
    return np.repeat(np.cumsum(per_text) - per_text, counts) + place // CHAIN, place % CHAIN, int(per_text.sum())


def forward_backward(scores: np.ndarray, counts: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label for every word, and the expected number of each transition."""
    chain, place, n = chains(counts)
    k = scores.shape[1]
    local = np.ones((CHAIN + 1, n, k), np.float32)
    local[place, chain] = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-1e30))
    real = np.zeros((CHAIN + 1, n, 1), bool)
    real[place, chain] = True
    move = np.exp(transitions - transitions.max()).astype(np.float32)
    forward = np.empty((CHAIN, n, k), np.float32)
    forward[0] = local[0] / local[0].sum(axis=1, keepdims=True)
    for t in range(1, CHAIN):
        step = (forward[t - 1] @ move) * local[t]
        forward[t] = step / step.sum(axis=1, keepdims=True)
    backward = np.ones((n, k), np.float32)
    found, pairs = np.empty((CHAIN, n, k), np.float32), np.zeros((k, k))
    for t in range(CHAIN - 1, -1, -1):
        if t < CHAIN - 1:
            right = local[t + 1] * backward
            both = forward[t][:, :, None] * move * right[:, None, :]
            both /= both.sum(axis=(1, 2), keepdims=True)
            pairs += both[real[t + 1][:, 0]].sum(axis=0)
            backward = np.where(real[t + 1], right @ move.T, 1.0)
            backward /= backward.max(axis=1, keepdims=True)
        post = forward[t] * backward
        found[t] = post / post.sum(axis=1, keepdims=True)
    return found[place, chain], pairs


def fit(texts: list[str], labels: list[str]) -> LanguageModel:
    """Learn weights and transitions by gradient ascent on the likelihood of the labels; a text's words share its label."""
    languages = sorted(set(labels))
    k = len(languages)
    parts = []
    for first, counts, grams, starts, words in WordFeatures().slices(pa.array(texts, pa.string())):
        own = [languages.index(x) for x in labels[first : first + len(counts)]]
        parts.append((counts, grams, starts, words, np.repeat(own, counts)))
    weights, transitions = np.zeros((TABLE, k), np.float32), np.zeros((k, k), np.float32)
    square, square_t = np.full_like(weights, 1e-6), np.full_like(transitions, 1e-6)
    for _ in range(STEPS if k > 1 else 0):
        slope, slope_t = np.zeros_like(weights), np.zeros_like(transitions)
        for counts, grams, starts, words, truth in parts:
            if not len(words):
                continue
            found, pairs = forward_backward(emissions(weights, grams, starts, words), counts, transitions)
            miss = np.eye(k, dtype=np.float32)[truth] - found
            spread = np.repeat(miss, np.diff(np.append(starts, grams.shape[1])), axis=0)
            for label in range(k):
                for row in grams:
                    slope[:, label] += np.bincount(row, spread[:, label], TABLE)
                slope[:, label] += np.bincount(words, miss[:, label], TABLE)
            chain, _, _ = chains(counts)
            linked = np.flatnonzero(chain[1:] == chain[:-1])
            seen = np.zeros((k, k))
            np.add.at(seen, (truth[linked], truth[linked + 1]), 1)
            slope_t += seen - pairs
        slope -= 0.1 * weights
        slope_t -= 10.0 * transitions
        square += slope**2
        square_t += slope_t**2
        weights += 0.3 * slope / np.sqrt(square)
        transitions += 0.1 * slope_t / np.sqrt(square_t)
    return LanguageModel(languages, weights, transitions)


def labelled_sample(docs: DataFrame, size: int = SAMPLE_DOCUMENTS) -> tuple[list[str], list[str]]:
    """Texts and languages of about ``size`` documents of each language, the same ones on every run."""
    docs = docs.where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    wanted = [F.when(F.col("lang") == name, min(size / n, 1.0)) for name, n in counts.items()]
    if not wanted:
        return [], []
    rows = docs.where(chosen < F.coalesce(*wanted)).select("text", "lang").collect()
    return [r["text"] for r in rows], [r["lang"] for r in rows]


def train(docs: DataFrame) -> LanguageModel:
    """Learn a model from ``docs``, which has ``doc_id``, ``text`` and ``lang``; rows without either teach nothing."""
    return fit(*labelled_sample(docs))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to documents by their ``text`` alone.

    ``score`` is the mean probability of that language over the words. Null texts and
    texts without a letter are ``und`` with score 0, as is everything if the model has
    learned no language. Other columns stay; repeated rows get equal results.
    """
    # Plain arrays can be read by executors that lack this package.
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.weights, model.transitions))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_worker_caches()
        (languages, weights, transitions), features = shared.value, WordFeatures()
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            names, scores = [], []
            for _, counts, grams, starts, words in features.slices(texts):
                total = np.zeros((len(counts), len(languages)))
                if len(words):
                    found, _ = forward_backward(emissions(weights, grams, starts, words), counts, transitions)
                    full = np.flatnonzero(counts)
                    total[full] = np.add.reduceat(found, (np.cumsum(counts) - counts)[full], axis=0) / counts[full, None]
                names += [languages[i] for i in total.argmax(axis=1)]
                scores.append(total.max(axis=1))
            columns = [*batch.columns, pa.array(names, pa.string()), pa.array(np.concatenate([*scores, []]), pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    fields = ", ".join(f"`{n}` {t}" for n, t in docs.dtypes) + ", lang_pred string, score double"
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    labelled = docs.mapInArrow(label, fields)
    return labelled.withColumns(
        {
            "lang_pred": F.when(has_letter, F.col("lang_pred")).otherwise(UNKNOWN),
            "score": F.when(has_letter, F.least("score", F.lit(1.0))).otherwise(0.0),
        }
    )


def held_out(doc_id: Column) -> Column:
    """A third of the ids, kept from training."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model that has not seen the held-out third."""
    docs = read_table(spark, folder, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")

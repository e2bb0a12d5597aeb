"""Piece-wise tokenization equals the tokenizer's own result on whole texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from marketframe.llm.pieces import PieceTokenizer

PARTS = [
    "the", "Größe", "İstanbul", "ﬁne", "don't", "x1", "1,234", "日本語", "ไทย", "ét", "ª", "ʰa", "🙂", "a b", "'s", "end.\nNew",
    "<|endoftext|>", "<|startoftext|>x", "...", "\t", "\n\n", "", " ", "  ", "word,", "WORD", " ", "ǅ", "ꟽ", "𝒳y",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_odd_texts_get_the_ids_of_the_whole_text(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        definition = f.read()
    whole, pieces = Tokenizer.from_str(definition), PieceTokenizer(definition)
    rng = random.Random(5)
    # Made-up texts of odd parts, glued with and without spaces.
    texts = [rng.choice(["", " "]).join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(1500)]
    texts += [" ".join("".join(rng.choices("abcÀéßİıǅ", k=rng.randint(1, 9))) for _ in range(40)) for _ in range(200)]
    for start in range(0, len(texts), 100):
        part = texts[start : start + 100]
        expected = [whole.encode(t, add_special_tokens=False).ids for t in part]
        assert [ids.tolist() for ids in pieces.encode(part)] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_around_line_breaks_are_encoded_once(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        pieces = PieceTokenizer(f.read())
    plain, sent = pieces.tokenizer, []

    class Counting:
        def encode(self, text, **options):
            sent.append(text)
            return plain.encode(text, **options)

        def encode_batch_fast(self, texts, **options):
            sent.extend(texts)
            return plain.encode_batch_fast(texts, **options)

        def __getattr__(self, name):
            return getattr(plain, name)

    pieces.tokenizer = Counting()
    words = [a + b + c for a in "krst" for b in "aeiou" for c in "nl"]
    texts = [" ".join(f"{a}.\n{b}" for b in words) for a in words]
    pieces.encode(texts)
    assert sum(map(len, sent)) < sum(map(len, texts)) / 4

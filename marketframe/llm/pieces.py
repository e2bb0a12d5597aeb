"""Exact tokenization of whole texts piece by piece, with the results kept in each Python worker.

A text is cut before single spaces, where no token can cross, so its tokens are
those of its pieces in order. Most pieces recur: they are looked up, and only
new ones go through the tokenizer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from marketframe.llm.common import worker_cache

#: Pieces that one worker remembers, twice over: a full table is set aside, and what recurs is taken from it.
KNOWN_PIECES = 800_000
#: ASCII marks that a tokenizer always parts from a letter before them.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
SPACE_BEFORE_WORD = re.compile(r" (?=\S)")
SPACE_BEFORE_SPACE = re.compile(r" (?:\s|\Z)")


def pieces_of(text: str) -> list[str]:
    """Cut at every space that a word follows; spaces before other white space stay inside a piece."""
    pieces = text.split(" ")
    if "" in pieces or SPACE_BEFORE_SPACE.search(text):
        pieces = SPACE_BEFORE_WORD.split(text)
    return pieces


class PieceTokenizer:
    """Token ids of pieces, as little-endian 32-bit strings so that a text's ids are one join."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.aside: dict[str, bytes] = {}
        self.bare: dict[str, bytes] = {}
        #: Whether a space before a word belongs to its first token.
        self.spaced = self._ids([" a"]) != self._ids(["a"])
        #: Ids of a line break, if it always parts from what stands on either side.
        self.line = self._ids(["\n"])[0]
        if self._ids(["a\na", "a.\n.a"]) != [self.line.join(self._ids(x)) for x in (["a", "a"], ["a.", ".a"])]:
            self.line = None
        #: By id: whether a token starts a word that follows a space or, if spaces are dropped, ends a word.
        vocabulary = self.tokenizer.get_vocab()
        self.edge = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.edge[[i for t, i in vocabulary.items() if (t[:1] in ("\u0120", "\u2581") if self.spaced else t.endswith("</w>"))]] = True

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _many(self, texts: list[str], mark: str | None = None) -> list[bytes]:
        """Ids of many short texts: joined by ``mark``, else by a special token, encoded at once and cut at its id."""
        if not mark and not self.special:
            return self._ids(texts)
        mark = mark or self.special[0]
        mark_ids = self._ids([mark])[0]
        out: list[bytes] = []
        for i in range(0, len(texts), 512):
            part = texts[i : i + 512]
            raw = self._ids([mark.join(part)])[0]
            ids = np.frombuffer(raw, "<u4")
            cuts = np.flatnonzero(ids == int.from_bytes(mark_ids, "little"))
            if len(cuts) != len(part) - 1:  # a piece holds the mark itself
                out += self._ids(part)
                continue
            bounds = [-1, *cuts.tolist(), len(ids)]
            out += [raw[4 * a + 4 : 4 * b] for a, b in zip(bounds, bounds[1:])]
        return out

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of words of letters that follow a space: many are encoded as one text and cut at the words' edges."""
        out: list[bytes] = []
        for i in range(0, len(words), 512):
            part = words[i : i + 512]
            raw = self._ids([" " * self.spaced + " ".join(part)])[0]
            cuts = np.flatnonzero(self.edge[np.frombuffer(raw, "<u4")])
            if len(cuts) != len(part):  # the tokenizer parts some word, or has other marks for edges
                out += self._many([" " * self.spaced + w for w in part])
                continue
            bounds = [*cuts.tolist(), len(raw) // 4] if self.spaced else [0, *(cuts + 1).tolist()]
            out += [raw[4 * a : 4 * b] for a, b in zip(bounds, bounds[1:])]
        return out

    def _learn_lines(self, cache: dict[str, bytes], new: set[str], lead: str) -> set[str]:
        """Add the ``new`` pieces that single line breaks cut into words; returns the others."""
        if self.line is None:
            return new
        lines = {p: words for p in new if "\n" in p and (words := p.split("\n")) == p.split()}
        if lines:
            rest = self.bare if self.spaced else cache
            self._learn(cache, self._recalled(cache, {words[0] for words in lines.values()}), lead)
            self._learn(rest, self._recalled(rest, set(chain.from_iterable(words[1:] for words in lines.values()))), "")
            for piece, (first, *others) in lines.items():
                cache[piece] = self.line.join([cache[first], *map(rest.__getitem__, others)])
        return new.difference(lines)

    def _recalled(self, cache: dict[str, bytes], pieces: set[str]) -> set[str]:
        """Take ``pieces`` that were set aside back into ``cache``; returns those that it still lacks."""
        pieces = pieces.difference(cache)
        if cache is self.bare and self.spaced:
            return pieces
        again = self.aside.keys() & pieces
        cache.update((p, self.aside[p]) for p in again)
        return pieces - again

    def _learn(self, cache: dict[str, bytes], new: set[str], lead: str) -> None:
        """Add ``new`` pieces to ``cache``; a word and the marks after it are learnt apart."""
        new = self._learn_lines(cache, new, lead)
        letters = {p for p in new if p.isalpha()}
        whole, cut, joined = [], [], "\n".join(new)
        special = [s for s in self.special if s in joined]
        for piece in new - letters:
            word = piece.rstrip(MARKS)
            if word and len(word) < len(piece) and word[-1].isalpha() and not (special and any(s in piece for s in special)):
                cut.append((piece, word, piece[len(word) :]))
            else:
                whole.append(piece)
        words = self._recalled(cache, {w for _, w, _ in cut}.difference(whole, letters))
        plain = {w for w in words if w.isalpha()}
        whole += words - plain
        plain = list(plain | letters)
        if lead or not self.spaced:
            cache.update(zip(plain, self._words(plain)))
        else:
            cache.update(zip(plain, self._many(plain, "\n" if self.line and len(self.line) == 4 else None)))
        cache.update(zip(whole, self._many([lead + p for p in whole])))
        ends = list({m for _, _, m in cut}.difference(self.bare))
        self.bare.update(zip(ends, self._many(ends)))
        for piece, word, marks in cut:
            cache[piece] = cache[word] + self.bare[marks]

    def prepare(self, texts: list[list[str]]) -> None:
        """Learn whatever the cut texts hold that is new."""
        if len(self.known) > KNOWN_PIECES:
            self.known, self.aside = {}, self.known
        if len(self.bare) > KNOWN_PIECES:
            self.bare.clear()
        lead = " " if self.spaced else ""
        self._learn(self.known, self._recalled(self.known, set().union(*(t[1:] for t in texts))), lead)
        self._learn(self.bare, {t[0] for t in texts}.difference(self.bare), "")

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; null has none."""
        if not texts:
            return []
        cut = pc.split_pattern(pa.array([t or "" for t in texts], pa.string()), " ")
        pieces = cut.values.dictionary_encode()
        different = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        if not all(different) or any(p[0].isspace() for p in different):  # some space stands before white space
            cut = pa.array([pieces_of(t or "") for t in texts], pa.list_(pa.string()))
            pieces = cut.values.dictionary_encode()
            different = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        # Each different piece is looked up once; its ids are then copied to all its places.
        places, bounds = pieces.indices.to_numpy().astype(np.int64), cut.offsets.to_numpy()
        firsts = [different[i] for i in places[bounds[:-1]].tolist()]
        places[bounds[:-1]] = np.arange(len(different), len(different) + len(firsts))
        found = list(map(self.known.get, different))
        new = [i for i, ids in enumerate(found) if ids is None]
        self.prepare([["", *(different[i] for i in new)], *([f] for f in firsts)])
        for i in new:
            found[i] = self.known[different[i]]
        found += map(self.bare.__getitem__, firsts)
        counts = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts, counts = (np.cumsum(counts) - counts)[places], counts[places]
        after = np.cumsum(counts)
        ids = np.frombuffer(b"".join(found), "<u4")[np.repeat(starts - after + counts, counts) + np.arange(after[-1])]
        return np.split(ids, after[bounds[1:-1] - 1])


def worker_tokenizer(definition: str) -> PieceTokenizer:
    """This worker's tokenizer for a definition (the text of a tokenizer's JSON file)."""
    name = "pieces-" + hashlib.sha1(definition.encode()).hexdigest()
    return worker_cache(name, lambda: PieceTokenizer(definition))


def text_runs(texts: list[str | None], chars: int = 2_000_000) -> Iterable[tuple[int, int]]:
    """Bounds of runs of texts of about ``chars`` characters, so that a worker holds few texts in pieces."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size >= chars:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)

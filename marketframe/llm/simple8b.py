"""Simple-8b coding of non-negative integers in 64-bit words, vectorised over blocks.

The top 4 bits of a word select how many values share the other 60 bits. A value
of 60 bits or more is an escape: a marker word, then the value in a word of its
own. Values are coded in blocks of ``BLOCK``; the word at which each block starts
is kept, so blocks are coded and decoded side by side.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
#: Values in a word for selectors 0 to 13; each gets 60 // count bits. Selector 15 marks an escape.
COUNTS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
ESCAPE = 15


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return (words, first word of each block) for an array of unsigned integers."""
    values = np.ascontiguousarray(values, np.uint64)
    n = len(values)
    starts = np.arange(0, n, BLOCK)
    ends = np.minimum(starts + BLOCK, n)
    padded = np.concatenate([values, np.zeros(BLOCK, np.uint64)])
    at, live = starts.copy(), np.arange(len(starts))
    steps = []
    while len(live):
        pos, end = at[live], ends[live]
        best = np.zeros(len(live), np.int64)
        top = padded[pos]
        escaped = top >= np.uint64(1 << 60)
        open_ = np.flatnonzero(~escaped)
        seen = 1
        for selector, count in enumerate(COUNTS[1:], 1):
            # More values leave fewer bits for each, so the first count that fails ends the search.
            open_ = open_[pos[open_] + count <= end[open_]]
            for k in range(seen, count):
                top[open_] = np.maximum(top[open_], padded[pos[open_] + k])
            seen = count
            open_ = open_[top[open_] < np.uint64(1 << (60 // count))]
            if not len(open_):
                break
            best[open_] = selector
        best[escaped] = ESCAPE
        steps.append((live, pos, best))
        at[live] = pos + np.where(escaped, 1, np.array(COUNTS + (1, 1))[best])
        live = live[at[live] < end]
    if not steps:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    block, pos, selector = (np.concatenate(x) for x in zip(*steps))
    order = np.argsort(pos, kind="stable")
    block, pos, selector = block[order], pos[order], selector[order]
    sizes = np.where(selector == ESCAPE, 2, 1)
    place = np.cumsum(sizes) - sizes
    words = np.zeros(int(sizes.sum()), np.uint64)
    for s, count in enumerate(COUNTS):
        own = np.flatnonzero(selector == s)
        word = np.full(len(own), np.uint64(s) << np.uint64(60))
        for k in range(count):
            word |= padded[pos[own] + k] << np.uint64(k * (60 // count))
        words[place[own]] = word
    own = np.flatnonzero(selector == ESCAPE)
    words[place[own]] = np.uint64(ESCAPE) << np.uint64(60)
    words[place[own] + 1] = padded[pos[own]]
    return words, place[np.searchsorted(pos, starts)]


def decode(words: np.ndarray, blocks: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that ``encode`` turned into ``words`` with these block starts."""
    values = np.zeros(n, np.uint64)
    if not n:
        return values
    selector = (words >> np.uint64(60)).astype(np.int64)
    marker = np.zeros(len(words) + 1, bool)
    # The word after a marker is a plain value and may look like a marker itself: runs alternate.
    looks = np.flatnonzero(selector == ESCAPE)
    if len(looks):
        bounds = np.append(blocks, len(words))
        for b in np.unique(np.searchsorted(blocks, looks, "right") - 1):
            at, end = int(bounds[b]), int(bounds[b + 1])
            while at < end:
                if selector[at] == ESCAPE:
                    marker[at] = True
                    at += 1
                at += 1
    raw = np.flatnonzero(marker) + 1
    counts = np.array(COUNTS + (0, 0))[selector]
    counts[marker[:-1]] = 0
    counts[raw] = 1
    place = np.cumsum(counts) - counts
    plain = ~marker[:-1]
    plain[raw] = False
    for s, count in enumerate(COUNTS):
        own = np.flatnonzero(plain & (selector == s))
        mask = np.uint64((1 << (60 // count)) - 1)
        for k in range(count):
            values[place[own] + k] = (words[own] >> np.uint64(k * (60 // count))) & mask
    values[place[raw]] = words[raw]
    return values

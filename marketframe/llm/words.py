"""Word fingerprints of whole Arrow text columns, computed on the UTF-8 bytes with NumPy.

Words are runs of bytes other than the space and the control characters 9 to 13,
``[^\\x20\\x09-\\x0D]+``. Texts are cut into slices of a few hundred kilobytes at
document borders, so memory stays flat whatever a batch holds; one very long
document is one slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base), np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Turns text columns into one 64-bit fingerprint per word."""

    def __init__(self, lower: bool):
        self.codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
        if lower:
            self.codes[65:91] = self.codes[97:123]
        self.is_space = np.zeros(256, bool)
        self.is_space[[9, 10, 11, 12, 13, 32]] = True
        self.up = self.down = np.ones(1, np.uint64)

    def _powers(self, n: int) -> None:
        if len(self.up) < n:
            n = max(n, SLICE_BYTES)
            self.up, self.down = powers(BASE, n), powers(INVERSE, n)

    def rolling(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Order-dependent fingerprint of ``values[start:end]`` for every pair of bounds."""
        self._powers(len(values) + 1)
        total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[: len(values)], out=total[1:])
        return mix((total[ends] - total[starts]) * self.down[starts])

    def slices(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (first row, words of each row, fingerprints of all words) slice by slice; null texts have no words."""
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        row = 0
        while row < len(texts):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
            yield row, *self._words(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
            row = end

    def _words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inside = ~self.is_space[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        borders = offsets[1:-1]
        borders = borders[(borders > 0) & (borders < len(data))]
        first[borders] = inside[borders]
        last[borders - 1] = inside[borders - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        counts = np.diff(np.searchsorted(starts, offsets))
        return counts, self.rolling(self.codes[data], starts, ends)

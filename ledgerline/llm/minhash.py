"""MinHash values of shingle sets and the band keys and sketches made from them."""

from __future__ import annotations

import numpy as np

from ledgerline.llm.hashing import mix


def first_places(sets: list[np.ndarray]) -> np.ndarray:
    """Where each of several arrays starts once they are joined."""
    return np.cumsum([0] + [len(x) for x in sets[:-1]])


class MinHasher:
    """Band keys and a sketch for sets of 64-bit hashes.

    ``bands`` keys of ``rows`` minimum values each: two sets of Jaccard similarity s share a key
    with probability 1 - (1 - s**rows)**bands.  ``sketch`` gives ``words`` longs of 16 hexadecimal digits,
    and each digit differs with probability (1 - s) * 15 / 16.
    """

    def __init__(self, bands: int, rows: int, words: int = 0):
        self.bands, self.rows, self.words = bands, rows, words
        count = max(bands * rows, 16 * words)
        drawn = mix(np.arange(2 * count, dtype=np.uint64), 7).astype(np.uint32)
        self.flip, self.factor = drawn[:count], drawn[count:] | np.uint32(1)

    def minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """One row of least values for every set; no set may be empty."""
        lowest = np.zeros((len(sets), len(self.flip)), np.uint32)
        if sets:
            low, starts = np.concatenate(sets).astype(np.uint32), first_places(sets)
            for i, (flip, factor) in enumerate(zip(self.flip, self.factor)):
                lowest[:, i] = np.minimum.reduceat((low ^ flip) * factor, starts)
        return lowest

    def keys(self, minima: np.ndarray) -> np.ndarray:
        """Band keys of each row of minima."""
        rows = minima[:, : self.bands * self.rows].reshape(len(minima), self.bands, self.rows).astype(np.uint64)
        key = np.broadcast_to(np.arange(self.bands, dtype=np.uint64), rows.shape[:-1])
        for i in range(self.rows):
            key = mix(key ^ rows[..., i], i)
        return key.view(np.int64)

    def sketch(self, minima: np.ndarray) -> np.ndarray:
        """Sketch of each row of minima."""
        digits = (mix(minima[:, : 16 * self.words].astype(np.uint64), 3) & np.uint64(15)).astype(np.uint8)
        return (digits[:, ::2] << 4 | digits[:, 1::2]).view(np.int64)

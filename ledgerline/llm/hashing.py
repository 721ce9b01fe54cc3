"""64-bit hashes of words and word shingles, computed for whole batches of texts with numpy.

A word is a maximal run of bytes outside ASCII white space; ASCII capitals count as small
letters, other letters are taken as they are.  Hashes depend on the text alone, so every
executor gives a word the same value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = 1 << 16
#: Longest stretch of bytes hashed at once; longer texts are one stretch each.
_STRETCH = 1 << 21
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = values + np.uint64((seed * _BASE + _BASE) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(256, dtype=np.uint64), 1)


def _powers(base: int, count: int) -> np.ndarray:
    """base ** 0 .. base ** (count - 1), modulo 2 ** 64."""
    low = np.cumprod(np.full(_STEP, base, np.uint64)) * np.uint64(pow(base, -1, 1 << 64))
    rows = -(-count // _STEP)
    high = np.array([pow(base, _STEP * i, 1 << 64) for i in range(rows)], np.uint64)
    return (high[:, None] * low[None, :]).ravel()[:count]


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the first byte's position of every word of ``data``."""
    raw = np.frombuffer(data, np.uint8)
    inside = np.concatenate(([False], ~_SPACE[raw], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE[raw] * _powers(_BASE, len(raw)), out=total[1:])
    return mix((total[ends] - total[starts]) * _powers(_INVERSE, len(raw) + 1)[starts]), starts


def _stretches(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of several texts at a time, and where each text's words start and the last one's end."""
    at = 0
    while at < len(texts):
        parts, held = [], 0
        while at < len(texts) and (not parts or held < _STRETCH):
            parts.append((texts[at] or "").encode("utf-8", "surrogatepass").lower())
            held += len(parts[-1]) + 1
            at += 1
        hashes, starts = word_hashes(b"\n".join(parts))
        yield hashes, np.searchsorted(starts, np.cumsum([0] + [len(p) + 1 for p in parts]))


def text_word_hashes(texts: list[str | None]) -> Iterator[np.ndarray]:
    """One array of word hashes per text, in order; null texts have no words."""
    for hashes, bounds in _stretches(texts):
        yield from np.split(hashes, bounds[1:-1])


def text_shingles(texts: list[str | None], width: int, least_words: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """Every text's number of words and distinct ``shingles``, sorted; texts below ``least_words`` have no shingles."""
    for hashes, bounds in _stretches(texts):
        runs = shingles(hashes, width)
        for start, end in zip(bounds, bounds[1:]):
            # Runs that reach into the next text are left out.
            own = runs[start : end - width + 1] if end - start >= width else shingles(hashes[start:end], width)
            yield int(end - start), np.unique(own) if end - start >= least_words else own[:0]


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` words in order; a shorter text is one run, an empty one has none."""
    if len(words) == 0:
        return words
    width = min(width, len(words))
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        runs = mix(runs ^ words[i : len(words) - width + 1 + i], width)
    return runs

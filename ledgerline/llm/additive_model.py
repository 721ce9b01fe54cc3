"""A generalised additive model with pairwise interactions, fitted by cyclic boosting of shallow trees.

Every feature is cut into bins.  A tree of at most four leaves over one feature's bins is a step
function, so the boosted trees of a feature add up to one lookup table; pairs of features add up to
small two-way tables.  A score is a sum of table entries.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _best_cut(gradient: np.ndarray, weight: np.ndarray, penalty: float) -> tuple[float, int]:
    """Gain and position of the best cut of ordered bins in two; position 0 means none."""
    g, h = np.cumsum(gradient), np.cumsum(weight)
    if len(g) < 2:
        return 0.0, 0
    gain = g[:-1] ** 2 / (h[:-1] + penalty) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + penalty)
    at = int(gain.argmax())
    better = float(gain[at] - g[-1] ** 2 / (h[-1] + penalty))
    return (better, at + 1) if better > 1e-9 else (0.0, 0)


@dataclass
class AdditiveModel:
    bins: int = 32
    pair_bins: int = 8
    pairs: int = 6
    rounds: int = 120
    rate: float = 0.15
    penalty: float = 5.0
    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pair_tables: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    @staticmethod
    def _cuts(column: np.ndarray, bins: int) -> np.ndarray:
        return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))

    def fit(self, features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """Fit to a (rows, features) matrix and 0/1 labels; without both labels every score is the labels' mean, or 0.5."""
        share = labels.mean() if len(labels) else 0.5
        self.base = float(np.log(max(share, 1e-6) / max(1 - share, 1e-6)))
        if len(np.unique(labels)) < 2:
            return self
        columns = features.T
        self.edges = [self._cuts(x, self.bins) for x in columns]
        self.pair_edges = [self._cuts(x, self.pair_bins) for x in columns]
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        placed = [np.searchsorted(e, x, "right") for e, x in zip(self.edges, columns)]
        margin = np.full(len(labels), self.base)
        for _ in range(self.rounds):
            for i, at in enumerate(placed):
                step = self._step(at, len(self.tables[i]), margin, labels)
                self.tables[i] += step
                margin += step[at]
        coarse = [np.searchsorted(e, x, "right") for e, x in zip(self.pair_edges, columns)]
        for i, j in self._strongest(coarse, margin, labels):
            self.pair_tables[i, j] = np.zeros((len(self.pair_edges[i]) + 1, len(self.pair_edges[j]) + 1))
        for _ in range(self.rounds // 4):
            for (i, j), table in self.pair_tables.items():
                step = self._quadrants(coarse[i], coarse[j], table.shape, margin, labels)
                table += step
                margin += step[coarse[i], coarse[j]]
        return self

    def _sums(self, at: np.ndarray, size: int, margin: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        p = _sigmoid(margin)
        return np.bincount(at, labels - p, size), np.bincount(at, p * (1 - p), size)

    def _step(self, at: np.ndarray, size: int, margin: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """One tree over one feature: a cut, and a cut of each side."""
        g, h = self._sums(at, size, margin, labels)
        _, middle = _best_cut(g, h, self.penalty)
        cuts = {0, middle, size}
        for low, high in ((0, middle), (middle, size)):
            _, cut = _best_cut(g[low:high], h[low:high], self.penalty)
            cuts.add(low + cut)
        step, cuts = np.zeros(size), sorted(cuts)
        for low, high in zip(cuts, cuts[1:]):
            step[low:high] = self.rate * g[low:high].sum() / (h[low:high].sum() + self.penalty)
        return step

    def _strongest(self, coarse: list[np.ndarray], margin: np.ndarray, labels: np.ndarray) -> list[tuple[int, int]]:
        """The pairs whose two-way bins explain most of what single features leave over."""
        gains = []
        for i in range(len(coarse)):
            for j in range(i):
                width = len(self.pair_edges[j]) + 1
                size = width * (len(self.pair_edges[i]) + 1)
                g, h = self._sums(coarse[i] * width + coarse[j], size, margin, labels)
                gains.append((float((g**2 / (h + self.penalty)).sum()), i, j))
        return [(i, j) for _, i, j in sorted(gains, reverse=True)[: self.pairs]]

    def _quadrants(self, a: np.ndarray, b: np.ndarray, shape: tuple, margin: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """One tree over two features: a cut of the first, and a cut of the second on each side."""
        g, h = (x.reshape(shape) for x in self._sums(a * shape[1] + b, shape[0] * shape[1], margin, labels))
        _, row = _best_cut(g.sum(axis=1), h.sum(axis=1), self.penalty)
        step = np.zeros(shape)
        for side in (slice(0, row), slice(row, shape[0])):
            _, column = _best_cut(g[side].sum(axis=0), h[side].sum(axis=0), self.penalty)
            for part in (slice(0, column), slice(column, shape[1])):
                step[side, part] = self.rate * g[side, part].sum() / (h[side, part].sum() + self.penalty)
        return step

    def score(self, features: np.ndarray) -> np.ndarray:
        """The chance of label 1 for every row."""
        margin = np.full(len(features), self.base)
        for x, edges, table in zip(features.T, self.edges, self.tables):
            margin += table[np.searchsorted(edges, x, "right")]
        for (i, j), table in self.pair_tables.items():
            a, b = (np.searchsorted(self.pair_edges[k], features[:, k], "right") for k in (i, j))
            margin += table[a, b]
        return _sigmoid(margin)

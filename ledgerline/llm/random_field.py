"""A linear-chain conditional random field with hashed features, trained and decoded in numpy batches."""

from __future__ import annotations

from zlib import crc32

import numpy as np

#: Weights for hashed features; different features rarely meet at this size.
FEATURE_SLOTS = 1 << 12


def _padded(sequences: list[list[list[str]]]) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots (sequence, place, feature) and the mask of real places; each token has equally many features."""
    longest, width = max(map(len, sequences)), len(sequences[0][0])
    slots = np.zeros((len(sequences), longest, width), np.int64)
    mask = np.zeros((len(sequences), longest), bool)
    for i, tokens in enumerate(sequences):
        slots[i, : len(tokens)] = [[crc32(f"{n}{x}".encode()) % FEATURE_SLOTS for n, x in enumerate(t)] for t in tokens]
        mask[i, : len(tokens)] = True
    return slots, mask


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(values - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class RandomField:
    def __init__(self, states: int):
        self.emit = np.zeros((FEATURE_SLOTS, states))
        self.move = np.zeros((states, states))

    def fit(self, sequences: list[list[list[str]]], tags: list[list[int]], steps: int = 150, rate: float = 0.1, decay: float = 1e-3) -> RandomField:
        """Maximise the tags' log-likelihood by gradient steps with per-weight rates."""
        slots, mask = _padded(sequences)
        count, length = mask.shape
        states = len(self.move)
        gold = np.zeros((count, length), int)
        for i, own in enumerate(tags):
            gold[i, : len(own)] = own
        true = np.eye(states)[gold] * mask[..., None]
        both = (mask[:, 1:] & mask[:, :-1])[..., None, None]
        true_moves = (true[:, :-1, :, None] * true[:, 1:, None, :] * both).sum((0, 1))
        seen = [np.zeros_like(self.emit), np.zeros_like(self.move)]
        for _ in range(steps):
            scores = self.emit[slots].sum(axis=2)
            ahead, back = np.zeros_like(scores), np.zeros_like(scores)
            ahead[:, 0] = scores[:, 0]
            for t in range(1, length):
                step = _log_sum(ahead[:, t - 1, :, None] + self.move, 1) + scores[:, t]
                ahead[:, t] = np.where(mask[:, t, None], step, ahead[:, t - 1])
            for t in range(length - 2, -1, -1):
                step = _log_sum(self.move + (scores[:, t + 1] + back[:, t + 1])[:, None, :], 2)
                back[:, t] = np.where(mask[:, t + 1, None], step, 0)
            total = _log_sum(ahead[:, -1], 1)[:, None, None]
            chance = np.exp(ahead + back - total) * mask[..., None]
            pair = ahead[:, :-1, :, None] + self.move + (scores + back)[:, 1:, None, :] - total[..., None]
            moves = np.where(both, np.exp(np.where(both, pair, 0)), 0).sum((0, 1))
            emit = np.zeros_like(self.emit)
            np.add.at(emit, slots, (true - chance)[:, :, None, :])
            for weights, gradient, past in ((self.emit, emit, seen[0]), (self.move, true_moves - moves, seen[1])):
                gradient = gradient - decay * weights
                past += gradient**2
                weights += rate * gradient / np.sqrt(past + 1e-8)
        return self

    def decode(self, sequences: list[list[list[str]]]) -> list[list[int]]:
        """The likeliest tags of every sequence; sequences of similar length are decoded together."""
        found: list[list[int]] = [[]] * len(sequences)
        groups: dict[int, list[int]] = {}
        for i, tokens in enumerate(sequences):
            groups.setdefault(len(tokens).bit_length(), []).append(i)
        for members in groups.values():
            for at in range(0, len(members), 4096):
                part = members[at : at + 4096]
                for i, own in zip(part, self._viterbi([sequences[i] for i in part])):
                    found[i] = own
        return found

    def _viterbi(self, sequences: list[list[list[str]]]) -> list[list[int]]:
        slots, mask = _padded(sequences)
        scores = self.emit[slots].sum(axis=2)
        best, came = scores[:, 0], np.zeros(scores.shape, np.int16)
        stay = np.arange(len(self.move))
        for t in range(1, mask.shape[1]):
            ways = best[:, :, None] + self.move
            came[:, t] = np.where(mask[:, t, None], ways.argmax(axis=1), stay)
            best = np.where(mask[:, t, None], ways.max(axis=1) + scores[:, t], best)
        path = np.zeros(mask.shape, int)
        path[:, -1] = best.argmax(axis=1)
        for t in range(mask.shape[1] - 1, 0, -1):
            path[:, t - 1] = came[np.arange(len(path)), t, path[:, t]]
        return [p[: len(s)].tolist() for p, s in zip(path, sequences)]

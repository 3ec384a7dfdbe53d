"""Isolation forest: how few random splits set a row apart from the others."""

from __future__ import annotations

import numpy as np


def _average_depth(n: np.ndarray) -> np.ndarray:
    """Mean depth of a row in a random tree over ``n`` rows."""
    n = np.maximum(n, 1).astype(float)
    below = np.maximum(n - 1, 1)
    return np.where(n > 2, 2 * (np.log(below) + np.euler_gamma) - 2 * (n - 1) / n, n - 1)


class IsolationForest:
    """Random trees; each node splits one feature between its least and greatest value.

    The trees have equal depth and lie in arrays, node ``i`` above ``2i + 1`` and
    ``2i + 2``.  A node that can't be split sends all rows to the left.
    """

    def __init__(self, rows: np.ndarray, trees: int = 200, sample: int = 256, seed: int = 7):
        random = np.random.default_rng(seed)
        sample = min(sample, len(rows))
        self.depth = int(np.ceil(np.log2(max(sample, 2))))
        self.full = float(_average_depth(np.array(sample)))
        inner = (1 << self.depth) - 1
        self.feature = np.zeros((trees if sample > 1 else 0, inner), dtype=np.int64)
        self.value = np.full(self.feature.shape, np.inf)
        self.length = np.zeros((len(self.feature), 1 << self.depth))
        for tree in range(len(self.feature)):
            chosen = rows[random.choice(len(rows), sample, replace=False)]
            nodes = {0: (chosen, 0)}  # rows and splits so far
            for node in range(inner):
                part, splits = nodes.pop(node)
                low, high = (part.min(0), part.max(0)) if len(part) else (np.zeros(1), np.zeros(1))
                wide = np.flatnonzero(high > low)
                left = np.ones(len(part), dtype=bool)
                if len(wide):
                    feature = self.feature[tree, node] = random.choice(wide)
                    value = self.value[tree, node] = random.uniform(low[feature], high[feature])
                    left = part[:, feature] <= value
                    splits += 1
                nodes[2 * node + 1] = part[left], splits
                nodes[2 * node + 2] = part[~left], splits
            for node, (part, splits) in nodes.items():
                self.length[tree, node - inner] = splits + _average_depth(np.array(len(part)))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1, higher for rows that few splits set apart; 0.5 is ordinary."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, value, length in zip(self.feature, self.value, self.length):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[every, feature[node]] > value[node])
            total += length[node - len(feature)]
        return 2.0 ** (-total / max(len(self.feature) * self.full, 1e-9)) if len(self.feature) else total + 0.5


def best_threshold(scores: np.ndarray, bad: np.ndarray) -> float:
    """The score above which rows count as bad, with the fewest errors on labelled rows.

    Both labels weigh the same in all.  Without rows of both labels the
    threshold is 1, which no row exceeds.
    """
    if bad.all() or not bad.any():
        return 1.0
    order = np.argsort(scores)
    scores, bad = scores[order], bad[order]
    missed, spared = np.cumsum(bad) / bad.sum(), np.cumsum(~bad) / (~bad).sum()
    last = np.append(scores[1:] != scores[:-1], True)  # ties fall on one side
    best = int(np.argmax(np.where(last, spared - missed, -1)))
    return float((scores[best] + scores[min(best + 1, len(scores) - 1)]) / 2)

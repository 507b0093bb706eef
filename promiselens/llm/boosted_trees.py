"""Small gradient-boosted trees for yes-or-no labels, with monotonic constraints.

Trees are stored flat: one array each for the feature, threshold, children and
value of every node of every tree, so scoring is a few vector operations per
level of depth, whatever the number of rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TREES = 60
DEPTH = 3
RATE = 0.2
BINS = 32
PENALTY = 5.0
LEAST_WEIGHT = 2.0


@dataclass(frozen=True)
class BoostedTrees:
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    below: np.ndarray
    above: np.ndarray
    value: np.ndarray
    start: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of features."""
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(DEPTH):  # leaves lead to themselves
                node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.below[node], self.above[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def fit(x: np.ndarray, y: np.ndarray, direction: np.ndarray) -> BoostedTrees:
    """Learns from features and labels 0 or 1.

    ``direction`` is -1 or 1 for features along which the chance may only fall
    or rise, and 0 for the others.
    """
    share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
    start = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T] if len(y) else [np.zeros(0)] * x.shape[1]
    binned = np.stack([np.searchsorted(c, v, "left") for c, v in zip(cuts, x.T, strict=True)], 1)
    nodes: list[list[float]] = []
    roots, total = [], np.full(len(y), start)
    for _ in range(TREES if len(np.unique(y)) == 2 else 0):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        roots.append(len(nodes))
        _grow(nodes, np.arange(len(y)), binned, cuts, slope, curve, direction, DEPTH, -np.inf, np.inf, total)
    flat = np.array(nodes or [[0, 0, 0, 0, 0]])
    return BoostedTrees(np.array(roots, int), flat[:, 0].astype(int), flat[:, 1], flat[:, 2].astype(int),
                        flat[:, 3].astype(int), flat[:, 4], start)


def _grow(nodes: list, rows: np.ndarray, binned: np.ndarray, cuts: list, slope: np.ndarray, curve: np.ndarray,
          direction: np.ndarray, depth: int, least: float, most: float, total: np.ndarray) -> int:
    """Adds the subtree of ``rows``; its values stay between ``least`` and ``most``."""
    own = len(nodes)
    g, h = slope[rows].sum(), curve[rows].sum()
    value = float(np.clip(g / (h + PENALTY), least, most))
    nodes.append([0, np.inf, own, own, RATE * value])
    best = (1e-6, 0, 0, 0.0)
    for f in range(binned.shape[1]) if depth else ():
        if not len(cuts[f]):
            continue
        gl = np.cumsum(np.bincount(binned[rows, f], slope[rows], len(cuts[f]) + 1))[:-1]
        hl = np.cumsum(np.bincount(binned[rows, f], curve[rows], len(cuts[f]) + 1))[:-1]
        left, right = (np.clip(a / (b + PENALTY), least, most) for a, b in ((gl, hl), (g - gl, h - hl)))
        gain = gl ** 2 / (hl + PENALTY) + (g - gl) ** 2 / (h - hl + PENALTY) - g ** 2 / (h + PENALTY)
        gain[(hl < LEAST_WEIGHT) | (h - hl < LEAST_WEIGHT) | (direction[f] * (right - left) < 0)] = 0
        k = int(gain.argmax())
        if gain[k] > best[0]:
            best = (float(gain[k]), f, k, float(left[k] + right[k]) / 2)
    _, f, k, middle = best
    if best[0] <= 1e-6:
        total[rows] += RATE * value
        return own
    under = binned[rows, f] <= k
    low = (least, middle) if direction[f] > 0 else (middle, most) if direction[f] < 0 else (least, most)
    high = (middle, most) if direction[f] > 0 else (least, middle) if direction[f] < 0 else (least, most)
    below = _grow(nodes, rows[under], binned, cuts, slope, curve, direction, depth - 1, *low, total)
    above = _grow(nodes, rows[~under], binned, cuts, slope, curve, direction, depth - 1, *high, total)
    nodes[own] = [f, cuts[f][k], below, above, 0.0]
    return own

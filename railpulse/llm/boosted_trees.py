"""Gradient-boosted trees with monotonic constraints, stored as flat numpy arrays.

The trees are small (a few hundred nodes in all). They are fitted on the driver over a bounded
sample of labelled rows and scored a whole batch at a time: every row walks every tree one level
per step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Trees as node arrays: the row goes left while its feature is at most the threshold.

    A leaf points to itself, so ``depth`` steps bring every row to its leaf.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    base: float
    depth: int

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of a (rows, features) matrix."""
        at = np.broadcast_to(self.roots, (len(rows), len(self.roots)))
        which = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            at = np.where(rows[which, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return 1 / (1 + np.exp(-(self.base + self.value[at].sum(axis=1))))


def fit(rows: np.ndarray, labels: np.ndarray, monotone: np.ndarray, trees: int = 80, depth: int = 3,
        rate: float = 0.1, bins: int = 32, ridge: float = 5.0, min_rows: int = 10) -> Forest:
    """Boost ``trees`` trees under logistic loss.

    ``monotone`` has +1, -1 or 0 per feature: the score may only rise, only fall, or do either as
    that feature grows. A split that breaks its sign is refused, and the children of an accepted
    one are bounded by the middle of their values, so the constraint holds across whole trees.
    With no rows, or one label only, the result is a constant.
    """
    rate_of_ones = float(np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3))
    base = float(np.log(rate_of_ones / (1 - rate_of_ones)))
    nodes: list[list[float]] = []
    roots: list[int] = []
    if len(labels):
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
        binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, rows.T)], axis=1)
    score = np.full(len(labels), base)

    def leaf_value(gradient: float, weight: float, low: float, high: float) -> float:
        return float(np.clip(gradient / (weight + ridge), low, high))

    def grow(members: np.ndarray, gradient: np.ndarray, weight: np.ndarray, left_levels: int,
             low: float, high: float) -> int:
        here = len(nodes)
        value = leaf_value(gradient[members].sum(), weight[members].sum(), low, high)
        nodes.append([0, np.inf, here, here, value * rate])
        score[members] += 0 if left_levels else value * rate
        if not left_levels:
            return here
        best = (1e-9, -1, -1, 0.0, 0.0)
        total_g, total_w = gradient[members].sum(), weight[members].sum()
        for f, cut in enumerate(cuts):
            g = np.cumsum(np.bincount(binned[members, f], gradient[members], len(cut) + 1))[:-1]
            w = np.cumsum(np.bincount(binned[members, f], weight[members], len(cut) + 1))[:-1]
            n = np.cumsum(np.bincount(binned[members, f], minlength=len(cut) + 1))[:-1]
            below = np.clip(g / (w + ridge), low, high)
            above = np.clip((total_g - g) / (total_w - w + ridge), low, high)
            gain = (g * below - (w + ridge) * below**2 / 2 + (total_g - g) * above
                    - (total_w - w + ridge) * above**2 / 2 - total_g * value + (total_w + ridge) * value**2 / 2)
            allowed = (n >= min_rows) & (len(members) - n >= min_rows) & (monotone[f] * (above - below) >= 0)
            gain = np.where(allowed, gain, 0)
            if len(cut) and gain.max() > best[0]:
                k = int(gain.argmax())
                best = (float(gain[k]), f, k, float(below[k]), float(above[k]))
        _, f, k, below_value, above_value = best
        if f < 0:
            score[members] += value * rate
            return here
        goes_left = binned[members, f] <= k
        middle = (below_value + above_value) / 2
        bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}.get(
            int(monotone[f]), ((low, high), (low, high)))
        left = grow(members[goes_left], gradient, weight, left_levels - 1, *bounds[0])
        right = grow(members[~goes_left], gradient, weight, left_levels - 1, *bounds[1])
        nodes[here] = [f, cuts[f][k], left, right, 0.0]
        return here

    if 0 < labels.sum() < len(labels):
        for _ in range(trees):
            p = 1 / (1 + np.exp(-score))
            roots.append(grow(np.arange(len(labels)), labels - p, p * (1 - p), depth, -np.inf, np.inf))
    table = np.array(nodes or [[0, np.inf, 0, 0, 0.0]], float)
    whole = table[:, [0, 2, 3]].astype(np.int32)
    return Forest(np.array(roots or [0], np.int32), whole[:, 0], table[:, 1], whole[:, 1], whole[:, 2],
                  table[:, 4], base, depth)

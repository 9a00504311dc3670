"""An isolation forest: rows that few random splits cut off from the rest are anomalous."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_EULER = 0.5772156649


def _usual_depth(rows: np.ndarray | int) -> np.ndarray:
    """Mean depth of a row in a random tree over ``rows`` rows."""
    n = np.maximum(np.asarray(rows, float), 2)
    return np.where(np.asarray(rows) > 1, 2 * (np.log(n - 1) + _EULER) - 2 * (n - 1) / n, 0.0)


@dataclass
class IsolationForest:
    """Trees as arrays: split feature (-1 at a leaf), split value, left child (the right one follows), leaf depth."""

    feature: np.ndarray
    value: np.ndarray
    child: np.ndarray
    depth: np.ndarray
    roots: np.ndarray
    usual: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly score of each row, 0 to 1; about 0.5 and less is usual."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            while True:
                split = self.feature[at]
                moving = split >= 0
                if not moving.any():
                    break
                right = rows[every, np.maximum(split, 0)] >= self.value[at]
                at = np.where(moving, self.child[at] + right, at)
            total += self.depth[at]
        return 2.0 ** (-total / max(1, len(self.roots)) / self.usual)


def fit_forest(rows: np.ndarray, trees: int = 200, sample: int = 256, seed: int = 5) -> IsolationForest:
    """Grow each tree on its own random ``sample`` of rows; no rows give a forest that finds all usual."""
    rng = np.random.default_rng(seed)
    feature, value, child, depth, roots = [], [], [], [], []

    def leaf() -> int:
        feature.append(-1)
        value.append(0.0)
        child.append(0)
        depth.append(0.0)
        return len(feature) - 1

    limit = int(np.ceil(np.log2(max(2, sample))))
    for _ in range(trees if len(rows) else 0):
        roots.append(leaf())
        open_nodes = [(roots[-1], rows[rng.choice(len(rows), min(sample, len(rows)), replace=False)], 0)]
        while open_nodes:
            node, part, level = open_nodes.pop()
            low, high = part.min(0), part.max(0)
            varied = np.flatnonzero(high > low)
            if level >= limit or not len(varied):
                depth[node] = level + float(_usual_depth(len(part)))
                continue
            column = int(rng.choice(varied))
            cut = float(rng.uniform(low[column], high[column]))
            right = part[:, column] >= cut
            feature[node], value[node], child[node] = column, cut, leaf()
            leaf()
            open_nodes += [(child[node], part[~right], level + 1), (child[node] + 1, part[right], level + 1)]
    usual = max(1.0, float(_usual_depth(min(sample, max(2, len(rows))))))
    return IsolationForest(*(np.array(x) for x in (feature, value, child, depth)), np.array(roots, int), usual)

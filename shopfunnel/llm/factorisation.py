"""A factorisation machine on hashed words and a few dense features of a text.

Besides a weight for each feature it has a short vector; the product of two features'
vectors is the weight of their meeting.  All pairs are summed in linear time: half the
difference between the squared sum and the sum of squares.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Features:
    """Sparse rows: the owner, index and value of each entry, and the number of rows."""

    owner: np.ndarray
    index: np.ndarray
    value: np.ndarray
    rows: int

    def part(self, chosen: np.ndarray, starts: np.ndarray) -> Features:
        """The given rows; ``starts`` are the places where rows begin, and the end."""
        sizes = starts[chosen + 1] - starts[chosen]
        firsts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        take = np.arange(sizes.sum()) - np.repeat(firsts, sizes) + np.repeat(starts[chosen], sizes)
        return Features(np.repeat(np.arange(len(chosen)), sizes), self.index[take], self.value[take], len(chosen))


@dataclass
class FactorisationMachine:
    """Constant, feature weights and feature vectors."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def _sums(self, rows: Features) -> tuple[np.ndarray, np.ndarray]:
        terms = rows.value[:, None] * self.vectors[rows.index]
        sums = np.stack([np.bincount(rows.owner, terms[:, k], rows.rows) for k in range(terms.shape[1])], 1)
        squares = np.bincount(rows.owner, (terms**2).sum(1), rows.rows)
        linear = np.bincount(rows.owner, rows.value * self.weights[rows.index], rows.rows)
        return self.bias + linear + 0.5 * ((sums**2).sum(1) - squares), sums

    def score(self, rows: Features) -> np.ndarray:
        """Probability of class 1 for each row."""
        return 1 / (1 + np.exp(-np.clip(self._sums(rows)[0], -50, 50)))


def train(
    rows: Features,
    labels: np.ndarray,
    size: int,
    rank: int = 4,
    epochs: int = 12,
    fewest_steps: int = 400,
    batch: int = 128,
    rate: float = 0.01,
    decay: float = 1e-4,
    seed: int = 3,
) -> FactorisationMachine:
    """Fit by Adam on the logistic loss; one class alone, or no rows, gives a constant model."""
    rng = np.random.default_rng(seed)
    positive, total = float(labels.sum()), len(labels)
    model = FactorisationMachine(float(np.log((positive + 0.5) / (total - positive + 0.5))), np.zeros(size), np.zeros((size, rank)))
    if positive in (0, total):
        return model
    model.vectors = rng.normal(0, 0.02, (size, rank))
    starts = np.searchsorted(rows.owner, np.arange(rows.rows + 1))
    epochs = max(epochs, -(-fewest_steps // -(-total // batch)))
    params = [model.weights, model.vectors]
    means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step, steps = 0, epochs * -(-total // batch)
    for _ in range(epochs):
        order = rng.permutation(total)
        for begin in range(0, total, batch):
            chosen = order[begin : begin + batch]
            part = rows.part(chosen, starts)
            logits, sums = model._sums(part)
            slope = (1 / (1 + np.exp(-np.clip(logits, -50, 50))) - labels[chosen]) / len(chosen)
            pull = slope[part.owner] * part.value
            towards = sums[part.owner] - part.value[:, None] * model.vectors[part.index]
            gradients = [
                np.bincount(part.index, pull, size) + decay * model.weights,
                np.stack([np.bincount(part.index, pull * towards[:, k], size) for k in range(rank)], 1) + decay * model.vectors,
            ]
            step += 1
            pace = rate * (1 - 0.95 * step / steps)
            model.bias -= pace * float(slope.sum())
            for p, g, m, v in zip(params, gradients, means, squares, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return model

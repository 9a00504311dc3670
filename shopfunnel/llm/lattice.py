"""Cells of the E8 lattice for random projections of vectors."""

from __future__ import annotations

import itertools

import numpy as np


def _shortest() -> np.ndarray:
    """The 240 shortest vectors of E8: steps from a lattice point to its neighbours."""
    whole = [[s * (k == i) + t * (k == j) for k in range(8)] for i, j in itertools.combinations(range(8), 2) for s in (1, -1) for t in (1, -1)]
    halves = [signs for signs in itertools.product((0.5, -0.5), repeat=8) if sum(s < 0 for s in signs) % 2 == 0]
    return np.array(whole + halves, float)


NEIGHBOURS = _shortest()


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """Nearest integer points whose coordinates have an even sum."""
    rounded = np.rint(points)
    odd = np.flatnonzero(rounded.sum(1) % 2)
    if len(odd):
        error = points[odd] - rounded[odd]
        worst = np.abs(error).argmax(1)
        rounded[odd, worst] += np.where(error[np.arange(len(odd)), worst] >= 0, 1, -1)
    return rounded


def nearest_points(points: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each row of eight coordinates."""
    whole = _nearest_even(points)
    halves = _nearest_even(points - 0.5) + 0.5
    nearer = ((points - halves) ** 2).sum(1) < ((points - whole) ** 2).sum(1)
    return np.where(nearer[:, None], halves, whole)


def cells(points: np.ndarray, probes: int, salt: int) -> np.ndarray:
    """Keys of each row's own cell and then of the ``probes`` neighbouring cells nearest to it."""
    own = nearest_points(points)
    towards = (points - own) @ NEIGHBOURS.T
    near = np.argsort(-towards, 1, kind="stable")[:, :probes]
    found = np.concatenate([own[:, None], own[:, None] + NEIGHBOURS[near]], 1)
    doubled = np.rint(2 * found).astype(np.int64).astype(np.uint64)
    key = np.full(doubled.shape[:2], salt * 0x9E3779B97F4A7C15 % 2**64, np.uint64)
    for k in range(8):
        key = (key ^ doubled[:, :, k]) * np.uint64(0xBF58476D1CE4E5B9)
        key ^= key >> np.uint64(29)
    return key.astype(np.int64)

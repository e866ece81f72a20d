"""Spectra that grow one vector at a time: eigenvalues and eigenvectors of a scatter matrix under rank-one updates.

Adding ``weight * v v'`` to a matrix with known eigenvectors moves its eigenvalues to the roots of
the secular equation, one between each two old eigenvalues. Directions that the new vector doesn't
touch, and all but one of each group of equal eigenvalues, stay as they are and are left out first
(deflation).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EPS = float(np.finfo(float).eps)
MOST_STEPS = 60


def secular_roots(poles: np.ndarray, parts: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + weight * sum(parts / (poles - root)) = 0`` for ascending poles and positive parts.

    Returns the roots and ``gaps[root, pole]`` = pole - root. Each root is measured from the pole
    next to it, so that the gaps are exact even when a root all but touches a pole. A step follows the rational
    curve with the same value and slopes; where it would leave the bracket, the bracket is halved.
    """
    n = len(poles)
    width = np.append(np.diff(poles), weight * parts.sum())
    middle = 1 + weight * (parts / (poles - (poles + width / 2)[:, None])).sum(axis=1)
    right = middle < 0
    right[-1] = False  # nothing lies beyond the last root
    near = np.arange(n) + right
    low = np.where(right, -width / 2, 0.0)
    high = np.where(right, 0.0, width / 2)
    high[-1] = width[-1]
    deltas = poles - poles[near][:, None]
    offset = (low + high) / 2
    before = np.tri(n, dtype=bool)  # the poles up to each root's left neighbour
    rows, last = np.arange(n), np.arange(n) == n - 1
    following = np.minimum(rows + 1, n - 1)
    for _ in range(MOST_STEPS):
        gaps = deltas - offset[:, None]
        terms = weight * parts / gaps
        slopes = terms / gaps
        value = 1 + terms.sum(axis=1)
        falls = np.abs(value) <= 8 * EPS * n * (1 + np.abs(terms).sum(axis=1))
        if falls.all():
            break
        low, high = np.where(value < 0, offset, low), np.where(value < 0, high, offset)
        left_slope = (slopes * before).sum(axis=1)
        right_slope = slopes.sum(axis=1) - left_slope
        a, b = gaps[rows, rows], gaps[rows, following]
        with np.errstate(all="ignore"):
            c = value - a * left_slope - b * right_slope
            p, q = (a + b) * value - a * b * (left_slope + right_slope), a * b * value
            root = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
            step = np.where(p <= 0, (p - root) / (2 * c), 2 * q / (p + root))
            step = np.where(last, a + a * a * left_slope / (value - a * left_slope), step)
        moved = offset + step
        inside = (moved > low) & (moved < high)
        moved = np.where(inside, moved, (low + high) / 2)
        stuck = (moved == offset) | (moved <= low) | (moved >= high)
        offset = np.where(falls | stuck, offset, moved)
        if (falls | stuck).all():
            break
    return poles[near] + offset, deltas - offset[:, None]


def rank_one_update(values: np.ndarray, vectors: np.ndarray, weight: float, direction: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors after adding ``weight * direction direction'``."""
    z = vectors.T @ direction
    size = float(z @ z)
    weight *= size
    if not weight > 0:
        return values, vectors
    z /= np.sqrt(size)
    tiny = 8 * EPS * max(values[-1], weight)
    vectors = vectors.copy()
    close = np.flatnonzero(np.diff(values) > tiny) + 1
    for a, b in zip(np.append(0, close), np.append(close, len(values))):
        part = z[a:b].copy()
        if b - a > 1 and part[:-1].any():  # turn equal eigenvalues' vectors so that only the last one meets z
            norm = np.copysign(np.linalg.norm(part), part[-1])
            part[-1] += norm
            part /= np.linalg.norm(part)
            vectors[:, a:b] -= np.outer(vectors[:, a:b] @ part, 2 * part)
            z[a:b], z[b - 1] = 0.0, -norm
    active = np.flatnonzero(weight * np.abs(z) > tiny)
    if not len(active):
        return values, vectors
    poles, part, n = values[active], z[active], len(active)
    roots, gaps = secular_roots(poles, part**2, weight)
    # the direction for which these roots are exact; it makes the new vectors orthogonal to the last bit
    apart = poles[:, None] - poles
    pairs = np.where(np.tri(n, dtype=bool), np.vstack([apart[1:], np.ones((1, n))]), apart)
    exact = np.copysign(np.sqrt(np.prod(-gaps / pairs, axis=0)), part)
    turn = (exact / gaps).T
    turn /= np.linalg.norm(turn, axis=0)
    values = values.copy()
    values[active], vectors[:, active] = roots, vectors[:, active] @ turn
    order = values.argsort(kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Row count, exact sums, and eigenvalues and eigenvectors of the scatter around the mean."""

    rows: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, dtype=np.int64), np.zeros(size), np.eye(size))

    def add(self, row: np.ndarray) -> None:
        """Take in one vector of whole numbers."""
        if self.rows:
            gap = row - self.sums / self.rows
            self.values, self.vectors = rank_one_update(self.values, self.vectors, self.rows / (self.rows + 1), gap)
        self.rows, self.sums = self.rows + 1, self.sums + row

    def merge(self, other: Spectrum) -> None:
        """Take in the vectors of another spectrum, one of its directions after the other."""
        if self.rows and other.rows:
            gap = other.sums / other.rows - self.sums / self.rows
            weight = self.rows * other.rows / (self.rows + other.rows)
            self.values, self.vectors = rank_one_update(self.values, self.vectors, weight, gap)
        for value, vector in zip(other.values, other.vectors.T):
            self.values, self.vectors = rank_one_update(self.values, self.vectors, value, vector)
        self.rows, self.sums = self.rows + other.rows, self.sums + other.sums

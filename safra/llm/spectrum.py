"""The eigendecomposition of a scatter matrix, kept up to date while vectors come in."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EPS = np.finfo(float).eps
#: Halvings that bring a root within rounding of its place between two eigenvalues.
HALVINGS = 60


def _deflated(values: np.ndarray, vectors: np.ndarray, z: np.ndarray, tolerance: float) -> np.ndarray:
    """Turn the vectors of equal values so that only the last of them sees the update; return the new z.

    `vectors` is changed in place.
    """
    z = z.copy()
    edges = np.flatnonzero(np.diff(values) > tolerance) + 1
    for start, end in zip([0, *edges], [*edges, len(values)]):
        if end - start > 1:
            size = np.linalg.norm(z[start:end])
            mirror = z[start:end].copy()
            mirror[-1] += np.copysign(size, mirror[-1])
            if square := mirror @ mirror:
                vectors[:, start:end] -= np.outer(vectors[:, start:end] @ mirror, 2 / square * mirror)
                z[end - 1] = -np.copysign(size, z[end - 1])
                z[start:end - 1] = 0
    return z


def _roots(values: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Differences root - value (one row for each value) of the secular equation's roots.

    1 + sum(squares / (values - root)) = 0 has one root behind each value. It is sought as
    a distance from the nearer of the two values around it, which keeps small distances exact.
    """
    gap = np.diff(values, append=values[-1] + squares.sum())
    middle = values + gap / 2
    left = 1 + (squares[:, None] / (values[:, None] - middle)).sum(0) >= 0
    left[-1] = True
    origin = np.where(left, values, np.append(values[1:], 0))
    away = values[:, None] - origin
    near, far = np.zeros(len(values)), np.where(left, gap / 2, -gap / 2)
    far[-1] = gap[-1]
    for _ in range(HALVINGS):
        at = (near + far) / 2
        above = 1 + (squares[:, None] / (away - at)).sum(0) >= 0
        towards = above == left  # the root lies between the origin and here
        far, near = np.where(towards, at, far), np.where(towards, near, at)
    return far - away


def rank_one_update(values: np.ndarray, vectors: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, ascending, and vectors (columns) of vectors @ diag(values) @ vectors.T + outer(v, v)."""
    z = v @ vectors
    size = np.linalg.norm(z)
    tolerance = 8 * EPS * max(values[-1], size * size)
    vectors = vectors.copy()
    z = _deflated(values, vectors, z, tolerance)
    moves = np.flatnonzero(np.abs(z) * size > tolerance)
    if not len(moves):
        return values, vectors
    old, z = values[moves], z[moves]
    apart = _roots(old, z * z)
    # The update whose exact roots these are: its vectors are orthogonal however close the values lie.
    ratio = old - old[:, None]
    np.fill_diagonal(ratio, 1)
    exact = np.copysign(np.sqrt(np.prod(apart / ratio, axis=1)), z)
    turned = -exact[:, None] / apart
    turned /= np.linalg.norm(turned, axis=0)
    new = values.copy()
    new[moves] = old + np.diagonal(apart)
    vectors[:, moves] = vectors[:, moves] @ turned
    order = np.argsort(new, kind="stable")
    return new[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number, mean, and eigendecomposition of the centred scatter matrix of the vectors seen."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, n: int, mean: np.ndarray, rows: np.ndarray) -> None:
        """Take in `n` vectors with this mean whose centred scatter matrix is rows.T @ rows."""
        shift = mean - self.mean
        updates = [*rows, np.sqrt(self.n * n / (self.n + n)) * shift]
        for v in updates:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, v)
        self.n += n
        self.mean = self.mean + shift * (n / self.n)

    def add_vectors(self, block: np.ndarray) -> None:
        """Take in the rows of `block`, turned first into as many as there are dimensions, with the same scatter."""
        mean = block.mean(0)
        centred = block - mean
        self.add(len(block), mean, np.linalg.qr(centred, "r") if len(block) > len(mean) else centred)

    def add_spectrum(self, other: Spectrum) -> None:
        kept = other.values > 0
        self.add(other.n, other.mean, (other.vectors[:, kept] * np.sqrt(other.values[kept])).T)

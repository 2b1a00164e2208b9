"""Main directions of a distributed sparse matrix, and non-negative start factors from them.

The largest singular values and their vectors come from a block Krylov space (Musco and
Musco, 2015): each pass over the matrix X sends a few columns to every block and sums
X^T X times those columns, so that only (terms x columns) numbers reach the driver.

The start factors are those of Boutsidis and Gallopoulos (2008): of each pair of singular
vectors, the positive or the negative parts, whichever weigh more.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
from pyspark import RDD, cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Columns beyond those asked for; they let the last ones settle sooner.
SPARE_COLUMNS = 10
MAX_PASSES = 60
#: Singular values below this share of the largest are rounding errors.
NO_DIRECTION = 1e-7


def times(block, columns: np.ndarray) -> np.ndarray:
    """A CSR block (row ends, column numbers, values) times a dense matrix."""
    indptr, indices, data = block
    rows = np.repeat(np.arange(len(indptr) - 1), np.diff(indptr))
    return np.stack([np.bincount(rows, weights=data * column[indices], minlength=len(indptr) - 1) for column in columns.T], axis=1)


def _gram_times(block, columns: np.ndarray) -> np.ndarray:
    """X^T X times a dense matrix, for the rows of one block."""
    indptr, indices, data = block
    rows = np.repeat(np.arange(len(indptr) - 1), np.diff(indptr))
    return np.stack([np.bincount(indices, weights=data * column[rows], minlength=len(columns)) for column in times(block, columns).T], axis=1)


def top_directions(blocks: RDD, n_features: int, k: int, seed: int = 42, tol: float = 1e-6) -> tuple[np.ndarray, np.ndarray]:
    """The k largest singular values, in descending order, and their unit vectors over the
    columns of the matrix (as columns); fewer than k if its rank is lower.

    ``tol`` bounds what is left of X^T X v - s^2 v, as a share of s^2.
    """
    sc = blocks.context
    draws = np.random.RandomState(seed).standard_normal((n_features, min(k + SPARE_COLUMNS, n_features)))
    new = np.linalg.qr(draws)[0]
    basis = images = np.empty((n_features, 0))
    for _ in range(MAX_PASSES):
        sent = sc.broadcast(new)
        image = blocks.map(lambda block: _gram_times(block, sent.value)).treeAggregate(np.zeros(new.shape), np.add, np.add, depth=2)
        sent.destroy()
        basis, images = np.hstack((basis, new)), np.hstack((images, image))
        small = basis.T @ images
        squares, turn = np.linalg.eigh((small + small.T) / 2)
        squares, turn = np.maximum(squares[::-1][:k], 0.0), turn[:, ::-1][:, :k]
        real = np.sqrt(squares) > NO_DIRECTION * np.sqrt(squares[0])
        vectors = basis @ turn
        left = np.linalg.norm(images @ turn - vectors * squares, axis=0)
        if (left[real] <= tol * squares[real]).all() and (real.all() or basis.shape[1] == n_features):
            break
        # Go on with the part of the image that the basis doesn't hold yet.
        for _ in range(2):
            image = image - basis @ (basis.T @ image)
        new, size, _ = np.linalg.svd(image, full_matrices=False)
        new = new[:, size > 1e-12 * squares[0]][:, :n_features - basis.shape[1]]
        if not new.shape[1]:
            break
    return np.sqrt(squares[real]), vectors[:, real]


@dataclass
class StartFactors:
    """Where a factorisation X ~ W H starts from."""

    singular_values: np.ndarray
    components: np.ndarray       # H, k x V
    row_map: np.ndarray          # V x k: X times it gives W, where that is above 0
    mean: float                  # of all cells of X, in place of zeros

    def rows(self, block) -> np.ndarray:
        """The rows of W for one block of X."""
        w = times(block, self.row_map)
        w[:, 0] = np.abs(w[:, 0])
        return np.where(w > 0, w, self.mean)


def _sums(block, vectors: np.ndarray) -> np.ndarray:
    """Squared lengths of the positive and the negative parts of X v, and the sum of X."""
    along = times(block, vectors)
    return np.stack(((np.maximum(along, 0) ** 2).sum(axis=0), (np.minimum(along, 0) ** 2).sum(axis=0), np.full(along.shape[1], block[2].sum())))


def start_factors(blocks: RDD, n_rows: int, n_features: int, k: int, seed: int = 42, tol: float = 1e-6) -> StartFactors:
    """Start factors for k themes of a matrix without negative values that isn't all 0."""
    s, v = top_directions(blocks, n_features, k, seed, tol)
    up, down, total = blocks.map(lambda block: _sums(block, v)).treeAggregate(np.zeros((3, len(s))), np.add, np.add, depth=2)
    above, below = np.sqrt(up) / s, np.sqrt(down) / s
    v_above, v_below = np.linalg.norm(np.maximum(v, 0), axis=0), np.linalg.norm(np.minimum(v, 0), axis=0)
    side = np.where(above * v_above >= below * v_below, 1.0, -1.0)
    u_length, v_length = np.where(side > 0, above, below), np.where(side > 0, v_above, v_below)
    parts = np.maximum(v * side, 0)
    # The first pair has one sign throughout, but for rounding.
    parts[:, 0], u_length[0], v_length[0] = np.abs(v[:, 0]), 1.0, 1.0
    size = np.sqrt(s * u_length * v_length)
    mean = float(total[0]) / (n_rows * n_features)
    components = (parts * size / v_length).T
    return StartFactors(s, np.where(components > 0, components, mean), v * side * size / (u_length * s), mean)

"""Distributed non-negative matrix factorisation, X ~ W H (Frobenius loss).

Alternating non-negative least squares with HALS inner solvers
(Cichocki & Phan, 2009; distributed form after Liu et al., 2010):

* X (documents x terms, sparse) is cached on the executors as CSR blocks.
* Each pass broadcasts H (k x V, at most 12 x 5,000), solves every block's
  rows of W against it with numpy, and tree-reduces only W^T X (k x V),
  W^T W (k x k) and the loss terms to the driver.
* The driver updates H from those sums. W is never stored between passes,
  so there is no per-document state and no growing lineage; a lost executor
  recomputes its cached blocks from the (checkpointed) input.

Stops when the relative loss decrease falls below ``tol`` or after
``max_iter`` passes. W and H start from the main directions of X, or at random.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reviewscope.operators.directions import StartFactors, start_factors

# Tasks run this module's functions; ship their code with the task so executors
# need only numpy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 4096
_BLOCK_TYPES = (np.int64, np.int64, np.float64)
INNER_SWEEPS = 20
#: The start needs no exact directions.
START_TOL = 0.01


@dataclass
class NMFModel:
    components: np.ndarray       # H, k x V
    n_iter: int
    loss: float                  # ||X - W H||_F^2 at the last pass


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack (index, weight) lists into CSR blocks: row ends, column numbers and values as bytes."""
    for batch in batches:
        for first in range(0, len(batch), BLOCK_ROWS):
            idx, weights = batch.slice(first, BLOCK_ROWS).columns
            lengths = pc.fill_null(pc.list_value_length(idx), 0).to_numpy(zero_copy_only=False)
            parts = (np.concatenate(([0], np.cumsum(lengths))), idx.flatten().to_numpy(zero_copy_only=False), weights.flatten().to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.astype(kind).tobytes()], pa.binary()) for part, kind in zip(parts, _BLOCK_TYPES, strict=True)], ["ends", "indices", "data"])


def _unpacked(row) -> tuple[np.ndarray, ...]:
    return tuple(np.frombuffer(part, kind) for part, kind in zip(row, _BLOCK_TYPES, strict=True))


def solve_w(indptr, indices, data, H, gram, start=None):
    """Rows of W >= 0 minimising ||X_b - W H||^2 for one CSR block (HALS sweeps), from ``start`` if given."""
    b, k = len(indptr) - 1, H.shape[0]
    rows = np.repeat(np.arange(b), np.diff(indptr))
    xht = np.empty((b, k))
    for j in range(k):
        xht[:, j] = np.bincount(rows, weights=data * H[j, indices], minlength=b)
    diag = np.maximum(np.diag(gram), 1e-12)
    w = np.maximum(xht / diag, 0.0) if start is None else start
    for _ in range(INNER_SWEEPS):
        for j in range(k):
            w[:, j] = np.maximum(0.0, w[:, j] + (xht[:, j] - w @ gram[:, j]) / diag[j])
    return w, xht, rows


def _pass_stats(block, H, gram, n_features, start=None):
    indptr, indices, data = block
    w, xht, rows = solve_w(indptr, indices, data, H, gram, start.rows(block) if start else None)
    k = H.shape[0]
    wtx = np.empty((k, n_features))
    for j in range(k):
        wtx[j] = np.bincount(indices, weights=data * w[rows, j], minlength=n_features)
    wtw = w.T @ w
    loss = float(data @ data - 2.0 * np.sum(w * xht) + np.sum(wtw * gram))
    return wtx, wtw, loss


def _add(a, b):
    return a[0] + b[0], a[1] + b[1], a[2] + b[2]


def _update_h(H, wtw, wtx, sweeps=INNER_SWEEPS):
    H = H.copy()
    for _ in range(sweeps):
        for j in range(H.shape[0]):
            if wtw[j, j] <= 1e-12:
                continue
            H[j] = np.maximum(1e-16, H[j] + (wtx[j] - wtw[j] @ H) / wtw[j, j])
    return H


def _packed(docs: DataFrame, idx_col: str, weight_col: str):
    return (docs.select(idx_col, weight_col).mapInArrow(_blocks, "ends binary, indices binary, data binary").rdd
            .map(_unpacked).persist(StorageLevel.MEMORY_AND_DISK))


def start_of(docs: DataFrame, idx_col: str, weight_col: str, n_features: int, k: int, n_rows: int, seed: int = 42) -> StartFactors:
    """The start factors of ``docs`` from exact directions; ``n_rows`` also counts rows without a weight."""
    blocks = _packed(docs, idx_col, weight_col)
    try:
        return start_factors(blocks, n_rows, n_features, k, seed)
    finally:
        blocks.unpersist()


def fit(docs: DataFrame, idx_col: str, weight_col: str, n_features: int, k: int,
        seed: int = 42, max_iter: int = 400, tol: float = 1e-4, random_start: bool = False) -> NMFModel:
    """Factorise the sparse rows of ``docs`` (index and weight arrays) into k themes.

    From the main directions, there are at most as many themes as the rank of the rows.
    """
    spark = docs.sparkSession
    sc = spark.sparkContext
    blocks = _packed(docs, idx_col, weight_col)
    try:
        total, n_rows = blocks.map(lambda b: (float(b[2].sum()), len(b[0]) - 1)).fold(
            (0.0, 0), lambda a, c: (a[0] + c[0], a[1] + c[1]))
        start = None
        if random_start or total == 0:
            rng = np.random.RandomState(seed)
            mean = total / max(n_rows * n_features, 1)
            H = np.sqrt(max(mean, 1e-12) / k) * np.abs(rng.standard_normal((k, n_features)))
        else:
            start = start_factors(blocks, n_rows, n_features, k, seed, START_TOL)
            H = start.components
            k = len(H)
        prev, loss, it = None, float("nan"), 0
        for it in range(1, max_iter + 1):
            gram = H @ H.T
            bc = sc.broadcast((H, gram, start if it == 1 else None))
            zero = (np.zeros((k, n_features)), np.zeros((k, k)), 0.0)
            wtx, wtw, loss = blocks.map(
                lambda b: _pass_stats(b, bc.value[0], bc.value[1], n_features, bc.value[2])).treeAggregate(
                zero, _add, _add, depth=2)
            bc.destroy()
            H = _update_h(H, wtw, wtx)
            if prev is not None and prev > 0 and (prev - loss) / prev < tol:
                break
            prev = loss
        return NMFModel(H, it, float(loss))
    finally:
        blocks.unpersist()


ASSIGN_FIELDS = [T.StructField("topic_id", T.IntegerType()), T.StructField("topic_strength", T.DoubleType())]


def assign(docs: DataFrame, idx_col: str, weight_col: str, model: NMFModel) -> DataFrame:
    """Add topic_id (argmax of the row of W) and topic_strength (its value).

    Rows without any vocabulary term get a null topic and strength 0.
    Runs as Arrow batches (``mapInPandas``) with H broadcast.
    """
    H = model.components
    bc = docs.sparkSession.sparkContext.broadcast((H, H @ H.T))
    schema = T.StructType(docs.schema.fields + ASSIGN_FIELDS)

    def run(batches):
        h, gram = bc.value
        for pdf in batches:
            idx = [np.asarray(v if v is not None else [], dtype=np.int64) for v in pdf[idx_col]]
            wts = [np.asarray(v if v is not None else [], dtype=np.float64) for v in pdf[weight_col]]
            lengths = np.fromiter((len(i) for i in idx), dtype=np.int64, count=len(idx))
            indptr = np.concatenate([[0], np.cumsum(lengths)])
            indices = np.concatenate(idx) if idx else np.zeros(0, np.int64)
            data = np.concatenate(wts) if wts else np.zeros(0)
            w, _, _ = solve_w(indptr, indices.astype(np.int64), data, h, gram)
            best = w.argmax(axis=1) if len(w) else np.zeros(0, np.int64)
            strength = w.max(axis=1) if len(w) else np.zeros(0)
            out = pdf.copy()
            out["topic_id"] = pd.Series(best, index=out.index, dtype="Int32").where(strength > 0)
            out["topic_strength"] = strength.astype("float64")
            yield out

    return docs.mapInPandas(run, schema)

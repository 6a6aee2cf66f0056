"""Whitening of embeddings: uncorrelated components of unit variance, largest variance first.

The distinct centred vectors X are factored as Q R by repeated Cholesky steps,
the first one shifted so that it can't fail. Each pass over the data only sums
the Gram matrix of X after triangular solves with the factors found so far;
Q is never stored. The singular values and right singular vectors of R are
those of X, found without squaring its condition number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.llm.storage import extended, stored
from itemflow.llm.vectors import as_matrix

# Embeddings are cut to multiples of one part in this many, so that their sums are exact.
STEPS = 256

# Passes over the data that factor it: the shifted one and two that make it exact.
PASSES = 3
ORTHOGONAL = 1e-8

ROWS = 4096
EPS = np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """The mean and the leading components of ``n`` distinct vectors."""

    n: int
    sums: list[int]
    # One column for each component; dividing by the deviation makes its variance 1.
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    # Largest difference between the covariance of the whitened vectors and the identity.
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Vectors less the mean, whose whole part is taken off before any rounding."""
        whole = np.array([s // self.n for s in self.sums])
        rest = np.array([s % self.n / self.n for s in self.sums])
        return (x - whole) - rest

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """The components of each vector; those without variance are undefined."""
        scale = np.where(self.variances > 0, np.sqrt(self.variances), np.nan)
        return self.centred(x) @ self.components / scale

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sums of the squares of ``n * x - sums``, exact; None beyond 64 bits."""
        most = self.n * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums))
        exact = x.astype(np.int64 if most**2 * len(self.sums) < 2**63 else object)
        found = ((exact * self.n - np.array(self.sums, exact.dtype)) ** 2).sum(axis=1).tolist()
        return [value if value < 2**63 else None for value in found]


def whole_steps(vector: str, steps: int = STEPS) -> Column:
    """The entries of an embedding as whole numbers of steps, rounded down."""
    return F.transform(vector, lambda c: F.floor(steps * c.cast("double")))


def solve_right(x: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """The matrix that gives ``x`` when multiplied by an upper triangular one."""
    found = np.empty_like(x, order="F")
    for j in range(len(upper)):
        found[:, j] = (x[:, j] - found[:, :j] @ upper[:j, j]) / upper[j, j]
    return found


def _summed(points: DataFrame, count: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[tuple[int, int], int | float]:
    """Sum what ``count`` makes of the vectors ``x``, one total for each length of vector and place."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths = batch.column("x").value_lengths().to_numpy()
            for size in np.unique(lengths):
                x = as_matrix(batch.column("x").filter(pa.array(lengths == size)))
                for row in range(0, len(x), ROWS):
                    totals[size] = totals.get(size, 0) + count(x[row : row + ROWS])
        for size, total in totals.items():
            sizes = np.full(len(total), size, np.int32)
            yield pa.record_batch([sizes, np.arange(len(total), dtype=np.int32), total], ["size", "at", "value"])

    # Whole numbers add up exactly, beyond 64 bits too.
    value = F.col("value").cast("decimal(20,0)") if kind == "long" else F.col("value")
    totals = points.mapInArrow(add, f"size int, at int, value {kind}").groupBy("size", "at").agg(F.sum(value).alias("value"))
    # All at once: an iterator over the rows would run one job for each partition, one after another.
    sizes, places, values = (column.to_pylist() for column in totals.toArrow().columns)
    return dict(zip(zip(sizes, places), values))


def _moments(x: np.ndarray) -> np.ndarray:
    return np.concatenate((x >> 32, x & 0xFFFFFFFF, np.ones((len(x), 1), np.int64)), axis=1).sum(axis=0)


def _gram(points: DataFrame, size: int, form: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The products of all pairs of columns of ``form(x)``, summed over the vectors of one length."""
    upper = np.triu_indices(width)

    def products(x: np.ndarray) -> np.ndarray:
        q = form(x)
        return (q.T @ q)[upper]

    sums = _summed(points.where(F.size("x") == size), products, "double")
    gram = np.zeros((width, width))
    gram[upper] = [sums[size, k] for k in range(len(upper[0]))]
    return np.triu(gram) + np.triu(gram, 1).T


def _cholesky(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper factor of a Gram matrix, shifted by more where rounding left it without one."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(100 * shift, len(gram) ** 2 * EPS * np.trace(gram))


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Find the leading components of the distinct vectors ``x``, arrays of whole numbers.

    Each distinct vector counts once. Null vectors, and those of another
    length than most, take no part. Returns None when none is left. The driver
    holds a few square matrices of a vector's length.
    """
    points = stored(vectors.where(F.size("x") > 0).select("x").distinct(), "whitening")
    sums = _summed(points, _moments, "long")
    if not sums:
        return None
    counts = {size: int(value) for (size, at), value in sums.items() if at == 2 * size}
    size = max(counts, key=lambda s: (counts[s], s))
    n = counts[size]
    totals = [(int(sums[size, i]) << 32) + int(sums[size, size + i]) for i in range(size)]
    model = Whitening(n, totals, np.zeros((size, 0)), np.zeros(0), 0.0)

    factors: list[np.ndarray] = []

    def orthogonalised(x: np.ndarray) -> np.ndarray:
        q = model.centred(x)
        for upper in factors:
            q = solve_right(q, upper)
        return q

    product, total = np.eye(size), 0.0
    for step in range(PASSES):
        gram = _gram(points, size, orthogonalised, size)
        if step == 0:
            total = float(np.trace(gram))
            if total == 0:
                break
        factors.append(_cholesky(gram, 0.0 if step else 11 * (n * size + size * (size + 1)) * EPS / 2 * total))
        product = factors[-1] @ product
        if np.abs(gram - np.eye(size)).max() < ORTHOGONAL:
            break
    _, lengths, rows = np.linalg.svd(product)
    lengths = np.where(lengths > size * EPS * lengths[0], lengths, 0.0) if total else np.zeros(size)
    # Either sign would do; the largest entry is made positive.
    found = rows[:components].T
    found = found * np.where(found[np.abs(found).argmax(axis=0), np.arange(found.shape[1])] < 0, -1.0, 1.0)
    model = Whitening(n, totals, found, lengths[:components] ** 2 / n, total / n)

    varied = int((model.variances > 0).sum())
    if not varied:
        return model
    covariance = _gram(points, size, lambda x: model.whitened(x)[:, :varied], varied) / n
    error = float(np.abs(covariance - np.eye(varied)).max())
    return Whitening(n, totals, found, model.variances, model.total_variance, error)


def whiten(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """Add the leading components of each vector ``x``, and its exact distance from the mean.

    ``whitened`` lists the components; one without variance is null.
    ``deviation`` is the sum of the squares of ``n * x - sums``, null beyond
    64 bits. Rows whose vector is null or of another length than the model's
    are left out, and all are without a model. Columns of these names that the
    input already has are replaced.
    """
    inputs = vectors.drop("whitened", "deviation")
    names = inputs.columns
    kept = inputs.where(F.size("x") == len(model.sums)) if model else inputs.where(F.lit(False))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, ROWS):
                part = batch.slice(row, ROWS)
                x = as_matrix(part.column("x"))
                values = model.whitened(x)
                flat = pa.array(values.ravel(), from_pandas=True)
                lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * values.shape[1], flat)
                columns = [*part.columns, lists, pa.array(model.deviations(x), pa.int64())]
                yield pa.record_batch(columns, [*names, "whitened", "deviation"])

    return kept.mapInArrow(project, extended(inputs, "whitened array<double>, deviation long"))

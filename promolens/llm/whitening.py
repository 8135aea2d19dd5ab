"""Whiten embeddings: uncorrelated components of unit variance, by Golub-Kahan-Lanczos bidiagonalisation.

With ``C`` the centred vectors as rows, the method alternates products ``C v``
and ``C' u``, keeps both sides orthogonal to all earlier ones, and so reduces
``C`` to a small bidiagonal matrix whose singular vectors give the components
and whose singular values give their deviations.

Several vectors advance at once, so that ``STEPS`` steps span all dimensions.
Left vectors have one entry per row of the data; they are kept as ``u = C w``, so
both products of a step and all reorthogonalisation need one read, which returns
a few numbers per dimension.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 8
#: Vectors are held in units of 1 / UNITS, so sums are exact whatever the order of the rows.
UNITS = 64
#: Entries beyond it count as it.
LARGEST = 2.0 ** 40
#: Variances below this share of the largest are rounding errors.
NOTHING = 1e-11


@dataclass(frozen=True)
class Whitening:
    """``vectors`` holds one component per column; ``variances``, ``sums`` and ``total`` (variance) are in squared units, units and squared units."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    variances: np.ndarray
    total: float


def _units(column: pa.Array, size: int) -> np.ndarray:
    """A column of vectors as whole units, one per row; missing entries at the end are zero."""
    flat = np.floor(np.clip(column.flatten().to_numpy(zero_copy_only=False), -LARGEST, LARGEST) * UNITS).astype(np.int64)
    sizes = np.diff(column.offsets.to_numpy())
    if (sizes == size).all():
        return flat.reshape(len(column), size)
    rows = np.zeros((len(column), size), np.int64)
    rows[np.arange(size) < sizes[:, None]] = flat
    return rows


def _apart(units: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n`` times the distance from the mean, exact: as Python integers where 64 bits are too few."""
    fits = float(np.abs(units).max(initial=0)) * n + float(max(map(abs, sums.tolist()), default=0)) < 2 ** 62
    return units * n - sums.astype(np.int64) if fits else units.astype(object) * n - sums


def _centred(column: pa.Array, n: int, sums: np.ndarray) -> np.ndarray:
    return (_apart(_units(column, len(sums)), n, sums) / n).astype(np.float64)


def _summed(vectors: DataFrame, size: int, kind: str, rows: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """Sum over all batches of vectors of the ``size`` numbers that ``rows`` makes of one."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = rows(batch.column(0))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(total)], ["place", "value"])

    parts = vectors.select("vector").mapInArrow(task, f"place int, value {kind}")
    exact = F.col("value").cast("decimal(20,0)") if kind == "long" else F.col("value")
    found = parts.groupBy("place").agg(F.sum(exact).alias("value")).collect()
    total = np.zeros(size, object if kind == "long" else np.float64)
    for place, value in found:
        total[place] = int(value) if kind == "long" else value
    return total


def _orthonormal(some: np.ndarray, basis: np.ndarray, width: int, rng: np.random.Generator) -> np.ndarray:
    """Up to ``width`` unit vectors that span ``some`` outside ``basis``; where ``some`` has less to offer, random ones fill up."""
    found = basis
    width = min(width, len(basis) - basis.shape[1])
    left, sizes, _ = np.linalg.svd(some, full_matrices=False)
    new = [*left[:, sizes > 1e-10 * max(sizes.max(initial=0), 1e-300)].T]
    while found.shape[1] < basis.shape[1] + width:
        v = new.pop(0) if new else rng.normal(size=len(basis))
        size = np.linalg.norm(v)
        for _ in range(3):
            v = v - found @ (found.T @ v)
        if np.linalg.norm(v) > 1e-8 * size:
            found = np.column_stack([found, v / np.linalg.norm(v)])
    return found[:, basis.shape[1]:]


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], size: int, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Singular values of ``C``, the largest first, and their right vectors (columns).

    ``product(v)`` returns ``C' (C v)``. All ``size`` dimensions are spanned, so
    no vector of a repeated singular value is missed.
    """
    width = -(-size // steps)
    rng = np.random.default_rng(7)
    right = np.zeros((size, 0))
    weights, back = np.zeros((size, 0)), np.zeros((size, 0))  # left vectors are C @ weights; back is C' times them
    small = np.zeros((0, 0))
    new = _orthonormal(rng.normal(size=(size, width)), right, width, rng)
    while right.shape[1] < size:
        square = product(new)
        along = weights.T @ square  # share of C v in earlier left vectors
        power, turn = np.linalg.eigh(new.T @ square - along.T @ along)
        fresh = power > NOTHING * 1e-3 * max(np.abs(np.diag(new.T @ square)).max(), 1e-300)
        scale, turn = np.sqrt(power[fresh]), turn[:, fresh]
        small = np.block([[small, along], [np.zeros((len(scale), small.shape[1])), scale[:, None] * turn.T]])
        rest = (square - back @ along) @ turn / scale
        weights = np.column_stack([weights, (new - weights @ along) @ turn / scale])
        back, right = np.column_stack([back, rest]), np.column_stack([right, new])
        new = _orthonormal(rest, right, width, rng)
    _, values, turned = np.linalg.svd(small)
    return np.append(values, np.zeros(size - len(values))), right @ turned.T


def _usable(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(fine)


def fit_whitening(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", most: int = 32, steps: int = STEPS) -> Whitening:
    """Fit to all vectors of a table, which is read three times and once per step.

    Nulls and vectors with entries that are null or not finite are left out;
    short vectors end in zeros. Store the table first if computing it is costly.
    """
    vectors = _usable(table, id_col, vector_col)
    n, size = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    sums = _summed(vectors, size, "long", lambda column: _units(column, size).sum(axis=0)) if size else np.zeros(0, object)

    def product(some: np.ndarray) -> np.ndarray:
        def rows(column: pa.Array) -> np.ndarray:
            centred = _centred(column, n, sums)
            return (centred.T @ (centred @ some)).ravel()
        return _summed(vectors, some.size, "double", rows).reshape(some.shape)

    if not size:
        return Whitening(n, sums, np.zeros((0, 0)), np.zeros(0), 0.0)
    total = float(_summed(vectors, 1, "double", lambda column: np.array([(_centred(column, n, sums) ** 2).sum()]))[0])
    values, components = bidiagonalise(product, size, steps)
    real = (values ** 2 > NOTHING * values.max() ** 2) & (np.arange(size) < most)
    return Whitening(n, sums, components[:, real], values[real] ** 2 / n, total / n)


def identity_error(table: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    scaled = model.vectors / np.sqrt(model.variances)
    k = scaled.shape[1]

    def rows(column: pa.Array) -> np.ndarray:
        white = _centred(column, model.n, model.sums) @ scaled
        return (white.T @ white).ravel()

    return float(np.abs(_summed(_usable(table, id_col, vector_col), k * k, "double", rows).reshape(k, k) / model.n - np.eye(k)).max()) if k else 0.0


def whiten(table: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id``, ``deviation`` and ``white`` (one number per component) of every vector that fitting would use.

    ``deviation`` is the exact sum over the dimensions of ``(n x - S) ** 2``, with
    ``x`` in units and ``S`` their sum; null beyond 38 digits. Rows with repeated
    or null ids are answered one by one.
    """
    scaled = model.vectors / np.sqrt(model.variances)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = _apart(_units(batch.column(1), len(model.sums)), model.n, model.sums)
            if apart.dtype == np.int64 and float(np.abs(apart).max(initial=0)) ** 2 * len(model.sums) < 2 ** 62:
                far = pa.array((apart * apart).sum(axis=1)).cast(pa.decimal128(38, 0))
            else:
                exact = (apart.astype(object) ** 2).sum(axis=1)
                far = pa.array([int(x) if x < 10 ** 38 else None for x in exact], pa.decimal128(38, 0))
            white = (apart / model.n).astype(np.float64) @ scaled
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]), pa.array(white.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), far, lists], ["id", "deviation", "white"])

    vectors = _usable(table, id_col, vector_col)
    return vectors.mapInArrow(task, f"id {vectors.schema['id'].dataType.simpleString()}, deviation decimal(38,0), white array<double>")

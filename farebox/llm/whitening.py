"""Whitening of embeddings: coordinates along their main components that vary alike and independently.

Each different vector counts once, so that copies do not bend the axes. Spark
sums the vectors and then the products of their centred entries; what comes back
has the size of the covariance matrix, whatever the number of rows. The matrix is
factored by Cholesky's method with pivoting, and one-sided Jacobi rotations make
the columns of that factor orthogonal. Their squared norms are then the
eigenvalues, and the columns, brought to unit length, the components. Working on
the factor keeps small eigenvalues accurate, as the matrix is never squared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.operators.materialize import materialize

_EPS = np.finfo(float).eps
_LONG = 2**63


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T`` equal to a positive semi-definite matrix and a column for each dimension of its range.

    The largest remaining diagonal entry is eliminated first. With its rows in that order ``L`` is triangular.
    """
    rest = np.array(matrix, dtype=float)
    least = len(rest) * _EPS * max(rest.diagonal(), default=0.0)
    columns = []
    while len(columns) < len(rest) and rest.diagonal().max() > least:
        pivot = int(np.argmax(rest.diagonal()))
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot], rest[:, pivot] = 0.0, 0.0
        columns.append(column)
    return np.array(columns).T.reshape(len(rest), len(columns))


def orthogonal_columns(factor: np.ndarray, max_sweeps: int = 60) -> np.ndarray:
    """``factor`` with its columns rotated in pairs until all are orthogonal, which leaves ``factor @ factor.T`` as it is."""
    turned = factor.copy()
    width = turned.shape[1]
    ring = np.arange(width + width % 2)  # an odd column pairs with one that does not exist
    half = len(ring) // 2
    for _ in range(max_sweeps):
        rotated = False
        for _ in range(len(ring) - 1):
            a, b = ring[:half], ring[:half - 1 : -1]
            real = (a < width) & (b < width)
            a, b = a[real], b[real]
            p, q = turned[:, a], turned[:, b]
            pp, qq, pq = (p * p).sum(axis=0), (q * q).sum(axis=0), (p * q).sum(axis=0)
            slanted = np.abs(pq) > 4 * _EPS * np.sqrt(pp * qq)
            rotated |= bool((np.abs(pq) > len(factor) * _EPS * np.sqrt(pp * qq)).any())
            ratio = (qq - pp) / (2 * np.where(slanted, pq, 1.0))
            tangent = np.where(slanted, np.where(ratio < 0, -1.0, 1.0) / (np.abs(ratio) + np.hypot(1.0, ratio)), 0.0)
            cosine = 1 / np.hypot(1.0, tangent)
            turned[:, a], turned[:, b] = cosine * (p - tangent * q), cosine * (q + tangent * p)
            ring = np.concatenate([ring[:1], ring[-1:], ring[1:-1]])
        if not rotated:
            break
    return turned


def components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order, without those that are zero, and unit eigenvectors as columns."""
    turned = orthogonal_columns(pivoted_cholesky(covariance))
    values = (turned * turned).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    vectors = turned[:, order] / np.sqrt(values[order])
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))])
    return values[order], vectors * signs


def whole_steps(vector: Column, steps: int) -> Column:
    """Each entry in whole steps of ``1 / steps``, rounded down. Null where the vector or an entry is null or not finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * steps)))


def _rows(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _total(vectors: DataFrame) -> tuple[int, list[int]]:
    """How many vectors there are and their exact sum."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for batch in batches:
            if batch.num_rows:
                x = _rows(batch, "x")
                # Upper and lower halves of the numbers are summed apart, so that no sum overflows.
                total = total + ((x >> 32).sum(axis=0).astype(object) << 32) + (x & 0xFFFFFFFF).sum(axis=0).astype(object)
                n += len(x)
        if n:
            values = pa.array([Decimal(int(v)) for v in [n, *total]], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int32()), values], ["at", "total"])

    found = vectors.mapInArrow(sums, "at int, total decimal(38,0)").groupBy("at").agg(F.sum("total").alias("total"))
    totals = [int(row.total) for row in found.orderBy("at").collect()]  # one row for each dimension
    return (totals[0], totals[1:]) if totals else (0, [])


def _products(vectors: DataFrame, view: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The summed products of each two entries of ``view(x)`` over all vectors ``x``."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                y = view(_rows(batch, "x"))
                total = y.T @ y if total is None else total + y.T @ y
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["at", "row"])

    def added(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"at": parts["at"][:1], "row": [np.sum(np.stack(parts["row"]), axis=0)]})

    # A group holds one row of the matrix from each task.
    rows = vectors.mapInArrow(products, "at int, row array<double>").groupBy("at").applyInPandas(added, "at int, row array<double>")
    return np.array([row.row for row in rows.orderBy("at").collect()])


@dataclass
class Whitening:
    """What ``fit_whitening`` learnt from ``n`` different vectors."""

    n: int
    total: list[int]
    values: np.ndarray  # eigenvalues, falling
    vectors: np.ndarray  # components as columns
    trace: float
    identity_error: float = 0.0

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.total])

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) @ self.vectors / np.sqrt(self.values)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """The exact squared distance of ``n * x`` from the sum of all vectors; null where it exceeds a long."""
        most = self.n * max(abs(int(x.min())), abs(int(x.max()))) + max(map(abs, self.total))
        if x.shape[1] * most**2 < _LONG:
            return ((self.n * x - np.array(self.total)) ** 2).sum(axis=1).tolist()
        exact = (sum((self.n * v - s) ** 2 for v, s in zip(row, self.total)) for row in x.tolist())
        return [v if v < _LONG else None for v in exact]


def fit_whitening(vectors: DataFrame, count: int) -> Whitening | None:
    """The first ``count`` components of the different vectors in column ``x``, all of one length; None if there are none.

    ``identity_error`` is how far the covariance of the whitened vectors is from the identity matrix.
    """
    n, total = _total(vectors)
    if not total:
        return None
    mean = np.array([s / n for s in total])
    covariance = _products(vectors, lambda x: x - mean) / n
    values, axes = components(covariance)
    fitted = Whitening(n, total, values[:count], axes[:, :count], float(covariance.trace()))
    if len(fitted.values):
        found = _products(vectors, fitted.whitened) / n
        fitted.identity_error = float(np.abs(found - np.eye(len(found))).max())
    return fitted


def whiten(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", count: int = 4, steps: int = 256
) -> DataFrame:
    """Each vector's whitened coordinates along the first ``count`` components.

    Entries count in whole steps of ``1 / steps``. Vectors that are null, have null
    or non-finite entries or another length than most are left out; repeated ids
    and rows are all returned. Returns a row for each vector and component with

    * ``id_col, component``: components are numbered from 1 by falling variance.
      There are fewer than ``count`` where the vectors span fewer dimensions, and
      none where all are equal;
    * ``n``: the number of different vectors that were learnt from;
    * ``deviation``: the squared distance of the vector from their mean, times
      ``n * n``, exactly; null where this exceeds a long;
    * ``whitened``: the coordinate, ``explained``: the component's share of the variance;
    * ``identity_error``: see ``fit_whitening``.

    The covariance matrix is held in memory, which suits up to some thousand dimensions.
    """
    rows = vectors.select(F.col(id_col).alias("id"), whole_steps(F.col(vector_col), steps).alias("x")).where("x IS NOT NULL")
    different = materialize(rows.select("x").distinct())
    usual = different.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = usual.length if usual else 0
    fitted = fit_whitening(different.where(F.size("x") == length), count) if length else None
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            k = len(fitted.values) if fitted else 0
            if k and batch.num_rows:
                x = _rows(batch, "x")
                each = np.repeat(np.arange(len(x)), k)
                columns = [
                    batch.column("id").take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), fitted.n)),
                    pa.array(fitted.deviations(x), pa.int64()).take(pa.array(each)),
                    pa.array(fitted.whitened(x).ravel()),
                    pa.array(np.tile(fitted.values / fitted.trace, len(x))),
                    pa.array(np.full(len(each), fitted.identity_error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.where(F.size("x") == length).mapInArrow(coordinates, schema).withColumnRenamed("id", id_col)

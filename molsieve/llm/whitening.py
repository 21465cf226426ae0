"""Whitening vectors: principal components of unit variance, by shifted Cholesky QR over distributed Gram matrices."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molsieve.session import ship_package

BLOCK_ROWS = 8192
# The first pass makes the rows well conditioned, the second and third make them orthogonal to rounding error.
PASSES = 3


@dataclass
class Whitening:
    """What a fit found: ``sums`` per dimension over ``n`` vectors, and the components as columns, by falling variance."""

    n: int
    sums: list
    components: np.ndarray
    variances: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / max(self.n, 1) for s in self.sums], dtype=np.float64)

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the total variance; 0 if nothing varies."""
        total = self.variances.sum()
        return self.variances / total if total > 0 else np.zeros(len(self.variances))


def usable_vectors(table: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is there and holds neither nulls nor entries that are not finite, with it as ``array<double>``
    or, if it is one of integers, ``array<bigint>``; vectors of another length than most are left out."""
    entry = table.schema[vector_col].dataType.elementType.typeName()
    whole = entry in ("byte", "short", "integer", "long")
    column = F.col(vector_col).cast("array<bigint>" if whole else "array<double>")

    def fine(x: Column) -> Column:
        return x.isNotNull() if whole else x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    found = table.withColumn(vector_col, column).filter(F.col(vector_col).isNotNull() & F.forall(vector_col, fine))
    sizes = found.groupBy(F.size(vector_col).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return found.filter(F.size(vector_col) == (sizes["size"] if sizes else 0))


def _blocks(batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            yield part, part.column(column).flatten().to_numpy().reshape(len(part), -1)


def solve_rows(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular matrix, by substitution from the first column on."""
    out = np.array(rows, dtype=np.float64, order="F")
    for j in range(upper.shape[1]):
        out[:, j] = (out[:, j] - out[:, :j] @ upper[:j, j]) / upper[j, j]
    return out


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, total = 0, None
    for _, rows in _blocks(batches):
        n += len(rows)
        total = rows.sum(axis=0) if total is None else total + rows.sum(axis=0)
    if n:
        values = pa.array(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total) + 1), pa.int32()),
                                          pa.concat_arrays([pa.array([n]).cast(values.type), values])], ["place", "value"])


def _partial_gram(batches: Iterator[pa.RecordBatch], mean: np.ndarray, factors: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The upper triangle of this partition's part of the Gram matrix of centred rows after all triangular solves."""
    gram = np.zeros((len(mean), len(mean)))
    for _, rows in _blocks(batches):
        rows = rows - mean
        for upper in factors:
            rows = solve_rows(rows, upper)
        gram += rows.T @ rows
    values = gram[np.triu_indices(len(mean))]
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values)), pa.int32()), pa.array(values)], ["place", "value"])


def _summed(parts: DataFrame) -> list:
    """The sum of all partitions' values at each place; at most as many rows as a Gram matrix has entries."""
    return [row[1] for row in sorted(parts.groupBy("place").agg(F.sum("value")).collect())]


def _gram(vectors: DataFrame, mean: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    values = _summed(vectors.mapInArrow(partial(_partial_gram, mean=mean, factors=factors), "place int, value double"))
    gram = np.zeros((len(mean), len(mean)))
    gram[np.triu_indices(len(mean))] = values
    return gram + np.triu(gram, 1).T


def fit_whitening(table: DataFrame, vector_col: str) -> Whitening:
    """Fit to all rows of :func:`usable_vectors`; sums of integer vectors are exact.

    With the centred rows as a matrix A, every pass adds up a Gram matrix,
    takes its Cholesky factor R, and replaces A by A times the inverse of R,
    which tasks do by triangular solves as they read the rows again. The first
    pass adds a small shift to the diagonal, so that the factor exists even if
    dimensions depend on each other. The product of all R is the triangular
    factor of A itself, without the loss of digits that an eigenvalue search on
    its covariance has, and the singular values and vectors of this small
    matrix are those of A. Only sums and matrices as wide as a vector reach the
    driver.
    """
    ship_package(table.sparkSession)
    vectors = table.select(vector_col)
    kind = "bigint" if vectors.schema[0].dataType.elementType.typeName() == "long" else "double"
    found = _summed(vectors.mapInArrow(_partial_sums, f"place int, value {kind}"))
    if not found:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0))
    n, sums = int(found[0]), found[1:]
    width = len(sums)
    fit = Whitening(n, sums, np.eye(width), np.zeros(width))
    factors, whole = [], np.eye(width)
    for turn in range(PASSES):
        gram = _gram(vectors, fit.mean, factors)
        size = np.trace(gram)
        if turn == 0:
            if size <= 0:
                return fit
            gram += np.eye(width) * (11 * width * (width + 1) * np.finfo(np.float64).eps * size)
        else:
            # Directions in which nothing varies stay zero rows; a unit there keeps the factor regular.
            gram += np.eye(width) * np.finfo(np.float64).eps
        upper = np.linalg.cholesky(gram).T
        factors.append(upper)
        whole = upper @ whole
    _, singular, rows = np.linalg.svd(whole)
    return Whitening(n, sums, rows.T, singular ** 2 / n)


def _projected(batches: Iterator[pa.RecordBatch], fit: Whitening, count: int) -> Iterator[pa.RecordBatch]:
    scale = fit.components[:, :count] / np.sqrt(fit.variances[:count])
    for part, rows in _blocks(batches, 1):
        whitened = (rows - fit.mean) @ scale
        yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(
            pa.array(np.arange(len(rows) + 1) * count, pa.int32()), pa.array(whitened.reshape(-1)))], ["row", "whitened"])


def whiten(table: DataFrame, vector_col: str, fit: Whitening, components: int) -> DataFrame:
    """Append (or replace) ``whitened``: the first ``components`` coordinates of each vector, each with mean 0 and variance 1.

    ``table`` has the rows of :func:`usable_vectors`. There are fewer
    coordinates when the vectors vary in fewer directions.
    """
    largest = fit.variances[0] if len(fit.variances) else 0.0
    count = min(components, int((fit.variances > largest * 1e-20 * len(fit.variances)).sum()) if largest > 0 else 0)
    if not count:
        return table.withColumn("whitened", F.array().cast("array<double>"))
    ship_package(table.sparkSession)
    own = table.select(F.struct(*[F.col(f"`{c}`") for c in table.columns if c != "whitened"]).alias("row"), F.col(vector_col).alias("vector"))
    kind = own.schema["row"].dataType.simpleString()
    return own.mapInArrow(partial(_projected, fit=fit, count=count), f"row {kind}, whitened array<double>").select("row.*", "whitened")


def identity_error(whitened: DataFrame) -> float:
    """How far the covariance of the column ``whitened`` is from the identity: the largest absolute difference.

    Checks a fit on the rows themselves, by one more distributed Gram matrix.
    """
    ship_package(whitened.sparkSession)
    rows = whitened.select("whitened").filter(F.size("whitened") > 0)
    found = _summed(rows.mapInArrow(_partial_sums, "place int, value double"))
    if not found:
        return 0.0
    n, mean = found[0], np.array(found[1:]) / found[0]
    return float(np.abs(_gram(rows, mean, []) / n - np.eye(len(mean))).max())

"""Whiten embeddings: rotate them onto their main directions and give each direction unit variance.

The covariance of all vectors is found exactly centred: a first pass adds up whole
numbers, a second one multiplies deviations from the mean.  Tasks send one small matrix
each, in rows that Spark adds up, so the driver only ever holds one ``d x d`` matrix,
whatever the number of vectors.

The eigenvectors come from a pivoted Cholesky factor ``L`` of that matrix.  One-sided
Jacobi rotations make the columns of ``L`` orthogonal: their squared norms are then the
eigenvalues and the normalised columns the components.  Working on the factor keeps
small eigenvalues accurate to nearly full precision, which matters as whitening divides
by their square roots.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.sources.tables import read_table

COMPONENTS = 8
#: Entries are used as whole numbers, ``floor(SCALE * entry) + SHIFT``.
SCALE, SHIFT = 1024, 100_000
#: Vectors with an entry beyond this take no part: their whole numbers would not fit.
LARGEST_ENTRY = 1e12

Block = Callable[[np.ndarray], np.ndarray]


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T == matrix``; it has as many columns as the matrix has rank, largest pivots first."""
    rest = np.diag(matrix).astype(float).copy()
    least = len(rest) * np.finfo(float).eps * rest.max(initial=0.0)
    factor = np.zeros(matrix.shape)
    for k in range(len(rest)):
        pivot = int(np.argmax(rest))
        if rest[pivot] <= least:
            return factor[:, :k]
        column = matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]
        column[rest == -np.inf] = 0.0  # pivots already taken: exact zeros above the diagonal
        factor[:, k] = column / np.sqrt(column[pivot])
        rest -= factor[:, k] ** 2
        rest[pivot] = -np.inf
    return factor


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """One-sided Jacobi: rotate pairs of columns until all are orthogonal to working precision.

    The pairs of a round share no column, so a round is a few array operations.
    """
    turned = factor.copy()
    n = turned.shape[1]
    if n < 2:
        return turned
    ring = np.arange(n + n % 2)  # an odd count gets a partner that stands still
    for _ in range(sweeps):
        largest = 0.0
        for _ in range(len(ring) - 1):
            a, b = ring[: len(ring) // 2], ring[len(ring) // 2 :][::-1]
            both = (a < n) & (b < n)
            a, b = a[both], b[both]
            x, y = turned[:, a], turned[:, b]
            xx, yy, xy = (x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)
            angle = np.abs(xy) / np.sqrt(xx * yy)
            largest = max(largest, float(angle.max()))
            with np.errstate(divide="ignore", over="ignore"):
                zeta = (yy - xx) / (2 * np.where(xy == 0, 1.0, xy))
            tangent = np.where(xy == 0, 0.0, np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.hypot(1.0, zeta)))
            cosine = 1 / np.hypot(1.0, tangent)
            sine = cosine * tangent
            turned[:, a], turned[:, b] = cosine * x - sine * y, sine * x + cosine * y
            ring = np.concatenate([ring[:1], ring[-1:], ring[1:-1]])
        if largest < 1e-15 * np.sqrt(len(turned)):
            break
    return turned


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positive eigenvalues, falling, and their unit eigenvectors as columns."""
    turned = orthogonal_columns(pivoted_cholesky(covariance))
    norms = np.sqrt((turned**2).sum(axis=0))
    order = np.argsort(-norms, kind="stable")
    return norms[order] ** 2, turned[:, order] / norms[order]


@dataclass
class Whitening:
    """What whitening needs to know of all vectors, each a few numbers per dimension."""

    count: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    trace: float

    def centred(self, whole: np.ndarray) -> np.ndarray:
        """``whole - sums / count``, from an exact difference."""
        return (self.count * whole - self.sums) / self.count

    def whitened(self, whole: np.ndarray) -> np.ndarray:
        return self.centred(whole) @ (self.components / np.sqrt(self.eigenvalues))

    def deviations(self, whole: np.ndarray) -> pa.Array:
        """Sums of ``(count * x - sum) ** 2`` over the dimensions, exact; NULL where a long cannot hold one."""
        parts = self.count * whole - self.sums
        return pa.array((parts**2).sum(axis=1), mask=(parts.astype(float) ** 2).sum(axis=1) > 2.0**63 * (1 - 1e-9))


def usable(vector: str | Column) -> Column:
    """True for a vector with entries, none of them NULL, non-finite or absurdly large."""
    entries = F.col(vector) if isinstance(vector, str) else vector
    fine = F.forall(entries, lambda c: F.coalesce(F.abs(c.cast("double")) <= LARGEST_ENTRY, F.lit(False)))
    return F.coalesce(fine & (F.size(entries) > 0), F.lit(False))


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """The entries of equally long vectors as a matrix of whole numbers."""
    flat = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * flat).astype(np.int64).reshape(len(vectors), -1) + SHIFT


def scatter(rows: DataFrame, n: int, block: Block) -> np.ndarray:
    """Sum of ``block(x).T @ block(x)`` over all ``rows``; ``n`` is the number of columns that ``block`` gives."""
    upper = np.triu_indices(n)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n, n))
        for batch in batches:
            if batch.num_rows:
                part = block(whole_numbers(batch.column("vector")))
                total += part.T @ part
        yield pa.RecordBatch.from_arrays([pa.array(upper[0]), pa.array(upper[1]), pa.array(total[upper])], names=["i", "j", "value"])

    sums = rows.select("vector").mapInArrow(products, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))
    matrix = np.zeros((n, n))
    for i, j, value in sums.toPandas().itertuples(index=False):
        matrix[int(i), int(j)] = matrix[int(j), int(i)] = value
    return matrix


def column_sums(rows: DataFrame) -> tuple[int, np.ndarray]:
    """How many vectors have the commonest length (of equally common ones the largest), and their exact sums."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            lengths = pc.list_value_length(batch.column("vector"))
            for length in pc.unique(lengths).to_pylist():
                whole = whole_numbers(batch.column("vector").filter(pc.equal(lengths, length)))
                count, sums = totals.get(length, (0, 0))
                totals[length] = count + len(whole), sums + whole.sum(axis=0)
        for length, (count, sums) in totals.items():
            columns = [pa.array([length] * length), pa.array([count] * length), pa.array(np.arange(length)), pa.array(sums)]
            yield pa.RecordBatch.from_arrays(columns, names=["length", "count", "dimension", "sum"])

    parts = rows.select("vector").mapInArrow(add, "length long, count long, dimension long, sum long")
    totals = parts.groupBy("length", "dimension").agg(F.sum("count").alias("count"), F.sum("sum").alias("sum"))
    commonest = totals.agg(F.max(F.struct("count", "length")).alias("most")).first()["most"]
    if commonest is None:
        return 0, np.zeros(0, dtype=np.int64)
    sums = totals.where(F.col("length") == commonest["length"]).orderBy("dimension").select("sum").toPandas()
    return commonest["count"], sums["sum"].to_numpy(dtype=np.int64)


WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double"


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The first ``components`` whitened coordinates of every usable vector, one row each.

    ``embeddings`` needs ``vec_id`` and ``embedding``; other columns are ignored.  Vectors
    that are NULL or empty or hold a NULL, non-finite or absurdly large entry take no part, nor do
    those whose length is not the commonest.  Returns ``vec_id``, ``component`` (from 1,
    by falling variance), ``n`` (vectors used), ``deviation`` (squared distance from the
    mean times ``n ** 2``, exact, NULL beyond a long), ``whitened``, ``explained`` (the component's
    share of all variance) and ``identity_error`` (the largest entry by which the result's
    own covariance, taken from all rows, differs from the identity).  Directions without
    variance give no rows, so equal vectors, a single one or an empty table give none.
    """
    rows = embeddings.where(usable("embedding")).select("vec_id", F.col("embedding").alias("vector"))
    count, sums = column_sums(rows)
    empty = embeddings.sparkSession.createDataFrame([], f"{WHITENED}, identity_error double")
    if not len(sums):
        return empty
    rows = rows.where(F.size("vector") == len(sums))
    fit = Whitening(count, sums, np.zeros(0), np.zeros((len(sums), 0)), 0.0)
    covariance = scatter(rows, len(sums), fit.centred) / count
    eigenvalues, directions = principal_components(covariance)
    kept = min(components, len(eigenvalues))
    if not kept:
        return empty
    fit = Whitening(count, sums, eigenvalues[:kept], directions[:, :kept], float(np.trace(covariance)))
    error = float(np.abs(scatter(rows, kept, fit.whitened) / count - np.eye(kept)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            whole = whole_numbers(batch.column("vector"))
            each = pa.array(np.repeat(np.arange(len(whole)), kept))
            columns = [
                batch.column("vec_id").take(each).cast(pa.int64()),
                pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(whole))),
                pa.array(np.full(len(each), count)),
                fit.deviations(whole).take(each),
                pa.array(fit.whitened(whole).reshape(-1)),
                pa.array(np.tile(fit.eigenvalues / fit.trace, len(whole))),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "component", "n", "deviation", "whitened", "explained"])

    return rows.mapInArrow(project, WHITENED).withColumn("identity_error", F.lit(error))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All vectors of ``embeddings`` on their eight main directions, each with unit variance."""
    return whiten(read_table(spark, tables_dir, "embeddings"))

"""Whiten embeddings: project them on their leading principal components, each scaled to unit variance.

The components are eigenvectors of the vectors' covariance, found by Jacobi-Davidson
iteration. The covariance matrix is never formed: Spark multiplies it with a few vectors
at a time, as centred products that each partition sums up over its own rows.

1. A search space, at first random, is multiplied by the covariance. The projected
   problem (Rayleigh-Ritz) gives estimates of the leading eigenpairs and their residuals.
2. Leading pairs whose residuals are as small as double precision allows are locked:
   they leave the search space, and everything later is kept orthogonal to them.
3. For each open pair, a few steps of MINRES solve the correction equation, projected on
   what is orthogonal to all estimates. All pairs share one distributed product a step.
4. The corrections extend the search space, which restarts from its best vectors when it
   is full.

Only matrices of the size dimensions x search vectors reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficsentry.session import materialize

COMPONENTS = 32
# An entry c is rounded down to a multiple of 1 / SCALE and stored as a whole number, moved up by OFFSET.
SCALE = 64
OFFSET = 1_000_000
LARGEST = 1 << 40

MINRES_STEPS = 3
MOST_ROUNDS = 200
# Eigenvalues below this share of the largest are rounding errors.
NO_VARIANCE = 1e-13

Multiply = Callable[[np.ndarray], np.ndarray]


def whole_entries(vector: Column) -> Column:
    """The vector's entries as whole numbers, those beyond LARGEST / SCALE cut to it; null if an entry is null or not finite."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    limit = F.lit(float(LARGEST))
    whole = F.transform(entries, lambda c: F.floor(F.greatest(-limit, F.least(limit, c * SCALE))) + OFFSET)
    return F.when(usable, whole)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _cells(values: np.ndarray) -> pa.RecordBatch:
    """A matrix of partial sums as one row per cell."""
    return pa.RecordBatch.from_arrays([pa.array(np.arange(values.size, dtype=np.int32)), pa.array(values.ravel())], ["cell", "value"])


class CentredVectors:
    """A table of whole-number vectors (column x, all of one length) and the products with its covariance."""

    def __init__(self, table: DataFrame):
        self.table = table
        self.n = table.count()
        sums = self._summed(lambda x: x.sum(axis=0), "long") if self.n else np.zeros(0, np.int64)
        self.sums = sums.astype(object)
        # The mean in two parts, so that centring loses nothing to rounding.
        self.whole = np.array([s // self.n for s in self.sums], np.int64)
        self.rest = np.array([s % self.n / self.n for s in self.sums], np.float64)

    def _summed(self, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
        """The sum of part(x) over all batches x of vectors, flattened."""
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0
            for batch in batches:
                if len(batch):
                    total = total + part(_matrix(batch["x"]))
            if not np.isscalar(total):
                yield _cells(total)

        rows = self.table.select("x").mapInArrow(work, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).collect()
        return np.array([r.value for r in sorted(rows)])

    def centre(self) -> Callable[[np.ndarray], np.ndarray]:
        whole, rest = self.whole, self.rest
        return lambda x: (x - whole).astype(np.float64) - rest

    def multiply(self, basis: np.ndarray) -> np.ndarray:
        """The covariance times each column of basis."""
        centre = self.centre()

        def part(x: np.ndarray) -> np.ndarray:
            centred = centre(x)
            return centred.T @ (centred @ basis)

        return self._summed(part).reshape(basis.shape) / self.n

    def total_variance(self) -> float:
        centre = self.centre()
        return float(self._summed(lambda x: np.array([np.square(centre(x)).sum()]))[0]) / self.n

    def identity_error(self, scaled: np.ndarray) -> float:
        """How far the covariance of the vectors projected on scaled is from the identity, in its worst entry."""
        centre, k = self.centre(), scaled.shape[1]

        def part(x: np.ndarray) -> np.ndarray:
            y = centre(x) @ scaled
            return np.vstack([y.T @ y, y.sum(axis=0)])

        found = self._summed(part).reshape(k + 1, k) / self.n
        return float(np.abs(found[:k] - np.outer(found[k], found[k]) - np.eye(k)).max())


def _orthonormal(vectors: np.ndarray, against: np.ndarray) -> np.ndarray:
    """The directions of vectors that against doesn't have yet, as unit vectors at right angles to it and to each other."""
    for _ in range(2):
        vectors = vectors - against @ (against.T @ vectors)
        sizes = np.linalg.norm(vectors, axis=0)
        vectors = vectors[:, sizes > 1e-12] / sizes[sizes > 1e-12]
        left, sizes, _ = np.linalg.svd(vectors, full_matrices=False)
        vectors = left[:, sizes > 1e-10]
    return vectors


def minres(apply: Multiply, right: np.ndarray, steps: int) -> np.ndarray:
    """Nearly solves apply(x) = right for a symmetric operator and each column of right."""
    beta = np.linalg.norm(right, axis=0)
    share = lambda a, b: np.divide(a, b, out=np.zeros_like(a), where=b > 0)
    before, vector = np.zeros_like(right), share(right, np.broadcast_to(beta, right.shape))
    x, w_before, w = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    left, cos_before, cos, sin_before, sin = beta.copy(), *(np.full(len(beta), v) for v in (1.0, 1.0, 0.0, 0.0))
    for _ in range(steps):
        image = apply(vector)
        alpha = (vector * image).sum(axis=0)
        image = image - alpha * vector - beta * before
        following = np.linalg.norm(image, axis=0)
        delta = cos * alpha - cos_before * sin * beta
        size = np.hypot(delta, following)
        w_before, w = w, share(vector - sin_before * beta * w_before - (sin * alpha + cos_before * cos * beta) * w, np.broadcast_to(size, right.shape))
        cos_before, cos, sin_before, sin = cos, share(delta, size), sin, share(following, size)
        x, left = x + cos * left * w, -sin * left
        before, vector, beta = vector, share(image, np.broadcast_to(following, right.shape)), following
    return x


def leading_eigenpairs(multiply: Multiply, dimensions: int, wanted: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors (columns) of the symmetric matrix behind multiply."""
    wanted = min(wanted, dimensions)
    block = min(dimensions, wanted + 4)
    most = min(dimensions, 3 * block)
    locked, values = np.zeros((dimensions, 0)), []
    space = _orthonormal(np.random.default_rng(seed).standard_normal((dimensions, block)), locked)
    images = multiply(space)
    least, stalled = np.inf, 0
    for _ in range(MOST_ROUNDS):
        projected = space.T @ images
        ritz, turn = np.linalg.eigh((projected + projected.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, images = space @ turn, images @ turn
        open_pairs = wanted - len(values)
        residuals = images - space * ritz
        residuals -= locked @ (locked.T @ residuals)
        sizes = np.linalg.norm(residuals[:, :open_pairs], axis=0)
        scale = max([*values[:1], ritz[0], np.finfo(float).tiny])
        stalled = 0 if sizes.max() < least / 2 else stalled + 1
        least = min(least, sizes.max())
        # Sums over many rows are rounded too; residuals that no longer fall have reached that level.
        done = sizes <= (64 * np.finfo(float).eps if stalled < 3 else 1e-11) * scale
        closed = open_pairs if done.all() else int(np.argmin(done))
        locked, values = np.hstack([locked, space[:, :closed]]), values + ritz[:closed].tolist()
        if len(values) == wanted:
            order = np.argsort(values)[::-1]
            return np.array(values)[order], locked[:, order]
        if closed:
            least, stalled = np.inf, 0
        space, images, ritz, residuals = space[:, closed:], images[:, closed:], ritz[closed:], residuals[:, closed:]
        open_pairs -= closed
        known = np.hstack([locked, space[:, :open_pairs]])
        apart = lambda v, known=known: v - known @ (known.T @ v)
        shifts = ritz[:open_pairs]
        fixes = minres(lambda v: apart(multiply(apart(v)) - apart(v) * shifts), -apart(residuals[:, :open_pairs]), MINRES_STEPS)
        if space.shape[1] + locked.shape[1] < dimensions and space.shape[1] + open_pairs > most:
            space, images = space[:, :max(block - len(values), open_pairs)], images[:, :max(block - len(values), open_pairs)]
        fresh = _orthonormal(fixes, np.hstack([locked, space]))
        if fresh.shape[1]:
            space, images = np.hstack([space, fresh]), np.hstack([images, multiply(fresh)])
    raise ArithmeticError(f"eigenvectors have not settled after {MOST_ROUNDS} rounds")


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Each vector's coordinates on the leading components, in units of their standard deviation.

    Returns one row per vector and component (from 1, by falling variance): the id, n
    (vectors in all), deviation (the sum over dimensions of (n * x - sum of all x)^2, for
    the vector's whole numbers x; null beyond 64 bits), whitened, explained (the
    component's share of all variance) and identity_error (how far the covariance of all
    whitened vectors is from the identity, in its worst entry).

    Vectors that are null, empty or hold a null or an entry that is not finite are left out, and so are
    those of another length than most. Repeated vectors and ids count each time.
    Directions without variance can't be whitened: there are as many components as
    others, and equal vectors or an empty table give no rows. Other columns are ignored.
    """
    given = vectors.select(F.col(id_column).alias("id"), whole_entries(F.col(vector_column)).alias("x")).where(F.size("x") > 0)
    table = materialize(given, "whole-vectors")
    lengths = table.groupBy(F.size("x").alias("length")).agg(F.count(F.lit(1)).alias("vectors"))
    length = lengths.orderBy(F.desc("vectors"), F.desc("length")).first()
    schema = f"{id_column} {vectors.schema[id_column].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if length is None:
        return vectors.sparkSession.createDataFrame([], schema)
    table = table.where(F.size("x") == length.length)
    fit = CentredVectors(table)
    total = fit.total_variance()
    values, axes = leading_eigenpairs(fit.multiply, length.length, components) if total > 0 else (np.zeros(0), np.zeros((length.length, 0)))
    varied = values > NO_VARIANCE * total
    values, axes = values[varied], axes[:, varied]
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)
    scaled = axes / np.sqrt(values)
    error, explained = fit.identity_error(scaled), values / total
    centre, n, sums, k = fit.centre(), fit.n, fit.sums, len(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch["x"])
            centred = centre(x)
            if n * n * float(np.square(centred).sum(axis=1).max()) < 2**62:
                deviations = pa.array(np.square(n * x - sums.astype(np.int64)).sum(axis=1))
            else:
                exact = [int(s) for s in np.square(n * x.astype(object) - sums).sum(axis=1)]
                deviations = pa.array([s if s < 2**63 else None for s in exact], pa.int64())
            rows = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays([
                batch["id"].take(pa.array(rows)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(rows), n, np.int64)), deviations.take(pa.array(rows)), pa.array((centred @ scaled).ravel()),
                pa.array(np.tile(explained, len(x))), pa.array(np.full(len(rows), error))],
                [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return table.mapInArrow(project, schema)

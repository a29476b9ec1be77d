"""Whitened principal components of embeddings, by incremental eigendecomposition.

Every partition keeps the spectrum of the vectors it has seen and applies
centred rank-one updates to it: the new eigenvalues are the roots of a secular
equation, and directions that an update leaves alone are deflated.  A block of
vectors is turned into as many vectors as there are dimensions first, with the
same scatter, so that a long partition takes few updates.  Spectra of
partitions are joined by the same updates, in a tree of tasks.  A last distributed Rayleigh-Ritz pass over the vectors removes the
rounding that the updates gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.session import work_dir

_EPS = np.finfo(float).eps
#: Spectra that one task joins.
_FAN_IN = 16
#: Entries of this size or more count as not finite.
LARGEST_ENTRY = 2.0 ** 32


def solve_secular(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(weights / (poles - root)) = 0`` and the differences ``poles - root``, a row for each root.

    ``poles`` rise strictly and ``weights`` are positive.  One root follows each
    pole.  It is sought relative to the nearer end of its interval, so that the
    differences are accurate, by fitting a curve with the interval's two poles
    and halving the interval where that leaves it.
    """
    n = len(poles)
    ends = np.append(poles, poles[-1] + weights.sum())  # the last root's upper bound is a pole without weight
    weights = np.append(weights, 0.0)
    at, half = np.arange(n), np.diff(ends) / 2
    middle = 1 + (weights / (ends - (ends[:-1] + half)[:, None])).sum(1)
    origin = np.where(middle >= 0, ends[:-1], ends[1:])
    low, high = np.where(middle >= 0, 0, -half), np.where(middle >= 0, half, 0)
    offsets, below = ends - origin[:, None], np.tri(n, n + 1)
    shift, done = (low + high) / 2, np.zeros(n, dtype=bool)
    with np.errstate(all="ignore"):
        for _ in range(100):
            gaps = offsets - shift[:, None]
            terms = weights / gaps
            value, slopes = 1 + terms.sum(1), terms / gaps
            low, high = np.where(value < 0, shift, low), np.where(value < 0, high, shift)
            left, right = gaps[at, at], gaps[at, at + 1]
            slope, slope_left = slopes.sum(1), (slopes * below).sum(1)
            a = (left + right) * value - left * right * slope
            b, c = left * right * value, value - left * slope_left - right * (slope - slope_left)
            root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            following = shift + np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
            following = np.where((following > low) & (following < high), following, (low + high) / 2)
            done |= np.abs(value) <= 4 * _EPS * (1 + np.abs(terms).sum(1))  # what is left is rounding
            if done.all():
                break
            step = np.abs(following - shift)
            shift = np.where(done, shift, following)
            done |= step <= 4 * _EPS * np.abs(shift)
    return origin + shift, (offsets - shift[:, None])[:, :n]


def update_spectrum(values: np.ndarray, vectors: np.ndarray, weight: float,
                    direction: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors after ``weight * direction direction'`` is added."""
    z = vectors.T @ direction
    added = weight * (z @ z)
    tolerance = 8 * _EPS * (values[-1] + added)
    if added <= tolerance:
        return values, vectors
    values, vectors = values.copy(), vectors.copy()
    begins = np.flatnonzero(np.diff(values, prepend=-np.inf) > tolerance)
    for begin, end in zip(begins, np.append(begins[1:], len(values))):
        part = z[begin:end]
        if end - begin > 1 and (norm := np.linalg.norm(part)):  # equal values: turn their vectors until one alone meets the direction
            turn = part.copy()
            turn[-1] += np.copysign(norm, part[-1])
            vectors[:, begin:end] -= np.outer(vectors[:, begin:end] @ turn, turn * (2 / (turn @ turn)))
            last = -np.copysign(norm, part[-1])
            z[begin:end] = 0
            z[end - 1] = last
    live = np.flatnonzero(weight * np.abs(z) * np.sqrt(z @ z) > tolerance)
    poles = values[live]
    roots, gaps = solve_secular(poles, weight * z[live] ** 2)
    # The direction for which these roots are exact gives orthogonal vectors.
    apart = poles - poles[:, None] + np.eye(len(live))
    exact = np.exp((np.log(np.abs(gaps)).sum(0) - np.log(np.abs(apart)).sum(0)) / 2)
    turned = np.copysign(exact, z[live]) / gaps
    turned /= np.linalg.norm(turned, axis=1)[:, None]
    vectors[:, live] = vectors[:, live] @ turned.T
    values[live] = roots
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """Number, sums and centred scatter (as eigenpairs) of the vectors seen so far."""

    def __init__(self, size: int):
        self.n, self.sums = 0, np.zeros(size, dtype=np.int64)
        self.values, self.vectors = np.zeros(size), np.eye(size)

    def add(self, block: np.ndarray) -> None:
        """Take in the rows of ``block``."""
        sums = block.sum(0)
        triangle = np.linalg.qr(block - sums / len(block), mode="r")  # scatters like the centred rows
        self.join(len(block), sums, np.ones(len(triangle)), triangle.T)

    def join(self, n: int, sums: np.ndarray, values: np.ndarray, vectors: np.ndarray) -> None:
        """Take in ``n`` vectors whose centred scatter has these weights and directions (columns)."""
        updates = [(value, vector) for value, vector in zip(values, vectors.T) if value > 0]
        if self.n:  # the two means lie apart
            updates.append((self.n * n / (self.n + n), sums / n - self.sums / self.n))
        for value, vector in updates:
            self.values, self.vectors = update_spectrum(self.values, self.vectors, value, vector)
        self.n, self.sums = self.n + n, self.sums + sums

    def frame(self, part: int) -> pd.DataFrame:
        return pd.DataFrame({"part": [part], "n": [self.n], "sums": [self.sums], "spread": [self.values],
                             "vectors": [self.vectors.ravel()]})


_SPECTRUM = "part long, n long, sums array<long>, spread array<double>, vectors array<double>"


@dataclass(frozen=True)
class Whitening:
    """Principal components of ``n`` distinct vectors with per-dimension ``sums``.

    ``variances`` fall; ``components`` holds a unit vector in each column, and
    ``total`` is the variance of all dimensions.  ``identity_error`` is the
    largest entry by which the whitened vectors' measured covariance differs
    from the identity.
    """

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total: float
    identity_error: float

    @property
    def scales(self) -> np.ndarray:
        """What each component is multiplied with; NaN for one without variance."""
        has = self.variances > len(self.sums) * _EPS * self.total
        return np.where(has, 1 / np.sqrt(np.where(has, self.variances, 1)), np.nan)


def grid_vector(vector: Column, steps: int = 256) -> Column:
    """Entries as whole numbers of ``1 / steps``, rounded down; null unless all are finite."""
    usable = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < LARGEST_ENTRY)) & (F.size(vector) > 0)
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * steps)))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _covariance(vectors: DataFrame, n: int, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Covariance of the centred vectors' coordinates in ``basis``, summed over all partitions."""
    size, width = basis.shape

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            placed = (_matrix(batch.column(0), size) - mean) @ basis
            total += placed.T @ placed
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["at", "value"])

    sums = vectors.mapInArrow(products, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    table = sums.toPandas().sort_values("at")
    return table["value"].to_numpy().reshape(width, width) / n


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Fit the leading principal components of a stored table of distinct vectors.

    ``vectors`` has one column of equally long ``array<long>``.  None for an
    empty table.  What reaches the driver depends on the length of a vector,
    not on how many there are.
    """
    first = vectors.first()
    if first is None:
        return None
    size = len(first[0])

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Spectrum(size)
        for batch in batches:
            if batch.num_rows:
                own.add(_matrix(batch.column(0), size))
        if own.n:
            yield pa.RecordBatch.from_pandas(own.frame(0))

    def join(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        own = Spectrum(size)
        for one in frame.itertuples():
            own.join(one.n, one.sums, one.spread, one.vectors.reshape(size, size))
        return own.frame(key[0])

    parts = vectors.rdd.getNumPartitions()
    spectra = vectors.mapInArrow(update, _SPECTRUM).withColumn("part", F.spark_partition_id().cast("long"))
    while parts > 1:
        parts = -(-parts // _FAN_IN)
        spectra = spectra.groupBy((F.col("part") % parts).alias("part")).applyInPandas(join, _SPECTRUM)
    found = spectra.first()
    n, sums = found.n, np.array(found.sums)
    mean = sums / n
    basis, _ = np.linalg.qr(np.reshape(found.vectors, (size, size))[:, ::-1])
    values, turned = np.linalg.eigh(_covariance(vectors, n, mean, basis))
    order = np.argsort(-values, kind="stable")
    variances = np.maximum(values[order], 0)
    model = Whitening(n, sums, variances[:components], (basis @ turned[:, order])[:, :components],
                      float(variances.sum()), 0.0)
    used = np.isfinite(model.scales)
    if not used.any():
        return model
    whitened = _covariance(vectors, n, mean, (model.components * model.scales)[:, used])
    return Whitening(n, sums, model.variances, model.components, model.total,
                     float(np.abs(whitened - np.eye(used.sum())).max()))


WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """Place rows ``vec_id``, ``x`` (as in :func:`grid_vector`) on the model's components, one row for each.

    ``deviation`` is the exact squared distance ``sum((n * x - sums) ** 2)``, or
    null beyond 64 bits; ``explained`` the component's share of all variance.
    A component without variance has a null ``whitened`` value.
    """
    size, count = model.components.shape
    mean, basis = model.sums / model.n, model.components * model.scales
    explained = model.variances / model.total if model.total else np.zeros(count)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), size)
            apart = model.n * x - model.sums
            # Whole numbers wrap around, so a sum that fits is right whatever its parts were.
            deviation = (apart * apart).sum(1)
            too_large = ((model.n * (x - mean)) ** 2).sum(1) > 9.2e18
            whitened = ((x - mean) @ basis).ravel()
            rows = len(x)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(np.arange(rows), count))),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * count, model.n)),
                pa.array(np.repeat(deviation, count), mask=np.repeat(too_large, count)),
                pa.array(whitened, mask=np.isnan(whitened)),
                pa.array(np.tile(explained, rows)),
                pa.array(np.full(rows * count, model.identity_error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.select("vec_id", "x").mapInArrow(place, WHITENED)


def whitened_components(embeddings: DataFrame, components: int = 4, steps: int = 256,
                        id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Whitened coordinates of every embedding on the leading principal components.

    Entries are first rounded down to whole numbers of ``1 / steps``, and the
    components are fitted to the distinct vectors that this gives, so copies do
    not weigh more.  Returns the columns of :func:`whiten`, one row for each
    input row and component.  Rows whose vector is null, empty or holds a null,
    NaN, infinite or huge (``LARGEST_ENTRY``) entry are left out, and so are
    vectors of another length than most distinct ones.  An empty table gives an
    empty one; ids may repeat or be null; other columns are not read.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col(id_col).cast("long").alias("vec_id"),
                             grid_vector(F.col(vector_col), steps).alias("x")).where("x is not null")
    folder = work_dir(spark, "distinct-vectors")
    rows.select("x").distinct().write.parquet(folder)
    stored = spark.read.schema("x array<long>").parquet(folder)
    lengths = stored.groupBy(F.size("x").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if common is None:
        return spark.createDataFrame([], WHITENED)
    alike = F.size("x") == common.length
    return whiten(rows.where(alike), fit_whitening(stored.where(alike), components))

"""Whitening of vectors: uncorrelated components of variance one, by shifted CholeskyQR.

Principal components come from the triangular factor R of the centred rows, not from their covariance,
so that weak ones keep their digits.  Each pass over the rows adds up a small Gram matrix; its Cholesky
factor makes the rows more orthogonal, and the passes' factors multiply to R.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwarp.session import ship_package
from gridwarp.tables import read_table

from .common import as_slots, finite_vectors, matrix, saved, summed

COMPONENTS = 8
PASSES = 3
#: Added to the diagonal, as a share of the trace, where rounding could make a Gram matrix indefinite.
SHIFT = 1e-13
#: Variances below this share of the largest one are rounding errors of directions in which nothing varies.
RANK = 1e-20


@dataclass
class Whitening:
    """Count and sums of the vectors it was fitted on, and their principal components by falling variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` minus the mean, rounded only once: whole parts are subtracted as integers."""
        whole, rest = np.divmod(self.sums, max(self.n, 1))
        return (x - whole) - rest / max(self.n, 1)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.components / np.sqrt(self.variances)[:, None]).T

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Per vector the exact sum of (n * x - sums) ** 2 over its entries; null where a long cannot hold it."""
        size = ((self.n * self.centred(x)) ** 2).sum(1)
        with np.errstate(over="ignore"):
            # Integers wrap around, which the last sum undoes if the result fits.
            away = x * np.int64(self.n) - self.sums
            return pa.array((away * away).sum(1), mask=size > 2.0**63 * (1 - 1e-9))


def _moments(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(width + 1, np.int64)
    for batch in batches:
        total += np.append(len(batch), matrix(batch.column("x"), width).sum(0))
    yield as_slots(total)


def _gram(width: int, size: int, view: Callable[[np.ndarray], np.ndarray], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((size, size))
    for batch in batches:
        rows = view(matrix(batch.column("x"), width))
        total += rows.T @ rows
    yield as_slots(total)


def gram(points: DataFrame, width: int, size: int, view: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The Gram matrix of ``size`` numbers that ``view`` makes of each vector, over all vectors."""
    return summed(points.mapInArrow(partial(_gram, width, size, view), "slot long, value double"), size * size).reshape(size, size)


def _cholesky(product: np.ndarray, shifted: bool) -> np.ndarray:
    """Upper triangular R with R'R = ``product``, which is shifted first or where it has no factor as it is."""
    try:
        return np.linalg.cholesky(product + shifted * SHIFT * np.trace(product) * np.eye(len(product))).T
    except np.linalg.LinAlgError:
        if shifted:
            raise
        return _cholesky(product, True)


def fit(points: DataFrame, width: int, components: int = COMPONENTS) -> Whitening:
    """Principal components of (x array<long>) rows, all ``width`` long.

    Directions without variance are no components, so equal vectors, a single one or none give none.
    The entry of a component that is largest in size is positive.
    """
    n, *sums = summed(points.mapInArrow(partial(_moments, width), "slot long, value long"), width + 1).tolist()
    out = Whitening(n, np.array(sums, np.int64), np.zeros((0, width)), np.zeros(0), 0.0)
    factor = np.eye(width)
    for k in range(PASSES):
        inverse = np.linalg.inv(factor)
        product = gram(points, width, width, lambda x: out.centred(x) @ inverse)
        if not product.any():
            return out
        factor = _cholesky(product, k == 0) @ factor
    _, sizes, directions = np.linalg.svd(factor)
    variances = sizes**2 / n
    kept = min(components, int((variances > RANK * variances[0]).sum()))
    directions = directions[:kept]
    signs = np.sign(directions[np.arange(kept), np.abs(directions).argmax(1)])
    return Whitening(n, out.sums, directions * signs[:, None], variances[:kept], float(variances.sum()))


def _apply(width: int, model: Whitening, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = matrix(batch.column("x"), width)
        white = model(x)
        rows = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1], white.ravel())
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), model.deviation(x), rows], ["vec_id", "deviation", "whitened"])


def whiten(points: DataFrame, width: int, model: Whitening) -> DataFrame:
    """(vec_id, deviation, whitened): each vector's components, divided by their standard deviations."""
    return points.mapInArrow(partial(_apply, width, model), "vec_id long, deviation long, whitened array<double>")


def integer_vectors(vectors: DataFrame, scale: int = 1024, offset: int = 100_000) -> tuple[DataFrame, int]:
    """Usable rows of (vec_id, embedding) as (vec_id, x), entries floor(scale * c) + offset, and their length.

    Null vectors and those with null or non-finite entries are left out, and so are those whose length
    is not the most common one.  Repeated rows and ids count as often as they occur.
    """
    whole = finite_vectors(vectors)
    lengths = whole.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = lengths.width if lengths else 0
    integer = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale) + offset)
    points = whole.filter(F.size("embedding") == width).select(F.col("vec_id").cast("long").alias("vec_id"), integer.alias("x"))
    return saved(points, "vectors-whole"), width


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each vector and component: (vec_id, component, n, deviation, whitened, explained, identity_error)."""
    ship_package(spark)
    points, width = integer_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    model = fit(points, width)
    kept = len(model.variances)
    error = np.abs(gram(points, width, kept, model) / max(model.n, 1) - np.eye(kept)).max(initial=0.0)
    explained = F.array(*[F.lit(float(e)) for e in model.variances / (model.total_variance or 1.0)]).cast("array<double>")
    rows = whiten(points, width, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"),
    )

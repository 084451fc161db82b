"""Clusters of vectors around centroids, in exact integer arithmetic.

Vectors are cut into pieces of two components.  A block of vectors holds far fewer different pieces
than vectors, so it is stored as a dictionary of its pieces and a code for each place.  A round then
measures each different piece once, and a vector's distance is the sum of what its codes stand for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwarp.session import ship_package
from gridwarp.tables import read_table

from .common import as_slots, finite_vectors, matrix, saved, summed

DIMENSIONS = 64
CLUSTERS = 16
ROUNDS = 3
#: A component x becomes floor(SCALE * x).
SCALE = 64
#: Vectors that share a dictionary.
BLOCK = 8192
#: Larger components count as this much, so that no distance leaves the range of a long.
LARGEST = 1 << 27

CODED = "vec_ids array<long>, codes array<int>, pieces array<long>, sizes array<int>"


@dataclass
class Coded:
    """A block of vectors: its different pieces, place after place, and each vector's piece at each place."""

    codes: np.ndarray
    pieces: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Coded:
        pairs = np.pad(vectors, ((0, 0), (0, vectors.shape[1] % 2))).astype(np.int32).view(np.int64)
        found = [np.unique(place, return_inverse=True) for place in pairs.T]
        sizes = np.array([len(pieces) for pieces, _ in found], np.int32)
        codes = np.stack([code for _, code in found]) + (np.cumsum(sizes) - sizes)[:, None]
        return cls(codes.astype(np.int32), np.concatenate([pieces for pieces, _ in found]), sizes)

    def split(self) -> np.ndarray:
        return self.pieces.view(np.int32).reshape(-1, 2).astype(np.int64)

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector the nearest centroid, the first one in a tie, and its squared distance."""
        places = np.pad(centroids, ((0, 0), (0, centroids.shape[1] % 2))).reshape(len(centroids), -1, 2)
        away = self.split()[:, None] - np.repeat(places.swapaxes(0, 1), self.sizes, axis=0)
        table = (away * away).sum(2)
        distance = np.zeros((self.codes.shape[1], len(centroids)), np.int64)
        for codes in self.codes:
            distance += table[codes]
        cluster = distance.argmin(1)
        return cluster, distance[np.arange(len(cluster)), cluster]

    def sums(self, cluster: np.ndarray, clusters: int, dimensions: int) -> np.ndarray:
        """Per cluster the number of its vectors, then the sum of each component, from how often each piece occurs."""
        uses = np.bincount((cluster * len(self.pieces) + self.codes).ravel(), minlength=clusters * len(self.pieces)).reshape(clusters, -1, 1)
        sums = np.add.reduceat(uses * self.split(), np.cumsum(self.sizes) - self.sizes, axis=1).reshape(clusters, -1)
        return np.hstack([np.bincount(cluster, minlength=clusters)[:, None], sums[:, :dimensions]])


def _encode(dimensions: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            part = batch.slice(at, BLOCK)
            coded = Coded.of(matrix(part.column("x"), dimensions))
            columns = (part.column("vec_id"), coded.codes.ravel(), coded.pieces, coded.sizes)
            names = ["vec_ids", "codes", "pieces", "sizes"]
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(values)], pa.array(values)) for values in columns], names)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Coded]]:
    for batch in batches:
        for ids, *columns in zip(*(batch.column(name) for name in ("vec_ids", "codes", "pieces", "sizes"))):
            codes, pieces, sizes = (values.values.to_numpy() for values in columns)
            yield ids.values, Coded(codes.reshape(len(sizes), -1), pieces, sizes)


def _move(centroids: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    for _, coded in _blocks(batches):
        total += coded.sums(coded.nearest(centroids)[0], *centroids.shape)
    yield as_slots(total)


def _assign(centroids: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, coded in _blocks(batches):
        cluster, distance = coded.nearest(centroids)
        yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])


def cluster(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Assign (vec_id, embedding) rows to centroids: (vec_id, cluster, distance) and the centroids.

    Vectors of another length, null ones and those with null or non-finite entries are left out.  The
    first centroids are the vectors whose ids come first by SHA-256; ids that repeat stand for rows of
    their own, and rows without an id come last.  With fewer vectors than ``clusters`` there are fewer
    centroids, and none for an empty table.  A centroid that loses all its vectors stays where it is.
    """
    ship_package(vectors.sparkSession)
    whole = finite_vectors(vectors.filter(F.size("embedding") == dimensions))
    integer = F.transform("embedding", lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)))
    points = whole.select(F.col("vec_id").cast("long").alias("vec_id"), integer.alias("x"))
    first = points.orderBy(F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "x").limit(clusters)
    centroids = np.array([row.x for row in first.collect()], np.int64).reshape(-1, dimensions)
    coded = saved(points.mapInArrow(partial(_encode, dimensions), CODED), "vectors-coded")
    for _ in range(rounds):
        total = summed(coded.mapInArrow(partial(_move, centroids), "slot long, value long"), centroids.size + len(centroids))
        count, sums = np.split(total.reshape(len(centroids), dimensions + 1), [1], axis=1)
        centroids = np.where(count > 0, sums // np.maximum(count, 1), centroids)
    return coded.mapInArrow(partial(_assign, centroids), "vec_id long, cluster int, distance long"), centroids


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector with its cluster: (vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)."""
    found, centroids = cluster(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    found = saved(found, "vectors-assigned")
    names = [(k, ",".join(map(str, centroid))) for k, centroid in enumerate(centroids.tolist())]
    names = spark.createDataFrame(names, "cluster int, centroid string")
    sums = {row.cluster: row.inertia for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    inertia = spark.createDataFrame([(k, v, sum(sums.values())) for k, v in sums.items()], "cluster int, cluster_inertia long, inertia long")
    per_cluster = names.join(inertia, "cluster").select("cluster", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))
    # One row a cluster, so its size has a bound.
    return found.join(F.broadcast(per_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

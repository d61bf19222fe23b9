"""Clusters of embedding vectors around centroids, in exact whole numbers.

Vectors are scaled to integers, so every distance, sum and tie is exact and a
cluster doesn't depend on how Spark deals out the rows.

Comparing each vector with each centroid over all components is most of the work.
An *n-simplex projection* saves it: the distances from a vector to a few pivots are
measured once and kept as the coordinates of the apex of a simplex over the pivots.
For two vectors, the distance between their apexes never exceeds the true distance,
and with one apex mirrored to the other side of the base it never falls below.
Centroids whose lower bound is above another one's upper bound can't be the nearest;
only the others are compared component by component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.rows import Scratch, id_type, pick
from marketlens.session import materialize

PIVOTS = 8
LARGEST = 1 << 26  # components beyond it count as this much, so that distances fit 64 bits
SLACK = 1e-3  # share of a distance by which rounding may move a bound


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``a`` to every row of ``b``."""
    return np.stack([((a - row) ** 2).sum(axis=1) for row in b], axis=1)


class Simplex:
    """Pivots among ``vectors``, and the apex coordinates of other vectors over them."""

    def __init__(self, vectors: np.ndarray):
        rest = (vectors - vectors[0]).astype(float)
        chosen, widest = [0], np.linalg.norm(rest, axis=1).max()
        while len(chosen) < PIVOTS:
            # the pivot farthest from the plane through those already chosen
            height = np.linalg.norm(rest, axis=1)
            top = int(height.argmax())
            if height[top] <= 0.01 * widest:
                break
            chosen.append(top)
            axis = rest[top] / height[top]
            rest = rest - np.outer(rest @ axis, axis)
        self.pivots = vectors[chosen]
        edges = (self.pivots[1:] - self.pivots[0]).astype(float)
        self.lengths = (edges ** 2).sum(axis=1)
        self.base = np.linalg.cholesky(edges @ edges.T)

    def apexes(self, points: np.ndarray) -> np.ndarray:
        far = squared_distances(points, self.pivots).astype(float)
        flat = np.linalg.solve(self.base, ((far[:, :1] - far[:, 1:] + self.lengths) / 2).T).T
        height = np.sqrt(np.maximum(far[:, 0] - (flat ** 2).sum(axis=1), 0))
        return np.column_stack([flat, height])


def distance_bounds(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of all distances between vectors with apexes ``a`` and ``b``."""
    base = ((a[:, None, :-1] - b[None, :, :-1]) ** 2).sum(axis=2)
    heights, others = a[:, None, -1], b[None, :, -1]
    return np.sqrt(base + (heights - others) ** 2), np.sqrt(base + (heights + others) ** 2)


def nearest(points: np.ndarray, apexes: np.ndarray, centroids: np.ndarray,
            tops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each point's nearest centroid; ties go to the smaller number."""
    low, high = distance_bounds(apexes, tops)
    slack = SLACK * (1 + high.max(axis=1, keepdims=True))
    row, centroid = np.nonzero(low <= high.min(axis=1, keepdims=True) + slack)
    exact = np.full(low.shape, np.iinfo(np.int64).max)
    exact[row, centroid] = ((points[row] - centroids[centroid]) ** 2).sum(axis=1)
    best = exact.argmin(axis=1)
    return best, exact[np.arange(len(best)), best]


def _whole(vectors: pa.Array, size: int, scale: int) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
    return np.clip(np.floor(values * scale), -LARGEST, LARGEST).astype(np.int64)


def _mapped(df: DataFrame, schema: str, run: Callable[[pa.RecordBatch], list]) -> DataFrame:
    names = [field.split()[0] for field in schema.split(", ")]

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(run(batch), names)

    return df.mapInArrow(batches, schema)


def _packed(values: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in values], pa.binary())


def _unpacked(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64,
                    seed: int = 1, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of every usable vector.

    Vectors take part that have exactly ``size`` components, none NULL or non-finite;
    a component ``x`` counts as ``floor(scale * x)``.  Centroids start as the vectors
    with the smallest SHA-256 of ``"<seed>:<vec_id>"`` (vectors without an id come last)
    and move to the floor of their vectors' mean in each round; a centroid without
    vectors stays.  Distances are squared.  Repeated rows count each time, and an
    empty table gives an empty result.
    """
    usable = (pick(vectors, vec_id=vec_id, embedding=embedding)
              .where(F.size("embedding") == size)
              .where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = usable.orderBy(draw.asc_nulls_last(), "embedding").limit(clusters).select("embedding").toArrow()
    centroids = _whole(first["embedding"].combine_chunks(), size, scale)
    if not len(centroids):
        centroids = np.zeros((1, size), np.int64)
    simplex, scratch = Simplex(centroids), Scratch()

    def project(batch: pa.RecordBatch) -> list:
        points = _whole(batch.column(1), size, scale)
        return [batch.column(0), _packed(points.astype(np.int32)), _packed(simplex.apexes(points))]

    kind = id_type(usable, "vec_id")
    points = scratch.store(_mapped(usable, f"vec_id {kind}, point binary, apex binary", project), "vector-apexes")
    for _ in range(rounds):
        centroids = _moved(points.select("point", "apex"), centroids, simplex.apexes(centroids))
    tops = simplex.apexes(centroids)

    def assign(batch: pa.RecordBatch) -> list:
        cluster, distance = nearest(_unpacked(batch.column(1), np.int32).astype(np.int64),
                                    _unpacked(batch.column(2), float), centroids, tops)
        return [batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)]

    assigned = materialize(_mapped(points, f"vec_id {kind}, cluster int, distance bigint", assign), "vector-clusters")
    scratch.discard()
    sums = {r["cluster"]: r["total"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    facts = [(c, total, sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
             for c, total in sums.items()]
    known = vectors.sparkSession.createDataFrame(
        facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return (assigned.join(F.broadcast(known), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def _moved(points: DataFrame, centroids: np.ndarray, tops: np.ndarray) -> np.ndarray:
    """The centroids after one round.  A task sends one sum per centroid and component."""
    count, size = centroids.shape

    def add(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, size + 1), np.int64)
        for batch in source:
            if not batch.num_rows:
                continue
            values = _unpacked(batch.column(0), np.int32).astype(np.int64)
            cluster, _ = nearest(values, _unpacked(batch.column(1), float), centroids, tops)
            for c in np.unique(cluster):
                mine = values[cluster == c]
                sums[c] += np.append(mine.sum(axis=0), len(mine))
        place = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place])], ["place", "total"])

    totals = points.mapInArrow(add, "place bigint, total bigint").groupBy("place").agg(F.sum("total").alias("total"))
    sums = np.zeros(count * (size + 1), np.int64)
    for row in totals.collect():
        sums[row["place"]] = row["total"]
    sums = sums.reshape(count, size + 1)
    filled = sums[:, -1:] > 0
    return np.where(filled, sums[:, :-1] // np.maximum(sums[:, -1:], 1), centroids)

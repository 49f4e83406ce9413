"""Exact k-means on integer-quantized vectors, using hyperplane tests to find nearest centroids.

The hyperplane bisecting two centroids has an integer normal and threshold, so one sign test tells
which is nearer. Each centroid is compared with the best so far, and the distance is computed only
for the nearest. The arithmetic is exact, so the result does not depend on partitioning or retries.

Each iteration is one scan. Tasks pre-aggregate their vectors, so only partial sums are shuffled,
regardless of cluster size. Values too large for 64 bits are handled as Python integers; a distance
or inertia that overflows a long is null.

Vectors that are null, have the wrong length, or contain a null or non-finite component are dropped.
The remaining rows are not deduplicated. When selecting initial centroids, rows with the same id are
ordered by their components, and null ids sort last. Ties go to the lower centroid index. With fewer
vectors than clusters, every vector becomes an initial centroid. Other columns are ignored, and
empty input gives an empty result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import find_runs, stable_argsort
from holdfast.llm.batches import Columns, map_stream
from holdfast.llm.tables import checkpoint_table
from holdfast.operators.frames import create_small_table

# Every task holds the normals of all centroid pairs in memory; this caps them at 128 MB.
MAX_NORMAL_COMPONENTS = 1 << 24
_MAX_LONG = 2**63 - 1
_DIGIT_BITS = 62


def _downcast_if_safe(integers: np.ndarray) -> np.ndarray:
    """Cast integral values to int64 if their dot products cannot overflow, else to Python ints."""
    if np.abs(integers).max(initial=0) <= math.isqrt(
        _MAX_LONG // (4 * integers.shape[1])
    ):
        return integers.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(integers)


def _quantize(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int, scale: int
) -> np.ndarray:
    components = np.asarray(pc.list_flatten(embeddings), np.float64).reshape(
        -1, dimensions
    )
    # Doubles this large are already integral, and scaling them as floats could overflow.
    is_large = np.abs(components) >= 2.0**53
    points = _downcast_if_safe(np.floor(components * np.where(is_large, 1, scale)))
    points[is_large] *= scale
    return points


def _long_or_null(number: int | None) -> int | None:
    return None if number is None or number > _MAX_LONG else int(number)


class CentroidHyperplanes:
    """The bisecting hyperplanes of all centroid pairs.

    Point x is strictly nearer to centroid b than to a iff `normals[b, a] . x > thresholds[b, a]`.
    """

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        squared_norms = (centroids * centroids).sum(axis=1)
        self.normals = 2 * (centroids[:, None] - centroids)
        self.thresholds = squared_norms[:, None] - squared_norms

    def winners(self, points: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centroid, using k - 1 sign tests."""
        labels = np.zeros(len(points), np.int32)
        for candidate in range(1, len(self.centroids)):
            projections = np.einsum(
                "ij,ij->i", self.normals[candidate].take(labels, 0), points
            )
            labels[projections > self.thresholds[candidate].take(labels)] = candidate
        return labels

    def distances(self, points: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to its assigned centroid."""
        residuals = points - self.centroids.take(labels, 0)
        return np.einsum("ij,ij->i", residuals, residuals)


@dataclass(frozen=True)
class Clustering:
    """A k-means model with integer `centroids`, one per row, quantized as floor(`scale` * x)."""

    centroids: np.ndarray
    scale: int

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        *,
        dimensions: int = 64,
        clusters: int = 16,
        rounds: int = 3,
        scale: int = 64,
        seed: int = 1,
    ) -> "Clustering":
        """Fit k-means to `vectors` (`vec_id`, `embedding`).

        The initial centroids are the vectors with the smallest SHA-256 of `seed:vec_id`. Each
        iteration sets a centroid to the floor of its cluster's mean; empty clusters keep theirs.
        """
        if (
            min(clusters, dimensions) < 1
            or clusters**2 * dimensions > MAX_NORMAL_COMPONENTS
        ):
            raise ValueError(
                f"clusters**2 * dimensions must be 1 to {MAX_NORMAL_COMPONENTS}"
            )
        sort_key = F.sha2(
            F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
        )
        candidates = _filter_valid_vectors(vectors, dimensions).orderBy(
            sort_key.asc_nulls_last(), "embedding"
        )
        initial_centroids = candidates.limit(clusters).toArrow()["embedding"]
        model = cls(_quantize(initial_centroids, dimensions, scale), scale)
        for _ in range(rounds):
            model = model.improved(vectors)
        return model

    def improved(self, vectors: DataFrame) -> "Clustering":
        """Run one k-means iteration and return the updated model."""
        schema = "cluster int, place int, digits array<long>"
        partial_sums = map_stream(self._members(vectors), self._partial_sums, schema)
        digits = partial_sums.selectExpr(
            "cluster", "place", "posexplode(digits) AS (axis, digit)"
        )
        totals = digits.groupBy("cluster", "axis", "place").agg(
            F.expr("sum(digit::decimal(38))")
        )
        sums = self._no_sums()
        for cluster, axis, place, digit in totals.collect():
            sums[cluster, axis] += int(digit) << _DIGIT_BITS * place
        centroids = self.centroids.astype(object)
        non_empty = sums[:, -1] > 0
        centroids[non_empty] = sums[non_empty, :-1] // sums[non_empty, -1:]
        return replace(self, centroids=_downcast_if_safe(centroids))

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Return `vec_id`, `cluster`, and quantized squared `distance` for each valid vector."""
        schema = "vec_id long, cluster int, distance long"
        return map_stream(self._members(vectors), self._assignments, schema)

    def report(self, vectors: DataFrame) -> DataFrame:
        """Return the output of `assign` with `cluster_inertia`, `inertia`, and `centroid` added.

        The inertia columns sum the distances per cluster and overall. The centroid is formatted as
        comma-separated decimal integers.
        """
        assignments = checkpoint_table(self.assign(vectors))
        inertia_expr = F.expr(
            "if(count(distance) = count(*), sum(distance::decimal(38)), NULL)"
        )
        sums = {
            i: _long_or_null(value)
            for i, value in assignments.groupBy("cluster").agg(inertia_expr).collect()
        }
        inertia = None if None in sums.values() else _long_or_null(sum(sums.values()))
        rows = (
            (i, sums[i], inertia, ",".join(map(str, self.centroids[i]))) for i in sums
        )
        schema = "cluster int, cluster_inertia long, inertia long, centroid string"
        cluster_stats = create_small_table(vectors.sparkSession, rows, schema)
        enriched = assignments.join(F.broadcast(cluster_stats), "cluster")
        return enriched.select(*assignments.columns, *cluster_stats.columns[1:])

    def _members(self, vectors: DataFrame) -> DataFrame:
        num_clusters, dimensions = self.centroids.shape
        return _filter_valid_vectors(vectors, dimensions).filter(
            F.lit(num_clusters > 0)
        )

    def _no_sums(self) -> np.ndarray:
        """Return a zeroed accumulator for each cluster: component sums, then the vector count."""
        return np.zeros(np.add(self.centroids.shape, (0, 1)), object)

    def _points(self, batch: pa.RecordBatch) -> np.ndarray:
        return _quantize(batch["embedding"], self.centroids.shape[1], self.scale)

    def _partial_sums(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield a partition's per-cluster sums, split into signed digits of `_DIGIT_BITS` bits."""
        hyperplanes = CentroidHyperplanes(self.centroids)
        sums = self._no_sums()
        for points in map(self._points, batches):
            labels = hyperplanes.winners(points)
            order = stable_argsort(labels)
            starts, counts = find_runs(labels[order])
            batch_sums = np.column_stack(
                [np.add.reduceat(points[order], starts), counts]
            )
            sums[labels[order[starts]]] += batch_sums.astype(object)
        signs = np.where(sums < 0, -1, 1)
        remaining = np.abs(sums)
        place = 0
        while len(clusters := np.flatnonzero((remaining > 0).any(axis=1))):
            digits = (signs * (remaining % 2**_DIGIT_BITS).astype(np.int64))[clusters]
            yield {
                "cluster": clusters,
                "place": [place] * len(clusters),
                "digits": list(digits),
            }
            remaining = remaining >> _DIGIT_BITS
            place = place + 1

    def _assignments(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        hyperplanes = CentroidHyperplanes(self.centroids)
        for batch in batches:
            points = self._points(batch)
            labels = hyperplanes.winners(points)
            distances = hyperplanes.distances(points, labels)
            if distances.dtype == object:
                distances = list(map(_long_or_null, distances))
            yield {"vec_id": batch["vec_id"], "cluster": labels, "distance": distances}


def _filter_valid_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    all_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return df.filter(f"size(embedding) = {dimensions} AND {all_finite}")

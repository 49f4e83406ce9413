"""Test nearest-centroid assignment and clustering against a reference integer k-means."""

import hashlib
import math
from fractions import Fraction

import numpy as np
import pytest

from holdfast.llm.clustering import Clustering, CentroidHyperplanes
from holdfast.operators.frames import create_small_table
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows_equal

INVALID_VECTORS = [
    None,
    [],
    [1.0],
    [1.0, 2.0, 3.0, 4.0],
    [0.0, None, 1.0],
    [math.nan] * 3,
    [math.inf] * 3,
]


def nearest(point, centroids):
    distances = [
        sum((x - c) ** 2 for x, c in zip(point, centroid)) for centroid in centroids
    ]
    return distances.index(min(distances)), min(distances)


def reference_k_means(rows, num_clusters):
    def seed_sort_key(row):
        return (
            "~"
            if row[0] is None
            else hashlib.sha256(f"1:{row[0]}".encode()).hexdigest()
        ), row[1]

    rows = sorted(rows, key=seed_sort_key)
    points = [[math.floor(64 * Fraction(x)) for x in vector] for _, vector in rows]
    centroids = points[:num_clusters]
    for _ in range(3):
        labels = [nearest(point, centroids)[0] for point in points]
        for cluster_id in set(labels):
            members = [
                point for point, label in zip(points, labels) if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(axis) // len(members) for axis in zip(*members)
            ]
    assignments = [nearest(point, centroids) for point in points]
    for (vec_id, _), (cluster_id, distance) in zip(rows, assignments):
        sums = (
            distance,
            sum(d for label, d in assignments if label == cluster_id),
            sum(d for _, d in assignments),
        )
        nullable_sums = (value if value < 2**63 else None for value in sums)
        yield vec_id, cluster_id, *nullable_sums, ",".join(
            map(str, centroids[cluster_id])
        )


def report(spark, rows, num_clusters, partitions=3):
    df = create_small_table(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(partitions)
    df = with_conflicting_columns(df, "cluster", "distance", "centroid")
    return Clustering.fit(df, dimensions=3, clusters=num_clusters).report(df)


def test_assigns_nearest_centroid_and_breaks_ties_by_lowest_index():
    rng = np.random.default_rng(0)
    points = rng.integers(-2, 3, (2_000, 3))
    centroids = rng.integers(-1, 2, (16, 3))
    hyperplanes = CentroidHyperplanes(centroids)
    labels = hyperplanes.winners(points)
    expected = [nearest(point, centroids.tolist()) for point in points.tolist()]
    assert list(zip(labels, hyperplanes.distances(points, labels))) == expected


@pytest.mark.parametrize("partitions", [1, 7])
def test_matches_reference_with_duplicate_points_and_empty_clusters(
    spark, like_a_cluster, partitions
):
    points = np.random.default_rng(1).normal(size=(300, 3)) / 20
    points[::3] = points[0]
    rows = [
        *enumerate(points.tolist(), -100),
        (None, [0.5, -0.0, -1e-9]),
        *[(5, [0.0] * 3)] * 2,
    ]
    actual = report(
        spark, [*rows, *enumerate(INVALID_VECTORS)], 16, partitions
    ).collect()
    assert_rows_equal(actual, reference_k_means(rows, 16))
    assert len({row.cluster for row in actual}) < 16


@pytest.mark.parametrize("size", [2e7, 1e17, 1.7e308])
def test_large_components_stay_exact_and_long_overflow_returns_null(spark, size):
    points = np.random.default_rng(2).uniform(-1, 1, (40, 3)) * ([[1], [size]] * 20)
    rows = list(enumerate(points.tolist()))
    assert_rows_equal(report(spark, rows, 4), reference_k_means(rows, 4))


@pytest.mark.parametrize(
    "rows", [[], [(None, [1.0] * 3), (2, [2.0] * 3), (2, [-1.0] * 3)]]
)
def test_fewer_vectors_than_clusters(spark, rows):
    assert_rows_equal(
        report(spark, [*rows, *enumerate(INVALID_VECTORS)], 16),
        reference_k_means(rows, 16),
    )
    assert report(spark, [], 16).collect() == []

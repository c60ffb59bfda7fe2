from itertools import product

import numpy as np
import pytest

from starloom.operators.kmeans import fit_kmeans
from starloom.operators.scaling import IDENTITY_BOUNDS, Bounds, compute_feature_bounds
from tests.support import collect_sorted_rows, create_df

UNSCALED_FEATURES = {"x": IDENTITY_BOUNDS, "y": IDENTITY_BOUNDS}


def create_points_df(spark, points):
    return create_df(spark, [(int(x), int(y)) for x, y in points], "x long, y long")


def fit_unscaled_kmeans(points_df, k):
    return fit_kmeans(points_df, UNSCALED_FEATURES, [k], seed=405)[k]


def compute_inertia(clustering):
    return sum(cluster.squared_distance for cluster in clustering.clusters)


def test_recovers_highly_imbalanced_clusters(spark):
    rng = np.random.default_rng(0)
    sizes_by_centre = {
        (-4000, 100): 30,
        (100, 100): 2000,
        (100, 3000): 200,
        (5000, 5000): 3,
    }
    points = np.concatenate(
        [rng.normal(centre, 20, (size, 2)) for centre, size in sizes_by_centre.items()]
    )
    clusters = fit_unscaled_kmeans(create_points_df(spark, points), 4).clusters
    assert sorted(cluster.members for cluster in clusters) == sorted(
        sizes_by_centre.values()
    )
    assert [cluster.centre for cluster in clusters] == sorted(
        cluster.centre for cluster in clusters
    )


def test_inertia_is_close_to_brute_force_optimum(spark):
    points = np.random.default_rng(1).integers(0, 100, (8, 2))
    min_inertia = min(
        sum(
            points[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )
        for labels in map(np.array, product(range(3), repeat=len(points)))
    )
    assert (
        compute_inertia(fit_unscaled_kmeans(create_points_df(spark, points), 3))
        <= 1.05 * min_inertia
    )


def test_separates_close_clusters_far_from_origin(spark):
    points = [
        (10**6 + offset + jitter, 10**6)
        for offset in (0, 100, 200)
        for jitter in (0, 1, 2)
    ]
    clusters = fit_unscaled_kmeans(create_points_df(spark, points), 3).clusters
    assert [cluster.centre[0] - 10**6 for cluster in clusters] == [1, 101, 201]


def test_recovers_clusters_at_multiple_scales(spark):
    inliers = np.random.default_rng(3).integers(0, 30, (5000, 2))
    outliers = [
        (1000**power + offset, 0) for power in (1, 2, 3) for offset in (0, 10_000)
    ]
    clusters = fit_unscaled_kmeans(
        create_points_df(spark, [*inliers, *outliers]), 7
    ).clusters
    assert [cluster.members for cluster in clusters] == [5000, 1, 1, 1, 1, 1, 1]


def test_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="not settled"):
        fit_kmeans(
            create_points_df(spark, [(0, 0), (1, 1)]),
            UNSCALED_FEATURES,
            [2],
            seed=405,
            max_passes=0,
        )


def test_cluster_count_is_capped_at_distinct_point_count(spark):
    clustering = fit_unscaled_kmeans(
        create_points_df(spark, [(0, 0), (0, 0), (5, -5)]), 7
    )
    assert [(cluster.centre, cluster.members) for cluster in clustering.clusters] == [
        ((0, 0), 2),
        ((5, -5), 1),
    ]
    assert fit_unscaled_kmeans(create_points_df(spark, []), 7).clusters == []


def test_centres_are_independent_of_partitioning(spark):
    points_df = create_points_df(
        spark, np.random.default_rng(2).lognormal(4, 1.5, (1500, 2))
    )
    first, second = (
        fit_unscaled_kmeans(points_df.repartition(num_partitions, "x"), 5).clusters
        for num_partitions in (1, 7)
    )
    assert [cluster.centre for cluster in first] == [
        cluster.centre for cluster in second
    ]


def test_scaling_does_not_clip_and_maps_constant_feature_to_zero(spark):
    feature_bounds = compute_feature_bounds(
        create_points_df(spark, [(10, 3), (20, 3)]), ["x", "y"]
    )
    assert feature_bounds == {"x": Bounds(10, 20), "y": Bounds(3, 3)}
    scaled_df = create_points_df(spark, [(30, 9)]).select(
        *(bounds.scale(name) for name, bounds in feature_bounds.items())
    )
    assert collect_sorted_rows(scaled_df) == [pytest.approx((2, 0))]

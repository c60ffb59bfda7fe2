"""Low-dimensional k-means that fits several values of k at once in a few passes over the data.

Centroids are initialized with k-means|| (Bahmani et al., 2012). Each pass samples candidates from the input points,
weighted by squared distance to the existing candidates, until the candidates approximate the data much better than
k centroids can. The best of several k-means++ runs on the weighted candidates is then close to the optimum. Finally,
Lloyd's algorithm runs over all points until convergence, with each pass shared by all values of k.

MLlib's ``KMeans`` takes dozens of passes for each k, may leave clusters empty, and produces different clusters when
the same rows are partitioned differently. Here sampling is hash-based and sums are exact for integer or decimal
features, so the centroids depend only on the data and the seed.
"""

from __future__ import annotations

import itertools
import json
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starloom.functions.sampling import uniform_hash
from starloom.operators.scaling import Bounds

Point = tuple[float, ...]

_CANDIDATES_PER_CENTROID = 8
# Stop sampling once the summed squared distance to the candidates is within this fraction of their clustering cost.
_CANDIDATE_SPREAD = 0.25
_SEEDING_RUNS = 10
_GROUP_SIZE = 8
# Converged once updating the centroids would reduce the summed squared distance by less than this fraction.
_TOLERANCE = 5e-3


class Cluster(NamedTuple):
    """A centroid in scaled units, the number of points assigned to it, and their summed squared distance."""

    centre: Point
    members: int
    squared_distance: float


@dataclass(frozen=True)
class Clustering:
    """Non-empty clusters, indexed from 0 in ascending centroid order, over features scaled by ``bounds``."""

    bounds: Mapping[str, Bounds]
    clusters: Sequence[Cluster]

    def assign(self, points: DataFrame) -> DataFrame:
        """Add the nearest ``cluster_no`` (the lowest on a tie), its ``centre`` and the ``squared_distance`` to it."""
        centroids = [cluster.centre for cluster in self.clusters]
        return _assign_nearest_centroid(points, self.bounds, [centroids]).drop("model")


def fit_kmeans(
    points: DataFrame,
    bounds: Mapping[str, Bounds],
    k_values: Iterable[int],
    seed: int,
    max_passes: int = 300,
) -> dict[int, Clustering]:
    """Fit a clustering for each k on the non-null features named in ``bounds``. ``points`` is scanned several times.

    A clustering has fewer than k clusters only if there are fewer than k distinct points. Raises ``RuntimeError``
    if any clustering has not converged after ``max_passes``.
    """
    fitted = {k: Clustering(bounds, []) for k in k_values}
    unconverged = _init_centroids(points, bounds, list(fitted), seed)
    for num_passes in itertools.count():
        if not unconverged:
            return fitted
        if num_passes == max_passes:
            raise RuntimeError(
                f"K-means has not settled for k in {sorted(unconverged)} after {num_passes} passes."
            )
        step_results = zip(
            unconverged, _run_lloyd_step(points, bounds, list(unconverged.values()))
        )
        unconverged = {}
        for k, (clusters, means) in step_results:
            fitted[k] = Clustering(bounds, clusters)
            cost = sum(cluster.squared_distance for cluster in clusters)
            cost_reduction = sum(
                cluster.members * math.dist(cluster.centre, mean) ** 2
                for cluster, mean in zip(clusters, means)
            )
            if len(clusters) < k and cost > 0:
                unconverged[k] = sorted(
                    [*means, _find_farthest_point(points, fitted[k])]
                )
            elif cost_reduction > _TOLERANCE * cost:
                unconverged[k] = sorted(means)


def _scale_features(bounds: Mapping[str, Bounds]) -> Column:
    return F.array(*(limits.scale(name) for name, limits in bounds.items()))


def _assign_nearest_centroid(
    points: DataFrame, bounds: Mapping[str, Bounds], models: Sequence[Sequence[Point]]
) -> DataFrame:
    """Return one row per point and ``model`` (a list of centroids), with the point's nearest centroid in that model."""
    # Pad shorter models with centroids at infinity, which are never nearest, so one expression handles all models.
    max_k = max(1, *map(len, models))
    padded = [
        [*centroids, *[(math.inf,) * len(bounds)] * (max_k - len(centroids))]
        for centroids in models
    ]
    models_array = F.from_json(F.lit(json.dumps(padded)), "array<array<array<double>>>")
    distances_sql = ", ".join(
        " + ".join(
            f"pow(_point[{axis}] - _centres[{cluster_no}][{axis}], 2)"
            for axis in range(len(bounds))
        )
        for cluster_no in range(max_k)
    )
    return (
        points.withColumn("_point", _scale_features(bounds))
        .select("*", F.posexplode(models_array).alias("model", "_centres"))
        .selectExpr("*", f"array({distances_sql}) AS _distances")
        .selectExpr(
            "*",
            "int(array_position(_distances, array_min(_distances))) - 1 AS cluster_no",
        )
        .selectExpr(
            "*",
            "_centres[cluster_no] AS centre",
            "_distances[cluster_no] AS squared_distance",
        )
        .drop("_point", "_centres", "_distances")
    )


def _count_and_sums(features: Iterable[str], weight: Column) -> list[Column]:
    return [
        F.sum(weight).alias("members"),
        *(F.sum(F.col(name) * weight).alias(name) for name in features),
    ]


def _compute_centroid(row: Row, bounds: Mapping[str, Bounds]) -> Point:
    return tuple(
        limits.scale_value(float(Fraction(row[name]) / row.members))
        for name, limits in bounds.items()
    )


def _run_lloyd_step(
    points: DataFrame, bounds: Mapping[str, Bounds], models: Sequence[Sequence[Point]]
) -> list[tuple[list[Cluster], list[Point]]]:
    """Run one Lloyd iteration in a single pass and return each model's non-empty clusters and their means."""
    by_cluster = _assign_nearest_centroid(points, bounds, models).groupBy(
        "model", "cluster_no"
    )
    cluster_stats = by_cluster.agg(
        *_count_and_sums(bounds, F.lit(1)),
        F.sum("squared_distance").alias("squared_distance"),
    )
    results = [([], []) for _ in models]
    for row in sorted(cluster_stats.collect()):
        clusters, means = results[row.model]
        clusters.append(
            Cluster(
                models[row.model][row.cluster_no], row.members, row.squared_distance
            )
        )
        means.append(_compute_centroid(row, bounds))
    return results


def _find_farthest_point(points: DataFrame, clustering: Clustering) -> Point:
    farthest = (
        clustering.assign(points)
        .orderBy(F.desc("squared_distance"), *clustering.bounds)
        .first()
    )
    return tuple(
        limits.scale_value(float(farthest[name]))
        for name, limits in clustering.bounds.items()
    )


def _init_centroids(
    points: DataFrame, bounds: Mapping[str, Bounds], k_values: Sequence[int], seed: int
) -> dict[int, list[Point]]:
    """Sample candidates until they approximate the data well for every k, then cluster their Voronoi cell means."""
    distinct_points = points.groupBy(*bounds).agg(F.count("*").alias("copies"))
    sample_size = _CANDIDATES_PER_CENTROID * max(k_values, default=1)
    candidates = _weighted_sample(
        distinct_points, F.col("copies"), bounds, sample_size, seed
    )
    while candidates:
        sampling_weight = F.col("copies") * F.col("squared_distance")
        candidates += _weighted_sample(
            _with_nearest_candidate(distinct_points, bounds, candidates),
            sampling_weight,
            bounds,
            sample_size,
            seed + len(candidates),
        )
        agg_exprs = *_count_and_sums(bounds, F.col("copies")), F.sum(
            "squared_distance"
        ).alias("spread")
        cell_stats = sorted(
            _with_nearest_candidate(distinct_points, bounds, candidates)
            .groupBy("cell")
            .agg(*agg_exprs)
            .collect()
        )
        cell_means = np.array([_compute_centroid(row, bounds) for row in cell_stats])
        weights = np.array([row.members for row in cell_stats], dtype=float)
        best_runs = {
            k: _best_local_kmeans(cell_means, weights, k, seed) for k in k_values
        }
        if all(
            sum(row.spread for row in cell_stats) <= _CANDIDATE_SPREAD * cost
            for cost, _ in best_runs.values()
        ):
            return {
                k: sorted(map(tuple, centroids.tolist()))
                for k, (_, centroids) in best_runs.items()
            }
    return {}


def _weighted_sample(
    distinct_points: DataFrame,
    weight: Column,
    bounds: Mapping[str, Bounds],
    sample_size: int,
    seed: int,
) -> list[Point]:
    """Sample up to ``sample_size`` points in proportion to ``weight`` (Efraimidis and Spirakis, 2006)."""
    sort_key = -F.log1p(-uniform_hash(seed, *bounds)) / weight
    sample = (
        distinct_points.filter(weight > 0).orderBy(sort_key, *bounds).limit(sample_size)
    )
    return [
        tuple(point) for (point,) in sample.select(_scale_features(bounds)).collect()
    ]


def _with_nearest_candidate(
    distinct_points: DataFrame,
    bounds: Mapping[str, Bounds],
    candidates: Sequence[Point],
) -> DataFrame:
    """Add the index of the nearest candidate as ``cell``, and the ``squared_distance`` to it.

    There are too many candidates for one compiled expression, so they are searched in groups. The distinct points
    are already partitioned by their features, so selecting the best group needs no shuffle.
    """
    groups = [
        candidates[start : start + _GROUP_SIZE]
        for start in range(0, len(candidates), _GROUP_SIZE)
    ]
    cell = F.min_by(
        F.col("model") * _GROUP_SIZE + F.col("cluster_no"), "squared_distance"
    ).alias("cell")
    by_point = _assign_nearest_centroid(distinct_points, bounds, groups).groupBy(
        *distinct_points.columns
    )
    return by_point.agg(cell, F.min("squared_distance").alias("squared_distance"))


def _best_local_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple[float, np.ndarray]:
    rng = np.random.default_rng(seed)
    runs = [
        _run_local_lloyd(points, weights, _kmeans_plus_plus(points, weights, k, rng))
        for _ in range(_SEEDING_RUNS)
    ]
    return min(runs, key=lambda run: run[0])


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared distance matrix, with one row per centroid and one column per point."""
    return sum(
        np.subtract.outer(centroids[:, axis], points[:, axis]) ** 2
        for axis in range(points.shape[1])
    )


def _kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select initial centroids with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Each new centroid is the lowest-cost choice among a few points sampled by weighted squared distance.
    """
    centroid_indices = [rng.choice(len(points), p=weights / weights.sum())]
    point_costs = weights * _squared_distances(points, points[centroid_indices])[0]
    while len(centroid_indices) < k and point_costs.any():
        trial_indices = rng.choice(
            len(points), size=2 + int(math.log(k)), p=point_costs / point_costs.sum()
        )
        trial_costs = np.minimum(
            point_costs, weights * _squared_distances(points, points[trial_indices])
        )
        best_trial = trial_costs.sum(axis=1).argmin()
        centroid_indices.append(trial_indices[best_trial])
        point_costs = trial_costs[best_trial]
    return points[centroid_indices]


def _run_local_lloyd(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> tuple[float, np.ndarray]:
    cost = math.inf
    while True:
        distances = _squared_distances(points, centroids)
        previous_cost = cost
        cost = float(distances.min(axis=0) @ weights)
        if cost >= previous_cost * (1 - _TOLERANCE / 50):
            return cost, centroids
        assignments = distances.argmin(axis=0)
        cluster_weights = np.bincount(assignments, weights)
        sums = np.column_stack(
            [np.bincount(assignments, weights * values) for values in points.T]
        )
        centroids = (
            sums[cluster_weights > 0] / cluster_weights[cluster_weights > 0, None]
        )

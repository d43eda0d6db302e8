"""Outlier detection by k-nearest-neighbor (kNN) distance, without a fixed distance threshold.

A point's kNN distance (the ``reach`` column) is the distance to its ``max_neighbors``-th nearest neighbor, excluding
itself. The point is an outlier if and only if the distance threshold is below its kNN distance.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.operators.outliers import exact_outliers
from outskirts.operators.proximity import aggregate_by_location
from outskirts.operators.pyramid import CellPyramid
from outskirts.operators.sampling import reservoir_sample
from outskirts.parameters import require_fraction, require_integer
from outskirts.plans.joins import hint_by_size, materialize_by_size, salted_join
from outskirts.plans.ranking import top_per_group
from outskirts.plans.scratch import materialize_counted

PILOT_SIZE = 1000

_PILOT_SIGMAS = 4
_FINEST_GRID = 2.0**-48
_BIN_RATIO = 1.01


def most_isolated(points: DataFrame, max_neighbors: int, k: int) -> DataFrame:
    """Return the top ``k`` points by kNN distance (``reach``) with their ``rank``, breaking ties by lowest id."""
    require_integer("max_neighbors", max_neighbors, 0)
    require_integer("k", k, 1)
    knn_distances = _largest_knn_distances(
        points, CellPyramid(aggregate_by_location(points)), max_neighbors, k
    )
    top_k = top_per_group(knn_distances, [], [F.desc("dist2"), "point_id"], k)
    return points.join(
        hint_by_size(top_k.selectExpr("point_id", "rank", "sqrt(dist2) AS reach"), k),
        "point_id",
    )


def fit_distance(points: DataFrame, max_neighbors: int, share: float) -> DataFrame:
    """Find a distance threshold at which the fraction of outliers is at most ``share``.

    Returns one row with the distance ``d``, ``n_points`` and ``n_outliers``. ``d`` is at most 1% above the smallest
    such distance, and ``n_outliers`` is exact for it. Both are null if there are too few points for any of them to
    be an inlier.
    """
    require_integer("max_neighbors", max_neighbors, 0)
    require_fraction("share", share)
    pyramid = CellPyramid(aggregate_by_location(points))
    max_outliers = math.floor(Fraction(str(share)) * pyramid.total_weight)
    knn_distances = _largest_knn_distances(
        points, pyramid, max_neighbors, max_outliers + 1
    )

    # Safe to collect: the range of doubles bounds the number of logarithmic bins. A distance of 0 goes in the null bin.
    bins = (
        knn_distances.groupBy(F.floor(F.log(_BIN_RATIO**2, "dist2")))
        .agg(F.max("dist2"), F.count("*"))
        .collect()
    )
    distance = None
    n_outliers = None
    cumulative_count = 0
    for _, max_dist2, n_points in sorted(bins, key=lambda row: -row[1]):
        if cumulative_count + n_points > max_outliers:
            distance = _sqrt_round_up(max_dist2)
            n_outliers = cumulative_count
            break
        cumulative_count += n_points
    return points.sparkSession.range(1, numPartitions=1).select(
        F.lit(distance).cast("double").alias("d"),
        F.lit(pyramid.total_weight).cast("bigint").alias("n_points"),
        F.lit(n_outliers).cast("bigint").alias("n_outliers"),
    )


def _largest_knn_distances(
    points: DataFrame, pyramid: CellPyramid, max_neighbors: int, count: int
) -> DataFrame:
    """Return ``point_id`` and squared kNN distance ``dist2`` for a superset of the top ``count`` points by ``dist2``.

    The outliers at any threshold are the points with the largest kNN distances. A pilot sample estimates a threshold
    with slightly more than ``count`` outliers. If it yields too few, the search falls back to all locations.
    """
    points = points.select("point_id", "x", "y")
    if distance := _pilot_distance(points, pyramid, max_neighbors, count):
        outliers, n_outliers = materialize_counted(
            exact_outliers(points, distance, max_neighbors)
        )
        if n_outliers >= count:
            return pyramid.nearest(outliers, max_neighbors + 1)
    location_distances = pyramid.spots.join(
        pyramid.nearest(pyramid.spots, max_neighbors + 1), "point_id"
    )
    return salted_join(points, location_distances.select("x", "y", "dist2"), ["x", "y"])


def _pilot_distance(
    points: DataFrame, pyramid: CellPyramid, max_neighbors: int, count: int
) -> float | None:
    """Estimate from a sample a kNN distance that at least ``count`` points very likely exceed.

    Returns None if sampling gives no usable estimate.
    """
    if pyramid.total_weight <= PILOT_SIZE:
        return None
    expected_count = PILOT_SIZE * count / pyramid.total_weight
    cutoff_rank = math.ceil(
        expected_count + _PILOT_SIGMAS * (math.sqrt(expected_count) + 1)
    )
    sample = materialize_by_size(
        reservoir_sample(points, PILOT_SIZE, key="point_id"), PILOT_SIZE
    )
    top_rows = (
        pyramid.nearest(sample, max_neighbors + 1)
        .orderBy(F.desc("dist2"))
        .take(cutoff_rank)
    )
    # Stay just below the cutoff distance so that points tied with it are also outliers.
    distance = (
        0.999 * math.sqrt(top_rows[-1].dist2) if len(top_rows) == cutoff_rank else 0.0
    )
    return distance if distance > pyramid.half_width * _FINEST_GRID else None


def _sqrt_round_up(value: float) -> float:
    """Return the square root, rounded up to the next float if its square would be less than ``value``."""
    root = math.sqrt(value)
    return root if root * root >= value else math.nextafter(root, math.inf)

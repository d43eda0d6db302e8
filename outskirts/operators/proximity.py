"""Distance join underlying the exact operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.functions.geometry import (
    grid_index,
    grid_indices_within,
    squared_distance,
)
from outskirts.parameters import require_positive
from outskirts.plans.joins import blocked_join, prefilter, salted_join

BUCKET_KEYS = ("bucket_i", "bucket_j")
CLIQUE_KEYS = ("clique_i", "clique_j")

# Pad the search radius slightly so that rounding errors cannot drop a pair at the boundary.
REACH_MARGIN = 1 + 1e-6

# In multiples of the distance. Wider buckets mean fewer shuffled copies of a point, but more distance checks.
_BUCKET_SIDE = 4

# In multiples of the distance. Keeps the cell diagonal below the distance, with a margin for the rounding error
# of indices up to the limit.
CLIQUE_SIDE = 0.66
_CLIQUE_INDEX_LIMIT = 2.0**51


def aggregate_by_location(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate points by location, returning their count as ``weight`` and their minimum ``point_id``."""
    return points.groupBy(*by, "x", "y").agg(
        F.count("*").alias("weight"), F.min("point_id").alias("point_id")
    )


def with_clique(points: DataFrame, distance: float) -> DataFrame:
    """Add ``clique_i`` and ``clique_j``, indexing a cell whose points are all within ``distance`` of each other."""
    require_positive("distance", distance)
    cell_size = CLIQUE_SIDE * distance
    return points.withColumns(
        {
            name: grid_index(axis, cell_size, limit=_CLIQUE_INDEX_LIMIT)
            for name, axis in zip(CLIQUE_KEYS, "xy")
        }
    )


def with_bucket(points: DataFrame, distance: float) -> DataFrame:
    """Add ``bucket_i`` and ``bucket_j``, indexing a cell wider than the search diameter."""
    bucket_size = _BUCKET_SIDE * _search_radius(distance)
    return points.withColumns(
        {name: grid_index(axis, bucket_size) for name, axis in zip(BUCKET_KEYS, "xy")}
    )


def explode_overlapping_buckets(points: DataFrame, distance: float) -> DataFrame:
    """Explode each point into one row for each of the one to four buckets within its search radius."""
    radius = _search_radius(distance)
    for name, axis in zip(BUCKET_KEYS, "xy"):
        points = points.withColumn(
            name, grid_indices_within(axis, radius, _BUCKET_SIDE * radius)
        )
    return points


def prefilter_near_probes(
    points: DataFrame, probes: DataFrame, distance: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return a superset of the points within ``distance`` of a probe, pruned without a shuffle if probes are few."""
    probe_buckets = explode_overlapping_buckets(probes, distance)
    return prefilter(
        with_bucket(points, distance), probe_buckets, [*by, *BUCKET_KEYS]
    ).select(*points.columns)


def join_within(
    points: DataFrame,
    other_points: DataFrame,
    distance: float,
    by: Sequence[str] = (),
    how: str = "inner",
    condition: Column | None = None,
    rows_per_salt: int | None = None,
) -> DataFrame:
    """Join each point to the ``other_points`` within ``distance``, prefixing their columns with ``other_``.

    Runs as an equi-join on buckets. ``points`` may be arbitrarily skewed because its hot buckets are salted.
    The cost is linear in ``points`` as long as ``other_points`` is sparse, which the caller must ensure.
    """
    join_condition = pair_distance2() <= distance * distance
    if condition is not None:
        join_condition &= condition
    sides = with_bucket(points, distance), _prepare_right_side(
        other_points, distance, by
    )
    return salted_join(
        *sides, [*by, *BUCKET_KEYS], how, join_condition, rows_per_salt
    ).drop(*BUCKET_KEYS)


def self_join_within(
    points: DataFrame,
    distance: float,
    by: Sequence[str],
    condition: Column,
    rows_per_block: int,
) -> DataFrame:
    """Self-join ``points`` as in :func:`join_within`, using a blocked join for hot buckets."""
    join_condition = (pair_distance2() <= distance * distance) & condition
    sides = with_bucket(points, distance), _prepare_right_side(points, distance, by)
    return blocked_join(
        *sides, [*by, *BUCKET_KEYS], join_condition, rows_per_block
    ).drop(*BUCKET_KEYS)


def pair_distance2() -> Column:
    """Return the squared distance between the two points in a :func:`join_within` row."""
    return squared_distance("other_x", "other_y")


def _prepare_right_side(
    other_points: DataFrame, distance: float, by: Sequence[str]
) -> DataFrame:
    aliases = {
        column: f"other_{column}" for column in other_points.columns if column not in by
    }
    exploded = explode_overlapping_buckets(other_points, distance)
    return exploded.toDF(*(aliases.get(column, column) for column in exploded.columns))


def _search_radius(distance: float) -> float:
    require_positive("distance", distance)
    return distance * REACH_MARGIN

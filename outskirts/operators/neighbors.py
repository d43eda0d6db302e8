"""Fixed-radius neighbor counts and distance self-joins that handle any point density."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outskirts.functions.geometry import grid_index
from outskirts.operators.kernels import count_leaf_neighbors, leaf_pair_counts
from outskirts.operators.location_tree import LocationTree
from outskirts.operators.proximity import (
    BUCKET_KEYS,
    join_within,
    aggregate_by_location,
    pair_distance2,
    self_join_within,
    with_bucket,
    explode_overlapping_buckets,
)
from outskirts.parameters import require_fraction, require_positive
from outskirts.plans.joins import join_on, lookup_join, salted_join
from outskirts.plans.scratch import materialize, materialize_counted, releases_scratch

# Buckets with more distinct locations than this are never compared pairwise.
MAX_BUCKET_LOCATIONS = 2048


@releases_scratch
def neighbor_counts(
    points: DataFrame, distance: float, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``neighbors``, the number of points within ``distance`` of each point, including itself."""
    require_positive("distance", distance)
    locations = materialize(aggregate_by_location(points, by))
    return salted_join(
        points,
        weighted_neighbor_counts(locations, locations, distance, by),
        [*by, "x", "y"],
    )


@releases_scratch
def approx_neighbor_counts(
    points: DataFrame, distance: float, tolerance: float = 0.2
) -> DataFrame:
    """Add an approximate ``neighbors`` count, bounded by the exact counts at ``distance * (1 +/- tolerance)``.

    Points are snapped to a lattice, which changes pairwise distances by less than the tolerance and bounds the
    number of locations in each neighborhood, so the cost does not depend on density.
    """
    require_positive("distance", distance)
    require_fraction("tolerance", tolerance)
    step = 0.99 * tolerance * distance / math.sqrt(2)
    snapped = points.withColumns(
        {f"_lattice_{axis}": grid_index(axis, step).cast("double") for axis in "xy"}
    )
    locations = materialize(
        aggregate_by_location(
            snapped.selectExpr("point_id", "_lattice_x AS x", "_lattice_y AS y")
        )
    )
    lattice_columns = {"x": "_lattice_x", "y": "_lattice_y"}
    counts = weighted_neighbor_counts(
        locations, locations, distance / step
    ).withColumnsRenamed(lattice_columns)
    return salted_join(snapped, counts, list(lattice_columns.values())).drop(
        *lattice_columns.values()
    )


def weighted_neighbor_counts(
    probes: DataFrame, locations: DataFrame, distance: float, by: Sequence[str] = ()
) -> DataFrame:
    """Sum the weights of the ``locations`` within ``distance`` of each distinct probe location, as ``neighbors``.

    Locations in sparse buckets are joined directly, a bounded number of probes at a time. Those in dense buckets are
    counted by dual-tree traversal, using only the probes in range. Probes with no neighbors are omitted.
    """
    bucket_keys = [*by, *BUCKET_KEYS]
    location_keys = [*by, "x", "y"]
    probes = probes.select(*location_keys)
    bucketed = with_bucket(locations.select(*location_keys, "weight"), distance)
    bucket_sizes = bucketed.groupBy(*bucket_keys).count()
    dense_buckets, n_dense = materialize_counted(
        bucket_sizes.filter(F.col("count") > MAX_BUCKET_LOCATIONS).select(*bucket_keys)
    )

    sparse_locations = (
        lookup_join(bucketed, dense_buckets, bucket_keys, "anti")
        if n_dense
        else bucketed
    ).drop(*BUCKET_KEYS)
    pairs = join_within(
        probes, sparse_locations, distance, by, rows_per_salt=MAX_BUCKET_LOCATIONS
    )
    weights = pairs.select(*location_keys, "other_weight")
    if n_dense:
        nearby_probes = (
            lookup_join(
                explode_overlapping_buckets(probes, distance),
                dense_buckets,
                bucket_keys,
                "semi",
            )
            .select(*location_keys)
            .distinct()
        )
        dense_locations = lookup_join(
            bucketed, dense_buckets, bucket_keys, "semi"
        ).drop(*BUCKET_KEYS)
        weights = weights.union(
            _sum_dense_neighbor_weights(
                materialize(nearby_probes), dense_locations, distance, by
            )
        )
    return weights.groupBy(*location_keys).agg(F.sum("other_weight").alias("neighbors"))


@releases_scratch
def pair_distance_histogram(points: DataFrame, distances: Sequence[float]) -> DataFrame:
    """Return exact counts of unordered point pairs for each ``level`` and distance ``d``, in ascending order.

    ``n_within`` is the cumulative count within ``d``, and ``n_pairs`` excludes pairs within the previous distance. All
    distances share one tree traversal, in which two cells whose pairs all fall into the same level cost one row.
    """
    distances = sorted(set(distances))
    for distance in distances:
        require_positive("distance", distance)
    limits = [distance * distance for distance in distances]

    def get_level(dist2_column: str) -> Column:
        return sum((F.col(dist2_column) > limit).cast("int") for limit in limits)

    locations = materialize(aggregate_by_location(points))
    resolved, leaf_pairs = LocationTree(locations, 2 * distances[-1]).pairs(
        distances[-1], get_level("near") == get_level("far")
    )
    count_type = "decimal(38, 0)"
    count_fn = partial(leaf_pair_counts, limits=limits)
    leaf_counts = leaf_pairs.select("members", "other_members").mapInArrow(
        count_fn, f"level int, n {count_type}"
    )
    ordered_pairs = (
        leaf_counts.union(
            resolved.select(
                get_level("far"),
                F.col("weight").cast(count_type) * F.col("other_weight"),
            )
        )
        .union(locations.selectExpr("0", "-weight"))
        .union(
            points.sparkSession.range(len(limits), numPartitions=1).selectExpr(
                "int(id)", "0"
            )
        )
    )
    per_level = ordered_pairs.groupBy("level").agg(F.expr("sum(n) DIV 2 AS n_pairs"))
    d = F.lit(distances).cast("array<double>")[F.col("level")].alias("d")
    return per_level.select(
        "level",
        d,
        "n_pairs",
        F.sum("n_pairs").over(Window.orderBy("level")).alias("n_within"),
    )


def close_location_pairs(
    points: DataFrame, distance: float, by: Sequence[str] = ()
) -> DataFrame:
    """Self-join distinct locations within ``distance``, returning ``id_a``, ``id_b``, ``dist2`` and ``n_pairs``.

    A location is identified by its lowest ``point_id``. ``n_pairs`` is the number of point pairs that a row
    represents; a location with multiple points is also paired with itself.
    """
    require_positive("distance", distance)
    locations = materialize(aggregate_by_location(points, by))
    pairs = _self_join(
        locations,
        distance,
        by,
        "point_id < other_point_id OR point_id = other_point_id AND weight > 1",
    )
    n_coincident_pairs = (
        "IF(weight % 2 = 0, (weight DIV 2) * (weight - 1), weight * (weight DIV 2))"
    )
    n_pairs = F.expr(f"IF(id_a = id_b, {n_coincident_pairs}, weight * other_weight)")
    return pairs.select(*by, "id_a", "id_b", "dist2", n_pairs.alias("n_pairs"))


def pairs_within(
    points: DataFrame, distance: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return each unordered point pair within ``distance`` once, with ``id_a < id_b`` and ``dist2``.

    Output size is quadratic in the points per location; prefer :func:`close_location_pairs` for duplicate coordinates.
    """
    pairs = _self_join(
        points.select(*by, "point_id", "x", "y"),
        distance,
        by,
        "point_id < other_point_id",
    )
    return pairs.select(*by, "id_a", "id_b", "dist2")


def _sum_dense_neighbor_weights(
    probes: DataFrame, locations: DataFrame, distance: float, by: Sequence[str]
) -> DataFrame:
    """Sum the weights of the ``locations`` within ``distance`` of each probe, omitting probes with no neighbors.

    Probes are added to the tree with zero weight.
    """
    location_keys = probes.columns
    combined = (
        locations.union(probes.withColumn("weight", F.lit(0)))
        .groupBy(*location_keys)
        .agg(F.sum("weight").alias("weight"))
    )
    tree = LocationTree(materialize(combined), 2 * distance, by)
    resolved, leaf_pairs = tree.pairs(distance, F.col("far") <= distance * distance)
    resolved_weights = tree.handed_down(
        resolved.select(*by, "node", F.col("other_weight").alias("credit"))
    )
    count_fn = partial(count_leaf_neighbors, limit=distance * distance)
    weights = resolved_weights.union(
        leaf_pairs.select(*by, "members", "other_members").mapInArrow(
            count_fn, resolved_weights.schema
        )
    )
    return join_on(
        weights.groupBy(*location_keys).agg(F.sum("credit")),
        probes,
        location_keys,
        "semi",
    )


def _self_join(
    points: DataFrame, distance: float, by: Sequence[str], condition: str
) -> DataFrame:
    pairs = self_join_within(
        points, distance, by, F.expr(condition), MAX_BUCKET_LOCATIONS
    )
    renamed = pairs.withColumnsRenamed({"point_id": "id_a", "other_point_id": "id_b"})
    return renamed.withColumn("dist2", pair_distance2())

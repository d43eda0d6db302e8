"""k-center clustering from per-bucket coresets, and its radius as an automatic outlier distance.

One traversal comes within twice the best possible radius. Traversing each bucket and then the union of the
buckets' picks comes within four times (Malkomes et al., 2015), and leaves a coreset that can be stored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.operators.assignment import (
    clustering_radius,
    nearest_center,
    radius_by_layout,
)
from outskirts.operators.grid import MIN_DISTANCE, grid_outlier_counts
from outskirts.operators.traversal import farthest_first
from outskirts.parameters import require_integer
from outskirts.plans.joins import join_on, lookup_join, materialize_by_size


def bucket_coresets(points: DataFrame, k: int, buckets: int) -> DataFrame:
    """The ``k`` picks of each ``bucket``, which is a point's id modulo ``buckets``.

    Buckets of any size work. If there are enough of them for each to fit one shard, a single pass will do.
    """
    require_integer("buckets", buckets, 1)
    bucketed = points.withColumn(
        "bucket", F.pmod("point_id", F.lit(buckets)).cast("int")
    )
    return farthest_first(bucketed, k, by=["bucket"]).drop("gap")


def k_center(points: DataFrame, k: int, buckets: int) -> DataFrame:
    """Up to ``k`` centers: ``center_rank``, ``point_id``, ``x`` and ``y``. They are computed right away."""
    coreset = materialize_by_size(bucket_coresets(points, k, buckets), k * buckets)
    return materialize_by_size(
        farthest_first(coreset, k, max_group_rows=k * buckets).drop("gap"), k
    )


def cluster_profiles(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Each center that has members, with ``n_points``, ``radius``, its square and ``mean_distance``."""
    members = nearest_center(points.select("point_id", "x", "y"), centers).groupBy(
        "center_rank"
    )
    spread = members.agg(
        F.count("*").alias("n_points"),
        F.max("distance").alias("radius"),
        F.max("dist2").alias("radius2"),
        F.avg("distance").alias("mean_distance"),
    )
    return centers.join(spread, "center_rank")


def counts_at_radius(
    points: DataFrame, radius: float | None, max_neighbors: int
) -> DataFrame:
    """One row of ``n_points``, ``radius``, ``n_sure`` and ``n_uncertain``. Without points the radius is None."""
    if radius == 0:
        raise ValueError(
            "the radius is 0 because the centers cover every distinct point; choose a smaller k"
        )
    counts = grid_outlier_counts(points, radius or MIN_DISTANCE, max_neighbors)
    return counts.select(
        "n_points",
        F.lit(radius).cast("double").alias("radius"),
        "n_sure",
        "n_uncertain",
    )


def auto_radius_outliers(
    points: DataFrame, max_neighbors: int, k: int, buckets: int
) -> DataFrame:
    """Grid outlier counts with the clustering radius as the distance, in one row."""
    require_integer("max_neighbors", max_neighbors, 0)
    (radius,) = clustering_radius(points, k_center(points, k, buckets)).first()
    return counts_at_radius(points, radius, max_neighbors)


def centers_for_settings(
    points: DataFrame, settings: Sequence[tuple[int, int]]
) -> DataFrame:
    """The :func:`k_center` centers for each pair of ``k`` and ``buckets``, all in the same jobs.

    A shorter traversal is a prefix of a longer one, so settings with the same buckets share their coreset.
    """
    for k, buckets in settings:
        require_integer("k", k, 1)
        require_integer("buckets", buckets, 1)
    longest = max(k for k, _ in settings)
    largest_coreset = max(k * buckets for k, buckets in settings)
    own_longest = {buckets: k for k, buckets in sorted(settings)}
    splits = F.create_map(
        *(F.lit(value) for split in own_longest.items() for value in split)
    )
    split = points.select("point_id", "x", "y", F.explode(splits).alias("buckets", "k"))
    bucketed = split.withColumn("bucket", F.pmod("point_id", "buckets"))
    coresets = farthest_first(bucketed, longest, ["buckets", "bucket"], limit="k")
    sizes = F.array(
        *(
            F.when(F.col("buckets") == buckets, k)
            for k, buckets in sorted(set(settings))
        )
    )
    pools = (
        materialize_by_size(coresets)
        .withColumn("k", F.explode(sizes))
        .filter("center_rank <= k")
    )
    return farthest_first(
        pools, longest, ["k", "buckets"], max_group_rows=largest_coreset, limit="k"
    )


def auto_radius_sweep(
    points: DataFrame, max_neighbors: int, sizes: Sequence[int], buckets: int
) -> DataFrame:
    """For each ``k`` in ``sizes``: the ``radius``, and the grid counts at it unless it is about 0."""
    found = radius_by_layout(
        points, centers_for_settings(points, [(k, buckets) for k in sizes]), "k"
    )
    radii = dict.fromkeys(sizes) | {row.k: row.radius for row in found.take(len(sizes))}
    entries = (
        F.struct(F.lit(k).alias("k"), F.lit(r).cast("double").alias("radius"))
        for k, r in radii.items()
    )
    settings = F.inline(F.array(*entries))
    repeated = points.select("x", "y", settings).filter(F.col("radius") >= MIN_DISTANCE)
    counts = grid_outlier_counts(repeated, "radius", max_neighbors, by=["k"])
    ladder = points.sparkSession.range(1, numPartitions=1).select(settings)
    return ladder.join(counts, "k", "left").select(
        "k", "radius", "n_cells", "n_sure", "n_uncertain"
    )


def auto_radius_per_group(
    points: DataFrame, max_neighbors: int, k: int, by: Sequence[str]
) -> DataFrame:
    """Per group: the ``radius`` of its own traversal, and the grid counts at it unless it is about 0.

    The radius of ``k`` picks is the gap of pick ``k + 1``, so no further pass over the points is needed.
    """
    require_integer("k", k, 1)
    radius = F.expr(
        f"coalesce(max(gap) FILTER (WHERE center_rank > {k}), 0D) AS radius"
    )
    radii = materialize_by_size(
        farthest_first(points, k + 1, by).groupBy(*by).agg(radius)
    )
    spread_out = lookup_join(points, radii.filter(F.col("radius") >= MIN_DISTANCE), by)
    counts = grid_outlier_counts(spread_out, "radius", max_neighbors, by=by).select(
        *by, "n_sure", "n_uncertain"
    )
    sizes = points.groupBy(*by).agg(F.count("*").alias("n_points"))
    return join_on(join_on(sizes, radii, by), counts, by, "left")

"""Exact distance-based outlier detection.

A point's *neighborhood* contains all points within ``distance`` of it, including itself. The point is an *outlier*
if its neighborhood contains at most ``max_neighbors`` points, and an *inlier* otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outskirts.functions.geometry import grid_index, squared_distance
from outskirts.operators.grid import BAND_BITS, with_block_sums
from outskirts.operators.neighbors import weighted_neighbor_counts, neighbor_counts
from outskirts.operators.proximity import (
    CLIQUE_KEYS,
    join_within,
    prefilter_near_probes,
    aggregate_by_location,
    pair_distance2,
    with_clique,
)
from outskirts.operators.pyramid import CellPyramid
from outskirts.parameters import require_integer, require_positive
from outskirts.plans.joins import salted_join
from outskirts.plans.ranking import top_per_group
from outskirts.plans.scratch import materialize

# Above this threshold the candidates are no longer sparse, and counting neighbors for every point is cheaper.
MAX_PRUNING_THRESHOLD = 500

# Cell size as a multiple of the distance. A 3x3 block of cells lies within the neighborhood of every point in its
# center cell, with a margin for rounding error in indices up to _BLOCK_INDEX_LIMIT.
_BLOCK_CELL_SIDE = 0.353
_BLOCK_INDEX_LIMIT = 2**42
_TILE_BITS = 8


def exact_outliers(
    points: DataFrame,
    distance: float,
    max_neighbors: int,
    by: Sequence[str] = (),
    among: DataFrame | None = None,
) -> DataFrame:
    """Return the outliers with all input columns and their neighbor count as ``neighbors``.

    ``among`` restricts evaluation to a subset of the points; all ``points`` still count as neighbors.
    Each point is compared with a number of candidates proportional to ``max_neighbors``, regardless of skew.
    """
    require_integer("max_neighbors", max_neighbors, 0)
    if max_neighbors > MAX_PRUNING_THRESHOLD:
        with_counts = neighbor_counts(points, distance, by)
        if among is not None:
            with_counts = among.join(
                with_counts.select("point_id", "neighbors"), "point_id"
            )
    elif among is None:
        with_counts = count_neighbors(
            outlier_candidates(points, distance, max_neighbors, by),
            points,
            distance,
            by,
        )
    else:
        candidates = outlier_candidates(among, distance, max_neighbors, by)
        with_counts = count_neighbors(
            candidates,
            prefilter_near_probes(points, candidates, distance, by),
            distance,
            by,
        )
    return with_counts.filter(F.col("neighbors") <= max_neighbors)


def filter_sparse_cell_points(
    points: DataFrame, distance: float, max_neighbors: int
) -> DataFrame:
    """Return the points whose clique cell contains at most ``max_neighbors`` points."""
    return (
        _cap_points_per_cell(points, distance, max_neighbors, ())
        .filter("_is_thin")
        .select(*points.columns)
    )


def outlier_candidates(
    points: DataFrame, distance: float, max_neighbors: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the points in sparse cells that are not proven to be inliers by their 3x3 block count.

    Blocks are counted per tile from a capped sample of each cell, which bounds the work per task. Both limits can
    only undercount, so they may retain extra candidates but never drop an outlier.
    """
    cell_columns = {
        f"_cell_{axis}": grid_index(axis, _BLOCK_CELL_SIDE * distance) for axis in "xy"
    }
    tile_columns = {
        f"_tile_{axis}": F.shiftright(f"_cell_{axis}", _TILE_BITS) for axis in "xy"
    }
    tiled = (
        _cap_points_per_cell(points, distance, max_neighbors, by)
        .withColumns(cell_columns)
        .withColumns(tile_columns)
        .repartition(*by, *tile_columns)
    )
    bands = F.expr(
        f"explode(sequence(shiftright(_cell_x - 1, {BAND_BITS}), shiftright(_cell_x + 1, {BAND_BITS})))"
    )
    band_window = Window.partitionBy(*by, *tile_columns, "_band").orderBy("_cell_y")
    is_candidate = f"_n3 <= {max_neighbors} OR greatest(abs(_cell_x), abs(_cell_y)) >= {_BLOCK_INDEX_LIMIT}"
    with_counts = with_block_sums(
        tiled.withColumn("_band", bands),
        "1",
        "_cell_x",
        "_band",
        band_window,
        {"_n3": 1},
    )
    return with_counts.filter("_is_thin").filter(is_candidate).select(*points.columns)


def _cap_points_per_cell(
    points: DataFrame, distance: float, max_neighbors: int, by: Sequence[str]
) -> DataFrame:
    """Keep up to ``max_neighbors + 1`` points per clique cell and flag sparse cells with ``_is_thin``.

    One point over the threshold proves that the whole cell is inliers, so no map task shuffles more than that per cell.
    """
    cell_keys = [*by, *CLIQUE_KEYS]
    capped = top_per_group(
        with_clique(points, distance),
        cell_keys,
        ["point_id"],
        max_neighbors + 1,
        "_place",
    )
    is_sparse = F.max("_place").over(Window.partitionBy(*cell_keys)) <= max_neighbors
    return capped.select(*points.columns, is_sparse.alias("_is_thin"))


def count_neighbors(
    probes: DataFrame, points: DataFrame, distance: float, by: Sequence[str] = ()
) -> DataFrame:
    """Add a ``neighbors`` count to ``probes``, which must be a spatially sparse subset of ``points``."""
    pairs = join_within(points.select(*by, "point_id", "x", "y"), probes, distance, by)
    probe_columns = [
        column for column in probes.columns if column not in (*by, "point_id")
    ]
    with_counts = pairs.groupBy(*by, F.col("other_point_id").alias("point_id")).agg(
        *(F.first(f"`other_{column}`").alias(column) for column in probe_columns),
        F.count("*").alias("neighbors"),
    )
    return with_counts.select(*probes.columns, "neighbors")


def top_outliers(outliers: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``k`` outliers with the fewest neighbors and their ``rank``, breaking ties by position, then id."""
    require_integer("k", k, 0)
    return top_per_group(outliers, by, ["neighbors", "x", "y", "point_id"], k)


def flag_outliers(
    points: DataFrame, outliers: DataFrame, flag_column: str = "is_outlier"
) -> DataFrame:
    """Add a boolean column indicating whether each row's ``point_id`` is in ``outliers``."""
    flags = outliers.select("point_id", F.lit(True).alias(flag_column))
    return points.join(flags, "point_id", "left").fillna({flag_column: False})


def remove_outliers(
    points: DataFrame, distance: float, max_neighbors: int
) -> DataFrame:
    """Return the inliers with all input columns."""
    outliers = exact_outliers(
        points.select("point_id", "x", "y"), distance, max_neighbors
    )
    return points.join(outliers, "point_id", "anti")


def find_outlier_neighbors(
    points: DataFrame, distance: float, max_neighbors: int
) -> DataFrame:
    """Return one row per outlier-neighbor pair, excluding self-pairs."""
    points = points.select("point_id", "x", "y")
    outliers = materialize(exact_outliers(points, distance, max_neighbors))
    pairs = join_within(
        points, outliers, distance, condition=F.expr("point_id != other_point_id")
    )
    return flag_outliers(pairs, outliers, "neighbor_is_outlier").select(
        F.col("other_point_id").alias("outlier_id"),
        F.col("point_id").alias("neighbor_id"),
        F.sqrt(pair_distance2()).alias("distance"),
        "neighbor_is_outlier",
    )


def grade_outliers(points: DataFrame, distance: float, max_neighbors: int) -> DataFrame:
    """Return the outliers with a ``grade``: strong if they remain outliers at twice the distance, otherwise mild."""
    outliers = materialize(exact_outliers(points, distance, max_neighbors))
    strong_outliers = exact_outliers(
        points, 2 * distance, max_neighbors, among=outliers.select("point_id", "x", "y")
    )
    return flag_outliers(outliers, strong_outliers, "grade").withColumn(
        "grade", F.expr("IF(grade, 'strong', 'mild')")
    )


def nearest_inliers(
    points: DataFrame, distance: float, max_neighbors: int
) -> DataFrame:
    """Find each outlier's nearest inlier at any range; ``inlier_id`` and ``distance`` are null if there is none."""
    points = points.select("point_id", "x", "y")
    outliers = materialize(exact_outliers(points, distance, max_neighbors))
    nearest = CellPyramid(
        aggregate_by_location(points.join(outliers, "point_id", "anti"))
    ).nearest(outliers)
    return outliers.join(nearest, "point_id", "left").selectExpr(
        "point_id", "other_point_id AS inlier_id", "sqrt(dist2) AS distance"
    )


def novel_outliers(
    new_points: DataFrame, stored: DataFrame, distance: float, max_neighbors: int
) -> DataFrame:
    """Return the ``new_points`` that would be outliers if each were upserted individually into ``stored``.

    A new point replaces the stored point with the same ``point_id``. New points never count as each other's neighbors.
    """
    require_positive("distance", distance)
    require_integer("max_neighbors", max_neighbors, 0)
    stored = prefilter_near_probes(stored, new_points, distance)
    locations = materialize(aggregate_by_location(stored))
    dense_cells = (
        with_clique(locations, distance)
        .groupBy(*CLIQUE_KEYS)
        .agg(F.sum("weight").alias("weight"))
    )
    dense_cells = dense_cells.filter(F.col("weight") > max_neighbors)
    candidates = materialize(
        salted_join(with_clique(new_points, distance), dense_cells, CLIQUE_KEYS, "anti")
    )
    counts = weighted_neighbor_counts(
        candidates.select("x", "y").distinct(), locations, distance
    )
    old_positions = stored.selectExpr("point_id", "x AS _old_x", "y AS _old_y")
    is_already_counted = squared_distance("_old_x", "_old_y") <= distance * distance
    neighbors = F.coalesce("neighbors", F.lit(0)) + F.when(
        is_already_counted, 0
    ).otherwise(1)
    return (
        salted_join(candidates, counts, ["x", "y"], "left")
        .join(old_positions, "point_id", "left")
        .select(*new_points.columns, neighbors.alias("neighbors"))
        .filter(F.col("neighbors") <= max_neighbors)
    )

"""Iterative outlier removal (peeling) until no outliers remain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.functions.geometry import grid_index, grid_indices_within
from outskirts.operators.kernels import peel_tile
from outskirts.operators.outliers import count_neighbors, filter_sparse_cell_points
from outskirts.operators.proximity import REACH_MARGIN
from outskirts.parameters import require_integer
from outskirts.plans.joins import prefilter
from outskirts.plans.scratch import scratch_folder
from outskirts.sources.versioned import KeyedTable

WAVES_PER_PASS = 16

# Tile size as a multiple of the distance. Including its halo, a tile holds at most about 38,000 * max_neighbors
# candidates.
_TILE_SIDE = 96
_TILE_KEYS = ("tile_i", "tile_j")
_SCHEMA = "point_id bigint, x double, y double, neighbors bigint, removed_in int"


def peel_outliers(points: DataFrame, distance: float, max_neighbors: int) -> DataFrame:
    """Return the ``point_id`` of every removed point and its 1-based removal iteration, ``removed_in``.

    Each iteration removes all outliers among the remaining points at once. Points in dense cells can never become
    outliers, so only candidates in sparse cells are tracked. The effect of a removal propagates by at most
    ``distance`` per iteration, so a tile with a wide enough halo can run many iterations independently. Later
    passes process only the tiles with pending removals.
    """
    require_integer("max_neighbors", max_neighbors, 0)
    spark = points.sparkSession
    points = points.selectExpr("bigint(point_id) AS point_id", "x", "y")
    candidates = count_neighbors(
        filter_sparse_cell_points(points, distance, max_neighbors), points, distance
    )
    state = KeyedTable(spark, scratch_folder(spark, "peeling"), _SCHEMA, ["point_id"])

    active = _replicate_to_tiles(candidates, distance)
    while True:
        version = state.changes.next_version()
        iterations = range(
            version * WAVES_PER_PASS + 1, (version + 1) * WAVES_PER_PASS + 1
        )
        state.upsert(version, _peel_tiles(active, distance, max_neighbors, iterations))
        pending = state.changes.read_versions([version]).filter(
            f"removed_in IS NULL AND neighbors <= {max_neighbors}"
        )
        if pending.isEmpty():
            return (
                state.read()
                .filter("removed_in IS NOT NULL")
                .select("point_id", "removed_in")
            )
        remaining = state.read().filter("removed_in IS NULL")
        active = prefilter(
            _replicate_to_tiles(remaining, distance),
            _replicate_to_tiles(pending, distance),
            _TILE_KEYS,
        )


def _replicate_to_tiles(points: DataFrame, distance: float) -> DataFrame:
    """Replicate each point to its own tile, flagged by ``is_own``, and to every tile whose halo contains it."""
    side = _TILE_SIDE * distance
    halo_width = WAVES_PER_PASS * distance * REACH_MARGIN
    is_own = F.lit(True)
    for tile_key, axis in zip(_TILE_KEYS, "xy"):
        points = points.withColumn(
            tile_key, grid_indices_within(axis, halo_width, side)
        )
        is_own &= F.col(tile_key) == grid_index(axis, side)
    return points.withColumn("is_own", is_own)


def _peel_tiles(
    tiled: DataFrame, distance: float, max_neighbors: int, iterations: range
) -> DataFrame:
    return tiled.groupBy(*_TILE_KEYS).applyInArrow(
        lambda tile: peel_tile(tile, distance, max_neighbors, iterations), _SCHEMA
    )

"""k-center clustering that can discard a given number of points, so that outliers do not determine the radius.

For a decreasing sequence of radii, the greedy disk cover of Charikar et al. (2001) runs on the grid for each radius,
using 7x7 blocks as disks. Selecting a center changes the weight of only a fixed number of blocks, so only the top few
blocks by weight per center are candidates, and Spark passes just those to the greedy step. Its input size is bounded
in terms of ``k``, regardless of the number of points or discards.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outskirts.operators import grid
from outskirts.operators.assignment import center_positions, nearest_center
from outskirts.operators.kernels import distance_histograms, greedy_covers
from outskirts.operators.traversal import farthest_first
from outskirts.parameters import require_integer
from outskirts.plans.joins import lookup_join
from outskirts.plans.ranking import take_first_rows, top_per_group
from outskirts.plans.scratch import materialize, releases_scratch

_STEPS_PER_HALVING = 2
_STEPS_PER_PASS = 8

# Relative to the largest coordinate. Below this, double precision cannot distinguish cells.
_MIN_RADIUS = 2.0**-52
_CENTER_COLUMNS = ["point_id", "x", "y"]


@releases_scratch
def k_center_with_discards(points: DataFrame, k: int, discards: int) -> DataFrame:
    """Assign each point its nearest ``center_id`` and ``distance``, and flag the farthest points as ``is_discarded``.

    There are up to ``k`` centers, and they are never discarded. The radius of the remaining points is at most about
    seven times the optimum, and at most 1% above that of a plain farthest-first traversal.
    """
    require_integer("k", k, 1)
    require_integer("discards", discards, 0)
    coordinates = points.selectExpr("bigint(point_id) AS point_id", "x", "y")
    centers = points.sparkSession.createDataFrame(
        _best_centers(coordinates, k, discards)
    ).toDF("center_id", "x", "y")
    assigned = materialize(nearest_center(points, centers, "center_id"))
    non_centers = assigned.filter("point_id != center_id").select("point_id", "dist2")
    discard_flags = take_first_rows(
        non_centers, [F.desc("dist2"), "point_id"], discards
    ).selectExpr("point_id", "true AS is_discarded")
    return (
        lookup_join(assigned, discard_flags, ["point_id"], "left")
        .fillna({"is_discarded": False})
        .drop("dist2")
    )


def _best_centers(points: DataFrame, k: int, discards: int) -> pa.Table:
    """Search decreasing radii for the best centers, starting from the farthest-first traversal radius.

    The search stops once a cover leaves too many points uncovered, which proves a lower bound on the radius.
    """
    traversal = farthest_first(points, k + 1).toArrow().sort_by("center_rank")
    best_centers = traversal[:k].select(_CENTER_COLUMNS)
    if len(traversal) <= k:
        return best_centers
    n_points, max_abs_coordinate = points.agg(
        F.count("*"), F.expr("max(greatest(abs(x), abs(y)))")
    ).first()
    for first_step in count(0, _STEPS_PER_PASS):
        steps = range(first_step, first_step + _STEPS_PER_PASS)
        radii = [
            traversal["gap"][k].as_py() / 2 ** (step / _STEPS_PER_HALVING)
            for step in steps
        ]
        if radii[0] < _MIN_RADIUS * max_abs_coordinate:
            break
        covers = _compute_covers(points, radii, k)
        is_infeasible = pc.field("covered") < n_points - discards
        best_centers, is_zero_radius = _min_radius_layout(
            points, [best_centers, *_candidate_layouts(covers, is_infeasible)], discards
        )
        if is_zero_radius or len(
            covers.filter(is_infeasible & (pc.field("variant") == 0))
        ):
            break
    return best_centers


def _candidate_layouts(
    covers: pa.Table, is_infeasible: pc.Expression
) -> Iterator[pa.Table]:
    """Yield each variant's centers at the smallest radius that covers enough points and the largest that does not."""
    for variant in pc.unique(covers["variant"]):
        for condition, agg_func in ((~is_infeasible, pc.min), (is_infeasible, pc.max)):
            if len(
                candidates := covers.filter(
                    condition & (pc.field("variant") == variant)
                )
            ):
                yield candidates.filter(
                    pc.field("radius") == agg_func(candidates["radius"])
                ).select(_CENTER_COLUMNS)


def _compute_covers(points: DataFrame, radii: list[float], k: int) -> pa.Table:
    """Compute up to ``k`` centers and their ``covered`` weight for each ``radius`` and ``variant``."""
    by, reach = ["radius"], grid.BLOCK_REACH
    points_with_cells = grid.assign_cells(
        points.withColumn("radius", F.explode(F.lit(radii))), "radius"
    )
    min_id_aggs = (
        F.min_by(column, "point_id").alias(column) for column in _CENTER_COLUMNS
    )
    cells = materialize(
        points_with_cells.groupBy(*by, *grid.CELL_COLUMNS).agg(
            F.count("*").alias("size"), *min_id_aggs
        )
    )

    affected_blocks_per_center = (2 * 4 * reach + 1) ** 2
    order_by = [F.desc("n7"), F.desc("n3"), *grid.CELL_COLUMNS]
    top_blocks = materialize(
        top_per_group(
            grid.cell_neighborhoods(cells, by),
            by,
            order_by,
            k * affected_blocks_per_center,
        )
    )
    nearby_cells = grid.cells_near(cells, top_blocks, reach, by)
    ranked_cells = nearby_cells.join(
        top_blocks.select(*by, *grid.CELL_COLUMNS, "rank"),
        [*by, *grid.CELL_COLUMNS],
        "left",
    )
    schema = "radius double, point_id bigint, x double, y double, variant bigint, covered bigint"
    covers = ranked_cells.groupBy(*by).applyInArrow(
        lambda table: greedy_covers(table, k, reach), schema
    )
    return covers.toArrow().sort_by(
        [(column, "ascending") for column in ("radius", "variant", "point_id")]
    )


def _min_radius_layout(
    points: DataFrame, layouts: list[pa.Table], discards: int
) -> tuple[pa.Table, bool]:
    """Return the first layout with the smallest radius after discards (within 1%), and whether that radius is 0."""
    compute_histograms = partial(
        distance_histograms, layouts=list(map(center_positions, layouts))
    )
    bins = points.select("x", "y").mapInArrow(
        compute_histograms, "layout bigint, bin double, n bigint"
    )
    bins = bins.groupBy("layout", "bin").agg(F.sum("n").alias("n"))
    cumulative_count = F.sum("n").over(
        Window.partitionBy("layout").orderBy(F.desc("bin"))
    )
    retained_bins = bins.withColumn("outside", cumulative_count).filter(
        (F.col("outside") > discards) | (F.col("bin") == -math.inf)
    )
    layout_index, radius_bin = (
        retained_bins.groupBy("layout")
        .agg(F.max("bin").alias("bin"))
        .orderBy("bin", "layout")
        .first()
    )
    return layouts[layout_index], radius_bin == -math.inf

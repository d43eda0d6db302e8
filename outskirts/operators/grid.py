"""Approximate distance-based outlier detection on a sparse grid (Knorr, Ng and Tucakov, 2000).

The cell diagonal is half the distance threshold. The 3x3 block of cells around a point therefore lies inside its
neighborhood, which in turn lies inside the 7x7 block. The block totals ``n3`` and ``n7`` give lower and upper bounds
on the neighborhood size without computing any distances.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from outskirts.functions.geometry import grid_index, sql_double
from outskirts.parameters import require_integer, require_positive
from outskirts.plans.joins import materialize_in_memory, join_on, salted_join
from outskirts.plans.ranking import top_per_group
from outskirts.plans.scratch import materialize, releases_scratch

CELL_COLUMNS = ("cell_i", "cell_j")
STATUSES = ("sure", "uncertain", "non_outlier")
BLOCK_REACH = 3
BAND_BITS = 4

# Below this distance, the cell indices of valid coordinates overflow 64 bits.
MIN_DISTANCE = 1e-9

_SIDES_PER_DISTANCE = 2 * math.sqrt(2)
_TILE_LENGTH_BITS = 8


def assign_cells(
    points: DataFrame, distance: float | str, rounding: str = "floor"
) -> DataFrame:
    """Add each point's ``cell_i`` and ``cell_j``. ``distance`` is a number or a column name.

    ``rounding="trunc"`` rounds toward zero, which doubles the width of the cells along the axes and can hide
    outliers there. Use it only to match results that were computed that way.
    """
    if isinstance(distance, str):
        cell_width = f"`{distance}` / {sql_double(_SIDES_PER_DISTANCE)}"
    else:
        require_positive("distance", distance)
        cell_width = distance / _SIDES_PER_DISTANCE
    return points.withColumns(
        {
            column: grid_index(axis, cell_width, rounding)
            for column, axis in zip(CELL_COLUMNS, "xy")
        }
    )


def cell_counts(
    points: DataFrame,
    distance: float | str,
    rounding: str = "floor",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per non-empty cell, with its point count as ``size``."""
    return (
        assign_cells(points, distance, rounding)
        .groupBy(*by, *CELL_COLUMNS)
        .agg(F.count("*").alias("size"))
    )


def cell_neighborhoods(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each cell with ``n3`` and ``n7``, the sums of ``size`` over its 3x3 and 7x7 blocks.

    Rows with the same cell key are summed. Cells are shuffled once, into narrow tiles with a margin, so window
    partitions are bounded regardless of skew. Each task sorts its rows once and runs a sliding window along ``j``,
    keeping no other state.
    """
    tiled = with_tiles(
        cells.select(*by, *CELL_COLUMNS, "size"),
        BLOCK_REACH,
        BAND_BITS,
        _TILE_LENGTH_BITS,
    )
    tile_window = Window.partitionBy(*by, "tile_i", "tile_j")
    cell_window = tile_window.orderBy("cell_j", "cell_i")
    size = F.sum("size").over(
        cell_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    is_first = F.row_number().over(cell_window) == F.rank().over(cell_window)
    merged = tiled.withColumns({"size": size, "_is_first": is_first}).filter(
        "_is_first AND size IS NOT NULL"
    )
    return (
        with_block_sums(
            merged,
            "size",
            "cell_i",
            "tile_i",
            tile_window.orderBy("cell_j"),
            {"n3": 1, "n7": BLOCK_REACH},
        )
        .filter(f"shiftright(cell_j, {_TILE_LENGTH_BITS}) = tile_j")
        .select(*by, *CELL_COLUMNS, "size", "n3", "n7")
    )


def with_block_sums(
    df: DataFrame,
    weight: str,
    cell_i_col: str,
    band_col: str,
    band_window: WindowSpec,
    reach_by_column: Mapping[str, int],
) -> DataFrame:
    """Add a column per entry of ``reach_by_column`` that sums ``weight`` within that many cells along both axes.

    A band spans ``2^BAND_BITS`` values of ``cell_i_col``, each called a lane. Input rows must be replicated to every
    band within reach; each is returned only once. ``band_window`` orders a band by the other cell index. Each lane
    has its own sliding-window sum, so a block total is the sum of a few values in a single row.
    """
    df = df.withColumn(
        "_lane", F.expr(f"int({cell_i_col} - shiftleft({band_col}, {BAND_BITS}))")
    )
    lane_columns, block_columns = {}, {}
    for name, reach in reach_by_column.items():
        sliding_window = band_window.rangeBetween(-reach, reach)
        lane_sums = (
            F.expr(f"sum(IF(_lane = {lane}, {weight}, 0))")
            for lane in range(-reach, 2**BAND_BITS + reach)
        )
        lane_columns[f"_{name}_lanes"] = F.array(
            *(lane_sum.over(sliding_window) for lane_sum in lane_sums)
        )
        block_columns[name] = F.expr(
            " + ".join(
                f"get(_{name}_lanes, _lane + {offset})"
                for offset in range(2 * reach + 1)
            )
        )
    in_band_rows = df.withColumns(lane_columns).filter(
        f"shiftright({cell_i_col}, {BAND_BITS}) = {band_col}"
    )
    return in_band_rows.withColumns(block_columns).drop("_lane", *lane_columns)


def status(max_neighbors: int | str) -> Column:
    """Build the outlier status expression from ``n3`` and ``n7``. ``max_neighbors`` is a number or a column name."""
    if not isinstance(max_neighbors, str):
        require_integer("max_neighbors", max_neighbors, 0)
    return F.expr(
        f"CASE WHEN n7 <= {max_neighbors} THEN 'sure' WHEN n3 <= {max_neighbors} THEN 'uncertain' "
        "ELSE 'non_outlier' END"
    )


def classify_cells(
    cells: DataFrame, max_neighbors: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return each cell with ``n3``, ``n7`` and the ``status`` shared by all its points."""
    return cell_neighborhoods(cells, by).withColumn("status", status(max_neighbors))


def class_totals(classified_cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate classified cells into ``n_points``, ``n_cells``, ``max_size``, ``n_sure`` and ``n_uncertain``."""
    return classified_cells.groupBy(*by).agg(
        F.expr("coalesce(sum(size), 0) AS n_points"),
        F.expr("count(*) AS n_cells"),
        F.expr("coalesce(max(size), 0) AS max_size"),
        F.expr("coalesce(sum(size) FILTER (WHERE status = 'sure'), 0) AS n_sure"),
        F.expr(
            "coalesce(sum(size) FILTER (WHERE status = 'uncertain'), 0) AS n_uncertain"
        ),
    )


def grid_outlier_counts(
    points: DataFrame,
    distance: float | str,
    max_neighbors: int,
    rounding: str = "floor",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute :func:`class_totals` for a set of points. Points are only aggregated, never joined."""
    return class_totals(
        classify_cells(cell_counts(points, distance, rounding, by), max_neighbors, by),
        by,
    )


def label_points(
    points: DataFrame,
    distance: float,
    max_neighbors: int,
    rounding: str = "floor",
    by: Sequence[str] = (),
) -> DataFrame:
    """Label each point with its cell, ``n3``, ``n7`` and ``status``."""
    cells = classify_cells(
        cell_counts(points, distance, rounding, by), max_neighbors, by
    )
    return salted_join(
        assign_cells(points, distance, rounding),
        cells.drop("size"),
        [*by, *CELL_COLUMNS],
    )


def label_against_background(
    points: DataFrame, background: DataFrame, distance: float, max_neighbors: int
) -> DataFrame:
    """Label each point as if it alone were added to the ``background`` cells, which must use the same distance."""
    points_with_cells = assign_cells(points, distance)
    query_cells = points_with_cells.select(*CELL_COLUMNS).distinct()
    nearby_cells = cells_near(
        background.select(*CELL_COLUMNS, "size"), query_cells, BLOCK_REACH
    )
    block_counts = cell_neighborhoods(
        nearby_cells.unionByName(query_cells.withColumn("size", F.lit(0)))
    )
    counts_including_self = block_counts.selectExpr(
        *CELL_COLUMNS, "n3 + 1 AS n3", "n7 + 1 AS n7"
    )
    return salted_join(
        points_with_cells, counts_including_self, CELL_COLUMNS
    ).withColumn("status", status(max_neighbors))


def cells_near(
    cells: DataFrame, query_cells: DataFrame, reach: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the cells within ``reach`` cells, along both axes, of any of the distinct ``query_cells``."""
    bits = (2 * reach).bit_length()
    query_tiles = with_tiles(query_cells.select(*by, *CELL_COLUMNS), reach, bits).toDF(
        *by, "anchor_i", "anchor_j", "tile_i", "tile_j"
    )
    is_within_reach = F.expr(
        " AND ".join(f"abs(cell_{axis} - anchor_{axis}) <= {reach}" for axis in "ij")
    )
    tiled = cells.withColumns(
        {f"tile_{axis}": F.shiftright(f"cell_{axis}", bits) for axis in "ij"}
    )
    return join_on(
        tiled, query_tiles, [*by, "tile_i", "tile_j"], "semi", is_within_reach
    ).drop("tile_i", "tile_j")


def sparsest_cells(cells: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``k`` non-empty cells with the fewest points, with their ``rank``."""
    require_integer("k", k, 0)
    return top_per_group(cells, by, ["size", *CELL_COLUMNS], k)


@releases_scratch
def resolution_profile(
    points: DataFrame, distance: float, levels: int, max_neighbors: int
) -> DataFrame:
    """Compute :func:`class_totals` for each ``level`` below ``levels``, at the distance ``d = distance * 2^level``.

    Doubling the distance merges 2x2 groups of cells, so points are counted only once, on the finest grid. Each level
    is rolled up from the previous one and classified in separate Spark jobs, so no task holds multiple levels.
    """
    require_integer("levels", levels, 1)
    require_integer("max_neighbors", max_neighbors, 0)
    cells = cell_counts(points, distance)
    level_totals = []
    for level in range(levels):
        cells = materialize(cells)
        totals = materialize_in_memory(
            class_totals(classify_cells(cells, max_neighbors))
        )
        level_totals.append(
            totals.selectExpr(
                f"{level} AS level",
                f"{sql_double(distance)} * pow(2, {level}) AS d",
                "*",
            )
        )
        cells = cells.groupBy(
            *(F.shiftright(column, 1).alias(column) for column in CELL_COLUMNS)
        ).agg(F.sum("size").alias("size"))
    return reduce(DataFrame.union, level_totals)


def with_tiles(
    cells: DataFrame, margin: int, bits: int, bits_j: int | None = None
) -> DataFrame:
    """Replicate each cell to every tile within ``margin`` cells of it. Tiles have ``2^bits`` cells per side.

    ``bits_j`` overrides ``bits`` along ``j``.
    """
    for axis, shift in zip("ij", (bits, bits if bits_j is None else bits_j)):
        first_tile, last_tile = (
            f"shiftright(cell_{axis} {sign} {margin}, {shift})" for sign in "-+"
        )
        cells = cells.withColumn(
            f"tile_{axis}", F.expr(f"explode(sequence({first_tile}, {last_tile}))")
        )
    return cells

"""Nearest-neighbor search at any distance and density, implemented as joins over a multi-resolution grid pyramid.

Each cell stores the total weight and bounding box of its locations. A search starts at the root cells and descends
only into cells that cannot be pruned by bounding box, so a distant dense cluster costs a single row.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outskirts.functions.geometry import (
    grid_index,
    sql_double,
    squared_distance_to_box,
    squared_distance_to_far_corner,
)
from outskirts.operators.proximity import pair_distance2
from outskirts.plans.joins import (
    is_broadcastable,
    join_on,
    bounded_lookup_join,
    salted_join,
)
from outskirts.plans.scratch import (
    materialize,
    materialize_counted,
    materialize_measured,
)

MAX_LEAF_LOCATIONS = 1024

_NODE_KEYS = ("node_i", "node_j")
_PARENT_KEYS = ("parent_i", "parent_j")
_BBOX_AGGREGATES = {
    "x_min": ("min", "x"),
    "x_max": ("max", "x"),
    "y_min": ("min", "y"),
    "y_max": ("max", "y"),
}
_FANOUT_BITS = 3
_INITIAL_DEPTH = 5
_MAX_DEPTH = 20


class CellPyramid:
    """Hierarchical grid index over weighted locations, refined 8 times per level until leaves hold few locations.

    ``locations`` holds distinct ``x, y`` pairs with a ``weight`` and a ``point_id``. Only dense cells get the deeper
    levels, so a dense region adds no work elsewhere. Building the index triggers Spark jobs.
    """

    def __init__(self, locations: DataFrame, by: Sequence[str] = ()) -> None:
        self._by = list(by)
        self.spots, metrics = materialize_measured(
            locations.select(*by, "point_id", "x", "y", "weight"),
            magnitude=F.expr("max(greatest(abs(x), abs(y)))"),
            weight=F.sum("weight"),
        )
        self.total_weight: int = metrics["weight"] or 0
        # Use a power of two above every absolute coordinate, so the four cells around the origin cover all points.
        self.half_width = math.ldexp(
            1.0, math.frexp(max(metrics["magnitude"] or 0.0, 1e-100))[1]
        )
        self._members, leaves = self._fit_leaves(metrics["n_rows"])
        self._depth = max(self._members)
        self._levels = range(1, self._depth + 1)
        counts = {
            str(level): F.expr(f"count_if(level = {level})") for level in self._levels
        }
        self._cells, self._level_sizes = materialize_measured(
            self._roll_up(leaves), partition_by="level", **counts
        )

    def nearest(self, probes: DataFrame, k: int = 1) -> DataFrame:
        """For each probe, find the location at which the cumulative weight, ordered by distance, reaches ``k``.

        Returns ``point_id``, that location's ``other_point_id`` and its squared distance ``dist2``. Ties are broken
        by lowest id. The result is empty if the total weight is below ``k``.
        """
        probe_columns = [*self._by, "point_id", "x", "y", "bound"]
        frontier = self._at_top(self._with_first_bound(probes, k))
        candidates = []
        for level in self._levels:
            cells = self._descend(frontier, level, k).filter("near <= bound")
            frontier = (
                _tighten_bound(cells, k)
                .filter("near <= bound")
                .select(*probe_columns, *_NODE_KEYS, "is_leaf")
            )
            if level in self._members:
                frontier, metrics = materialize_measured(
                    frontier, at_leaves=F.count_if("is_leaf")
                )
                candidates.append(
                    self._open_leaves(
                        frontier.filter("is_leaf"), metrics["at_leaves"], level
                    )
                )
            frontier = frontier.filter("NOT is_leaf").drop("is_leaf")

        distance_window = Window.partitionBy("point_id").orderBy(
            "dist2", "other_point_id"
        )
        return (
            reduce(DataFrame.unionByName, candidates)
            .filter("dist2 <= bound")
            .withColumn(
                "seen",
                F.sum("weight").over(
                    distance_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            )
            .filter(f"seen >= {k} AND seen - weight < {k}")
            .select(*self._by, "point_id", "other_point_id", "dist2")
        )

    def _fit_leaves(
        self, n_locations: int
    ) -> tuple[dict[int, tuple[DataFrame, int]], DataFrame]:
        """Subdivide dense cells repeatedly; return the leaf locations and their count by depth, and the leaf cells.

        A leaf exceeds ``MAX_LEAF_LOCATIONS`` only if the cell indices run out of bits first.
        """
        agg_exprs = ["count(*) AS n_spots", "sum(weight) AS weight"]
        agg_exprs += [
            f"{agg_func}({axis}) AS {name}"
            for name, (agg_func, axis) in _BBOX_AGGREGATES.items()
        ]
        locations = self.spots
        depth = _INITIAL_DEPTH
        keys = [*self._by, *_NODE_KEYS]
        members = {}
        leaves = []
        while True:
            indexed = self._with_leaf(locations, depth)
            is_dense = (F.col("n_spots") > MAX_LEAF_LOCATIONS) & F.lit(
                depth < _MAX_DEPTH
            )
            cells, metrics = materialize_measured(
                indexed.groupBy(*keys, "depth").agg(*map(F.expr, agg_exprs)),
                fullest=F.max("n_spots"),
                n_crowded=F.count_if(is_dense),
                n_deeper=F.sum(F.when(is_dense, F.col("n_spots"))),
            )
            leaves.append(cells.filter(~is_dense))
            if not metrics["n_crowded"]:
                return members | {depth: (indexed, n_locations)}, reduce(
                    DataFrame.union, leaves
                )
            dense_cells = cells.filter(is_dense).select(*keys)
            if n_in_leaves := n_locations - metrics["n_deeper"]:
                members[depth] = (
                    bounded_lookup_join(
                        indexed, dense_cells, metrics["n_crowded"], keys, "anti"
                    ),
                    n_in_leaves,
                )
            locations = materialize(
                bounded_lookup_join(
                    indexed, dense_cells, metrics["n_crowded"], keys, "semi"
                ).drop(*_NODE_KEYS)
            )
            n_locations = metrics["n_deeper"]
            load_factor = metrics["fullest"] / MAX_LEAF_LOCATIONS
            depth = min(
                _MAX_DEPTH, depth + math.ceil(math.log(load_factor, 4**_FANOUT_BITS))
            )

    def _roll_up(self, leaves: DataFrame) -> DataFrame:
        bbox_exprs = (
            F.expr(f"{agg_func}({name}) AS {name}")
            for name, (agg_func, _) in _BBOX_AGGREGATES.items()
        )
        cells = _explode_ancestors(leaves).groupBy(*self._by, "level", *_NODE_KEYS)
        return cells.agg(
            F.sum("weight").alias("weight"),
            F.expr("any(level = depth) AS is_leaf"),
            *bbox_exprs,
        )

    def _with_leaf(self, points: DataFrame, depth: int) -> DataFrame:
        """Add ``depth`` and each point's cell at that depth, clamping out-of-bounds points to the nearest edge cell."""
        cell_size = math.ldexp(self.half_width, -_FANOUT_BITS * depth)
        max_coord = sql_double(self.half_width)
        clamped_coords = (
            f"greatest(-{max_coord}, least({axis}, {max_coord}))" for axis in "xy"
        )
        cell_indices = {
            node_key: grid_index(coord, cell_size)
            for node_key, coord in zip(_NODE_KEYS, clamped_coords)
        }
        return points.withColumns(cell_indices | {"depth": F.lit(depth)})

    def _with_first_bound(self, probes: DataFrame, k: int) -> DataFrame:
        """Initialize each probe's ``bound`` from its smallest enclosing cell with a weight of at least ``k``."""
        probes = probes.select(*self._by, "point_id", "x", "y")
        ancestors = _explode_ancestors(self._with_leaf(probes, self._depth))
        joined = salted_join(
            ancestors,
            self._cells.filter(f"weight >= {k}"),
            [*self._by, "level", *_NODE_KEYS],
            "left",
        )
        bound = F.coalesce(F.min(squared_distance_to_far_corner()), F.lit(math.inf))
        # Probe rows are small but fan out downstream, so their partitions must not be coalesced by size.
        n_partitions = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return (
            joined.repartition(n_partitions, "point_id")
            .groupBy(*probes.columns)
            .agg(bound.alias("bound"))
        )

    def _at_top(self, probes: DataFrame) -> DataFrame:
        for node_key in _NODE_KEYS:
            probes = probes.withColumn(node_key, F.expr("explode(array(-1L, 0L))"))
        return probes

    def _descend(self, frontier: DataFrame, level: int, k: int) -> DataFrame:
        """Expand each frontier cell into its children, with their ``near`` and ``far`` squared distances."""
        parents = {
            parent: F.shiftright(node_key, _FANOUT_BITS)
            for parent, node_key in zip(_PARENT_KEYS, _NODE_KEYS)
        }
        children = self._cells.filter(f"level = {level}").withColumns(parents)
        frontier = frontier.withColumnsRenamed(dict(zip(_NODE_KEYS, _PARENT_KEYS)))
        keys = [*self._by, *_PARENT_KEYS]
        n_children = self._level_sizes[str(level)]
        frontier, n_frontier = (
            (frontier, math.inf)
            if is_broadcastable(n_children)
            else materialize_counted(frontier)
        )
        if is_broadcastable(min(n_frontier, n_children)):
            joined = _join_frontier(frontier, n_frontier, children, n_children, keys)
        else:
            # These rows will be shuffled by probe again, so prune siblings locally first to shrink the shuffle.
            child = F.struct(*_NODE_KEYS, "is_leaf", "weight", *_BBOX_AGGREGATES)
            children_by_parent = children.groupBy(*keys).agg(
                F.collect_list(child).alias("siblings")
            )
            joined = _join_frontier(
                frontier, n_frontier, children_by_parent, n_children, keys
            )
            joined = joined.withColumn("bound", _bound_among_siblings(k)).select(
                "*", F.inline("siblings")
            )
        return joined.withColumns(
            {"near": squared_distance_to_box(), "far": squared_distance_to_far_corner()}
        )

    def _open_leaves(
        self, frontier: DataFrame, n_frontier: int, level: int
    ) -> DataFrame:
        """Expand each leaf cell in the frontier into its locations."""
        locations, n_locations = self._members[level]
        other_points = locations.withColumnsRenamed(
            {name: f"other_{name}" for name in ("point_id", "x", "y")}
        )
        pairs = _join_frontier(
            frontier, n_frontier, other_points, n_locations, [*self._by, *_NODE_KEYS]
        )
        return pairs.withColumn("dist2", pair_distance2())


def _explode_ancestors(leaf_rows: DataFrame) -> DataFrame:
    """Explode each row into one row per ``level`` down to its ``depth``, with its ancestor cell at that level."""
    indices = {
        key: F.expr(f"shiftright({key}, {_FANOUT_BITS} * (depth - level))")
        for key in _NODE_KEYS
    }
    return leaf_rows.withColumn(
        "level", F.expr("explode(sequence(1, depth))")
    ).withColumns(indices)


def _join_frontier(
    frontier: DataFrame, n_frontier: float, cells: DataFrame, size: int, keys: list[str]
) -> DataFrame:
    """Join the frontier to ``cells``: broadcast a small side to avoid a shuffle, otherwise salt the hot cells."""
    if is_broadcastable(size):
        return join_on(frontier, F.broadcast(cells), keys)
    if is_broadcastable(n_frontier):
        return join_on(F.broadcast(frontier), cells, keys)
    return salted_join(frontier, cells.hint("merge"), keys)


def _bound_among_siblings(k: int) -> Column:
    """Tighten ``bound`` to the smallest squared distance guaranteed to cover a weight of ``k`` among ``siblings``."""
    dx, dy = (
        f"greatest({axis} - cell.{axis}_min, cell.{axis}_max - {axis})" for axis in "xy"
    )
    sorted_cells = f"sort_array(transform(siblings, cell -> struct({dx} * {dx} + {dy} * {dy} AS far, cell.weight AS n)))"
    merge = f"(seen, cell) -> IF(seen.n >= {k}, seen, struct(cell.far AS far, seen.n + cell.n AS n))"
    finish = f"seen -> IF(seen.n >= {k}, least(bound, seen.far), bound)"
    return F.expr(
        f"aggregate({sorted_cells}, struct(0D AS far, 0L AS n), {merge}, {finish})"
    )


def _tighten_bound(cells: DataFrame, k: int) -> DataFrame:
    """Tighten each probe's ``bound`` to the smallest squared distance guaranteed to cover a weight of ``k``."""
    probe_window = Window.partitionBy("point_id")
    new_bound: Column = F.col("far")
    if k > 1:
        cumulative_window = probe_window.orderBy("far").rowsBetween(
            Window.unboundedPreceding, 0
        )
        new_bound = F.when(F.sum("weight").over(cumulative_window) >= k, new_bound)
    return cells.withColumn("enough", new_bound).withColumn(
        "bound", F.least("bound", F.min("enough").over(probe_window))
    )

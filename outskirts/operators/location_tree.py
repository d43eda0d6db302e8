"""Dual-tree traversal (Gray and Moore, 2001) for dense locations, implemented as joins over a bounding-box tree.

A cell pair that can be resolved from its bounding boxes costs one row, regardless of its location count. Only boundary
pairs are expanded, down to leaf pairs, so no row requires more than ``LEAF_LOCATIONS`` squared comparisons.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.functions.geometry import grid_index, squared_distances_between_boxes
from outskirts.plans.joins import join_on, bounded_lookup_join, lookup_join
from outskirts.plans.scratch import materialize, materialize_measured

LEAF_LOCATIONS = 512

_MAX_SPLITS = 6
_BBOX_COLUMNS = ("x_min", "x_max", "y_min", "y_max")
_CELL_COLUMNS = ("node", "is_leaf", "weight", *_BBOX_COLUMNS)


class LocationTree:
    """Spatial index over distinct ``x, y`` locations with a ``weight``.

    The roots are grid cells of size ``side``. Dense cells are recursively split into equal parts of their own bounding
    box, so a tight cluster needs no more levels than a wide one. A cell's ``node`` id is its grid cell, ``i,j``,
    followed by ``/`` and a child id for each split. Building the tree triggers Spark jobs.
    """

    def __init__(
        self, locations: DataFrame, side: float, by: Sequence[str] = ()
    ) -> None:
        self._by = list(by)
        self._side = side
        self._key = [*by, "node"]
        root = F.concat_ws(",", *(grid_index(axis, side) for axis in "xy"))
        members = locations.select(*by, "x", "y", "weight", root.alias("node"))
        agg_exprs = [
            f"count(*) <= {LEAF_LOCATIONS} AS is_leaf",
            "count(*) AS n",
            "sum(weight) AS weight",
        ]
        agg_exprs += [f"{name[2:]}({name[0]}) AS {name}" for name in _BBOX_COLUMNS]

        self._levels = []
        self._n_cells = 0
        self._n_spots = 0
        leaves = []
        while members is not None:
            cells, metrics = materialize_measured(
                members.groupBy(*self._key).agg(*map(F.expr, agg_exprs)),
                n_settled=F.expr("coalesce(sum(IF(is_leaf, n, 0)), 0)"),
                n_crowded=F.expr("count(IF(is_leaf, NULL, 1))"),
            )
            self._levels.append(cells)
            self._n_cells, self._n_spots = (
                self._n_cells + metrics["n_rows"],
                self._n_spots + metrics["n_settled"],
            )
            if metrics["n_crowded"]:
                joined = bounded_lookup_join(
                    members, cells.drop("weight"), metrics["n_rows"], self._key
                )
                leaves.append(joined.filter("is_leaf").select(*members.columns))
                child_members = joined.filter("NOT is_leaf").withColumn(
                    "node", _child_node_id()
                )
                members = materialize(child_members.select(*members.columns))
            else:
                leaves, members = [*leaves, members], None
        grouped = reduce(DataFrame.union, leaves).groupBy(*self._key)
        self._leaves = materialize(
            grouped.agg(F.expr("collect_list(struct(x, y, weight)) AS members"))
        )

    def pairs(
        self,
        distance: float,
        is_resolved: Column,
        prune: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the resolved cell pairs and unresolved leaf pairs that together cover all pairs within ``distance``.

        Pairs are ordered and include self-pairs; the second cell's columns are prefixed with ``other_``.
        ``is_resolved`` can reference ``near`` and ``far``, the bounds on a pair's squared distances. Leaves include
        their ``members``. At each level, ``prune(unresolved, resolved)`` may drop unresolved pairs that are no longer
        needed.
        """
        pairs = self._root_pairs(distance)
        resolved = []
        boundary_pairs = []
        for level in range(1, len(self._levels) + 1):
            min_dist2, max_dist2 = squared_distances_between_boxes()
            candidates = pairs.withColumns(
                {"near": min_dist2, "far": max_dist2}
            ).filter(F.col("near") <= distance * distance)
            candidates = materialize(
                candidates.filter("other_weight > 0").withColumn(
                    "is_settled", is_resolved
                )
            )
            resolved.append(candidates.filter("is_settled"))
            pairs = (
                prune(candidates.filter("NOT is_settled"), resolved[-1])
                if prune
                else candidates.filter("NOT is_settled")
            )
            boundary_pairs.append(pairs.filter("is_leaf AND other_is_leaf"))
            if level < len(self._levels):
                pairs = self._opened(
                    self._opened(
                        pairs.filter("NOT (is_leaf AND other_is_leaf)"), level
                    ),
                    level,
                )
        # Leaf pairs are small rows but expensive to process, so AQE must not coalesce these partitions by size.
        n_partitions = int(
            self._leaves.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        leaf_pairs = reduce(DataFrame.unionByName, boundary_pairs).repartition(
            n_partitions, "node", "other_node"
        )
        for _ in range(2):
            leaf_pairs = self._swapped(
                bounded_lookup_join(leaf_pairs, self._leaves, self._n_spots, self._key)
            )
        return reduce(DataFrame.unionByName, resolved), leaf_pairs

    def handed_down(self, node_credits: DataFrame) -> DataFrame:
        """Sum ``credit`` over the nodes containing each ``x, y`` location, omitting locations that have none."""
        depth = F.expr("explode(sequence(1, size(split(node, '/')))) AS depth")
        paths = self._leaves.select(*self._by, F.col("node").alias("leaf"), depth)
        ancestors = paths.withColumn(
            "node", F.expr("substring_index(leaf, '/', depth)")
        )
        total = F.sum("credit").alias("credit")
        ancestor_credits = bounded_lookup_join(
            ancestors,
            node_credits.groupBy(*self._key).agg(total),
            self._n_cells,
            self._key,
        )
        per_leaf = ancestor_credits.groupBy(*self._by, F.col("leaf").alias("node")).agg(
            total
        )
        return (
            lookup_join(self._leaves, per_leaf, self._key)
            .select(*self._by, F.inline("members"), "credit")
            .drop("weight")
        )

    def _root_pairs(self, distance: float) -> DataFrame:
        """Pair each grid cell with those that may contain a location within ``distance``, allowing for index rounding."""
        roots = self._levels[0].select(*self._by, *_CELL_COLUMNS)
        max_offset = math.ceil(distance / self._side + 0.4)
        offsets = F.explode(F.sequence(F.lit(-max_offset), F.lit(max_offset)))
        neighbor_indices = (
            F.expr(f"bigint(split_part(other_node, ',', {n})) + step_{n}")
            for n in (1, 2)
        )
        exploded = (
            self._swapped(roots)
            .withColumn("step_1", offsets)
            .withColumn("step_2", offsets)
        )
        # A grid cell has a fixed number of neighbors, so this join has no hot key.
        return join_on(
            exploded.withColumn("node", F.concat_ws(",", *neighbor_indices)).drop(
                "step_1", "step_2"
            ),
            roots,
            self._key,
        )

    def _opened(self, pairs: DataFrame, level: int) -> DataFrame:
        """Expand the first cell of each pair into its children, unless it is a leaf, then swap the two sides."""
        parent = F.substring_index("node", "/", level).alias("node")
        children = self._levels[level].select(
            *self._by, parent, F.struct(*_CELL_COLUMNS).alias("child")
        )
        joined = bounded_lookup_join(pairs, children, self._n_cells, self._key, "left")
        cell_columns = (
            F.coalesce(f"child.{name}", name).alias(name) for name in _CELL_COLUMNS
        )
        return self._swapped(
            joined.select(
                *self._by, *cell_columns, *(f"other_{name}" for name in _CELL_COLUMNS)
            )
        )

    def _swapped(self, pairs: DataFrame) -> DataFrame:
        def toggle_prefix(name: str) -> str:
            return (
                name.removeprefix("other_")
                if name.startswith("other_")
                else f"other_{name}"
            )

        return pairs.toDF(
            *(
                name if name in self._by else toggle_prefix(name)
                for name in pairs.columns
            )
        )


def _child_node_id() -> Column:
    """Return a location's child node id, splitting its cell into children of about half the leaf capacity."""
    n_splits = f"least(ceil(sqrt(2 * n / {LEAF_LOCATIONS})), {_MAX_SPLITS})"
    child_indices = (
        f"least(floor({n_splits} * try_divide({c} - {c}_min, {c}_max - {c}_min)), {n_splits} - 1)"
        for c in "xy"
    )
    return F.expr(f"concat(node, '/', {', '.join(child_indices)})")

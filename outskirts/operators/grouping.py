"""Group nearby outliers into connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.functions.geometry import grid_index
from outskirts.operators.components import connected_components
from outskirts.operators.proximity import join_within
from outskirts.plans.joins import lookup_join, salted_join
from outskirts.plans.scratch import materialize, releases_scratch

# Tile side length, as a multiple of the distance threshold.
_TILE_SIDE = 128


@releases_scratch
def group_outliers(outliers: DataFrame, distance: float) -> DataFrame:
    """Return each outlier's ``point_id``, ``group_id`` (the minimum id in its group) and ``group_size``.

    Outliers within ``distance`` share an edge, and each connected component is a group. Outliers are sparse, so a
    tile's edges fit in one task, which drops redundant edges before the components are computed.
    """
    nodes = materialize(outliers.select("point_id", "x", "y"))
    edges = join_within(
        nodes, nodes, distance, condition=F.expr("point_id < other_point_id")
    )
    edges_by_tile = edges.repartition(
        *(grid_index(axis, _TILE_SIDE * distance) for axis in "xy")
    )
    components = connected_components(
        edges_by_tile.selectExpr("point_id AS a", "other_point_id AS b")
    )

    labeled_nodes = lookup_join(
        nodes.selectExpr("point_id AS node"), components, ["node"], "left"
    )
    node_roots = materialize(
        labeled_nodes.withColumn("root", F.coalesce("root", "node"))
    )
    groups = node_roots.groupBy("root").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return salted_join(node_roots, groups, ["root"]).selectExpr(
        "node AS point_id", "group_id", "group_size"
    )

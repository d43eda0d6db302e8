"""Density-based clustering (DBSCAN; Ester et al., 1996) into core, border and noise points."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.functions.geometry import sql_double
from outskirts.operators.components import connected_components
from outskirts.operators.grid import CELL_COLUMNS, with_tiles
from outskirts.operators.kernels import label_cliques
from outskirts.operators.location_tree import LocationTree
from outskirts.operators.outliers import exact_outliers
from outskirts.operators.proximity import (
    CLIQUE_KEYS,
    CLIQUE_SIDE,
    join_within,
    aggregate_by_location,
    pair_distance2,
    with_clique,
)
from outskirts.plans.joins import bounded_lookup_join, lookup_join
from outskirts.plans.scratch import materialize, materialize_counted, releases_scratch

# Cliques with more distinct locations than this are excluded from tiling, which bounds the locations per tile.
MAX_CLIQUE_LOCATIONS = 256

# Maximum offset along an axis, in cliques, between two locations within the distance threshold.
_CLIQUE_REACH = 2
_TILE_BITS = 6


@releases_scratch
def density_clusters(
    points: DataFrame, distance: float, max_neighbors: int
) -> DataFrame:
    """Return each ``point_id`` with its ``role``, ``cluster_id`` and ``cluster_size``; the last two are null for noise.

    Inliers are ``core`` points. Each connected component of core points within ``distance`` is a cluster, identified
    by its minimum point id. An outlier within ``distance`` of a core point is a ``border`` point in the nearest core
    point's cluster. All other outliers are ``noise``.
    """
    points = points.select("point_id", "x", "y")
    outliers, n_outliers = materialize_counted(
        exact_outliers(points, distance, max_neighbors).drop("neighbors")
    )
    core = materialize(points.join(outliers, "point_id", "anti"))
    core_locations = materialize(aggregate_by_location(core))
    clusters, n_cliques = materialize_counted(
        _cluster_cliques(core_locations, distance)
    )

    nearest = F.min(F.struct(pair_distance2(), "point_id", "x", "y")).alias("nearest")
    border = (
        join_within(core_locations, outliers, distance)
        .groupBy("other_point_id")
        .agg(nearest)
    )
    border = materialize(
        border.selectExpr("other_point_id AS point_id", "nearest.x", "nearest.y")
    )
    members = core.withColumn("role", F.lit("core")).union(
        border.withColumn("role", F.lit("border"))
    )
    members = bounded_lookup_join(
        with_clique(members, distance).drop("x", "y"), clusters, n_cliques, CLIQUE_KEYS
    )
    members = materialize(members.select("point_id", "role", "cluster_id"))

    members_with_size = lookup_join(
        members,
        members.groupBy("cluster_id").agg(F.count("*").alias("cluster_size")),
        ["cluster_id"],
    )
    noise = bounded_lookup_join(
        outliers, border.select("point_id"), n_outliers, ["point_id"], "anti"
    )
    return members_with_size.unionByName(
        noise.select("point_id", F.lit("noise").alias("role")), allowMissingColumns=True
    )


def _cluster_cliques(locations: DataFrame, distance: float) -> DataFrame:
    """Assign a ``cluster_id`` to each clique (a small grid cell of core locations).

    All points in a clique are within ``distance`` of each other, so cliques are the graph nodes and one pair of
    neighboring points is enough for an edge. Components are computed per tile; only the edges between tiles and
    around dense cliques are shuffled.
    """
    id_type = locations.schema["point_id"].dataType
    locations = with_clique(locations, distance)
    cliques = locations.groupBy(*CLIQUE_KEYS).agg(
        F.count("*").alias("n"), F.expr("bigint(min(point_id)) AS label")
    )
    dense_cliques, n_dense = materialize_counted(
        cliques.filter(F.col("n") > MAX_CLIQUE_LOCATIONS).drop("n")
    )
    tile_labels = materialize(
        _labels_in_tiles(
            bounded_lookup_join(locations, dense_cliques, n_dense, CLIQUE_KEYS, "anti"),
            distance,
        )
    )
    labels = tile_labels.filter("is_own").drop("is_own").unionByName(dense_cliques)

    margin_labels = tile_labels.filter("NOT is_own").selectExpr(
        *CLIQUE_KEYS, "label AS a"
    )
    edges = labels.join(margin_labels, list(CLIQUE_KEYS)).selectExpr("a", "label AS b")
    if n_dense:
        nearby_keys = with_tiles(
            dense_cliques.select(*CLIQUE_KEYS).toDF(*CELL_COLUMNS), _CLIQUE_REACH, 0
        ).select("tile_i", "tile_j")
        nearby_keys, n_nearby = materialize_counted(
            nearby_keys.toDF(*CLIQUE_KEYS).distinct()
        )
        nearby_dfs = (
            materialize(
                bounded_lookup_join(df, nearby_keys, n_nearby, CLIQUE_KEYS, "semi")
            )
            for df in (locations, labels)
        )
        edges = edges.union(_dense_cell_edges(*nearby_dfs, distance))

    components = materialize(connected_components(edges.filter("a != b").distinct()))
    cluster_ids = components.groupBy("root").agg(F.min("node").alias("cluster_id"))
    label_to_cluster = lookup_join(components, cluster_ids, ["root"]).selectExpr(
        "node AS label", "cluster_id"
    )
    cluster_id = F.coalesce("cluster_id", "label").cast(id_type).alias("cluster_id")
    return lookup_join(labels, label_to_cluster, ["label"], "left").select(
        *CLIQUE_KEYS, cluster_id
    )


def _labels_in_tiles(locations: DataFrame, distance: float) -> DataFrame:
    """Label each cell with its component's minimum id, in its own tile and in every tile whose margin contains it."""
    cells = locations.selectExpr(
        *CLIQUE_KEYS, "bigint(point_id)", "double(x)", "double(y)"
    ).toDF(*CELL_COLUMNS, "point_id", "x", "y")
    tiled = with_tiles(cells, _CLIQUE_REACH, _TILE_BITS).withColumnsRenamed(
        dict(zip(CELL_COLUMNS, CLIQUE_KEYS))
    )
    sorted_cells = tiled.repartition("tile_i", "tile_j").sortWithinPartitions(
        "tile_i", "tile_j", *CLIQUE_KEYS
    )
    label_partition = partial(
        label_cliques, limit=distance * distance, reach=_CLIQUE_REACH, bits=_TILE_BITS
    )
    return sorted_cells.mapInArrow(
        label_partition,
        "clique_i bigint, clique_j bigint, label bigint, is_own boolean",
    )


def _dense_cell_edges(
    locations: DataFrame, labels: DataFrame, distance: float
) -> DataFrame:
    """Return edges (``a``, ``b``) between the labels of cells that have a pair of points within ``distance``.

    Cells may hold any number of locations. The search between two cells stops once bounding boxes confirm an edge.
    """

    def with_endpoints(pairs: DataFrame) -> DataFrame:
        endpoints = {
            "a": F.substring_index("node", "/", 1),
            "b": F.substring_index("other_node", "/", 1),
        }
        return pairs.withColumns(endpoints).filter("a < b")

    def prune_connected_pairs(
        pairs: DataFrame, connected_pairs: DataFrame
    ) -> DataFrame:
        known_edges = with_endpoints(connected_pairs).select("a", "b").distinct()
        return lookup_join(with_endpoints(pairs), known_edges, ["a", "b"], "anti").drop(
            "a", "b"
        )

    max_dist2 = sql_double(distance * distance)
    tree = LocationTree(locations, CLIQUE_SIDE * distance)
    confirmed_pairs, candidate_pairs = tree.pairs(
        distance, F.expr(f"far <= {max_dist2}"), prune_connected_pairs
    )
    is_within_distance = (
        f"(p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y) <= {max_dist2}"
    )
    matched_pairs = candidate_pairs.filter(
        f"exists(members, p -> exists(other_members, q -> {is_within_distance}))"
    )
    edges = (
        with_endpoints(
            confirmed_pairs.unionByName(matched_pairs.select(*confirmed_pairs.columns))
        )
        .select("a", "b")
        .distinct()
    )
    for endpoint in "ab":
        endpoint_labels = labels.select(
            F.concat_ws(",", *CLIQUE_KEYS).alias(endpoint), "label"
        )
        edges = (
            edges.join(endpoint_labels, endpoint)
            .withColumn(endpoint, F.col("label"))
            .drop("label")
        )
    return edges.select("a", "b")

"""Queries for k-center clustering of the stored points and for evaluating candidate centers."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.functions.geometry import has_valid_coordinates
from outskirts.operators import assignment, cover, discards, kcenter, vectors
from outskirts.operators.outliers import remove_outliers
from outskirts.operators.traversal import farthest_first
from outskirts.plans.joins import lookup_join
from outskirts.plans.scratch import materialize, releases_scratch
from outskirts.queries import sql_parts as sql
from outskirts.queries.settings import NUM_BUCKETS, NUM_CENTERS, DISTANCE, MAX_NEIGHBORS
from outskirts.sources.tables import load_points, load_table, load_vectors

_CENTERS = sql.k_center(sql.POINTS)

# CTEs to append to a WITH clause that already defines the point sets (``sets``) and their ``centers``.
_RADII_AND_COUNTS = f"""
    radii AS MATERIALIZED (
        SELECT part, count(*) AS n_points, sqrt(max(dist2)) AS radius
        FROM {sql.assign_nearest_center("sets", "centers")} GROUP BY part),
    spread_out AS MATERIALIZED (SELECT * FROM sets JOIN radii USING (part) WHERE radius >= 1e-9),
    counts AS (
        SELECT part, count(*) AS n_cells, {sql.CLASS_COUNTS}
        FROM {sql.classified_cells("spread_out", "radius")} GROUP BY part)"""


@releases_scratch
def farthest_first_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Select 20 centers with an exact farthest-first traversal of all points."""
    return farthest_first(load_points(spark, folder), 20)


FARTHEST_FIRST_CENTERS_SQL = f"""
    SELECT center_rank, point_id, x, y, IF(center_rank > 1, sqrt(gap2), NULL) AS gap
    FROM {sql.traversal(sql.POINTS, 20)}"""


@releases_scratch
def vector_farthest_first(spark: SparkSession, folder: str) -> DataFrame:
    """Select 20 centers with a farthest-first traversal of the 64-dimensional vectors."""
    centers = farthest_first(load_vectors(spark, folder), 20, vector="vector")
    return centers.selectExpr("center_rank", "point_id AS vec_id", "gap")


VECTOR_FARTHEST_FIRST_SQL = """
    WITH RECURSIVE steps AS (
        SELECT vec_id, embedding::DOUBLE[] AS v, 1 AS center_rank, 'infinity'::DOUBLE AS gap FROM embeddings
        WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda c: isfinite(c))) = 64
        UNION ALL
        SELECT vec_id, v, center_rank + 1,
               least(gap, list_distance(v, first_value(v) OVER (ORDER BY gap DESC, vec_id)))
        FROM steps WHERE gap > 0 AND center_rank < 20)
    SELECT center_rank, vec_id, IF(center_rank > 1, steps.gap, NULL) AS gap FROM steps WHERE steps.gap > 0
    QUALIFY row_number() OVER (PARTITION BY center_rank ORDER BY steps.gap DESC, vec_id) = 1"""


@releases_scratch
def vector_outlier_job(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each vector to a center and flag exact outliers, using the clustering radius as the distance threshold."""
    flagged = vectors.vector_outliers(
        load_vectors(spark, folder), MAX_NEIGHBORS, NUM_CENTERS, NUM_BUCKETS
    )
    return flagged.withColumnRenamed("point_id", "vec_id")


@releases_scratch
def bucket_coresets(spark: SparkSession, folder: str) -> DataFrame:
    """Build a coreset of the points by running a farthest-first traversal on each bucket."""
    return kcenter.bucket_coresets(load_points(spark, folder), NUM_CENTERS, NUM_BUCKETS)


BUCKET_CORESETS_SQL = (
    f"SELECT bucket, center_rank, point_id, x, y FROM {sql.coreset(sql.POINTS)}"
)


@releases_scratch
def two_round_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Select centers from the coreset and report the clustering radius over all points as each center is added."""
    points = load_points(spark, folder)
    return assignment.radius_by_rank(
        points, kcenter.k_center(points, NUM_CENTERS, NUM_BUCKETS), NUM_CENTERS
    )


TWO_ROUND_CENTERS_SQL = f"""
    SELECT center_rank, point_id, x, y, sqrt(max(so_far)) AS radius
    FROM (SELECT b.*, min({sql.DIST2}) OVER (PARTITION BY a.point_id ORDER BY center_rank) AS so_far
          FROM {sql.POINTS} a JOIN {_CENTERS} b USING (part))
    GROUP BY center_rank, point_id, x, y"""


@releases_scratch
def cluster_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cluster's point count, radius and mean distance to its center."""
    points = load_points(spark, folder)
    profiles = kcenter.cluster_profiles(
        points, kcenter.k_center(points, NUM_CENTERS, NUM_BUCKETS)
    )
    return profiles.selectExpr(
        "center_rank", "point_id AS center_id", "n_points", "radius", "mean_distance"
    )


CLUSTER_PROFILES_SQL = f"""
    WITH centers AS MATERIALIZED {_CENTERS}
    SELECT center_rank, centers.point_id AS center_id, count(*) AS n_points, max(sqrt(dist2)) AS radius,
           avg(sqrt(dist2)) AS mean_distance
    FROM centers JOIN {sql.assign_nearest_center(sql.POINTS, "centers")} ON center = center_rank GROUP BY ALL"""


@releases_scratch
def nearest_site(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each point to its nearest candidate site."""
    sites = load_table(spark, folder, "center_sites").filter(has_valid_coordinates())
    assigned = assignment.nearest_center(load_points(spark, folder), sites, "site_id")
    return assigned.select("point_id", "site_id", "distance")


NEAREST_SITE_SQL = f"""
    SELECT point_id, center AS site_id, sqrt(dist2) AS distance
    FROM {sql.assign_nearest_center(sql.POINTS, sql.SITES, "site_id")}"""


@releases_scratch
def layout_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site layout's clustering radius and the point farthest from its nearest site."""
    sites = load_table(spark, folder, "center_sites")
    site_counts = sites.groupBy("layout_name").agg(
        F.count_if(has_valid_coordinates()).alias("n_sites")
    )
    radii = assignment.radius_by_layout(
        load_points(spark, folder), sites.filter(has_valid_coordinates()), "layout_name"
    )
    return site_counts.join(radii, "layout_name", "left")


LAYOUT_RADIUS_SQL = f"""
    WITH layouts AS (SELECT layout_name, count(*) FILTER ({sql.USABLE}) AS n_sites FROM center_sites GROUP BY ALL),
    sets AS (SELECT layout_name AS part, point_id, x, y FROM layouts, {sql.POINTS} WHERE n_sites > 0),
    sites AS (SELECT layout_name AS part, site_id, x, y FROM center_sites WHERE {sql.USABLE})
    SELECT layout_name, n_sites, sqrt(dist2) AS radius, point_id AS farthest_point_id
    FROM layouts LEFT JOIN {sql.assign_nearest_center("sets", "sites", "site_id")} ON part = layout_name
    QUALIFY row_number() OVER (PARTITION BY layout_name ORDER BY dist2 DESC, point_id) = 1"""


@releases_scratch
def auto_radius_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Count grid outliers using the clustering radius as the distance threshold, for when none is known."""
    return kcenter.auto_radius_outliers(
        load_points(spark, folder), MAX_NEIGHBORS, NUM_CENTERS, NUM_BUCKETS
    )


AUTO_RADIUS_OUTLIERS_SQL = f"""
    WITH sets AS {sql.POINTS}, centers AS {_CENTERS}, {_RADII_AND_COUNTS}
    SELECT n_points, radius, n_sure, n_uncertain FROM radii JOIN counts USING (part)"""


@releases_scratch
def auto_radius_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the clustering radius, cell count and grid outlier counts for 50, 100 and 200 centers."""
    return kcenter.auto_radius_sweep(
        load_points(spark, folder), MAX_NEIGHBORS, [50, 100, 200], NUM_BUCKETS
    )


AUTO_RADIUS_SWEEP_SQL = f"""
    WITH sizes(part) AS (VALUES (50), (100), (200)),
    sets AS (SELECT sizes.part, point_id, x, y FROM sizes, {sql.POINTS}),
    centers AS {sql.k_center("sets", "part")}, {_RADII_AND_COUNTS}
    SELECT part AS k, radius, n_cells, n_sure, n_uncertain
    FROM sizes LEFT JOIN radii USING (part) LEFT JOIN counts USING (part)"""


@releases_scratch
def auto_radius_per_set(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each point set's clustering radius with eight centers and count its grid outliers at that distance."""
    return kcenter.auto_radius_per_group(
        load_points(spark, folder, "set_id"), MAX_NEIGHBORS, 8, ["set_id"]
    )


AUTO_RADIUS_PER_SET_SQL = f"""
    WITH sets AS {sql.POINTS_PER_SET}, centers AS {sql.traversal("sets", 8)}, {_RADII_AND_COUNTS}
    SELECT part AS set_id, n_points, radius, n_sure, n_uncertain FROM radii LEFT JOIN counts USING (part)"""


@releases_scratch
def centers_without_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the centers and clustering radius from inliers only, so that outliers are not selected as centers."""
    inliers = materialize(
        remove_outliers(load_points(spark, folder), DISTANCE, MAX_NEIGHBORS)
    )
    centers = kcenter.k_center(inliers, NUM_CENTERS, NUM_BUCKETS)
    return lookup_join(centers, assignment.clustering_radius(inliers, centers), [])


CENTERS_WITHOUT_OUTLIERS_SQL = f"""
    WITH inliers AS MATERIALIZED (SELECT * FROM {sql.with_neighbor_counts(sql.POINTS)} WHERE neighbors > {MAX_NEIGHBORS}),
    centers AS MATERIALIZED {sql.k_center("inliers")}
    SELECT center_rank, point_id, x, y, (SELECT sqrt(max(dist2)) FROM {sql.assign_nearest_center("inliers", "centers")}) AS radius
    FROM centers"""


@releases_scratch
def k_center_with_discards(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster with 50 centers, discarding up to 1 in 200 points, and return each point's center and discard flag."""
    points = load_points(spark, folder)
    assigned = discards.k_center_with_discards(
        points, k=50, discards=math.ceil(points.count() / 200)
    )
    return assigned.select("point_id", "center_id", "distance", "is_discarded")


@releases_scratch
def radius_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each point to a center within a fixed radius of 0.1, using as many centers as needed."""
    return cover.radius_cover(load_points(spark, folder), 0.1)

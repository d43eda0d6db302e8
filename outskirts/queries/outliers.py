"""Queries for exact outlier detection and neighborhood analysis on the stored points."""

from pyspark.sql import DataFrame, SparkSession

from outskirts.functions.geometry import has_valid_coordinates
from outskirts.operators import assessment, density, isolation, neighbors, outliers
from outskirts.operators.grouping import group_outliers
from outskirts.operators.peeling import peel_outliers
from outskirts.plans.scratch import releases_scratch
from outskirts.queries import sql_parts as sql
from outskirts.queries.settings import DISTANCE, TOP_K, MAX_NEIGHBORS
from outskirts.sources.tables import load_feed, load_points, load_table

_NEIGHBOR_COUNTS = sql.with_neighbor_counts(sql.POINTS)
_OUTLIERS = sql.outliers(sql.POINTS)


@releases_scratch
def close_location_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return all location pairs within the distance threshold, with the number of point pairs each represents."""
    return neighbors.close_location_pairs(load_points(spark, folder), DISTANCE)


CLOSE_LOCATION_PAIRS_SQL = f"""
    WITH named AS (SELECT *, min(point_id) OVER (PARTITION BY x, y) AS location FROM {sql.POINTS})
    SELECT least(a.location, b.location) AS id_a, greatest(a.location, b.location) AS id_b,
           {sql.DIST2} AS dist2, count(*) AS n_pairs
    FROM named a JOIN named b ON {sql.within_distance()} AND a.point_id < b.point_id GROUP BY ALL"""


@releases_scratch
def pair_distance_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count the point pairs within seven successively doubled distances, giving the self-join size at each."""
    return neighbors.pair_distance_histogram(
        load_points(spark, folder), [0.005 * 2**level for level in range(7)]
    )


PAIR_DISTANCE_HISTOGRAM_SQL = f"""
    WITH levels AS (SELECT level::INT AS level, {sql.double(0.005)} * 2 ** level AS d FROM range(7) steps(level)),
    pairs AS (SELECT {sql.DIST2} AS dist2 FROM {sql.POINTS} a JOIN {sql.POINTS} b ON a.point_id < b.point_id)
    SELECT level, d, n_within - lag(n_within, 1, 0) OVER (ORDER BY level) AS n_pairs, n_within
    FROM (SELECT level, d, count(dist2) AS n_within FROM levels LEFT JOIN pairs ON dist2 <= d * d GROUP BY ALL)"""


@releases_scratch
def neighbor_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each point's exact neighbor count and an outlier flag."""
    counts = neighbors.neighbor_counts(load_points(spark, folder), DISTANCE)
    return counts.selectExpr(
        "point_id", "neighbors", f"neighbors <= {MAX_NEIGHBORS} AS is_outlier"
    )


NEIGHBOR_COUNTS_SQL = f"SELECT point_id, neighbors, neighbors <= {MAX_NEIGHBORS} AS is_outlier FROM {_NEIGHBOR_COUNTS}"


@releases_scratch
def approx_neighbor_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate each point's neighbor count as a density score, with a 20% tolerance on the radius."""
    counts = neighbors.approx_neighbor_counts(
        load_points(spark, folder), DISTANCE, tolerance=0.2
    )
    return counts.select("point_id", "neighbors")


@releases_scratch
def exact_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return all exact outliers with their neighbor counts."""
    return outliers.exact_outliers(load_points(spark, folder), DISTANCE, MAX_NEIGHBORS)


EXACT_OUTLIERS_SQL = f"SELECT point_id, x, y, neighbors FROM {_OUTLIERS}"


@releases_scratch
def top_outliers_per_set(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five outliers with the fewest neighbors per point set, evaluating each set independently."""
    outliers_df = outliers.exact_outliers(
        load_points(spark, folder, "set_id"), DISTANCE, MAX_NEIGHBORS, ["set_id"]
    )
    top_outliers = outliers.top_outliers(outliers_df, TOP_K, ["set_id"])
    return top_outliers.select("set_id", "rank", "point_id", "x", "y", "neighbors")


TOP_OUTLIERS_PER_SET_SQL = f"""
    SELECT part AS set_id, row_number() OVER (PARTITION BY part ORDER BY neighbors, x, y, point_id)::INT AS rank,
           point_id, x, y, neighbors
    FROM {sql.outliers(sql.POINTS_PER_SET)} QUALIFY rank <= {TOP_K}"""


@releases_scratch
def outlier_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the overall exact outlier count, with the sure and uncertain grid counts that determine its bounds."""
    return assessment.outlier_summary(
        load_points(spark, folder), DISTANCE, MAX_NEIGHBORS
    )


OUTLIER_SUMMARY_SQL = f"""
    SELECT coalesce(sum(size), 0)::BIGINT AS n_points, (SELECT count(*) FROM {_OUTLIERS}) AS n_exact,
           {sql.CLASS_COUNTS}
    FROM {sql.classified_cells(sql.POINTS)}"""


@releases_scratch
def outlier_summary_per_set(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact and grid outlier counts for each point set."""
    return assessment.outlier_summary(
        load_points(spark, folder, "set_id"), DISTANCE, MAX_NEIGHBORS, by=["set_id"]
    )


OUTLIER_SUMMARY_PER_SET_SQL = f"""
    SELECT part AS set_id, sum(size)::BIGINT AS n_points, coalesce(max(found), 0) AS n_exact, {sql.CLASS_COUNTS}
    FROM {sql.classified_cells(sql.POINTS_PER_SET)}
    LEFT JOIN (SELECT part, count(*) AS found FROM {sql.outliers(sql.POINTS_PER_SET)} GROUP BY part) USING (part)
    GROUP BY part"""


@releases_scratch
def outlier_neighbor_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each outlier with the other points within the distance threshold, to explain its classification."""
    return outliers.find_outlier_neighbors(
        load_points(spark, folder), DISTANCE, MAX_NEIGHBORS
    )


OUTLIER_NEIGHBOR_PAIRS_SQL = f"""
    SELECT a.point_id AS outlier_id, b.point_id AS neighbor_id, sqrt({sql.DIST2}) AS distance,
           b.neighbors <= {MAX_NEIGHBORS} AS neighbor_is_outlier
    FROM {_OUTLIERS} a JOIN {_NEIGHBOR_COUNTS} b ON {sql.within_distance()} AND a.point_id != b.point_id"""


@releases_scratch
def outlier_nearest_inlier(spark: SparkSession, folder: str) -> DataFrame:
    """Return each outlier's nearest inlier and the distance to it."""
    return outliers.nearest_inliers(load_points(spark, folder), DISTANCE, MAX_NEIGHBORS)


_INLIERS = f"(SELECT * FROM {_NEIGHBOR_COUNTS} WHERE neighbors > {MAX_NEIGHBORS})"
OUTLIER_NEAREST_INLIER_SQL = f"""
    SELECT point_id, center AS inlier_id, sqrt(dist2) AS distance
    FROM {sql.assign_nearest_center(_OUTLIERS, _INLIERS, "point_id")}"""


@releases_scratch
def mild_and_strong_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Grade each outlier as strong if it is still an outlier at twice the distance threshold, otherwise as mild."""
    graded = outliers.grade_outliers(
        load_points(spark, folder), DISTANCE, MAX_NEIGHBORS
    )
    return graded.select("point_id", "neighbors", "grade")


MILD_AND_STRONG_OUTLIERS_SQL = f"""
    SELECT point_id, near.neighbors, IF(wide.neighbors > {MAX_NEIGHBORS}, 'mild', 'strong') AS grade
    FROM {_OUTLIERS} near JOIN {sql.with_neighbor_counts(sql.POINTS, sql.double(2 * DISTANCE))} wide USING (point_id)"""


@releases_scratch
def most_isolated_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 points with the largest k-nearest-neighbor distance, where k is ``MAX_NEIGHBORS``."""
    isolated_points = isolation.most_isolated(
        load_points(spark, folder), MAX_NEIGHBORS, 100
    )
    return isolated_points.select("rank", "point_id", "x", "y", "reach")


MOST_ISOLATED_POINTS_SQL = f"""
    SELECT row_number() OVER (ORDER BY reach2 DESC, point_id)::INT AS rank, point_id, x, y, sqrt(reach2) AS reach
    FROM (SELECT a.point_id, a.x, a.y, min({sql.DIST2}, {MAX_NEIGHBORS + 1})[{MAX_NEIGHBORS + 1}] AS reach2
          FROM {sql.POINTS} a JOIN {sql.POINTS} b USING (part) GROUP BY a.point_id, a.x, a.y)
    WHERE reach2 IS NOT NULL QUALIFY rank <= 100"""


@releases_scratch
def fitted_outlier_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the distance threshold at which 2% of the points are outliers."""
    return isolation.fit_distance(load_points(spark, folder), MAX_NEIGHBORS, share=0.02)


@releases_scratch
def outlier_threshold_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Count the outliers at each neighbor threshold from 1 to 50, to help tune the threshold."""
    return assessment.threshold_curve(load_points(spark, folder), DISTANCE, 50)


OUTLIER_THRESHOLD_CURVE_SQL = f"""
    SELECT m::INT AS m, count(neighbors) AS n_outliers,
           count(neighbors) / nullif((SELECT count(*) FROM {sql.POINTS}), 0) AS outlier_share
    FROM range(1, 51) thresholds(m) LEFT JOIN {_NEIGHBOR_COUNTS} ON neighbors <= m GROUP BY m"""


@releases_scratch
def sampled_outlier_share(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the outlier rate from a sample of 10,000 points, as a cheap check before a full run."""
    return assessment.sampled_outlier_share(
        load_points(spark, folder), DISTANCE, MAX_NEIGHBORS, 10_000
    )


@releases_scratch
def new_point_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the incoming points that are outliers relative to the stored points."""
    return outliers.novel_outliers(
        load_feed(spark, folder), load_points(spark, folder), DISTANCE, MAX_NEIGHBORS
    )


NEW_POINT_OUTLIERS_SQL = f"""
    SELECT a.point_id, a.x, a.y, 1 + count(b.point_id) AS neighbors
    FROM {sql.FEED} a LEFT JOIN {sql.POINTS} b ON {sql.within_distance()} AND a.point_id != b.point_id
    GROUP BY ALL HAVING neighbors <= {MAX_NEIGHBORS}"""


@releases_scratch
def site_outlier_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outlier count and rate among the points assigned to each candidate site."""
    sites = load_table(spark, folder, "center_sites").filter(has_valid_coordinates())
    return assessment.outlier_rates_by_center(
        load_points(spark, folder), sites, "site_id", DISTANCE, MAX_NEIGHBORS
    )


SITE_OUTLIER_RATES_SQL = f"""
    SELECT site_id, count(point_id) AS n_points, count(neighbors) AS n_outliers,
           n_outliers / nullif(n_points, 0) AS outlier_share
    FROM {sql.SITES} LEFT JOIN {sql.assign_nearest_center(sql.POINTS, sql.SITES, "site_id")} ON center = site_id
    LEFT JOIN {_OUTLIERS} USING (point_id) GROUP BY site_id"""


@releases_scratch
def outlier_peeling(spark: SparkSession, folder: str) -> DataFrame:
    """Remove outliers iteratively until none remain, and return each removed point with its iteration number."""
    return peel_outliers(load_points(spark, folder), DISTANCE, MAX_NEIGHBORS)


OUTLIER_PEELING_SQL = f"""
    WITH RECURSIVE waves AS (
        SELECT a.point_id, b.point_id AS neighbor_id, 1 AS wave
        FROM {sql.POINTS} a JOIN {sql.POINTS} b ON {sql.within_distance()}
        UNION ALL
        SELECT point_id, neighbor_id, wave + 1
        FROM (SELECT *, least(count(*) OVER (PARTITION BY point_id), count(*) OVER (PARTITION BY neighbor_id))
                        > {MAX_NEIGHBORS} AS both_stay FROM waves)
        QUALIFY both_stay AND NOT bool_and(both_stay) OVER ())
    SELECT point_id, wave AS removed_in FROM waves GROUP BY ALL HAVING count(*) <= {MAX_NEIGHBORS}"""


@releases_scratch
def outlier_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group outliers into connected components, so that each incident is reviewed only once."""
    return group_outliers(exact_outliers(spark, folder), DISTANCE)


OUTLIER_GROUPS_SQL = f"""
    WITH RECURSIVE found AS MATERIALIZED {_OUTLIERS},
    links AS MATERIALIZED (SELECT a.point_id, b.point_id AS next_id FROM found a JOIN found b ON {sql.within_distance()}),
    reached AS (
        SELECT point_id, point_id AS origin FROM found
        UNION SELECT next_id, origin FROM reached JOIN links USING (point_id))
    SELECT point_id, min(origin) AS group_id, count(*) AS group_size FROM reached GROUP BY point_id"""


@releases_scratch
def density_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the points by density (DBSCAN), labelling each as core, border or noise."""
    return density.density_clusters(load_points(spark, folder), DISTANCE, MAX_NEIGHBORS)


DENSITY_CLUSTERS_SQL = f"""
    WITH RECURSIVE core AS MATERIALIZED {_INLIERS},
    links AS MATERIALIZED (SELECT a.point_id, b.point_id AS next_id FROM core a JOIN core b ON {sql.within_distance()}),
    reached AS (
        SELECT point_id, point_id AS origin FROM links GROUP BY point_id HAVING point_id = min(next_id)
        UNION SELECT next_id, origin FROM reached JOIN links USING (point_id)),
    clusters AS (SELECT point_id AS core_id, min(origin) AS cluster_id FROM reached GROUP BY point_id)
    SELECT point_id,
           CASE WHEN neighbors > {MAX_NEIGHBORS} THEN 'core' WHEN cluster_id IS NULL THEN 'noise'
                ELSE 'border' END AS role,
           cluster_id, nullif(count(cluster_id) OVER (PARTITION BY cluster_id), 0) AS cluster_size
    FROM {sql.assign_nearest_center(_NEIGHBOR_COUNTS, "core", "point_id")}
    LEFT JOIN clusters ON center = core_id AND dist2 <= {sql.double(DISTANCE * DISTANCE)}"""

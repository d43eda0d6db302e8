"""Queries that ingest raw files and incrementally update stored tables and models."""

from pyspark.sql import DataFrame, SparkSession

from outskirts.functions.geometry import has_valid_coordinates
from outskirts.jobs.center_store import CenterModel, CoresetStore
from outskirts.jobs.item_store import HistogramStore, SampleStore
from outskirts.jobs.loading import PointFileStore
from outskirts.jobs.point_store import (
    PointStore,
    StoredGrid,
    StoredOutliers,
    cell_changes,
    outlier_changes,
)
from outskirts.plans.scratch import materialize, releases_scratch, scratch_folder
from outskirts.queries import sql_parts as sql
from outskirts.queries.settings import (
    NUM_BUCKETS,
    NUM_CENTERS,
    DISTANCE,
    MAX_NEIGHBORS,
    SAMPLE_SIZE,
    TARGET,
)
from outskirts.sources.item_streams import parse_item_lines
from outskirts.sources.point_files import check_point_files
from outskirts.sources.tables import (
    SCHEMAS,
    load_feed,
    load_items,
    load_points,
    load_table,
)

_MERGED_POINTS = f"""(
    SELECT * FROM {sql.FEED} UNION ALL SELECT * FROM {sql.POINTS} ANTI JOIN {sql.FEED} USING (point_id))"""


@releases_scratch
def point_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report which point files a strict load would reject, with the first malformed line of each."""
    return check_point_files(load_table(spark, folder, "point_lines"))


POINT_FILE_CHECK_SQL = f"""
    SELECT file_name, count(*) AS n_lines, count(*) FILTER (kind = 'point') AS n_points,
           count(*) FILTER (kind = 'blank') AS n_blank, count(*) FILTER (kind = 'malformed') AS n_malformed,
           min(place) FILTER (kind = 'malformed') AS first_bad_line, n_malformed = 0 AS accepted
    FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS place
          FROM {sql.PARSED_POINT_LINES})
    GROUP BY file_name"""


@releases_scratch
def point_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load raw lines into a typed point table and quarantine malformed lines."""
    store = PointFileStore(spark, scratch_folder(spark, "point-files"))
    store.load(load_table(spark, folder, "point_lines"))
    return store.points.read()


POINT_FILE_LOAD_SQL = f"SELECT line_id, file_name, x, y FROM {sql.PARSED_POINT_LINES} WHERE kind = 'point'"


@releases_scratch
def point_and_cell_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert new and corrected points into the point table and return the changes to the stored grid."""
    store = PointStore(spark, scratch_folder(spark, "point-store"), SCHEMAS["points"])
    grid = StoredGrid(store, DISTANCE)
    store.merge(load_table(spark, folder, "points").filter(has_valid_coordinates()))
    previous_cells = grid.refresh()
    store.merge(load_feed(spark, folder, "set_id", "seen_at"))
    return cell_changes(previous_cells, grid.refresh())


POINT_AND_CELL_MERGE_SQL = f"""
    SELECT cell_i, cell_j, count(*) FILTER (is_old) AS old_size, count(*) FILTER (NOT is_old) AS new_size,
           CASE WHEN old_size = 0 THEN 'inserted' WHEN new_size = 0 THEN 'deleted'
                WHEN old_size = new_size THEN 'unchanged' ELSE 'updated' END AS change
    FROM (SELECT *, true AS is_old FROM {sql.with_cell_indices(sql.POINTS)}
          UNION ALL SELECT *, false FROM {sql.with_cell_indices(_MERGED_POINTS)})
    GROUP BY cell_i, cell_j"""


@releases_scratch
def outlier_changes_after_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert new and corrected points, refresh the stored outliers, and return those added or removed."""
    points = load_points(spark, folder)
    store = PointStore(spark, scratch_folder(spark, "point-store"))
    outliers = StoredOutliers(store, DISTANCE, MAX_NEIGHBORS)
    store.merge(points)
    previous_outliers = outliers.refresh()
    store.merge(load_feed(spark, folder))
    return outlier_changes(previous_outliers, outliers.refresh(), points)


OUTLIER_CHANGES_AFTER_MERGE_SQL = f"""
    SELECT point_id, IF(earlier.neighbors IS NULL, 'joined', 'left') AS change,
           point_id NOT IN (SELECT point_id FROM {sql.POINTS}) AS is_new
    FROM {sql.outliers(sql.POINTS)} earlier FULL JOIN {sql.outliers(_MERGED_POINTS)} later USING (point_id)
    WHERE earlier.neighbors IS NULL OR later.neighbors IS NULL"""


@releases_scratch
def coreset_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the centers incrementally, using only the stored coreset and the new points."""
    store = CoresetStore(
        spark, scratch_folder(spark, "coreset"), NUM_CENTERS, NUM_BUCKETS
    )
    store.add(load_points(spark, folder), delivery="stored")
    new_points = load_feed(spark, folder).join(
        load_table(spark, folder, "points"), "point_id", "anti"
    )
    store.add(materialize(new_points), delivery="feed")
    return store.centers().selectExpr(
        "center_rank", "point_id", "x", "y", "delivery = 'feed' AS is_new"
    )


CORESET_REFRESH_SQL = f"""
    WITH fresh AS (SELECT * FROM {sql.FEED} ANTI JOIN points USING (point_id)),
    picks AS (SELECT * FROM {sql.coreset(sql.POINTS)} UNION ALL SELECT * FROM {sql.coreset("fresh")})
    SELECT center_rank, point_id, x, y, point_id IN (SELECT point_id FROM fresh) AS is_new
    FROM {sql.traversal("picks", NUM_CENTERS)}"""


@releases_scratch
def center_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and reload a cluster model, then flag incoming points outside their cluster's radius."""
    model_folder = scratch_folder(spark, "center-model")
    CenterModel(spark, model_folder).fit(
        load_points(spark, folder), NUM_CENTERS, NUM_BUCKETS
    )
    return (
        CenterModel(spark, model_folder).score(load_feed(spark, folder)).drop("x", "y")
    )


CENTER_MODEL_SCORING_SQL = f"""
    WITH centers AS MATERIALIZED {sql.k_center(sql.POINTS)},
    radii AS (SELECT center, max(dist2) AS radius2 FROM {sql.assign_nearest_center(sql.POINTS, "centers")} GROUP BY center)
    SELECT point_id, center AS center_rank, sqrt(dist2) AS distance, dist2 > radius2 AS is_novel
    FROM {sql.assign_nearest_center(sql.FEED, "centers")} LEFT JOIN radii USING (center)"""


@releases_scratch
def item_histogram_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge items parsed from raw lines into the stored histogram and report which items are now frequent."""
    store = HistogramStore(spark, scratch_folder(spark, "histogram"))
    store.merge(load_items(spark, folder, "port"), capture="stream_items")
    parsed_items = parse_item_lines(load_table(spark, folder, "item_lines")).filter(
        "item IS NOT NULL"
    )
    store.merge(
        parsed_items.select("seq", "port", "item").distinct(), capture="item_lines"
    )
    return store.report(TARGET.phi)


ITEM_HISTOGRAM_MERGE_SQL = f"""
    SELECT port, item, count(*) AS item_count, count(*) FILTER (is_added) AS added_count,
           count(*) >= {sql.double(TARGET.phi)} * sum(count(*)) OVER (PARTITION BY port) AS is_frequent
    FROM (SELECT port, item, false AS is_added FROM {sql.ITEMS}
          UNION ALL SELECT port, item, true FROM {sql.CAPTURED_ITEMS})
    GROUP BY port, item"""


@releases_scratch
def reservoir_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the stored per-port samples into one uniform sample across all ports."""
    store = SampleStore(spark, scratch_folder(spark, "samples"), SAMPLE_SIZE)
    store.add(load_items(spark, folder, "port"), capture="stream_items")
    return store.merged().select("slot", "seq", "port", "item")

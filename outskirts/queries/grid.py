"""Queries for approximate, grid-based outlier detection on the stored points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.functions.geometry import has_valid_coordinates
from outskirts.jobs.loading import write_labelled_points
from outskirts.operators import assessment, frequent, grid, sampling
from outskirts.plans.scratch import releases_scratch, scratch_folder
from outskirts.queries import sql_parts as sql
from outskirts.queries.settings import DISTANCE, TOP_K, MAX_NEIGHBORS, TARGET
from outskirts.sources.tables import load_points, load_table


@releases_scratch
def cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the points in each non-empty grid cell."""
    return grid.cell_counts(load_points(spark, folder), DISTANCE)


CELL_COUNTS_SQL = f"SELECT cell_i, cell_j, count(*) AS size FROM {sql.with_cell_indices(sql.POINTS)} GROUP BY ALL"


@releases_scratch
def cell_neighborhoods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each non-empty cell with its 3x3 and 7x7 neighborhood counts and the resulting class."""
    return grid.classify_cells(cell_counts(spark, folder), MAX_NEIGHBORS)


CELL_NEIGHBORHOODS_SQL = (
    f"SELECT * EXCLUDE (part) FROM {sql.classified_cells(sql.POINTS)}"
)


@releases_scratch
def sparsest_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five sparsest non-empty cells of each point set, as starting points for an outlier search."""
    cells = grid.cell_counts(
        load_points(spark, folder, "set_id"), DISTANCE, by=["set_id"]
    )
    return grid.sparsest_cells(cells, TOP_K, ["set_id"]).select(
        "set_id", "rank", *grid.CELL_COLUMNS, "size"
    )


SPARSEST_CELLS_SQL = f"""
    SELECT part AS set_id, row_number() OVER (PARTITION BY part ORDER BY size, cell_i, cell_j)::INT AS rank,
           cell_i, cell_j, size
    FROM {sql.classified_cells(sql.POINTS_PER_SET)} QUALIFY rank <= {TOP_K}"""


@releases_scratch
def point_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Write each point with its grid class, quarantine invalid rows, and return the labels."""
    raw_points = load_table(spark, folder, "points")
    labelled = write_labelled_points(
        raw_points, DISTANCE, MAX_NEIGHBORS, scratch_folder(spark, "labels")
    )
    return labelled.select("point_id", *grid.CELL_COLUMNS, "n3", "n7", "status")


POINT_LABELS_SQL = f"SELECT point_id, cell_i, cell_j, n3, n7, status FROM {sql.labelled_points(sql.POINTS)}"


@releases_scratch
def event_outlier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count grid outliers in the events table, treating ``(user_id, value)`` as 2D coordinates."""
    events = load_table(spark, folder, "events").selectExpr(
        "double(user_id) AS x", "value AS y"
    )
    counts = grid.grid_outlier_counts(
        events.filter(has_valid_coordinates(limit=1e15)), 5.0, MAX_NEIGHBORS
    )
    return counts.drop("max_size")


_EVENTS = f"""(
    SELECT 0 AS part, user_id::DOUBLE AS x, value AS y FROM events
    WHERE {sql.FINITE} AND abs(x) < 1e15 AND abs(y) < 1e15)"""
EVENT_OUTLIER_COUNTS_SQL = f"""
    SELECT coalesce(sum(size), 0)::BIGINT AS n_points, count(*) AS n_cells, {sql.CLASS_COUNTS}
    FROM {sql.classified_cells(_EVENTS, sql.double(5.0))}"""


@releases_scratch
def daily_outlier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count sure and uncertain outliers per calendar day, evaluating each day independently."""
    points = load_points(spark, folder, "seen_at").withColumn(
        "day", F.col("seen_at").cast("date")
    )
    return grid.grid_outlier_counts(points, 0.05, MAX_NEIGHBORS, by=["day"]).drop(
        "n_cells", "max_size"
    )


_POINTS_PER_DAY = f"(SELECT seen_at::DATE AS part, x, y FROM points WHERE {sql.USABLE} AND seen_at IS NOT NULL)"
DAILY_OUTLIER_COUNTS_SQL = f"""
    SELECT part AS day, sum(size)::BIGINT AS n_points, {sql.CLASS_COUNTS}
    FROM {sql.classified_cells(_POINTS_PER_DAY, sql.double(0.05))} GROUP BY part"""


@releases_scratch
def grid_resolution_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count cells and outliers at ten successively doubled distances, to help tune the distance threshold."""
    return grid.resolution_profile(
        load_points(spark, folder), 0.005, 10, MAX_NEIGHBORS
    ).drop("n_points")


_POINTS_PER_LEVEL = (
    f"(SELECT level AS part, x, y FROM {sql.POINTS}, range(10) levels(level))"
)
GRID_RESOLUTION_PROFILE_SQL = f"""
    SELECT level::INT AS level, {sql.double(0.005)} * 2 ** level AS d, count(size) AS n_cells,
           coalesce(max(size), 0) AS max_size, {sql.CLASS_COUNTS}
    FROM range(10) levels(level)
    LEFT JOIN {sql.classified_cells(_POINTS_PER_LEVEL, f"({sql.double(0.005)} * 2 ** part)")} ON part = level
    GROUP BY level"""


@releases_scratch
def grid_label_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Count the exact outliers in each grid class."""
    return assessment.label_accuracy(
        load_points(spark, folder), DISTANCE, MAX_NEIGHBORS
    )


GRID_LABEL_ACCURACY_SQL = f"""
    SELECT status, count(DISTINCT (cell_i, cell_j)) FILTER (point_id IS NOT NULL) AS n_cells,
           count(point_id) AS n_points, count(neighbors) AS n_exact, n_exact / nullif(n_points, 0) AS exact_share
    FROM (VALUES ('sure'), ('uncertain'), ('non_outlier')) classes(status)
    LEFT JOIN {sql.labelled_points(sql.POINTS)} USING (status) LEFT JOIN {sql.outliers(sql.POINTS)} USING (point_id)
    GROUP BY status"""


@releases_scratch
def cell_rounding_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the points whose class depends on whether cell indices are floored or truncated."""
    return assessment.rounding_differences(
        load_points(spark, folder), DISTANCE, MAX_NEIGHBORS
    )


CELL_ROUNDING_DIFFERENCES_SQL = f"""
    SELECT point_id, f.status AS floor_status, t.status AS trunc_status, neighbors <= {MAX_NEIGHBORS} AS is_outlier
    FROM {sql.labelled_points(sql.POINTS)} f JOIN {sql.labelled_points(sql.POINTS, "trunc")} t USING (point_id)
    JOIN {sql.with_neighbor_counts(sql.POINTS)} USING (point_id) WHERE f.status != t.status"""


@releases_scratch
def frequent_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Find each point set's hotspots: coarse cells whose share of its points is at least ``TARGET.phi``."""
    binned_points = grid.assign_cells(load_points(spark, folder, "set_id"), 0.1)
    hotspots = frequent.frequent_items(
        binned_points, TARGET.phi, ["set_id"], item=grid.CELL_COLUMNS
    )
    return hotspots.selectExpr(
        "set_id",
        *grid.CELL_COLUMNS,
        "item_count AS size",
        "item_count / n AS cell_share",
    )


FREQUENT_CELLS_SQL = f"""
    SELECT part AS set_id, cell_i, cell_j, size, size / n AS cell_share
    FROM (SELECT part, cell_i, cell_j, count(*) AS size, sum(count(*)) OVER (PARTITION BY part) AS n
          FROM {sql.with_cell_indices(sql.POINTS_PER_SET, sql.double(0.1))} GROUP BY part, cell_i, cell_j)
    WHERE size >= {sql.double(TARGET.phi)} * n"""


@releases_scratch
def cell_capped_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample the points while preserving every outlier and every cell's class."""
    sample = sampling.cell_capped_sample(
        load_points(spark, folder), DISTANCE, MAX_NEIGHBORS
    )
    return sample.select(*grid.CELL_COLUMNS, "slot", "point_id", "size")

"""Queries that validate and execute batches of run requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.jobs.requests import (
    process_center_requests,
    process_frequent_item_requests,
    process_outlier_requests,
)
from outskirts.plans.scratch import releases_scratch
from outskirts.queries import sql_parts as sql
from outskirts.sources.tables import load_items, load_points, load_table


@releases_scratch
def outlier_run_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact and grid-based outlier counts for each requested distance and threshold."""
    return process_outlier_requests(
        _load_requests(spark, folder, "outliers"), load_points(spark, folder)
    )


OUTLIER_RUN_BATCH_SQL = f"""
    WITH runs AS MATERIALIZED (
        SELECT run_id, {{'d': TRY_CAST(args[1] AS DOUBLE), 'm': TRY_CAST(args[2] AS BIGINT)}} AS part,
               coalesce(len(args) = 4 AND list_count(args) = 4
                        AND regexp_full_match(array_to_string(args, ' '), '{sql.DECIMAL_PATTERN}( [0-9]{{1,9}}){{3}}')
                        AND part['d'] BETWEEN 1e-6 AND 1e6 AND TRY_CAST(args[4] AS BIGINT) > 0, false) AS valid
        FROM run_args WHERE job_name = 'outliers'),
    sets AS MATERIALIZED (SELECT DISTINCT runs.part, point_id, x, y FROM runs, {sql.POINTS} WHERE valid),
    found AS (
        SELECT part, count(*) AS n_exact FROM {sql.with_neighbor_counts("sets", "a.part.d")} WHERE neighbors <= part.m GROUP BY part),
    counts AS (
        SELECT part, {sql.CLASS_COUNTS} FROM {sql.classified_cells("sets", "part.d", threshold="part.m")} GROUP BY part)
    SELECT run_id, valid, IF(valid, coalesce(COLUMNS('^n_'), 0), NULL)
    FROM runs LEFT JOIN found USING (part) LEFT JOIN counts USING (part)"""


@releases_scratch
def k_center_run_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the clustering radius for each requested number of centers and buckets."""
    return process_center_requests(
        _load_requests(spark, folder, "centers"), load_points(spark, folder)
    )


K_CENTER_RUN_BATCH_SQL = f"""
    WITH runs AS MATERIALIZED (
        SELECT run_id, {{'k': TRY_CAST(args[2] AS BIGINT), 'buckets': TRY_CAST(args[3] AS BIGINT)}} AS part,
               coalesce(len(args) = 3 AND list_count(args) = 3
                        AND regexp_full_match(array_to_string(args, ' '), '[0-9]{{1,9}}( [0-9]{{1,9}}){{2}}')
                        AND part['k'] > 0 AND part['buckets'] > 0, false) AS valid
        FROM run_args WHERE job_name = 'centers'),
    sets AS MATERIALIZED (SELECT DISTINCT runs.part, point_id, x, y FROM runs, {sql.POINTS} WHERE valid),
    found AS (
        SELECT part, max(center) AS n_found, sqrt(max(dist2)) AS reached
        FROM {sql.assign_nearest_center("sets", sql.k_center("sets", "part.k", "part.buckets"))} GROUP BY part)
    SELECT run_id, valid, IF(valid, coalesce(n_found, 0), NULL) AS n_centers, IF(valid, reached, NULL) AS radius
    FROM runs LEFT JOIN found USING (part)"""


@releases_scratch
def frequent_items_run_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact frequent items for each requested port, prefix length and threshold."""
    return process_frequent_item_requests(
        _load_requests(spark, folder, "frequent"), load_items(spark, folder, "port")
    )


FREQUENT_ITEMS_RUN_BATCH_SQL = f"""
    WITH runs AS MATERIALIZED (
        SELECT run_id, TRY_CAST(args[1] AS BIGINT) AS n, TRY_CAST(args[2:4] AS DOUBLE[]) AS shares,
               TRY_CAST(args[5] AS BIGINT) AS port,
               coalesce(len(args) = 5 AND list_count(args) = 5
                        AND regexp_full_match(array_to_string(args, ' '),
                                              '[0-9]{{1,18}}( {sql.DECIMAL_PATTERN}){{3}} [0-9]{{1,18}}')
                        AND n > 0 AND list_min(shares) > 0 AND list_max(shares) < 1, false) AS valid
        FROM run_args WHERE job_name = 'frequent'),
    numbered AS (SELECT *, row_number() OVER (PARTITION BY port ORDER BY seq) AS place FROM {sql.ITEMS}),
    counts AS (
        SELECT run_id, item, count(*) AS item_count FROM runs JOIN numbered USING (port) WHERE place <= n GROUP BY ALL)
    SELECT run_id, valid, IF(valid, coalesce(sum(item_count), 0), NULL)::BIGINT AS n_seen,
           IF(valid, count(item), NULL) AS n_distinct,
           IF(valid, coalesce(list(item ORDER BY item) FILTER (item_count >= shares[1] * n), []), NULL)
               AS frequent_items
    FROM runs LEFT JOIN counts USING (run_id) GROUP BY run_id, valid"""


def _load_requests(spark: SparkSession, folder: str, job_name: str) -> DataFrame:
    return load_table(spark, folder, "run_args").filter(F.col("job_name") == job_name)

"""Schemas and loaders for the Parquet tables that the built-in queries read."""

from pyspark.sql import DataFrame, SparkSession

from outskirts.functions.geometry import has_valid_coordinates

SCHEMAS = {
    "point_lines": "line_id bigint, file_name string, line string",
    "points": "point_id bigint, set_id bigint, x double, y double, seen_at timestamp_ntz",
    "point_feed": (
        "point_id bigint, set_id bigint, x double, y double, seen_at timestamp_ntz, arrived_at timestamp_ntz"
    ),
    "center_sites": "site_id bigint, layout_name string, x double, y double",
    "item_lines": "seq bigint, port int, line string, received_at timestamp_ntz",
    "stream_items": "seq bigint, port int, item bigint, sent_at timestamp_ntz",
    "run_args": "run_id bigint, job_name string, args array<string>",
    "events": "event_id bigint, user_id bigint, value double",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def load_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def load_points(spark: SparkSession, folder: str, *extra_columns: str) -> DataFrame:
    """Load stored points with valid coordinates and no nulls in ``point_id`` or ``extra_columns``."""
    points = load_table(spark, folder, "points").filter(has_valid_coordinates())
    return points.select("point_id", "x", "y", *extra_columns).filter(
        _not_null_predicate("point_id", *extra_columns)
    )


def load_feed(spark: SparkSession, folder: str, *extra_columns: str) -> DataFrame:
    """Load incoming points with valid coordinates, deduplicated by ``point_id``."""
    feed = load_table(spark, folder, "point_feed").filter(has_valid_coordinates())
    return feed.select("point_id", "x", "y", *extra_columns).dropDuplicates(
        ["point_id"]
    )


def load_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Load stored embeddings with exactly 64 components, all finite, as ``point_id`` and ``vector``."""
    is_valid = "size(embedding) = 64 AND forall(embedding, v -> v IS NOT NULL AND abs(v) < double('inf'))"
    return (
        load_table(spark, folder, "embeddings")
        .filter(is_valid)
        .toDF("point_id", "vector")
    )


def load_items(spark: SparkSession, folder: str, *extra_columns: str) -> DataFrame:
    """Load stored stream records with no nulls in ``item`` or ``extra_columns``."""
    items = load_table(spark, folder, "stream_items")
    return items.select("seq", "item", *extra_columns).filter(
        _not_null_predicate("item", *extra_columns)
    )


def _not_null_predicate(*columns: str) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)

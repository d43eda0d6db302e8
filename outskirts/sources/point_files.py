"""Readers for headerless text files with one ``x,y`` pair per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.functions.geometry import has_valid_coordinates
from outskirts.functions.parsing import parse_decimal, trim_spaces_and_tabs
from outskirts.parameters import require_integer
from outskirts.plans.joins import lookup_join, materialize_by_size
from outskirts.plans.scratch import materialize


def read_point_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` as rows with a unique ``line_id``, the ``file_name`` and the raw ``line``."""
    raw_lines = spark.read.schema("line string").text(path)
    return raw_lines.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        "line",
    )


def parse_point_lines(lines: DataFrame) -> DataFrame:
    """Parse ``x`` and ``y`` from each line and set its ``kind`` to point, blank or malformed.

    Only malformed lines retain their raw text; they also get a rejection ``reason``.
    """
    fields = F.split("line", ",", 3)
    coordinates = {
        name: parse_decimal(trim_spaces_and_tabs(F.get("_fields", i)))
        for i, name in enumerate("xy")
    }
    is_blank = F.col("line").isNull() | (trim_spaces_and_tabs(F.col("line")) == "")
    kind = (
        F.when((F.size("_fields") == 2) & has_valid_coordinates(), "point")
        .when(is_blank, "blank")
        .otherwise("malformed")
    )
    reason = (
        F.when(F.size("_fields") != 2, "not two fields")
        .when(F.expr("x IS NULL OR y IS NULL"), "not a decimal number")
        .otherwise("coordinate out of range")
    )
    is_malformed = F.col("kind") == "malformed"
    return (
        lines.withColumn("_fields", fields)
        .withColumns(coordinates)
        .withColumn("kind", kind)
        .withColumns(
            {
                "line": F.when(is_malformed, F.col("line")),
                "reason": F.when(is_malformed, reason),
            }
        )
        .drop("_fields")
    )


def split_point_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the lines once and split them into valid and malformed DataFrames. Blank lines are skipped."""
    parsed = materialize(parse_point_lines(lines))
    return (
        parsed.filter("kind = 'point'").select("line_id", "file_name", "x", "y"),
        parsed.filter("kind = 'malformed'").select(
            "line_id", "file_name", "line", "reason"
        ),
    )


def read_points(
    spark: SparkSession,
    path: str,
    partitions: int | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Read points from the files at ``path`` into at least ``partitions`` partitions.

    Malformed lines are written to a new Parquet table at ``quarantine``, or raise ``ValueError`` if it is not set.
    """
    lines = read_point_lines(spark, path)
    if partitions is not None:
        require_integer("partitions", partitions, 1)
        if partitions > lines.rdd.getNumPartitions():
            lines = lines.repartition(partitions, "line_id")
    points, malformed = split_point_lines(lines)
    if quarantine is not None:
        malformed.write.parquet(quarantine)
    elif bad_row := malformed.first():
        raise ValueError(
            f"malformed line in {bad_row.file_name} ({bad_row.reason}): {bad_row.line!r:.80}"
        )
    return points.select(F.col("line_id").alias("point_id"), "x", "y")


def check_point_files(lines: DataFrame) -> DataFrame:
    """Report each file's line counts by kind, its first malformed line number, and whether it passes validation."""
    kind_by_column = {
        "n_points": "point",
        "n_blank": "blank",
        "n_malformed": "malformed",
    }
    file_stats = materialize_by_size(
        parse_point_lines(lines)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            *(
                F.count_if(F.col("kind") == kind).alias(name)
                for name, kind in kind_by_column.items()
            ),
            F.expr("min(line_id) FILTER (WHERE kind = 'malformed')").alias(
                "first_bad_id"
            ),
        )
    )
    rejected_files = file_stats.filter("n_malformed > 0").select(
        "file_name", "first_bad_id"
    )
    first_bad_lines = (
        lookup_join(lines.select("file_name", "line_id"), rejected_files, ["file_name"])
        .filter("line_id <= first_bad_id")
        .groupBy("file_name")
        .agg(F.count("*").alias("first_bad_line"))
    )
    report = file_stats.drop("first_bad_id").join(first_bad_lines, "file_name", "left")
    return report.withColumn("accepted", F.col("n_malformed") == 0)

"""Clustering with a fixed radius instead of a fixed number of centers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.operators.proximity import (
    CLIQUE_KEYS,
    join_within,
    pair_distance2,
    with_clique,
)
from outskirts.plans.scratch import materialize, scratch_folder
from outskirts.sources.versioned import AppendTable

# Cells whose indices are equal modulo 3 are separated by at least two full cells, which exceeds the radius.
_COLORING_PERIOD = 3


def separated_centers(points: DataFrame, radius: float) -> DataFrame:
    """Select centers more than ``radius`` apart such that every point is within ``radius`` of a center.

    Cells are colored so that cells of the same color cannot conflict. For each color in turn, every cell with
    uncovered points selects the one with the lowest id as a center, which covers the rest of the cell. This takes
    nine steps for any input, and each point is processed in exactly one of them.
    """
    color = F.expr(
        f"pmod(clique_i, {_COLORING_PERIOD}) * {_COLORING_PERIOD} + pmod(clique_j, {_COLORING_PERIOD})"
    )
    colored = with_clique(points.select("point_id", "x", "y"), radius).withColumn(
        "color", color
    )
    colored = materialize(colored, partition_by="color")
    min_id_aggs = [
        F.min("point_id").alias("point_id"),
        *(F.min_by(axis, "point_id").alias(axis) for axis in "xy"),
    ]

    spark = points.sparkSession
    centers = AppendTable(
        spark,
        scratch_folder(spark, "centers"),
        points.select("point_id", "x", "y").schema,
    )
    for step in range(_COLORING_PERIOD**2):
        uncovered = colored.filter(F.col("color") == step)
        if step:
            uncovered = join_within(uncovered, centers.read(), radius, how="anti")
        centers.write(step, uncovered.groupBy(*CLIQUE_KEYS).agg(*min_id_aggs))
    return centers.read()


def radius_cover(points: DataFrame, radius: float) -> DataFrame:
    """Assign each ``point_id`` to the nearest of :func:`separated_centers`; return ``center_id`` and ``distance``."""
    pairs = join_within(
        points.select("point_id", "x", "y"), separated_centers(points, radius), radius
    )
    nearest = F.min(F.struct(pair_distance2().alias("dist2"), "other_point_id")).alias(
        "nearest"
    )
    return (
        pairs.groupBy("point_id")
        .agg(nearest)
        .selectExpr(
            "point_id",
            "nearest.other_point_id AS center_id",
            "sqrt(nearest.dist2) AS distance",
        )
    )

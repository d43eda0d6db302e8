"""Metrics for evaluating the grid approximation against exact outliers and for tuning detection parameters."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outskirts.functions.geometry import ROUNDING_MODES
from outskirts.operators.assignment import nearest_center
from outskirts.operators.grid import (
    CELL_COLUMNS,
    STATUSES,
    assign_cells,
    cell_counts,
    cell_neighborhoods,
    class_totals,
    classify_cells,
    grid_outlier_counts,
    status,
)
from outskirts.operators.outliers import exact_outliers, flag_outliers
from outskirts.operators.sampling import reservoir_sample
from outskirts.parameters import DEFAULT_SEED, require_integer
from outskirts.plans.joins import lookup_join
from outskirts.plans.scratch import materialize


def outlier_summary(
    points: DataFrame,
    distance: float,
    max_neighbors: int,
    rounding: str = "floor",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``n_points``, exact outlier count ``n_exact``, and the grid's ``n_sure`` and ``n_uncertain`` per group."""
    points = points.select(*by, "point_id", "x", "y")
    grid_counts = grid_outlier_counts(points, distance, max_neighbors, rounding, by)
    outliers = exact_outliers(points, distance, max_neighbors, by)
    summary = _sum_by_group(
        by, grid_counts, outliers.select(*by, F.lit(1).alias("n_exact"))
    )
    return summary.select(*by, "n_points", "n_exact", "n_sure", "n_uncertain")


def summary_by_threshold(
    points: DataFrame, distance: float, thresholds: Sequence[int]
) -> DataFrame:
    """Compute ``n_exact``, ``n_sure`` and ``n_uncertain`` for each ``max_neighbors`` in ``thresholds`` in one run."""
    threshold = F.explode(F.lit(sorted(set(thresholds)))).alias("max_neighbors")
    cells = cell_neighborhoods(cell_counts(points, distance)).select("*", threshold)
    grid_counts = class_totals(
        cells.withColumn("status", status("max_neighbors")), ["max_neighbors"]
    )
    outliers = exact_outliers(
        points.select("point_id", "x", "y"), distance, max(thresholds)
    ).select("neighbors", threshold)
    return _sum_by_group(
        ["max_neighbors"],
        outliers.filter("neighbors <= max_neighbors").selectExpr(
            "max_neighbors", "1 AS n_exact"
        ),
        grid_counts.select("max_neighbors", "n_sure", "n_uncertain"),
        points.sparkSession.range(1, numPartitions=1).select(threshold),
    )


def label_accuracy(points: DataFrame, distance: float, max_neighbors: int) -> DataFrame:
    """Return the cell, point and exact outlier counts and the outlier share for each grid ``status``."""
    cells = classify_cells(cell_counts(points, distance), max_neighbors)
    outliers = assign_cells(
        exact_outliers(points.select("point_id", "x", "y"), distance, max_neighbors),
        distance,
    )
    per_cell = cells.join(
        outliers.groupBy(*CELL_COLUMNS).agg(F.count("*").alias("n_exact")),
        list(CELL_COLUMNS),
        "left",
    )
    statuses = points.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(STATUSES))).alias("status")
    )
    totals = _sum_by_group(
        ["status"],
        per_cell.selectExpr("status", "1 AS n_cells", "size AS n_points", "n_exact"),
        statuses,
    )
    return totals.withColumn("exact_share", F.try_divide("n_exact", "n_points"))


def rounding_differences(
    points: DataFrame, distance: float, max_neighbors: int
) -> DataFrame:
    """Return the points whose ``floor_status`` and ``trunc_status`` differ, with the exact ``is_outlier`` flag."""
    points = points.select("point_id", "x", "y")
    keys_by_mode = {
        rounding: [f"{rounding}_i", f"{rounding}_j"] for rounding in ROUNDING_MODES
    }
    with_cells = points
    for rounding, keys in keys_by_mode.items():
        with_cells = assign_cells(with_cells, distance, rounding).withColumnsRenamed(
            dict(zip(CELL_COLUMNS, keys))
        )

    # Compare the two grids on their cell overlaps, and join only the mismatched overlaps back to the points.
    overlap_keys = [*keys_by_mode["floor"], *keys_by_mode["trunc"]]
    overlaps = compared = materialize(
        with_cells.groupBy(*overlap_keys).agg(F.count("*").alias("size"))
    )
    for rounding, keys in keys_by_mode.items():
        classified = classify_cells(
            overlaps.select(*keys, "size").toDF(*CELL_COLUMNS, "size"), max_neighbors
        )
        compared = compared.join(
            classified.select(*CELL_COLUMNS, "status").toDF(
                *keys, f"{rounding}_status"
            ),
            keys,
        )
    mismatches = materialize(
        lookup_join(
            with_cells, compared.filter("floor_status != trunc_status"), overlap_keys
        )
    )
    outliers = exact_outliers(
        points, distance, max_neighbors, among=mismatches.select(*points.columns)
    )
    return flag_outliers(
        mismatches.select("point_id", "floor_status", "trunc_status"), outliers
    )


def threshold_curve(
    points: DataFrame, distance: float, max_threshold: int
) -> DataFrame:
    """Compute ``n_outliers`` and ``outlier_share`` for every threshold ``m`` up to ``max_threshold`` in one run."""
    require_integer("max_threshold", max_threshold, 1)
    outliers = exact_outliers(
        points.select("point_id", "x", "y"), distance, max_threshold
    )
    histogram = _sum_by_group(
        ["m"],
        outliers.selectExpr("int(neighbors) AS m", "1 AS n_exactly"),
        points.selectExpr("1 AS m", "1 AS n_points"),
        points.sparkSession.range(1, max_threshold + 1, numPartitions=1).selectExpr(
            "int(id) AS m"
        ),
    )
    n_outliers, n_points = (
        F.sum(column).over(Window.orderBy("m")) for column in ("n_exactly", "n_points")
    )
    share = F.try_divide(n_outliers, n_points)
    return histogram.select(
        "m", n_outliers.alias("n_outliers"), share.alias("outlier_share")
    )


def sampled_outlier_share(
    points: DataFrame,
    distance: float,
    max_neighbors: int,
    sample_size: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row with the ``outlier_share`` of a uniform sample, counting neighbors in the full dataset."""
    points = points.select("point_id", "x", "y")
    sample = materialize(
        reservoir_sample(points, sample_size, key="point_id", seed=seed).select(
            *points.columns
        )
    )
    totals = _sum_by_group(
        [],
        points.selectExpr("1 AS n_points"),
        sample.selectExpr("1 AS n_sampled"),
        exact_outliers(points, distance, max_neighbors, among=sample).selectExpr(
            "1 AS n_outliers"
        ),
    )
    return totals.select(
        "n_points",
        "n_sampled",
        F.try_divide("n_outliers", "n_sampled").alias("outlier_share"),
    )


def outlier_rates_by_center(
    points: DataFrame, centers: DataFrame, key: str, distance: float, max_neighbors: int
) -> DataFrame:
    """Assign points to their nearest center; return ``n_points``, ``n_outliers`` and ``outlier_share`` per center."""
    points = points.select("point_id", "x", "y")
    assigned = nearest_center(
        flag_outliers(points, exact_outliers(points, distance, max_neighbors)),
        centers,
        key,
    )
    counts = assigned.select(
        key,
        F.lit(1).alias("n_points"),
        F.col("is_outlier").cast("int").alias("n_outliers"),
    )
    totals = _sum_by_group([key], counts, centers.select(key))
    return totals.withColumn("outlier_share", F.try_divide("n_outliers", "n_points"))


def _sum_by_group(by: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum each non-key column per group, defaulting to 0 when it has no values."""
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    return combined.groupBy(*by).agg(
        *(
            F.expr(f"coalesce(sum({c}), 0) AS {c}")
            for c in combined.columns
            if c not in by
        )
    )

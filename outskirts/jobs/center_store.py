"""Persisted clustering results: an incremental coreset and a model for scoring new points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.operators.assignment import nearest_center
from outskirts.operators.kcenter import bucket_coresets, cluster_profiles, k_center
from outskirts.operators.traversal import farthest_first
from outskirts.parameters import require_integer
from outskirts.plans.joins import lookup_join
from outskirts.plans.scratch import scratch_scope
from outskirts.sources.versioned import AppendTable, SnapshotTable


class CoresetStore:
    """Per-bucket coresets for each batch of points. Coresets are composable, so old points are never rescanned."""

    def __init__(self, spark: SparkSession, folder: str, k: int, buckets: int) -> None:
        require_integer("k", k, 1)
        require_integer("buckets", buckets, 1)
        self.k, self.buckets = k, buckets
        schema = "delivery string, bucket int, center_rank int, point_id bigint, x double, y double"
        self.table = AppendTable(spark, f"{folder}/coreset-{k}-{buckets}", schema)

    def add(self, points: DataFrame, delivery: str) -> None:
        """Append the coreset for a batch of new points. No-op if the ``delivery`` label is already stored."""
        if not self.table.has_label(delivery):
            with scratch_scope(points.sparkSession):
                coreset = bucket_coresets(points, self.k, self.buckets).withColumn(
                    "delivery", F.lit(delivery)
                )
                self.table.write(self.table.next_version(), coreset, label=delivery)

    def centers(self) -> DataFrame:
        """Select centers from all stored coresets and return each with its source ``delivery``."""
        coreset = self.table.read()
        return (
            farthest_first(coreset, self.k)
            .drop("gap")
            .join(coreset.select("point_id", "delivery"), "point_id")
        )


class CenterModel:
    """Versioned cluster centers and radii. Each fit writes a new version, and scoring uses the latest."""

    SCHEMA = (
        "center_rank int, point_id bigint, x double, y double, n_points bigint, radius double, radius2 double, "
        "k int, buckets int"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = SnapshotTable(spark, folder, self.SCHEMA)

    def fit(self, points: DataFrame, k: int, buckets: int) -> None:
        with scratch_scope(points.sparkSession):
            clusters = cluster_profiles(points, k_center(points, k, buckets))
            clusters_with_params = clusters.withColumns(
                {"k": F.lit(k), "buckets": F.lit(buckets)}
            )
            self.table.write(self.table.next_version(), clusters_with_params)

    def score(self, points: DataFrame) -> DataFrame:
        """Add ``center_rank``, ``distance`` and ``is_novel`` (true outside the nearest center's fitted radius)."""
        if not self.table.versions():
            raise FileNotFoundError(f"no model has been fitted in {self.table.path}")
        clusters = self.table.read()
        radii = clusters.select("center_rank", "radius2")
        assigned = lookup_join(
            nearest_center(points, clusters), radii, ["center_rank"], "left"
        )
        return assigned.select(
            *points.columns,
            "center_rank",
            "distance",
            F.expr("dist2 > radius2 AS is_novel"),
        )

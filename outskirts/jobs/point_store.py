"""A point table that supports upserts, with incrementally maintained grid and outlier tables.

The derived tables use the same version numbers as the point table. ``refresh`` applies any missing versions,
so if a run fails between table writes, the next run restores consistency.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.operators.grid import CELL_COLUMNS, assign_cells
from outskirts.operators.outliers import exact_outliers
from outskirts.operators.proximity import (
    BUCKET_KEYS,
    with_bucket,
    explode_overlapping_buckets,
)
from outskirts.parameters import require_integer, require_positive
from outskirts.plans.joins import salted_join
from outskirts.plans.scratch import materialize, materialize_counted, scratch_scope
from outskirts.sources.versioned import KeyedTable

POINT_SCHEMA = "point_id bigint, x double, y double"


class PointStore:
    """A versioned table holding the latest record for each point."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str = POINT_SCHEMA
    ) -> None:
        self.spark, self.folder = spark, folder
        self.table = KeyedTable(spark, f"{folder}/points", schema, ["point_id"])

    def merge(self, points: DataFrame) -> None:
        """Upsert ``points``. After the initial load, skip the write if no rows are new or changed."""
        version = self.table.changes.next_version()
        if version == 0:
            self.table.upsert(version, points)
            return
        columns = self.table.schema.names
        stored = self.table.read().toDF(*(f"stored_{column}" for column in columns))
        is_unchanged = F.expr(
            " AND ".join(f"`{column}` <=> `stored_{column}`" for column in columns)
        )
        with scratch_scope(self.spark):
            changed, n_changed = materialize_counted(
                points.join(stored, is_unchanged, "anti")
            )
            if n_changed:
                self.table.upsert(version, changed)

    def movements(self, version: int) -> DataFrame:
        """Return the new (``delta`` 1) and previous (``delta`` -1) coordinates of points upserted in ``version``."""
        upserted = self.table.changes.read_versions([version])
        replaced = self.table.read(before=version).join(upserted, "point_id", "semi")
        return upserted.selectExpr("x", "y", "1 AS delta").unionByName(
            replaced.selectExpr("x", "y", "-1 AS delta")
        )


class _DerivedTable(ABC):
    def __init__(
        self, points: PointStore, name: str, schema: str, keys: tuple[str, ...]
    ) -> None:
        self.points = points
        self.table = KeyedTable(points.spark, f"{points.folder}/{name}", schema, keys)

    def refresh(self) -> DataFrame:
        """Apply pending point table versions and return the current rows."""
        for version in range(
            self.table.changes.next_version(), self.points.table.changes.next_version()
        ):
            with scratch_scope(self.points.spark):
                self._apply(version)
        return self.table.read()

    @abstractmethod
    def _apply(self, version: int) -> None:
        """Update the derived table with the changes from one point table version."""


class StoredGrid(_DerivedTable):
    """Point counts for all non-empty grid cells."""

    def __init__(self, points: PointStore, distance: float) -> None:
        require_positive("distance", distance)
        super().__init__(
            points,
            f"cells-{distance}",
            "cell_i bigint, cell_j bigint, size bigint",
            CELL_COLUMNS,
        )
        self.distance = distance

    def _apply(self, version: int) -> None:
        point_deltas = assign_cells(self.points.movements(version), self.distance)
        cell_deltas = (
            point_deltas.groupBy(*CELL_COLUMNS)
            .agg(F.sum("delta").alias("delta"))
            .filter("delta != 0")
        )
        changed_cells = cell_deltas.join(
            self.table.read(before=version), list(CELL_COLUMNS), "left"
        )
        self.table.upsert(
            version,
            changed_cells.withColumn("size", F.expr("coalesce(size, 0) + delta")),
            "size = 0",
        )


class StoredOutliers(_DerivedTable):
    """Incrementally maintained exact outliers. Only points near an added or removed position are re-evaluated."""

    def __init__(self, points: PointStore, distance: float, max_neighbors: int) -> None:
        require_positive("distance", distance)
        require_integer("max_neighbors", max_neighbors, 0)
        name = f"outliers-{distance}-{max_neighbors}"
        super().__init__(
            points, name, f"{POINT_SCHEMA}, neighbors bigint", ("point_id",)
        )
        self.distance = distance
        self.max_neighbors = max_neighbors

    def _apply(self, version: int) -> None:
        points = self.points.table.read(before=version + 1).select("point_id", "x", "y")
        if version == 0:
            self.table.upsert(
                version, exact_outliers(points, self.distance, self.max_neighbors)
            )
            return
        region = materialize(self._region(version))
        nearby_points = materialize(
            salted_join(with_bucket(points, self.distance), region, BUCKET_KEYS)
        )
        affected_points = nearby_points.filter("is_affected").select(*points.columns)
        new_outliers = exact_outliers(
            nearby_points, self.distance, self.max_neighbors, among=affected_points
        )
        old_outliers = with_bucket(self.table.read(before=version), self.distance)
        stale_ids = old_outliers.join(
            region.filter("is_affected"), list(BUCKET_KEYS), "semi"
        ).select("point_id")
        self.table.upsert(
            version,
            new_outliers.join(stale_ids, "point_id", "full"),
            delete_if="neighbors IS NULL",
        )

    def _region(self, version: int) -> DataFrame:
        """Return the buckets within ``distance`` of a changed position (``is_affected``) and their adjacent buckets."""
        region = (
            explode_overlapping_buckets(self.points.movements(version), self.distance)
            .select(*BUCKET_KEYS)
            .distinct()
        )
        for axis in "ij":
            region = region.withColumn(f"step_{axis}", F.explode(F.lit([-1, 0, 1])))
        shifted_keys = (
            F.expr(f"bucket_{axis} + step_{axis} AS bucket_{axis}") for axis in "ij"
        )
        return region.groupBy(*shifted_keys).agg(
            F.expr("bool_or(step_i = 0 AND step_j = 0) AS is_affected")
        )


def cell_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two grids, returning every cell in either with its ``old_size``, ``new_size`` and ``change`` type."""
    old = before.withColumnRenamed("size", "old_size")
    new = after.withColumnRenamed("size", "new_size")
    change = F.expr(
        "CASE WHEN old_size = 0 THEN 'inserted' WHEN new_size = 0 THEN 'deleted' "
        "WHEN old_size = new_size THEN 'unchanged' ELSE 'updated' END"
    )
    return (
        old.join(new, list(CELL_COLUMNS), "full")
        .fillna(0, ["old_size", "new_size"])
        .withColumn("change", change)
    )


def outlier_changes(
    before: DataFrame, after: DataFrame, old_points: DataFrame
) -> DataFrame:
    """Return points that ``joined`` or ``left`` the outlier set; ``is_new`` flags those absent from ``old_points``."""
    deltas = before.selectExpr("point_id", "-1 AS side").unionByName(
        after.selectExpr("point_id", "1 AS side")
    )
    changed = (
        deltas.groupBy("point_id").agg(F.sum("side").alias("side")).filter("side != 0")
    )
    return changed.join(
        old_points.selectExpr("point_id", "true AS is_old"), "point_id", "left"
    ).selectExpr(
        "point_id",
        "IF(side > 0, 'joined', 'left') AS change",
        "is_old IS NULL AS is_new",
    )

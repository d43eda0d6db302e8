"""Streaming jobs for outlier detection and k-center clustering of points.

An input stream has ``point_id``, ``x`` and ``y`` columns. Rows with invalid coordinates are ignored, and each
``point_id`` is counted once, no matter how late its duplicates arrive.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.functions.geometry import has_valid_coordinates, sql_double
from outskirts.operators.grid import (
    BLOCK_REACH,
    CELL_COLUMNS,
    assign_cells,
    cell_counts,
    cells_near,
    classify_cells,
    label_against_background,
    with_tiles,
)
from outskirts.operators.proximity import (
    CLIQUE_KEYS,
    REACH_MARGIN,
    join_within,
    prefilter_near_probes,
    with_clique,
)
from outskirts.operators.traversal import farthest_first
from outskirts.parameters import require_integer, require_positive
from outskirts.plans.joins import materialize_by_size
from outskirts.plans.ranking import top_per_group
from outskirts.plans.scratch import materialize, materialize_counted
from outskirts.sources.versioned import AppendTable, KeyedTable, SnapshotTable
from outskirts.streaming.job import StreamJob
from outskirts.streaming.steps import deduplicate_stream, time_bounds, window_start

NUM_REGIONS = 32

_TILE_BITS = 10


class _OutlierJob(StreamJob):
    stateful = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        distance: float,
        max_neighbors: int,
        **parameters: object,
    ) -> None:
        require_positive("distance", distance)
        require_integer("max_neighbors", max_neighbors, 0)
        super().__init__(
            spark, folder, distance=distance, max_neighbors=max_neighbors, **parameters
        )
        self.distance = distance
        self.max_neighbors = max_neighbors

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream.select("point_id", "x", "y").filter(has_valid_coordinates()),
            "point_id",
        )


class _GridJob(_OutlierJob):
    """Base class for jobs that partition stored cells by ``region``, so a batch reads only the affected regions.

    The plane is divided into coarse tiles, which are hash-partitioned into ``regions`` buckets. More regions make
    a spatially local batch cheaper, but a batch that spans all of them writes more files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        distance: float,
        max_neighbors: int,
        regions: int,
    ) -> None:
        require_integer("regions", regions, 1)
        super().__init__(spark, folder, distance, max_neighbors, regions=regions)
        self._region = (
            F.pmod(F.xxhash64("tile_i", "tile_j"), regions).cast("int").alias("region")
        )

    def _by_region(self, cells: DataFrame) -> DataFrame:
        return (
            with_tiles(cells, 0, _TILE_BITS)
            .select(*cells.columns, self._region)
            .hint("rebalance", "region")
        )

    def _is_near(self, cells: DataFrame, reach: int) -> Column:
        """Return a partition pruning predicate that matches each ``region`` within ``reach`` of the cells."""
        nearby_regions = (
            with_tiles(cells, reach, _TILE_BITS)
            .select(self._region)
            .distinct()
            .toArrow()
        )
        return F.col("region").isin(nearby_regions["region"].to_pylist())


class RunningGrid(_GridJob):
    """Maintain classified grid cells for all points seen. A batch rewrites only the cells whose blocks changed."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        distance: float,
        max_neighbors: int,
        regions: int = NUM_REGIONS,
    ) -> None:
        super().__init__(spark, folder, distance, max_neighbors, regions)
        schema = "cell_i bigint, cell_j bigint, size bigint, n3 bigint, n7 bigint, status string, region int"
        self.cells = KeyedTable(
            spark,
            f"{folder}/cells",
            schema,
            [*CELL_COLUMNS, "region"],
            partition_by="region",
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        batch_cells = materialize(cell_counts(batch, self.distance))
        stored_cells = self.cells.read(
            batch_id, self._is_near(batch_cells, 2 * BLOCK_REACH)
        ).select(*batch_cells.columns)
        nearby_cells = cells_near(
            stored_cells, batch_cells, 2 * BLOCK_REACH
        ).unionByName(batch_cells)
        changed_cells = cells_near(
            classify_cells(nearby_cells, self.max_neighbors), batch_cells, BLOCK_REACH
        )
        self.cells.upsert(batch_id, self._by_region(changed_cells))

    def result(self) -> DataFrame:
        return self.cells.read().drop("region")


class PointScreening(_GridJob):
    """Classify each incoming point against the grid of the ``background`` points.

    The grid is persisted when the job is first created, so a resumed job uses the same background.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        background: DataFrame,
        distance: float,
        max_neighbors: int,
        regions: int = NUM_REGIONS,
    ) -> None:
        super().__init__(spark, folder, distance, max_neighbors, regions)
        self._claim_folder()
        schema = "cell_i bigint, cell_j bigint, size bigint, region int"
        self.background = SnapshotTable(
            spark, f"{folder}/background", schema, partition_by="region"
        )
        self.background.write(0, self._by_region(cell_counts(background, distance)))
        self.screened = AppendTable(
            spark,
            f"{folder}/screened",
            "point_id bigint, n3 bigint, n7 bigint, status string",
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        nearby_cells = self.background.read().filter(
            self._is_near(assign_cells(batch, self.distance), BLOCK_REACH)
        )
        self.screened.write(
            batch_id,
            label_against_background(
                batch, nearby_cells, self.distance, self.max_neighbors
            ),
        )

    def result(self) -> DataFrame:
        return self.screened.read()


class TrailingOutliers(_OutlierJob):
    """Flag points that are exact outliers within the trailing ``window`` ending at their ``seen_at``.

    Late readings can only increase neighbor counts, so an inlier never becomes an outlier. Each batch evaluates
    its own points against the history and updates the neighbor counts of previously flagged points.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        distance: float,
        max_neighbors: int,
        window: timedelta,
    ) -> None:
        require_positive("window", window.total_seconds())
        super().__init__(spark, folder, distance, max_neighbors, window=window)
        self.window = window
        reading_schema = "point_id bigint, x double, y double, seen_at timestamp_ntz, slot timestamp_ntz"
        self.readings = AppendTable(spark, f"{folder}/readings", reading_schema)
        self.flags = KeyedTable(
            spark,
            f"{folder}/flags",
            f"{reading_schema}, neighbors bigint",
            ["point_id"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Bucket readings into window-sized time slots, so a point's neighbors are in its slot or the previous one."""
        slot = window_start("seen_at", self.window)
        valid_readings = stream.filter(has_valid_coordinates()).filter(
            "seen_at IS NOT NULL"
        )
        return deduplicate_stream(
            valid_readings.select("point_id", "x", "y", "seen_at", slot.alias("slot")),
            "point_id",
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.readings.write(batch_id, batch)
        min_time, max_time = time_bounds(batch, "seen_at")
        history = self.readings.read(before=batch_id).filter(
            F.col("seen_at").between(min_time - self.window, max_time)
        )
        flagged = self.flags.read(before=batch_id).filter(
            F.col("seen_at").between(min_time, max_time + self.window)
        )

        # All earlier points in the same time slot and clique cell are neighbors, so only the first few can be outliers.
        cell_keys = ["slot", *CLIQUE_KEYS]
        order_by = ["seen_at", "point_id"]
        candidates = top_per_group(
            with_clique(batch, self.distance), cell_keys, order_by, self.max_neighbors
        )
        probes = _union_with_new_flag(
            candidates.select(*batch.columns, F.lit(0).alias("neighbors")), flagged
        )
        in_window = (F.col("other_seen_at") - self.window < F.col("seen_at")) & F.expr(
            "seen_at <= other_seen_at"
        )
        pairs = join_within(
            _union_with_new_flag(
                batch, prefilter_near_probes(history, batch, self.distance)
            ),
            self._also_in_slot(probes.withColumn("own_slot", F.col("slot")), -1),
            self.distance,
            by=["slot"],
            condition=in_window & F.expr("is_new OR other_is_new"),
        )
        probe_columns = (
            F.expr(f"other_{c} AS {c}")
            for c in ("point_id", "x", "y", "seen_at", "own_slot", "is_new")
        )
        neighbor_counts = pairs.groupBy(*probe_columns).agg(
            F.expr("max(other_neighbors) + count(*) AS neighbors")
        )
        is_inlier = f"neighbors > {self.max_neighbors}"
        changes = neighbor_counts.filter(
            f"NOT (is_new AND {is_inlier})"
        ).withColumnRenamed("own_slot", "slot")
        self.flags.upsert(batch_id, changes, delete_if=is_inlier)

    def result(self) -> DataFrame:
        return self.flags.read().drop("slot")

    def _also_in_slot(self, df: DataFrame, offset: int) -> DataFrame:
        return df.withColumn(
            "slot", F.explode(F.array("slot", F.col("slot") + offset * self.window))
        )


class RunningCenters(StreamJob):
    """Maintain up to ``k`` centers and a ``radius_bound`` covering the whole stream, using about ``100 * k`` points.

    The state holds one representative point per grid cell. The cell size is a power of two and never decreases,
    so cells nest and every point seen stays within one cell diagonal of a representative. The size is capped at
    half the gap of center ``k + 1``, which is a lower bound on the radius of any ``k`` centers. The reported bound
    is therefore at most ``2 + sqrt(2)`` times the optimal radius. Duplicates map to the same cell, so no
    deduplication state is needed.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int) -> None:
        require_integer("k", k, 1)
        super().__init__(spark, folder, k=k)
        self.k = k
        point_schema = "point_id bigint, x double, y double"
        self.kept = SnapshotTable(
            spark, f"{folder}/kept", f"{point_schema}, side double"
        )
        self.centers = SnapshotTable(
            spark, f"{folder}/centers", f"{point_schema}, radius_bound double"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("point_id", "x", "y").filter(has_valid_coordinates())

    def update(self, batch: DataFrame, batch_id: int) -> None:
        coreset = self.kept.read(before=batch_id)
        (cell_size,) = coreset.select("side").first() or (0.0,)
        candidates, n_candidates = materialize_counted(
            _deduplicate_by_cell(batch.unionByName(coreset.drop("side")), cell_size)
        )
        centers = materialize_by_size(
            farthest_first(candidates, self.k + 1, max_group_rows=n_candidates)
        )
        (gap,) = centers.filter(F.col("center_rank") > self.k).select(
            "gap"
        ).first() or (0.0,)

        bound = F.lit((gap + cell_size * math.sqrt(2)) * REACH_MARGIN)
        self.centers.write(
            batch_id,
            centers.filter(F.col("center_rank") <= self.k).withColumn(
                "radius_bound", bound
            ),
        )
        if gap > 0:
            cell_size = max(cell_size, 2.0 ** math.floor(math.log2(gap / 2)))
        self.kept.write(
            batch_id,
            _deduplicate_by_cell(candidates, cell_size).withColumn(
                "side", F.lit(cell_size)
            ),
        )

    def result(self) -> DataFrame:
        return self.centers.read()


def _union_with_new_flag(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    return new_df.withColumn("is_new", F.lit(True)).unionByName(
        existing_df.withColumn("is_new", F.lit(False))
    )


def _deduplicate_by_cell(points: DataFrame, cell_size: float) -> DataFrame:
    """Keep the point with the lowest ID in each cell, or at each location if ``cell_size`` is 0.

    The cell size is data-dependent and may be tiny, so cell indices are kept as doubles. Values of magnitude
    2^53 or more are already integral.
    """
    quotients = (f"{axis} / {sql_double(cell_size)}" for axis in "xy")
    cell_keys = (
        [F.expr(f"IF(abs({q}) < {2**53}, double(floor({q})), {q})") for q in quotients]
        if cell_size
        else ["x", "y"]
    )
    agg_exprs = (
        F.min_by(column, "point_id").alias(f"kept_{column}")
        for column in points.columns
    )
    return (
        points.groupBy(*cell_keys)
        .agg(*agg_exprs)
        .select(*(F.col(f"kept_{c}").alias(c) for c in points.columns))
    )

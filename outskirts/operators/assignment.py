"""Assign points to their nearest center and compute the clustering radius.

Small sets of centers are shipped in the task closure, so the points are scanned once and never shuffled. Larger
sets stay distributed and are searched through a cell pyramid index.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.operators.kernels import (
    find_farthest_points_per_layout,
    nearest_centers,
    prefix_radii,
)
from outskirts.operators.proximity import aggregate_by_location
from outskirts.operators.pyramid import CellPyramid
from outskirts.plans.joins import collect_if_small
from outskirts.plans.scratch import materialize

MAX_SHIPPED_CENTERS = 20_000

_FARTHEST_POINT_AGG = "max(struct(dist2, ~point_id AS flipped_id)) AS farthest"


def nearest_center(
    points: DataFrame, centers: DataFrame, key: str = "center_rank"
) -> DataFrame:
    """Add the nearest center's unique ``key``, the ``distance`` to it, and the squared distance ``dist2``.

    Ties are broken by the lowest key. All three columns are null if there are no centers.
    """
    centers = centers.select(key, "x", "y")
    local_centers = collect_if_small(centers, MAX_SHIPPED_CENTERS)
    if local_centers is None:
        matches = CellPyramid(
            aggregate_by_location(centers.withColumnRenamed(key, "point_id"))
        ).nearest(points)
        assigned = points.join(
            matches.withColumnRenamed("other_point_id", key), "point_id"
        )
    elif local_centers.num_rows == 0:
        null_columns = {
            key: F.lit(None).cast(centers.schema[key].dataType),
            "dist2": F.lit(None).cast("double"),
        }
        assigned = points.withColumns(null_columns)
    else:
        local_centers = local_centers.sort_by(key)
        keys = local_centers[key].combine_chunks()
        positions = center_positions(local_centers)

        @F.arrow_udf(
            f"`{key}` {centers.schema[key].dataType.simpleString()}, dist2 double"
        )
        def find_nearest(x: pa.Array, y: pa.Array) -> pa.Array:
            index, dist2 = nearest_centers(x, y, positions)
            return pa.StructArray.from_arrays(
                [keys.take(index), pa.array(dist2)], [key, "dist2"]
            )

        assigned = points.withColumn("_nearest", find_nearest("x", "y")).select(
            *points.columns, "_nearest.*"
        )
    return assigned.withColumn("distance", F.sqrt("dist2"))


def clustering_radius(
    points: DataFrame, centers: DataFrame, key: str = "center_rank"
) -> DataFrame:
    """Return one row with the ``radius``: the maximum distance from a point to its nearest center."""
    return nearest_center(points.select("point_id", "x", "y"), centers, key).agg(
        F.max("distance").alias("radius")
    )


def radius_by_rank(points: DataFrame, centers: DataFrame, k: int) -> DataFrame:
    """Return the first ``k`` centers, each with the clustering ``radius`` of all centers up to and including it."""
    centers = centers.filter(F.col("center_rank") <= k)
    points = points.select("x", "y", F.lit(math.inf).alias("dist2"))
    partial_radii = []
    for batch in iter_center_batches(centers):
        compute_radii = partial(
            prefix_radii,
            centers=center_positions(batch),
            ranks=batch["center_rank"].to_numpy(),
        )
        partial_radii.append(
            points.mapInArrow(compute_radii, "center_rank int, dist2 double")
        )
        if len(batch) == MAX_SHIPPED_CENTERS:
            batch_centers = points.sparkSession.createDataFrame(batch)
            assigned = nearest_center(
                points.withColumnRenamed("dist2", "earlier"), batch_centers
            )
            points = materialize(
                assigned.selectExpr("x", "y", "least(dist2, earlier) AS dist2")
            )
    combined = reduce(
        DataFrame.union, partial_radii, centers.selectExpr("center_rank", "0D AS dist2")
    )
    return centers.join(
        combined.groupBy("center_rank").agg(F.sqrt(F.max("dist2")).alias("radius")),
        "center_rank",
    )


def iter_center_batches(centers: DataFrame) -> Iterator[pa.Table]:
    """Yield the centers in ``center_rank`` order, in batches small enough to ship in a task closure."""
    for start in count(1, MAX_SHIPPED_CENTERS):
        batch = centers.filter(
            F.col("center_rank").between(start, start + MAX_SHIPPED_CENTERS - 1)
        ).toArrow()
        if len(batch):
            yield batch.sort_by("center_rank")
        if len(batch) < MAX_SHIPPED_CENTERS:
            return


def radius_by_layout(points: DataFrame, centers: DataFrame, layout: str) -> DataFrame:
    """Compare sets of centers in one scan, returning the ``radius`` and ``farthest_point_id`` per ``layout``.

    Ties are broken by the lowest id. The result is empty if there are no points.
    """
    points = points.select(F.col("point_id").cast("bigint"), "x", "y")
    centers = centers.select(layout, "x", "y")
    local_centers = collect_if_small(centers, MAX_SHIPPED_CENTERS)
    if local_centers is None:
        farthest = _farthest_per_layout(points, materialize(centers), layout)
    else:
        names = pc.unique(local_centers[layout])
        layouts = [
            center_positions(
                local_centers.filter(pc.equal(local_centers[layout], name))
            )
            for name in names
        ]
        per_batch = points.mapInArrow(
            lambda batches: find_farthest_points_per_layout(batches, layouts),
            "layout_index bigint, dist2 double, point_id bigint",
        )
        lookup = points.sparkSession.createDataFrame(
            pa.table({"layout_index": np.arange(len(names)), layout: names})
        )
        farthest = (
            per_batch.groupBy("layout_index")
            .agg(F.expr(_FARTHEST_POINT_AGG))
            .join(lookup, "layout_index")
        )
    return farthest.select(
        layout,
        F.expr("sqrt(farthest.dist2) AS radius"),
        F.expr("~farthest.flipped_id AS farthest_point_id"),
    )


def _farthest_per_layout(
    points: DataFrame, centers: DataFrame, layout: str
) -> DataFrame:
    results = []
    for (name,) in centers.select(layout).distinct().toLocalIterator():
        subset = materialize(
            centers.filter(F.col(layout) == name).withColumn(
                "_key", F.monotonically_increasing_id()
            )
        )
        assigned = nearest_center(points, subset, "_key").withColumn(
            layout, F.lit(name).cast(subset.schema[layout].dataType)
        )
        results.append(
            materialize(assigned.groupBy(layout).agg(F.expr(_FARTHEST_POINT_AGG)))
        )
    return reduce(DataFrame.unionByName, results)


def center_positions(centers: pa.Table) -> np.ndarray:
    return np.column_stack([centers["x"].to_numpy(), centers["y"].to_numpy()])

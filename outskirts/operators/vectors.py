"""Exact outlier detection for high-dimensional points, using the k-center radius as the distance threshold.

*Vectors* have a unique ``point_id`` and equal-length arrays of finite numbers in ``vector``. Squared distances are
summed in component order, in double precision.
"""

import math
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from outskirts.operators.assignment import iter_center_batches
from outskirts.operators.kernels import (
    count_close_vectors,
    assign_nearest_vector_centers,
)
from outskirts.operators.traversal import farthest_first
from outskirts.parameters import require_integer
from outskirts.plans.joins import lookup_join
from outskirts.plans.scratch import (
    materialize,
    materialize_counted,
    materialize_measured,
    releases_scratch,
)

VECTORS_PER_BLOCK = 4096

_COUNTS_SCHEMA = "point_id bigint, neighbors bigint"


@releases_scratch
def vector_outliers(
    vectors: DataFrame, max_neighbors: int, k: int, buckets: int
) -> DataFrame:
    """Return ``point_id``, ``center_id``, the global ``radius``, ``is_outlier`` and, for outliers, ``neighbors``.

    Grid indexing is ineffective in high dimensions, so candidates are pruned by cluster: most vectors have enough
    neighbors within one block of their own cluster. Only the rest are compared blockwise with all vectors.
    """
    require_integer("max_neighbors", max_neighbors, 0)
    require_integer("buckets", buckets, 1)
    vectors = vectors.select(
        F.col("point_id").cast("bigint"), F.col("vector").cast("array<double>")
    )
    coreset = farthest_first(
        vectors.withColumn("bucket", F.pmod("point_id", buckets)),
        k,
        ["bucket"],
        "vector",
    )
    centers = materialize(
        farthest_first(
            materialize(coreset), k, vector="vector", max_group_rows=k * buckets
        )
    )

    assigned = vectors.selectExpr("*", "0L AS center_id", "double('inf') AS dist2")
    for batch in iter_center_batches(centers):
        assigned = assigned.mapInArrow(
            partial(assign_nearest_vector_centers, centers=batch),
            assigned.schema.toNullable(),
        )
    assigned, metrics = materialize_measured(assigned, radius2=F.max("dist2"))
    radius2 = metrics["radius2"] or 0.0

    candidates, n_candidates = materialize_counted(
        _find_block_outlier_candidates(assigned, radius2, max_neighbors)
    )
    neighbor_counts = _count_vector_neighbors(
        candidates, n_candidates, assigned, metrics["n_rows"], radius2
    )
    return lookup_join(
        assigned,
        neighbor_counts.filter(F.col("neighbors") <= max_neighbors),
        ["point_id"],
        "left",
    ).select(
        "point_id",
        "center_id",
        F.lit(math.sqrt(radius2)).alias("radius"),
        F.isnotnull("neighbors").alias("is_outlier"),
        "neighbors",
    )


def _find_block_outlier_candidates(
    assigned: DataFrame, radius2: float, max_neighbors: int
) -> DataFrame:
    block_counts = assigned.groupBy("center_id").agg(
        F.ceil(F.count("*") / VECTORS_PER_BLOCK).alias("n_blocks")
    )
    block_id = F.pmod(F.xxhash64("point_id"), "n_blocks").alias("block")
    blocks = lookup_join(assigned, block_counts, ["center_id"]).select(
        "point_id", "vector", "center_id", block_id
    )

    def filter_candidates(block: pa.Table) -> pa.Table:
        return block.filter(
            count_close_vectors(block, block, radius2)["neighbors"].to_numpy()
            <= max_neighbors
        )

    return (
        blocks.groupBy("center_id", "block")
        .applyInArrow(filter_candidates, blocks.schema)
        .select("point_id", "vector")
    )


def _count_vector_neighbors(
    probes: DataFrame, n_probes: int, vectors: DataFrame, n_vectors: int, radius2: float
) -> DataFrame:
    row_counts = {"probe_block": n_probes, "block": n_vectors}
    n_blocks = {
        key: max(math.ceil(n_rows / VECTORS_PER_BLOCK), 1)
        for key, n_rows in row_counts.items()
    }

    def group_by_block_pair(
        df: DataFrame, block_key: str, other_block_key: str
    ) -> GroupedData:
        block_id = F.pmod(F.xxhash64("point_id"), n_blocks[block_key]).alias(block_key)
        other_block_ids = F.expr(
            f"explode(sequence(0L, {n_blocks[other_block_key] - 1}L)) AS {other_block_key}"
        )
        return df.select("point_id", "vector", block_id, other_block_ids).groupBy(
            *n_blocks
        )

    pairs = group_by_block_pair(probes, "probe_block", "block").cogroup(
        group_by_block_pair(vectors, "block", "probe_block")
    )
    counts = pairs.applyInArrow(
        lambda left, right: count_close_vectors(left, right, radius2), _COUNTS_SCHEMA
    )
    return counts.groupBy("point_id").agg(F.sum("neighbors").alias("neighbors"))

"""Exact top-k inner-product search by exhaustive term-at-a-time accumulation (Turtle and Flood, 1995).

The vectors are split into shards and the queries into blocks, both of bounded size. Each task builds an inverted
index for one shard and scores one block against it; only its top k rows per query are passed to the merge.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.llm import batches
from outskirts.parameters import require_integer
from outskirts.plans.ranking import top_per_group
from outskirts.plans.scratch import materialize_measured

# Every shard is paired with every block, so larger sizes mean less replication in the shuffle.
# COMPONENTS_PER_PART lowers the row counts for high-dimensional vectors.
ROWS_PER_SHARD = 65_536
QUERIES_PER_BLOCK = 65_536
COMPONENTS_PER_PART = 1 << 22

# Postings for a term that occurs in at least this fraction of rows are stored densely, without row indices.
_DENSE_SHARE = 1 / 8

# By Cauchy-Schwarz, scores and partial sums of vectors below this squared norm cannot overflow a long.
_MAX_SQUARED_NORM = 9.2e18


def quantize(vector: Column | str, scale: float) -> Column:
    """Map each component to ``floor(scale * x)``, or to null if it is null, non-finite or would overflow a long."""

    def quantize_component(x: Column) -> Column:
        scaled = scale * x.cast("double")
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, skip_own_id: bool = True
) -> DataFrame:
    """Return the top ``k`` inner products for each query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties are broken by lowest id,
    and a query with fewer than ``k`` candidates returns them all. Short or empty vectors are zero-padded. Rows are
    deduplicated by id, keeping the greatest vector. A row is excluded if its id or vector is null, if the vector
    contains a null, or if its squared norm would overflow a long.
    """
    require_integer("k", k, 1)
    spark = vectors.sparkSession
    queries, n_queries, n_blocks = _materialize_vectors(queries, QUERIES_PER_BLOCK)
    vectors, n_vectors, n_shards = _materialize_vectors(vectors, ROWS_PER_SHARD)

    # To use all cores, keep splitting the side with larger partitions, which replicates fewer rows.
    while n_blocks * n_shards < 2 * spark.sparkContext.defaultParallelism:
        if n_vectors / n_shards >= n_queries / n_blocks:
            n_shards += 1
        else:
            n_blocks += 1

    def partition_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        bucket = F.pmod(F.xxhash64("vec_id"), n_buckets).cast("int")
        keys = {
            bucket_col: bucket,
            replica_col: F.expr(f"explode(sequence(0, {n_replicas - 1}))"),
        }
        # These partitions are compute-heavy for their size, so adaptive query execution must not coalesce them.
        return df.withColumns(keys).repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), "block", "shard"
        )

    shard_top_k = batches.map_cogroups(
        partition_and_replicate(queries, "block", n_blocks, "shard", n_shards),
        partition_and_replicate(vectors, "shard", n_shards, "block", n_blocks),
        ["block", "shard"],
        partial(_search_shard, k=k, skip_own_id=skip_own_id),
        "query_id long, vec_id long, score long",
    )
    ranked = top_per_group(shard_top_k, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _materialize_vectors(
    df: DataFrame, rows_per_part: int
) -> tuple[DataFrame, int, int]:
    """Materialize the valid vectors and return them with their row count and minimum partition count."""
    valid_df, metrics = materialize_measured(
        _clean_vectors(df), n_components=F.sum(F.size("vector"))
    )
    n_partitions = max(
        metrics["n_rows"] / rows_per_part,
        (metrics["n_components"] or 0) / COMPONENTS_PER_PART,
        1,
    )
    return valid_df, metrics["n_rows"], math.ceil(n_partitions)


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = typed_df.filter(
        F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    return valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    vectors = shard["vector"].combine_chunks()
    score_type = _score_type(queries["vector"].combine_chunks(), vectors)
    postings = _build_postings(vectors, score_type)
    results = [np.empty((3, 0), np.int64)]
    for query_id, vector in zip(queries["vec_id"].to_pylist(), queries["vector"]):
        weights = vector.values.to_numpy().astype(score_type)
        scores = np.zeros(len(ids), score_type)
        for term in np.flatnonzero(weights[: len(postings)]):
            row_indices, values = postings[term]
            scores[row_indices] += weights[term] * values
        top_indices = _top_k_indices(scores, k + 1)
        top_indices = (
            top_indices[ids[top_indices] != query_id] if skip_own_id else top_indices
        )[:k]
        results.append(
            np.stack(
                [
                    np.full(len(top_indices), query_id),
                    ids[top_indices],
                    scores[top_indices],
                ]
            )
        )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _score_type(queries: pa.ListArray, vectors: pa.ListArray) -> type:
    """Return int32 if no component or sum of products can overflow it, otherwise int64."""
    max_magnitudes = (
        int(np.abs(side.flatten().to_numpy()).max(initial=1))
        for side in (queries, vectors)
    )
    n_terms = int(vectors.value_lengths().to_numpy().max(initial=1))
    return np.int32 if n_terms * math.prod(max_magnitudes) < 2**31 else np.int64


def _build_postings(
    vectors: pa.ListArray, score_type: type
) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """Build a posting list per dimension: the nonzero row indices and values, or all rows if the dimension is dense."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(score_type)
    offsets = batches.lengths_to_offsets(lengths)
    row_indices = np.arange(len(vectors))
    postings = []
    for term in range(lengths.max(initial=0)):
        row_indices = row_indices[lengths[row_indices] > term]
        weights = values[offsets[row_indices] + term]
        if np.count_nonzero(weights) < _DENSE_SHARE * len(vectors):
            postings.append((row_indices[weights != 0], weights[weights != 0]))
        else:
            dense_weights = np.zeros(len(vectors), score_type)
            dense_weights[row_indices] = weights
            postings.append((slice(None), dense_weights))
    return postings


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` scores, ordered by descending score and then index, without a full sort."""
    indices = np.arange(len(scores))
    if len(scores) > k:
        cutoff = np.partition(scores, -k)[-k]
        indices = np.concatenate(
            [np.flatnonzero(scores > cutoff), np.flatnonzero(scores == cutoff)]
        )[:k]
    return indices[np.argsort(-scores[indices], kind="stable")]

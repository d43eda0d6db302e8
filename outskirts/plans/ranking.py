"""Skew-resistant top-k and row numbering that avoid shuffling an entire group into a single task."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outskirts.plans.joins import hint_by_size, join_on, lookup_join
from outskirts.plans.scratch import materialize, materialize_counted

# Up to this k, a single reducer can handle the k rows that each map task emits for a skewed group.
_ONE_STAGE_LIMIT = 128
_TOP_SALTS = 1024

# A unique 64-bit key is split into 20 + 22 + 22 bits, so no window partition below exceeds 2^22 rows.
_BLOCK_BITS = 20
_SPAN_BITS = 22

_BINS_PER_PASS = 1 << 14


class KeyRange(NamedTuple):
    """An inclusive key range, ``low`` to ``high``, and the 1-based ``rank`` of the target key within it."""

    low: int
    high: int
    rank: int


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark also applies the rank filter on the map side, so a skewed group sends its reducer at most ``k``
    rows per map task. For a large ``k``, a salted stage reduces those rows first.
    """
    if not group_cols:
        return (
            df.orderBy(*order_by)
            .limit(k)
            .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
        )

    def take_top_k(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        ranked = input_df.withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by)),
        )
        return ranked.filter(F.col(rank_col) <= k)

    if k > _ONE_STAGE_LIMIT:
        salted = df.withColumn("_salt", F.spark_partition_id() % _TOP_SALTS)
        df = take_top_k(salted, [*group_cols, "_salt"]).drop("_salt", rank_col)
    return take_top_k(df, group_cols)


def take_first_rows(
    df: DataFrame, order_by: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows using a full range-partitioned sort, for a ``k`` that may not fit in one task."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_place", F.monotonically_increasing_id())
    )
    return number_rows(
        sorted_df.withColumn("_k", F.lit(k)), "_place", [], "_number", up_to="_k"
    ).select(*df.columns)


def number_rows(
    df: DataFrame,
    key: str,
    group_cols: Sequence[str],
    output_col: str,
    up_to: str | None = None,
) -> DataFrame:
    """Assign consecutive row numbers from 1 within each group, ordered by a unique integer ``key``.

    Rows are ranked within blocks of the key range, then offset by the row count of all preceding blocks. ``up_to``
    names a column holding the maximum row number to return per group; blocks beyond it are pruned before sorting.
    """
    partition_cols = [*group_cols, up_to] if up_to else list(group_cols)
    offsets = _block_offsets(df, key, partition_cols).filter(
        f"_before < {up_to}" if up_to else "true"
    )
    joined = join_on(
        _with_block(df, key),
        hint_by_size(*materialize_counted(offsets)),
        [*partition_cols, "_block"],
    )
    row_number = F.col("_before") + F.row_number().over(
        Window.partitionBy(*partition_cols, "_block").orderBy(key)
    )
    return joined.select(*df.columns, row_number.alias(output_col)).filter(
        f"{output_col} <= {up_to}" if up_to else "true"
    )


def keys_at_ranks(
    df: DataFrame,
    key: str,
    group_cols: Sequence[str],
    targets: DataFrame,
    rank_col: str,
) -> DataFrame:
    """Return the unique ``key`` at each ascending rank requested in ``targets`` (``group_cols`` and ``rank_col``).

    Only blocks that contain a target rank are sorted. A rank greater than its group's size produces no row.
    """
    block_rank = F.col(rank_col) - F.col("_before")
    blocks = join_on(_block_offsets(df, key, group_cols), targets, group_cols).filter(
        block_rank.between(1, F.col("_rows"))
    )
    candidates = lookup_join(
        _with_block(df.select(*group_cols, key), key), blocks, [*group_cols, "_block"]
    )
    is_target = (
        F.row_number().over(Window.partitionBy(*group_cols, rank_col).orderBy(key))
        == block_rank
    )
    return (
        candidates.withColumn("_found", is_target)
        .filter("_found")
        .select(*group_cols, rank_col, key)
    )


def select_keys(
    df: DataFrame, key: str, group_col: str, targets: Mapping[int, KeyRange]
) -> dict[int, int]:
    """Find the unique ``key`` at a target rank for a few groups, by iterative histogram refinement without a sort."""
    selected_keys, pending = {}, dict(targets)
    while pending:
        n_bins = max(_BINS_PER_PASS // len(pending), 16)
        low, high = (
            map_column_values(group_col, {group: r[i] for group, r in pending.items()})
            for i in (0, 1)
        )
        shift = map_column_values(
            group_col,
            {
                group: ((r.high - r.low) // n_bins).bit_length()
                for group, r in pending.items()
            },
        )
        bins = df.filter(F.col(key).between(low, high)).groupBy(
            group_col, F.call_function("shiftright", F.col(key), shift)
        )
        ranks, pending = {group: r.rank for group, r in pending.items()}, {}
        for group, _, count, min_key, max_key in sorted(
            bins.agg(F.count("*"), F.min(key), F.max(key)).collect()
        ):
            if ranks[group] in (1, count):
                selected_keys[group] = max_key if ranks[group] == count else min_key
            elif 1 < ranks[group] < count:
                pending[group] = KeyRange(min_key, max_key, ranks[group])
            ranks[group] -= count
    return selected_keys


def map_column_values(column: str, mapping: Mapping[int, float]) -> Column:
    """Look up a column's values in a small literal map, returning null for unmapped values."""
    literals = (F.lit(value) for entry in mapping.items() for value in entry)
    return F.create_map(*literals)[F.col(column)] if mapping else F.lit(None)


def _with_block(df: DataFrame, key: str) -> DataFrame:
    return df.withColumn("_block", F.shiftright(F.col(key).cast("bigint"), _BLOCK_BITS))


def _block_offsets(df: DataFrame, key: str, group_cols: Sequence[str]) -> DataFrame:
    """Return each block's row count (``_rows``) and the number of preceding rows in its group (``_before``)."""

    def count_preceding_rows(partition_cols: Sequence[str], order_col: str) -> Column:
        return F.sum("_rows").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - F.col("_rows")

    blocks = (
        _with_block(df, key)
        .groupBy(*group_cols, "_block")
        .agg(F.count("*").alias("_rows"))
    )
    blocks = blocks.withColumn("_span", F.shiftright("_block", _SPAN_BITS))
    spans = blocks.groupBy(*group_cols, "_span").agg(F.sum("_rows").alias("_rows"))
    spans = spans.select(
        *group_cols,
        "_span",
        count_preceding_rows(group_cols, "_span").alias("_before_span"),
    )
    offset = F.col("_before_span") + count_preceding_rows(
        [*group_cols, "_span"], "_block"
    )
    return join_on(blocks, spans, [*group_cols, "_span"]).select(
        *group_cols, "_block", "_rows", offset.alias("_before")
    )

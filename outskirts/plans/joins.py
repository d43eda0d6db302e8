"""Equi-joins that stay balanced when join keys are skewed.

Joins are null-safe: null keys match each other, as in ``groupBy``. Most functions here eagerly run a short Spark
job. A table whose size affects the join strategy is materialized once in the shared scratch directory. Hot key
detection scans its input a second time, so that input should be materialized or cheap to recompute.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from outskirts.plans.scratch import materialize_counted

MAX_BROADCAST_ROWS = 200_000
ROWS_PER_SALT = 50_000

# Caps the size of the hot key table. Only keys with less than this fraction of all rows can be left unsalted by it.
_MAX_UNSALTED_SHARE = 5e-6
_SAMPLES_PER_SALT = 100


def is_broadcastable(n_rows: float) -> bool:
    return n_rows <= MAX_BROADCAST_ROWS


def collect_if_small(table: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``table`` to the driver if it has at most ``max_rows`` rows, otherwise return None."""
    collected = table.limit(max_rows + 1).toArrow()
    return collected if collected.num_rows <= max_rows else None


def materialize_in_memory(table: DataFrame) -> DataFrame:
    """Materialize a table in driver memory for reuse. The caller must ensure that its size is bounded."""
    return table.sparkSession.createDataFrame(table.toArrow(), table.schema)


def materialize_by_size(table: DataFrame, max_rows: float = math.inf) -> DataFrame:
    """Materialize a table for reuse: in memory if it is small, otherwise in the shared scratch directory.

    The row count is skipped if the known upper bound ``max_rows`` is within the broadcast threshold.
    """
    if is_broadcastable(max_rows):
        return materialize_in_memory(table)
    table, is_small = _materialize_and_check_size(table)
    return materialize_in_memory(table) if is_small and not table.isLocal() else table


def hint_by_size(table: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if the upper bound ``n_rows`` is small enough, otherwise a sort-merge join hint."""
    return F.broadcast(table) if is_broadcastable(n_rows) else table.hint("merge")


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join on shared key columns and an optional extra condition, preserving the column order of ``left``.

    A condition filters many matches per key, so it gets a sort-merge join. This reads the matches sequentially,
    several times faster than a hash join, and never broadcasts an exploded side whose size Spark underestimates.
    """
    aliases = {
        key: unique_column_name(left, f"_key_{index}") for index, key in enumerate(keys)
    }
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> {alias}" for key, alias in aliases.items())
    )
    if condition is not None:
        join_condition = join_condition & condition
        right = right.hint("merge")
    joined = left.join(right.withColumnsRenamed(aliases), join_condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a typically small lookup table: broadcast it if its row count allows, otherwise salt the join.

    Without keys, ``table`` must be a single row of totals, added through a scalar subquery (as nulls if it is empty).
    """
    if not keys:
        return df.withColumn("_totals", table.select(F.struct("*")).scalar()).select(
            *df.columns, "_totals.*"
        )
    table, is_small = _materialize_and_check_size(table)
    return (
        join_on(df, F.broadcast(table), keys, how)
        if is_small
        else salted_join(df, table, keys, how)
    )


def bounded_lookup_join(
    df: DataFrame,
    table: DataFrame,
    max_rows: int,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Like :func:`lookup_join`, for a table known to have at most ``max_rows`` rows."""
    if is_broadcastable(max_rows):
        return join_on(df, F.broadcast(table), keys, how)
    return salted_join(df, table, keys, how)


def prefilter(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join to ``keys_df`` to shrink a later shuffle, or keep all rows if there are too many keys to broadcast."""
    keys_df, is_small = _materialize_and_check_size(keys_df.select(*keys).distinct())
    return join_on(df, F.broadcast(keys_df), keys, "semi") if is_small else df


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    rows_per_salt: int | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of ``left`` to spread them across tasks.

    Each hot key is split over as many salts as it needs, and the matching rows of ``right`` are replicated for each
    salt. Hot key detection affects only load balancing, never the result. The salt is a hash of the row, so it is
    deterministic across task retries, and ``left`` should include a unique column.
    """
    hot_keys = _find_hot_keys(left, keys, rows_per_salt or ROWS_PER_SALT)
    if hot_keys is None:
        return join_on(left, right, keys, how, condition)
    salt_col = unique_column_name(left, "_salt")
    return join_on(
        *_salt_join_sides(left, right, keys, hot_keys, salt_col),
        [*keys, salt_col],
        how,
        condition,
    ).drop(salt_col)


def blocked_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column,
    rows_per_block: int,
) -> DataFrame:
    """Inner join on keys that may be skewed on both sides, where a key's cost is the product of its row counts.

    Each side of a hot key is split into blocks, and every pair of blocks becomes a separate join key.
    """
    left_hot_keys, right_hot_keys = (
        _find_hot_keys(side, keys, rows_per_block) for side in (left, right)
    )
    if left_hot_keys is not None:
        left, right = _salt_join_sides(left, right, keys, left_hot_keys, "_salt")
    if right_hot_keys is not None:
        right, left = _salt_join_sides(right, left, keys, right_hot_keys, "_other_salt")
    salt_cols = [
        salt_col for salt_col in ("_salt", "_other_salt") if salt_col in left.columns
    ]
    return join_on(left, right, [*keys, *salt_cols], "inner", condition).drop(
        *salt_cols
    )


def _salt_join_sides(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each row of ``skewed``, and replicate each row of ``other`` for every salt of its key."""
    n_salts_col = unique_column_name(skewed, "_salts")
    hot_keys = F.broadcast(hot_keys.withColumnRenamed("_salts", n_salts_col))
    n_salts = F.coalesce(n_salts_col, F.lit(1))
    hash_cols = [
        f"`{field.name}`"
        for field in skewed.schema
        if isinstance(field.dataType, AtomicType)
    ]
    salted = join_on(skewed, hot_keys, keys, "left").withColumn(
        salt_col, F.pmod(F.xxhash64(*hash_cols), n_salts)
    )
    replicated = join_on(other, hot_keys, keys, "left").withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.drop(n_salts_col), replicated.drop(n_salts_col)


def _materialize_and_check_size(table: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized table and whether it is small enough to broadcast."""
    if table.isLocal() and table.offset(MAX_BROADCAST_ROWS).isEmpty():
        return table, True
    table, n_rows = materialize_counted(table)
    return table, is_broadcastable(n_rows)


def _find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> DataFrame | None:
    """Estimate the hot keys and their salt counts (``_salts``) from a sample. Return None if no key is hot."""
    fraction = min(1.0, _SAMPLES_PER_SALT / rows_per_salt)
    n_salts = F.ceil(F.count("*") / (fraction * rows_per_salt)).alias("_salts")
    salt_counts = (
        df.sample(fraction, seed=0).groupBy(*keys).agg(n_salts).filter("_salts > 1")
    )
    hot_keys = (
        salt_counts.orderBy(F.desc("_salts"))
        .limit(round(1 / _MAX_UNSALTED_SHARE))
        .toArrow()
    )
    return (
        df.sparkSession.createDataFrame(hot_keys, salt_counts.schema)
        if len(hot_keys)
        else None
    )

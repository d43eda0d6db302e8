"""Reservoir sampling (Vitter, 1985) and sticky sampling (Manku and Motwani, 2002) for batch DataFrames.

Both published algorithms are sequential. Deriving each row's random draw from its key gives order-independent
equivalents with the same distribution: the reservoir holds the rows with the lowest draws, and an item is
admitted at its first occurrence with a draw below the sampling rate. The results are mergeable and independent
of partitioning.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outskirts.functions.draws import hash_uniform
from outskirts.operators.frequent import StreamLength, with_stream_length
from outskirts.operators.grid import CELL_COLUMNS, assign_cells, cell_counts
from outskirts.parameters import DEFAULT_SEED, FrequencyTarget, require_integer
from outskirts.plans.joins import lookup_join
from outskirts.plans.ranking import top_per_group
from outskirts.plans.scratch import (
    materialize_counted,
    materialize_measured,
    releases_scratch,
)

# Safety margin for the per-group draw cutoff, in standard deviations of the row count below the cutoff.
CUTOFF_SIGMAS = 6


@releases_scratch
def reservoir_sample(
    rows: DataFrame,
    size: int,
    by: Sequence[str] = (),
    key: str = "seq",
    seed: int = DEFAULT_SEED,
    draw: Column | None = None,
) -> DataFrame:
    """Sample ``size`` rows per group uniformly without replacement, keeping all rows of smaller groups.

    ``key`` must name a column with unique values. Adds a ``draw`` column with each row's random value and a
    ``slot`` column with its row number within the group, ordered by key.
    """
    require_integer("size", size, 1)
    draws_df = rows.withColumn(
        "draw", hash_uniform(seed, key) if draw is None else draw
    )
    return merge_samples(prefilter_lowest_draws(draws_df, size, by), size, by, key)


def prefilter_lowest_draws(
    draws_df: DataFrame, size: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return candidate rows that include each group's ``size`` lowest draws, avoiding a full sort.

    The cutoff is estimated from the group's row count with a safety margin, and raised if any group has too
    few candidates.
    """
    counts_df = draws_df.groupBy(*by).agg(F.count("*").alias("_n"))
    counts_df, totals = materialize_measured(
        counts_df, n_drawn=F.sum("_n"), n_wanted=F.sum(F.least("_n", F.lit(size)))
    )
    with_counts_df = (
        lookup_join(draws_df, counts_df, by)
        if by
        else draws_df.withColumn("_n", F.lit(totals["n_drawn"]))
    )
    expected_rows = max(size + CUTOFF_SIGMAS * (math.sqrt(size) + 2), 1)
    while True:
        candidates_df, n_candidates = materialize_counted(
            with_counts_df.filter(F.col("draw") * F.col("_n") < expected_rows).drop(
                "_n"
            )
        )
        n_found = (
            candidates_df.groupBy(*by)
            .count()
            .agg(F.sum(F.least("count", F.lit(size))))
            .first()[0]
            if by
            else n_candidates
        )
        if (n_found or 0) >= (totals["n_wanted"] or 0):
            return candidates_df
        expected_rows *= 4


def merge_samples(
    samples: DataFrame, size: int, by: Sequence[str] = (), key: str = "seq"
) -> DataFrame:
    """Merge samples of at least ``size`` rows, giving the same result as sampling the union of their sources.

    The stored draws already account for source size: samples from larger sources have lower draws.
    """
    require_integer("size", size, 1)
    lowest_draws_df = top_per_group(samples, by, ["draw", key], size, "slot")
    return lowest_draws_df.withColumn(
        "slot", F.row_number().over(Window.partitionBy(*by).orderBy(key))
    )


def reservoir_frequent_items(sample_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate frequent items by returning each distinct ``item`` in the sample with its count, ``n_drawn``."""
    return sample_df.groupBy(*by, "item").agg(F.count("*").cast("int").alias("n_drawn"))


def cell_capped_sample(
    points: DataFrame, distance: float, max_neighbors: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly downsample each grid cell to at most ``max_neighbors + 1`` points.

    Each point includes its cell's original point count as ``size``. A downsampled cell is dense both before
    and after sampling, so all outliers and cell classifications are preserved.
    """
    require_integer("max_neighbors", max_neighbors, 0)
    draws_df = assign_cells(points, distance).withColumn(
        "draw", hash_uniform(seed, "point_id")
    )
    sample_df = merge_samples(draws_df, max_neighbors + 1, CELL_COLUMNS, "point_id")
    return sample_df.drop("draw").join(
        cell_counts(points, distance), list(CELL_COLUMNS)
    )


def sticky_admissions(
    items: DataFrame,
    n: StreamLength,
    target: FrequencyTarget,
    by: Sequence[str],
    draw: Column,
) -> DataFrame:
    """Return each admitted ``item`` and its ``admitted_seq``, up to roughly ``sticky_budget`` items per stream."""
    sampled_df = with_stream_length(items, n, by).filter(
        draw < F.try_divide(F.lit(target.sticky_budget), "n")
    )
    return sampled_df.groupBy(*by, "item").agg(F.min("seq").alias("admitted_seq"))


def count_since_admission(
    items: DataFrame, admissions_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count each admitted item's occurrences in ``items`` at or after ``admitted_seq``, omitting zero counts."""
    tracked_df = lookup_join(
        items.select(*by, "item", "seq"), admissions_df, [*by, "item"]
    ).filter("seq >= admitted_seq")
    return tracked_df.groupBy(*by, "item", "admitted_seq").agg(
        F.count("*").alias("sticky_count")
    )


def sticky_counts(
    items: DataFrame,
    n: StreamLength,
    target: FrequencyTarget,
    by: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
    draw: Column | None = None,
) -> DataFrame:
    """Build the sticky sampling table with columns ``item``, ``admitted_seq`` and ``sticky_count``.

    ``sticky_count`` never exceeds the true count. The sampling rate is fixed by the known stream length ``n``,
    and items are never evicted.
    """
    admissions_df = sticky_admissions(
        items, n, target, by, hash_uniform(seed, "seq") if draw is None else draw
    )
    return count_since_admission(items, admissions_df, by)


def sticky_frequent_items(
    sticky: DataFrame, n: StreamLength, target: FrequencyTarget, by: Sequence[str] = ()
) -> DataFrame:
    """Filter a sticky sampling table to items with a count of at least ``(phi - epsilon) * n``."""
    return (
        with_stream_length(sticky, n, by)
        .filter(F.col("sticky_count") >= target.sticky_share * F.col("n"))
        .drop("n")
    )

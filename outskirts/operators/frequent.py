"""Exact item counts and frequent items for stored streams.

An item is frequent if its count is at least ``phi * n``. The threshold is computed in double precision, so a count
of 7 out of 100 is not frequent at ``phi = 0.07``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outskirts.parameters import require_fraction, require_integer
from outskirts.plans.joins import join_on, lookup_join, materialize_by_size
from outskirts.plans.ranking import number_rows

# Either one length shared by all streams, or a DataFrame of group keys and ``n``.
StreamLength = int | DataFrame

_SLOTS_PER_FREQUENT_ITEM = 256
_MAX_SLOTS = 1 << 20
_SKETCH_BITS = 16


def stream_lengths(items: DataFrame, by: Sequence[str] = ()) -> StreamLength:
    """Eagerly count the rows, returning an integer or, if ``by`` is given, a DataFrame of ``n`` per group."""
    return (
        materialize_by_size(items.groupBy(*by).agg(F.count("*").alias("n")))
        if by
        else items.count()
    )


def with_stream_length(
    df: DataFrame, n: StreamLength, by: Sequence[str] = ()
) -> DataFrame:
    """Add the stream length ``n`` to each row. If ``n`` is a DataFrame, groups missing from it are dropped."""
    if isinstance(n, DataFrame):
        return lookup_join(df, n.select(*by, "n"), by)
    require_integer("n", n, 0)
    return df.withColumn("n", F.lit(n).cast("bigint"))


def first_n(items: DataFrame, n: StreamLength, by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``n`` rows of each stream by ``seq``, numbered from 1 in ``arrival_no``."""
    return number_rows(
        with_stream_length(items, n, by), "seq", by, "arrival_no", up_to="n"
    ).drop("n")


def item_counts(items: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the exact ``item_count`` of each ``item``."""
    return items.groupBy(*by, "item").agg(F.count("*").alias("item_count"))


def histogram_size_estimate(items: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each stream's exact length ``n`` and a HyperLogLog estimate ``n_distinct``, accurate to about 0.4%."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("item", _SKETCH_BITS))
    return items.groupBy(*by).agg(
        F.count("*").alias("n"), F.least(estimate, F.count("*")).alias("n_distinct")
    )


def filter_frequent_counts(
    counts: DataFrame, n: StreamLength, phi: float, by: Sequence[str] = ()
) -> DataFrame:
    """Add the stream length ``n`` and keep the rows whose ``item_count`` is at least ``phi * n``."""
    require_fraction("phi", phi)
    return with_stream_length(counts, n, by).filter(
        F.col("item_count") >= phi * F.col("n")
    )


def frequent_items(
    items: DataFrame,
    phi: float,
    by: Sequence[str] = (),
    item: Sequence[str] = ("item",),
    weight: str | None = None,
) -> DataFrame:
    """Return each group's frequent values of the ``item`` columns, with their ``item_count`` and the group's ``n``.

    Two passes avoid building the full histogram. The first counts rows per hash slot; there are few enough slots for
    map-side aggregation. A frequent item can only be in a frequent slot, so the second counts only the items in
    those slots. If given, ``weight`` names a column with the number of occurrences each row represents.
    """
    require_fraction("phi", phi)
    n_slots = min(math.ceil(_SLOTS_PER_FREQUENT_ITEM / phi), _MAX_SLOTS)
    hashed_items = items.withColumn("_slot", F.pmod(F.xxhash64(*item), F.lit(n_slots)))
    item_count = (F.sum(weight) if weight else F.count("*")).alias("item_count")
    is_frequent = F.col("item_count") >= phi * F.col("n")
    frequent_slots = (
        hashed_items.groupBy(*by, "_slot")
        .agg(item_count)
        .withColumn("n", F.sum("item_count").over(Window.partitionBy(*by)))
        .filter(is_frequent)
        .drop("item_count")
    )
    candidate_counts = (
        lookup_join(hashed_items, frequent_slots, [*by, "_slot"])
        .groupBy(*by, *item, "n")
        .agg(item_count)
    )
    return candidate_counts.filter(is_frequent).select(*by, *item, "item_count", "n")


def mark_true_frequent(
    estimated: DataFrame, ground_truth: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_true_frequent``, which flags the estimated items that appear in their group's ground truth."""
    flags = ground_truth.select(*by, "item", F.lit(True).alias("is_true_frequent"))
    return join_on(estimated, flags, [*by, "item"], "left").fillna(
        {"is_true_frequent": False}
    )


def daily_changes(items: DataFrame, phi: float, by: Sequence[str] = ()) -> DataFrame:
    """Return the items that ``entered`` or ``left`` the frequent set since the previous calendar ``day``.

    Days are compared only if both have data. ``item_count`` and ``previous_count`` are the item's full
    counts on the two days.
    """
    day_keys = [*by, "day"]
    frequent = frequent_items(items, phi, day_keys)
    candidates = materialize_by_size(
        _explode_day_shifts(frequent, 0, 1).select(*day_keys, "item").distinct()
    )
    items_to_count = (
        _explode_day_shifts(candidates, -1, 0).select(*day_keys, "item").distinct()
    )
    counts = item_counts(
        lookup_join(items, items_to_count, [*day_keys, "item"], "semi"), day_keys
    )
    daily_totals = items.groupBy(*day_keys).agg(F.count("*").alias("n"))

    def with_previous_day(
        df: DataFrame, keys: list[str], value_col: str, previous_col: str
    ) -> DataFrame:
        aggs = (
            F.max(F.when(F.col("_shift") == shift, F.col(value_col))).alias(name)
            for shift, name in enumerate((value_col, previous_col))
        )
        return _explode_day_shifts(df, 0, 1).groupBy(*keys).agg(*aggs)

    paired_totals = with_previous_day(daily_totals, day_keys, "n", "previous_n").filter(
        "n > 0 AND previous_n > 0"
    )
    candidates_with_totals = join_on(candidates, paired_totals, day_keys)
    paired_counts = with_previous_day(
        counts, [*day_keys, "item"], "item_count", "previous_count"
    )
    comparison = join_on(
        candidates_with_totals, paired_counts, [*day_keys, "item"]
    ).fillna(0, ["item_count", "previous_count"])
    is_frequent = F.col("item_count") >= phi * F.col("n")
    was_frequent = F.col("previous_count") >= phi * F.col("previous_n")
    change = F.when(is_frequent, "entered").otherwise("left").alias("change")
    return comparison.filter(is_frequent != was_frequent).select(
        *day_keys, "item", change, "item_count", "previous_count"
    )


def _explode_day_shifts(df: DataFrame, *days: int) -> DataFrame:
    """Replicate each row for every offset in ``days``, adding the offset to ``day`` and storing it in ``_shift``."""
    return df.withColumn("_shift", F.explode(F.lit(list(days)))).withColumn(
        "day", F.date_add("day", "_shift")
    )

"""Compare exact counting, reservoir sampling and sticky sampling for frequent item detection."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outskirts.functions.draws import portable_hash_uniform, hash_uniform
from outskirts.operators.frequent import (
    StreamLength,
    filter_frequent_counts,
    frequent_items,
    item_counts,
    mark_true_frequent,
    with_stream_length,
)
from outskirts.operators.sampling import (
    reservoir_frequent_items,
    reservoir_sample,
    sticky_counts,
    sticky_frequent_items,
)
from outskirts.parameters import DEFAULT_SEED, FrequencyTarget, require_integer
from outskirts.plans.joins import join_on, lookup_join, materialize_by_size
from outskirts.plans.ranking import top_per_group
from outskirts.plans.scratch import materialize

METHODS = ("exact", "reservoir", "sticky")

# Initial number of draws kept per trial, as a multiple of the reservoir size. Doubled if a reservoir is underfilled.
FIRST_OVERSAMPLING = 4


def compare_methods(
    counts: DataFrame,
    sample: DataFrame,
    sticky: DataFrame,
    n: StreamLength,
    target: FrequencyTarget,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compare a histogram, a reservoir and a sticky table of the same streams, with one row per group and method.

    ``structure_size`` is the number of entries the method stores. Its reported items are split into
    ``true_items`` (true positives) and ``false_items`` (false positives). Both arrays are sorted in ascending
    order, and their lengths are bounded by the target regardless of input size.
    """
    ground_truth = materialize_by_size(
        filter_frequent_counts(counts, n, target.phi, by)
    )
    reports = (
        ground_truth,
        reservoir_frequent_items(sample, by),
        sticky_frequent_items(sticky, n, target, by),
    )
    item_lists = (
        mark_true_frequent(_union_by_method(reports, [*by, "item"]), ground_truth, by)
        .groupBy(*by, "method")
        .agg(
            F.expr(
                "sort_array(collect_list(item) FILTER (WHERE is_true_frequent)) AS true_items"
            ),
            F.expr(
                "sort_array(collect_list(item) FILTER (WHERE NOT is_true_frequent)) AS false_items"
            ),
        )
    )
    sizes = (
        _union_by_method((counts, sample, sticky), by)
        .groupBy(*by)
        .agg(
            *(F.count_if(F.col("method") == method).alias(method) for method in METHODS)
        )
        .unpivot(list(by), list(METHODS), "method", "structure_size")
    )
    list_columns = {
        name: F.coalesce(name, F.array()) for name in ("true_items", "false_items")
    }
    report = join_on(
        with_stream_length(sizes, n, by), item_lists, [*by, "method"], "left"
    ).withColumns(list_columns)
    return report.select(
        *by, "method", "n", "structure_size", "true_items", "false_items"
    )


def method_summary(
    items: DataFrame,
    n: StreamLength,
    target: FrequencyTarget,
    by: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``structure_size``, ``n_reported`` and ``n_true`` per group and method.

    Random draws use a portable hash, so other engines can reproduce them.
    """
    draw = portable_hash_uniform(seed, "seq")
    sample = materialize_by_size(
        reservoir_sample(items, target.reservoir_size, by, draw=draw)
    )
    sticky = materialize_by_size(sticky_counts(items, n, target, by, draw=draw))
    report = compare_methods(
        materialize(item_counts(items, by)), sample, sticky, n, target, by
    )
    n_reported = F.expr("bigint(size(true_items) + size(false_items)) AS n_reported")
    return report.select(
        *by,
        "method",
        "structure_size",
        n_reported,
        F.expr("bigint(size(true_items)) AS n_true"),
    )


def sampler_hit_rates(
    items: DataFrame,
    target: FrequencyTarget,
    trials: int,
    by: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """For each truly frequent item, count the independent ``trials`` in which each sampler reports it."""
    require_integer("trials", trials, 1)
    ground_truth = materialize_by_size(frequent_items(items, target.phi, by))
    draws = _candidate_draws(
        items,
        materialize_by_size(ground_truth.select(*by, "n").distinct()),
        target,
        trials,
        by,
        seed,
    )
    keys = [*by, "item"]
    reservoirs = top_per_group(
        draws, [*by, "trial"], ["draw", "seq"], target.reservoir_size
    )
    hits = ground_truth.drop("n")
    tracked = sticky_counts_by_trial(
        items, _sticky_admissions(draws, ground_truth, target, keys), keys, trials
    )
    reported = join_on(tracked, ground_truth, keys).filter(
        F.col("sticky_count") >= target.sticky_share * F.col("n")
    )
    for name, reports in (("reservoir_hits", reservoirs), ("sticky_hits", reported)):
        hit_counts = reports.groupBy(*keys).agg(
            F.count_distinct("trial").cast("int").alias(name)
        )
        hits = join_on(hits, hit_counts, keys, "left").fillna({name: 0})
    return hits


def sticky_counts_by_trial(
    items: DataFrame, admissions: DataFrame, item: Sequence[str], trials: int
) -> DataFrame:
    """Count each admitted item's occurrences from ``admitted_seq`` onward as ``sticky_count``, per ``trial``.

    An item's admissions split its occurrences into intervals. Each occurrence is assigned to an interval by binary
    search and counted once; running sums then give every trial's count.
    """
    starts = materialize_by_size(
        admissions.groupBy(*item).agg(
            F.expr("sort_array(collect_set(admitted_seq)) AS starts")
        )
    )
    strides = F.lit([1 << bit for bit in reversed(range(trials.bit_length()))])

    def advance_index(index: Column, stride: Column) -> Column:
        return F.when(
            F.get("starts", index + stride) <= F.col("seq"), index + stride
        ).otherwise(index)

    interval = F.get("starts", F.aggregate(strides, F.lit(-1), advance_index)).alias(
        "admitted_seq"
    )
    counts = (
        lookup_join(items.select(*item, "seq"), starts, item)
        .groupBy(*item, interval)
        .count()
    )
    suffix_sum = F.sum("count").over(
        Window.partitionBy(*item).orderBy(F.desc("admitted_seq"))
    )
    totals = counts.select(*item, "admitted_seq", suffix_sum.alias("sticky_count"))
    return join_on(admissions, totals, [*item, "admitted_seq"])


def _sticky_admissions(
    draws: DataFrame,
    ground_truth: DataFrame,
    target: FrequencyTarget,
    item: Sequence[str],
) -> DataFrame:
    """Return the first ``seq`` at which each sticky sampling ``trial`` admits each truly frequent item."""
    eligible = join_on(
        draws.filter(F.col("draw") < target.sticky_budget / F.col("n")),
        ground_truth,
        item,
        "semi",
    )
    return materialize_by_size(
        eligible.groupBy(*item, "trial").agg(F.min("seq").alias("admitted_seq"))
    )


def _candidate_draws(
    items: DataFrame,
    lengths: DataFrame,
    target: FrequencyTarget,
    trials: int,
    by: Sequence[str],
    seed: int,
) -> DataFrame:
    """Return each ``trial``'s lowest draws, enough to cover all sticky admissions and fill its reservoir."""
    df = with_stream_length(items.select(*by, "item", "seq"), lengths, by)
    budget = max(target.sticky_budget, FIRST_OVERSAMPLING * target.reservoir_size)
    while True:
        draws = materialize(_draws_below(df, budget, trials, seed))
        full_reservoirs = (
            draws.groupBy(*by, "n", "trial")
            .count()
            .filter(f"count >= least(n, {target.reservoir_size})")
        )
        if full_reservoirs.count() == trials * lengths.count():
            return draws
        budget *= 2


def _draws_below(df: DataFrame, budget: float, trials: int, seed: int) -> DataFrame:
    """Generate an independent uniform draw per row and trial, keeping those below ``budget / n``.

    Each row's minimum draw is generated first by inverse transform sampling, which prunes nearly all rows early.
    Conditional on that minimum, its trial is chosen uniformly and the other draws are uniform above it.
    """
    cutoff = budget / F.col("n")
    min_draw = -F.expm1(F.log1p(-hash_uniform(seed, "seq")) / trials)
    min_draw_trial = F.floor(hash_uniform(seed, "seq", F.lit(-1)) * trials)
    conditional_draw = F.col("lowest") + (1 - F.col("lowest")) * hash_uniform(
        seed, "seq", "trial"
    )
    return (
        df.withColumn("lowest", min_draw)
        .filter(F.col("lowest") < cutoff)
        .withColumn("trial", F.explode(F.sequence(F.lit(0), F.lit(trials - 1))))
        .withColumn(
            "draw",
            F.when(F.col("trial") == min_draw_trial, F.col("lowest")).otherwise(
                conditional_draw
            ),
        )
        .filter(F.col("draw") < cutoff)
        .drop("lowest")
    )


def _union_by_method(tables: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    tagged = (
        table.select(*columns, F.lit(method).alias("method"))
        for method, table in zip(METHODS, tables)
    )
    return reduce(DataFrame.unionByName, tagged)

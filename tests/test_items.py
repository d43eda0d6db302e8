import math
from collections import Counter
from statistics import mean, variance

import pytest
from pyspark.sql import functions as F

from outskirts.functions.draws import portable_hash_uniform, hash_uniform
from outskirts.operators import comparison, frequent, grid, outliers, sampling
from outskirts.parameters import FrequencyTarget
from outskirts.plans import joins
from tests import brute_force
from tests.support import (
    ITEM_SCHEMA,
    create_dataframe,
    collect_sorted_rows,
    generate_skewed_items,
    generate_mixed_density_points,
)

SHORT_STREAM = list(
    enumerate([1, 2, 1, 3, 1, 2, 4, 1, 2, 5, 1, 3, 2, 1, 6, 2, 1, 3, 7, 1, 9, 9])
)
TARGET = FrequencyTarget(phi=0.07, epsilon=0.06, delta=0.1)


@pytest.fixture(params=["few groups", "many groups"])
def limits(request, monkeypatch):
    """Run a test with the default limits, then as if the per-group tables were too large to broadcast."""
    if request.param == "many groups":
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)


def test_worked_example(spark):
    target = FrequencyTarget(0.25, 0.2, 0.5)
    draw = portable_hash_uniform(42, "seq")
    items_df = frequent.first_n(
        create_dataframe(spark, SHORT_STREAM, "seq bigint, item bigint"), 20
    )
    counts_df = frequent.item_counts(items_df)
    assert items_df.filter("seq = 0").select(draw).first()[0] == 0.660528646754573
    assert dict(collect_sorted_rows(counts_df)) == {
        1: 8,
        2: 5,
        3: 3,
        4: 1,
        5: 1,
        6: 1,
        7: 1,
    }
    assert collect_sorted_rows(frequent.frequent_items(items_df, 0.25)) == [
        (1, 8, 20),
        (2, 5, 20),
    ]

    sample_df = sampling.reservoir_sample(items_df, target.reservoir_size, draw=draw)
    sticky_df = sampling.sticky_counts(items_df, 20, target, draw=draw)
    assert collect_sorted_rows(sample_df, "slot", "seq") == [
        (1, 5),
        (2, 6),
        (3, 8),
        (4, 19),
    ]
    assert dict(collect_sorted_rows(sticky_df, "item", "sticky_count")) == {
        1: 7,
        2: 5,
        3: 3,
        4: 1,
        5: 1,
    }
    assert collect_sorted_rows(
        comparison.compare_methods(counts_df, sample_df, sticky_df, 20, target)
    ) == [
        ("exact", 20, 7, [1, 2], []),
        ("reservoir", 20, 4, [1, 2], [4]),
        ("sticky", 20, 5, [1, 2], [3, 4, 5]),
    ]


def test_seven_of_a_hundred_is_not_frequent_at_seven_percent(spark):
    items_df = create_dataframe(
        spark,
        enumerate([-1] * 7 + [-2] * 8 + list(range(85))),
        "seq bigint, item bigint",
    )
    assert collect_sorted_rows(frequent.frequent_items(items_df, 0.07)) == [
        (-2, 8, 100)
    ]


def test_frequent_items_are_exact_despite_hash_collisions(spark, limits, monkeypatch):
    monkeypatch.setattr(frequent, "_MAX_SLOTS", 3)
    rows = generate_skewed_items(1)
    lengths = Counter(row[1] for row in rows)
    counts = Counter(row[1:] for row in rows)
    assert collect_sorted_rows(
        frequent.frequent_items(
            create_dataframe(spark, rows, ITEM_SCHEMA), 0.1, ["port"]
        )
    ) == sorted(
        (port, item, count, lengths[port])
        for (port, item), count in counts.items()
        if count >= 0.1 * lengths[port]
    )


def test_histogram_size_estimate_is_within_tolerance(spark):
    items_df = spark.range(600_000).selectExpr(
        "id % 2 AS port", f"{2**53} + IF(id % 2 = 0, id DIV 4, id % 3) AS item"
    )
    assert collect_sorted_rows(
        frequent.histogram_size_estimate(items_df, ["port"])
    ) == [
        (0, 300_000, pytest.approx(150_000, rel=0.02)),
        (1, 300_000, 3),
    ]


@pytest.mark.parametrize("size", [1, 15, 400])
def test_reservoir_sample_selects_lowest_draws_regardless_of_partitioning(
    spark, limits, size
):
    items_df = create_dataframe(spark, generate_skewed_items(2), ITEM_SCHEMA)
    rows_with_draws = collect_sorted_rows(
        items_df.select(hash_uniform(7, "seq").alias("draw"), "seq", "port")
    )
    assert collect_sorted_rows(
        sampling.reservoir_sample(items_df.repartition(3), size, ["port"], seed=7),
        "port",
        "slot",
        "seq",
    ) == [
        (port, slot, seq)
        for port in (1, 2)
        for slot, seq in enumerate(
            sorted(
                [seq for _, seq, row_port in rows_with_draws if row_port == port][:size]
            ),
            1,
        )
    ]


def test_reservoir_sample_terminates_with_null_group_key(spark):
    items_df = create_dataframe(
        spark, [(seq, None if seq % 2 else 1, 0) for seq in range(200)], ITEM_SCHEMA
    )
    assert collect_sorted_rows(
        sampling.reservoir_sample(items_df, 3, ["port"]).groupBy("port").count()
    ) == [(1, 3), (None, 3)]


def test_frequent_items_and_sticky_counts_include_null_group(spark, limits):
    items_df = create_dataframe(
        spark,
        [(seq, None if seq % 2 else 1, seq % 2) for seq in range(20)],
        ITEM_SCHEMA,
    )
    assert collect_sorted_rows(frequent.frequent_items(items_df, 0.5, ["port"])) == [
        (1, 0, 10, 10),
        (None, 1, 10, 10),
    ]
    sticky_df = sampling.sticky_counts(
        items_df, frequent.stream_lengths(items_df, ["port"]), TARGET, ["port"]
    )
    assert collect_sorted_rows(sticky_df) == [(1, 0, 0, 10), (None, 1, 1, 10)]


def test_reservoir_merge_input_stays_near_sample_size_with_many_partitions(
    spark, monkeypatch
):
    merge_inputs = []
    original_merge = sampling.merge_samples
    monkeypatch.setattr(
        sampling,
        "merge_samples",
        lambda df, *args: merge_inputs.append(df) or original_merge(df, *args),
    )
    items_df = spark.range(200_000, numPartitions=100).toDF("seq")
    expected_df = items_df.orderBy(hash_uniform(7, "seq")).limit(2000)
    assert collect_sorted_rows(
        sampling.reservoir_sample(items_df, 2000, seed=7), "seq"
    ) == collect_sorted_rows(expected_df)
    assert merge_inputs[0].count() < 1.25 * 2000


def test_sticky_counts_by_trial_count_occurrences_since_admission(spark, limits):
    rows = [row for row in generate_skewed_items(5) if row[2] in (0, -5)]
    admissions = [
        (item, trial, seq)
        for trial, (seq, _, item) in enumerate(rows[3::5] + rows[3:4] + rows[-1:])
    ]
    admissions_df = create_dataframe(
        spark, admissions, "item bigint, trial int, admitted_seq bigint"
    )
    assert collect_sorted_rows(
        comparison.sticky_counts_by_trial(
            create_dataframe(spark, rows, ITEM_SCHEMA), admissions_df, ["item"], 64
        )
    ) == sorted(
        (
            item,
            trial,
            admitted_seq,
            sum(row_item == item and seq >= admitted_seq for seq, _, row_item in rows),
        )
        for item, trial, admitted_seq in admissions
    )


def test_reservoir_sample_is_uniform_over_positions(spark, monkeypatch):
    """With no safety margin, about half the streams have too few draws below the cutoff; this must not bias the sample."""
    monkeypatch.setattr(sampling, "CUTOFF_SIGMAS", 0)
    streams_df = spark.range(2000 * 20).selectExpr(
        "id AS seq", "id DIV 20 AS stream", "id % 20 AS position"
    )
    hits = dict(
        collect_sorted_rows(
            sampling.reservoir_sample(streams_df, 5, ["stream"])
            .groupBy("position")
            .count()
        )
    )
    assert sum(hits.values()) == 2000 * 5
    assert all(
        abs(hits[position] - 500) < 4 * math.sqrt(2000 * 0.25 * 0.75)
        for position in range(20)
    )


def test_sticky_counts_match_sequential_algorithm(spark, limits):
    items_df = create_dataframe(spark, generate_skewed_items(3), ITEM_SCHEMA)
    rows_with_draws = collect_sorted_rows(
        items_df.withColumn("draw", hash_uniform(5, "seq"))
    )
    lengths = Counter(row[1] for row in rows_with_draws)
    admitted_seqs, counts = {}, Counter()
    for seq, port, item, draw in rows_with_draws:
        if draw < TARGET.sticky_budget / lengths[port]:
            admitted_seqs.setdefault((port, item), seq)
        counts[port, item] += (port, item) in admitted_seqs
    sticky_df = sampling.sticky_counts(
        items_df.repartition(3),
        frequent.stream_lengths(items_df, ["port"]),
        TARGET,
        ["port"],
        5,
    )
    assert collect_sorted_rows(sticky_df) == sorted(
        (*key, seq, counts[key]) for key, seq in admitted_seqs.items()
    )


def test_sticky_counts_are_exact_when_sampling_rate_is_one(spark):
    items_df = create_dataframe(spark, SHORT_STREAM, "seq bigint, item bigint")
    sticky_df = sampling.sticky_counts(items_df, 22, TARGET)
    assert collect_sorted_rows(
        sticky_df, "item", "sticky_count"
    ) == collect_sorted_rows(frequent.item_counts(items_df))


def test_sticky_sampling_meets_error_bounds_over_many_streams(spark):
    """Item 0 is just above the frequency threshold, and item 1 is just too rare to be reported."""
    item_expr = "CASE WHEN id % 1000 % 14 = 0 THEN 0 WHEN id % 1000 % 112 = 1 THEN 1 ELSE id + 2 END AS item"
    streams_df = spark.range(400 * 1000).selectExpr(
        "id AS seq", "id DIV 1000 AS stream", item_expr
    )
    sticky_df = sampling.sticky_counts(streams_df, 1000, TARGET, ["stream"])
    reported_counts = dict(
        collect_sorted_rows(
            sampling.sticky_frequent_items(sticky_df, 1000, TARGET, ["stream"])
            .groupBy("item")
            .count()
        )
    )
    assert set(reported_counts) == {0}
    assert reported_counts[0] >= 400 * (1 - TARGET.delta)


def test_hit_rates_match_expected_probabilities(spark, monkeypatch):
    """A loose target makes sticky sampling miss often, and disabling oversampling forces a wider range of draws."""
    monkeypatch.setattr(comparison, "FIRST_OVERSAMPLING", 0)
    target = FrequencyTarget(0.5, 0.25, 0.99)
    n_ports = 60
    n_trials = 100
    n = 200
    items_df = spark.range(n_ports * n).selectExpr(
        "id AS seq", f"id DIV {n} AS port", "IF(id % 2 = 0, -1, id) AS item"
    )
    hit_rates = comparison.sampler_hit_rates(
        items_df, target, n_trials, ["port"]
    ).collect()
    assert [(row.item, row.item_count) for row in hit_rates] == [(-1, 100)] * n_ports
    probabilities = {
        "reservoir_hits": 1 - 100 / 200 * 99 / 199,
        "sticky_hits": 1 - (1 - target.sticky_budget / n) ** 51,
    }
    for column, probability in probabilities.items():
        hits = [row[column] for row in hit_rates]
        expected_variance = n_trials * probability * (1 - probability)
        assert mean(hits) == pytest.approx(
            n_trials * probability, abs=4 * math.sqrt(expected_variance / n_ports)
        )
        assert expected_variance / 2 < variance(hits) < expected_variance * 2


def test_cell_capped_sample_preserves_outliers_and_cell_status(spark):
    rows = generate_mixed_density_points(4)
    sample_df = sampling.cell_capped_sample(create_dataframe(spark, rows), 1.0, 4)
    cells = brute_force.classified_cells(rows, 1.0, 4)
    cell_stats_df = sample_df.groupBy(*grid.CELL_COLUMNS, "size").agg(
        F.count("*").alias("drawn"), F.max("slot").alias("last")
    )
    assert collect_sorted_rows(cell_stats_df) == [
        (i, j, size, min(size, 5), min(size, 5)) for i, j, size, *_ in cells
    ]
    sampled_points_df = sample_df.select("point_id", "x", "y")
    reclassified = collect_sorted_rows(
        grid.classify_cells(grid.cell_counts(sampled_points_df, 1.0), 4),
        *grid.CELL_COLUMNS,
        "status",
    )
    assert reclassified == [(i, j, status) for i, j, *_, status in cells]
    sample_outliers = dict(
        collect_sorted_rows(
            outliers.exact_outliers(sampled_points_df, 1.0, 4), "point_id", "neighbors"
        )
    )
    assert sample_outliers.keys() >= brute_force.outliers(rows, 1.0, 4).keys()


@pytest.mark.parametrize(
    "shares", [(0, 0.1, 0.1), (0.5, 1, 0.1), (0.5, 0.1, math.nan), ("0.5", 0.1, 0.1)]
)
def test_frequency_target_rejects_values_outside_open_unit_interval(shares):
    with pytest.raises(ValueError):
        FrequencyTarget(*shares)


def test_frequency_target_warns_when_epsilon_exceeds_phi():
    with pytest.warns(UserWarning, match="epsilon"):
        FrequencyTarget(0.05, 0.08, 0.1)

"""Test that the built-in approximate and sampling queries meet their guarantees on the stored tables."""

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from outskirts.queries import centers, grid, items, outliers, sql_parts, upkeep
from outskirts.queries.settings import DISTANCE, FINE_TARGET, MAX_NEIGHBORS, TARGET
from tests import brute_force
from tests.support import collect_sorted_rows, run_sql, write_tables


@pytest.fixture(scope="module")
def points(tables):
    return run_sql(tables, f"SELECT point_id, x, y FROM {sql_parts.POINTS}")[1]


@pytest.fixture(scope="module")
def streams_by(tables):
    """Return a function that groups item rows by SQL expressions into ``(seq, item)`` lists in arrival order."""

    def group_by(*keys, source=sql_parts.ITEMS):
        groups = defaultdict(list)
        for seq, item, *key in run_sql(
            tables, f"SELECT {', '.join(['seq', 'item', *keys])} FROM {source}"
        )[1]:
            if None not in key:
                groups[tuple(key)].append((seq, item))
        return groups

    return group_by


def count_items(stream):
    return Counter(item for _, item in stream)


def find_frequent_items(stream, min_support):
    return {
        item
        for item, count in count_items(stream).items()
        if count >= min_support * len(stream)
    }


def assert_uniform_sample(sample, stream):
    """Assert that the ``(slot, seq, item)`` rows in ``sample`` are a roughly uniform sample of ``stream``."""
    sampled_rows = [row[1:] for row in sample]
    assert [row[0] for row in sample] == list(range(1, min(1000, len(stream)) + 1))
    assert sampled_rows == sorted(set(sampled_rows) & set(stream))
    assert all(
        abs(n / len(sampled_rows) - bisect_right(stream, row) / len(stream)) < 0.06
        for n, row in enumerate(sampled_rows)
    )


def assert_sticky_table(table, stream):
    """Assert that the ``(item, admitted_seq, sticky_count)`` rows in ``table`` are a sticky sample of ``stream``."""
    sampling_rate = min(1, FINE_TARGET.sticky_budget / len(stream))
    expected_size = sum(
        1 - (1 - sampling_rate) ** count for count in count_items(stream).values()
    )
    assert len(table) == pytest.approx(expected_size, abs=4 * math.sqrt(expected_size))
    for item, admitted_seq, count in table:
        assert (admitted_seq, item) in stream
        assert count == sum(
            other == item and seq >= admitted_seq for seq, other in stream
        )


def test_approx_neighbor_counts(spark, tables, points):
    lower_bounds, upper_bounds = (
        brute_force.neighbor_counts(points, factor * DISTANCE) for factor in (0.8, 1.2)
    )
    approx_counts = dict(
        collect_sorted_rows(outliers.approx_neighbor_counts(spark, tables))
    )
    assert approx_counts.keys() == lower_bounds.keys()
    assert all(
        lower_bounds[point_id] <= count <= upper_bounds[point_id]
        for point_id, count in approx_counts.items()
    )


def test_fitted_outlier_distance(spark, tables, points):
    distance, n_points, n_outliers = outliers.fitted_outlier_distance(
        spark, tables
    ).first()
    assert (n_points, n_outliers) == (
        len(points),
        len(brute_force.outliers(points, distance, MAX_NEIGHBORS)),
    )
    assert (
        n_outliers
        <= 0.02 * n_points
        < len(brute_force.outliers(points, distance / 1.011, MAX_NEIGHBORS))
    )


def test_sampled_outlier_share(spark, tables, points):
    expected_share = len(brute_force.outliers(points, DISTANCE, MAX_NEIGHBORS)) / len(
        points
    )
    assert collect_sorted_rows(outliers.sampled_outlier_share(spark, tables)) == [
        (len(points), len(points), expected_share)
    ]


def test_sampled_outlier_share_when_input_exceeds_sample_size(spark, tmp_path):
    dense_points = [(n, None, float(n // 20), 0.0, None) for n in range(21_000)]
    isolated_points = [(-n, None, float(n), 9.0, None) for n in range(1, 9001)]
    estimate_df = outliers.sampled_outlier_share(
        spark, write_tables(tmp_path, points=dense_points + isolated_points)
    )
    assert collect_sorted_rows(estimate_df) == [
        (30_000, 10_000, pytest.approx(0.3, abs=0.015))
    ]


def test_cell_capped_sample(spark, tables, points):
    cells = {point[0]: brute_force.cell_index(point, DISTANCE) for point in points}
    sizes = Counter(cells.values())
    sample = collect_sorted_rows(grid.cell_capped_sample(spark, tables))
    assert all(
        cells[point_id] == (i, j) and size == sizes[i, j]
        for i, j, _, point_id, size in sample
    )
    assert Counter(row[:2] for row in sample) == {
        cell: min(size, MAX_NEIGHBORS + 1) for cell, size in sizes.items()
    }


def test_radius_cover(spark, tables, points):
    assignments = collect_sorted_rows(centers.radius_cover(spark, tables))
    center_points = [
        point
        for point, row in zip(points, assignments, strict=True)
        if row[0] == row[1]
    ]
    assert all(
        brute_force.dist2(a, b) > 0.1 * 0.1 for a, b in combinations(center_points, 2)
    )
    assert [row[1] for row in assignments] == [
        brute_force.nearest(point, center_points)[1] for point in points
    ]
    assert brute_force.radius(points, center_points) <= 0.1


def test_k_center_with_discards_has_smaller_radius_than_farthest_first_baseline(
    spark, tables, points
):
    assignments = centers.k_center_with_discards(spark, tables).collect()
    inlier_distances = [row.distance for row in assignments if not row.is_discarded]
    n_discards = math.ceil(len(points) / 200)
    assert (len(assignments), len(inlier_distances)) == (
        len(points),
        len(points) - n_discards,
    )
    assert len({row.center_id for row in assignments}) <= 50
    assert max(inlier_distances) < brute_force.radius(
        points, brute_force.farthest_first(points, 50), discards=n_discards
    )


def test_distinct_item_estimate(spark, tables, streams_by):
    assert collect_sorted_rows(items.distinct_item_estimate(spark, tables)) == [
        (port, len(stream), pytest.approx(len(count_items(stream)), rel=0.02))
        for (port,), stream in sorted(streams_by("port").items())
    ]


def test_reservoir_sample(spark, tables, streams_by):
    sample = collect_sorted_rows(items.reservoir_sample(spark, tables))
    for (port,), stream in streams_by("port").items():
        assert_uniform_sample([row[1:] for row in sample if row[0] == port], stream)


def test_reservoir_merge(spark, tables, streams_by):
    assert_uniform_sample(
        collect_sorted_rows(
            upkeep.reservoir_merge(spark, tables), "slot", "seq", "item"
        ),
        streams_by()[()],
    )


def test_sticky_counts(spark, tables, streams_by):
    table = collect_sorted_rows(items.sticky_counts(spark, tables))
    for (port,), stream in streams_by("port").items():
        assert_sticky_table([row[1:] for row in table if row[0] == port], stream)


def test_reservoir_frequent_items(spark, tables, streams_by):
    estimates = collect_sorted_rows(items.reservoir_frequent_items(spark, tables))
    for group_key, stream in streams_by("port", "sent_at::DATE").items():
        group_rows = [row[2:] for row in estimates if row[:2] == group_key]
        assert sum(n_sampled for _, n_sampled, _ in group_rows) == min(15, len(stream))
        assert all(
            is_frequent == (item in find_frequent_items(stream, TARGET.phi))
            for item, _, is_frequent in group_rows
        )


def test_sticky_frequent_items(spark, tables, streams_by):
    estimates = collect_sorted_rows(items.sticky_frequent_items(spark, tables))
    for group_key, stream in streams_by("port", "sent_at::DATE").items():
        group_rows, exact_counts = [
            row[2:] for row in estimates if row[:2] == group_key
        ], count_items(stream)
        assert all(
            TARGET.sticky_share * len(stream) <= count <= exact_counts[item]
            for item, count, _ in group_rows
        )
        assert {
            item for item, _, is_frequent in group_rows if is_frequent
        } == find_frequent_items(stream, TARGET.phi)


def test_sampler_hit_rates(spark, tables, streams_by):
    rates = collect_sorted_rows(items.sampler_hit_rates(spark, tables))
    for (port,), stream in streams_by("port").items():
        port_rows, n = [row[1:] for row in rates if row[0] == port], len(stream)
        assert {row[0] for row in port_rows} == find_frequent_items(stream, TARGET.phi)
        for _, count, reservoir_hits, sticky_hits in port_rows:
            assert reservoir_hits == pytest.approx(
                100 * (1 - math.comb(n - count, 15) / math.comb(n, 15)), abs=20
            )
            assert sticky_hits >= 90

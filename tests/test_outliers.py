import math
import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from outskirts.operators import (
    assessment,
    components,
    density,
    grouping,
    isolation,
    location_tree,
    neighbors,
    outliers,
    peeling,
    pyramid,
)
from outskirts.plans import joins
from tests import brute_force
from tests.support import (
    POINT_SCHEMA,
    TEN_POINTS,
    create_dataframe,
    measure_max_sort_rows,
    get_executed_plan,
    collect_sorted_rows,
    generate_mixed_density_points,
)


@pytest.fixture(params=["ordinary", "crowded"])
def limits(request, monkeypatch):
    """Run a test with the default limits, then with limits so low that a few hundred points trigger the large-data paths."""
    if request.param == "crowded":
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
        monkeypatch.setattr(neighbors, "MAX_BUCKET_LOCATIONS", 6)
        monkeypatch.setattr(pyramid, "MAX_LEAF_LOCATIONS", 4)
        monkeypatch.setattr(location_tree, "LEAF_LOCATIONS", 12)
        monkeypatch.setattr(components, "LINKS_PER_TASK", 5)
        monkeypatch.setattr(isolation, "PILOT_SIZE", 150)
        monkeypatch.setattr(peeling, "WAVES_PER_PASS", 3)


def test_worked_example(spark):
    points_df = create_dataframe(spark, TEN_POINTS)
    top_df = outliers.top_outliers(outliers.exact_outliers(points_df, 1.0, 2), 9)
    assert collect_sorted_rows(top_df, "rank", "point_id", "neighbors") == [
        (1, 9, 1),
        (2, 5, 1),
        (3, 6, 2),
        (4, 8, 2),
    ]
    assert neighbors.pairs_within(points_df, 1.0).count() == 12
    assert collect_sorted_rows(assessment.outlier_summary(points_df, 1.0, 2)) == [
        (10, 4, 3, 3)
    ]


@pytest.mark.parametrize("copies, n_outliers", [(10, 10), (11, 0)])
def test_coincident_points_count_separately(spark, copies, n_outliers):
    points_df = create_dataframe(
        spark, [(point_id, 1.5, -1.5) for point_id in range(copies)]
    )
    assert outliers.exact_outliers(points_df, 0.02, 10).count() == n_outliers


@pytest.mark.parametrize("max_neighbors", [0, 6, 210, 10**9])
def test_outliers_match_brute_force(spark, limits, max_neighbors):
    points = generate_mixed_density_points(1)
    outliers_df = outliers.exact_outliers(
        create_dataframe(spark, points), 1.0, max_neighbors
    )
    assert dict(
        collect_sorted_rows(outliers_df, "point_id", "neighbors")
    ) == brute_force.outliers(points, 1.0, max_neighbors)


@given(
    grid_coords=st.lists(
        st.tuples(st.integers(-6, 6), st.integers(-6, 6)), min_size=20, max_size=60
    ),
    step=st.sampled_from([1e-6, 0.004, 0.1, 1 / 3]),
    origin=st.sampled_from([0.0, -47.5, 999_999_000.0]),
    max_neighbors=st.integers(1, 25),
)
def test_boundary_pairs_follow_double_precision_comparison(
    spark, grid_coords, step, origin, max_neighbors
):
    points = [
        (point_id, origin + i * step, j * step)
        for point_id, (i, j) in enumerate(grid_coords)
    ]
    outliers_df = outliers.exact_outliers(
        create_dataframe(spark, points), 5 * step, max_neighbors
    )
    assert dict(
        collect_sorted_rows(outliers_df, "point_id", "neighbors")
    ) == brute_force.outliers(points, 5 * step, max_neighbors)


@pytest.mark.parametrize("max_neighbors", [4, 1000])
def test_outliers_are_computed_per_group_and_preserve_extra_columns(
    spark, limits, max_neighbors
):
    points = [
        (*point, point[0] % 3 or None, f"unit {point[0]}")
        for point in generate_mixed_density_points(2)
    ]
    points_df = create_dataframe(
        spark, points, f"{POINT_SCHEMA}, fleet int, name string"
    )
    outliers_df = outliers.exact_outliers(points_df, 1.0, max_neighbors, ["fleet"])
    expected = {}
    for fleet in (None, 1, 2):
        expected |= brute_force.outliers(
            [point for point in points if point[3] == fleet], 1.0, max_neighbors
        )
    assert collect_sorted_rows(outliers_df) == sorted(
        (*point, expected[point[0]]) for point in points if point[0] in expected
    )


def test_grid_estimate_bounds_exact_count_for_null_group(spark):
    points_df = create_dataframe(
        spark,
        [(10 * n + i, x, y, n or None) for n in (0, 1) for i, x, y in TEN_POINTS],
        f"{POINT_SCHEMA}, g int",
    )
    assert collect_sorted_rows(
        assessment.outlier_summary(points_df, 1.0, 2, by=["g"])
    ) == [(1, 10, 4, 3, 3), (None, 10, 4, 3, 3)]


def test_block_counts_prune_candidates_that_pass_cell_filter(spark):
    lattice_df = create_dataframe(
        spark, [(n, 10 + n % 30 / 4, 10 + n // 30 / 4) for n in range(900)]
    )
    assert outliers.filter_sparse_cell_points(lattice_df, 1.0, 10).count() == 900
    assert outliers.outlier_candidates(lattice_df, 1.0, 10).count() <= 4 * 30


def test_candidates_and_threshold_summary_sort_few_rows_per_point(spark):
    sparse_df = create_dataframe(spark, [(n, 2.5 * n, 3.9 * n) for n in range(1600)])
    assert (
        1600
        <= measure_max_sort_rows(outliers.outlier_candidates(sparse_df, 1.0, 1))
        <= 1.2 * 1600
    )
    coincident_df = create_dataframe(
        spark, [(n, 2.5 * (n // 2), 3.9 * (n // 2)) for n in range(1601)]
    )
    summary_df = assessment.summary_by_threshold(coincident_df, 1.0, [0, 1])
    assert measure_max_sort_rows(summary_df) <= 1.2 * 1600
    assert collect_sorted_rows(summary_df) == [(0, 0, 0, 0), (1, 1, 1, 0)]


def test_exact_outliers_use_only_equi_joins_and_no_python_udfs(spark):
    plan = get_executed_plan(
        outliers.exact_outliers(create_dataframe(spark, TEN_POINTS), 1.0, 2)
    )
    assert not any(
        node in plan for node in ("NestedLoop", "Cartesian", "Python", "Arrow")
    )


def test_neighbor_counts_match_brute_force(spark, limits):
    points = generate_mixed_density_points(3)
    counts_df = neighbors.neighbor_counts(create_dataframe(spark, points), 1.0)
    assert dict(
        collect_sorted_rows(counts_df, "point_id", "neighbors")
    ) == brute_force.neighbor_counts(points, 1.0)


def generate_wide_cluster_points(seed):
    """Generate a cluster of distinct locations several radii wide, a lattice with pairs exactly 1 apart, a line, and mixed-density points."""
    rng = random.Random(seed)
    coords = [(rng.uniform(-1, 2), rng.uniform(-1, 2)) for _ in range(500)]
    coords += [(40 + i / 8, j / 8) for i in range(14) for j in range(14)] + [
        (-70.0, n / 50) for n in range(150)
    ]
    return [
        (point_id, x, y) for point_id, (x, y) in enumerate(coords)
    ] + generate_mixed_density_points(seed, 200)


def test_per_group_neighbor_counts_in_wide_clusters(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "MAX_BUCKET_LOCATIONS", 30)
    monkeypatch.setattr(location_tree, "LEAF_LOCATIONS", 5)
    points = [
        (*point, point[0] % 2 or None) for point in generate_wide_cluster_points(3)
    ]
    counts_df = neighbors.neighbor_counts(
        create_dataframe(spark, points, f"{POINT_SCHEMA}, g int"), 1.0, ["g"]
    )
    odd_counts, even_counts = (
        brute_force.neighbor_counts([p for p in points if p[3] == g], 1.0)
        for g in (1, None)
    )
    assert (
        dict(collect_sorted_rows(counts_df, "point_id", "neighbors"))
        == odd_counts | even_counts
    )


def test_pair_distance_histogram_matches_brute_force(spark, limits):
    points = generate_wide_cluster_points(4)
    distances = [0.01, 0.125, 0.5, 1.0]
    squared_distances = [brute_force.dist2(a, b) for a, b in combinations(points, 2)]
    cumulative_counts = [
        sum(dist2 <= d * d for dist2 in squared_distances) for d in distances
    ]
    assert collect_sorted_rows(
        neighbors.pair_distance_histogram(create_dataframe(spark, points), distances)
    ) == [
        (level, d, n - [0, *cumulative_counts][level], n)
        for level, (d, n) in enumerate(zip(distances, cumulative_counts))
    ]


def test_empty_input_has_no_pairs_or_clusters(spark):
    assert collect_sorted_rows(
        neighbors.pair_distance_histogram(create_dataframe(spark, []), [1.0])
    ) == [(0, 1.0, 0, 0)]
    assert (
        collect_sorted_rows(
            density.density_clusters(create_dataframe(spark, []), 1.0, 2)
        )
        == []
    )
    assert collect_sorted_rows(
        density.density_clusters(create_dataframe(spark, TEN_POINTS[:1]), 1.0, 2)
    ) == [(0, "noise", None, None)]


def test_density_clusters_match_brute_force(spark, limits):
    """Cover two dense regions connected at exactly the radius, a third just beyond it, and a border point between two clusters."""
    dense_coords = [
        (x + i / 256, j / 16)
        for x in (100.0, 101 + 3 / 256, 102.03)
        for i in range(4)
        for j in range(8)
    ]
    border_tie_coords = [
        (200.0, 0.0),
        *((200 + side * (1 + n / 64), 0.0) for side in (1, -1) for n in range(8)),
    ]
    points = [
        (point_id, x, y)
        for point_id, (x, y) in enumerate(dense_coords + border_tie_coords)
    ] + generate_mixed_density_points(14, 400)

    expected_outliers = brute_force.outliers(points, 1.0, 6)
    core_points = [point for point in points if point[0] not in expected_outliers]
    core_labels = {
        point_id: cluster
        for point_id, cluster, _ in brute_force.connected_components(core_points, 1.0)
    }
    nearest_core = {
        point[0]: brute_force.nearest(point, core_points) for point in points
    }
    labels = {
        point_id: core_labels[core_id]
        for point_id, (dist2, core_id) in nearest_core.items()
        if dist2 <= 1
    }
    roles = (
        dict.fromkeys(nearest_core, "noise")
        | dict.fromkeys(labels, "border")
        | dict.fromkeys(core_labels, "core")
    )
    cluster_sizes = Counter(labels.values())
    assert (cluster_sizes[0], cluster_sizes[64], roles[96]) == (64, 32, "border")
    assert collect_sorted_rows(
        density.density_clusters(create_dataframe(spark, points), 1.0, 6)
    ) == sorted(
        (point_id, role, labels.get(point_id), cluster_sizes.get(labels.get(point_id)))
        for point_id, role in roles.items()
    )


@pytest.mark.parametrize("tolerance", [0.2, 0.02])
def test_approx_neighbor_counts_are_within_tolerance(spark, tolerance):
    points = generate_mixed_density_points(4)
    lower_bounds, upper_bounds = (
        brute_force.neighbor_counts(points, 1 + sign * tolerance) for sign in (-1, 1)
    )
    counts_df = neighbors.approx_neighbor_counts(
        create_dataframe(spark, points), 1.0, tolerance
    )
    counts = dict(collect_sorted_rows(counts_df, "point_id", "neighbors"))
    assert all(
        lower_bounds[point_id] <= counts[point_id] <= upper_bounds[point_id]
        for point_id in lower_bounds
    )


def test_pairs_match_brute_force(spark, limits):
    points = sorted(generate_mixed_density_points(5, 300))
    close_pairs = [
        (a, b) for a, b in combinations(points, 2) if brute_force.dist2(a, b) <= 1
    ]
    assert collect_sorted_rows(
        neighbors.pairs_within(create_dataframe(spark, points), 1.0)
    ) == [(a[0], b[0], brute_force.dist2(a, b)) for a, b in close_pairs]

    min_id_by_location = {point[1:]: point[0] for point in reversed(points)}
    location_pairs = [
        (
            *sorted((min_id_by_location[a[1:]], min_id_by_location[b[1:]])),
            brute_force.dist2(a, b),
        )
        for a, b in close_pairs
    ]
    expected = sorted(
        (*pair, location_pairs.count(pair)) for pair in set(location_pairs)
    )
    assert (
        collect_sorted_rows(
            neighbors.close_location_pairs(create_dataframe(spark, points), 1.0)
        )
        == expected
    )


def test_nearest_inliers_match_brute_force(spark, limits):
    points = generate_mixed_density_points(6)
    expected_outliers = brute_force.outliers(points, 1.0, 6)
    inliers = [point for point in points if point[0] not in expected_outliers]
    expected_nearest = {
        point[0]: brute_force.nearest(point, inliers)
        for point in points
        if point[0] in expected_outliers
    }
    assert collect_sorted_rows(
        outliers.nearest_inliers(create_dataframe(spark, points), 1.0, 6)
    ) == sorted(
        (point_id, inlier_id, math.sqrt(dist2))
        for point_id, (dist2, inlier_id) in expected_nearest.items()
    )


def test_nearest_inlier_is_null_without_inliers(spark):
    assert collect_sorted_rows(
        outliers.nearest_inliers(create_dataframe(spark, TEN_POINTS[:2]), 1.0, 5)
    ) == [(0, None, None), (1, None, None)]


def test_novel_outliers_ignore_stored_point_with_same_id(spark, limits):
    stored_points = generate_mixed_density_points(7, 300)
    updates = [
        (point_id, x + 0.5 * (n % 4), y)
        for n, (point_id, x, y) in enumerate(stored_points[::4])
    ]
    incoming_points = generate_mixed_density_points(8, 150) + updates
    neighbor_counts = {
        a: 1 + sum(p[0] != a[0] and brute_force.dist2(a, p) <= 1 for p in stored_points)
        for a in incoming_points
    }
    outliers_df = outliers.novel_outliers(
        create_dataframe(spark, incoming_points),
        create_dataframe(spark, stored_points),
        1.0,
        4,
    )
    assert collect_sorted_rows(outliers_df) == sorted(
        (*point, count) for point, count in neighbor_counts.items() if count <= 4
    )


@pytest.mark.parametrize("k", [25, 590])
def test_most_isolated_points_match_brute_force(spark, limits, k):
    points = generate_mixed_density_points(9)
    ranked = sorted(
        brute_force.squared_knn_distances(points, 6).items(),
        key=lambda entry: (-entry[1], entry[0]),
    )[:k]
    assert collect_sorted_rows(
        isolation.most_isolated(create_dataframe(spark, points), 6, k),
        "rank",
        "point_id",
        "reach",
    ) == [
        (rank, point_id, math.sqrt(knn_dist2))
        for rank, (point_id, knn_dist2) in enumerate(ranked, 1)
    ]


def test_inaccurate_pilot_estimate_does_not_change_result(spark, monkeypatch):
    monkeypatch.setattr(isolation, "_pilot_distance", lambda *_: 5.0)
    top_df = isolation.most_isolated(create_dataframe(spark, TEN_POINTS), 2, 3)
    assert collect_sorted_rows(top_df, "rank", "point_id") == [(1, 9), (2, 6), (3, 8)]


def test_fitted_distance_is_within_one_percent_of_minimum_feasible(spark, limits):
    points = generate_mixed_density_points(10)
    min_distance = math.sqrt(
        sorted(brute_force.squared_knn_distances(points, 6).values())[-61]
    )
    distance, n_points, n_outliers = isolation.fit_distance(
        create_dataframe(spark, points), 6, 0.1
    ).first()
    assert min_distance <= distance <= 1.01 * min_distance
    assert (n_points, n_outliers) == (
        600,
        len(brute_force.outliers(points, distance, 6)),
    )
    assert n_outliers <= 60


@pytest.mark.parametrize(
    "copies, expected", [(99, (0.0, 100, 1)), (2, (None, 3, None))]
)
def test_fitted_distance_of_degenerate_sets(spark, copies, expected):
    points = [(point_id, 1.0, 1.0) for point_id in range(copies)] + [(-1, 7.0, 7.0)]
    assert collect_sorted_rows(
        isolation.fit_distance(create_dataframe(spark, points), 3, 0.02)
    ) == [expected]


def test_peeling_matches_brute_force(spark, limits):
    chain = [(n, 70 + 0.99 * n, 95.0 + 0.05 * n) for n in range(41)]
    points = generate_mixed_density_points(11, 300) + chain
    expected = brute_force.peel_outliers(points, 1.0, 2)
    assert max(expected.values()) == 21
    assert (
        dict(
            collect_sorted_rows(
                peeling.peel_outliers(create_dataframe(spark, points), 1.0, 2)
            )
        )
        == expected
    )


def test_peeling_cascades_into_cluster(spark, limits):
    points = generate_mixed_density_points(12)
    assert dict(
        collect_sorted_rows(
            peeling.peel_outliers(create_dataframe(spark, points), 1.0, 6)
        )
    ) == brute_force.peel_outliers(points, 1.0, 6)


def test_group_outliers_connects_long_chains_across_tiles(spark, limits):
    ids = random.Random(1).sample(range(10_000), 700)
    chain = [(point_id, 0.9 * n - 300, 40 + 0.3 * n) for n, point_id in enumerate(ids)]
    ring = [(-n, 30 * math.cos(n / 35), 30 * math.sin(n / 35)) for n in range(1, 221)]
    points = [
        *chain,
        *ring,
        (20_000, 1151.9, 0.0),
        (20_001, 1152.1, 0.0),
        (20_002, -5e8, 0.0),
    ]
    assert collect_sorted_rows(
        grouping.group_outliers(create_dataframe(spark, points), 1.0)
    ) == brute_force.connected_components(points, 1.0)


def test_outlier_share_is_exact_for_full_sample_and_approximate_for_partial_sample(
    spark,
):
    points = generate_mixed_density_points(13)
    exact_share = len(brute_force.outliers(points, 1.0, 6)) / len(points)
    assert collect_sorted_rows(
        assessment.sampled_outlier_share(create_dataframe(spark, points), 1.0, 6, 1000)
    ) == [(600, 600, exact_share)]
    estimate = assessment.sampled_outlier_share(
        create_dataframe(spark, points), 1.0, 6, 200
    ).first()
    assert estimate.n_sampled == 200
    assert estimate.outlier_share == pytest.approx(
        exact_share, abs=4 * math.sqrt(exact_share * (1 - exact_share) / 200)
    )

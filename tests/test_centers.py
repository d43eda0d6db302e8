import math
import random
import subprocess
import sys
from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.errors import PySparkException

from outskirts.operators import (
    assignment,
    cover,
    discards,
    kcenter,
    kernels,
    traversal,
    vectors,
)
from outskirts.plans import joins
from tests import brute_force
from tests.support import (
    POINT_SCHEMA,
    TEN_POINTS,
    create_dataframe,
    get_executed_plan,
    collect_sorted_rows,
    generate_mixed_density_points,
)


@pytest.fixture(params=["ordinary", "sharded"])
def limits(request, monkeypatch):
    """Run a test with default limits, then with low limits that force the large-data code paths on small inputs."""
    if request.param == "sharded":
        monkeypatch.setattr(traversal, "ROWS_PER_SHARD", 40)
        monkeypatch.setattr(traversal, "SPARE_PICKS", 1)
        monkeypatch.setattr(assignment, "MAX_SHIPPED_CENTERS", 2)
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)


def add_ranks(points):
    return [(rank, *point) for rank, point in enumerate(points, 1)]


def generate_random_points(seed, size):
    rng = random.Random(seed)
    return [
        (point_id, rng.gauss(0, 5), rng.expovariate(0.2)) for point_id in range(size)
    ]


def test_worked_example(spark):
    points_df = create_dataframe(spark, TEN_POINTS)
    coreset = collect_sorted_rows(
        kcenter.bucket_coresets(points_df, 3, 2), "bucket", "center_rank", "point_id"
    )
    assert [point_id for _, _, point_id in coreset] == [0, 8, 6, 1, 7, 9]
    assert collect_sorted_rows(
        kcenter.k_center(points_df, 3, 2), "center_rank", "point_id"
    ) == [(1, 0), (2, 8), (3, 9)]
    assert collect_sorted_rows(kcenter.auto_radius_outliers(points_df, 2, 3, 2)) == [
        (10, 2.0, 1, 2)
    ]


def test_kernels_unpickle_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['outskirts'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(kernels.traverse),
        cwd=tmp_path,
        check=True,
    )


def test_traversal_equals_brute_force(spark, limits):
    points = generate_random_points(1, 600)
    centers = collect_sorted_rows(
        traversal.farthest_first(create_dataframe(spark, points).repartition(5), 12)
    )
    expected = brute_force.farthest_first(points, 12)
    gaps = [
        None,
        *(
            math.sqrt(brute_force.nearest(expected[n], expected[:n])[0])
            for n in range(1, 12)
        ),
    ]
    assert centers == [(*row, gap) for row, gap in zip(add_ranks(expected), gaps)]


def test_task_size_is_bounded_when_k_exceeds_shard_size(spark, monkeypatch):
    def traverse_with_size_check(rows, *args):
        assert len(rows) <= 1.5 * 80
        return kernels.traverse(rows, *args)

    monkeypatch.setattr(traversal, "ROWS_PER_SHARD", 80)
    monkeypatch.setattr(traversal, "SPARE_PICKS", 1)
    monkeypatch.setattr(traversal, "traverse", traverse_with_size_check)
    points = [(n, *generate_random_points(2, 85)[n % 85][1:]) for n in range(240)]
    centers_df = traversal.farthest_first(
        create_dataframe(spark, points), 999_999_999
    ).drop("gap")
    assert collect_sorted_rows(centers_df) == add_ranks(
        brute_force.farthest_first(points, 85)
    )


def test_traversal_breaks_ties_by_lowest_id_and_skips_duplicate_locations(
    spark, limits
):
    ids = random.Random(2).sample(range(-500, 500), 270)
    points = [
        (point_id, float(n % 3), float(n // 3 % 3)) for n, point_id in enumerate(ids)
    ]
    centers = collect_sorted_rows(
        traversal.farthest_first(create_dataframe(spark, points), 11).drop("gap")
    )
    assert len(centers) == 9
    assert centers == add_ranks(brute_force.farthest_first(points, 11))


def test_traversal_handles_skewed_groups(spark, limits):
    points = [
        (*point, "hub" if n % 3 else "port" if n % 2 else f"village {n % 9}")
        for n, point in enumerate(generate_mixed_density_points(3))
    ]
    centers_df = traversal.farthest_first(
        create_dataframe(spark, points, f"{POINT_SCHEMA}, place string"), 6, ["place"]
    )
    assert collect_sorted_rows(centers_df.drop("gap")) == [
        (place, *row)
        for place in sorted({point[3] for point in points})
        for row in add_ranks(
            brute_force.farthest_first(
                [point[:3] for point in points if point[3] == place], 6
            )
        )
    ]


def test_traversal_supports_vector_column(spark, limits):
    rng = random.Random(4)
    rows = [[float(rng.randint(-9, 9)) for _ in range(5)] for _ in range(150)]
    expected = [0]
    while len(expected) < 7:
        expected.append(
            max(
                range(150),
                key=lambda n: min(math.dist(rows[n], rows[e]) for e in expected),
            )
        )
    centers_df = traversal.farthest_first(
        create_dataframe(spark, enumerate(rows), "point_id bigint, v array<float>"),
        7,
        vector="v",
    )
    assert collect_sorted_rows(centers_df, "center_rank", "point_id") == list(
        enumerate(expected, 1)
    )


@pytest.mark.parametrize(
    "vector", [[1.0, math.nan], [1.0, None], [1.0, 2.0, 3.0, 4.0], None]
)
def test_rejects_invalid_vectors(spark, vector):
    vectors_df = create_dataframe(
        spark, [(0, [0.0, 0.0]), (1, vector)], "point_id bigint, v array<double>"
    )
    with pytest.raises(PySparkException, match="ValueError"):
        traversal.farthest_first(vectors_df, 2, vector="v").collect()


@pytest.mark.parametrize("buckets", [1, 4, 5000])
def test_centers_from_coresets_equal_brute_force(spark, limits, buckets):
    points = generate_mixed_density_points(5, 300)
    expected = brute_force.farthest_first(brute_force.coreset(points, 8, buckets), 8)
    assert collect_sorted_rows(
        kcenter.k_center(create_dataframe(spark, points), 8, buckets)
    ) == add_ranks(expected)


def test_batched_settings_equal_separate_runs(spark):
    points = generate_random_points(6, 300)
    settings = [(9, 5), (1, 5), (4, 5), (4, 2), (9, 5)]
    assert collect_sorted_rows(
        kcenter.centers_for_settings(create_dataframe(spark, points), settings).drop(
            "gap"
        )
    ) == [
        (k, buckets, *row)
        for k, buckets in sorted(set(settings))
        for row in add_ranks(
            brute_force.farthest_first(brute_force.coreset(points, k, buckets), k)
        )
    ]


@pytest.mark.parametrize("seed", range(3))
def test_radii_are_within_approximation_bounds(spark, seed):
    points = generate_random_points(seed, 24)
    points_df = create_dataframe(spark, points)
    optimal_radius = brute_force.optimal_radius(points, 3)
    assert (
        assignment.clustering_radius(points_df, traversal.farthest_first(points_df, 3))
        .first()
        .radius
        <= 2 * optimal_radius
    )
    assert (
        assignment.clustering_radius(points_df, kcenter.k_center(points_df, 3, 4))
        .first()
        .radius
        <= 4 * optimal_radius
    )


def test_auto_radius_outliers_rejects_zero_radius(spark):
    with pytest.raises(ValueError, match="every distinct point"):
        kcenter.auto_radius_outliers(create_dataframe(spark, TEN_POINTS), 2, 50, 3)


def test_nearest_center_equals_brute_force(spark, limits):
    points = generate_mixed_density_points(7, 300)
    sites = [
        (5, 22.0, 0.0),
        (3, 24.0, 0.0),
        (9, 3.0, -2.0),
        (8, 3.0, -2.0),
        (-1, -700.0, 5.0),
    ]
    centers_df = create_dataframe(spark, sites, "site bigint, x double, y double")
    assigned_df = assignment.nearest_center(
        create_dataframe(spark, points), centers_df, "site"
    )
    assert collect_sorted_rows(assigned_df, "point_id", "dist2", "site") == sorted(
        (point[0], *brute_force.nearest(point, sites)) for point in points
    )


def test_bounding_box_pruning_keeps_first_center_on_ties(monkeypatch):
    monkeypatch.setattr(kernels, "_TESTS_AT_ONCE", 20)
    points = generate_mixed_density_points(7, 300)
    centers = [
        (n, x + 0.5, y)
        for n, (_, x, y) in enumerate(generate_mixed_density_points(8, 90))
    ]
    x, y = (pa.array([point[axis] for point in points]) for axis in (1, 2))
    nearest, dist2 = kernels.nearest_centers(
        x, y, np.array([center[1:] for center in centers])
    )
    assert list(zip(dist2, nearest)) == [
        brute_force.nearest(point, centers) for point in points
    ]


def test_nearest_center_avoids_shuffle_with_few_centers(spark):
    centers_df = create_dataframe(
        spark, TEN_POINTS[:3], "center_rank int, x double, y double"
    )
    assert "Exchange" not in get_executed_plan(
        assignment.nearest_center(create_dataframe(spark, TEN_POINTS), centers_df)
    )


@pytest.mark.parametrize("k", [0, 4, 5])
def test_radius_by_rank_equals_brute_force(spark, limits, k):
    points = generate_random_points(12, 100)
    centers = brute_force.farthest_first(points, 7)
    centers_df = create_dataframe(
        spark, add_ranks(centers), f"center_rank int, {POINT_SCHEMA}"
    )
    assert collect_sorted_rows(
        assignment.radius_by_rank(create_dataframe(spark, points), centers_df, k)
    ) == [
        (*row, brute_force.radius(points, centers[: row[0]]))
        for row in add_ranks(centers[:k])
    ]


def test_radius_by_layout_equals_brute_force(spark, limits):
    points = [*generate_random_points(8, 200), (-7, 90.0, 90.0), (-9, 90.0, 90.0)]
    layouts = {"a": generate_random_points(9, 1), "A ": generate_random_points(10, 12)}
    centers_df = create_dataframe(
        spark,
        [(*center, name) for name in layouts for center in layouts[name]],
        f"{POINT_SCHEMA}, layout string",
    )
    assert collect_sorted_rows(
        assignment.radius_by_layout(
            create_dataframe(spark, points), centers_df, "layout"
        )
    ) == sorted(
        (name, brute_force.radius(points, centers), -9)
        for name, centers in layouts.items()
    )


def test_radius_cover_is_separated_complete_and_independent_of_partitioning(
    spark, limits
):
    points = generate_mixed_density_points(11)
    assignments = collect_sorted_rows(
        cover.radius_cover(create_dataframe(spark, points), 1.0)
    )
    centers = [
        point
        for point in points
        if point[0] in {center_id for _, center_id, _ in assignments}
    ]
    assert all(brute_force.dist2(a, b) > 1 for a, b in combinations(centers, 2))
    nearest = {point[0]: brute_force.nearest(point, centers) for point in points}
    assert assignments == sorted(
        (point_id, center, math.sqrt(dist2))
        for point_id, (dist2, center) in nearest.items()
    )
    assert max(dist2 for dist2, _ in nearest.values()) <= 1
    assert collect_sorted_rows(
        cover.separated_centers(
            create_dataframe(spark, points[::-1]).repartition(3), 1.0
        )
    ) == sorted(centers)


@pytest.mark.parametrize("seed", range(2))
def test_k_center_discards_outliers(spark, limits, seed):
    outliers = [(100, 500.0, 0.0), (101, -400.0, 90.0), (102, 0.0, 7e5)]
    points = generate_random_points(seed, 90) + outliers
    assignments = discards.k_center_with_discards(
        create_dataframe(spark, points), 2, 3
    ).collect()
    inliers = [row for row in assignments if not row.is_discarded]
    assert sorted(row.point_id for row in inliers) == list(range(90))
    assert len({row.center_id for row in assignments}) <= 2
    assert max(row.distance for row in inliers) <= 2 * brute_force.optimal_radius(
        points, 2, discards=3
    )


def test_large_discard_count_gives_same_result_across_shard_sizes(spark, monkeypatch):
    rng = random.Random(3)
    inliers = [(n, 100 * (n % 3) + rng.random(), rng.random()) for n in range(30_000)]
    outliers = [
        (-n, rng.uniform(-1e5, 1e5), rng.uniform(1e3, 1e5)) for n in range(1, 10_001)
    ]
    points_df = create_dataframe(spark, inliers + outliers)
    baseline = collect_sorted_rows(
        discards.k_center_with_discards(points_df, 3, 10_000),
        "point_id",
        "is_discarded",
        "distance",
    )
    assert all(is_discarded == (point_id < 0) for point_id, is_discarded, _ in baseline)
    assert max(
        distance for _, is_discarded, distance in baseline if not is_discarded
    ) <= math.sqrt(2)
    monkeypatch.setattr(traversal, "ROWS_PER_SHARD", 7000)
    assert (
        collect_sorted_rows(
            discards.k_center_with_discards(points_df, 3, 10_000),
            "point_id",
            "is_discarded",
            "distance",
        )
        == baseline
    )


@pytest.mark.parametrize("block, k", [(10, 40), (4096, 25), (30, 500)])
def test_vector_outliers_equal_brute_force(spark, monkeypatch, block, k):
    monkeypatch.setattr(vectors, "VECTORS_PER_BLOCK", block)
    monkeypatch.setattr(assignment, "MAX_SHIPPED_CENTERS", 2 * block)
    monkeypatch.setattr(
        brute_force,
        "dist2",
        lambda a, b: reduce(add, ((p - q) * (p - q) for p, q in zip(a[1], b[1]))),
    )
    rng = random.Random(5)
    rows = [
        (
            n - 20,
            tuple(1000 + round(rng.gauss(0, 1.5)) / 10 * (n % 3 > 0) for _ in range(4)),
        )
        for n in range(200)
    ]
    centers = brute_force.farthest_first(brute_force.coreset(rows, k, 4), k)
    nearest = [
        min(centers, key=lambda center: brute_force.dist2(row, center)) for row in rows
    ]
    radius2 = max(map(brute_force.dist2, rows, nearest))
    neighbor_counts = [
        sum(brute_force.dist2(row, other) <= radius2 for other in rows) for row in rows
    ]
    assert min(neighbor_counts) <= 8 < max(neighbor_counts)
    labelled_df = vectors.vector_outliers(
        create_dataframe(spark, rows, "point_id bigint, vector array<double>"), 8, k, 4
    )
    assert collect_sorted_rows(labelled_df) == [
        (
            row[0],
            center[0],
            math.sqrt(radius2),
            count <= 8,
            count if count <= 8 else None,
        )
        for row, center, count in zip(rows, nearest, neighbor_counts)
    ]


@pytest.mark.parametrize("size", [0, 1, 10])
def test_keeps_one_center_when_discards_exceed_point_count(spark, size):
    assigned_df = discards.k_center_with_discards(
        create_dataframe(spark, TEN_POINTS[:size]), 1, 50
    )
    assert assigned_df.count() == size
    assert assigned_df.filter("NOT is_discarded").count() == min(size, 1)

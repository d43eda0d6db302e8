"""Check predefined queries against plain Python, on generated tables with more locations per bucket than centers."""

import hashlib
import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from functools import cache

import numpy as np
import pytest

from outskirts.queries import centers, grid, items, outliers, requests
from tests import brute_force
from tests.support import (
    collect_sorted_rows,
    generate_skewed_items,
    generate_mixed_density_points,
    write_tables,
)

D, M = 0.02, 10
RNG = random.Random(0)

COORDINATES = [
    (x / 50, y / 50)
    for _, x, y in generate_mixed_density_points(1, 500)
    if abs(x) < 1000
]
COORDINATES += [(RNG.gauss(0.9, 0.04), RNG.gauss(0, 0.04)) for _ in range(700)]
POINTS = sorted(
    (16 * (n - 300) + (n % 2 if n % 10 else n % 16), x, y)
    for n, (x, y) in enumerate(COORDINATES)
)
SET_BY_POINT_ID = {point[0]: RNG.choice([None, 1, 1, 2]) for point in POINTS}
DAY_BY_POINT_ID = {
    point[0]: RNG.choice([None, date(2025, 3, 8), date(2025, 3, 9)]) for point in POINTS
}
SITES = [(4, 0.0, 0.0), (2, 0.9, 0.0), (7, 0.9, 0.0), (1, 0.46, 0.0)]

OCCURRENCES = [
    (
        seq,
        port,
        item if n % 5 else 1000 + n // 400,
        date(2025, 3, 8) + timedelta(days=n // 400),
    )
    for n, (seq, port, item) in enumerate(generate_skewed_items(2, 1200))
]
LINES = [
    (seq, seq % 2, RNG.choice(["7", "07", "", None, str(RNG.randrange(900))]))
    for seq in range(9000)
]
VECTORS = (
    np.random.default_rng(0)
    .normal(0, 0.7 ** np.arange(64), (900, 64))
    .astype(np.float32)
)
VECTOR_IDS = np.array([16 * (n - 100) + n % 3 for n in range(len(VECTORS))])
CENTER_RUNS = [(3, 2), (250, 16), (40, 16), (999_999_999, 1)]
FREQUENT_RUNS = [(100, 0.07, 1), (10**6, 0.0001, 2), (5, 0.5, 9)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    def to_timestamp(day):
        return day and datetime(day.year, day.month, day.day, 23, 30)

    runs = [("centers", ["10", str(k), str(buckets)]) for k, buckets in CENTER_RUNS]
    runs += [
        ("frequent", [str(n), str(phi), "0.00001", "0.1", str(port)])
        for n, phi, port in FREQUENT_RUNS
    ]
    return write_tables(
        tmp_path_factory.mktemp("generated"),
        points=[
            (i, SET_BY_POINT_ID[i], x, y, to_timestamp(DAY_BY_POINT_ID[i]))
            for i, x, y in POINTS
        ],
        embeddings=[
            *zip(VECTOR_IDS.tolist(), VECTORS.tolist()),
            (5, None),
            (6, [0.0] * 63),
            (7, [math.nan] * 64),
        ],
        center_sites=[(site_id, "layout", x, y) for site_id, x, y in SITES],
        stream_items=[(*row[:3], to_timestamp(row[3])) for row in OCCURRENCES],
        item_lines=[(*row, datetime(2025, 3, 14)) for row in LINES + LINES[::3]],
        run_args=[
            (-2, "centers", ["1", "0", "1"]),
            (-1, "frequent", ["5"]),
            *((n, *r) for n, r in enumerate(runs)),
        ],
    )


@cache
def expected_ball_sizes(distance=D):
    return brute_force.neighbor_counts(POINTS, distance)


def expected_outliers():
    return [point for point in POINTS if expected_ball_sizes()[point[0]] <= M]


@cache
def expected_statuses(rounding=math.floor):
    status_by_cell = {
        row[:2]: row[-1] for row in brute_force.classified_cells(POINTS, D, M, rounding)
    }
    return {
        point: status_by_cell[brute_force.cell_index(point, D, rounding)]
        for point in POINTS
    }


def expected_grid_totals(points, distance):
    """Return the cell count, the maximum points per cell, and the counts of "sure" and "uncertain" points."""
    cells = brute_force.classified_cells(points, distance, M)
    n_sure, n_uncertain = (
        sum(cell[2] for cell in cells if cell[-1] == status)
        for status in ("sure", "uncertain")
    )
    return len(cells), max(cell[2] for cell in cells), n_sure, n_uncertain


def expected_two_round_centers(points, k=200, buckets=16):
    return brute_force.farthest_first(brute_force.coreset(points, k, buckets), k)


def split(rows, key):
    groups = defaultdict(list)
    for row in rows:
        if key(row) is not None:
            groups[key(row)].append(row)
    return sorted(groups.items())


def find_frequent_items(occurrences, min_support):
    return {
        item
        for item, count in Counter(row[2] for row in occurrences).items()
        if count >= min_support * len(occurrences)
    }


def test_mild_and_strong_outliers(spark, folder):
    assert collect_sorted_rows(outliers.mild_and_strong_outliers(spark, folder)) == [
        (
            i,
            expected_ball_sizes()[i],
            "strong" if expected_ball_sizes(2 * D)[i] <= M else "mild",
        )
        for i, _, _ in expected_outliers()
    ]


def test_outlier_neighbor_pairs(spark, folder):
    assert collect_sorted_rows(outliers.outlier_neighbor_pairs(spark, folder)) == [
        (
            p[0],
            q[0],
            math.sqrt(brute_force.dist2(p, q)),
            expected_ball_sizes()[q[0]] <= M,
        )
        for p in expected_outliers()
        for q in POINTS
        if p != q and brute_force.dist2(p, q) <= D * D
    ]


def test_outlier_threshold_curve(spark, folder):
    counts = {
        m: sum(size <= m for size in expected_ball_sizes().values())
        for m in range(1, 51)
    }
    assert collect_sorted_rows(outliers.outlier_threshold_curve(spark, folder)) == [
        (m, n, n / len(POINTS)) for m, n in counts.items()
    ]


def test_site_outlier_rates(spark, folder):
    point_counts, outlier_counts = (
        Counter(brute_force.nearest(p, SITES)[1] for p in points)
        for points in (POINTS, expected_outliers())
    )
    assert collect_sorted_rows(outliers.site_outlier_rates(spark, folder)) == [
        (
            site,
            point_counts[site],
            outlier_counts[site],
            outlier_counts[site] / point_counts[site] if point_counts[site] else None,
        )
        for site in (1, 2, 4, 7)
    ]


def test_grid_resolution_profile(spark, folder):
    assert collect_sorted_rows(grid.grid_resolution_profile(spark, folder)) == [
        (level, 0.005 * 2**level, *expected_grid_totals(POINTS, 0.005 * 2**level))
        for level in range(10)
    ]


def test_grid_label_accuracy(spark, folder):
    expected = []
    for status, points in split(POINTS, expected_statuses().get):
        n_cells = len({brute_force.cell_index(p, D) for p in points})
        n_exact = len(set(points) & set(expected_outliers()))
        expected.append((status, n_cells, len(points), n_exact, n_exact / len(points)))
    assert collect_sorted_rows(grid.grid_label_accuracy(spark, folder)) == expected


def test_cell_rounding_differences(spark, folder):
    labels = [
        (
            p[0],
            expected_statuses()[p],
            expected_statuses(math.trunc)[p],
            expected_ball_sizes()[p[0]] <= M,
        )
        for p in POINTS
    ]
    expected = [row for row in labels if row[1] != row[2]]
    assert (
        expected
        and collect_sorted_rows(grid.cell_rounding_differences(spark, folder))
        == expected
    )


def test_daily_outlier_counts(spark, folder):
    assert collect_sorted_rows(grid.daily_outlier_counts(spark, folder)) == [
        (day, len(points), *expected_grid_totals(points, 0.05)[2:])
        for day, points in split(POINTS, lambda p: DAY_BY_POINT_ID[p[0]])
    ]


def test_frequent_cells(spark, folder):
    assert collect_sorted_rows(grid.frequent_cells(spark, folder)) == [
        (set_id, *cell, size, size / len(points))
        for set_id, points in split(POINTS, lambda p: SET_BY_POINT_ID[p[0]])
        for cell, size in sorted(
            Counter(brute_force.cell_index(p, 0.1) for p in points).items()
        )
        if size >= 0.07 * len(points)
    ]


def test_two_round_centers(spark, folder):
    expected_centers, min_dist2s, expected = (
        expected_two_round_centers(POINTS),
        [math.inf] * len(POINTS),
        [],
    )
    assert expected_centers != brute_force.farthest_first(POINTS, 200)
    for rank, center in enumerate(expected_centers, 1):
        min_dist2s = [
            min(dist2, brute_force.dist2(point, center))
            for dist2, point in zip(min_dist2s, POINTS)
        ]
        expected.append((rank, *center, math.sqrt(max(min_dist2s))))
    assert collect_sorted_rows(centers.two_round_centers(spark, folder)) == expected


def test_cluster_profiles(spark, folder):
    expected_centers = expected_two_round_centers(POINTS)
    ranked_centers = [
        (rank, x, y) for rank, (_, x, y) in enumerate(expected_centers, 1)
    ]
    expected = []
    for rank, members in split(
        [brute_force.nearest(point, ranked_centers) for point in POINTS],
        lambda assignment: assignment[1],
    ):
        distances = [math.sqrt(dist2) for dist2, _ in members]
        mean = pytest.approx(sum(distances) / len(distances))
        expected.append(
            (rank, expected_centers[rank - 1][0], len(distances), max(distances), mean)
        )
    assert collect_sorted_rows(centers.cluster_profiles(spark, folder)) == expected


def test_centers_without_outliers(spark, folder):
    inliers = sorted(set(POINTS) - set(expected_outliers()))
    radius = brute_force.radius(
        inliers, expected_centers := expected_two_round_centers(inliers)
    )
    assert collect_sorted_rows(centers.centers_without_outliers(spark, folder)) == [
        (rank, *center, radius) for rank, center in enumerate(expected_centers, 1)
    ]


def test_auto_radius_sweep(spark, folder):
    expected = []
    for k in (50, 100, 200):
        n_cells, _, *status_counts = expected_grid_totals(
            POINTS,
            radius := brute_force.radius(POINTS, expected_two_round_centers(POINTS, k)),
        )
        expected.append((k, radius, n_cells, *status_counts))
    assert collect_sorted_rows(centers.auto_radius_sweep(spark, folder)) == expected


def test_auto_radius_per_set(spark, folder):
    expected = []
    for set_id, points in split(POINTS, lambda p: SET_BY_POINT_ID[p[0]]):
        radius = brute_force.radius(points, brute_force.farthest_first(points, 8))
        expected.append(
            (set_id, len(points), radius, *expected_grid_totals(points, radius)[2:])
        )
    assert collect_sorted_rows(centers.auto_radius_per_set(spark, folder)) == expected


def test_vector_outlier_job(spark, folder):
    dist2 = sum(np.square(axis[:, None] - axis) for axis in VECTORS.astype(float).T)

    def select_farthest_first(candidates):
        selected = [candidates[0]]
        while len(selected) < 200:
            selected.append(
                candidates[dist2[np.ix_(selected, candidates)].min(axis=0).argmax()]
            )
        return selected

    center_indices = select_farthest_first(
        sorted(
            idx
            for b in range(3)
            for idx in select_farthest_first(np.flatnonzero(VECTOR_IDS % 16 == b))
        )
    )
    radius2 = dist2[center_indices].min(axis=0).max()
    nearest_center_ids = VECTOR_IDS[center_indices][
        dist2[center_indices].argmin(axis=0)
    ]
    ball_sizes = (dist2 <= radius2).sum(axis=0)
    assert collect_sorted_rows(centers.vector_outlier_job(spark, folder)) == [
        (vec_id, center_id, math.sqrt(radius2), size <= M, size if size <= M else None)
        for vec_id, center_id, size in zip(VECTOR_IDS, nearest_center_ids, ball_sizes)
    ]


def test_k_center_run_batch(spark, folder):
    centers_by_run = [expected_two_round_centers(POINTS, *run) for run in CENTER_RUNS]
    assert collect_sorted_rows(requests.k_center_run_batch(spark, folder)) == [
        (-2, False, None, None),
        *(
            (n, True, len(run_centers), brute_force.radius(POINTS, run_centers))
            for n, run_centers in enumerate(centers_by_run)
        ),
    ]


@pytest.mark.filterwarnings("ignore:the stream ends")
def test_frequent_items_run_batch(spark, folder):
    expected = [(-1, False, None, None, None)]
    for run_id, (n, phi, port) in enumerate(FREQUENT_RUNS, len(CENTER_RUNS)):
        counts = Counter([row[2] for row in OCCURRENCES if row[1] == port][:n])
        expected.append(
            (
                run_id,
                True,
                counts.total(),
                len(counts),
                sorted(i for i in counts if counts[i] >= phi * n),
            )
        )
    assert (
        collect_sorted_rows(requests.frequent_items_run_batch(spark, folder))
        == expected
    )


def test_daily_frequent_item_changes(spark, folder):
    rows_by_port_day = dict(split(OCCURRENCES, lambda row: (row[1], row[3])))
    expected = []
    for (port, day), current_rows in rows_by_port_day.items():
        if previous_rows := rows_by_port_day.get((port, day - timedelta(days=1))):
            for item in sorted(
                find_frequent_items(current_rows, 0.07)
                ^ find_frequent_items(previous_rows, 0.07)
            ):
                counts = (
                    sum(row[2] == item for row in rows)
                    for rows in (current_rows, previous_rows)
                )
                expected.append(
                    (
                        port,
                        day,
                        item,
                        (
                            "entered"
                            if item in find_frequent_items(current_rows, 0.07)
                            else "left"
                        ),
                        *counts,
                    )
                )
    assert (
        expected
        and collect_sorted_rows(items.daily_frequent_item_changes(spark, folder))
        == expected
    )


def test_frequent_raw_lines(spark, folder):
    assert collect_sorted_rows(items.frequent_raw_lines(spark, folder)) == [
        (port, line, sum(row[2] == line for row in lines))
        for port, lines in split(
            [row for row in LINES if row[2] is not None], lambda row: row[1]
        )
        for line in sorted(find_frequent_items(lines, 0.0005))
    ]


def test_replayable_method_summary(spark, folder):
    def hash_to_uniform(row):
        return int(hashlib.md5(f"42:{row[0]}".encode()).hexdigest()[:13], 16) / 2**52

    expected = []
    for port, stream in split(OCCURRENCES, lambda row: row[1]):
        ground_truth, sticky_counts = find_frequent_items(stream, 0.07), Counter()
        for row in stream:
            if row[2] in sticky_counts or hash_to_uniform(row) < math.log(
                1 / (0.1 * 0.07)
            ) / 0.06 / len(stream):
                sticky_counts[row[2]] += 1
        methods = {
            "exact": (len({row[2] for row in stream}), ground_truth),
            "reservoir": (
                15,
                {row[2] for row in sorted(stream, key=hash_to_uniform)[:15]},
            ),
            "sticky": (
                len(sticky_counts),
                {
                    item
                    for item in sticky_counts
                    if sticky_counts[item] >= (0.07 - 0.06) * len(stream)
                },
            ),
        }
        expected += [
            (port, name, size, len(reported), len(reported & ground_truth))
            for name, (size, reported) in methods.items()
        ]
    assert (
        collect_sorted_rows(items.replayable_method_summary(spark, folder)) == expected
    )

import math

import pytest
from pyspark.errors import PySparkException

from outskirts.operators import grid
from tests import brute_force
from tests.support import (
    TEN_POINTS,
    create_dataframe,
    measure_max_sort_rows,
    get_executed_plan,
    collect_sorted_rows,
    generate_mixed_density_points,
)


def test_worked_example_labels(spark):
    labelled_df = grid.label_points(create_dataframe(spark, TEN_POINTS), 1.0, 2)
    assert collect_sorted_rows(
        labelled_df, "point_id", "cell_i", "cell_j", "n3", "n7", "status"
    ) == [
        *((point_id, 0, 0, 4, 6, "non_outlier") for point_id in range(4)),
        (4, 2, 0, 1, 6, "uncertain"),
        (5, 3, 3, 1, 6, "uncertain"),
        (6, 14, 14, 1, 2, "sure"),
        (7, 16, 14, 1, 3, "uncertain"),
        (8, 19, 14, 1, 2, "sure"),
        (9, -12, -9, 1, 1, "sure"),
    ]


def test_sparsest_cells_break_ties_by_position(spark):
    cells_df = grid.cell_counts(create_dataframe(spark, TEN_POINTS), 1.0)
    assert collect_sorted_rows(
        grid.sparsest_cells(cells_df, 3), "rank", *grid.CELL_COLUMNS
    ) == [(1, -12, -9), (2, 2, 0), (3, 3, 3)]
    assert grid.sparsest_cells(cells_df, 99).count() == 7
    assert grid.sparsest_cells(cells_df, 0).count() == 0


@pytest.mark.parametrize("rounding", ["floor", "trunc"])
@pytest.mark.parametrize("distance", [0.3, 1.0])
def test_neighborhoods_equal_brute_force_across_tile_boundaries(
    spark, rounding, distance
):
    points = generate_mixed_density_points(1)
    cells_df = grid.classify_cells(
        grid.cell_counts(create_dataframe(spark, points), distance, rounding), 5
    )
    assert collect_sorted_rows(cells_df) == brute_force.classified_cells(
        points, distance, 5, getattr(math, rounding)
    )


def test_neighborhoods_bound_exact_counts_and_stay_within_twice_the_distance(spark):
    points = generate_mixed_density_points(2)
    exact_counts = brute_force.neighbor_counts(points, 1.0)
    double_radius_counts = brute_force.neighbor_counts(points, 2.0)
    for point_id, n3, n7 in collect_sorted_rows(
        grid.label_points(create_dataframe(spark, points), 1.0, 5),
        "point_id",
        "n3",
        "n7",
    ):
        assert n3 <= exact_counts[point_id] <= n7 <= double_radius_counts[point_id]


def test_truncation_misses_outliers_near_axes(spark):
    points_df = create_dataframe(spark, [(0, -0.35, -0.35), (1, 0.7, 0.7)])
    assert (
        collect_sorted_rows(grid.label_points(points_df, 1.0, 1, "floor"), "status")
        == [("uncertain",)] * 2
    )
    assert (
        collect_sorted_rows(grid.label_points(points_df, 1.0, 1, "trunc"), "status")
        == [("non_outlier",)] * 2
    )


def test_counts_are_zero_for_empty_input(spark):
    assert collect_sorted_rows(
        grid.grid_outlier_counts(create_dataframe(spark, []), 1.0, 2)
    ) == [(0, 0, 0, 0, 0)]


def test_label_against_background_classifies_points_independently(spark):
    background = generate_mixed_density_points(3, 200)
    new_points = generate_mixed_density_points(4, 60)
    labelled_df = grid.label_against_background(
        create_dataframe(spark, new_points),
        grid.cell_counts(create_dataframe(spark, background), 1.0),
        1.0,
        4,
    )
    expected = [
        (point[0], *cell[3:])
        for point in new_points
        for cell in brute_force.classified_cells([*background, point], 1.0, 4)
        if cell[:2] == brute_force.cell_index(point, 1.0)
    ]
    assert collect_sorted_rows(labelled_df, "point_id", "n3", "n7", "status") == sorted(
        expected
    )


@pytest.mark.parametrize("x", [None, math.nan, math.inf, -3.4e38])
def test_rejects_invalid_coordinates(spark, x):
    with pytest.raises(PySparkException, match="coordinate"):
        grid.cell_counts(create_dataframe(spark, [(0, x, 1.0)]), 1.0).collect()


@pytest.mark.parametrize(
    "name, values",
    [
        ("distance", [0, -1.0, math.nan]),
        ("max_neighbors", [-1, 1.5]),
        ("rounding", ["up"]),
    ],
)
def test_rejects_invalid_parameters(spark, name, values):
    for value in values:
        with pytest.raises(ValueError, match=name):
            grid.grid_outlier_counts(
                create_dataframe(spark, TEN_POINTS),
                **{"distance": 1.0, "max_neighbors": 1, name: value}
            )


def test_neighborhoods_add_one_shuffle_and_no_join(spark):
    plan = get_executed_plan(
        grid.cell_neighborhoods(
            grid.cell_counts(create_dataframe(spark, TEN_POINTS), 1.0)
        )
    )
    assert plan.count("Exchange") == 2
    assert "Join" not in plan


def test_neighborhood_sort_size_is_bounded(spark):
    cells_df = spark.range(1600).selectExpr(
        "7 * id AS cell_i", "11 * id AS cell_j", "1 AS size"
    )
    assert (
        1600 <= measure_max_sort_rows(grid.cell_neighborhoods(cells_df)) <= 1.5 * 1600
    )


def test_neighborhoods_sum_duplicate_cells_per_group_at_tile_corner(spark):
    sizes = {(i, j): (i + 2 * j) % 5 for i in range(-19, 19) for j in range(-5, 5)}
    rows = [
        (g, *cell, partial_count)
        for g in (None, 1)
        for cell, size in sizes.items()
        for partial_count in (size, 0, size)
    ]
    neighborhoods_df = grid.cell_neighborhoods(
        create_dataframe(spark, rows, "g int, cell_i bigint, cell_j bigint, size int"),
        ["g"],
    )

    def sum_neighborhood(i, j, radius):
        return sum(
            2 * size
            for (a, b), size in sizes.items()
            if max(abs(a - i), abs(b - j)) <= radius
        )

    expected = [
        (*cell, *(sum_neighborhood(*cell, radius) for radius in (0, 1, 3)))
        for cell in sizes
    ]
    assert collect_sorted_rows(neighborhoods_df) == [
        (g, *row) for g in (1, None) for row in expected
    ]


def test_resolution_profile_classifies_one_level_at_a_time(spark, monkeypatch):
    cells_per_call = []
    original_fn = grid.classify_cells
    monkeypatch.setattr(
        grid,
        "classify_cells",
        lambda *args: cells_per_call.append(args[0].count()) or original_fn(*args),
    )
    profile_df = grid.resolution_profile(
        create_dataframe(spark, generate_mixed_density_points(5)), 0.25, 3, 5
    )
    n_cells = [
        len(
            {
                brute_force.cell_index(point, d)
                for point in generate_mixed_density_points(5)
            }
        )
        for d in (0.25, 0.5, 1.0)
    ]
    assert collect_sorted_rows(profile_df, "level", "n_cells") == list(
        enumerate(n_cells)
    )
    assert cells_per_call == n_cells

from outskirts.operators import pyramid
from outskirts.operators.proximity import aggregate_by_location
from outskirts.plans import joins
from tests import brute_force
from tests.support import create_dataframe, measure_max_sort_rows, collect_sorted_rows

SPARSE_GRID_POINTS = [
    (n, 3.0 * (n % 30) - 40, 3.0 * (n // 30) - 40) for n in range(900)
]


def assert_finds_nearest(nearest_df, query_points, points):
    expected = [
        (query_point[0], *brute_force.nearest(query_point, points))
        for query_point in query_points
    ]
    assert (
        collect_sorted_rows(nearest_df, "point_id", "dist2", "other_point_id")
        == expected
    )


def test_only_dense_cells_are_subdivided(spark, monkeypatch):
    monkeypatch.setattr(pyramid, "MAX_LEAF_LOCATIONS", 4)
    dense_points = [(1000 + n, 2.5 + n * 1e-5, 2.5) for n in range(20)]
    sparse_pyramid, dense_pyramid = (
        pyramid.CellPyramid(aggregate_by_location(create_dataframe(spark, rows)))
        for rows in (SPARSE_GRID_POINTS, SPARSE_GRID_POINTS + dense_points)
    )
    assert dense_pyramid._cells.count() <= sparse_pyramid._cells.count() + 3 * len(
        dense_points
    )
    query_points = [
        (0, 2.50007, 2.5),
        (1, 2.25, 2.25),
        (2, 2.26, 2.26),
        (3, 3.0, 2.6),
        (4, -900.0, 7.0),
    ]
    assert_finds_nearest(
        dense_pyramid.nearest(create_dataframe(spark, query_points)),
        query_points,
        SPARSE_GRID_POINTS + dense_points,
    )


def test_small_query_sorts_only_candidate_locations(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 100)
    query_points = [(0, 0.5, 0.5), (1, 17.0, -31.2)]
    nearest_df = pyramid.CellPyramid(
        aggregate_by_location(create_dataframe(spark, SPARSE_GRID_POINTS))
    ).nearest(create_dataframe(spark, query_points))
    assert measure_max_sort_rows(nearest_df) <= 4 * len(query_points)
    assert_finds_nearest(nearest_df, query_points, SPARSE_GRID_POINTS)


def test_sibling_cells_are_pruned_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    shuffle_row_counts = []
    original_tighten_bound = pyramid._tighten_bound
    monkeypatch.setattr(
        pyramid,
        "_tighten_bound",
        lambda df, k: shuffle_row_counts.append(df.count())
        or original_tighten_bound(df, k),
    )
    leaf_centers = [(n, (n % 8 + 0.5) / 32, (n // 8 + 0.5) / 32) for n in range(64)] + [
        (64, 1000.0, 0.0)
    ]
    nearest_df = pyramid.CellPyramid(
        aggregate_by_location(create_dataframe(spark, leaf_centers))
    ).nearest(create_dataframe(spark, leaf_centers[:64]), 2)
    assert collect_sorted_rows(nearest_df, "point_id", "dist2") == [
        (n, 1 / 32**2) for n in range(64)
    ]
    assert max(shuffle_row_counts) <= 5 * 64

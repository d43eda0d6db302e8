import random

import pytest

from outskirts.operators import density
from tests import brute_force
from tests.support import create_dataframe, collect_sorted_rows


@pytest.fixture
def short_batches(spark):
    """Use a small Arrow batch size so that tiles span multiple batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_intra_tile_edges_are_not_shuffled(spark, monkeypatch):
    edge_counts = []
    original_fn = density.connected_components
    monkeypatch.setattr(
        density,
        "connected_components",
        lambda edges_df: edge_counts.append(edges_df.count()) or original_fn(edges_df),
    )
    tile_corner_points = [(n, n % 40 / 2 - 10, n // 40 / 2 - 10) for n in range(1600)]
    clusters_df = density.density_clusters(
        create_dataframe(spark, tile_corner_points), 1.0, 2
    )
    assert collect_sorted_rows(clusters_df) == [
        (n, "core", 0, 1600) for n in range(1600)
    ]
    assert sum(edge_counts) <= 4 * 3


@pytest.mark.parametrize("most_locations", [5, 1000])
def test_clusters_span_tiles_and_dense_cells(
    spark, monkeypatch, short_batches, most_locations
):
    monkeypatch.setattr(density, "MAX_CLIQUE_LOCATIONS", most_locations)
    rng = random.Random(1)
    coords = [(0.7 * n - 100, 60 - 0.7 * n) for n in range(300)]
    coords += [(rng.uniform(-12, 12), rng.uniform(-12, 12)) for _ in range(500)]
    # Only the last point of each dense group can link to the next group; the gap is at or just over the threshold.
    coords += [
        (x + n / 256, 0.0)
        for x in (41.0, 42 + 15 / 256, 43 + 31 / 256)
        for n in range(16)
    ] + [(40.0, 0.0)]
    points = [
        (point_id, *coord)
        for point_id, coord in zip(rng.sample(range(-9999, 9999), len(coords)), coords)
    ]
    clusters_df = density.density_clusters(create_dataframe(spark, points), 1.0, 0)
    assert collect_sorted_rows(
        clusters_df, "point_id", "cluster_id", "cluster_size"
    ) == brute_force.connected_components(points, 1.0)

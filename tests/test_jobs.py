import os
from collections import Counter

import pytest

from outskirts import cli
from outskirts.jobs import reports, requests
from outskirts.jobs.center_store import CenterModel, CoresetStore
from outskirts.jobs.item_store import HistogramStore, SampleStore
from outskirts.jobs.loading import PointFileStore, write_labelled_points
from outskirts.jobs.point_store import PointStore, StoredGrid, StoredOutliers
from outskirts.operators import sampling
from outskirts.sources.item_streams import read_file_lines
from outskirts.sources.point_files import read_point_lines
from tests import brute_force
from tests.support import (
    ITEM_SCHEMA,
    POINT_SCHEMA,
    TEN_POINTS,
    create_dataframe,
    collect_sorted_rows,
    generate_skewed_items,
    generate_mixed_density_points,
)


@pytest.fixture
def point_file(tmp_path):
    """Write the ten example points to a CSV file, adding a synthetic header and blank line."""
    path = tmp_path / "points.csv"
    path.write_text("x,y\n\n" + "".join(f"{x},{y}\n" for _, x, y in TEN_POINTS))
    return str(path)


@pytest.fixture
def item_files(tmp_path):
    """Write 22 items across three files, adding one synthetic malformed line."""
    items_dir = tmp_path / "items"
    items_dir.mkdir()
    for index, text in enumerate(
        ["1 2 01 3 1 2 4", "1 2 junk 5 1 3 2 1", "6 2 1 3 7 1 9 9"]
    ):
        (items_dir / f"{index}.txt").write_text(text.replace(" ", "\n"))
        os.utime(items_dir / f"{index}.txt", (1e9 + index, 1e9 + index))
    return str(items_dir)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def read_timed_stages(spark, output):
    return {
        stage
        for stage, seconds in collect_sorted_rows(
            spark.read.parquet(f"{output}/timings")
        )
        if seconds > 0
    }


def test_outlier_report(spark, point_file, output):
    cli.main(["outliers", point_file, "1", "2", "2", "3", "--output", output])
    report_df = spark.read.parquet(f"{output}/report")
    assert collect_sorted_rows(
        report_df, "section", "rank", "x", "y", "cell_i", "cell_j", "n"
    ) == [
        ("outliers", 0, None, None, None, None, 4),
        ("points", 0, None, None, None, None, 10),
        ("smallest_cell", 1, None, None, -11, -8, 1),
        ("smallest_cell", 2, None, None, 2, 0, 1),
        ("sure", 0, None, None, None, None, 3),
        ("top_outlier", 1, -4.0, -3.0, None, None, 1),
        ("top_outlier", 2, 1.25, 1.25, None, None, 1),
        ("uncertain", 0, None, None, None, None, 3),
    ]
    assert set(
        collect_sorted_rows(
            report_df, "path", "distance", "max_neighbors", "k", "partitions"
        )
    ) == {(point_file, 1.0, 2, 2, 3)}
    assert collect_sorted_rows(spark.read.parquet(f"{output}/quarantine"), "line") == [
        ("x,y",)
    ]
    assert read_timed_stages(spark, output) == {"load", "exact", "grid"}


def test_auto_radius_report(spark, point_file, output):
    assert collect_sorted_rows(
        reports.run_auto_radius_report(spark, point_file, 2, 3, 2, output)
    ) == [
        (1, 0.1, 0.1, 10, 2.0, 1, 2),
        (2, 7.0, 5.0, 10, 2.0, 1, 2),
        (3, -4.0, -3.0, 10, 2.0, 1, 2),
    ]
    assert read_timed_stages(spark, output) == {
        "load",
        "coresets",
        "centers",
        "radius",
        "grid",
    }


@pytest.mark.parametrize(
    "arguments",
    [
        "outliers {points} 0 2 2 3",
        "outliers {points} nan 2 2 3",
        "outliers {points} 1 -1 2 3",
        "outliers {points} 1 2 2 0",
        "outliers {points}.missing 1 2 2 3",
        "centers {points} 2 0 4",
        "centers {points} 2 3 0",
        "frequent 0 0.25 0.2 0.5 9101 --files {items}",
        "frequent 20 1 0.2 0.5 9101 --files {items}",
        "frequent 20 0.25 0.2 0 9101 --files {items}",
    ],
)
def test_cli_rejects_invalid_arguments_before_writing_output(
    spark, point_file, item_files, output, arguments
):
    with pytest.raises(SystemExit):
        cli.main(
            [
                *arguments.format(points=point_file, items=item_files).split(),
                "--output",
                output,
            ]
        )
    assert not os.path.exists(output)


def test_existing_output_is_not_overwritten(spark, point_file, tmp_path):
    with pytest.raises(FileExistsError):
        reports.run_outlier_report(spark, point_file, 1.0, 2, 2, 1, str(tmp_path))
    assert os.listdir(tmp_path) == ["points.csv"]


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_frequent_items_report_without_sequence_numbers(
    spark, item_files, output, files_per_batch
):
    lines_df = read_file_lines(spark, item_files, 9101, files_per_batch)
    report_df = reports.run_frequent_items_report(
        lines_df, 20, 0.25, 0.1, 0.5, 9101, output, processingTime="0 seconds"
    )
    exact, reservoir, sticky = (row[2:] for row in collect_sorted_rows(report_df))
    counts_df = (
        spark.read.parquet(f"{output}/counts")
        .groupBy("item")
        .agg({"first_seq": "min", "item_count": "sum"})
    )
    by_first_arrival = [
        row[1:]
        for row in collect_sorted_rows(
            counts_df, "min(first_seq)", "item", "sum(item_count)"
        )
    ]
    assert by_first_arrival == [(1, 8), (2, 5), (3, 3), (4, 1), (5, 1), (6, 1), (7, 1)]
    assert exact == (20, 7, [1, 2], [])
    assert sticky == (20, 7, [1, 2], [3])
    assert reservoir[:2] == (20, 4)
    assert set(reservoir[2]) <= {1, 2} and set(reservoir[3]) <= {3, 4, 5, 6, 7}
    assert set(
        collect_sorted_rows(
            spark.read.parquet(f"{output}/report"), "phi", "epsilon", "delta"
        )
    ) == {(0.25, 0.1, 0.5)}


def test_socket_report_stops_unbounded_stream_and_cannot_resume(
    spark, output, monkeypatch
):
    """Replace the socket with Spark's rate source so that no server is needed."""
    rate_df = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=30, numPartitions=1)
        .load()
    )
    lines_df = rate_df.selectExpr(
        "9101 AS port",
        "string(IF(value % 2 = 0, -1, value)) AS line",
        "'host' AS origin",
    )
    monkeypatch.setattr(reports, "read_socket_lines", lambda *_: lines_df)
    arguments = (spark, "stream.invalid", 50, 0.25, 0.1, 0.5, 9101, output)
    assert collect_sorted_rows(reports.run_socket_report(*arguments))[0] == (
        9101,
        "exact",
        50,
        26,
        [-1],
        [],
    )
    with pytest.raises(FileExistsError):
        reports.run_socket_report(*arguments)


def test_short_stream_warns_and_reports_declared_length(spark, item_files, output):
    with pytest.warns(UserWarning, match="ended before"):
        report_df = reports.run_frequent_items_report(
            read_file_lines(spark, item_files, 1), 30, 0.25, 0.1, 0.5, 1, output
        )
    assert collect_sorted_rows(report_df)[0] == (1, "exact", 30, 8, [1], [])


def test_outlier_requests_are_processed_in_batches(spark, monkeypatch):
    monkeypatch.setattr(requests, "SETTINGS_PER_PLAN", 2)
    raw_args = [
        "1 2 5 2",
        "1e0 002 0 1",
        "1 0 5 2",
        "1 999999999 5 2",
        "1 2 5 0",
        "1,0 2 5 2",
    ]
    requests_df = create_dataframe(
        spark, enumerate(map(str.split, raw_args)), "run_id bigint, args array<string>"
    )
    assert collect_sorted_rows(
        requests.process_outlier_requests(
            requests_df, create_dataframe(spark, TEN_POINTS)
        )
    ) == [
        (0, True, 4, 3, 3),
        (1, True, 4, 3, 3),
        (2, True, 0, 0, 0),
        (3, True, 10, 10, 0),
        (4, False, None, None, None),
        (5, False, None, None, None),
    ]


def test_reloading_file_does_not_duplicate_rows(spark, point_file, tmp_path, output):
    store = PointFileStore(spark, output)
    store.load(read_point_lines(spark, point_file))
    (tmp_path / "more.csv").write_text("8,8\n")
    store.load(read_point_lines(spark, str(tmp_path / "*.csv")))
    assert store.points.read().count() == 11
    assert collect_sorted_rows(store.quarantine.read(), "line", "reason") == [
        ("x,y", "not a decimal number")
    ]


def test_write_labelled_points_preserves_columns_and_quarantines_invalid_rows(
    spark, output
):
    points_df = create_dataframe(
        spark,
        [(1, 0.0, 0.0, "van"), (2, None, 0.0, "bus"), (3, 0.0, 1e9, None)],
        f"{POINT_SCHEMA}, kind string",
    )
    assert collect_sorted_rows(write_labelled_points(points_df, 1.0, 2, output)) == [
        (1, 0.0, 0.0, "van", 0, 0, 1, 1, "sure")
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/quarantine"), "point_id"
    ) == [(2,), (3,)]


def test_incremental_refresh_matches_full_recompute(spark, output):
    initial_rows = generate_mixed_density_points(1, 300)
    upsert_batches = [
        generate_mixed_density_points(2, 40)
        + [(i, x + 0.7, y) for i, x, y in initial_rows[::9]],
        [(i, -x, y + 40) for i, x, y in initial_rows[::5]],
    ]
    store = PointStore(spark, output)
    stored_grid = StoredGrid(store, 1.0)
    stored_outliers = StoredOutliers(store, 1.0, 4)
    for rows in (initial_rows, *upsert_batches, upsert_batches[-1]):
        store.merge(create_dataframe(spark, rows))
    merged_rows = sorted(
        {
            row[0]: row for rows in (initial_rows, *upsert_batches) for row in rows
        }.values()
    )

    assert store.table.changes.versions() == [0, 1, 2]
    assert collect_sorted_rows(store.table.read()) == merged_rows
    for _ in range(2):
        assert collect_sorted_rows(stored_grid.refresh()) == [
            cell[:3] for cell in brute_force.classified_cells(merged_rows, 1.0, 4)
        ]
        assert dict(
            collect_sorted_rows(stored_outliers.refresh(), "point_id", "neighbors")
        ) == brute_force.outliers(merged_rows, 1.0, 4)


def test_coreset_store_add_is_idempotent(spark, output):
    batches = {
        "old": generate_mixed_density_points(3, 200),
        "new": generate_mixed_density_points(4, 90),
    }
    for batch_id in ("old", "new", "new"):
        store = CoresetStore(spark, output, 5, 3)
        store.add(create_dataframe(spark, batches[batch_id]), batch_id)
    expected_coreset = [
        point for rows in batches.values() for point in brute_force.coreset(rows, 5, 3)
    ]
    assert collect_sorted_rows(store.table.read(), "point_id", "x", "y") == sorted(
        expected_coreset
    )
    assert collect_sorted_rows(store.centers(), "point_id", "x", "y") == sorted(
        brute_force.farthest_first(expected_coreset, 5)
    )


def test_reloaded_model_flags_only_points_outside_cluster_radius(spark, output):
    incoming_df = create_dataframe(
        spark, [(20, 9.0, 5.0), (21, 9.1, 5.0), (22, -4.0, -3.0), (23, -4.0, -3.1)]
    )
    with pytest.raises(FileNotFoundError):
        CenterModel(spark, output).score(incoming_df)
    CenterModel(spark, output).fit(create_dataframe(spark, TEN_POINTS), 3, 2)
    scores = collect_sorted_rows(
        CenterModel(spark, output).score(incoming_df),
        "point_id",
        "center_rank",
        "is_novel",
    )
    assert scores == [(20, 2, False), (21, 2, True), (22, 3, False), (23, 3, True)]


def test_histogram_store_merge_is_idempotent(spark, output):
    batches = {
        "week/1": generate_skewed_items(5, 200),
        "week/2": generate_skewed_items(6, 100),
    }
    for batch_id in ("week/1", "week/2", "week/1", "week/2"):
        HistogramStore(spark, output).merge(
            create_dataframe(spark, batches[batch_id], ITEM_SCHEMA), batch_id
        )
    week1_counts, week2_counts = (
        Counter(row[1:] for row in rows) for rows in batches.values()
    )
    report_df = HistogramStore(spark, output).report(0.07).drop("is_frequent")
    assert collect_sorted_rows(report_df) == sorted(
        (*key, count, week2_counts[key])
        for key, count in (week1_counts + week2_counts).items()
    )


def test_merged_samples_match_sample_of_full_dataset(spark, output):
    rows = generate_skewed_items(7)
    store = SampleStore(spark, output, 50)
    for batch_id, batch in (
        ("early", rows[:100]),
        ("late", rows[100:]),
        ("late", rows[100:]),
    ):
        store.add(create_dataframe(spark, batch, ITEM_SCHEMA), batch_id)
    expected_df = sampling.reservoir_sample(
        create_dataframe(spark, rows, ITEM_SCHEMA), 50
    )
    assert collect_sorted_rows(
        store.merged(), *expected_df.columns
    ) == collect_sorted_rows(expected_df)

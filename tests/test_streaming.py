"""Check that each streaming job matches its batch equivalent, including after a mid-batch failure and restart."""

import itertools
import math
import random
from collections import Counter
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from outskirts.operators import comparison, frequent, grid, sampling
from outskirts.parameters import FrequencyTarget
from outskirts.sources.tables import SCHEMAS
from outskirts.sources.versioned import AppendTable
from outskirts.streaming import items, points
from outskirts.streaming.comparison import MethodComparison, PrefixSummaries
from tests import brute_force
from tests.support import (
    ITEM_SCHEMA,
    POINT_SCHEMA,
    FileStreamSource,
    create_dataframe,
    collect_sorted_rows,
    generate_skewed_items,
    generate_mixed_density_points,
)

TARGET = FrequencyTarget(phi=0.07, epsilon=0.06, delta=0.1)
PORT_KEY = {"port": "int"}

# Daylight saving time starts on the second day in the session time zone.
START_TIME = datetime(2025, 3, 8)


@pytest.fixture
def run_with_crash(spark, tmp_path, monkeypatch):
    """Crash a job right after a table write (by default, the first write of its second batch), then restart it."""

    def run(make_job, schema, batches, crash_batch_id=1, crash_table_suffix=""):
        stream = FileStreamSource(spark, tmp_path / "inbox", schema).deliver(*batches)
        original_write = AppendTable.write

        def write_then_crash(table, version, *args):
            written = original_write(table, version, *args)
            if version == crash_batch_id and table.path.endswith(crash_table_suffix):
                raise OSError("the machine was lost")
            return written

        with monkeypatch.context() as patch:
            patch.setattr(AppendTable, "write", write_then_crash)
            with pytest.raises(StreamingQueryException, match="the machine was lost"):
                make_job(str(tmp_path / "job")).run(stream)
        job = make_job(str(tmp_path / "job"))
        job.run(stream)
        return job

    return run


def split_into_batches(rows, *boundaries):
    return [
        rows[start:end] for start, end in itertools.pairwise([0, *boundaries, None])
    ]


def test_ingest_deduplicates_redelivered_lines(spark, run_with_crash):
    # The malformed lines are synthetic test data.
    lines = [
        (seq, 1, line, START_TIME)
        for seq, line in enumerate(["7", " 07", "junk", None, "-3", "1e3"])
    ]
    job = run_with_crash(
        lambda job_dir: items.ItemIngest(spark, job_dir),
        SCHEMAS["item_lines"],
        [lines[:3] * 2, lines[2:5], lines],
    )
    assert collect_sorted_rows(job.result()) == [
        (0, 1, 7, START_TIME),
        (1, 1, 7, START_TIME),
        (4, 1, -3, START_TIME),
    ]
    assert collect_sorted_rows(job.quarantine.read()) == [
        (2, 1, "junk"),
        (3, 1, None),
        (5, 1, "1e3"),
    ]


def test_first_items_are_numbered_across_batches(spark, run_with_crash):
    rows = generate_skewed_items(1, 100)
    batches = [batch[::-1] for batch in split_into_batches(rows, 10, 45, 45, 90)]
    job = run_with_crash(
        lambda job_dir: items.FirstItems(spark, job_dir, 70), ITEM_SCHEMA, batches
    )
    assert job.is_complete()
    assert collect_sorted_rows(job.result()) == [
        (row_number, seq, item)
        for row_number, (seq, _, item) in enumerate(rows[:70], 1)
    ]


def test_unbounded_stream_stops_at_exactly_n_items(spark, tmp_path):
    stream = FileStreamSource(spark, tmp_path / "inbox", ITEM_SCHEMA).deliver(
        *split_into_batches(generate_skewed_items(2, 20), 10)
    )
    for _ in range(2):
        job = items.FirstItems(spark, str(tmp_path / "job"), 20)
        assert job.run(stream, processingTime="0 seconds").count() == 20
        assert not spark.streams.active


def test_first_items_rejects_out_of_order_batches(spark, tmp_path):
    stream = FileStreamSource(spark, tmp_path / "inbox", ITEM_SCHEMA).deliver(
        *reversed(split_into_batches(generate_skewed_items(3, 20), 10))
    )
    with pytest.raises(StreamingQueryException, match="seq order"):
        items.FirstItems(spark, str(tmp_path / "job"), 15).run(stream)


def test_counts_are_readable_after_each_batch(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "inbox", ITEM_SCHEMA)
    expected_counts = Counter()
    for batch in split_into_batches(generate_skewed_items(4, 300), 100, 200):
        expected_counts.update(item for _, _, item in batch)
        counts_df = items.RunningCounts(spark, str(tmp_path / "job")).run(
            source.deliver([*batch, (0, 1, None)])
        )
        assert collect_sorted_rows(counts_df) == sorted(expected_counts.items())


def test_uses_rocksdb_state_store_without_changing_session_config(spark, tmp_path):
    stream = FileStreamSource(spark, tmp_path / "inbox", ITEM_SCHEMA).deliver(
        generate_skewed_items(4, 30)
    )
    query = items.RunningCounts(spark, str(tmp_path / "job")).start(stream)
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_batches_clean_up_temporary_tables(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("outskirts-*/*"))
    stream = FileStreamSource(spark, tmp_path / "inbox", POINT_SCHEMA).deliver(
        *split_into_batches(generate_mixed_density_points(5, 60), 30)
    )
    assert (
        points.RunningGrid(spark, str(tmp_path / "job"), 1.0, 5).run(stream).count() > 0
    )
    assert set(checkpoint_dir.glob("outskirts-*/*")) == paths_before


def test_counts_recover_after_crash(spark, run_with_crash):
    rows = generate_skewed_items(5)
    job = run_with_crash(
        lambda job_dir: items.RunningCounts(spark, job_dir, PORT_KEY),
        ITEM_SCHEMA,
        split_into_batches(rows, 300, 600),
    )
    assert collect_sorted_rows(job.result()) == collect_sorted_rows(
        frequent.item_counts(create_dataframe(spark, rows, ITEM_SCHEMA), ["port"])
    )


def test_reservoir_matches_batch_sample_regardless_of_arrival_order(
    spark, run_with_crash
):
    rows = generate_skewed_items(6)
    job = run_with_crash(
        lambda job_dir: items.RunningReservoir(spark, job_dir, 40),
        ITEM_SCHEMA,
        split_into_batches(rows, 5, 700)[::-1],
    )
    expected_df = sampling.reservoir_sample(
        create_dataframe(spark, rows, ITEM_SCHEMA), 40
    )
    assert collect_sorted_rows(job.result()) == collect_sorted_rows(
        expected_df, "slot", "seq", "item"
    )


def test_sticky_counts_match_batch_result(spark, run_with_crash):
    rows = generate_skewed_items(7)
    job = run_with_crash(
        lambda job_dir: items.RunningStickyCounts(spark, job_dir, 900, TARGET),
        ITEM_SCHEMA,
        split_into_batches(rows, 7, 500),
    )
    assert collect_sorted_rows(job.result()) == collect_sorted_rows(
        sampling.sticky_counts(create_dataframe(spark, rows, ITEM_SCHEMA), 900, TARGET)
    )


def test_open_ended_counters_find_items_that_are_frequent_only_early_or_late(
    spark, run_with_crash
):
    rng = random.Random(8)
    values = [-1] * 205 + [rng.randrange(25) for _ in range(590)] + [-2] * 205
    rows = [(seq, 1, item) for seq, item in enumerate(values)]
    batches = split_into_batches(
        [(-seq, 2, seq) for seq in range(1, 51)] + rows, 300, 550, 800
    )
    job = run_with_crash(
        lambda job_dir: items.OpenEndedFrequentItems(
            spark, job_dir, 0.2, 0.1, PORT_KEY
        ),
        ITEM_SCHEMA,
        batches,
    )
    assert collect_sorted_rows(job.result(), "port", "item", "n") == [
        (1, -2, 1000),
        (1, -1, 1000),
    ]
    assert all(
        205 - 100 <= count <= 205
        for (count,) in collect_sorted_rows(job.result(), "estimated_count")
    )
    assert job.counters.read().count() <= 2 * 11


def test_late_rows_update_and_retract_window_results(spark, run_with_crash):
    rng = random.Random(9)
    rows = [
        (
            seq,
            1,
            rng.randrange(4),
            START_TIME + timedelta(minutes=30 * rng.randrange(44, 60)),
        )
        for seq in range(90)
    ]
    job = run_with_crash(
        lambda job_dir: items.WindowedFrequentItems(
            spark, job_dir, 0.35, timedelta(hours=3), timedelta(hours=1)
        ),
        SCHEMAS["stream_items"],
        split_into_batches([*rows, (99, 1, 1, None)], 6, 80),
    )
    counts = Counter(
        (ts.replace(minute=0) - timedelta(hours=offset), item)
        for _, _, item, ts in rows
        for offset in range(3)
    )
    window_totals = Counter(start for start, _ in counts.elements())
    expected = [
        (start, item, count, window_totals[start])
        for (start, item), count in counts.items()
    ]
    assert collect_sorted_rows(job.result()) == sorted(
        row for row in expected if row[2] >= 0.35 * row[3]
    )


@pytest.mark.parametrize(
    "crash",
    [(1, "quarantine"), (1, "counts"), (1, "folded"), (2, "sample"), (2, "counts")],
)
def test_compared_methods_process_same_stream_prefix(
    spark, run_with_crash, monkeypatch, crash
):
    monkeypatch.setattr("outskirts.streaming.comparison.COMPACT_EVERY", 2)
    rows = generate_skewed_items(10)
    # The malformed line is synthetic test data.
    lines = [
        (-(2**30), 1, "junk", START_TIME),
        *((seq, port, f" {item:+}", START_TIME) for seq, port, item in rows),
    ]
    lengths_df = create_dataframe(spark, [(1, 500), (2, 90)], "port int, n bigint")
    batches = [batch + lines[:9] for batch in split_into_batches(lines, 200, 500)]
    job = run_with_crash(
        lambda job_dir: MethodComparison(spark, job_dir, lengths_df, TARGET),
        SCHEMAS["item_lines"],
        batches,
        *crash,
    )

    prefix_df = create_dataframe(
        spark,
        [r for r in rows if r[1] == 1][:500] + [r for r in rows if r[1] == 2][:90],
        ITEM_SCHEMA,
    )
    expected_dfs = (
        frequent.item_counts(prefix_df, ["port"]),
        sampling.reservoir_sample(prefix_df, 15, ["port"]),
        sampling.sticky_counts(prefix_df, lengths_df, TARGET, ["port"]),
    )
    assert collect_sorted_rows(job.result()) == collect_sorted_rows(
        comparison.compare_methods(*expected_dfs, lengths_df, TARGET, ["port"])
    )
    assert collect_sorted_rows(job.quarantine.read(), "line") == [("junk",)]
    item_summary_df = PrefixSummaries.result(job)
    assert collect_sorted_rows(
        item_summary_df.selectExpr("explode(drawn_seqs)")
    ) == collect_sorted_rows(expected_dfs[1], "seq")
    assert collect_sorted_rows(
        item_summary_df.dropna(), *expected_dfs[2].columns
    ) == collect_sorted_rows(expected_dfs[2])


def test_prefix_summaries_rejects_out_of_order_batches(spark, tmp_path):
    stream = FileStreamSource(spark, tmp_path / "inbox", SCHEMAS["item_lines"]).deliver(
        [(5, 1, "7", START_TIME)], [(4, 1, "7", START_TIME)]
    )
    with pytest.raises(StreamingQueryException, match="seq order"):
        PrefixSummaries(
            spark,
            str(tmp_path / "job"),
            create_dataframe(spark, [(1, 9)], "port int, n int"),
            TARGET,
        ).run(stream)


@pytest.mark.parametrize(
    "make_job, column, expected",
    [
        (items.RunningCounts, "item_count", [("07", 1), ("7", 2)]),
        (
            partial(items.RunningReservoir, size=5),
            "seq",
            [("07", 1), ("7", 0), ("7", 2)],
        ),
        (
            partial(items.RunningStickyCounts, n=3, target=TARGET),
            "sticky_count",
            [("07", 1), ("7", 2)],
        ),
    ],
)
def test_preserves_distinct_string_items_and_null_group_keys(
    spark, tmp_path, make_job, column, expected
):
    source = FileStreamSource(
        spark, tmp_path / "inbox", "seq bigint, port int, item string"
    )
    stream = source.deliver([(0, None, "7"), (1, None, "07")], [(2, None, "7")])
    job = make_job(spark, str(tmp_path / "job"), by=PORT_KEY, item_type="string")
    assert collect_sorted_rows(job.run(stream), "item", column) == expected


def test_job_cannot_resume_with_different_parameters(spark, tmp_path):
    stream = FileStreamSource(spark, tmp_path / "inbox", ITEM_SCHEMA).deliver(
        generate_skewed_items(11, 10)
    )
    items.RunningReservoir(spark, str(tmp_path / "job"), 5, seed=1).run(stream)
    with pytest.raises(ValueError, match="cannot resume"):
        items.RunningReservoir(spark, str(tmp_path / "job"), 5, seed=2).run(stream)


def make_batches_with_duplicates(rows, seed):
    """Shuffle rows into three batches, with duplicates within and across batches."""
    first, second, third = split_into_batches(
        random.Random(seed).sample(rows, len(rows)), len(rows) // 2, len(rows) - 9
    )
    return [first + first[:5], second + first[:20], third + second[:3]]


def test_running_grid_matches_batch_result(spark, run_with_crash):
    rows = generate_mixed_density_points(12)
    batches = make_batches_with_duplicates(
        [*rows, (1, math.nan, 0.0), (2, None, 0.0)], 12
    )
    job = run_with_crash(
        lambda job_dir: points.RunningGrid(spark, job_dir, 1.0, 5),
        POINT_SCHEMA,
        batches,
    )
    assert collect_sorted_rows(job.result()) == brute_force.classified_cells(
        rows, 1.0, 5
    )
    assert job.cells.changes.read_versions([2]).count() < job.result().count() / 2


def test_screening_matches_batch_result(spark, run_with_crash):
    background_df = create_dataframe(spark, generate_mixed_density_points(13))
    rows = generate_mixed_density_points(14, 120)
    job = run_with_crash(
        lambda job_dir: points.PointScreening(spark, job_dir, background_df, 1.0, 5),
        POINT_SCHEMA,
        make_batches_with_duplicates(rows, 1),
    )
    expected_df = grid.label_against_background(
        create_dataframe(spark, rows), grid.cell_counts(background_df, 1.0), 1.0, 5
    )
    assert collect_sorted_rows(job.result()) == collect_sorted_rows(
        expected_df, "point_id", "n3", "n7", "status"
    )


@pytest.mark.parametrize("screening", [False, True])
def test_batch_prunes_unaffected_region_partitions(spark, tmp_path, screening):
    clustered_points = [(n, 5000.0 * (n // 3) + 100, 100.0) for n in range(30)]
    source = FileStreamSource(spark, tmp_path / "inbox", POINT_SCHEMA)
    job_dir = tmp_path / "job"
    make_job = (
        partial(
            points.PointScreening, background=create_dataframe(spark, clustered_points)
        )
        if screening
        else points.RunningGrid
    )
    job = make_job(spark, str(job_dir), distance=1.0, max_neighbors=5)
    job.run(source.deliver(clustered_points))

    # Corrupt the files in the other region partitions so that reading any of them fails the batch.
    other_region_files = [
        file
        for file in job_dir.glob("**/region=*/*.parquet")
        if min(pq.read_table(file)[0].to_pylist()) > 1000
    ]
    assert len(other_region_files) > 5
    for file in other_region_files:
        file.write_bytes(b"not a table")
    job.run(source.deliver([(99, 100.0, 100.0)]))
    output_table = job.screened if screening else job.cells.changes
    assert collect_sorted_rows(output_table.read_versions([1]), "n3") == [(4,)]


def test_late_points_update_and_retract_outlier_flags(spark, run_with_crash):
    rng = random.Random(15)
    lookback = timedelta(hours=24)
    rows = [
        (*point, START_TIME + timedelta(hours=4 * rng.randrange(20)))
        for point in generate_mixed_density_points(15)
    ]
    job = run_with_crash(
        lambda job_dir: points.TrailingOutliers(spark, job_dir, 1.0, 3, lookback),
        f"{POINT_SCHEMA}, seen_at timestamp_ntz",
        make_batches_with_duplicates([*rows, (1, 0.0, 0.0, None)], 15),
    )
    ball_sizes = {
        p: sum(
            brute_force.dist2(p, q) <= 1 and p[3] - lookback < q[3] <= p[3]
            for q in rows
        )
        for p in rows
    }
    assert collect_sorted_rows(job.result()) == sorted(
        (*point, size) for point, size in ball_sizes.items() if size <= 3
    )
    assert job.flags.changes.read().filter("is_deleted").count() > 0


def test_running_centers_cover_all_points_with_bounded_state(spark, run_with_crash):
    rng, ids = random.Random(16), itertools.count()
    batches = [
        [(next(ids), rng.gauss(0, scale), rng.gauss(scale, scale)) for _ in range(700)]
        for scale in (1e-12, 1, 30, 0.1)
    ]
    job = run_with_crash(
        lambda job_dir: points.RunningCenters(spark, job_dir, 3), POINT_SCHEMA, batches
    )
    rows = [point for batch in batches for point in batch]
    centers = collect_sorted_rows(job.result())
    (radius_bound,) = {center[3] for center in centers}
    assert len(centers) == 3
    assert {center[:3] for center in centers} <= set(rows)
    optimal_radius_lower_bound = (
        brute_force.radius(rows, brute_force.farthest_first(rows, 3)) / 2
    )
    assert (
        brute_force.radius(rows, centers)
        <= radius_bound
        <= 4 * optimal_radius_lower_bound
    )
    assert job.kept.read().count() <= 100 * 3


def test_running_centers_are_exact_with_few_distinct_locations(spark, tmp_path):
    stream = FileStreamSource(spark, tmp_path / "inbox", POINT_SCHEMA).deliver(
        [(4, 0.0, 1.0), (5, -0.0, 1.0)], [], [(3, 2.0, 1.0)]
    )
    centers_df = points.RunningCenters(spark, str(tmp_path / "job"), 2).run(stream)
    assert collect_sorted_rows(centers_df) == [(3, 2.0, 1.0, 0.0), (4, 0.0, 1.0, 0.0)]

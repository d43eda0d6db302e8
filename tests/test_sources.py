import os

import pytest

from outskirts.sources.item_streams import parse_item_lines, read_socket_lines
from outskirts.sources.point_files import (
    check_point_files,
    parse_point_lines,
    read_point_lines,
    read_points,
)
from outskirts.sources.tables import load_points
from outskirts.sources.versioned import AppendTable, KeyedTable, SnapshotTable
from tests.support import create_dataframe, get_executed_plan, collect_sorted_rows

# The malformed lines in this file are synthetic test data.
POINT_LINES = {
    "1,2": (1.0, 2.0),
    " +.5\t,\t-7. ": (0.5, -7.0),
    "-0.0,1E-400": (0.0, 0.0),
    "0012.5e+1,999999999.9": (125.0, 999999999.9),
    "0.1000000000000000055511151231257827021181,2": (0.1, 2.0),
    **dict.fromkeys([None, "", " \t "], "blank"),
    **dict.fromkeys(
        ["1", "1,2,3", "1,2,", "1;2", "\N{NO-BREAK SPACE}"], "not two fields"
    ),
    **dict.fromkeys(
        ["x,y", "1,", ".,1", "1e,1", '"1","2"', "NaN,1", "1,inf", "0x1p3,1"],
        "not a decimal number",
    ),
    **dict.fromkeys(
        ["1d,2f", "1,2\n", "1 1,2", "\N{MINUS SIGN}1,2", "9" * 30_000 + "x,1"],
        "not a decimal number",
    ),
    **dict.fromkeys(["1e9,0", "0,-3.4e38", "1e400,0"], "coordinate out of range"),
}
ITEM_LINES = {
    **dict.fromkeys(["7", "07", " +7", "7\t", "0" * 40 + "7"], 7),
    "-0": 0,
    "9007199254740993": 2**53 + 1,
    "9223372036854775807": 2**63 - 1,
    "-9223372036854775808": -(2**63),
    **dict.fromkeys(
        [
            None,
            "",
            "+",
            "12.0",
            "12e2",
            "0x1f",
            "1 2",
            "7\n",
            "7L",
            "\N{ARABIC-INDIC DIGIT SEVEN}",
        ]
    ),
    **dict.fromkeys(["9223372036854775808", "-9223372036854775809", "9" * 30_000]),
}


@pytest.fixture(params=["true", "false"])
def ansi_mode(request, spark):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def test_point_lines_are_parsed_strictly(spark, ansi_mode):
    parsed_df = parse_point_lines(
        create_dataframe(spark, enumerate(POINT_LINES), "line_id bigint, line string")
    )
    actual = [
        (r.x, r.y) if r.kind == "point" else r.reason or r.kind
        for r in parsed_df.orderBy("line_id").collect()
    ]
    assert actual == list(POINT_LINES.values())


def test_item_lines_are_parsed_strictly(spark, ansi_mode):
    assert (
        dict(
            collect_sorted_rows(
                parse_item_lines(
                    create_dataframe(spark, zip(ITEM_LINES), "line string")
                )
            )
        )
        == ITEM_LINES
    )


def test_read_points_skips_blank_lines_and_assigns_unique_ids(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"1,2\r\n\r\n1,2\r\n")
    (tmp_path / "b.csv").write_text("3,4")
    points_df = read_points(spark, str(tmp_path), partitions=5)
    assert collect_sorted_rows(points_df, "x", "y") == [
        (1.0, 2.0),
        (1.0, 2.0),
        (3.0, 4.0),
    ]
    assert points_df.select("point_id").distinct().count() == 3


def test_malformed_lines_are_rejected_or_quarantined(spark, tmp_path):
    path = tmp_path / "points.csv"
    path.write_text("1,2\n\nNaN,1\nx\n")
    with pytest.raises(ValueError, match="points.csv"):
        read_points(spark, str(path))
    assert read_points(spark, str(path), quarantine=str(tmp_path / "bad")).count() == 1
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "bad")), "line") == [
        ("NaN,1",),
        ("x",),
    ]
    assert collect_sorted_rows(
        check_point_files(read_point_lines(spark, str(path))).drop("file_name")
    ) == [(4, 1, 1, 2, 3, False)]


def test_socket_stream_schema_matches_other_line_streams(spark):
    lines_df = read_socket_lines(spark, "stream.invalid", 9101)
    assert lines_df.isStreaming
    assert lines_df.dtypes == [
        ("port", "int"),
        ("line", "string"),
        ("origin", "string"),
    ]


def test_load_points_pushes_down_coordinate_filter_and_prunes_columns(spark, tables):
    scan = get_executed_plan(load_points(spark, tables)).split("FileScan")[1]
    assert "GreaterThan(x,-1.0E9)" in scan
    assert "seen_at" not in scan


def test_version_writes_are_idempotent_and_atomic(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    assert table.read().count() == 0
    assert table.write(0, spark.range(2))
    assert not table.write(0, spark.range(50))
    with pytest.raises(Exception, match="lost"):
        table.write(
            1, spark.range(9).selectExpr("IF(id = 8, raise_error('lost'), id) AS id")
        )
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.read.parquet(str(tmp_path)), "id")
        == [(0,), (1,)]
    )


def test_retention_preserves_snapshots_from_earlier_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(SnapshotTable, "KEPT_VERSIONS", 2)
    SnapshotTable(spark, str(tmp_path), "id bigint").write(0, spark.range(0))
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    for version in range(1, 5):
        table.write(version, spark.range(version))
    assert table.versions() == [0, 3, 4]
    assert (table.read().count(), table.read(before=4).count()) == (4, 3)


def test_keyed_table_applies_upserts_and_deletes_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "COMPACT_EVERY", 3)
    table = KeyedTable(spark, str(tmp_path), "key int, value int", ["key"])
    expected_states = [{}]
    for version in range(8):
        changes = {
            key % 6: None if key % 4 == 0 else version
            for key in range(3 * version, 3 * version + 4)
        }
        table.upsert(
            version,
            create_dataframe(spark, changes.items(), "key int, value int"),
            delete_if="value IS NULL",
        )
        expected_states.append(
            {
                key: value
                for key, value in (expected_states[-1] | changes).items()
                if value is not None
            }
        )
    assert [
        collect_sorted_rows(table.read(before=version)) for version in range(9)
    ] == [sorted(s.items()) for s in expected_states]
    assert {"version=2", "version=5"} <= set(os.listdir(tmp_path / "compacted"))

import os
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from outskirts.plans import joins, scratch
from outskirts.plans.ranking import (
    KeyRange,
    take_first_rows,
    keys_at_ranks,
    number_rows,
    select_keys,
    top_per_group,
)
from tests.support import create_dataframe, get_executed_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(3000, numPartitions=4).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 200) AS key"
    )


@pytest.fixture
def table(spark):
    return spark.range(300).selectExpr("id DIV 2 AS key", "id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(skewed, table, how):
    condition = F.expr("(id + value) % 5 > 1")
    salted_df = joins.salted_join(
        skewed, table, ["key"], how, condition, rows_per_salt=50
    )
    unsalted_df = skewed.join(
        table.withColumnRenamed("key", "other"), F.expr("key = other") & condition, how
    )
    assert "_salt" in get_executed_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        unsalted_df.drop("other")
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed, table):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = joins.salted_join(skewed, table, ["key"], rows_per_salt=50)
        partition_counts = (
            joined_df.filter("key = 0")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert (
        max(row["count"] for row in partition_counts)
        < sum(row["count"] for row in partition_counts) / 2
    )


def test_keys_below_skew_threshold_are_not_salted(skewed, table):
    assert "_salt" not in get_executed_plan(joins.salted_join(skewed, table, ["key"]))


def test_lookup_join_broadcasts_only_within_row_limit(skewed, table, monkeypatch):
    broadcast_join_df = joins.lookup_join(skewed, table, ["key"])
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 299)
    fallback_join_df = joins.lookup_join(skewed, table, ["key"])
    assert "broadcast" in broadcast_join_df._jdf.queryExecution().analyzed().toString()
    assert (
        "broadcast" not in fallback_join_df._jdf.queryExecution().analyzed().toString()
    )
    assert collect_sorted_rows(broadcast_join_df) == collect_sorted_rows(
        fallback_join_df
    )


def test_prefilter_is_noop_when_keys_exceed_broadcast_limit(skewed, table, monkeypatch):
    assert collect_sorted_rows(
        joins.prefilter(skewed, table, ["key"])
    ) == collect_sorted_rows(skewed.filter("key < 150"))
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 149)
    assert joins.prefilter(skewed, table, ["key"]) is skewed


def test_materialize_by_size_writes_large_table_to_disk(table, monkeypatch):
    assert joins.materialize_by_size(table).isLocal()
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 299)
    materialized_df = joins.materialize_by_size(table)
    assert materialized_df.inputFiles()
    assert collect_sorted_rows(materialized_df) == collect_sorted_rows(table)


@pytest.mark.parametrize(
    "use",
    [
        joins.materialize_by_size,
        lambda df: joins.lookup_join(df.sparkSession.range(9), df, ["id"]),
    ],
)
def test_table_above_broadcast_limit_is_computed_once(spark, monkeypatch, use):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 100)
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    use(spark.range(300, numPartitions=2).mapInArrow(count_rows, "id bigint")).collect()
    assert rows_computed.value == 300


def test_blocked_join_handles_hot_key_on_both_sides(skewed):
    right_df = skewed.toDF("other_id", "key")
    condition = F.expr("(id + other_id) % 97 = 0")
    joined_df = joins.blocked_join(
        skewed, right_df, ["key"], condition, rows_per_block=200
    )
    assert "_other_salt" in get_executed_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(right_df, "key").filter(condition), "id", "key", "other_id"
    )


@pytest.mark.parametrize("k", [0, 3, 200, 1001])
def test_top_per_group(skewed, k):
    rows = collect_sorted_rows(skewed)
    expected = [
        (row_id, key, rank)
        for key in range(200)
        for rank, row_id in enumerate(
            sorted((i for i, row_key in rows if row_key == key), reverse=True)[:k], 1
        )
    ]
    assert collect_sorted_rows(
        top_per_group(skewed, ["key"], [F.desc("id")], k)
    ) == sorted(expected)


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in get_executed_plan(
        top_per_group(skewed, ["key"], ["id"], 3)
    )


@pytest.mark.parametrize("max_broadcast_rows", [1, 1000])
def test_row_numbering_over_full_bigint_range(spark, monkeypatch, max_broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rng = random.Random(1)
    keys = {-(2**63), -1, 0, 2**20 - 1, 2**20, 2**42, 2**63 - 1}
    keys |= {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (8, 22, 44, 62)
        for _ in range(40)
    }
    df = create_dataframe(
        spark, [(key, key % 2) for key in keys], "seq bigint, side int"
    )
    keys_by_side = [sorted(key for key in keys if key % 2 == side) for side in (0, 1)]

    assert collect_sorted_rows(number_rows(df, "seq", [], "n"), "n", "seq") == list(
        enumerate(sorted(keys), 1)
    )
    expected = [
        (side, n, key) for side in (0, 1) for n, key in enumerate(keys_by_side[side], 1)
    ]
    assert (
        collect_sorted_rows(number_rows(df, "seq", ["side"], "n"), "side", "n", "seq")
        == expected
    )
    limited_df = number_rows(
        df.withColumn("last", F.expr("30 + 11 * side")),
        "seq",
        ["side"],
        "n",
        up_to="last",
    )
    assert collect_sorted_rows(limited_df, "side", "n", "seq") == [
        row for row in expected if row[1] <= 30 + 11 * row[0]
    ]
    ranks_df = create_dataframe(
        spark,
        [(side, n) for side in (0, 1, 7) for n in range(1, 200)],
        "side int, n bigint",
    )
    assert (
        collect_sorted_rows(keys_at_ranks(df, "seq", ["side"], ranks_df, "n"))
        == expected
    )
    key_ranges = {
        side: KeyRange(keys_by_side[side][0], keys_by_side[side][-1], 40)
        for side in (0, 1)
    }
    assert select_keys(df, "seq", "side", key_ranges) == {
        side: keys_by_side[side][39] for side in (0, 1)
    }
    assert collect_sorted_rows(take_first_rows(df, [F.desc("seq")], 50), "seq") == [
        (key,) for key in sorted(keys)[-50:]
    ]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_df, n_rows = scratch.materialize_counted(spark.range(5))
        path = scoped_df.inputFiles()[0].removeprefix("file://")
        assert n_rows == 5
        assert path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert not os.path.exists(path)
    assert unscoped_df.count() == 3


def test_releases_scratch_keeps_only_tables_referenced_by_result(spark):
    @scratch.releases_scratch
    def run_operator():
        final_df = scratch.materialize(scratch.materialize(spark.range(3)))
        return joins.lookup_join(
            final_df, scratch.materialize(spark.range(7, 8).toDF("total")), []
        )

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*/*"))
    assert collect_sorted_rows(run_operator()) == [(0, 7), (1, 7), (2, 7)]
    assert len(set(checkpoint_dir.glob("*/*")) - existing_paths) == 2


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "table"
        )

import math
import random

import pytest

from outskirts.llm import queries, search
from tests.support import (
    assert_matches_sql,
    create_dataframe,
    get_executed_plan,
    collect_sorted_rows,
    write_tables,
)

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_knn(query_vectors, vectors, k, skip_own_id=True):
    rows = []
    for query_id, query in sorted(query_vectors):
        candidates = [
            (vec_id, vector)
            for vec_id, vector in vectors
            if vec_id != query_id or not skip_own_id
        ]
        top_k = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )[:k]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return rows


@pytest.mark.parametrize(
    "rows_per_shard, k, skip_own_id",
    [(30, 5, True), (10_000, 1, False), (70, 500, True)],
)
def test_matches_brute_force_on_sparse_ragged_vectors_with_ties(
    spark, monkeypatch, rows_per_shard, k, skip_own_id
):
    monkeypatch.setattr(search, "ROWS_PER_SHARD", rows_per_shard)
    monkeypatch.setattr(search, "QUERIES_PER_BLOCK", 7)
    rng = random.Random(k)
    vectors = [
        (
            n - 50,
            rng.choices([0, 0, 0, 1, -2], k=rng.randint(0, 6)) if n % 3 else [1, 1],
        )
        for n in range(200)
    ]
    vectors += [
        (2**62, [2**31 + 1, 1]),
        (2**62 + 1, [2**31 + 1, 2]),
        (2**62 + 2, [2**31 + 1, 3]),
    ]
    query_vectors = vectors[::5]
    result = search.top_inner_products(
        create_dataframe(spark, query_vectors, VECTOR_SCHEMA),
        create_dataframe(spark, vectors, VECTOR_SCHEMA),
        k,
        skip_own_id,
    )
    assert collect_sorted_rows(result) == brute_force_knn(
        query_vectors, vectors, k, skip_own_id
    )


@pytest.mark.parametrize("largest", [3, 7_327, 7_328, 10**8])
def test_sparse_and_dense_dimensions_around_int32_score_limit(spark, largest):
    rng = random.Random(largest)
    densities = [1.0, 0.5, 0.1, 0.02] * 10
    vectors = [
        (
            n,
            [
                rng.randint(-largest, largest) * (rng.random() < density)
                for density in densities
            ],
        )
        for n in range(900)
    ]
    vectors += [(900, [largest] * 40), (901, [largest] * 40), (902, [-largest] * 40)]
    query_vectors = vectors[::100]
    result = search.top_inner_products(
        create_dataframe(spark, query_vectors, VECTOR_SCHEMA),
        create_dataframe(spark, vectors, VECTOR_SCHEMA),
        5,
    )
    assert collect_sorted_rows(result) == brute_force_knn(query_vectors, vectors, 5)


def test_high_dimensional_vectors_use_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(search, "COMPONENTS_PER_PART", 1000)
    _, n_rows, n_partitions = search._materialize_vectors(
        create_dataframe(spark, [(n, [1] * 250) for n in range(40)], VECTOR_SCHEMA),
        rows_per_part=20,
    )
    assert (n_rows, n_partitions) == (40, 10)


def test_handles_nulls_duplicates_overflow_and_conflicting_columns(spark):
    rows = [
        (1, [1]),
        (1, [1]),
        (2, [2]),
        (2, [3]),
        (None, [9]),
        (3, None),
        (4, [1, None]),
        (5, [2**32]),
    ]
    vectors = create_dataframe(
        spark,
        [(*row, "s", "b") for row in rows],
        f"{VECTOR_SCHEMA}, score string, block string",
    )
    assert collect_sorted_rows(search.top_inner_products(vectors, vectors, 5)) == [
        (1, 1, 2, 3),
        (2, 1, 1, 3),
    ]


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_row_df = create_dataframe(spark, [(1, [1])], VECTOR_SCHEMA)
    empty_df = create_dataframe(spark, [], VECTOR_SCHEMA)
    assert all(
        search.top_inner_products(*inputs, 5).collect() == []
        for inputs in [
            (single_row_df, empty_df),
            (empty_df, single_row_df),
            (single_row_df, single_row_df),
        ]
    )


def test_matches_sql_on_edge_case_embeddings(spark, tmp_path):
    edge_case_vectors = [
        None,
        [],
        [math.nan],
        [math.inf, 1.0],
        [-math.inf],
        [None],
        [-0.001, 0.001],
        [0.0, -0.0],
        [1.0, -0.5],
    ] * 2
    folder = write_tables(
        tmp_path,
        embeddings=[
            (25 * n - 100, vector) for n, vector in enumerate(edge_case_vectors)
        ],
    )
    assert_matches_sql(
        queries.nearest_embeddings(spark, folder),
        folder,
        queries.NEAREST_EMBEDDINGS_SQL,
    )


def test_matches_sql_on_stored_embeddings(spark, tables):
    result = queries.nearest_embeddings(spark, tables)
    assert "Join" not in get_executed_plan(
        result
    ) and "Cartesian" not in get_executed_plan(result)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_matches_sql(result, tables, queries.NEAREST_EMBEDDINGS_SQL)

"""Check every predefined query against its reference SQL, on the stored tables and on small edge-case tables."""

import math
import random
from datetime import datetime

import pytest

from outskirts.queries import centers, grid, items, outliers, requests, upkeep
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    generate_skewed_items,
    generate_mixed_density_points,
    write_tables,
)
from tests.test_sources import ITEM_LINES, POINT_LINES

pytestmark = pytest.mark.filterwarnings("ignore:the stream end")


def collect_sql_query_params(*modules):
    return [
        pytest.param(
            getattr(module, name.removesuffix("_SQL").lower()),
            sql,
            id=name.removesuffix("_SQL").lower(),
        )
        for module in modules
        for name, sql in vars(module).items()
        if name.endswith("_SQL")
    ]


QUERIES_WITH_SQL = collect_sql_query_params(
    grid, outliers, centers, items, upkeep, requests
)


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    """Write synthetic tables with nulls, non-finite values, negative IDs, ties, duplicates and malformed requests."""
    rng = random.Random(0)

    def random_timestamp():
        return rng.choice(
            [
                None,
                *(
                    datetime(2025, 3, day, hour)
                    for day in (8, 9, 10, 13)
                    for hour in (0, 2, 23)
                ),
            ]
        )

    def make_point_rows(rows):
        return [
            (point_id, rng.choice([None, 1, 1, 1, -2]), x, y, random_timestamp())
            for point_id, x, y in rows
        ]

    def generate_scaled_points(seed, size):
        return [
            (point_id, x / 50, y / 50)
            for point_id, x, y in generate_mixed_density_points(seed, size)
        ]

    invalid_points = [
        (1, None, 0.0),
        (2, math.nan, 0.0),
        (3, 0.0, -math.inf),
        (4, -3.4e38, 1.0),
        (5, 1e9, 0.0),
    ]
    stored_points = (
        generate_scaled_points(1, 450)
        + invalid_points
        + [(6, 999_999_999.9, -999_999_999.9)]
    )
    corrections = [(i, x + 0.01, y) for i, x, y in stored_points[:450:15]] + [
        (1, 0.3, 0.3),
        (6, math.nan, 0.0),
    ]
    feed = [
        (*row, datetime(2025, 3, rng.randint(14, 18)))
        for row in make_point_rows(generate_scaled_points(2, 120) + corrections)
    ]
    texts = [*ITEM_LINES, *(str(item) for _, _, item in generate_skewed_items(3, 150))]
    lines = [
        (3 * seq - 40, seq % 2, text, datetime(2025, 3, 14))
        for seq, text in enumerate(texts)
    ]
    sites = [("a", 0.0, 0.0)] * 2 + [
        ("A", 0.4, 0.0),
        ("a ", 0.44, 0.0),
        ("A", None, 1.0),
        ("", math.nan, 1.0),
    ]
    args_by_job = {
        "outliers": [
            "0.02|10|5|2",
            "1e-6|1|0|1",
            "1e6|999999999|5|2",
            "1e7|10|5|2",
            "0.02 |10|5|2",
            "0.02|10\n|5|2",
        ],
        "centers": [
            "0|007|3",
            "1|999999999|999999999",
            "1|7|0",
            "1|+7|3",
            "1|7|3|1",
            "1|1234567890|3",
        ],
        "frequent": [
            "100|.07|0.06|0.1|1",
            "999999|1e-2|.5|.5|02",
            "5|0.5|0.1|0.1|99999999999",
            "5|1e-400|0.1|0.1|1",
        ],
    }
    runs = [
        (job, args)
        for job in args_by_job
        for args in (
            [],
            ["1", None, "1"],
            *(text.split("|") for text in args_by_job[job]),
        )
    ]
    vectors = [[float(rng.randint(0, 3)) for _ in range(64)] for _ in range(12)] * 2
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        point_lines=[
            (-5 * n, rng.choice(["a.csv", "A.csv", "a.csv "]), text)
            for n, text in enumerate(POINT_LINES)
        ],
        points=make_point_rows(stored_points)
        + [(7, 3, 5.0, 5.0, None), (8, 3, 5.0, 5.0, None)],
        point_feed=feed + feed[::7],
        center_sites=[(9 - 3 * n, *site) for n, site in enumerate(sites)],
        item_lines=lines + lines[::4],
        stream_items=[
            (*row, random_timestamp())
            for row in [
                *generate_skewed_items(4, 400),
                (2**62, 1, None),
                (-(2**62), 3, None),
            ]
        ],
        run_args=[(n, *run) for n, run in enumerate(runs)],
        events=[
            (
                n % 9,
                rng.choice([None, 1, 2, 2**60]),
                rng.choice([None, math.nan, 1.0, 9e14]),
            )
            for n in range(99)
        ],
        embeddings=enumerate(
            [None, [], [0.0] * 63, [math.inf] * 64, [None] * 64, *vectors], -3
        ),
    )


@pytest.mark.parametrize("query, sql", QUERIES_WITH_SQL)
def test_query_matches_sql_on_stored_tables(spark, tables, compiled_stages, query, sql):
    result = query(spark, tables)
    assert not any(
        join in get_executed_plan(result)
        for join in ("CartesianProduct", "BroadcastNestedLoopJoin")
    )
    assert_matches_sql(result, tables, sql)


def test_event_outlier_counts_match_independently_computed_values(spark, tables):
    assert tuple(grid.event_outlier_counts(spark, tables).first()) == (
        1000,
        462,
        51,
        250,
    )


@pytest.mark.parametrize("query, sql", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases(spark, odd_tables, query, sql):
    assert_matches_sql(query(spark, odd_tables), odd_tables, sql)

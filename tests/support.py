"""Helpers for building test inputs and comparing results."""

import math
import os
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from outskirts.sources.tables import SCHEMAS

POINT_SCHEMA = "point_id bigint, x double, y double"
ITEM_SCHEMA = "seq bigint, port int, item bigint"

Point = tuple[int, float, float]

# At distance 1 and threshold 2, covers every grid class, duplicate coordinates, and pairs exactly that distance apart.
TEN_POINTS = [
    (0, 0.1, 0.1),
    (1, 0.2, 0.1),
    (2, 0.1, 0.2),
    (3, 0.1, 0.2),
    (4, 0.9, 0.1),
    (5, 1.25, 1.25),
    (6, 5.0, 5.0),
    (7, 6.0, 5.0),
    (8, 7.0, 5.0),
    (9, -4.0, -3.0),
]


def create_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = POINT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(
        tuple(row) for row in df.select(*(columns or df.columns)).collect()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: [
            (value is None, 0 if value is None else value) for value in row
        ],
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_max_sort_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the largest input row count of any Sort node in its physical plan."""

    def get_children(node) -> list:
        if node.nodeName() == "AdaptiveSparkPlan":
            return [node.executedPlan()]
        if node.nodeName().endswith("QueryStage"):
            return [node.plan()]
        return [node.children().apply(n) for n in range(node.children().size())]

    def count_output_rows(node) -> int:
        metric = node.metrics().get("numOutputRows")
        return (
            metric.get().value()
            if metric.isDefined()
            else sum(map(count_output_rows, get_children(node)))
        )

    def get_max_sort_rows(node) -> int:
        return max(
            [
                count_output_rows(node) if node.nodeName() == "Sort" else 0,
                *map(get_max_sort_rows, get_children(node)),
            ]
        )

    df.collect()
    return get_max_sort_rows(df._jdf.queryExecution().executedPlan())


def generate_mixed_density_points(seed: int, size: int = 600) -> list[Point]:
    """Generate a dense cluster with duplicates, a lattice, sparse noise and far outliers, scaled for distance 1."""
    rng = random.Random(seed)
    coords = [(3.0, -2.0)] * (size // 6) + [
        (0.0, 0.0),
        (-0.0, 0.0),
        (0.0, -0.0),
        (9e8, -9e8),
    ]
    coords += [
        (3 + rng.random() / 50, -2 + rng.random() / 50) for _ in range(size // 6)
    ]
    coords += [
        (float(rng.randint(20, 26)), float(rng.randint(-3, 3)))
        for _ in range(size // 6)
    ]
    coords += [
        (rng.uniform(-900, 900), rng.uniform(-900, 900)) for _ in range(size // 30)
    ]
    coords += [(rng.gauss(0, 4), rng.gauss(0, 4)) for _ in range(size - len(coords))]
    ids = rng.sample(range(-(2**40), 2**40), len(coords))
    return [(point_id, x, y) for point_id, (x, y) in zip(ids, coords)]


def generate_skewed_items(seed: int, size: int = 900) -> list[tuple[int, int, int]]:
    """Generate item rows in ``seq`` order, with sequence gaps, skewed ports, a few heavy hitters and a long tail."""
    rng = random.Random(seed)
    heavy_hitters = [2**53, 2**53, 2**53, 2**53 + 1, 0, -5]
    return [
        (
            seq,
            rng.choice([1, 1, 1, 2]),
            rng.choice(heavy_hitters) if rng.random() < 0.6 else rng.randint(10, 400),
        )
        for seq in sorted(rng.sample(range(-(2**22), 2**23), size))
    ]


class FileStreamSource:
    """A Parquet streaming source that reads one file per micro-batch, in write order."""

    def __init__(self, spark: SparkSession, folder: Path, schema: str) -> None:
        folder.mkdir()
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def deliver(self, *batches: Iterable[Sequence]) -> DataFrame:
        for batch in batches:
            file_index = len(list(self.folder.iterdir()))
            path = self.folder / f"{file_index}.parquet"
            pq.write_table(create_arrow_table(batch, self.schema), path)
            os.utime(path, (1e9 + file_index, 1e9 + file_index))
        return (
            self.spark.readStream.schema(self.schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(self.folder))
        )


def write_tables(folder: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write every table in ``SCHEMAS`` to ``folder`` and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(rows_by_table.get(name, ()), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = conn.sql(sql)
        return result.columns, sort_rows(result.fetchall())


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that columns and rows match the SQL result. Doubles use a tolerance because sums are order-dependent."""
    columns, expected = run_sql(folder, sql)
    actual = collect_sorted_rows(df)
    assert df.columns == columns
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(a: object, b: object) -> bool:
    return (
        math.isclose(a, b, rel_tol=1e-12)
        if isinstance(a, float) and isinstance(b, float)
        else a == b
    )

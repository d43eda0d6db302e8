"""Intermediate tables materialized to shared storage so that they survive executor loss.

A table is deleted when its scope exits, when the call that created it returns a result that does not read it, or at
the latest when the Spark application exits.
"""

import functools
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, ParamSpec
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from outskirts.filesystem import HadoopPath

Arguments = ParamSpec("Arguments")

_scope_folders: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)
_run_folders: dict[str, str] = {}
_row_counts: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new, unused path under ``spark.checkpoint.dir``, or under the warehouse of a local session without one."""
    folder = f"{_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    _register_with_scope([folder])
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[list[str]]:
    """Track the scratch folders created in the block and delete them on exit. Write out results before exiting."""
    scope_folders: list[str] = []
    token = _scope_folders.set(scope_folders)
    try:
        yield scope_folders
    finally:
        _scope_folders.reset(token)
        for folder in scope_folders:
            HadoopPath(spark, folder).remove()


def releases_scratch(
    operator: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Wrap ``operator`` so that the scratch folders it creates are deleted on return, unless its result reads them."""

    @functools.wraps(operator)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        with scratch_scope(SparkSession.active()) as scope_folders:
            result = operator(*args, **kwargs)
            scanned_components = (
                _scanned_path_components(result) if scope_folders else set()
            )
            referenced_folders = [
                folder
                for folder in scope_folders
                if folder.rpartition("/")[2] in scanned_components
            ]
            scope_folders[:] = [
                folder for folder in scope_folders if folder not in referenced_folders
            ]
        _register_with_scope(referenced_folders)
        return result

    return wrapper


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, partition_by: str | None = None
) -> DataFrame:
    """Truncate lineage by writing ``rows`` to a scratch table and reading it back, using ``spark`` if given."""
    spark = spark or rows.sparkSession
    folder = scratch_folder(spark, "table")
    rows.write.parquet(folder, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_measured(
    rows: DataFrame, partition_by: str | None = None, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return ``n_rows`` and other aggregate metrics observed during the write."""
    observation, metric_exprs = Observation(), metric_exprs | {"n_rows": F.count("*")}
    observed = rows.observe(
        observation, *(expr.alias(name) for name, expr in metric_exprs.items())
    )
    table = materialize(observed, partition_by=partition_by)
    metrics = observation.get
    _row_counts[table] = metrics["n_rows"]
    return table, metrics


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the table with its row count. A table with a cached count is reused as is."""
    table = rows if rows in _row_counts else materialize_measured(rows)[0]
    return table, _row_counts[table]


def _register_with_scope(folders: list[str]) -> None:
    scope_folders = _scope_folders.get()
    if scope_folders is not None:
        scope_folders.extend(folders)


def _scanned_path_components(df: DataFrame) -> set[str]:
    """Return the components of every path scanned by the DataFrame's analyzed plan or its subqueries."""
    root_plan = df._jdf.queryExecution().analyzed()
    subqueries = root_plan.subqueriesAll()
    components = set()
    for plan in (root_plan, *map(subqueries.apply, range(subqueries.size()))):
        leaves = plan.collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if (
                leaf.nodeName() == "LogicalRelation"
                and _class_name(leaf.relation()) == "HadoopFsRelation"
            ):
                components.update(
                    leaf.relation().location().rootPaths().mkString("/").split("/")
                )
            elif leaf.nodeName() == "DataSourceV2Relation":
                components.update(leaf.name().replace(",", "/").split("/"))
    return components


def _class_name(java_object: Any) -> str:
    return java_object.getClass().getSimpleName()


def _run_folder(spark: SparkSession) -> str:
    """Return this process's scratch folder under the shared root, creating it on first use."""
    root = _shared_root(spark)
    if root not in _run_folders:
        folder = f"{root}/outskirts-{uuid.uuid4().hex}"
        HadoopPath(spark, folder).make_temporary_folder()
        _run_folders[root] = folder
    return _run_folders[root]


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")

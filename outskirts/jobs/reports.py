"""End-to-end reports, from raw text to a result table.

Each job writes ``report`` (with the job parameters as extra columns) and ``quarantine`` under its ``output``
directory. The point jobs also write ``timings``, and fail if ``output`` already exists.
"""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.filesystem import HadoopPath
from outskirts.functions.geometry import ROUNDING_MODES
from outskirts.operators.assignment import clustering_radius
from outskirts.operators.grid import (
    cell_counts,
    class_totals,
    classify_cells,
    sparsest_cells,
)
from outskirts.operators.kcenter import bucket_coresets, counts_at_radius
from outskirts.operators.outliers import exact_outliers, top_outliers
from outskirts.operators.traversal import farthest_first
from outskirts.parameters import (
    DEFAULT_SEED,
    FrequencyTarget,
    require_choice,
    require_integer,
    require_positive,
)
from outskirts.plans.joins import lookup_join, materialize_by_size
from outskirts.plans.scratch import materialize, materialize_counted, scratch_scope
from outskirts.sources.item_streams import read_socket_lines
from outskirts.sources.point_files import read_points
from outskirts.sources.versioned import SnapshotTable
from outskirts.streaming.comparison import MethodComparison

log = logging.getLogger(__name__)


def run_outlier_report(
    spark: SparkSession,
    path: str,
    distance: float,
    max_neighbors: int,
    k: int,
    partitions: int,
    output: str,
    rounding: str = "trunc",
) -> DataFrame:
    """Report exact and grid-based outliers for the point files at ``path``.

    The ``points``, ``outliers``, ``sure`` and ``uncertain`` sections each store a point count in ``n``. The
    ``top_outlier`` and ``smallest_cell`` sections rank the ``k`` smallest neighborhoods and cells, with sizes in ``n``.
    """
    require_positive("distance", distance)
    require_integer("max_neighbors", max_neighbors, 0)
    require_integer("k", k, 0)
    require_integer("partitions", partitions, 1)
    require_choice("rounding", rounding, ROUNDING_MODES)
    run = _PointRunContext(spark, path, output)
    with scratch_scope(spark):
        points = run.load(partitions)
        with run.timed("exact"):
            outliers, n_outliers = materialize_counted(
                exact_outliers(points, distance, max_neighbors)
            )
            top_k_outliers = materialize_by_size(top_outliers(outliers, k), k)
        with run.timed("grid"):
            cells = materialize(cell_counts(points, distance, rounding))
            totals = materialize_by_size(
                class_totals(classify_cells(cells, max_neighbors)), 1
            )
            smallest_cells = materialize_by_size(sparsest_cells(cells, k), k)

        stack_args = f"'points', n_points, 'outliers', {n_outliers}L, 'sure', n_sure, 'uncertain', n_uncertain"
        sections = (
            totals.selectExpr(f"stack(4, {stack_args}) AS (section, n)", "0 AS rank"),
            top_k_outliers.selectExpr(
                "'top_outlier' AS section", "rank", "x", "y", "neighbors AS n"
            ),
            smallest_cells.selectExpr(
                "'smallest_cell' AS section", "rank", "cell_i", "cell_j", "size AS n"
            ),
        )
        report = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), sections
        )
        report = report.select("section", "rank", "x", "y", "cell_i", "cell_j", "n")
        return run.publish(
            report,
            distance=distance,
            max_neighbors=max_neighbors,
            k=k,
            partitions=partitions,
            rounding=rounding,
        )


def run_auto_radius_report(
    spark: SparkSession,
    path: str,
    max_neighbors: int,
    k: int,
    buckets: int,
    output: str,
) -> DataFrame:
    """Cluster the point files at ``path`` and count grid outliers using the clustering radius as the distance.

    Returns one row per center, each with the same ``n_points``, ``radius``, ``n_sure`` and ``n_uncertain``.
    """
    require_integer("max_neighbors", max_neighbors, 0)
    require_integer("k", k, 1)
    require_integer("buckets", buckets, 1)
    run = _PointRunContext(spark, path, output)
    with scratch_scope(spark):
        points = run.load()
        with run.timed("coresets"):
            coreset = materialize_by_size(
                bucket_coresets(points, k, buckets), k * buckets
            )
        with run.timed("centers"):
            centers = materialize_by_size(
                farthest_first(coreset, k, max_group_rows=k * buckets), k
            )
        with run.timed("radius"):
            (radius,) = clustering_radius(points, centers).first()
        with run.timed("grid"):
            totals = materialize_by_size(
                counts_at_radius(points, radius, max_neighbors), 1
            )

        report = lookup_join(centers.select("center_rank", "x", "y"), totals, [])
        return run.publish(report, max_neighbors=max_neighbors, k=k, buckets=buckets)


def run_frequent_items_report(
    lines: DataFrame,
    n: int,
    phi: float,
    epsilon: float,
    delta: float,
    port: int,
    output: str,
    seed: int = DEFAULT_SEED,
    **trigger: Any,
) -> DataFrame:
    """Compare the three frequent-item methods on the first ``n`` items for ``port`` in a text stream.

    Rerunning with the same ``output`` resumes where the previous run stopped.
    """
    require_integer("n", n, 1)
    require_integer("port", port, 0)
    target = FrequencyTarget(phi, epsilon, delta)
    lengths = lines.sparkSession.range(1, numPartitions=1).select(
        F.lit(port).alias("port"), F.lit(n).alias("n")
    )
    return run_multi_port_report(
        lines.filter(F.col("port") == port), lengths, target, output, seed, **trigger
    )


def run_socket_report(
    spark: SparkSession,
    host: str,
    n: int,
    phi: float,
    epsilon: float,
    delta: float,
    port: int,
    output: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run :func:`run_frequent_items_report` on a live text socket until ``n`` items have been received."""
    if HadoopPath(spark, output).exists():
        raise FileExistsError(
            f"a socket cannot replay, so the run in {output} cannot be resumed"
        )
    lines = read_socket_lines(spark, host, port)
    return run_frequent_items_report(
        lines, n, phi, epsilon, delta, port, output, seed, processingTime="1 second"
    )


def run_multi_port_report(
    lines: DataFrame,
    lengths: DataFrame,
    target: FrequencyTarget,
    output: str,
    seed: int = DEFAULT_SEED,
    **trigger: Any,
) -> DataFrame:
    """Run the frequent-items report for multiple ports in one pass; ``lengths`` specifies ``n`` for each ``port``."""
    spark = lines.sparkSession
    with scratch_scope(spark):
        report = MethodComparison(spark, output, lengths, target, seed).run(
            lines, **trigger
        )
        report_with_params = _with_parameters(report, **asdict(target), seed=seed)
        report_table = SnapshotTable(
            spark, f"{output}/report", report_with_params.schema
        )
        report_table.write(report_table.next_version(), report_with_params)
    return report_table.read().select(*report.columns)


class _PointRunContext:
    """Input path, stage timings and output directory for a single run over point files."""

    def __init__(self, spark: SparkSession, path: str, output: str) -> None:
        if not path or not HadoopPath(spark, path).glob():
            raise FileNotFoundError(f"no point files at {path!r}")
        if HadoopPath(spark, output).exists():
            raise FileExistsError(f"the output folder {output} exists already")
        self.spark = spark
        self.path = path
        self.output = output
        self.seconds: dict[str, float] = {}

    @contextmanager
    def timed(self, stage: str) -> Iterator[None]:
        start_time = time.perf_counter()
        yield
        self.seconds[stage] = time.perf_counter() - start_time
        log.info("%s stage took %.3f s", stage, self.seconds[stage])

    def load(self, partitions: int | None = None) -> DataFrame:
        with self.timed("load"):
            return read_points(
                self.spark,
                self.path,
                partitions,
                quarantine=f"{self.output}/quarantine",
            )

    def publish(self, report: DataFrame, **parameters: Any) -> DataFrame:
        timing_map = F.create_map(
            *(F.lit(part) for entry in self.seconds.items() for part in entry)
        )
        timings = self.spark.range(1, numPartitions=1).select(
            F.explode(timing_map).alias("stage", "seconds")
        )
        timings.write.parquet(f"{self.output}/timings")
        _with_parameters(report, path=self.path, **parameters).coalesce(
            1
        ).write.parquet(f"{self.output}/report")
        return self.spark.read.schema(report.schema).parquet(f"{self.output}/report")


def _with_parameters(report: DataFrame, **parameters: Any) -> DataFrame:
    return report.withColumns(
        {name: F.lit(value) for name, value in parameters.items()}
    )

"""Command line for the three end-to-end reports."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from outskirts.functions.geometry import ROUNDING_MODES
from outskirts.jobs import reports
from outskirts.parameters import DEFAULT_SEED
from outskirts.sources.item_streams import read_file_lines

_MAX_DISPLAY_ROWS = 50


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="outskirts", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True)

    outliers = subparsers.add_parser(
        "outliers", help="exact and grid outliers at a given distance"
    )
    outliers.add_argument("path", help="headerless x,y text files")
    outliers.add_argument("distance", type=float, help="radius of a point's ball")
    outliers.add_argument(
        "max_neighbors", type=int, help="largest ball size of an outlier"
    )
    outliers.add_argument("k", type=int, help="number of outliers and cells to list")
    outliers.add_argument(
        "partitions", type=int, help="least number of partitions for parsing"
    )
    outliers.add_argument(
        "--rounding", choices=ROUNDING_MODES, default="trunc", help="cell formula"
    )
    outliers.set_defaults(run=reports.run_outlier_report)

    centers = subparsers.add_parser(
        "centers", help="grid outliers at the radius of a k-center clustering"
    )
    centers.add_argument("path", help="headerless x,y text files")
    centers.add_argument(
        "max_neighbors", type=int, help="largest ball size of an outlier"
    )
    centers.add_argument("k", type=int, help="number of centers")
    centers.add_argument(
        "buckets", type=int, help="number of groups that are traversed separately"
    )
    centers.set_defaults(run=reports.run_auto_radius_report)

    frequent = subparsers.add_parser(
        "frequent", help="frequent items among the first n of a stream"
    )
    frequent.add_argument("n", type=int, help="number of items to take")
    frequent.add_argument(
        "phi", type=float, help="share from which an item is frequent"
    )
    frequent.add_argument("epsilon", type=float, help="allowed error in that share")
    frequent.add_argument("delta", type=float, help="allowed chance of missing an item")
    frequent.add_argument(
        "port", type=int, help="the socket's port; with --files, a label for the stream"
    )
    frequent.add_argument("--seed", type=int, default=DEFAULT_SEED)
    source = frequent.add_mutually_exclusive_group(required=True)
    source.add_argument("--host", help="read a text socket on this host")
    source.add_argument(
        "--files", help="read the text files in this folder, oldest first"
    )
    frequent.set_defaults(run=_run_frequent_items)

    for subparser in (outliers, centers, frequent):
        subparser.add_argument(
            "--output", required=True, help="folder for the report and the quarantine"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    job_name = arguments.pop("job")
    run_job = arguments.pop("run")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("outskirts").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"outskirts {job_name}").getOrCreate()
    try:
        report = run_job(spark, **arguments)
    except (ValueError, FileNotFoundError, FileExistsError) as exc:
        parser.error(str(exc))
    report.orderBy(*report.columns[:2]).show(_MAX_DISPLAY_ROWS, truncate=False)


def _run_frequent_items(
    spark: SparkSession, host: str | None, files: str | None, **arguments
) -> DataFrame:
    if host is not None:
        return reports.run_socket_report(spark, host, **arguments)
    return reports.run_frequent_items_report(
        read_file_lines(spark, files, arguments["port"]), **arguments
    )

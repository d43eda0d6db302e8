"""Process a table of run requests whose ``args`` are raw, user-supplied strings.

The output has one row per ``run_id``. Invalid requests get ``valid = false`` and null results without failing the job.
Requests with the same settings share one computation.
"""

import warnings
from collections.abc import Iterator
from functools import reduce
from itertools import groupby, islice

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from outskirts.functions.parsing import parse_decimal, parse_digits
from outskirts.operators.assessment import summary_by_threshold
from outskirts.operators.assignment import radius_by_layout
from outskirts.operators.frequent import item_counts
from outskirts.operators.kcenter import centers_for_settings
from outskirts.plans.joins import lookup_join, materialize_by_size
from outskirts.plans.ranking import keys_at_ranks

SETTINGS_PER_PLAN = 16

_MAX_RUNS_IN_WARNING = 20


def process_outlier_requests(requests: DataFrame, points: DataFrame) -> DataFrame:
    """Return the exact and grid-based outlier counts for each request.

    ``args`` contains the distance, neighbor threshold, number of rows to show and number of partitions.
    """
    runs = _parse_requests(
        requests,
        "distance BETWEEN 1e-6 AND 1e6 AND partitions > 0",
        distance=parse_decimal(_arg(0)),
        max_neighbors=parse_digits(_arg(1), 9),
        k=parse_digits(_arg(2), 9),
        partitions=parse_digits(_arg(3), 9),
    )
    results = []
    for settings in _iter_setting_batches(runs, "distance", "max_neighbors"):
        summaries = []
        for distance, group in groupby(settings, key=lambda setting: setting.distance):
            counts = summary_by_threshold(
                points, distance, [setting.max_neighbors for setting in group]
            )
            summaries.append(counts.withColumn("distance", F.lit(distance)))
        results.append(materialize_by_size(reduce(DataFrame.unionByName, summaries)))
    dtypes = dict.fromkeys(("n_exact", "n_sure", "n_uncertain"), "bigint")
    return _join_results(runs, results, ["distance", "max_neighbors"], dtypes)


def process_center_requests(requests: DataFrame, points: DataFrame) -> DataFrame:
    """Return the number of centers found and the clustering radius for each request.

    ``args`` contains the neighbor threshold, number of centers and number of buckets.
    """
    runs = _parse_requests(
        requests,
        "k > 0 AND buckets > 0",
        max_neighbors=parse_digits(_arg(0), 9),
        k=parse_digits(_arg(1), 9),
        buckets=parse_digits(_arg(2), 9),
    )
    setting_key = F.concat_ws("/", "k", "buckets")
    results = []
    for settings in _iter_setting_batches(runs, "k", "buckets"):
        centers = materialize_by_size(
            centers_for_settings(points, settings).withColumn("setting", setting_key)
        )
        center_counts = centers.groupBy("setting").agg(
            F.count("*").cast("int").alias("n_centers")
        )
        results.append(
            materialize_by_size(
                center_counts.join(
                    radius_by_layout(points, centers, "setting"), "setting"
                )
            )
        )
    dtypes = {"n_centers": "int", "radius": "double"}
    joined = _join_results(
        runs.withColumn("setting", setting_key), results, ["setting"], dtypes
    )
    return joined.withColumn(
        "n_centers", F.expr("IF(valid, coalesce(n_centers, 0), NULL)")
    )


def process_frequent_item_requests(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Return the exact frequent items among the first n items on each request's port.

    ``args`` contains n, phi, epsilon, delta and port.
    """
    runs = _parse_requests(
        requests,
        "n > 0 AND least(phi, epsilon, delta) > 0 AND greatest(phi, epsilon, delta) < 1",
        n=parse_digits(_arg(0), 18),
        phi=parse_decimal(_arg(1)),
        epsilon=parse_decimal(_arg(2)),
        delta=parse_decimal(_arg(3)),
        port=parse_digits(_arg(4), 18),
    )
    items = items.selectExpr("bigint(port) AS port", "seq", "item")
    valid = runs.filter("valid").select("run_id", "port", "n", "phi")
    cutoffs = keys_at_ranks(
        items, "seq", ["port"], valid.select("port", "n").distinct(), "n"
    )
    valid = materialize_by_size(
        valid.join(cutoffs.withColumnRenamed("seq", "last_seq"), ["port", "n"], "left")
    )
    if (
        incomplete := valid.filter("last_seq IS NULL")
        .orderBy("run_id")
        .take(_MAX_RUNS_IN_WARNING)
    ):
        warnings.warn(
            f"the stream ends before n in runs such as {[run.run_id for run in incomplete]}",
            stacklevel=2,
        )

    keys = ["port", "last_seq"]
    valid = valid.withColumn("last_seq", F.coalesce("last_seq", F.lit(2**63 - 1)))
    counts = item_counts(
        lookup_join(items, valid.select(*keys).distinct(), ["port"]).filter(
            "seq <= last_seq"
        ),
        keys,
    )
    results = lookup_join(counts, valid, keys).groupBy("run_id")
    results = results.agg(
        F.expr("sum(item_count) AS n_seen"),
        F.expr("count(*) AS n_distinct"),
        F.expr(
            "sort_array(collect_list(item) FILTER (WHERE item_count >= phi * n)) AS frequent_items"
        ),
    )
    defaults = {"n_seen": "0", "n_distinct": "0", "frequent_items": "array()"}
    result_exprs = (
        f"IF(valid, coalesce({name}, {default}), NULL) AS {name}"
        for name, default in defaults.items()
    )
    return runs.join(results, "run_id", "left").selectExpr(
        "run_id", "valid", *result_exprs
    )


def _arg(index: int) -> Column:
    return F.get("args", index)


def _parse_requests(
    requests: DataFrame, range_check: str, **arguments: Column
) -> DataFrame:
    """Parse ``args`` into typed columns.

    A request is ``valid`` if it has exactly the expected number of arguments and they all parse and are in range.
    """
    checks = [
        f"size(args) = {len(arguments)}",
        *(f"{name} IS NOT NULL" for name in arguments),
        range_check,
    ]
    is_valid = F.expr(" AND ".join(checks)).alias("valid")
    return materialize_by_size(
        requests.withColumns(arguments).select("run_id", *arguments, is_valid)
    )


def _iter_setting_batches(runs: DataFrame, *columns: str) -> Iterator[list[Row]]:
    """Yield distinct valid settings in sorted batches, so query plan size does not grow with the request count."""
    settings = (
        runs.filter("valid")
        .select(*columns)
        .distinct()
        .orderBy(*columns)
        .toLocalIterator()
    )
    while batch := list(islice(settings, SETTINGS_PER_PLAN)):
        yield batch


def _join_results(
    runs: DataFrame,
    results: list[DataFrame],
    join_keys: list[str],
    dtypes: dict[str, str],
) -> DataFrame:
    """Join each valid run to the result for its settings. ``dtypes`` maps result columns to their SQL types."""
    if not results:
        return runs.selectExpr(
            "run_id",
            "valid",
            *(f"{dtype}(NULL) AS {name}" for name, dtype in dtypes.items()),
        )
    joined = runs.join(reduce(DataFrame.unionByName, results), join_keys, "left")
    return joined.selectExpr(
        "run_id", "valid", *(f"IF(valid, {name}, NULL) AS {name}" for name in dtypes)
    )

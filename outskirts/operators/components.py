"""Connected components of a graph whose nodes are 64-bit integers."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.operators.kernels import (
    find_connected_components,
    reduce_to_spanning_edges,
)
from outskirts.plans.joins import lookup_join
from outskirts.plans.scratch import materialize, materialize_counted, releases_scratch

LINKS_PER_TASK = 500_000


@releases_scratch
def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` connected to another by an edge ``a``-``b``, with the ``root`` identifying its component.

    Each task first removes cycles from its local edges. Randomized contraction (Bögeholz et al., 2020) then shrinks
    the graph until at most ``LINKS_PER_TASK`` edges remain, which takes a logarithmic number of steps for any graph.
    """
    edges = links.selectExpr("bigint(a) AS a", "bigint(b) AS b")
    forest = edges.mapInArrow(
        partial(reduce_to_spanning_edges, max_links=LINKS_PER_TASK),
        "a bigint, b bigint",
    )
    links, n_links = materialize_counted(forest)

    # Each step maps every node that still has an edge to a root. The roots become the nodes of the next step.
    mappings = []
    while n_links > LINKS_PER_TASK:
        mappings.append(_random_roots(links, seed=len(mappings)))
        links, n_links = _contract_edges(links, mappings[-1])
    mappings.append(
        materialize_counted(
            links.groupBy().applyInArrow(
                find_connected_components, "node bigint, root bigint"
            )
        )[0]
    )
    return reduce(
        lambda acc, mapping: _relabel_nodes(mapping, "root", acc), reversed(mappings)
    )


def _random_roots(links: DataFrame, seed: int) -> DataFrame:
    """Choose each node's root from itself and its neighbors, taking the one with the lowest seeded hash."""
    candidates = links.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, choice)")
    roots = candidates.groupBy("node").agg(
        F.expr(f"min_by(choice, xxhash64({seed}, choice)) AS root")
    )
    return materialize_counted(roots)[0]


def _contract_edges(links: DataFrame, roots: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct edges between different roots, and their count."""
    relabeled = _relabel_nodes(
        materialize(_relabel_nodes(links, "a", roots)), "b", roots
    ).filter("a != b")
    return materialize_counted(
        relabeled.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    )


def _relabel_nodes(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmapped nodes unchanged."""
    (other_column,) = set(df.columns) - {column}
    joined = lookup_join(
        df.selectExpr(f"{other_column} AS _other", f"{column} AS node"),
        roots,
        ["node"],
        "left",
    )
    return joined.selectExpr(
        f"_other AS {other_column}", f"coalesce(root, node) AS {column}"
    )

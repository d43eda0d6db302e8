"""Exact farthest-first traversal (Gonzalez, 1985) for groups of any size.

A traversal starts at the lowest ``point_id`` and repeatedly selects the point farthest from its nearest center,
breaking ties by lowest id, until it has ``k`` centers or every location has been selected.

A group that fits in one shard is traversed directly. Larger groups are sharded and iterated to convergence: each
pass traverses every shard together with the group's current centers, then tree-reduces the results into new centers
by traversing them again. If the current centers are correct up to some rank, every shard reproduces them and the
shard containing the next true center finds it. Each pass therefore extends the correct prefix, and the result is
exact once a pass leaves it unchanged. Later ranks also improve with each pass: 200 centers take about 10 passes,
not 200.

When ``k`` exceeds a fraction of the shard capacity, centers are selected in stages. Each stage starts from every
point's distance to the centers of earlier stages, so task size never depends on ``k``.
"""

import math
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.types import StructType

from outskirts.operators.kernels import exclude_center_locations, traverse
from outskirts.parameters import require_integer
from outskirts.plans.joins import join_on, lookup_join
from outskirts.plans.scratch import (
    materialize,
    materialize_counted,
    materialize_measured,
    releases_scratch,
)

# Both values apply to 2D points and scale down proportionally for higher dimensions. Shards emit extra candidates
# beyond k because these often turn out to be true centers, which saves passes.
ROWS_PER_SHARD = 100_000
SPARE_PICKS = 256

_MIN_FAN_IN = 4
_SHARD_KEYS = ("_shards", "_shard")


@releases_scratch
def farthest_first(
    points: DataFrame,
    k: int,
    by: Sequence[str] = (),
    vector: str | None = None,
    max_group_rows: int | None = None,
    limit: str | None = None,
) -> DataFrame:
    """Select each group's centers, returning a 1-based ``center_rank``, ``point_id``, the coordinates and ``gap``.

    ``gap`` is the distance to the nearest earlier center, or null for the first. Coordinates are ``x`` and ``y``, or
    the equal-length arrays in the column ``vector``. Passing ``max_group_rows`` can avoid counting each group's rows.
    ``limit`` names a column holding the number of centers for each group, from 1 to ``k``.
    """
    return _Traversal(points, k, by, vector, limit).picks(max_group_rows)


class _Traversal:
    def __init__(
        self,
        points: DataFrame,
        k: int,
        by: Sequence[str],
        vector: str | None,
        limit: str | None,
    ) -> None:
        require_integer("k", k, 1)
        self.k, self.by, self.vector = k, list(by), vector
        self.group = self.by or ["_all"]
        self.keys = [*self.group, *_SHARD_KEYS]
        position = (F.col(vector) if vector else F.array("x", "y")).cast(
            "array<double>"
        )
        df = points.withColumns({"_all": F.lit(0), "position": position})
        self.rows = df.select(
            *self.group,
            "point_id",
            "position",
            *([F.col(limit).alias("_limit")] if limit else []),
        )

        first_row = self.rows.select("position").first() if vector else None
        dimension_factor = (
            max(1, len(first_row.position or ()) // 2) if first_row else 1
        )
        self.spare = SPARE_PICKS // dimension_factor
        self.capacity = max(
            ROWS_PER_SHARD // dimension_factor, _MIN_FAN_IN * (self.spare + 1)
        )
        self.stage = self.capacity // _MIN_FAN_IN - self.spare

    def picks(self, max_group_rows: int | None = None) -> DataFrame:
        if max_group_rows is not None and max_group_rows <= self.capacity:
            centers = _traverse_groups(self.rows, self.group, self.k)
        else:
            centers = self._by_size()
        coordinates = (
            [f"position AS `{self.vector}`"]
            if self.vector
            else ["position[0] AS x", "position[1] AS y"]
        )
        return centers.select(
            *self.by,
            "center_rank",
            "point_id",
            *map(F.expr, coordinates),
            F.expr("sqrt(gap2) AS gap"),
        )

    def _by_size(self) -> DataFrame:
        """Count the rows per group, then traverse small groups directly and large groups in shards."""
        n_shards_expr = F.expr(
            f"(count(*) + {self.capacity - 1}) DIV {self.capacity} AS _shards"
        )
        shard_counts = (
            self.rows.groupBy(*self.group).agg(n_shards_expr).where("_shards > 1")
        )
        if not self.by:
            _, n_shards = shard_counts.first() or (0, 1)
            df = self.rows.withColumn("_shards", F.expr(f"{n_shards}L"))
            return (
                self._in_stages(df, n_shards)
                if n_shards > 1
                else _traverse_groups(self.rows, self.group, self.k)
            )
        large_groups, metrics = materialize_measured(
            shard_counts, most_shards=F.max("_shards")
        )
        if not metrics["n_rows"]:
            return _traverse_groups(self.rows, self.by, self.k)
        small_group_centers = _traverse_groups(
            lookup_join(self.rows, large_groups, self.by, "anti"), self.by, self.k
        )
        return self._in_stages(
            lookup_join(self.rows, large_groups, self.by), metrics["most_shards"]
        ).unionByName(small_group_centers)

    def _in_stages(self, df: DataFrame, most_shards: int) -> DataFrame:
        df = df.withColumn(
            "_shard", F.expr("pmod(xxhash64(point_id, 'shard'), _shards)")
        )
        if self.k <= self.stage:
            return self._settle(df, self.k, most_shards).drop("_shards")

        limit = F.col("_limit") if "_limit" in df.columns else F.lit(self.k)
        df = df.withColumns({"_settled2": F.lit(math.inf), "_limit": limit})
        n_remaining = 1
        stages = []
        while n_remaining:
            centers = self._settle(df, self.stage, most_shards)
            stages.append(
                centers.withColumn(
                    "center_rank", F.col("center_rank") + len(stages) * self.stage
                )
            )
            pending = df.withColumn("_limit", F.col("_limit") - self.stage).where(
                "_limit > 0"
            )
            remaining = self._with_picks(pending, centers).applyInArrow(
                exclude_center_locations, df.schema.toNullable()
            )
            df, n_remaining = materialize_counted(remaining)
        return reduce(DataFrame.union, stages).select(
            *self.rows.columns, "center_rank", "gap2"
        )

    def _settle(self, df: DataFrame, k: int, most_shards: int) -> DataFrame:
        """Iterate over the shards until the ``k`` centers converge. The input is shuffled only once."""
        n_extra = self.spare
        sharded = df.repartition(*self.keys).sortWithinPartitions(*self.keys).persist()
        try:
            centers = self._merge(
                _traverse_groups(sharded, self.keys, k, n_extra), k, most_shards
            )
            while True:
                candidates = self._with_picks(sharded, centers).applyInArrow(
                    lambda shard, current: traverse(
                        pa.concat_tables([shard, current.cast(shard.schema)]),
                        k,
                        n_extra,
                    ),
                    _centers_schema(sharded),
                )
                previous_centers, centers = centers, self._merge(
                    candidates, k, most_shards
                )
                if join_on(
                    centers,
                    previous_centers,
                    [*self.group, "center_rank", "point_id"],
                    "anti",
                ).isEmpty():
                    return centers
        finally:
            sharded.unpersist()

    def _with_picks(self, sharded: DataFrame, centers: DataFrame) -> PandasCogroupedOps:
        """Cogroup each shard with the centers of its group."""
        replicated = centers.withColumn(
            "_shard", F.expr("explode(sequence(0L, _shards - 1))")
        ).select(sharded.columns)
        return sharded.groupBy(*self.keys).cogroup(replicated.groupBy(*self.keys))

    def _merge(self, candidates: DataFrame, k: int, n_shards: int) -> DataFrame:
        """Tree-reduce the per-shard candidates to one traversal per group, with fan-in limited by shard capacity."""
        fan_in = self.capacity // (k + self.spare)
        while n_shards > fan_in:
            resharded = candidates.drop("center_rank", "gap2").withColumn(
                "_shard", F.expr(f"_shard DIV {fan_in}")
            )
            candidates = _traverse_groups(resharded, self.keys, k, self.spare)
            n_shards = math.ceil(n_shards / fan_in)
        return materialize(
            _traverse_groups(
                candidates.drop("center_rank", "gap2", "_shard"), self.group, k
            )
        )


def _traverse_groups(
    df: DataFrame, keys: Sequence[str], k: int, n_extra: int = 0
) -> DataFrame:
    return df.groupBy(*keys).applyInArrow(
        lambda group: traverse(group, k, n_extra), _centers_schema(df)
    )


def _centers_schema(df: DataFrame) -> StructType:
    return df.schema.toNullable().add("center_rank", "integer").add("gap2", "double")

"""Streaming jobs that maintain incremental summaries of item streams.

An input stream has ``seq`` and ``item`` columns; rows with a null item are ignored. The ``by`` argument maps the
grouping columns that identify each stream to their SQL types, as in ``{"port": "int"}``. ``item_type`` is the SQL
type of the items; strings are compared by exact match.

The compact summaries are mergeable, so each batch is aggregated with ordinary Spark operators and merged into a
snapshot. Unlike a keyed state function, this never sends all occurrences of a hot key through one task.
"""

import math
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outskirts.functions.draws import hash_uniform
from outskirts.operators.frequent import (
    StreamLength,
    frequent_items,
    item_counts,
    with_stream_length,
)
from outskirts.operators.sampling import (
    count_since_admission,
    prefilter_lowest_draws,
    merge_samples,
    sticky_admissions,
)
from outskirts.parameters import (
    DEFAULT_SEED,
    FrequencyTarget,
    require_fraction,
    require_integer,
)
from outskirts.plans.joins import join_on, lookup_join, materialize_by_size
from outskirts.plans.ranking import number_rows, top_per_group
from outskirts.sources.item_streams import parse_item_lines
from outskirts.sources.versioned import AppendTable, KeyedTable, SnapshotTable
from outskirts.streaming.job import StreamJob
from outskirts.streaming.steps import (
    deduplicate_stream,
    time_bounds,
    window_start,
    nullify_parsed_lines,
)

QUARANTINE_SCHEMA = "seq bigint, port int, line string"


class ItemIngest(StreamJob):
    """Parse raw lines into a typed table, deduplicated by ``seq``. Lines without an item are quarantined."""

    stateful = True

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "seq bigint, port int, item bigint, received_at timestamp_ntz"
        self.items = AppendTable(spark, f"{folder}/items", schema)
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(nullify_parsed_lines(parse_item_lines(stream)), "seq")

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.concurrently(
            lambda: self.quarantine.write(batch_id, batch.filter("item IS NULL")),
            lambda: self.items.write(batch_id, batch.filter("item IS NOT NULL")),
        )

    def result(self) -> DataFrame:
        return self.items.read()


class _ItemJob(StreamJob):
    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        by: Mapping[str, str] | None,
        **parameters: object,
    ) -> None:
        self._key_types = dict(by or {})
        self.by = list(self._key_types)
        super().__init__(spark, folder, by=self.by, **parameters)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter("item IS NOT NULL")

    def _schema(self, columns: str) -> str:
        return ", ".join(
            [
                *(f"`{name}` {sql_type}" for name, sql_type in self._key_types.items()),
                columns,
            ]
        )


class FirstItems(_ItemJob):
    """Number items across batches, keep exactly the first ``n``, and stop as soon as they have arrived.

    Batches must arrive in ``seq`` order. ``columns`` is the DDL schema of the columns to keep in addition to ``by``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        n: StreamLength,
        by: Mapping[str, str] | None = None,
        columns: str = "seq bigint, item bigint",
    ) -> None:
        if not isinstance(n, DataFrame):
            require_integer("n", n, 1)
        super().__init__(spark, folder, by, n=n)
        self.n = n
        self.items = AppendTable(
            spark, f"{folder}/items", self._schema(f"arrival_no bigint, {columns}")
        )
        self.progress = SnapshotTable(
            spark, f"{folder}/progress", self._schema("n_seen bigint, last_seq bigint")
        )
        self._complete = self._all_arrived()

    def update(self, batch: DataFrame, batch_id: int) -> None:
        previous = self.progress.read(before=batch_id)
        numbered = _join_progress_and_check_order(
            number_rows(batch, "seq", self.by, "arrival_no"), previous, self.by
        )
        numbered = numbered.withColumn(
            "arrival_no", F.expr("arrival_no + coalesce(n_seen, 0)")
        )
        self.items.write(
            batch_id,
            with_stream_length(numbered, self.n, self.by).filter("arrival_no <= n"),
        )

        written = self.items.read_versions([batch_id]).select(
            *self.by, "arrival_no", "seq"
        )
        max_exprs = (F.max(column).alias(column) for column in ("n_seen", "last_seq"))
        self.progress.write(
            batch_id, previous.union(written).groupBy(*self.by).agg(*max_exprs)
        )
        self._complete = self._all_arrived()

    def result(self) -> DataFrame:
        return self.items.read()

    def is_complete(self) -> bool:
        return self._complete

    def _all_arrived(self) -> bool:
        if not self.progress.versions():
            return False
        if isinstance(self.n, DataFrame):
            return (
                join_on(self.n, self.progress.read(), self.by, "left")
                .filter("coalesce(n_seen, 0) < n")
                .isEmpty()
            )
        # A grouped job with a scalar n never completes, because a new group can appear at any time.
        return not self.by and self.progress.read().first().n_seen == self.n


class RunningCounts(_ItemJob):
    """Maintain exact item counts in Spark's aggregation state. Each batch upserts the counts that changed."""

    output_mode = "update"
    stateful = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        by: Mapping[str, str] | None = None,
        item_type: str = "bigint",
    ) -> None:
        super().__init__(spark, folder, by, item_type=item_type)
        schema = self._schema(f"item {item_type}, item_count bigint")
        self.counts = KeyedTable(spark, f"{folder}/counts", schema, [*self.by, "item"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return item_counts(super().prepare(stream), self.by)

    def hold(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Materialize a replayed batch whose version already exists; otherwise the upsert evaluates it once."""
        return (
            super().hold(batch, batch_id)
            if self.counts.changes.has(batch_id)
            else batch
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.upsert(batch_id, batch)

    def result(self) -> DataFrame:
        return self.counts.read()


class RunningReservoir(_ItemJob):
    """Maintain a uniform sample of ``size`` rows that matches the batch result for any batching or arrival order."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        size: int,
        by: Mapping[str, str] | None = None,
        seed: int = DEFAULT_SEED,
        item_type: str = "bigint",
    ) -> None:
        require_integer("size", size, 1)
        super().__init__(spark, folder, by, size=size, seed=seed, item_type=item_type)
        self.size, self.seed = size, seed
        schema = self._schema(f"slot int, seq bigint, item {item_type}, draw double")
        self.sample = SnapshotTable(spark, f"{folder}/sample", schema)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        draws = batch.select(
            *self.by, "seq", "item", hash_uniform(self.seed, "seq").alias("draw")
        )
        candidates = prefilter_lowest_draws(draws, self.size, self.by).unionByName(
            self.sample.read(before=batch_id).drop("slot")
        )
        self.sample.write(batch_id, merge_samples(candidates, self.size, self.by))

    def result(self) -> DataFrame:
        return self.sample.read().drop("draw")


class RunningStickyCounts(_ItemJob):
    """Maintain sticky sampling counts for a stream of known length ``n``. Only admitted items are stored.

    The counts match the batch result if batches arrive in ``seq`` order. Regardless of order, they never exceed
    the true counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        n: StreamLength,
        target: FrequencyTarget,
        by: Mapping[str, str] | None = None,
        seed: int = DEFAULT_SEED,
        item_type: str = "bigint",
    ) -> None:
        super().__init__(
            spark, folder, by, n=n, target=target, seed=seed, item_type=item_type
        )
        self.n, self.target, self.seed = n, target, seed
        schema = self._schema(
            f"item {item_type}, admitted_seq bigint, sticky_count bigint"
        )
        self.counts = SnapshotTable(spark, f"{folder}/counts", schema)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        item_keys = [*self.by, "item"]
        previous = self.counts.read(before=batch_id)
        admitted = sticky_admissions(
            batch, self.n, self.target, self.by, hash_uniform(self.seed, "seq")
        )
        # Count items that are already tracked from the start of the batch.
        tracked = previous.select(*item_keys, F.lit(-(2**63)).alias("admitted_seq"))
        earliest = (
            admitted.unionByName(tracked)
            .groupBy(*item_keys)
            .agg(F.min("admitted_seq").alias("admitted_seq"))
        )
        batch_counts = count_since_admission(batch, earliest, self.by)
        combined = batch_counts.withColumn("age", F.lit(0)).unionByName(
            previous.withColumn("age", F.lit(1))
        )
        merged = combined.groupBy(*item_keys).agg(
            F.max_by("admitted_seq", "age").alias("admitted_seq"),
            F.sum("sticky_count").alias("sticky_count"),
        )
        self.counts.write(batch_id, merged)

    def result(self) -> DataFrame:
        return self.counts.read()


class OpenEndedFrequentItems(_ItemJob):
    """Find frequent items in a stream of unknown length using about ``1 / epsilon`` counters.

    Uses the mergeable Misra-Gries summary (Agarwal et al., 2012): add the batch's counts, keep the top counters,
    and subtract the last retained count from each. ``estimated_count`` never overestimates and underestimates by
    at most ``epsilon * n``, so no item with relative frequency ``phi`` is missed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        phi: float,
        epsilon: float,
        by: Mapping[str, str] | None = None,
        item_type: str = "bigint",
    ) -> None:
        require_fraction("phi", phi)
        require_fraction("epsilon", epsilon)
        super().__init__(
            spark, folder, by, phi=phi, epsilon=epsilon, item_type=item_type
        )
        self.reported_share = phi - epsilon
        self.capacity = math.ceil(1 / min(phi, epsilon)) + 1
        schema = self._schema(f"item {item_type}, n bigint, estimated_count bigint")
        self.counters = SnapshotTable(spark, f"{folder}/counters", schema)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        previous = self.counters.read(before=batch_id)
        occurrences = batch.select(*self.by, "item", F.lit(1).alias("estimated_count"))
        totals = occurrences.unionByName(previous.drop("n")).groupBy(*self.by, "item")
        totals = totals.agg(F.sum("estimated_count").alias("total"))
        top_counts = top_per_group(
            totals, self.by, [F.desc("total"), "item"], self.capacity
        )
        cutoff_count = F.max(F.expr(f"IF(rank = {self.capacity}, total, 0)")).over(
            Window.partitionBy(*self.by)
        )
        decremented = top_counts.withColumn(
            "estimated_count", F.col("total") - cutoff_count
        )

        lengths = batch.select(*self.by, F.lit(1).alias("n")).unionByName(
            previous.select(*self.by, "n").distinct()
        )
        lengths = lengths.groupBy(*self.by).agg(F.sum("n").alias("n"))
        self.counters.write(batch_id, lookup_join(decremented, lengths, self.by))

    def result(self) -> DataFrame:
        return self.counters.read().filter(
            F.col("estimated_count") >= self.reported_share * F.col("n")
        )


class WindowedFrequentItems(_ItemJob):
    """Find exact frequent items per sliding window over ``sent_at``, allowing arbitrarily late data.

    Counts are stored per pane (one slide interval) rather than per window. Each batch recomputes only the affected
    windows and overwrites their items, which also removes any that fell below the threshold.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        phi: float,
        length: timedelta,
        slide: timedelta,
        by: Mapping[str, str] | None = None,
        item_type: str = "bigint",
    ) -> None:
        require_fraction("phi", phi)
        if not timedelta(0) < slide <= length or length % slide:
            raise ValueError(
                f"the window length must be a positive multiple of its slide, got {length}, {slide}"
            )
        super().__init__(
            spark, folder, by, phi=phi, length=length, slide=slide, item_type=item_type
        )
        self.phi = phi
        self.length = length
        self.slide = slide
        pane_schema = self._schema(
            f"pane timestamp_ntz, item {item_type}, item_count bigint"
        )
        self.panes = AppendTable(spark, f"{folder}/panes", pane_schema)
        entry_type = f"struct<item {item_type}, item_count bigint, n bigint>"
        schema = self._schema(f"window_start timestamp_ntz, items array<{entry_type}>")
        self.windows = KeyedTable(
            spark, f"{folder}/windows", schema, [*self.by, "window_start"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        timestamped = super().prepare(stream).filter("sent_at IS NOT NULL")
        return timestamped.select(
            *self.by, "item", window_start("sent_at", self.slide).alias("pane")
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        window_keys = self.windows.keys
        self.panes.write(batch_id, item_counts(batch, [*self.by, "pane"]))
        affected_windows = materialize_by_size(
            self._in_windows(batch.select(*self.by, "pane").distinct())
            .select(*window_keys)
            .distinct()
        )
        min_start, max_start = time_bounds(affected_windows, "window_start")
        panes = self.panes.read(before=batch_id + 1).filter(
            F.col("pane").between(min_start, max_start + self.length)
        )
        updates = join_on(affected_windows, self._evaluate(panes), window_keys, "left")
        self.windows.upsert(batch_id, updates, delete_if="items IS NULL")

    def result(self) -> DataFrame:
        return self.windows.read().select(*self.windows.keys, F.inline("items"))

    def _evaluate(self, panes: DataFrame) -> DataFrame:
        """Return each window with an array of its frequent ``items`` (at most ``1 / phi``).

        An item that is frequent in a window must be frequent, up to rounding, in at least one of its panes. Only
        these candidates are exploded into their windows.
        """
        window_keys = self.windows.keys
        pane_keys = [*self.by, "pane"]
        item_keys = [*self.by, "item"]
        candidates = (
            frequent_items(panes, self.phi * (1 - 1e-9), pane_keys, weight="item_count")
            .select(*item_keys)
            .distinct()
        )
        counts = self._in_windows(
            lookup_join(panes, candidates, item_keys, "semi")
        ).groupBy(*window_keys, "item")
        totals = self._in_windows(
            panes.groupBy(*pane_keys).agg(F.sum("item_count").alias("n"))
        ).groupBy(*window_keys)
        return (
            join_on(
                counts.agg(F.sum("item_count").alias("item_count")),
                totals.agg(F.sum("n").alias("n")),
                window_keys,
            )
            .filter(F.col("item_count") >= self.phi * F.col("n"))
            .groupBy(*window_keys)
            .agg(F.expr("collect_list(struct(item, item_count, n)) AS items"))
        )

    def _in_windows(self, panes: DataFrame) -> DataFrame:
        return panes.withColumn(
            "window_start", window_start("pane", self.length, self.slide)
        )


def _join_progress_and_check_order(
    items: DataFrame, progress: DataFrame, by: list[str]
) -> DataFrame:
    """Join items to their stream's progress, and fail if a batch arrives out of ``seq`` order."""
    order_check = "assert_true(last_seq IS NULL OR seq > last_seq, 'batches must come in seq order') IS NULL"
    return lookup_join(items, progress, by, "left").filter(order_check)

"""Compare exact counting, reservoir sampling and sticky sampling on the same prefix of a text stream."""

import json
import math
import warnings
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outskirts.functions.draws import hash_uniform
from outskirts.operators.sampling import merge_samples
from outskirts.parameters import DEFAULT_SEED, FrequencyTarget
from outskirts.plans.joins import collect_if_small, bounded_lookup_join, lookup_join
from outskirts.plans.ranking import KeyRange, map_column_values, select_keys
from outskirts.sources.item_streams import parse_item_lines
from outskirts.sources.versioned import AppendTable, SnapshotTable
from outskirts.streaming.items import QUARANTINE_SCHEMA
from outskirts.streaming.job import StreamJob
from outskirts.streaming.steps import deduplicate_stream, nullify_parsed_lines

# The number of possible TCP ports.
MAX_PORTS = 1 << 16
COMPACT_EVERY = 16

_ITEM_KEYS = ["port", "item"]
_LINE_NUMBER_BITS = 36


class PrefixSummaries(StreamJob):
    """Maintain an exact histogram, a reservoir and a sticky sample of each port's first ``n`` items, then stop.

    ``lengths`` has one row of ``port`` and ``n`` for each port to track. The stream has ``port``, ``line`` and,
    if its source provides sequence numbers, ``seq``, which is used for deduplication. Lines without a ``seq``,
    such as those from a socket, are assigned one from their ``origin`` and their position within it. Items are
    the lines parsed as integers or, with ``raw``, their unchanged text.

    Each batch is counted per port and accepted in full if it fits in the prefix; only the batch that exceeds ``n``
    is searched for a cutoff. The output tables are written concurrently, and a batch is complete once it has been
    committed to all of them.
    """

    stateful = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lengths: DataFrame,
        target: FrequencyTarget,
        seed: int = DEFAULT_SEED,
        raw: bool = False,
    ) -> None:
        collected_lengths = collect_if_small(
            lengths.selectExpr("int(port)", "bigint(n)"), MAX_PORTS
        )
        if collected_lengths is None:
            raise ValueError(f"one job follows at most {MAX_PORTS} ports")
        self.lengths: dict[int, int] = dict(
            zip(*collected_lengths.to_pydict().values())
        )
        if any(port is None or n is None or n < 1 for port, n in self.lengths.items()):
            raise ValueError("n must be an integer of at least 1 for every port")
        super().__init__(
            spark,
            folder,
            lengths=sorted(self.lengths.items()),
            target=target,
            seed=seed,
            raw=raw,
        )
        self.target = target
        self.raw = raw
        self._draw = hash_uniform(seed, "seq")

        item_schema = f"port int, item {'string' if raw else 'bigint'}"
        counts_schema = f"{item_schema}, item_count bigint, first_seq bigint, admitted_seq bigint, sticky_count bigint"
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)
        self.sample = SnapshotTable(
            spark, f"{folder}/sample", f"{item_schema}, seq bigint, draw double"
        )
        self.batch_counts = AppendTable(spark, f"{folder}/counts", counts_schema)
        self._folded_counts = SnapshotTable(spark, f"{folder}/folded", counts_schema)
        self._complete = not self._still_wanted(
            self._progress(self._first_unfinished())
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        lines = stream.select(
            "port", "line", "seq" if "seq" in stream.columns else "origin"
        )
        items = nullify_parsed_lines(
            lines.withColumn("item", F.col("line"))
            if self.raw
            else parse_item_lines(lines)
        )
        return deduplicate_stream(items, "seq") if "seq" in stream.columns else items

    def hold(self, batch: DataFrame, batch_id: int) -> DataFrame:
        if "seq" in batch.columns:
            return super().hold(batch, batch_id)
        # Row ids are consecutive within an origin, so one offset per origin is enough to derive seq.
        indexed_batch = super().hold(
            batch.withColumn("row_id", F.monotonically_increasing_id()), batch_id
        )
        origin_stats = indexed_batch.groupBy("origin").agg(
            F.count("*").alias("n_lines"), F.max("row_id").alias("last_id")
        )
        offset = (
            F.sum("n_lines").over(Window.orderBy("origin"))
            - F.col("last_id")
            + (batch_id << _LINE_NUMBER_BITS)
        )
        with_offsets = lookup_join(
            indexed_batch,
            origin_stats.select("origin", offset.alias("offset")),
            ["origin"],
        )
        return with_offsets.withColumn("seq", F.col("row_id") + F.col("offset"))

    def update(self, batch: DataFrame, batch_id: int) -> None:
        progress = self._progress(batch_id)
        accepted_items, accepted_counts = self._within_prefix(
            batch.filter("item IS NOT NULL"), progress
        )
        self.concurrently(
            lambda: self.quarantine.write(batch_id, batch.filter("item IS NULL")),
            lambda: self.sample.write(
                batch_id, self._next_sample(accepted_items, accepted_counts, batch_id)
            ),
            lambda: self.batch_counts.write(
                batch_id,
                self._counted(accepted_items),
                json.dumps(list(progress.items())),
            ),
        )
        if (batch_id + 1) % COMPACT_EVERY == 0:
            self._folded_counts.write(batch_id, self._counts())
        self._complete = not self._still_wanted(progress)

    def is_complete(self) -> bool:
        return self._complete

    def result(self) -> DataFrame:
        """Return ``item_count``, ``drawn_seqs``, ``admitted_seq`` and ``sticky_count`` per ``port`` and ``item``."""
        sample = self.sample.read(before=self._first_unfinished())
        sampled_items = sample.groupBy(*_ITEM_KEYS).agg(
            F.sort_array(F.collect_list("seq")).alias("drawn_seqs")
        )
        joined = bounded_lookup_join(
            self._counts(),
            sampled_items,
            len(self.lengths) * self.target.reservoir_size,
            _ITEM_KEYS,
            "left",
        )
        drawn_seqs = F.coalesce("drawn_seqs", F.array()).alias("drawn_seqs")
        return joined.select(
            *_ITEM_KEYS, "item_count", drawn_seqs, "admitted_seq", "sticky_count"
        )

    def run(self, stream: DataFrame, **trigger: Any) -> DataFrame:
        report = super().run(stream, **trigger)
        if not self.is_complete():
            warnings.warn("the stream ended before n items had arrived", stacklevel=2)
        return report

    def _first_unfinished(self) -> int:
        """Return the id of the first batch that has not been committed to every table."""
        return min(
            table.next_version()
            for table in (self.quarantine, self.sample, self.batch_counts)
        )

    def _progress(self, batch_id: int) -> dict[int, list[int]]:
        """Return each port's accepted item count and last seen ``seq`` prior to ``batch_id``."""
        previous_versions = self.batch_counts.versions(before=batch_id)
        return (
            dict(json.loads(self.batch_counts.label(previous_versions[-1])))
            if previous_versions
            else {}
        )

    def _still_wanted(self, progress: dict[int, list[int]]) -> dict[int, int]:
        remaining = {
            port: n - (progress[port][0] if port in progress else 0)
            for port, n in self.lengths.items()
        }
        return {port: n for port, n in remaining.items() if n}

    def _within_prefix(
        self, items: DataFrame, progress: dict[int, list[int]]
    ) -> tuple[DataFrame, dict[int, int]]:
        """Return the batch's items within the prefix and their count per port. Update ``progress`` in place."""
        remaining = self._still_wanted(progress)
        accepted_counts = {}
        search_ranges = {}
        cutoff_seqs = {}
        items_by_port = items.filter(F.col("port").isin(*remaining)).groupBy("port")
        for port, n_received, first_seq, last_seq in items_by_port.agg(
            F.count("*"), F.min("seq"), F.max("seq")
        ).collect():
            previous_count, previous_seq = progress.get(port, (0, -math.inf))
            if first_seq <= previous_seq:
                raise ValueError(
                    f"batches must come in seq order, but port {port} got {first_seq} after {previous_seq}"
                )
            if n_received > remaining[port]:
                search_ranges[port] = KeyRange(first_seq, last_seq, remaining[port])
            accepted_counts[port], cutoff_seqs[port] = (
                min(n_received, remaining[port]),
                last_seq,
            )
            progress[port] = [previous_count + accepted_counts[port], last_seq]
        cutoff_seqs |= select_keys(items, "seq", "port", search_ranges)
        return (
            items.filter(F.col("seq") <= map_column_values("port", cutoff_seqs)),
            accepted_counts,
        )

    def _next_sample(
        self, accepted_items: DataFrame, accepted_counts: dict[int, int], batch_id: int
    ) -> DataFrame:
        # By the Chernoff bound, the probability that fewer than `sample_size` draws fall below the cutoff is < 1e-21.
        sample_size = self.target.reservoir_size
        cutoffs = {
            port: (sample_size + 10 * math.sqrt(sample_size) + 100) / n
            for port, n in accepted_counts.items()
        }
        candidates = accepted_items.withColumn("draw", self._draw).filter(
            F.col("draw") < map_column_values("port", cutoffs)
        )
        previous_sample = self.sample.read(before=batch_id)
        return merge_samples(
            previous_sample.union(candidates.select(*previous_sample.columns)),
            sample_size,
            ["port"],
        )

    def _counted(self, accepted_items: DataFrame) -> DataFrame:
        """Compute a batch's histogram and sticky sampling counts, assuming no items were tracked before it."""
        sampling_rate = map_column_values(
            "port",
            {port: self.target.sticky_budget / n for port, n in self.lengths.items()},
        )
        admissions = (
            accepted_items.filter(self._draw < sampling_rate)
            .groupBy(*_ITEM_KEYS)
            .agg(F.min("seq").alias("admitted_seq"))
        )
        max_admissions = math.ceil(
            2 * len(self.lengths) * self.target.sticky_budget + 100
        )
        return (
            bounded_lookup_join(
                accepted_items, admissions, max_admissions, _ITEM_KEYS, "left"
            )
            .groupBy(*_ITEM_KEYS, "admitted_seq")
            .agg(
                F.expr("count(*) AS item_count"),
                F.expr("min(seq) AS first_seq"),
                F.expr("sum(int(seq >= admitted_seq)) AS sticky_count"),
            )
        )

    def _counts(self) -> DataFrame:
        """Aggregate counts across completed batches.

        Once an item is admitted to the sticky sample, all its occurrences in later batches add to ``sticky_count``.
        """
        snapshot_versions = self._folded_counts.versions()[-1:]
        recent_versions = [
            version
            for version in self.batch_counts.versions(self._first_unfinished())
            if [version] > snapshot_versions
        ]
        partial_counts = self._folded_counts.read_versions(snapshot_versions).union(
            self.batch_counts.read_versions(recent_versions)
        )
        sticky_count_expr = "CASE WHEN admitted_seq = earliest THEN sticky_count WHEN first_seq > earliest THEN item_count END"
        return (
            partial_counts.withColumn(
                "earliest", F.min("admitted_seq").over(Window.partitionBy(*_ITEM_KEYS))
            )
            .groupBy(*_ITEM_KEYS)
            .agg(
                F.expr("sum(item_count) AS item_count"),
                F.expr("min(first_seq) AS first_seq"),
                F.expr("min(admitted_seq) AS admitted_seq"),
                F.expr(f"sum({sticky_count_expr}) AS sticky_count"),
            )
        )


class MethodComparison(PrefixSummaries):
    """A :class:`PrefixSummaries` job that reports each method's data structure size and true and false positives."""

    def result(self) -> DataFrame:
        """Return one row per port and method. Thresholds use the configured ``n``, even before it is reached."""
        is_frequent = F.col("item_count") >= self.target.phi * F.col("n")

        def summarize_method(
            name: str, structure_size: Column, is_reported: Column
        ) -> Column:
            item_lists = (
                F.sort_array(
                    F.collect_list(F.when(is_reported & condition, F.col("item")))
                ).alias(column)
                for column, condition in (
                    ("true_items", is_frequent),
                    ("false_items", ~is_frequent),
                )
            )
            return F.struct(
                F.lit(name).alias("method"),
                "n",
                structure_size.alias("structure_size"),
                *item_lists,
            )

        method_summaries = F.array(
            summarize_method("exact", F.count("*"), is_frequent),
            summarize_method(
                "reservoir", F.sum(F.size("drawn_seqs")), F.size("drawn_seqs") > 0
            ),
            summarize_method(
                "sticky",
                F.count("admitted_seq"),
                F.col("sticky_count") >= self.target.sticky_share * F.col("n"),
            ),
        )
        items = (
            super()
            .result()
            .withColumn("n", map_column_values("port", self.lengths).cast("bigint"))
        )
        return (
            items.groupBy("port", "n")
            .agg(method_summaries.alias("methods"))
            .select("port", F.inline("methods"))
        )

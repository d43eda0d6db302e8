"""Persisted item stream summaries, updated incrementally without rescanning earlier batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.operators.frequent import item_counts, with_stream_length
from outskirts.operators.sampling import merge_samples, reservoir_sample
from outskirts.parameters import DEFAULT_SEED, require_fraction, require_integer
from outskirts.sources.versioned import AppendTable, KeyedTable


class HistogramStore:
    """Exact item counts per port."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(
            spark, folder, "port int, item bigint, item_count bigint", ["port", "item"]
        )

    def merge(self, items: DataFrame, capture: str) -> None:
        """Add a batch's item counts to the stored totals. No-op if the ``capture`` label was already merged."""
        if not self.table.changes.has_label(capture):
            batch_counts = item_counts(items, ["port"]).withColumnRenamed(
                "item_count", "added"
            )
            updated_counts = batch_counts.join(
                self.table.read(), self.table.keys, "left"
            )
            updated_counts = updated_counts.withColumn(
                "item_count", F.expr("coalesce(item_count, 0) + added")
            )
            self.table.upsert(
                self.table.changes.next_version(), updated_counts, label=capture
            )

    def report(self, phi: float) -> DataFrame:
        """Return all item counts with the latest batch's ``added_count`` and the current ``is_frequent`` flag."""
        require_fraction("phi", phi)
        counts = self.table.read()
        previous_counts = self.table.read(before=self.table.changes.next_version() - 1)
        joined = counts.join(
            previous_counts.withColumnRenamed("item_count", "before"),
            self.table.keys,
            "left",
        )
        lengths = counts.groupBy("port").agg(F.sum("item_count").alias("n"))
        return with_stream_length(joined, lengths, ["port"]).select(
            *counts.columns,
            F.expr("item_count - coalesce(before, 0) AS added_count"),
            (F.col("item_count") >= phi * F.col("n")).alias("is_frequent"),
        )


class SampleStore:
    """Uniform samples per port, stored with their random draws so that they can be merged later."""

    def __init__(
        self, spark: SparkSession, folder: str, size: int, seed: int = DEFAULT_SEED
    ) -> None:
        require_integer("size", size, 1)
        self.size, self.seed = size, seed
        schema = "port int, seq bigint, item bigint, draw double"
        self.table = AppendTable(spark, f"{folder}/samples-{size}-{seed}", schema)

    def add(self, items: DataFrame, capture: str) -> None:
        """Append a batch's reservoir sample for each port. No-op if the ``capture`` label is already stored.

        The batch must not reuse ``seq`` values from earlier batches.
        """
        if not self.table.has_label(capture):
            samples = reservoir_sample(items, self.size, ["port"], seed=self.seed)
            self.table.write(self.table.next_version(), samples, label=capture)

    def merged(self) -> DataFrame:
        """Return a single uniform sample across all ports and batches."""
        return merge_samples(self.table.read(), self.size)

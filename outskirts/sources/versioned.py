"""Parquet tables stored as numbered, immutable versions.

Each version is written to a hidden staging folder and then renamed to ``version=<n>``, so readers see only committed
versions. Writing an existing version is a no-op, so using the batch id as the version gives a ``foreachBatch`` sink
exactly-once semantics. Like a streaming checkpoint, a table requires atomic renames and a single writer.
"""

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from outskirts.filesystem import HadoopPath
from outskirts.plans.joins import join_on, lookup_join

_LABEL_PREFIX = "_label-"


class AppendTable:
    """An append-only table that is the union of all its versions. Any Parquet reader can read its folder."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def versions(self, before: int | None = None) -> list[int]:
        names = HadoopPath(self.spark, self.path).child_names()
        all_versions = (
            int(name.removeprefix("version="))
            for name in names
            if name.startswith("version=")
        )
        return sorted(
            version for version in all_versions if before is None or version < before
        )

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def has(self, version: int) -> bool:
        return HadoopPath(self.spark, self._folder(version)).exists()

    def has_label(self, label: str) -> bool:
        markers = (
            f"{self._folder(version)}/{_marker_file_name(label)}"
            for version in self.versions()
        )
        return any(HadoopPath(self.spark, marker).exists() for marker in markers)

    def label(self, version: int) -> str:
        """Return the label that a version was written with."""
        (marker,) = (
            name
            for name in HadoopPath(self.spark, self._folder(version)).child_names()
            if _LABEL_PREFIX in name
        )
        return HadoopPath(self.spark, f"{self._folder(version)}/{marker}").read_text()

    def write(self, version: int, df: DataFrame, label: str | None = None) -> bool:
        """Commit a version unless it exists, and return whether it was written. ``label`` records its provenance."""
        if self.has(version):
            return False
        staging_path = f"{self.path}/_pending-{uuid.uuid4().hex}"
        typed_df = df.select(*self.schema.names).to(self.schema.toNullable())
        typed_df.write.parquet(staging_path, partitionBy=self.partition_by)
        if label is not None:
            HadoopPath(self.spark, f"{staging_path}/{_marker_file_name(label)}").create(
                label
            )
        HadoopPath(self.spark, staging_path).rename(self._folder(version))
        return True

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows whose keys are not already in the table."""
        if self.versions():
            df = lookup_join(df, self.read().select(*keys).distinct(), keys, "anti")
        self.write(self.next_version(), df)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        return self.read_versions(self.versions(before))

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        if not versions:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(0).select(*null_columns).limit(0)
        if self.partition_by and len(versions) > 1:
            return reduce(
                DataFrame.union, (self.read_versions([version]) for version in versions)
            )
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, versions))

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"


class SnapshotTable(AppendTable):
    """A table that stores a full snapshot per version and reads the latest one.

    Only the last few versions written by this instance are retained, so snapshots do not accumulate during a long
    run. Versions written by earlier runs are never removed.
    """

    KEPT_VERSIONS = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema, partition_by)
        self._written: list[str] = []

    def write(self, version: int, df: DataFrame, label: str | None = None) -> bool:
        if not super().write(version, df, label):
            return False
        self._written.append(self._folder(version))
        if len(self._written) > self.KEPT_VERSIONS:
            HadoopPath(self.spark, self._written.pop(0)).remove()
        return True

    def read(self, before: int | None = None) -> DataFrame:
        return self.read_versions(self.versions(before)[-1:])


class KeyedTable:
    """A merge-on-read table with one row per key. Each version stores only its upserts and deletes.

    Reads apply recent changes to the latest snapshot. Compaction writes a new snapshot every few versions.
    """

    COMPACT_EVERY = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        partition_by: str | None = None,
    ) -> None:
        self.keys = list(keys)
        self._copies = SnapshotTable(spark, f"{path}/compacted", schema, partition_by)
        self.schema = self._copies.schema
        change_schema = StructType(
            [*self.schema, StructField("is_deleted", BooleanType())]
        )
        self.changes = AppendTable(
            spark, f"{path}/changes", change_schema, partition_by
        )

    def upsert(
        self,
        version: int,
        df: DataFrame,
        delete_if: str = "false",
        label: str | None = None,
    ) -> None:
        """Upsert ``df``, which must have one row per key, deleting the keys of rows that match ``delete_if``."""
        self.changes.write(
            version, df.withColumn("is_deleted", F.expr(delete_if)), label
        )
        snapshot_version = max(self._copies.versions(), default=-1)
        if (
            sum(snapshot_version < v <= version for v in self.changes.versions())
            >= self.COMPACT_EVERY
        ):
            self._copies.write(version, self.read(before=version + 1))

    def read(
        self, before: int | None = None, key_filter: Column | str = "true"
    ) -> DataFrame:
        """Read the current table, or its state prior to ``before``. ``key_filter`` is pushed down to every scan."""
        versions = self.changes.versions(before)
        if snapshot_versions := self._copies.versions(before)[-1:]:
            base, recent_versions = self._copies.read_versions(snapshot_versions), [
                v for v in versions if v > snapshot_versions[0]
            ]
        else:
            base, recent_versions = (
                _drop_deleted_rows(self.changes.read_versions(versions[:1])),
                versions[1:],
            )
        if not recent_versions:
            return base.filter(key_filter)
        change_dfs = (
            self.changes.read_versions([v]).withColumn("_version", F.lit(v))
            for v in recent_versions
        )
        changes = reduce(DataFrame.unionByName, change_dfs).filter(key_filter)
        version_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
        )
        latest_changes = (
            changes.withColumn("_age", version_rank)
            .filter("_age = 1")
            .drop("_age", "_version")
        )
        unchanged_rows = join_on(
            base.filter(key_filter), changes.select(*self.keys), self.keys, "anti"
        )
        return _drop_deleted_rows(latest_changes).unionByName(unchanged_rows)


def _drop_deleted_rows(changes: DataFrame) -> DataFrame:
    return changes.filter("NOT is_deleted").drop("is_deleted")


def _marker_file_name(label: str) -> str:
    return f"{_LABEL_PREFIX}{uuid.uuid5(uuid.NAMESPACE_OID, label).hex}"

"""A folder of versioned Parquet tables with atomic writes."""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Iterator, Mapping
from itertools import takewhile

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, lit, max_by, struct

from staffloom import scratch
from staffloom.schemas.table import Table
from staffloom.sources import filesystem
from staffloom.sources.literals import create_empty_df
from staffloom.sources.versions import Version, VersionedFolder

COMPACTION_THRESHOLD = 32

# Compaction includes an older version only if it is at most this many times the newer ones' size.
_MERGE_RATIO = 4

_SNAPSHOT = "snapshot"
_LOAD = "load"
_APPEND = "append"
_UPSERT = "upsert"
_DROPPED = "dropped"

_ACCEPTED = "accepted"


class TableNotFoundError(LookupError):
    """Raised when a table was never written or has been dropped."""


class Database:
    """Merge-on-read tables stored under ``root``, one folder per table.

    Parquet files are immutable, so every write adds a version folder. Appends and upserts are
    stored as deltas, which reads merge with the latest snapshot. After ``compact_after`` deltas,
    the newest are compacted to keep reads cheap; the snapshot is rewritten only once the deltas
    reach a significant fraction of its size.
    """

    def __init__(
        self, spark: SparkSession, root: str, compact_after: int = COMPACTION_THRESHOLD
    ):
        self.spark = spark
        self.root = root
        self.compact_after = compact_after

    @classmethod
    def temporary(cls, spark: SparkSession) -> Database:
        """Create an empty database on shared storage that is deleted when the application exits."""
        return cls(spark, scratch.create_scratch_folder(spark, "database"))

    def exists(self, table: Table) -> bool:
        """Return whether ``table`` exists."""
        return bool(self._current(table))

    def is_loaded(self, table: Table) -> bool:
        """Return whether a load of ``table`` has been committed since it was last dropped."""
        return self._last_load(table) is not None

    def revision(self, table: Table) -> int:
        """Return the monotonically increasing version of ``table``, or 0 if it doesn't exist."""
        return next((version.number for version in self._history(table)), 0)

    def has_tag(self, table: Table, tag: str) -> bool:
        """Return whether a write with ``tag`` was committed since ``table`` was last dropped."""
        return any(version.tag == tag for version in self._history(table))

    def last_tag(self, table: Table) -> str | None:
        """Return the most recent write tag, which a restarted job uses to detect completed work."""
        return next(
            (version.tag for version in self._history(table) if version.tag), None
        )

    def superseded_folders(self, table: Table) -> list[str]:
        """List the version folders of ``table`` that new reads don't need, for storage cleanup."""
        last_tagged = next(
            (version for version in self._history(table) if version.tag), None
        )
        retained = {*self._current(table), self._last_load(table), last_tagged}
        return [
            version.path
            for version in self._folder(table).newest_first()
            if version not in retained and version.kind != _DROPPED
        ]

    def read(self, table: Table) -> DataFrame:
        """Read the current version of ``table``; later writes don't affect the result."""
        versions = self._current(table)
        if not versions:
            raise TableNotFoundError(f"no table {table.name} in {self.root}")
        base_versions = list(
            takewhile(lambda version: version.kind != _UPSERT, versions)
        )
        delta_versions = versions[len(base_versions) :]
        if versions[0].kind == _LOAD:
            loaded_df = self._scan(table.plus(verdict="string"), base_versions[:1])
            df = loaded_df.filter(f"verdict = '{_ACCEPTED}'").drop("verdict")
            if base_versions[1:]:
                df = df.unionByName(self._scan(table, base_versions[1:]))
        else:
            df = self._scan(table, base_versions)
        return self._overlay(table, df, delta_versions) if delta_versions else df

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read ``table``, or return an empty DataFrame with its schema if it doesn't exist."""
        return self.read(table) if self.exists(table) else self._scan(table, [])

    def read_quarantine(self, table: Table) -> DataFrame:
        """Read the rows rejected during or after the last load, with their ``reject_reason``."""
        last_load = self._last_load(table)
        df = self._scan(table.plus(verdict="string"), [last_load] if last_load else [])
        df = df.filter(f"verdict <> '{_ACCEPTED}'").toDF(
            *table.columns, "reject_reason"
        )
        quarantine = _incremental_quarantine_table(table)
        return df.unionByName(self.read(quarantine)) if self.exists(quarantine) else df

    def read_offered(self, table: Table) -> DataFrame:
        """Read both accepted and quarantined rows; only the latter have a ``reject_reason``."""
        return self.read(table).unionByName(
            self.read_quarantine(table), allowMissingColumns=True
        )

    def create(self, table: Table) -> None:
        """Create an empty ``table`` if it doesn't exist."""
        if not self.exists(table):
            self._folder(table).mark(_SNAPSHOT, note=table.schema)

    def drop(self, table: Table) -> None:
        """Drop ``table`` and its quarantine if they exist."""
        for target in (_incremental_quarantine_table(table), table):
            if self.exists(target):
                self._folder(target).mark(_DROPPED)

    def replace(self, table: Table, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite ``table`` with ``df`` and read it back."""
        self._publish(table, df, _SNAPSHOT, tag)
        return self.read(table)

    def load(
        self, table: Table, validated_df: DataFrame, tag: str | None = None
    ) -> None:
        """Overwrite ``table`` and its quarantine in one write, split by ``reject_reason``."""
        verdict = coalesce("reject_reason", lit(_ACCEPTED))
        df = table.plus(verdict="string").conform(
            validated_df.withColumn("verdict", verdict)
        )
        self._folder(table).publish(
            _parquet_writer(df).partitionBy("verdict"), _LOAD, tag
        )
        if self.exists(quarantine := _incremental_quarantine_table(table)):
            self._folder(quarantine).mark(_DROPPED)

    def append(self, table: Table, df: DataFrame, tag: str | None = None) -> None:
        """Append ``df``, whose keys must not already exist in ``table``."""
        self._publish(table, df, _APPEND, tag)
        self._compact_if_due(table)

    def append_once(self, table: Table, df: DataFrame, tag: str) -> None:
        """Append ``df`` idempotently, skipping the write if ``tag`` is already committed."""
        if not self.has_tag(table, tag):
            self.append(table, df, tag)

    def extend(self, table: Table, validated_df: DataFrame, tag: str) -> None:
        """Append idempotently to ``table`` and its quarantine, split by ``reject_reason``."""
        self.append_once(table, validated_df.filter("reject_reason is null"), tag)
        self.append_once(
            _incremental_quarantine_table(table),
            validated_df.filter("reject_reason is not null"),
            tag,
        )

    def upsert(self, table: Table, df: DataFrame, tag: str | None = None) -> None:
        """Upsert ``df``, which must have one row per key, into ``table``.

        A row whose optional ``removed`` column is true is a tombstone and deletes its key.
        """
        target = table.plus(removed="boolean") if "removed" in df.columns else table
        self._publish(target, df, _UPSERT, tag)
        self._compact_if_due(table)

    def remember(self, namespace: str, settings: Mapping) -> None:
        """Save a small set of settings under ``namespace`` for later jobs on this database."""
        self._notes(namespace).mark(_SNAPSHOT, note=json.dumps(settings))

    def recall(self, namespace: str) -> dict:
        """Return the latest settings saved under ``namespace``, or an empty dict if none exist."""
        return json.loads(self._notes(namespace).latest_note() or "{}")

    def _notes(self, namespace: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/settings/{namespace}")

    def _folder(self, table: Table) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/{table.name}")

    def _history(self, table: Table) -> Iterator[Version]:
        versions = self._folder(table).newest_first()
        return takewhile(lambda version: version.kind != _DROPPED, versions)

    def _last_load(self, table: Table) -> Version | None:
        return next(
            (version for version in self._history(table) if version.kind == _LOAD), None
        )

    def _current(self, table: Table) -> list[Version]:
        """Return the latest snapshot or load and the active deltas after it, oldest first."""
        versions = []
        for version in self._history(table):
            if versions and version.number >= versions[0].since:
                continue
            versions.insert(0, version)
            if version.kind in (_SNAPSHOT, _LOAD):
                break
        return versions

    def _scan(self, table: Table, versions: list[Version]) -> DataFrame:
        if not versions:
            return create_empty_df(self.spark, table.columns)
        paths = [version.path for version in versions]
        return self.spark.read.schema(table.schema).parquet(*paths)

    def _overlay(
        self, table: Table, base_df: DataFrame, versions: list[Version]
    ) -> DataFrame:
        delta_df = self._scan(table, versions)
        unchanged_df = base_df.join(delta_df, list(table.key), "left_anti").select(
            *table.columns
        )
        latest_df = self._latest_patches(table, versions)
        return unchanged_df.unionByName(
            latest_df.filter("removed is not true").drop("removed")
        )

    def _latest_patches(self, table: Table, versions: list[Version]) -> DataFrame:
        delta_df = self._scan(table.plus(removed="boolean"), versions)
        if len(versions) == 1:
            return delta_df
        # Folder names start with the version number, so the greatest path is the latest write.
        latest_row = max_by(struct(*delta_df.columns), "_metadata.file_path")
        columns = (
            name if name in table.key else f"row.{name}" for name in delta_df.columns
        )
        return (
            delta_df.groupBy(*table.key).agg(latest_row.alias("row")).select(*columns)
        )

    def _publish(
        self, table: Table, df: DataFrame, kind: str, tag: str | None = None
    ) -> None:
        self._folder(table).publish(_parquet_writer(table.conform(df)), kind, tag)

    def _compact_if_due(self, table: Table) -> None:
        remaining = self._current(table)
        if len(remaining) <= self.compact_after:
            return
        to_compact, total_size = [], 0
        while remaining:
            next_size = filesystem.get_folder_size(self.spark, remaining[-1].path)
            if len(to_compact) > 1 and next_size > _MERGE_RATIO * total_size:
                break
            to_compact.insert(0, remaining.pop())
            total_size += next_size

        # Merge schemas, as other jobs may have written columns that this writer doesn't declare.
        paths = [version.path for version in to_compact]
        stored_df = self.spark.read.parquet(
            *paths, mergeSchema=True, recursiveFileLookup=True
        )
        full_table = table.plus(**dict(stored_df.drop("removed").dtypes))
        if not remaining:
            kind, df = _SNAPSHOT, self.read(full_table)
        elif all(version.kind == _APPEND for version in to_compact):
            kind = f"{_APPEND}{to_compact[0].since}"
            df = self._scan(full_table, to_compact)
        else:
            kind = f"{_UPSERT}{to_compact[0].since}"
            df = self._latest_patches(full_table, to_compact)
            full_table = full_table.plus(removed="boolean")
        self._publish(full_table, df.orderBy(*table.key) if table.key else df, kind)


def _parquet_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.format("parquet").option("compression", scratch.COMPRESSION_CODEC)


def _incremental_quarantine_table(table: Table) -> Table:
    """Return the quarantine table for rows of ``table`` rejected in ``Database.extend``."""
    quarantine = dataclasses.replace(table, name=f"{table.name}/later_rejects", key=())
    return quarantine.plus(reject_reason="string")

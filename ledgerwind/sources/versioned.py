"""Versioned Parquet tables whose commits never modify files that readers are using.

Each commit writes a new directory, then a small manifest listing the active directories. An
interrupted job leaves the previous version intact. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwind.functions.text import quoted
from ledgerwind.operators.ranking import first_per_key
from ledgerwind.sources import storage
from ledgerwind.sources.sinks import write_parquet


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its schema and its data directories, oldest first."""

    number: int
    schema: StructType
    folders: list[str]

    def folders_since(self, version_number: int) -> list[str]:
        """Return the directories written at or after `version_number`."""
        return [
            folder
            for folder in self.folders
            if folder >= _commit_prefix(version_number)
        ]


@dataclass(frozen=True)
class VersionedTable:
    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()

    def latest(self) -> TableVersion | None:
        """Return the latest version, or None if there is none. Uses binary search, as streams create many versions."""

        def is_missing(version_number: int) -> bool:
            return not storage.exists(self.spark, self._manifest_path(version_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version_count = bisect_left(range(upper_bound), True, key=is_missing)
        return self.version(version_count - 1) if version_count else None

    def version(self, version_number: int) -> TableVersion:
        manifest = json.loads(
            storage.read_text(self.spark, self._manifest_path(version_number))
        )
        return TableVersion(
            version_number, StructType.fromJson(manifest["schema"]), manifest["folders"]
        )

    def read(
        self, version: TableVersion | None = None, folders: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a version (the latest by default), optionally restricted to `folders`."""
        version = version or self.latest()
        if version is None:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        paths = [
            f"{self.path}/data/{folder}"
            for folder in (version.folders if folders is None else folders)
        ]
        df = (
            self.spark.read.schema(version.schema)
            .option("basePath", f"{self.path}/data")
            .parquet(*paths)
        )
        return df.selectExpr(*map(quoted, version.schema.names))

    def commit(
        self, parent: TableVersion | None, df: DataFrame, replacing: Sequence[str] = ()
    ) -> TableVersion:
        """Commit the version after `parent`, adding `df` and excluding the directories in `replacing`."""
        version_number = parent.number + 1 if parent else 0
        new_folders = [f"{_commit_prefix(version_number)}-{uuid.uuid4().hex[:8]}"]
        write_parquet(
            df, f"{self.path}/data/{new_folders[0]}", partition_by=self.partition_by
        )
        for column in self.partition_by:
            new_folders = [
                f"{folder}/{name}"
                for folder in new_folders
                for name in storage.list_names(
                    self.spark, f"{self.path}/data/{folder}", f"{column}=*"
                )
            ]
        retained_folders = (
            [folder for folder in parent.folders if folder not in replacing]
            if parent
            else []
        )
        return self._record(
            TableVersion(version_number, df.schema, retained_folders + new_folders)
        )

    def create(self, schema: StructType) -> TableVersion:
        """Return the latest version, creating an empty initial version if none exists."""
        storage.make_folder(self.spark, f"{self.path}/data")
        return self.latest() or self._record(TableVersion(0, schema, []))

    def unused_folders(self) -> list[str]:
        """List older commit directories that the latest version no longer references. Does not delete them."""
        latest = self.latest()
        if latest is None:
            return []
        active_commits = {folder.partition("/")[0] for folder in latest.folders}
        commits = storage.list_names(self.spark, f"{self.path}/data", "commit=*")
        older_commits = [
            name for name in commits if name < _commit_prefix(latest.number)
        ]
        return [
            f"{self.path}/data/{name}"
            for name in older_commits
            if name not in active_commits
        ]

    def _record(self, version: TableVersion) -> TableVersion:
        manifest = json.dumps(
            {"schema": version.schema.jsonValue(), "folders": version.folders}
        )
        storage.create_text(self.spark, self._manifest_path(version.number), manifest)
        return version

    def _manifest_path(self, version_number: int) -> str:
        return f"{self.path}/versions/{version_number:010d}.json"


class UpsertTable:
    """A merge-on-read table with one row per key, for upserting streaming micro-batches.

    A merge writes only the incoming rows. Reads deduplicate by key, keeping the row with the highest
    `order_by` values and breaking ties by the most recent merge, so replaying a merge is idempotent.
    Compaction is tiered: every `fold`-th merge compacts the last `fold` merges, every `fold`-th
    compaction compacts those in turn, and so on. Directory count and write amplification therefore
    grow only logarithmically.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order_by: Sequence[str] = (),
        fold: int = 16,
    ):
        self._table = VersionedTable(spark, path)
        self._keys = keys
        self._newest = order_by
        self._fold = fold
        self._written: TableVersion | None = None

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist. Call this before the first merge of each run."""
        self._written = self._table.create(
            StructType(list(schema)).add("_merge", "long")
        )

    def merge(self, df: DataFrame) -> None:
        """Upsert `df`, which must have at most one row per key."""
        parent = self._written
        version_number = parent.number + 1
        compaction_span = 1
        while version_number % (compaction_span * self._fold) == 0:
            compaction_span *= self._fold
        df = df.withColumn("_merge", F.lit(version_number).cast("long"))
        if folders_to_compact := parent.folders_since(
            version_number - compaction_span + 1
        ):
            df = self._winners(
                df.unionByName(self._table.read(parent, folders_to_compact))
            )
        self._written = self._table.commit(parent, df, replacing=folders_to_compact)

    def read(self) -> DataFrame:
        version = self._table.latest()
        df = self._table.read(version)
        return (self._winners(df) if len(version.folders) > 1 else df).drop("_merge")

    def _winners(self, df: DataFrame) -> DataFrame:
        return first_per_key(
            df, self._keys, [F.desc(column) for column in (*self._newest, "_merge")]
        )


def _commit_prefix(version_number: int) -> str:
    return f"commit={version_number:010d}"

"""Versioned Parquet tables with atomic, idempotent writes, stored as numbered folders.

A folder becomes visible once it contains a commit marker, so a job that fails mid-write leaves the
table unchanged. Writing a version the table has already reached is a no-op that returns False,
making retries safe. Committed folders are never modified or deleted. A single writer is assumed.

When a read would span ``max_folders`` folders, the newest are compacted into one that supersedes
them. Compaction is size-tiered: an older folder is included only if it is not much larger than the
newer ones combined, so small batches never rewrite a large table and each row is rewritten a
logarithmic number of times.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number
from pyspark.sql.types import StructType

from rxlantern.runtime import create_local_df
from rxlantern.sources import files
from rxlantern.sources.key_filter import KeyFilter

_COMMIT_MARKER = "_COMMITTED"

# Folder kinds. When several folders share a version, the one that sorts last alphabetically is read.
_CHANGES = "changes"
_ROWS = "rows"
_MERGED = "since"
_SNAPSHOT = "snapshot"


class _VersionDir(NamedTuple):
    """A folder covering the versions from ``since`` to ``version``, inclusive."""

    path: str
    kind: str
    since: int
    version: int


class _VersionedTable(ABC):
    def __init__(
        self, spark: SparkSession, path: str, schema: str, max_folders: int = 16
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.max_folders = max_folders

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        return next((folder.version + 1 for folder in self._live()), 0)

    def note(self) -> dict:
        """Return the commit metadata of the latest version."""
        marker_paths = (f"{folder.path}/{_COMMIT_MARKER}" for folder in self._live())
        return next(
            (files.read_json(self.spark, marker_path) for marker_path in marker_paths),
            {},
        )

    def _live(self, before: int | None = None) -> Iterator[_VersionDir]:
        """Yield the committed folders that make up the table, newest first."""
        for name in files.iter_names_descending(self.spark, self.path):
            version_str, _, suffix = name.partition("-")
            kind, _, since = suffix.partition("-")
            is_candidate = version_str.isdigit() and (
                before is None or int(version_str) < before
            )
            if is_candidate and files.exists(
                self.spark, f"{self.path}/{name}/{_COMMIT_MARKER}"
            ):
                before = 0 if kind == _SNAPSHOT else int(since or version_str)
                yield _VersionDir(f"{self.path}/{name}", kind, before, int(version_str))
            if before == 0:
                return

    def _path_of(self, version: int, kind: str) -> str:
        return f"{self.path}/{version:010d}-{kind}"

    def _advance(
        self, df: DataFrame, version: int, kind: str, note: dict | None = None
    ) -> bool:
        if version < self.next_version():
            return False
        self._commit(df, kind, version, note)
        if len(live_folders := list(self._live())) >= self.max_folders:
            self._commit(*self._merge(self._newest_alike(live_folders)), version, note)
        return True

    def _newest_alike(self, live_folders: list[_VersionDir]) -> list[_VersionDir]:
        sizes = [
            files.get_folder_size(self.spark, folder.path)["bytes"]
            for folder in live_folders
        ]
        oversized_indices = (
            i for i in range(2, len(live_folders)) if sizes[i] > 2 * sum(sizes[:i])
        )
        return live_folders[: next(oversized_indices, None)]

    @abstractmethod
    def _merge(self, folders: list[_VersionDir]) -> tuple[DataFrame, str]:
        """Return the rows and kind of the compacted folder that supersedes ``folders``."""

    def _commit(
        self, df: DataFrame, kind: str, version: int, note: dict | None
    ) -> None:
        folder = self._path_of(version, kind)
        df.write.mode("overwrite").parquet(folder)
        files.write_json(self.spark, f"{folder}/{_COMMIT_MARKER}.pending", note or {})
        files.move(
            self.spark,
            f"{folder}/{_COMMIT_MARKER}.pending",
            f"{folder}/{_COMMIT_MARKER}",
        )

    def _scan(
        self, paths: Sequence[str], schema: str, among: KeyFilter | None = None
    ) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], schema)
        df = self.spark.read.schema(schema).parquet(*paths)
        return among.apply(df) if among else df


class AppendTable(_VersionedTable):
    """An append-only table with one batch per version."""

    def append(self, df: DataFrame, version: int, note: dict | None = None) -> bool:
        return self._advance(df.select(*self.columns), version, _ROWS, note)

    def read(self, before: int | None = None) -> DataFrame:
        """Return all rows, or only those from versions earlier than ``before``."""
        return self._scan([folder.path for folder in self._live(before)], self.schema)

    def _merge(self, folders: list[_VersionDir]) -> tuple[DataFrame, str]:
        df = self._scan([folder.path for folder in folders], self.schema)
        return df, f"{_MERGED}-{folders[-1].since}"


class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per key: the latest snapshot plus subsequent changes.

    An upsert writes only its own rows, whose keys must not be null. Compacted folders are
    range-partitioned and sorted by key, so reading a few keys skips most of their data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_folders: int = 16,
    ):
        super().__init__(spark, path, schema, max_folders)
        self.keys = list(keys)

    def replace(self, df: DataFrame, version: int, note: dict | None = None) -> bool:
        """Replace the table's contents with ``df``."""
        return self._advance(df.select(*self.columns), version, _SNAPSHOT, note)

    def upsert(self, df: DataFrame, version: int, delete_if: str = "false") -> bool:
        """Insert or update one row per key, or delete the key where ``delete_if`` is true."""
        metadata_exprs = [
            f"({delete_if}) IS TRUE AS _deleted",
            f"{version}L AS _version",
        ]
        return self._advance(
            df.selectExpr(*self.columns, *metadata_exprs), version, _CHANGES
        )

    def changes(self, version: int) -> DataFrame:
        """Return the rows passed to the upsert at ``version``."""
        return self._scan([self._path_of(version, _CHANGES)], self.schema)

    def read(
        self, before: int | None = None, among: KeyFilter | None = None
    ) -> DataFrame:
        """Return the current rows, or the table's state just prior to version ``before``.

        ``among`` filters on a key column. It is pushed down to each scan, so excluded rows never
        reach the shuffle that merges the changes with the snapshot.
        """
        return self._reconcile(list(self._live(before)), among)

    def _reconcile(
        self, folders: list[_VersionDir], among: KeyFilter | None = None
    ) -> DataFrame:
        snapshot_paths = [folder.path for folder in folders if folder.kind == _SNAPSHOT]
        snapshot_df = self._scan(snapshot_paths, self.schema, among)
        if len(snapshot_paths) == len(folders):
            return snapshot_df
        changes_df = self._scan_changes(folders, among)
        unchanged_df = snapshot_df.join(
            changes_df.select(*self.keys), self.keys, "left_anti"
        )
        upserted_df = self._latest(changes_df).filter("NOT _deleted")
        return upserted_df.select(*self.columns).unionByName(unchanged_df)

    def _scan_changes(
        self, folders: list[_VersionDir], among: KeyFilter | None = None
    ) -> DataFrame:
        paths = [folder.path for folder in folders if folder.kind != _SNAPSHOT]
        return self._scan(
            paths, f"{self.schema}, _deleted boolean, _version bigint", among
        )

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("_version"))
        )
        return (
            changes_df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")
        )

    def _merge(self, folders: list[_VersionDir]) -> tuple[DataFrame, str]:
        """Compact ``folders``, retaining tombstones while an older folder may contain their keys."""
        since = folders[-1].since
        if next(self._live(before=since), None) is None:
            return self._reconcile(folders).orderBy(*self.keys), _SNAPSHOT
        return (
            self._latest(self._scan_changes(folders)).orderBy(*self.keys),
            f"{_MERGED}-{since}",
        )

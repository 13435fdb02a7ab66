"""A merge-on-read Parquet table that supports upserts by key.

An upsert writes only the changed rows to a new directory, and reads merge them with the latest
snapshot. Write cost scales with the size of the change, and an interrupted upsert has no effect.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trainfeed.sources import folders

# Reads broadcast up to this many changed keys to avoid shuffling the snapshot.
MAX_BROADCAST_KEYS = 1 << 20


class _Commit(NamedTuple):
    folder: str
    version: int
    is_snapshot: bool
    schema: dict
    holds_earlier_upserts: bool = False


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table with one row per ``key``. Key values must be small and non-null.

    After ``compact_after`` upserts, the next one compacts them into a single commit. The snapshot
    is rewritten only once the ratio of changed rows to snapshot rows reaches ``rewrite_share``.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    compact_after: int = 32
    rewrite_share: float = 0.1

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return any(folders.iter_committed_dirs(self.spark, self.path, "v"))

    def read(self, fallback_schema: str | None = None) -> DataFrame:
        """Read the current rows. With no commits, return an empty DataFrame or raise.

        The empty DataFrame uses ``fallback_schema``; omitting it raises ``FileNotFoundError``.
        """
        if commits := self._current_commits():
            return self._overlay(commits)
        if fallback_schema is None:
            raise FileNotFoundError(f"no finished table lies under {self.path}")
        return self.spark.createDataFrame([], fallback_schema)

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert or replace rows idempotently. The input must have at most one row per key."""
        commits = self._current_commits()
        version = commits[0].version + 1 if commits else 0
        self._commit(updates_df, version, is_snapshot=not commits)
        if len(commits) > self.compact_after:
            *upserts, snapshot = commits = self._current_commits()
            n_changed, n_snapshot = (
                self._stored(group).count() for group in (upserts, [snapshot])
            )
            self._fold(
                commits, into_snapshot=n_changed >= self.rewrite_share * n_snapshot
            )

    def compact(self) -> None:
        """Compact all upserts into a new snapshot, so that reads no longer need to merge.

        The compacted directories are retained for in-flight readers. Older ones are deleted if
        this process created them.
        """
        commits = self._current_commits()
        if len(commits) > 1:
            self._fold(commits, into_snapshot=True)

    def _fold(self, commits: list[_Commit], into_snapshot: bool) -> None:
        active_dirs = {commit.folder for commit in commits}
        stale_dirs = (
            set(folders.iter_committed_dirs(self.spark, self.path, "v")) - active_dirs
        )
        compacted_df = (
            self._overlay(commits) if into_snapshot else self._newest(commits[:-1])
        )
        self._commit(
            compacted_df,
            commits[0].version + 1,
            into_snapshot,
            holds_earlier_upserts=True,
        )
        for folder in filter(folders.is_owned_dir, stale_dirs):
            folders.remove_owned_dir(self.spark, folder)

    def _current_commits(self) -> list[_Commit]:
        """Return the active upsert commits and the latest snapshot, newest first."""
        commits = []
        for folder in folders.iter_committed_dirs(self.spark, self.path, "v"):
            commit = _Commit(folder, **folders.read_manifest(self.spark, folder))
            if commit.is_snapshot:
                return [*commits, commit]
            if not (commits and commits[-1].holds_earlier_upserts):
                commits.append(commit)
        return commits

    def _stored(self, commits: list[_Commit]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(commits[-1].schema))
        return reader.parquet(*(commit.folder for commit in commits))

    def _newest(self, commits: list[_Commit]) -> DataFrame:
        versioned_df = self._stored(commits)
        if len(commits) == 1:
            return versioned_df.drop("_version")
        latest_row = F.max_by(
            F.struct(*versioned_df.drop("_version").columns), "_version"
        )
        return (
            versioned_df.groupBy(*self.key).agg(latest_row.alias("row")).select("row.*")
        )

    def _overlay(self, commits: list[_Commit]) -> DataFrame:
        *upserts, snapshot = commits
        snapshot_df = self._newest([snapshot])
        if not upserts:
            return snapshot_df
        changed_keys_df = self._stored(upserts).select(*self.key)
        if changed_keys_df.count() <= MAX_BROADCAST_KEYS:
            changed_keys_df = F.broadcast(changed_keys_df)
        unchanged_df = snapshot_df.join(changed_keys_df, list(self.key), "left_anti")
        return (
            self._newest(upserts).select(*snapshot_df.columns).unionByName(unchanged_df)
        )

    def _commit(
        self,
        df: DataFrame,
        version: int,
        is_snapshot: bool,
        holds_earlier_upserts: bool = False,
    ) -> None:
        folder = folders.new_dir_path(self.spark, f"v{version:012d}", self.path)
        versioned_df = df.withColumn("_version", F.lit(version).cast("long"))
        folders.write_table(versioned_df, folder)
        manifest = {
            "version": version,
            "is_snapshot": is_snapshot,
            "schema": versioned_df.schema.jsonValue(),
            "holds_earlier_upserts": holds_earlier_upserts,
        }
        folders.write_manifest(self.spark, folder, manifest)

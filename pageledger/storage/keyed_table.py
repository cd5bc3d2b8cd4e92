"""Tables with one row per key, where write cost scales with the number of changed rows."""

from collections.abc import Collection, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from pageledger.operators.keyed import null_safe_semi_join, latest_per_key, overlay
from pageledger.storage.bucketed import (
    BUCKET,
    BucketedTable,
    BucketPartitioner,
    bucket_parts,
)
from pageledger.storage.table import Commit, Table, WriteConflict


@dataclass(frozen=True, eq=False, kw_only=True)
class KeyedTable(Table):
    """A merge-on-read table: writes store only changed rows, and reads merge them with the base.

    To keep reads cheap, every ``fold_after`` upserts are compacted into hash buckets. The first
    compaction writes the whole table; later ones read and rewrite only the affected buckets.

    If ``looked_up_by`` is set, upserts are also bucketed by those columns, so ``rows_for`` scans
    only the matching buckets. Their values must never change for a given key. Compacted rows are
    sorted by ``clustered_by``, which should list the columns that readers filter on.
    """

    key: Sequence[str]
    looked_up_by: Sequence[str] = ()
    clustered_by: Sequence[str] = ()
    fold_after: int = 32

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.looked_up_by:
            object.__setattr__(self, "folders", {BUCKET: self._hashing.bucket()})

    def read(
        self, version: int | None = None, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table, optionally as of ``version`` and restricted to ``buckets``."""
        return self._rows(self._read_commits()[:version], buckets)

    def rows_for(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Return the rows matching ``keys_df`` on ``looked_up_by``, or on ``key`` if unset."""
        if not (commits := self._read_commits()[:version]):
            return self._no_rows()
        df = self._rows(commits, self._hashing.buckets_of(keys_df))
        return null_safe_semi_join(df, keys_df, self._hashing.by)

    def changes_after(self, version: int) -> tuple[DataFrame | None, int]:
        """Return the latest row for each key written after ``version``, and the current version.

        The first element is ``None`` if there are no newer commits.
        """
        commits = self._read_commits()
        if not (new_commits := commits[version:]):
            return None, len(commits)
        return self._latest(new_commits, None).to(self.schema), len(commits)

    def append(self, rows: DataFrame, tag: str = "") -> DataFrame:
        """Raise ``TypeError``, because appending to a keyed table would actually upsert."""
        raise TypeError(f"{self.path} has a key, so rows are upserted into it")

    def upsert(self, rows: DataFrame, tag: str = "") -> DataFrame:
        """Upsert ``rows`` by key and return them as read back from storage."""
        return self.rows_of([self.write(rows, tag)])

    def write(
        self, rows: DataFrame, tag: str = "", *, replace: bool = False
    ) -> Commit | None:
        """Upsert or overwrite without listing the new files to read them back."""
        if self.looked_up_by:
            rows = self._hashing.arranged(self.with_folders(rows))
        commit = super().write(rows, tag, replace=replace)
        if commit and commit.version >= self.fold_after:
            self._fold()
        return commit

    def superseded_folders(self) -> list[str]:
        """Return the directories needed only by earlier versions or unfinished jobs."""
        commits = self.commits()
        base_commit, compactions, _ = self._layers(commits)
        if not compactions:
            return super().superseded_folders()
        compacted_paths = [
            commit.path for commit in commits[: int(compactions[-1].tag)]
        ]
        return compacted_paths + self._folded(base_commit).superseded_folders()

    @cached_property
    def _hashing(self) -> BucketPartitioner:
        return BucketPartitioner(self.spark, self.path, self.looked_up_by or self.key)

    def _folded(self, base_commit: Commit | None) -> BucketedTable:
        """Return the compacted table built on ``base_commit``, the last full overwrite.

        Each of its commits is tagged with the table version it compacts up to.
        """
        path = f"{self.path}/_folded{base_commit.version if base_commit else 0}"
        layout = {"buckets": self._hashing.count, "clustered_by": self.clustered_by}
        return BucketedTable(
            self.spark, path, self.schema, by=self._hashing.by, **layout
        )

    def _layers(
        self, commits: list[Commit]
    ) -> tuple[Commit | None, list[Commit], list[Commit]]:
        """Return the last full overwrite, the compactions since, and the uncompacted upserts."""
        base_commit, upserts = self._in_force(commits)
        all_compactions = (
            self._folded(base_commit).commits()
            if len(upserts) >= self.fold_after
            else []
        )
        compactions = [
            commit for commit in all_compactions if int(commit.tag) <= len(commits)
        ]
        return (
            base_commit,
            compactions,
            commits[int(compactions[-1].tag) :] if compactions else upserts,
        )

    def _rows(
        self, commits: list[Commit], buckets: Collection[int] | None
    ) -> DataFrame:
        base_commit, compactions, upserts = self._layers(commits)
        if compactions:
            base_df = self._folded(base_commit).read(compactions[-1].version, buckets)
        elif base_commit:
            base_df = self._latest([base_commit], buckets).to(self.schema)
        else:
            base_df = self._within(self._base({}), buckets).to(self.schema)
        return (
            overlay(base_df, self._latest(upserts, buckets), self.key)
            if upserts
            else base_df
        )

    def _latest(
        self, commits: Sequence[Commit], buckets: Collection[int] | None
    ) -> DataFrame:
        if self.looked_up_by and buckets is not None:
            commit_parts = (
                bucket_parts(self.spark, commit).items() for commit in commits
            )
            if not (
                parts := [
                    part
                    for items in commit_parts
                    for bucket, part in items
                    if bucket in buckets
                ]
            ):
                return self._no_rows()
            df = self._scan(parts, {})
        else:
            df = self._within(self._scan(commits, {}), buckets)
        return latest_per_key(df, self.key, ["commit"]) if len(commits) > 1 else df

    def _within(self, rows: DataFrame, buckets: Collection[int] | None) -> DataFrame:
        return (
            rows
            if buckets is None
            else rows.filter(self._hashing.bucket().isin(list(buckets)))
        )

    def _fold(self) -> None:
        commits = self.commits()
        base_commit, compactions, upserts = self._layers(commits)
        if len(upserts) >= self.fold_after:
            affected_buckets = (
                self._hashing.buckets_of(self.rows_of(upserts)) if compactions else None
            )
            with suppress(WriteConflict):
                merged_df = self._rows(commits, affected_buckets)
                self._folded(base_commit).rewrite(
                    merged_df, affected_buckets, str(len(commits))
                )

    def _would_undo(
        self, concurrent_commits: Sequence[Commit], staging_path: str
    ) -> bool:
        return not null_safe_semi_join(
            self._drafted(staging_path), self.rows_of(concurrent_commits), self.key
        ).isEmpty()

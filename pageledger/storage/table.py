"""A file-based table that changes only through atomic, immutable commits.

Spark writes each commit to a staging directory, and an empty marker file then commits it::

    page_jobs/_commits/00000003-append-pass1.claimed-5f2c9a1b
    page_jobs/commit=00000003-append-pass1.claimed-5f2c9a1b/part-*.parquet

The directory is renamed only once the marker exists, so batch and streaming readers never see a
partial or rejected write. Files are never overwritten while being read, and commits are never
deleted. Concurrency control is optimistic: of two conflicting writes, the later one is rejected.
"""

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import count
from threading import RLock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from pageledger import files
from pageledger.functions import json_text
from pageledger.schemas import TEXT, extend_schema

_TOKEN_LENGTH = 8
_COMMIT_LOCK = RLock()


@dataclass(frozen=True, eq=False)
class FileFormat:
    """A Spark file format and the options needed to round-trip values through it."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")
# For rows with full response bodies. These compress about 20x and are read thousands at a time,
# so a default-sized row group would not fit in a reader's memory.
PARQUET_BODIES = FileFormat(
    "parquet",
    {"parquet.block.size": str(8 * 1024**2), "parquet.page.size.row.check.min": "1"},
)
JSON_LINES = FileFormat(
    "json", json_text.WRITE_OPTIONS, {**json_text.READ_OPTIONS, "mode": "FAILFAST"}
)


class WriteConflict(RuntimeError):
    """Raised when a write conflicts with another job's. The rejected write has no effect."""

    def __init__(self, path: str) -> None:
        super().__init__(f"another job wrote to {path} meanwhile; run this one again")


@dataclass(frozen=True)
class Commit:
    """Metadata for a committed write."""

    path: str
    version: int
    replaces: bool
    tag: str


def _find_commit_by_tag(commits: Sequence[Commit], tag: str) -> Commit | None:
    return next((commit for commit in commits if tag and commit.tag == tag), None)


@dataclass(frozen=True, eq=False)
class Table:
    """A table made of the commits under ``path``, on top of an optional Parquet export at ``base``.

    ``folders`` maps each partition column to the expression that computes it. With
    ``skips_empty_writes``, the table gains no empty commits while its stream is idle.

    A ``tag`` makes a write idempotent. Reusing a tag writes nothing and returns the original
    result, so a multi-step job can be restarted without repeating a step.

    ``known_versions`` holds the versions that existed at the first read, plus those since written
    through this instance. A write that would overwrite any other version's changes is rejected.
    """

    spark: SparkSession
    path: str
    schema: StructType
    folders: Mapping[str, Column] = field(default_factory=dict)
    base: str | None = None
    file_format: FileFormat = PARQUET
    skips_empty_writes: bool = False
    known_versions: set[int] = field(default_factory=set)

    def __post_init__(self) -> None:
        object.__setattr__(self, "schema", self.schema.toNullable())

    def commits(self) -> list[Commit]:
        """List commits oldest first, recovering one interrupted after its marker was written."""
        with _COMMIT_LOCK:
            commits = self._marked()
            if commits and commits[-1].version == len(commits):
                staging_dir = f"{self.path}/_drafts/{commits[-1].path[-_TOKEN_LENGTH:]}"
                if files.exists(self.spark, staging_dir):
                    files.move(self.spark, staging_dir, commits[-1].path)
        return commits

    def superseded_folders(self) -> list[str]:
        """List the commit directories needed only by earlier versions or unfinished jobs."""
        commits = self.commits()
        snapshot, _ = self._in_force(commits)
        return [
            commit.path
            for commit in commits
            if snapshot and commit.version < snapshot.version
        ]

    def has(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return any(commit.tag == tag for commit in self.commits())

    def next_tag(self, prefix: str) -> str:
        """Return the first unused tag in the sequence ``prefix1``, ``prefix2``, ...

        When called on the table that a workflow writes last, this identifies the interrupted run
        if there is one, and a new run otherwise.
        """
        used_tags = {commit.tag for commit in self.commits()}
        return next(
            tag for number in count(1) if (tag := f"{prefix}{number}") not in used_tags
        )

    def version_before(self, tag: str) -> int:
        """Return the version before the tagged commit, or the current one if the tag is unused."""
        commits = self.commits()
        return next(
            (commit.version - 1 for commit in commits if commit.tag == tag),
            len(commits),
        )

    def written(self, tag: str) -> DataFrame:
        """Read the rows committed with this tag."""
        return self.rows_of([commit for commit in self.commits() if commit.tag == tag])

    def rows_of(self, commits: Sequence[Commit | None]) -> DataFrame:
        """Read the rows of the given commits, ignoring skipped writes (``None``)."""
        committed = list(filter(None, commits))
        return (
            self._scan(committed, {}).to(self.schema) if committed else self._no_rows()
        )

    def read(self, version: int | None = None, **filters) -> DataFrame:
        """Read the current snapshot, or the table as of its first ``version`` commits.

        Keyword arguments filter on the partition columns in ``folders``, pruning other partitions.
        """
        snapshot, appends = self._in_force(self._read_commits()[:version])
        df = (self._scan([snapshot], filters) if snapshot else self._base(filters)).to(
            self.schema
        )
        return df.union(self._scan(appends, filters).to(self.schema)) if appends else df

    def append(self, rows: DataFrame, tag: str = "") -> DataFrame:
        """Append ``rows`` and return them as stored."""
        return self.rows_of([self.write(rows, tag)])

    def replace(self, rows: DataFrame, tag: str = "") -> DataFrame:
        """Replace the table's contents with ``rows`` and return them as stored."""
        return self.rows_of([self.write(rows, tag, replace=True)])

    def write(
        self, rows: DataFrame, tag: str = "", *, replace: bool = False
    ) -> Commit | None:
        """Append or replace without listing the new files to read them back.

        If concurrent writes commit first, take the next version unless they conflict with this one.
        """
        if not re.fullmatch(r"[\w.]*", tag):
            raise ValueError(
                f"a tag may hold only letters, digits, '_' and '.': {tag!r}"
            )
        commits = self.commits()
        if existing := _find_commit_by_tag(commits, tag):
            return existing
        known = set(
            self.known_versions if 0 in self.known_versions else range(len(commits) + 1)
        )

        staging_dir = f"{self.path}/_drafts/{uuid.uuid4().hex[:_TOKEN_LENGTH]}"
        self.with_folders(rows).write.save(
            staging_dir,
            format=self.file_format.name,
            partitionBy=list(self.folders) or None,
            **self.file_format.write_options,
        )
        if self.skips_empty_writes and self._drafted(staging_dir).isEmpty():
            files.delete_new_path(self.spark, staging_dir)
            return None
        while True:
            with _COMMIT_LOCK:
                if not (
                    concurrent := [c for c in self.commits() if c.version not in known]
                ):
                    return self._commit(staging_dir, max(known) + 1, replace, tag)
            if (
                (existing := _find_commit_by_tag(concurrent, tag))
                or replace
                or self._would_undo(concurrent, staging_dir)
            ):
                files.delete_new_path(self.spark, staging_dir)
                if existing:
                    return existing
                raise WriteConflict(self.path)
            known.update(commit.version for commit in concurrent)

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by partition columns to avoid small files while splitting large partitions."""
        return self.with_folders(rows).hint("rebalance", *self.folders)

    def with_folders(self, rows: DataFrame) -> DataFrame:
        """Conform ``rows`` to the table's schema, followed by its partition columns.

        Existing partition columns are not recomputed, which preserves any sort order on them.
        """
        derived = {
            name: expr
            for name, expr in self.folders.items()
            if name not in rows.columns
        }
        rows = rows.withColumns(derived) if derived else rows
        extra_fields = [
            rows.schema[name] for name in self.folders if name not in self.schema.names
        ]
        return rows.to(StructType([*self.schema, *extra_fields]))

    def _in_force(self, commits: list[Commit]) -> tuple[Commit | None, list[Commit]]:
        """Return the latest full-snapshot commit, if any, and the commits after it."""
        for index in reversed(range(len(commits))):
            if commits[index].replaces or (index == 0 and not self.base):
                return commits[index], commits[index + 1 :]
        return None, commits

    def _read_commits(self) -> list[Commit]:
        """List commits, recording their versions on the first read for conflict detection."""
        commits = self.commits()
        if 0 not in self.known_versions:
            self.known_versions.update(range(len(commits) + 1))
        return commits

    def _would_undo(self, concurrent: Sequence[Commit], staging_dir: str) -> bool:
        """Return whether a staged write conflicts with concurrent commits. Appends never do."""
        return False

    def _commit(
        self, staging_dir: str, version: int, replaces: bool, tag: str
    ) -> Commit:
        name = f"{version:08d}-{'replace' if replaces else 'append'}-{tag}-{staging_dir[-_TOKEN_LENGTH:]}"
        # If two processes race for this version, at least the slower one sees the other's marker.
        marker_path = f"{self.path}/_commits/{name}"
        files.touch(self.spark, marker_path)
        if sum(other.version == version for other in self._marked()) > 1:
            files.delete_new_path(self.spark, marker_path)
            raise WriteConflict(self.path)
        commit = self._named(name)
        files.move(self.spark, staging_dir, commit.path)
        self.known_versions.add(version)
        return commit

    def _marked(self) -> list[Commit]:
        return [
            self._named(name)
            for name in files.list_directory(self.spark, f"{self.path}/_commits")
        ]

    def _drafted(self, staging_dir: str) -> DataFrame:
        return self.spark.read.load(staging_dir, self.file_format.name, self.schema)

    def _named(self, name: str) -> Commit:
        version, mode, tag, _ = name.split("-")
        return Commit(
            f"{self.path}/commit={name}", int(version), mode == "replace", tag
        )

    def _scan(self, commits: Sequence[Commit], filters: Mapping) -> DataFrame:
        df = self.spark.read.load(
            [commit.path for commit in commits],
            format=self.file_format.name,
            schema=extend_schema(self.schema, commit=TEXT),
            basePath=self.path,
            **self.file_format.read_options,
        )
        for name, value in filters.items():
            # Empty commits have no partition directories, and therefore no partition columns.
            df = df.filter(col(name).eqNullSafe(value)) if name in df.columns else df
        return df

    def _no_rows(self) -> DataFrame:
        return self.spark.range(1).limit(0).select().to(self.schema)

    def _base(self, filters: Mapping) -> DataFrame:
        if not self.base:
            return self._no_rows()
        df = self.spark.read.schema(self.schema).parquet(self.base)
        for name, value in filters.items():
            df = df.filter(self.folders[name].eqNullSafe(value))
        return df

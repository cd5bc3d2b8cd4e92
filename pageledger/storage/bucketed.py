"""Hash-bucketed tables, where reading or writing a few keys touches only a few directories."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, from_json, lit, pmod, xxhash64

from pageledger import files
from pageledger.operators.keyed import (
    null_safe_semi_join,
    null_safe_anti_join,
    union_by_name,
)
from pageledger.schemas import BOOLEAN, extend_schema
from pageledger.storage.table import Commit, Table

BUCKET = "bucket"

# Maximum number of lookup keys pushed down to the Parquet reader for row group skipping.
_MAX_PUSHED_KEYS = 1000


@dataclass(frozen=True, eq=False)
class BucketPartitioner:
    """Assigns the rows of the table at ``path`` to hash buckets.

    The bucket count is fixed on first use: ``wanted`` if set, otherwise the session's shuffle
    partition count, which is sized for the data. A bucket can span many files, so a hot key does
    not produce an oversized file.
    """

    spark: SparkSession
    path: str
    by: Sequence[str]
    wanted: int | None = None

    @cached_property
    def count(self) -> int:
        """The number of buckets."""
        if marker_files := files.list_directory(self.spark, f"{self.path}/_buckets"):
            return int(marker_files[0])
        num_buckets = self.wanted or int(
            self.spark.conf.get("spark.sql.shuffle.partitions")
        )
        files.touch_file(self.spark, f"{self.path}/_buckets/{num_buckets}")
        return num_buckets

    def bucket(self) -> Column:
        """Return an expression that computes a row's bucket ID."""
        return pmod(xxhash64(*self.by), lit(self.count)).cast("int")

    def buckets_of(self, df: DataFrame) -> set[int]:
        """Return the distinct bucket IDs of the rows in ``df``."""
        return {bucket for (bucket,) in df.select(self.bucket()).distinct().collect()}

    def locate(self, keys_df: DataFrame) -> tuple[set[int], Column]:
        """Return the keys' bucket IDs and a pushdown predicate that matches at least those keys."""
        keys = (
            keys_df.select(self.bucket(), *self.by)
            .distinct()
            .take(_MAX_PUSHED_KEYS + 1)
        )
        predicate = lit(True)
        if len(keys) > _MAX_PUSHED_KEYS:
            return self.buckets_of(keys_df), predicate
        for name in self.by:
            if None not in (values := {key[name] for key in keys}):
                predicate &= col(name).isin(values)
        return {key[0] for key in keys}, predicate

    def arranged(self, df: DataFrame, cluster_by: Sequence[str] = ()) -> DataFrame:
        """Repartition ``df`` to minimize output files, and sort by bucket, ``cluster_by`` and key.

        ``df`` must already have the ``BUCKET`` column.

        The rebalance hint requires adaptive query execution, which is disabled in stateful
        streaming micro-batches, so every task there would write a file to every bucket. The range
        partitioning fallback keeps each bucket together while still splitting large ones.
        """
        sort_columns = [BUCKET, *cluster_by, *self.by]
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
            return df.hint("rebalance", BUCKET).sortWithinPartitions(*sort_columns)
        partitioned_df = df.repartitionByRange(*sort_columns, xxhash64(*df.columns))
        return partitioned_df.sortWithinPartitions(*sort_columns)


@lru_cache(maxsize=1024)
def bucket_parts(spark: SparkSession, commit: Commit) -> dict[int, Commit]:
    """Map each bucket ID in ``commit`` to a copy of the commit pointing at that bucket's path."""
    dir_names = (
        name
        for name in files.list_directory(spark, commit.path)
        if name.startswith(f"{BUCKET}=")
    )
    return {
        int(name.split("=")[1]): replace(commit, path=f"{commit.path}/{name}")
        for name in dir_names
    }


@dataclass(frozen=True, eq=False, kw_only=True)
class BucketedTable(Table):
    """A table in which each commit overwrites only the buckets it contains.

    Within a bucket, rows are sorted by the ``clustered_by`` columns and then by key, so filters on
    either can skip row groups.
    """

    by: Sequence[str]
    buckets: int | None = None
    clustered_by: Sequence[str] = ()

    def __post_init__(self) -> None:
        super().__post_init__()
        object.__setattr__(self, "folders", {BUCKET: col(BUCKET)})

    @cached_property
    def hashing(self) -> BucketPartitioner:
        """The partitioner that assigns rows to buckets."""
        return BucketPartitioner(self.spark, self.path, self.by, self.buckets)

    def read(
        self, version: int | None = None, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table, optionally as of ``version`` and restricted to ``buckets``."""
        parts = self._parts(self._read_commits()[:version])
        paths = [
            part.path
            for bucket, part in parts.items()
            if buckets is None or bucket in buckets
        ]
        if not paths:
            return self._no_rows()
        stored_df = self.spark.read.schema(
            extend_schema(self.schema, _blank=BOOLEAN)
        ).parquet(*paths)
        return stored_df.filter("_blank IS NULL").to(self.schema)

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching ``keys_df``, scanning only the buckets for those keys."""
        buckets, predicate = self.hashing.locate(keys_df)
        return null_safe_semi_join(
            self.read(buckets=buckets).filter(predicate), keys_df, self.by
        )

    def rewrite(
        self, df: DataFrame, buckets: Collection[int] | None = None, tag: str = ""
    ) -> None:
        """Overwrite the whole table, or only the given ``buckets``, with ``df``."""
        if buckets is not None and not buckets:
            return
        df = df.to(self.schema).withColumn(BUCKET, self.hashing.bucket())
        existing = set(self._parts(self.commits()))
        if overwritten := sorted(
            existing if buckets is None else existing & set(buckets)
        ):
            # A placeholder row forces a directory to be written even if the bucket is now empty.
            bucket_ids = explode(from_json(lit(str(overwritten)), "array<int>")).alias(
                BUCKET
            )
            df = union_by_name(
                df, self.spark.range(1).select(bucket_ids, lit(True).alias("_blank"))
            )
        self.write(self.hashing.arranged(df, self.clustered_by), tag)

    def replace_keys(self, keys_df: DataFrame, df: DataFrame, tag: str = "") -> None:
        """Replace all rows matching ``keys_df`` with ``df``, whose keys must be in ``keys_df``."""
        buckets = self.hashing.buckets_of(keys_df)
        unchanged_df = null_safe_anti_join(self.read(buckets=buckets), keys_df, self.by)
        self.rewrite(unchanged_df.union(df.to(self.schema)), buckets, tag)

    def with_folders(self, df: DataFrame) -> DataFrame:
        """Return ``df`` unchanged, since ``rewrite`` has already partitioned it."""
        return df

    def superseded_folders(self) -> list[str]:
        """Return the bucket directories superseded by later commits."""
        commits = self.commits()
        active_parts = set(self._parts(commits).values())
        parts = (
            part
            for commit in commits
            for part in bucket_parts(self.spark, commit).values()
        )
        return [part.path for part in parts if part not in active_parts]

    def _parts(self, commits: Sequence[Commit]) -> dict[int, Commit]:
        parts = {}
        for commit in reversed(commits):
            parts = bucket_parts(self.spark, commit) | parts
            if len(parts) == self.hashing.count:
                break
        return parts

    def _would_undo(
        self, concurrent_commits: Sequence[Commit], staging_path: str
    ) -> bool:
        return True

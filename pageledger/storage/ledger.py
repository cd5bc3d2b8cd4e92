"""Catalog of the service's tables: a read-only export overlaid with the jobs' own writes."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from pageledger import files, schemas, scratch
from pageledger.functions.times import to_utc_date
from pageledger.session import apply_preferred_settings
from pageledger.sources.helpdesk import HELPDESK
from pageledger.sources.registry import SOURCES
from pageledger.sources.spec import SourceSpec
from pageledger.storage.bucketed import BucketedTable
from pageledger.storage.keyed_table import KeyedTable
from pageledger.storage.table import PARQUET, PARQUET_BODIES, FileFormat, Table

SCHEMAS = {
    **{
        side.table: side.schema
        for spec in SOURCES.values()
        for side in (spec.parent, spec.child)
    },
    "source_registry": schemas.SOURCE_REGISTRY,
    "submissions": schemas.SUBMISSIONS,
    "job_events": schemas.JOB_EVENTS,
    "customer": schemas.CUSTOMER,
    "fetch_requests": schemas.FETCH_REQUESTS,
    "page_jobs": schemas.PAGE_JOBS,
    "queue_entries": schemas.QUEUE_ENTRIES,
    "worker_heartbeats": schemas.WORKER_HEARTBEATS,
    "raw_pages": schemas.RAW_PAGES,
    "raw_manifest": schemas.RAW_MANIFEST,
    "landing_rows": HELPDESK.landing_schema,
}

# Cluster by status so that queries for open work skip most of the completed history.
_LAYOUTS = {
    "source_registry": {"key": ["source"]},
    "fetch_requests": {"key": ["request_id"], "clustered_by": ["status"]},
    "page_jobs": {"key": ["job_id"], "clustered_by": ["status"]},
    "queue_entries": {"key": ["entry_id"], "clustered_by": ["status"]},
    "raw_manifest": {"key": ["raw_uri"]},
}

# Tables produced by the service itself. A new deployment has no export for them.
_STATE_TABLES = {
    "fetch_requests",
    "page_jobs",
    "queue_entries",
    "worker_heartbeats",
    "job_events",
    "raw_pages",
    "raw_manifest",
    "landing_rows",
}

_HORIZON_FORMAT = "%Y%m%dT%H%M%S.%fZ"


def landing_partition_columns() -> dict[str, Column]:
    """Return the expressions that partition landing tables by ingestion date."""
    return {"ingested_day": to_utc_date("_ingested_at")}


class Ledger:
    """Catalog of all tables in a deployment.

    Args:
        data_dir: Read-only directory containing the exported tables as ``NAME.parquet``.
        store_dir: Directory for all job output. Jobs that share it see each other's changes
            and resume after an interruption. Defaults to a new directory on shared storage.
        start_empty: If the store is new, ignore the exported requests, jobs, raw pages and
            landing rows. The setting is persisted, so all jobs on the store see the same tables.
        use_index: Serve pages from the source's stored index, if there is one. Results then
            reflect the source as of the last index refresh.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        store_dir: str | None = None,
        *,
        start_empty: bool = False,
        use_index: bool = False,
    ) -> None:
        if not files.exists(spark, data_dir):
            raise FileNotFoundError(f"no such folder of tables: {data_dir}")
        apply_preferred_settings(spark)
        self.spark, self.use_index = spark, use_index
        self.data_dir = data_dir.rstrip("/")
        self.store_dir = (store_dir or scratch.new_scratch_path(spark, "store")).rstrip(
            "/"
        )

        marker_path = f"{self.store_dir}/_started_empty"
        if start_empty and not files.list_directory(spark, self.store_dir):
            files.touch(spark, marker_path)
        self._started_empty = files.exists(spark, marker_path)
        self._tables: dict[str, Table] = {}

    def export_path(self, name: str) -> str:
        """Return the path of a table's Parquet export."""
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> Table:
        """Return a service table by name. It rejects writes that are based on a stale read."""
        if name not in self._tables:
            self._tables[name] = self._open(name)
        return self._tables[name]

    def beside(self) -> "Ledger":
        """Return a ledger on the same tables with its own read tracking, for concurrent work."""
        return Ledger(
            self.spark, self.data_dir, self.store_dir, use_index=self.use_index
        )

    def forget_reads(self) -> None:
        """Reset read tracking for a new unit of work, which must re-read anything it modifies."""
        for table in list(self._tables.values()):
            table.known_versions.clear()

    def uses_export(self, name: str) -> bool:
        """Return whether reads of a table include its exported rows."""
        return not (self._started_empty and name in _STATE_TABLES)

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a service table."""
        df = self.table(name).read()
        return self.retained(df) if name == "raw_pages" else df

    def retained(self, raw_writes: DataFrame) -> DataFrame:
        """Filter out raw writes older than the retention cutoff."""
        cutoffs = files.list_directory(
            self.spark, f"{self.store_dir}/raw_pages/_retired_before"
        )
        if not cutoffs:
            return raw_writes
        cutoff = datetime.strptime(cutoffs[-1], _HORIZON_FORMAT).replace(tzinfo=UTC)
        return raw_writes.filter(col("written_at") >= cutoff)

    def retire_raw_pages(self, cutoff: datetime) -> None:
        """Soft-delete raw writes older than ``cutoff`` without modifying any data files."""
        name = cutoff.astimezone(UTC).strftime(_HORIZON_FORMAT)
        files.touch_file(
            self.spark, f"{self.store_dir}/raw_pages/_retired_before/{name}"
        )

    def read_verified(self, name: str) -> DataFrame:
        """Read a table, raising if its export's columns or types differ from the declared ones."""
        table = self.table(name)
        if table.base:
            expected = {field.simpleString() for field in table.schema}
            actual = {
                field.simpleString()
                for field in self.spark.read.parquet(table.base).schema
            }
            if expected != actual:
                raise ValueError(
                    f"{name} does not have its declared schema: "
                    f"missing {sorted(expected - actual)}, unexpected {sorted(actual - expected)}"
                )
        return table.read()

    def registry(self) -> DataFrame:
        """Read the source registry, broadcast if small to avoid a shuffle on its few join keys."""
        return scratch.broadcast_if_small(self.read("source_registry"))

    def source_tables(self, spec: SourceSpec) -> tuple[DataFrame, DataFrame]:
        """Read the parent and child tables that back a source."""
        return self.read(spec.parent.table), self.read(spec.child.table)

    def landing(self, spec: SourceSpec) -> Table:
        """Return a source's append-only landing table."""
        return (
            self.table("landing_rows")
            if spec is HELPDESK
            else self._landing(spec, None)
        )

    def landed(self) -> list[tuple[SourceSpec, DataFrame]]:
        """Return the landing rows of the helpdesk source and of each other source with commits."""
        other_specs = (spec for spec in SOURCES.values() if spec is not HELPDESK)
        active_specs = [
            HELPDESK,
            *(spec for spec in other_specs if self.landing(spec).commits()),
        ]
        return [(spec, self.landing(spec).read()) for spec in active_specs]

    def output(self, name: str, schema: StructType, **layout) -> Table:
        """Open a ``Table`` in the store with ``layout``, or a ``KeyedTable`` if it has a key."""
        table_cls = KeyedTable if "key" in layout else Table
        return table_cls(self.spark, f"{self.store_dir}/{name}", schema, **layout)

    def bucketed(
        self,
        name: str,
        schema: StructType,
        by: Sequence[str],
        buckets: int | None = None,
    ) -> BucketedTable:
        """Open a table in the store that is bucketed on ``by`` and read or rewritten per bucket."""
        return BucketedTable(
            self.spark, f"{self.store_dir}/{name}", schema, by=by, buckets=buckets
        )

    def publish(
        self,
        name: str,
        df: DataFrame,
        *,
        split_by: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
    ) -> DataFrame:
        """Write a report, replacing its previous version, and return the stored rows."""
        partitions = {column: col(column) for column in split_by}
        report = self.output(
            name, df.schema, folders=partitions, file_format=file_format
        )
        return report.replace(df)

    def published_path(self, name: str) -> str:
        """Return the directory containing the latest version of a report."""
        commits = self.output(name, StructType()).commits()
        if not commits:
            raise FileNotFoundError(
                f"{name} has not been published in {self.store_dir}"
            )
        return commits[-1].path

    def _open(self, name: str) -> Table:
        base = self.export_path(name)
        if name in _STATE_TABLES and not (
            self.uses_export(name) and files.exists(self.spark, base)
        ):
            base = None
        if name == "landing_rows":
            return self._landing(HELPDESK, base)
        if name == "raw_pages":
            partitions = {
                "source_name": col("source"),
                "written_day": to_utc_date("written_at"),
            }
            layout = {"folders": partitions, "file_format": PARQUET_BODIES}
        else:
            layout = _LAYOUTS.get(name, {})
        return self.output(name, SCHEMAS[name], base=base, **layout)

    def _landing(self, spec: SourceSpec, base: str | None) -> Table:
        return self.output(
            spec.landing_table,
            spec.landing_schema,
            folders=landing_partition_columns(),
            base=base,
        )

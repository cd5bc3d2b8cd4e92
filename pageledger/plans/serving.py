"""Serving layer for ingested data: current rows, version history and lineage."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trunc

from pageledger.functions.times import to_utc_date
from pageledger.operators import current
from pageledger.operators.landing import with_lineage
from pageledger.schemas import INT, extend_schema
from pageledger.sources.helpdesk import HELPDESK
from pageledger.storage.clustered import DayPartitionedTable
from pageledger.storage.ledger import Ledger, landing_partition_columns
from pageledger.storage.widening import read_with_evolved_schema

MONTH_STARTS = tuple(datetime(2025, month, 1, tzinfo=UTC) for month in (2, 3, 4))


def current_incident_rows(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Serve the newest row of each incident and thread as ``helpdesk_core_incidents_current``.

    The view also has the columns that were adopted since. The result has the declared ones.
    """
    landing = Ledger(spark, data_dir, store_dir).landing(HELPDESK)
    return current.register_current_view(
        HELPDESK, read_with_evolved_schema(landing)
    ).to(landing.schema)


def current_rows_as_of(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of_times: Sequence[datetime] = MONTH_STARTS,
) -> DataFrame:
    """Return a snapshot of the current view at each of ``as_of_times``, for auditing."""
    landing = Ledger(spark, data_dir, store_dir).read("landing_rows")
    output_cols = [
        "updatedon",
        "status_status",
        "assignedto",
        "_raw_uri",
        "_ingested_at",
    ]
    return current.rows_as_of(HELPDESK, landing, as_of_times, output_cols)


def merge_current_table(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Upsert landing rows into the materialized current table, one ingestion month at a time.

    Each merge reads only that month's rows and the affected buckets, and rewrites only those
    buckets. Pass ``since`` to skip rows ingested before then. The merge is idempotent, so
    overlapping with a previous run is safe.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    landing = ledger.read("landing_rows")
    if since is not None:
        landing = landing.filter(col("_ingested_at") >= since)

    schema = extend_schema(HELPDESK.landing_schema, replacements=INT)
    table = ledger.bucketed(
        f"{HELPDESK.current_view}_merged", schema, HELPDESK.entity_key
    )
    months = (
        landing.select(trunc(to_utc_date("_ingested_at"), "month")).distinct().collect()
    )
    for month in sorted(
        (row[0] for row in months), key=lambda month: month or date.min
    ):
        batch = landing.filter(_in_month(month))
        buckets = table.hashing.buckets_of(batch)
        table.rewrite(
            current.merge_batch(HELPDESK, table.read(buckets=buckets), batch), buckets
        )
    return table.read()


def _in_month(month_start: date | None) -> Column:
    """Build a month filter that supports Parquet pushdown. ``None`` matches null timestamps."""
    ingested_at = col("_ingested_at")
    if month_start is None:
        return ingested_at.isNull()
    start = datetime(month_start.year, month_start.month, 1, tzinfo=UTC)
    return (ingested_at >= start) & (
        ingested_at < (start + timedelta(days=31)).replace(day=1)
    )


def get_clustered_landing_table(ledger: Ledger) -> DayPartitionedTable:
    """Return the copy of the landing table that ``cluster_landing_table`` writes."""
    name = f"{HELPDESK.landing_table}_clustered"
    table = ledger.output(
        name, HELPDESK.landing_schema, folders=landing_partition_columns()
    )
    return DayPartitionedTable(table, cluster_by=["id", "trackingid"])


def cluster_landing_table(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Partition landing rows by ingestion day and cluster them by incident and tracking id.

    Returns summary statistics per day. If ``day`` is given, only that partition is rewritten.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    landing = ledger.table("landing_rows")
    clustered = get_clustered_landing_table(ledger)
    df = landing.read() if day is None else landing.read(ingested_day=day)
    clustered.rewrite(df, spread_by=["threads_id", "_ingested_at"])

    incident_counts = (
        clustered.read()
        .groupBy("ingested_day", "id")
        .agg(count("*").alias("rows"), count("trackingid").alias("tracked"))
    )
    return incident_counts.groupBy("ingested_day").agg(
        F.sum("rows").alias("landed_rows"),
        count("*").alias("incidents"),
        F.sum("tracked").alias("tracked_rows"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )


def current_row_lineage(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Trace each current row to its job and raw object, and report that object's integrity."""
    ledger = Ledger(spark, data_dir, store_dir)
    lineage = with_lineage(
        current.current_rows(HELPDESK, ledger.read("landing_rows")),
        ledger.read("raw_manifest"),
        ledger.read("page_jobs"),
        ledger.read("raw_pages"),
    )
    return lineage.select(
        "id", "threads_id", "raw_uri", "job_id", "sha256", "owner", "evidence"
    )


def incident_version_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build each incident's status and assignee change history from repeated fetches."""
    landing = Ledger(spark, data_dir, store_dir).read("landing_rows")
    return current.version_history(HELPDESK, landing, ["status_status", "assignedto"])

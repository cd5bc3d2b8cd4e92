"""Progress and health reports for callers and operators."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    map_from_entries,
    struct,
)

from pageledger.functions.states import has_status, is_stuck, is_unloaded, queued_job_id
from pageledger.functions.times import seconds_between
from pageledger.operators.keyed import latest_per_key, sum_by_key
from pageledger.operators.ordering import with_row_number
from pageledger.operators.queue import with_worker_state
from pageledger.operators.transitions import count_by_status
from pageledger.policy import DEFAULT_NOW, LOAD_GRACE
from pageledger.storage.ledger import Ledger
from pageledger.storage.table import JSON_LINES
from pageledger.workflows.control import read_known_workers

WATCHED_PAGES = 5


def request_status_counts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    request_id: str | None = None,
) -> DataFrame:
    """Count pages by request and status, optionally filtered to ``request_id``."""
    jobs = Ledger(spark, data_dir, store_dir).read("page_jobs")
    if request_id is not None:
        jobs = jobs.filter(col("request_id") == request_id)
    return jobs.groupBy("request_id", "status").agg(count("*").alias("pages"))


def source_status_counts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count pages by source and status, and publish ``{"counts": {source: {status: n}}}``."""
    ledger = Ledger(spark, data_dir, store_dir)
    nested_counts = (
        ledger.read("page_jobs")
        .groupBy("source", "status")
        .count()
        .groupBy("source")
        .agg(_collect_map("status", "count").alias("statuses"))
        .agg(_collect_map("source", "statuses").alias("counts"))
    )
    report = ledger.publish("status_counts", nested_counts, file_format=JSON_LINES)
    return report.select(explode("counts").alias("source", "statuses")).select(
        "source", explode("statuses").alias("status", "pages")
    )


def _collect_map(key_col: str, value_col: str) -> Column:
    return map_from_entries(collect_list(struct(key_col, value_col)))


def reconcile_unloaded_pages(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    grace_minutes: float = LOAD_GRACE / timedelta(minutes=1),
) -> DataFrame:
    """List pages that were written to the raw zone but never loaded, oldest first.

    This is the only silent failure mode. The grace period excludes pages that are still in flight.
    The count of listed pages is published as ``unloaded_total``.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    unloaded_jobs = ledger.read("page_jobs").filter(
        is_unloaded(now, timedelta(minutes=grace_minutes))
    )
    job_details = unloaded_jobs.select(
        "job_id",
        "source",
        "request_id",
        "page_no",
        "raw_uri",
        "raw_written_at",
        "attempts",
    )
    report = with_row_number(job_details, "position", ["raw_written_at", "job_id"])
    _publish_total(ledger, "unloaded", report)
    return report


def dead_letter_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List dead-lettered pages, oldest first. Retrying them requires manual intervention.

    The report is published as JSON under ``dead_letters``, and its row count as ``dead_total``.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    dead_jobs = (
        ledger.read("page_jobs")
        .filter(has_status("dead"))
        .select(
            "job_id",
            "source",
            "request_id",
            "page_no",
            "attempts",
            "last_error",
            "updated_at",
        )
    )
    report = with_row_number(dead_jobs, "position", ["updated_at", "job_id"])
    _publish_total(ledger, "dead", report)
    return ledger.publish("dead_letters", report, file_format=JSON_LINES)


def _publish_total(ledger: Ledger, name: str, df: DataFrame) -> None:
    ledger.publish(
        f"{name}_total", df.agg(count("*").alias(name)), file_format=JSON_LINES
    )


def health_detail(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Summarize service health in one row. Every metric except ``live_workers`` should be 0.

    The underlying details are published as ``health_job_counts`` and ``health_workers``.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    status_counts = (
        ledger.read("page_jobs")
        .groupBy("source", "status")
        .agg(
            count("*").alias("pages"),
            count_if(is_stuck(now)).alias("stuck"),
            count_if(is_unloaded(now)).alias("unloaded"),
            count_if(has_status("dead")).alias("dead"),
        )
    )
    job_counts = ledger.publish("health_job_counts", status_counts)
    workers = ledger.publish(
        "health_workers", with_worker_state(read_known_workers(ledger), now)
    )
    orphaned_entries = ledger.read("queue_entries").filter(
        has_status("doing") & col("worker_id").isNull()
    )
    totals = sum_by_key(
        [],
        job_counts.select("stuck", "unloaded", "dead"),
        orphaned_entries.select(lit(1).alias("orphans")),
        workers.select((col("state") == "live").alias("live_workers")),
    )
    return totals.select("stuck", "orphans", "live_workers", "unloaded", "dead")


def source_status_board(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Return each source's stored pause flag, page counts by status and live worker count."""
    ledger = Ledger(spark, data_dir, store_dir)
    jobs = ledger.read("page_jobs")
    pause_flags = ledger.read("source_registry").select("source", "paused").dropna()

    live_workers = with_worker_state(read_known_workers(ledger), now).filter(
        col("state") == "live"
    )
    source_workers = (
        ledger.read("queue_entries")
        .join(live_workers, "worker_id", "left_semi")
        .select("worker_id", queued_job_id().alias("job_id"))
        .join(jobs, "job_id")
        .select("source", "worker_id")
        .distinct()
        .select("source", lit(1).alias("live_workers"))
    )
    page_counts = count_by_status(
        jobs, "source", ["pending", "in_progress", "done", "dead"]
    )
    return sum_by_key(["source"], pause_flags, page_counts, source_workers).withColumn(
        "paused", col("paused") > 0
    )


def lease_watchlist(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Return each request's first five running pages with their owner and remaining lease time."""
    running_jobs = (
        Ledger(spark, data_dir, store_dir)
        .read("page_jobs")
        .filter(has_status("in_progress"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("request_id").orderBy("page_no")
    )
    watched_jobs = running_jobs.withColumn("place", row_number).filter(
        col("place") <= WATCHED_PAGES
    )
    # Counting in the window would keep Spark from applying the limit before the shuffle.
    totals = running_jobs.groupBy("request_id").agg(count("*").alias("running_pages"))
    return watched_jobs.join(totals, "request_id").select(
        "request_id",
        "page_no",
        "owner",
        "lease_expires_at",
        seconds_between(lit(now), "lease_expires_at").alias("remaining_seconds"),
        is_stuck(now).alias("stuck"),
        "running_pages",
    )


def worker_liveness(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """List workers not pruned by a sweep, with heartbeat age and in-progress queue entry count."""
    ledger = Ledger(spark, data_dir, store_dir)
    entry_counts = (
        ledger.read("queue_entries")
        .filter(has_status("doing"))
        .groupBy("worker_id")
        .agg(count("*").alias("doing_entries"))
    )
    workers = with_worker_state(read_known_workers(ledger), now)
    return workers.join(entry_counts, "worker_id", "left").fillna(0, ["doing_entries"])


def latest_request_owners(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count pages per worker in each source's latest request, to check load balancing."""
    ledger = Ledger(spark, data_dir, store_dir)
    latest_requests = latest_per_key(
        ledger.read("fetch_requests"), ["source"], ["created_at", "request_id"]
    )
    job_counts = (
        ledger.read("page_jobs")
        .groupBy("request_id", "owner")
        .agg(count("*").alias("jobs"))
    )
    return job_counts.join(latest_requests, "request_id").select(
        "source", "request_id", "owner", "jobs"
    )

"""Jobs for claiming pages, recovering from failures and pausing sources."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit, when

from pageledger.functions.states import is_stalled_worker
from pageledger.operators import dead_letters, kill_switch, queue, transitions
from pageledger.operators.keyed import sum_by_key
from pageledger.policy import DEFAULT_NOW, MAX_ATTEMPTS, WORKERS_PER_SOURCE
from pageledger.scratch import repartition_if_small, stage
from pageledger.storage.ledger import Ledger
from pageledger.workflows import sweep
from pageledger.workflows.control import (
    SCREENED_PAGES,
    read_held_pages,
    read_known_workers,
    pruned_workers,
    store_jobs,
)
from pageledger.workflows.overlap import run_concurrently
from pageledger.workflows.submit import group_into_bulk_requests, submit_pages


def claim_pending_pages(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    workers: int = WORKERS_PER_SOURCE,
    apply: bool = False,
    skip_held: bool = False,
) -> DataFrame:
    """Assign pending pages to workers for the next minute, and report why the rest are skipped.

    With ``skip_held``, pages flagged by ``hold_poisoned_pages`` are not claimed. With ``apply``,
    the claims are persisted.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    claim_results = transitions.claim_within_rate(
        ledger.read("page_jobs"),
        ledger.registry(),
        read_held_pages(ledger, skip_held),
        now,
        workers,
    )
    is_claimed = col("action") == "claimed"
    if apply:
        store_jobs(ledger, claim_results)
    return claim_results.select(
        "job_id",
        "action",
        "status",
        "attempts",
        when(is_claimed, col("lease_expires_at")).alias("lease_expires_at"),
        when(is_claimed, col("owner")).alias("owner"),
    )


def retry_stalled_entries(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    apply: bool = False,
) -> DataFrame:
    """Report queue entries to requeue from stalled workers, and orphaned entries with no worker.

    With ``apply``, the requeued entries are persisted.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    queue_table = ledger.table("queue_entries")
    heartbeats = queue.get_latest_heartbeats(ledger.read("worker_heartbeats"))
    requeue_results = queue.requeue_stalled_entries(queue_table.read(), heartbeats, now)
    if apply:
        queue_table.upsert(requeue_results.filter(col("action") == "retried"))
    return requeue_results.select(
        "entry_id", "action", "status", "attempts", "last_heartbeat"
    )


def recovery_sweep(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Recover from worker failures, and return every job with the ``action`` taken on it.

    There are two recovery mechanisms. Heartbeat timeouts release the queue entries of stalled
    workers, and lease expiry requeues or dead-letters the jobs themselves. A job already requeued
    after a heartbeat timeout is not enqueued again. Only changed rows are written. Totals are
    published as ``sweep_summary``, and unpruned workers as ``remaining_workers``.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    workers = stage(read_known_workers(ledger))

    def handle_stalled_workers() -> tuple[DataFrame, DataFrame]:
        retried_entries = sweep.release_stalled_entries(ledger.beside(), workers, now)
        ledger.publish("remaining_workers", workers.filter(~is_stalled_worker(now)))
        return retried_entries, pruned_workers(ledger).append(
            workers.filter(is_stalled_worker(now))
        )

    (retried_entries, stalled_workers), expired_jobs = run_concurrently(
        ledger,
        handle_stalled_workers,
        lambda: sweep.reclaim_expired_leases(ledger, now, max_attempts),
    )
    action = col("action")
    summary = sum_by_key(
        [],
        retried_entries.select(lit(1).alias("entries_retried")),
        stalled_workers.select(lit(1).alias("workers_pruned")),
        expired_jobs.select(
            (action != "dead_lettered").alias("jobs_requeued"),
            (action == "dead_lettered").alias("jobs_dead_lettered"),
            (action == "already_queued").alias("jobs_not_reissued"),
        ),
    )
    ledger.publish("sweep_summary", summary)

    sweep_results = ledger.read("page_jobs").join(
        expired_jobs.select("job_id", action), "job_id", "left"
    )
    return sweep_results.select(
        "job_id",
        coalesce(action, lit("none")).alias("action"),
        "status",
        "attempts",
        "owner",
        "lease_expires_at",
        "updated_at",
    )


def pause_and_drain_sources(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply pause and resume commands to the registry, and report each source's backlog."""
    ledger = Ledger(spark, data_dir, store_dir)
    registry = ledger.table("source_registry")
    source_states = registry.replace(kill_switch.apply_commands(registry.read()))
    open_statuses = ["pending", "in_progress"]
    backlog = transitions.count_by_status(
        ledger.read("page_jobs"), "source", open_statuses
    )
    return (
        source_states.select("source", "paused", "updated_at")
        .join(backlog, "source", "left")
        .fillna(0, open_statuses)
        .withColumn("drained", col("pending") + col("in_progress") == 0)
    )


def switch_source(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    *,
    source: str,
    paused: bool,
) -> DataFrame:
    """Pause or resume a source. Pausing stops any fetch on the same store before its next call."""
    ledger = Ledger(spark, data_dir, store_dir)
    registry = ledger.table("source_registry")
    if registry.read().filter(col("source") == source).isEmpty():
        raise ValueError(f"{source!r} is not in the source registry")
    registry_with_command = kill_switch.add_command(
        registry.read(), source, paused, now
    )
    return registry.replace(kill_switch.apply_commands(registry_with_command)).select(
        "source", "paused", "updated_at"
    )


def repair_queue(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Reconcile the queue with the job table, and return the changed entries.

    ``action`` is enqueued for a pending job that had no live entry, closed for an entry whose job
    has finished, and dropped for a duplicate entry or one that references an unknown job.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    queue_table = ledger.table("queue_entries")
    repairs = ledger.publish(
        "queue_repairs",
        queue.plan_repairs(ledger.read("page_jobs"), queue_table.read(), now),
    )
    queue_table.upsert(repairs)
    return repairs.select("entry_id", "job_id", "action", "status")


def close_finished_requests(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Close the requests whose pages are all done, and return every request's progress."""
    ledger = Ledger(spark, data_dir, store_dir)
    request_table = ledger.table("fetch_requests")
    progress = transitions.close_requests(
        request_table.read(), ledger.read("page_jobs")
    )
    request_table.upsert(progress.filter("closed_now"))
    return progress.select(
        "request_id",
        "total_pages",
        "done_pages",
        "dead_pages",
        "open_pages",
        "status",
        "closed_at",
    )


def hold_poisoned_pages(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Hold and return open pages with a key that has always failed, to avoid wasted API calls.

    All open pages are published as ``screened_pages``, partitioned into held and runnable. Jobs
    run with ``skip_held`` skip a held page until a later screening releases it.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    screened = dead_letters.flag_suspect_pages(
        repartition_if_small(ledger.read("page_jobs"), "job_id")
    )
    hold_status = when(array_size("suspect_keys") > 0, "held").otherwise("runnable")
    published = ledger.publish(
        SCREENED_PAGES, screened.withColumn("lane", hold_status), split_by=["lane"]
    )
    return published.filter(col("lane") == "held").select(
        "job_id", "request_id", "suspect_keys", "clean_keys"
    )


def redrive_dead_pages(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    apply: bool = False,
) -> DataFrame:
    """Plan new pages for the uncollected keys of dead-lettered pages.

    With ``apply``, the pages are persisted and enqueued as new requests.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    pages = dead_letters.redrive_pages(
        repartition_if_small(ledger.read("page_jobs"), "job_id")
    )
    if apply:
        tag = f"redrive{int(now.timestamp())}"
        indexed_pages = pages.withColumnRenamed("page_no", "page_index")
        submit_pages(ledger, group_into_bulk_requests(indexed_pages, tag), tag, now)
    return pages

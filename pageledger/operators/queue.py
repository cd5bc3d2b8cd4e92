"""Work queue and workers. Entries only reference jobs; the job row is the source of truth."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    min_by,
    struct,
    to_json,
    when,
    zeroifnull,
)

from pageledger.functions.binding import prevent_inlining
from pageledger.functions.states import (
    has_status,
    is_finished,
    is_live_entry,
    is_live_worker,
    is_stalled_worker,
    queued_job_id,
)
from pageledger.functions.times import seconds_between
from pageledger.operators.keyed import join_skewed_with_aggregate, union_by_name, update
from pageledger.operators.ordering import with_row_number, with_unique_offsets

FETCH_TASK = "fetch_page"


def get_latest_heartbeats(heartbeats: DataFrame) -> DataFrame:
    """Return the ``last_heartbeat`` for each worker."""
    return heartbeats.groupBy("worker_id").agg(F.max("beat_at").alias("last_heartbeat"))


def with_worker_state(workers: DataFrame, now: datetime) -> DataFrame:
    """Add the ``age_seconds`` of each worker's ``last_heartbeat``, and ``state``: live or stale."""
    return workers.withColumns(
        {
            "age_seconds": seconds_between("last_heartbeat", lit(now)),
            "state": when(is_live_worker(now), "live").otherwise("stale"),
        }
    )


def next_id(queue: DataFrame) -> Column:
    """Return the highest entry ID in ``queue`` plus one, or 1 if the queue is empty."""
    return queue.select(zeroifnull(F.max("entry_id"))).scalar() + 1


def build_entries(jobs: DataFrame, first_id: Column, now: datetime) -> DataFrame:
    """Build one waiting entry per job, with its ``job_id`` and an ID of at least ``first_id``."""
    return _build_entry_rows(
        with_unique_offsets(jobs.select("job_id", "source"), "offset"), first_id, now
    )


def _build_entry_rows(
    numbered_jobs: DataFrame, first_id: Column, now: datetime
) -> DataFrame:
    return numbered_jobs.select(
        (first_id + col("offset")).alias("entry_id"),
        col("source").alias("queue_name"),
        lit(FETCH_TASK).alias("task_name"),
        to_json(struct("job_id")).alias("args"),
        lit("todo").alias("status"),
        lit(0).alias("attempts"),
        lit(now).alias("scheduled_at"),
        "job_id",
    )


def requeue_stalled_entries(
    queue: DataFrame, workers: DataFrame, now: datetime
) -> DataFrame:
    """Return the running entries, requeuing those held by stalled workers.

    Adds ``last_heartbeat`` and ``action``: retried, kept, or orphan if the entry has no matching
    heartbeat. This must therefore run before stalled ``workers`` are pruned. A retry reuses the
    entry and preserves its attempt count.
    """
    action = (
        when(col("last_heartbeat").isNull(), "orphan")
        .when(is_stalled_worker(now), "retried")
        .otherwise("kept")
    )
    running = join_skewed_with_aggregate(
        queue.filter(has_status("doing")), workers, ["worker_id"], "left"
    )
    should_retry = col("action") == "retried"
    return update(
        running.withColumn("action", action),
        should_retry,
        status="todo",
        worker_id=None,
    )


def live_entries(queue: DataFrame) -> DataFrame:
    """Return the waiting and running entries that reference a job, with its ``job_id``."""
    entries = queue.filter(is_live_entry()).withColumn(
        "job_id", prevent_inlining(queued_job_id())
    )
    return entries.filter(col("job_id").isNotNull())


def count_live_entries(queue: DataFrame) -> DataFrame:
    """Count ``live_entries`` per ``job_id``, omitting jobs that have none."""
    return live_entries(queue).groupBy("job_id").agg(count("*").alias("live_entries"))


def assign_batches(entries: DataFrame, batch_size: int) -> DataFrame:
    """Assign each job in the live ``entries`` a zero-based batch number, ``turn``, oldest first."""
    oldest_entry = F.min(struct("scheduled_at", "entry_id")).alias("since")
    ranked = with_row_number(
        entries.groupBy("job_id").agg(oldest_entry), "place", ["since"], start=0
    )
    return ranked.select("job_id", expr(f"place div {batch_size}").alias("turn"))


def answered(
    queue: DataFrame, jobs: DataFrame, worker_id: int | None = None
) -> DataFrame:
    """Return updated rows for the live entries affected by the outcome of ``jobs``.

    All entries of a done job are marked succeeded. Other entries held by the given worker are
    requeued if their job is pending. Otherwise they fail, and the job's lease governs any retry.
    """
    job_status = col("job_status")
    final_status = when(job_status == "done", "succeeded").otherwise("failed")
    affected = (
        live_entries(queue)
        .join(jobs.select("job_id", col("status").alias("job_status")), "job_id")
        .filter(
            (job_status == "done")
            | (has_status("doing") & (col("worker_id") == worker_id))
        )
    )
    should_requeue = job_status == "pending"
    updated = update(
        affected, ~should_requeue, status=final_status, attempts=col("attempts") + 1
    )
    return update(updated, should_requeue, status="todo", worker_id=None).drop(
        "job_status"
    )


def find_inconsistencies(jobs: DataFrame, queue: DataFrame) -> DataFrame:
    """Return mismatches between the queue and jobs tables, with the ``finding`` and the job row."""
    finding = (
        when(col("status").isNull(), "unknown_job")
        .when(is_finished() & (col("live_entries") > 0), "finished_but_queued")
        .when(col("live_entries") > 1, "double_queued")
        .when(has_status("pending") & (col("live_entries") == 0), "not_queued")
    )
    return (
        jobs.join(count_live_entries(queue), "job_id", "full")
        .fillna(0, ["live_entries"])
        .withColumn("finding", finding)
        .filter(col("finding").isNotNull())
    )


def plan_repairs(jobs: DataFrame, queue: DataFrame, now: datetime) -> DataFrame:
    """Return the entries to upsert to fix all inconsistencies, with ``job_id`` and ``action``.

    When a job has duplicate entries, a running one is kept, or else the oldest. New entries are
    numbered in ``job_id`` order, so a dry run reports the same IDs that a real run assigns.
    """
    entries = live_entries(queue)
    entries_to_keep = entries.groupBy("job_id").agg(
        min_by("entry_id", struct(has_status("todo"), "entry_id")).alias("keeper")
    )
    job_status = col("job_status")
    action = when(job_status.isin("done", "dead"), "closed").when(
        job_status.isNull() | (col("entry_id") != col("keeper")), "dropped"
    )
    job_statuses = jobs.select("job_id", col("status").alias("job_status"))
    updates = (
        join_skewed_with_aggregate(
            entries, entries_to_keep.join(job_statuses, "job_id", "left"), ["job_id"]
        )
        .withColumn("action", action)
        .filter(col("action").isNotNull())
        .withColumn(
            "status", when(job_status == "done", "succeeded").otherwise("failed")
        )
    )
    unqueued_jobs = jobs.filter(has_status("pending")).join(
        entries_to_keep, "job_id", "left_anti"
    )
    numbered_jobs = with_row_number(
        unqueued_jobs.select("job_id", "source"), "offset", ["job_id"], start=0
    )
    inserts = _build_entry_rows(numbered_jobs, next_id(queue), now).withColumn(
        "action", lit("enqueued")
    )
    return union_by_name(inserts, updates).select(*queue.columns, "job_id", "action")

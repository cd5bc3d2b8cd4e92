"""State transitions for page jobs. Each transition maps job rows to job rows.

::

    pending --claim--> in_progress --raw written--> --loaded--> done
       ^                    |
       +-- pause, requeue --+-- lease expired on the last attempt --> dead

A transition also appends its event to the ``events`` column, which is null for unchanged jobs.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    left,
    lit,
    pmod,
    when,
    xxhash64,
)

from pageledger import policy
from pageledger.functions.binding import prevent_inlining
from pageledger.functions.identity import page_uri
from pageledger.functions.states import calls_per_minute, has_status, is_finished
from pageledger.operators.keyed import union_by_name, update
from pageledger.operators.ordering import with_row_number
from pageledger.operators.planning import payload_verdict
from pageledger.sources.registry import by_source

BLOCK_REASONS = ("paused", "unknown_source", "held")
REJECTION_REASONS = ("keyless", "over_cap")


def with_fetch_eligibility(
    jobs: DataFrame, registry: DataFrame, held_jobs: DataFrame
) -> DataFrame:
    """Add ``gate``: ok if the page is eligible for fetching, otherwise the first reason it is not.

    The reasons, in order, are finished, ``BLOCK_REASONS`` and the source's ``REJECTION_REASONS``.
    """
    eligibility = coalesce(
        when(is_finished(), "finished"), "barrier", by_source(payload_verdict)
    )
    return _with_block_reason(jobs, registry, held_jobs).select(
        *jobs.columns, prevent_inlining(eligibility).alias("gate")
    )


def _with_block_reason(
    jobs: DataFrame, registry: DataFrame, held_jobs: DataFrame
) -> DataFrame:
    """Add the source's ``min_interval_s`` and the reason the job is blocked (``barrier``), if any."""
    limits = registry.select(
        "source", "paused", "min_interval_s", lit(True).alias("registered")
    )
    block_reason = (
        when(col("paused"), "paused")
        .when(col("registered").isNull(), "unknown_source")
        .when(col("held"), "held")
    )
    return (
        jobs.join(limits, "source", "left")
        .join(held_jobs.select("job_id", lit(True).alias("held")), "job_id", "left")
        .select(*jobs.columns, "min_interval_s", block_reason.alias("barrier"))
    )


def has_eligibility(*values: str) -> Column:
    """Return whether a job's eligibility (``gate``) is one of ``values``."""
    return col("gate").isin(*values)


def worker_name(index: Column, num_workers: int = policy.WORKERS_PER_SOURCE) -> Column:
    """Return the name of a worker for the job's source, assigned round-robin by ``index``."""
    return concat("source", lit("-task"), pmod(index, lit(num_workers)).cast("string"))


def _apply_transition(
    jobs: DataFrame, condition: Column, event: str | None, now: datetime, **values
) -> DataFrame:
    if "events" not in jobs.columns:
        jobs = jobs.withColumn("events", lit(None).cast("array<string>"))
    new_events = lit([event] if event else [])
    events = coalesce(concat("events", new_events), new_events)
    return update(jobs, condition, events=events, updated_at=now, **values)


def claim(
    jobs: DataFrame, condition: Column, now: datetime, owner: Column | None = None
) -> DataFrame:
    """Start an attempt by assigning an owner and a lease of the source's configured duration."""
    return _apply_transition(
        jobs,
        condition,
        "claimed",
        now,
        status="in_progress",
        attempts=col("attempts") + 1,
        owner=worker_name(xxhash64("job_id")) if owner is None else owner,
        lease_expires_at=_lease_expiry(now),
    )


def claim_to_fetch(
    jobs: DataFrame, condition: Column, now: datetime, raw_uri: Column | None = None
) -> DataFrame:
    """Claim the job and record the path its raw page will be written to."""
    jobs_with_uri = update(
        jobs, condition, raw_uri=page_uri() if raw_uri is None else raw_uri
    )
    return claim(jobs_with_uri, condition, now)


def renew(jobs: DataFrame, now: datetime) -> DataFrame:
    """Renew each lease for its full duration from ``now``, without emitting an event."""
    return _apply_transition(
        jobs, lit(True), None, now, lease_expires_at=_lease_expiry(now)
    )


def _lease_expiry(now: datetime) -> Column:
    return by_source(lambda spec: lit(now + spec.lease))


def release(
    jobs: DataFrame, condition: Column, now: datetime, event: str = "released"
) -> DataFrame:
    """Release the job back to pending, leaving its attempt count unchanged."""
    return _apply_transition(
        jobs, condition, event, now, status="pending", owner=None, lease_expires_at=None
    )


def roll_back_claim(jobs: DataFrame, condition: Column, now: datetime) -> DataFrame:
    """Undo a claim whose source was paused before the fetch, and decrement its attempt count."""
    return release(
        update(jobs, condition, attempts=col("attempts") - 1), condition, now
    )


def mark_landed(jobs: DataFrame, raw_uri: Column, now: datetime) -> DataFrame:
    """Record that the raw page was written to ``raw_uri``, for rows where it is not null."""
    condition = raw_uri.isNotNull()
    return _apply_transition(
        jobs, condition, "raw_written", now, raw_uri=raw_uri, raw_written_at=now
    )


def complete(
    jobs: DataFrame, condition: Column, record_count: Column, now: datetime
) -> DataFrame:
    """Mark the job done. Write the result only after the page's records have been written."""
    return _apply_transition(
        jobs,
        condition,
        "loaded",
        now,
        status="done",
        loaded_at=now,
        record_count=record_count,
        lease_expires_at=None,
        last_error=None,
    )


def record_failure(
    jobs: DataFrame, condition: Column, error: Column, now: datetime
) -> DataFrame:
    """Record why an attempt failed. The job stays leased until a sweep processes it."""
    return _apply_transition(
        jobs, condition, "error", now, last_error=_truncate_error(error)
    )


def _truncate_error(error: Column) -> Column:
    return left(error, lit(policy.MAX_ERROR_CHARS))


def reject_invalid_payloads(checked_jobs: DataFrame, now: datetime) -> DataFrame:
    """Record a failed attempt for each job whose payload the source would reject."""
    is_rejected = has_eligibility(*REJECTION_REASONS)
    return record_failure(
        claim(checked_jobs, is_rejected, now), is_rejected, refusal(col("gate")), now
    )


def refusal(reason: Column) -> Column:
    """Build the error message for a page with one of the ``REJECTION_REASONS``."""
    return concat(lit("the source refuses this page: "), reason)


def handle_ineligible_jobs(checked_jobs: DataFrame, now: datetime) -> DataFrame:
    """Handle unfinished jobs that are not eligible for fetching.

    A job is released if its source is paused and rejected if its payload is invalid. If its source
    is unknown, an error is recorded without counting an attempt. Held jobs are left unchanged.
    """
    is_unclaimed = has_status("pending") & col("lease_expires_at").isNull()
    released = release(checked_jobs, has_eligibility("paused") & ~is_unclaimed, now)
    source_error = _truncate_error(
        concat(lit("the source is not registered: "), "source")
    )
    is_new_error = has_eligibility("unknown_source") & ~col("last_error").eqNullSafe(
        source_error
    )
    return reject_invalid_payloads(
        _apply_transition(released, is_new_error, None, now, last_error=source_error),
        now,
    )


def start(checked_jobs: DataFrame, now: datetime) -> DataFrame:
    """Claim eligible jobs and apply ``handle_ineligible_jobs`` to the rest."""
    return claim_to_fetch(
        handle_ineligible_jobs(checked_jobs, now), has_eligibility("ok"), now
    )


def retry_or_dead_letter(
    jobs: DataFrame,
    condition: Column,
    now: datetime,
    max_attempts: int = policy.MAX_ATTEMPTS,
) -> DataFrame:
    """Requeue a failed job, or dead-letter it once it has reached ``max_attempts``.

    A dead job keeps its owner and lease as a record of its last attempt.
    """
    is_exhausted = col("attempts") >= max_attempts
    dead_lettered = _apply_transition(
        jobs, condition & is_exhausted, "dead", now, status="dead"
    )
    return release(dead_lettered, condition & ~is_exhausted, now, "requeued")


def expire_leases(
    expired_jobs: DataFrame, live_entries: DataFrame, now: datetime, max_attempts: int
) -> DataFrame:
    """Retry or dead-letter jobs with expired leases. ``live_entries`` lists the jobs still queued.

    Adds ``action``: dead_lettered, already_queued, or reissued if a new queue entry is needed.
    """
    action = (
        when(has_status("dead"), "dead_lettered")
        .when(col("live_entries").isNotNull(), "already_queued")
        .otherwise("reissued")
    )
    updated = retry_or_dead_letter(expired_jobs, lit(True), now, max_attempts)
    return updated.join(live_entries, "job_id", "left").select(
        *updated.columns, action.alias("action")
    )


def claim_within_rate(
    jobs: DataFrame,
    registry: DataFrame,
    held_jobs: DataFrame,
    now: datetime,
    num_workers: int,
) -> DataFrame:
    """Claim pending jobs, oldest first, up to each active source's per-minute rate limit.

    Returns every job that was pending, with ``action``: claimed, waiting, paused, unknown_source
    or held.
    """
    pending = _with_block_reason(
        jobs.filter(has_status("pending")), registry, held_jobs
    )
    oldest_first = ["created_at", "page_no", "job_id"]
    ranked = with_row_number(
        pending.filter("barrier IS NULL"),
        "turn",
        oldest_first,
        within=["source"],
        start=0,
    )
    is_within_limit = col("turn") < calls_per_minute(num_workers)
    classified = union_by_name(
        ranked, pending.filter("barrier IS NOT NULL")
    ).withColumn(
        "action",
        coalesce("barrier", when(is_within_limit, "claimed").otherwise("waiting")),
    )
    claimed = claim(
        classified, is_within_limit, now, owner=worker_name(col("turn"), num_workers)
    )
    return claimed.select(*jobs.columns, "events", "action")


def count_by_status(jobs: DataFrame, key: str, statuses: Sequence[str]) -> DataFrame:
    """Count jobs per ``key``, with one column for each of ``statuses``."""
    return jobs.groupBy(key).agg(
        *(count_if(has_status(name)).alias(name) for name in statuses)
    )


def close_requests(requests: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add each request's page counts, and close (``closed_now``) those whose pages are all done."""
    progress = jobs.groupBy("request_id").agg(
        count_if(has_status("done")).alias("done_pages"),
        count_if(has_status("dead")).alias("dead_pages"),
        count_if(~is_finished()).alias("open_pages"),
        F.max(when(has_status("done"), col("loaded_at"))).alias("last_loaded_at"),
    )
    requests_with_counts = requests.join(progress, "request_id", "left").fillna(
        0, ["done_pages", "dead_pages", "open_pages"]
    )
    done_pages = col("done_pages")
    is_complete = (
        has_status("open") & (done_pages > 0) & (done_pages == col("total_pages"))
    )
    flagged = requests_with_counts.withColumn("closed_now", is_complete)
    closed = update(
        flagged, col("closed_now"), status="closed", closed_at=col("last_loaded_at")
    )
    return closed.drop("last_loaded_at")

"""Shared state definitions and predicates for jobs, queue entries and workers."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    map_from_arrays,
    try_element_at,
)

from pageledger import policy
from pageledger.functions.json_text import parse_object
from pageledger.schemas import TEXT, struct_of

JOB_STATUSES = ("pending", "in_progress", "done", "failed", "dead")

# Maps each event type to the resulting job status.
STATUS_AFTER_EVENT = {
    "planned": "pending",
    "requeued": "pending",
    "released": "pending",
    "claimed": "in_progress",
    "raw_written": "in_progress",
    "error": "in_progress",
    "loaded": "done",
    "dead": "dead",
}


def has_status(*statuses: str) -> Column:
    """Check whether a job, request or queue entry has one of the given statuses."""
    return col("status").isin(*statuses)


def is_event(*event_types: str) -> Column:
    """Check whether an event has one of the given types."""
    return col("event_type").isin(*event_types)


def status_after_event() -> Column:
    """Return the job status that results from an event, or null for an unknown event type."""
    event_types, statuses = zip(*STATUS_AFTER_EVENT.items(), strict=True)
    status_map = map_from_arrays(lit(list(event_types)), lit(list(statuses)))
    return try_element_at(status_map, col("event_type"))


def is_finished() -> Column:
    """Check whether a job is in a terminal state."""
    return has_status("done", "dead")


def is_stuck(now: datetime) -> Column:
    """Check whether a running job's lease has expired. A job without a lease is not stuck."""
    return has_status("in_progress") & coalesce(
        col("lease_expires_at") < now, lit(False)
    )


def is_unloaded(now: datetime, grace: timedelta = policy.LOAD_GRACE) -> Column:
    """Check whether a job's raw data was written more than ``grace`` ago but never loaded."""
    if grace < timedelta(0):
        raise ValueError("the grace period must not be negative")
    return col("loaded_at").isNull() & (col("raw_written_at") < now - grace)


def is_live_entry() -> Column:
    """Check whether a queue entry is pending or in progress."""
    return has_status("todo", "doing")


def queued_job_id() -> Column:
    """Extract a queue entry's job id; null if ``args`` is malformed or has no job id."""
    return parse_object(col("args"), struct_of(job_id=TEXT))["job_id"]


def is_live_worker(now: datetime) -> Column:
    """Check whether a worker's last heartbeat is strictly within the timeout."""
    return col("last_heartbeat") > now - policy.HEARTBEAT_TIMEOUT


def is_stalled_worker(now: datetime) -> Column:
    """Check whether a worker's last heartbeat is older than the timeout.

    At exactly the timeout, a worker is no longer live but its work is not yet reclaimed.
    """
    return col("last_heartbeat") < now - policy.HEARTBEAT_TIMEOUT


def calls_per_minute(num_workers: int = policy.WORKERS_PER_SOURCE) -> Column:
    """Return a source's rate limit when each worker waits ``min_interval_s`` between calls."""
    return floor(lit(60.0 * num_workers) / col("min_interval_s"))

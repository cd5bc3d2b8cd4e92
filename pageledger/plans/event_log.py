"""Audit reports derived from the job event log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from pageledger.functions.states import is_event
from pageledger.functions.times import seconds_between
from pageledger.operators import deadlines
from pageledger.operators.events import (
    error_signature,
    last_loads,
    replay_job_states,
    with_previous_event,
)
from pageledger.operators.keyed import join_skewed_with_aggregate
from pageledger.operators.kill_switch import pause_periods
from pageledger.policy import DEFAULT_NOW, LEASE, LOAD_GRACE
from pageledger.storage.ledger import Ledger


def job_state_from_events(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild each job's status and attempts from its events, and compare with the job table."""
    ledger = Ledger(spark, data_dir, store_dir)
    stored_states = ledger.read("page_jobs").select(
        "job_id",
        col("status").alias("stored_status"),
        col("attempts").alias("stored_attempts"),
    )
    status_matches = col("event_status") == col("stored_status")
    attempts_match = col("claims") == col("stored_attempts")
    return (
        replay_job_states(ledger.read("job_events"))
        .join(stored_states, "job_id", "full")
        .fillna(0, ["claims"])
        .withColumn("agrees", (status_matches & attempts_match).eqNullSafe(True))
    )


def claims_during_pause(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find claims made while the kill switch had their source paused, with the pause start time."""
    ledger = Ledger(spark, data_dir, store_dir)
    claims = ledger.read("job_events").filter(is_event("claimed"))
    event_at = col("event_at")
    ended_at = col("ended_at")
    return (
        claims.join(pause_periods(ledger.registry()), "source")
        .filter(
            (event_at >= col("paused_at")) & (ended_at.isNull() | (event_at < ended_at))
        )
        .select("event_id", "job_id", "source", "event_at", "paused_at")
        .distinct()
    )


def overlapping_claims(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    lease: timedelta = LEASE,
) -> DataFrame:
    """Find the claims made while an earlier claim on the page had neither ended nor expired."""
    events = (
        Ledger(spark, data_dir, store_dir)
        .read("job_events")
        .filter(~is_event("raw_written"))
    )
    seconds_apart = seconds_between("previous.event_at", "event_at")
    return (
        with_previous_event(events, carry=["owner"])
        .filter(is_event("claimed") & (col("previous.event_type") == "claimed"))
        .filter(seconds_apart <= lease.total_seconds())
        .select(
            "event_id",
            "job_id",
            "owner",
            col("previous.event_id").alias("earlier_event_id"),
            col("previous.owner").alias("earlier_owner"),
            seconds_apart.alias("seconds_apart"),
        )
    )


def missed_load_deadlines(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    grace: timedelta = LOAD_GRACE,
) -> DataFrame:
    """List every raw write that missed its load deadline, and whether it was loaded later.

    Reconciliation reports only unresolved gaps; this report also includes resolved ones.
    """
    events = Ledger(spark, data_dir, store_dir).read("job_events")
    writes = deadlines.raw_writes(events, grace)
    load_slots = deadlines.load_slots(events, grace)
    overdue_writes = deadlines.unanswered_writes(writes, load_slots, grace).filter(
        col("due_at") < now
    )
    return (
        join_skewed_with_aggregate(
            overdue_writes, last_loads(events), ["job_id"], "left"
        )
        .withColumn("loaded_since", (col("loaded_at") > col("due_at")).eqNullSafe(True))
        .select("event_id", "job_id", "raw_written_at", "due_at", "loaded_since")
    )


def worker_call_spacing(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the calls per source and worker that violate the source's minimum call interval.

    The rate limit holds only if every worker respects ``min_interval_s``. Two processes sharing a
    worker name, as during a rolling deployment, show up here as ``hasty_calls``.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    claims = ledger.read("job_events").filter(
        is_event("claimed") & col("owner").isNotNull()
    )
    gap_seconds = seconds_between("previous.event_at", "event_at")
    return (
        with_previous_event(claims, of=["source", "owner"])
        .join(ledger.registry().select("source", "min_interval_s"), "source", "left")
        .groupBy("source", "owner", "min_interval_s")
        .agg(
            count("*").alias("calls"),
            count_if(gap_seconds < col("min_interval_s")).alias("hasty_calls"),
            F.min(gap_seconds).alias("shortest_gap_seconds"),
        )
    )


def error_signatures(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Group errors by source and signature, and count jobs loaded after their last such error."""
    events = Ledger(spark, data_dir, store_dir).read("job_events")
    failures = (
        events.filter(is_event("error"))
        .groupBy(
            "source", error_signature(col("error_text")).alias("signature"), "job_id"
        )
        .agg(
            count_distinct("event_id").alias("errors"),
            F.max("event_at").alias("failed_at"),
        )
    )
    return (
        failures.join(last_loads(events), "job_id", "left")
        .groupBy("source", "signature")
        .agg(
            F.sum("errors").alias("errors"),
            count("*").alias("jobs"),
            count_if(col("loaded_at") > col("failed_at")).alias("recovered_jobs"),
            F.max("failed_at").alias("last_seen_at"),
        )
    )

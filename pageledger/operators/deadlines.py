"""Detect events whose expected follow-up event did not occur by a deadline.

Logically this is a range self-join on each job's events. To avoid the join, time is bucketed into
slots as long as the timeout, and each event is also assigned to the preceding slot. A slot then
contains every possible follow-up to its own events, so an aggregation is enough. The aggregation
keeps only two values per slot, is unaffected by ordering and duplicates, and works in both batch
and streaming. A stream looks up only the slots that a micro-batch touches, and its output for those
slots is sufficient to evaluate their events.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, struct, when

from pageledger.functions.states import is_event
from pageledger.functions.times import add_duration, floor_timestamp
from pageledger.operators.events import EVENT_ORDER
from pageledger.operators.keyed import join_skewed_with_aggregate, null_safe_anti_join
from pageledger.operators.landing import PAGE_KEY

SLOT_KEY = ["job_id", "slot"]


def raw_writes(events: DataFrame, grace: timedelta) -> DataFrame:
    """Return raw write events, including duplicates, with their load deadline as ``due_at``."""
    return events.filter(is_event("raw_written")).select(
        "event_id",
        "job_id",
        *PAGE_KEY,
        col("event_at").alias("raw_written_at"),
        add_duration("event_at", grace).alias("due_at"),
    )


def load_slots(events: DataFrame, grace: timedelta) -> DataFrame:
    """Return the last and next load times for each slot affected by a write or load."""
    is_lookahead = col("ahead")
    is_load = is_event("loaded")
    return (
        _assign_slots(events, grace)
        .filter(is_event("raw_written", "loaded") & (is_load | ~is_lookahead))
        .groupBy(*SLOT_KEY)
        .agg(
            F.max(when(is_load & ~is_lookahead, col("event_at"))).alias("last_at"),
            F.min(when(is_lookahead, col("event_at"))).alias("next_at"),
        )
    )


def unanswered_writes(
    writes: DataFrame, slots: DataFrame, grace: timedelta
) -> DataFrame:
    """Return the distinct ``raw_writes`` that have no on-time load in ``load_slots``."""
    is_loaded_on_time = expr("last_at >= raw_written_at OR next_at <= due_at")
    slotted_writes = writes.withColumn("slot", floor_timestamp("raw_written_at", grace))
    unmatched_writes = join_skewed_with_aggregate(
        slotted_writes, slots, SLOT_KEY, "left"
    ).filter(~is_loaded_on_time.eqNullSafe(True))
    return unmatched_writes.select(*writes.columns).distinct()


def lease_slots(events: DataFrame, lease: timedelta) -> DataFrame:
    """Return each slot's ``last`` lease event and the timestamp of the next one.

    A load, a release or another claim ends a lease early. Because a slot is as long as the lease,
    only the last of these events in a slot can be a claim that expires.
    """
    is_lookahead = col("ahead")
    event = struct(*EVENT_ORDER, is_event("claimed").alias("is_claim"))
    return (
        _assign_slots(events, lease)
        .filter(is_event("claimed", "loaded", "released"))
        .groupBy(*SLOT_KEY)
        .agg(
            F.max(when(~is_lookahead, event)).alias("last"),
            F.min(when(is_lookahead, col("event_at"))).alias("next_at"),
        )
    )


def find_expired_leases(
    known: DataFrame, slots: DataFrame, lease: timedelta
) -> DataFrame:
    """Return claims with no lease-ending event by ``expired_at``.

    Results are recomputed for ``slots`` (from ``lease_slots``) and kept from ``known`` elsewhere.
    """
    expired_at = add_duration("last.event_at", lease).alias("expired_at")
    is_open_at_expiry = col("last.is_claim") & ~(
        col("next_at") <= expired_at
    ).eqNullSafe(True)
    expired = slots.filter(is_open_at_expiry).select(
        "last.event_id", "job_id", expired_at
    )
    return expired.union(
        null_safe_anti_join(_with_claim_slot(known, lease), slots, SLOT_KEY).select(
            *expired.columns
        )
    )


def with_retry_action(
    expired: DataFrame, claims: DataFrame, lease: timedelta, max_attempts: int
) -> DataFrame:
    """Add each lease's ``attempt`` number and retry ``action``, given all its job's ``claims``."""
    running_count = F.sum("count").over(Window.partitionBy("job_id").orderBy("slot"))
    claims_per_slot = claims.groupBy(
        "job_id", floor_timestamp("event_at", lease).alias("slot")
    ).count()
    attempts = claims_per_slot.select(
        *SLOT_KEY, running_count.cast("int").alias("attempt")
    )
    action = when(col("attempt") >= max_attempts, "dead").otherwise("requeue")
    return (
        _with_claim_slot(expired, lease)
        .join(attempts, SLOT_KEY)
        .withColumn("action", action)
        .drop("slot")
    )


def _with_claim_slot(leases: DataFrame, lease: timedelta) -> DataFrame:
    return leases.withColumn(
        "slot", floor_timestamp(add_duration("expired_at", -lease), lease)
    )


def _assign_slots(events: DataFrame, span: timedelta) -> DataFrame:
    """Assign each event to its own ``slot``, and a copy flagged ``ahead`` to the preceding slot."""
    event_slot = floor_timestamp("event_at", span)
    return events.withColumn("ahead", explode(lit([False, True]))).withColumn(
        "slot",
        when(col("ahead"), add_duration(event_slot, -span)).otherwise(event_slot),
    )

"""Streaming alerts and completion notices derived from job events.

An alert means that an expected event did *not* occur in time. That event may still arrive late,
so alerts are derived from mutable state, and a late event withdraws them.
Dead workers emit no events at all, so deadlines are also checked against processing time.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pageledger.functions.states import is_event
from pageledger.operators import completions, deadlines
from pageledger.operators.keyed import null_safe_anti_join, union_by_name
from pageledger.policy import DEFAULT_NOW, LEASE, LOAD_GRACE, MAX_ATTEMPTS
from pageledger.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    TIMESTAMP,
    INT,
    TEXT,
    extend_schema,
    struct_of,
)
from pageledger.scratch import stage
from pageledger.storage.keyed_table import KeyedTable
from pageledger.storage.ledger import Ledger
from pageledger.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamingJob

_BASE_ALERT_SCHEMA = struct_of(event_id=BIGINT, job_id=TEXT)
_ALERT_SCHEMAS = {
    "silent_gaps": extend_schema(
        _BASE_ALERT_SCHEMA,
        request_id=TEXT,
        page_no=INT,
        raw_written_at=TIMESTAMP,
        due_at=TIMESTAMP,
    ),
    "lease_expiries": extend_schema(
        _BASE_ALERT_SCHEMA, attempt=INT, expired_at=TIMESTAMP, action=TEXT
    ),
}
_BY_JOB_LAYOUT = {
    "key": ["event_id"],
    "looked_up_by": ["job_id"],
    "skips_empty_writes": True,
}
_COMPLETION_NOTICE_SCHEMA = struct_of(
    request_id=TEXT, total_pages=INT, completed_at=TIMESTAMP, turnaround_seconds=DOUBLE
)


def read_active_alerts(ledger: Ledger, name: str) -> DataFrame:
    """Read the ``silent_gaps`` or ``lease_expiries`` alerts that have not been withdrawn."""
    return _alert_table(ledger, name).read().filter("NOT withdrawn").drop("withdrawn")


def stream_silent_gaps(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    pace: TriggerConfig = AVAILABLE_NOW,
    grace: timedelta = LOAD_GRACE,
) -> DataFrame:
    """Write an alert to ``silent_gaps`` for each raw write not loaded within ``grace``."""
    stream = StreamingJob(Ledger(spark, data_dir, store_dir), "silent_gaps", pace)
    events = stream.read_on_the_clock("job_events")
    writes = deadlines.raw_writes(events, grace)
    slots = deadlines.load_slots(events, grace)

    def find_unloaded_writes(
        known: DataFrame, new: DataFrame, updated_slots: DataFrame
    ) -> DataFrame:
        return deadlines.unanswered_writes(
            union_by_name(known, new), updated_slots, grace
        )

    return _maintain_deadline_alerts(
        stream, writes, slots, "due_at", now, find_unloaded_writes
    )


def stream_lease_expiry(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    pace: TriggerConfig = AVAILABLE_NOW,
    lease: timedelta = LEASE,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Write a requeue or dead-letter action to ``lease_expiries`` for each expired lease."""
    stream = StreamingJob(Ledger(spark, data_dir, store_dir), "lease_expiries", pace)
    events = stream.read_on_the_clock("job_events")
    claims = events.filter(is_event("claimed")).select("event_id", "job_id", "event_at")
    history = stream.ledger.output("claims_by_job", claims.schema, **_BY_JOB_LAYOUT)

    def track_open_leases(
        known: DataFrame, new: DataFrame, updated_slots: DataFrame
    ) -> DataFrame:
        history.write(new.distinct())
        return deadlines.find_expired_leases(known, updated_slots, lease)

    def add_retry_action(expired: DataFrame) -> DataFrame:
        return deadlines.with_retry_action(
            expired, history.rows_for(expired), lease, max_attempts
        )

    slots = deadlines.lease_slots(events, lease)
    return _maintain_deadline_alerts(
        stream, claims, slots, "expired_at", now, track_open_leases, add_retry_action
    )


def _alert_table(ledger: Ledger, name: str) -> KeyedTable:
    return ledger.output(
        name, extend_schema(_ALERT_SCHEMAS[name], withdrawn=BOOLEAN), **_BY_JOB_LAYOUT
    )


def _maintain_deadline_alerts(
    stream: StreamingJob,
    events: DataFrame,
    slots: DataFrame,
    deadline_col: str,
    now: datetime,
    find_unresolved: Callable[[DataFrame, DataFrame, DataFrame], DataFrame],
    build_alerts: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Maintain an alert for each of ``events`` still unresolved when its ``deadline_col`` passes.

    ``slots`` is keyed state, and a batch sees only the keys it updates. ``find_unresolved`` takes
    the known unresolved events, the batch's new events and the updated slots. An event is kept as
    a timer until it is resolved or overdue, so a batch never reads the history of healthy jobs.
    Timers are persisted and use the stream's own clock, so they also fire after a restart.
    """
    alerts = _alert_table(stream.ledger, stream.name)
    timers = stream.ledger.output(
        f"timers_of_{stream.name}", _ALERT_SCHEMAS[stream.name]
    )

    def update_alerts(batch: DataFrame, _: str) -> None:
        is_overdue = col(deadline_col) < stream.pace.clock(now)
        updates, pending = stage(batch), timers.read()
        if union_by_name(updates, pending.filter(is_overdue)).isEmpty():
            return
        active = alerts.rows_for(updates).filter("NOT withdrawn").drop("withdrawn")
        new_events = updates.filter("slot IS NULL").select(*events.columns)
        updated_slots = updates.filter("slot IS NOT NULL").select(*slots.columns)
        unresolved = stage(
            find_unresolved(union_by_name(pending, active), new_events, updated_slots)
        )

        overdue = build_alerts(unresolved.filter(is_overdue))
        raised = null_safe_anti_join(overdue, active, overdue.columns).withColumn(
            "withdrawn", lit(False)
        )
        withdrawn = null_safe_anti_join(active, overdue, alerts.key).withColumn(
            "withdrawn", lit(True)
        )
        alerts.write(union_by_name(raised, withdrawn))
        timers.write(unresolved.filter(~is_overdue), replace=True)

    stream.run(union_by_name(events, slots), update_alerts)
    return read_active_alerts(stream.ledger, stream.name)


def stream_request_completion(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Keep one notice in ``completion_notices`` for each request whose pages are all loaded.

    A batch looks up the pages of its own requests in the stream's state, and never reads the
    notices. If a late event shows that a request was complete earlier than thought, its notice is
    corrected.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    stream = StreamingJob(ledger, "page_loads", pace)
    layout = {"looked_up_by": ["request_id"], "skips_empty_writes": True}
    notices = ledger.output(
        "completion_notices", _COMPLETION_NOTICE_SCHEMA, key=["request_id"], **layout
    )
    large_requests = ledger.output(
        "large_requests",
        completions.PROGRESS_SCHEMA,
        key=completions.SECTION_KEY,
        **layout,
    )

    def upsert_notices(changelog: DataFrame, tag: str) -> None:
        # Stage the changelog first: a join with no requests would skip it, leaving state unsaved.
        progress = stage(
            completions.compute_section_progress(
                stage(changelog), ledger.read("fetch_requests")
            )
        )
        multi_section = progress.filter(completions.has_multiple_sections()).filter(
            "sign = 1"
        )
        notices.write(
            completions.find_new_completions(
                progress, large_requests.rows_for(multi_section)
            ),
            tag,
        )
        large_requests.write(multi_section, tag)

    stream.run(completions.track_first_loads(stream.read("job_events")), upsert_notices)
    return notices.read()

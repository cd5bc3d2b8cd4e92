"""Tests that streaming results are independent of arrival order, batch boundaries and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from pageledger import files
from pageledger.catalog import jobs
from pageledger.operators import deadlines
from pageledger.plans.audits import page_load_audit
from pageledger.storage.keyed_table import KeyedTable
from pageledger.storage.ledger import Ledger
from pageledger.streaming import alerts, ingest, meters
from pageledger.streaming.runner import TriggerConfig
from tests.compare import values
from tests.tables import (
    NOW,
    ago,
    body,
    append_export_file,
    event,
    incident,
    landed,
    make_raw_write,
    request,
    submission,
)

STREAMED_TABLE_BY_JOB = {
    "stream_collect_submissions": "submissions",
    "stream_raw_to_landing": "raw_pages",
    "stream_dedupe_pages": "raw_pages",
    "stream_current_rows": "landing_rows",
    "stream_worker_sessions": "worker_heartbeats",
    "stream_silent_gaps": "job_events",
    "stream_lease_expiry": "job_events",
    "stream_request_completion": "job_events",
    "stream_call_rate": "job_events",
    "stream_status_counts": "job_events",
}
ONE_FILE_PER_BATCH = TriggerConfig(max_batch_bytes=1)


def remove_last_batch_commit(store: str) -> None:
    """Simulate a crash after the sink writes but before Spark commits the micro-batch."""
    (commits_dir,) = Path(store).glob("checkpoints/*/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_batch_upserts_latest_rows_without_reading_current_table(
    spark, export, store, published, monkeypatch
):
    data_dir = export(
        landing_rows=[landed(name) for name in ("newer", "older", "same", "quiet")]
    )
    ingest.stream_current_rows(spark, data_dir, store)
    versions = [
        landed("newer", updatedon=NOW),
        landed("older", updatedon=None),
        landed("same"),
    ]
    append_export_file(data_dir, "landing_rows", [*versions, landed("unseen", None)])

    original_read = KeyedTable.read
    reads_during_stream = []

    def spy_read(table: KeyedTable):
        reads_during_stream.extend(spark.streams.active)
        return original_read(table)

    monkeypatch.setattr(KeyedTable, "read", spy_read)
    assert ingest.stream_current_rows(spark, data_dir, store).count() == 5
    last_write_df = published("helpdesk_core_incidents_current_streamed")
    assert (
        values(last_write_df, "id") == ["newer", "unseen"] and not reads_during_stream
    )


@pytest.mark.parametrize("name", ["stream_call_rate", "stream_dedupe_pages"])
def test_aggregates_use_state_store_without_reading_output_table(
    spark, messy_dir, store, monkeypatch, name
):
    original_read_commits = KeyedTable._read_commits
    tables_read = set()

    def spy_read_commits(table: KeyedTable):
        if spark.streams.active:
            tables_read.add(Path(table.path).name)
        return original_read_commits(table)

    monkeypatch.setattr(KeyedTable, "_read_commits", spy_read_commits)
    assert not jobs()[name](spark, messy_dir, store).isEmpty()
    assert tables_read <= {"source_registry"}


def test_batch_evaluates_only_affected_jobs(spark, export, store, monkeypatch):
    data_dir = export(
        job_events=[event(n, f"j{n}", "raw_written", ago(days=1)) for n in range(3)]
    )
    append_export_file(data_dir, "job_events", [event(3, "j0", "planned", ago(days=1))])
    append_export_file(data_dir, "job_events", [event(4, "j1", "loaded", ago(days=1))])
    for age, file in enumerate(
        sorted(Path(data_dir).glob("job_events.parquet/*"), reverse=True)
    ):
        os.utime(file, (time.time() - age,) * 2)
    original_unanswered_writes = deadlines.unanswered_writes
    evaluated_job_ids = []

    def spy_unanswered_writes(writes, slots, grace):
        evaluated_job_ids.append({*values(writes, "job_id"), *values(slots, "job_id")})
        return original_unanswered_writes(writes, slots, grace)

    monkeypatch.setattr(deadlines, "unanswered_writes", spy_unanswered_writes)
    active_alerts_df = alerts.stream_silent_gaps(
        spark, data_dir, store, pace=ONE_FILE_PER_BATCH
    )
    assert values(active_alerts_df, "job_id") == ["j0", "j2"]
    assert evaluated_job_ids == [{"j0", "j1", "j2"}, {"j1"}]


def test_load_cancels_timer_and_late_claim_updates_alert(
    spark, export, store, published
):
    claims = [
        event(n, job_id, "claimed", ago(minutes=1)) for n, job_id in enumerate("jk")
    ]
    job_args = (spark, export(job_events=claims), store)
    alerts.stream_lease_expiry(*job_args)
    append_export_file(job_args[1], "job_events", [event(2, "j", "loaded", NOW)])
    alerts.stream_lease_expiry(*job_args)
    timers_df = published("timers_of_lease_expiries")
    assert values(timers_df, "job_id", "expired_at") == [("k", ago(minutes=-4))]

    later = ago(hours=-1)
    assert values(alerts.stream_lease_expiry(*job_args, now=later), "attempt") == [1]
    late_events = [
        event(3, "k", "claimed", ago(days=1)),
        event(4, "k", "released", ago(days=1)),
    ]
    append_export_file(job_args[1], "job_events", late_events)
    assert values(alerts.stream_lease_expiry(*job_args, now=later), "attempt") == [2]


def test_batch_avoids_writing_one_file_per_task_per_bucket(spark, export, store):
    claims = [
        event(n, f"j{n // 4}", "claimed", ago(hours=1 + n % 4)) for n in range(2000)
    ]
    assert (
        alerts.stream_lease_expiry(spark, export(job_events=claims), store).count()
        == 2000
    )
    num_tasks = num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for table_name in ("claims_by_job", "lease_expiries"):
        output_files = list(Path(store, table_name).glob("commit=*/bucket=*/*.parquet"))
        assert num_buckets <= len(output_files) < num_buckets + num_tasks


@pytest.mark.parametrize(("step", "counts"), [("touch", False), ("move", True)])
def test_interrupted_append_is_visible_to_stream_only_if_committed(
    spark, export, store, monkeypatch, step, counts
):
    job_args = (spark, export(), store)
    landing = Ledger(*job_args).table("landing_rows")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, step, lambda *_: 1 / 0)
        landing.append(spark.sql("SELECT 'A' AS id").to(landing.schema))
    assert (
        ingest.stream_current_rows(*job_args).count()
        == landing.read().count()
        == counts
    )


def test_alert_fires_on_timeout_and_is_retracted_by_late_load(
    spark, export, store, published
):
    writes = [
        event(n, job_id, "raw_written", ago(minutes=10))
        for n, job_id in enumerate("jk", 1)
    ]
    job_args = (spark, export(job_events=writes), store)
    assert alerts.stream_silent_gaps(*job_args).isEmpty()

    later = ago(hours=-1)
    alerts.stream_silent_gaps(*job_args, now=later)
    assert values(
        alerts.read_active_alerts(Ledger(*job_args), "silent_gaps"), "event_id"
    ) == [1, 2]

    append_export_file(
        job_args[1], "job_events", [event(3, "j", "loaded", ago(minutes=-5))]
    )
    assert values(alerts.stream_silent_gaps(*job_args, now=later), "event_id") == [2]
    assert values(published("silent_gaps"), "event_id", "withdrawn") == [(1, True)]
    assert published("timers_of_silent_gaps").isEmpty()


@pytest.mark.parametrize(
    ("watch", "name", "event_type"),
    [
        (alerts.stream_silent_gaps, "silent_gaps", "raw_written"),
        (alerts.stream_lease_expiry, "lease_expiries", "claimed"),
    ],
)
def test_running_stream_fires_alerts_without_new_input(
    spark, export, store, monkeypatch, watch, name, event_type
):
    timestamps = iter([NOW, ago(minutes=-1)])
    monkeypatch.setattr(
        TriggerConfig, "clock", lambda *_: next(timestamps, ago(minutes=-16))
    )
    ledger = Ledger(
        spark, export(job_events=[event(1, "j", event_type, ago(seconds=1))]), store
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            watch, spark, ledger.data_dir, store, pace=TriggerConfig("100 milliseconds")
        )
        deadline, alert_event_ids = time.monotonic() + 120, []
        try:
            while not (alert_event_ids or future.done() or time.monotonic() > deadline):
                time.sleep(0.2)
                alert_event_ids = values(
                    alerts.read_active_alerts(ledger, name), "event_id"
                )
        finally:
            for query in spark.streams.active:
                query.stop()
    assert alert_event_ids == [1]
    assert len(list(Path(store).glob(f"{name}/_commits/[0-9]*"))) == 1
    assert len(list(Path(store).glob(f"timers_of_{name}/_commits/[0-9]*"))) <= 2


def test_streams_read_writes_from_other_jobs_on_same_store(
    spark, export, store, stopped_at
):
    data_dir = export(
        submissions=[submission("r", incident_ids=["A"])], incidents=[incident("A")]
    )
    job_args = (spark, data_dir, store)
    later = ago(hours=-1)
    with stopped_at("helpdesk_raw_incidents"):
        ingest.stream_collect_submissions(*job_args)
    assert values(alerts.stream_silent_gaps(*job_args, now=later), "request_id") == [
        "r"
    ]
    assert values(meters.stream_status_counts(*job_args)) == [
        ("helpdesk", "in_progress", 1)
    ]

    ingest.stream_collect_submissions(*job_args)
    assert alerts.stream_silent_gaps(*job_args, now=later).isEmpty()
    assert values(meters.stream_status_counts(*job_args)) == [("helpdesk", "done", 1)]
    assert values(ingest.stream_current_rows(*job_args), "id") == ["A"]


def test_completion_notice_is_emitted_once_per_request(spark, export, store):
    def make_load_event(event_id: int, page_no: int) -> dict:
        return event(event_id, "j", "loaded", ago(hours=1), page_no=page_no)

    data_dir = export(
        fetch_requests=[request("request-j", 2)], job_events=[make_load_event(1, 0)]
    )
    append_export_file(data_dir, "job_events", [make_load_event(2, 1)])
    append_export_file(data_dir, "job_events", [make_load_event(3, 1)])
    alerts.stream_request_completion(spark, data_dir, store, pace=ONE_FILE_PER_BATCH)
    all_notices_df = spark.read.parquet(f"{store}/completion_notices")
    assert values(all_notices_df, "request_id", "turnaround_seconds") == [
        ("request-j", 3600)
    ]


def test_late_heartbeat_merges_two_sessions(spark, export, store, published):
    first, middle, last = (
        {"worker_id": 1, "beat_at": ago(seconds=age)} for age in (130, 70, 10)
    )
    data_dir = export(worker_heartbeats=[first, last])
    assert values(meters.stream_worker_sessions(spark, data_dir, store), "beats") == [
        1,
        1,
    ]
    append_export_file(data_dir, "worker_heartbeats", [middle])
    assert values(meters.stream_worker_sessions(spark, data_dir, store), "beats") == [3]
    assert values(published("worker_sessions"), "started_at", "withdrawn") == [
        (first["beat_at"], False),
        (last["beat_at"], True),
    ]


def test_late_events_are_not_dropped(spark, export, store):
    initial_events = [
        event(1, "a", "claimed", ago(days=1)),
        event(2, "b", "claimed", ago()),
    ]
    data_dir = export(job_events=initial_events)
    meters.stream_call_rate(spark, data_dir, store)
    late_events = [
        event(3, "c", "claimed", ago(days=1)),
        event(4, "d", "claimed", ago()),
    ]
    append_export_file(data_dir, "job_events", late_events)
    rates_df = meters.stream_call_rate(spark, data_dir, store)
    assert values(rates_df, "window_start", "calls") == [(ago(days=1), 2), (ago(), 2)]


def test_crash_between_landing_and_quarantine_creates_no_duplicates(
    spark, export, store, stopped_at
):
    # The second body is deliberately malformed so that it cannot be loaded.
    data_dir = export(
        raw_pages=[
            make_raw_write("good", body({"id": "A"})),
            make_raw_write("bad", b"<html>"),
        ]
    )
    with stopped_at("stream_quarantine"):
        ingest.stream_raw_to_landing(spark, data_dir, store)
    assert values(ingest.stream_raw_to_landing(spark, data_dir, store), "id") == ["A"]
    quarantined_df = spark.read.parquet(f"{store}/stream_quarantine")
    assert values(quarantined_df, "verdict", "body") == [("malformed", b"<html>")]


def test_crash_after_load_creates_no_duplicate_pages(spark, export, store, stopped_at):
    data_dir = export(
        submissions=[submission("r", incident_ids=["A"])], incidents=[incident("A")]
    )
    with stopped_at("raw_manifest", 2):
        ingest.stream_collect_submissions(spark, data_dir, store)
    pages_df = ingest.stream_collect_submissions(spark, data_dir, store)
    assert values(pages_df) == [("r", 0, 1, "done", 1)]
    assert values(page_load_audit(spark, data_dir, store), "verdict") == ["ok"]

"""Tests for intake, recovery and workers on a shared store: concurrency, crashes, lease expiry."""

import shutil
import time
from datetime import timedelta
from functools import partial
from itertools import count
from threading import Barrier

import pytest

from pageledger import policy
from pageledger.plans import audits, collection, recovery, service
from pageledger.storage.keyed_table import KeyedTable
from pageledger.storage.ledger import Ledger
from pageledger.storage.table import Table
from pageledger.workflows import collect
from tests.compare import values
from tests.tables import (
    NOW,
    ago,
    entry,
    incident,
    job,
    landed,
    request,
    source,
    submission,
    threads,
)


def make_leased_job(job_id: str, expires_at, **columns) -> dict:
    return job(job_id, "in_progress", lease_expires_at=expires_at, **columns)


@pytest.fixture
def busy(spark, export, store):
    data_dir = export(
        source_registry=[source(), source("stopped", paused=True)],
        incidents=[incident("A")],
        incident_threads=threads("A", 2),
        submissions=[
            submission(name, incident_ids=["A"]) for name in ("new", "new", "known")
        ],
        fetch_requests=[request("known")],
        page_jobs=[
            make_leased_job("expired", ago(minutes=1)),
            make_leased_job("exhausted", ago(minutes=1), attempts=5),
            make_leased_job("attended", ago(minutes=1)),
            make_leased_job("abandoned", ago(minutes=-1)),
            job("paused", "failed", source="stopped"),
            job("keyless", keys=[]),
            job("unqueued"),
        ],
        queue_entries=[
            entry(1, "attended", "doing", worker_id=1),
            entry(2, "abandoned", "doing", worker_id=2),
            entry(3, "paused"),
            entry(4, "keyless"),
            entry(5, "keyless"),
        ],
        worker_heartbeats=[
            {"worker_id": 1, "beat_at": NOW},
            {"worker_id": 2, "beat_at": ago(seconds=61)},
        ],
        landing_rows=[landed("A", name="expired")],
    )
    return spark, data_dir, store


EXPECTED_AFTER_CYCLE = [
    ("new", "done", 1, 2, 2),
    ("request-abandoned", "done", 2, 2, 2),
    ("request-attended", "pending", 1, None, 0),
    ("request-exhausted", "dead", 5, None, 0),
    ("request-expired", "done", 2, 2, 3),
    ("request-keyless", "in_progress", 1, None, 0),
    ("request-paused", "pending", 1, None, 0),
    ("request-unqueued", "pending", 0, None, 0),
]


def test_intake_and_sweep_succeed_with_concurrent_writes(busy, published, monkeypatch):
    original_with_folders = Table.with_folders
    write_counter = count()
    barrier = Barrier(2, timeout=120)

    def synchronize_job_writes(table: Table, df):
        if table.path.endswith("/page_jobs") and next(write_counter) < 2:
            barrier.wait()
        return original_with_folders(table, df)

    monkeypatch.setattr(Table, "with_folders", synchronize_job_writes)
    assert (
        values(service.run_service_cycle(*busy).drop("page_no", "source"))
        == EXPECTED_AFTER_CYCLE
    )

    ledger = Ledger(*busy)
    jobs = ledger.table("page_jobs")
    entries = ledger.table("queue_entries")
    statuses = [status for _, status in values(entries.read(), "entry_id", "status")]
    assert statuses == [
        "doing",
        "succeeded",
        "todo",
        "failed",
        "failed",
        "succeeded",
        "succeeded",
    ]
    assert "unqueued" not in values(jobs.rows_of(jobs.commits()), "job_id")
    assert not {1, 3} & set(values(entries.rows_of(entries.commits()), "entry_id"))
    assert ledger.read("raw_pages").count() == ledger.read("raw_manifest").count() == 3

    events = values(ledger.read("job_events"), "event_id", "request_id", "event_type")
    for request_id, first_event_type in (
        ("new", "planned"),
        ("request-expired", "requeued"),
    ):
        history = [
            event_type for _, req_id, event_type in events if req_id == request_id
        ]
        assert history == [first_event_type, "claimed", "raw_written", "loaded"]
    assert len(events) == len({event_id for event_id, _, _ in events}) == 16
    assert values(published("service_health")) == [(0, 0, 1, 0, 1)]
    assert values(published("health_workers"), "worker_id") == [1]


def test_restarted_cycle_processes_each_page_once_across_compactions(
    busy, stopped_at, monkeypatch
):
    monkeypatch.setattr(
        "pageledger.storage.ledger.KeyedTable", partial(KeyedTable, fold_after=3)
    )
    with stopped_at("raw_manifest", 2):
        service.run_service_cycle(*busy)
    assert (
        values(service.run_service_cycle(*busy).drop("page_no", "source"))
        == EXPECTED_AFTER_CYCLE
    )


@pytest.fixture
def one_page(spark, export, store):
    tables = {"page_jobs": [job("j")], "queue_entries": [entry(1, "j")]}
    return spark, export(incidents=[incident("A")], **tables), store


def test_restart_respects_source_paused_during_downtime(one_page, stopped_at):
    with stopped_at("raw_pages"):
        service.work_queue(*one_page)
    recovery.switch_source(*one_page, source="helpdesk", paused=True)
    assert values(service.work_queue(*one_page)) == [(1, "todo", 0)]
    ledger = Ledger(*one_page)
    assert values(ledger.read("page_jobs"), "status", "attempts") == [("pending", 0)]
    assert ledger.read("raw_pages").isEmpty()


def test_later_cycle_recovers_from_worker_crash_and_expires_its_raw_data(
    spark, one_page, stopped_at, published
):
    with stopped_at("raw_manifest"):
        service.work_queue(*one_page, now=ago(days=92))
    assert values(service.run_service_cycle(*one_page), "status", "attempts") == [
        ("done", 2)
    ]
    ledger = Ledger(*one_page)
    assert values(ledger.read("queue_entries"), "status") == ["succeeded"]

    (expired_dir,) = values(published("retired_raw_folders"), "folder")
    shutil.rmtree(expired_dir.removeprefix("file:"))
    for raw_df in (
        ledger.read("raw_pages"),
        spark.read.parquet(ledger.table("raw_pages").path),
    ):
        assert values(raw_df, "written_at") == [NOW]


def test_long_pass_loses_only_pages_of_unresponsive_workers(spark, export, store):
    data_dir = export(
        incidents=[incident("A")],
        page_jobs=[
            job("new"),
            job("keyless", keys=[]),
            make_leased_job("alive", NOW),
            make_leased_job("too_late", ago(microseconds=1)),
            make_leased_job("silent", ago(minutes=-2), attempts=5),
            make_leased_job("outlasts", ago(minutes=-10)),
            make_leased_job("unleased", None),
        ],
        queue_entries=[
            entry(1, "alive", "doing", worker_id=1),
            entry(2, "too_late", "doing", worker_id=1),
        ],
        worker_heartbeats=[{"worker_id": 1, "beat_at": ago(seconds=60)}],
    )
    assert values(service.work_long_pass(spark, data_dir, store)) == [
        ("alive", "loaded", "done", 1, None, 1),
        ("keyless", "refused", "in_progress", 1, None, None),
        ("new", "loaded", "done", 1, None, 1),
        ("outlasts", "loaded", "done", 1, None, 1),
        ("silent", "taken_over", "dead", 5, ago(minutes=-4), None),
        ("too_late", "taken_over", "pending", 1, NOW, None),
        ("unleased", "loaded", "done", 1, None, 1),
    ]
    ledger = Ledger(spark, data_dir, store)
    assert values(ledger.read("queue_entries"), "status") == ["doing", "succeeded"]
    jobs = ledger.table("page_jobs")
    leases_df = jobs.rows_of(jobs.commits()).filter("status = 'in_progress'")
    durations = {
        end - start
        for start, end in values(leases_df, "updated_at", "lease_expires_at")
    }
    assert durations == {policy.LEASE}


@pytest.fixture
def in_mid_pass(monkeypatch):
    """Schedule a callback to run between the first pass's raw write and its load step."""

    def schedule(callback) -> None:
        original_load = collect.load

        def load_after_callback(claims, *args):
            monkeypatch.setattr(collect, "load", original_load)
            callback(claims)
            return original_load(claims, *args)

        monkeypatch.setattr(collect, "load", load_after_callback)

    return schedule


def test_reclaimed_page_is_skipped_without_blocking_other_pages(
    spark, export, store, in_mid_pass
):
    data_dir = export(
        source_registry=[source(), source("storefront")],
        page_jobs=[
            job("short"),
            job("long", source="storefront", page_payload='{"customer_keys": [7]}'),
        ],
        queue_entries=[entry(1, "long")],
        incidents=[incident("A")],
    )
    job_args = (spark, data_dir, store)
    later = ago(seconds=-301)

    def sweep_and_claim(_) -> None:
        recovery.recovery_sweep(*job_args, now=later)
        recovery.claim_pending_pages(*job_args, now=later, apply=True)

    in_mid_pass(sweep_and_claim)
    assert values(
        collection.work_open_pages(*job_args), "outcome", "status", "attempts"
    ) == [
        ("loaded", "done", 1),
        ("taken_over", "in_progress", 2),
    ]
    assert Ledger(*job_args).read("landing_rows").isEmpty()
    assert audits.queue_consistency_audit(*job_args).isEmpty()


def test_slow_pass_renews_leases_automatically(one_page, in_mid_pass, monkeypatch):
    monkeypatch.setattr(policy, "RENEWAL_INTERVAL", timedelta(seconds=3))

    def sweep_after_lease_renewal(claims) -> None:
        while values(claims.standing(), "lease_expires_at") <= [ago(seconds=-301)]:
            time.sleep(0.5)
        recovery.recovery_sweep(*one_page, now=ago(seconds=-301))

    in_mid_pass(sweep_after_lease_renewal)
    assert values(collection.work_open_pages(*one_page), "outcome", "attempts") == [
        ("loaded", 1)
    ]

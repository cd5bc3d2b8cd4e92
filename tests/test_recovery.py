"""Test the recovery sweep, the kill switch and other jobs that update control tables."""

import pytest

from pageledger.plans import collection, intake, monitoring, recovery
from pageledger.plans.audits import queue_consistency_audit
from pageledger.storage.ledger import Ledger
from pageledger.workflows import sweep
from tests.compare import assert_tables_equal, values
from tests.tables import (
    NOW,
    ago,
    append_export_file,
    entry,
    job,
    request,
    source,
    submission,
)


def running(job_id: str, attempts: int = 1, **overrides) -> dict:
    fields = {"lease_expires_at": ago(minutes=1), **overrides}
    return job(job_id, "in_progress", attempts=attempts, owner="w", **fields)


@pytest.fixture
def after_a_crash(export):
    return export(
        page_jobs=[
            running("fourth", 4),
            running("fifth", 5),
            running("on_limit", lease_expires_at=NOW),
            running("queued"),
        ],
        queue_entries=[
            entry(1, "queued", "doing", worker_id=1, attempts=2),
            entry(2, "on_limit", "doing", worker_id=2),
            entry(3, "fourth", "failed"),
        ],
        worker_heartbeats=[
            {"worker_id": 1, "beat_at": ago(seconds=61)},
            {"worker_id": 2, "beat_at": ago(seconds=60)},
        ],
    )


def test_sweep_recovers_each_page_once(spark, after_a_crash, store, published):
    sweep_df = recovery.recovery_sweep(spark, after_a_crash, store)
    assert values(sweep_df, "job_id", "action", "status", "owner") == [
        ("fifth", "dead_lettered", "dead", "w"),
        ("fourth", "reissued", "pending", None),
        ("on_limit", "none", "in_progress", "w"),
        ("queued", "already_queued", "pending", None),
    ]
    assert published("sweep_summary").first().asDict() == {
        "entries_retried": 1,
        "workers_pruned": 1,
        "jobs_requeued": 2,
        "jobs_dead_lettered": 1,
        "jobs_not_reissued": 1,
    }
    ledger = Ledger(spark, after_a_crash, store)
    snapshots = {name: ledger.read(name) for name in ("page_jobs", "queue_entries")}
    assert values(published("remaining_workers"), "worker_id") == [2]
    assert values(snapshots["queue_entries"], "entry_id", "status", "attempts") == [
        (1, "todo", 2),
        (2, "doing", 0),
        (3, "failed", 0),
        (4, "todo", 0),
    ]

    recovery.recovery_sweep(spark, after_a_crash, store)
    assert values(published("sweep_summary")) == [(0, 0, 0, 0, 0)]
    for name, snapshot_df in snapshots.items():
        assert_tables_equal(ledger.read(name), snapshot_df)


def test_interrupted_sweep_does_not_enqueue_duplicates(
    spark, after_a_crash, store, stopped_at
):
    with stopped_at("page_jobs"):
        recovery.recovery_sweep(spark, after_a_crash, store)
    recovery.recovery_sweep(spark, after_a_crash, store)
    assert queue_consistency_audit(spark, after_a_crash, store).isEmpty()


@pytest.fixture
def during_the_sweep(monkeypatch):
    """Schedule a concurrent job between the sweep reading its tables and writing its jobs."""

    def schedule(concurrent_job) -> None:
        original_store_jobs = sweep.store_jobs

        def store_after_concurrent_job(*args):
            monkeypatch.undo()
            concurrent_job()
            return original_store_jobs(*args)

        monkeypatch.setattr(sweep, "store_jobs", store_after_concurrent_job)

    return schedule


def test_sweep_writes_only_changed_jobs_and_preserves_concurrent_submission(
    spark, after_a_crash, store, during_the_sweep
):
    job_args = (spark, after_a_crash, store)
    append_export_file(
        after_a_crash, "submissions", [submission("meanwhile", incident_ids=["A"])]
    )
    during_the_sweep(lambda: intake.submit_requests(*job_args))
    recovery.recovery_sweep(*job_args)

    table = Ledger(*job_args).table("page_jobs")
    assert values(table.rows_of(table.commits()[-1:]), "job_id") == [
        "fifth",
        "fourth",
        "queued",
    ]
    assert "meanwhile" in values(table.read(), "request_id")
    assert queue_consistency_audit(*job_args).isEmpty()


def test_sweep_does_not_requeue_concurrently_completed_page(
    spark, export, store, during_the_sweep
):
    job_args = (spark, export(page_jobs=[running("slow")]), store)
    during_the_sweep(lambda: collection.work_open_pages(*job_args))
    assert values(recovery.recovery_sweep(*job_args), "action", "status") == [
        ("none", "done")
    ]
    assert values(Ledger(*job_args).read("page_jobs"), "status") == ["done"]
    assert queue_consistency_audit(*job_args).isEmpty()


def test_pruned_worker_is_excluded_until_next_heartbeat(spark, after_a_crash, store):
    job_args = (spark, after_a_crash, store)
    recovery.recovery_sweep(*job_args)
    assert values(monitoring.worker_liveness(*job_args), "worker_id") == [2]
    append_export_file(
        after_a_crash, "worker_heartbeats", [{"worker_id": 1, "beat_at": NOW}]
    )
    assert values(monitoring.worker_liveness(*job_args), "worker_id") == [1, 2]


def test_repaired_queue_passes_consistency_audit(spark, messy_dir, store):
    assert not queue_consistency_audit(spark, messy_dir, store).isEmpty()
    recovery.repair_queue(spark, messy_dir, store)
    assert queue_consistency_audit(spark, messy_dir, store).isEmpty()


def test_pause_and_resume_commands_are_applied_idempotently(spark, export, store):
    resume, pause = (
        {"paused": paused, "issued_at": ago(hours=1)} for paused in (False, True)
    )
    data_dir = export(
        source_registry=[
            source(
                "tie",
                commands=[pause, resume, None, {"paused": None, "issued_at": NOW}],
            ),
            source("outdated", paused=False, updated_at=ago(hours=1), commands=[pause]),
            source("untouched"),
        ],
        page_jobs=[job("j", source="tie")],
    )
    for _ in range(2):
        source_status_df = recovery.pause_and_drain_sources(spark, data_dir, store)
        assert values(source_status_df, "source", "paused", "drained") == [
            ("outdated", False, True),
            ("tie", True, False),
            ("untouched", False, True),
        ]


def test_paused_source_pages_are_not_claimed_until_resumed(spark, export, store):
    job_args = (spark, export(page_jobs=[job("j")]), store)
    recovery.switch_source(
        *job_args, now=ago(minutes=2), source="helpdesk", paused=True
    )
    assert values(recovery.claim_pending_pages(*job_args), "action") == ["paused"]
    recovery.switch_source(
        *job_args, now=ago(minutes=1), source="helpdesk", paused=False
    )
    assert values(recovery.claim_pending_pages(*job_args), "action") == ["claimed"]
    with pytest.raises(ValueError, match="not in the source registry"):
        recovery.switch_source(*job_args, source="typo", paused=True)


def test_only_complete_requests_are_closed(spark, export, store):
    def make_job(req_id: str, page_no: int, status: str) -> dict:
        loaded_at = ago(hours=page_no)
        return job(
            f"{req_id}{page_no}",
            status,
            request_id=req_id,
            page_no=page_no,
            loaded_at=loaded_at,
        )

    data_dir = export(
        fetch_requests=[request("whole", 2), request("broken", 2), request("void", 0)],
        page_jobs=[
            make_job("whole", 0, "done"),
            make_job("whole", 1, "done"),
            make_job("broken", 0, "done"),
        ],
    )
    for _ in range(2):
        recovery.close_finished_requests(spark, data_dir, store)
        requests_df = Ledger(spark, data_dir, store).read("fetch_requests")
        assert values(requests_df, "request_id", "status", "closed_at") == [
            ("broken", "open", None),
            ("void", "open", None),
            ("whole", "closed", NOW),
        ]


def test_held_pages_are_stored_separately_from_runnable_pages(
    spark, export, store, published
):
    data_dir = export(
        page_jobs=[
            job("died", "dead", ["poison", "fine"]),
            job("worked", "done", ["fine"]),
            job("risky", keys=["poison", "poison", "fine", None]),
            job("safe", keys=["fine"]),
            job("keyless", keys=[]),
        ]
    )
    held_df = recovery.hold_poisoned_pages(spark, data_dir, store)
    assert values(held_df, "job_id", "suspect_keys", "clean_keys") == [
        ("risky", ["poison"], 1)
    ]
    assert values(published("screened_pages"), "lane", "job_id") == [
        ("held", "risky"),
        ("runnable", "keyless"),
        ("runnable", "safe"),
    ]
    assert (
        values(recovery.claim_pending_pages(spark, data_dir, store), "action")
        == ["claimed"] * 3
    )
    claims_df = recovery.claim_pending_pages(spark, data_dir, store, skip_held=True)
    assert values(claims_df.filter("action != 'claimed'"), "job_id", "action") == [
        ("risky", "held")
    ]
    outcomes_df = collection.work_open_pages(spark, data_dir, store, skip_held=True)
    risky_df = outcomes_df.filter("job_id = 'risky'")
    assert values(risky_df, "outcome", "status", "attempts") == [("held", "pending", 0)]


def test_changes_are_persisted_only_when_apply_is_true(spark, export, store):
    data_dir = export(
        page_jobs=[job("waiting"), job("died", "dead", ["B"])],
        queue_entries=[entry(1, "waiting", "doing", worker_id=1)],
        worker_heartbeats=[{"worker_id": 1, "beat_at": ago(hours=1)}],
    )
    ledger = Ledger(spark, data_dir, store)
    for apply, job_statuses, entry_statuses in (
        (False, ["dead", "pending"], ["doing"]),
        (True, ["dead", "in_progress", "pending"], ["todo", "todo"]),
    ):
        recovery.claim_pending_pages(spark, data_dir, store, apply=apply)
        recovery.retry_stalled_entries(spark, data_dir, store, apply=apply)
        recovery.redrive_dead_pages(spark, data_dir, store, apply=apply)
        assert values(ledger.read("page_jobs"), "status") == job_statuses
        assert values(ledger.read("queue_entries"), "status") == entry_statuses

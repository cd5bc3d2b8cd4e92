"""Tests for multi-pass queue processing: a page's lease and attempts depend only on its own pass."""

from types import SimpleNamespace

import pytest

from pageledger.plans import service
from pageledger.policy import LEASE
from pageledger.storage.ledger import Ledger
from pageledger.workflows import overlap
from pageledger.workflows.worker import process_waiting_entries
from tests.compare import values
from tests.tables import NOW, ago, entry, incident, job, source, threads


def test_each_pass_claims_only_its_own_pages_at_its_start_time(
    spark, export, store, stopped_at
):
    entry_ages = [
        ("paused", 9),
        ("keyless", 8),
        ("b", 6),
        ("a", 7),
        ("c", 5),
        ("d", 4),
        ("keyless", 1),
    ]
    data_dir = export(
        source_registry=[source(), source("stopped", paused=True)],
        incidents=[incident("A")],
        incident_threads=threads("A", 2),
        page_jobs=[
            *map(job, "abcd"),
            job("keyless", keys=[]),
            job("paused", source="stopped"),
        ],
        queue_entries=[
            entry(n, job_id, scheduled_at=ago(minutes=age))
            for n, (job_id, age) in enumerate(entry_ages)
        ],
    )
    ledger = Ledger(spark, data_dir, store)
    later = ago(hours=-1)
    with stopped_at("raw_pages", 2):
        process_waiting_entries(ledger, iter([NOW, later]).__next__, pages_per_pass=2)
    assert values(
        ledger.read("page_jobs"), "job_id", "status", "attempts", "lease_expires_at"
    ) == [
        ("a", "done", 1, None),
        ("b", "in_progress", 1, later + LEASE),
        ("c", "in_progress", 1, later + LEASE),
        ("d", "pending", 0, None),
        ("keyless", "in_progress", 1, NOW + LEASE),
        ("paused", "pending", 0, None),
    ]

    processed_df = service.work_queue(spark, data_dir, store, later, pages_per_pass=1)
    assert values(processed_df, "entry_id", "status") == [
        (n, "succeeded") for n in (2, 4, 5)
    ]
    assert values(ledger.read("page_jobs"), "attempts") == [0, 1, 1, 1, 1, 1]
    assert values(
        ledger.read("queue_entries").filter("status = 'failed'"), "entry_id"
    ) == [1, 6]
    assert ledger.read("landing_rows").count() == 8


def test_clock_stays_fixed_for_short_runs_and_advances_for_long_runs(monkeypatch):
    monotonic_times = iter([100, 129, 700, 731])
    monkeypatch.setattr(
        overlap, "time", SimpleNamespace(monotonic=monotonic_times.__next__)
    )
    clock = overlap.start_clock(NOW)
    assert [clock(), clock(), clock()] == [NOW, ago(seconds=-600), ago(seconds=-630)]


def test_zero_pages_per_pass_is_rejected(spark, export, store):
    with pytest.raises(ValueError, match="at least one page"):
        service.work_queue(spark, export(), store, pages_per_pass=0)

"""Tests for submission validation and page planning."""

import json

import pytest

from pageledger.plans import intake
from pageledger.plans.audits import queue_consistency_audit, stored_plan_audit
from pageledger.storage.ledger import Ledger
from pageledger.workflows.submit import validated_submissions
from tests.compare import values
from tests.tables import (
    ago,
    append_export_file,
    entry,
    incident,
    landed,
    source,
    submission,
    threads,
)


def keys(count: int) -> list[str]:
    return [f"K{n}" for n in reversed(range(count))]


def test_splits_keys_into_pages_of_fifty_preserving_order(spark, export):
    expected_page_counts = {1: 1, 50: 1, 51: 2, 1000: 20}
    submissions = [
        submission(str(size), incident_ids=keys(size)) for size in expected_page_counts
    ]
    pages = values(
        intake.plan_request_pages(spark, export(submissions=submissions)),
        "request_id",
        "page_no",
        "page_keys",
    )
    for size, page_count in expected_page_counts.items():
        request_pages = [page for page in pages if page[0] == str(size)]
        assert [page[1] for page in request_pages] == list(range(page_count))
        assert [key for page in request_pages for key in page[2]] == keys(size)


@pytest.fixture
def inbox(export):
    valid_submission = submission(
        "good", incident_ids=["A", None, "A"], order_ids=["ignored"]
    )
    return export(
        source_registry=[source(batch_cap=2), source("resting", paused=True)],
        queue_entries=[entry(41, "earlier", "succeeded")],
        submissions=[
            valid_submission,
            valid_submission,
            submission("waits", "resting", order_ids=["O"]),
            submission("vague", status=["open"]),
            submission("lost", "Helpdesk", incident_ids=["A"]),
            submission("nameless", None, incident_ids=["A"]),
        ],
    )


def test_submit_writes_requests_jobs_and_queue_entries_idempotently(
    spark, inbox, store
):
    ledger = Ledger(spark, inbox, store)
    for _ in range(2):
        intake.submit_requests(spark, inbox, store)
        assert values(
            ledger.read("fetch_requests"), "request_id", "total_pages", "status"
        ) == [
            ("good", 2, "open"),
            ("waits", 1, "open"),
        ]
        jobs = values(
            ledger.read("page_jobs"),
            "request_id",
            "page_no",
            "page_payload",
            "attempts",
        )
        assert [
            (json.loads(payload), attempts) for _, _, payload, attempts in jobs
        ] == [
            ({"incident_ids": ["A", None]}, 0),
            ({"incident_ids": ["A"]}, 0),
            ({"order_ids": ["O"]}, 0),
        ]
        entry_ids = values(ledger.read("queue_entries"), "entry_id")
        assert entry_ids[0] == 41 and len(entry_ids) == len(set(entry_ids)) == 4
        rejected_df = validated_submissions(ledger).read(decision="rejected")
        assert values(rejected_df, "request_id", "outcome") == [
            ("lost", "unknown_source"),
            ("nameless", "unknown_source"),
            ("vague", "no_keys"),
        ]


@pytest.mark.parametrize("table", ["fetch_requests", "page_jobs", "queue_entries"])
def test_interrupted_submit_resumes_and_includes_new_submissions(
    spark, inbox, store, stopped_at, table
):
    with stopped_at(table):
        intake.submit_requests(spark, inbox, store)
    ledger = Ledger(spark, inbox, store)
    assert ledger.read("queue_entries").count() == 1

    append_export_file(
        inbox,
        "submissions",
        [submission("later", incident_ids=["B"]), submission("blank")],
    )
    intake.submit_requests(spark, inbox, store)
    assert values(ledger.read("page_jobs"), "request_id") == [
        "good",
        "good",
        "later",
        "waits",
    ]
    assert validated_submissions(ledger).read(decision="rejected").count() == 4
    assert queue_consistency_audit(spark, inbox, store).isEmpty()
    assert stored_plan_audit(spark, inbox, store).isEmpty()


def test_backfill_assigns_each_id_to_exactly_one_page(spark, export, store):
    ids = keys(1051)
    data_dir = export(incidents=[incident(key) for key in ids])
    for _ in range(2):
        pages_df = intake.plan_full_backfill(spark, data_dir, store)
    assert values(pages_df, "request_no", "page_no", "key_count")[-3:] == [
        (0, 19, 50),
        (1, 0, 50),
        (1, 1, 1),
    ]
    ledger = Ledger(spark, data_dir, store)
    payloads = values(
        ledger.read("page_jobs").filter("status = 'pending'"), "page_payload"
    )
    assert sum(
        sorted(json.loads(text)["incident_ids"] for text in payloads), []
    ) == sorted(ids)
    assert values(ledger.read("fetch_requests"), "total_pages") == [2, 20]
    assert stored_plan_audit(spark, data_dir, store).isEmpty()
    assert queue_consistency_audit(spark, data_dir, store).isEmpty()


def test_catch_up_plans_only_missing_or_stale_records(spark, export, store):
    data_dir = export(
        incidents=[incident(key) for key in ("level", "new", "stale", "grown")],
        incident_threads=threads("grown", 2),
        landing_rows=[
            landed("level", ""),
            landed("stale", None, updatedon=ago(days=2)),
            landed("grown", "grown-0"),
            landed("gone"),
        ],
    )
    intake.plan_catch_up(spark, data_dir, store)
    (payload,) = values(
        Ledger(spark, data_dir, store).read("page_jobs"), "page_payload"
    )
    assert json.loads(payload) == {"incident_ids": ["grown", "new", "stale"]}

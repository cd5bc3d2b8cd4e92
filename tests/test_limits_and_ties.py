"""Tests for boundary conditions and tie-breaking, with hand-computed expected results."""

import json
from datetime import UTC, date, datetime, timedelta

import pytest

from pageledger.plans import (
    audits,
    collection,
    event_log,
    intake,
    landing_reports,
    monitoring,
    service_levels,
    serving,
    source_profile,
)
from pageledger.streaming import alerts, ingest
from tests.compare import values
from tests.tables import (
    NOW,
    ago,
    entry,
    event,
    incident,
    job,
    landed,
    make_raw_write,
    request,
    source,
    threads,
    uri,
)

EPSILON_SECONDS = 1e-6


def at(seconds: float) -> datetime:
    """Return the timestamp one day before NOW, plus the given number of seconds."""
    return ago(days=1, seconds=-seconds)


def make_event_log(**histories: list[tuple[str, float]]) -> list[dict]:
    """Build job events with IDs from 1 in input order, each duplicated to simulate redelivery."""
    specs = [
        (job_id, *spec) for job_id, history in histories.items() for spec in history
    ]
    return 2 * [
        event(n, job_id, event_type, at(offset))
        for n, (job_id, event_type, offset) in enumerate(specs, 1)
    ]


def thread(thread_id: str, incident_id: str, created_at: datetime | None) -> dict:
    return {
        "thread_id": thread_id,
        "incident_id": incident_id,
        "created_at": created_at,
    }


def test_page_rows_are_numbered_by_incident_time_and_thread(spark, export):
    mixed_payload = json.dumps(
        {"incident_ids": ["C", "A", "A", None], "order_ids": ["O"]}
    )
    data_dir = export(
        incidents=[
            incident("A", order_id="O"),
            incident("B", order_id="O"),
            incident("C"),
        ],
        incident_threads=[
            *(thread(thread_id, "A", None) for thread_id in "ba"),
            *(thread(thread_id, "A", at(7200)) for thread_id in "dc"),
            thread("e", "A", at(0)),
            thread("f", "C", at(0)),
        ],
        page_jobs=[
            job("both", "dead", page_payload=mixed_payload),
            job("full", keys=["C"] * 50),
            job("over", keys=["C"] * 51),
            job("unmatched", keys=["a", "A "]),
        ],
    )
    rows_df = collection.fetch_page_rows(spark, data_dir)
    expected_order = [*zip("AAAAA", "ecdab"), ("B", None), ("C", "f")]
    assert values(rows_df, "job_id", "row_no", "id", "thread_id") == [
        *(
            ("both", row_no, *entity_key)
            for row_no, entity_key in enumerate(expected_order)
        ),
        ("full", 0, "C", "f"),
    ]


def test_both_payload_key_lists_count_towards_batch_cap(spark, export):
    payloads = {
        "cut": '{"incident_ids": ["A"]',
        "half sound": '{"incident_ids": "A", "order_ids": [null]}',
        "on the cap": json.dumps({"incident_ids": ["A"] * 49, "order_ids": [None]}),
        "over": json.dumps({"incident_ids": ["A"] * 50, "order_ids": [7]}),
    }
    jobs = [job(job_id, page_payload=payload) for job_id, payload in payloads.items()]
    assert values(intake.validate_page_payloads(spark, export(page_jobs=jobs))) == [
        ("cut", 0, 0, "keyless"),
        ("half sound", 0, 1, "ok"),
        ("on the cap", 49, 1, "ok"),
        ("over", 50, 1, "over_cap"),
    ]


def test_lease_deadline_is_inclusive_and_fifth_attempt_is_final(spark, export):
    events = make_event_log(
        saved=[("claimed", 10), ("loaded", 310)],
        late=[("claimed", 10), ("error", 20), ("released", 310 + EPSILON_SECONDS)],
        doomed=[("claimed", offset) for offset in (0, 0, 300, 600, 1000)],
        ends_now=[("claimed", 86_400 - 300)],
    )
    assert values(alerts.stream_lease_expiry(spark, export(job_events=events))) == [
        (3, "late", 1, at(310), "requeue"),
        (9, "doomed", 4, at(900), "requeue"),
        (10, "doomed", 5, at(1300), "dead"),
    ]


def test_load_deadline_is_inclusive(spark, export):
    events = make_event_log(
        late=[("raw_written", 5), ("loaded", 905 + EPSILON_SECONDS)],
        redone=[("raw_written", 5), ("loaded", 5 - EPSILON_SECONDS)],
        at_once=[("loaded", 5), ("raw_written", 5)],
        just_in_time=[("raw_written", 5), ("loaded", 905)],
        due_now=[("raw_written", 86_400 - 900)],
    )
    assert values(
        event_log.missed_load_deadlines(spark, export(job_events=events))
    ) == [
        (1, "late", at(5), at(905), True),
        (3, "redone", at(5), at(905), False),
    ]


@pytest.mark.parametrize(
    "serve", [serving.current_incident_rows, ingest.stream_current_rows]
)
def test_deduplication_ranks_by_version_then_ingestion_time_then_path(
    spark, export, serve
):
    rows = [
        landed("A", updatedon=at(1), _ingested_at=None, subject="newer version"),
        landed("A", updatedon=at(0), _ingested_at=NOW),
        landed("A", updatedon=None, _ingested_at=NOW),
        landed("A", "", name="a", _ingested_at=NOW, subject="later landing"),
        landed("A", "", name="z"),
        landed("A", None, name="z", subject="greater path"),
        landed("A", None, name="a"),
    ]
    assert values(serve(spark, export(landing_rows=rows)), "threads_id", "subject") == [
        (None, "greater path"),
        ("", "later landing"),
        ("t", "newer version"),
    ]


def test_version_history_is_contiguous_and_flags_late_arrivals(spark, export):
    rows = [
        landed("A", updatedon=at(0), _ingested_at=at(60), status_status="new"),
        landed(
            "A", "a", updatedon=at(10), _ingested_at=at(50), status_status="outranked"
        ),
        landed("A", "b", updatedon=at(10), _ingested_at=at(50), status_status="open"),
        landed("A", updatedon=at(9000), _ingested_at=at(50), status_status="closed"),
        landed("A", updatedon=None),
    ]
    assert values(
        serving.incident_version_history(spark, export(landing_rows=rows))
    ) == [
        ("A", 1, at(0), at(10), "new", None, at(60), True),
        ("A", 2, at(10), at(9000), "open", None, at(50), False),
        ("A", 3, at(9000), None, "closed", None, at(50), False),
    ]


def test_as_of_snapshot_excludes_rows_ingested_at_cutoff(spark, export):
    february, march, april = (
        datetime(2025, month, 1, tzinfo=UTC) for month in (2, 3, 4)
    )
    before_cutoff = february - timedelta(microseconds=1)
    rows = [
        landed("A", updatedon=at(1), _ingested_at=before_cutoff, status_status="first"),
        landed("A", updatedon=at(0), _ingested_at=february, status_status="outdated"),
        landed("A", updatedon=at(2), _ingested_at=march, status_status="second"),
        landed("A", updatedon=at(3), _ingested_at=None, status_status="undated"),
    ]
    snapshots_df = serving.current_rows_as_of(spark, export(landing_rows=rows))
    assert values(snapshots_df, "as_of", "status_status") == [
        (february, "first"),
        (march, "first"),
        (april, "second"),
    ]


def test_source_diff_classifies_each_entity(spark, export):
    versions = {
        "ahead": (None, at(0)),
        "in_sync": (None, None),
        "stale": (at(EPSILON_SECONDS), at(0)),
    }
    data_dir = export(
        incidents=[
            incident(name, updated_on=pair[0]) for name, pair in versions.items()
        ]
        + [incident("missing")],
        landing_rows=[
            landed(name, "", updatedon=pair[1]) for name, pair in versions.items()
        ]
        + [landed("gone", None)],
    )
    diff_df = landing_reports.source_vs_current_diff(spark, data_dir)
    assert values(diff_df, "id", "threads_id", "state") == [
        (name, None, name) for name in ("ahead", "gone", "in_sync", "missing", "stale")
    ]


def test_status_board_counts_distinct_live_workers(spark, export):
    ages = {1: 60 - EPSILON_SECONDS, 2: 60, 3: -5}
    data_dir = export(
        source_registry=[
            source(),
            source("resting", paused=True),
            source("never used"),
        ],
        page_jobs=[
            job("a"),
            job("b", "done"),
            job("c", "failed"),
            job("d", "dead", source="gone"),
        ],
        queue_entries=[
            *(entry(worker, "a", "succeeded", worker_id=worker) for worker in ages),
            entry(4, "b", worker_id=1),
            entry(5, "d", worker_id=1),
            entry(6, "d", worker_id=3, args="{"),
        ],
        worker_heartbeats=[
            {"worker_id": n, "beat_at": ago(seconds=s)} for n, s in ages.items()
        ],
    )
    assert values(monitoring.source_status_board(spark, data_dir)) == [
        ("gone", False, 0, 0, 0, 1, 1),
        ("helpdesk", False, 1, 0, 1, 0, 2),
        ("resting", True, 0, 0, 0, 0, 0),
    ]


def test_latency_percentiles_are_not_interpolated(spark, export):
    jobs = [
        job(
            str(s),
            "done",
            created_at=at(0),
            loaded_at=at(s),
            attempts=n,
            record_count=count,
        )
        for s, n, count in ((-1, 1, None), (2.5, 2, 3), (10, 1, 4), (100, 1, 0))
    ]
    jobs += [job("undated", "done"), job("failed", "failed", loaded_at=at(1))]
    assert values(
        service_levels.page_latency_by_day(spark, export(page_jobs=jobs))
    ) == [("helpdesk", date(2025, 4, 14), 4, 1, 7, 2.5, 100.0, 100.0)]


def test_fetch_time_regression_uses_only_writes_directly_after_claim(spark, export):
    fetches = {"a": (1, 3), "b": (2, 8), "c": (3, 7)}
    events = make_event_log(
        **{
            job_id: [("claimed", 0), ("raw_written", duration)]
            for job_id, (_, duration) in fetches.items()
        },
        broken=[("claimed", 0), ("error", 1), ("raw_written", 99)],
        alone=[("claimed", 0), ("raw_written", 1)],
    )
    jobs = [
        job(job_id, keys=["A"] * key_count)
        for job_id, (key_count, _) in fetches.items()
    ]
    jobs += [job("broken"), job("alone", source="quiet")]
    linear_fit, single_sample_fit = values(
        service_levels.fit_fetch_time(spark, export(job_events=events, page_jobs=jobs))
    )
    assert linear_fit[1:] == pytest.approx((3, 2, 2, 2**0.5))
    assert single_sample_fit == ("quiet", 1, None, None, None)


def test_claims_overlap_only_while_lease_is_active(spark, export):
    events = make_event_log(
        tied=[("claimed", 0), ("claimed", 0)],
        on_limit=[("claimed", 3500), ("raw_written", 3501), ("claimed", 3800)],
        expired=[("claimed", 0), ("claimed", 300 + EPSILON_SECONDS)],
        ended=[("claimed", 0), ("error", 1), ("claimed", 2)],
    )
    overlaps_df = event_log.overlapping_claims(spark, export(job_events=events))
    assert values(overlaps_df, "event_id", "earlier_event_id", "seconds_apart") == [
        (2, 1, 0),
        (5, 3, 300),
    ]


def test_pause_start_is_inclusive_and_overrides_simultaneous_resume(spark, export):
    toggles = ((False, 20), (True, 10), (False, 10), (True, 10), (None, 15))
    commands = [
        {"paused": paused, "issued_at": at(offset)} for paused, offset in toggles
    ]
    events = make_event_log(
        j=[
            ("claimed", offset)
            for offset in (10 - EPSILON_SECONDS, 10, 20 - EPSILON_SECONDS, 20)
        ]
    )
    data_dir = export(source_registry=[source(commands=commands)], job_events=events)
    violations_df = event_log.claims_during_pause(spark, data_dir)
    assert values(violations_df, "event_id", "paused_at") == [(2, at(10)), (3, at(10))]


def test_call_at_exact_min_interval_does_not_violate_rate_limit(spark, export):
    calls = [("w", 3599.5), ("w", 3600.5), ("w", 3601.25), ("v", 3600), (None, 3600)]
    events = [
        event(n, "j", "claimed", at(offset), owner=owner)
        for n, (owner, offset) in enumerate(calls)
    ]
    assert values(
        event_log.worker_call_spacing(spark, export(job_events=events * 2))
    ) == [
        ("helpdesk", "v", 1.0, 1, 0, None),
        ("helpdesk", "w", 1.0, 3, 1, 0.75),
    ]


def test_requested_keys_match_only_rows_from_same_page(spark, export):
    payload = json.dumps(
        {"incident_ids": ["A", "a", "B", "B", None], "order_ids": ["O", "A"]}
    )
    data_dir = export(
        incidents=[incident("A", order_id="O"), incident("B")],
        page_jobs=[job("j", "done", page_payload=payload), job("open", keys=["B"])],
        landing_rows=[landed("A", orderid="O"), landed("B", _page_no=1)],
    )
    unmatched_df = audits.unanswered_keys(spark, data_dir)
    assert values(unmatched_df, "key_field", "key_text", "known_to_source") == [
        ("incident_ids", "B", True),
        ("incident_ids", "a", False),
        ("order_ids", "A", False),
    ]


def test_busiest_incident_tie_is_broken_by_lowest_id(spark, export):
    thread_rows = [
        thread("a", "A", None),
        thread("c", "A", at(0)),
        thread("b", "A", at(0)),
    ]
    data_dir = export(
        incidents=[incident("A"), incident("B"), incident("C")],
        incident_threads=thread_rows + threads("B", 3) + threads("unknown", 9),
    )
    busiest_df = source_profile.busiest_incident_threads(spark, data_dir)
    assert values(busiest_df, "position", "thread_id") == [(1, "b"), (2, "c"), (3, "a")]
    assert values(
        source_profile.thread_histories(spark, data_dir), "id", "thread_ids"
    ) == [
        ("A", ["b", "c", "a"]),
        ("B", ["B-0", "B-1", "B-2"]),
        ("C", []),
    ]


def test_lineage_reports_overwrite_only_for_write_strictly_after_ingestion(
    spark, export
):
    ingested_at = {
        "same": at(0),
        "later": at(-EPSILON_SECONDS),
        "undated": None,
        "lost": at(0),
    }
    data_dir = export(
        landing_rows=[
            landed(name, name=name, _ingested_at=t) for name, t in ingested_at.items()
        ]
        * 2,
        raw_pages=[
            make_raw_write(name, b"{}", written_at=at(0))
            for name in list(ingested_at)[:3]
        ],
        raw_manifest=[
            {"raw_uri": uri(n), "job_id": n, "sha256": "ab"} for n in ("same", "lost")
        ],
        page_jobs=[job("same", owner="w")],
    )
    assert values(
        serving.current_row_lineage(spark, data_dir).drop("threads_id", "raw_uri")
    ) == [
        ("later", None, None, None, "overwritten"),
        ("lost", "lost", "ab", None, "no_object"),
        ("same", "same", "ab", "w", "present"),
        ("undated", None, None, None, "present"),
    ]


def test_backlog_counts_each_incident_once_by_latest_state(spark, export):
    def make_unresolved_row(incident_id: str, thread_id: str = "t", **columns) -> dict:
        return landed(incident_id, thread_id, status_statustype="UNRESOLVED", **columns)

    rows = [
        make_unresolved_row(
            "due now", "t1", resolutiondeadline=ago(days=1), agingscore=9
        ),
        make_unresolved_row(
            "due now", "t2", resolutiondeadline=NOW, agingscore=2, trackingid=""
        ),
        make_unresolved_row("overdue", resolutiondeadline=ago(seconds=EPSILON_SECONDS)),
        make_unresolved_row("elsewhere", queue=""),
        make_unresolved_row("resolved since", updatedon=None),
        landed("resolved since", "other", status_statustype="RESOLVED"),
    ]
    backlog_df = landing_reports.open_incident_backlog(
        spark, export(landing_rows=rows * 2)
    )
    assert values(backlog_df) == [(None, None, 2, 1, 1, 2), ("", None, 1, 0, 1, None)]


def test_version_is_attributed_to_first_request_that_ingested_it(spark, export):
    rows = [landed("A", name=name, _ingested_at=at(0)) for name in "bbc"]
    rows += [
        landed("A", name="a", _ingested_at=None),
        landed("A", name="c", updatedon=None),
    ]
    assert values(
        landing_reports.redundant_fetch_share(spark, export(landing_rows=rows))
    ) == [
        ("request-a", 1, 1, 0, 1.0),
        ("request-b", 2, 1, 1, 0.5),
        ("request-c", 2, 2, 1, 0.5),
    ]


def test_owner_counts_use_latest_request_even_without_jobs(spark, export):
    requests = [request("a"), request("b"), request("z", created_at=ago(days=1))]
    requests += [
        request("old", source="other"),
        request("new", source="other", created_at=NOW),
    ]
    owners = [
        ("a", "w"),
        ("b", "w"),
        ("b", "w"),
        ("b", "W"),
        ("b", None),
        ("z", "w"),
        ("old", "w"),
    ]
    jobs = [
        job(str(n), request_id=name, owner=owner)
        for n, (name, owner) in enumerate(owners)
    ]
    owners_df = monitoring.latest_request_owners(
        spark, export(fetch_requests=requests, page_jobs=jobs)
    )
    assert values(owners_df) == [
        ("helpdesk", "b", *row) for row in ((None, 1), ("W", 1), ("w", 2))
    ]


def test_hourly_backlog_uses_stored_timestamps_unadjusted(spark, export):
    jobs = [
        job(
            "loaded", "done", created_at=at(3600 - EPSILON_SECONDS), loaded_at=at(3600)
        ),
        job(
            "closed early", "done", created_at=at(3600), updated_at=at(-EPSILON_SECONDS)
        ),
        job("dead", "dead", created_at=at(0), loaded_at=at(0), updated_at=at(4 * 3600)),
        job("open", "failed", created_at=at(0), loaded_at=at(0)),
    ]
    assert values(
        service_levels.backlog_by_hour(spark, export(page_jobs=jobs)).drop("source")
    ) == [
        (at(-3600), 0, 1, -1),
        (at(0), 3, 0, 2),
        (at(3600), 1, 1, 2),
        (at(4 * 3600), 0, 1, 1),
    ]


def test_recovery_requires_load_after_last_error_with_same_signature(spark, export):
    events = [
        event(1, "recovers", "error", at(0), error_text=" HTTP  503 É\nmore"),
        event(2, "recovers", "loaded", at(EPSILON_SECONDS)),
        event(3, "ties", "error", at(0), error_text="http 5 É"),
        event(4, "ties", "error", at(9), error_text="http 500 É "),
        event(5, "ties", "loaded", at(9)),
        event(6, "ties", "error", at(1)),
    ]
    assert values(
        event_log.error_signatures(spark, export(job_events=events * 2)).drop("source")
    ) == [
        (None, 1, 1, 1, at(1)),
        ("http # É", 3, 2, 1, at(9)),
    ]


def test_source_profiles_are_case_sensitive_and_break_ties_in_binary_order(
    spark, export
):
    tracking_ids = {"a": "TRKA1", "B": "TRKA2", "c": "😀trka", "d": "", "e": None}
    issues = ["late", "late", None, "lost", "Lost"]
    thread_counts = {"a": 2, "B": 2, "c": 3, "d": 1, "unknown": 9}
    data_dir = export(
        incidents=[
            incident(key, tracking_id=tracking_id, issue_name=issue)
            for (key, tracking_id), issue in zip(tracking_ids.items(), issues)
        ],
        incident_threads=[
            row for key, n in thread_counts.items() for row in threads(key, n)
        ],
    )
    expected_prefixes = [
        (None, 1, 20.0),
        ("", 1, 20.0),
        ("TRKA", 2, 40.0),
        ("😀trk", 1, 20.0),
    ]
    assert (
        values(source_profile.tracking_prefix_counts(spark, data_dir))
        == expected_prefixes
    )
    expected_issues = [(None, 1, 4), ("Lost", 1, 2), ("late", 2, 1), ("lost", 1, 3)]
    assert values(source_profile.issue_mix(spark, data_dir)) == expected_issues
    expected_incidents = [("B", 2, 2), ("a", 2, 3), ("c", 3, 1)]
    assert (
        values(source_profile.multi_thread_incidents(spark, data_dir))
        == expected_incidents
    )

"""Test keyed changelogs with retractions, and streams that use them to avoid rescanning history."""

import json
from collections import Counter

from pageledger.operators import completions
from pageledger.operators.revisions import compute_changelog
from pageledger.storage.ledger import Ledger
from pageledger.storage.table import Table
from pageledger.streaming import alerts, meters
from pageledger.streaming.runner import AVAILABLE_NOW, StreamingJob
from tests.compare import values
from tests.tables import NOW, ago, append_export_file, event, request


def load(job_id: str, page_no: int, minutes_ago: int) -> dict:
    loaded_at = ago(minutes=minutes_ago)
    return event(
        1000 * minutes_ago + page_no, job_id, "loaded", loaded_at, page_no=page_no
    )


def test_changelog_emits_retractions_and_inserts_only_for_changed_keys(
    spark, export, store
):
    stream = StreamingJob(Ledger(spark, export(), store), "owners", AVAILABLE_NOW)
    large_id = 2**62

    def process_claims(*claims: tuple) -> Counter:
        rows = [
            event(n, job, "claimed", NOW, page_no=p, owner=owner)
            for job, p, n, owner in claims
        ]
        append_export_file(stream.ledger.data_dir, "job_events", rows)
        columns = ["job_id", "page_no", "event_id", "owner"]
        changes = Counter()
        events_df = stream.read("job_events").select(columns)
        changelog_df = compute_changelog(
            events_df, ["job_id"], rank=["event_id"], slot=["page_no"]
        )
        stream.run(
            changelog_df, lambda df, _: changes.update(values(df, *columns, "sign"))
        )
        return changes

    first = ("a", 0, large_id, "x")
    second = ("a", 1, 5, None)
    other = ("b", 0, 7, "")
    null_rank = ("c", 0, None, "x")
    stale = ("a", 0, 1, "y")
    assert process_claims(first, second, other, null_rank, stale) == Counter(
        (*row, 1) for row in (first, second, other)
    )
    newer = ("a", 0, large_id + 1, "z")
    assert process_claims(newer, other, ("b", 0, 6, "late")) == Counter(
        [(*first, -1), (*second, -1), (*newer, 1), (*second, 1)]
    )


def test_hot_job_events_are_deduplicated_before_shuffle(
    spark, export, store, monkeypatch
):
    data_dir = export(
        job_events=[event(n, "hot", "claimed", NOW) for n in range(25_000)]
    )
    events_df = (
        Ledger(spark, data_dir, store).read("job_events").select("job_id", "event_id")
    )
    shuffled_ids = []
    original_group_by = type(events_df).groupBy

    def spy_group_by(df, *cols):
        shuffled_ids.extend(json.loads(row)["event_id"] for row in values(df, "row"))
        return original_group_by(df, *cols)

    monkeypatch.setattr(type(events_df), "groupBy", spy_group_by)
    compute_changelog(events_df, ["job_id"], ["event_id"])
    assert shuffled_ids == [24_999]


def test_large_micro_batch_does_not_scan_job_states_or_notices(
    spark, export, store, monkeypatch
):
    ids = [f"j{n}" for n in range(100)]
    data_dir = export(
        fetch_requests=[
            request(f"request-{job_id}", 1 + n % 2) for n, job_id in enumerate(ids)
        ],
        job_events=[load(job_id, 0, 30) for job_id in ids],
    )
    job_args = (spark, data_dir, store)
    assert alerts.stream_request_completion(*job_args).count() == 50
    meters.stream_status_counts(*job_args)
    dead_events = [event(n, job_id, "dead", NOW) for n, job_id in enumerate(ids[:40])]
    append_export_file(
        data_dir, "job_events", [*(load(job_id, 1, 20) for job_id in ids), *dead_events]
    )

    original_scan, scanned_paths = Table._scan, set()

    def spy_scan(table: Table, *args):
        if spark.streams.active:
            scanned_paths.add(table.path.removeprefix(store))
        return original_scan(table, *args)

    monkeypatch.setattr(Table, "_scan", spy_scan)
    assert alerts.stream_request_completion(*job_args).count() == 100
    counts_df = meters.stream_status_counts(*job_args)
    assert values(counts_df, "status", "pages") == [("dead", 40), ("done", 60)]
    assert scanned_paths == {"/live_status_counts"}


def test_multi_section_request_emits_one_completion_notice_and_one_correction(
    spark, export, store, stopped_at
):
    num_pages = 2 * completions.PAGES_PER_SECTION + 1
    initial_events = [load("j", page_no, 50) for page_no in range(2, num_pages + 3)]
    data_dir = export(
        fetch_requests=[request("request-j", num_pages)], job_events=initial_events
    )
    job_args = (spark, data_dir, store)
    assert alerts.stream_request_completion(*job_args).isEmpty()

    append_export_file(data_dir, "job_events", [load("j", 0, 40), load("j", 1, 10)])
    with stopped_at("large_requests"):
        alerts.stream_request_completion(*job_args)
    append_export_file(
        data_dir, "job_events", [load("j", num_pages - 1, 55), load("j", 1, 5)]
    )
    alerts.stream_request_completion(*job_args)
    append_export_file(data_dir, "job_events", [load("j", 1, 45)])
    assert values(alerts.stream_request_completion(*job_args), "completed_at") == [
        ago(minutes=40)
    ]
    notice_history_df = spark.read.parquet(f"{store}/completion_notices")
    assert values(notice_history_df, "completed_at") == [
        ago(minutes=40),
        ago(minutes=10),
    ]

"""Tests for the health timeline, checked against a brute-force recomputation at every tick."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

from pageledger.storage.ledger import Ledger
from pageledger.streaming.health import health_timeline, stream_health_timeline
from pageledger.streaming.runner import TriggerConfig
from tests.compare import values
from tests.messy import generate_messy_tables
from tests.tables import NOW, ago, append_export_file, event

START = ago(minutes=40)


def compute_expected_health(
    tick: datetime, events: list[dict], heartbeats: list[dict]
) -> tuple:
    latest_states = {}
    write_ages = {}
    loaded_job_ids = set()
    for row in sorted(events, key=lambda row: (row["event_at"], row["event_id"])):
        event_type, age = row["event_type"], (tick - row["event_at"]).total_seconds()
        if age >= 0 and event_type in (
            "claimed",
            "loaded",
            "requeued",
            "released",
            "dead",
        ):
            latest_states[row["job_id"]] = event_type, age
        if age >= 0 and event_type == "raw_written":
            write_ages[row["job_id"]] = age
        if age >= 0 and event_type == "loaded":
            loaded_job_ids.add(row["job_id"])
    return (
        tick,
        sum(
            event_type == "claimed" and age > 300
            for event_type, age in latest_states.values()
        ),
        sum(
            age > 900 and job_id not in loaded_job_ids
            for job_id, age in write_ages.items()
        ),
        sum(event_type == "dead" for event_type, _ in latest_states.values()),
        len(
            {
                hb["worker_id"]
                for hb in heartbeats
                if 0 <= (tick - hb["beat_at"]).total_seconds() < 60
            }
        ),
    )


def test_timeline_matches_brute_force_after_late_data_and_restart(
    spark, export, store, stopped_at
):
    tables = generate_messy_tables(seed=3)
    events = tables["job_events"][:200]
    heartbeats = tables["worker_heartbeats"]
    data_dir = export(job_events=events[::2], worker_heartbeats=heartbeats[::2])
    stream_health_timeline(spark, data_dir, store, now=ago(minutes=9), start=START)

    append_export_file(data_dir, "job_events", events[1::2] + events[:9])
    append_export_file(data_dir, "worker_heartbeats", heartbeats[1::2])
    with stopped_at("health_timeline"):
        stream_health_timeline(spark, data_dir, store, start=START)
    timeline_df = stream_health_timeline(
        spark, data_dir, store, now=ago(minutes=-21), start=START
    )

    expected = [
        compute_expected_health(START + timedelta(minutes=2 * n), events, heartbeats)
        for n in range(31)
    ]
    assert values(timeline_df) == expected
    assert all(len(set(column)) > 2 for column in zip(*expected))


def test_late_event_rewrites_only_affected_ticks(spark, export, store, published):
    events = [
        event(1, "j", "claimed", ago(minutes=20)),
        event(3, "j", "loaded", ago(minutes=8)),
    ]
    run_args = (spark, export(job_events=events), store)
    stuck_df = stream_health_timeline(*run_args, start=START).filter("stuck = 1")
    assert values(stuck_df, "tick_at") == [ago(minutes=age) for age in (14, 12, 10)]

    append_export_file(
        run_args[1], "job_events", [event(2, "j", "requeued", ago(minutes=12))]
    )
    assert stream_health_timeline(*run_args, start=START).count() == 21
    corrected_ticks = values(published("health_timeline"), "tick_at", "stuck")
    assert corrected_ticks == [(ago(minutes=12), 0), (ago(minutes=10), 0)]


def test_worker_counted_once_when_ticks_are_more_frequent_than_heartbeats(
    spark, export, store
):
    ages = [2430, *range(2400, 900, -25), 700, 640, 100]
    heartbeats = [
        {"worker_id": n, "beat_at": ago(seconds=age + n)}
        for age in ages
        for n in (0, 7)
    ]
    tick_options = {"start": START, "every": timedelta(seconds=5)}
    run_args = (spark, export(worker_heartbeats=heartbeats[::3]), store)
    stream_health_timeline(*run_args, **tick_options)
    append_export_file(run_args[1], "worker_heartbeats", heartbeats)
    assert values(stream_health_timeline(*run_args, **tick_options)) == [
        compute_expected_health(START + n * tick_options["every"], [], heartbeats)
        for n in range(481)
    ]
    store_dirs = {folder.name for folder in Path(store).iterdir()}
    assert store_dirs == {"checkpoints", "health_steps", "health_timeline"}


def test_idle_stream_publishes_each_tick_when_due(spark, export, store, monkeypatch):
    clock_times = iter([NOW, ago(seconds=-119)])
    monkeypatch.setattr(
        TriggerConfig, "clock", lambda *_: next(clock_times, ago(minutes=-2))
    )
    ledger = Ledger(
        spark, export(job_events=[event(1, "j", "claimed", ago(minutes=4))]), store
    )
    options = {"pace": TriggerConfig("100 milliseconds"), "start": NOW}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_health_timeline, spark, ledger.data_dir, store, **options
        )
        deadline, ticks = time.monotonic() + 120, []
        try:
            while len(ticks) < 2 and not future.done() and time.monotonic() < deadline:
                time.sleep(0.5)
                ticks = values(health_timeline(ledger).read(), "tick_at", "stuck")
        finally:
            for query in spark.streams.active:
                query.stop()
    assert ticks == [(NOW, 0), (ago(minutes=-2), 1)]
    assert len(list(Path(store).glob("health_timeline/_commits/[0-9]*"))) == 2

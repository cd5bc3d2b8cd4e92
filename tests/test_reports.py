"""Test the side outputs that reporting jobs publish in addition to their returned rows."""

import json
from datetime import datetime

import pytest

from pageledger.plans import audits, monitoring, raw_checks, source_profile
from tests.compare import values
from tests.tables import (
    ago,
    body,
    incident,
    job,
    landed,
    make_raw_write,
    request,
    threads,
    uri,
)


def test_dead_letters_round_trip_through_json(spark, export, store, published_json):
    updated_at = ago(microseconds=1)
    jobs = [
        job("b", "dead", updated_at=updated_at, last_error='a "b"\n'),
        job("a", "dead"),
        job("c", "failed"),
    ]
    monitoring.dead_letter_report(spark, export(page_jobs=jobs), store)
    first, second = sorted(
        published_json("dead_letters"), key=lambda row: row["position"]
    )
    assert first["job_id"] == "a" and first["last_error"] is None
    assert second["last_error"] == 'a "b"\n'
    assert datetime.fromisoformat(second["updated_at"]) == updated_at
    assert published_json("dead_total") == [{"dead": 2}]


def test_shorter_grace_period_only_adds_unloaded_pages(
    spark, export, store, published_json
):
    jobs = [
        job(str(age), "in_progress", raw_written_at=ago(minutes=age))
        for age in (5, 15, 60)
    ]
    data_dir = export(page_jobs=jobs)
    for minutes, expected_job_ids in ((15, ["60"]), (0, ["60", "15", "5"])):
        df = monitoring.reconcile_unloaded_pages(
            spark, data_dir, store, grace_minutes=minutes
        )
        assert values(df, "position", "job_id") == list(enumerate(expected_job_ids, 1))
        assert published_json("unloaded_total") == [{"unloaded": len(expected_job_ids)}]
    with pytest.raises(ValueError):
        monitoring.reconcile_unloaded_pages(spark, data_dir, grace_minutes=-1)


def test_status_counts_are_nested_by_source(spark, export, store, published_json):
    data_dir = export(
        page_jobs=[job("a"), job("b"), job("c", "done"), job("d", source="other")]
    )
    monitoring.source_status_counts(spark, data_dir, store)
    assert published_json("status_counts") == [
        {"counts": {"helpdesk": {"pending": 2, "done": 1}, "other": {"pending": 1}}}
    ]
    request_counts_df = monitoring.request_status_counts(
        spark, data_dir, request_id="request-c"
    )
    assert values(request_counts_df) == [("request-c", "done", 1)]


def test_health_report_returns_zeros_for_idle_service(spark, export):
    assert values(monitoring.health_detail(spark, export())) == [(0, 0, 0, 0, 0)]


def test_health_report_publishes_worker_and_job_details(
    spark, export, store, published
):
    heartbeats = [{"worker_id": 7, "beat_at": ago(seconds=age)} for age in (1.5, 90)]
    monitoring.health_detail(
        spark, export(page_jobs=[job("a")], worker_heartbeats=heartbeats), store
    )
    assert values(published("health_workers"), "worker_id", "age_seconds") == [(7, 1.5)]
    assert values(published("health_job_counts"), "status", "pages") == [("pending", 1)]


def test_constraint_violations_include_check_name_and_row_key(
    spark, export, store, published
):
    conflicting_jobs = [job("a", request_id="r"), job("b", "paused", request_id="r")]
    data_dir = export(fetch_requests=[request("r")], page_jobs=conflicting_jobs)
    assert audits.table_constraint_checks(spark, data_dir, store).count() == 9
    violations = values(published("constraint_violations"), "check_name", "row_key")
    assert [(name, json.loads(key)["job_id"]) for name, key in violations] == [
        ("job_page_unique", "a"),
        ("job_page_unique", "b"),
        ("job_status", "b"),
    ]


@pytest.mark.parametrize(("families", "missing"), [("ABC", []), ("AAC", ["TRKB"])])
def test_quality_gate_reports_missing_prefixes(
    spark, export, store, published_json, families, missing
):
    tracking_ids = [None, *(f"TRK{family}1" for family in families * 3)]
    data_dir = export(
        incidents=[
            incident(str(n), tracking_id=value) for n, value in enumerate(tracking_ids)
        ],
        incident_threads=threads("0", 25),
    )
    source_profile.source_quality_gate(spark, data_dir, store)
    (result,) = published_json("quality_verdict")
    assert (result["passed"], result["missing_prefixes"]) == (not missing, missing)


def test_output_is_partitioned_by_route(spark, export, store, published):
    rows = [
        incident("a"),
        incident("b", tracking_id="TRK"),
        incident("c", tracking_id="trk"),
    ]
    source_profile.route_by_tracking_id(spark, export(incidents=rows), store)
    files = values(published("incident_routes"), "id", "_metadata.file_path")
    assert [(incident_id, path.split("/")[-2]) for incident_id, path in files] == [
        ("a", "route=needs_lookup"),
        ("b", "route=house_carrier"),
        ("c", "route=other"),
    ]


def test_detects_content_mismatch_when_row_counts_match(spark, export):
    records = [{"id": key, "subject": "as sent"} for key in "AB"]
    rows = [landed(key, None, updatedon=None, subject="as sent") for key in "AA"]
    rows += [
        landed("B", None, updatedon=None, subject="edited"),
        landed("C", name="expired"),
    ]
    writes = [make_raw_write("j", body(*records)), make_raw_write("empty", body())]
    result_df = raw_checks.verify_landed_content(
        spark, export(raw_pages=writes, landing_rows=rows)
    )
    assert values(result_df) == [(uri("empty"), 0, 0, 0), (uri("j"), 1, 1, 1)]


def test_counts_id_collisions_from_precision_loss(spark, export):
    ids = [7, 7, None, 2**53, 2**53 + 1, 2**63 - 1]
    rows = [incident(str(n), order_item_id=value) for n, value in enumerate(ids)]
    precision_loss_df = source_profile.id_precision_loss(spark, export(incidents=rows))
    assert values(precision_loss_df) == [("orderitemid", 4, 2, 2)]

"""Tests for schema evolution, page recovery and follow-up lookups. Edge-case bodies are synthetic."""

from hashlib import sha256
from pathlib import Path

import pytest

from pageledger.plans import audits, follow_up, mending, raw_zone, serving
from pageledger.sources.storefront import STOREFRONT
from pageledger.sources.tracking import TRACKING_LOOKUP
from pageledger.storage.ledger import Ledger
from tests.compare import values
from tests.tables import (
    NOW,
    ago,
    body,
    append_export_file,
    incident,
    job,
    landed,
    make_raw_write,
    threads,
    uri,
)

VIEW = "helpdesk_core_incidents_current"


def make_body_with_fields(fields_json: str) -> bytes:
    return f'{{"incidents": [{{"id": "A", {fields_json}}}]}}'.encode()


def test_new_fields_become_columns_without_rewriting_existing_files(
    spark, export, store
):
    extended_body = body(
        {"id": "A", "threads.id": "t", "Sla.Tier": "gold", "agingScore": 3}, {"id": "B"}
    )
    data_dir = export(
        raw_pages=[
            make_raw_write("plain", body({"id": "P"})),
            *[make_raw_write("wider", extended_body)] * 2,
        ]
        + [make_raw_write("j", make_body_with_fields('"landed_before": 1'))],
        landing_rows=[landed("E")],
    )
    run_args = (spark, data_dir, store)
    raw_zone.load_raw_zone(*run_args)
    files = {
        file: file.read_bytes()
        for file in Path(store).glob("helpdesk_raw_*/**/*.parquet")
    }

    new_fields_df = mending.adopt_new_export_fields(*run_args)
    assert values(new_fields_df) == [(uri("wider"), 0, "sla_tier", "A", "t", "gold")]
    expected = [
        ("A", 3, "gold"),
        ("B", None, None),
        ("E", None, None),
        ("P", None, None),
    ]
    assert values(spark.table(VIEW), "id", "agingscore", "sla_tier") == expected
    assert files and all(
        file.read_bytes() == content for file, content in files.items()
    )

    assert mending.adopt_new_export_fields(*run_args).isEmpty()
    assert (spark.table(VIEW).count(), len(spark.table(VIEW).columns)) == (4, 40)

    edge_case_names = [
        "123",
        "_place",
        "commit",
        "ingested_day",
        "record_no",
        "schema",
        "value_text",
    ]
    later_body = body({"id": "L", **{name: name for name in edge_case_names}})
    append_export_file(data_dir, "raw_pages", [make_raw_write("later", later_body)])
    assert (
        values(mending.adopt_new_export_fields(*run_args), "value_text")
        == edge_case_names
    )
    assert len(serving.current_incident_rows(*run_args).columns) == 39
    view_df = spark.table(VIEW).filter("id IN ('A', 'L')")
    assert values(view_df, "sla_tier", *edge_case_names) == [
        (None, *edge_case_names),
        ("gold", *[None] * 7),
    ]


def test_schema_evolution_reports_quarantine_reasons_and_preserves_values(
    spark, export, store, published
):
    rejections = {
        '"ORDERID": 1': "column_taken",
        '"issue_name": 1': "column_taken",
        '"_raw.uri": 1': "column_taken",
        '"a.b": 1, "A_b": 2': "name_repeated",
        '"twice": 1, "twice": 1': "name_repeated",
        '"": 1': "name_unusable",
        '"É": 1': "name_unusable",
        '"line\\n": 1': "name_unusable",
    }
    unloadable_fields = [
        '"fine": 1, "agingScore": "3"',
        '"fine": 1}, {"fine": 2',
        '"fine": 01',
    ]
    literals = [
        "1E400",
        "-0.10000000000000000000001",
        "true",
        '{"k":[1.50,"7",null],"k":"\\"1"}',
    ]
    json_values = [*literals, '"12"', '"say \\"1\\", \\\\"', "null"]
    valid_fields = ", ".join(f'"v{n}": {value}' for n, value in enumerate(json_values))
    fragments = [valid_fields, *rejections, *unloadable_fields]
    data_dir = export(
        raw_pages=[
            make_raw_write(str(n), make_body_with_fields(text))
            for n, text in enumerate(fragments)
        ]
    )

    with pytest.raises(ValueError, match="more than 6 new fields"):
        mending.adopt_new_export_fields(spark, data_dir, store, max_new_columns=6)
    new_fields_df = mending.adopt_new_export_fields(spark, data_dir, store)
    actual_values = [
        text for _, text in values(new_fields_df, "column_name", "value_text")
    ]
    assert actual_values == [*literals, "12", 'say "1", \\', None]
    quarantined = dict(values(published("adoption_quarantine"), "body", "verdict"))
    assert quarantined == {
        make_body_with_fields(text): reason for text, reason in rejections.items()
    }


def test_replay_keeps_only_ids_that_are_exact_integers(spark, export):
    valid_ids = {
        "12.0": 12,
        "1.2E7": 12_000_000,
        "1200e-2": 12,
        "-0.0": 0,
        "0E99": 0,
        "0.05E2": 5,
    }
    valid_ids[f"9007199254740993.{'0' * 40}"] = 2**53 + 1
    invalid_ids = [f"9007199254740993.{'0' * n}1" for n in (19, 40)] + [
        "1201e-2",
        "1E19",
        "1E-400",
    ]
    literals = [*valid_ids, *invalid_ids]
    records = ", ".join(
        f'{{"id": "A", "orderItemId": {literal}}}' for literal in literals
    )
    data_dir = export(
        raw_pages=[make_raw_write("j", f'{{"incidents": [{records}]}}'.encode())]
    )
    replayed = values(
        raw_zone.replay_raw_zone(spark, data_dir), "record_no", "orderitemid"
    )
    assert replayed == list(enumerate(map(valid_ids.get, literals)))


def test_damaged_pages_are_restored_or_requeued_once(
    spark, export, store, published, stopped_at
):
    content = body(
        *({"id": "A", "threads.id": thread_id} for thread_id in (None, "", "", "t"))
    )
    raw_bodies = {
        "whole": content,
        "short": content,
        "unlisted": content,
        "broken": b"<html>",
    }
    manifest_bodies = {**raw_bodies, "altered": content}
    del manifest_bodies["unlisted"]
    write_times = {
        "old": ago(days=91),
        "old_short": ago(days=91),
        "on_limit": ago(days=90),
    }
    data_dir = export(
        page_jobs=[
            job(
                name,
                "done",
                raw_uri=uri(name),
                raw_written_at=write_times.get(name),
                record_count=1,
            )
            for name in (*raw_bodies, "altered", *write_times)
        ],
        raw_pages=[make_raw_write(name, data) for name, data in raw_bodies.items()]
        + [
            make_raw_write("altered", content),
            make_raw_write("altered", content.lower(), written_at=NOW),
        ],
        raw_manifest=[
            {
                "raw_uri": uri(name),
                "byte_size": len(data),
                "sha256": sha256(data).hexdigest(),
            }
            for name, data in manifest_bodies.items()
        ],
        landing_rows=[landed("A", thread_id, "whole") for thread_id in (None, "", "t")]
        + [landed("A", None, name) for name in ("short", "short", "old", "on_limit")],
    )
    assert values(mending.restore_damaged_pages(spark, data_dir)) == [
        ("altered", "recollect", 0, 0),
        ("broken", "recollect", 0, 0),
        ("old", "expired", 0, 1),
        ("old_short", "recollect", 0, 0),
        ("on_limit", "recollect", 0, 1),
        ("short", "reloaded", 3, 3),
        ("unlisted", "recollect", 0, 0),
        ("whole", "intact", 0, 3),
    ]

    with stopped_at("page_jobs"):
        mending.restore_damaged_pages(spark, data_dir, store)
    assert "reloaded" not in values(
        mending.restore_damaged_pages(spark, data_dir, store), "action"
    )
    expected_reasons = ["altered", "missing", "missing", "unlisted", "unloadable"]
    assert values(published("pages_to_recollect"), "reason") == expected_reasons
    ledger = Ledger(spark, data_dir, store)
    pending_jobs_df = ledger.read("page_jobs").filter("status = 'pending'")
    assert values(pending_jobs_df, "page_payload") == [job("j")["page_payload"]] * 5
    assert (
        ledger.read("landing_rows").count(),
        ledger.read("queue_entries").count(),
    ) == (10, 5)
    assert audits.queue_consistency_audit(spark, data_dir, store).isEmpty()


def test_mixed_source_recovery_reconciles_record_counts(
    spark, export, store, published
):
    data_dir = export(
        incidents=[incident("A"), incident("B")],
        incident_threads=threads("A", 2),
        customer=[{"c_custkey": key} for key in range(51)],
        orders=[{"o_orderkey": key, "o_custkey": 9} for key in (1, 2)],
        lineitem=[{"l_orderkey": 1, "l_linenumber": 1}] * 2,
    )
    run_args = (spark, data_dir, store)
    for _ in range(2):
        assert values(mending.recover_mixed_sources(*run_args)) == [
            ("helpdesk", 0, ago(minutes=-5), "done", 3, 3, 3),
            ("storefront", 0, ago(minutes=-10), "done", 3, 3, 2),
            ("storefront", 1, ago(minutes=-10), "done", 0, 0, 0),
        ]
    assert published("unloaded_after_repair").isEmpty()
    assert values(spark.table(STOREFRONT.current_view), "o_orderkey") == [1, 2]
    assert values(audits.request_conservation_audit(*run_args), "balanced") == [
        True,
        True,
    ]
    assert values(audits.page_load_audit(*run_args), "verdict") == ["ok"] * 3


def test_missing_tracking_lookup_is_idempotent_and_records_lineage(
    spark, export, store, stopped_at
):
    shipments = [
        ("one", "P1"),
        ("one", "P1"),
        ("one", ""),
        ("two", "P1"),
        ("two", "p1"),
        ("0", None),
    ]
    data_dir = export(
        incidents=[
            incident(str(n), order_id=order_id, tracking_id=tracking_id)
            for n, (order_id, tracking_id) in enumerate(shipments)
        ],
        incident_threads=threads("0", 2),
        landing_rows=[
            landed(f"of {o}", orderid=o) for o in ("one", "two", "0", "gone", "", None)
        ]
        + [landed("of one", "older", trackingid="P0", updatedon=None)]
        + [landed("blank", orderid="one", trackingid="")],
    )
    run_args = (spark, data_dir, store)
    with stopped_at("raw_manifest", 2):
        follow_up.look_up_missing_tracking(*run_args)
    for _ in range(2):
        assert values(follow_up.look_up_missing_tracking(*run_args).drop("id")) == [
            (None, None, 0, 0, "no_order", None),
            ("", None, 0, 0, "no_order", None),
            ("0", 0, 1, 0, "not_found", None),
            ("gone", 0, 0, 0, "not_found", None),
            ("one", 0, 4, 1, "found", "P1"),
            ("two", 0, 2, 2, "ambiguous", None),
        ]
    ledger = Ledger(*run_args)
    assert values(ledger.read("page_jobs"), "status", "attempts") == [("done", 1)]
    assert ledger.landing(TRACKING_LOOKUP).read().count() == 7
    assert (
        ledger.read("raw_manifest")
        .first()
        .raw_uri.startswith("raw/source=tracking_lookup/")
    )
    assert not ledger.table("landing_rows").commits()


def test_tracking_lookup_creates_no_request_without_order_ids(spark, export, store):
    run_args = (spark, export(landing_rows=[landed("A")]), store)
    assert values(follow_up.look_up_missing_tracking(*run_args), "outcome") == [
        "no_order"
    ]
    assert Ledger(*run_args).read("fetch_requests").isEmpty()

"""Tests that shared jobs process each page using its own source definition."""

from dataclasses import replace
from datetime import timedelta

import pytest

from pageledger.plans import audits, collection, intake, raw_checks, raw_zone, recovery
from pageledger.sources import registry
from pageledger.sources.storefront import STOREFRONT
from pageledger.storage.ledger import Ledger
from pageledger.streaming import ingest
from tests.compare import values
from tests.tables import ago, incident, job, source, submission


@pytest.fixture
def on_store(spark, export, store):
    data_dir = export(
        source_registry=[source(), source("storefront")],
        submissions=[
            submission("incidents", incident_ids=["A"]),
            submission("orders", "storefront", customer_keys=[7]),
        ],
        incidents=[incident("A")],
        orders=[{"o_orderkey": key, "o_custkey": 7} for key in (1, 2)],
    )
    return spark, data_dir, store


@pytest.mark.parametrize(
    "finish", [raw_zone.repair_unloaded_pages, collection.resume_after_stop]
)
def test_interrupted_pages_are_recovered_into_per_source_tables(
    on_store, stopped_at, finish
):
    intake.submit_requests(*on_store)
    with stopped_at("helpdesk_raw_incidents"):
        collection.work_open_pages(*on_store)
    finish(*on_store, now=ago(hours=-1))

    ledger = Ledger(*on_store)
    assert values(ledger.read("page_jobs"), "status", "record_count") == [
        ("done", 1),
        ("done", 2),
    ]
    assert values(ledger.landing(STOREFRONT).read(), "o_orderkey") == [1, 2]
    audit_df = audits.request_conservation_audit(*on_store)
    assert values(audit_df, "landed_records", "balanced") == [(1, True), (2, True)]
    assert audits.stored_plan_audit(*on_store).isEmpty()


def test_raw_bodies_are_validated_and_loaded_per_source(
    spark, store, on_store, stopped_at
):
    with stopped_at("helpdesk_raw_incidents"):
        collection.collect_end_to_end(*on_store)
    triage_df = raw_checks.triage_raw_objects(*on_store)
    assert values(triage_df, "verdict", "records") == [("ok", 1), ("ok", 2)]

    for expected_appended_ids in (["A"], []):
        assert values(raw_zone.load_raw_zone(*on_store), "id") == expected_appended_ids
        assert values(Ledger(*on_store).landing(STOREFRONT).read(), "o_orderkey") == [
            1,
            2,
        ]
    assert values(raw_checks.verify_landed_content(*on_store), "faithful") == [1, 2]
    assert values(
        raw_zone.replay_raw_zone(*on_store, source="storefront"), "o_orderkey"
    ) == [1, 2]

    assert values(ingest.stream_raw_to_landing(*on_store), "id") == ["A"]
    streamed_df = spark.read.parquet(f"{store}/storefront_raw_orders_streamed")
    assert values(streamed_df, "o_orderkey") == [1, 2]


def test_redrive_uses_source_specific_key_lists(spark, export):
    orders_job = job(
        "orders", "dead", source="storefront", page_payload='{"customer_keys": [7]}'
    )
    pages_df = recovery.redrive_dead_pages(
        spark, export(page_jobs=[job("incidents", "dead"), orders_job])
    )
    assert values(pages_df) == [
        ("helpdesk", "incident_ids", 0, ["A"]),
        ("storefront", "customer_keys", 0, ["7"]),
    ]


def test_lease_duration_is_configured_per_source(spark, export, monkeypatch):
    monkeypatch.setattr(
        registry, "_OTHERS", [replace(STOREFRONT, lease=timedelta(hours=1))]
    )
    data_dir = export(
        source_registry=[source(), source("storefront")],
        page_jobs=[job("incidents"), job("orders", source="storefront")],
    )
    claims_df = recovery.claim_pending_pages(spark, data_dir)
    assert values(claims_df, "lease_expires_at") == [ago(minutes=-5), ago(hours=-1)]

"""Tests for deliveries and the source index: correctness, file pruning and incremental writes."""

import re

import pytest

from pageledger.plans import collection, delivery
from pageledger.sources.helpdesk import HELPDESK
from pageledger.storage.key_index import KeyIndex
from pageledger.storage.ledger import Ledger
from tests.compare import assert_tables_equal, values
from tests.tables import (
    NOW,
    append_export_file,
    incident,
    job,
    landed,
    request,
    threads,
    write_export,
)


def get_scanned_buckets(df) -> set[str]:
    return {
        re.search(r"bucket=(\d+)", file)[1]
        for file in df.inputFiles()
        if "bucket=" in file
    }


def test_rerun_replaces_only_changed_deliveries(spark, export, store, stopped_at):
    query_specs = {
        "ids": '{"incident_ids": ["A", "A", null, "gone"], "order_ids": ["o2"]}',
        "orders": '{"incident_ids": [], "order_ids": ["o2", "former"]}',
        "unreadable": '{"incident_ids": ["A"',
        "running": '{"incident_ids": ["A"]}',
        "jobless": '{"incident_ids": ["A"]}',
    }
    statuses = {
        "ids": "done",
        "orders": "dead",
        "unreadable": "done",
        "running": "failed",
    }
    data_dir = export(
        fetch_requests=[
            request(name, query_spec=text) for name, text in query_specs.items()
        ],
        page_jobs=[
            job(name, status, request_id=name) for name, status in statuses.items()
        ],
        landing_rows=[landed("A", None), landed("A", ""), landed("B", orderid="o2")] * 2
        + [landed("A", None, "old", orderid="former", updatedon=None)],
    )
    job_args = (spark, data_dir, store)
    columns = ("request_id", "complete", "id", "threads_id")
    ids_request_rows = [("ids", True, "A", None), ("ids", True, "A", "")]
    with stopped_at("delivery_receipts"):
        delivery.deliver_request_results(*job_args)
    delivered_df = delivery.deliver_request_results(*job_args)
    assert values(delivered_df, *columns) == [
        *ids_request_rows,
        ("orders", False, "B", "t"),
    ]
    assert (
        delivery.deliver_request_results(*job_args).inputFiles()
        == delivered_df.inputFiles()
    )

    ids_request_df = delivery.request_results(*job_args, request_id="ids")
    assert values(ids_request_df, *columns) == ids_request_rows
    assert (
        len(get_scanned_buckets(ids_request_df))
        == 1
        < len(get_scanned_buckets(delivered_df))
    )

    append_export_file(
        data_dir,
        "landing_rows",
        [landed("B", name="new", orderid="moved", updatedon=NOW)],
    )
    rerun_df = delivery.deliver_request_results(*job_args)
    assert values(rerun_df, *columns) == ids_request_rows and set(
        ids_request_df.inputFiles()
    ) < set(rerun_df.inputFiles())
    receipts_df = delivery.delivery_receipts(Ledger(*job_args)).read()
    assert values(receipts_df, "request_id", "rows") == [
        ("ids", 2),
        ("orders", 0),
        ("unreadable", 0),
    ]


def test_index_lookup_prunes_files_and_needs_no_source_data(
    spark, export, store, tmp_path
):
    incident_ids = [f"i{n}" for n in range(1500)]
    data_dir = export(
        incidents=[
            incident(incident_id, order_id=f"o{n // 2}")
            for n, incident_id in enumerate(incident_ids)
        ],
        incident_threads=[
            thread
            for incident_id in incident_ids[1:]
            for thread in threads(incident_id, 2)
        ],
    )
    all_files = delivery.index_source_keys(spark, data_dir, store).inputFiles()
    index = KeyIndex(Ledger(spark, data_dir, store), HELPDESK)
    matched_df = index.find(
        id=[*incident_ids[:46], "i0", None], order_id=["o0", "o700"]
    )
    assert (
        matched_df.columns == HELPDESK.landing_names
        and matched_df.count() == 48 * 2 - 1
    )
    for table in ("incidents", "incident_threads"):
        assert sum(f"/{table}/" in file for file in all_files) == 128
        assert 0 < sum(f"/{table}/" in file for file in matched_df.inputFiles()) <= 48
    with pytest.raises(ValueError, match="not indexed by subject"):
        index.find(subject=["x"])

    empty_source_dir = write_export(
        tmp_path / "sourceless", page_jobs=[job("j", keys=incident_ids[:50])]
    )
    processed_df = collection.work_open_pages(
        spark, empty_source_dir, store, use_index=True
    )
    assert values(processed_df, "record_count") == [99]


def test_incremental_refresh_matches_full_rebuild(
    spark, export, store, tmp_path, stopped_at
):
    old_incidents = [
        incident(f"i{n}", order_id=f"o{n}", issue_name="hot") for n in range(60)
    ]
    old_threads = [thread for row in old_incidents for thread in threads(row["id"], 1)]
    data_dir = export(incidents=old_incidents, incident_threads=old_threads)
    old_files = delivery.index_source_keys(
        spark, data_dir, store, buckets=16
    ).inputFiles()

    def write_updated_export(name: str, order_id: str) -> str:
        new_incidents = [
            incident("new", tracking_id=""),
            {**old_incidents[1], "order_id": order_id},
            *old_incidents[2:],
        ]
        new_threads = [
            *old_threads[:2],
            {**old_threads[2], "incident_id": "new"},
            *old_threads[4:],
        ]
        return write_export(
            tmp_path / name, incidents=new_incidents, incident_threads=new_threads
        )

    with stopped_at("incidents"):
        delivery.index_source_keys(
            spark, write_updated_export("passing", "passing"), store
        )
    final_dir = write_updated_export("final", "final")
    refreshed_df = delivery.index_source_keys(spark, final_dir, store)
    assert_tables_equal(
        refreshed_df, delivery.index_source_keys(spark, final_dir, buckets=2)
    )
    assert len(set(old_files) & set(refreshed_df.inputFiles())) > len(old_files) / 2

    index = KeyIndex(Ledger(spark, final_dir, store), HELPDESK)
    assert values(
        index.find(id=["i0"], order_id=["o1", "passing", "o2"]), "id", "threads_id"
    ) == [("i2", None)]
    original_tables = Ledger(spark, data_dir).source_tables(HELPDESK)
    index.refresh(*original_tables, only=spark.sql("SELECT 'i1'"))
    assert values(index.find(id=["i0"], order_id=["o1"]), "id") == ["i1"]

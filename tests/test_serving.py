"""Tests for the current view and the materialized tables derived from the landing table."""

from datetime import date

import pyarrow.parquet as pq

from pageledger.plans import serving
from pageledger.storage.ledger import Ledger
from tests.compare import assert_tables_equal, values
from tests.tables import NOW, ago, append_export_file, landed


def test_current_view_keeps_all_threads_and_ignores_late_stale_version(spark, export):
    rows = [
        landed("A", "t1", subject="new"),
        landed("A", "t1", subject="old", updatedon=ago(days=9), _ingested_at=NOW),
        landed("A", "t1", subject="undated", updatedon=None, _ingested_at=ago(days=3)),
        landed("A", "t2"),
        landed("A", None),
        landed("A", ""),
    ]
    serving.current_incident_rows(spark, export(landing_rows=rows * 2))
    view_df = spark.sql(
        "SELECT threads_id, subject FROM helpdesk_core_incidents_current"
    )
    assert values(view_df) == [(None, None), ("", None), ("t1", "new"), ("t2", None)]


def test_merge_is_resumable_and_idempotent(spark, export, store, published, stopped_at):
    def make_version(age_days: int, ingested_days_ago: int) -> dict:
        return landed(
            "A", updatedon=ago(days=age_days), _ingested_at=ago(days=ingested_days_ago)
        )

    data_dir = export(
        landing_rows=[make_version(80, 70), make_version(50, 40), make_version(99, 1)]
    )
    table_name = "helpdesk_core_incidents_current_merged"
    with stopped_at(table_name, 2):
        serving.merge_current_table(spark, data_dir, store)
    assert values(published(table_name), "updatedon", "replacements") == [
        (ago(days=80), 0)
    ]

    for _ in range(2):
        merged_df = serving.merge_current_table(spark, data_dir, store)
        assert values(merged_df, "updatedon", "replacements") == [(ago(days=50), 1)]

    append_export_file(data_dir, "landing_rows", [make_version(2, 0)])
    merged_df = serving.merge_current_table(spark, data_dir, store, since=ago(hours=1))
    assert values(merged_df, "updatedon", "replacements") == [(ago(days=2), 2)]


def test_clustered_table_contains_all_rows_sorted_within_files(spark, messy_dir, store):
    serving.cluster_landing_table(spark, messy_dir, store)
    ledger = Ledger(spark, messy_dir, store)
    clustered_df = serving.get_clustered_landing_table(ledger).read()
    assert_tables_equal(clustered_df.drop("ingested_day"), ledger.read("landing_rows"))
    for file in clustered_df.inputFiles():
        rows = pq.ParquetFile(file).read(["id", "trackingid"]).to_pylist()
        keys = [(r["id"], r["trackingid"] is not None, r["trackingid"]) for r in rows]
        assert keys == sorted(keys)


def test_overwriting_one_day_leaves_other_partitions_unchanged(spark, export, store):
    rows = [
        landed("A"),
        landed("B", _ingested_at=ago(days=1)),
        landed("C", _ingested_at=None),
    ]
    data_dir = export(landing_rows=rows)
    serving.cluster_landing_table(spark, data_dir, store)
    table = serving.get_clustered_landing_table(Ledger(spark, data_dir, store))
    paths_before = table.day_folders()

    append_export_file(
        data_dir, "landing_rows", [landed("D"), landed("E", _ingested_at=ago(days=1))]
    )
    daily_counts_df = serving.cluster_landing_table(
        spark, data_dir, store, day=date(2025, 4, 15)
    )
    assert values(daily_counts_df, "ingested_day", "landed_rows") == [
        (None, 1),
        (date(2025, 4, 14), 1),
        (date(2025, 4, 15), 2),
    ]
    changed_partitions = [
        day for day, path in table.day_folders().items() if path != paths_before[day]
    ]
    assert changed_partitions == ["ingested_day=2025-04-15"]

"""Test landing, loading, replaying and expiring raw objects. Corrupt bodies are synthetic."""

import shutil
from datetime import date
from pathlib import Path

from pageledger.plans import raw_zone
from pageledger.plans.raw_checks import list_raw_objects, triage_raw_objects
from pageledger.storage.ledger import Ledger
from tests.compare import assert_tables_equal, values
from tests.tables import (
    NOW,
    ago,
    body,
    append_export_file,
    job,
    landed,
    make_raw_write,
    uri,
)

ONE = body({"id": "A"})
TWO_INCIDENT_BODY = body({"id": "A"}, {"id": "B"})


def test_rewritten_page_replaces_only_its_own_object(spark, export, store):
    sibling = make_raw_write(
        "j", b"\xff\x00", raw_uri=uri("j").replace("00000", "00001"), page_no=1
    )
    done_job = job(
        "j", "done", raw_uri=uri("j"), loaded_at=ago(minutes=30), record_count=1
    )
    data_dir = export(
        raw_pages=[make_raw_write("j", ONE), sibling], page_jobs=[done_job]
    )
    ledger = Ledger(spark, data_dir, store)

    def land_pages() -> list:
        upserted_df = raw_zone.land_raw_and_upsert_manifest(spark, data_dir, store)
        return values(upserted_df, "page_no", "action", "record_count")

    assert land_pages() == [(0, "inserted", 1), (1, "inserted", 0)]
    initial_manifest_df = ledger.read("raw_manifest")
    assert land_pages() == [(0, "kept", 1), (1, "kept", 0)]
    assert_tables_equal(ledger.read("raw_manifest"), initial_manifest_df)

    append_export_file(
        data_dir, "raw_pages", [make_raw_write("j", TWO_INCIDENT_BODY, written_at=NOW)]
    )
    assert land_pages() == [(0, "replaced", 0), (1, "kept", 0)]

    # After landing, all jobs read from the raw zone and no longer need the export.
    shutil.rmtree(ledger.export_path("raw_pages"))
    assert values(list_raw_objects(spark, data_dir, store), "objects") == [2]
    assert raw_zone.read_raw_body(ledger, uri("j")) == TWO_INCIDENT_BODY
    assert raw_zone.read_raw_body(ledger, sibling["raw_uri"]) == b"\xff\x00"
    assert raw_zone.read_raw_body(ledger, uri("other")) is None
    assert values(raw_zone.load_raw_zone(spark, data_dir, store), "id") == ["A", "B"]


def test_load_is_idempotent_and_quarantines_malformed_pages(
    spark, export, store, published
):
    data_dir = export(
        raw_pages=[
            make_raw_write("j", ONE),
            make_raw_write("new", TWO_INCIDENT_BODY),
            make_raw_write("cut", TWO_INCIDENT_BODY[:-9]),
        ],
        landing_rows=[landed("A")],
    )
    assert values(raw_zone.load_raw_zone(spark, data_dir, store), "id") == ["A", "B"]
    assert raw_zone.load_raw_zone(spark, data_dir, store).isEmpty()
    assert values(published("load_quarantine"), "verdict", "body") == [
        ("malformed", TWO_INCIDENT_BODY[:-9])
    ]
    appended_df = spark.read.parquet(f"{store}/helpdesk_raw_incidents")
    assert values(appended_df, "ingested_day") == [date(2025, 4, 15)] * 2


def test_page_files_are_imported_once_and_can_then_be_loaded(
    spark, export, store, tmp_path
):
    bucket = tmp_path / "bucket"
    for path, content in (
        (uri("j"), TWO_INCIDENT_BODY),
        (uri("odd"), b"\xff"),
        ("raw/page=notes.json", b"{}"),
    ):
        (bucket / path).parent.mkdir(parents=True, exist_ok=True)
        (bucket / path).write_bytes(content)

    job_args = (spark, export(), store)
    imported_df = raw_zone.import_raw_files(*job_args, files_dir=str(bucket))
    assert values(
        imported_df, "raw_uri", "source", "request_id", "page_no", "byte_size"
    ) == [
        (uri("j"), "helpdesk", "request-j", 0, len(TWO_INCIDENT_BODY)),
        (uri("odd"), "helpdesk", "request-odd", 0, 1),
    ]
    assert raw_zone.import_raw_files(*job_args, files_dir=str(bucket)).isEmpty()
    assert values(raw_zone.load_raw_zone(*job_args), "id") == ["A", "B"]


def test_replay_overwrites_previous_output(spark, export, store, published):
    data_dir = export(
        raw_pages=[make_raw_write("j", ONE), make_raw_write("odd", body({"id": 1}))]
    )
    raw_zone.replay_raw_zone(spark, data_dir, store)
    append_export_file(
        data_dir, "raw_pages", [make_raw_write("j", TWO_INCIDENT_BODY, written_at=NOW)]
    )
    raw_zone.replay_raw_zone(spark, data_dir, store)
    replayed_df = published("helpdesk_raw_incidents_replayed")
    assert values(
        replayed_df, "holds", "record_no", "record_key", "rejected.verdict"
    ) == [
        ("quarantine", None, "none", "bad_value"),
        ("records", 0, "A::none", None),
        ("records", 1, "B::none", None),
    ]


def test_interrupted_repair_keeps_jobs_open_and_resumes_without_duplicates(
    spark, export, store, published, stopped_at
):
    def make_job(job_id: str, **overrides) -> dict:
        return job(
            job_id,
            "in_progress",
            raw_uri=uri(job_id),
            **{"raw_written_at": ago(hours=1), **overrides},
        )

    data_dir = export(
        page_jobs=[
            make_job("j"),
            make_job("lost"),
            make_job("cut"),
            make_job("young", raw_written_at=NOW),
        ],
        raw_pages=[
            make_raw_write("j", TWO_INCIDENT_BODY),
            make_raw_write("cut", b"{"),
            make_raw_write("young", ONE),
        ],
        landing_rows=[landed("A")],
    )
    with stopped_at("page_jobs"):
        raw_zone.repair_unloaded_pages(spark, data_dir, store)
    assert "done" not in values(
        Ledger(spark, data_dir, store).read("page_jobs"), "status"
    )

    # By the time of the restart, one more page has exceeded its grace period.
    restart_time = ago(hours=-1)
    repairs_df = raw_zone.repair_unloaded_pages(
        spark, data_dir, store, now=restart_time
    )
    assert values(repairs_df, "job_id", "outcome", "landed_rows") == [
        ("cut", "unloadable", 0),
        ("j", "repaired", 3),
        ("lost", "no_object", 0),
    ]
    assert values(published("unloaded_after_repair"), "job_id") == [
        "cut",
        "lost",
        "young",
    ]
    raw_zone.repair_unloaded_pages(spark, data_dir, store, now=restart_time)
    assert values(published("unloaded_after_repair"), "job_id") == ["cut", "lost"]
    assert Ledger(spark, data_dir, store).read("landing_rows").count() == 4


def test_replay_preserves_loadable_records_and_integer_id_precision(spark, export):
    cases = {"12.0": 12, "1.2E7": 12_000_000, "-0.0": 0, str(2**53 + 1): 2**53 + 1}
    cases |= {
        "9.007199254740993E15": 2**53 + 1,
        f"{2**63 - 1}.0": 2**63 - 1,
        "null": None,
    }
    cases |= dict.fromkeys(["1.5", f"{2**53}.5", "1E-30", str(2**63), "1E40"])
    records = (
        f'{{"orderItemId": {text}, "id": "{text}", "orderItemUnitId": 7}}'
        for text in cases
    )
    content = f'{{"incidents": [{", ".join(records)}]}}'.encode()
    data_dir = export(raw_pages=[make_raw_write("j", content)])

    assert values(triage_raw_objects(spark, data_dir), "verdict") == ["ok"]
    replayed_df = raw_zone.replay_raw_zone(spark, data_dir)
    assert dict(values(replayed_df, "id", "orderitemid")) == cases
    assert set(values(replayed_df, "orderitemunitid")) == {7}


def test_retention_keeps_objects_at_cutoff_or_rewritten_after_it(
    spark, export, store, published
):
    data_dir = export(
        raw_pages=[
            make_raw_write("old", ONE, written_at=ago(days=90, microseconds=1)),
            make_raw_write("limit", b"\xff", written_at=ago(days=90)),
            make_raw_write("redone", ONE, written_at=ago(days=95)),
            make_raw_write("redone", TWO_INCIDENT_BODY),
        ]
    )
    for expired_uris in ([uri("old")], []):
        raw_zone.expire_raw_objects(spark, data_dir, store)
        assert values(published("expired_objects"), "raw_uri") == expired_uris
        retained_df = Ledger(spark, data_dir, store).read("raw_pages")
        assert values(retained_df, "raw_uri", "body") == [
            (uri("limit"), b"\xff"),
            (uri("redone"), TWO_INCIDENT_BODY),
        ]


def test_expiring_date_partition_does_not_rewrite_other_partitions(
    spark, export, store, published
):
    writes = [
        make_raw_write(str(age), ONE, written_at=ago(days=age)) for age in (89, 10)
    ]
    job_args = (spark, export(raw_pages=writes), store)

    def get_file_mtimes() -> dict:
        return {
            file: file.stat().st_mtime_ns
            for file in Path(store).glob("raw_pages/**/part-*")
        }

    raw_zone.land_raw_and_upsert_manifest(*job_args)
    initial_mtimes = get_file_mtimes()
    raw_zone.expire_raw_objects(*job_args, now=ago(days=-2))
    assert get_file_mtimes() == initial_mtimes

    (expired_partition,) = values(published("retired_raw_folders"), "folder")
    assert expired_partition.endswith("/source_name=helpdesk/written_day=2025-01-16")
    shutil.rmtree(expired_partition.removeprefix("file:"))
    raw_zone.land_raw_and_upsert_manifest(*job_args)
    assert values(Ledger(*job_args).table("raw_pages").read(), "raw_uri") == [uri("10")]

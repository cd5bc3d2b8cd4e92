"""Raw zone ingestion, load, replay and retention jobs. None of them calls a source system."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode_outer, struct, when, zeroifnull

from pageledger import schemas
from pageledger.functions.identity import record_key
from pageledger.functions.states import is_unloaded
from pageledger.functions.times import to_utc_date
from pageledger.operators import raw_zone, transitions
from pageledger.operators.bodies import (
    is_loadable,
    landing_records,
    parse_bodies,
    with_exact_ids,
)
from pageledger.operators.keyed import (
    join_skewed_with_aggregate,
    union_by_name,
    sum_by_key,
)
from pageledger.operators.landing import PAGE_KEY, with_page_key
from pageledger.policy import DEFAULT_NOW, LOAD_GRACE, RAW_RETENTION
from pageledger.scratch import stage
from pageledger.sources.helpdesk import HELPDESK
from pageledger.sources.raw_files import read_raw_files
from pageledger.sources.registry import matches_source, get_source_spec
from pageledger.storage.ledger import Ledger
from pageledger.storage.table import Table
from pageledger.workflows.collect import union_parse_results, parsed_once, quarantine
from pageledger.workflows.control import close_entries, store_jobs
from pageledger.workflows.retention import retire_writes


def read_raw_body(ledger: Ledger, raw_uri: str) -> bytes | None:
    """Return the body of the raw object at ``raw_uri``, or None if it does not exist."""
    raw_pages = ledger.read("raw_pages").filter(col("raw_uri") == raw_uri)
    row = raw_zone.raw_objects(raw_pages).first()
    return bytes(row.body) if row else None


def import_raw_files(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, *, files_dir: str
) -> DataFrame:
    """Ingest pages stored as individual files, and return metadata for the new objects."""
    raw_table = Ledger(spark, data_dir, store_dir).table("raw_pages")
    new_objects = raw_zone.find_newer_objects(
        read_raw_files(spark, files_dir), than=raw_table.read()
    )
    return raw_zone.with_fingerprint(
        raw_table.append(raw_table.gathered(new_objects))
    ).drop("body", "content_type")


def land_raw_and_upsert_manifest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest the exported pages into the store's raw zone and upsert their manifest entries.

    Only new or updated objects are written, and only those without a current manifest entry are
    hashed. Returns the manifest with each row's ``action``.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    raw_table = ledger.table("raw_pages")
    manifest = ledger.table("raw_manifest")
    if _depends_on_export(raw_table):
        _materialize_raw_zone(raw_table, ledger.read("raw_pages"))
    elif raw_table.base:
        exported_pages = ledger.retained(raw_table.read(version=0))
        raw_table.write(
            raw_table.gathered(
                _find_unindexed_objects(raw_table.read(), exported_pages)
            )
        )

    existing_entries = manifest.read()
    jobs = ledger.read("page_jobs")
    unindexed_objects = _find_unindexed_objects(
        existing_entries, ledger.read("raw_pages")
    )
    new_entries = raw_zone.build_manifest_entries(
        raw_zone.with_fingerprint(unindexed_objects), jobs
    )
    upserted = raw_zone.patch_record_counts(
        raw_zone.upsert_manifest(existing_entries, new_entries), jobs
    )
    report = ledger.publish("manifest_upserts", upserted)
    manifest.upsert(report.select(*existing_entries.columns).subtract(existing_entries))
    return report


def _depends_on_export(raw_table: Table) -> bool:
    return bool(raw_table.base) and not any(
        commit.replaces for commit in raw_table.commits()
    )


def _materialize_raw_zone(raw_table: Table, raw_pages: DataFrame) -> None:
    """Write objects partitioned by source and day. The export is then only used for ingestion."""
    raw_table.write(raw_table.gathered(raw_zone.raw_objects(raw_pages)), replace=True)


def _find_unindexed_objects(index: DataFrame, raw_pages: DataFrame) -> DataFrame:
    newer_objects = raw_zone.find_newer_objects(
        raw_pages.select("raw_uri", "written_at"), than=index
    )
    return raw_zone.select_objects_by_uri(raw_pages, newer_objects)


def load_raw_zone(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Incrementally load the raw objects that are not yet in their source's landing table.

    Objects that cannot be loaded go to ``load_quarantine`` with the reason. Returns the rows
    appended to the helpdesk landing table.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    raw_pages = ledger.read("raw_pages")
    loaded_uris = union_by_name(
        *(df.selectExpr("_raw_uri AS raw_uri") for _, df in ledger.landed())
    )
    unloaded_pages = join_skewed_with_aggregate(
        raw_pages, loaded_uris.distinct(), ["raw_uri"], "left_anti"
    )
    with parsed_once(
        raw_zone.select_objects_by_uri(raw_pages, unloaded_pages)
    ) as parsed:
        quarantine(ledger, "load_quarantine").replace(
            union_parse_results(parsed).filter(~is_loadable())
        )
        appended_by_source = {
            spec: ledger.landing(spec).append(landing_records(bodies, lit(now)))
            for spec, bodies in parsed.items()
        }
    return appended_by_source[HELPDESK]


def replay_raw_zone(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    source: str = HELPDESK.name,
) -> DataFrame:
    """Rebuild a source's landed records from the raw zone alone, using a corrected mapping.

    The landing table stores three ID columns as doubles, which lose precision above 2**53. The raw
    bodies have the original values, so the replay preserves these IDs exactly and sets non-integer
    values to null. It also adds each record's key.

    The raw zone is too large to cache for two writes, so a single write creates two partitions in
    the new table: ``records``, and ``quarantine`` for the objects that cannot be loaded.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    spec = get_source_spec(source)
    objects = raw_zone.raw_objects(
        ledger.read("raw_pages").filter(matches_source(spec))
    )
    parsed = with_exact_ids(spec, parse_bodies(spec, objects))
    rejected = when(~is_loadable(), struct("verdict", "body"))
    replayed_rows = (
        parsed.filter(col("verdict") != "empty")
        .select(
            col("request_id").alias("_request_id"),
            col("page_no").cast("bigint").alias("_page_no"),
            col("raw_uri").alias("_raw_uri"),
            rejected.alias("rejected"),
            "records",
        )
        .select("*", posexplode_outer("records").alias("record_no", "record"))
        .select(
            "record.*",
            record_key(*(f"record.{name}" for name in spec.entity_key)).alias(
                "record_key"
            ),
            "record_no",
            "_request_id",
            "_page_no",
            "_raw_uri",
            "rejected",
            when(col("rejected").isNull(), "records")
            .otherwise("quarantine")
            .alias("holds"),
        )
    )
    published = ledger.publish(
        f"{spec.landing_table}_replayed", replayed_rows, split_by=["holds"]
    )
    return published.filter(col("holds") == "records").drop("rejected", "holds")


def repair_unloaded_pages(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    grace: timedelta = LOAD_GRACE,
) -> DataFrame:
    """Backfill pages that were written to the raw zone but never loaded, and complete their jobs.

    Returns each affected job with its ``outcome`` (repaired, unloadable or no_object) and resulting
    landed row count. Jobs that remain unloaded are published as ``unloaded_after_repair``.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    job_table = ledger.table("page_jobs")
    tag = job_table.next_tag("repair")

    # Checkpoint the unloaded jobs first, so a restarted run completes exactly the pages it loaded.
    unloaded_jobs = job_table.read().filter(is_unloaded(now, grace))
    jobs_to_repair = ledger.output("pages_under_repair", schemas.PAGE_JOBS).replace(
        unloaded_jobs, tag
    )
    repairs = _load_gaps(ledger, jobs_to_repair, tag, now)

    manifest = ledger.table("raw_manifest")
    repaired_jobs = repairs.filter("outcome = 'repaired'")
    entries_to_patch = manifest.read().join(repaired_jobs, "raw_uri", "left_semi")
    manifest.upsert(raw_zone.patch_record_counts(entries_to_patch, repaired_jobs), tag)
    close_entries(ledger, store_jobs(ledger, repairs, tag))
    ledger.publish(
        "unloaded_after_repair", job_table.read().filter(is_unloaded(now, grace))
    )

    landed_keys = union_by_name(
        *(with_page_key(df).select(*PAGE_KEY) for _, df in ledger.landed())
    )
    landed_counts = (
        landed_keys.join(repairs, PAGE_KEY, "left_semi").groupBy(*PAGE_KEY).count()
    )
    return repairs.join(landed_counts, PAGE_KEY, "left").select(
        "job_id",
        "outcome",
        "status",
        "loaded_at",
        "record_count",
        zeroifnull("count").alias("landed_rows"),
    )


def _load_gaps(
    ledger: Ledger, unloaded_jobs: DataFrame, tag: str, now: datetime
) -> DataFrame:
    """Append recoverable records to the landing tables, and return each job with its ``outcome``."""
    raw_pages = ledger.read("raw_pages")

    def with_bodies(pages: DataFrame) -> DataFrame:
        return pages.join(
            raw_zone.select_objects_by_uri(raw_pages, pages).select("raw_uri", "body"),
            "raw_uri",
        )

    with parsed_once(
        unloaded_jobs.select("job_id", "source", *PAGE_KEY, "raw_uri"), with_bodies
    ) as parsed:
        for spec, bodies in parsed.items():
            ledger.landing(spec).write(landing_records(bodies, lit(now)), tag)
        parse_results = union_parse_results(parsed).selectExpr(
            "job_id", "verdict", "record_count AS recovered"
        )
        loadable = is_loadable()
        outcome = (
            when(loadable, "repaired")
            .when(~loadable, "unloadable")
            .otherwise("no_object")
        )
        job_outcomes = unloaded_jobs.join(parse_results, "job_id", "left").withColumn(
            "outcome", outcome
        )
        return stage(
            transitions.complete(job_outcomes, loadable, col("recovered"), now)
        )


def expire_raw_objects(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    retention: timedelta = RAW_RETENTION,
) -> DataFrame:
    """Apply the retention policy to the raw zone. Overwriting an object resets its age.

    Expired paths are published as ``expired_objects`` before removal. Retained objects are copied
    from the export once and never rewritten. Daily partition folders containing only expired writes
    are published as ``retired_raw_folders``; delete them to reclaim storage. Returns expired and
    retained object counts and sizes per source and day.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    raw_table = ledger.table("raw_pages")
    raw_pages = ledger.read("raw_pages")
    is_expired = raw_zone.is_past_retention(now, retention)

    object_metadata = stage(
        raw_zone.raw_objects(
            raw_zone.with_fingerprint(raw_pages).drop("body", "sha256")
        )
    )
    expired = ledger.publish("expired_objects", object_metadata.filter(is_expired))
    if _depends_on_export(raw_table):
        _materialize_raw_zone(raw_table, raw_pages.filter(~is_expired))
    retire_writes(ledger, before=now - retention)

    def select_metrics(objects: DataFrame, prefix: str) -> DataFrame:
        return objects.select(
            "source",
            to_utc_date("written_at").alias("written_day"),
            lit(1).alias(f"{prefix}_objects"),
            col("byte_size").alias(f"{prefix}_bytes"),
        )

    retained = object_metadata.filter(~is_expired)
    return sum_by_key(
        ["source", "written_day"],
        select_metrics(expired, "expired"),
        select_metrics(retained, "kept"),
    )

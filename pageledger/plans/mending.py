"""Jobs that recover missing landing data, from stored raw objects where possible."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, map_from_entries, when, zip_with

from pageledger.functions.identity import deterministic_uuid
from pageledger.functions.states import has_status
from pageledger.functions.times import MINUTE
from pageledger.operators import damage
from pageledger.operators.bodies import landing_records
from pageledger.operators.current import register_current_view
from pageledger.operators.keyed import (
    join_skewed_with_aggregate,
    null_safe_anti_join,
    union_by_name,
)
from pageledger.operators.landing import PAGE_KEY, count_by_page
from pageledger.operators.new_fields import with_new_fields
from pageledger.operators.planning import build_pending_jobs
from pageledger.operators.raw_zone import select_objects_by_uri
from pageledger.plans.raw_zone import repair_unloaded_pages
from pageledger.policy import DEFAULT_NOW, LOAD_GRACE, RAW_RETENTION
from pageledger.scratch import repartition_if_small, stage
from pageledger.sources.helpdesk import HELPDESK
from pageledger.sources.registry import matches_source, get_source_spec, split_by_source
from pageledger.sources.storefront import STOREFRONT
from pageledger.storage.ledger import Ledger
from pageledger.storage.widening import (
    append_with_new_columns,
    read_with_evolved_schema,
)
from pageledger.workflows.collect import (
    build_claimed_responses,
    claim_pages,
    land_responses,
    quarantine,
)
from pageledger.workflows.control import store_jobs
from pageledger.workflows.overlap import run_tags
from pageledger.workflows.submit import (
    plan_single_request,
    enqueue,
    store_planned_pages,
)

# Temporary column holding a record's new fields. Its name cannot collide with an added column.
_NEW_FIELD_MARKER = "#new"


def adopt_new_export_fields(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    source: str = HELPDESK.name,
    max_new_columns: int = 1000,
) -> DataFrame:
    """Evolve the landing schema and load pages rejected only because the source added fields.

    Each new field becomes a string column in the landing table and the current view. Existing files
    are not rewritten and read as null for it. An object with an invalid column name is written to
    ``adoption_quarantine`` with the reason. More than ``max_new_columns`` new fields suggests a
    broken export and fails the job before any changes are made. Returns each appended new value.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    spec = get_source_spec(source)
    landing = ledger.landing(spec)
    raw_pages = ledger.read("raw_pages").filter(matches_source(spec))
    loaded_uris = landing.read().selectExpr("_raw_uri AS raw_uri").distinct()
    unloaded_pages = select_objects_by_uri(
        raw_pages,
        join_skewed_with_aggregate(raw_pages, loaded_uris, ["raw_uri"], "left_anti"),
    )
    is_rejected = col("refusal").isNotNull()
    parsed_pages = with_new_fields(spec, unloaded_pages)
    parsed_pages = stage(
        parsed_pages.withColumn("body", when(is_rejected, col("body")))
    )

    merged_records = zip_with(
        "records",
        "new_fields",
        lambda record, fields: record.withField(f"`{_NEW_FIELD_MARKER}`", fields),
    )
    records = landing_records(
        parsed_pages.filter(~is_rejected).withColumn("records", merged_records),
        lit(now),
    )
    new_values = records.select("*", inline(_NEW_FIELD_MARKER))
    new_columns = [
        name
        for (name,) in new_values.select("column_name")
        .distinct()
        .take(max_new_columns + 1)
    ]
    if len(new_columns) > max_new_columns:
        raise ValueError(f"{source} has more than {max_new_columns} new fields")

    rejected_pages = parsed_pages.filter(is_rejected).withColumn(
        "verdict", col("refusal")
    )
    quarantine(ledger, "adoption_quarantine").write(rejected_pages, replace=True)
    if new_columns:
        append_with_new_columns(
            landing,
            records,
            {name: map_from_entries(_NEW_FIELD_MARKER)[name] for name in new_columns},
        )
    register_current_view(spec, read_with_evolved_schema(landing))
    return new_values.select(
        "_raw_uri", "record_no", "column_name", *spec.entity_key, "value_text"
    )


def restore_damaged_pages(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    retention: timedelta = RAW_RETENTION,
) -> DataFrame:
    """Repair done pages with missing or corrupt data, and return every done page's ``action``.

    Missing landing rows are reloaded, but only from raw objects that match the manifest. A page
    whose raw object is missing or altered is published in ``pages_to_recollect`` with the reason,
    and enqueued once as a separate request. No source is called, and existing data is not modified.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    manifest = ledger.read("raw_manifest")
    repair_plans = []
    for spec, jobs in split_by_source(
        ledger.read("page_jobs").filter(has_status("done"))
    ):
        landing = ledger.landing(spec)
        raw_pages = ledger.read("raw_pages").filter(matches_source(spec))
        pages = stage(
            damage.with_integrity_checks(
                spec, jobs, repartition_if_small(raw_pages, "raw_uri"), manifest
            )
        )
        repair_plans.append(
            stage(
                damage.with_repair_action(spec, pages, landing.read(), now, retention)
            )
        )
        if not (
            pages_to_reload := stage(repair_plans[-1].filter("action = 'reloaded'"))
        ).isEmpty():
            landing.write(
                damage.recover_missing_records(spec, pages_to_reload, raw_pages, now)
            )

    pages = union_by_name(*repair_plans)
    pages_to_recollect = pages.filter("action = 'recollect'").selectExpr(
        "job_id", "source", "page_payload", "raw_uri", "fault AS reason"
    )
    _resubmit_pages(
        ledger, ledger.publish("pages_to_recollect", pages_to_recollect), now
    )
    return pages.select("job_id", "action", "appended_rows", "entities")


def _resubmit_pages(ledger: Ledger, pages: DataFrame, now: datetime) -> None:
    """Idempotently store and enqueue each page as a request with an id derived from its job id."""
    requests = ledger.table("fetch_requests")
    resubmissions = pages.select(
        deterministic_uuid(lit("recollect"), "job_id").alias("request_id"),
        "source",
        col("page_payload").alias("query_spec"),
        lit(1).alias("total_pages"),
        lit("open").alias("status"),
        lit(now).alias("created_at"),
    )
    for tag in run_tags("recollect", requests, ledger.table("queue_entries")):
        new_requests = requests.upsert(
            null_safe_anti_join(resubmissions, requests.read(), requests.key), tag
        )
        jobs = build_pending_jobs(
            new_requests.withColumn("page_no", lit(0)), col("query_spec")
        )
        enqueue(ledger, store_jobs(ledger, jobs, tag), tag, now)


def recover_mixed_sources(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    grace: timedelta = LOAD_GRACE,
) -> DataFrame:
    """Capture raw responses for all incidents and customer orders, then load both in one recovery.

    The capture bypasses the registry and stops before loading any rows, like an interrupted pass.
    After ``grace`` has elapsed, ``repair_unloaded_pages`` finds the pages of both sources and parses
    each with its source spec. A new store starts empty, and rerunning with the same ``now`` is
    idempotent. Returns every page with its lease expiry and landing counts.
    """
    ledger = Ledger(spark, data_dir, store_dir, start_empty=True)
    tag = f"capture{int(now.timestamp())}"
    pages = union_by_name(
        plan_single_request(
            HELPDESK, "incident_ids", ledger.read("incidents").select("id"), tag
        ),
        plan_single_request(STOREFRONT, "customer_keys", ledger.read("customer"), tag),
    )
    jobs = store_planned_pages(ledger, pages, f"{tag}.planned", now)
    claims = claim_pages(ledger, jobs, tag, now)
    with claims.kept_alive():
        land_responses(claims, build_claimed_responses(claims, claims.standing()))

    repair_unloaded_pages(
        spark, data_dir, ledger.store_dir, claims.now + grace + MINUTE, grace
    )
    for spec in (HELPDESK, STOREFRONT):
        register_current_view(spec, ledger.landing(spec).read())

    page_stats = union_by_name(
        *(count_by_page(spec, rows) for spec, rows in ledger.landed())
    )
    count_columns = ["landed_rows", "entities"]
    return (
        ledger.read("page_jobs")
        .join(
            claims.jobs.selectExpr("job_id", "lease_expires_at AS leased_until"),
            "job_id",
        )
        .join(page_stats, PAGE_KEY, "left")
        .fillna(0, count_columns)
        .select(
            "source",
            "page_no",
            "leased_until",
            "status",
            "record_count",
            *count_columns,
        )
    )

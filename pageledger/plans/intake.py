"""Request submission and page planning."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_min, col, lit, size

from pageledger.functions.keys import key_lists
from pageledger.operators import planning
from pageledger.operators.landing import compare_with_source
from pageledger.operators.lookup import build_source_records
from pageledger.policy import DEFAULT_NOW
from pageledger.scratch import repartition_if_small, stage
from pageledger.sources.helpdesk import HELPDESK
from pageledger.storage.ledger import Ledger
from pageledger.workflows.submit import (
    group_into_bulk_requests,
    submit_inbox,
    submit_pages,
    validated_submissions,
)


def submit_requests(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Validate submissions, store requests, jobs and queue entries, and return the receipts.

    A submission is rejected if its source is unknown or it has no keys; submissions to a paused
    source are still accepted. Submissions that are already stored are skipped.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    submit_inbox(ledger, now)
    request_ids = ledger.read("submissions").select("request_id").distinct()
    receipts = validated_submissions(ledger).read().join(request_ids, "request_id")
    return receipts.select(
        "request_id", "source", "outcome", "key_field", "total_keys", "total_pages"
    )


def plan_request_pages(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Preview how submissions would be paginated, preserving key values and order."""
    ledger = Ledger(spark, data_dir, store_dir)
    submissions = ledger.read("submissions").dropDuplicates(["request_id"])
    validated = planning.validate_requests(submissions, ledger.registry())
    return planning.plan_pages(validated).select(
        "request_id",
        "page_no",
        "source",
        "key_field",
        "page_keys",
        size("page_keys").alias("key_count"),
    )


def plan_full_backfill(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Store and enqueue jobs for every incident id, in ascending order with 1000 keys per request.

    Returns the key range of each page. A backfill is identified by ``now``, so rerunning with the
    same timestamp is idempotent.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    return _plan_in_bulk(ledger, ledger.read("incidents").select("id"), "backfill", now)


def plan_catch_up(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Plan an incremental backfill of incidents with a missing or stale thread in landing.

    This syncs the collected data with the source in the fewest calls.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    records = build_source_records(HELPDESK, *ledger.source_tables(HELPDESK))
    diff = compare_with_source(HELPDESK, records, ledger.read("landing_rows"))
    out_of_sync_ids = (
        diff.filter(col("state").isin("missing", "stale")).select("id").distinct()
    )
    return _plan_in_bulk(ledger, out_of_sync_ids, "catch_up", now)


def _plan_in_bulk(
    ledger: Ledger, ids: DataFrame, tag_prefix: str, now: datetime
) -> DataFrame:
    tag = f"{tag_prefix}{int(now.timestamp())}"
    paginated_keys = planning.paginate_sorted_keys(
        ids, "id", HELPDESK.batch_cap
    ).withColumns({"source": lit(HELPDESK.name), "key_field": lit("incident_ids")})
    pages = stage(group_into_bulk_requests(paginated_keys, tag))
    submit_pages(ledger, pages, tag, now)
    return pages.select(
        "request_no",
        "page_no",
        array_min("page_keys").alias("first_key"),
        array_max("page_keys").alias("last_key"),
        size("page_keys").alias("key_count"),
    )


def validate_page_payloads(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Check each stored page's key count against the source's limits: ok, keyless or over_cap."""
    jobs = repartition_if_small(
        Ledger(spark, data_dir, store_dir).read("page_jobs"), "job_id"
    )
    payload_keys = col("lists")
    key_counts = jobs.withColumn(
        "lists", key_lists("page_payload", HELPDESK.key_lists)
    ).select(
        "job_id",
        size(payload_keys["incident_ids"]).alias("incident_keys"),
        size(payload_keys["order_ids"]).alias("order_keys"),
    )
    batch_size = col("incident_keys") + col("order_keys")
    return key_counts.withColumn(
        "verdict", planning.classify_batch_size(HELPDESK, batch_size)
    )

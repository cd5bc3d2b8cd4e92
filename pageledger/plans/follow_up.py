"""Follow-up lookups that enrich collected data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    nullif,
    when,
    xxhash64,
    zeroifnull,
)

from pageledger.functions.states import is_finished
from pageledger.operators import transitions
from pageledger.operators.current import get_current_parents
from pageledger.operators.keyed import join_skewed_with_aggregate, union_by_name
from pageledger.operators.landing import PAGE_KEY, with_page_key
from pageledger.operators.planning import explode_payload_keys, payload_lists
from pageledger.policy import DEFAULT_NOW
from pageledger.scratch import stage
from pageledger.sources.helpdesk import HELPDESK
from pageledger.sources.registry import matches_source
from pageledger.sources.tracking import TRACKING_LOOKUP
from pageledger.storage.ledger import Ledger
from pageledger.workflows.claims import store_claims
from pageledger.workflows.collect import collect_claimed
from pageledger.workflows.control import close_entries
from pageledger.workflows.overlap import run_tags
from pageledger.workflows.submit import plan_single_request, store_planned_pages


def look_up_missing_tracking(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Look up missing tracking ids for collected incidents by order id.

    The order ids form a single request to the ``tracking_lookup`` source, which is collected like
    any other and has its own audit trail. The request is identified by its keys, so it is
    resubmitted only when they change. ``outcome`` is found if the order's incidents have exactly
    one distinct tracking id, and otherwise ambiguous, not_found or no_order; it is unanswered until
    the order's page is done. The result is published as ``tracking_outcomes``.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    incidents = get_current_parents(HELPDESK, ledger.read("landing_rows"))
    untracked = stage(incidents.filter("trackingid IS NULL").select("id", "orderid"))
    has_order = coalesce(col("orderid") != "", lit(False))

    jobs = _run_tracking_lookup(
        ledger, untracked.filter(has_order).select("orderid").distinct(), now
    )
    lookup_results = _parcels_by_order(jobs, ledger.landing(TRACKING_LOOKUP).read())
    parcel_count = zeroifnull("parcels")
    outcome = (
        when(~has_order, "no_order")
        .when(col("status") != "done", "unanswered")
        .when(parcel_count == 0, "not_found")
        .when(parcel_count == 1, "found")
        .otherwise("ambiguous")
    )
    enriched = join_skewed_with_aggregate(
        untracked.filter(has_order), lookup_results, ["orderid"]
    )
    outcomes = union_by_name(enriched, untracked.filter(~has_order)).select(
        "id",
        "orderid",
        "page_no",
        zeroifnull("records").alias("records"),
        parcel_count.alias("parcels"),
        outcome.alias("outcome"),
        when(outcome == "found", col("parcel")).alias("tracking_id"),
    )
    return ledger.publish("tracking_outcomes", outcomes)


def _run_tracking_lookup(ledger: Ledger, orders: DataFrame, now: datetime) -> DataFrame:
    """Store the request for ``orders``, collect all open pages, and return its updated jobs."""
    job_table = ledger.table("page_jobs")
    order_count, digest = orders.agg(
        count("*"), F.hex(bit_xor(xxhash64("orderid")))
    ).first()
    request_tag = f"orders.{order_count}.{digest}"
    if order_count and not job_table.has(request_tag):
        pages = plan_single_request(TRACKING_LOOKUP, "order_ids", orders, request_tag)
        store_planned_pages(ledger, pages, request_tag, now)

    def claim_open_pages() -> DataFrame:
        open_jobs = job_table.read().filter(
            matches_source(TRACKING_LOOKUP) & ~is_finished()
        )
        return transitions.claim_to_fetch(open_jobs, lit(True), now)

    for tag in run_tags("tracking", job_table, job_table):
        if claim_open_pages().isEmpty():
            break
        close_entries(
            ledger, collect_claimed(store_claims(ledger, claim_open_pages, tag, now))
        )
    return job_table.read().join(job_table.written(request_tag), "job_id", "left_semi")


def _parcels_by_order(jobs: DataFrame, landing: DataFrame) -> DataFrame:
    """Return each order requested by ``jobs`` with its page, status and landed parcel summary."""
    rows = with_page_key(landing).join(jobs, PAGE_KEY, "left_semi")
    records = rows.select(
        "orderid", *TRACKING_LOOKUP.entity_key, "trackingid"
    ).distinct()
    tracking_id = nullif(col("trackingid"), lit(""))
    order_stats = records.groupBy("orderid").agg(
        count("*").alias("records"),
        count_distinct(tracking_id).alias("parcels"),
        F.min(tracking_id).alias("parcel"),
    )
    requested_keys = explode_payload_keys(jobs, payload_lists(TRACKING_LOOKUP))
    pages = requested_keys.selectExpr("key_text AS orderid", "page_no", "status")
    return pages.join(order_stats, "orderid", "left")

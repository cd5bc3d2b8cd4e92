"""Jobs that fetch pages from their sources and recover from failures."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from pageledger.functions.binding import prevent_inlining
from pageledger.functions.identity import deterministic_uuid, page_uri
from pageledger.functions.states import has_status, is_stuck
from pageledger.functions.times import HOUR, floor_timestamp
from pageledger.operators import transitions
from pageledger.operators.current import current_with_aggregate, register_current_view
from pageledger.operators.keyed import null_safe_anti_join, union_by_name, sum_by_key
from pageledger.operators.kill_switch import filter_active_sources
from pageledger.operators.landing import PAGE_KEY, count_by_page
from pageledger.operators.lookup import build_numbered_records
from pageledger.operators.planning import payload_verdict
from pageledger.operators.transitions import REJECTION_REASONS, has_eligibility
from pageledger.policy import DEFAULT_NOW, KEYS_PER_BULK_REQUEST, MAX_ATTEMPTS
from pageledger.sources.helpdesk import HELPDESK
from pageledger.sources.reader import SourceReader
from pageledger.sources.registry import get_source_spec
from pageledger.storage.ledger import Ledger
from pageledger.workflows.claims import store_claims
from pageledger.workflows.collect import (
    claim_pages,
    collect_claimed,
    collect_submissions,
)
from pageledger.workflows.control import (
    close_entries,
    check_fetch_eligibility,
    store_jobs,
)
from pageledger.workflows.overlap import retry_on_conflict, run_tags
from pageledger.workflows.submit import plan_single_request, store_planned_pages


def collect_end_to_end(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Run the pipeline from submissions to the current view. A new store starts empty.

    Returns each current record with ``copies``, the number of distinct pages that contained it.
    """
    ledger = Ledger(spark, data_dir, store_dir, start_empty=True)
    tag = ledger.table("page_jobs").next_tag("collect")
    collect_submissions(ledger, ledger.read("submissions"), tag, now)

    landing = ledger.read("landing_rows")
    register_current_view(HELPDESK, landing)
    copy_count = count_distinct("_request_id", "_page_no").alias("copies")
    return current_with_aggregate(HELPDESK, landing, copy_count).select(
        *HELPDESK.landing_names, "copies"
    )


def collect_second_source(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Collect every customer's orders and line items using the same pipeline as incidents.

    Returns the storefront's current view with ``copies``, the landing row count per line item.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    spec = get_source_spec("storefront")
    tag = ledger.table("page_jobs").next_tag(spec.name)

    request_name = f"{tag} {now.isoformat()}"
    pages = plan_single_request(
        spec, "customer_keys", ledger.read("customer"), request_name
    )
    jobs = store_planned_pages(ledger, pages, f"{tag}.planned", now)
    collect_claimed(claim_pages(ledger, jobs, tag, now))

    landing = ledger.landing(spec).read()
    register_current_view(spec, landing)
    return current_with_aggregate(spec, landing, count("*").alias("copies")).select(
        *spec.entity_key,
        "o_custkey",
        "o_orderstatus",
        "l_shipdate",
        "copies",
        col("_page_no").cast("int").alias("page_no"),
    )


def work_open_pages(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    skip_held: bool = False,
    use_index: bool = False,
) -> DataFrame:
    """Attempt every unfinished page once, queued or not, and return each job with its ``outcome``.

    Pages of a paused source are released without consuming an attempt, and pages that the source
    would reject fail without a call. ``skip_held`` skips pages held by ``hold_poisoned_pages``. All
    others are fetched using their stored payload; ``use_index`` serves them from the index built by
    ``index_source_keys``. A page that a concurrent job finishes first is reported as
    ``taken_over``. Any interrupted pass is completed first.
    """
    ledger = Ledger(spark, data_dir, store_dir, use_index=use_index)
    job_table = ledger.table("page_jobs")
    pass_results = []

    def build_job_updates() -> DataFrame:
        return transitions.start(
            check_fetch_eligibility(ledger, job_table.read(), skip_held), now
        )

    for tag in run_tags("pass", job_table, job_table):
        claims = store_claims(ledger, build_job_updates, tag, now)
        pass_results.append(collect_claimed(claims))
        close_entries(ledger, pass_results[-1])

    outcome_counts = sum_by_key(
        ["job_id"],
        union_by_name(*pass_results).select(
            "job_id", has_status("done").alias("loaded")
        ),
        null_safe_anti_join(claims.jobs, pass_results[-1], ["job_id"]).select(
            "job_id", lit(1).alias("lost")
        ),
    )
    outcome = (
        when(col("loaded") > 0, "loaded")
        .when(col("lost") > 0, "taken_over")
        .when(has_eligibility("paused"), "released")
        .when(has_eligibility("unknown_source", "held"), col("gate"))
        .when(has_eligibility(*REJECTION_REASONS), "refused")
        .otherwise("skipped")
    )
    jobs = check_fetch_eligibility(ledger, job_table.read(), skip_held)
    return jobs.join(outcome_counts, "job_id", "left").select(
        "job_id",
        outcome.alias("outcome"),
        "status",
        "attempts",
        "lease_expires_at",
        "raw_uri",
        "loaded_at",
        "record_count",
    )


def resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    max_attempts: int = MAX_ATTEMPTS,
    skip_held: bool = False,
) -> DataFrame:
    """Reclaim and retry pages whose workers were killed, without rolling back partial writes.

    A retry overwrites the page's raw object and appends its records again; the current view
    deduplicates them. Returns each reclaimed job with its landing row counts before and after.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    job_table = ledger.table("page_jobs")
    tag = job_table.next_tag("resume")

    def build_job_updates() -> DataFrame:
        stuck_jobs = job_table.read().filter(is_stuck(now))
        reclaimed_jobs = transitions.retry_or_dead_letter(
            stuck_jobs, lit(True), now, max_attempts
        )
        candidates = check_fetch_eligibility(ledger, reclaimed_jobs, skip_held)
        raw_uri = coalesce("raw_uri", page_uri())
        return transitions.claim_to_fetch(
            candidates, has_eligibility("ok"), now, raw_uri
        )

    retried_jobs = collect_claimed(store_claims(ledger, build_job_updates, tag, now))
    close_entries(ledger, retried_jobs)
    skipped_jobs = job_table.written(f"{tag}.claimed").filter(
        ~has_status("in_progress")
    )
    resumed_jobs = union_by_name(skipped_jobs, retried_jobs)

    page_stats = union_by_name(
        *(
            count_by_page(spec, rows, only=resumed_jobs)
            for spec, rows in ledger.landed()
        )
    )
    rows_after = zeroifnull("landed_rows")
    rows_appended = when(has_status("done"), col("record_count")).otherwise(0)
    return resumed_jobs.join(page_stats, PAGE_KEY, "left").select(
        "job_id",
        "status",
        "attempts",
        (rows_after - rows_appended).alias("rows_before"),
        rows_after.alias("rows_after"),
        zeroifnull("entities").alias("entities"),
    )


def refresh_by_resubmit(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Resubmit and collect every stored request for an active source, each as a new request.

    Returns landing and current row counts per incident, before and after the refresh. Previously
    collected data is not modified.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    landing = ledger.table("landing_rows")
    tag = ledger.table("page_jobs").next_tag("refresh")

    resubmissions = filter_active_sources(
        ledger.read("fetch_requests"), ledger.registry()
    ).select(
        deterministic_uuid("request_id", lit(tag), lit(now.isoformat())).alias(
            "request_id"
        ),
        "source",
        "query_spec",
        lit(now).alias("received_at"),
    )
    collect_submissions(ledger, resubmissions, tag, now)

    previous_rows = landing.read(landing.version_before(tag)).withColumn(
        "earlier", lit(True)
    )
    entity_stats = (
        union_by_name(previous_rows, landing.written(tag))
        .groupBy(*HELPDESK.entity_key)
        .agg(
            count("earlier").alias("before"),
            count("*").alias("after"),
            F.max("updatedon").alias("updatedon"),
        )
    )
    return entity_stats.groupBy("id").agg(
        F.sum("before").alias("rows_before"),
        F.sum("after").alias("rows_after"),
        count_if(col("before") > 0).alias("current_before"),
        count("*").alias("current_after"),
        F.max("updatedon").alias("newest_update"),
    )


def drain_until_settled(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    max_attempts: int = MAX_ATTEMPTS,
    skip_held: bool = False,
) -> DataFrame:
    """Run worker passes and retry sweeps until all active sources' pages are done or dead-lettered.

    A failing page consumes one attempt per cycle, so there are at most ``max_attempts`` cycles.
    Job updates are committed after each cycle, and a restart resumes from there. Returns every job
    with the number of cycles in which it was attempted.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    job_table = ledger.table("page_jobs")
    non_drain_versions = [
        c.version for c in job_table.commits() if not c.tag.startswith("drain")
    ]
    initial_jobs = job_table.read(version=max(non_drain_versions, default=0))

    def get_runnable_jobs() -> DataFrame:
        return check_fetch_eligibility(ledger, job_table.read(), skip_held).filter(
            has_eligibility("ok", *REJECTION_REASONS)
        )

    def build_job_updates() -> DataFrame:
        started_jobs = transitions.start(get_runnable_jobs(), now)
        return transitions.retry_or_dead_letter(
            started_jobs, has_eligibility(*REJECTION_REASONS), now, max_attempts
        )

    while True:
        tag = job_table.next_tag("drain")
        eligibility_states = {
            state
            for (state,) in get_runnable_jobs().select("gate").distinct().collect()
        }
        if "ok" in eligibility_states:
            close_entries(
                ledger,
                collect_claimed(store_claims(ledger, build_job_updates, tag, now)),
            )
        elif eligibility_states:
            failure_tag = job_table.next_tag("drain.failed")
            retry_on_conflict(
                ledger,
                lambda tag=failure_tag: store_jobs(ledger, build_job_updates(), tag),
            )
        else:
            break

    initial_attempts = initial_jobs.selectExpr("job_id", "attempts AS initial_attempts")
    final_jobs = job_table.read().join(initial_attempts, "job_id")
    return final_jobs.select(
        "job_id",
        "status",
        "attempts",
        "record_count",
        (col("attempts") - col("initial_attempts")).alias("rounds"),
    )


def fetch_page_rows(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Preview the source records for every valid stored page, numbered in export order."""
    ledger = Ledger(spark, data_dir, store_dir)
    jobs = ledger.read("page_jobs").select("job_id", "page_payload")
    validated_jobs = jobs.withColumn(
        "verdict", prevent_inlining(payload_verdict(HELPDESK))
    )
    pages = validated_jobs.filter(col("verdict") == "ok").drop("verdict")
    hour_bucket = struct(
        col("threads_createdat").isNull(), floor_timestamp("threads_createdat", HOUR)
    )
    numbered_records = build_numbered_records(
        HELPDESK, pages, *ledger.source_tables(HELPDESK), stretch=hour_bucket
    )
    return numbered_records.select(
        "job_id",
        col("row_no").cast("int"),
        "id",
        col("orderid").alias("order_id"),
        col("updatedon").alias("updated_on"),
        col("threads_id").alias("thread_id"),
        col("threads_createdat").alias("thread_created_at"),
    )


def read_source_by_name(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the standard acceptance request: read the 1000 smallest incident ids by source name."""
    ledger = Ledger(spark, data_dir, store_dir)
    id_rows = (
        ledger.read("incidents").select("id").orderBy("id").take(KEYS_PER_BULK_REQUEST)
    )
    # A null key matches nothing, so a source with no incidents correctly returns an empty result.
    keys = [row.id for row in id_rows] or [None]
    reader = (
        SourceReader(ledger).option("source", "helpdesk").option("incident_ids", keys)
    )
    return reader.load().select(
        "id",
        "threads_id",
        "page_no",
        "record_key",
        "issue_name",
        "threads_threadentrytype_name",
    )

"""Submission intake: store the request first, then its jobs, and only then their queue entries."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    flatten,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from pageledger.functions.identity import deterministic_uuid, id_range_start
from pageledger.functions.keys import build_payload_json
from pageledger.operators.planning import (
    is_accepted,
    paginate_sorted_keys,
    build_pending_jobs,
    plan_pages,
    validate_requests,
)
from pageledger.operators.queue import build_entries
from pageledger.policy import KEYS_PER_BULK_REQUEST, MAX_KEYS_PER_CALL
from pageledger.schemas import BIGINT, INT, SUBMISSIONS, TEXT, extend_schema
from pageledger.sources.spec import SourceSpec
from pageledger.storage.ledger import Ledger
from pageledger.storage.table import Table
from pageledger.workflows.control import log_events, store_changes, store_jobs
from pageledger.workflows.overlap import retry_on_conflict, run_tags, run_concurrently

_VALIDATED_SCHEMA = extend_schema(
    SUBMISSIONS,
    outcome=TEXT,
    key_field=TEXT,
    keys=ArrayType(TEXT),
    batch_cap=INT,
    total_keys=BIGINT,
    total_pages=BIGINT,
)


def validated_submissions(ledger: Ledger) -> Table:
    """Return the table of submissions and their ``outcome``, partitioned by accepted/rejected."""
    decision = when(is_accepted(), "accepted").otherwise("rejected")
    return ledger.output(
        "validated_submissions", _VALIDATED_SCHEMA, folders={"decision": decision}
    )


def store_requests(ledger: Ledger, submissions: DataFrame, tag: str) -> DataFrame:
    """Validate new submissions, store the accepted ones, and return their jobs.

    The validation result is stored first, with the keys and batch cap, so a request is planned the
    same way even if the registry changes before a restart. The caller logs the jobs' events.
    """
    validation_table = validated_submissions(ledger)
    request_table = ledger.table("fetch_requests")
    new_submissions = submissions.dropDuplicates(["request_id"]).join(
        validation_table.read(), "request_id", "anti"
    )
    validated = validation_table.append(
        validate_requests(new_submissions, ledger.registry()), tag
    )

    new_requests = (
        validated.filter(is_accepted())
        .join(
            request_table.read(request_table.version_before(tag)), "request_id", "anti"
        )
        .withColumns({"status": lit("open"), "created_at": col("received_at")})
    )
    request_table.upsert(new_requests, tag)
    return store_changes(ledger, build_pending_jobs(plan_pages(new_requests)), tag)[
        0
    ].drop("events")


def enqueue(ledger: Ledger, jobs: DataFrame, tag: str, now: datetime) -> None:
    """Add one queue entry for each job stored under ``tag``."""
    first_id = id_range_start(ledger.table("page_jobs").version_before(tag) + 1)
    ledger.table("queue_entries").write(build_entries(jobs, lit(first_id), now), tag)


def submit_inbox(ledger: Ledger, now: datetime) -> None:
    """Store and enqueue new submissions, completing any interrupted run first."""
    submissions = ledger.read("submissions")
    queue = ledger.table("queue_entries")

    def store_and_enqueue() -> None:
        for tag in run_tags("submit", validated_submissions(ledger), queue):
            jobs = store_requests(ledger, submissions, tag)
            enqueue_jobs = partial(enqueue, ledger, jobs, tag, now)
            run_concurrently(ledger, enqueue_jobs, partial(log_events, ledger))

    retry_on_conflict(ledger, store_and_enqueue)


def plan_single_request(
    spec: SourceSpec, key_field: str, keys: DataFrame, name: str
) -> DataFrame:
    """Paginate a single-column DataFrame of keys in order, as one request identified by ``name``."""
    return paginate_sorted_keys(keys, *keys.columns, spec.batch_cap).select(
        deterministic_uuid(lit(spec.name), lit(name)).alias("request_id"),
        lit(spec.name).alias("source"),
        lit(key_field).alias("key_field"),
        col("page_index").cast("int").alias("page_no"),
        col("page_keys").cast("array<string>"),
    )


def group_into_bulk_requests(pages: DataFrame, tag: str) -> DataFrame:
    """Assign each page a ``request_no``, ``request_id`` and ``page_no`` based on ``page_index``."""
    pages_per_request = KEYS_PER_BULK_REQUEST // MAX_KEYS_PER_CALL
    request_no = expr(f"page_index div {pages_per_request}")
    return pages.withColumns(
        {
            "request_no": request_no,
            "request_id": deterministic_uuid(
                lit(tag), "source", "key_field", request_no
            ),
            "page_no": (col("page_index") % pages_per_request).cast("int"),
        }
    )


def submit_pages(ledger: Ledger, pages: DataFrame, tag: str, now: datetime) -> None:
    """Store and enqueue pages from ``group_into_bulk_requests`` like regular submissions."""
    sorted_pages = sort_array(collect_list(struct("page_no", "page_keys")))
    query_spec = build_payload_json(
        F.min("key_field"), flatten(sorted_pages["page_keys"])
    )
    enqueue(ledger, store_planned_pages(ledger, pages, tag, now, query_spec), tag, now)


def store_planned_pages(
    ledger: Ledger,
    pages: DataFrame,
    tag: str,
    now: datetime,
    query_spec: Column | None = None,
) -> DataFrame:
    """Store pages planned from a table of keys as open requests, and return their jobs.

    ``query_spec`` is an aggregate expression over a request's pages. If it is omitted, the keys are
    stored only on the pages, which is required when there are too many to fit in one row.
    """
    query_spec = lit("{}") if query_spec is None else query_spec
    timestamped_pages = pages.withColumn("created_at", lit(now))
    requests = timestamped_pages.groupBy("request_id", "source", "created_at").agg(
        count("*").alias("total_pages"), query_spec.alias("query_spec")
    )
    ledger.table("fetch_requests").upsert(
        requests.withColumn("status", lit("open")), tag
    )
    return store_jobs(ledger, build_pending_jobs(timestamped_pages), tag)

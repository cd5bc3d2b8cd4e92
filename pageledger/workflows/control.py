"""Control state shared by all jobs: page updates and their events, held pages, and workers."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pageledger.operators.events import build_job_events
from pageledger.operators.queue import answered, get_latest_heartbeats
from pageledger.operators.transitions import with_fetch_eligibility
from pageledger.schemas import BIGINT, CHANGED_JOBS, TIMESTAMP, TEXT, struct_of
from pageledger.storage.ledger import Ledger
from pageledger.storage.table import Table
from pageledger.workflows.overlap import retry_on_conflict

SCREENED_PAGES = "screened_pages"
# Added to the tag of a write that only renews leases.
RENEWAL_TAG_SUFFIX = ".renewed"


def store_changes(
    ledger: Ledger, jobs: DataFrame, tag: str = ""
) -> tuple[DataFrame, int]:
    """Store the changed jobs. Return the stored rows, with ``events``, and the commit version."""
    job_table = _jobs_table_with_events(ledger)
    commit = job_table.write(jobs.filter(col("events").isNotNull()), tag)
    return job_table.rows_of([commit]), commit.version


def log_events(ledger: Ledger) -> None:
    """Copy any events that were stored with jobs but not yet logged to ``job_events``.

    The log therefore records only committed changes, and events missed because of a crash are
    backfilled by the next call.
    """
    job_table = _jobs_table_with_events(ledger)
    event_table = ledger.table("job_events")
    logged_tags = {commit.tag for commit in event_table.commits()}
    for commit in job_table.commits():
        has_events = not commit.replaces and RENEWAL_TAG_SUFFIX not in commit.tag
        if has_events and (event_tag := f"jobs{commit.version}") not in logged_tags:
            event_table.write(
                build_job_events(job_table.rows_of([commit]), commit.version), event_tag
            )


def store_jobs(ledger: Ledger, jobs: DataFrame, tag: str = "") -> DataFrame:
    """Store the changed jobs, log their events, and return the stored rows."""
    stored, _ = store_changes(ledger, jobs, tag)
    log_events(ledger)
    return stored.drop("events")


def _jobs_table_with_events(ledger: Ledger) -> Table:
    return replace(ledger.table("page_jobs"), schema=CHANGED_JOBS)


def close_entries(ledger: Ledger, jobs: DataFrame) -> None:
    """Mark live queue entries as succeeded for the stored ``jobs`` that are done."""
    table = ledger.table("queue_entries")
    if table.base or table.commits():
        retry_on_conflict(ledger, lambda: table.write(answered(table.read(), jobs)))


def read_held_pages(ledger: Ledger, skip_held: bool) -> DataFrame:
    """Return each ``job_id`` held by the latest screening, or no rows if ``skip_held`` is false."""
    partition_columns = {"lane": lit(None)}
    screened = ledger.output(
        SCREENED_PAGES, struct_of(job_id=TEXT), folders=partition_columns
    )
    return screened.read(lane="held") if skip_held else screened.rows_of([])


def check_fetch_eligibility(
    ledger: Ledger, jobs: DataFrame, skip_held: bool = False
) -> DataFrame:
    """Add ``gate`` to ``jobs`` based on the current kill switches and, optionally, held pages."""
    return with_fetch_eligibility(
        jobs, ledger.registry(), read_held_pages(ledger, skip_held)
    )


def pruned_workers(ledger: Ledger) -> Table:
    """Return the table of workers pruned by a sweep, with the last heartbeat known at that time."""
    return ledger.output(
        "pruned_workers", struct_of(worker_id=BIGINT, last_heartbeat=TIMESTAMP)
    )


def read_known_workers(ledger: Ledger) -> DataFrame:
    """Return each worker's ``last_heartbeat``, excluding pruned workers with no newer heartbeat."""
    pruned = pruned_workers(ledger).read()
    return get_latest_heartbeats(ledger.read("worker_heartbeats")).join(
        pruned, pruned.columns, "anti"
    )

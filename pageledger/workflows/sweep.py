"""The sweep's two recovery mechanisms. Both can run concurrently with intake and workers.

Missed heartbeats release stalled workers' queue entries. Expired leases requeue or dead-letter jobs.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pageledger.functions.states import has_status, is_stuck
from pageledger.operators import queue, transitions
from pageledger.operators.keyed import null_safe_semi_join
from pageledger.scratch import stage
from pageledger.storage.ledger import Ledger
from pageledger.storage.table import WriteConflict
from pageledger.workflows.control import store_jobs
from pageledger.workflows.overlap import retry_on_conflict


def release_stalled_entries(
    ledger: Ledger, workers: DataFrame, now: datetime
) -> DataFrame:
    """Requeue and return the entries held by stalled ``workers``."""
    table = ledger.table("queue_entries")

    def requeue_entries() -> DataFrame:
        decisions = queue.requeue_stalled_entries(table.read(), workers, now)
        return table.upsert(decisions.filter("action = 'retried'"))

    return retry_on_conflict(ledger, requeue_entries)


def reclaim_expired_leases(
    ledger: Ledger, now: datetime, max_attempts: int
) -> DataFrame:
    """End every attempt whose stored lease has expired, and return those jobs with their ``action``.

    A requeued job gets a queue entry unless it already has a live one. A page that is renewed or
    completed before the sweep commits is left unchanged.
    """
    table = ledger.table("queue_entries")

    def reclaim_jobs() -> DataFrame:
        stuck_jobs = ledger.read("page_jobs").filter(is_stuck(now))
        entries = table.read()
        live_counts = queue.count_live_entries(entries)
        expired_jobs = stage(
            transitions.expire_leases(stuck_jobs, live_counts, now, max_attempts)
        )

        # Write the queue first: if the sweep crashes afterwards, the next one finds the same
        # expired leases and sees that their jobs are already queued.
        unqueued_jobs = expired_jobs.filter("action = 'reissued'")
        new_entries = table.upsert(
            queue.build_entries(unqueued_jobs, queue.next_id(entries), now)
        )
        try:
            store_jobs(ledger, expired_jobs)
        except WriteConflict:
            retry_on_conflict(ledger, lambda: _cancel_entries(ledger, new_entries))
            raise
        return expired_jobs

    return retry_on_conflict(ledger, reclaim_jobs)


def _cancel_entries(ledger: Ledger, entries: DataFrame) -> None:
    table = ledger.table("queue_entries")
    waiting = null_safe_semi_join(
        table.read().filter(has_status("todo")), entries, table.key
    )
    table.write(waiting.withColumn("status", lit("failed")))

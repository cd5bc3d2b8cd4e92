"""Service orchestration: run intake, recovery sweeps and workers concurrently on one store."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, zeroifnull

from pageledger.functions.states import has_status, is_stalled_worker
from pageledger.operators import queue, transitions
from pageledger.operators.keyed import (
    null_safe_semi_join,
    null_safe_anti_join,
    union_by_name,
)
from pageledger.operators.kill_switch import filter_active_sources
from pageledger.operators.landing import PAGE_KEY, with_page_key
from pageledger.operators.planning import payload_verdict
from pageledger.plans.monitoring import health_detail
from pageledger.plans.recovery import recovery_sweep
from pageledger.policy import (
    DEFAULT_NOW,
    LEASE,
    MAX_ATTEMPTS,
    PAGES_PER_PASS,
    RAW_RETENTION,
    SWEEP_INTERVAL,
)
from pageledger.sources.registry import by_source
from pageledger.storage.ledger import Ledger
from pageledger.workflows.claims import Claims
from pageledger.workflows.collect import collect_claimed
from pageledger.workflows.control import (
    close_entries,
    read_known_workers,
    store_changes,
)
from pageledger.workflows.overlap import (
    retry_on_conflict,
    start_clock,
    run_concurrently,
)
from pageledger.workflows.retention import retire_writes
from pageledger.workflows.submit import submit_inbox
from pageledger.workflows.sweep import reclaim_expired_leases
from pageledger.workflows.worker import process_waiting_entries


def run_service_cycle(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    retention: timedelta = RAW_RETENTION,
    skip_held: bool = False,
    use_index: bool = False,
    pages_per_pass: int = PAGES_PER_PASS,
) -> DataFrame:
    """Run intake and a sweep concurrently, then process the queue, apply retention and report.

    This is the only job that needs scheduling. It writes only changed rows, logs every page
    transition in ``job_events``, and is safe to interrupt and rerun. The resulting store's health
    is published as ``service_health``, and the raw folders past ``retention`` as
    ``retired_raw_folders``. Returns every job with the cumulative landed row count for its page.
    """
    ledger = Ledger(spark, data_dir, store_dir, use_index=use_index)
    plan_args = (spark, data_dir, ledger.store_dir, now)
    clock = start_clock(now)

    run_concurrently(
        ledger, lambda: submit_inbox(ledger, now), lambda: recovery_sweep(*plan_args)
    )
    process_waiting_entries(ledger, clock, skip_held, pages_per_pass)
    run_concurrently(
        ledger,
        lambda: retire_writes(ledger, before=now - retention),
        lambda: ledger.publish("service_health", health_detail(*plan_args)),
    )

    landed_keys = union_by_name(
        *(with_page_key(df).select(*PAGE_KEY) for _, df in ledger.landed())
    )
    jobs = ledger.read("page_jobs").join(
        landed_keys.groupBy(*PAGE_KEY).count(), PAGE_KEY, "left"
    )
    return jobs.select(
        *(*PAGE_KEY, "source", "status", "attempts", "record_count"),
        zeroifnull("count").alias("landed_rows"),
    )


def work_queue(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    skip_held: bool = False,
    use_index: bool = False,
    pages_per_pass: int = PAGES_PER_PASS,
) -> DataFrame:
    """Process each waiting queue entry once, and return those that reach a terminal status.

    An entry succeeds when its page is done, and fails if its page is dead-lettered or rejected. A
    sweep requeues a rejected page after its lease expires. Entries for paused or unknown sources,
    and those that reference no job, stay queued. At most ``pages_per_pass`` pages are claimed per
    batch, in FIFO order.
    """
    ledger = Ledger(spark, data_dir, store_dir, use_index=use_index)
    finished_entries = process_waiting_entries(
        ledger, start_clock(now), skip_held, pages_per_pass
    )
    return finished_entries.select("entry_id", "status", "attempts")


def work_long_pass(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    duration: timedelta = timedelta(minutes=10),
    sweep_interval: timedelta = SWEEP_INTERVAL,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Process all open pages in a pass that runs longer than their leases, with periodic sweeps.

    A simulated clock advances from ``now`` for ``duration``, without sleeping. Pending pages are
    claimed immediately. Their leases, and those held by live workers, are renewed before expiry;
    all others are reclaimed on expiry. Every owner then tries to complete its pages. Returns
    each page with its ``outcome``: loaded, refused, or taken_over by the sweep at ``swept_at``.
    """
    if sweep_interval <= timedelta(0) or duration < timedelta(0):
        raise ValueError("the clock must run forwards")
    ledger = Ledger(spark, data_dir, store_dir)
    job_table = ledger.table("page_jobs")
    tag = job_table.next_tag("long")

    claimed_jobs, version = retry_on_conflict(
        ledger,
        lambda: store_changes(
            ledger, _claim_and_renew_leases(ledger, now), f"{tag}.claimed"
        ),
    )
    active_claims = Claims(ledger, claimed_jobs.drop("events"), version, tag, now)
    for tick in range(duration // sweep_interval + 1):
        current_time = now + tick * sweep_interval
        if current_time + sweep_interval > active_claims.renewed_at + LEASE:
            active_claims.renew(current_time)
        reclaim_expired_leases(ledger, current_time, max_attempts)

    leased_jobs = job_table.read(version).filter(has_status("in_progress"))
    leased_jobs = filter_active_sources(leased_jobs, ledger.registry())
    payload_status = by_source(payload_verdict)
    rejected_jobs = Claims(
        ledger, leased_jobs.filter(payload_status != "ok"), version, tag, current_time
    ).store(
        lambda jobs: transitions.record_failure(
            jobs, lit(True), transitions.refusal(payload_status), current_time
        ),
        f"{tag}.refused",
    )
    fetched_jobs = collect_claimed(
        Claims(
            ledger,
            leased_jobs.filter(payload_status == "ok"),
            version,
            tag,
            current_time,
        )
    )
    close_entries(ledger, fetched_jobs)

    reclaimed_jobs = null_safe_anti_join(
        leased_jobs, union_by_name(rejected_jobs, fetched_jobs), job_table.key
    )
    reclaimed_cols = {"outcome": lit("taken_over"), "swept_at": col("updated_at")}
    return union_by_name(
        fetched_jobs.withColumn(
            "outcome", when(has_status("done"), "loaded").otherwise("released")
        ),
        rejected_jobs.withColumn("outcome", lit("refused")),
        null_safe_semi_join(
            job_table.read(), reclaimed_jobs, job_table.key
        ).withColumns(reclaimed_cols),
    ).select("job_id", "outcome", "status", "attempts", "swept_at", "record_count")


def _claim_and_renew_leases(ledger: Ledger, now: datetime) -> DataFrame:
    """Claim pending pages and renew the unexpired leases held by live workers."""
    jobs = filter_active_sources(ledger.read("page_jobs"), ledger.registry())
    running_entries = queue.live_entries(
        ledger.read("queue_entries").filter(has_status("doing"))
    )
    live_worker_entries = running_entries.join(
        read_known_workers(ledger).filter(~is_stalled_worker(now)), "worker_id", "semi"
    )
    leased_jobs = jobs.filter(
        has_status("in_progress") & (col("lease_expires_at") >= now)
    )
    return union_by_name(
        transitions.claim_to_fetch(jobs.filter(has_status("pending")), lit(True), now),
        transitions.renew(
            null_safe_semi_join(leased_jobs, live_worker_entries, ["job_id"]), now
        ),
    )

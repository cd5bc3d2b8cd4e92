"""A queue-driven worker that acquires entries, processes their pages, and records each outcome.

The worker sends heartbeats under its own id. If it crashes, the sweep releases its queue entries
after a minute and its pages when their leases expire. A long queue is processed in several passes.
A page's attempt and lease start only with its own pass, so a crash does not affect pages in other
passes, and the earliest requests are served without waiting for the whole queue.
"""

from collections.abc import Callable, Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from pageledger import policy
from pageledger.functions.states import has_status
from pageledger.operators import queue, transitions
from pageledger.operators.keyed import null_safe_semi_join, union_by_name
from pageledger.operators.transitions import has_eligibility
from pageledger.scratch import stage
from pageledger.storage.ledger import Ledger
from pageledger.workflows.claims import store_claims
from pageledger.workflows.collect import collect_claimed
from pageledger.workflows.control import check_fetch_eligibility, pruned_workers
from pageledger.workflows.overlap import (
    meanwhile,
    retry_on_conflict,
    find_interrupted_run,
)

# Internal worker ids start far above any imported worker id.
_FIRST_INTERNAL_WORKER_ID = 1 << 62
_RUN_TAG_PREFIX = "worker"


def process_waiting_entries(
    ledger: Ledger,
    clock: Callable[[], datetime],
    skip_held: bool = False,
    pages_per_pass: int = policy.PAGES_PER_PASS,
) -> DataFrame:
    """Process each waiting entry's page once, and return the entries in their resulting state.

    An interrupted pass is completed first. Each pass re-reads the kill switches.
    """
    if pages_per_pass < 1:
        raise ValueError("a pass must have room for at least one page")
    table = ledger.table("queue_entries")
    completed_tags = set()

    def run_pass(tag: str, pages: DataFrame | None = None) -> None:
        _Worker(ledger, tag, clock(), skip_held, pages).run()
        completed_tags.add(tag)

    if interrupted_tag := find_interrupted_run(
        _RUN_TAG_PREFIX, first=table, last=table
    ):
        run_pass(interrupted_tag)
    for pages in _plan_passes(ledger, skip_held, pages_per_pass):
        run_pass(table.next_tag(_RUN_TAG_PREFIX), pages)
    return table.rows_of(
        [commit for commit in table.commits() if commit.tag in completed_tags]
    )


def _plan_passes(
    ledger: Ledger, skip_held: bool, pages_per_pass: int
) -> Iterator[DataFrame | None]:
    """Yield the job ids for each pass, or a single None if all waiting entries fit in one pass."""
    if (
        ledger.read("queue_entries").filter(has_status("todo")).count()
        <= pages_per_pass
    ):
        yield None
        return
    batches = stage(
        queue.assign_batches(
            stage(_read_eligible_entries(ledger, skip_held)), pages_per_pass
        )
    )
    (max_batch_index,) = batches.agg(zeroifnull(F.max("turn"))).first()
    for batch_index in range(max_batch_index + 1):
        yield batches.filter(col("turn") == batch_index)


def _read_waiting_entries(ledger: Ledger) -> DataFrame:
    return queue.live_entries(ledger.read("queue_entries").filter(has_status("todo")))


def _read_eligible_entries(
    ledger: Ledger, skip_held: bool, pages: DataFrame | None = None
) -> DataFrame:
    """Return waiting entries whose page can be attempted now, optionally limited to ``pages``."""
    waiting = (
        _read_waiting_entries(ledger)
        if pages is None
        else null_safe_semi_join(_read_waiting_entries(ledger), pages, ["job_id"])
    )
    jobs = check_fetch_eligibility(
        ledger,
        null_safe_semi_join(ledger.read("page_jobs"), waiting, ["job_id"]),
        skip_held,
    )
    return null_safe_semi_join(
        waiting, jobs.filter(~has_eligibility(*transitions.BLOCK_REASONS)), ["job_id"]
    )


class _Worker:
    """Runs a single pass under its own worker id."""

    def __init__(
        self,
        ledger: Ledger,
        tag: str,
        now: datetime,
        skip_held: bool,
        pages: DataFrame | None,
    ) -> None:
        self._ledger = ledger
        self._tag = tag
        self._now = now
        self._skip_held = skip_held
        self._queue = ledger.table("queue_entries")
        self._pages = pages
        self._id = _FIRST_INTERNAL_WORKER_ID + int(tag.removeprefix(_RUN_TAG_PREFIX))
        self._last_beat = now

    def run(self) -> None:
        self._beat(self._now)
        with meanwhile(self._beat, policy.HEARTBEAT_INTERVAL, self._now):
            acquired = queue.live_entries(retry_on_conflict(self._ledger, self._take))
            collect_claimed(
                store_claims(
                    self._ledger, lambda: self._decide(acquired), self._tag, self._now
                )
            )
            retry_on_conflict(self._ledger, lambda: self._answer(acquired))
        pruned_workers(self._ledger).write(
            self._own_row(last_heartbeat=self._last_beat)
        )

    def _beat(self, now: datetime) -> None:
        self._ledger.table("worker_heartbeats").write(self._own_row(beat_at=now))
        self._last_beat = now

    def _own_row(self, **timestamps: datetime) -> DataFrame:
        columns = {
            name: lit(value)
            for name, value in {"worker_id": self._id, **timestamps}.items()
        }
        return self._ledger.spark.range(1, numPartitions=1).withColumns(columns)

    def _take(self) -> DataFrame:
        """Acquire the eligible entries. Entries whose page is blocked stay queued, unchanged."""
        eligible = _read_eligible_entries(self._ledger, self._skip_held, self._pages)
        acquired = eligible.withColumns(
            {"status": lit("doing"), "worker_id": lit(self._id)}
        )
        return self._queue.upsert(acquired, f"{self._tag}.taken")

    def _decide(self, acquired: DataFrame) -> DataFrame:
        """Start an attempt on each acquired page, and release waiting pages of paused sources."""
        entries = union_by_name(
            acquired.withColumn("is_taken", lit(True)),
            _read_waiting_entries(self._ledger),
        )
        queued_jobs = entries.groupBy("job_id").agg(F.max("is_taken").alias("is_taken"))
        jobs = self._ledger.read("page_jobs").join(queued_jobs, "job_id")
        jobs = check_fetch_eligibility(self._ledger, jobs, self._skip_held)
        return transitions.start(
            jobs.filter(col("is_taken") | has_eligibility("paused")), self._now
        )

    def _answer(self, acquired: DataFrame) -> DataFrame:
        jobs = null_safe_semi_join(self._ledger.read("page_jobs"), acquired, ["job_id"])
        return self._queue.upsert(
            queue.answered(self._queue.read(), jobs, self._id), self._tag
        )

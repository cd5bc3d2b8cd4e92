"""Concurrency and crash recovery helpers for jobs that share a store."""

import random
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from threading import Event

from pyspark import inheritable_thread_target

from pageledger.storage.ledger import Ledger
from pageledger.storage.table import Table, WriteConflict

MAX_TRIES = 8
CLOCK_STEP = timedelta(seconds=30)


def retry_on_conflict[Result](
    ledger: Ledger, operation: Callable[[], Result]
) -> Result:
    """Run ``operation``, retrying against the latest stored state after a write conflict.

    The operation must itself read every row it changes. Retries use exponential backoff with
    jitter so that two writers do not keep conflicting.
    """
    for attempt in range(1, MAX_TRIES):
        ledger.forget_reads()
        try:
            return operation()
        except WriteConflict:
            time.sleep(random.uniform(0, 0.05 * 2**attempt))
    ledger.forget_reads()
    return operation()


def run_concurrently(ledger: Ledger, *tasks: Callable[[], object]) -> list:
    """Run ``tasks`` concurrently and return their results. A failure does not cancel the others."""
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(ledger.spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


@contextmanager
def meanwhile(
    action: Callable[[datetime], object], every: timedelta, now: datetime
) -> Iterator[None]:
    """Periodically call ``action`` with ``now`` plus the elapsed time while the block runs."""
    stop_event, start_time = Event(), time.monotonic()

    def run_periodically() -> None:
        while not stop_event.wait(every.total_seconds()):
            action(now + timedelta(seconds=time.monotonic() - start_time))

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run_periodically)
        try:
            yield
        finally:
            stop_event.set()
    future.result()


def start_clock(now: datetime) -> Callable[[], datetime]:
    """Return a clock starting at ``now``, for job steps that may begin much later.

    It advances in increments well below every timeout, so a short run is timestamped ``now``
    throughout and is exactly reproducible.
    """
    start_time = time.monotonic()
    return (
        lambda: now
        + timedelta(seconds=time.monotonic() - start_time) // CLOCK_STEP * CLOCK_STEP
    )


def find_interrupted_run(prefix: str, first: Table, last: Table) -> str | None:
    """Return the tag of an interrupted run, or None if there is none.

    A run starts by writing to ``first`` and ends by writing to ``last`` under its unsuffixed tag.
    """
    tag = last.next_tag(prefix)
    return (
        tag
        if any(commit.tag.split(".")[0] == tag for commit in first.commits())
        else None
    )


def run_tags(prefix: str, first: Table, last: Table) -> Iterator[str]:
    """Yield the tag from ``find_interrupted_run``, if any, then a new tag once that run is done."""
    if tag := find_interrupted_run(prefix, first, last):
        yield tag
    yield last.next_tag(prefix)

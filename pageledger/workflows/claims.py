"""Page claims held by one worker pass: lease renewal and detection of lost claims.

A claim is identified by a job id and an attempt number. It is *active* while the stored job is
still in progress on that attempt. Each write is restricted to the pass's active claims and fails
with a conflict if one of them changes concurrently. A page that was swept, or swept and claimed
again, is therefore left to its new owner while the remaining pages continue.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager
from datetime import datetime
from functools import cached_property
from threading import RLock

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, try_element_at

from pageledger import policy
from pageledger.functions.states import has_status
from pageledger.operators import transitions
from pageledger.operators.keyed import null_safe_semi_join, null_safe_anti_join
from pageledger.operators.landing import PAGE_KEY
from pageledger.sources.registry import get_source_specs
from pageledger.sources.spec import SourceSpec
from pageledger.storage.ledger import Ledger
from pageledger.workflows.control import RENEWAL_TAG_SUFFIX, log_events, store_changes
from pageledger.workflows.overlap import meanwhile, retry_on_conflict, run_concurrently


class Claims:
    """Tracks the claims on ``jobs``, which are rows from ``version`` of the job table.

    All writes of the pass are tagged with ``tag`` and timestamped with ``now``. Only leases use the
    time of the last renewal, so the stored output does not depend on how long the pass takes.
    """

    def __init__(
        self, ledger: Ledger, jobs: DataFrame, version: int, tag: str, now: datetime
    ) -> None:
        self.ledger = ledger
        self.jobs = jobs
        self.version = version
        self.tag = tag
        self.now = now
        self._rows = jobs
        self._seen = version
        self._is_whole = True
        self.renewed_at = now
        self._fenced = ledger.beside()
        self._lock = RLock()

    @cached_property
    def sources(self) -> list[SourceSpec]:
        """The source specs of the claimed pages."""
        return get_source_specs(self.jobs)

    def standing(self) -> DataFrame:
        """Return the stored rows of the active claims, reading only other writers' changes."""
        with self._lock:
            changes, self._seen = self._fenced.table("page_jobs").changes_after(
                self._seen
            )
            if changes is not None:
                in_progress = changes.filter(has_status("in_progress"))
                still_active = null_safe_semi_join(
                    in_progress, self._rows, ["job_id", "attempts"]
                )
                self._rows = null_safe_anti_join(
                    self._rows, changes, ["job_id"]
                ).unionByName(still_active)
                self._is_whole = False
            return self._rows

    def of_standing(self, df: DataFrame) -> DataFrame:
        """Filter rows of the claimed pages to those whose claim is still active."""
        active_claims = self.standing()
        return df if self._is_whole else df.join(active_claims, PAGE_KEY, "left_semi")

    def store(
        self, transition: Callable[[DataFrame], DataFrame], tag: str
    ) -> DataFrame:
        """Renew the active claims, apply ``transition``, then store and return the result."""

        def try_store() -> tuple[DataFrame, int]:
            renewed = transitions.renew(self.standing(), self.renewed_at)
            return store_changes(self._fenced, transition(renewed), tag)

        with self._lock:
            stored, self._seen = retry_on_conflict(self._fenced, try_store)
            self._rows = stored.drop("events").filter(has_status("in_progress"))
        return stored.drop("events")

    def finish(self, transition: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply the pass's final transition with ``store`` and log its events."""
        stored = self.store(transition, self.tag)
        log_events(self.ledger)
        return stored

    def renew(self, now: datetime) -> None:
        """Extend every active lease to its full duration, starting at ``now``."""
        with self._lock:
            self.renewed_at = now
            tag = self._fenced.table("page_jobs").next_tag(
                self.tag + RENEWAL_TAG_SUFFIX
            )
            self.store(lambda renewed: renewed, tag)

    def kept_alive(self) -> AbstractContextManager[None]:
        """Return a context manager that periodically renews leases well before they expire."""
        return meanwhile(self.renew, policy.RENEWAL_INTERVAL, self.now)

    def while_logging[Result](self, task: Callable[[], Result]) -> Result:
        """Run ``task`` while concurrently logging the events of earlier steps."""
        return run_concurrently(self.ledger, task, lambda: log_events(self.ledger))[0]


def store_claims(
    ledger: Ledger, build_updates: Callable[[], DataFrame], tag: str, now: datetime
) -> Claims:
    """Store the jobs that ``build_updates`` reads and changes, and return the resulting claims.

    An interrupted run gets its previously stored claims instead.
    """
    stored, version = retry_on_conflict(
        ledger, lambda: store_changes(ledger, build_updates(), f"{tag}.claimed")
    )
    claimed = stored.filter(try_element_at("events", lit(-1)) == "claimed")
    return Claims(ledger, claimed.drop("events"), version, tag, now)

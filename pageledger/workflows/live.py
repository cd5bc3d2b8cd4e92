"""Rate-limited fetching from a live source, in one-minute batches."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when, zeroifnull

from pageledger.files import qualify_path
from pageledger.functions.identity import page_uri
from pageledger.operators import transitions
from pageledger.operators.bodies import inspect_bodies, is_loadable, parse_bodies
from pageledger.operators.planning import payload_verdict
from pageledger.scratch import stage
from pageledger.sources.endpoint import Endpoint, StoredKillSwitch
from pageledger.sources.live import CALL_RESULT_SCHEMA, call_source
from pageledger.sources.registry import by_source
from pageledger.storage.ledger import Ledger
from pageledger.workflows.claims import Claims, store_claims
from pageledger.workflows.collect import land_responses, load
from pageledger.workflows.control import close_entries, read_held_pages


def claim_rate_limited_batch(
    ledger: Ledger, num_workers: int, tag: str, now: datetime
) -> Claims:
    """Claim pending pages up to each active source's per-minute rate limit."""

    def build_claims() -> DataFrame:
        jobs = ledger.read("page_jobs")
        held_pages = read_held_pages(ledger, skip_held=True)
        decisions = transitions.claim_within_rate(
            jobs, ledger.registry(), held_pages, now, num_workers
        )
        return decisions.filter(col("action") == "claimed").withColumn(
            "raw_uri", page_uri()
        )

    return store_claims(ledger, build_claims, tag, now)


def fetch_claimed(claims: Claims, endpoint: Endpoint) -> DataFrame:
    """Fetch the claimed pages from the source, then land and load the responses.

    Returns the stored jobs with ``tries`` and ``outcome``: loaded, paused, refused, failed or
    unloadable. Unloadable responses are still retained for auditing.
    """
    ledger = claims.ledger
    kill_switch = StoredKillSwitch(
        qualify_path(ledger.spark, ledger.table("source_registry").path)
    )
    with claims.kept_alive():
        valid_jobs = claims.standing().filter(by_source(payload_verdict) == "ok")
        call_results = call_source(valid_jobs, ledger.registry(), endpoint, kill_switch)
        table = ledger.output("live_calls", CALL_RESULT_SCHEMA)
        stored_calls = claims.while_logging(
            lambda: table.append(call_results, claims.tag)
        )
        jobs_with_calls = claims.jobs.join(stored_calls, "job_id")
        responses = jobs_with_calls.filter(col("outcome") == "answered")
        objects = claims.of_standing(
            responses.withColumn("written_at", lit(claims.now))
        )
        landed = land_responses(claims, objects)
        record_counts = claims.while_logging(
            lambda: load(claims, *landed, parse_bodies)
        )

    outcome = (
        when(col("outcome").isNull(), "refused")
        .when(col("outcome") != "answered", col("outcome"))
        .when(is_loadable(), "loaded")
        .otherwise("unloadable")
    )
    inspected = inspect_bodies(jobs_with_calls).select(
        "job_id", "outcome", "tries", "error", "verdict"
    )
    results = stage(
        claims.jobs.select("job_id")
        .join(record_counts, "job_id", "left")
        .join(inspected, "job_id", "left")
        .withColumns({"outcome": outcome, "tries": zeroifnull("tries")})
    )
    stored = claims.finish(
        lambda jobs: _apply_call_outcomes(jobs.join(results, "job_id"), claims.now)
    )
    close_entries(ledger, stored)
    return stored.join(results.select("job_id", "outcome", "tries"), "job_id")


def _apply_call_outcomes(jobs: DataFrame, now: datetime) -> DataFrame:
    outcome = col("outcome")
    reason = concat_ws(
        ": ", outcome, coalesce("error", "verdict", by_source(payload_verdict))
    )
    jobs = transitions.complete(jobs, outcome == "loaded", col("records"), now)
    jobs = transitions.record_failure(
        jobs, ~outcome.isin("loaded", "paused"), reason, now
    )
    return transitions.roll_back_claim(jobs, outcome == "paused", now)

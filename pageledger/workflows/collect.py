"""Page collection: claim, fetch, land the raw bytes, load the records, and finally mark done.

The order prevents data loss. A crash between two steps leaves the page visibly unfinished,
whereas marking it done any earlier could silently lose its rows.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from pageledger import schemas
from pageledger.functions.identity import page_uri
from pageledger.operators import transitions
from pageledger.operators.bodies import (
    is_loadable,
    landing_records,
    parse_bodies,
    parse_own_bodies,
)
from pageledger.operators.keyed import union_by_name
from pageledger.operators.kill_switch import filter_active_sources
from pageledger.operators.lookup import build_page_responses
from pageledger.operators.raw_zone import build_manifest_entries, with_fingerprint
from pageledger.scratch import repartition_if_small
from pageledger.sources.registry import matches_source, split_by_source
from pageledger.sources.spec import SourceSpec
from pageledger.storage.key_index import get_lookup_tables
from pageledger.storage.ledger import Ledger
from pageledger.storage.table import PARQUET_BODIES, Table
from pageledger.workflows.claims import Claims, store_claims
from pageledger.workflows.overlap import retry_on_conflict
from pageledger.workflows.submit import store_requests


@contextmanager
def parsed_once(
    objects: DataFrame, with_bodies: Callable[[DataFrame], DataFrame] = lambda df: df
) -> Iterator[dict[SourceSpec, DataFrame]]:
    """Parse bodies per source and cache them for reuse. Only unloadable bodies keep their bytes.

    If the bodies still need to be looked up, ``with_bodies`` does so for one source at a time,
    which avoids moving the bytes of other sources.
    """
    unloadable_body = when(~is_loadable(), col("body"))
    parsed_by_source = {
        spec: parse_bodies(spec, with_bodies(source_df))
        .withColumn("body", unloadable_body)
        .persist()
        for spec, source_df in split_by_source(objects)
    }
    try:
        yield parsed_by_source
    finally:
        for source_df in parsed_by_source.values():
            source_df.unpersist()


def union_parse_results(parsed_by_source: dict[SourceSpec, DataFrame]) -> DataFrame:
    """Union the parsed objects of all sources, dropping the ``records`` column."""
    return union_by_name(
        *(source_df.drop("records") for source_df in parsed_by_source.values())
    )


def quarantine(ledger: Ledger, name: str) -> Table:
    """Return a quarantine table for unloadable raw objects, each with its ``verdict``."""
    schema = schemas.extend_schema(schemas.RAW_PAGES, verdict=schemas.TEXT)
    return ledger.output(name, schema, file_format=PARQUET_BODIES)


def claim_pages(ledger: Ledger, jobs: DataFrame, tag: str, now: datetime) -> Claims:
    """Claim each of ``jobs``, which must not yet be visible to other workers through a queue."""
    claimed = transitions.claim_to_fetch(jobs, lit(True), now)
    return store_claims(ledger, lambda: claimed, tag, now)


def build_claimed_responses(claims: Claims, pages: DataFrame) -> DataFrame:
    """Build responses for a subset of the claimed pages from their source tables."""
    responses = []
    for spec in claims.sources:
        source_pages = pages.filter(matches_source(spec)).withColumn(
            "raw_uri", coalesce("raw_uri", page_uri())
        )
        responses.append(
            build_page_responses(
                spec,
                source_pages,
                *get_lookup_tables(claims.ledger, spec, source_pages),
                claims.now,
            )
        )
    return union_by_name(*responses)


def land_responses(claims: Claims, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Store responses and update the manifest and jobs. Return raw objects and manifest rows."""
    ledger = claims.ledger
    tag = f"{claims.tag}.landed"
    objects = ledger.table("raw_pages").append(responses, claims.tag)

    def upsert_manifest() -> DataFrame:
        entries = build_manifest_entries(with_fingerprint(objects), claims.jobs)
        return ledger.table("raw_manifest").upsert(claims.of_standing(entries), tag)

    manifest_entries = retry_on_conflict(ledger, upsert_manifest)

    def mark_jobs_landed(jobs: DataFrame) -> DataFrame:
        jobs_with_paths = jobs.join(
            manifest_entries.selectExpr("job_id", "raw_uri AS path"), "job_id", "left"
        )
        return transitions.mark_landed(jobs_with_paths, col("path"), claims.now)

    claims.store(mark_jobs_landed, tag)
    return objects, manifest_entries


def load(
    claims: Claims,
    objects: DataFrame,
    listed: DataFrame,
    parse: Callable[[SourceSpec, DataFrame], DataFrame] = parse_own_bodies,
) -> DataFrame:
    """Append landed pages to their landing tables. Return the ``records`` count per ``job_id``."""
    ledger, appended_uris = claims.ledger, []
    for spec in claims.sources:
        bodies = claims.of_standing(
            repartition_if_small(objects.filter(matches_source(spec)), "raw_uri")
        )
        records = landing_records(parse(spec, bodies), lit(claims.now))
        stored = ledger.landing(spec).append(records, claims.tag)
        appended_uris.append(stored.select(col("_raw_uri").alias("raw_uri")))

    record_counts = union_by_name(*appended_uris).groupBy("raw_uri").count()
    entries = listed.join(record_counts, "raw_uri", "left")
    entries = entries.withColumn("record_count", zeroifnull("count"))
    manifest = ledger.table("raw_manifest")
    tag = f"{claims.tag}.loaded"
    upserted = retry_on_conflict(
        ledger, lambda: manifest.upsert(claims.of_standing(entries), tag)
    )
    return upserted.select("job_id", col("record_count").alias("records"))


def collect_claimed(claims: Claims) -> DataFrame:
    """Collect claimed pages from their source tables and return the finalized jobs as stored.

    Leases are renewed throughout. If a claim is lost anyway, the page is left to its new owner.
    Kill switches are re-read after claiming, because the claim may predate an interruption.
    The claim is rolled back for any page whose source was paused before the fetch.
    """
    with claims.kept_alive():
        paused_sources = claims.ledger.registry().filter("paused")
        eligible_pages = claims.standing().join(paused_sources, "source", "left_anti")
        landed = claims.while_logging(
            lambda: land_responses(
                claims, build_claimed_responses(claims, eligible_pages)
            )
        )
        record_counts = claims.while_logging(lambda: load(claims, *landed))

    def complete_or_roll_back(jobs: DataFrame) -> DataFrame:
        jobs = jobs.join(record_counts, "job_id", "left")
        record_count = col("records")
        updated_jobs = transitions.complete(
            jobs, record_count.isNotNull(), record_count, claims.now
        )
        return transitions.roll_back_claim(
            updated_jobs, record_count.isNull(), claims.now
        )

    return claims.finish(complete_or_roll_back)


def collect_submissions(
    ledger: Ledger, submissions: DataFrame, tag: str, now: datetime
) -> None:
    """Store new submissions and collect them immediately. Pages of paused sources stay pending."""
    jobs = store_requests(ledger, submissions, f"{tag}.planned")
    collect_claimed(
        claim_pages(ledger, filter_active_sources(jobs, ledger.registry()), tag, now)
    )

"""Check the integrity of completed pages and choose a repair action for each."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    struct,
    transform,
    when,
)

from pageledger.operators.bodies import is_loadable, landing_records, parse_bodies
from pageledger.operators.keyed import null_safe_semi_join, sum_by_key
from pageledger.operators.landing import PAGE_KEY, with_page_key
from pageledger.operators.raw_zone import raw_objects, with_fingerprint
from pageledger.sources.spec import SourceSpec


def with_integrity_checks(
    spec: SourceSpec, jobs: DataFrame, writes: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Add the ``written_at``, entity keys (``sent``) and ``fault`` of each job's raw object.

    ``fault`` is null for a valid object, and otherwise missing, unlisted, altered or unloadable.
    Bodies are validated and parsed in the scan stage to avoid shuffling them.
    """
    entity_keys = transform("records", lambda record: _entity_key(spec, record))
    objects = parse_bodies(spec, with_fingerprint(writes)).select(
        "raw_uri",
        "written_at",
        "verdict",
        entity_keys.alias("sent"),
        _fingerprint().alias("found"),
    )
    fault = (
        when(col("found").isNull(), "missing")
        .when(col("listed").isNull(), "unlisted")
        .when(col("found") != col("listed"), "altered")
        .when(~is_loadable(), "unloadable")
    )
    return (
        jobs.join(raw_objects(objects), "raw_uri", "left")
        .join(
            manifest.select("raw_uri", _fingerprint().alias("listed")),
            "raw_uri",
            "left",
        )
        .select(*jobs.columns, "written_at", "sent", fault.alias("fault"))
    )


def with_repair_action(
    spec: SourceSpec,
    pages: DataFrame,
    landing: DataFrame,
    now: datetime,
    retention: timedelta,
) -> DataFrame:
    """Reconcile pages from ``with_integrity_checks`` with the landing table and add ``action``.

    A page with a valid raw object is either intact or to be reloaded. For a reload, ``lost`` lists
    the entities missing from the landing table and ``appended_rows`` counts their records. A page
    without a valid object is expired if it is past retention and all its records have landed, and
    must otherwise be recollected. ``entities`` is the page's entity count after repair.
    """
    entity_counts = sum_by_key(
        [*PAGE_KEY, "entity"],
        with_page_key(landing).select(
            *PAGE_KEY,
            struct(*spec.entity_key).alias("entity"),
            _presence_flag("landed")
        ),
        pages.filter("fault IS NULL").select(
            *PAGE_KEY, explode("sent").alias("entity"), _presence_flag("sent")
        ),
    )
    is_missing = col("landed") == 0
    page_stats = entity_counts.groupBy(*PAGE_KEY).agg(
        count("*").alias("entities"),
        F.sum(when(is_missing, col("sent"))).alias("appended_rows"),
        collect_list(when(is_missing, col("entity"))).alias("lost"),
    )
    is_past_retention = col("raw_written_at") < now - retention
    action = (
        when(col("appended_rows") > 0, "reloaded")
        .when(col("fault").isNull(), "intact")
        .when(is_past_retention & (col("entities") >= col("record_count")), "expired")
        .otherwise("recollect")
    )
    reconciled = pages.drop("sent").join(page_stats, PAGE_KEY, "left")
    return reconciled.fillna(0, ["entities", "appended_rows"]).withColumn(
        "action", action
    )


def recover_missing_records(
    spec: SourceSpec, pages: DataFrame, writes: DataFrame, now: datetime
) -> DataFrame:
    """Rebuild landing rows for each page's ``lost`` entities from the exact writes verified."""
    write_key = ["raw_uri", "written_at"]
    bodies = raw_objects(writes.join(pages, write_key, "left_semi")).select(
        *write_key, "body"
    )
    parsed = parse_bodies(
        spec, pages.select(*PAGE_KEY, *write_key).join(bodies, write_key)
    )
    missing_keys = pages.selectExpr(
        "request_id AS _request_id", "bigint(page_no) AS _page_no", "inline(lost)"
    )
    return null_safe_semi_join(
        landing_records(parsed, lit(now)), missing_keys, missing_keys.columns
    )


def _entity_key(spec: SourceSpec, record: Column) -> Column:
    return struct(*(record[name].alias(name) for name in spec.entity_key))


def _fingerprint() -> Column:
    return struct("byte_size", "sha256")


def _presence_flag(name: str) -> Column:
    return lit(1).alias(name)

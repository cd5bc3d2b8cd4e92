"""Reconciliation checks between tables that are written separately but must stay consistent."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, expr, lit, when, zeroifnull

from pageledger.functions.keys import concat_keys
from pageledger.functions.states import has_status
from pageledger.operators import constraints
from pageledger.operators.keyed import (
    join_skewed_with_aggregate,
    union_by_name,
    sum_by_key,
)
from pageledger.operators.landing import (
    PAGE_KEY,
    answered_keys,
    with_page_key,
    count_by_page,
)
from pageledger.operators.lookup import build_key_index
from pageledger.operators.planning import (
    explode_payload_keys,
    payload_lists,
    plan_pages,
    validate_requests,
)
from pageledger.operators.queue import find_inconsistencies
from pageledger.sources.helpdesk import HELPDESK
from pageledger.sources.registry import by_source
from pageledger.storage.ledger import Ledger

_CONSTRAINED_TABLES = (
    "source_registry",
    "incidents",
    "incident_threads",
    "fetch_requests",
    "page_jobs",
    "queue_entries",
    "raw_manifest",
    "landing_rows",
)


def request_conservation_audit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Reconcile counts per request to verify that no page or record was lost or duplicated.

    A request is ``balanced`` if its counts of planned pages, jobs, done jobs, raw objects and
    manifest rows are equal, and its count of distinct landed records matches the manifest.
    """
    ledger = Ledger(spark, data_dir, store_dir)

    def select_counts(df: DataFrame, **count_cols: Column) -> DataFrame:
        return df.withColumns(count_cols).select("request_id", *count_cols)

    one = lit(1)
    objects = ledger.read("raw_pages").select("request_id", "raw_uri").distinct()
    landing_tables = ledger.landed()
    record_keys = (
        with_page_key(df).select(*PAGE_KEY, *spec.record_identity)
        for spec, df in landing_tables
    )
    counts = sum_by_key(
        ["request_id"],
        select_counts(
            ledger.read("fetch_requests"), known=one, total_pages=col("total_pages")
        ),
        select_counts(
            ledger.read("page_jobs"),
            jobs=one,
            done_jobs=has_status("done"),
            unloaded_jobs=col("raw_written_at").isNotNull() & col("loaded_at").isNull(),
        ),
        select_counts(objects, raw_objects=one),
        select_counts(
            ledger.read("raw_manifest"),
            manifest_rows=one,
            manifest_records=col("record_count"),
        ),
        *(select_counts(df.distinct(), landed_records=one) for df in record_keys),
    )

    total_pages = when(col("known") > 0, col("total_pages").cast("int"))
    is_balanced = expr("unloaded_jobs = 0 AND landed_records = manifest_records")
    for name in ("jobs", "done_jobs", "raw_objects", "manifest_rows"):
        is_balanced &= total_pages.eqNullSafe(col(name))
    return counts.withColumns(
        {"total_pages": total_pages, "balanced": is_balanced}
    ).drop("known")


def page_load_audit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare recorded and landed counts per page to find partial, duplicate and unexpected loads."""
    ledger = Ledger(spark, data_dir, store_dir)
    landed_counts = union_by_name(
        *(count_by_page(spec, df) for spec, df in ledger.landed())
    )
    is_done = has_status("done").eqNullSafe(True)
    expected = col("record_count")
    verdict = (
        when(~is_done, "not_done")
        .when(expected.isNull(), "uncounted")
        .when(col("records") < expected, "short")
        .when(col("landed_rows") > expected, "surplus")
        .otherwise("ok")
    )
    return (
        landed_counts.join(ledger.read("page_jobs"), PAGE_KEY, "full")
        .filter(is_done | col("landed_rows").isNotNull())
        .fillna(0, ["landed_rows", "records", "entities"])
        .select(
            *PAGE_KEY,
            "record_count",
            "landed_rows",
            "entities",
            verdict.alias("verdict"),
        )
    )


def table_constraint_checks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Check schemas, keys, referential integrity and allowed values, and count violations per rule.

    Raises an error if a table's columns differ from its declared schema. The keys of violating rows
    are published as ``constraint_violations``.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    tables = {name: ledger.read_verified(name) for name in _CONSTRAINED_TABLES}
    rules = constraints.service_constraints()
    violations = ledger.publish(
        "constraint_violations", constraints.violations(rules, tables)
    )
    return sum_by_key(
        ["check_name"],
        constraints.count_checked_rows(rules, tables),
        violations.select("check_name", lit(1).alias("violations")),
    )


def queue_consistency_audit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find page jobs with missing, duplicate or unnecessary queue entries."""
    ledger = Ledger(spark, data_dir, store_dir)
    return find_inconsistencies(
        ledger.read("page_jobs"), ledger.read("queue_entries")
    ).select("job_id", "finding", col("status").alias("job_status"), "live_entries")


def stored_plan_audit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Replan each stored request and list the pages where its jobs differ from the plan."""
    ledger = Ledger(spark, data_dir, store_dir)
    registry = ledger.registry()
    requests = ledger.read("fetch_requests").join(registry, "source", "left_semi")
    planned = plan_pages(validate_requests(requests, registry))
    stored = (
        ledger.read("page_jobs")
        .join(requests, "request_id", "left_semi")
        .select(*PAGE_KEY, by_source(payload_lists).alias("lists"))
    )

    stored_lists = col("lists")
    page_keys = col("page_keys")
    planned_key_count = zeroifnull(array_size(page_keys))
    stored_key_count = zeroifnull(array_size(concat_keys(stored_lists)))
    keys_differ = (stored_lists[col("key_field")] != page_keys) | (
        stored_key_count != planned_key_count
    )
    finding = (
        when(stored_lists.isNull(), "missing_job")
        .when(page_keys.isNull(), "extra_job")
        .when(keys_differ, "different_keys")
    )
    return (
        planned.join(stored, PAGE_KEY, "full")
        .filter(finding.isNotNull())
        .select(
            *PAGE_KEY,
            finding.alias("finding"),
            planned_key_count.alias("planned_keys"),
            stored_key_count.alias("stored_keys"),
        )
    )


def unanswered_keys(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List keys of done pages that returned no rows, and whether each now exists in the source."""
    ledger = Ledger(spark, data_dir, store_dir)
    join_keys = ["key_field", "key_text"]
    done_jobs = ledger.read("page_jobs").filter(has_status("done"))
    requested_keys = explode_payload_keys(done_jobs, payload_lists(HELPDESK))
    source_keys = (
        build_key_index(HELPDESK, ledger.read("incidents"))
        .select(*join_keys)
        .distinct()
    )
    landed_keys = answered_keys(HELPDESK, ledger.read("landing_rows"))
    unmatched_keys = requested_keys.join(
        landed_keys, [*PAGE_KEY, *join_keys], "left_anti"
    )
    return join_skewed_with_aggregate(
        unmatched_keys, source_keys.withColumn("known", lit(True)), join_keys, "left"
    ).select(
        "job_id",
        *join_keys,
        "request_id",
        col("known").isNotNull().alias("known_to_source"),
    )

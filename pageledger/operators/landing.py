"""Landing table metrics. Duplicates are part of the audit trail and are deliberately counted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
    zeroifnull,
)

from pageledger.functions.keys import explode_row_keys
from pageledger.operators.keyed import union_by_name, sum_by_key
from pageledger.sources.spec import SourceSpec

PAGE_KEY = ["request_id", "page_no"]


def with_page_key(landing: DataFrame) -> DataFrame:
    """Rename the landing table's request and page columns to match the jobs table."""
    return landing.withColumnsRenamed(
        {"_request_id": "request_id", "_page_no": "page_no"}
    )


def count_by_page(
    spec: SourceSpec, landing: DataFrame, only: DataFrame | None = None
) -> DataFrame:
    """Count ``landed_rows``, distinct ``records`` and distinct ``entities`` per page.

    If ``only`` is given, the result is restricted to the pages it contains.
    """
    rows = with_page_key(landing)
    if only is not None:
        rows = rows.join(only.select(*PAGE_KEY), PAGE_KEY, "left_semi")
    distinct_count = count_distinct(struct(*spec.record_identity))
    entity_counts = rows.groupBy(*PAGE_KEY, *spec.entity_key).agg(
        count("*").alias("landed_rows"),
        (distinct_count if spec.repeats_entities else lit(1)).alias("records"),
    )
    return entity_counts.groupBy(*PAGE_KEY).agg(
        F.sum("landed_rows").alias("landed_rows"),
        zeroifnull(F.sum("records")).alias("records"),
        count("*").alias("entities"),
    )


def answered_keys(spec: SourceSpec, landing: DataFrame) -> DataFrame:
    """Return the distinct (``key_field``, ``key_text``) pairs in each page's landed rows."""
    return (
        with_page_key(landing)
        .select(*PAGE_KEY, explode_row_keys(spec.key_columns))
        .distinct()
    )


def count_by_request(spec: SourceSpec, landing: DataFrame) -> DataFrame:
    """Count ``landed_rows``, distinct ``parents`` and distinct ``entities`` per request."""
    parent_id, _ = spec.entity_key
    entity_counts = (
        with_page_key(landing).groupBy("request_id", *spec.entity_key).count()
    )
    return entity_counts.groupBy("request_id").agg(
        F.sum("count").alias("landed_rows"),
        count_distinct(parent_id).alias("parents"),
        count("*").alias("entities"),
    )


def count_new_versions(spec: SourceSpec, landing: DataFrame) -> DataFrame:
    """Count ``landed_rows``, distinct ``versions`` and first-seen ``new_versions`` per request."""
    version_key = [*spec.entity_key, spec.version]
    rows = with_page_key(landing)
    version_counts = (
        rows.groupBy("request_id", *version_key)
        .agg(count("*").alias("landed_rows"))
        .select("request_id", "landed_rows", lit(1).alias("versions"))
    )
    ingestion_order = struct(col("_ingested_at").isNull(), "_ingested_at", "request_id")
    new_versions = (
        rows.groupBy(*version_key)
        .agg(F.min(ingestion_order).alias("first"))
        .select("first.request_id", lit(1).alias("new_versions"))
    )
    return sum_by_key(["request_id"], version_counts, new_versions)


def compare_with_source(
    spec: SourceSpec, records: DataFrame, landing: DataFrame
) -> DataFrame:
    """Reconcile source ``records`` with the landing table, returning one row per entity in either.

    ``state`` is missing, gone, stale, in_sync or ahead. An empty child ID is treated as null, and a
    null version as the oldest. The two sides are unioned and aggregated once instead of joined.
    """
    parent_id, child_id = spec.entity_key

    def select_versions(rows: DataFrame, prefix: str) -> DataFrame:
        normalized_child_id = when(col(child_id).cast("string") != "", col(child_id))
        return rows.select(
            parent_id,
            normalized_child_id.alias(child_id),
            lit(True).alias(f"{prefix}_has_it"),
            col(spec.version).alias(f"{prefix}_updated_on"),
        )

    combined = union_by_name(
        select_versions(records, "source"), select_versions(landing, "landed")
    )
    entities = combined.groupBy(*spec.entity_key).agg(
        *(F.max(name).alias(name) for name in combined.drop(*spec.entity_key).columns)
    )
    source_version = col("source_updated_on")
    landed_version = col("landed_updated_on")
    state = (
        when(col("landed_has_it").isNull(), "missing")
        .when(col("source_has_it").isNull(), "gone")
        .when(landed_version.eqNullSafe(source_version), "in_sync")
        .when(landed_version.isNull() | (landed_version < source_version), "stale")
        .otherwise("ahead")
    )
    return entities.select(
        *spec.entity_key, state.alias("state"), source_version, landed_version
    )


def with_lineage(
    current: DataFrame, manifest: DataFrame, jobs: DataFrame, writes: DataFrame
) -> DataFrame:
    """Add ``raw_uri``, ``job_id``, ``sha256``, ``owner`` and ``evidence`` to landed rows.

    ``evidence`` is no_object if the raw object is missing, overwritten if it was rewritten after
    the row was ingested, and present otherwise.
    """
    manifest_with_owner = manifest.select("raw_uri", "job_id", "sha256").join(
        jobs.select("job_id", "owner"), "job_id", "left"
    )
    latest_writes = writes.groupBy("raw_uri").agg(
        F.max("written_at").alias("written_at")
    )
    evidence = (
        when(col("written_at").isNull(), "no_object")
        .when(col("written_at") > col("_ingested_at"), "overwritten")
        .otherwise("present")
    )
    return (
        current.withColumnRenamed("_raw_uri", "raw_uri")
        .join(
            manifest_with_owner.join(latest_writes, "raw_uri", "full"),
            "raw_uri",
            "left",
        )
        .withColumn("evidence", evidence)
    )

"""Split key lists into pages and build a pending job for each page."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    lit,
    posexplode,
    sort_array,
    when,
    zeroifnull,
)

from pageledger import schemas
from pageledger.functions.binding import let, prevent_inlining
from pageledger.functions.identity import deterministic_uuid
from pageledger.functions.keys import (
    concat_keys,
    first_non_empty_list,
    key_lists,
    build_payload_json,
    distinct_non_null_keys,
)
from pageledger.operators.ordering import with_row_number
from pageledger.sources.registry import by_source
from pageledger.sources.spec import SourceSpec


def validate_requests(
    requests: DataFrame, registry: DataFrame | None = None
) -> DataFrame:
    """Validate each request's ``source`` and ``query_spec``.

    Adds ``outcome``, the selected list as ``key_field`` and ``keys``, ``batch_cap``, ``total_keys``
    and ``total_pages``. Data is fetched by key only, so a request without keys is rejected, never
    treated as a full extract. Without a ``registry``, the cap comes from the source spec.
    """
    if registry is None:
        with_cap = requests.withColumn(
            "batch_cap", by_source(lambda spec: lit(spec.batch_cap))
        )
    else:
        with_cap = requests.join(
            registry.select("source", "batch_cap"), "source", "left"
        )
    candidate_lists = by_source(lambda spec: key_lists("query_spec", spec.key_lists))
    selected_list = when(
        col("batch_cap").isNotNull(), first_non_empty_list(candidate_lists)
    )
    total_keys = zeroifnull(array_size("chosen.value")).cast("bigint")
    outcome = (
        when(col("batch_cap").isNull(), "unknown_source")
        .when(total_keys == 0, "no_keys")
        .otherwise("accepted")
    )
    return with_cap.withColumn("chosen", prevent_inlining(selected_list)).select(
        *(name for name in requests.columns if name != "total_pages"),
        outcome.alias("outcome"),
        col("chosen.key").alias("key_field"),
        col("chosen.value").alias("keys"),
        "batch_cap",
        total_keys.alias("total_keys"),
        zeroifnull(ceil(total_keys / col("batch_cap"))).alias("total_pages"),
    )


def is_accepted() -> Column:
    """Return whether a request passed validation."""
    return col("outcome") == "accepted"


def plan_pages(validated_requests: DataFrame) -> DataFrame:
    """Split each accepted request's keys into pages of up to ``batch_cap``, preserving order.

    ``page_no`` and ``page_keys`` replace the full key list. The list is sliced within its row, so
    planning needs no shuffle.
    """
    slices = expr(
        "transform(sequence(1, size(keys), batch_cap), first -> slice(keys, first, batch_cap))"
    )
    return (
        validated_requests.filter(is_accepted())
        .select("*", posexplode(slices).alias("page_no", "page_keys"))
        .drop("query_spec", "keys")
    )


def paginate_sorted_keys(
    keys: DataFrame, key_col: str, page_size: int, *, within: Sequence[str] = ()
) -> DataFrame:
    """Sort keys, given one per row, and split them into pages per ``within`` group.

    Returns a zero-based ``page_index`` and ``page_keys``. Never builds an array larger than a page.
    """
    numbered = with_row_number(keys, "position", [key_col], within=within, start=0)
    page_index = expr(f"position div {page_size}").alias("page_index")
    return numbered.groupBy(*within, page_index).agg(
        sort_array(collect_list(key_col)).alias("page_keys")
    )


def build_pending_jobs(pages: DataFrame, payload: Column | None = None) -> DataFrame:
    """Build one pending job per page. The payload defaults to its keys and is never replanned."""
    payload = (
        build_payload_json(col("key_field"), col("page_keys"))
        if payload is None
        else payload
    )
    return pages.select(
        deterministic_uuid("request_id", "page_no").alias("job_id"),
        "request_id",
        "source",
        "page_no",
        payload.alias("page_payload"),
        lit("pending").alias("status"),
        lit(0).alias("attempts"),
        "created_at",
        col("created_at").alias("updated_at"),
        lit(["planned"]).alias("events"),
    ).to(schemas.CHANGED_JOBS)


def payload_lists(spec: SourceSpec) -> Column:
    """Extract the ``key_lists`` from a job's payload."""
    return key_lists("page_payload", spec.key_lists)


def payload_size(spec: SourceSpec) -> Column:
    """Count the elements in all key lists of a job's payload, or return 0 if it is malformed."""
    return F.size(concat_keys(payload_lists(spec)))


def classify_batch_size(spec: SourceSpec, size: Column) -> Column:
    """Classify a batch of ``size`` keys against the source's cap as ok, keyless or over_cap."""
    return (
        when(size == 0, "keyless")
        .when(size > spec.batch_cap, "over_cap")
        .otherwise("ok")
    )


def payload_verdict(spec: SourceSpec) -> Column:
    """Apply ``classify_batch_size`` to a job's payload. Oversized pages are never truncated."""
    return let(payload_size(spec), lambda size: classify_batch_size(spec, size))


def explode_payload_keys(jobs: DataFrame, keys_by_field: Column) -> DataFrame:
    """Explode key lists into one row per job, ``key_field`` and distinct non-null ``key_text``."""
    job_cols = jobs.drop("page_payload").columns
    return jobs.select(
        *job_cols, explode(keys_by_field).alias("key_field", "keys")
    ).select(
        *job_cols,
        "key_field",
        explode(distinct_non_null_keys(col("keys"))).alias("key_text"),
    )

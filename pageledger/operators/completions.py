"""Detect from the event log when all pages of a request have been loaded.

First loads are tracked per *section*, a fixed-size range of consecutive pages in a request. Nearly
all requests fit in one section, while very large ones are distributed across many keys and tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from pageledger.functions.states import is_event
from pageledger.functions.times import seconds_between
from pageledger.operators.keyed import null_safe_anti_join, union_by_name
from pageledger.operators.revisions import compute_changelog
from pageledger.schemas import BIGINT, TIMESTAMP, INT, TEXT, struct_of

PAGES_PER_SECTION = 256

SECTION_KEY = ["request_id", "section"]
PROGRESS_SCHEMA = struct_of(
    request_id=TEXT,
    section=INT,
    total_pages=INT,
    created_at=TIMESTAMP,
    pages=BIGINT,
    last=TIMESTAMP,
)

_REQUEST_COLUMNS = ["request_id", "total_pages", "created_at"]


def track_first_loads(events: DataFrame) -> DataFrame:
    """Return the changelog of each section's first page loads from a stream of job events."""
    loads = events.filter(is_event("loaded") & (col("page_no") >= 0)).select(
        "request_id",
        expr(f"int(page_no div {PAGES_PER_SECTION})").alias("section"),
        "page_no",
        (-unix_micros("event_at")).alias("earliness"),
    )
    return compute_changelog(loads, SECTION_KEY, rank=["earliness"], slot=["page_no"])


def compute_section_progress(changelog: DataFrame, requests: DataFrame) -> DataFrame:
    """Count loaded ``pages`` and find the ``last`` load time per changed section and ``sign``.

    Unknown requests and out-of-range pages are ignored.
    """
    last_loaded_at = timestamp_micros(-F.min("earliness"))
    return (
        changelog.join(requests.select(*_REQUEST_COLUMNS), "request_id")
        .filter(col("page_no") < col("total_pages"))
        .groupBy(*_REQUEST_COLUMNS, "section", "sign")
        .agg(count("*").alias("pages"), last_loaded_at.alias("last"))
    )


def has_multiple_sections() -> Column:
    """Return whether a request spans more than one section."""
    return col("total_pages") > PAGES_PER_SECTION


def find_new_completions(
    batch_progress: DataFrame, stored_progress: DataFrame
) -> DataFrame:
    """Return requests that are newly complete or whose completion time has changed.

    ``batch_progress`` is the output of ``compute_section_progress`` for one batch, and
    ``stored_progress`` is the persisted progress of those requests' sections.
    """
    unchanged_sections = null_safe_anti_join(
        stored_progress, batch_progress, SECTION_KEY
    ).withColumn("sign", explode(lit([-1, 1])))

    def completed_at(sign: int) -> Column:
        pages, last_loaded_at = (
            when(col("sign") == sign, col(name)) for name in ("pages", "last")
        )
        return when(F.sum(pages) == col("total_pages"), F.max(last_loaded_at))

    return (
        union_by_name(batch_progress, unchanged_sections)
        .groupBy(*_REQUEST_COLUMNS)
        .agg(completed_at(1).alias("completed_at"), completed_at(-1).alias("announced"))
        .filter("completed_at IS NOT NULL AND completed_at IS DISTINCT FROM announced")
        .withColumn("turnaround_seconds", seconds_between("created_at", "completed_at"))
    )

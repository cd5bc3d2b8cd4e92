"""Deterministic ids, paths and keys that stay the same across retries."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    format_string,
    lit,
    nullif,
    regexp_replace,
    sha2,
)

from pageledger.functions.times import to_utc_date

# Raw zone layout: source, request date, request id and page number.
RAW_URI_FORMAT = "raw/source=%s/dt=%s/request=%s/page=%05d.json"
RAW_URI_PATTERN = r"raw/source=([^/]*)/dt=([^/]*)/request=([^/]*)/page=(\d+)\.json"


def deterministic_uuid(*cols: Column | str) -> Column:
    """Return a UUID-formatted hash of ``cols``."""
    digest = sha2(concat_ws("\x1f", *cols), 256)
    return regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5")


def id_range_start(version: int) -> int:
    """Return the start of the id range for a job table version, far above any imported ids.

    Each write has its own range, so concurrent jobs never assign the same id.
    """
    return (1 << 62) + (version << 40)


def page_uri() -> Column:
    """Build a job's raw path, dated by ``created_at`` so that a later retry overwrites it."""
    created_date = to_utc_date("created_at").cast("string")
    return format_string(
        RAW_URI_FORMAT, "source", created_date, "request_id", "page_no"
    )


def record_key(parent_id: str, child_id: str) -> Column:
    """Build the composite key ``parent::child``, using ``none`` for a null or empty child id."""
    child = nullif(col(child_id).cast("string"), lit(""))
    return concat_ws("::", parent_id, coalesce(child, lit("none")))

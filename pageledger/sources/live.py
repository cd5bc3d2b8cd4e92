"""Fetch claimed pages from a live source."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit
from pyspark.sql.pandas.types import to_arrow_schema

from pageledger.schemas import BINARY, INT, TEXT, struct_of
from pageledger.sources.endpoint import RateLimitedClient, Endpoint

CALL_RESULT_SCHEMA = struct_of(
    job_id=TEXT, outcome=TEXT, tries=INT, error=TEXT, content_type=TEXT, body=BINARY
)


def call_source(
    claimed_df: DataFrame,
    registry_df: DataFrame,
    endpoint: Endpoint,
    is_paused: Callable[[str], bool],
) -> DataFrame:
    """Call the source for each claimed job.

    Materialize the result once, because every action on it issues the calls again.

    Each owner maps to one task, which caps a source's request rate at its worker count divided by
    ``min_interval_s`` regardless of cluster size. Speculative execution would double that rate, so
    it must be disabled. ``is_paused`` is checked before every call.
    """
    if claimed_df.sparkSession.conf.get("spark.speculation", "false") == "true":
        raise RuntimeError(
            "speculative tasks would break the rate ceiling; unset spark.speculation"
        )
    owners = sorted(
        row.owner for row in claimed_df.select("owner").distinct().collect()
    )
    partition_id = array_position(lit(owners).cast("array<string>"), col("owner")).cast(
        "int"
    )
    arrow_schema = to_arrow_schema(CALL_RESULT_SCHEMA)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = RateLimitedClient(endpoint, is_paused)
        for batch in batches:
            for page in batch.to_pylist():
                result = client.fetch(
                    page["source"], page["page_payload"], page["min_interval_s"]
                )
                yield pa.RecordBatch.from_pylist(
                    [{"job_id": page["job_id"], **result}], arrow_schema
                )

    return (
        claimed_df.join(registry_df.select("source", "min_interval_s"), "source")
        .repartitionById(max(len(owners), 1), partition_id)
        .sortWithinPartitions("created_at", "page_no", "job_id")
        .select("job_id", "source", "page_payload", "min_interval_s")
        .mapInArrow(fetch_partition, CALL_RESULT_SCHEMA)
    )

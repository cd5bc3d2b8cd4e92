"""Results of finished requests: the current rows for their keys, whichever request fetched them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    every,
    explode,
    isnull,
    struct,
    xxhash64,
)

from pageledger.functions.binding import prevent_inlining
from pageledger.functions.keys import (
    first_non_empty_list,
    key_lists,
    explode_row_keys,
    distinct_non_null_keys,
)
from pageledger.functions.states import has_status, is_finished
from pageledger.operators.current import current_rows
from pageledger.operators.keyed import union_by_name
from pageledger.sources.spec import SourceSpec


def find_finished_requests(requests: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return requests that have jobs, all done or dead. ``complete`` means every page is done."""
    progress = jobs.groupBy("request_id").agg(
        every(is_finished()).alias("finished"),
        count_if(has_status("done")).alias("done"),
    )
    return requests.join(progress.filter("finished"), "request_id").select(
        "request_id",
        "query_spec",
        (col("done") == col("total_pages")).alias("complete"),
    )


def select_result_keys(
    spec: SourceSpec, finished_requests: DataFrame, landing: DataFrame
) -> DataFrame:
    """Return the entity key and rank of every current row that matches each request.

    Only key and rank columns are read, which is enough to detect whether a result has changed.
    """
    requested_keys = (
        finished_requests.withColumn(
            "chosen",
            prevent_inlining(
                first_non_empty_list(key_lists("query_spec", spec.key_lists))
            ),
        )
        .withColumn("key_text", explode(distinct_non_null_keys(col("chosen.value"))))
        .selectExpr("request_id", "complete", "chosen.key AS key_field", "key_text")
    )
    identity_cols = [*spec.entity_key, *spec.rank]
    available_keys = current_rows(spec, landing).select(
        *identity_cols, explode_row_keys(spec.key_columns)
    )
    matched = requested_keys.join(available_keys, ["key_field", "key_text"])
    return matched.select("request_id", "complete", *identity_cols)


def build_receipts(
    spec: SourceSpec, finished_requests: DataFrame, result_keys: DataFrame
) -> DataFrame:
    """Return each finished request's row count (``rows``) and a ``digest`` for change detection."""
    identity_cols = [*spec.entity_key, *spec.rank]
    hashed = result_keys.withColumn(
        "digest", xxhash64(*identity_cols, *map(isnull, identity_cols))
    )
    return (
        union_by_name(hashed, finished_requests)
        .groupBy("request_id", "complete")
        .agg(count("digest").alias("rows"), bit_xor("digest").alias("digest"))
    )


def join_landing_rows(
    spec: SourceSpec, result_keys: DataFrame, landing: DataFrame
) -> DataFrame:
    """Join the output of ``select_result_keys`` back to the full landing rows.

    The join key is entity plus rank, which only duplicate loads share. This avoids skew however
    often a parent or entity has landed, and leaves only those duplicates to drop.
    """
    identity_cols = [*spec.entity_key, *spec.rank]
    join_keys = ["_hash", "_identity"]

    def pack_join_keys(df: DataFrame) -> DataFrame:
        # The hash comes first because Spark sorts by a number much faster than by a struct.
        columns = {
            "_hash": xxhash64(*identity_cols),
            "_identity": struct(*identity_cols),
        }
        return df.withColumns(columns).drop(*identity_cols)

    requested = pack_join_keys(result_keys)
    matched = pack_join_keys(landing).join(
        requested.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    joined = requested.join(matched.dropDuplicates(join_keys), join_keys).select(
        "*", "_identity.*"
    )
    return joined.select("request_id", "complete", *landing.columns)

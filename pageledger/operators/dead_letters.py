"""Key-level analysis and redrive of dead-lettered pages, which have exhausted their retries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, every, size, sort_array, when

from pageledger.functions.states import has_status, is_finished
from pageledger.operators.keyed import join_skewed_with_aggregate
from pageledger.operators.planning import (
    paginate_sorted_keys,
    explode_payload_keys,
    payload_lists,
)
from pageledger.policy import MAX_KEYS_PER_CALL
from pageledger.sources.registry import by_source


def flag_suspect_pages(jobs: DataFrame) -> DataFrame:
    """Return pending and in-progress jobs with their ``suspect_keys`` and ``clean_keys`` count.

    A key is suspect if it appears in a dead page and in no successfully completed page.
    """
    suspect_keys = (
        _extract_job_keys(jobs.filter(is_finished()))
        .groupBy("key_text")
        .agg(every(has_status("dead")).alias("suspect"))
        .filter("suspect")
    )
    open_jobs = jobs.filter(has_status("pending", "in_progress"))
    key = col("key_text")
    is_suspect = col("suspect").isNotNull()
    key_summary = (
        join_skewed_with_aggregate(
            _extract_job_keys(open_jobs), suspect_keys, ["key_text"], "left"
        )
        .groupBy("job_id")
        .agg(
            sort_array(collect_set(when(is_suspect, key))).alias("suspect_keys"),
            size(collect_set(when(~is_suspect, key))).alias("clean_keys"),
        )
    )
    return open_jobs.join(key_summary, "job_id", "left")


def redrive_pages(jobs: DataFrame) -> DataFrame:
    """Build new pages, per source and key field, from dead-lettered keys not loaded since."""
    last_dead_at = F.max(when(has_status("dead"), col("updated_at")))
    last_loaded_at = F.max(when(has_status("done"), col("loaded_at")))
    needs_redrive = last_dead_at.isNotNull() & ~(
        last_loaded_at > last_dead_at
    ).eqNullSafe(True)
    redrive_keys = (
        _extract_job_keys(jobs.filter(is_finished()))
        .groupBy("source", "key_field", "key_text")
        .agg(needs_redrive.alias("owed"))
        .filter("owed")
        .drop("owed")
    )
    pages = paginate_sorted_keys(
        redrive_keys, "key_text", MAX_KEYS_PER_CALL, within=["source", "key_field"]
    )
    return pages.select(
        "source",
        "key_field",
        col("page_index").cast("int").alias("page_no"),
        "page_keys",
    )


def _extract_job_keys(jobs: DataFrame) -> DataFrame:
    return explode_payload_keys(jobs, by_source(payload_lists))

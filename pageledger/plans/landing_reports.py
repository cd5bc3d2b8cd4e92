"""Reports on the data in the landing table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from pageledger.operators.current import get_current_parents
from pageledger.operators.landing import (
    compare_with_source,
    count_by_request,
    count_new_versions,
)
from pageledger.operators.lookup import build_source_records
from pageledger.policy import DEFAULT_NOW
from pageledger.sources.helpdesk import HELPDESK, THREAD_FACTOR_BOUNDS
from pageledger.storage.ledger import Ledger


def open_incident_backlog(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Count distinct unresolved incidents per team queue and issue, regardless of thread count."""
    incidents = get_current_parents(
        HELPDESK, Ledger(spark, data_dir, store_dir).read("landing_rows")
    )
    return (
        incidents.filter(col("status_statustype") == "UNRESOLVED")
        .groupBy("queue", "issue_name")
        .agg(
            count("*").alias("incidents"),
            count_if(col("resolutiondeadline") < now).alias("overdue"),
            count_if(col("trackingid").isNull()).alias("untracked"),
            F.max("agingscore").alias("max_aging"),
        )
    )


def explosion_factor_by_request(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    request_id: str | None = None,
) -> DataFrame:
    """Report rows per incident for one or all requests. A ratio near 1 indicates lost threads."""
    landing = Ledger(spark, data_dir, store_dir).read("landing_rows")
    if request_id is not None:
        landing = landing.filter(col("_request_id") == request_id)
    request_stats = count_by_request(HELPDESK, landing)
    landed_factor = col("landed_rows") / col("parents")
    lower_bound, upper_bound = THREAD_FACTOR_BOUNDS
    return request_stats.select(
        "request_id",
        "landed_rows",
        col("parents").alias("incidents"),
        "entities",
        landed_factor.alias("landed_factor"),
        (col("entities") / col("parents")).alias("entity_factor"),
        ((landed_factor > lower_bound) & (landed_factor < upper_bound)).alias(
            "plausible"
        ),
    )


def redundant_fetch_share(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the fraction of each request's landing rows that duplicate a known record version."""
    version_counts = count_new_versions(
        HELPDESK, Ledger(spark, data_dir, store_dir).read("landing_rows")
    )
    redundant_count = col("landed_rows") - col("new_versions")
    return version_counts.withColumn(
        "redundant_share", redundant_count / col("landed_rows")
    )


def source_vs_current_diff(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare the source with the collected data to identify records that need refetching."""
    ledger = Ledger(spark, data_dir, store_dir)
    records = build_source_records(HELPDESK, *ledger.source_tables(HELPDESK))
    return compare_with_source(HELPDESK, records, ledger.read("landing_rows"))

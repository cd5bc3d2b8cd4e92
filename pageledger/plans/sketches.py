"""Approximate landing table statistics, each computed in one scan using mergeable sketches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
    zeroifnull,
)

from pageledger.functions.times import seconds_between, to_utc_date
from pageledger.storage.ledger import Ledger

# 2**14 registers give HyperLogLog a standard error of 0.8%.
SKETCH_BITS = 14

LAG_PERCENTILES = (50, 90, 99)
# The relative rank error of a percentile is at most 1 / LAG_ACCURACY.
LAG_ACCURACY = 2000

HOT_KEY_COLUMNS = ("id", "sellerid", "_request_id")


def approx_landing_cardinality(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate distinct incidents and entities per ingestion day, and incidents to date.

    The daily sketches are published as ``landing_sketches``; see ``cardinality_between``.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    # Hash first to count empty ids, which the sketch would skip, and distinguish null from empty.
    entity_hash = xxhash64("id", col("threads_id").isNull(), "threads_id")
    daily_sketches = (
        ledger.read("landing_rows")
        .filter(col("_ingested_at").isNotNull())
        .groupBy(to_utc_date("_ingested_at").alias("ingested_day"))
        .agg(
            count("*").alias("landed_rows"),
            hll_sketch_agg(xxhash64("id"), SKETCH_BITS).alias("incident_sketch"),
            hll_sketch_agg(entity_hash, SKETCH_BITS).alias("entity_sketch"),
        )
    )
    # An unpartitioned window is safe here: its input is one row per day, regardless of table size.
    cumulative_sketch = hll_union_agg("incident_sketch").over(
        Window.orderBy("ingested_day")
    )
    return ledger.publish("landing_sketches", daily_sketches).select(
        "ingested_day",
        "landed_rows",
        hll_sketch_estimate("incident_sketch").alias("incidents"),
        hll_sketch_estimate("entity_sketch").alias("entities"),
        hll_sketch_estimate(cumulative_sketch).alias("incidents_to_date"),
    )


def cardinality_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Merge daily sketches into row, incident and entity counts for an inclusive date range."""
    return sketches.filter(col("ingested_day").between(start_date, end_date)).agg(
        zeroifnull(F.sum("landed_rows")).alias("landed_rows"),
        hll_sketch_estimate(hll_union_agg("incident_sketch")).alias("incidents"),
        hll_sketch_estimate(hll_union_agg("entity_sketch")).alias("entities"),
    )


def approx_ingestion_lag(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate percentiles of the lag from an incident's last update to ingestion, per queue."""
    lag = seconds_between("updatedon", "_ingested_at")
    quantiles = [pct / 100 for pct in LAG_PERCENTILES]
    estimates = map_from_arrays(
        lit(list(LAG_PERCENTILES)), percentile_approx(lag, quantiles, LAG_ACCURACY)
    )
    return (
        Ledger(spark, data_dir, store_dir)
        .read("landing_rows")
        .dropna(subset=["updatedon", "_ingested_at"])
        .groupBy("queue")
        .agg(count("*").alias("samples"), estimates.alias("estimates"))
        .select("queue", explode("estimates").alias("pct", "lag_seconds"), "samples")
        .select("queue", "pct", "samples", "lag_seconds")
    )


def approx_hot_keys(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    min_share: float = 0.01,
) -> DataFrame:
    """Find incidents, sellers and requests that each have at least ``min_share`` of landing rows.

    A frequent-items sketch with m counters has a count error of at most 3.5 / m of the rows. It is
    sized to keep the error below 25% of ``min_share``, and the reporting threshold is 75% of it.
    Every key at or above ``min_share`` is therefore returned, and none below half of it.
    """
    num_counters = int(16 / min_share)
    top_k = int(2 / min_share)
    sketches = [
        expr(f"approx_top_k({column}, {top_k}, {num_counters})")
        for column in HOT_KEY_COLUMNS
    ]
    top_k_by_column = map_from_arrays(lit(list(HOT_KEY_COLUMNS)), array(*sketches))
    return (
        Ledger(spark, data_dir, store_dir)
        .read("landing_rows")
        .agg(count("*").alias("rows"), top_k_by_column.alias("by_column"))
        .select("rows", explode("by_column").alias("key_column", "frequent"))
        .select(
            "rows", "key_column", inline("frequent").alias("key_text", "estimated_rows")
        )
        .filter(col("key_text").isNotNull())
        .filter(col("estimated_rows") >= 0.75 * min_share * col("rows"))
        .drop("rows")
    )

"""Service-level metrics: backlog, page latency and fetch duration."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    floor,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    sqrt,
    var_pop,
    when,
    zeroifnull,
)

from pageledger.functions.states import has_status, is_event
from pageledger.functions.times import (
    HOUR,
    seconds_between,
    floor_timestamp,
    to_utc_date,
)
from pageledger.operators.events import with_previous_event
from pageledger.operators.keyed import sum_by_key
from pageledger.operators.ordering import Running, with_running_aggregates
from pageledger.operators.planning import payload_size
from pageledger.sources.helpdesk import HELPDESK
from pageledger.storage.ledger import Ledger

MIN_FIT_SAMPLES = 3


def backlog_by_hour(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute each source's page backlog for every hour in which a job opened or closed."""
    jobs = Ledger(spark, data_dir, store_dir).read("page_jobs")
    closed_at = when(has_status("done"), coalesce("loaded_at", "updated_at")).when(
        has_status("dead"), col("updated_at")
    )

    def select_transitions(name: str, timestamp: Column) -> DataFrame:
        hour = floor_timestamp(timestamp, HOUR).alias("hour_start")
        return jobs.filter(timestamp.isNotNull()).select(
            "source", hour, lit(1).alias(name)
        )

    hourly_counts = sum_by_key(
        ["source", "hour_start"],
        select_transitions("opened", col("created_at")),
        select_transitions("closed", closed_at),
    )
    window = Window.partitionBy("source").orderBy("hour_start")
    return hourly_counts.withColumn(
        "backlog", F.sum(col("opened") - col("closed")).over(window)
    )


def page_latency_by_day(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute load volumes and exact latency percentiles per source and day.

    Spark's built-in exact percentile buffers all values of a group in one task. Deriving it from
    cumulative counts instead distributes a large group across many tasks.
    """
    loaded_jobs = (
        Ledger(spark, data_dir, store_dir)
        .read("page_jobs")
        .filter(has_status("done") & col("loaded_at").isNotNull())
    )
    group_cols = ["source", "loaded_day"]
    latency_counts = loaded_jobs.groupBy(
        "source",
        to_utc_date("loaded_at").alias("loaded_day"),
        seconds_between("created_at", "loaded_at").alias("seconds"),
    ).agg(
        count("*").alias("pages"),
        count_if(col("attempts") > 1).alias("retried_pages"),
        F.sum(zeroifnull("record_count")).alias("records"),
    )
    pages = col("pages")
    cumulative_counts = with_running_aggregates(
        latency_counts,
        within=group_cols,
        order=["seconds"],
        stretch=floor("seconds"),
        earlier={"faster": Running.total(pages)},
        later={"slower": Running.total(pages)},
    )

    def percentile(pct: int) -> Column:
        cumulative_pages = col("faster") + pages
        reaches_pct = cumulative_pages * 100 >= (cumulative_pages + col("slower")) * pct
        return F.min(when(reaches_pct, col("seconds"))).alias(f"p{pct}_seconds")

    return cumulative_counts.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in ("pages", "retried_pages", "records")),
        percentile(50),
        percentile(95),
        F.max("seconds").alias("max_seconds"),
    )


def fit_fetch_time(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Regress fetch duration on keys per page for each source, to help tune batch caps and leases.

    A sample is the time from a claim to the raw write that directly follows it. The fit is null
    for a source with fewer than three samples or a single page size.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    fetch_durations = (
        with_previous_event(ledger.read("job_events"))
        .filter(is_event("raw_written") & (col("previous.event_type") == "claimed"))
        .select(
            "job_id", seconds_between("previous.event_at", "event_at").alias("seconds")
        )
    )
    pages = ledger.read("page_jobs").withColumn("keys", payload_size(HELPDESK))

    slope = regr_slope("seconds", "keys")
    residual_variance = var_pop("seconds") - slope * covar_pop("seconds", "keys")
    can_fit = (count("*") >= MIN_FIT_SAMPLES) & (F.min("keys") < F.max("keys"))
    return (
        fetch_durations.join(pages, "job_id")
        .groupBy("source")
        .agg(
            count("*").alias("samples"),
            when(can_fit, regr_intercept("seconds", "keys")).alias("base_seconds"),
            when(can_fit, slope).alias("seconds_per_key"),
            when(can_fit, sqrt(greatest(residual_variance, lit(0.0)))).alias("rmse"),
        )
    )

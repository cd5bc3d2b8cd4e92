"""Data profiling of the incident system's source tables, run before ingestion."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    forall,
    inline,
    lit,
    size,
    sort_array,
    struct,
    substring,
    try_divide,
    when,
    zeroifnull,
)

from pageledger.operators.components import group_linked_rows
from pageledger.operators.keyed import union_by_name, sum_by_key
from pageledger.operators.ordering import with_row_number
from pageledger.schemas import DOUBLE
from pageledger.sources import helpdesk
from pageledger.storage.ledger import Ledger
from pageledger.storage.table import JSON_LINES

PREFIX_LENGTH = 4


def source_quality_gate(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run data quality checks on the source. Failures are returned as rows rather than raised.

    The overall result and any missing carrier prefixes are published as ``quality_verdict``.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    totals = sum_by_key(
        [],
        ledger.read("incident_threads").select(lit(1).alias("threads")),
        ledger.read("incidents").select(
            lit(1).alias("incidents"),
            col("tracking_id").isNull().alias("untracked"),
            *(
                (_tracking_prefix() == prefix).alias(prefix)
                for prefix in helpdesk.IN_HOUSE_PREFIXES
            ),
        ),
    )

    def build_check(name: str, metric: Column, passed: Column) -> Column:
        return struct(
            lit(name).alias("check_name"),
            metric.cast("double").alias("measured"),
            passed.alias("passed"),
        )

    thread_factor = zeroifnull(try_divide("threads", "incidents"))
    volume_ratio = thread_factor / helpdesk.EXPECTED_THREAD_FACTOR
    null_rate = zeroifnull(try_divide("untracked", "incidents"))
    missing = array_compact(
        array(*(when(col(p) == 0, p) for p in helpdesk.IN_HOUSE_PREFIXES))
    )
    prefix_count = len(helpdesk.IN_HOUSE_PREFIXES) - size(missing)
    checks = array(
        build_check(
            "thread_factor",
            thread_factor,
            thread_factor > helpdesk.THREAD_FACTOR_BOUNDS[0],
        ),
        build_check(
            "thread_volume",
            volume_ratio,
            volume_ratio.between(*helpdesk.VOLUME_RATIO_BOUNDS),
        ),
        build_check(
            "null_tracking_share",
            null_rate,
            null_rate.between(*helpdesk.UNTRACKED_SHARE_BOUNDS),
        ),
        build_check("house_prefixes", prefix_count, size(missing) == 0),
    )
    summary = totals.select(
        forall(checks, lambda check: check["passed"]).alias("passed"),
        missing.alias("missing_prefixes"),
        checks.alias("checks"),
    )
    published = ledger.publish("quality_verdict", summary, file_format=JSON_LINES)
    return published.select(inline("checks"))


def id_precision_loss(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Measure precision loss from storing integer ids as doubles, to assess the need for a replay.

    For each field, counts the distinct ``ids``, those ``altered`` by the cast, and those that
    collide with another id after the cast (``confused``).
    """
    spec = helpdesk.HELPDESK
    tables = Ledger(spark, data_dir, store_dir).source_tables(spec)
    id_dfs = [
        table.select(
            lit(field.landing_name).alias("field_name"), col(field.column).alias("id")
        )
        for table, table_spec in zip(tables, (spec.parent, spec.child), strict=True)
        for field in table_spec.fields
        if field.landed_as == DOUBLE
    ]
    id_as_double = col("id").cast("double")
    # The largest ids round to 2**63, which is out of range but casts back to the maximum bigint.
    is_altered = (id_as_double >= 2.0**63) | (
        id_as_double.try_cast("bigint") != col("id")
    )
    counts_by_double = (
        union_by_name(*id_dfs)
        .dropna()
        .distinct()
        .groupBy("field_name", id_as_double)
        .agg(count("*").alias("ids"), count_if(is_altered).alias("altered"))
    )
    return counts_by_double.groupBy("field_name").agg(
        F.sum("ids").alias("ids"),
        F.sum("altered").alias("altered"),
        F.sum(when(col("ids") > 1, col("ids")).otherwise(0)).alias("confused"),
    )


def route_by_tracking_id(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Classify incidents by tracking id and publish them partitioned by ``route``.

    An incident without a tracking id needs a separate lookup by order id.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    tracking_id = col("tracking_id")
    route = (
        when(tracking_id.isNull(), "needs_lookup")
        .when(tracking_id.startswith(helpdesk.IN_HOUSE_CARRIER), "house_carrier")
        .otherwise("other")
    )
    routed = ledger.read("incidents").select(
        "id", route.alias("route"), "order_id", "tracking_id"
    )
    return ledger.publish("incident_routes", routed, split_by=["route"])


def tracking_prefix_counts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count incidents by tracking id prefix. Those without a tracking id have a null prefix."""
    incidents = Ledger(spark, data_dir, store_dir).read("incidents")
    total = incidents.select(count("*")).scalar()
    counts = incidents.groupBy(_tracking_prefix().alias("prefix")).agg(
        count("*").alias("incidents")
    )
    return counts.withColumn("share_pct", 100.0 * col("incidents") / total)


def _tracking_prefix() -> Column:
    return substring("tracking_id", 1, PREFIX_LENGTH)


def issue_mix(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rank issue names by incident count, without normalizing the names."""
    incidents = Ledger(spark, data_dir, store_dir).read("incidents")
    counts = incidents.groupBy("issue_name").agg(count("*").alias("incidents"))
    return with_row_number(
        counts, "position", [desc("incidents"), asc_nulls_last("issue_name")]
    )


def multi_thread_incidents(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rank incidents that fan out to multiple export records, by descending thread count."""
    ledger = Ledger(spark, data_dir, store_dir)
    thread_counts = (
        ledger.read("incident_threads")
        .groupBy(col("incident_id").alias("id"))
        .agg(count("*").alias("threads"))
        .filter(col("threads") > 1)
        .join(ledger.read("incidents").select("id"), "id")
    )
    return with_row_number(thread_counts, "position", [desc("threads"), "id"])


def thread_histories(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Aggregate each incident's threads into one row, ordered by creation time with nulls last."""
    ledger = Ledger(spark, data_dir, store_dir)
    entry = struct(
        col("created_at").isNull(), "created_at", "thread_id", "thread_entry_type_name"
    )
    histories = (
        ledger.read("incident_threads")
        .withColumnRenamed("incident_id", "id")
        .join(ledger.read("incidents"), "id", "left_semi")
        .groupBy("id")
        .agg(
            sort_array(collect_list(entry)).alias("entries"),
            count_if("system_thread").alias("system_threads"),
            F.min("created_at").alias("first_thread_at"),
            F.max("created_at").alias("last_thread_at"),
        )
    )
    return (
        ledger.read("incidents")
        .join(histories, "id", "left")
        .select(
            "id",
            coalesce("entries.thread_id", array()).alias("thread_ids"),
            coalesce("entries.thread_entry_type_name", array()).alias("entry_types"),
            zeroifnull("system_threads").alias("system_threads"),
            "first_thread_at",
            "last_thread_at",
        )
    )


def busiest_incident_threads(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the threads of the incident with the most threads, the worst case for page size.

    Returns one row per thread, numbered chronologically, so it scales to any thread count.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    threads = ledger.read("incident_threads").withColumnRenamed("incident_id", "id")
    thread_counts = (
        threads.groupBy("id").count().join(ledger.read("incidents").select("id"), "id")
    )
    busiest_id = (
        thread_counts.orderBy(desc("count"), "id").limit(1).select("id").scalar()
    )
    incident_threads = threads.filter(col("id") == busiest_id).select(
        "id",
        "thread_id",
        "created_at",
        "channel_name",
        "thread_entry_type_name",
        "created_by",
    )
    return with_row_number(
        incident_threads, "position", [asc_nulls_last("created_at"), "thread_id"]
    )


def linked_incident_groups(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Group incidents linked by order id or tracking id, so they can be ingested together."""
    incidents = Ledger(spark, data_dir, store_dir).read("incidents")
    return group_linked_rows(incidents, "id", ["order_id", "tracking_id"])

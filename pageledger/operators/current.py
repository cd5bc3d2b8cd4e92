"""Latest-record views of an append-only landing table. Rows are not deduplicated on ingestion."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    inline,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from pageledger.functions.times import HOUR, floor_timestamp
from pageledger.operators.keyed import latest_per_key, union_by_name
from pageledger.operators.ordering import Running, with_running_aggregates
from pageledger.sources.spec import SourceSpec


def current_rows(spec: SourceSpec, landing: DataFrame) -> DataFrame:
    """Return the latest row per entity. Source version takes precedence over ingestion time."""
    return latest_per_key(landing, spec.entity_key, spec.rank)


def register_current_view(spec: SourceSpec, landing: DataFrame) -> DataFrame:
    """Register the current rows as the temporary view ``spec.current_view``, and return it."""
    current_rows(spec, landing).createOrReplaceTempView(spec.current_view)
    return landing.sparkSession.table(spec.current_view)


def current_with_aggregate(
    spec: SourceSpec, landing: DataFrame, aggregate: Column
) -> DataFrame:
    """Return each entity's current row with an aggregate over all its landing rows, in one scan."""
    row = struct(*landing.drop(*spec.entity_key).columns)
    latest = max_by(row, struct(*spec.rank)).alias("best")
    return (
        landing.groupBy(*spec.entity_key)
        .agg(latest, aggregate)
        .select("*", "best.*")
        .drop("best")
    )


def rows_as_of(
    spec: SourceSpec,
    landing: DataFrame,
    timestamps: Sequence[datetime],
    columns: Sequence[str],
) -> DataFrame:
    """Return ``columns`` of the rows that were current just before each timestamp (``as_of``).

    All snapshots are computed in one aggregation, so landing rows are not duplicated per timestamp.
    """
    row = struct(*spec.rank, struct(*columns).alias("values"))
    snapshots = [
        struct(
            lit(timestamp).alias("as_of"),
            F.max(when(col("_ingested_at") < timestamp, row))["values"].alias("values"),
        )
        for timestamp in timestamps
    ]
    return (
        landing.filter(col("_ingested_at") < max(timestamps))
        .groupBy(*spec.entity_key)
        .agg(array(*snapshots).alias("states"))
        .select(*spec.entity_key, inline("states"))
        .filter(col("values").isNotNull())
        .select("as_of", *spec.entity_key, "values.*")
    )


def merge_batch(spec: SourceSpec, stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of landing rows into the stored current rows and return the result.

    The table has the landing columns plus ``replacements``, which is incremented whenever a batch
    replaces the stored row. The stored row wins ties, so the merge is idempotent.
    """
    is_stored = col("replacements").isNotNull()
    candidate = struct(
        *batch.drop(*spec.entity_key).columns, is_stored.alias("_was_stored")
    )
    merged = (
        union_by_name(stored, batch)
        .groupBy(*spec.entity_key)
        .agg(
            max_by(candidate, struct(*spec.rank, is_stored)).alias("best"),
            F.max("replacements").alias("before"),
        )
    )
    replacements = zeroifnull(col("before") + (~col("best._was_stored")).cast("int"))
    return merged.select(
        *spec.entity_key, "best.*", replacements.alias("replacements")
    ).select(*stored.columns)


def stream_current_updates(spec: SourceSpec, landing_stream: DataFrame) -> DataFrame:
    """Emit the landing rows in each micro-batch that become their entity's current row.

    The latest rows are kept in keyed streaming state, so batch cost does not grow with history.
    The earlier batch wins ties, so redelivered rows emit no update.
    """
    batch_time = unix_micros(current_timestamp())
    row = struct(*landing_stream.drop(*spec.entity_key).columns, "_batch")
    return (
        landing_stream.withColumn("_batch", batch_time)
        .groupBy(*spec.entity_key)
        .agg(max_by(row, struct(*spec.rank, -col("_batch"))).alias("best"))
        .filter(col("best._batch") == batch_time)
        .select(*spec.entity_key, "best.*")
        .drop("_batch")
    )


def get_current_parents(spec: SourceSpec, landing: DataFrame) -> DataFrame:
    """Return the latest row per parent across its children, for metrics that count parents once."""
    parent_id, child_id = spec.entity_key
    return latest_per_key(landing, [parent_id], [*spec.rank, child_id])


def version_history(
    spec: SourceSpec, landing: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history of ``columns`` per parent, with contiguous validity periods.

    A version is flagged ``arrived_late`` if a newer version was ingested before it.
    """
    parent_id, child_id = spec.entity_key
    versions = (
        landing.filter(col(spec.version).isNotNull())
        .groupBy(parent_id, col(spec.version).alias("valid_from"))
        .agg(
            max_by(struct(*columns), struct(*spec.rank, child_id)).alias("values"),
            F.min("_ingested_at").alias("first_seen_at"),
        )
    )
    ordered = with_running_aggregates(
        versions,
        within=[parent_id],
        order=["valid_from"],
        stretch=floor_timestamp("valid_from", HOUR),
        earlier={"older_versions": Running.total(lit(1))},
        later={
            "valid_to": Running.least(col("valid_from")),
            "newer_seen_at": Running.least(col("first_seen_at")),
        },
    )
    return ordered.select(
        parent_id,
        (col("older_versions") + 1).cast("int").alias("version_no"),
        "valid_from",
        "valid_to",
        "values.*",
        "first_seen_at",
        (col("newer_seen_at") < col("first_seen_at"))
        .eqNullSafe(True)
        .alias("arrived_late"),
    )

"""Incremental sessionization of worker heartbeats into periods of continuous uptime."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from pageledger.functions.times import add_duration, floor_timestamp
from pageledger.operators.keyed import union_by_name


def build_heartbeat_spans(heartbeats: DataFrame, timeout: timedelta) -> DataFrame:
    """Aggregate distinct heartbeats into one span per worker and ``timeout``-sized time bucket.

    Heartbeats in the same bucket always share a session, so the number of spans per worker stays
    small regardless of heartbeat frequency.
    """
    spans = heartbeats.groupBy(
        "worker_id", floor_timestamp("beat_at", timeout).alias("slot")
    ).agg(
        F.min("beat_at").alias("started_at"),
        add_duration(F.max("beat_at"), timeout).alias("ended_at"),
        count("*").alias("beats"),
    )
    return spans.drop("slot")


def merge_spans(sessions: DataFrame, spans: DataFrame) -> DataFrame:
    """Merge new ``spans`` into stored ``sessions`` and return the changes, keyed by worker and start.

    Overlapping or adjacent intervals merge into one session. A stored session whose start is
    superseded, by an earlier heartbeat or by merging with the previous session, is returned as
    ``withdrawn``. Unchanged sessions are omitted.
    """
    worker_window = Window.partitionBy("worker_id").orderBy("started_at", "is_new")
    max_previous_end = F.max("ended_at").over(
        worker_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy("worker_id", "session")
    session_aggregates = {
        "ended_at": F.max("ended_at").over(session_window),
        "beats": F.sum("beats").over(session_window),
        "has_changed": F.max("is_new").over(session_window),
    }
    return (
        union_by_name(
            sessions.withColumn("is_new", lit(False)),
            spans.withColumn("is_new", lit(True)),
        )
        .withColumn(
            "withdrawn", (col("started_at") <= max_previous_end).eqNullSafe(True)
        )
        .withColumn("session", count_if(~col("withdrawn")).over(worker_window))
        .withColumns(session_aggregates)
        .filter("has_changed AND NOT (withdrawn AND is_new)")
        .select(*spans.columns, "withdrawn")
    )

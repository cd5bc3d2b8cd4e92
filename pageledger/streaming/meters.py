"""Streaming service metrics: call rates, page counts and worker sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, floor, unix_micros, when

from pageledger.functions.states import calls_per_minute, is_event, status_after_event
from pageledger.functions.times import MINUTE, floor_timestamp
from pageledger.operators import sessions
from pageledger.operators.events import EVENT_ORDER
from pageledger.operators.keyed import sum_by_key
from pageledger.operators.revisions import compute_changelog
from pageledger.policy import HEARTBEAT_TIMEOUT, WORKERS_PER_SOURCE
from pageledger.schemas import BIGINT, BOOLEAN, TIMESTAMP, TEXT, struct_of
from pageledger.scratch import stage
from pageledger.storage.keyed_table import KeyedTable
from pageledger.storage.ledger import Ledger
from pageledger.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamingJob

RATE_TOLERANCE_PCT = 20

_RATE_SCHEMA = struct_of(
    source=TEXT, window_start=TIMESTAMP, calls=BIGINT, expected=BIGINT, verdict=TEXT
)
_SESSION_SCHEMA = struct_of(
    worker_id=BIGINT,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    beats=BIGINT,
    withdrawn=BOOLEAN,
)


def stream_call_rate(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    workers: int = WORKERS_PER_SOURCE,
) -> DataFrame:
    """Maintain ``call_rates``: calls per source and minute, and whether within 20% of the limit."""
    ledger = Ledger(spark, data_dir, store_dir)
    window_key = ["source", "window_start"]
    stream = StreamingJob(ledger, "call_rate", pace)
    rates = ledger.output(
        "call_rates", _RATE_SCHEMA, key=window_key, skips_empty_writes=True
    )

    calls = col("calls")
    expected = col("expected").cast("decimal(24,0)")
    verdict = (
        when(expected.isNull(), "unknown")
        .when(calls < floor(expected * (100 - RATE_TOLERANCE_PCT) / 100), "below")
        .when(calls > floor(expected * (100 + RATE_TOLERANCE_PCT) / 100), "above")
        .otherwise("within")
    )

    def publish_rates(updates: DataFrame, _: str) -> None:
        limits = ledger.registry().select(
            "source", calls_per_minute(workers).alias("expected")
        )
        rates.write(
            updates.join(limits, "source", "left").withColumn("verdict", verdict)
        )

    claims = (
        stream.read("job_events")
        .filter(is_event("claimed"))
        .dropDuplicates(["event_id"])
    )
    windowed = claims.withColumn("window_start", floor_timestamp("event_at", MINUTE))
    stream.run(
        windowed.groupBy(*window_key).agg(count("*").alias("calls")), publish_rates
    )
    return rates.read()


def stream_status_counts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Publish pages by source and status after each batch, as ``live_status_counts``.

    The stream's state says which status a job leaves, so a batch reads no table of jobs.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    group_key = ["source", "status"]
    stream = StreamingJob(ledger, "live_status_counts", pace)
    counts = ledger.output(
        stream.name, struct_of(source=TEXT, status=TEXT, pages=BIGINT)
    )
    transitions = (
        stream.read("job_events")
        .withColumns(
            {"status": status_after_event(), "event_at": unix_micros("event_at")}
        )
        .filter(col("status").isNotNull())
        .select("job_id", *EVENT_ORDER, *group_key)
    )

    def publish_counts(changelog: DataFrame, tag: str) -> None:
        deltas = stage(
            sum_by_key(group_key, changelog.selectExpr(*group_key, "sign AS pages"))
        )
        counts.write(
            sum_by_key(group_key, counts.read(), deltas).filter("pages > 0"),
            tag,
            replace=True,
        )

    stream.run(compute_changelog(transitions, ["job_id"], EVENT_ORDER), publish_counts)
    return counts.read()


def stream_worker_sessions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    timeout: timedelta = HEARTBEAT_TIMEOUT,
) -> DataFrame:
    """Sessionize each worker's heartbeats into ``worker_sessions``.

    Each batch merges its new heartbeats with those workers' stored sessions and writes only the
    sessions that change. A late heartbeat can merge two sessions, which withdraws the later one.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    stream = StreamingJob(ledger, "worker_sessions", pace)
    table = _session_table(ledger)
    stream.accumulate(
        stream.read("worker_heartbeats").dropDuplicates(),
        table,
        lambda heartbeats: sessions.build_heartbeat_spans(heartbeats, timeout),
        lambda stored, spans: sessions.merge_spans(
            stored.filter("NOT withdrawn"), spans
        ),
    )
    return read_current_sessions(ledger)


def read_current_sessions(ledger: Ledger) -> DataFrame:
    """Read the stored sessions that have not been withdrawn."""
    return _session_table(ledger).read().filter("NOT withdrawn").drop("withdrawn")


def _session_table(ledger: Ledger) -> KeyedTable:
    layout = {"key": ["worker_id", "started_at"], "looked_up_by": ["worker_id"]}
    return ledger.output("worker_sessions", _SESSION_SCHEMA, **layout)

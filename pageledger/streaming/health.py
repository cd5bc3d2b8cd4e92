"""Service health metrics, published at fixed intervals."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pageledger.operators import timeline
from pageledger.operators.keyed import null_safe_anti_join, sum_by_key
from pageledger.policy import DEFAULT_NOW, SERVICE_START, SWEEP_INTERVAL
from pageledger.schemas import BIGINT, TIMESTAMP, struct_of
from pageledger.scratch import stage
from pageledger.storage.keyed_table import KeyedTable
from pageledger.storage.ledger import Ledger
from pageledger.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamingJob

_COUNT_COLUMNS = dict.fromkeys(timeline.METRICS, BIGINT)


def health_timeline(ledger: Ledger) -> KeyedTable:
    """Return the table of health metrics, with one row per tick."""
    return ledger.output(
        "health_timeline",
        struct_of(tick_at=TIMESTAMP, **_COUNT_COLUMNS),
        key=["tick_at"],
    )


def stream_health_timeline(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    pace: TriggerConfig = AVAILABLE_NOW,
    start: datetime = SERVICE_START,
    every: timedelta = SWEEP_INTERVAL,
) -> DataFrame:
    """Count stuck, unloaded and dead pages and live workers per tick in ``health_timeline``.

    A tick is published when the clock reaches it, even without new data, and a restart backfills
    missed ticks. Late rows correct the ticks they affect. Each batch looks up its own jobs and
    workers in the streaming state and writes only new or changed ticks. Do not change ``start`` or
    ``every`` between runs on the same store.
    """
    ledger = Ledger(spark, data_dir, store_dir)
    clock = timeline.TickClock(start, every)
    stream = StreamingJob(ledger, "health_timeline", pace)
    published = health_timeline(ledger)
    stored_deltas = ledger.output(
        "health_steps", struct_of(tick=BIGINT, **_COUNT_COLUMNS)
    )

    def publish_metrics(changelog: DataFrame, tag: str) -> None:
        deltas = stage(
            sum_by_key(["tick"], timeline.compute_metric_deltas(clock, changelog))
        )
        if not deltas.isEmpty():
            stored_deltas.write(
                sum_by_key(["tick"], stored_deltas.read(), deltas), tag, replace=True
            )
        ticks = clock.ticks_by(pace.clock(now))
        version_tag = f"{len(stored_deltas.commits())}.{ticks}"
        if not published.has(version_tag):
            counts = timeline.counts(clock, stored_deltas.read(), ticks)
            published.write(
                null_safe_anti_join(counts, published.read(), counts.columns),
                version_tag,
            )

    input_streams = stream.read_on_the_clock("job_events"), stream.read(
        "worker_heartbeats"
    )
    stream.run(timeline.compute_mark_changelog(clock, *input_streams), publish_metrics)
    return published.read().filter(col("tick_at") <= pace.clock(now))

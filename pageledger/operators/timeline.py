"""Service health metrics at every clock tick, computed with a sweep-line algorithm.

A *subject* (a job or a worker) contributes to a metric over intervals of ticks. Each interval
becomes a *delta* of +1 at its start and -1 at its end, and the metric is the running sum of those
deltas. The cost therefore scales with the log size plus the tick count rather than their product.
Deltas can also be negated, which lets a late-arriving row retract its subject's earlier contribution.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    col,
    concat,
    explode,
    expr,
    greatest,
    lead,
    lit,
    map_from_arrays,
    sequence,
    shiftright,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from pageledger import policy
from pageledger.functions.states import is_event
from pageledger.functions.times import add_duration
from pageledger.operators.events import EVENT_ORDER
from pageledger.operators.keyed import union_by_name, sum_by_key
from pageledger.operators.ordering import Running, with_running_aggregates
from pageledger.operators.revisions import compute_changelog

METRICS = ("stuck", "unloaded", "dead", "live_workers")

_LEASE_EVENTS = ("claimed", "loaded", "requeued", "released", "dead")
_ONE_MICROSECOND = timedelta(microseconds=1)
_TICKS_PER_WORKER_SUBJECT = 128


@dataclass(frozen=True)
class TickClock:
    """A fixed-interval clock whose ticks are numbered from 0 at ``start``."""

    start: datetime = policy.SERVICE_START
    every: timedelta = policy.SWEEP_INTERVAL

    def ticks_by(self, timestamp: datetime) -> int:
        """Return the number of ticks at or before ``timestamp``."""
        return max(0, (timestamp - self.start) // self.every + 1)

    def first_from(self, timestamp: Column | str) -> Column:
        """Return the first tick at or after ``timestamp``, or null if it is null."""
        elapsed_micros = unix_micros(timestamp) - unix_micros(lit(self.start))
        previous_tick = call_function(
            "div", elapsed_micros - 1, lit(self.every // _ONE_MICROSECOND)
        )
        return when(elapsed_micros <= 0, 0).otherwise(previous_tick + 1)

    def time_of(self, tick: Column) -> Column:
        """Return the timestamp of a tick."""
        elapsed_micros = tick * (self.every // _ONE_MICROSECOND)
        return timestamp_micros(unix_micros(lit(self.start)) + elapsed_micros)


def compute_mark_changelog(
    clock: TickClock, events: DataFrame, heartbeats: DataFrame
) -> DataFrame:
    """Compute the changelog of each subject's per-tick marks from the event and heartbeat streams.

    A *mark* is a subject's latest row per ``kind`` and tick, so it is unaffected by arrival order
    or duplicates. A job has at most three marks per tick regardless of its event count. A worker's
    ticks are independent of each other, so its history is bucketed into subjects of a few hours.
    """
    kinds = array(
        when(is_event(*_LEASE_EVENTS), "lease"),
        when(is_event("raw_written", "loaded"), col("event_type")),
    )
    job_marks = events.select(
        concat(lit("job "), "job_id").alias("subject"),
        clock.first_from("event_at").alias("tick"),
        explode(array_compact(kinds)).alias("kind"),
        unix_micros("event_at").alias("event_at"),
        "event_id",
        "event_type",
    )
    alive_from = clock.first_from("beat_at")
    alive_until = clock.first_from(add_duration("beat_at", policy.HEARTBEAT_TIMEOUT))
    worker_marks = (
        heartbeats.filter(alive_from < alive_until)
        .withColumn("tick", explode(sequence(alive_from, alive_until - 1)))
        .selectExpr(
            f"concat('worker ', worker_id, ' ', tick div {_TICKS_PER_WORKER_SUBJECT}) AS subject",
            *("tick", "'alive' AS kind", "0L AS event_at", "0L AS event_id"),
        )
    )
    return compute_changelog(
        union_by_name(job_marks, worker_marks),
        ["subject"],
        EVENT_ORDER,
        slot=["tick", "kind"],
    )


def compute_metric_deltas(clock: TickClock, changelog: DataFrame) -> DataFrame:
    """Convert ``compute_mark_changelog`` output to signed deltas: a ``tick`` and a column per metric.

    The state at each mark remains valid until the subject's next mark.
    """
    subject_window = Window.partitionBy("subject", "sign").orderBy("tick")
    tick = col("tick")

    def get_latest_mark(kind: str) -> Column:
        mark = struct(
            timestamp_micros("event_at").alias("at"), "event_id", "event_type"
        )
        return F.max(when(col("kind") == kind, mark)).over(subject_window)

    subject_states = changelog.withColumns(
        {kind: get_latest_mark(kind) for kind in ("lease", "raw_written", "loaded")}
    ).withColumn("next", lead("tick").over(subject_window))

    def get_first_overdue_tick(timestamp_col: str, max_age: timedelta) -> Column:
        return greatest(
            tick,
            clock.first_from(add_duration(timestamp_col, max_age + _ONE_MICROSECOND)),
        )

    last_lease_event = col("lease.event_type")
    is_alive = col("kind") == "alive"
    is_awaiting_load = expr("raw_written IS NOT NULL AND loaded IS NULL")
    start_ticks = {
        "stuck": when(
            last_lease_event == "claimed",
            get_first_overdue_tick("lease.at", policy.LEASE),
        ),
        "unloaded": when(
            is_awaiting_load,
            get_first_overdue_tick("raw_written.at", policy.LOAD_GRACE),
        ),
        "dead": when(last_lease_event == "dead", tick),
        "live_workers": when(is_alive, tick),
    }
    end_tick = when(is_alive, tick + 1).otherwise(col("next"))
    start_by_metric = map_from_arrays(
        lit(list(start_ticks)), array(*start_ticks.values())
    )
    return (
        subject_states.select(
            explode(start_by_metric).alias("heading", "since"),
            end_tick.alias("until"),
            "sign",
        )
        .filter("since < until OR (since IS NOT NULL AND until IS NULL)")
        .selectExpr("heading", "stack(2, since, sign, until, -sign) AS (tick, step)")
        .filter("tick IS NOT NULL")
        .select(
            "tick",
            *(
                when(col("heading") == metric, col("step")).alias(metric)
                for metric in METRICS
            ),
        )
    )


def counts(clock: TickClock, deltas: DataFrame, num_ticks: int) -> DataFrame:
    """Return ``tick_at`` and each metric's running total for the first ``num_ticks`` ticks."""
    all_ticks = deltas.sparkSession.range(num_ticks).toDF("tick")
    running_totals = with_running_aggregates(
        sum_by_key(["tick"], deltas.filter(col("tick") < num_ticks), all_ticks),
        within=[],
        order=["tick"],
        stretch=shiftright("tick", 12),
        earlier={f"{name}_before": Running.total(col(name)) for name in METRICS},
    )
    return running_totals.select(
        clock.time_of(col("tick")).alias("tick_at"),
        *((col(f"{name}_before") + col(name)).alias(name) for name in METRICS),
    )

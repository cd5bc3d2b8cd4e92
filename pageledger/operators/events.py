"""Operators on the job event log, which is unordered and may contain duplicates."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    max_by,
    regexp_replace,
    struct,
    substring_index,
    translate,
    trim,
    when,
)

from pageledger.functions.identity import id_range_start
from pageledger.functions.states import is_event, status_after_event
from pageledger.functions.times import HOUR, floor_timestamp
from pageledger.operators.ordering import (
    Running,
    with_running_aggregates,
    with_unique_offsets,
)

EVENT_ORDER = ["event_at", "event_id"]


def build_job_events(changed_jobs: DataFrame, version: int) -> DataFrame:
    """Build event log rows from the ``events`` of the jobs written in table ``version``.

    Event IDs increase within a job, which breaks ties between events with the same timestamp.
    """
    events = changed_jobs.withColumn("event_type", explode("events"))
    return with_unique_offsets(events, "offset").withColumns(
        {
            "event_id": col("offset") + id_range_start(version),
            "event_at": col("updated_at"),
            "error_text": when(is_event("error"), col("last_error")),
        }
    )


def last_event_value(value: Column) -> Column:
    """Return an aggregate expression for ``value`` from the latest event in each group."""
    return max_by(value, struct(*EVENT_ORDER))


def with_previous_event(
    events: DataFrame, *, of: Sequence[str] = ("job_id",), carry: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate events and add ``previous``, the preceding event in the ``of`` group, if any.

    Both the row and ``previous`` include the event timestamp, ID, type and ``carry`` columns.
    """
    columns = [*EVENT_ORDER, "event_type", *carry]
    return with_running_aggregates(
        events.select(*of, *columns).distinct(),
        within=of,
        order=EVENT_ORDER,
        stretch=floor_timestamp("event_at", HOUR),
        earlier={"previous": Running.greatest(struct(*columns))},
    )


def replay_job_states(events: DataFrame) -> DataFrame:
    """Derive each job's ``event_status`` from its latest recognized event, and count ``claims``."""
    recognized_events = (
        events.select("job_id", *EVENT_ORDER, "event_type")
        .filter(status_after_event().isNotNull())
        .distinct()
    )
    return recognized_events.groupBy("job_id").agg(
        last_event_value(status_after_event()).alias("event_status"),
        count_if(is_event("claimed")).alias("claims"),
    )


def last_loads(events: DataFrame) -> DataFrame:
    """Return the latest load time, ``loaded_at``, for each job that has been loaded."""
    loads = events.filter(is_event("loaded"))
    return loads.groupBy("job_id").agg(F.max("event_at").alias("loaded_at"))


def error_signature(text: Column) -> Column:
    """Normalize an error's first line by masking numbers, lowercasing and collapsing spaces."""
    first_line = translate(
        substring_index(text, "\n", 1), ascii_uppercase, ascii_lowercase
    )
    return trim(regexp_replace(regexp_replace(first_line, "[0-9]+", "#"), " +", " "))

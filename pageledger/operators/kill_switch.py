"""Pause and resume commands. They are stored in the registry row, so no shuffle is needed."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from pageledger.operators.keyed import update


def filter_active_sources(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the rows whose ``source`` is registered and not paused."""
    return rows.join(registry.filter("paused IS NOT TRUE"), "source", "left_semi")


def apply_commands(registry: DataFrame) -> DataFrame:
    """Set each source's ``paused`` flag from its latest command, if newer than the stored state."""
    latest = try_element_at(_sorted_commands(), lit(-1))
    is_newer = coalesce(latest["issued_at"] > col("updated_at"), latest.isNotNull())
    updated = update(
        registry, is_newer, paused=latest["paused"], updated_at=latest["issued_at"]
    )
    return updated.fillna({"paused": False})


def add_command(
    registry: DataFrame, source: str, paused: bool, now: datetime
) -> DataFrame:
    """Append a pause or resume command to the registry row for ``source``."""
    command = struct(lit(paused).alias("paused"), lit(now).alias("issued_at"))
    commands = coalesce(array_append("commands", command), array(command))
    return update(registry, col("source") == source, commands=commands)


def pause_periods(registry: DataFrame) -> DataFrame:
    """Return each source's pause intervals, from ``paused_at`` to the next command (``ended_at``)."""
    commands = col("ordered")
    return (
        registry.select("source", _sorted_commands().alias("ordered"))
        .select("source", commands, posexplode(commands).alias("place", "command"))
        .filter("command.paused")
        .select(
            "source",
            col("command.issued_at").alias("paused_at"),
            get(commands, col("place") + 1)["issued_at"].alias("ended_at"),
        )
    )


def _sorted_commands() -> Column:
    """Return the distinct commands with no null fields, sorted by time.

    On a timestamp tie, a pause sorts last and therefore takes precedence.
    """
    valid_commands = F.filter(
        "commands", lambda c: c["paused"].isNotNull() & c["issued_at"].isNotNull()
    )
    sortable_commands = transform(
        valid_commands,
        lambda c: struct(
            c["issued_at"].alias("issued_at"), c["paused"].alias("paused")
        ),
    )
    return sort_array(array_distinct(sortable_commands))

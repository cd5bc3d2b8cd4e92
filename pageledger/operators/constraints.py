"""Validate the unique, foreign key and check constraints that file-based tables do not enforce."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, lit, struct

from pageledger.functions.json_text import to_json
from pageledger.functions.states import JOB_STATUSES, has_status, queued_job_id
from pageledger.operators.keyed import union_by_name
from pageledger.operators.queue import FETCH_TASK

Tables = Mapping[str, DataFrame]
ViolationFinder = Callable[[DataFrame, Tables], DataFrame]

# The columns that identify a violating row in each table.
ROW_KEYS = {
    "page_jobs": ["job_id"],
    "raw_manifest": ["raw_uri"],
    "incident_threads": ["thread_id"],
    "landing_rows": ["id", "threads_id", "_raw_uri", "_ingested_at"],
    "queue_entries": ["entry_id"],
}


@dataclass(frozen=True)
class Constraint:
    """A named table constraint and the function that finds its violating rows."""

    name: str
    table: str
    violators: ViolationFinder


def holds(condition: Column) -> ViolationFinder:
    """Require every row to satisfy ``condition``."""
    return lambda df, _: df.filter(~condition)


def unique(*columns: str) -> ViolationFinder:
    """Require ``columns`` to form a unique key. All rows with a duplicate key are reported."""

    def find_violations(df: DataFrame, _: Tables) -> DataFrame:
        duplicate_keys = df.groupBy(*columns).count().filter(col("count") > 1)
        return df.join(duplicate_keys, list(columns), "left_semi")

    return find_violations


def foreign_key(
    value: Column, table: str, column: str, *, where: Column | None = None
) -> ViolationFinder:
    """Require ``value`` to exist in ``column`` of ``table`` for the rows matching ``where``."""

    def find_violations(df: DataFrame, tables: Tables) -> DataFrame:
        referencing_rows = (df if where is None else df.filter(where)).withColumn(
            "_target", value
        )
        referenced_keys = tables[table].select(col(column).alias("_target"))
        return referencing_rows.join(referenced_keys, "_target", "left_anti")

    return find_violations


def service_constraints() -> list[Constraint]:
    """Return the constraints on the service's tables."""
    is_leased = col("lease_expires_at").isNotNull()
    is_fetch = col("task_name") == FETCH_TASK
    checks_by_table = {
        "page_jobs": {
            "job_page_unique": unique("request_id", "page_no"),
            "job_status": holds(has_status(*JOB_STATUSES)),
            "job_lease": holds(~has_status("in_progress") | is_leased),
            "job_source": foreign_key(col("source"), "source_registry", "source"),
            "job_request": foreign_key(
                col("request_id"), "fetch_requests", "request_id"
            ),
        },
        "raw_manifest": {
            "manifest_job": foreign_key(col("job_id"), "page_jobs", "job_id")
        },
        "incident_threads": {
            "thread_incident": foreign_key(col("incident_id"), "incidents", "id")
        },
        "landing_rows": {
            "landing_manifest": foreign_key(col("_raw_uri"), "raw_manifest", "raw_uri")
        },
        "queue_entries": {
            "queue_job": foreign_key(
                queued_job_id(), "page_jobs", "job_id", where=is_fetch
            )
        },
    }
    return [
        Constraint(name, table, finder)
        for table, checks in checks_by_table.items()
        for name, finder in checks.items()
    ]


def violations(constraints: Sequence[Constraint], tables: Tables) -> DataFrame:
    """Return one row per violation, with ``check_name``, ``table_name`` and a JSON ``row_key``."""
    violation_dfs = [
        constraint.violators(tables[constraint.table], tables).select(
            lit(constraint.name).alias("check_name"),
            lit(constraint.table).alias("table_name"),
            to_json(struct(*ROW_KEYS[constraint.table])).alias("row_key"),
        )
        for constraint in constraints
    ]
    return union_by_name(*violation_dfs)


def count_checked_rows(constraints: Sequence[Constraint], tables: Tables) -> DataFrame:
    """Return each ``check_name`` with its table's row count as ``checked``, counting tables once."""
    counts = []
    for table in dict.fromkeys(constraint.table for constraint in constraints):
        check_names = lit(
            [constraint.name for constraint in constraints if constraint.table == table]
        )
        row_count = tables[table].agg(count("*").alias("checked"))
        counts.append(
            row_count.select(explode(check_names).alias("check_name"), "checked")
        )
    return union_by_name(*counts)

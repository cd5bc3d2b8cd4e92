"""Look up the records for all requested pages at once by joining against a source's tables."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from pageledger.functions.json_text import to_json
from pageledger.functions.keys import explode_row_keys
from pageledger.operators.keyed import join_skewed_with_aggregate, union_by_name
from pageledger.operators.ordering import Running, with_running_aggregates
from pageledger.operators.planning import explode_payload_keys, payload_lists
from pageledger.scratch import is_small, stage
from pageledger.sources.spec import SourceTable, SourceSpec

_PARENT_ID = "_parent"
_ADDRESS_COLUMNS = ["raw_uri", "source", "request_id", "page_no"]
_MAX_BROADCAST_MATCHES_BYTES = 16 * 1024**2


def build_source_records(
    spec: SourceSpec, parents: DataFrame, children: DataFrame
) -> DataFrame:
    """Build one record per parent-child pair, using landing column names and export types.

    A parent without children yields one record with null child fields. This is logically a left
    join, but Spark cannot split skewed partitions on its right side, and one parent may have a
    large share of all children. Childless parents get a placeholder child to allow an inner join.
    """
    parent_rows = _select_export_fields(parents, spec.parent)
    child_rows = _select_export_fields(children, spec.child)
    childless = parent_rows.select(_PARENT_ID).join(
        child_rows.select(_PARENT_ID).distinct(), _PARENT_ID, "left_anti"
    )
    return parent_rows.join(union_by_name(child_rows, childless), _PARENT_ID).drop(
        _PARENT_ID
    )


def build_key_index(spec: SourceSpec, parents: DataFrame) -> DataFrame:
    """Map every (``key_field``, ``key_text``) lookup key of a parent to that parent's ID."""
    return parents.select(
        explode_row_keys(spec.key_lists), col(spec.parent.parent_id).alias(_PARENT_ID)
    )


def export_record(spec: SourceSpec) -> Column:
    """Return a source record as a struct with export field names."""
    fields_sql = ", ".join(
        f"{f.landing_name} AS `{f.export_name}`" for f in spec.fields
    )
    return expr(f"struct({fields_sql})")


def export_order(spec: SourceSpec) -> list[Column]:
    """Return the sort keys that order a page's records by parent, then child."""
    sort_keys = [col(spec.entity_key[0])]
    for name in spec.child_order:
        sort_keys += [col(name).isNull(), col(name)]
    return sort_keys


def build_numbered_records(
    spec: SourceSpec,
    jobs: DataFrame,
    parents: DataFrame,
    children: DataFrame,
    stretch: Column,
) -> DataFrame:
    """Return the records requested by each job's ``page_payload``, with ``row_no`` in export order.

    Children are numbered once per parent, then offset by the record count of the job's preceding
    parents, so the joined records are never sorted. ``stretch`` is a bucket expression that spreads
    a parent's children across tasks. It must be non-decreasing in ``child_order`` and must use
    separate buckets for children that sort last because of a null.
    """
    matches = _match_parents(spec, jobs, parents)
    child_rows = _prefilter_children(spec, matches, children)
    child_counts = child_rows.groupBy(_PARENT_ID).agg(count("*").alias("_children"))
    record_count = coalesce("_children", lit(1))
    offset = (
        F.sum(record_count).over(Window.partitionBy("job_id").orderBy(_PARENT_ID))
        - record_count
    )
    parent_offsets = stage(
        join_skewed_with_aggregate(
            matches, child_counts, [_PARENT_ID], "left"
        ).withColumn("_before", offset)
    )

    aggregates = {"_place": Running.total(lit(1))}
    numbered_children = with_running_aggregates(
        child_rows,
        within=[_PARENT_ID],
        order=spec.child_order,
        stretch=stretch,
        earlier=aggregates,
    )
    # Placeholders for childless parents allow an inner join, which Spark can split on skew.
    placeholders = (
        parent_offsets.filter("_children IS NULL").select(_PARENT_ID).distinct()
    )
    return (
        parent_offsets.join(_select_export_fields(parents, spec.parent), _PARENT_ID)
        .join(union_by_name(numbered_children, placeholders), _PARENT_ID)
        .withColumn("row_no", col("_before") + zeroifnull("_place"))
        .select("job_id", "row_no", *spec.landing_names)
    )


def build_page_responses(
    spec: SourceSpec,
    pages: DataFrame,
    parents: DataFrame,
    children: DataFrame,
    now: datetime,
) -> DataFrame:
    """Build each page's JSON response as one raw object at its ``raw_uri``, timestamped ``now``."""
    pages = _assign_page_ids(pages)
    payloads = pages.select("_page", explode("_payloads").alias("page_payload"))
    matches = _match_parents(spec, payloads, parents)
    entry = struct(*export_order(spec), export_record(spec).alias("record"))
    entries = (
        matches.join(_select_export_fields(parents, spec.parent), _PARENT_ID)
        .join(_prefilter_children(spec, matches, children), _PARENT_ID, "left")
        .select("_page", entry.alias("entry"))
    )
    responses = (
        # A page with no matches still gets a response, with an empty list.
        union_by_name(entries, pages.select("_page", "_address"))
        # Repartition first: map-side partial lists would not reduce the shuffle size.
        .repartition("_page")
        .groupBy("_page")
        .agg(
            first("_address", ignorenulls=True).alias("_address"),
            sort_array(collect_list("entry"))["record"].alias(spec.entity),
        )
    )
    body = struct(spec.entity, size(spec.entity).alias("count"))
    return responses.select(
        "_address.*",
        lit(now).alias("written_at"),
        lit("application/json").alias("content_type"),
        to_json(body).cast("binary").alias("body"),
    )


def _assign_page_ids(pages: DataFrame) -> DataFrame:
    """Collect the ``_payloads`` of each ``_address`` and assign it a surrogate key, ``_page``.

    An address can be larger than a record, so only the surrogate key is shuffled with the records.
    """
    by_address = pages.groupBy(struct(*_ADDRESS_COLUMNS).alias("_address"))
    payloads = by_address.agg(collect_list("page_payload").alias("_payloads"))
    return stage(payloads.withColumn("_page", monotonically_increasing_id()))


def _select_export_fields(table: DataFrame, table_spec: SourceTable) -> DataFrame:
    return table.selectExpr(
        f"{table_spec.parent_id} AS {_PARENT_ID}",
        *(
            f"CAST({f.column} AS {f.type.simpleString()}) AS {f.landing_name}"
            for f in table_spec.fields
        ),
    )


def _match_parents(spec: SourceSpec, pages: DataFrame, parents: DataFrame) -> DataFrame:
    """Match each page to the distinct parents it requests.

    The key index turns an OR across key lists into an equi-join. Only key columns are read here.
    The result is staged so that a small set of pages can filter the source's wide rows at scan
    time instead of shuffling them.
    """
    join_key = ["key_field", "key_text"]
    matches = explode_payload_keys(pages, payload_lists(spec)).join(
        build_key_index(spec, parents), join_key
    )
    return stage(matches.drop(*join_key).distinct())


def _prefilter_children(
    spec: SourceSpec, matches: DataFrame, children: DataFrame
) -> DataFrame:
    """Return child rows, filtered to the matched parents if ``matches`` is small.

    A broadcast semi-join drops unmatched children at scan time. For a large ``matches``, the filter
    would need its own shuffle, so it is left to the downstream join.
    """
    child_rows = _select_export_fields(children, spec.child)
    if is_small(matches, _MAX_BROADCAST_MATCHES_BYTES):
        return child_rows.join(
            broadcast(matches.select(_PARENT_ID).distinct()), _PARENT_ID, "left_semi"
        )
    return child_rows

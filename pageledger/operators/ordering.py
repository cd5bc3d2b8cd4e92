"""Skew-resistant row numbers and running aggregates that spread large groups across tasks."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    zeroifnull,
)

from pageledger.operators.keyed import join_skewed_with_aggregate
from pageledger.scratch import stage

# ``monotonically_increasing_id`` stores a row's index within its partition in this many low bits.
_INDEX_BITS = 33
_OFFSET_STRIDE = 4096


def with_unique_offsets(rows: DataFrame, output_col: str) -> DataFrame:
    """Add unique, non-consecutive, zero-based offsets without a sort or a shuffle.

    Offsets are interleaved across partitions, so they grow with row count, not partition count.
    """
    row_index = monotonically_increasing_id() % (1 << _INDEX_BITS)
    offset = row_index * _OFFSET_STRIDE + spark_partition_id()
    return rows.coalesce(_OFFSET_STRIDE).withColumn(output_col, offset)


def with_row_number(
    rows: DataFrame,
    output_col: str,
    order: Sequence[Column | str],
    *,
    within: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers by ``order``, globally or per non-null ``within`` group.

    Rows are range-partitioned, so a large group is spread across tasks. A row's number is its
    index within its partition plus the row counts of the preceding partitions. Only those counts,
    one per shuffle partition, are collected to the driver.
    """
    sort_key = [*within, *order]
    sorted_rows = stage(
        rows.repartitionByRange(*sort_key)
        .sortWithinPartitions(*sort_key)
        .withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _INDEX_BITS).cast("int")
    sizes = dict(sorted_rows.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=start
    )
    offset = from_json(lit(json.dumps(list(offsets))), "array<bigint>")[partition_id]
    numbered = sorted_rows.withColumn(
        output_col, offset + col(output_col) % (1 << _INDEX_BITS)
    )
    if not within:
        return numbered
    group_starts = numbered.groupBy(*within).agg(F.min(output_col).alias("_first"))
    return join_skewed_with_aggregate(numbered, group_starts, within).select(
        *rows.columns, (col(output_col) - col("_first") + start).alias(output_col)
    )


@dataclass(frozen=True)
class Running:
    """A running aggregate whose partial results over two row ranges can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def total(cls, value: Column) -> "Running":
        """Create a running sum, which is 0 for an empty window."""
        return cls(value, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b))

    @classmethod
    def least(cls, value: Column) -> "Running":
        """Create a running minimum, which is null for an empty window."""
        return cls(value, F.min, F.least)

    @classmethod
    def greatest(cls, value: Column) -> "Running":
        """Create a running maximum, which is null for an empty window."""
        return cls(value, F.max, F.greatest)


def with_running_aggregates(
    rows: DataFrame,
    *,
    within: Sequence[str],
    order: Sequence[str],
    stretch: Column,
    earlier: Mapping[str, Running] | None = None,
    later: Mapping[str, Running] | None = None,
) -> DataFrame:
    """Add aggregates over the rows strictly before or after each row in its ``within`` group.

    ``stretch`` splits a group into buckets, for example by hour, and must be non-decreasing in
    ``order``. One window runs within each bucket, and a second, much smaller window over the bucket
    totals covers the rest of the group. Neither ``within`` nor ``stretch`` may be null.
    """
    agg_specs = [(name, running, asc) for name, running in (earlier or {}).items()]
    agg_specs += [(name, running, desc) for name, running in (later or {}).items()]
    bucket_key = [*within, "_stretch"]
    bucketed = rows.withColumn("_stretch", stretch)

    bucket_totals = []
    cross_bucket_aggs = []
    combined_aggs = []
    for name, running, direction in agg_specs:
        cross_bucket_window = _preceding_window(within, [direction("_stretch")])
        in_bucket_window = _preceding_window(
            bucket_key, [direction(column) for column in order]
        )
        bucket_totals.append(running.aggregate(running.value).alias(name))
        cross_bucket_aggs.append(
            running.aggregate(col(name)).over(cross_bucket_window).alias(name)
        )
        in_bucket_agg = running.aggregate(running.value).over(in_bucket_window)
        combined_aggs.append(running.combine(col(name), in_bucket_agg).alias(name))

    cumulative_totals = (
        bucketed.groupBy(*bucket_key)
        .agg(*bucket_totals)
        .select(*bucket_key, *cross_bucket_aggs)
    )
    return bucketed.join(cumulative_totals, bucket_key).select(
        *rows.columns, *combined_aggs
    )


def _preceding_window(
    partition_cols: Sequence[str], order: Sequence[Column]
) -> WindowSpec:
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, -1)

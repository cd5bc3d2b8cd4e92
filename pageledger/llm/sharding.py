"""K-d tree sharding, implemented with built-in Spark functions only.

Each document is a point in metadata space. The space is split recursively at the byte-weighted
median of its widest dimension until every cell holds one shard's worth of bytes. This produces
evenly sized shards, each covering a narrow metadata range that readers can use for data skipping.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    crc32,
    element_at,
    length,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from pageledger.llm.columns import text_bytes, temp_column_name
from pageledger.operators.keyed import join_skewed_with_aggregate
from pageledger.operators.ordering import (
    Running,
    with_row_number,
    with_running_aggregates,
)
from pageledger.scratch import stage


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Return ``doc_id, size, text_crc32, text_hash, shard, slot`` for each row of ``docs``.

    Pass either the number of ``shards`` or the ``target_bytes`` per shard. A document's size is
    its UTF-8 byte length plus one for a separator; null text is treated as empty. Within a shard,
    slots are numbered from 0 in ``doc_id`` order.

    Numeric and temporal ``dimensions`` preserve their order. Other types are hashed, which only
    co-locates equal values, and nulls map to the minimum. Ties at a median are broken by the other
    dimensions, then by hash. Identical texts always share a shard, and a text is never split. If a
    text or a group of duplicates exceeds the shard size, its shard is oversized by the difference
    and others are smaller or empty. Other columns are ignored; empty input gives an empty result.
    """
    if (shards is None) == (target_bytes is None) or (shards or target_bytes or 0) < 1:
        raise ValueError("give either shards or target_bytes, as a positive number")
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    projected = docs.select("doc_id", text_bytes(), *dimensions).toDF(
        "doc_id", "text", *axes
    )
    doc_metadata = stage(
        projected.select(
            "doc_id",
            (length("text").cast("long") + 1).alias("size"),
            crc32("text").alias("text_crc32"),
            xxhash64("text").alias("text_hash"),
            monotonically_increasing_id().alias("row"),
            *(
                _to_coordinate(col(axis), projected.schema[axis].dataType).alias(axis)
                for axis in axes
            ),
        )
    )
    extents = (struct(F.min(axis), F.max(axis)) for axis in axes)
    total_bytes, *extents = doc_metadata.agg(
        zeroifnull(F.sum("size")), *extents
    ).first()
    shards = shards or max(1, math.ceil(total_bytes / target_bytes))

    point = array(
        *(_min_max_scale(col(axis), *extent) for axis, extent in zip(axes, extents))
    )
    text_groups = doc_metadata.groupBy("text_hash").agg(
        F.sum("size").alias("bytes"),
        count("*").alias("copies"),
        F.min(point).alias("point"),
    )
    text_groups = stage(text_groups.withColumns({"shard": lit(0), "span": lit(shards)}))
    for _ in range(math.ceil(math.log2(shards))):
        text_groups = stage(_split_cells(text_groups, len(axes)))

    output_cols = ("doc_id", "size", "text_crc32", "text_hash", "shard")
    assignments = doc_metadata.join(text_groups, "text_hash").select(
        *output_cols, "row"
    )
    sort_cols = ["doc_id", "text_hash", "row"]
    return with_row_number(
        assignments, "slot", sort_cols, within=["shard"], start=0
    ).select(*output_cols, "slot")


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write ``docs`` as Parquet to the new directory ``path``, partitioned by ``shard``.

    A large shard is written by multiple tasks. Reading its files in name order yields the rows in
    slot order. An existing ``shard`` column is replaced.
    """
    lookup_col = temp_column_name()
    shard_lookup = assignments.select(
        struct("doc_id", "text_hash", "shard").alias(lookup_col)
    ).distinct()
    same_id = col("doc_id").eqNullSafe(col(lookup_col).doc_id)
    (
        docs.join(
            shard_lookup,
            same_id & (xxhash64(text_bytes()) == col(lookup_col).text_hash),
        )
        .withColumn("shard", col(lookup_col).shard)
        .orderBy("shard", "doc_id", col(lookup_col).text_hash)
        .drop(lookup_col)
        .write.partitionBy("shard")
        .parquet(path)
    )


def _split_cells(text_groups: DataFrame, num_axes: int) -> DataFrame:
    """Split every cell in two. A cell covers ``span`` consecutive shards starting at ``shard``.

    The median is exact: text groups are range-partitioned and sorted, and each partition offsets
    its running sum by the bytes of the preceding partitions. An odd span is split proportionally.
    A duplicate group that straddles the median goes entirely to one side, and the split point
    shifts to compensate.
    """
    point = col("point")
    widths = array(
        *(F.max(point[axis]) - F.min(point[axis]) for axis in range(num_axes))
    )
    cell_stats = text_groups.groupBy("shard").agg(
        F.sum("bytes").alias("cell_bytes"),
        array_position(widths, array_max(widths)).cast("int").alias("widest"),
    )
    sort_cols = ["along", "point", "text_hash"]
    partitioned = stage(
        join_skewed_with_aggregate(text_groups, cell_stats, ["shard"])
        .withColumn("along", element_at(point, col("widest")))
        .repartitionByRange("shard", *sort_cols)
        .withColumn("range", spark_partition_id())
    )
    running_totals = with_running_aggregates(
        partitioned,
        within=["shard"],
        order=sort_cols,
        stretch=col("range"),
        earlier={"before": Running.total(col("bytes"))},
    )
    span = col("span")
    lower_span = shiftright("span", 1)
    offset, size = col("before"), col("bytes")
    median = col("cell_bytes") * (lower_span / span)
    midpoint = offset + size / 2
    straddles_median = (
        (col("copies") > 1) & (offset < median) & (median < offset + size)
    )
    shifts = running_totals.filter(straddles_median).select(
        "shard", when(midpoint < median, -size).otherwise(size).alias("shift")
    )
    is_lower = midpoint < median + zeroifnull(when(~straddles_median, col("shift")))
    child_cell_cols = {
        "shard": col("shard") + when(is_lower, 0).otherwise(lower_span),
        "span": when(is_lower, lower_span).otherwise(span - lower_span),
    }
    return (
        running_totals.join(shifts, "shard", "left")
        .withColumns(child_cell_cols)
        .select(*text_groups.columns)
    )


def _to_coordinate(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        value = value.cast("timestamp")
    elif not isinstance(data_type, NumericType):
        value = when(value.isNotNull(), xxhash64(value))
    coordinate = value.cast("double")
    return when(F.abs(coordinate) < math.inf, coordinate)


def _min_max_scale(
    coordinate: Column, min_value: float | None, max_value: float | None
) -> Column:
    """Scale a coordinate to [0, 1] so that widths are comparable across dimensions."""
    return (
        lit(0.0)
        if min_value == max_value
        else zeroifnull((coordinate - min_value) / (max_value - min_value))
    )

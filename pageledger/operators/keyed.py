"""Key-based operations (deduplicate, update, upsert, aggregate) for unindexed tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc_nulls_last, lit, row_number, when

from pageledger.functions.binding import prevent_inlining


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest ``order`` per key, nulls lowest. Null keys form a group.

    Spark applies this top-1 filter both before and after the shuffle, so even a heavily skewed key
    shuffles only one row per input task.
    """
    window = Window.partitionBy(*key).orderBy(*map(desc_nulls_last, order))
    ranked = rows.withColumn("#place", row_number().over(window))
    return ranked.filter(col("#place") == 1).drop("#place")


def update(rows: DataFrame, where: Column, **values) -> DataFrame:
    """Set columns on the rows matching ``where``. All expressions use the pre-update values."""
    return rows.withColumns(
        {
            name: when(where, value).otherwise(col(name))
            for name, value in values.items()
        }
    )


def null_safe_semi_join(
    rows: DataFrame, other: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows with a matching key in ``other``, using null-safe equality."""
    return _filter_by_keys(rows, other, key, "left_semi")


def null_safe_anti_join(
    rows: DataFrame, other: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows with no matching key in ``other``, using null-safe equality."""
    return _filter_by_keys(rows, other, key, "left_anti")


def _filter_by_keys(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    join_condition = [
        col(f"own.{name}").eqNullSafe(col(f"other.{name}")) for name in key
    ]
    return rows.alias("own").join(
        other.select(*key).alias("other"), join_condition, how
    )


def overlay(target: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``changes`` into ``target``, replacing the rows with a matching key."""
    return null_safe_anti_join(target, changes, key).unionByName(
        changes.select(*target.columns)
    )


def join_skewed_with_aggregate(
    rows: DataFrame, aggregated: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows with an aggregate that has one row per key.

    Spark splits a hot key across tasks only if both sides of the join come directly from a
    shuffle, and it would skip that shuffle for the aggregate, which is already partitioned by key.
    Wrapping the key in ``prevent_inlining`` hides that partitioning from the optimizer.
    """
    return rows.join(
        aggregated.withColumn(key[0], prevent_inlining(col(key[0]))), list(key), how
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_key(key: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Sum every non-key column of ``dfs`` per key. True counts as 1 and null sums become 0.

    This replaces a chain of outer joins with a single shuffle of partial sums.
    """
    rows = union_by_name(*dfs)
    totals = [
        coalesce(F.sum(col(name).cast("bigint")), lit(0)).alias(name)
        for name in rows.columns
        if name not in key
    ]
    return rows.groupBy(*key).agg(*totals)

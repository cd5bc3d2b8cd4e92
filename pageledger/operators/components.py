"""Connected components of rows that are transitively linked by shared values.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). It takes about log n iterations for a path of n nodes. It only aggregates minima and
joins them back, so no single task has to collect a component's pairs or members.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from pageledger.functions.keys import explode_row_keys
from pageledger.operators.keyed import (
    join_skewed_with_aggregate,
    union_by_name,
    sum_by_key,
)
from pageledger.scratch import stage


def group_linked_rows(
    df: DataFrame, id_column: str, link_columns: Sequence[str]
) -> DataFrame:
    """Return each id with its ``group_id`` (the smallest id in its component) and ``group_size``.

    Rows are linked if they match on any of ``link_columns``. Null and empty values never match.
    """
    join_key = ["key_field", "key_text"]
    node_keys = df.select(
        explode_row_keys({name: name for name in link_columns}),
        col(id_column).alias("high"),
    ).filter(col("key_text") != "")
    key_stats = node_keys.groupBy(*join_key).agg(
        F.min("high").alias("low"), count("*").alias("holders")
    )
    edges = join_skewed_with_aggregate(
        node_keys, key_stats.filter("holders > 1"), join_key
    ).filter("low != high")

    members = connected_components(edges.select("high", "low"))
    groups = members.groupBy("low").agg((count("*") + 1).alias("size"))
    memberships = union_by_name(
        join_skewed_with_aggregate(members, groups, ["low"]),
        groups.withColumn("high", col("low")),
    )
    return df.join(memberships, col(id_column) == col("high"), "left").select(
        id_column,
        coalesce("low", id_column).alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewire edges (``high`` > ``low``) until each node points to its component's smallest node."""
    edges = stage(edges)
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = join_skewed_with_aggregate(
        edges, _min_neighbours(edges).toDF("low", "lowest"), ["low"], "left"
    )
    return edges_with_min.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    edges_with_min = join_skewed_with_aggregate(edges, _min_neighbours(edges), ["high"])
    return edges_with_min.select(
        node.alias("high"), col("lowest").alias("low")
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    degrees = sum_by_key(
        ["node"],
        edges.select(col("high").alias("node"), lit(1).alias("outgoing")),
        edges.select(col("low").alias("node"), lit(1).alias("incoming")),
    )
    return degrees.filter("outgoing > 0 AND outgoing + incoming > 1").isEmpty()

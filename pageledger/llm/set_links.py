"""Cluster similar sets by searching many count-vector R-trees in parallel.

A single tree over the whole corpus would neither fit in a task nor prune well, so the work is
partitioned by prefix filtering, which never misses a similar pair. With elements sorted by
ascending frequency, two similar sets must share an element in their prefixes. The smallest node
with such an element in its prefix is the element's *anchor*. An anchor's *neighbourhood* is all
nodes whose prefix contains an element with that anchor. Every edge falls within a neighbourhood,
and most neighbourhoods fit in one tree.

Large neighbourhoods are split into chunks, and a sample of their nodes, the *pivots*, is replicated
to every chunk. Given n near-duplicates, almost all link to the pivots in this first pass, which
avoids n * n comparisons. Nodes still outside the neighbourhood's largest component are *unmerged*.
They probe the trees of progressively more chunks until they join that component or have probed
every chunk.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pageledger.llm.count_tree import Linker
from pageledger.operators.components import connected_components
from pageledger.operators.keyed import join_skewed_with_aggregate
from pageledger.scratch import stage

# Target chunk size in shingles, or in nodes when the sets are small.
CHUNK_SHINGLES = 1_000_000
_CHUNK_NODES = 256
_CHUNK_NODES_PER_PIVOT = 8

# Per pass, an unmerged node probes at least this multiple of the chunks it has already probed.
_GROWTH_FACTOR = 3

_CELL_KEY = ["anchor", "chunk", "batch"]
_EDGE_SCHEMA = pa.schema(dict.fromkeys(["high", "low"], pa.int64()))


def cluster_similar_sets(
    nodes: DataFrame, threshold: Fraction, shingles_per_chunk: int
) -> DataFrame:
    """Map each linked node (``high``) to the smallest node in its connected component (``low``).

    ``nodes`` must be a materialized table of unique ``node`` IDs with their sorted ``shingles``.
    """
    load = F.sum(greatest(col("size") / shingles_per_chunk, lit(1 / _CHUNK_NODES)))
    num_buckets = least(ceil(load), F.count("*"))

    members = _build_neighbourhoods(nodes, threshold)
    chunk_counts = members.groupBy("anchor").agg(num_buckets.alias("chunks"))
    members = stage(join_skewed_with_aggregate(members, chunk_counts, ["anchor"]))
    is_pivot = (col("chunks") > 1) & (
        _node_bucket(col("chunks") * _CHUNK_NODES_PER_PIVOT) == 0
    )
    with_pivots = members.withColumns(
        {"visiting": is_pivot, "batches": lit(1), "first": lit(0), "end": col("chunks")}
    )
    components = connected_components(
        _find_edges(with_pivots, nodes, threshold, _link_chunk)
    )

    chunked_members = members.filter("chunks > 1")
    member_roots = _resolve_roots(
        chunked_members.withColumn("core", col("node")), components, "core"
    )
    largest_component_root = max_by("core", struct("count", "core")).alias("core")
    largest_components = (
        member_roots.groupBy("anchor", "core")
        .count()
        .groupBy("anchor")
        .agg(largest_component_root)
    )
    pending = join_skewed_with_aggregate(
        chunked_members.filter(~is_pivot), largest_components, ["anchor"]
    )
    pending = pending.withColumns({"root": col("node"), "first": lit(0)})
    while not (unmerged := _filter_unmerged_nodes(pending, components)).isEmpty():
        pass_plan = _plan_next_pass(unmerged, num_buckets)
        build_side = chunked_members.withColumn("visiting", lit(False))
        pass_members = build_side.union(
            unmerged.select(*chunked_members.columns, lit(True))
        )
        new_edges = _find_edges(
            join_skewed_with_aggregate(pass_members, pass_plan, ["anchor"]),
            nodes,
            threshold,
            _link_probes,
        )
        components = connected_components(components.union(new_edges))
        next_chunks = pass_plan.selectExpr("anchor", "end AS first")
        pending = join_skewed_with_aggregate(
            unmerged.drop("first"), next_chunks, ["anchor"]
        ).filter("first < chunks")
    return components


def _resolve_roots(df: DataFrame, components: DataFrame, node_col: str) -> DataFrame:
    """Replace each node in ``node_col`` with the smallest node in its component."""
    joined = df.join(components.toDF(node_col, "lowest"), node_col, "left")
    return joined.withColumn(node_col, coalesce("lowest", node_col)).drop("lowest")


def _filter_unmerged_nodes(pending: DataFrame, components: DataFrame) -> DataFrame:
    return stage(
        _resolve_roots(
            _resolve_roots(pending, components, "root"), components, "core"
        ).filter("root != core")
    )


def _plan_next_pass(unmerged: DataFrame, num_batches: Column) -> DataFrame:
    """Compute each anchor's number of probe ``batches`` and its chunk range [``first``, ``end``).

    Each pass builds about as many trees as the first, so an anchor with a single batch probes all
    of its chunks in one pass.
    """
    num_chunks = col("chunks")
    first_chunk = col("first")
    chunks_to_probe = greatest(
        ceil(num_chunks / col("batches")), _GROWTH_FACTOR * first_chunk
    )
    return (
        unmerged.groupBy("anchor", "chunks", "first")
        .agg(num_batches.alias("batches"))
        .select(
            "anchor",
            "batches",
            "first",
            least(first_chunk + chunks_to_probe, num_chunks).alias("end"),
        )
    )


def ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Return ``count * fraction`` rounded up to an integer."""
    return ceil(count.cast("long") * fraction.numerator / fraction.denominator).cast(
        "int"
    )


def _build_neighbourhoods(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per ``anchor`` and ``node`` in its neighbourhood, with the node's set ``size``.

    For two sets with similarity t, the rarest shared element falls within the first 1 - t of the
    larger set and the first (1 - t) / (1 + t) of the smaller. An element therefore only generates
    candidates if it is in the shorter prefix of at least one set.
    """
    postings = nodes.select("node", size("shingles").alias("size"), explode("shingles"))
    postings = postings.withColumnRenamed("col", "shingle")
    shingle_counts = postings.groupBy("shingle").count().filter("count > 1")
    shingles_by_frequency = sort_array(collect_list(struct("count", "shingle"))).shingle

    # Elements unique to one node would sort first, so they only shorten the prefix.
    def prefix_length(min_overlap: Fraction) -> Column:
        return size("shared") - ceil_fraction(col("size"), min_overlap) + 1

    prefix = F.slice("shared", 1, greatest(prefix_length(threshold), lit(0)))
    in_short_prefix = col("place") < prefix_length(2 * threshold / (1 + threshold))
    prefixes = stage(
        join_skewed_with_aggregate(postings, shingle_counts, ["shingle"])
        .groupBy("node", "size")
        .agg(shingles_by_frequency.alias("shared"))
        .select("*", posexplode(prefix).alias("place", "shingle"))
        .select("shingle", "node", "size", in_short_prefix.alias("is_early"))
    )
    has_candidates = (F.count("*") > 1) & F.max("is_early")
    anchors = prefixes.groupBy("shingle").agg(
        when(has_candidates, F.min("node")).alias("anchor")
    )
    anchored = join_skewed_with_aggregate(prefixes, anchors.dropna(), ["shingle"])
    return anchored.select("anchor", "node", "size").distinct()


def _find_edges(
    members: DataFrame,
    nodes: DataFrame,
    threshold: Fraction,
    link_fn: Callable[[Linker, np.ndarray], None],
) -> DataFrame:
    """Find edges by running ``link_fn`` on each pair of probe batch and build-side chunk.

    Only chunks in the range [``first``, ``end``) are searched.
    """
    is_probe = col("visiting")
    chunk_id = _node_bucket(col("chunks"))
    first_chunk = col("first")
    last_chunk = col("end") - 1
    chunk_ids = when(is_probe, sequence(first_chunk, last_chunk)).otherwise(
        array(chunk_id)
    )
    all_batch_ids = sequence(lit(0), col("batches") - 1)
    batch_ids = when(is_probe, array(_node_bucket(col("batches")))).otherwise(
        all_batch_ids
    )
    partitioned = (
        members.filter(is_probe | chunk_id.between(first_chunk, last_chunk))
        .join(nodes.select("node", "shingles"), "node")
        .withColumn("chunk", explode(chunk_ids))
        .withColumn("batch", explode(batch_ids))
        .select(*_CELL_KEY, "node", "visiting", "shingles")
        .repartition(*_CELL_KEY)
        .sortWithinPartitions(*_CELL_KEY, "node")
    )

    def find_cell_edges(
        node_ids: tuple[int, ...], is_visiting: tuple[bool, ...], shingle_sets: tuple
    ) -> list:
        linker = Linker(shingle_sets, threshold)
        link_fn(linker, np.array(is_visiting))
        roots = (node_ids[root] for root in linker.roots)
        return [
            (node_id, root) for node_id, root in zip(node_ids, roots) if node_id > root
        ]

    def search_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges = (
            edge
            for cell in _iter_cells(record_batches)
            for edge in find_cell_edges(*cell)
        )
        for rows in batched(edges, 10_000):
            yield pa.record_batch(list(zip(*rows)), schema=_EDGE_SCHEMA)

    return partitioned.mapInArrow(search_partition, "high long, low long")


def _iter_cells(record_batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Yield the node IDs, probe flags and shingle sets of each cell (the input to one tree).

    Most cells are tiny, so they are grouped from sorted record batches rather than sent to Python
    one at a time.
    """
    rows = (
        (*scalars, shingles.values.to_numpy())
        for batch in record_batches
        for *scalars, shingles in zip(
            *(c.to_pylist() for c in batch.columns[:-1]), batch["shingles"]
        )
    )
    for _, cell in groupby(rows, lambda row: row[: len(_CELL_KEY)]):
        yield list(zip(*cell))[len(_CELL_KEY) :]


def _link_chunk(linker: Linker, is_pivot: np.ndarray) -> None:
    """Link similar nodes across a chunk and the pivots. The largest pivot component skips probing."""
    all_nodes = np.arange(len(is_pivot))
    pivots = np.flatnonzero(is_pivot)
    linker.link(pivots, pivots)
    linker.link(
        all_nodes,
        all_nodes,
        passive=np.bincount(linker.roots[pivots], minlength=1).argmax(),
    )


def _link_probes(linker: Linker, is_visiting: np.ndarray) -> None:
    linker.link(np.flatnonzero(is_visiting), np.flatnonzero(~is_visiting))


def _node_bucket(num_buckets: Column) -> Column:
    return pmod(xxhash64("node"), num_buckets)

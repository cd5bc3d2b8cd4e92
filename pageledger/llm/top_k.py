"""Exact top-k inner product search using the no-random-access (NRA) algorithm.

Based on Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2001). Each
dimension has a list of the vectors sorted by that component. The lists are scanned from the top,
and the entries seen so far give a lower and an upper bound on each score. The scan stops when no
other vector can enter the top k, and only then are the candidates' exact scores computed.

Vectors and queries are both partitioned into blocks of bounded size. Each task builds the sorted
lists for a vector block and searches them for a query block, and Spark merges the block results.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
)

# Bounds are compared whenever the unread part of the lists has shrunk by this factor.
_READ_STEP = 4
_QUERY_BATCH_SIZE = 256


def quantize(embeddings: DataFrame, scale: int, keep: Sequence[str] = ()) -> DataFrame:
    """Quantize ``embedding`` as floor(scale * x), returning ``vec_id``, ``*keep`` and ``vector``.

    Rows whose embedding is null or contains a null or non-finite value are dropped.
    """
    embedding = col("embedding").cast("array<double>")
    return embeddings.filter(forall(embedding, lambda x: F.abs(x) < math.inf)).select(
        "vec_id",
        *keep,
        transform(embedding, lambda x: floor(x * scale)).alias("vector"),
    )


def search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    vectors_per_block: int = 8192,
    queries_per_block: int = 8192,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id, rank, vec_id, score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. A query
    never matches its own id, and ties are broken by ``vec_id``. Rows with a null id, vector or
    component are dropped, and short vectors are zero-padded. Vectors with duplicate ids are all
    candidates, while queries are deduplicated by id, keeping the smallest vector. Empty input
    gives an empty result. Components large enough that a score might overflow a long are an error.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    num_vector_blocks = max(1, math.ceil(vectors.count() / vectors_per_block))
    num_query_blocks = max(1, math.ceil(queries.count() / queries_per_block))
    query_blocks = queries.withColumns(
        {
            "row": _assign_block_id(num_query_blocks),
            "column": _explode_block_ids(num_vector_blocks),
        }
    )
    vector_blocks = vectors.withColumns(
        {
            "row": _explode_block_ids(num_query_blocks),
            "column": _assign_block_id(num_vector_blocks),
        }
    )

    def search(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        return _search_block(query_block, vector_block.sort_by("vec_id"), k)

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        query_blocks.groupBy("row", "column")
        .cogroup(vector_blocks.groupBy("row", "column"))
        .applyInArrow(search, "query_id long, vec_id long, score long")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


class SortedLists:
    """Per-dimension sorted lists for a vector block. ``dtype`` must hold every bound exactly.

    A query scans a dimension's list in descending order if its weight there is positive, and in
    ascending order if it is negative. Storing the negated dimensions as separate lists makes all
    weights non-negative, so the bounds for a batch of queries take two matrix products.
    """

    def __init__(self, vectors: np.ndarray, dtype: type):
        values = np.hstack([vectors, -vectors]).T.astype(dtype)
        self._owners = np.argsort(-values, axis=1)
        self._values = np.take_along_axis(values, self._owners, axis=1)

    def find_contenders(
        self, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top-``k`` candidate mask, including ties, and its scan depth."""
        sorted_values = self._values
        num_vectors = self._values.shape[1]
        weights = np.hstack([queries, -queries]).clip(min=0).astype(sorted_values.dtype)
        k = min(k, num_vectors)

        candidate_mask = np.zeros((len(queries), num_vectors), bool)
        depths = np.zeros(len(queries), int)
        # An unread entry is bounded below by the list's minimum and above by the last value read.
        min_values = np.repeat(sorted_values[:, -1:], num_vectors, axis=1)
        active_queries, depth = np.arange(len(queries)), 0
        while len(active_queries):
            scan_slice = slice(
                depth, depth := num_vectors - (num_vectors - depth) // _READ_STEP
            )
            np.put_along_axis(
                min_values,
                self._owners[:, scan_slice],
                sorted_values[:, scan_slice],
                axis=1,
            )
            max_values = np.maximum(min_values, sorted_values[:, [depth - 1]])
            bounds = weights[active_queries] @ min_values
            bounds.partition(num_vectors - k, axis=1)
            kth_lower_bound = bounds[:, [num_vectors - k]]
            is_candidate = (
                np.matmul(weights[active_queries], max_values, out=bounds)
                >= kth_lower_bound
            )
            candidate_mask[active_queries], depths[active_queries] = is_candidate, depth
            active_queries = active_queries[
                (np.count_nonzero(is_candidate, axis=1) > k) & (depth < num_vectors)
            ]
        return candidate_mask, depths


def select_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Return the fastest dtype that represents every score bound without rounding."""
    max_bound = (
        np.abs(queries.astype(float)) @ np.abs(vectors.astype(float)).max(axis=0)
    ).max()
    for dtype, bits in ((np.float32, 24), (np.float64, 52), (np.int64, 62)):
        if max_bound < 2**bits:
            return dtype
    raise OverflowError("the components are too large for scores to fit in a long")


def _search_block(query_block: pa.Table, vector_block: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if query_block.num_rows and vector_block.num_rows:
        results += _iter_top_k(query_block, vector_block, k)
    return pa.table(dict(zip(("query_id", "vec_id", "score"), np.hstack(results))))


def _iter_top_k(
    query_block: pa.Table, vector_block: pa.Table, k: int
) -> Iterator[np.ndarray]:
    query_ids = query_block["vec_id"].to_numpy()
    vector_ids = vector_block["vec_id"].to_numpy()
    queries, vectors = _to_matrices(query_block["vector"], vector_block["vector"])
    sorted_lists = SortedLists(vectors, select_exact_dtype(queries, vectors))
    self_match_counts = np.searchsorted(
        vector_ids, query_ids, "right"
    ) - np.searchsorted(vector_ids, query_ids)
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
        candidate_mask, _ = sorted_lists.find_contenders(
            queries[batch_slice], k + self_match_counts[batch_slice].max()
        )
        for query_id, query, is_candidate in zip(
            query_ids[batch_slice], queries[batch_slice], candidate_mask
        ):
            candidate_indices = np.flatnonzero(is_candidate & (vector_ids != query_id))
            scores = vectors[candidate_indices] @ query
            top_k = np.argsort(-scores, kind="stable")[:k]
            yield np.stack(
                [
                    np.full(len(top_k), query_id),
                    vector_ids[candidate_indices[top_k]],
                    scores[top_k],
                ]
            )


def _to_matrices(
    queries: pa.ChunkedArray, vectors: pa.ChunkedArray
) -> list[np.ndarray]:
    """Convert both list columns to matrices, zero-padded to the same width."""
    combined = pa.concat_arrays(queries.chunks + vectors.chunks)
    lengths = pc.list_value_length(combined).to_numpy()
    matrix = np.zeros((len(combined), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        combined.flatten().to_numpy()
    )
    return np.split(matrix, [len(queries)])


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return typed.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _assign_block_id(num_blocks: int) -> Column:
    return pmod(F.hash("vec_id", "vector"), lit(num_blocks))


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))

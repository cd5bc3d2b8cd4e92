"""Tests for exact top-k search using no-random-access (NRA) aggregation."""

import math

import numpy as np
import pyarrow as pa
import pytest

from pageledger.llm.queries import nearest_embeddings
from pageledger.llm.statements import NEAREST_EMBEDDINGS_SQL
from pageledger.llm.top_k import SortedLists, select_exact_dtype, quantize, search_top_k
from tests.compare import assert_tables_equal, run_sql, values


def find_contenders(queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple:
    return SortedLists(vectors, select_exact_dtype(queries, vectors)).find_contenders(
        queries, k
    )


@pytest.fixture
def embeddings(spark):
    def build(rows):
        ids, vectors = zip(*rows) if rows else ((), ())
        columns = {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float64())),
            **dict.fromkeys(["score", "row", "vector"], pa.array(ids, pa.int64())),
        }
        return quantize(spark.createDataFrame(pa.table(columns)), scale=2)

    return build


def test_query_matches_brute_force(spark, sample_dir):
    assert_tables_equal(
        nearest_embeddings(spark, sample_dir),
        run_sql(NEAREST_EMBEDDINGS_SQL, sample_dir),
    )


@pytest.mark.parametrize("largest", [1, 30, 10**6, 2 * 10**8])
def test_candidates_are_exactly_top_k_including_ties(largest):
    rng = np.random.default_rng(largest)
    queries, vectors = (rng.integers(-largest, largest + 1, (n, 6)) for n in (40, 300))
    scores = queries @ vectors.T
    candidate_mask, _ = find_contenders(queries, vectors, 5)
    assert (candidate_mask == (scores >= np.sort(scores)[:, [-5]])).all()


def test_scan_stops_early_once_top_k_is_determined():
    vectors = np.random.default_rng(1).integers(0, 10, (1000, 4))
    vectors[:3] += 100
    candidate_mask, depths = find_contenders(np.ones((1, 4), int), vectors, 3)
    assert np.flatnonzero(candidate_mask).tolist() == [0, 1, 2] and depths[0] < len(
        vectors
    )


def test_raises_when_scores_could_overflow():
    with pytest.raises(OverflowError):
        find_contenders(np.array([[2**40]]), np.array([[2**40]]), 1)


def test_multi_block_search_matches_brute_force_with_ties_and_edge_cases(embeddings):
    rng = np.random.default_rng(2)
    valid_rows = [
        (n, rng.uniform(-1, 1, 3).tolist() if n % 3 else [1, 1, 1])
        for n in range(-5, 60)
    ]
    valid_rows += [
        (61, [1]),
        (62, []),
        (63, [0, 0, 0, 9]),
        (64, [1, 1, 2]),
        (64, [1, 1, 2]),
    ]
    invalid_rows = [
        (70, None),
        (71, [1, None, 1]),
        (72, [math.nan] * 3),
        (73, [-math.inf]),
        (None, [9]),
    ]
    vectors = embeddings(valid_rows + invalid_rows)
    result = search_top_k(
        vectors, vectors, k=4, vectors_per_block=16, queries_per_block=30
    )

    quantized = [(n, [math.floor(2 * x) for x in vector]) for n, vector in valid_rows]
    expected = []
    for query_id, query in dict(quantized).items():
        scored = (
            (-sum(a * b for a, b in zip(query, v)), n)
            for n, v in quantized
            if n != query_id
        )
        expected += [
            (query_id, r, n, -s) for r, (s, n) in enumerate(sorted(scored)[:4], 1)
        ]
    assert values(result) == expected


def test_returns_all_neighbors_when_fewer_than_k(embeddings):
    vectors = embeddings([(1, [1]), (2, [-1])])
    empty_df = embeddings([])
    assert values(search_top_k(vectors, vectors, k=5)) == [(1, 1, 2, -4), (2, 1, 1, -4)]
    assert (
        search_top_k(empty_df, vectors, k=5).isEmpty()
        and search_top_k(vectors, empty_df, k=5).isEmpty()
    )

"""Tests for the Jaccard similarity join and its candidate filters."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from pageledger.llm import shingles
from pageledger.llm.columns import text_bytes
from pageledger.llm.count_tree import CountTree, build_count_vectors
from pageledger.llm.jaccard_join import drop_near_duplicates, group_near_duplicates
from pageledger.llm.queries import near_copy_groups
from pageledger.llm.statements import NEAR_COPY_GROUPS_SQL
from tests.compare import assert_tables_equal, run_sql, values
from tests.llm.corpus import EDGE_CASE_TEXTS, edited, lowercase_ascii, prose, tokenize


def shingles_of(text: str | None) -> set:
    words = tokenize(lowercase_ascii(text))
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def brute_force_groups(texts: list) -> list[int]:
    shingle_sets, groups = list(map(shingles_of, texts)), list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 75 * len(left | right):
            target_group, source_group = sorted((groups[i], groups[j]))
            groups = [
                target_group if group == source_group else group for group in groups
            ]
    return groups


def make_near_duplicate_texts() -> list:
    """Generate pairs at and near the threshold, a chain, a sparse cluster and shared boilerplate."""
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        "ONE",
        "é",
        "É",
        edited(EDGE_CASE_TEXTS[-1], 5, 20_000),
    ]
    texts += [
        prose(1, 44),
        prose(1, 34),
        prose(2, 45),
        prose(2, 34),
        prose(3, 8),
        prose(3, 7),
    ]
    chain_words = prose(4, 300).split()
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 200, 8)]
    for n in range(120):
        positions = rng.sample(range(100), rng.randint(1, 4))
        texts.append(edited(prose(5, 100), *positions, mark=f"m{n}"))
    texts += [f"{prose(6, 60)} {prose(100 + n, rng.randint(5, 20))}" for n in range(40)]
    texts += [prose(7)] * 30
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force_with_small_chunks(documents):
    texts = make_near_duplicate_texts()
    groups = brute_force_groups(texts)
    result = group_near_duplicates(documents(texts, clashing=True), chunk_shingles=1500)
    assert values(result.drop("text_hash")) == [
        (n, len(shingles_of(text)), groups[n], groups.count(groups[n]))
        for n, text in enumerate(texts)
    ]


def test_sparse_cluster_outlier_cost_is_linear_in_cluster_size(documents, monkeypatch):
    dataframe_cls = type(documents([]))
    input_row_counts = []
    map_in_arrow = dataframe_cls.mapInArrow

    def count_and_map(df, *args):
        if "shingles" in df.columns:
            input_row_counts.append(df.count())
        return map_in_arrow(df, *args)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", count_and_map)
    rng, original = random.Random(1), prose(1, 200)
    texts = [
        edited(original, *rng.sample(range(200), 4), mark=f"m{n}.") for n in range(3000)
    ]
    assert max(values(group_near_duplicates(documents(texts)), "component_size")) > 2970
    assert (
        max(input_row_counts) <= 2.5 * input_row_counts[0]
        and sum(input_row_counts) <= 4 * input_row_counts[0]
    )


def test_count_tree_prunes_large_unrelated_sets():
    vectors = build_count_vectors(
        list(np.random.default_rng(1).integers(0, 2**62, (20, 20_000)))
    )
    probes, candidates, _ = CountTree(vectors).search(vectors, Fraction(3, 4))
    assert probes.tolist() == candidates.tolist() == list(range(20))


def test_query_matches_brute_force(spark, sample_dir):
    assert_tables_equal(
        near_copy_groups(spark, sample_dir), run_sql(NEAR_COPY_GROUPS_SQL, sample_dir)
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(documents):
    retained_rows = [
        (1, prose(1)),
        (1, prose(2)),
        (5, prose(3)),
        (None, prose(4)),
        (8, None),
        (8, None),
    ]
    duplicate_rows = [
        (1, prose(1)),
        (2, edited(prose(1), 0)),
        (None, prose(3)),
        (None, prose(4)),
    ]
    ids, texts = zip(*retained_rows, *duplicate_rows)
    docs = documents(texts, clashing=True, doc_id=ids)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert Counter(values(deduplicated, "doc_id", "text")) == Counter(retained_rows)


def test_texts_without_words_form_singleton_components(documents):
    result = group_near_duplicates(documents([None, "", "", " "]))
    assert values(result, "doc_id", "n_shingles", "component_id") == [
        (n, 0, n) for n in range(4)
    ]


def test_empty_input_returns_no_rows(documents):
    assert group_near_duplicates(documents([])).isEmpty()


@pytest.mark.parametrize("block_shingles", [300, 10**6])
def test_shared_shingles_are_counted_within_and_across_blocks(
    documents, monkeypatch, block_shingles
):
    monkeypatch.setattr(shingles, "_BLOCK_SHINGLES", block_shingles)
    texts = make_near_duplicate_texts()
    doc_frequencies = Counter(
        shingle for text in texts for shingle in shingles_of(text)
    )
    shared_counts = [
        sum(doc_frequencies[shingle] > 1 for shingle in shingles_of(text))
        for text in texts
    ]
    docs = (
        documents(texts).select(col("doc_id") - 9, text_bytes()).toDF("owner", "text")
    )
    result = shingles.count_shingles(docs.repartition(3), 5, text_bytes=0)
    assert values(result) == [
        (n - 9, len(shingles_of(t)), shared_counts[n]) for n, t in enumerate(texts)
    ]


@pytest.mark.parametrize("count", [1, 8, 9, 100])
def test_count_tree_search_matches_brute_force_jaccard_bound(count):
    rng = np.random.default_rng(count)
    bases = [rng.integers(-(2**62), 2**62, size) for size in (10, 40, 300, 400_000)]
    shingle_sets = [
        base[rng.random(len(base)) < 0.86] for base in (bases * count)[:count]
    ]
    vectors = build_count_vectors(shingle_sets)
    assert vectors.sum(axis=1).tolist() == list(map(len, shingle_sets))

    expected_mask = [
        4 * np.minimum(vector, vectors).sum(axis=1)
        >= 3 * np.maximum(vector, vectors).sum(axis=1)
        for vector in vectors
    ]
    probes, candidates, _ = CountTree(vectors).search(vectors, Fraction(3, 4))
    assert sorted(zip(probes, candidates)) == list(zip(*np.nonzero(expected_mask)))

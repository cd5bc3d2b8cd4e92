"""Tests for hierarchical token budget allocation and document sampling."""

import math
import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction
from itertools import count

import pytest
from pyspark.sql.functions import array, col, lit, when, xxhash64

from pageledger.llm.columns import word_count
from pageledger.llm.mixing import MixtureConfig, allocate_budget, mix_sources
from pageledger.llm.queries import (
    DOMAIN_SOURCES,
    TRAINING_MIX,
    read_table,
    training_mixture,
)
from tests.compare import values
from tests.llm.corpus import EDGE_CASE_TEXTS, tokenize


@pytest.fixture
def budgets(spark):
    def allocate(tokens: dict[str, int], **config_kwargs) -> dict[str, int]:
        values_sql = ", ".join(
            f"(split('{path}', '/'), {size}L)" for path, size in tokens.items()
        )
        leaves = spark.sql(f"VALUES {values_sql}").toDF("path", "tokens")
        return {
            "/".join(path): b
            for path, b in allocate_budget(
                leaves, MixtureConfig(**config_kwargs)
            ).collect()
        }

    return allocate


def test_shortfall_is_redistributed_to_siblings_before_ancestors(budgets):
    tokens = {"web/en/a": 50, "web/en/b": 900, "web/en/c": 900, "web/de/a": 900}
    tokens |= {"books/en/a": 900, "books/de/a": 30, "books/de/b": 20, "books/xx/a": 900}
    weights = {("web",): 2, ("web", "en"): 3, ("web", "en", "c"): 4, ("books", "xx"): 0}
    assert budgets(tokens, weights=weights, total_tokens=1200) == {
        **{"web/en/a": 50, "web/en/b": 110, "web/en/c": 440, "web/de/a": 200},
        **{"books/en/a": 350, "books/de/a": 30, "books/de/b": 20},
    }


@pytest.mark.parametrize(("share", "to_web"), [(0.5, 485), (9, 2000)])
def test_leaf_budget_is_capped_by_max_epochs(budgets, share, to_web):
    result = budgets({"web/en/a": 1000, "books/en/a": 10}, share=share, max_epochs=2)
    assert result == {"web/en/a": to_web, "books/en/a": 20}


def test_shortfall_of_many_small_sources_is_redistributed_to_large_sources(spark):
    n_small, n_large = 50_000, 4
    size = when(col("id") < n_small, col("id") % 5 + 1).otherwise(10**9)
    leaves = spark.range(n_small + n_large).select(
        array(lit("en"), col("id").cast("string")).alias("path"), size.alias("tokens")
    )
    config = MixtureConfig(
        levels=("lang", "source"), total_tokens=3 * n_small + 700 * n_large
    )
    counts_by_budget = dict(
        allocate_budget(leaves, config).groupBy("budget").count().collect()
    )
    assert counts_by_budget == {
        **dict.fromkeys(range(1, 6), n_small // 5),
        700: n_large,
    }


def test_each_leaf_samples_in_seeded_order_until_budget_is_met(documents):
    rng = random.Random(1)
    sources = ["hot"] * 400 + ["rare"] * 30 + [None] * 70
    sizes = [rng.randint(1, 20) for _ in sources]
    docs = documents([""] * len(sizes), source=sources, n=sizes)
    config = MixtureConfig(levels=("source",), total_tokens=3000, max_epochs=9, seed=7)
    sort_keys = docs.select(
        *(xxhash64(lit(7), lit(e), "doc_id") for e in range(9))
    ).collect()

    expected = []
    for source in ("hot", "rare", None):
        doc_ids, tokens_used = [
            n for n, name in enumerate(sources) if name == source
        ], 0
        sample_order = (
            (n, e)
            for e in count()
            for n in sorted(doc_ids, key=lambda n: sort_keys[n][e])
        )
        while tokens_used < 1000:
            expected.append(next(sample_order))
            tokens_used += sizes[expected[-1][0]]
    mixed = mix_sources(docs.repartition(5), config, col("n"))
    assert values(mixed, "doc_id", "epoch") == sorted(expected)
    reseeded = mix_sources(docs, replace(config, seed=8), col("n"))
    assert values(reseeded, "doc_id", "epoch") != sorted(expected)


def test_edge_case_rows_appear_once_per_epoch(documents):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice"]
    ids = [None, *range(len(EDGE_CASE_TEXTS) - 1), 99, 99]
    docs = documents(texts, clashing=True, doc_id=ids, lang=[None] * len(texts))
    mixed = mix_sources(docs, MixtureConfig(share=2, max_epochs=2), word_count())
    assert mixed.columns == docs.columns
    row_counts = Counter(values(mixed, "doc_id", "epoch", "path"))
    assert row_counts == Counter(
        (doc_id, epoch, "theirs") for doc_id in ids for epoch in (0, 1)
    )


def test_training_mixture_matches_configured_weights(spark, sample_dir):
    mixed = training_mixture(spark, sample_dir).toPandas()
    share = mixed.n_tokens / mixed.n_tokens.sum()
    assert share[mixed.domain == "web"].sum() == pytest.approx(0.5, abs=0.07)
    assert share[mixed.domain == "reference"].sum() == pytest.approx(0.3, abs=0.07)
    assert share[mixed.lang == "en"].sum() == pytest.approx(0.5, abs=0.07)
    assert (
        set(mixed.epoch) == {0, 1} and not mixed.duplicated(["doc_id", "epoch"]).any()
    )


def test_training_mixture_matches_in_memory_reference(spark, sample_dir):
    sort_keys = array(
        *(xxhash64(lit(TRAINING_MIX.seed), lit(e), "doc_id") for e in (0, 1))
    )
    rows = (
        read_table(spark, sample_dir, "documents")
        .withColumn("draws", sort_keys)
        .collect()
    )
    domains = {
        source: name for name, sources in DOMAIN_SOURCES.items() for source in sources
    }
    docs = [
        ((domains.get(r.source, "web"), r.lang, r.source), len(tokenize(r.text)), r)
        for r in rows
    ]

    def sample_subtree(path: tuple, subtree_docs: list, budget: Fraction):
        if len(path) == 3:
            remaining_tokens = math.floor(budget + Fraction(1, 2))
            for epoch in (0, 1):
                for _, size, row in sorted(
                    subtree_docs, key=lambda doc: doc[2].draws[epoch]
                ):
                    if remaining_tokens > 0:
                        yield row.doc_id, epoch
                    remaining_tokens -= size
            return
        children = {}
        for doc in subtree_docs:
            children.setdefault(doc[0][: len(path) + 1], []).append(doc)
        capacities = {
            child: 2 * sum(doc[1] for doc in child_docs)
            for child, child_docs in children.items()
        }
        weights = {child: TRAINING_MIX.weights.get(child, 1) for child in children}
        for child in sorted(
            children, key=lambda child: capacities[child] / weights[child]
        ):
            allocation = min(
                capacities[child], budget * weights[child] / sum(weights.values())
            )
            yield from sample_subtree(child, children[child], Fraction(allocation))
            budget -= allocation
            del weights[child]

    expected = sample_subtree((), docs, Fraction(4, 5) * sum(doc[1] for doc in docs))
    assert values(training_mixture(spark, sample_dir), "doc_id", "epoch") == sorted(
        expected
    )


def test_empty_input_returns_no_rows(documents):
    assert mix_sources(
        documents([]), MixtureConfig(levels=("lang",)), word_count()
    ).isEmpty()


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig(weights={("web",): -1})

"""Tests for document quality rules and host-level filtering."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count_if

from pageledger.llm.host_rules import (
    apply_host_rules,
    extract_domain,
    fit_prior,
    measure_text,
)
from pageledger.llm.queries import host_quality_verdicts
from tests.compare import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    read_column,
    table,
    tokenize,
    write_tables,
)

TEXT_FRAGMENTS = ["a ", "a ", "b ", "a b ", "\n", "é#", "\x0b", "\xa0"]


def measured(text: str | None) -> tuple[int, ...]:
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    starts_by_ngram = {}
    for start in range(len(words) - 7):
        starts_by_ngram.setdefault(tuple(words[start : start + 8]), []).append(start)
    repeated_starts = (
        start
        for starts in starts_by_ngram.values()
        if len(starts) > 1
        for start in starts
    )
    repeated_positions = {
        start + offset for start in repeated_starts for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        sum(line in lines[:index] for index, line in enumerate(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=20))
def test_text_metrics_match_brute_force(fragments):
    text = "".join(fragments)
    assert measure_text(text.encode())[:5] == measured(text)


def test_edge_case_rows_are_measured_and_thresholds_are_inclusive(spark, tmp_path):
    repetitive_text = f"{prose(1, 15)} {prose(2, 70)} {prose(1, 15)}"
    boundary_texts = [
        prose(3, 19),
        prose(3, 20),
        repetitive_text,
        repetitive_text.replace(prose(2, 70), prose(2, 69)),
    ]
    texts = [*EDGE_CASE_TEXTS, *boundary_texts, "again", "again"]
    ids = [None, *range(len(texts) - 3), 99, 99]
    docs = table(texts, clashing=True, doc_id=ids, source=[None] * len(texts))
    rows = host_quality_verdicts(
        spark, write_tables(tmp_path, documents=docs)
    ).collect()

    assert len(rows) == len(texts)
    assert {tuple(row[:6]) for row in rows} == {
        (i, *measured(t)) for i, t in zip(ids, texts)
    }
    passing_ids = {
        ids[texts.index(text)]
        for text in (EDGE_CASE_TEXTS[-1], prose(3, 20), repetitive_text)
    }
    assert {row.doc_id for row in rows if not row.base_failed} == passing_ids
    assert {row.doc_id for row in rows if row.kept} == passing_ids


def test_drops_clean_pages_from_spam_host_but_not_small_sample_host(documents):
    page_counts_by_host = {
        "spam": (2, 38),
        "unlucky": (1, 2),
        **{f"ok{n}": (18, 2) for n in range(20)},
    }
    pages = [
        (f"https://WWW.{host}.example/{n}", prose(n) if n < n_clean else "too short")
        for host, (n_clean, n_bad) in page_counts_by_host.items()
        for n in range(n_clean + n_bad)
    ]
    urls, texts = zip(*pages, ("not a url", prose(0)))
    result = apply_host_rules(documents(texts, url=urls), extract_domain(col("url")))
    kept_counts = dict(result.groupBy("host").agg(count_if("kept")).collect())
    hosts = ("spam.example", "unlucky.example", "ok0.example", None)
    assert [kept_counts[host] for host in hosts] == [0, 1, 18, 1]


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 40, 4000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    hosts = spark.createDataFrame(
        np.column_stack([failures, sizes]), ["n_failed", "n_documents"]
    )
    prior = fit_prior(hosts, 1, 1000)
    assert (prior.mean, prior.documents) == pytest.approx((0.2, 10), rel=0.15)


def test_keeps_high_quality_and_drops_low_quality_documents(spark, sample_dir):
    kept_by_id = dict(
        values(host_quality_verdicts(spark, sample_dir), "doc_id", "kept")
    )
    labels = read_column(sample_dir, "labels", "quality")
    assert (
        np.mean([kept_by_id[doc_id] for doc_id, is_good in labels.items() if is_good])
        > 0.9
    )
    assert (
        np.mean(
            [kept_by_id[doc_id] for doc_id, is_good in labels.items() if not is_good]
        )
        < 0.05
    )


def test_empty_input_returns_no_rows(documents):
    assert apply_host_rules(documents([]), col("source")).isEmpty()

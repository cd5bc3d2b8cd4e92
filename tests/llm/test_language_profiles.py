"""Tests for language identification using rank-order n-gram profiles."""

import zlib
from collections import Counter

import numpy as np
import pytest

from pageledger.llm import language_profiles
from pageledger.llm.language_profiles import (
    count_ngrams,
    fit_profiles,
    identify_languages,
)
from pageledger.llm.queries import document_languages
from tests.compare import values
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, read_column, table, write_tables


def grams_of(text: str | None) -> Counter:
    words = "".join(c if c.isalpha() else " " for c in (text or "").lower()).split()
    padded = (f" {word} " for word in words)
    ngrams = (
        p[i : i + n] for p in padded for n in (1, 2, 3) for i in range(len(p) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def get_top_ngrams(counts: Counter, size: int) -> list[str]:
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


@pytest.mark.parametrize("number", range(1, len(EDGE_CASE_TEXTS)))
def test_ngram_counts_match_brute_force(number):
    ngrams, counts = count_ngrams(EDGE_CASE_TEXTS[number])
    unpacked = (
        "".join(chr(g >> s & 0x1FFFFF) for s in (42, 21, 0)).lstrip("\0")
        for g in ngrams
    )
    assert dict(zip(unpacked, counts)) == grams_of(EDGE_CASE_TEXTS[number])


def test_predictions_match_brute_force(documents):
    train_texts = {
        "aa": [prose(1), prose(2), prose(2)],
        "bb": ["the thing that they thought", None],
    }
    texts, languages = zip(
        *((t, lang) for lang in train_texts for t in train_texts[lang]), ("zzz", None)
    )
    profiles = fit_profiles(documents(texts, clashing=True, lang=languages), size=40)
    expected_profiles = {
        lang: get_top_ngrams(sum(map(grams_of, train_texts[lang]), Counter()), 40)
        for lang in train_texts
    }

    test_texts = [*EDGE_CASE_TEXTS, "that thought", "that thought", prose(3), "qqq"]
    rows = identify_languages(
        documents(test_texts, clashing=True), profiles, 25
    ).collect()
    assert [row.text for row in rows] == test_texts and {
        row["a.b"] for row in rows
    } == {"theirs"}
    for row in rows:
        top_ngrams = get_top_ngrams(grams_of(row.text), 25)
        distance, lang = min(
            (
                sum(
                    abs(profile.index(g) - i) if g in profile else 40
                    for i, g in enumerate(top_ngrams)
                ),
                lang,
            )
            for lang, profile in expected_profiles.items()
        )
        assert row.lang_pred == (lang if top_ngrams else "und")
        assert row.score == pytest.approx(
            1 - distance / len(top_ngrams) / 40 if top_ngrams else 0
        )


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    true_langs = read_column(sample_dir, "documents", "lang")
    held_out = document_languages(spark, sample_dir).filter("held_out").collect()
    assert len(held_out) > 100
    assert np.mean([row.lang_pred == true_langs[row.doc_id] for row in held_out]) > 0.97


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    held_out_mask = [zlib.crc32(str(n).encode()) % 5 == 0 for n in range(20)]
    docs = table(
        ["zyx wzy" if is_held_out else prose(1) for is_held_out in held_out_mask],
        lang=["secret" if is_held_out else "open" for is_held_out in held_out_mask],
    )
    result = document_languages(spark, write_tables(tmp_path, documents=docs))
    assert values(result, "doc_id", "held_out", "lang_pred") == [
        (n, is_held_out, "open") for n, is_held_out in enumerate(held_out_mask)
    ]


def test_language_is_undetermined_without_training_data(documents):
    profiles = fit_profiles(documents([]))
    assert values(
        identify_languages(documents(["some text"]), profiles), "lang_pred"
    ) == ["und"]
    assert identify_languages(documents([]), profiles).isEmpty()


def test_rejects_profiles_exceeding_entry_limit(documents, monkeypatch):
    monkeypatch.setattr(language_profiles, "MAX_PROFILE_ENTRIES", 10)
    with pytest.raises(ValueError, match="too many languages"):
        fit_profiles(documents([prose(1)]))

"""Tests for the compression-dictionary quality classifier. The junk texts are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from pageledger.llm.compression_quality import (
    fit_classifier,
    sample_examples,
    score_quality,
)
from pageledger.llm.queries import quality_scores
from tests.compare import values
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, read_column, table, write_tables


def junk(seed: int, words: int = 60) -> str:
    return prose(seed, words).upper().replace(" ", "$$$ ")


def labelled(spark, examples: list[tuple[str, int]]):
    """Build the documents and labels DataFrames from (text, label) pairs."""
    texts, labels = zip(*examples)
    docs = spark.createDataFrame(table(texts, quality=list(map(int, labels))))
    return docs, docs.select("doc_id", "quality")


@pytest.fixture(scope="module")
def model(spark):
    examples = [((prose if n % 4 else junk)(n), n % 4 > 0) for n in range(400)]
    return fit_classifier(*labelled(spark, examples))


def test_scores_match_brute_force_compression_and_calibration(spark):
    # Noisy labels: the probability of a low-quality label grows with the fraction of junk.
    examples = [
        (f"{prose(n, 40 - n % 40)} {junk(n, n % 40)}", n % 40 < n % 37)
        for n in range(120)
    ]
    classifier = fit_classifier(*labelled(spark, examples))

    def compute_bytes_saved(text: bytes, dictionary_pair) -> int:
        dictionaries = map(zstandard.ZstdCompressionDict, dictionary_pair)
        bad_compressor, good_compressor = (
            zstandard.ZstdCompressor(3, d, write_dict_id=False) for d in dictionaries
        )
        return len(bad_compressor.compress(text)) - len(good_compressor.compress(text))

    sample = sample_examples(*labelled(spark, examples), 4000).collect()
    out_of_fold = [
        (
            compute_bytes_saved(r.text, classifier.pairs[1 - r.half]),
            len(r.text),
            r.quality,
        )
        for r in sample
    ]
    mean_gain = np.mean(
        [bytes_saved / length for bytes_saved, length, _ in out_of_fold]
    )
    gains, is_bad = np.array(
        sorted(((s + 200 * mean_gain) / (n + 200), 1 - q) for s, n, q in out_of_fold)
    ).T
    interval_means = [
        [1 - is_bad[i : max(i, j) + 1].mean() for j in range(120)] for i in range(120)
    ]
    isotonic_scores = [
        max(min(interval_means[i][rank:]) for i in range(rank + 1))
        for rank in range(120)
    ]

    texts = [f"{prose(-n, 40 - n)} {junk(-n, n)}".encode() for n in range(40)]
    for text in texts:
        mean_bytes_saved = np.mean(
            [compute_bytes_saved(text, pair) for pair in classifier.pairs]
        )
        expected = np.interp(
            (mean_bytes_saved + 200 * mean_gain) / (len(text) + 200),
            gains,
            isotonic_scores,
        )
        assert classifier.score(text) == pytest.approx(expected)
    assert len({round(classifier.score(text), 2) for text in texts}) > 3


def test_classifier_trains_on_long_texts(spark):
    examples = [((prose if n % 2 else junk)(n, 8000), n % 2) for n in range(20)]
    classifier = fit_classifier(*labelled(spark, examples), max_examples=20)
    assert classifier.score(junk(99, 8000).encode()) < 0.1
    assert classifier.score(prose(99, 8000).encode()) > 0.9


def test_held_out_documents_are_classified_with_calibrated_scores(spark, sample_dir):
    labels = read_column(sample_dir, "labels", "quality")
    rows = quality_scores(spark, sample_dir).filter("held_out").collect()
    scores, predicted, true_labels = np.array(
        [
            (row.score, row.predicted, labels[row.doc_id])
            for row in rows
            if row.doc_id in labels
        ]
    ).T
    assert (predicted == (scores >= 0.3)).all()
    assert (predicted == true_labels).mean() > 0.96 and true_labels.mean() < 0.92
    assert ((scores - true_labels) ** 2).mean() < 0.03


def test_scoring_does_not_truncate_long_texts(model):
    assert model.score(f"{prose(900, 500)} {junk(901, 20_000)}".encode()) < 0.1
    assert model.score(f"{junk(900, 500)} {prose(901, 20_000)}".encode()) > 0.9


def test_scores_every_edge_case_row(documents, model):
    texts = [*EDGE_CASE_TEXTS, junk(900), junk(900)]
    scored = score_quality(
        documents(texts, clashing=True, doc_id=[None] * len(texts)), model
    )
    rows = scored.collect()
    assert [row.score for row in rows] == [
        model.score((t or "").encode()) for t in texts
    ]
    assert [row.score for row in rows[:2]] == [0, 0]
    assert [row.predicted for row in rows[-3:]] == [1, 0, 0]
    assert score_quality(documents([]), model).isEmpty()


def test_sample_is_bounded_and_excludes_missing_or_conflicting_labels(spark, documents):
    texts = ["good", "good", "bad", "disputed", "unlabelled", None, "long " * 50_000]
    docs = documents(texts, clashing=True, doc_id=[0, 0, 1, 2, 3, 4, 5])
    labels = spark.sql(
        "VALUES (0, 1), (0, 1), (1, 0), (2, 0), (2, 1), "
        "(3, NULL), (4, 1), (5, 1), (6, 1), (NULL, 0)"
    ).toDF("doc_id", "quality")
    sample = values(sample_examples(docs, labels, 9), "text", "quality")
    assert sample == [(b"bad", 0), (b"good", 1), (texts[-1].encode(), 1)]
    assert sample_examples(docs, labels, max_examples=2).count() in (1, 2)
    assert sample_examples(documents([]), labels, 9).isEmpty()


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_ids = [n for n in range(60) if zlib.crc32(str(n).encode()) % 5 == 0]
    data_dir = write_tables(
        tmp_path,
        documents=table([(prose if n % 2 else junk)(n) for n in range(60)]),
        labels=pa.table(
            {"doc_id": held_out_ids, "quality": [n % 2 for n in held_out_ids]}
        ),
    )
    assert values(quality_scores(spark, data_dir), "score") == [0.5] * 60


def test_single_class_training_falls_back_to_smoothed_prior(spark):
    classifier = fit_classifier(*labelled(spark, [("a", 1), ("b", 1)]))
    assert classifier.score(b"anything") == pytest.approx(0.75)

"""Language identification using rank-order profiles.

Based on Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile ranks a text's
most frequent character n-grams, and a document is assigned the language whose profile has the
smallest out-of-place distance to its own. N-grams are one to three characters of a lowercased,
space-padded word. Three code points fit in a long, so n-grams are counted exactly, without hashing.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from pageledger.llm.columns import (
    apply_elementwise,
    limit_arrow_batch_size,
    sanitize_text,
    expand_struct,
)

UNDETERMINED = "und"
MAX_PROFILE_ENTRIES = 500_000

_CODE_POINT_BITS = 21
_SLICE_CHARS = 1 << 16


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram frequency ranks for each language.

    ``ranks`` has one row per entry in the sorted ``grams`` and one column per language. An n-gram
    missing from a language's profile has rank ``size``.
    """

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def identify(self, text: str, max_doc_ngrams: int) -> tuple[str, float, float]:
        """Return the closest language, its score from 0 to 1, and its margin over the runner-up."""
        ngrams, counts = count_ngrams(text)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0, 0.0
        top_ngrams = ngrams[
            np.argsort(-counts, kind="stable")[: min(max_doc_ngrams, self.size)]
        ]
        rows = np.searchsorted(self.grams, top_ngrams).clip(max=len(self.grams) - 1)
        ranks = self.ranks[rows]
        in_profile = (self.grams[rows] == top_ngrams)[:, None] & (ranks < self.size)
        distances = np.where(
            in_profile, np.abs(ranks - np.arange(len(top_ngrams))[:, None]), self.size
        )
        scores = 1 - distances.mean(axis=0) / self.size
        second_best, best = sorted([0.0, *scores.tolist()])[-2:]
        return self.languages[scores.argmax()], best, best - second_best


def fit_profiles(examples: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Fit a profile of the ``size`` most frequent n-grams per ``lang``, using each full ``text``.

    Rows with no language or no letters are ignored, duplicate rows are each counted, and frequency
    ties are broken by code point. Counts are pre-aggregated before the shuffle, so a dominant
    language does not cause skew. Profiles are shipped to every task, so exceeding
    ``MAX_PROFILE_ENTRIES`` in total raises ``ValueError``.
    """
    limit_arrow_batch_size()
    labelled = examples.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna()
    rank_window = Window.partitionBy("lang").orderBy(desc("count"), "gram")
    entries = (
        labelled.mapInArrow(_count_by_language, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .select("lang", "gram", row_number().over(rank_window).alias("place"))
        .filter(col("place") <= size)
        .limit(MAX_PROFILE_ENTRIES + 1)
        .collect()
    )
    if len(entries) > MAX_PROFILE_ENTRIES:
        raise ValueError(f"too many languages for profiles of {size} n-grams")
    lang_index = {
        lang: i for i, lang in enumerate(sorted({entry.lang for entry in entries}))
    }
    ngrams, rows = np.unique(
        np.array([e.gram for e in entries], np.int64), return_inverse=True
    )
    ranks = np.full((len(ngrams), len(lang_index)), size, np.min_scalar_type(size))
    for row, entry in zip(rows, entries):
        ranks[row, lang_index[entry.lang]] = entry.place - 1
    return LanguageProfiles(tuple(lang_index), ngrams, ranks, size)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, max_doc_ngrams: int = 300
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its ``score`` and its ``margin`` to ``docs``.

    Predictions depend only on the full ``text``, so duplicate rows get the same result. Text that
    is null or has no letters gets ``und`` and 0, as does all text if the profiles are empty. Ties
    are broken by language name. Existing columns with those three names are overwritten, other
    columns are preserved, and empty input gives empty output.
    """
    prediction = apply_elementwise(
        lambda text: profiles.identify(text, max_doc_ngrams),
        sanitize_text(),
        "lang_pred string, score double, margin double",
    )
    return expand_struct(docs, prediction)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's distinct n-grams in ascending order, along with their counts."""
    padded = f" {text.lower()}  "
    partial_counts = [
        np.unique(
            _extract_ngrams(padded[start : start + _SLICE_CHARS + 2]),
            return_counts=True,
        )
        for start in range(0, len(padded) - 2, _SLICE_CHARS)
    ]
    if len(partial_counts) == 1:
        return partial_counts[0]
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return ngrams, np.bincount(inverse, counts).astype(np.int64)


def _extract_ngrams(chunk: str) -> np.ndarray:
    """Extract the n-grams around each character of ``chunk`` except the first and last."""
    code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    code_points = np.where(is_letter, code_points, ord(" ")).astype(np.int64)
    unigrams = code_points[1:-1]
    bigrams = code_points[:-2] << _CODE_POINT_BITS | unigrams
    trigrams = bigrams << _CODE_POINT_BITS | code_points[2:]
    in_word = is_letter[1:-1]
    return np.concatenate(
        [unigrams[in_word], bigrams[in_word | is_letter[:-2]], trigrams[in_word]]
    )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            ngrams, counts = count_ngrams(" ".join(texts.to_pylist()))
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "count": counts}
            )

"""Text quality classifier based on compression dictionaries.

One Zstandard dictionary is trained on good text and one on bad text. A document compresses
better with the dictionary of the class it resembles, and isotonic regression maps the compressed
size difference per byte, its *gain*, to the probability that it is good.
"""

import zlib
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from statistics import fmean

import numpy as np
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    posexplode,
    row_number,
    struct,
    xxhash64,
    zeroifnull,
)

from pageledger.llm.columns import apply_elementwise, text_bytes
from pageledger.scratch import stage

ACCEPT_THRESHOLD = 0.3

# Compress in blocks; otherwise a long text's own history would soon outweigh the dictionary.
_BLOCK_BYTES = 1024
_BLOCKS_PER_EXAMPLE = 8
_DICTIONARY_BYTES = 110 * 1024
_MIN_TRAINING_BLOCKS = 16
_COMPRESSION_LEVEL = 3
# Additive smoothing: each text gets this many extra bytes at the mean gain, so that saving a byte
# or two on a very short text has little effect.
_SMOOTHING_BYTES = 200

Dictionaries = tuple[bytes, bytes]
CalibrationCurve = tuple[Sequence[float], Sequence[float]]


@dataclass(frozen=True)
class CompressionModel:
    """(bad, good) dictionary pairs and a calibration curve from their mean gain to probability."""

    curve: CalibrationCurve
    pairs: tuple[Dictionaries, ...] = ((b"", b""),)
    usual_gain: float = 0.0

    def score(self, text: bytes) -> float:
        """Return the probability that a text is good, or 0 if it is empty."""
        gain = _smoothed_gain(self.bytes_saved(text), len(text), self.usual_gain)
        return float(np.interp(gain, *self.curve)) if text else 0.0

    def bytes_saved(self, text: bytes) -> float:
        """Return the bytes the good dictionary saves over the bad one, averaged across pairs."""
        return fmean(scorer(text) for scorer in self._comparers)

    @cached_property
    def _comparers(self) -> list[Callable[[bytes], int]]:
        return list(map(_make_savings_scorer, self.pairs))

    def __reduce__(self):
        """Exclude the cached compressors, which cannot be pickled. Each task rebuilds them."""
        return CompressionModel, (self.curve, self.pairs, self.usual_gain)


def fit_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 4000
) -> CompressionModel:
    """Fit the classifier on texts of any length, drawn from ``docs`` by ``sample_examples``.

    Uses two-fold cross-fitting: each fold trains a dictionary pair that is calibrated on the other
    fold, because a text compresses unusually well with a dictionary trained on it. The model keeps
    both pairs, since the calibration would not hold for a pair refit on all examples. If either
    class has fewer than two examples, every text scores the smoothed positive rate, which is 0.5
    with no examples.

    Texts are split and scored on the executors, so ``max_examples`` alone bounds the data collected
    to the driver. Calibration uses full texts, and dictionary training uses up to eight times
    ``max_examples`` blocks, including at least one from every text.
    """
    examples = sample_examples(docs, labels, max_examples)
    count, positives = examples.agg(F.count("*"), zeroifnull(F.sum("quality"))).first()
    if min(positives, count - positives) < 2:
        return CompressionModel(([0.0], [(positives + 1) / (count + 2)]))

    blocks = _sample_training_blocks(examples, _BLOCKS_PER_EXAMPLE * max_examples)
    pairs = tuple(
        _build_dictionaries([blocks[fold, label] for label in (0, 1)])
        for fold in (0, 1)
    )
    fold_models = [CompressionModel(((), ()), (pair,)) for pair in pairs]

    def compute_out_of_fold_savings(example: dict) -> float:
        return fold_models[1 - example["half"]].bytes_saved(example["text"])

    savings_df = examples.select(
        apply_elementwise(
            compute_out_of_fold_savings, struct("half", "text"), "double"
        ),
        F.length("text"),
        "quality",
    )
    bytes_saved, lengths, targets = np.array(sorted(savings_df.collect())).T
    mean_gain = float(np.mean(bytes_saved / lengths))
    curve = _fit_isotonic_curve(
        _smoothed_gain(bytes_saved, lengths, mean_gain), targets
    )
    return CompressionModel(curve, pairs, mean_gain)


def sample_examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Return full ``text`` and ``quality`` for the ``max_examples`` lowest-hash labelled ids.

    Quality is 1 (good) or 0 (bad), and each class is assigned round-robin to ``half`` 0 and 1. Ids
    are sampled before any text is read. Null labels, conflicting labels and empty texts are
    ignored, and identical texts are deduplicated.
    """
    sampled_labels = (
        labels.filter(col("quality").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(col("quality").cast("int")).alias("quality"))
        .filter(col("quality").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    join_keys = ["draw", "quality"]
    texts = stage(
        docs.select("doc_id", text_bytes().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .filter(F.length("text") > 0)
        .select(xxhash64("text").alias("draw"), col("quality").cast("int"), "text")
        .distinct()
    )
    fold = row_number().over(Window.partitionBy("quality").orderBy("draw")) % 2
    fold_assignments = (
        texts.select(*join_keys)
        .orderBy(*join_keys)
        .limit(max_examples)
        .withColumn("half", fold)
    )
    return texts.join(broadcast(fold_assignments), join_keys)


def score_quality(
    docs: DataFrame, model: CompressionModel, threshold: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    The score depends only on the full ``text``, so duplicate rows score the same. Null or empty
    text scores 0. Existing columns with those two names are replaced, others are preserved, and
    empty input gives empty output.
    """
    scored = docs.withColumn(
        "score", apply_elementwise(model.score, text_bytes(), "double")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _split_into_blocks(text: bytes) -> list[bytes]:
    count = -(-len(text) // _BLOCK_BYTES)
    return [
        text[len(text) * i // count : len(text) * (i + 1) // count]
        for i in range(count)
    ]


def _sample_training_blocks(
    examples: DataFrame, max_blocks: int
) -> dict[tuple[int, int], list[bytes]]:
    """Sample shuffled blocks round-robin across texts, grouped by fold and label."""

    def split_and_shuffle(text: bytes) -> list[bytes]:
        return sorted(_split_into_blocks(text), key=zlib.crc32)

    split_df = examples.withColumn(
        "text", apply_elementwise(split_and_shuffle, col("text"), "array<binary>")
    )
    blocks = split_df.select(
        "half", "quality", "draw", posexplode("text").alias("turn", "block")
    )
    sampled_blocks = defaultdict(list)
    for row in blocks.orderBy("turn", "draw", "quality").take(max_blocks):
        sampled_blocks[row.half, row.quality].append(bytes(row.block))
    return {key: sorted(group, key=zlib.crc32) for key, group in sampled_blocks.items()}


def _build_dictionaries(samples: Sequence[list[bytes]]) -> Dictionaries:
    """Train both dictionaries, or use raw content for both if either class has too few blocks."""
    if min(map(len, samples)) < _MIN_TRAINING_BLOCKS:
        return tuple(b"".join(blocks)[:_DICTIONARY_BYTES] for blocks in samples)
    return tuple(
        zstandard.train_dictionary(
            _DICTIONARY_BYTES, blocks, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
        for blocks in samples
    )


def _make_savings_scorer(dictionaries: Dictionaries) -> Callable[[bytes], int]:
    """Build a function that returns the bytes the good dictionary saves over the bad one."""
    bad, good = (
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(content),
            write_dict_id=False,
        )
        for content in dictionaries
    )
    return lambda text: sum(
        len(bad.compress(b)) - len(good.compress(b)) for b in _split_into_blocks(text)
    )


def _smoothed_gain(bytes_saved, length, mean_gain: float):
    return (bytes_saved + mean_gain * _SMOOTHING_BYTES) / (length + _SMOOTHING_BYTES)


def _fit_isotonic_curve(gains: np.ndarray, labels: np.ndarray) -> CalibrationCurve:
    """Fit isotonic regression by pooling adjacent violators (PAVA), with knots at pool edges."""
    pools = []
    for i in np.lexsort((-labels, gains)):
        min_gain = gains[i]
        max_gain = gains[i]
        positives = labels[i]
        count = 1
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            min_gain, _, prev_positives, prev_count = pools.pop()
            positives = positives + prev_positives
            count = count + prev_count
        pools.append((min_gain, max_gain, positives, count))
    edges, positive_counts, counts = np.hsplit(np.array(pools), [2, 3])
    return edges.ravel().tolist(), np.repeat(positive_counts / counts, 2).tolist()

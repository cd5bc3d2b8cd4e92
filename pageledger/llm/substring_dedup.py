"""Substring deduplication across a corpus, using relative Lempel-Ziv parsing.

Factorizing every document against every reference block would amount to a cross join. Instead,
each *segment* of a document is routed to the one block that can give it a long factor:

1. Every window has an *anchor* (a minimizer): its lowest-hash n-gram of half the window length.
   Equal windows have equal anchors, and adjacent windows usually share an anchor.
2. Windows whose anchor occurs only once are pruned, so most text is never shuffled. Every other
   anchor maps to a block derived from one of the documents that contain it. A duplicate document
   is therefore co-located with its original in a few long segments.
3. Each block is indexed, and its segments are factorized against all preceding text in the block.
   Factors at least one window long are the duplicate spans.

A hot (very frequent) anchor would skew its block, so its segments are pre-deduplicated twice. They
are first factorized against each other map-side. The remainder goes to one of the anchor's
*salted buckets*, each of which collects hundreds of occurrences however sparsely they are spread
over the corpus. Only windows that are also first occurrences in their bucket go on to the final
pass, each routed by its own hash.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lit,
    log2,
    pmod,
    regexp_extract,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pageledger.functions.binding import let
from pageledger.llm.columns import (
    WORD_PATTERN,
    temp_column_name,
    limit_arrow_batch_size,
    sanitize_text,
)
from pageledger.llm.relative_lz import ReferenceBlock, TokenizedTexts
from pageledger.operators.keyed import join_skewed_with_aggregate
from pageledger.scratch import stage

MAX_ANCHOR_FREQUENCY = 1024

_BLOCK_WORDS = 250_000
_SEGMENT_WINDOWS = 256
_LITERAL_BATCH_SIZE = 16_384

_DOCUMENT_KEY = ["doc_id", "row_hash"]
_POSITION_KEY = [*_DOCUMENT_KEY, "start"]
_SPAN_SCHEMA = pa.schema(dict.fromkeys([*_POSITION_KEY, "end"], pa.int64()))
# A segment routed to a block or salted bucket, or a duplicate span if block and words are null.
_SEGMENT_SCHEMA = pa.schema(
    [*_SPAN_SCHEMA, ("block", pa.int64()), ("words", pa.string())]
)


def remove_duplicate_spans(
    docs: DataFrame, window: int = 20, max_frequency: int = MAX_ANCHOR_FREQUENCY
) -> DataFrame:
    """Remove the spans reported by ``find_duplicate_spans`` from each document's ``text``.

    Adds ``removed`` (the spans) and ``n_removed`` (their word count), replacing existing columns
    with those names and preserving all others. Each word is removed with its trailing whitespace;
    other whitespace is preserved. No rows are dropped, even if all of their text is removed. Text
    without duplicates, including null or empty text, is unchanged. Empty input gives an empty
    result.
    """
    spans_col = temp_column_name()
    joined = _join_findings(
        docs,
        stage(find_duplicate_spans(docs, window, max_frequency)),
        spans_col,
        "left",
    )
    spans = col(spans_col).spans
    removed = coalesce(spans, array())
    num_removed = aggregate(
        removed, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    text = when(spans.isNull(), col("text")).otherwise(
        _remove_spans(sanitize_text(), spans)
    )
    return joined.withColumns(
        {"text": text, "removed": removed, "n_removed": num_removed}
    ).drop(spans_col)


def find_duplicate_spans(
    docs: DataFrame, window: int = 20, max_frequency: int = MAX_ANCHOR_FREQUENCY
) -> DataFrame:
    """Return the duplicate word ``spans`` for each ``doc_id`` and ``row_hash`` that has any.

    A word is a duplicate if it is part of ``window`` consecutive words that also start earlier,
    either in a document with a smaller id or in the same document. Each span has a zero-based
    ``start`` and an exclusive ``end``; adjacent spans are merged. Texts are never truncated, and
    null text is treated as empty. Null ids sort last, different texts with the same id are ordered
    by ``row_hash``, and duplicate rows count as one document. ``max_frequency`` is the threshold
    above which an anchor is treated as hot; it never affects the result.
    """
    if window < 1:
        raise ValueError("a window must hold at least one word")
    limit_arrow_batch_size()
    texts = docs.select("doc_id", "text")
    routes = stage(
        _route_windows(stage(_compute_anchor_runs(texts, window)), max_frequency)
    )
    segments = stage(
        _join_findings(texts, routes, "routed")
        .select("routed.*", sanitize_text().alias("text"))
        .mapInArrow(
            lambda batches: _extract_segments(batches, window),
            from_arrow_schema(_SEGMENT_SCHEMA),
        )
    )
    if not (hot_segments := segments.where("block < 0")).isEmpty():
        other_segments = segments.where("block >= 0 OR block IS NULL")
        segments = other_segments.union(
            stage(_deduplicate_hot_segments(hot_segments, window))
        )
    factors = (
        _repartition_blocks(segments.where("block IS NOT NULL"))
        .groupBy("block")
        .applyInArrow(
            lambda block: _BlockFactorization(block, window).spans(),
            from_arrow_schema(_SPAN_SCHEMA),
        )
        .union(segments.where("block IS NULL").select(*_SPAN_SCHEMA.names))
    )
    sorted_bounds = (
        sort_array(collect_list(bound)).alias(bound) for bound in ("start", "end")
    )
    spans = _merge_ranges(
        arrays_zip("start", "end"), lambda span, next_span: next_span.start <= span.end
    )
    return (
        factors.groupBy(*_DOCUMENT_KEY)
        .agg(*sorted_bounds)
        .select(*_DOCUMENT_KEY, spans.alias("spans"))
    )


def _row_hash() -> Column:
    return xxhash64(col("doc_id").cast("long"), "text")


def _join_findings(
    docs: DataFrame, results: DataFrame, alias: str, how: str = "inner"
) -> DataFrame:
    """Join each document to its row in ``results``, added as a struct column named ``alias``."""
    join_condition = col("doc_id").eqNullSafe(col(alias).doc_id) & (
        _row_hash() == col(alias).row_hash
    )
    return docs.join(results.select(struct("*").alias(alias)), join_condition, how)


def _compute_anchor_runs(texts: DataFrame, window: int) -> DataFrame:
    """Compute each document's ``runs``: windows from ``start`` to ``end`` sharing an ``anchor``.

    Windows in a run share the anchor's position, not just its words, so a run never contains
    duplicate windows.
    """
    anchor_length = (window + 1) // 2

    def compute_runs(batch: pa.Array) -> pa.Array:
        words = TokenizedTexts(batch)
        fingerprints = words.fingerprints(anchor_length)
        windows = words.windows(window)
        minimizers = fingerprints >> 32 << 32 | np.arange(
            len(fingerprints), dtype=np.uint64
        )
        for _ in range(window - anchor_length):
            minimizers = np.minimum(minimizers[:-1], minimizers[1:])
        anchor_positions = (minimizers[windows] & 0xFFFFFFFF).astype(np.int64)

        run_starts = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
        doc_offsets = np.searchsorted(windows[run_starts], words.bounds)
        starts = windows[run_starts] - np.repeat(
            words.bounds[:-1], np.diff(doc_offsets)
        )
        ends = starts + np.diff(run_starts, append=len(windows))
        fields = [
            fingerprints[anchor_positions[run_starts]].view(np.int64),
            starts,
            ends,
        ]
        runs = pa.StructArray.from_arrays(fields, ["anchor", "start", "end"])
        return pa.ListArray.from_arrays(doc_offsets, runs)

    runs = arrow_udf(compute_runs, "array<struct<anchor long, start long, end long>>")(
        sanitize_text()
    )
    doc_id = col("doc_id").cast("long")
    return texts.select(doc_id, _row_hash().alias("row_hash"), runs.alias("runs"))


def _route_windows(anchor_runs: DataFrame, max_frequency: int) -> DataFrame:
    """Compute each document's ``routes``: window ranges and their ``block``, negative if salted.

    Salt counts are powers of two, so adjacent anchors usually give a document the same salt.
    """
    runs = anchor_runs.select(*_DOCUMENT_KEY, inline("runs"))
    segment_index = expr(f"start div {_SEGMENT_WINDOWS}")
    base_block = F.min(shiftrightunsigned("row_hash", 2) + segment_index)
    salt_bits = ceil(log2(col("holders") / max_frequency))
    repeated_anchors = (
        runs.groupBy("anchor")
        .agg(count("*").alias("holders"), base_block.alias("home"))
        .where("holders > 1")
        .select(
            "anchor", "home", greatest(salt_bits, lit(0)).cast("int").alias("halvings")
        )
    )
    salt = pmod(xxhash64("row_hash", segment_index), expr("shiftleft(1L, halvings)"))
    salted_block = -1 - shiftrightunsigned(xxhash64("home", salt), 1)
    block = when(col("halvings") == 0, col("home")).otherwise(salted_block)
    route = struct("start", "end", block.alias("block"))
    routes = _merge_ranges(
        sort_array(collect_set(route)),
        lambda run, next_run: (run.end == next_run.start)
        & (run.block == next_run.block),
    )
    return (
        join_skewed_with_aggregate(runs, repeated_anchors, ["anchor"])
        .groupBy(*_DOCUMENT_KEY)
        .agg(routes.alias("routes"))
    )


def _merge_ranges(
    sorted_ranges: Column, can_merge: Callable[[Column, Column], Column]
) -> Column:
    """Merge consecutive ranges in a sorted array wherever ``can_merge`` is true."""

    def merge(ranges: Column) -> Column:
        first_ranges = F.filter(
            ranges, lambda r, i: ~can_merge(get(ranges, i - 1), r).eqNullSafe(True)
        )
        last_ranges = F.filter(
            ranges, lambda r, i: ~can_merge(r, get(ranges, i + 1)).eqNullSafe(True)
        )
        return zip_with(
            first_ranges,
            last_ranges,
            lambda first, last: first.withField("end", last.end),
        )

    return let(sorted_ranges, merge)


def _extract_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the segments of routed documents, factorizing hot segments in block-sized batches."""
    hot_buffer, buffered_words = [], 0
    for batch in batches:
        words = TokenizedTexts(batch["text"])
        row_indices = batch["routes"].value_parent_indices().to_numpy()
        starts, ends, blocks = (
            field.to_numpy() for field in batch["routes"].flatten().flatten()
        )
        lengths = ends - starts + window - 1
        texts = words.joined(words.bounds[row_indices] + starts, lengths)
        doc_keys = batch.select(_DOCUMENT_KEY).take(row_indices).columns
        segments = pa.record_batch(
            [*doc_keys, starts, starts + lengths, blocks, texts], _SEGMENT_SCHEMA
        )

        yield segments.filter(blocks >= 0)
        hot_buffer.append(segments.filter(blocks < 0))
        buffered_words += lengths[blocks < 0].sum()
        if buffered_words >= _BLOCK_WORDS:
            yield from _BlockFactorization(
                pa.Table.from_batches(hot_buffer), window
            ).spans_and_new_stretches()
            hot_buffer, buffered_words = [], 0
    if buffered_words:
        yield from _BlockFactorization(
            pa.Table.from_batches(hot_buffer), window
        ).spans_and_new_stretches()


def _deduplicate_hot_segments(hot_segments: DataFrame, window: int) -> DataFrame:
    """Return the duplicate spans and first-occurrence windows within each salted bucket."""

    def deduplicate_bucket(bucket: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _BlockFactorization(bucket, window).spans_and_new_windows(), _SEGMENT_SCHEMA
        )

    return (
        _repartition_blocks(hot_segments)
        .groupBy("block")
        .applyInArrow(deduplicate_bucket, from_arrow_schema(_SEGMENT_SCHEMA))
    )


def _repartition_blocks(segments: DataFrame) -> DataFrame:
    """Merge blocks to about ``_BLOCK_WORDS`` words each and spread them evenly over partitions."""
    (total_words,) = segments.agg(zeroifnull(F.sum(col("end") - col("start")))).first()
    num_partitions = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = num_partitions * max(
        1, math.ceil(total_words / _BLOCK_WORDS / num_partitions)
    )
    block = pmod(xxhash64("block"), lit(num_blocks)).cast("int")
    return segments.withColumn("block", block).repartitionById(num_partitions, "block")


class _BlockFactorization:
    """Factorization of a set of segments as a single reference block, in corpus order."""

    def __init__(self, segments: pa.Table, window: int):
        sorted_segments = segments.sort_by(
            [(name, "ascending") for name in _POSITION_KEY]
        )
        dedup_keys = np.column_stack(
            [sorted_segments["row_hash"], sorted_segments["start"]]
        )
        self._rows = sorted_segments.filter(
            np.append(True, (dedup_keys[1:] != dedup_keys[:-1]).any(axis=1))
        )
        self._words = TokenizedTexts(self._rows["words"].combine_chunks())
        self._window = window
        self._stops, self._lengths = ReferenceBlock(self._words, window).parse()
        self._literals = self._stops[self._lengths == 0]

    def spans(self) -> pa.Table:
        """Return the factors as spans with document-relative offsets."""
        return self._located(
            self._stops[self._lengths > 0], self._lengths[self._lengths > 0]
        )

    def spans_and_new_stretches(self) -> Iterator[pa.RecordBatch]:
        """Yield duplicate spans, then one segment per run of first-occurrence windows.

        Each segment keeps its original salted bucket.
        """
        row_indices = self._holders(self._literals)
        run_starts = np.flatnonzero(
            np.diff(self._literals + row_indices, prepend=-2) != 1
        )
        lengths = np.diff(run_starts, append=len(row_indices)) + self._window - 1
        salted_blocks = self._rows["block"].to_numpy()[row_indices[run_starts]]
        return self._spans_and(self._literals[run_starts], lengths, salted_blocks)

    def spans_and_new_windows(self) -> Iterator[pa.RecordBatch]:
        """Yield duplicate spans, then one segment per first-occurrence window, routed by hash."""
        fingerprints = self._words.fingerprints(self._window).view(np.int64)[
            self._literals
        ]
        return self._spans_and(
            self._literals, np.full(len(fingerprints), self._window), fingerprints
        )

    def _spans_and(
        self, positions: np.ndarray, lengths: np.ndarray, blocks: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        spans = self.spans()
        null_columns = [
            pa.nulls(len(spans), pa.int64()),
            pa.nulls(len(spans), pa.string()),
        ]
        yield from pa.table(
            [*spans.columns, *null_columns], _SEGMENT_SCHEMA
        ).to_batches()
        for offset in range(0, len(positions), _LITERAL_BATCH_SIZE):
            batch_slice = slice(offset, offset + _LITERAL_BATCH_SIZE)
            segment_spans = self._located(positions[batch_slice], lengths[batch_slice])
            texts = self._words.joined(positions[batch_slice], lengths[batch_slice])
            yield from pa.table(
                [*segment_spans.columns, blocks[batch_slice], texts], _SEGMENT_SCHEMA
            ).to_batches()

    def _holders(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._words.bounds, positions, "right") - 1

    def _located(self, positions: np.ndarray, lengths: np.ndarray) -> pa.Table:
        row_indices = self._holders(positions)
        *doc_keys, offsets = self._rows.select(_POSITION_KEY).take(row_indices).columns
        starts = offsets.to_numpy() + positions - self._words.bounds[row_indices]
        return pa.table([*doc_keys, starts, starts + lengths], _SPAN_SCHEMA)


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the words covered by ``spans`` from ``text``. Token 0 is the leading whitespace."""

    def concat_remaining(tokens: Column) -> Column:
        gap_starts = array_prepend(spans.end, lit(-1))
        gap_ends = array_append(spans.start, size(tokens))
        gaps = zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.slice(tokens, start + 2, end - start),
        )
        return array_join(flatten(gaps), "")

    indent = regexp_extract(text, r"^\s*", 0)
    return let(
        array_prepend(regexp_extract_all(text, lit(rf"{WORD_PATTERN}\s*"), 0), indent),
        concat_remaining,
    )

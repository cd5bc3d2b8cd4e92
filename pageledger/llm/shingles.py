"""Compute word shingles and count how many of each text's shingles occur in other texts."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pageledger.llm.columns import limit_arrow_batch_size

TEXT_BYTES_PER_BUCKET = 12 * 1024**2
MIN_BUCKETS = 128

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_SHINGLES = 500_000

# A shuffle row holds either postings (keys grouped into one run per owner) or partial counts.
# The ``range`` column is its hash bucket.
_COUNTS_SCHEMA = pa.schema(
    dict.fromkeys(["owner", "n_shingles", "n_shared"], pa.int64())
)
_POSTINGS_SCHEMA = pa.schema(
    {
        "keys": pa.list_(pa.int32()),
        "owners": pa.list_(pa.int64()),
        "runs": pa.list_(pa.int32()),
    }
)
_SHUFFLE_SCHEMA = pa.schema(
    [pa.field("range", pa.int32()), *_COUNTS_SCHEMA, *_POSTINGS_SCHEMA]
)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all ``width``-word shingles, lowercasing A-Z.

    A text shorter than ``width`` words forms a single shingle, and a text with no words has none.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = max(1, min(width, len(words)))
    shingles = np.zeros(len(words) - width + 1, np.uint64)
    for offset in range(width):
        shingles = (
            shingles ^ hashes[offset : offset + len(shingles)]
        ) * _HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(32)
    shingles = np.sort(shingles.view(np.int64))
    return shingles[_run_starts(shingles)]


def count_shingles(texts: DataFrame, width: int, text_bytes: int) -> DataFrame:
    """Count each ``owner``'s shingles (``n_shingles``) and those shared with others (``n_shared``).

    Shingles of ``text`` are hash-partitioned into buckets of bounded size, as arrays of 32-bit
    keys. Each task deduplicates its shingles before the shuffle, so even the most common passage
    causes almost no skew. Key collisions and copies of a text in several tasks can inflate
    ``n_shared``, but it is never undercounted.
    """
    limit_arrow_batch_size()
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = num_partitions * math.ceil(
        max(MIN_BUCKETS, text_bytes / TEXT_BYTES_PER_BUCKET) / num_partitions
    )

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partitioner = _ShinglePartitioner(num_buckets)
        for block in _iter_shingle_blocks(batches, width):
            yield from partitioner.deal(block)

    return (
        texts.select("owner", "text")
        .mapInArrow(partition_shingles, from_arrow_schema(_SHUFFLE_SCHEMA))
        .repartitionById(num_partitions, "range")
        .groupBy("range")
        .applyInArrow(_count_bucket, from_arrow_schema(_COUNTS_SCHEMA))
        .groupBy("owner")
        .agg(
            F.max("n_shingles").alias("n_shingles"), F.sum("n_shared").alias("n_shared")
        )
    )


def _iter_shingle_blocks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[dict[int, np.ndarray]]:
    """Yield the shingle set of each distinct owner, in blocks with a bounded number of shingles."""
    seen_owners, block, block_size = set(), {}, 0
    for batch in batches:
        for owner, text in zip(batch["owner"].to_pylist(), batch["text"]):
            if owner not in seen_owners:
                seen_owners.add(owner)
                block[owner] = shingle_set(text.as_py(), width)
                block_size += len(block[owner])
            if block_size >= _BLOCK_SHINGLES:
                yield block
                block, block_size = {}, 0
    if block:
        yield block


class _ShinglePartitioner:
    """Hash-partitions one task's shingle blocks, caching a block's worth of shared shingles."""

    def __init__(self, num_buckets: int):
        self._ranges = num_buckets
        self._common = np.empty(0, np.int64)

    def deal(self, block: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Yield a block's partial counts and postings.

        Shingles known to be shared are counted locally and emitted once, with a null owner.
        """
        owners = np.array(list(block))
        sizes = list(map(len, block.values()))
        shingles = np.concatenate(list(block.values()))
        order = np.argsort(shingles)
        owner_indices = np.repeat(np.arange(len(block)), sizes)[order]
        starts = _run_starts(shingles[order])
        shingles = shingles[order[starts]]
        counts = np.diff(starts, append=len(order))

        is_cached = _isin_sorted(shingles, self._common)
        is_shared = is_cached | (counts > 1)
        shared_counts = np.bincount(
            owner_indices[np.repeat(is_shared, counts)], minlength=len(block)
        )
        yield _build_shuffle_batch(
            range=owners % self._ranges,
            owner=owners,
            n_shingles=sizes,
            n_shared=shared_counts,
        )

        owner_indices = np.where(is_shared, len(block), owner_indices[starts])
        yield self._parcels(
            shingles[~is_cached], owner_indices[~is_cached], pa.array([*block, None])
        )
        retained_cache = (
            self._common if len(self._common) < _BLOCK_SHINGLES else shingles[is_cached]
        )
        self._common = np.sort(
            np.concatenate([retained_cache, shingles[is_shared & ~is_cached]])
        )

    def _parcels(
        self, shingles: np.ndarray, owner_indices: np.ndarray, owners: pa.Array
    ):
        sort_keys = (shingles >> 32) % self._ranges * len(owners) + owner_indices
        order = np.argsort(sort_keys)
        sort_keys = sort_keys[order]
        keys = shingles[order].astype(np.int32)
        run_starts = np.append(_run_starts(sort_keys), len(keys))
        run_buckets, run_owner_indices = np.divmod(
            sort_keys[run_starts[:-1]], len(owners)
        )
        bucket_offsets = np.append(_run_starts(run_buckets), len(run_buckets))
        return _build_shuffle_batch(
            range=run_buckets[bucket_offsets[:-1]],
            keys=pa.ListArray.from_arrays(run_starts[bucket_offsets], keys),
            owners=pa.ListArray.from_arrays(
                bucket_offsets, owners.take(run_owner_indices)
            ),
            runs=pa.ListArray.from_arrays(
                bucket_offsets, np.diff(run_starts).astype(np.int32)
            ),
        )


def _build_shuffle_batch(**columns) -> pa.RecordBatch:
    null_columns = {
        field.name: pa.nulls(len(columns["range"]), field.type)
        for field in _SHUFFLE_SCHEMA
    }
    return pa.record_batch(null_columns | columns, schema=_SHUFFLE_SCHEMA)


def _count_bucket(dealt: pa.Table) -> pa.Table:
    """Return a bucket's incoming partial counts, plus a count per owner with shared keys in it."""
    keys, owners, run_lengths = (
        dealt[name].combine_chunks().flatten() for name in _POSTINGS_SCHEMA.names
    )
    owners = owners.dictionary_encode()
    num_owners = len(owners.dictionary)
    run_owner_indices = owners.indices.fill_null(num_owners).to_numpy()
    pairs = np.sort(
        keys.to_numpy().astype(np.int64) << 32
        | np.repeat(run_owner_indices, run_lengths)
    )
    owner_indices = pairs & 0xFFFFFFFF
    starts = _run_starts(pairs >> 32)
    counts = np.diff(starts, append=len(pairs))
    is_shared = np.repeat(
        owner_indices[starts] != owner_indices[starts + counts - 1], counts
    )
    shared_counts = np.bincount(owner_indices[is_shared], minlength=num_owners)[
        :num_owners
    ]
    owner_counts = pa.table(
        [owners.dictionary, pa.nulls(num_owners, pa.int64()), shared_counts],
        schema=_COUNTS_SCHEMA,
    )
    return pa.concat_tables(
        [
            dealt.select(_COUNTS_SCHEMA.names).drop_null(),
            owner_counts.filter(shared_counts > 0),
        ]
    )


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_values, values, "right") > np.searchsorted(
        sorted_values, values
    )


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)

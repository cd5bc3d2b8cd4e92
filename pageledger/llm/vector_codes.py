"""Product quantization of vectors, using k-means with adaptive distance bounds.

Based on Drake and Hamerly, "Accelerated k-means with adaptive distance bounds" (2012). Each
subvector keeps an upper bound on the distance to its centroid, sorted lower bounds for the b next
closest centroids, and one *outer* bound for all the rest. When centroids move, the bounds are
loosened by the same distance, and distances are recomputed only for centroids that can no longer
be pruned. Bounds are conservatively rounded integers and distances are exact, so the codes match
those of an exhaustive search.

Bounds are staged with the vectors after every iteration. Only per-centroid sums are shuffled.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_repeat,
    arrow_udf,
    asc_nulls_last,
    col,
    concat,
    count,
    explode,
    expr,
    flatten,
    forall,
    from_json,
    inline,
    lit,
    posexplode,
    size,
    struct,
    zeroifnull,
    zip_with,
)

from pageledger.llm.columns import limit_arrow_batch_size
from pageledger.scratch import stage

MIN_TRACKED_BOUNDS = 4

# b shrinks to the smallest value that avoids an exhaustive search for this fraction of subvectors.
_TARGET_PRUNE_RATE = 0.9
_INFINITE_DISTANCE = 2**62


class DistanceBounds(NamedTuple):
    """Assignments and bounds for a batch of subvectors. Row i of each field is for subvector i.

    ``depth`` is the number of ``lower`` bounds that failed to prune in the last assignment, or -1
    after an exhaustive search.
    """

    code: np.ndarray
    upper: np.ndarray
    near: np.ndarray
    lower: np.ndarray
    outer: np.ndarray
    depth: np.ndarray


@dataclass(frozen=True)
class AssignmentStats:
    """Statistics for one assignment step: its b (``tracked``) and subvector counts by depth."""

    tracked: int
    depths: Mapping[int, int]


@dataclass(frozen=True)
class CompressionResult:
    """Encoded ``rows``, ``codebooks`` (subspace, centroid, component) and per-iteration stats."""

    rows: DataFrame
    codebooks: np.ndarray
    efforts: tuple[AssignmentStats, ...] = ()

    def decode(self, codes: str = "codes") -> Column:
        """Reconstruct the approximate vector from a column of codes."""
        codebooks_json = lit(str(self.codebooks.tolist()))
        codebooks = from_json(codebooks_json, "array<array<array<long>>>")
        return flatten(
            zip_with(codebooks, codes, lambda codebook, code: codebook[code])
        )


def compress_vectors(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    num_bounds: int = 16,
) -> CompressionResult:
    """Replace ``vector`` with ``codes``, one per subvector, and their squared ``error``.

    Vectors must hold integers. Codebooks are seeded from the ``entries`` rows with the smallest
    ``vec_id``, or from all rows if there are fewer; null ids sort last, and ties are broken by
    vector. Each iteration assigns every subvector to its nearest centroid (lowest index on a tie)
    and moves each non-empty cluster's centroid to the floor of its mean. A final assignment
    follows. ``num_bounds`` is the initial b and never affects the result.

    Vectors that are null or contain a null are dropped. Short vectors are zero-padded to a common
    multiple of ``parts``. Duplicate rows all count. Existing ``codes`` and ``error`` columns are
    overwritten, other columns are preserved, and empty input gives empty output. Raises ValueError
    if components are so large that the error could overflow a long.
    """
    if min(parts, entries, num_bounds) < 1 or rounds < 0:
        raise ValueError(
            "parts, entries and tracked must be positive, and rounds not negative"
        )
    vector = col("vector").cast("array<long>")
    valid_df = vectors.filter(forall(vector, lambda x: x.isNotNull())).select(
        struct("*").dropFields("vector").alias("row"), vector.alias("vector")
    )
    width, max_distance = _compute_width_and_max_distance(valid_df, parts)
    padding = array_repeat(lit(0), parts * width - size("vector"))
    state = valid_df.withColumn("vector", concat("vector", padding))

    seeds = (
        state.orderBy(asc_nulls_last("row.vec_id"), "vector")
        .limit(entries)
        .select("vector")
    )
    codebooks = np.array([seed.vector for seed in seeds.collect()], np.int64)
    codebooks = codebooks.reshape(-1, parts, width).swapaxes(0, 1)
    step = _AssignmentStep(
        codebooks, min(num_bounds, codebooks.shape[1] - 1), max_distance
    )
    stats = []
    for _ in range(rounds if codebooks.size else 0):
        state = stage(state.withColumn("found", step.assignment()))
        stats.append(AssignmentStats(step.tracked, _count_depths(state)))
        step = _AssignmentStep(
            _update_centroids(state, step.books),
            _adapt_bound_count(stats[-1]),
            max_distance,
            before=step,
        )

    assigned_df = state.select("row", step.assignment().alias("found"))
    encoded = col("row").withField("codes", col("found.codes"))
    encoded = inline(array(encoded.withField("error", col("found.error"))))
    return CompressionResult(
        stage(assigned_df.select(encoded)), step.books, tuple(stats)
    )


def _compute_width_and_max_distance(df: DataFrame, parts: int) -> tuple[int, int]:
    """Return the subvector width and an upper bound on the distance between any two subvectors."""
    extremes = (
        F.max(size("vector")),
        F.min(array_min("vector")),
        F.max(array_max("vector")),
    )
    max_length, min_value, max_value = df.select(*map(zeroifnull, extremes)).first()
    width = max(1, -(-max_length // parts))
    max_diff = 2 * max(-min_value, max_value)
    if max_length * max_diff**2 >= _INFINITE_DISTANCE:
        raise ValueError("the components are too large for exact squared distances")
    return width, math.isqrt(width * max_diff**2) + 1


def _update_centroids(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Return the updated codebooks. Data collected to the driver is bounded by their size."""
    width = codebooks.shape[2]
    sums = (
        state.select("found.codes", posexplode("vector"))
        .groupBy("pos", expr(f"codes[int(pos div {width})]").alias("code"))
        .agg(F.sum("col").alias("total"), count("*").alias("members"))
    )
    positions, codes, totals, counts = (
        column.to_numpy() for column in sums.toArrow().columns
    )
    updated = codebooks.copy()
    updated[positions // width, codes, positions % width] = totals // counts
    return updated


def _count_depths(state: DataFrame) -> dict[int, int]:
    return dict(state.select(explode("found.depths")).groupBy("col").count().collect())


def _adapt_bound_count(stats: AssignmentStats) -> int:
    """Choose the next b. Keep it if the outer bound often fails, as a smaller b loosens that bound."""
    cumulative_counts = np.cumsum(
        [stats.depths.get(depth, 0) for depth in range(stats.tracked + 1)]
    )
    required_bounds = int(
        np.searchsorted(
            cumulative_counts, _TARGET_PRUNE_RATE * sum(stats.depths.values())
        )
    )
    return min(stats.tracked, max(required_bounds, MIN_TRACKED_BOUNDS))


class _AssignmentStep:
    """A k-means assignment step. Bounds are serialized with the narrowest integer types that fit."""

    def __init__(
        self,
        codebooks: np.ndarray,
        num_bounds: int,
        max_distance: int,
        before: Self | None = None,
    ):
        self.books = codebooks
        self.tracked = max(num_bounds, 0)
        code_dtype = np.min_scalar_type(codebooks.shape[1] - 1)
        distance_dtype = np.min_scalar_type(max_distance)
        dtypes = (
            code_dtype,
            distance_dtype,
            code_dtype,
            distance_dtype,
            distance_dtype,
        )
        shapes = [(1,), (1,), (self.tracked,), (self.tracked,), (1,)]
        self._layout = np.dtype(list(zip(DistanceBounds._fields, dtypes, shapes)))
        self._old_layout = before and before._layout
        self._moves = before and _ceil_sqrt(_squared_norm(codebooks - before.books))

    def assignment(self) -> Column:
        """Compute ``codes``, ``depths``, ``error`` and ``bounds``, reusing any bounds in ``found``."""
        limit_arrow_batch_size()
        assign_udf = arrow_udf(
            lambda *columns: self._assign(*columns),
            "codes array<int>, depths array<int>, error long, bounds binary",
        )
        inputs = ["vector"] if self._moves is None else ["vector", "found.bounds"]
        return assign_udf.asNondeterministic()(*inputs)

    def _assign(
        self, vectors: pa.Array, stored_bounds: pa.Array | None = None
    ) -> pa.Array:
        parts, _, width = self.books.shape
        points = vectors.flatten().to_numpy().reshape(-1, parts, width).swapaxes(0, 1)
        if stored_bounds is None:
            subspace_bounds = [
                search(*args, self.tracked) for args in zip(points, self.books)
            ]
        else:
            previous = np.frombuffer(
                b"".join(stored_bounds.to_pylist()), self._old_layout
            ).reshape(-1, parts)
            subspace_args = zip(
                points, self.books, self._moves, map(_unpack_bounds, previous.T)
            )
            subspace_bounds = [reassign(*args, self.tracked) for args in subspace_args]

        row_bounds = DistanceBounds(
            *(np.stack(field, axis=1) for field in zip(*subspace_bounds))
        )
        packed = np.empty((len(vectors), parts), self._layout)
        for name, field in zip(self._layout.names, row_bounds):
            packed[name] = field.clip(0, np.iinfo(packed[name].dtype).max)
        centroids = np.stack(
            [
                codebook[bounds.code[:, 0]]
                for codebook, bounds in zip(self.books, subspace_bounds)
            ]
        )
        offsets = np.arange(len(vectors) + 1) * parts
        fields = {
            "codes": pa.ListArray.from_arrays(
                offsets, row_bounds.code.ravel().astype(np.int32)
            ),
            "depths": pa.ListArray.from_arrays(
                offsets, row_bounds.depth.ravel().astype(np.int32)
            ),
            "error": _squared_norm(points - centroids).sum(axis=0),
            "bounds": pa.array([row.tobytes() for row in packed], pa.binary()),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _unpack_bounds(packed: np.ndarray) -> DistanceBounds:
    return DistanceBounds(
        *(packed[name].astype(np.int64) for name in packed.dtype.names), depth=None
    )


def search(points: np.ndarray, codebook: np.ndarray, num_bounds: int) -> DistanceBounds:
    """Compute assignments and bounds by exhaustive search over all centroids."""
    # Matrix multiplication is much faster in float64, which is exact for integers below 2^53.
    max_abs = int(max(np.abs(points).max(initial=0), np.abs(codebook).max()))
    dtype = np.float64 if codebook.shape[1] * max_abs**2 < 2**53 else np.int64
    dot_products = (points.astype(dtype) @ codebook.T.astype(dtype)).astype(np.int64)
    squared_distances = (
        _squared_norm(points)[:, None] + _squared_norm(codebook) - 2 * dot_products
    )

    code = squared_distances.argmin(axis=1, keepdims=True)
    upper = _ceil_sqrt(_take_along_rows(squared_distances, code))
    np.put_along_axis(squared_distances, code, _INFINITE_DISTANCE, axis=1)
    candidates = np.argpartition(squared_distances, num_bounds, axis=1)[
        :, : num_bounds + 1
    ]
    near, lower = _sort_by_bound(
        candidates, _floor_sqrt(_take_along_rows(squared_distances, candidates))
    )
    return DistanceBounds(
        code, upper, near[:, :-1], lower[:, :-1], lower[:, -1:], np.full_like(code, -1)
    )


def reassign(
    points: np.ndarray,
    codebook: np.ndarray,
    shifts: np.ndarray,
    previous: DistanceBounds,
    num_bounds: int,
) -> DistanceBounds:
    """Update assignments and bounds after each centroid has moved by at most its ``shifts`` value."""
    near, lower = _sort_by_bound(previous.near, previous.lower - shifts[previous.near])
    upper = previous.upper + shifts[previous.code]
    outer = previous.outer - shifts.max()

    # Column 0 is the assigned centroid. Tightening its bound first prunes many candidates.
    candidates = np.hstack([previous.code, near])
    squared_distances = np.full(candidates.shape, _INFINITE_DISTANCE)
    needs_check = (upper >= np.hstack([lower[:, :1], outer])).any(axis=1)
    squared_distances[needs_check, 0] = _squared_norm(
        points[needs_check] - codebook[candidates[needs_check, 0]]
    )
    upper = np.minimum(upper, _ceil_sqrt(squared_distances[:, :1]))
    needs_search = (upper >= outer)[:, 0]
    unpruned = (upper >= lower) & ~needs_search[:, None]
    rows, cols = np.nonzero(unpruned)
    squared_distances[rows, cols + 1] = _squared_norm(
        points[rows] - codebook[near[rows, cols]]
    )

    min_squared_distance = squared_distances.min(axis=1, keepdims=True)
    nearest = np.where(
        squared_distances == min_squared_distance, candidates, len(codebook)
    ).min(axis=1, keepdims=True)
    code = np.where(needs_check[:, None], nearest, previous.code)
    candidate_bounds = np.where(
        squared_distances < _INFINITE_DISTANCE,
        _floor_sqrt(squared_distances),
        np.hstack([upper, lower]),
    )
    near, lower = _sort_by_bound(
        candidates, np.where(candidates == code, _INFINITE_DISTANCE, candidate_bounds)
    )
    bounds = DistanceBounds(
        code,
        np.minimum(upper, _ceil_sqrt(min_squared_distance)),
        near[:, :num_bounds],
        lower[:, :num_bounds],
        np.minimum(outer, lower[:, num_bounds : num_bounds + 1]),
        unpruned.sum(axis=1, keepdims=True),
    )
    for field, recomputed in zip(
        bounds, search(points[needs_search], codebook, num_bounds)
    ):
        field[needs_search] = recomputed
    return bounds


def _sort_by_bound(
    entries: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(bounds, axis=1, kind="stable")
    return _take_along_rows(entries, order), _take_along_rows(bounds, order)


def _take_along_rows(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return np.take_along_axis(values, indices, axis=1)


def _squared_norm(vectors: np.ndarray) -> np.ndarray:
    return (vectors * vectors).sum(axis=-1)


def _floor_sqrt(squares: np.ndarray) -> np.ndarray:
    roots = np.sqrt(squares).astype(np.int64)
    return roots - (roots * roots > squares) + ((roots + 1) ** 2 <= squares)


def _ceil_sqrt(squares: np.ndarray) -> np.ndarray:
    roots = _floor_sqrt(squares)
    return roots + (roots * roots < squares)

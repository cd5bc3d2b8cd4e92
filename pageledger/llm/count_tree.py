"""An R-tree over set count vectors, used to generate candidates for set-similarity search.

Based on Zhang et al., "An Efficient Framework for Exact Set Similarity Search using Tree Structure
Indexes" (2017). Elements are hashed into buckets, and each set is represented by its vector of
bucket counts. Within a bucket, two sets share at most the smaller count, so the sum of the
element-wise minima is an upper bound on their overlap. Using the upper corner of a bounding box
extends that bound to every set in the box.
"""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

FANOUT = 8
MIN_GROUPS = 64

_PROBE_BATCH_SIZE = 8


def build_count_vectors(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build a count vector per set of hashes. Fewer bucket collisions give a tighter bound."""
    num_buckets = max(2 * sum(map(len, sets)) // len(sets), MIN_GROUPS)
    vectors = np.array(
        [np.bincount(hashes % num_buckets, minlength=num_buckets) for hashes in sets]
    )
    return vectors.astype(np.min_scalar_type(vectors.max()))


class Linker:
    """Links similar sorted sets and tracks the resulting connected components in ``roots``.

    Sets are identified by index, and a set's root is the lowest index in its component.
    """

    def __init__(self, sets: Sequence[np.ndarray], similarity: Fraction):
        self.roots = np.arange(len(sets))
        self._sets = sets
        self._points = build_count_vectors(sets)
        self._similarity = similarity

    def link(
        self, probe_ids: np.ndarray, indexed_ids: np.ndarray, passive: int | None = None
    ) -> None:
        """Link each set in ``probe_ids`` to every similar set in ``indexed_ids``.

        Candidate pairs are verified in descending order of upper bound, skipping pairs already in
        the same component. In a self-join, the component of one ``passive`` set can be excluded
        from probing, since the other probes still find its members.
        """
        if not len(probe_ids) or not len(indexed_ids):
            return
        tree = CountTree(self._points[indexed_ids])
        roots = self.roots
        for start in range(0, len(probe_ids), _PROBE_BATCH_SIZE):
            batch = probe_ids[start : start + _PROBE_BATCH_SIZE]
            if passive is not None:
                batch = batch[roots[batch] != roots[passive]]
            probe_idx, point_idx, bounds = tree.search(
                self._points[batch], self._similarity
            )
            pairs = np.column_stack([batch[probe_idx], indexed_ids[point_idx]])[
                np.argsort(-bounds)
            ]
            while len(pairs := pairs[roots[pairs[:, 0]] != roots[pairs[:, 1]]]):
                match_idx = next(
                    (i for i, pair in enumerate(pairs) if self._are_similar(*pair)),
                    None,
                )
                if match_idx is None:
                    break
                low_root, high_root = sorted(roots[pairs[match_idx]])
                roots[roots == high_root] = low_root
                pairs = pairs[match_idx + 1 :]

    def _are_similar(self, left: int, right: int) -> bool:
        merged = np.sort(
            np.concatenate([self._sets[left], self._sets[right]]), kind="stable"
        )
        overlap = int(np.count_nonzero(merged[1:] == merged[:-1]))
        return _meets_threshold(overlap, len(merged) - overlap, self._similarity)


class _TreeLevel(NamedTuple):
    """The upper corner and the minimum and maximum set size of each bounding box in a level."""

    corners: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


class CountTree:
    """A bulk-loaded R-tree. Box i has up to ``FANOUT`` children, starting at ``i * FANOUT``."""

    def __init__(self, points: np.ndarray):
        self._order = _spatial_sort(points, np.arange(len(points)))
        sizes = points.sum(axis=1, dtype=int)[self._order]
        self._levels = [_TreeLevel(points[self._order], sizes, sizes)]
        while len((child_level := self._levels[0]).corners) > FANOUT:
            starts = np.arange(0, len(child_level.corners), FANOUT)
            parent_level = _TreeLevel(
                np.maximum.reduceat(child_level.corners, starts),
                np.minimum.reduceat(child_level.smallest, starts),
                np.maximum.reduceat(child_level.largest, starts),
            )
            self._levels.insert(0, parent_level)

    def search(
        self, probes: np.ndarray, similarity: Fraction
    ) -> tuple[np.ndarray, ...]:
        """Return candidates for a Jaccard ``similarity``: probe index, point index, upper bound."""
        sizes = probes.sum(axis=1, dtype=int)
        probe = np.arange(len(probes))
        box = np.zeros(len(probes), int)
        for level in self._levels:
            probe = probe.repeat(FANOUT)
            box = (box[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            in_range = box < len(level.corners)
            probe, box = probe[in_range], box[in_range]
            overlap = np.minimum(probes[probe], level.corners[box]).sum(
                axis=1, dtype=np.uint32
            )
            overlap = np.minimum(overlap, level.largest[box])
            union = sizes[probe] + (level.smallest[box] - overlap).clip(min=0)
            is_candidate = _meets_threshold(overlap, union, similarity)
            probe = probe[is_candidate]
            box = box[is_candidate]
            bounds = (overlap / union)[is_candidate]
        return probe, self._order[box], bounds


def _meets_threshold(overlap, union, similarity: Fraction):
    return overlap * similarity.denominator >= union * similarity.numerator


def _spatial_sort(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points for spatial locality by recursively splitting on the highest-variance axis."""
    if len(indices) <= FANOUT:
        return indices
    slice_size = FANOUT
    while slice_size * FANOUT < len(indices):
        slice_size *= FANOUT
    split_axis = points[indices].var(axis=0).argmax()
    indices = indices[np.argsort(points[indices, split_axis], kind="stable")]
    slices = (
        indices[start : start + slice_size]
        for start in range(0, len(indices), slice_size)
    )
    return np.concatenate([_spatial_sort(points, part) for part in slices])

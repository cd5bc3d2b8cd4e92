"""Word-level relative Lempel-Ziv parsing of a single reference block.

Based on Kuruppu, Puglisi and Zobel, "Relative Lempel-Ziv Compression of Genomes" (2010). A block is
a list of texts. Each text is greedily split into *factors*: word sequences that also occur earlier
in the block. Parsing is vectorized across all texts in a block, so each step is one array operation.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COMPARE_BATCH_WORDS = 32


class TokenizedTexts:
    """Texts stored as a flat array of words. Text i spans ``bounds[i]`` to ``bounds[i + 1]``.

    Two words have the same ``ids`` value if and only if they are equal. Unlike ``ids``, ``hashes``
    are stable across tasks.
    """

    def __init__(self, texts: pa.Array):
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        self._words = word_lists.flatten()
        self.bounds = word_lists.offsets.to_numpy().astype(np.int64)

        encoded = self._words.cast(pa.binary()).dictionary_encode()
        self.ids = encoded.indices.to_numpy()
        hashes = map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        self.hashes = np.fromiter(hashes, np.uint64)[self.ids]

    def fingerprints(self, window_size: int) -> np.ndarray:
        """Return a hash of the ``window_size`` words starting at each position."""
        window_hashes = np.zeros(max(len(self.hashes) - window_size + 1, 0), np.uint64)
        for offset in range(window_size):
            window_hashes += self.hashes[offset : offset + len(window_hashes)]
            window_hashes *= _HASH_MULTIPLIER
        return window_hashes

    def windows(self, window_size: int) -> np.ndarray:
        """Return the start positions of all windows that do not cross a text boundary."""
        return expand_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - window_size + 1, 0)
        )

    def joined(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join each of the given word spans into a space-separated string."""
        offsets = np.append(0, np.cumsum(lengths))
        spans = pa.ListArray.from_arrays(
            offsets, self._words.take(expand_ranges(starts, lengths))
        )
        return pc.binary_join(spans, pa.scalar(" ", self._words.type))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts + lengths - np.cumsum(lengths), lengths) + np.arange(
        lengths.sum()
    )


class ReferenceBlock:
    """A block of texts with a hash index over every window of ``window_size`` words.

    The index only supplies candidate positions. Matches are verified by comparing words, so hash
    collisions do not affect the result.
    """

    def __init__(self, words: TokenizedTexts, window_size: int):
        self._words, self._window = words, window_size
        self._prints = words.fingerprints(window_size)
        positions = words.windows(window_size)
        self._places = positions[np.argsort(self._prints[positions], kind="stable")]
        self._index = self._prints[self._places]
        self._text_end = np.repeat(words.bounds[1:], np.diff(words.bounds))

    def parse(self) -> tuple[np.ndarray, np.ndarray]:
        """Parse all texts, returning the sorted positions visited and the factor length at each.

        The length is 0 for a *literal*, a window with no earlier occurrence in the block. A standard
        greedy parse resumes at the end of a factor and would miss a duplicate that crosses that
        boundary, so this one resumes at the first window not fully contained in the factor.
        """
        positions = [np.empty(0, np.int64)]
        lengths = [np.empty(0, np.int64)]
        cursors = self._words.bounds[:-1][np.diff(self._words.bounds) >= self._window]
        while len(cursors):
            factor_lengths = self._factors_at(cursors)
            positions.append(cursors)
            lengths.append(factor_lengths)
            next_cursors = cursors + np.maximum(factor_lengths - self._window + 1, 1)
            cursors = next_cursors[
                next_cursors + self._window <= self._text_end[cursors]
            ]
        positions = np.concatenate(positions)
        lengths = np.concatenate(lengths)
        order = np.argsort(positions)
        return positions[order], lengths[order]

    def _factors_at(self, cursors: np.ndarray) -> np.ndarray:
        """Return the match length between each cursor and the first occurrence of its window.

        The length is 0 if the cursor is itself the first occurrence.
        """
        lengths = np.zeros(len(cursors), np.int64)
        pending = np.arange(len(cursors))
        slots = np.searchsorted(self._index, self._prints[cursors])
        while (is_earlier := self._places[slots] < cursors[pending]).any():
            pending = pending[is_earlier]
            slots = slots[is_earlier]
            match_lengths = self._common_words(self._places[slots], cursors[pending])
            is_match = match_lengths >= self._window
            lengths[pending[is_match]] = match_lengths[is_match]
            pending = pending[~is_match]
            slots = slots[~is_match] + 1
        return lengths

    def _common_words(self, sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
        max_lengths = np.minimum(
            self._text_end[sources] - sources, self._text_end[targets] - targets
        )
        match_lengths, active = np.zeros(len(sources), np.int64), np.arange(
            len(sources)
        )
        while len(active):
            offsets = match_lengths[active, None] + np.arange(_COMPARE_BATCH_WORDS)
            source_ids, target_ids = (
                self._words.ids.take(positions[active, None] + offsets, mode="clip")
                for positions in (sources, targets)
            )
            matched = np.logical_and.accumulate(
                (source_ids == target_ids) & (offsets < max_lengths[active, None]), 1
            )
            match_lengths[active] += matched.sum(axis=1)
            active = active[matched[:, -1]]
        return match_lengths

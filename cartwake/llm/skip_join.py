"""Exact set similarity join within a single task.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join"
(2017). Each posting list is split into blocks of equal set size, each sorted by position, so a
probe skips the rest of a block at the first entry that fails the position filter. A set that is
very similar to one already processed reuses that set's overlap counts, adjusting them for the few
tokens in which the two differ.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from cartwake.llm.arrays import (
    lengths_to_offsets,
    changes,
    lengths_to_segment_ids,
    concat_ranges,
)
from cartwake.llm.shingles import JaccardThreshold

_UNKNOWN = -1


class TokenSets:
    """Sorted sets with dense zero-based token ids and an inverted index from token to sets."""

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray):
        order = np.argsort(tokens)
        is_first = changes(tokens[order])
        self.sizes = sizes
        self.bounds = lengths_to_offsets(sizes)
        self.tokens = np.empty(len(tokens), np.int64)
        self.tokens[order] = np.cumsum(is_first) - 1
        self._holders = lengths_to_segment_ids(sizes)[order]
        self._lists = np.append(np.flatnonzero(is_first), len(tokens))
        self._marks = np.zeros(len(self._lists), bool)

    def __getitem__(self, set_id: int) -> np.ndarray:
        return self.tokens[self.bounds[set_id] : self.bounds[set_id + 1]]

    def holding(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of ``tokens`` each set contains."""
        postings = concat_ranges(
            self._lists[tokens], self._lists[tokens + 1] - self._lists[tokens]
        )
        return np.bincount(self._holders[postings], minlength=len(self.sizes))

    def contains(self, set_id: int, tokens: np.ndarray) -> np.ndarray:
        self._marks[self[set_id]] = True
        is_present = self._marks[tokens]
        self._marks[self[set_id]] = False
        return is_present

    def overlaps(self, set_id: int, other_ids: np.ndarray) -> np.ndarray:
        """Count the tokens ``set_id`` shares with each of ``other_ids`` by checking every token."""
        sizes = self.sizes[other_ids]
        is_shared = self.contains(
            set_id, self.tokens[concat_ranges(self.bounds[other_ids], sizes)]
        )
        return np.add.reduceat(is_shared, lengths_to_offsets(sizes)[:-1])

    def difference(self, set_id: int, other_id: int) -> np.ndarray:
        return self[set_id][~self.contains(other_id, self[set_id])]


class _BlockIndex:
    """Prefix index sorted by token, set size and position, for probes by equal or larger sets."""

    def __init__(self, sets: TokenSets, threshold: JaccardThreshold):
        self.sets, self.threshold = sets, threshold
        prefix_lengths = sets.sizes - threshold.overlap(sets.sizes, sets.sizes) + 1
        set_ids = lengths_to_segment_ids(prefix_lengths)
        positions = concat_ranges(0, prefix_lengths)
        block_keys = (
            sets.tokens[sets.bounds[set_ids] + positions] << 32 | sets.sizes[set_ids]
        )
        order = np.lexsort((positions, block_keys))
        is_block_start = changes(block_keys[order])
        self.members = set_ids[order]
        self.blocks = block_keys[order][is_block_start]
        self.begins = np.flatnonzero(is_block_start)
        self.positions = (np.cumsum(is_block_start) - 1) << 32 | positions[order]

    def probe(self, set_id: int) -> np.ndarray:
        """Return a mask of sets that pass the size, prefix and position filters for ``set_id``."""
        size = self.sets.sizes[set_id]
        prefix = self.sets[set_id][: self.threshold.prefix(size)]
        min_size = size - len(prefix) + 1
        max_sizes = np.minimum(size, self.threshold.reach(size, np.arange(len(prefix))))
        start = np.searchsorted(self.blocks, prefix << 32 | min_size)
        end = np.searchsorted(self.blocks, prefix << 32 | max_sizes, "right")
        blocks = concat_ranges(start, end - start)

        sizes = self.blocks[blocks] & 0xFFFFFFFF
        max_positions = sizes - self.threshold.overlap(size, sizes)
        skip_from = np.searchsorted(
            self.positions, blocks << 32 | max_positions, "right"
        )
        is_candidate = np.zeros(len(self.sets.sizes), bool)
        is_candidate[
            self.members[
                concat_ranges(self.begins[blocks], skip_from - self.begins[blocks])
            ]
        ] = True
        return is_candidate


def find_similar_sets(
    sets: TokenSets,
    threshold: JaccardThreshold,
    candidate_filter: Callable[[int], np.ndarray],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(set_id, matches)``, reporting each similar pair once. All sets must be non-empty.

    ``candidate_filter(set_id)`` returns a mask of the sets to compare with. It must be symmetric.
    """
    index = _BlockIndex(sets, threshold)
    is_pending = np.ones(len(sets.sizes), bool)
    overlap_cache: dict[int, tuple[int, np.ndarray]] = {}
    for set_id in np.argsort(-sets.sizes, kind="stable")[:-1].tolist():
        is_pending[set_id] = False
        base_id, base_overlaps = overlap_cache.pop(set_id, (set_id, None))
        is_eligible = is_pending & candidate_filter(set_id)
        candidates = (
            np.flatnonzero(is_eligible & index.probe(set_id))
            if is_eligible.any()
            else ()
        )
        if not len(candidates):
            continue
        if base_id == set_id:
            base_overlaps = np.full(len(sets.sizes), _UNKNOWN)
        uncached_ids = candidates[base_overlaps[candidates] == _UNKNOWN]
        base_overlaps[uncached_ids] = sets.overlaps(base_id, uncached_ids)
        overlaps = base_overlaps[candidates]
        if base_id != set_id:
            overlaps += sets.holding(sets.difference(set_id, base_id))[candidates]
            overlaps -= sets.holding(sets.difference(base_id, set_id))[candidates]

        size = sets.sizes[set_id]
        candidate_sizes = sets.sizes[candidates]
        if base_id == set_id:
            # Reusing overlaps is only cheaper when the difference is much smaller than the set.
            for similar_id in candidates[
                2 * (size + candidate_sizes - 2 * overlaps) < candidate_sizes
            ].tolist():
                overlap_cache.setdefault(similar_id, (set_id, base_overlaps))
        matches = candidates[overlaps >= threshold.overlap(size, candidate_sizes)]
        if len(matches):
            yield set_id, matches

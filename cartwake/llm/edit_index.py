"""Approximate substring search for indexed items under word-level edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a string. Each
step emits the word at the cursor, then advances the cursor if a random bit derived from the step
and the word is set. Walks over similar strings resynchronize after each edit, so a small edit
distance maps to a small Hamming distance. A few sampled steps form a locality-sensitive hashing
(LSH) key. Items that share a key with a window of the text are verified by exact edit distance.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from cartwake.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    combine_hashes,
    concat_ranges,
)

# Window widths in words. Each item is covered with windows of the largest width that fits.
WINDOW_WIDTHS = (1, 2, 3, 4, 5, 6, 8, 10, 12, 15, 18, 22, 27, 33, 40, 48)
STEPS_PER_KEY = 4
KEYS_PER_WALK = 8
MAX_WALKS = 256
RECALL_TRIALS = 400
# An edit at a passage's boundary can shift its start, so trials probe this far in both directions.
_TRIAL_SHIFT = 3
_WINDOWS_PER_PASS = 8192
_TOP_BIT = np.uint64(63)


class Match(NamedTuple):
    """The best match for ``item`` in text ``row``, ending at word index ``end`` (exclusive)."""

    row: int
    item: int
    edits: int
    end: int


def find_closest_passage(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match for ``pattern`` in ``text``.

    Uses Myers' bit-vector algorithm (1999): two integers encode the positive and negative vertical
    deltas of a column of the edit distance matrix.
    """
    match_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    top_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, word in enumerate(text, 1):
        match_mask = match_masks.get(word, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> top_bit & 1) - (horiz_neg >> top_bit & 1)
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        vert_pos = (horiz_neg << 1 | ~(horiz_pos << 1 | diag_zero)) & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


class _BloomFilter:
    """A single-hash Bloom filter with a false positive rate of up to about 1/64."""

    def __init__(self, hashes: np.ndarray):
        slot_bits = len(hashes).bit_length() + 6
        self._shift = np.uint64(64 - slot_bits)
        flags = np.zeros(1 << slot_bits, bool)
        flags[self._slots(hashes)] = True
        self._flags = np.packbits(flags, bitorder="little")

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes * GOLDEN_RATIO_64 >> self._shift).view(np.int64)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        slots = self._slots(hashes)
        return (self._flags.take(slots >> 3) >> (slots.astype(np.uint8) & 7) & 1).view(
            bool
        )


class _RandomWalkEmbedding:
    """A single CGK embedding and its LSH keys for the indexed windows."""

    def __init__(self, indexed_windows: np.ndarray, rng: np.random.Generator):
        # The cursor advances every second step on average; further steps would only emit padding.
        num_steps = 2 * (indexed_windows.shape[1] - 1)
        self._coins = rng.integers(0, 2**64, num_steps, np.uint64) | np.uint64(1)
        self._sampled = rng.integers(0, num_steps, (STEPS_PER_KEY, KEYS_PER_WALK))
        # Sample one step from the first half, before any walk can end, so no key is all padding.
        self._sampled[0] //= 2
        keys = self._keys(indexed_windows).ravel()
        order = np.argsort(keys)
        self._known = _BloomFilter(keys)
        self._sorted = keys[order]
        self._windows = (order % len(indexed_windows)).astype(np.int32)

    def _keys(self, windows: np.ndarray) -> np.ndarray:
        """Compute LSH keys. Each window must end with a zero sentinel, which stops the cursor."""
        cursors = np.arange(len(windows)) * windows.shape[1]
        embedded = np.empty((self._sampled.max() + 1, len(windows)), np.uint64)
        for emitted, multiplier in zip(embedded, self._coins, strict=False):
            emitted[:] = windows.take(cursors)
            cursors += (emitted * multiplier >> _TOP_BIT).view(np.int64)
        keys = np.arange(KEYS_PER_WALK, dtype=np.uint64)[:, None]
        for steps in self._sampled:
            keys = combine_hashes(keys, embedded[steps])
        return keys

    def collisions(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of (query window, indexed window) pairs that share an LSH key."""
        keys = self._keys(windows).ravel()
        hits = np.flatnonzero(self._known.may_hold(keys))
        starts = np.searchsorted(self._sorted, keys[hits])
        counts = np.searchsorted(self._sorted, keys[hits], "right") - starts
        return (
            np.repeat(hits % len(windows), counts),
            self._windows[concat_ranges(starts, counts)],
        )


def _windows(words: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    windows = words.take(starts[:, None] + np.arange(width + 1), mode="clip")
    windows[:, -1] = 0
    return windows


def _apply_random_edits(
    item: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Copy ``item`` with ``num_edits`` random word substitutions, deletions or insertions."""
    words = item.tolist()
    for position in sorted(
        rng.choice(len(words), num_edits, replace=False), reverse=True
    ):
        num_removed, num_added = ((1, 1), (1, 0), (0, 1))[rng.integers(3)]
        words[position : position + num_removed] = rng.integers(
            1, 2**63, num_added
        ).tolist()
    return np.array(words, np.uint64)


class _SizeClassIndex:
    """An LSH index of the items that share a window width."""

    def __init__(
        self, index: EditIndex, width: int, items: list[int], recall: float, seed: int
    ):
        self.width = width
        item_offsets = [
            (item, offset)
            for item in items
            for offset in self._offsets(index.lengths[item])
        ]
        self.items, self.offsets = np.array(item_offsets).T
        # By the pigeonhole principle, one of an item's disjoint windows has at most the average
        # number of edits. Each edit breaks at most two bigrams, so windows with fewer known
        # bigrams than this threshold can be skipped.
        max_edits = (index.edits[items] // (index.lengths[items] // width)).max()
        self.min_pairs = width - 1 - 2 * max_edits

        rng = np.random.default_rng([seed, width])
        indexed_windows = _windows(
            index.words, index.bounds[self.items] + self.offsets, width
        )
        trial_items = np.resize(rng.permutation(items), RECALL_TRIALS)
        trial_ids, windows = self._trials(index, trial_items, rng)
        is_found = np.zeros(RECALL_TRIALS, bool)
        self.walks: list[_RandomWalkEmbedding] = []
        while not self.walks or is_found.mean() < recall:
            if len(self.walks) == MAX_WALKS:
                raise ValueError(f"{MAX_WALKS} walks don't reach a recall of {recall}")
            self.walks.append(_RandomWalkEmbedding(indexed_windows, rng))
            query_idx, match_idx = self.walks[-1].collisions(windows)
            is_found[
                trial_ids[query_idx][
                    self.items[match_idx] == trial_items[trial_ids[query_idx]]
                ]
            ] = True
        self.recall = is_found.mean()

    def _offsets(self, length: int) -> list[int]:
        return [*range(0, length - self.width, self.width), max(length - self.width, 0)]

    def _trials(
        self, index: EditIndex, trial_items: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return trial IDs and sample query windows from copies with the maximum allowed edits."""
        windows = []
        shifts = np.arange(2 * _TRIAL_SHIFT + 1)
        for item in trial_items:
            edited = _apply_random_edits(index.item(item), index.edits[item], rng)
            words = rng.integers(
                1, 2**64, len(edited) + self.width + len(shifts), np.uint64
            )
            words[_TRIAL_SHIFT : _TRIAL_SHIFT + len(edited)] = edited
            shifted_starts = np.add.outer(self._offsets(len(edited)), shifts)
            starts = np.intersect1d(
                shifted_starts, self.promising(index.known_pairs(words))
            )
            windows.append(_windows(words, starts, self.width))
        return np.repeat(
            np.arange(len(trial_items)), list(map(len, windows))
        ), np.vstack(windows)

    def promising(self, bigram_counts: np.ndarray) -> np.ndarray:
        """Return the start offsets of windows that share enough bigrams with the indexed items."""
        end_counts = bigram_counts[self.width - 1 :]
        return np.flatnonzero(
            end_counts - bigram_counts[: len(end_counts)] >= self.min_pairs
        )

    def candidates(
        self, words: np.ndarray, bigram_counts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of windows that collide with an item, packed as ``item << 32 | start``."""
        filtered_starts = self.promising(bigram_counts)
        for batch_start in range(0, len(filtered_starts), _WINDOWS_PER_PASS):
            starts = filtered_starts[batch_start : batch_start + _WINDOWS_PER_PASS]
            windows = _windows(words, starts, self.width)
            collisions = (walk.collisions(windows) for walk in self.walks)
            query_idx, match_idx = map(np.concatenate, zip(*collisions, strict=True))
            yield np.unique(self.items[match_idx] << 32 | starts[query_idx])


class EditIndex:
    """An edit distance index of items, given as a flat array of word hashes with offsets.

    Items must be non-empty. Random walks are added until the target ``recall`` is reached on trial
    copies with the maximum allowed edits. Recall is higher for closer copies, and exact copies are
    always found.
    """

    def __init__(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        edit_percent: int,
        recall: float,
        seed: int = 0,
    ):
        self.words = words
        self.bounds = offsets
        self.lengths = np.diff(offsets)
        self.edits = self.lengths * edit_percent // 100
        self._pairs = _BloomFilter(combine_hashes(words[:-1], words[1:]))
        items_by_width = defaultdict(list)
        for item, length in enumerate(self.lengths.tolist()):
            segment_length = length // math.ceil(length / (1.25 * WINDOW_WIDTHS[-1]))
            items_by_width[
                max(width for width in WINDOW_WIDTHS if width <= segment_length)
            ].append(item)
        self.classes = [
            _SizeClassIndex(self, *group, recall, seed)
            for group in items_by_width.items()
        ]

    def item(self, item_idx: int) -> np.ndarray:
        return self.words[self.bounds[item_idx] : self.bounds[item_idx + 1]]

    def known_pairs(self, words: np.ndarray) -> np.ndarray:
        """Return the cumulative count, at each word, of bigrams in the items' Bloom filter."""
        return lengths_to_offsets(
            self._pairs.may_hold(combine_hashes(words[:-1], words[1:]))
        ).astype(np.int32)

    def search(self, words: np.ndarray, offsets: np.ndarray) -> list[Match]:
        """Return the best match for each item found in each text, sorted by text and item."""
        padded = np.pad(words, (0, WINDOW_WIDTHS[-1]))
        bigram_counts = self.known_pairs(padded)
        candidates = [
            batch
            for size_class in self.classes
            for batch in size_class.candidates(padded, bigram_counts)
        ]
        best_matches: dict[tuple[int, int], tuple[int, int]] = {}
        for item, span_start, span_end in self._stretches(
            np.sort(np.concatenate([np.zeros(0, int), *candidates]))
        ):
            first_row, last_row = (
                np.searchsorted(offsets, [max(span_start, 0), span_end], "right") - 1
            )
            for row in range(first_row, min(last_row + 1, len(offsets) - 1)):
                start = max(span_start, offsets[row])
                stop = min(span_end, offsets[row + 1])
                edits, end = find_closest_passage(
                    self.item(item).tolist(), words[start:stop].tolist()
                )
                if edits <= self.edits[item]:
                    passage = (edits, int(start - offsets[row] + end))
                    best_matches[row, item] = min(
                        passage, best_matches.get((row, item), passage)
                    )
        return [
            Match(*pair, *passage) for pair, passage in sorted(best_matches.items())
        ]

    def _stretches(self, candidates: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Merge candidates into ``(item, start, end)`` spans covering all their possible matches."""
        items = candidates >> 32
        starts = candidates & 0xFFFFFFFF
        max_lengths = (self.lengths + self.edits)[items]
        is_new_span = np.diff(candidates, prepend=-(2**62)) > 2 * max_lengths
        span_starts = (starts - max_lengths)[is_new_span]
        span_ends = (starts + 2 * max_lengths)[np.roll(is_new_span, -1)]
        return zip(
            items[is_new_span].tolist(),
            span_starts.tolist(),
            span_ends.tolist(),
            strict=True,
        )

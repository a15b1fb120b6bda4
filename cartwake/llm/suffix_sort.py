"""Sort the suffixes in a bucket and detect repeated substrings from the sorted order.

A *window* is a substring of ``length`` bytes. Its *anchor* is the start of the
:data:`PREFIX_BYTES`-byte substring within it that has the smallest hash (a minimizer; Roberts et
al., 2004). The anchor depends only on the window's content, so equal windows have the same anchor
offset and only suffixes that start at anchors need sorting: about one in forty. A *run* stores
consecutive windows that share an anchor, from the start of the first to the end of the last. Its
windows start between ``far`` and ``near`` bytes before the anchor. Raw bytes are compared
directly, so hash collisions cannot affect the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from cartwake.llm.arrays import (
    GOLDEN_RATIO_64,
    HASH_MIX_MULTIPLIER,
    lengths_to_offsets,
    to_byte_buffer,
    changes,
    concat_ranges,
    segmented_running_max,
)

PREFIX_BYTES = 16
SPAN_DTYPE = np.dtype(
    [("doc", "i8"), ("variant", "i4"), ("start", "i4"), ("end", "i4")]
)
_LOCATION_FIELDS = ("doc", "variant", "anchor")
_LOCATION_BYTES = 16
# Windows are scanned in chunks that fit in the CPU cache.
_STEP = 1 << 16
_POSITION_MASK = np.uint64((1 << 20) - 1)


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Argsort the rows of a byte matrix using 8-byte digits (Bentley and Sedgewick, 1997).

    Each segment is partitioned three ways around a pivot digit, and only the equal partition
    advances to the next digit. All active segments are processed in one vectorized pass.
    """
    num_digits = keys.shape[1] // 8
    digits = np.ascontiguousarray(keys).view(">u8").ravel()
    order = np.empty(len(keys), np.int64)
    cursors = np.arange(len(keys)) * num_digits
    sizes, output_offsets, depths = np.array([len(keys)]), np.array([0]), np.array([0])
    rng = np.random.default_rng(0)
    while len(cursors):
        starts = lengths_to_offsets(sizes)[:-1]
        digit = digits.take(cursors).astype(np.uint64)
        pivot = np.repeat(
            digit[starts + (sizes * rng.random()).astype(np.int64)], sizes
        )
        is_less, is_greater = digit < pivot, digit > pivot
        num_less = np.add.reduceat(is_less, starts)
        num_greater = np.add.reduceat(is_greater, starts)
        equal_cursors = cursors.compress(~(is_less | is_greater)) + 1
        cursors = np.concatenate(
            [cursors.compress(is_less), equal_cursors, cursors.compress(is_greater)]
        )
        output_offsets = np.concatenate(
            [
                output_offsets,
                output_offsets + num_less,
                output_offsets + sizes - num_greater,
            ]
        )
        sizes = np.concatenate([num_less, sizes - num_less - num_greater, num_greater])
        depths = np.concatenate([depths, depths + 1, depths])

        is_active = (sizes > 1) & (depths < num_digits)
        finished = np.flatnonzero(~is_active & (sizes > 0))
        is_active_row = np.repeat(is_active, sizes)
        row_starts = cursors.compress(~is_active_row) - np.repeat(
            depths[finished], sizes[finished]
        )
        order[concat_ranges(output_offsets[finished], sizes[finished])] = (
            row_starts // num_digits
        )
        cursors = cursors.compress(is_active_row)
        sizes, output_offsets, depths = (
            array.compress(is_active) for array in (sizes, output_offsets, depths)
        )
    return order


def common_prefix_lengths(keys: np.ndarray) -> np.ndarray:
    """Return each row's longest common prefix (LCP) length with the previous row; 0 for row 0."""
    is_mismatch = np.ones((len(keys), keys.shape[1] + 1), bool)
    np.not_equal(keys[1:], keys[:-1], out=is_mismatch[1:, :-1])
    return is_mismatch.argmax(axis=1)


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent :data:`SPAN_DTYPE` records within each document."""
    spans = spans.take(np.lexsort((spans["start"], spans["variant"], spans["doc"])))
    is_start = changes(spans["doc"], spans["variant"])
    max_end = segmented_running_max(spans["end"], is_start)
    is_start[1:] |= spans["start"][1:] > max_end[:-1]
    merged = spans.compress(is_start)
    merged["end"] = max_end[np.roll(is_start, -1)]
    return merged


def _build_key_matrix(*parts: np.ndarray) -> np.ndarray:
    """Concatenate byte matrices horizontally, zero-padding rows to a multiple of 8 bytes."""
    padding = -sum(part.shape[1] for part in parts) % 8
    return np.hstack([*parts, np.zeros((len(parts[0]), padding), np.uint8)])


def _to_sortable_bytes(values: np.ndarray) -> np.ndarray:
    """Encode signed integers as byte rows whose lexicographic order matches numeric order."""
    encoded = (
        values.astype(f">i{values.itemsize}")
        .view(np.uint8)
        .reshape(-1, values.itemsize)
    )
    encoded[:, 0] ^= 0x80
    return encoded


def _max_neighbour_lcp(lcp: np.ndarray) -> np.ndarray:
    return np.maximum(lcp, np.roll(lcp, -1))


class Windows:
    """Extracts, sorts and deduplicates runs for a fixed window length."""

    def __init__(self, length: int):
        if not PREFIX_BYTES < length <= 1024:
            raise ValueError(
                f"repeats must be from {PREFIX_BYTES + 1} to 1024 bytes long"
            )
        self.length = length
        self.slack = length - PREFIX_BYTES
        fields = [
            ("near", "i2"),
            ("far", "i2"),
            ("variant", "i4"),
            ("anchor", "i4"),
            ("doc", "i8"),
        ]
        self.run_type = np.dtype([*fields, ("text", "u1", self.slack + length)])

    def runs(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield runs covering every window of each ``text``. ``start`` is its offset in ``doc``."""
        data, offsets = to_byte_buffer(batch["text"])
        doc, variant, start = (
            batch[name].to_numpy() for name in ("doc", "variant", "start")
        )
        boundaries = np.concatenate([offsets, offsets - self.length + 1])
        for chunk_start in range(0, len(data) - self.length + 1, _STEP):
            chunk = data[chunk_start : chunk_start + _STEP + self.length - 1]
            anchors = self._anchors(chunk)
            is_start = changes(anchors)
            is_start[
                boundaries[
                    (boundaries >= chunk_start)
                    & (boundaries < chunk_start + len(is_start))
                ]
                - chunk_start
            ] = True
            first = np.flatnonzero(is_start)
            last = np.append(first[1:], len(is_start)) - 1
            row = np.searchsorted(offsets, chunk_start + first, "right") - 1
            in_bounds = chunk_start + last + self.length <= offsets[row + 1]
            first = first[in_bounds]
            last = last[in_bounds]
            row = row[in_bounds]

            anchor = anchors[first]
            runs = np.empty(len(first), self.run_type)
            runs["doc"], runs["variant"] = doc[row], variant[row]
            runs["anchor"] = start[row] + chunk_start + anchor - offsets[row]
            contexts = sliding_window_view(
                np.pad(chunk, self.slack), self.slack + self.length
            )
            runs["text"] = contexts[anchor]
            yield self.narrowed(runs, anchor - last, anchor - first)

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Find each window's anchor using a sliding minimum whose width doubles on each pass."""
        words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
        minimizers = (
            words[:-8] * GOLDEN_RATIO_64 + words[8:]
        ) * HASH_MIX_MULTIPLIER & ~_POSITION_MASK
        minimizers |= np.arange(len(minimizers), dtype=np.uint64)
        lookahead = 0
        while lookahead < self.slack:
            step = min(lookahead + 1, self.slack - lookahead)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            lookahead += step
        return (minimizers & _POSITION_MASK).view(np.int64)

    def narrowed(
        self, runs: np.ndarray, near: np.ndarray, far: np.ndarray
    ) -> np.ndarray:
        """Set each run's window range in place and zero the bytes outside those windows."""
        offsets = np.arange(self.slack + 1)[:, None]
        columns = np.arange(-self.slack, self.length)
        runs["near"], runs["far"] = near, far
        runs["text"] *= (columns >= -offsets)[far] & (columns < self.length - offsets)[
            near
        ]
        return runs

    def leads(self, runs: np.ndarray) -> np.ndarray:
        """Return the first :data:`PREFIX_BYTES` bytes of each suffix as a fixed-width string."""
        return (
            np.ascontiguousarray(self._ahead(runs)[:, :PREFIX_BYTES])
            .view(f"S{PREFIX_BYTES}")
            .ravel()
        )

    def _ahead(self, runs: np.ndarray) -> np.ndarray:
        return runs["text"][:, self.slack :]

    def _behind(self, runs: np.ndarray) -> np.ndarray:
        return runs["text"][:, : self.slack]

    def keys(self, runs: np.ndarray) -> np.ndarray:
        """Build sort keys that order runs by suffix, then remaining content, then location."""
        extent = (_to_sortable_bytes(runs[name]) for name in ("near", "far"))
        content = _build_key_matrix(self._ahead(runs), *extent, self._behind(runs))
        return _build_key_matrix(
            content, *(_to_sortable_bytes(runs[name]) for name in _LOCATION_FIELDS)
        )

    def sort_distinct(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the earliest occurrence of each run, sorted, and the spans of later duplicates."""
        keys = self.keys(runs)
        order = multikey_quicksort(keys)
        bytes_after_lcp = keys.shape[1] - common_prefix_lengths(
            keys.take(order, axis=0)
        )
        duplicates = runs.take(
            order[(bytes_after_lcp > 0) & (bytes_after_lcp <= _LOCATION_BYTES)]
        )
        spans = self._spans(duplicates, duplicates["near"], duplicates["far"])
        return runs.take(order[bytes_after_lcp > _LOCATION_BYTES]), spans

    def partial_repeats(self, runs: np.ndarray) -> np.ndarray:
        """Given sorted, distinct runs, return spans of windows that also occur in an earlier run.

        Two windows starting ``offset`` bytes before their anchors are equal if their suffixes
        match for ``length - offset`` bytes and the reversed preceding texts match for ``offset``.
        Each condition defines an interval in one sort order, so the two interval ids form a key.
        """
        max_lcp = _max_neighbour_lcp(common_prefix_lengths(self._ahead(runs)))
        runs = runs.compress(max_lcp >= self.length - runs["far"])
        forward_lcp = common_prefix_lengths(self._ahead(runs))
        backward_keys = _build_key_matrix(
            self._ahead(runs)[:, :PREFIX_BYTES], self._behind(runs)[:, ::-1]
        )
        order = multikey_quicksort(backward_keys)
        backward_lcp = common_prefix_lengths(backward_keys[order]) - PREFIX_BYTES
        rank = np.argsort(order)

        location_order = np.lexsort([runs[name] for name in reversed(_LOCATION_FIELDS)])
        min_offset = np.maximum(
            runs["near"], self.length - _max_neighbour_lcp(forward_lcp)
        )[location_order]
        max_offset = np.minimum(runs["far"], _max_neighbour_lcp(backward_lcp)[rank])[
            location_order
        ]
        near = np.full(len(runs), self.slack)
        far = np.full(len(runs), -1)
        for offset in range(self.slack + 1):
            rows = location_order[(min_offset <= offset) & (offset <= max_offset)]
            window_keys = np.cumsum(forward_lcp < self.length - offset)[rows] << 32
            window_keys |= np.cumsum(backward_lcp < offset)[rank[rows]]
            duplicates = np.delete(rows, np.unique(window_keys, return_index=True)[1])
            near[duplicates], far[duplicates] = (
                np.minimum(near[duplicates], offset),
                offset,
            )
        has_repeat = far >= 0
        return self._spans(runs.compress(has_repeat), near[has_repeat], far[has_repeat])

    def _spans(self, runs: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        spans = np.empty(len(runs), SPAN_DTYPE)
        spans["doc"], spans["variant"] = runs["doc"], runs["variant"]
        spans["start"], spans["end"] = (
            runs["anchor"] - far,
            runs["anchor"] - near + self.length,
        )
        return spans

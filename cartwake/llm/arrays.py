"""Vectorized helpers for processing text batches in a task as flat NumPy arrays with offsets."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Odd 64-bit multipliers with well-mixed bits: the golden ratio and a SplitMix64 constant.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
HASH_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
SLICE_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment ID, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def segmented_running_max(
    values: np.ndarray, is_segment_start: np.ndarray
) -> np.ndarray:
    """Return the running maximum of ``values`` (0 to 2**32), resetting at each segment start."""
    segment_bias = np.cumsum(is_segment_start) << 32
    return np.maximum.accumulate(values + segment_bias) - segment_bias


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive hashes."""
    mixed = left * GOLDEN_RATIO_64
    return (mixed ^ (mixed >> np.uint64(32))) + right


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    lengths = pc.binary_length(texts).to_numpy()
    start = np.frombuffer(offsets, np.int64)[texts.offset] if len(texts) else 0
    return np.frombuffer(data or b"", np.uint8)[
        start : start + lengths.sum()
    ], lengths_to_offsets(lengths)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of about :data:`SLICE_BYTES` each; longer texts are not split."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    slice_starts = np.flatnonzero(changes(end_offsets // SLICE_BYTES)).tolist()
    return map(slice, slice_starts, [*slice_starts[1:], len(texts)])


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize ``texts`` on ASCII whitespace. The input must not contain nulls."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
        return cls(words.dictionary, words.indices.to_numpy(), offsets).respelled(
            words.dictionary
        )

    def respelled(self, vocabulary: pa.Array) -> TokenizedTexts:
        """Return a copy with the vocabulary replaced, dropping words that map to empty strings."""
        is_empty = (pc.binary_length(vocabulary).to_numpy() == 0)[self.codes]
        offsets = self.bounds - np.searchsorted(np.flatnonzero(is_empty), self.bounds)
        return TokenizedTexts(vocabulary, self.codes[~is_empty], offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word in ``codes``, deterministic across processes."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

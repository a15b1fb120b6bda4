"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartwake.llm.arrays import (
    TokenizedTexts,
    to_byte_buffer,
    changes,
    lengths_to_segment_ids,
    iter_text_slices,
)

# Bytes outside these classes, such as # or |, count as symbols.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": string.whitespace,
    "stops": ".,;:'\"()-",
    "shouts": "!?",
    "letters": string.ascii_lowercase + "".join(map(chr, range(128, 256))),
}
STATISTICS = (
    *_BYTE_CLASSES,
    *("symbols", "log_words", "shortness", "log_word_bytes"),
    *(
        "distinct_words",
        "commonest_word",
        "stuttered_words",
        "log_line_words",
        "repeated_lines",
    ),
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of :data:`STATISTICS` per text. Non-``log`` values are ratios in [0, 1]."""
    return np.vstack(
        [
            _compute_slice_statistics(texts[batch_slice])
            for batch_slice in iter_text_slices(texts)
        ]
    )


def _compute_slice_statistics(texts: pa.Array) -> np.ndarray:
    byte_lengths = pc.binary_length(texts).to_numpy()
    class_counts = _count_byte_classes(texts)
    words = TokenizedTexts.of(texts)
    word_counts = np.diff(words.bounds)
    word_row_ids = lengths_to_segment_ids(word_counts)
    distinct_counts, mode_counts = _count_distinct_and_mode(
        word_row_ids, words.codes, len(texts)
    )
    consecutive_repeats = np.bincount(
        word_row_ids[~changes(word_row_ids, words.codes)], minlength=len(texts)
    )

    lines = pc.split_pattern(texts, "\n")
    is_nonempty = pc.binary_length(lines.flatten()).to_numpy() > 0
    line_row_ids = lengths_to_segment_ids(lines.value_lengths().to_numpy())[is_nonempty]
    line_codes = lines.flatten().dictionary_encode().indices.to_numpy()[is_nonempty]
    line_counts = np.bincount(line_row_ids, minlength=len(texts))
    repeated_lines = (
        line_counts - _count_distinct_and_mode(line_row_ids, line_codes, len(texts))[0]
    )

    per_word = 1 / np.maximum(word_counts, 1)
    per_line = 1 / np.maximum(line_counts, 1)
    return np.column_stack(
        [
            class_counts / np.maximum(byte_lengths, 1)[:, None],
            *(np.log1p(word_counts), per_word, np.log1p(byte_lengths * per_word)),
            *(
                distinct_counts * per_word,
                mode_counts * per_word,
                consecutive_repeats * per_word,
            ),
            *(np.log1p(word_counts * per_line), repeated_lines * per_line),
        ]
    )


def _count_byte_classes(texts: pa.Array) -> np.ndarray:
    membership = np.zeros((256, len(_BYTE_CLASSES) + 1))
    for class_index, chars in enumerate(_BYTE_CLASSES.values()):
        membership[list(map(ord, chars)), class_index] = 1
    membership[:, -1] = 1 - membership.sum(axis=1)
    data, offsets = to_byte_buffer(texts)
    histograms = [
        np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])
    ]
    return np.array(histograms) @ membership


def _count_distinct_and_mode(
    row_ids: np.ndarray, codes: np.ndarray, num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct code count and the frequency of its most common code."""
    pairs, counts = np.unique(row_ids << 32 | codes, return_counts=True)
    mode_counts = np.zeros(num_rows, np.int64)
    np.maximum.at(mode_counts, pairs >> 32, counts)
    return np.bincount(pairs >> 32, minlength=num_rows), mode_counts

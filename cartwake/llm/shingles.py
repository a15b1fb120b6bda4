"""Word shingle sets and the filter bounds derived from a Jaccard threshold."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartwake.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    combine_hashes,
    changes,
    concat_ranges,
)

CELL_BITS = 20
_REST_BITS = np.uint64(64 - CELL_BITS)


class JaccardThreshold(NamedTuple):
    """A Jaccard similarity threshold in percent. Integer arithmetic keeps all bounds exact."""

    percent: int

    def overlap(self, size, other_size):
        """Return the minimum overlap for two sets of these sizes to meet the threshold."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))

    def prefix(self, size):
        """Return the prefix length guaranteed to include the first token shared with any match."""
        return np.minimum(size, size * (100 - self.percent) // 100 + 1)

    def reach(self, size, position):
        """Return the maximum size of a matching set whose first shared token is at ``position``."""
        return (size - position) * (100 + self.percent) // self.percent - size


def cells(tokens: np.ndarray) -> np.ndarray:
    """Map each token to one of ``2 ** CELL_BITS`` counter cells using its high bits."""
    return (tokens >> _REST_BITS).view(np.int64)


def build_shingle_sets(
    texts: pa.Array, shingle_size: int, cell_ranks: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle tokens and the token count per text.

    ``cell_ranks`` renumbers the cells, which reorders the tokens without introducing collisions.
    """
    words = TokenizedTexts.of(texts)
    words = words.respelled(pc.ascii_lower(words.vocabulary))
    lengths = np.diff(words.bounds)
    # Pad so that texts shorter than a shingle still produce one, and shingles never cross texts.
    padded_offsets = lengths_to_offsets(lengths + shingle_size - 1)
    padded = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = words.hashes()
    tokens = padded
    for step in range(1, shingle_size):
        tokens = combine_hashes(tokens[:-1], padded[step:])
    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    tokens = tokens[concat_ranges(padded_offsets[:-1], counts)]
    if cell_ranks is not None:
        cell_ids = cells(tokens)
        tokens ^= (cell_ids ^ cell_ranks[cell_ids]).view(np.uint64) << _REST_BITS

    offsets = lengths_to_offsets(counts)
    for text_tokens in np.split(tokens, offsets[1:-1]):
        text_tokens.sort()
    is_first = changes(tokens)
    is_first[offsets[:-1][counts > 0]] = True
    return tokens[is_first], counts - np.diff(
        np.searchsorted(np.flatnonzero(~is_first), offsets)
    )

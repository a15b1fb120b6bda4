"""Benchmark decontamination: find documents containing exact or near-exact benchmark items."""

from __future__ import annotations

import math
import string
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.llm.arrays import TokenizedTexts, lengths_to_offsets, iter_text_slices
from cartwake.llm.columns import sanitize_utf8, with_working_columns
from cartwake.llm.edit_index import EditIndex
from cartwake.workspace import LoopState, distribute_package

MAX_EDIT_PERCENT = 20
TARGET_RECALL = 0.99
# Maximum bytes of benchmark text per broadcast index. The index is about 20x the size of the text.
SHARD_BYTES = 4 << 20
_ITEM_OVERHEAD = 100
_LEAKS_SCHEMA = "ARRAY<STRUCT<item_id: BIGINT, edits: INT, end_word: INT>>"
_LEAK_ARROW_TYPE = pa.struct(
    [("item_id", pa.int64()), ("edits", pa.int32()), ("end_word", pa.int32())]
)


class _BenchmarkIndex(NamedTuple):
    """An index of deduplicated benchmark items, with the set of item IDs for each."""

    index: EditIndex
    ids: list[set[int | None]]


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    edit_percent: int = MAX_EDIT_PERCENT,
    recall: float = TARGET_RECALL,
    seed: int = 0,
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add ``leaks``, the items of ``benchmark_df`` (``item_id``, ``text``) found in each document.

    An item matches if its word-level edit distance (substitutions, insertions and deletions) to a
    passage of the document is at most ``edit_percent`` percent of the item's word count. Text is
    tokenized on whitespace, ignoring case and non-alphanumeric characters. Each leak has the
    ``item_id`` and the closest passage's ``edits`` and ``end_word``. The ``contaminated`` column
    flags documents with any leak. There are no false positives, exact copies are always found, and
    ``recall`` is the probability of finding a copy at the maximum allowed edit distance.

    The corpus is fully scanned but never shuffled. A benchmark larger than ``shard_bytes`` is
    indexed and searched one shard at a time.

    Null texts are treated as empty, and items without words never match. Items with duplicate text
    are all reported, including those with a null ID. Duplicate documents get the same leaks. An
    empty benchmark produces no leaks, and an empty corpus produces an empty result.
    """
    if not 0 <= edit_percent < 50:
        raise ValueError("fewer than half of an item's words may be edited")
    distribute_package(docs_df.sparkSession)
    items_df = benchmark_df.select(
        F.col("item_id").cast("long"), sanitize_utf8("text").alias("text")
    )
    items_df = items_df.distinct()
    ((total_bytes,),) = items_df.agg(
        F.zeroifnull(F.sum(F.octet_length("text") + _ITEM_OVERHEAD))
    ).collect()
    num_shards = math.ceil(total_bytes / shard_bytes)

    df, restore = with_working_columns(
        docs_df, text=sanitize_utf8(text_column), leaks=F.array().cast(_LEAKS_SCHEMA)
    )
    state = LoopState()
    for shard in range(num_shards):
        shard_df = items_df.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
        )
        index = _build_index(
            shard_df.toArrow().sort_by("text"), edit_percent, recall, seed
        )
        broadcast_index = docs_df.sparkSession.sparkContext.broadcast(index)
        df = df.withColumn(
            "leaks", F.concat("leaks", _search_leaks(broadcast_index, F.col("text")))
        )
        if shard < num_shards - 1:
            df = state.save(df)
            broadcast_index.destroy()
    return restore(df, leaks=F.sort_array("leaks"), contaminated=F.size("leaks") > 0)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text offsets, after lowercasing and stripping punctuation."""
    words = TokenizedTexts.of(texts)
    lowercased = pc.utf8_lower(pc.ascii_trim(words.vocabulary, string.punctuation))
    has_non_alnum = pc.invert(pc.utf8_is_alnum(lowercased))
    stripped = pc.replace_substring_regex(
        lowercased.filter(has_non_alnum), r"[^\pL\pN]+", ""
    )
    words = words.respelled(pc.replace_with_mask(lowercased, has_non_alnum, stripped))
    return words.hashes(), words.bounds


def _build_index(
    items: pa.Table, edit_percent: int, recall: float, seed: int
) -> _BenchmarkIndex:
    words, offsets = _hash_words(items["text"].combine_chunks())
    ids_by_item = defaultdict(set)
    hashed_items = np.split(words, offsets[1:])
    for item_id, item in zip(items["item_id"].to_pylist(), hashed_items, strict=False):
        if len(item):
            ids_by_item[item.tobytes()].add(item_id)
    offsets = lengths_to_offsets([len(item) // words.itemsize for item in ids_by_item])
    index = EditIndex(
        np.frombuffer(b"".join(ids_by_item), words.dtype),
        offsets,
        edit_percent,
        recall,
        seed,
    )
    return _BenchmarkIndex(index, list(ids_by_item.values()))


def _search_leaks(broadcast_index: Broadcast, text: Column) -> Column:
    @F.arrow_udf(_LEAKS_SCHEMA)
    def search(texts: pa.Array) -> pa.Array:
        index, item_ids = broadcast_index.value
        leaks = [[] for _ in range(len(texts))]
        for text_slice in iter_text_slices(texts):
            for row, item, edits, end in index.search(*_hash_words(texts[text_slice])):
                leaks[text_slice.start + row] += [
                    (item_id, edits, end) for item_id in item_ids[item]
                ]
        return pa.array(leaks, pa.list_(_LEAK_ARROW_TYPE))

    return search(text)

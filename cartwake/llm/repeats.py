"""Remove long repeated substrings from a corpus using a distributed suffix array.

Suffixes are range-partitioned into buckets by sampled splitters. Each bucket is sorted in one task,
which makes equal substrings adjacent. A splitter is the last suffix of its bucket, so the next
bucket includes that splitter in its own sort to detect matches across the boundary.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    to_byte_buffer,
    changes,
    lengths_to_segment_ids,
    concat_ranges,
)
from cartwake.llm.columns import (
    null_to_max_id,
    with_working_columns,
    get_shuffle_partitions,
    utf8_bytes,
)
from cartwake.llm.exchange import PACKED_SCHEMA, pack_records, settle, unpack_records
from cartwake.llm.suffix_sort import (
    SPAN_DTYPE,
    Windows,
    merge_spans,
    multikey_quicksort,
)
from cartwake.operators.joins import lookup_join
from cartwake.workspace import distribute_package

MIN_REPEAT_BYTES = 100
# Target bytes of input text per bucket. Sorting a bucket takes about 30x this much memory.
BUCKET_BYTES = 3 << 20
# These two cap the sample size, and so the broadcast size. Ranges are subdivided for more buckets.
MAX_RANGES = 8192
SAMPLES_PER_RANGE = 32
_RUNS_PER_BLOCK = 80_000
_RUNS_PER_CUT = 1000
_SPANS_SCHEMA = "doc BIGINT, variant INT, start INT, end INT"
_REMOVAL_RESULT_SCHEMA = "kept BINARY, removed ARRAY<STRUCT<start: INT, end: INT>>"


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that has an earlier occurrence.

    Earlier means in a document with a smaller id, or at a lower offset in the same document.
    Substrings are matched against the original input and never cross documents. Adds ``removed``
    (the maximal byte spans, end exclusive), ``kept`` (the remaining bytes) and ``kept_text``, in
    which partially removed characters are replaced with U+FFFD.

    Null text is treated as empty, and null ids sort last. Rows with the same id and text count as
    one document and get the same result; other rows sharing an id are ordered by text hash.
    Texts of any length are scanned in full. Empty input returns an empty result.
    """
    distribute_package(docs.sparkSession)
    text = utf8_bytes(text_column)
    working_df, restore = with_working_columns(
        docs, doc=null_to_max_id(id_column), variant=F.hash(text), text=text
    )
    spans = _find_repeated_spans(
        working_df.select("doc", "variant", "text"), Windows(min_bytes), bucket_bytes
    )
    span_list = F.collect_list(F.struct("start", "end")).alias("spans")
    spans_per_doc = settle(spans).groupBy("doc", "variant").agg(span_list)
    removal_result = F.arrow_udf(_remove_spans, _REMOVAL_RESULT_SCHEMA)("text", "spans")
    return restore(
        lookup_join(working_df, spans_per_doc, ["doc", "variant"], "left").withColumn(
            "cut", removal_result
        ),
        removed=F.col("cut.removed"),
        kept=F.col("cut.kept"),
        kept_text=F.make_valid_utf8(F.col("cut.kept").cast("string")),
    )


class _RangeBounds:
    """Single-window range upper bounds. Each range is hashed by prefix into ``lanes`` buckets."""

    def __init__(self, windows: Windows, sample: np.ndarray, buckets_per_range: int):
        sample = sample.take(multikey_quicksort(windows.keys(sample)))
        _, prefix_ids, counts = np.unique(
            windows.leads(sample), return_inverse=True, return_counts=True
        )
        # Runs with a hot prefix get split into single windows, which take far more space.
        is_hot_prefix = counts[prefix_ids] >= 2 * SAMPLES_PER_RANGE
        is_quantile = np.arange(1, len(sample) + 1) % SAMPLES_PER_RANGE == 0
        self.windows = windows
        self.lanes = buckets_per_range
        self.runs = sample.compress(is_quantile | is_hot_prefix)
        self.leads, self.keys = windows.leads(self.runs), self._strings(self.runs)
        self.buckets = (len(self.runs) + 1) * buckets_per_range

    def _strings(self, runs: np.ndarray) -> np.ndarray:
        keys = self.windows.keys(runs)
        return keys.view(f"S{keys.shape[1]}").ravel()

    def before(self, bucket: int) -> np.ndarray:
        """Return the last suffix of the range preceding this bucket's range, if any."""
        return self.runs[: bucket // self.lanes][-1:]

    def deal(self, runs: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield packed batches that route every window of ``runs`` to its bucket."""
        prefixes = self.windows.leads(runs)
        range_ids = np.searchsorted(self.leads, prefixes)
        in_single_range = range_ids == np.searchsorted(self.leads, prefixes, "right")
        yield self._parcels(runs.compress(in_single_range), range_ids[in_single_range])
        boundary_runs = runs.compress(~in_single_range)
        for start in range(0, len(boundary_runs), _RUNS_PER_CUT):
            yield self._parcels(
                *self._cut(boundary_runs[start : start + _RUNS_PER_CUT])
            )

    def _cut(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split runs that share a splitter's prefix wherever their windows change range."""
        counts = runs["far"] - runs["near"] + 1
        run_ids = lengths_to_segment_ids(counts)
        offsets = concat_ranges(runs["near"], counts)
        single_windows = self.windows.narrowed(runs.take(run_ids), offsets, offsets)
        range_ids = np.searchsorted(self.keys, self._strings(single_windows))
        is_start = changes(run_ids, range_ids)
        near = offsets[is_start]
        far = offsets[np.roll(is_start, -1)]
        return (
            self.windows.narrowed(runs.take(run_ids[is_start]), near, far),
            range_ids[is_start],
        )

    def _parcels(self, runs: np.ndarray, range_ids: np.ndarray) -> pa.RecordBatch:
        first_word, second_word = (
            self.windows.leads(runs).view(np.uint64).reshape(-1, 2).T
        )
        sub_bucket = (
            (first_word * GOLDEN_RATIO_64 ^ second_word) * GOLDEN_RATIO_64
            >> np.uint64(32)
        ).astype(np.int64) % self.lanes
        return pack_records(runs, range_ids * self.lanes + sub_bucket)


def _sample_range_bounds(
    texts: DataFrame, windows: Windows, bucket_bytes: int
) -> Broadcast:
    last_start = F.octet_length("text").cast("long") - windows.length
    ((total_windows,),) = texts.agg(F.zeroifnull(F.sum(last_start + 1))).collect()
    num_buckets = max(
        math.ceil(total_windows / bucket_bytes), get_shuffle_partitions(texts)
    )
    buckets_per_range = math.ceil(num_buckets / MAX_RANGES)
    sample_size = math.ceil(num_buckets / buckets_per_range) * SAMPLES_PER_RANGE
    stride = F.lit(total_windows // sample_size + 1)
    first_start = F.pmod(F.xxhash64("doc", "variant"), stride)
    sample = (
        texts.where(first_start <= last_start)
        .withColumn("start", F.explode(F.sequence(first_start, last_start, stride)))
        .withColumn("text", F.substring("text", F.col("start") + 1, windows.length))
        .orderBy(F.xxhash64("doc", "variant", "start"))
        .limit(sample_size)
        .toArrow()
    )
    sampled_runs = [
        runs for batch in sample.to_batches() for runs in windows.runs(batch)
    ]
    splitters = _RangeBounds(
        windows,
        np.concatenate([np.empty(0, windows.run_type), *sampled_runs]),
        buckets_per_range,
    )
    return texts.sparkSession.sparkContext.broadcast(splitters)


def _blocks(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(map(len, buffer)) >= _RUNS_PER_BLOCK:
            block, buffer = np.concatenate(buffer), []
            yield block
    if buffer:
        yield np.concatenate(buffer)


def _find_repeated_spans(
    texts: DataFrame, windows: Windows, bucket_bytes: int
) -> DataFrame:
    """Return spans whose union covers exactly the repeated windows. Spans may overlap."""
    texts = texts.where(F.octet_length("text") >= windows.length)
    splitters = _sample_range_bounds(texts, windows, bucket_bytes)

    def partition_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(runs for batch in batches for runs in windows.runs(batch)):
            # Deduplicate map-side. Duplicates are shuffled only as spans, in negative buckets.
            block, duplicate_spans = windows.sort_distinct(block)
            duplicate_spans = merge_spans(duplicate_spans)
            yield pack_records(
                duplicate_spans,
                ~(
                    (duplicate_spans["doc"] ^ duplicate_spans["variant"])
                    % splitters.value.buckets
                ),
            )
            yield from splitters.value.deal(block)

    def find_bucket_spans(packed: pa.Table) -> pa.Table:
        bucket = packed["bucket"][0].as_py()
        if bucket < 0:
            spans = unpack_records(packed, SPAN_DTYPE)
        else:
            runs = [
                splitters.value.before(bucket),
                unpack_records(packed, windows.run_type),
            ]
            runs = np.concatenate(runs)
            runs, duplicate_spans = windows.sort_distinct(runs)
            spans = np.concatenate([duplicate_spans, windows.partial_repeats(runs)])
        return pa.table({name: spans[name] for name in SPAN_DTYPE.names})

    packed_df = texts.withColumn("start", F.lit(0)).mapInArrow(
        partition_runs, PACKED_SCHEMA
    )
    return packed_df.groupBy("bucket").applyInArrow(find_bucket_spans, _SPANS_SCHEMA)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = to_byte_buffer(texts)
    flat_spans = np.zeros(len(spans.flatten()), SPAN_DTYPE)
    flat_spans["doc"] = lengths_to_segment_ids(
        spans.value_lengths().fill_null(0).to_numpy()
    )
    flat_spans["start"], flat_spans["end"] = spans.flatten().flatten()
    merged = merge_spans(flat_spans)
    row = merged["doc"]
    start = merged["start"]
    end = merged["end"]

    split_points = np.column_stack([offsets[row] + start, offsets[row] + end]).ravel()
    kept_bytes = np.concatenate(np.split(data, split_points)[::2])
    span_offsets = np.searchsorted(row, np.arange(len(offsets)))
    kept_offsets = offsets - lengths_to_offsets(end - start)[span_offsets]
    buffers = [
        None,
        pa.py_buffer(kept_offsets.astype(np.int32)),
        pa.py_buffer(kept_bytes),
    ]
    kept = pa.Array.from_buffers(pa.binary(), len(texts), buffers)
    span_structs = pa.StructArray.from_arrays(
        [pa.array(start), pa.array(end)], ["start", "end"]
    )
    removed = pa.ListArray.from_arrays(span_offsets.astype(np.int32), span_structs)
    return pa.StructArray.from_arrays([kept, removed], ["kept", "removed"])

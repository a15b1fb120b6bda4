"""Utilities for exchanging NumPy arrays between tasks through the Spark shuffle."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from cartwake.llm.arrays import changes
from cartwake.llm.columns import get_shuffle_partitions
from cartwake.workspace import LoopState

PACKED_SCHEMA = "bucket BIGINT, parcel BINARY"
FAN_IN = 16
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settle(df: DataFrame, state: LoopState | None = None) -> DataFrame:
    """Materialize ``df`` to shared storage and eagerly clean up its shuffle files.

    Spark would otherwise keep those files until garbage collection triggers their cleanup. If
    ``state`` is given, ``df`` replaces the data previously saved in it.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_CLEANUP_SETTING)
    conf.set(_CLEANUP_SETTING, "true")
    try:
        return (state or LoopState()).save(df)
    finally:
        conf.set(_CLEANUP_SETTING, previous_value)


def _compress_array(array: np.ndarray) -> bytes:
    return zstandard.compress(array.tobytes(), 1)


def _decompress_array(payload: bytes, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(payload), dtype)


def pack_records(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack ``records`` into one compressed :data:`PACKED_SCHEMA` row per non-empty bucket.

    Each kilobyte of text produces tens of records. Shuffling them as individual rows would cost
    more than computing them.
    """
    order = np.argsort(buckets, kind="stable")
    starts = np.flatnonzero(changes(buckets[order]))
    payloads = [
        _compress_array(records.take(indices))
        for indices in np.split(order, starts)[1:]
    ]
    bucket_ids = buckets[order[starts]].astype(np.int64)
    return pa.record_batch(
        {"bucket": bucket_ids, "parcel": pa.array(payloads, pa.binary())}
    )


def unpack_records(packed: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Decompress rows produced by :func:`pack_records` into a single array of records."""
    buffers = (zstandard.decompress(payload.as_py()) for payload in packed["parcel"])
    return np.frombuffer(b"".join(buffers), dtype)


def sum_over_batches(
    df: DataFrame,
    map_batch: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays of fixed ``shape`` that ``map_batch`` produces for each record batch.

    Per-partition sums are combined by tree aggregation, so the driver collects only one array.
    """

    def make_aggregator(
        to_arrays: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    ) -> Callable:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for batch in batches:
                for array in to_arrays(batch):
                    total += array.reshape(shape)
            yield pa.record_batch({"total": [_compress_array(total)]})

        return sum_partition

    def decode_totals(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (
            _decompress_array(total.as_py(), np.float64) for total in batch["total"]
        )

    totals = df.mapInArrow(make_aggregator(map_batch), "total BINARY")
    num_tasks = max(get_shuffle_partitions(df), 2)
    while num_tasks > 1:
        num_tasks = math.ceil(num_tasks / FAN_IN)
        totals = totals.repartition(num_tasks).mapInArrow(
            make_aggregator(decode_totals), "total BINARY"
        )
    results = (
        _decompress_array(row.total, np.float64).reshape(shape)
        for row in totals.collect()
    )
    return sum(results, np.zeros(shape))

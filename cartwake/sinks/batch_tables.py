"""Parquet tables with exactly-once writes per batch id.

Each batch is written to a new segment (subdirectory), which is committed once Spark writes its
success marker. Failed writes are therefore invisible, replayed batches are skipped, and a job that
replays a batch can read the table as it was ``before`` it. Write cost scales with the batch, not
the table; to keep reads fast, every sixteen segments of one tier are compacted into one. Compacted
segments are partitioned, for example by day, so a batch can prune most of the history.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from cartwake.files import HadoopPath
from cartwake.operators.frames import to_struct_type, create_empty_df
from cartwake.operators.grouping import aggregate_by_key

# The batch that holds a table's initial rows. Streaming batch ids start at 0.
SEED_BATCH = -1
MERGE_FACTOR = 16
TOMBSTONE_COLUMN = "removed"

_BATCH = "batch_id"
_PARTITION_COLUMN = "division"
# Some clusters disable _SUCCESS markers, which would make every batch look uncommitted.
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

RowFilter = Callable[[DataFrame], DataFrame]


class _Segment(NamedTuple):
    """A subdirectory holding batches ``first`` to ``last``, inclusive."""

    first: int
    last: int
    name: str
    divisions: set[int]

    def covers(self, other: _Segment) -> bool:
        return self.first <= other.first and other.last < self.last


def _segments_to_compact(segments: list[_Segment], batch_id: int) -> list[_Segment]:
    """Return segments in the longest span of 16, 256, ... batches ended since the last write."""
    last_batch_id, span = segments[-1].last if segments else batch_id, 1
    while (batch_id + 1) // (span * MERGE_FACTOR) > (last_batch_id + 1) // (
        span * MERGE_FACTOR
    ):
        span *= MERGE_FACTOR
    return [
        segment
        for segment in segments
        if segment.first >= (last_batch_id + 1) // span * span
    ]


def hash_bucket(key: Column | str, num_buckets: int) -> Column:
    """Return a partition expression for tables that are looked up by ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(num_buckets))


def day_bucket(day_col: str, key: Column | str, num_buckets: int) -> Column:
    """Return a partition expression for tables that are looked up by day and ``key``."""
    return F.unix_date(day_col).cast("long") * num_buckets + hash_bucket(
        key, num_buckets
    )


class BatchTable:
    """A table to which each batch appends rows. Supports one writer at a time.

    ``partition_expr`` computes an integer partition value from a row. It must be the same for every
    version of a key and should have low cardinality within a batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_expr: Column | None = None,
    ):
        self.spark = spark
        self.schema = to_struct_type(schema)
        self._stored_schema = self.schema
        self._division = partition_expr
        self._folder = HadoopPath(spark, path)
        # Partition values of each committed segment; empty if the segment is unpartitioned.
        self._complete: dict[str, set[int]] = {}
        self._own_parts: list[_Segment] = []

    def last_batch(self) -> int | None:
        return max((segment.last for segment in self._parts()), default=None)

    def touched(self) -> Column:
        """Return an aggregate that collects distinct partition values to pass to :meth:`read`."""
        return F.collect_set(self._division)

    def read(
        self,
        before: int | None = None,
        narrow: RowFilter | None = None,
        divisions: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the latest snapshot of the table, or the snapshot ``before`` the current batch.

        ``narrow`` filters rows ahead of any shuffle. In a keyed table it sees every stored version
        of a key, so it must not keep an older version and drop a newer one. If the matching rows
        all lie in known partitions, pass those as ``divisions`` to enable partition pruning.
        """
        return self._visible(self._merged(self.versions(before, narrow, divisions)))

    def versions(
        self,
        before: int | None,
        narrow: RowFilter | None,
        divisions: Collection[int] | None,
    ) -> DataFrame:
        """Return the unmerged rows behind :meth:`read`, for callers that group by key anyway."""
        stored = self._scan(self._parts(before), divisions)
        return narrow(stored) if narrow else stored

    def versions_within(
        self, before: int | None, divisions: Collection[int]
    ) -> DataFrame:
        """Return :meth:`versions` for only the given partitions, even in unpartitioned segments."""
        in_list = ", ".join(map(str, divisions)) or "NULL"
        stored = self.versions(before, None, divisions).withColumn(
            _PARTITION_COLUMN, self._division
        )
        return stored.where(f"{_PARTITION_COLUMN} IN ({in_list})").drop(
            _PARTITION_COLUMN
        )

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed. Batch ids may have gaps."""
        segments = self._parts()
        if self._has(segments, batch_id):
            return
        stored = self._to_stored(rows, batch_id)
        to_compact = _segments_to_compact(segments, batch_id)
        if to_compact:
            stored = self._merged(self._scan(to_compact).unionByName(stored))
            if to_compact == segments:
                stored = self._purged(stored)
        first_batch_id = to_compact[0].first if to_compact else batch_id
        self._commit(
            stored, first_batch_id, batch_id, self._division if to_compact else None
        )
        self._free_parts_covered_by(segments)

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Atomically overwrite the table with ``rows``, unless the batch is already committed."""
        segments = self._parts()
        if not self._has(segments, batch_id):
            self._commit(self._to_stored(rows, batch_id), SEED_BATCH, batch_id)
            self._free_parts_covered_by(segments)

    def _to_stored(self, rows: DataFrame, batch_id: int) -> DataFrame:
        types = {
            field.name: field.dataType.simpleString() for field in self._stored_schema
        }
        return rows.selectExpr(
            *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in types.items())
        )

    def _merged(self, stored: DataFrame) -> DataFrame:
        return stored

    def _visible(self, merged: DataFrame) -> DataFrame:
        return merged

    def _purged(self, merged: DataFrame) -> DataFrame:
        """Return ``merged`` without tombstones."""
        return merged

    def _file_order(self) -> list[str]:
        return []

    def _has(self, segments: Sequence[_Segment], batch_id: int) -> bool:
        if segments and segments[-1].last > batch_id:
            raise RuntimeError(
                f"{self._folder.path} is at batch {segments[-1].last} but was given batch {batch_id}; "
                "it belongs to a job with another restart folder"
            )
        return bool(segments) and segments[-1].last == batch_id

    def _parts(self, before: int | None = None) -> list[_Segment]:
        """List the committed segments that together hold each batch exactly once, oldest first."""
        cached = self._complete
        self._complete = committed = {
            name: cached[name] if name in cached else self._divisions_in(name)
            for name in self._folder.names()
            if name in cached or (self._folder / name).is_complete()
        }
        segments = [
            _Segment(*map(int, name.split("_")[1:3]), name, committed[name])
            for name in committed
        ]
        segments = [
            segment for segment in segments if before is None or segment.last < before
        ]
        return sorted(
            segment
            for segment in segments
            if not any(other.covers(segment) for other in segments)
        )

    def _divisions_in(self, segment_name: str) -> set[int]:
        entries = (
            entry.partition("=") for entry in (self._folder / segment_name).names()
        )
        return {
            int(value) for column, _, value in entries if column == _PARTITION_COLUMN
        }

    def _scan(
        self, segments: Sequence[_Segment], divisions: Collection[int] | None = None
    ) -> DataFrame:
        paths = []
        for segment in segments:
            path = f"{self._folder.path}/{segment.name}"
            if divisions is None or not segment.divisions:
                paths.append(path)
            else:
                paths += (
                    f"{path}/{_PARTITION_COLUMN}={value}"
                    for value in segment.divisions & set(divisions)
                )
        if not paths:
            return create_empty_df(self.spark, self._stored_schema)
        return self.spark.read.schema(self._stored_schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _commit(
        self,
        stored: DataFrame,
        first_batch_id: int,
        last_batch_id: int,
        partition_expr: Column | None = None,
    ) -> None:
        segment = _Segment(
            first_batch_id,
            last_batch_id,
            f"batches_{first_batch_id}_{last_batch_id}_{uuid.uuid4().hex[:8]}",
            set(),
        )
        partition_columns = []
        if partition_expr is not None:
            partition_columns = [_PARTITION_COLUMN]
            stored = stored.withColumn(_PARTITION_COLUMN, partition_expr).hint(
                "rebalance", _PARTITION_COLUMN
            )
        if sort_columns := self._file_order():
            stored = stored.sortWithinPartitions(*partition_columns, *sort_columns)
        writer = stored.write.option(_SUCCESS_MARKER_SETTING, "true").partitionBy(
            *partition_columns
        )
        writer.parquet(f"{self._folder.path}/{segment.name}")
        self._own_parts.append(segment)

    def _free_parts_covered_by(self, earlier_segments: Sequence[_Segment]) -> None:
        """Delete segments written by this instance that an earlier batch has superseded.

        Segments superseded by the current batch are retained, because it may still be replayed.
        """
        for segment in list(self._own_parts):
            if any(other.covers(segment) for other in earlier_segments):
                (self._folder / segment.name).remove()
                self._own_parts.remove(segment)


class _KeyedTable(BatchTable):
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        partition_expr: Column | None = None,
    ):
        super().__init__(spark, path, schema, partition_expr)
        self.keys = list(keys)
        self.values = [name for name in self.schema.names if name not in keys]

    def _file_order(self) -> list[str]:
        # Lets Parquet skip most of a file when a read filters on the first key column.
        return self.keys[:1]


class UpsertTable(_KeyedTable):
    """A table that keeps the latest row for each key. Keys must be unique within a batch.

    A row whose optional boolean column ``removed`` is true is a tombstone that deletes its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        partition_expr: Column | None = None,
    ):
        super().__init__(spark, path, schema, keys, partition_expr)
        self._stored_schema = (
            StructType(list(self.schema))
            .add(TOMBSTONE_COLUMN, BooleanType())
            .add(_BATCH, LongType())
        )

    def changed_in(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by ``batch_id``, which must be the latest batch."""
        return self._visible(
            self._scan(self._parts()[-1:]).where(F.col(_BATCH) == batch_id)
        )

    def _to_stored(self, rows: DataFrame, batch_id: int) -> DataFrame:
        is_tombstone = (
            F.col(TOMBSTONE_COLUMN)
            if TOMBSTONE_COLUMN in rows.columns
            else F.lit(False)
        )
        versioned = rows.withColumns(
            {TOMBSTONE_COLUMN: is_tombstone, _BATCH: F.lit(batch_id)}
        )
        return super()._to_stored(versioned, batch_id)

    def _merged(self, stored: DataFrame) -> DataFrame:
        latest = (
            F.max_by(name, _BATCH).alias(name)
            for name in (*self.values, TOMBSTONE_COLUMN, _BATCH)
        )
        return aggregate_by_key(stored, self.keys, *latest)

    def _visible(self, merged: DataFrame) -> DataFrame:
        return self._purged(merged).select(*self.schema.names)

    def _purged(self, merged: DataFrame) -> DataFrame:
        return merged.where(~F.col(TOMBSTONE_COLUMN))


class TotalsTable(_KeyedTable):
    """A table of running aggregates across batches, with one row per key.

    Values are summed, unless ``combine`` maps a column to another aggregate such as ``F.min``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        partition_expr: Column | None = None,
        combine: Mapping[str, Callable[[str], Column]] | None = None,
    ):
        super().__init__(spark, path, schema, keys, partition_expr)
        self._combine = dict.fromkeys(self.values, F.sum) | dict(combine or {})

    def _merged(self, stored: DataFrame) -> DataFrame:
        totals = (combine(name).alias(name) for name, combine in self._combine.items())
        return stored.groupBy(*self.keys).agg(*totals).select(*self.schema.names)


class CheckpointedNumber:
    """An integer checkpointed across batches. It is encoded in a directory name, so reads and
    writes do not trigger a Spark job."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = HadoopPath(spark, path)
        self._own: list[HadoopPath] = []

    def before(self, batch_id: int) -> int | None:
        """Return the latest value checkpointed before ``batch_id``, if any."""
        earlier_entries = [
            entry for entry in self._saved().items() if entry[0] < batch_id
        ]
        return max(earlier_entries)[1] if earlier_entries else None

    def settle(self, value: int, batch_id: int) -> int:
        """Checkpoint and return ``value``. A replayed batch gets its previously saved value."""
        checkpoints = self._saved()
        if batch_id in checkpoints:
            return checkpoints[batch_id]
        self._own.append(self._folder / f"{batch_id}_{value}")
        self._own[-1].add_file("saved", b"")
        while len(self._own) > 2:
            self._own.pop(0).remove()
        return value

    def raise_to(self, value: int, batch_id: int) -> int:
        """Like :meth:`settle`, but for a value that never decreases, such as a watermark."""
        previous = self.before(batch_id)
        return self.settle(
            value if previous is None else max(value, previous), batch_id
        )

    def _saved(self) -> dict[int, int]:
        return dict(map(int, name.split("_")) for name in self._folder.names())

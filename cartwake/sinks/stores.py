"""Key-value stores that serve streaming results to dashboards and ad servers.

A store maps a ``store_key`` and a ``field`` to a string ``value``. A null value marks the field as
a set member, for both upserts and deletes. Streams publish absolute values, never increments, so
publishing a batch is idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import closing
from functools import partial
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from cartwake.sinks.batch_tables import TOMBSTONE_COLUMN, UpsertTable
from cartwake.workspace import distribute_package

ENTRY_SCHEMA = "store_key STRING, field STRING, value STRING"
COMMANDS_PER_PIPELINE = 1000


class KeyedStore(ABC):
    @abstractmethod
    def publish(self, entries: DataFrame, batch_id: int) -> None:
        """Upsert or delete ``(store_key, field, value, removed)`` entries, one row per field."""


class FolderStore(KeyedStore):
    """A store backed by a Parquet table."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, ENTRY_SCHEMA, ["store_key", "field"])

    def publish(self, entries: DataFrame, batch_id: int) -> None:
        self._table.write(entries, batch_id)

    def read(self) -> DataFrame:
        return self._table.read()


class RedisStore(KeyedStore):
    """A store backed by Redis hashes and sets, written by the executors in pipelined batches.

    ``connect`` returns a client with the interface of ``redis.Redis``. It is called once per task.
    """

    def __init__(self, connect: Callable[[], Any], connections: int = 16):
        self._connect = connect
        self._connections = connections

    @classmethod
    def from_url(cls, url: str) -> RedisStore:
        """Create a store for ``redis://host:port/db``. The executors need the ``redis`` package."""
        try:
            import redis
        except ImportError as error:
            raise ImportError(
                "publishing to Redis needs the 'redis' package"
            ) from error
        return cls(partial(redis.Redis.from_url, url, decode_responses=True))

    def publish(self, entries: DataFrame, batch_id: int) -> None:
        distribute_package(entries.sparkSession)
        df = entries.select("store_key", "field", "value", TOMBSTONE_COLUMN)
        df.repartition(self._connections, "field").foreachPartition(
            partial(_write_to_redis, self._connect)
        )

    def members_among(self, store_key: str, candidates_df: DataFrame) -> DataFrame:
        """Filter a single string column to members of a Redis set, with lookups per partition."""
        distribute_package(candidates_df.sparkSession)
        lookup = partial(_filter_set_members, self._connect, store_key)
        return candidates_df.coalesce(self._connections).mapInArrow(
            lookup, candidates_df.schema
        )


def _write_to_redis(connect: Callable[[], Any], entries: Iterator[Row]) -> None:
    with closing(connect()) as client:
        for chunk in batched(entries, COMMANDS_PER_PIPELINE):
            pipeline = client.pipeline(transaction=False)
            for store_key, field, value, is_deleted in chunk:
                if value is None:
                    (pipeline.srem if is_deleted else pipeline.sadd)(store_key, field)
                elif is_deleted:
                    pipeline.hdel(store_key, field)
                else:
                    pipeline.hset(store_key, field, value)
            pipeline.execute()


def _filter_set_members(
    connect: Callable[[], Any], store_key: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with closing(connect()) as client:
        for batch in batches:
            pipeline = client.pipeline(transaction=False)
            for chunk in batched(batch.column(0).to_pylist(), COMMANDS_PER_PIPELINE):
                pipeline.smismember(store_key, chunk)
            yield batch.filter(
                [bool(is_member) for reply in pipeline.execute() for is_member in reply]
            )


def open_store(spark: SparkSession, target: str) -> KeyedStore:
    """Resolve a Redis URL or directory path to a store."""
    if target.startswith(("redis://", "rediss://")):
        return RedisStore.from_url(target)
    return FolderStore(spark, target)

"""Base classes and helpers for streaming jobs: checkpoints, triggers and exactly-once batches."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartwake.operators.frames import union_with_missing_columns
from cartwake.operators.joins import lookup_join
from cartwake.sinks.batch_tables import RowFilter
from cartwake.sources.replay import Replay
from cartwake.workspace import cached, new_scratch_path

DEFAULT_TRIGGER = "3 seconds"
IMMEDIATE_TRIGGER = "0 seconds"
# Coalesce small batches, which would otherwise write a tiny file per state store partition.
MIN_ROWS_PER_TASK = 10_000

_AQE_CONFIG_KEY = "spark.sql.adaptive.enabled"
_STREAM_TAG_COLUMN = "_part"


class RunningJob:
    """Handle to a job's active streaming queries. As a context manager, stops them on exit."""

    def __init__(self) -> None:
        self.queries: list[StreamingQuery] = []

    def __enter__(self) -> RunningJob:
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    def catch_up(self) -> None:
        """Block until all currently available source data has been processed."""
        for query in self.queries:
            query.processAllAvailable()

    def play(self, *replays: Replay, until: datetime | None = None) -> None:
        """Advance all replays one batch at a time, to their end or the pause at ``until``."""
        self.catch_up()
        while pending_replays := [
            replay for replay in replays if replay.waiting(until)
        ]:
            for replay in pending_replays:
                replay.release()
            self.catch_up()

    def wait(self) -> None:
        """Block until any query terminates, and raise its exception if it failed."""
        while not any(query.awaitTermination(1) for query in self.queries):
            pass

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


class StreamJob(ABC):
    """A streaming job that stores its checkpoints, state and tables in ``folder``.

    Restarting a job with the same folder resumes it without data loss or duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "stream")

    @abstractmethod
    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by query name, ready to be started."""

    def prepare(self) -> None:
        """Run any setup required before the first batch. Called on every start."""

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def start(self, *streams: DataFrame, trigger: str = DEFAULT_TRIGGER) -> RunningJob:
        self.prepare()
        running_job = RunningJob()
        try:
            for name, writer in self.writers(*streams).items():
                writer.option("checkpointLocation", self.path(f"progress/{name}"))
                running_job.queries.append(
                    writer.trigger(processingTime=trigger).start()
                )
        except Exception:
            running_job.stop()
            raise
        return running_job

    def play(self, *replays: Replay) -> None:
        """Run the job over the remaining records in ``replays``, then stop it."""
        with self.start(
            *(replay.stream() for replay in replays), trigger=IMMEDIATE_TRIGGER
        ) as running_job:
            running_job.play(*replays)


class BatchedJob(StreamJob):
    """A job that runs in update mode and processes each micro-batch with ``foreachBatch``."""

    @abstractmethod
    def plan(self, stream: DataFrame) -> DataFrame:
        """Build the streaming plan. Its aggregates are running totals in Spark's state store."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write one batch's results. After a crash this is retried with the same batch."""

    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        output_stream = self.plan(*streams)
        return {
            "batches": output_stream.writeStream.outputMode("update").foreachBatch(
                self._handle
            )
        }

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            # count() forces full evaluation: the state store only commits if the whole batch is
            # computed, and `process` skips its writes when a batch is retried.
            num_partitions = 1 + batch.count() // MIN_ROWS_PER_TASK
            with _adaptive_execution(batch.sparkSession):
                self.process(batch.coalesce(num_partitions), batch_id)


@contextmanager
def _adaptive_execution(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable AQE to handle skew in a batch. Spark disables it for stateful streams."""
    previous_value = spark.conf.get(_AQE_CONFIG_KEY)
    spark.conf.set(_AQE_CONFIG_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_AQE_CONFIG_KEY, previous_value)


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Tag and union several streams so that their corresponding rows share a micro-batch.

    This gives a job both a batch's events and the running totals that they updated.
    """
    tagged_streams = (
        stream.toDF(*(f"{name}__{column}" for column in stream.columns)).withColumn(
            _STREAM_TAG_COLUMN, F.lit(name)
        )
        for name, stream in streams.items()
    )
    return union_with_missing_columns(tagged_streams)


def extract_stream(batch: DataFrame, name: str) -> DataFrame:
    """Return the rows of stream ``name`` from a batch produced by :func:`multiplex_streams`."""
    prefix = f"{name}__"
    columns = [column for column in batch.columns if column.startswith(prefix)]
    prefixed_df = batch.where(f"{_STREAM_TAG_COLUMN} = '{name}'").selectExpr(*columns)
    return prefixed_df.toDF(*(column.removeprefix(prefix) for column in columns))


def measure(rows: DataFrame, **aggregates: Column) -> Row:
    """Collect the batch statistics a job needs to plan its reads, in a single pass."""
    (stats,) = rows.agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    ).collect()
    return stats


def matching(rows: DataFrame, *join_keys: str) -> RowFilter:
    """Return a filter that semi-joins a stored table with ``rows`` on ``join_keys``."""
    distinct_keys = rows.select(*join_keys).distinct()
    return lambda stored_df: lookup_join(
        stored_df, distinct_keys, join_keys, "left_semi"
    )

"""The ad-click topic as a stream of ``record_id``, ``arrived_at`` and ``value``.

``start`` only applies to the first run. A job with a checkpoint resumes from it and catches up on
records that arrived while it was down.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.sinks.batch_tables import SEED_BATCH, BatchTable
from cartwake.sources.clicks import latest_arrival
from cartwake.sources.tables import AD_LOG, SCHEMAS

StartingOffsets = Literal["earliest", "latest"]

_OFFSET_BITS = 48


class Topic(Protocol):
    def stream(self, spark: SparkSession, checkpoint_dir: str) -> DataFrame:
        """Return the record stream for the job that checkpoints to ``checkpoint_dir``."""


def kafka_messages_to_records(messages_df: DataFrame) -> DataFrame:
    """Convert Kafka messages to records, deriving ``record_id`` from the partition and offset."""
    record_id = F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS) + F.col(
        "offset"
    )
    return messages_df.select(
        record_id.alias("record_id"),
        F.col("timestamp").alias("arrived_at"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("value"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka source. Requires Spark's Kafka connector and broker (``LogAppendTime``) timestamps."""

    servers: str
    name: str = AD_LOG
    start: StartingOffsets = "latest"
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.start,
            **self.options,
        }

    def stream(self, spark: SparkSession, checkpoint_dir: str) -> DataFrame:
        return kafka_messages_to_records(
            spark.readStream.load(format="kafka", **self.reader_options())
        )


@dataclass(frozen=True)
class FolderTopic:
    """A file stream source over a directory that receives Parquet files in arrival order."""

    path: str
    start: StartingOffsets = "earliest"
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession, checkpoint_dir: str) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[AD_LOG]).options(**self.options)
        records_df = reader.parquet(self.path, recursiveFileLookup=True)
        if self.start == "earliest":
            return records_df
        boundary_df = self._newest_at_first_start(spark, checkpoint_dir)
        start_time = latest_arrival(boundary_df)
        if start_time is None:
            return records_df
        recent_df = records_df.where(F.col("arrived_at") >= start_time)
        return recent_df.join(boundary_df.select("record_id"), "record_id", "left_anti")

    def _newest_at_first_start(
        self, spark: SparkSession, checkpoint_dir: str
    ) -> DataFrame:
        """Return the records that had the latest ``arrived_at`` when the job first started."""
        snapshot = BatchTable(
            spark,
            f"{checkpoint_dir}/first_start",
            "record_id BIGINT, arrived_at TIMESTAMP",
        )
        if snapshot.last_batch() is None:
            history_df = spark.read.schema(snapshot.schema).parquet(
                self.path, recursiveFileLookup=True
            )
            max_arrived_at = F.lit(latest_arrival(history_df))
            snapshot.write(
                history_df.where(F.col("arrived_at") == max_arrived_at), SEED_BATCH
            )
        return snapshot.read()

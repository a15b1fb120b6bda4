"""Ingest the raw ad-click stream into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cartwake.functions.utc import DAY, MICROS_PER_SECOND, micros_between
from cartwake.operators.frames import to_struct_type
from cartwake.sinks.batch_tables import BatchTable
from cartwake.sources.clicks import CLICK_FIELDS, parse_clicks, rejected_records
from cartwake.sources.replay import Replay
from cartwake.streaming.job import BatchedJob, StreamJob

TEXT_COLUMNS = "area STRING, city STRING, user_id STRING, ad_id STRING"
REJECT_SCHEMA = "record_id BIGINT, arrived_at TIMESTAMP, value STRING, reason STRING"

CLOCK_TOLERANCE = DAY
# Clock skew can go in either direction, so the delay is twice the tolerance. The extra second is
# needed because Spark also drops rows that are exactly on the watermark.
CLICK_WATERMARK = f"{2 * CLOCK_TOLERANCE + 1} seconds"


def plausible_clicks(records: DataFrame) -> DataFrame:
    """Return the parsed clicks whose event time is within a day of their arrival time.

    Device clocks can be a year off. Excluding those clicks ensures that ``CLICK_WATERMARK`` never
    drops a row.
    """
    clock_skew = F.abs(micros_between("ts", "arrived_at"))
    return parse_clicks(records).where(
        clock_skew <= CLOCK_TOLERANCE * MICROS_PER_SECOND
    )


class ClickIngest(StreamJob):
    """Appends clicks to a table partitioned by day, and invalid records to a quarantine table."""

    SCHEMA = f"""record_id BIGINT, ts TIMESTAMP, click_day DATE, click_minute TIMESTAMP,
                 {TEXT_COLUMNS}"""

    def writers(self, records: DataFrame) -> dict[str, DataStreamWriter]:
        writers = {
            "clicks": parse_clicks(records).writeStream.partitionBy("click_day"),
            "quarantine": rejected_records(records).writeStream,
        }
        return {
            name: writer.format("parquet").option("path", self.path(name))
            for name, writer in writers.items()
        }

    def clicks(self) -> DataFrame:
        schema = to_struct_type(self.SCHEMA)
        return (
            self.spark.read.schema(schema)
            .parquet(self.path("clicks"))
            .select(*schema.names)
        )

    def quarantine(self) -> DataFrame:
        return self.spark.read.schema(REJECT_SCHEMA).parquet(self.path("quarantine"))


class ClickDeduplication(BatchedJob):
    """Appends deduplicated clicks, evicting state for clicks too old to be redelivered.

    Uses an aggregation because streaming ``dropDuplicates`` has no map-side partial aggregation
    and would shuffle every duplicate of a hot key to one task.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.clicks = BatchTable(
            spark, self.path("clicks"), f"ts TIMESTAMP, {TEXT_COLUMNS}"
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        return (
            plausible_clicks(stream)
            .withWatermark("ts", CLICK_WATERMARK)
            # On a stream this is the batch timestamp, which Spark checkpoints and reuses on retry.
            .withColumn("batch_time", F.current_timestamp())
            .groupBy(*CLICK_FIELDS)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.clicks.write(batch.where("is_new"), batch_id)


def ad_click_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw ad-click stream into a typed click table, quarantining invalid records."""
    job = ClickIngest(spark)
    job.play(Replay.of_ad_log(spark, data_dir))
    return job.clicks()


def stream_click_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the click stream so that each click is emitted once."""
    job = ClickDeduplication(spark)
    job.play(Replay.of_ad_log(spark, data_dir))
    return job.clicks.read()

"""Detect per-user click bursts, including those still in progress."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.functions.utc import HOUR, MINUTE, from_micros, shift_time, time_bucket
from cartwake.operators.intervals import sessionize_intervals
from cartwake.sinks.batch_tables import (
    TOMBSTONE_COLUMN,
    BatchTable,
    CheckpointedNumber,
    UpsertTable,
)
from cartwake.sources.replay import Replay
from cartwake.streaming.ingest import CLOCK_TOLERANCE, plausible_clicks
from cartwake.streaming.job import BatchedJob, matching, measure
from cartwake.workspace import cached

CLEANUP_INTERVAL = 6 * HOUR
_BURST_SCHEMA = """user_id STRING, started_at TIMESTAMP, ended_at TIMESTAMP, click_count BIGINT,
           ads ARRAY<STRING>"""


class ClickBursts(BatchedJob):
    """Sessionizes each user's clicks, with at most ``gap_seconds`` between consecutive clicks.

    Spark's session windows would emit a session only after the watermark, two days later. This job
    instead merges each batch into the stored sessions it could extend, so a late click can also
    merge two sessions. Every few hours, sessions that can no longer be extended are evicted from
    state: bursts are appended to a table that batches never read, and the rest are discarded.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        gap_seconds: int = MINUTE,
        min_clicks: int = 10,
    ):
        super().__init__(spark, folder)
        self._gap = gap_seconds
        self._min_clicks = min_clicks
        self.open_runs = UpsertTable(
            spark, self.path("open"), _BURST_SCHEMA, ["started_at", "user_id"]
        )
        self._closed = BatchTable(spark, self.path("closed"), _BURST_SCHEMA)
        self._now = CheckpointedNumber(spark, self.path("now"))

    def plan(self, stream: DataFrame) -> DataFrame:
        return plausible_clicks(stream).select("user_id", "ts", "ad_id", "arrived_at")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        min_event_micros, max_arrival_seconds = measure(
            batch,
            earliest=F.unix_micros(F.min("ts")),
            arrival=F.unix_seconds(F.max("arrived_at")),
        )
        if max_arrival_seconds is None:
            return
        prev_stream_time = self._now.before(batch_id)
        stream_time = self._now.raise_to(max_arrival_seconds, batch_id)

        # Clicks in the same `gap_seconds` bucket always share a session, so pre-aggregate them.
        # This reduces even a hot user to one row per bucket before the sort.
        partial_sessions = batch.groupBy(
            "user_id", time_bucket("ts", self._gap).alias("span")
        ).agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            F.count("*").alias("click_count"),
            F.collect_set("ad_id").alias("ads"),
        )
        if (
            prev_stream_time is None
            or prev_stream_time // CLEANUP_INTERVAL < stream_time // CLEANUP_INTERVAL
        ):
            self._sweep(
                self._merge(partial_sessions, self.open_runs.read(before=batch_id)),
                stream_time,
                batch_id,
            )
        else:
            can_merge = F.col("ended_at") >= shift_time(
                F.lit(from_micros(min_event_micros)), -self._gap
            )
            filter_by_user = matching(batch, "user_id")
            stored_sessions = self.open_runs.read(
                batch_id, lambda df: filter_by_user(df.where(can_merge))
            )
            self.open_runs.write(
                self._merge(partial_sessions, stored_sessions), batch_id
            )

    def bursts(self) -> DataFrame:
        """Return the open and closed sessions with at least ``min_clicks`` clicks."""
        sessions = self.open_runs.read(narrow=lambda df: df.where(self._is_burst()))
        sessions = sessions.unionByName(self._closed.read())
        return sessions.withColumn("ad_count", F.size("ads").cast("long")).drop("ads")

    def _sweep(self, all_sessions: DataFrame, stream_time: int, batch_id: int) -> None:
        is_open = (
            F.unix_seconds("ended_at") >= stream_time - CLOCK_TOLERANCE - self._gap
        )
        with cached(all_sessions.where(~F.col(TOMBSTONE_COLUMN))) as sessions:
            self._closed.write(sessions.where(~is_open & self._is_burst()), batch_id)
            self.open_runs.replace(sessions.where(is_open), batch_id)

    def _is_burst(self) -> Column:
        return F.col("click_count") >= self._min_clicks

    def _merge(
        self, partial_sessions: DataFrame, stored_sessions: DataFrame
    ) -> DataFrame:
        """Return merged sessions, plus a tombstone for each stored session whose start changed."""
        partial_sessions = partial_sessions.unionByName(
            stored_sessions, allowMissingColumns=True
        )
        stored_start = F.when(F.col("span").isNull(), F.col("started_at"))
        sessions = (
            sessionize_intervals(partial_sessions, ["user_id"], self._gap, "run_no")
            .groupBy("user_id", "run_no")
            .agg(
                F.min("started_at").alias("first_start"),
                F.collect_set(stored_start).alias("stored_starts"),
                F.max("ended_at").alias("ended_at"),
                F.sum("click_count").alias("click_count"),
                F.array_distinct(F.flatten(F.collect_set("ads"))).alias("ads"),
            )
        )
        start_times = F.array_union(F.array("first_start"), "stored_starts")
        return sessions.withColumn("started_at", F.explode(start_times)).withColumn(
            TOMBSTONE_COLUMN, F.col("started_at") != F.col("first_start")
        )


def stream_click_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect per-user bursts of ad clicks, long before the daily limit is reached."""
    job = ClickBursts(spark)
    job.play(Replay.of_ad_log(spark, data_dir))
    return job.bursts()

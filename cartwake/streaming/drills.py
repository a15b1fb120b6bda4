"""Simulate crashes, downtime, partition lag and blacklist updates on the archived ad log.

Each scenario runs an unmodified production job, so it can verify that the job handles that event
on a new cluster or file system.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.functions.utc import from_micros, parse_timestamp
from cartwake.operators.joins import with_membership_flag
from cartwake.plans.ads.counts import USER_DAY_AD
from cartwake.sinks.stores import FolderStore
from cartwake.sources.blacklist import OperatorBlacklist
from cartwake.sources.replay import Replay
from cartwake.sources.tables import AD_LOG, BLACKLIST, read_table
from cartwake.sources.topics import FolderTopic
from cartwake.streaming.app import RealtimeApp
from cartwake.streaming.blacklist import BlacklistFilterJob, ExternalBlacklistFilterJob
from cartwake.streaming.job import IMMEDIATE_TRIGGER, BatchedJob
from cartwake.streaming.totals import DailyAdTotals
from cartwake.workspace import materialize, new_scratch_path

CRASH_AT = parse_timestamp("2019-03-18 12:00")
BLACKLIST_CHANGED_AT = parse_timestamp("2019-03-18")
FIRST_START_AT = parse_timestamp("2019-03-11")
DOWNTIME = (parse_timestamp("2019-03-20"), parse_timestamp("2019-03-21"))
LAG_PERIODS_END_AT = (
    parse_timestamp("2019-03-18 12:00"),
    parse_timestamp("2019-03-31 23:50"),
)


class _FaultInjectingJob(BatchedJob):
    """Wraps a job and, when ``is_armed`` is set, raises after it has written a batch's results."""

    def __init__(self, job: BatchedJob):
        super().__init__(job.spark, job.folder)
        self._job = job
        self.is_armed = False
        self.has_crashed = False

    def prepare(self) -> None:
        self._job.prepare()

    def plan(self, stream: DataFrame) -> DataFrame:
        return self._job.plan(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._job.process(batch, batch_id)
        if self.is_armed:
            self.has_crashed = True
            raise RuntimeError(
                f"planned crash before the progress of batch {batch_id} is saved"
            )


def replay_until_crash(job: BatchedJob, replay: Replay, num_batches: int) -> None:
    """Replay ``num_batches`` batches, crashing between the last write and its checkpoint commit."""
    failing_job = _FaultInjectingJob(job)
    with failing_job.start(replay.stream(), trigger=IMMEDIATE_TRIGGER) as running_job:
        running_job.catch_up()
        try:
            for remaining in reversed(range(num_batches)):
                failing_job.is_armed = remaining == 0
                replay.release()
                running_job.catch_up()
        except StreamingQueryException:
            if not failing_job.has_crashed:
                raise


def realtime_restart_recovery(
    spark: SparkSession, data_dir: str, *, crash_at: datetime = CRASH_AT
) -> DataFrame:
    """Crash the click filter mid-batch, restart it, and return its crash-time and final counts."""

    def read_blacklist() -> DataFrame:
        return read_table(spark, data_dir, BLACKLIST)

    replay = Replay.of_ad_log(spark, data_dir, pauses=[crash_at])
    crashed_job = BlacklistFilterJob(spark, read_blacklist)
    replay_until_crash(crashed_job, replay, replay.waiting(until=crash_at))
    counters_at_crash = materialize(
        crashed_job.counters.read().withColumnRenamed("click_count", "count_at_stop")
    )

    restarted_job = BlacklistFilterJob(spark, read_blacklist, crashed_job.folder)
    restarted_job.play(replay)

    counters = restarted_job.counters.read().join(
        counters_at_crash, list(USER_DAY_AD), "left"
    )
    return with_membership_flag(
        counters, restarted_job.gate.bans.read(), ["user_id"], "is_banned"
    ).select(
        *USER_DAY_AD,
        F.zeroifnull("count_at_stop").alias("count_at_stop"),
        "click_count",
        "is_banned",
    )


def ad_stream_start_at_latest(
    spark: SparkSession,
    data_dir: str,
    *,
    first_start: datetime = FIRST_START_AT,
    downtime: tuple[datetime, datetime] = DOWNTIME,
) -> DataFrame:
    """Start a new consumer at the latest offset: it skips history but catches up after downtime."""
    downtime_start, downtime_end = downtime
    replay = Replay.of_ad_log(
        spark, data_dir, pauses=[first_start, downtime_start, downtime_end]
    )
    topic = FolderTopic(replay.topic_path, start="latest")
    folder = new_scratch_path(spark, "stream")
    for started_at, stopped_at in ((first_start, downtime_start), (downtime_end, None)):
        replay.release(replay.waiting(until=started_at))
        job = DailyAdTotals(spark, folder)
        with job.start(
            topic.stream(spark, folder), trigger=IMMEDIATE_TRIGGER
        ) as running_job:
            running_job.play(replay, until=stopped_at)
    return job.totals.read()


def ad_blacklist_live_reload(
    spark: SparkSession, data_dir: str, *, changed_at: datetime = BLACKLIST_CHANGED_AT
) -> DataFrame:
    """Populate the operator blacklist while the filter is running, and count the dropped clicks."""
    replay = Replay.of_ad_log(spark, data_dir, pauses=[changed_at])
    blacklist = OperatorBlacklist.create(spark, new_scratch_path(spark, "blacklist"))
    job = ExternalBlacklistFilterJob(spark, blacklist.read)
    with job.start(replay.stream(), trigger=IMMEDIATE_TRIGGER) as running_job:
        running_job.play(replay, until=changed_at)
        blacklist.add(read_table(spark, data_dir, BLACKLIST))
        running_job.play(replay)
    return job.totals.read()


def realtime_partitioned_topic(
    spark: SparkSession,
    data_dir: str,
    *,
    partitions: int = 3,
    period_ends: Sequence[datetime] = LAG_PERIODS_END_AT,
) -> DataFrame:
    """Run the real-time app on a topic where each partition lags the previous one by a period.

    Batches then overlap in arrival time. Returns the final contents of the store.
    """
    period_index = sum((F.col("arrived_at") >= end).cast("int") for end in period_ends)
    batch_index = period_index + F.pmod("record_id", F.lit(partitions))
    batch_boundaries = [
        from_micros(i * 1_000_000) for i in range(len(period_ends) + partitions)
    ]
    replay = Replay(
        read_table(spark, data_dir, AD_LOG),
        F.timestamp_seconds(batch_index),
        batch_boundaries,
    )
    store = FolderStore(spark, new_scratch_path(spark, "store"))
    RealtimeApp(spark, store, lambda: read_table(spark, data_dir, BLACKLIST)).play(
        replay
    )
    return store.read()

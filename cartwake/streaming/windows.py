"""Streaming jobs for windowed click counts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.concurrency import run_in_parallel
from cartwake.functions.utc import (
    HOUR,
    MINUTE,
    format_time_of_day,
    from_micros,
    shift_time,
)
from cartwake.operators.frames import create_empty_df, union_all
from cartwake.plans.ads.counts import (
    click_counts,
    first_trend_minute,
    hour_trends,
    roll_up_counts,
)
from cartwake.plans.ads.entries import trend_entries
from cartwake.sinks.batch_tables import (
    BatchTable,
    CheckpointedNumber,
    TotalsTable,
    UpsertTable,
)
from cartwake.sinks.stores import FolderStore, KeyedStore
from cartwake.sources.clicks import last_arrival, latest_arrival, parse_clicks
from cartwake.sources.replay import Replay
from cartwake.streaming.ingest import CLICK_WATERMARK, TEXT_COLUMNS, plausible_clicks
from cartwake.streaming.job import BatchedJob, measure
from cartwake.workspace import new_scratch_path


class TrendWindow:
    """Click counts per ad and minute, from the start of the trailing one-hour window onward.

    The window ends at the latest broker timestamp seen, so device clock skew cannot advance it
    and a batch from a lagging partition cannot move it back. Counts for future minutes are
    retained until the window reaches them.
    """

    _KEY = ("ad_id", "click_minute")

    def __init__(self, spark: SparkSession, path: str):
        schema = "ad_id STRING, click_minute TIMESTAMP, click_count BIGINT"
        self.minutes = BatchTable(spark, f"{path}/minutes", schema)
        self._now = CheckpointedNumber(spark, f"{path}/now")

    def advance(
        self, arrival_micros: int | None, clicks: DataFrame, batch_id: int
    ) -> DataFrame:
        """Advance to a batch's :func:`last_arrival`, count ``clicks``, and return store entries."""
        if arrival_micros is None:
            return trend_entries(
                create_empty_df(clicks.sparkSession, "ad_id STRING, trend STRING")
            )
        window_end = F.lit(from_micros(self._now.raise_to(arrival_micros, batch_id)))
        prev_counts = self.minutes.read(before=batch_id)
        new_counts = clicks.select(*self._KEY, F.lit(1).alias("click_count"))
        retained = new_counts.unionByName(prev_counts).where(
            F.col("click_minute") >= first_trend_minute(window_end)
        )
        self.minutes.replace(roll_up_counts(retained, self._KEY), batch_id)
        trends = hour_trends(self.minutes.read(), window_end)
        return trend_entries(
            trends.join(prev_counts.select("ad_id").distinct(), "ad_id", "full")
        )


class LastHourTrend(BatchedJob):
    """Publishes each ad's clicks per minute over the last hour, and removes inactive ads."""

    def __init__(
        self, spark: SparkSession, store: KeyedStore, folder: str | None = None
    ):
        super().__init__(spark, folder)
        self._store = store
        self.window = TrendWindow(spark, self.path("trend"))

    def plan(self, stream: DataFrame) -> DataFrame:
        return stream

    def process(self, batch: DataFrame, batch_id: int) -> None:
        (arrival_micros,) = measure(batch, arrival=last_arrival())
        self._store.publish(
            self.window.advance(arrival_micros, parse_clicks(batch), batch_id), batch_id
        )


class ArrivalHourTrend(BatchedJob):
    """Counts the clicks that arrived in the last hour, by ad and event-time minute.

    Counts are updated incrementally: each batch adds new clicks and subtracts expired ones
    instead of recomputing the window. Expired arrivals are purged once per clock hour.
    """

    _KEY = ("ad_id", "minute_label")

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        schema = "ad_id STRING, minute_label STRING, click_count BIGINT, arrived_at TIMESTAMP"
        self.arrivals = BatchTable(spark, self.path("arrivals"), schema)
        # In this table, `arrived_at` stores the window end and is the same in every row.
        self._counts = BatchTable(spark, self.path("counts"), schema)

    def plan(self, stream: DataFrame) -> DataFrame:
        return stream

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if (window_end := latest_arrival(batch)) is None:
            return
        prev_counts = self._counts.read(before=batch_id)
        prev_end = latest_arrival(prev_counts)
        window_end = max(window_end, prev_end or window_end)
        clicks = parse_clicks(batch.where(self._in_hour_until(window_end)))
        minute_label = format_time_of_day("ts").alias("minute_label")
        new_arrivals = click_counts(clicks, ["ad_id", minute_label, "arrived_at"])
        prev_arrivals = self.arrivals.read(before=batch_id).where(
            self._in_hour_until(prev_end)
        )
        expired = prev_arrivals.where(~self._in_hour_until(window_end))
        count_dfs = [
            prev_counts,
            new_arrivals,
            expired.withColumn("click_count", -F.col("click_count")),
        ]
        totals = roll_up_counts(union_all(count_dfs), self._KEY).where(
            F.col("click_count") > 0
        )
        self._counts.replace(
            totals.withColumn("arrived_at", F.lit(window_end)), batch_id
        )

        if (
            prev_end is not None
            and prev_end.timestamp() // HOUR == window_end.timestamp() // HOUR
        ):
            self.arrivals.write(new_arrivals, batch_id)
        else:
            retained = prev_arrivals.where(self._in_hour_until(window_end))
            self.arrivals.replace(new_arrivals.unionByName(retained), batch_id)

    def counts(self) -> DataFrame:
        return self._counts.read().drop("arrived_at")

    @staticmethod
    def _in_hour_until(end: datetime | None) -> Column:
        return F.col("arrived_at") > end - timedelta(hours=1) if end else F.lit(False)


class SlidingHourCounts(BatchedJob):
    """Counts clicks per ad in one-hour windows that slide every ten minutes.

    Spark evicts a window's state after the watermark passes it, when no valid click can update it.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        schema = "ad_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, click_count BIGINT"
        self.windows = UpsertTable(
            spark, self.path("windows"), schema, ["window_start", "ad_id"]
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        clicks = plausible_clicks(stream).withWatermark("ts", CLICK_WATERMARK)
        return click_counts(
            clicks, ["ad_id", F.window("ts", "60 minutes", "10 minutes")]
        ).select(
            "ad_id",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "click_count",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.windows.write(batch, batch_id)


class ClosingMinuteCounts(BatchedJob):
    """Counts clicks per area and minute, and writes those past the grace period to a side table.

    Lateness is based on each click's arrival time rather than a watermark, so it is independent
    of other clicks and batch sizes, and a closed window's on-time count never changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        grace_period: int = 10 * MINUTE,
    ):
        super().__init__(spark, folder)
        self._grace = grace_period
        self.counts = TotalsTable(
            spark,
            self.path("counts"),
            "area STRING, click_minute TIMESTAMP, on_time_count BIGINT, late_count BIGINT",
            ["click_minute", "area"],
        )
        self.late_clicks = BatchTable(
            spark,
            self.path("late_clicks"),
            f"record_id BIGINT, arrived_at TIMESTAMP, ts TIMESTAMP, {TEXT_COLUMNS}",
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        closes_at = shift_time("click_minute", MINUTE + self._grace)
        return parse_clicks(stream).withColumn(
            "is_late", F.col("arrived_at") >= closes_at
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(*self.counts.keys).agg(
            F.count_if(~F.col("is_late")).alias("on_time_count"),
            F.count_if("is_late").alias("late_count"),
        )
        run_in_parallel(
            self.spark,
            lambda: self.counts.write(counts, batch_id),
            lambda: self.late_clicks.write(batch.where("is_late"), batch_id),
        )


def ad_last_hour_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each ad's clicks per minute over the last hour as the stream advances."""
    store = FolderStore(spark, new_scratch_path(spark, "store"))
    LastHourTrend(spark, store).play(Replay.of_ad_log(spark, data_dir))
    minute_counts = F.from_json("value", "ARRAY<MAP<STRING, BIGINT>>")
    total = F.aggregate(
        minute_counts,
        F.lit(0).cast("long"),
        lambda acc, entry: acc + F.map_values(entry)[0],
    )
    return store.read().select(
        F.col("field").alias("ad_id"),
        total.alias("click_count"),
        F.col("value").alias("trend"),
    )


def ad_arrival_hour_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clicks that arrived in the last 60 minutes, including late events."""
    job = ArrivalHourTrend(spark)
    job.play(Replay.of_ad_log(spark, data_dir))
    return job.counts()


def stream_sliding_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return click counts per ad for every 60-minute sliding window."""
    job = SlidingHourCounts(spark)
    job.play(Replay.of_ad_log(spark, data_dir))
    return job.windows.read()


def stream_minute_counts_with_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late clicks per area and minute, with a ten-minute grace period."""
    job = ClosingMinuteCounts(spark)
    job.play(Replay.of_ad_log(spark, data_dir))
    return job.counts.read()

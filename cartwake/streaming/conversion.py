"""Daily page conversion on the action stream, exact even with late or out-of-order events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.concurrency import run_in_parallel
from cartwake.functions.utc import HOUR, MINUTE, time_bucket, utc_day
from cartwake.operators.frames import create_literal_df
from cartwake.operators.timeline import Timeline
from cartwake.plans.facts import SESSION_ORDER, session_rows
from cartwake.plans.reports import PURCHASE_PATH
from cartwake.plans.reports.pages import flow_label, path_steps
from cartwake.sinks.batch_tables import BatchTable, TotalsTable, hash_bucket
from cartwake.sources.replay import Replay
from cartwake.streaming.job import BatchedJob, matching, measure

TIME_BUCKET_SECONDS = 10 * MINUTE
SESSION_BUCKETS = 256
_SESSION_SPAN_KEY = ("session_id", "span")
_VISIT_COLUMNS = (*SESSION_ORDER, "page_id")


class DailyPageConversion(BatchedJob):
    """Maintains daily visit and page transition counts for each funnel step in ``path``.

    A late visit can fall between two others and invalidate their transition. Each batch therefore
    counts its sessions' neighbouring visits with and without the new rows, and adds the delta to
    the totals. The neighbours are all visits in the ten-minute buckets where the session has a new
    row, plus the first and last visit of its other buckets. Any miscount between those boundary
    visits is the same in both counts and cancels out. Visits are partitioned by hour and bucket
    boundaries by session hash, so a batch reads only the partitions it affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        path: Sequence[int] = PURCHASE_PATH,
    ):
        super().__init__(spark, folder)
        self._steps = create_literal_df(
            spark, path_steps(path), "from_page BIGINT, to_page BIGINT"
        )
        key_schema = "session_id STRING, span BIGINT"
        visit_schema = "action_time TIMESTAMP, action_id BIGINT, page_id BIGINT"
        self._visits = BatchTable(
            spark,
            self.path("visits"),
            f"{key_schema}, {visit_schema}",
            time_bucket("action_time", HOUR),
        )
        self._span_ends = TotalsTable(
            spark,
            self.path("span_ends"),
            f"{key_schema}, first STRUCT<{visit_schema}>, last STRUCT<{visit_schema}>",
            _SESSION_SPAN_KEY,
            hash_bucket("session_id", SESSION_BUCKETS),
            combine={"first": F.min, "last": F.max},
        )
        self._totals = TotalsTable(
            spark,
            self.path("totals"),
            "action_day DATE, flow STRING, visit_count BIGINT, jump_count BIGINT",
            ["action_day", "flow"],
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        page_visits = stream.where(F.col("page_id").isNotNull())
        return session_rows(
            page_visits,
            "page_id",
            time_bucket("action_time", TIME_BUCKET_SECONDS).alias("span"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        visit = F.struct(*_VISIT_COLUMNS)
        boundary_visits = batch.groupBy(*_SESSION_SPAN_KEY).agg(
            F.min(visit).alias("first"), F.max(visit).alias("last")
        )
        neighbouring_visits = self._nearby_visits(batch, batch_id)
        run_in_parallel(
            self.spark,
            lambda: self._totals.write(
                self._difference(batch, neighbouring_visits), batch_id
            ),
            lambda: self._visits.write(batch, batch_id),
            lambda: self._span_ends.write(boundary_visits, batch_id),
        )

    def conversion(self) -> DataFrame:
        return self._totals.read().withColumn(
            "rate", F.col("jump_count") / F.col("visit_count")
        )

    def _nearby_visits(self, batch: DataFrame, batch_id: int) -> DataFrame:
        hour_partitions, session_buckets = measure(
            batch, hours=self._visits.touched(), buckets=self._span_ends.touched()
        )
        boundary_visits = self._span_ends.read(
            batch_id, matching(batch, "session_id"), session_buckets
        )
        return self._visits.read(
            batch_id, matching(batch, *_SESSION_SPAN_KEY), hour_partitions
        ).unionByName(
            boundary_visits.select(
                *_SESSION_SPAN_KEY, F.inline(F.array("first", "last"))
            )
        )

    def _difference(
        self, batch: DataFrame, neighbouring_visits: DataFrame
    ) -> DataFrame:
        sign = F.col("sign")
        signed_visits = neighbouring_visits.withColumn(
            "sign", F.explode(F.lit([-1, 1]))
        ).unionByName(batch.withColumn("sign", F.lit(1)))
        visits = Timeline.of(
            signed_visits, ["session_id", "sign"], SESSION_ORDER, ["page_id"]
        ).frame()
        transition_delta = F.when(
            F.col("next.page_id") == F.col("to_page"), sign
        ).otherwise(0)
        return (
            visits.join(self._steps, F.col("page_id") == F.col("from_page"))
            .groupBy(utc_day("action_time").alias("action_day"), flow_label())
            .agg(
                F.sum(sign).alias("visit_count"),
                F.sum(transition_delta).alias("jump_count"),
            )
        )


def stream_daily_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute daily purchase funnel conversion from the action stream."""
    job = DailyPageConversion(spark)
    job.play(Replay.of_actions(spark, data_dir))
    return job.conversion()

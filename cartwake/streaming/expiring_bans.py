"""Temporary user bans that expire after a day by default."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwake.concurrency import run_in_parallel
from cartwake.functions.utc import DAY, shift_time
from cartwake.operators.joins import lookup_join
from cartwake.operators.ranking import RANK, top_n_per_group
from cartwake.plans.ads.abuse import DAILY_CLICK_LIMIT
from cartwake.plans.ads.counts import USER_DAY_AD, click_counts
from cartwake.sinks.batch_tables import TotalsTable, day_bucket, hash_bucket
from cartwake.sources.clicks import parse_clicks
from cartwake.sources.replay import Replay
from cartwake.streaming.blacklist import USER_BUCKETS
from cartwake.streaming.job import (
    BatchedJob,
    multiplex_streams,
    matching,
    measure,
    extract_stream,
)
from cartwake.workspace import LoopState, cached

_ARRIVAL_ORDER = ("arrived_at", "record_id")
_BAN_TYPE = "STRUCT<arrived_at: TIMESTAMP, record_id: BIGINT, ad_id: STRING>"


def _ban_struct() -> Column:
    """Build the ban struct a click would trigger, so bans and clicks compare in arrival order."""
    return F.struct(*_ARRIVAL_ORDER, "ad_id")


class ExpiringBanFilter(BatchedJob):
    """Bans a user for ``duration`` seconds each time a click count reaches ``limit``.

    A ban resets all the user's counts, so each ban depends on the previous one. Each batch
    iteratively finds the next ban for all users at once until none remain; a batch shorter than a
    ban needs at most two iterations. A user's clicks are never all shuffled to a single task.

    Counts for users who were never banned are running totals in Spark's state store. Only the
    counts since a ban are stored in a table. Each batch reads only the bans for its own users and
    the counts for its own days.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        limit: int = DAILY_CLICK_LIMIT,
        duration: int = DAY,
    ):
        super().__init__(spark, folder)
        self._limit = limit
        self._duration = duration
        self._bans = TotalsTable(
            spark,
            self.path("bans"),
            f"user_id STRING, ban {_BAN_TYPE}, dropped_count BIGINT",
            ["user_id", "ban"],
            hash_bucket("user_id", USER_BUCKETS),
        )
        self._counts_since_ban = TotalsTable(
            spark,
            self.path("counts_since_ban"),
            f"user_id STRING, click_day DATE, ad_id STRING, ban {_BAN_TYPE}, click_count BIGINT",
            [*USER_DAY_AD, "ban"],
            day_bucket("click_day", "user_id", USER_BUCKETS),
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        clicks = parse_clicks(stream).select(*USER_DAY_AD, *_ARRIVAL_ORDER)
        totals = click_counts(clicks, USER_DAY_AD)
        return multiplex_streams(
            clicks=clicks, full=totals.where(F.col("click_count") >= self._limit)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        clicks = extract_stream(batch, "clicks")
        ban_partitions, count_partitions = measure(
            clicks, users=self._bans.touched(), days=self._counts_since_ban.touched()
        )
        filter_by_user = matching(clicks, "user_id")
        previous_bans = self._bans.read(batch_id, filter_by_user, ban_partitions)
        previous_counts = self._counts_since_ban.read(
            batch_id, filter_by_user, count_partitions
        )
        state = LoopState()
        # A count since a ban cannot exceed the key's total, so only these clicks can trigger a ban.
        with cached(
            lookup_join(clicks, extract_stream(batch, "full"), USER_DAY_AD)
        ) as candidate_clicks:
            bans = self._bans_in_force(
                candidate_clicks, previous_bans, previous_counts, state
            )

        next_ban = F.lead("ban").over(Window.partitionBy("user_id").orderBy("ban"))
        ban_intervals = bans.select("user_id", "ban", next_ban.alias("next_ban"))
        clicks_since_ban = lookup_join(clicks, ban_intervals, ["user_id"]).where(
            (_ban_struct() >= F.col("ban"))
            & (F.col("next_ban").isNull() | (_ban_struct() < F.col("next_ban")))
        )
        dropped_counts = (
            clicks_since_ban.where(~self._is_free())
            .groupBy("user_id", "ban")
            .agg(F.count_if(_ban_struct() > F.col("ban")).alias("dropped_count"))
        )
        accepted_counts = click_counts(
            clicks_since_ban.where(self._is_free()), [*USER_DAY_AD, "ban"]
        )
        run_in_parallel(
            self.spark,
            lambda: self._bans.write(dropped_counts, batch_id),
            lambda: self._counts_since_ban.write(accepted_counts, batch_id),
        )
        state.discard()

    def bans(self) -> DataFrame:
        """Return every active or expired ban with its triggering click and dropped click count."""
        return self._bans.read().select(
            "ban.record_id",
            "user_id",
            "ban.ad_id",
            F.col("ban.arrived_at").alias("banned_at"),
            "dropped_count",
        )

    def _is_free(self) -> Column:
        """Return a predicate that is true if ``ban`` is null or expired when the click arrives."""
        expiry = shift_time("ban.arrived_at", self._duration)
        return F.col("ban").isNull() | (F.col("arrived_at") >= expiry)

    def _bans_in_force(
        self,
        candidate_clicks: DataFrame,
        previous_bans: DataFrame,
        counts_since_ban: DataFrame,
        state: LoopState,
    ) -> DataFrame:
        """Return each user's latest ban before the batch, plus all bans that start within it."""
        latest_bans = previous_bans.groupBy("user_id").agg(F.max("ban").alias("ban"))
        pending_clicks = lookup_join(candidate_clicks, latest_bans, ["user_id"], "left")
        new_bans = self._next_bans(
            pending_clicks, self._carried_counts(pending_clicks, counts_since_ban)
        )
        bans = latest_bans
        while True:
            combined_bans = bans.withColumn("is_new", F.lit(False)).unionByName(
                new_bans
            )
            bans, iteration_stats = state.save_measured(
                combined_bans, found=F.count_if("is_new")
            )
            if not iteration_stats["found"]:
                return bans
            new_bans = self._next_bans(
                lookup_join(candidate_clicks, bans.where("is_new"), ["user_id"])
            )

    def _carried_counts(
        self, pending_clicks: DataFrame, counts_since_ban: DataFrame
    ) -> DataFrame:
        """Return each candidate key's click count as of the start of the batch."""
        previous_totals = pending_clicks.groupBy(*USER_DAY_AD, "ban").agg(
            (F.max("click_count") - F.count("*")).alias("earlier_total")
        )
        initial_count = F.when(F.col("ban").isNull(), F.col("earlier_total")).otherwise(
            F.zeroifnull("click_count")
        )
        return previous_totals.join(
            counts_since_ban, [*USER_DAY_AD, "ban"], "left"
        ).select(*USER_DAY_AD, initial_count.alias("carried"))

    def _next_bans(
        self, pending_clicks: DataFrame, initial_counts: DataFrame | None = None
    ) -> DataFrame:
        """Find each user's first click after ``ban`` expires that brings a count to the limit."""
        eligible_clicks = pending_clicks.where(self._is_free()).select(
            *USER_DAY_AD, *_ARRIVAL_ORDER
        )
        ranked_clicks = top_n_per_group(
            eligible_clicks, USER_DAY_AD, _ARRIVAL_ORDER, self._limit
        )
        count = F.col(RANK)
        if initial_counts is not None:
            ranked_clicks = ranked_clicks.join(initial_counts, list(USER_DAY_AD))
            count = count + F.col("carried")
        return (
            ranked_clicks.where(count == self._limit)
            .groupBy("user_id")
            .agg(F.min(_ban_struct()).alias("ban"), F.lit(True).alias("is_new"))
        )


def stream_expiring_bans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ban users who reach the click limit for 24 hours and count the clicks each ban blocked."""
    job = ExpiringBanFilter(spark)
    job.play(Replay.of_ad_log(spark, data_dir))
    return job.bans()

"""Blacklist users who exceed the daily click threshold for an ad and filter out their clicks."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from cartwake.concurrency import run_in_parallel
from cartwake.operators.frames import union_with_missing_columns
from cartwake.operators.joins import lookup_join, with_membership_flag
from cartwake.plans.ads.abuse import DAILY_CLICK_LIMIT, arrival_slot
from cartwake.plans.ads.counts import USER_DAY_AD, click_counts
from cartwake.sinks.batch_tables import (
    SEED_BATCH,
    BatchTable,
    TotalsTable,
    UpsertTable,
    day_bucket,
    hash_bucket,
)
from cartwake.sources.clicks import parse_clicks
from cartwake.sources.replay import Replay
from cartwake.sources.tables import BLACKLIST, read_table
from cartwake.streaming.ingest import TEXT_COLUMNS
from cartwake.streaming.job import BatchedJob, matching, measure
from cartwake.streaming.triage import BanCandidatePrefilter, PrefilterResult

COUNTER_SCHEMA = "user_id STRING, click_day DATE, ad_id STRING, click_count BIGINT"
USER_BUCKETS = 16

# Returns the distinct users on the operator-managed blacklist at call time.
BlacklistReader = Callable[[], DataFrame]
# Returns the subset of the given users found on a list that cannot be read as a table.
UserLookup = Callable[[DataFrame], DataFrame]

# Sentinel ban slot for operator-blacklisted users, so that all their clicks are rejected.
_MIN_SLOT = -(2**63)


class FilterResult(NamedTuple):
    """Output of a :class:`ClickFilter` for one batch. ``writes`` must run before the batch ends."""

    accepted: DataFrame
    changed_counters: DataFrame
    changed_bans: DataFrame
    writes: tuple[Callable[[], None], ...]


class ClickFilter(Protocol):
    """Filters a click stream and maintains the counter and ban state needed to do so."""

    def measures(self) -> dict[str, Column]:
        """Return the aggregate expressions for the batch statistics :meth:`screen` requires."""

    def screen(
        self, events: DataFrame, batch_stats: Row, batch_id: int, /
    ) -> FilterResult:
        """Filter one batch. Must be idempotent when a batch is retried."""


class PermanentBanFilter:
    """Derives permanent bans from a click stream and drops banned users' clicks from it.

    Arrival time is bucketed into three-second slots. When an accepted click brings a user's count
    for one ad and day to ``limit``, the user is permanently banned from the next slot on. Results
    are therefore independent of batch size, and a click delivered late by a lagging partition is
    accepted if its arrival time precedes the ban. Operator bans apply for as long as the user is
    on the operator blacklist.

    Clicks are filtered before they are counted, so banned users do not increment the counters.
    Each batch reads only the counter partitions for its own days and user buckets.

    ``published`` looks up users in the external set that bans are published to, which operators
    may also add to. For users who are there because this filter banned them, that ban applies.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        listed: BlacklistReader,
        limit: int = DAILY_CLICK_LIMIT,
        published_lookup: UserLookup | None = None,
    ):
        self._listed = listed
        self._limit = limit
        self._published = published_lookup
        self.bans = TotalsTable(
            spark,
            f"{path}/bans",
            "user_id STRING, offence_slot BIGINT",
            ["user_id"],
            hash_bucket("user_id", USER_BUCKETS),
            combine={"offence_slot": F.min},
        )
        day_partition = day_bucket("click_day", "user_id", USER_BUCKETS)
        self.counters = UpsertTable(
            spark, f"{path}/counters", COUNTER_SCHEMA, USER_DAY_AD, day_partition
        )
        self._verdicts = BatchTable(
            spark,
            f"{path}/verdicts",
            f"{COUNTER_SCHEMA}, last_slot BIGINT, offence_slot BIGINT",
        )
        self._triage = BanCandidatePrefilter(f"{path}/watched", self.counters, limit)

    def measures(self) -> dict[str, Column]:
        return {"ban_divisions": self.bans.touched(), **self._triage.measures()}

    def screen(
        self, clicks: DataFrame, batch_stats: Row, batch_id: int
    ) -> FilterResult:
        """Persist the batch's filter decisions, then filter its clicks using only those decisions.

        This keeps retries idempotent even if the operator blacklist has changed in between.
        """
        clicks = clicks.withColumn("slot", arrival_slot())
        get_flagged_users = partial(self._flagged, clicks, batch_stats, batch_id)
        prefiltered = self._triage.split(
            clicks, get_flagged_users, batch_stats, batch_id
        )
        self._verdicts.replace(
            self._judge(self._evidence(prefiltered, batch_stats, batch_id)), batch_id
        )
        decisions = self._verdicts.read()
        self.counters.write(
            union_with_missing_columns([decisions, prefiltered.cleared_counters]),
            batch_id,
        )
        new_bans = decisions.select("user_id", "offence_slot").dropna().distinct()
        candidate_clicks = lookup_join(
            prefiltered.watched,
            decisions.select(*USER_DAY_AD, "last_slot"),
            USER_DAY_AD,
        )
        accepted = (
            candidate_clicks.where("slot <= last_slot")
            .drop("last_slot")
            .unionByName(prefiltered.cleared)
        )
        writes = (partial(self.bans.write, new_bans, batch_id),)
        return FilterResult(
            accepted, self.counters.changed_in(batch_id), new_bans, writes
        )

    def _flagged(self, clicks: DataFrame, batch_stats: Row, batch_id: int) -> DataFrame:
        """Return a superset of the batch's users banned by this filter or by an operator."""
        bans = self.bans.versions(batch_id, None, batch_stats.ban_divisions)
        banned_users = bans.select("user_id").union(self._listed().select("user_id"))
        if self._published is None:
            return banned_users
        return banned_users.union(self._published(clicks.select("user_id").distinct()))

    def _evidence(
        self, prefiltered: PrefilterResult, batch_stats: Row, batch_id: int
    ) -> DataFrame:
        """Union the ban candidates' click counts per key and slot, previous counts and bans."""
        clicks = prefiltered.watched
        filter_by_user = matching(prefiltered.watched, "user_id")

        def filter_to_candidates(stored_df: DataFrame) -> DataFrame:
            return filter_by_user(prefiltered.of_watched(stored_df))

        bans = self.bans.versions(
            batch_id, filter_to_candidates, batch_stats.ban_divisions
        )
        blacklisted_users = filter_to_candidates(self._listed().select("user_id"))
        if self._published is not None:
            users_without_ban = (
                clicks.select("user_id").distinct().join(bans, "user_id", "left_anti")
            )
            blacklisted_users = blacklisted_users.union(
                self._published(users_without_ban)
            )
        counters = self.counters.versions(
            batch_id, filter_to_candidates, batch_stats.counter_divisions
        )
        input_dfs = (
            click_counts(clicks, [*USER_DAY_AD, "slot"]),
            counters.select(*USER_DAY_AD, F.col("click_count").alias("earlier")),
            bans.withColumnRenamed("offence_slot", "banned_after"),
            blacklisted_users.withColumn("banned_after", F.lit(_MIN_SLOT)),
        )
        return union_with_missing_columns(input_dfs)

    def _judge(self, counts_and_bans: DataFrame) -> DataFrame:
        """Return the new count, last accepted slot and any ban slot per key with accepted clicks."""
        user_window = Window.partitionBy("user_id")
        running_window = Window.partitionBy(*USER_DAY_AD).orderBy("slot")
        slot, total = F.col("slot"), F.col("total")
        running_total = F.zeroifnull(F.max("earlier").over(running_window)) + F.sum(
            "click_count"
        ).over(running_window)
        reaches_limit = (total >= self._limit) & (
            total - F.col("click_count") < self._limit
        )
        return (
            counts_and_bans.withColumn(
                "banned_after", F.min("banned_after").over(user_window)
            )
            .where(F.coalesce(slot <= F.col("banned_after"), F.lit(True)))
            .withColumn("total", running_total)
            .withColumn(
                "offence_slot", F.min(F.when(reaches_limit, slot)).over(user_window)
            )
            .where(slot <= F.coalesce("offence_slot", slot))
            .groupBy(*USER_DAY_AD, "offence_slot")
            .agg(F.max(total).alias("click_count"), F.max(slot).alias("last_slot"))
        )


class BlacklistFilterJob(BatchedJob):
    """Runs a :class:`PermanentBanFilter`, storing the accepted clicks and their counters."""

    def __init__(
        self,
        spark: SparkSession,
        listed: BlacklistReader,
        folder: str | None = None,
        limit: int = DAILY_CLICK_LIMIT,
    ):
        super().__init__(spark, folder)
        self.gate = PermanentBanFilter(spark, self.path("gate"), listed, limit)
        self.counters = self.gate.counters
        self.accepted = BatchTable(
            spark,
            self.path("accepted"),
            f"record_id BIGINT, ts TIMESTAMP, {TEXT_COLUMNS}",
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        return parse_clicks(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        result = self.gate.screen(
            batch, measure(batch, **self.gate.measures()), batch_id
        )
        run_in_parallel(
            self.spark,
            partial(self.accepted.write, result.accepted, batch_id),
            *result.writes,
        )


class BlacklistDetection(BatchedJob):
    """Adds users who reach ``limit`` to a stored copy of ``blacklist`` without filtering clicks."""

    def __init__(
        self,
        spark: SparkSession,
        blacklist: DataFrame,
        folder: str | None = None,
        limit: int = DAILY_CLICK_LIMIT,
    ):
        super().__init__(spark, folder)
        self._initial = blacklist
        self._limit = limit
        self.blacklist = TotalsTable(
            spark,
            self.path("blacklist"),
            "user_id STRING, was_stored BOOLEAN, first_offence_day DATE",
            ["user_id"],
            combine={"was_stored": F.max, "first_offence_day": F.min},
        )

    def prepare(self) -> None:
        if self.blacklist.last_batch() is None:
            seed_columns = {"was_stored": F.lit(True), "first_offence_day": F.lit(None)}
            self.blacklist.write(self._initial.withColumns(seed_columns), SEED_BATCH)

    def plan(self, stream: DataFrame) -> DataFrame:
        counters = click_counts(parse_clicks(stream), USER_DAY_AD)
        return counters.where(F.col("click_count") >= self._limit)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        offenders = batch.groupBy("user_id").agg(
            F.lit(False).alias("was_stored"),
            F.min("click_day").alias("first_offence_day"),
        )
        self.blacklist.write(offenders, batch_id)


class ExternalBlacklistFilterJob(BatchedJob):
    """Counts the clicks accepted and dropped by a blacklist that is reloaded for every batch."""

    def __init__(
        self, spark: SparkSession, listed: BlacklistReader, folder: str | None = None
    ):
        super().__init__(spark, folder)
        self._listed = listed
        self.totals = TotalsTable(
            spark,
            self.path("totals"),
            "click_day DATE, ad_id STRING, kept_count BIGINT, dropped_count BIGINT",
            ["click_day", "ad_id"],
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        return parse_clicks(stream).select(*USER_DAY_AD)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        counts = (
            with_membership_flag(batch, self._listed(), ["user_id"], "is_listed")
            .groupBy("click_day", "ad_id")
            .agg(
                F.count_if(~F.col("is_listed")).alias("kept_count"),
                F.count_if("is_listed").alias("dropped_count"),
            )
        )
        self.totals.write(counts, batch_id)


def ad_blacklist_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add every user with 100 clicks on one ad in one day to the stored blacklist."""
    job = BlacklistDetection(spark, read_table(spark, data_dir, BLACKLIST))
    job.play(Replay.of_ad_log(spark, data_dir))
    return job.blacklist.read()


def ad_blacklist_feedback_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop banned users' clicks while updating the blacklist from the same stream."""
    job = BlacklistFilterJob(spark, lambda: read_table(spark, data_dir, BLACKLIST))
    job.play(Replay.of_ad_log(spark, data_dir))
    return job.accepted.read()

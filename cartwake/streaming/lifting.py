"""Streaming app that lets operators unban users while it runs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from cartwake.functions.utc import time_bucket
from cartwake.operators.frames import union_with_missing_columns
from cartwake.operators.joins import lookup_join, with_membership_flag
from cartwake.plans.ads.abuse import DAILY_CLICK_LIMIT, SLOT_SECONDS
from cartwake.plans.ads.counts import USER_DAY_AD, click_counts
from cartwake.plans.ads.entries import BLACKLIST_KEY, blacklist_entries
from cartwake.sinks.batch_tables import (
    SEED_BATCH,
    BatchTable,
    UpsertTable,
    day_bucket,
    hash_bucket,
)
from cartwake.sinks.stores import FolderStore, KeyedStore
from cartwake.sources.clicks import parse_records
from cartwake.sources.replay import Replay
from cartwake.sources.tables import AD_LOG, BAN_LIFTS, BLACKLIST, read_table
from cartwake.streaming.app import LiveApp
from cartwake.streaming.blacklist import COUNTER_SCHEMA, USER_BUCKETS, FilterResult
from cartwake.streaming.job import matching
from cartwake.streaming.triage import BanCandidatePrefilter, PrefilterResult
from cartwake.workspace import LoopState, new_scratch_path

_CLICK_COUNTS_SCHEMA = f"{COUNTER_SCHEMA}, dropped_count BIGINT"
# ``is_banned`` applies to all slots after ``changed_slot``.
_BAN_STATUS_SCHEMA = "is_banned BOOLEAN, changed_slot BIGINT"
_MIN_SLOT = -(2**63)


def union_unban_requests(records: DataFrame, unbans: DataFrame) -> DataFrame:
    """Union ad-log records and unban requests into the app's single input stream or log."""
    return union_with_missing_columns([records, unbans.select("lifted_at", "user_id")])


def event_time() -> Column:
    """Return the broker arrival time of a row from :func:`union_unban_requests`."""
    return F.coalesce("arrived_at", "lifted_at")


class RevocableBanFilter:
    """Filters clicks by ban status, given a time-ordered stream of clicks and unban requests.

    Each event is evaluated against the user's status at the start of its three-second slot, and
    status changes take effect in the next slot. A banned user's clicks are dropped until they are
    unbanned. Any other click increments a counter and bans the user if that counter is then at or
    above ``limit``. Unbanning does not reset counters.
    """

    def __init__(self, spark: SparkSession, path: str, limit: int = DAILY_CLICK_LIMIT):
        self._limit = limit
        self.standings = UpsertTable(
            spark,
            f"{path}/standings",
            f"user_id STRING, {_BAN_STATUS_SCHEMA}",
            ["user_id"],
            hash_bucket("user_id", USER_BUCKETS),
        )
        by_day = day_bucket("click_day", "user_id", USER_BUCKETS)
        self.counters = UpsertTable(
            spark, f"{path}/counters", _CLICK_COUNTS_SCHEMA, USER_DAY_AD, by_day
        )
        self._verdicts = BatchTable(
            spark,
            f"{path}/verdicts",
            f"{_CLICK_COUNTS_SCHEMA}, slot BIGINT, {_BAN_STATUS_SCHEMA}",
        )
        self._triage = BanCandidatePrefilter(f"{path}/watched", self.counters, limit)

    def measures(self) -> dict[str, Column]:
        return {"user_divisions": self.standings.touched(), **self._triage.measures()}

    def screen(self, events: DataFrame, metrics: Row, batch_id: int) -> FilterResult:
        events = events.withColumn("slot", time_bucket(event_time(), SLOT_SECONDS))
        read_flagged = partial(
            self.standings.versions, batch_id, None, metrics.user_divisions
        )
        split = self._triage.split(events, read_flagged, metrics, batch_id)
        self._store_verdicts(self._evidence(split, metrics, batch_id), batch_id)
        decisions = self._verdicts.read()
        counters = decisions.where("ad_id IS NOT NULL").groupBy(*USER_DAY_AD)
        counters = counters.agg(
            *(F.sum(name).alias(name) for name in self.counters.values)
        )
        changed_bans = decisions.where("slot = changed_slot").select(
            *self.standings.schema.names
        )
        changed_bans = changed_bans.distinct()
        self.counters.write(counters.unionByName(split.cleared_counters), batch_id)
        changed_counters = self.counters.changed_in(batch_id).where("click_count > 0")
        writes = (partial(self.standings.write, changed_bans, batch_id),)
        accepted_keys = decisions.where("click_count > 0").select(*USER_DAY_AD, "slot")
        accepted = lookup_join(
            split.watched, accepted_keys, accepted_keys.columns, "left_semi"
        )
        return FilterResult(
            accepted.unionByName(split.cleared), changed_counters, changed_bans, writes
        )

    def _evidence(
        self, split: PrefilterResult, metrics: Row, batch_id: int
    ) -> DataFrame:
        """Union per-slot click counts, unbans and stored counts, adding each user's ban status."""
        events = split.watched
        clicks = events.where("lifted_at IS NULL")
        unbans = events.where("lifted_at IS NOT NULL")

        def filter_to_click_keys(stored: DataFrame) -> DataFrame:
            return matching(clicks, *USER_DAY_AD)(split.of_watched(stored))

        inputs = (
            click_counts(clicks, [*USER_DAY_AD, "slot"]).withColumn(
                "dropped_count", F.lit(0)
            ),
            unbans.select("user_id", "slot", F.col("slot").alias("lift_slot"))
            .dropna()
            .distinct(),
            self.counters.read(
                batch_id, filter_to_click_keys, metrics.counter_divisions
            ),
            self.standings.read(
                batch_id, matching(events, "user_id"), metrics.user_divisions
            ),
        )
        ban_status = {
            "is_banned": F.coalesce(
                _over_user_window(F.max("is_banned")), F.lit(False)
            ),
            "changed_slot": F.coalesce(
                _over_user_window(F.max("changed_slot")), F.lit(_MIN_SLOT)
            ),
        }
        # The previous batch may have ended partway through the slot of an unban request.
        is_before_unban = ~F.col("is_banned") & (F.col("slot") <= F.col("changed_slot"))
        return _apply_bans(
            _mark_dropped(
                union_with_missing_columns(inputs).withColumns(ban_status),
                is_before_unban,
            )
        )

    def _store_verdicts(self, df: DataFrame, batch_id: int) -> None:
        """Resolve and store ban decisions. Only users unbanned after a new ban need more passes."""
        initial_state = LoopState()
        pending_state = LoopState()
        has_pending_unban = F.col("next_lift").isNotNull()
        first_pass, metrics = initial_state.save_measured(
            self._step(df), open=F.bool_or(has_pending_unban)
        )
        remaining = first_pass.where(has_pending_unban)
        while metrics["open"]:
            remaining, metrics = pending_state.save_measured(
                self._step(remaining), open=F.bool_or(has_pending_unban)
            )
        self._verdicts.replace(
            first_pass.where(~has_pending_unban).unionByName(remaining), batch_id
        )
        initial_state.discard()
        pending_state.discard()

    def _step(self, df: DataFrame) -> DataFrame:
        """Apply each banned user's next unban, then ban users at their next limit violation."""
        slot = F.col("slot")
        running_total = F.sum("click_count").over(
            Window.partitionBy(*USER_DAY_AD).orderBy(slot)
        )
        is_violation = (
            ~F.col("is_banned")
            & (slot > F.col("changed_slot"))
            & (running_total >= self._limit)
        )
        df = _toggle_ban_status(df, F.col("next_lift")).withColumn(
            "offence", F.when(is_violation, slot)
        )
        return _apply_bans(
            _toggle_ban_status(df, _over_user_window(F.min("offence"))).drop("offence")
        )


def _over_user_window(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy("user_id"))


def _apply_bans(df: DataFrame) -> DataFrame:
    """Find each banned user's next unban slot (``next_lift``) and drop their clicks through it."""
    is_ban_active = F.col("is_banned") & (F.col("slot") > F.col("changed_slot"))
    df = df.withColumn(
        "next_lift", _over_user_window(F.min(F.when(is_ban_active, F.col("lift_slot"))))
    )
    return _mark_dropped(
        df, is_ban_active & (F.col("slot") <= F.coalesce("next_lift", "slot"))
    )


def _mark_dropped(df: DataFrame, is_dropped: Column) -> DataFrame:
    newly_dropped = F.when(is_dropped, F.col("click_count")).otherwise(0)
    accepted = F.col("click_count") - newly_dropped
    dropped = F.col("dropped_count") + newly_dropped
    return df.withColumns({"click_count": accepted, "dropped_count": dropped})


def _toggle_ban_status(df: DataFrame, slot: Column) -> DataFrame:
    """Toggle the ban status where ``slot`` is not null, effective from the following slot."""
    is_banned = F.col("is_banned") != slot.isNotNull()
    changed_slot = F.coalesce(slot, "changed_slot")
    return df.withColumns({"is_banned": is_banned, "changed_slot": changed_slot})


class RevocableBanApp(LiveApp):
    """Streaming app that reads :func:`union_unban_requests`. Users on ``blacklist`` start banned.

    The store's blacklist mirrors the ban filter, so an unban removes a user from it regardless of
    who added them.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: KeyedStore,
        blacklist: DataFrame,
        folder: str | None = None,
        limit: int = DAILY_CLICK_LIMIT,
    ):
        super().__init__(spark, store, folder)
        self._initial = blacklist
        self.gate = RevocableBanFilter(spark, self.path("gate"), limit)

    def prepare(self) -> None:
        if self.gate.standings.last_batch() is None:
            self._store.publish(blacklist_entries(self._initial), SEED_BATCH)
            ban_status = {"is_banned": F.lit(True), "changed_slot": F.lit(_MIN_SLOT)}
            self.gate.standings.write(self._initial.withColumns(ban_status), SEED_BATCH)

    def plan(self, stream: DataFrame) -> DataFrame:
        records = stream.where("lifted_at IS NULL")
        unbans = stream.where("lifted_at IS NOT NULL")
        return union_unban_requests(parse_records(records), unbans)

    def blacklist_changes(
        self, filter_result: FilterResult, batch_id: int
    ) -> list[DataFrame]:
        users = filter_result.changed_bans
        return [
            blacklist_entries(users.where("is_banned")),
            blacklist_entries(users.where("NOT is_banned"), removed=True),
        ]


def ad_unban_and_recount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming app with unban requests and return the final counters and ban status."""
    store = FolderStore(spark, new_scratch_path(spark, "store"))
    app = RevocableBanApp(spark, store, read_table(spark, data_dir, BLACKLIST))
    log = union_unban_requests(
        read_table(spark, data_dir, AD_LOG), read_table(spark, data_dir, BAN_LIFTS)
    )
    app.play(Replay(log, event_time()))
    banned_users = store.read().where(F.col("store_key") == BLACKLIST_KEY)
    banned_users = banned_users.select(F.col("field").alias("user_id"))
    return with_membership_flag(
        app.gate.counters.read(), banned_users, ["user_id"], "is_banned"
    )

"""The streaming entry point: one query that bans abusive users and publishes real-time ad metrics.

::

    topic -> parse -> filter -+-> blacklist, and counters per user, day and ad
               |              +-> totals per day, area, city and ad -> top ads per day and area
           quarantine         +-> last hour's trend per ad
"""

from __future__ import annotations

import hashlib
from abc import abstractmethod
from collections.abc import Collection
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cartwake.concurrency import run_in_parallel
from cartwake.files import HadoopPath
from cartwake.operators.frames import union_all
from cartwake.operators.ranking import RANK
from cartwake.plans.ads import entries
from cartwake.plans.ads.abuse import DAILY_CLICK_LIMIT
from cartwake.plans.ads.counts import (
    DAY_AREA,
    DAY_AREA_CITY_AD,
    TOP_ADS,
    USER_DAY_AD,
    click_counts,
    ad_ranking_order,
    exclude_blacklisted,
)
from cartwake.sinks.batch_tables import BatchTable, CheckpointedNumber, UpsertTable
from cartwake.sinks.stores import FolderStore, KeyedStore, RedisStore
from cartwake.sources.clicks import (
    last_arrival,
    filter_clicks,
    filter_rejects,
    parse_records,
)
from cartwake.sources.replay import Replay
from cartwake.sources.tables import BLACKLIST, SCHEMAS, read_table
from cartwake.sources.topics import FolderTopic, Topic
from cartwake.streaming.blacklist import (
    COUNTER_SCHEMA,
    PermanentBanFilter,
    ClickFilter,
    BlacklistReader,
    FilterResult,
)
from cartwake.streaming.ingest import REJECT_SCHEMA
from cartwake.streaming.job import (
    DEFAULT_TRIGGER,
    IMMEDIATE_TRIGGER,
    BatchedJob,
    RunningJob,
    matching,
    measure,
)
from cartwake.streaming.leaders import TOP_ADS_SCHEMA, update_top_n
from cartwake.streaming.totals import CounterEntryBuilder
from cartwake.streaming.windows import TrendWindow
from cartwake.workspace import LoopState, new_scratch_path


class _LocationTotals:
    """Running click totals per day and location, and the rankings derived from them.

    Each click increments two daily totals: one keyed by ``area`` and ad, and one keyed by store
    field with a null area. Keys that collide on the same field are therefore aggregated up front.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.totals = UpsertTable(
            spark,
            f"{path}/totals",
            "click_day DATE, area STRING, item STRING, click_count BIGINT",
            [*DAY_AREA, "item"],
            F.unix_date("click_day"),
        )
        self._leaders = UpsertTable(
            spark,
            f"{path}/leaders",
            TOP_ADS_SCHEMA,
            [*DAY_AREA, RANK],
            F.unix_date("click_day"),
        )

    def add(
        self, clicks_df: DataFrame, days: Collection[int], batch_id: int
    ) -> DataFrame:
        """Add clicks to the totals and return store entries for the changed totals and rankings."""
        field = entries.store_field(DAY_AREA_CITY_AD).alias("item")
        grouping_keys = F.array(
            F.struct("area", F.col("ad_id").alias("item")),
            F.struct(F.lit(None).alias("area"), field),
        )
        # There are far fewer locations than clicks, so aggregate before building store fields.
        counts_state = LoopState()
        counts_df = counts_state.save(click_counts(clicks_df, DAY_AREA_CITY_AD))
        deltas_df = counts_df.select(
            "click_day", F.inline(grouping_keys), F.col("click_count").alias("added")
        )
        previous_df = self.totals.versions(
            batch_id, matching(deltas_df, "click_day", "item"), days
        )
        totals_df = (
            previous_df.unionByName(deltas_df, allowMissingColumns=True)
            .groupBy(*self.totals.keys)
            .agg(F.max("click_count").alias("earlier"), F.sum("added").alias("added"))
            .where("added > 0")
            .withColumn("click_count", F.zeroifnull("earlier") + F.col("added"))
        )
        self.totals.write(totals_df, batch_id)
        counts_state.discard()

        changed_df = self.totals.changed_in(batch_id)
        ad_totals_df = changed_df.where("area IS NOT NULL").withColumnRenamed(
            "item", "ad_id"
        )
        update_top_n(
            self._leaders,
            ad_totals_df,
            "ad_id",
            ad_ranking_order(),
            TOP_ADS,
            batch_id,
            days,
        )
        field_totals_df = changed_df.where("area IS NULL")
        count_entries_df = entries.counter_entries(
            entries.CITY_COUNTS_KEY, field_totals_df, ["item"]
        )
        return count_entries_df.unionByName(
            entries.ranking_entries(self._leaders.changed_in(batch_id))
        )


class _BlacklistSync:
    """Syncs the operator blacklist to the store, skipping the diff if its files are unchanged."""

    def __init__(self, spark: SparkSession, path: str, listed: BlacklistReader):
        self._spark, self._listed = spark, listed
        self._copy = BatchTable(spark, f"{path}/users", SCHEMAS[BLACKLIST])
        self._version = CheckpointedNumber(spark, f"{path}/version")

    def changes(self, auto_banned_df: DataFrame, batch_id: int) -> list[DataFrame]:
        """Return entries for blacklist additions and removals. Auto-banned users stay in the store."""
        listed = self._listed()
        version = self._version.settle(self._fingerprint(listed) or batch_id, batch_id)
        if version == self._version.before(batch_id):
            return []
        self._copy.replace(listed, batch_id)
        current_df = self._copy.read()
        previous_df = self._copy.read(before=batch_id)
        return [
            entries.blacklist_entries(
                exclude_blacklisted(users_df, auto_banned_df), is_deleted
            )
            for users_df, is_deleted in (
                (current_df.subtract(previous_df), False),
                (previous_df.subtract(current_df), True),
            )
        ]

    def _fingerprint(self, listed: DataFrame) -> int | None:
        """Hash the blacklist's file paths and modification times. Return None if it has no files."""
        files = sorted(map(unquote, listed.inputFiles()))
        file_metadata = repr(
            [(file, HadoopPath(self._spark, file).changed_at()) for file in files]
        )
        return (
            int.from_bytes(hashlib.sha256(file_metadata.encode()).digest()[:8])
            if files
            else None
        )


class LiveApp(BatchedJob):
    """Updates all five outputs from clicks that pass the ``gate`` filter, in one store write."""

    gate: ClickFilter

    def __init__(
        self, spark: SparkSession, store: KeyedStore, folder: str | None = None
    ):
        super().__init__(spark, folder)
        self._store = store
        self._places = _LocationTotals(spark, self.path("places"))
        self._trend = TrendWindow(spark, self.path("trend"))
        self._user_fields = CounterEntryBuilder(
            spark,
            self.path("ambiguous"),
            COUNTER_SCHEMA,
            USER_DAY_AD,
            entries.USER_COUNTS_KEY,
        )
        self.quarantine = BatchTable(spark, self.path("quarantine"), REJECT_SCHEMA)

    @abstractmethod
    def blacklist_changes(
        self, filter_result: FilterResult, batch_id: int
    ) -> list[DataFrame]:
        """Return entries for the users a batch adds to or removes from the published blacklist."""

    def publish(
        self, changes_df: DataFrame, accepted_df: DataFrame, metrics: Row, batch_id: int
    ) -> None:
        """Write the changes resulting from a batch's accepted clicks to the store."""
        self._store.publish(changes_df, batch_id)

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return parse_records(stream_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        metrics = measure(
            batch_df,
            arrival=last_arrival(),
            rejects=F.count("reason"),
            any_ambiguous=F.bool_or(self._user_fields.is_ambiguous),
            days=self._places.totals.touched(),
            **self.gate.measures(),
        )
        filter_result = self.gate.screen(filter_clicks(batch_df), metrics, batch_id)
        accepted_df, counters_df, _, pending_writes = filter_result
        if metrics.rejects:
            pending_writes += (
                partial(self.quarantine.write, filter_rejects(batch_df), batch_id),
            )
        user_entries, location_entries, trend_entries, blacklist_entries, *_ = (
            run_in_parallel(
                self.spark,
                lambda: self._user_fields.entries(
                    counters_df, metrics.any_ambiguous, batch_id
                ),
                lambda: self._places.add(accepted_df, metrics.days, batch_id),
                lambda: self._trend.advance(metrics.arrival, accepted_df, batch_id),
                lambda: self.blacklist_changes(filter_result, batch_id),
                *pending_writes,
            )
        )
        changes_df = union_all(
            [user_entries, location_entries, trend_entries, *blacklist_entries]
        )
        self.publish(changes_df, accepted_df, metrics, batch_id)


class RealtimeApp(LiveApp):
    """A live app whose automatic bans are permanent.

    Operators ban users via the ``listed`` table or, with Redis, by adding them to the store's set.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: KeyedStore,
        listed: BlacklistReader,
        folder: str | None = None,
        limit: int = DAILY_CLICK_LIMIT,
    ):
        super().__init__(spark, store, folder)
        blacklist_lookup = None
        if isinstance(store, RedisStore):
            blacklist_lookup = partial(store.members_among, entries.BLACKLIST_KEY)
        self.gate = PermanentBanFilter(
            spark, self.path("gate"), listed, limit, blacklist_lookup
        )
        self._mirror = _BlacklistSync(spark, self.path("listed"), listed)

    def blacklist_changes(
        self, filter_result: FilterResult, batch_id: int
    ) -> list[DataFrame]:
        auto_banned_df = filter_result.changed_bans.union(
            self.gate.bans.read(before=batch_id)
        )
        operator_changes = self._mirror.changes(auto_banned_df, batch_id)
        return [
            entries.blacklist_entries(filter_result.changed_bans),
            *operator_changes,
        ]


def start_realtime_app(
    spark: SparkSession,
    source: Topic,
    store: KeyedStore,
    checkpoint_dir: str,
    listed: BlacklistReader,
    trigger: str = DEFAULT_TRIGGER,
    limit: int = DAILY_CLICK_LIMIT,
) -> RunningJob:
    """Start the app on a Kafka or file source, or resume it from ``checkpoint_dir``."""
    app = RealtimeApp(spark, store, listed, checkpoint_dir, limit)
    return app.start(source.stream(spark, checkpoint_dir), trigger=trigger)


def realtime_app_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived ad log through the app and return the final contents of its store."""
    replay = Replay.of_ad_log(spark, data_dir)
    store = FolderStore(spark, new_scratch_path(spark, "store"))
    with start_realtime_app(
        spark,
        FolderTopic(replay.topic_path),
        store,
        new_scratch_path(spark, "stream"),
        listed=lambda: read_table(spark, data_dir, BLACKLIST),
        trigger=IMMEDIATE_TRIGGER,
    ) as job:
        job.play(replay)
    return store.read()

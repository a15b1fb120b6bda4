"""Streaming app that limits the size of the store by archiving expired days."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cartwake.concurrency import run_in_parallel
from cartwake.functions.utc import DAY, MICROS_PER_SECOND, utc_day
from cartwake.operators.frames import union_with_missing_columns
from cartwake.operators.grouping import aggregate_by_key
from cartwake.plans.ads import entries
from cartwake.plans.ads.abuse import DAILY_CLICK_LIMIT
from cartwake.plans.ads.counts import DAY_AREA_CITY_AD, USER_DAY_AD
from cartwake.sinks.batch_tables import (
    TOMBSTONE_COLUMN,
    CheckpointedNumber,
    UpsertTable,
)
from cartwake.sinks.stores import ENTRY_SCHEMA, FolderStore, KeyedStore
from cartwake.sources.replay import Replay
from cartwake.sources.tables import BLACKLIST, read_table
from cartwake.streaming.app import RealtimeApp
from cartwake.streaming.blacklist import BlacklistReader
from cartwake.streaming.job import matching
from cartwake.workspace import LoopState, cached, new_scratch_path

RETENTION = timedelta(hours=24)

_KEY = ["store_key", "field"]
# Partition for the few fields that multiple days can share. All others are partitioned by day.
_SHARED = -1


class ArchivingApp(RealtimeApp):
    """Moves a day's counts and rankings to ``archive`` once ``retention`` has passed since its end.

    Expiry is based only on broker time. Clicks that arrive after expiry are filtered and counted as
    usual and update the archive. A field shared by multiple days expires with the latest of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: KeyedStore,
        listed: BlacklistReader,
        folder: str | None = None,
        limit: int = DAILY_CLICK_LIMIT,
        retention: timedelta = RETENTION,
    ):
        if retention < timedelta(0):
            raise ValueError("a day cannot expire before it has ended")
        super().__init__(spark, store, listed, folder, limit)
        self._retention = retention // timedelta(microseconds=1)
        self._first_day = CheckpointedNumber(spark, self.path("first_day"))
        self.archive = _create_dated_entries_table(spark, self.path("archive"))
        # A keyed store can't be queried by day, so its dated entries are mirrored here.
        self.unexpired = _create_dated_entries_table(spark, self.path("unexpired"))

    def publish(
        self, changes: DataFrame, accepted: DataFrame, metrics: Row, batch_id: int
    ) -> None:
        """Publish changes, archiving entries before deleting them so a crash loses no data."""
        if metrics.arrival is None:
            super().publish(changes, accepted, metrics, batch_id)
            return
        is_expired = F.col("is_expired")
        was_archived = F.col("was_archived")
        cutoff_day = (metrics.arrival - self._retention) // (DAY * MICROS_PER_SECOND)
        first_day = self._first_day.raise_to(cutoff_day, batch_id)
        # Materialize the lookup keys so Spark knows they are small and won't shuffle the archive.
        lookup_state = LoopState()
        archive_keys = self._tallies(
            lookup_state.save(self._maybe_archived(accepted, batch_id))
        )
        partitions = [*metrics.days, _SHARED]
        archived = self.archive.read(
            batch_id, matching(lookup_state.save(archive_keys), *_KEY), partitions
        )
        affected = self._affected(
            changes, accepted, archived, metrics, first_day, batch_id
        )
        with cached(affected):
            archive_changes = affected.where(is_expired | was_archived).withColumn(
                TOMBSTONE_COLUMN, ~is_expired
            )
            self.archive.write(archive_changes, batch_id)
            store_changes = affected.where(~is_expired | ~was_archived)
            store_changes = store_changes.withColumn(
                TOMBSTONE_COLUMN, is_expired | F.col(TOMBSTONE_COLUMN)
            )
            run_in_parallel(
                self.spark,
                lambda: self._store.publish(store_changes, batch_id),
                lambda: self.unexpired.write(
                    store_changes.where("click_day IS NOT NULL"), batch_id
                ),
            )
        lookup_state.discard()

    def _maybe_archived(self, clicks: DataFrame, batch_id: int) -> DataFrame:
        """Return clicks whose day expired in an earlier batch or whose field may span days."""
        has_expired = F.unix_date("click_day") < F.lit(self._first_day.before(batch_id))
        clicks = clicks.where(has_expired | F.concat("user_id", "ad_id").contains(":"))
        return clicks.select(*DAY_AREA_CITY_AD, "user_id", "arrived_at")

    def _affected(
        self,
        changes: DataFrame,
        accepted: DataFrame,
        archived: DataFrame,
        metrics: Row,
        first_day: int,
        batch_id: int,
    ) -> DataFrame:
        """Return changed or expiring entries. ``was_archived`` is null for new and undated ones."""
        late_counts = self._tallies(accepted)
        if first_day == self._first_day.before(batch_id):
            partitions = [*metrics.days, _SHARED]
            unexpired = self.unexpired.read(
                batch_id, matching(late_counts, *_KEY), partitions
            )
        else:
            unexpired = self.unexpired.read(batch_id)
        inputs = (
            changes.withColumnRenamed("value", "new_value"),
            late_counts,
            unexpired.withColumn("was_archived", F.lit(False)),
            archived.withColumn("was_archived", F.lit(True)),
        )
        merged = aggregate_by_key(
            union_with_missing_columns(inputs),
            _KEY,
            F.coalesce(F.max("new_value"), F.max("value")).alias("value"),
            F.sum("late_count").alias("late_count"),
            *(
                F.max(name).alias(name)
                for name in ("click_day", "was_archived", TOMBSTONE_COLUMN)
            ),
        )
        is_expired = (F.unix_date("click_day") < first_day).eqNullSafe(True)
        merged = merged.withColumn("is_expired", is_expired)
        return merged.where(F.col("is_expired") | F.col(TOMBSTONE_COLUMN).isNotNull())

    def _tallies(self, clicks: DataFrame) -> DataFrame:
        """Map ``clicks`` to the entries they update, with the day and, for counters, a late count.

        User fields have one row per click. Bans cap their volume, so pre-aggregation gains little.
        """
        cutoff_day = utc_day(
            F.timestamp_micros(F.unix_micros("arrived_at") - self._retention)
        )
        clicks = clicks.withColumn(
            "late", (F.col("click_day") < cutoff_day).cast("long")
        )
        late_count = F.col("late")

        def build_entry(store_key: Column, field: Column, late_count: Column) -> Column:
            key_cols = (store_key.alias("store_key"), field.alias("field"))
            return F.struct(*key_cols, late_count.alias("late_count"))

        user_entry = build_entry(
            F.lit(entries.USER_COUNTS_KEY), entries.store_field(USER_DAY_AD), late_count
        )
        location_entries = F.array(
            build_entry(
                F.lit(entries.CITY_COUNTS_KEY),
                entries.store_field(DAY_AREA_CITY_AD),
                late_count,
            ),
            build_entry(entries.ranking_key(), F.col("area"), F.lit(None)),
        )
        return (
            clicks.groupBy(*DAY_AREA_CITY_AD)
            .agg(F.sum(late_count).alias("late"))
            .select("click_day", F.inline(location_entries))
            .groupBy("click_day", *_KEY)
            .agg(F.sum("late_count").alias("late_count"))
            .unionByName(clicks.select("click_day", F.inline(F.array(user_entry))))
        )


def _create_dated_entries_table(spark: SparkSession, path: str) -> UpsertTable:
    is_user_count = F.col("store_key") == entries.USER_COUNTS_KEY
    may_be_shared = is_user_count & (F.size(F.split("field", ":")) > len(USER_DAY_AD))
    partition_expr = F.when(may_be_shared, _SHARED).otherwise(F.unix_date("click_day"))
    schema = f"{ENTRY_SCHEMA}, click_day DATE, late_count BIGINT"
    return UpsertTable(spark, path, schema, _KEY, partition_expr)


def get_live_and_archived_entries(app: ArchivingApp, store: FolderStore) -> DataFrame:
    """Return all store and archive entries with their location (``place``) and ``late_count``."""
    live_entries = store.read().join(
        app.unexpired.read().select(*_KEY, "late_count"), _KEY, "left"
    )
    return union_with_missing_columns(
        df.select(*_KEY, "value", F.lit(location).alias("place"), "late_count")
        for location, df in (("store", live_entries), ("archive", app.archive.read()))
    )


def realtime_store_retention(
    spark: SparkSession, data_dir: str, *, retention: timedelta = RETENTION
) -> DataFrame:
    """Run the streaming app with a retention period and return the final store and archive."""
    store = FolderStore(spark, new_scratch_path(spark, "store"))
    app = ArchivingApp(
        spark,
        store,
        lambda: read_table(spark, data_dir, BLACKLIST),
        retention=retention,
    )
    app.play(Replay.of_ad_log(spark, data_dir))
    return get_live_and_archived_entries(app, store)

"""Running click totals. They never expire, so late clicks always count toward their event day."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.concurrency import run_in_parallel
from cartwake.functions.users import age_band, known_gender
from cartwake.plans.ads.counts import DAY_AREA_CITY_AD, click_counts
from cartwake.plans.ads.entries import (
    CITY_COUNTS_KEY,
    counter_entries,
    filter_to_changed_fields,
    store_field,
    summed_entries,
)
from cartwake.sinks.batch_tables import UpsertTable
from cartwake.sinks.stores import FolderStore, KeyedStore
from cartwake.sources.clicks import parse_clicks
from cartwake.sources.replay import Replay
from cartwake.sources.tables import USERS, read_table
from cartwake.streaming.job import BatchedJob, measure
from cartwake.workspace import new_scratch_path

CITY_TOTALS_SCHEMA = (
    "click_day DATE, area STRING, city STRING, ad_id STRING, click_count BIGINT"
)


class CounterEntryBuilder:
    """Converts changed running totals into entries under one store key.

    Only keys containing a colon can collide on the same field, so only those few are also persisted
    in a table used to look up colliding keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        store_key: str,
    ):
        self._keys, self._store_key = keys, store_key
        self._ambiguous = UpsertTable(spark, path, schema, keys)
        self.is_ambiguous = F.concat_ws("", *keys).contains(":")

    def entries(
        self, changed_totals: DataFrame, any_ambiguous: bool, batch_id: int
    ) -> DataFrame:
        unambiguous = counter_entries(
            self._store_key, changed_totals.where(~self.is_ambiguous), self._keys
        )
        if not any_ambiguous:
            return unambiguous
        self._ambiguous.write(changed_totals.where(self.is_ambiguous), batch_id)
        upserted = self._ambiguous.changed_in(batch_id)
        collisions = self._ambiguous.read(
            narrow=lambda counters: filter_to_changed_fields(
                counters, upserted, self._keys
            )
        )
        return unambiguous.unionByName(
            summed_entries(self._store_key, collisions, self._keys)
        )


class DailyAdTotals(BatchedJob):
    """Maintains daily click totals per ad."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        schema = "click_day DATE, ad_id STRING, click_count BIGINT"
        self.totals = UpsertTable(
            spark, self.path("totals"), schema, ["click_day", "ad_id"]
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        return click_counts(parse_clicks(stream), self.totals.keys)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.totals.write(batch, batch_id)


class DailyCityTotals(BatchedJob):
    """Maintains click totals per day, area, city and ad, and publishes each batch's changes."""

    def __init__(
        self, spark: SparkSession, store: KeyedStore, folder: str | None = None
    ):
        super().__init__(spark, folder)
        self._store = store
        self.totals = UpsertTable(
            spark, self.path("totals"), CITY_TOTALS_SCHEMA, DAY_AREA_CITY_AD
        )
        self._fields = CounterEntryBuilder(
            spark,
            self.path("ambiguous"),
            CITY_TOTALS_SCHEMA,
            DAY_AREA_CITY_AD,
            CITY_COUNTS_KEY,
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        return click_counts(parse_clicks(stream), DAY_AREA_CITY_AD)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        def publish() -> None:
            (any_ambiguous,) = measure(
                batch, found=F.bool_or(self._fields.is_ambiguous)
            )
            self._store.publish(
                self._fields.entries(batch, any_ambiguous, batch_id), batch_id
            )

        run_in_parallel(self.spark, publish, lambda: self.totals.write(batch, batch_id))


class AudienceTotals(BatchedJob):
    """Maintains click totals per ad, age band and gender. ``users`` is reloaded for every batch."""

    def __init__(
        self,
        spark: SparkSession,
        users: Callable[[], DataFrame],
        folder: str | None = None,
    ):
        super().__init__(spark, folder)
        self._users = users
        schema = "ad_id STRING, age_band INT, gender INT, click_count BIGINT"
        key_cols = ["ad_id", "age_band", "gender"]
        self.totals = UpsertTable(spark, self.path("totals"), schema, key_cols)

    def plan(self, stream: DataFrame) -> DataFrame:
        return parse_clicks(stream).select("user_id", "ad_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        segments = self._users().select(
            F.col("user_id").cast("string"),
            age_band().alias("age_band"),
            known_gender().alias("gender"),
        )
        # Pre-aggregate to one row per user and ad so that heavy users don't skew the join.
        batch_counts = click_counts(batch, ["user_id", "ad_id"]).join(
            segments, "user_id", "left"
        )
        changed_totals = (
            batch_counts.unionByName(
                self.totals.read(before=batch_id), allowMissingColumns=True
            )
            .groupBy(*self.totals.keys)
            .agg(
                F.sum("click_count").alias("click_count"),
                F.count("user_id").alias("clickers"),
            )
            .where(F.col("clickers") > 0)
        )
        self.totals.write(changed_totals, batch_id)


def ad_daily_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep running click totals per day, area, city and ad, and publish them to the keyed store."""
    job = DailyCityTotals(spark, FolderStore(spark, new_scratch_path(spark, "store")))
    job.play(Replay.of_ad_log(spark, data_dir))
    return job.totals.read().select(
        *DAY_AREA_CITY_AD, store_field(DAY_AREA_CITY_AD), "click_count"
    )


def stream_ad_audience_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streaming clicks with user details and keep each ad's totals by age and gender."""
    job = AudienceTotals(spark, lambda: read_table(spark, data_dir, USERS))
    job.play(Replay.of_ad_log(spark, data_dir))
    return job.totals.read()

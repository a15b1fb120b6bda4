"""Streaming rankings: top ads per day and area, and top categories per hour."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.functions.utc import HOUR, floor_time
from cartwake.operators.ranking import RANK, top_n_per_group
from cartwake.plans.ads.counts import DAY_AREA, TOP_ADS, click_counts, ad_ranking_order
from cartwake.plans.ads.entries import RANKING_KEY_PREFIX, ranking_entries
from cartwake.plans.facts import category_counts, category_ranking_order
from cartwake.sinks.batch_tables import UpsertTable
from cartwake.sinks.stores import FolderStore, KeyedStore
from cartwake.sources.clicks import parse_clicks
from cartwake.sources.replay import Replay
from cartwake.streaming.job import BatchedJob, matching
from cartwake.workspace import new_scratch_path

TOP_ADS_SCHEMA = (
    "click_day DATE, area STRING, rank_no BIGINT, ad_id STRING, click_count BIGINT"
)


def update_top_n(
    ranking_table: UpsertTable,
    changed_totals: DataFrame,
    item_col: str,
    order_by: Sequence[Column],
    n: int,
    batch_id: int,
    partitions: Collection[int] | None = None,
) -> None:
    """Re-rank the groups that changed in a batch, in a table keyed by group and ``rank_no``.

    Running totals never decrease, so a group's new top N can only come from its previous top N and
    the items that changed. The totals of all other items do not need to be read.
    """
    group_cols = [key for key in ranking_table.keys if key != RANK]
    previous_top_n = ranking_table.read(
        batch_id, matching(changed_totals, *group_cols), partitions
    )
    candidates = (
        changed_totals.unionByName(previous_top_n.drop(RANK))
        .groupBy(*group_cols, item_col)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ranking_table.values
                if name != item_col
            )
        )
    )
    ranking_table.write(top_n_per_group(candidates, group_cols, order_by, n), batch_id)


class AreaTopAds(BatchedJob):
    """Publishes the ``n`` most clicked ads of each area under one store key per day."""

    def __init__(
        self,
        spark: SparkSession,
        store: KeyedStore,
        folder: str | None = None,
        n: int = TOP_ADS,
    ):
        super().__init__(spark, folder)
        self._store = store
        self._n = n
        self.leaders = UpsertTable(
            spark, self.path("leaders"), TOP_ADS_SCHEMA, [*DAY_AREA, RANK]
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        return click_counts(parse_clicks(stream), [*DAY_AREA, "ad_id"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        update_top_n(
            self.leaders, batch, "ad_id", ad_ranking_order(), self._n, batch_id
        )
        self._store.publish(
            ranking_entries(self.leaders.changed_in(batch_id)), batch_id
        )


class HourlyTopCategories(BatchedJob):
    """Maintains the top ``n`` categories per hour. Late rows update their event-time hour."""

    def __init__(self, spark: SparkSession, folder: str | None = None, n: int = 3):
        super().__init__(spark, folder)
        self._n = n
        self.leaders = UpsertTable(
            spark,
            self.path("leaders"),
            """action_hour TIMESTAMP, rank_no BIGINT, category_id STRING,
               click_count BIGINT, order_count BIGINT, pay_count BIGINT""",
            ["action_hour", RANK],
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        actions = stream.where(F.col("action_time").isNotNull())
        return category_counts(
            actions, [floor_time("action_time", HOUR).alias("action_hour")]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        update_top_n(
            self.leaders,
            batch,
            "category_id",
            category_ranking_order(),
            self._n,
            batch_id,
        )


def ad_area_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the three most clicked ads of each day and area up to date in the keyed store."""
    store = FolderStore(spark, new_scratch_path(spark, "store"))
    AreaTopAds(spark, store).play(Replay.of_ad_log(spark, data_dir))
    day = F.substr("store_key", F.lit(len(RANKING_KEY_PREFIX) + 1)).cast("date")
    return store.read().select(
        day.alias("click_day"),
        F.col("field").alias("area"),
        "store_key",
        F.col("value").alias("top_ads"),
    )


def stream_hourly_category_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories over the action stream and return the top three per hour."""
    job = HourlyTopCategories(spark)
    job.play(Replay.of_actions(spark, data_dir))
    return job.leaders.read()

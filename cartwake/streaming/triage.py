"""Prefilter that lets most clicks in a large batch skip per-slot ban evaluation."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cartwake.operators.frames import create_empty_df, union_with_missing_columns
from cartwake.operators.joins import lookup_join
from cartwake.plans.ads.counts import USER_DAY_AD
from cartwake.sinks.batch_tables import BatchTable, RowFilter, UpsertTable
from cartwake.workspace import LoopState

# Below this batch size, prefiltering takes longer than evaluating every user.
MIN_TRIAGE_ROWS = 50_000


class PrefilterResult(NamedTuple):
    """A batch split into ban candidates' events (``watched``) and accepted clicks (``cleared``).

    ``of_watched`` filters a DataFrame to the ban candidates.
    """

    watched: DataFrame
    of_watched: RowFilter
    cleared: DataFrame
    cleared_counters: DataFrame


class BanCandidatePrefilter:
    """Accepts and counts clicks from users who are not banned and cannot be banned in this batch.

    A user cannot reach ``limit`` if their highest counter plus all their clicks in the batch is
    below it. All such clicks are accepted, so their order doesn't matter.
    """

    def __init__(self, path: str, counters: UpsertTable, limit: int):
        self._counters = counters
        self._limit = limit
        self._watched = BatchTable(counters.spark, path, "user_id STRING")
        self._their_events = LoopState()

    def measures(self) -> dict[str, Column]:
        return {"size": F.count("*"), "counter_divisions": self._counters.touched()}

    def split(
        self,
        events: DataFrame,
        read_flagged: Callable[[], DataFrame],
        metrics: Row,
        batch_id: int,
    ) -> PrefilterResult:
        """Separate ban candidates' events from clicks that can be accepted immediately.

        ``read_flagged`` returns the users who may be banned. A retried batch gets the same split.
        """
        if metrics.size < MIN_TRIAGE_ROWS:
            empty_counters = create_empty_df(
                self._counters.spark, self._counters.schema
            )
            return PrefilterResult(
                events, lambda df: df, events.limit(0), empty_counters
            )

        counter_versions = self._counters.versions_within(
            batch_id, metrics.counter_divisions
        )
        increment = F.lit(1).alias("added")
        inputs = (
            events.select("user_id", increment),
            counter_versions.select("user_id", "click_count"),
            read_flagged().select("user_id", F.lit(self._limit).alias("click_count")),
        )
        upper_bound = (F.sum("added") + F.zeroifnull(F.max("click_count"))).alias(
            "reach"
        )
        users = union_with_missing_columns(inputs).groupBy("user_id").agg(upper_bound)
        self._watched.replace(users.where(F.col("reach") >= self._limit), batch_id)
        candidates = self._watched.read()

        def filter_to_candidates(df: DataFrame) -> DataFrame:
            return lookup_join(df, candidates, ["user_id"], "left_semi")

        accepted = lookup_join(
            events.where("ad_id IS NOT NULL"), candidates, ["user_id"], "left_anti"
        )
        # Counts never decrease, so the maximum across versions is the latest value.
        latest_values = (
            F.zeroifnull(F.max(name)).alias(name) for name in self._counters.values
        )
        counters = (
            union_with_missing_columns(
                [accepted.select(*USER_DAY_AD, increment), counter_versions]
            )
            .groupBy(*USER_DAY_AD)
            .agg(F.count("added").alias("added"), *latest_values)
            .where("added > 0")
            .withColumn("click_count", F.col("click_count") + F.col("added"))
            .drop("added")
        )
        return PrefilterResult(
            self._their_events.save(filter_to_candidates(events)),
            filter_to_candidates,
            accepted,
            counters,
        )

"""Tests that Timeline matches a plain sort while distributing hot keys across tasks."""

from __future__ import annotations

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from cartwake.operators.frames import create_literal_df
from cartwake.operators.timeline import SAMPLE_RATE_SETTING, Timeline
from cartwake.plans.ads.attribution import ad_last_click_attribution
from cartwake.workspace import materialize
from tests.support import get_executed_plan, sort_rows, rows, settings

SCHEMA = "key STRING, time BIGINT, id BIGINT, value BIGINT"


def make_skewed_events() -> list[tuple]:
    rng = random.Random(3)
    keys = ["hot"] * 6 + ["warm"] * 2 + [f"cold {index}" for index in range(4)]
    events = [
        (
            rng.choice(keys),
            rng.choice([5, rng.randrange(40)]),
            index,
            rng.randrange(100),
        )
        for index in range(500)
    ]
    return (
        events
        + rng.choices(events, k=50)
        + [events[0]] * 200
        + [("alone", 0, 0, 1)] * 150
    )


def iter_preceding_and_following(events: list[tuple]):
    """Yield each distinct event with the preceding and following values for its key."""
    for _, group in groupby(sorted(set(events)), key=lambda event: event[0]):
        key_events = list(group)
        values = [event[3] for event in key_events]
        for index, event in enumerate(key_events):
            yield event, values[:index], values[index + 1 :]


@pytest.fixture(params=["0.0", "0.3", "1.0"])
def any_sample(spark, request):
    with settings(
        spark, {SAMPLE_RATE_SETTING: request.param, "spark.sql.shuffle.partitions": "9"}
    ):
        yield float(request.param)


def test_lead_and_running_aggregates_match_reference(spark, any_sample):
    events = make_skewed_events()
    timeline = (
        Timeline.of(
            create_literal_df(spark, events, SCHEMA), ["key"], ["time", "id"], ["value"]
        )
        .with_sum_before("sum", F.col("value"))
        .with_max_before("max", F.col("value"))
    )
    assert timeline.has_cuts == (any_sample > 0)
    expected = (
        (
            *event,
            following[0] if following else None,
            sum(preceding),
            max(preceding, default=None),
        )
        for event, preceding, following in iter_preceding_and_following(events)
    )
    assert rows(timeline.frame().withColumn("next", F.col("next.value"))) == sort_rows(
        *expected
    )


def test_following_values_skip_slices_emptied_by_filter(spark, any_sample):
    events = make_skewed_events()
    timeline = Timeline.of(
        create_literal_df(spark, events, SCHEMA), ["key"], ["time", "id"]
    )
    result_df = (
        timeline.where(F.col("value") < 8).with_following("after", "value", 3).frame()
    )
    filtered_events = [event for event in events if event[3] < 8]
    assert rows(result_df) == sort_rows(
        *(
            (*event, following[:3])
            for event, _, following in iter_preceding_and_following(filtered_events)
        )
    )


def test_slices_and_their_summaries_share_one_shuffle(spark, sliced):
    events_df = materialize(create_literal_df(spark, make_skewed_events(), SCHEMA))
    timeline = Timeline.of(events_df, ["key"], ["time", "id"])
    for windowed in (
        timeline.with_max_before("max", F.col("value")),
        timeline.with_following("after", "value", 2),
    ):
        assert (
            get_executed_plan(windowed.frame())
            .partition("Initial Plan")[0]
            .count("FileScan")
            == 1
        )


def test_attribution_reads_each_log_once_after_sampling(spark, awkward_shop, sliced):
    plan = get_executed_plan(ad_last_click_attribution(spark, awkward_shop))
    assert plan.partition("Initial Plan")[0].count("FileScan") == 2


def test_hot_key_with_identical_timestamps_is_split_across_partitions(spark):
    num_rows = 600_000
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 50_000).alias("key")
    events_df = spark.range(num_rows).select(key, F.lit(0).alias("time"), "id")
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        timeline_df = Timeline.of(events_df, ["key"], ["time", "id"]).frame()
        partition_sizes = [
            size
            for _, size in timeline_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == num_rows
    assert max(partition_sizes) < num_rows / 8

"""Tests that loads and backfills are idempotent and leave unrelated data unchanged."""

from __future__ import annotations

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cartwake.plans.ads.counts import ad_ranking_day_backfill, publish_ranking
from cartwake.plans.warehouse.loading import action_log_load, ad_log_rejects
from cartwake.plans.warehouse.totals import (
    DailyCategoryTotals,
    report_table_replace_and_append,
)
from cartwake.sinks.destinations import FolderDestination
from cartwake.sources.clicks import read_clicks
from cartwake.sources.tables import ACTIONS, read_table
from tests.shop import DAY, make_action, click, write_shop
from tests.support import (
    assert_matches_specification,
    new_derby_url,
    rows,
    list_parquet_files,
)


@pytest.mark.parametrize("job", [action_log_load, ad_log_rejects])
def test_load_is_idempotent(spark, awkward_shop, tmp_path, job):
    job(spark, awkward_shop, destination=str(tmp_path))
    rerun_df = job(spark, awkward_shop, destination=str(tmp_path))
    assert_matches_specification(rerun_df, job.__name__, awkward_shop)


def test_late_rows_are_added_without_overwriting_their_partition(spark, tmp_path):
    output_dir = str(tmp_path / "tables")
    on_time_shop = write_shop(
        tmp_path / "first", user_visit_action=[make_action(), make_action()]
    )
    late_row = make_action(action_id=3, log_date=date(2019, 3, 23))
    late_shop = write_shop(tmp_path / "second", user_visit_action=[late_row])
    action_log_load(spark, on_time_shop, destination=output_dir)
    counts_df = action_log_load(spark, late_shop, destination=output_dir)
    assert rows(counts_df) == [(date(2019, 3, 21), "loaded", 3)]


def test_weekly_loads_are_tracked_and_atomic(spark, tmp_path):
    week = date(2019, 3, 18)
    next_week = date(2019, 3, 25)
    log = [
        make_action(click_category_id=5),
        make_action(click_category_id=5, log_date=next_week),
    ]
    actions_df = read_table(
        spark, write_shop(tmp_path / "shop", user_visit_action=log), ACTIONS
    )
    table = DailyCategoryTotals(spark, str(tmp_path / "totals"))
    table.load(actions_df, week)
    table.load(actions_df, week)

    with pytest.raises((Py4JJavaError, PySparkException)):
        table.load(actions_df.where(1 / (F.col("page_id") - 1) > 0), next_week)
    assert table.loaded_weeks() == {week}
    assert rows(table.totals()) == [
        (date(2019, 3, 21), "5", 1, 0, 0, date(2019, 3, 21))
    ]

    table.load(actions_df, next_week)
    assert rows(table.totals()) == [(date(2019, 3, 21), "5", 2, 0, 0, next_week)]


@pytest.mark.parametrize("in_database", [False, True])
def test_empty_run_overwrites_draft(spark, tmp_path, in_database):
    shop = write_shop(tmp_path, user_visit_action=[make_action(click_category_id=5)])
    destination = new_derby_url() if in_database else None
    stored_df = report_table_replace_and_append(spark, shop, destination=destination)
    assert rows(stored_df) == [("late", 5, 1)]


def test_backfill_clears_emptied_partitions_and_preserves_unrelated_ones(
    spark, tmp_path
):
    log = [click("banned", day * DAY) for day in (-5, 0, 1)] + [
        click("honest", DAY, ad="2")
    ]
    shop = write_shop(tmp_path / "shop", ads_log=log, ad_blacklist=[("banned",)])
    output_dir = tmp_path / "tables"
    publish_ranking(
        FolderDestination(spark, str(output_dir)), read_clicks(spark, shop), "first"
    )
    untouched_files = {
        path for path in list_parquet_files(output_dir) if "2019-03-16" in path
    }

    for _ in range(2):
        assert rows(
            ad_ranking_day_backfill(spark, shop, destination=str(output_dir))
        ) == [
            (date(2019, 3, 16), "north", 1, "1", 1, "first"),
            (date(2019, 3, 22), "north", 1, "2", 1, "backfill"),
        ]
    assert untouched_files and untouched_files <= list_parquet_files(output_dir)

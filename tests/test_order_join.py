"""Tests for the state that the click-order join retains between micro-batches."""

from __future__ import annotations

from cartwake.sources.tables import ACTIONS, AD_LOG, read_table
from cartwake.streaming.orders import ClickOrderJoin
from tests.shop import DAY, make_action, click, write_shop
from tests.support import sort_rows, rows


def order(action_id: int, second: float) -> dict:
    return make_action(
        second=second, action_id=action_id, user_id=7, order_category_ids="1"
    )


def make_click_record(record_id: int, second: float) -> dict:
    return {**click("7", second), "record_id": record_id}


def process(
    job: ClickOrderJoin, base_dir, batch_id: int, clicks: list, orders: list
) -> None:
    shop = write_shop(
        base_dir / str(batch_id), ads_log=clicks, user_visit_action=orders
    )
    logs = (read_table(job.spark, shop, name) for name in (AD_LOG, ACTIONS))
    job.process(job.plan(*logs), batch_id)


def test_join_evicts_expired_state_and_emits_no_duplicates(spark, tmp_path):
    job, later = ClickOrderJoin(spark), 9 * DAY
    process(
        job,
        tmp_path,
        0,
        [make_click_record(1, 0), make_click_record(2, later)],
        [order(1, 3600), order(2, later)],
    )
    state_df = job.waiting.read().select("record_id", "action_id")
    assert rows(state_df) == sort_rows((2, None), (None, 2))

    orders = [order(2, later), order(3, later + 3600)]
    for job_instance in (job, ClickOrderJoin(spark, job.folder)):
        process(job_instance, tmp_path, 1, [make_click_record(3, later - 1)], orders)
    assert rows(job.pairs().select("record_id", "action_id", "lag_ms")) == sort_rows(
        (1, 1, 3_600_000), (2, 2, 0), (2, 3, 3_600_000), (3, 2, 1000)
    )


def test_join_emits_each_pair_once_in_high_volume_hour(spark, tmp_path):
    job = ClickOrderJoin(spark)
    click_times = (-10, 300)
    orders = [order(second, second) for second in range(600)]
    process(
        job,
        tmp_path,
        0,
        [make_click_record(second, second) for second in click_times],
        orders * 2,
    )
    expected = (
        (click_time, order_time)
        for click_time in click_times
        for order_time in range(max(click_time, 0), 600)
    )
    assert rows(job.pairs().select("record_id", "action_id")) == sort_rows(*expected)

"""Tests for the blacklist filter on batches large enough to trigger triage."""

from __future__ import annotations

from cartwake.sources.clicks import read_clicks
from cartwake.sources.tables import BLACKLIST, read_table
from cartwake.streaming.blacklist import BlacklistFilterJob
from tests.shop import click, write_shop
from tests.support import sort_rows, rows


def test_out_of_order_and_retried_batches_evaluate_only_ban_candidates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("cartwake.streaming.triage.MIN_TRIAGE_ROWS", 0)

    def process_batch(
        batch_id: int, blacklisted_user: str, **click_times: tuple
    ) -> BlacklistFilterJob:
        clicks = [
            click(user, second) for user in click_times for second in click_times[user]
        ]
        data_dir = write_shop(
            tmp_path / f"{batch_id}{blacklisted_user}",
            ads_log=clicks,
            ad_blacklist=[(blacklisted_user,)],
        )
        blacklist_df = read_table(spark, data_dir, BLACKLIST)
        job = BlacklistFilterJob(
            spark, lambda: blacklist_df, str(tmp_path / "job"), limit=3
        )
        job.process(read_clicks(spark, data_dir), batch_id)
        return job

    process_batch(
        0, "barred", calm=(30,), fast=(30, 33, 36, 39), slow=(30, 33), barred=(30,)
    )
    for blacklisted_user in ("barred", "calm"):
        job = process_batch(
            1, blacklisted_user, calm=(0,), fast=(0, 60), slow=(0, 60), barred=(0,)
        )

    expected = sort_rows(("calm", 2), ("fast", 4), ("slow", 3))
    assert rows(job.counters.read().select("user_id", "click_count")) == expected
    assert rows(job.accepted.read().groupBy("user_id").count()) == expected
    assert rows(job.gate.bans.read().select("user_id")) == [("fast",), ("slow",)]
    assert rows(job.gate._verdicts.read().select("user_id")) == [("fast",), ("slow",)]

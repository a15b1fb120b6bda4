"""Tests for moving the streaming app's expired days from the store to the archive."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from cartwake.sinks.stores import FolderStore
from cartwake.sources.replay import MIN_DELIVERIES_SETTING, Replay
from cartwake.sources.tables import BLACKLIST, read_table
from cartwake.streaming.job import IMMEDIATE_TRIGGER, matching
from cartwake.streaming.retention import ArchivingApp, get_live_and_archived_entries
from tests.shop import DAY, at, click, write_shop
from tests.support import sort_rows, rows, settings

USERS = "user:day:adsclick"
CITIES = "day:area:city:adsCount"
# One hour after the end of the first day of test clicks.
DEADLINE = DAY // 2 + 3600


class FailingStore(FolderStore):
    is_down = False

    def publish(self, entries, batch_id):
        if self.is_down:
            raise ConnectionError("the store is down")
        super().publish(entries, batch_id)


def replay_of(spark, shop: str, *pause_seconds: int) -> Replay:
    with settings(spark, {MIN_DELIVERIES_SETTING: "1"}):
        return Replay.of_ad_log(spark, shop, [at(second) for second in pause_seconds])


def make_app(spark, shop: str, store: FolderStore) -> ArchivingApp:
    blacklist_df = read_table(spark, shop, BLACKLIST)
    return ArchivingApp(
        spark, store, lambda: blacklist_df, f"{shop}/app", 3, timedelta(hours=1)
    )


def test_archive_counts_late_clicks_after_failure_before_store_delete(spark, tmp_path):
    arrivals = (0, DEADLINE - 0.001, DEADLINE, DEADLINE + 60)
    records = [click(arrives=arrival) for arrival in arrivals]
    records += [
        click("ahead", 9 * DAY, arrives=0),
        click("v", ad="2", arrives=DEADLINE + 60),
    ]
    shop = write_shop(tmp_path, ads_log=records)
    replay = replay_of(spark, shop, DEADLINE, DEADLINE + 60)

    store = FailingStore(spark, f"{shop}/store")
    app = make_app(spark, shop, store)
    with app.start(replay.stream(), trigger=IMMEDIATE_TRIGGER) as running_job:
        running_job.play(replay, until=at(DEADLINE))
        assert app.archive.read().count() == 0
        store.is_down = True
        with pytest.raises(StreamingQueryException):
            running_job.play(replay)
    assert app.archive.read().count() == 3

    store = FolderStore(spark, f"{shop}/store")
    app = make_app(spark, shop, store)
    app.play(replay)
    assert rows(get_live_and_archived_entries(app, store)) == sort_rows(
        ("blacklist", "u", None, "store", None),
        (USERS, "u:2019-03-21:1", "3", "archive", 1),
        (USERS, "v:2019-03-21:2", "1", "archive", 1),
        (USERS, "ahead:2019-03-30:1", "1", "store", 0),
        (CITIES, "2019-03-21:north:A:1", "3", "archive", 1),
        (CITIES, "2019-03-21:north:A:2", "1", "archive", 1),
        (CITIES, "2019-03-30:north:A:1", "1", "store", 0),
        ("area:ads:top3:2019-03-21", "north", '[{"1":3},{"2":1}]', "archive", None),
        ("area:ads:top3:2019-03-30", "north", '[{"1":1}]', "store", None),
    )


def test_field_shared_by_two_days_expires_with_later_day(spark, tmp_path):
    records = [
        click("k", 0, "2019-03-22:j", arrives=DEADLINE),
        click("k:2019-03-21", DAY, "j"),
    ]
    shop = write_shop(tmp_path, ads_log=records)
    store = FolderStore(spark, f"{shop}/store")
    app = make_app(spark, shop, store)
    app.play(replay_of(spark, shop, DAY))
    assert rows(
        get_live_and_archived_entries(app, store).where(f"store_key = '{USERS}'")
    ) == [(USERS, "k:2019-03-21:2019-03-22:j", "2", "store", 1)]


def test_late_click_does_not_restore_archived_rankings(spark, tmp_path):
    records = [click(area="south", arrives=DEADLINE), click(area="north", arrives=DAY)]
    shop = write_shop(tmp_path, ads_log=records)
    store = FolderStore(spark, f"{shop}/store")
    app = make_app(spark, shop, store)
    app.play(replay_of(spark, shop, DAY))
    assert rows(get_live_and_archived_entries(app, store).groupBy("place").count()) == [
        ("archive", 5)
    ]


def test_archive_lookup_is_limited_to_clicks_from_expired_days(
    spark, tmp_path, monkeypatch
):
    records = [click(), click("v", DEADLINE), click("w", DEADLINE + DAY)]
    shop = write_shop(tmp_path, ads_log=[*records, click(arrives=DEADLINE + DAY)])
    lookup_fields = set()

    def matching_spy(lookup_df, *keys):
        lookup_fields.update(field for (field,) in rows(lookup_df.select("field")))
        return matching(lookup_df, *keys)

    monkeypatch.setattr("cartwake.streaming.retention.matching", matching_spy)
    app = make_app(spark, shop, FolderStore(spark, f"{shop}/store"))
    app.play(replay_of(spark, shop, DEADLINE + 60))
    assert lookup_fields == {"u:2019-03-21:1", "2019-03-21:north:A:1", "north"}
    archived_df = app.archive.read().where(f"store_key = '{USERS}'")
    assert rows(archived_df.select("field", "value", "late_count")) == sort_rows(
        ("u:2019-03-21:1", "2", 1), ("v:2019-03-22:1", "1", 0)
    )

"""Tests for streaming job behaviour across micro-batches and crash recovery."""

from __future__ import annotations

import random
from collections import Counter
from contextlib import contextmanager
from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cartwake.session import CLUSTER_DEFAULTS
from cartwake.sinks.stores import FolderStore
from cartwake.sources.blacklist import OperatorBlacklist
from cartwake.sources.replay import MIN_DELIVERIES_SETTING, Replay
from cartwake.sources.tables import (
    ACTIONS,
    AD_LOG,
    BLACKLIST,
    SCHEMAS,
    USERS,
    read_table,
)
from cartwake.sources.topics import FolderTopic
from cartwake.streaming.app import RealtimeApp
from cartwake.streaming.blacklist import (
    BlacklistDetection,
    BlacklistFilterJob,
    PermanentBanFilter,
)
from cartwake.streaming.bursts import ClickBursts
from cartwake.streaming.conversion import DailyPageConversion
from cartwake.streaming.drills import replay_until_crash, realtime_partitioned_topic
from cartwake.streaming.expiring_bans import ExpiringBanFilter
from cartwake.streaming.ingest import ClickDeduplication, ClickIngest
from cartwake.streaming.job import IMMEDIATE_TRIGGER
from cartwake.streaming.leaders import AreaTopAds, HourlyTopCategories
from cartwake.streaming.orders import ClickOrderJoin, UnpaidOrderAlerts
from cartwake.streaming.totals import AudienceTotals, DailyAdTotals, DailyCityTotals
from cartwake.streaming.windows import (
    ArrivalHourTrend,
    ClosingMinuteCounts,
    LastHourTrend,
    SlidingHourCounts,
)
from tests.shop import DAY, make_action, make_arrow_table, at, click, write_shop
from tests.support import (
    assert_matches_specification,
    sort_rows,
    rows,
    settings,
    run_sql,
)

TODAY = date(2019, 3, 21)


class FileStreamInput:
    """A file stream source that tests populate one Parquet file at a time."""

    def __init__(self, spark, folder: Path, table: str):
        self.spark = spark
        self.folder = folder / "topic"
        self.table = table
        self.folder.mkdir()
        self._files, self._ids = count(), count(1)

    def write(self, *records: dict) -> None:
        id_column = SCHEMAS[self.table].split()[0]
        records_with_ids = [
            {id_column: next(self._ids), **record} for record in records
        ]
        staging_path = self.folder.parent / "unfinished"
        pq.write_table(make_arrow_table(self.table, records_with_ids), staging_path)
        staging_path.rename(self.folder / f"{next(self._files)}.parquet")

    @contextmanager
    def into(self, job):
        """Start ``job`` and yield a function that processes records as one micro-batch."""
        stream = self.spark.readStream.schema(SCHEMAS[self.table]).parquet(
            str(self.folder)
        )
        with job.start(stream, trigger=IMMEDIATE_TRIGGER) as running_job:

            def send_batch(*records: dict):
                self.write(*records)
                running_job.catch_up()
                return running_job.queries[0].lastProgress

            yield send_batch


@pytest.fixture
def ad_feed(spark, tmp_path):
    return FileStreamInput(spark, tmp_path, AD_LOG)


@pytest.fixture
def action_feed(spark, tmp_path):
    return FileStreamInput(spark, tmp_path, ACTIONS)


@pytest.fixture
def store(spark, tmp_path):
    return FolderStore(spark, str(tmp_path / "store"))


@pytest.fixture
def listed(spark, tmp_path):
    return OperatorBlacklist.create(spark, str(tmp_path / "blacklist"))


def test_ban_takes_effect_in_next_slot_across_batches(spark, ad_feed, listed):
    job = BlacklistFilterJob(spark, listed.read, limit=2)
    with ad_feed.into(job) as send_batch:
        send_batch(click("u", -DAY), click("u", 0), click("u", 1))
        send_batch(click("u", 2.999, ad="2"), click("u", 3), click("other", 3))
    assert sorted(record_id for record_id, *_ in rows(job.accepted.read())) == [
        1,
        2,
        3,
        4,
        6,
    ]
    assert ("u", TODAY, "1", 2) in rows(job.counters.read())


def test_retried_batch_ignores_later_blacklist_changes(spark, tmp_path, listed):
    data_dir = write_shop(
        tmp_path / "shop", ads_log=[click("u")], ad_blacklist=[("u",)]
    )
    replay = Replay.of_ad_log(spark, data_dir)
    crashed_job = BlacklistFilterJob(spark, listed.read)
    replay_until_crash(crashed_job, replay, 1)
    listed.add(read_table(spark, data_dir, BLACKLIST))
    restarted_job = BlacklistFilterJob(spark, listed.read, crashed_job.folder)
    restarted_job.play(replay)
    assert (
        restarted_job.accepted.read().count(),
        restarted_job.gate.bans.read().count(),
    ) == (1, 0)


def test_app_publishes_all_outputs_from_accepted_clicks(spark, ad_feed, store, listed):
    midnight = DAY / 2
    app = RealtimeApp(spark, store, listed.read, limit=2)
    with ad_feed.into(app) as send_batch:
        send_batch(
            click("u2", midnight - 3660),
            click("u1", midnight - 120, arrives=midnight - 60),
            click("u1", midnight - 110, city="B", arrives=midnight - 60),
            click("u1", midnight - 60, ad="2"),
        )
        send_batch(
            click("u1", midnight, ad="3"),
            click("u2", midnight + 60, area="south", city="D"),
            click("u3", midnight - 50, ad="2", arrives=midnight + 60),
            # Synthetic malformed record.
            {**click(second=midnight + 60), "value": "oops,north,A"},
        )
    assert rows(store.read()) == sort_rows(
        ("blacklist", "u1", None),
        ("user:day:adsclick", "u1:2019-03-21:1", "2"),
        ("user:day:adsclick", "u1:2019-03-21:2", "1"),
        ("user:day:adsclick", "u2:2019-03-21:1", "1"),
        ("user:day:adsclick", "u2:2019-03-22:1", "1"),
        ("user:day:adsclick", "u3:2019-03-21:2", "1"),
        ("day:area:city:adsCount", "2019-03-21:north:A:1", "2"),
        ("day:area:city:adsCount", "2019-03-21:north:A:2", "2"),
        ("day:area:city:adsCount", "2019-03-21:north:B:1", "1"),
        ("day:area:city:adsCount", "2019-03-22:south:D:1", "1"),
        ("area:ads:top3:2019-03-21", "north", '[{"1":3},{"2":2}]'),
        ("area:ads:top3:2019-03-22", "south", '[{"1":1}]'),
        ("last_hour_ads_click", "1", '[{"23:58":2},{"00:01":1}]'),
        ("last_hour_ads_click", "2", '[{"23:59":2}]'),
    )
    assert rows(app.quarantine.read().select("reason")) == [("too_few_fields",)]


def test_counts_are_summed_when_store_fields_collide(spark, ad_feed, store):
    with ad_feed.into(DailyCityTotals(spark, store)) as send_batch:
        send_batch(click(area="x:y", city="z"))
        send_batch(click(area="x", city="y:z"))
    assert rows(store.read()) == [("day:area:city:adsCount", "2019-03-21:x:y:z:1", "2")]


def test_top_ads_are_ranked_by_cumulative_counts_across_batches(spark, ad_feed, store):
    with ad_feed.into(AreaTopAds(spark, store)) as send_batch:
        send_batch(*(click(ad=ad) for ad in "aaaabbccd"))
        assert rows(store.read().select("value")) == [('[{"a":4},{"b":2},{"c":2}]',)]
        send_batch(click(ad="d"), click(ad="d"))
        assert rows(store.read().select("value")) == [('[{"a":4},{"d":3},{"b":2}]',)]


def test_trend_drops_inactive_ads_and_defers_future_dated_clicks(spark, ad_feed, store):
    with ad_feed.into(LastHourTrend(spark, store)) as send_batch:
        send_batch(click(ad="old"), click(ad="early", second=600, arrives=1))
        assert rows(store.read().drop("store_key")) == [("old", '[{"12:00":1}]')]
        send_batch({**click(second=3600), "value": None})
        assert rows(store.read().drop("store_key")) == [("early", '[{"12:10":1}]')]


def test_clicks_expire_from_arrival_window_exactly_once(spark, ad_feed):
    job = ArrivalHourTrend(spark)
    arrivals = [0, 100, 200, 3600, 3700, 3750, 3801, 9000]
    with ad_feed.into(job) as send_batch:
        for now in arrivals:
            send_batch(click(second=-DAY, arrives=now))
            expected_count = sum(now - 3600 < arrival <= now for arrival in arrivals)
            assert rows(job.counts()) == [("1", "12:00", expected_count)]
    assert job.arrivals.read().count() == 1


def test_late_click_merges_two_bursts(spark, ad_feed):
    job = ClickBursts(spark, min_clicks=2)
    with ad_feed.into(job) as send_batch:
        send_batch(*(click(second=second) for second in (0, 10, 130, 140)))
        assert job.bursts().count() == 2
        send_batch(click(second=70, ad="2", arrives=DAY))
        assert rows(job.bursts().select("click_count", "ad_count")) == [(5, 2)]


def test_ban_expiry_resets_all_counts(spark, ad_feed):
    job = ExpiringBanFilter(spark, limit=2, duration=60)
    with ad_feed.into(job) as send_batch:
        send_batch(
            click(second=0, ad="2"), click(second=1), click(second=2), click(second=2)
        )
        send_batch(click(second=61.999), click(second=62, ad="2"), click(second=63))
        send_batch(click(second=64, ad="2"))
    assert rows(job.bans().select("record_id", "dropped_count")) == [(3, 2), (8, 0)]


@pytest.mark.parametrize(
    ("job_class", "rows_per_click"), [(ClickDeduplication, 1), (SlidingHourCounts, 6)]
)
def test_expired_state_is_evicted(spark, ad_feed, job_class, rows_per_click):
    with ad_feed.into(job_class(spark)) as send_batch:
        send_batch(click(ad="1"), click(ad="2"))
        progress = send_batch(click(second=3 * DAY))
    assert progress["stateOperators"][0]["numRowsTotal"] == rows_per_click


def read_store_counts(store) -> list[tuple]:
    return rows(store.read().where("store_key LIKE '%day:%'").select("field", "value"))


def test_overlapping_batches_keep_user_and_city_counts_consistent(
    spark, ad_feed, store, listed
):
    with ad_feed.into(RealtimeApp(spark, store, listed.read)) as send_batch:
        send_batch(*[click(second=0)] * 100)
        send_batch(*[click(second=10)] * 40)
        send_batch(click(second=1))
    assert read_store_counts(store) == [
        ("2019-03-21:north:A:1", "101"),
        ("u:2019-03-21:1", "101"),
    ]


def test_user_is_not_counted_until_removed_from_blacklist(
    spark, ad_feed, store, tmp_path
):
    def write_blacklist(*users: str) -> str:
        return write_shop(tmp_path / "shop", ad_blacklist=[(user,) for user in users])

    data_dir = write_blacklist("u", "idle")
    app = RealtimeApp(spark, store, lambda: read_table(spark, data_dir, BLACKLIST))
    with ad_feed.into(app) as send_batch:
        send_batch(*(click(ad=str(ad)) for ad in range(50)))
        assert rows(app.gate.counters.read()) == read_store_counts(store) == []
        write_blacklist("idle")
        send_batch(click(second=-5 * DAY, arrives=9))
    assert read_store_counts(store) == [
        ("2019-03-16:north:A:1", "1"),
        ("u:2019-03-16:1", "1"),
    ]
    assert rows(store.read().where("store_key = 'blacklist'").select("field")) == [
        ("idle",)
    ]


def test_filter_distinguishes_own_bans_from_external_bans_in_shared_set(
    spark, ad_feed, listed
):
    banned_ids = ["barred"]
    job = BlacklistFilterJob(spark, listed.read)
    job.gate = PermanentBanFilter(
        spark,
        job.path("gate"),
        listed.read,
        1,
        lambda df: df[df.user_id.isin(banned_ids)],
    )
    with ad_feed.into(job) as send_batch:
        send_batch(click("u"), click("barred"))
        banned_ids.append("u")
        send_batch(click("u", 2), click("u", 3))
    assert rows(job.accepted.read().select("record_id")) == [(1,), (3,)]


def test_out_of_order_batch_does_not_move_trend_window_backwards(spark, ad_feed, store):
    with ad_feed.into(LastHourTrend(spark, store)) as send_batch:
        send_batch(click(ad="first", second=61))
        send_batch(click(ad="second", second=59))
    expected = [("first", '[{"12:01":1}]'), ("second", '[{"12:00":1}]')]
    assert rows(store.read().drop("store_key")) == expected


def test_counts_with_lagging_partitions_match_sequential_reference(spark, tmp_path):
    rng = random.Random(3)
    clicks = [click(rng.choice("aab"), arrives=rng.randrange(90)) for _ in range(420)]
    processing_order = sorted(
        (
            arrival // 30 + record_id % 3,
            arrival,
            record_id,
            record["value"].split(",")[3],
        )
        for record_id, record in enumerate(clicks, start=1)
        for arrival in [(record["arrived_at"] - at(0)).seconds]
    )
    accepted_counts, ban_slots = Counter(), {}
    for _, arrival, _, user in processing_order:
        if arrival // 3 <= ban_slots.get(user, arrival):
            accepted_counts[user] += 1
            if accepted_counts[user] == 100:
                ban_slots[user] = arrival // 3
    data_dir = write_shop(tmp_path, ads_log=clicks)
    result_df = realtime_partitioned_topic(
        spark, data_dir, period_ends=[at(30), at(60)]
    )
    store_counts = dict(
        rows(result_df.where("store_key LIKE '%day:%'").select("field", "value"))
    )
    assert store_counts.pop("2019-03-21:north:A:1") == str(accepted_counts.total())
    assert store_counts == {
        f"{user}:2019-03-21:1": str(n) for user, n in accepted_counts.items()
    }


def test_closed_sessions_are_evicted_and_only_bursts_are_retained(spark, ad_feed):
    job = ClickBursts(spark, min_clicks=2)
    with ad_feed.into(job) as send_batch:
        send_batch(*(click(str(user)) for user in range(200)), click("0", 60))
        send_batch(click("later", 20 * DAY))
    assert rows(job.open_runs.read().select("user_id")) == [("later",)]
    assert rows(job.bursts().select("user_id", "click_count")) == [("0", 2)]


def test_salt_count_is_fixed_by_initial_shuffle_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "400"}):
        initial_job = ClickOrderJoin(spark)
    assert initial_job.salts == ClickOrderJoin(spark, initial_job.folder).salts == 40


def test_join_evicts_rows_that_can_no_longer_match(spark, ad_feed, tmp_path_factory):
    feeds = ad_feed, FileStreamInput(spark, tmp_path_factory.mktemp("actions"), ACTIONS)
    streams = (
        spark.readStream.schema(SCHEMAS[f.table]).parquet(str(f.folder)) for f in feeds
    )
    job = ClickOrderJoin(spark, salts=1)
    with job.start(*streams, trigger=IMMEDIATE_TRIGGER) as running_job:
        for second in (0, 10 * DAY):
            feeds[0].write(click("1", second))
            feeds[1].write(
                make_action(second=second, user_id=1, order_category_ids="1")
            )
            running_job.catch_up()
    # Only the later click and the later order remain in state, with one row each.
    state_df = job.waiting.read().select("record_id", "action_id")
    assert rows(state_df) == sort_rows((2, None), (None, 2))


class CacheLosingFilterJob(BlacklistFilterJob):
    """A filter job that clears the cached batch to simulate executor loss."""

    def process(self, batch_df, batch_id):
        self.spark.catalog.clearCache()
        super().process(batch_df, batch_id)


@pytest.mark.parametrize("state_store", [{}, CLUSTER_DEFAULTS], ids=["heap", "rocksdb"])
def test_recomputing_batch_after_cache_loss_does_not_double_count(
    spark, awkward_shop, state_store
):
    job = CacheLosingFilterJob(
        spark, lambda: read_table(spark, awkward_shop, BLACKLIST)
    )
    with settings(spark, state_store):
        job.play(Replay.of_ad_log(spark, awkward_shop))
    assert_matches_specification(
        job.accepted.read(), "ad_blacklist_feedback_filter", awkward_shop
    )
    counts_sql = "SELECT user_id, click_day, ad_id, count(*) FROM ($accepted_clicks) GROUP BY ALL"
    assert rows(job.counters.read()) == run_sql(awkward_shop, counts_sql)


def test_watermark_keeps_earliest_valid_click_processed_after_latest(spark, ad_feed):
    job = ClickDeduplication(spark)
    with ad_feed.into(job) as send_batch:
        send_batch(click("ahead", DAY, arrives=0), click("resent", -DAY, arrives=0))
        send_batch(click("resent", -DAY, arrives=0))
        send_batch(click("behind", -DAY, arrives=0), click("resent", -DAY, arrives=0))
    assert rows(job.clicks.read().select("user_id")) == [
        ("ahead",),
        ("behind",),
        ("resent",),
    ]


def test_late_clicks_are_routed_to_side_output(spark, ad_feed):
    job = ClosingMinuteCounts(spark)
    with ad_feed.into(job) as send_batch:
        send_batch(
            click("in time", 59, arrives=659.999), click("late", 59, arrives=660)
        )
    assert rows(job.late_clicks.read().select("user_id")) == [("late",)]


def test_alert_is_retracted_when_matching_payment_arrives(spark, action_feed):
    job = UnpaidOrderAlerts(spark)
    with action_feed.into(job) as send_batch:
        send_batch(
            *(make_action(session, 900, order_category_ids="1,2") for session in "abc"),
            make_action("d", 950, pay_category_ids="3"),
        )
        assert job.alerts.read().count() == 3
        send_batch(
            make_action("a", 2700, pay_category_ids="1,2"),
            make_action("b", 2701, pay_category_ids="1,2"),
            make_action("c", 900, pay_category_ids="2,1"),
            make_action("d", 900, order_category_ids="3"),
        )
        assert rows(job.alerts.read().select("session_id")) == [("b",), ("c",)]


def test_late_action_retracts_page_transition_from_another_day(spark, action_feed):
    job = DailyPageConversion(spark, path=[1, 2])
    with action_feed.into(job) as send_batch:
        send_batch(make_action(page=1))
        send_batch(make_action(page=2, second=3 * DAY))
        assert rows(job.conversion()) == [(TODAY, "1->2", 1, 1, 1.0)]
        send_batch(make_action(page=9, second=DAY))
        assert rows(job.conversion()) == [(TODAY, "1->2", 1, 0, 0.0)]


def test_starting_from_latest_includes_new_records_with_same_timestamp(spark, ad_feed):
    ad_feed.write(click(ad="history", second=-1), click(ad="history"))
    job = DailyAdTotals(spark)
    stream = FolderTopic(str(ad_feed.folder), start="latest").stream(spark, job.folder)
    with job.start(stream, trigger=IMMEDIATE_TRIGGER) as running_job:
        ad_feed.write(click(ad="new"))
        running_job.catch_up()
    assert rows(job.totals.read()) == [(TODAY, "new", 1)]


def make_job_and_reader(name: str, spark, data_dir: str, folder: str):
    """Return a new instance of the named job and a function that reads its result."""
    blacklist_df = read_table(spark, data_dir, BLACKLIST)
    match name:
        case "realtime_app_run":
            store = FolderStore(spark, f"{folder}/store")
            return RealtimeApp(spark, store, lambda: blacklist_df, folder), store.read
        case "ad_blacklist_detection":
            return (
                job := BlacklistDetection(spark, blacklist_df, folder)
            ), job.blacklist.read
        case "stream_ad_audience_segments":
            job = AudienceTotals(
                spark, lambda: read_table(spark, data_dir, USERS), folder
            )
            return job, job.totals.read
        case "ad_arrival_hour_trend":
            return (job := ArrivalHourTrend(spark, folder)), job.counts
        case "stream_sliding_hour_counts":
            return (job := SlidingHourCounts(spark, folder)), job.windows.read
        case "stream_minute_counts_with_lateness":
            return (job := ClosingMinuteCounts(spark, folder)), job.counts.read
        case "stream_click_dedup":
            return (job := ClickDeduplication(spark, folder)), job.clicks.read
        case "stream_click_bursts":
            return (job := ClickBursts(spark, folder)), job.bursts
        case "stream_expiring_bans":
            return (job := ExpiringBanFilter(spark, folder)), job.bans
        case "stream_unpaid_order_alerts":
            return (job := UnpaidOrderAlerts(spark, folder)), job.alerts.read
        case "stream_hourly_category_leaders":
            return (job := HourlyTopCategories(spark, folder)), job.leaders.read
        case "stream_daily_page_conversion":
            return (job := DailyPageConversion(spark, folder)), job.conversion


@pytest.mark.parametrize(
    ("name", "replay_of"),
    [
        ("realtime_app_run", Replay.of_ad_log),
        ("ad_blacklist_detection", Replay.of_ad_log),
        ("stream_ad_audience_segments", Replay.of_ad_log),
        ("ad_arrival_hour_trend", Replay.of_ad_log),
        ("stream_sliding_hour_counts", Replay.of_ad_log),
        ("stream_minute_counts_with_lateness", Replay.of_ad_log),
        ("stream_click_dedup", Replay.of_ad_log),
        ("stream_click_bursts", Replay.of_ad_log),
        ("stream_expiring_bans", Replay.of_ad_log),
        ("stream_unpaid_order_alerts", Replay.of_actions),
        ("stream_hourly_category_leaders", Replay.of_actions),
        ("stream_daily_page_conversion", Replay.of_actions),
    ],
)
def test_result_is_unaffected_by_crash_or_batch_size(
    spark, awkward_shop, tmp_path, name, replay_of
):
    with settings(spark, {MIN_DELIVERIES_SETTING: "4"}):
        replay = replay_of(spark, awkward_shop)
    crashed_job, _ = make_job_and_reader(name, spark, awkward_shop, str(tmp_path))
    replay_until_crash(crashed_job, replay, 2)
    restarted_job, read_result = make_job_and_reader(
        name, spark, awkward_shop, str(tmp_path)
    )
    restarted_job.play(replay)
    assert_matches_specification(read_result(), name, awkward_shop)


@pytest.mark.parametrize(
    ("job_class", "entries"),
    [
        (
            DailyCityTotals,
            "store_field, sum(click_count)::TEXT FROM ($ad_daily_city_counts) GROUP BY 1",
        ),
        (AreaTopAds, "area, top_ads FROM ($ad_area_top3)"),
        (LastHourTrend, "ad_id, trend FROM ($ad_last_hour_trend)"),
    ],
    ids=["totals", "ranking", "trend"],
)
def test_publishing_resumes_after_crash(spark, awkward_shop, store, job_class, entries):
    replay = Replay.of_ad_log(spark, awkward_shop)
    crashed_job = job_class(spark, store)
    replay_until_crash(crashed_job, replay, 2)
    job_class(spark, store, crashed_job.folder).play(replay)
    assert rows(store.read().drop("store_key")) == run_sql(
        awkward_shop, f"SELECT {entries}"
    )


def restart_for_every_delivery(job, *replays: Replay) -> None:
    """Restart ``job`` after each release of input data.

    Each replay is released in full, except the last, which is released one delivery at a time.
    """
    while pending := [replay for replay in replays if replay.waiting()]:
        pending[0].release(pending[0].waiting() if len(pending) > 1 else 1)
        with job.start(
            *(replay.stream() for replay in replays), trigger=IMMEDIATE_TRIGGER
        ) as running_job:
            running_job.catch_up()


def test_ingest_resumes_and_accounts_for_every_record(spark, awkward_shop):
    job = ClickIngest(spark)
    restart_for_every_delivery(job, Replay.of_ad_log(spark, awkward_shop))
    assert_matches_specification(job.clicks(), "ad_click_ingest", awkward_shop)
    assert_matches_specification(job.quarantine(), "ad_log_rejects", awkward_shop)


def test_join_resumes_and_tolerates_lagging_stream(spark, awkward_shop):
    job = ClickOrderJoin(spark)
    replays = Replay.of_ad_log(spark, awkward_shop), Replay.of_actions(
        spark, awkward_shop
    )
    restart_for_every_delivery(job, *replays)
    assert_matches_specification(job.pairs(), "stream_click_order_join", awkward_shop)

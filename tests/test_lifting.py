"""Tests for unbanning users while the streaming app is running."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date

from cartwake.sinks.stores import FolderStore
from cartwake.sources.replay import MIN_DELIVERIES_SETTING, Replay
from cartwake.sources.tables import AD_LOG, BAN_LIFTS, BLACKLIST, read_table
from cartwake.streaming.drills import replay_until_crash
from cartwake.streaming.lifting import (
    RevocableBanApp,
    ad_unban_and_recount,
    event_time,
    union_unban_requests,
)
from tests.shop import DAY, at, click, write_shop
from tests.support import sort_rows, rows, settings

TODAY = date(2019, 3, 21)


def lift(user: str | None, second: float) -> dict:
    return {"lifted_at": at(second), "user_id": user}


def simulate_bans(
    clicks, unbans, banned: set, limit: int
) -> tuple[Counter, Counter, set]:
    """Return accepted and dropped click counts per key, and the final set of banned users."""
    events_by_slot = defaultdict(list)
    for user, second, ad, arrival in clicks:
        events_by_slot[arrival // 3].append((user, (user, at(second).date(), ad)))
    for user, second in unbans:
        events_by_slot[second // 3].append((user, None))
    accepted, dropped = Counter(), Counter()
    for _, events in sorted(events_by_slot.items()):
        toggled_users = set()
        for user, key in events:
            if key is None:
                toggled_users |= {user} & banned
            elif user in banned:
                dropped[key] += 1
            else:
                accepted[key] += 1
                toggled_users |= {user} if accepted[key] >= limit else set()
        banned = banned ^ toggled_users
    return accepted, dropped, banned


def test_unban_preserves_counters_so_next_click_bans_again(spark, tmp_path):
    shop = write_shop(
        tmp_path,
        ads_log=[
            *(click(user, 0) for user in ("again", "quiet") for _ in range(100)),
            *(click("again", second) for second in (3, 8.9, 9, 12)),
            click("quiet", 30, ad="2"),
            *(click("listed", second) for second in (0, 30)),
        ],
        ad_blacklist=[("listed",)],
        ad_ban_lift=[
            lift("again", 1),
            lift("again", 6),
            lift("quiet", 6),
            lift("listed", 20),
        ],
    )
    assert rows(ad_unban_and_recount(spark, shop)) == sort_rows(
        ("again", TODAY, "1", 101, 3, True),
        ("quiet", TODAY, "1", 100, 0, False),
        ("quiet", TODAY, "2", 1, 0, False),
        ("listed", TODAY, "1", 1, 1, False),
    )


def test_replay_with_split_slots_and_crash_matches_sequential_simulation(
    spark, tmp_path
):
    rng = random.Random(3)
    users = [*"abcdefgh", "", " a"]
    clicks = [
        (
            rng.choice(users),
            arrival - rng.choice([0, 0, DAY]),
            rng.choice("123"),
            arrival,
        )
        for arrival in rng.choices(range(60), k=500)
    ]
    unbans = [
        (rng.choice([*users, None, "unknown"]), rng.randrange(-3, 63))
        for _ in range(90)
    ]
    shop = write_shop(
        tmp_path / "shop",
        ads_log=[
            click(user, second, ad, arrives=arrival)
            for user, second, ad, arrival in clicks
        ],
        ad_blacklist=[("a",), ("never seen",)],
        ad_ban_lift=[lift(*unban) for unban in unbans],
    )
    log = union_unban_requests(
        read_table(spark, shop, AD_LOG), read_table(spark, shop, BAN_LIFTS)
    )
    with settings(spark, {MIN_DELIVERIES_SETTING: "1"}):
        replay = Replay(log, event_time(), [at(second) for second in (0, 22, 41)])

    def create_app() -> tuple[RevocableBanApp, FolderStore]:
        store = FolderStore(spark, str(tmp_path / "store"))
        blacklist_df = read_table(spark, shop, BLACKLIST)
        return (
            RevocableBanApp(spark, store, blacklist_df, str(tmp_path / "app"), limit=3),
            store,
        )

    replay_until_crash(create_app()[0], replay, 2)
    app, store = create_app()
    app.play(replay)

    accepted, dropped, banned = simulate_bans(clicks, unbans, {"a", "never seen"}, 3)
    expected = ((*key, accepted[key], dropped[key]) for key in accepted + dropped)
    assert rows(app.gate.counters.read()) == sort_rows(*expected)
    stored = rows(store.read())
    assert {field for key, field, _ in stored if key == "blacklist"} == banned
    for counter_key in ("user:day:adsclick", "day:area:city:adsCount"):
        assert (
            sum(int(value) for key, _, value in stored if key == counter_key)
            == accepted.total()
        )


def test_large_batch_evaluates_only_ban_candidates(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("cartwake.streaming.triage.MIN_TRIAGE_ROWS", 0)
    click_times = {
        "calm": (0, 30),
        "slow": (0, 9, 30, 36, 45),
        "listed": (0, 30),
        "new": (33,),
    }
    clicks = [
        (user, second, "1", second)
        for user in click_times
        for second in click_times[user]
    ]
    unbans = [("listed", 10), ("slow", 39), ("new", 30), (None, 30)]
    shop = write_shop(
        tmp_path / "shop",
        ads_log=[click(user, second) for user, second, *_ in clicks],
        ad_blacklist=[("listed",)],
        ad_ban_lift=[lift(*unban) for unban in unbans],
    )
    log = union_unban_requests(
        read_table(spark, shop, AD_LOG), read_table(spark, shop, BAN_LIFTS)
    )
    store = FolderStore(spark, str(tmp_path / "store"))
    app = RevocableBanApp(spark, store, read_table(spark, shop, BLACKLIST), limit=3)
    with settings(spark, {MIN_DELIVERIES_SETTING: "1"}):
        app.play(Replay(log, event_time(), [at(30)]))

    accepted, dropped, banned = simulate_bans(clicks, unbans, {"listed"}, 3)
    expected = ((*key, accepted[key], dropped[key]) for key in accepted + dropped)
    assert rows(app.gate.counters.read()) == sort_rows(*expected)
    stored = rows(store.read())
    assert (
        {field for key, field, _ in stored if key == "blacklist"} == banned == {"slow"}
    )
    for counter_key in ("user:day:adsclick", "day:area:city:adsCount"):
        assert (
            sum(int(value) for key, _, value in stored if key == counter_key)
            == accepted.total()
        )
    assert {user for user, *_ in rows(app.gate._verdicts.read())} == {"slow", "listed"}

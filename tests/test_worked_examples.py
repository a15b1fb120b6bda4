"""Tests that run jobs on small edge-case inputs and compare with hand-computed results."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from tests.shop import DAY, make_action, at, click, write_shop
from tests.support import discover_jobs, assert_same_rows, sort_rows, rows

TODAY = date(2019, 3, 21)
MIDNIGHT = DAY // 2


def day(offset: int) -> date:
    return TODAY + timedelta(days=offset)


def time(second: float) -> datetime:
    return at(second).replace(tzinfo=None)


def make_page_visits(session: str, *pages: int | None) -> list[dict]:
    return [make_action(session, second, page) for second, page in enumerate(pages)]


def make_product_clicks(session: str, *products: int) -> list[dict]:
    return [
        make_action(session, second, click_product_id=product)
        for second, product in enumerate(products)
    ]


def make_user_actions(user: int | None, *seconds: float) -> list[dict]:
    return [make_action(second=second, user_id=user) for second in seconds]


def make_input_tables(*actions: dict, **tables: list) -> dict:
    return {"user_visit_action": list(actions), **tables}


def ads(*clicks: dict, **tables: list) -> dict:
    return {"ads_log": list(clicks), **tables}


BASKETS = make_input_tables(
    *(
        make_action(order_category_ids=ids)
        for ids in ("1,2", "2,1,1", "1,2,3", "1,3", "4", ",")
    )
)
TASK = {"start_date": TODAY, "end_date": TODAY, "target_page_flow": "1,1,2,x,3, 4"}

# Maps each job name to its input tables and complete expected output.
EXAMPLES = {
    "actions_of_dates_and_ages": (
        make_input_tables(
            *make_user_actions(1, -DAY - MIDNIGHT - 1, -DAY - MIDNIGHT),
            *make_user_actions(2, 3 * DAY + MIDNIGHT - 1, 3 * DAY + MIDNIGHT),
            *make_user_actions(3, 0),
            user_info=[(1, 20, "a", 0), (2, 50, None, 1), (3, 51, "a", 0)],
        ),
        [
            (2, 1, "s", 1, datetime(2019, 3, 20), None, 20, "a", 0),
            (3, 2, "s", 1, datetime(2019, 3, 24, 23, 59, 59), None, 50, None, 1),
        ],
    ),
    "tasks_page_conversion": (
        make_input_tables(
            *make_page_visits("s", 1, 1, 2, 3, 4),
            *make_page_visits("t", 1, None, 2),
            analysis_task=[{"task_id": "t", **TASK}],
        ),
        [("t", "1->1", 1, 3, 1 / 3), ("t", "1->2", 1, 3, 1 / 3)],
    ),
    "action_category_facts": (
        make_input_tables(
            make_action(click_category_id=5, order_category_ids="9"),
            make_action(pay_category_ids="7,, 7"),
        ),
        [
            (1, None, "s", time(0), "click", 1, "5"),
            (2, None, "s", time(0), "pay", 1, "7"),
            (2, None, "s", time(0), "pay", 2, " 7"),
        ],
    ),
    "action_identity_stitching": (
        make_input_tables(
            *make_user_actions(None, 0),
            *make_user_actions(7, 0),
            *make_user_actions(None, 0),
            *make_user_actions(8, 0),
            make_action(""),
            make_action("", user_id=9),
        ),
        [
            *[(1, "s", time(0), 7, "later"), (2, "s", time(0), 7, "own")],
            *[(3, "s", time(0), 7, "earlier"), (4, "s", time(0), 8, "own")],
            *[(5, "", time(0), None, "guest"), (6, "", time(0), 9, "own")],
        ],
    ),
    "page_transition_matrix": (
        make_input_tables(*make_page_visits("s", 1, 1, 2, None, 1), make_action(None)),
        [(1, 1, 1, 4, 0.25), (1, 2, 1, 4, 0.25)],
    ),
    "area_least_clicked_products": (
        make_input_tables(
            *(
                make_action(click_product_id=int(product), city_id=1)
                for product in "012233444"
            ),
            city_info=[(1, "A", "north")],
            product_info=list(enumerate("abcdef")),
        ),
        [
            ("north", "a", 1, 1),
            ("north", "b", 1, 1),
            ("north", "c", 2, 3),
            ("north", "d", 2, 3),
        ],
    ),
    "daily_category_rank_moves": (
        make_input_tables(
            *(make_action(click_category_id=category) for category in (9, 10)),
            *(make_action(second=days * DAY, click_category_id=9) for days in (1, 3)),
        ),
        [
            *[
                (TODAY, "10", 1, 1, 0, 0, None, None),
                (TODAY, "9", 2, 1, 0, 0, None, None),
            ],
            *[(day(1), "9", 1, 1, 0, 0, 2, 1), (day(3), "9", 1, 1, 0, 0, None, None)],
        ],
    ),
    "area_category_conversion_cube": (
        make_input_tables(
            *[make_action(click_category_id=1, city_id=1)] * 2,
            make_action(order_category_ids="1"),
            city_info=[(1, "A", "west"), (1, "B", "east")],
        ),
        [
            ("area_category", "east", "1", 2, 0, 0, 0.0, None),
            ("area_category", "unknown", "1", 0, 1, 0, None, 0.0),
            ("area", "east", None, 2, 0, 0, 0.0, None),
            ("area", "unknown", None, 0, 1, 0, None, 0.0),
            ("category", None, "1", 2, 1, 0, 0.5, 0.0),
            ("total", None, None, 2, 1, 0, 0.5, 0.0),
        ],
    ),
    "segment_top_categories": (
        make_input_tables(
            make_action(user_id=1, click_category_id=1),
            make_action(user_id=2, order_category_ids="2,2"),
            user_info=[(1, 59, "a", 0), (2, 60, "a", 9)],
        ),
        [
            *[("age", "50-59", "1", 1, 1, 0, 0), ("age", None, "2", 1, 0, 2, 0)],
            *[("gender", "0", "1", 1, 1, 0, 0), ("gender", None, "2", 1, 0, 2, 0)],
            *[
                ("professional", "a", "1", 1, 1, 0, 0),
                ("professional", "a", "2", 2, 0, 2, 0),
            ],
        ],
    ),
    "dimension_reference_audit": (
        make_input_tables(
            make_action(user_id=1, city_id=1, click_product_id=0),
            make_action(second=DAY, user_id=2, city_id=1),
            city_info=[(1, "A", "west")] * 2,
            user_info=[(1, 30, "a", 0)],
        ),
        [
            ("city", 1, 2, 2, TODAY, day(1)),
            ("product", 0, 0, 1, TODAY, TODAY),
            ("user", 2, 0, 1, day(1), day(1)),
        ],
    ),
    "category_ranking_without_robots": (
        make_input_tables(
            *[make_action("robot", click_category_id=1)] * 500,
            *[make_action(click_category_id=2)] * 499,
        ),
        [("1", 1, None, 500, 1.0), ("2", 2, 1, 499, 0.0)],
    ),
    "search_keyword_click_through": (
        make_input_tables(
            make_action("s", 0, search_keyword=" Green \t TEA"),
            make_action("s", 1, search_keyword="green tea"),
            make_action("s", 2, search_keyword="green tea", click_category_id=1),
            make_action("s", 3, order_category_ids="1"),
            make_action("t", 0, search_keyword="green tea"),
        ),
        [("green tea", 3, 2, 1, 2, 1 / 3)],
    ),
    "category_basket_rules": (
        BASKETS,
        [("1", "2", 3, 0.75, 1.25), ("2", "1", 3, 1.0, 1.25)],
    ),
    "frequent_category_sets": (BASKETS, [("1,2", 2, 3, 0.6)]),
    "next_clicked_products": (
        make_input_tables(
            *make_product_clicks("s", 0, 0, 2, 0, 2),
            *make_product_clicks("t", 0, -1, 1),
            product_info=[(1, "pen")],
        ),
        [(0, 1, "pen", 1, 1), (0, 2, None, 1, 2), (2, 0, None, 1, 1)],
    ),
    "weekly_retention_cohorts": (
        make_input_tables(
            *make_user_actions(1, 0, 3 * DAY + MIDNIGHT - 1),
            *make_user_actions(2, 0, 3 * DAY + MIDNIGHT),
        ),
        [(day(-3), 0, 2, 2, 1.0), (day(-3), 1, 1, 2, 0.5)],
    ),
    "rolling_active_users": (
        make_input_tables(
            *make_user_actions(1, 0), *make_user_actions(2, 6 * DAY, 7 * DAY)
        ),
        [(TODAY, 1, 1, 1, 1.0), (day(6), 1, 1, 2, 0.5), (day(7), 1, 0, 1, 1.0)],
    ),
    "session_length_distribution": (
        make_input_tables(
            make_action("s", 0),
            make_action("s", 1799),
            make_action("t", 0),
            make_action("t", 1800),
        ),
        [("seconds", 600, 1, 0.5), ("seconds", 1800, 1, 0.5), ("actions", 2, 2, 1.0)],
    ),
    "top_page_paths": (
        make_input_tables(
            *make_page_visits("s", 1, 2, 2, 1, 2, 1, 2),
            *make_page_visits("t", 2, 1, None, 2, 1),
        ),
        [("2->1->2->1", 2, 2, 1), ("1->2->1->2", 1, 2, 2)],
    ),
    "page_entry_exit_dwell": (
        make_input_tables(
            *make_user_actions(1, 0, 0, 3, 1803),
            make_action("s", 3604, 2),
            make_action("t", 0, 2),
        ),
        [(1, 4, 1, 0, 0, 601.0, 3.0), (2, 2, 1, 2, 1, None, None)],
    ),
    "page_order_probability": (
        make_input_tables(
            *make_page_visits("s", 1, 2, 1),
            make_action("s", 5, 2, order_category_ids="1"),
            make_action("s", 6, 3),
            make_action("t"),
        ),
        [(1, 3, 0.5), (2, 2, 0.75)],
    ),
    "user_visits_by_inactivity": (
        make_input_tables(*make_user_actions(1, 0, 1800, 3601)),
        [(1, 1, time(0), time(1800), 2, 1), (1, 2, time(3601), time(3601), 1, 1)],
    ),
    "user_recency_frequency_scores": (
        make_input_tables(
            *[make_action(user_id=1, pay_category_ids="1")] * 2,
            make_action(second=DAY, user_id=2, pay_category_ids="1,,1"),
        ),
        [(1, TODAY, 2, 2, 1, 3, 1), (2, day(1), 1, 2, 3, 1, 1)],
    ),
    "ad_blacklist_live_reload": (
        ads(
            *(click(arrives=-3 * DAY - MIDNIGHT - offset) for offset in (0.001, 0)),
            ad_blacklist=[("u",)],
        ),
        [(TODAY, "1", 1, 1)],
    ),
    "ad_billable_clicks": (
        ads(
            *(click("abuser", second) for second in range(100)),
            *(click("resender", second % 99) for second in range(100)),
            click("listed"),
            ad_blacklist=[("listed",)],
        ),
        [(TODAY, "1", 201, 1, 1, 100, 99)],
    ),
    "blacklist_threshold_sweep": (
        ads(
            *[click("a")] * 100,
            *[click("b")] * 99,
            click("b", ad="2"),
            ad_blacklist=[("b",)],
        ),
        [
            *[(threshold, 2, 1, 200, 1.0) for threshold in (5, 10, 20, 50)],
            *[(100, 1, 0, 100, 0.5), (200, 0, 0, 0, 0.0)],
        ],
    ),
    "ad_rolling_day_abusers": (
        ads(*[click("a"), click("b")] * 99, click("a", DAY - 1), click("b", DAY)),
        [("a", "1", time(DAY - 1), 100, False)],
    ),
    "ad_last_click_attribution": (
        make_input_tables(
            *(
                make_action(second=delay, user_id=7, order_category_ids="1")
                for delay in (0, DAY, DAY + 1)
            ),
            ads_log=[click("7", ad="first"), click("7", ad="second"), click("07", 5)],
        ),
        [
            (1, 7, time(0), 1, "first", 0),
            (2, 7, time(DAY), 1, "first", 1000 * DAY),
            (3, 7, time(DAY + 1), None, None, None),
        ],
    ),
    "ad_hourly_spikes": (
        ads(
            *[click("a", -DAY)] * 96,
            *[click("a")] * 15,
            *[click("b")] * 5,
            *[click(ad="2")] * 19,
        ),
        [("1", time(-DAY), 96, 0.0, 1, 1.0), ("1", time(0), 20, 4.0, 2, 0.75)],
    ),
    "ad_location_audit": (
        ads(
            click(),
            click(),
            click(area="North"),
            click(city="a"),
            city_info=[(1, "A", "north")] * 2,
        ),
        [
            ("north", "A", "ok", 2, 1),
            ("North", "A", "wrong_area", 1, 1),
            ("north", "a", "unknown_city", 1, 1),
        ],
    ),
    "ad_frequency_distribution": (
        ads(*map(click, "abcdddee"), ad_blacklist=[("e",)]),
        [("1", 1, 3, 4, 1.0), ("1", 3, 1, 1, 0.25)],
    ),
    "abuse_risk_propagation": (
        ads(
            click("listed"),
            click("near"),
            click("far", city="B"),
            ad_blacklist=[("listed",)],
        ),
        [
            ("listed", True, 1, 1.0),
            ("near", False, 1, 1 - 2**-10),
            ("far", False, 1, 0.0),
        ],
    ),
    "ad_removal_effect_attribution": (
        make_input_tables(
            make_action(second=1, user_id=1, order_category_ids="1"),
            ads_log=[
                click("1", 0, "a"),
                click("1", 1, "b"),
                click("1", 2, "c"),
                click("2", 0, "b"),
            ],
        ),
        [("a", 1, 0.5), ("b", 2, 1.0)],
    ),
    "ad_store_rebuild": (
        ads(
            *[click()] * 100,
            click(second=2),
            click(second=3),
            click("x"),
            ad_blacklist=[("x",)],
        ),
        [
            *[("blacklist", "u", None), ("blacklist", "x", None)],
            ("user:day:adsclick", "u:2019-03-21:1", "101"),
            ("day:area:city:adsCount", "2019-03-21:north:A:1", "101"),
            ("area:ads:top3:2019-03-21", "north", '[{"1":101}]'),
            ("last_hour_ads_click", "1", '[{"12:00":101}]'),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield result futures for the selected examples, keyed by job name.

    Jobs this small spend most of their time waiting, so they run concurrently.
    """
    jobs = discover_jobs()
    base_dir = tmp_path_factory.mktemp("examples")

    def run_example(name: str) -> list[tuple]:
        return rows(jobs[name](spark, write_shop(base_dir / name, **EXAMPLES[name][0])))

    selected_tests = (
        test for test in request.session.items if test.function is test_example
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_example, name)
            for name in (t.callspec.params["name"] for t in selected_tests)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_example(results, name):
    assert_same_rows(results[name].result(), sort_rows(*EXAMPLES[name][1]))

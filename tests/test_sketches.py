"""Tests that sketches and samples match exact results within their documented error bounds."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cartwake.plans.behaviour.sessions import sample_sessions, session_sample_by_hour
from cartwake.plans.sketches.audiences import (
    approx_ad_audience_overlap,
    approx_ad_reach,
)
from cartwake.plans.sketches.screening import (
    approx_abuse_candidates,
    approx_blacklist_screen,
    approx_scripted_sessions,
    build_blacklist_bloom_filter,
    probe_bloom_filter,
)
from cartwake.plans.sketches.traffic import (
    approx_area_heavy_products,
    approx_click_delay_quantiles,
    heavy_hitter_products,
)
from cartwake.sources.tables import ACTIONS, CITIES, read_table
from tests.shop import DAY, make_action, click, write_shop
from tests.support import rows, run_sql


@pytest.fixture(scope="module")
def crowded_shop(tmp_path_factory):
    """Write more distinct users and products than the sketches can hold to force approximation."""
    rng = random.Random(4)
    audiences = {
        "a": range(30_000),
        "b": range(15_000, 45_000),
        "c": range(29_900, 30_000),
    }
    clicks = [
        click(
            str(user), user % 9 * DAY, ad, arrives=user % 9 * DAY + rng.expovariate(0.1)
        )
        for ad, users in audiences.items()
        for user in users
    ]
    products = [int(rng.paretovariate(0.1)) % 10**9 for _ in range(80_000)]
    return write_shop(
        tmp_path_factory.mktemp("crowded"),
        ads_log=clicks + [click("abuser")] * 100,
        ad_blacklist=[(str(user),) for user in range(0, 45_000, 9)],
        user_visit_action=[
            make_action(None, click_product_id=item, city_id=1) for item in products
        ],
        city_info=[(1, "A", "north")],
    )


@pytest.fixture(params=["awkward", "crowded", "sample"])
def shop(request, data_root):
    if request.param == "sample":
        return f"{data_root}/sf0.01"
    return request.getfixturevalue(f"{request.param}_shop")


def test_ad_reach_within_error_bound(spark, shop):
    query = """
        SELECT ad_id, grain, period_start, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'week', 'all']) AS grain,
                     unnest([click_day, date_trunc('week', click_day)::DATE, NULL]) AS period_start
              FROM ($parsed_clicks))
        GROUP BY ALL"""
    estimates = rows(approx_ad_reach(spark, shop))
    for actual, expected in zip(estimates, run_sql(shop, query), strict=True):
        assert actual[:4] == expected[:4]
        assert abs(actual[4] - expected[4]) <= 0.04 * expected[4]


def test_audience_overlap_within_error_bound(spark, shop):
    ad_users = run_sql(
        shop, "SELECT ad_id, list(user_id) FROM ($parsed_clicks) GROUP BY ALL"
    )
    audiences = {ad: set(users) for ad, users in ad_users}
    actual = rows(approx_ad_audience_overlap(spark, shop))
    assert sorted(row[:2] for row in actual) == list(combinations(sorted(audiences), 2))
    for ad_a, ad_b, intersection_estimate, jaccard_estimate in actual:
        intersection_size = len(audiences[ad_a] & audiences[ad_b])
        union_size = len(audiences[ad_a] | audiences[ad_b])
        assert abs(intersection_estimate - intersection_size) <= 0.04 * union_size
        assert jaccard_estimate == pytest.approx(
            intersection_size / union_size, abs=0.04
        )


def test_delay_quantiles_within_rank_error_bound(spark, shop):
    query = """SELECT arrived_at::DATE, area, count(*),
                      list_sort(list(epoch_us(arrived_at) // 1000 - epoch_ms(ts)))
               FROM ($parsed_clicks) GROUP BY ALL"""
    actual = rows(approx_click_delay_quantiles(spark, shop))
    for row, (*group, delays) in zip(actual, run_sql(shop, query), strict=True):
        assert list(row[:3]) == group
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert value in delays
            assert bisect_left(delays, value) <= (quantile + 0.005) * len(delays)
            assert bisect_right(delays, value) >= (quantile - 0.005) * len(delays)


def test_heavy_hitter_products_within_error_bound(spark, shop):
    query = """SELECT area, click_product_id, count(*),
                      (sum(count(*)) OVER (PARTITION BY area))::INT
               FROM user_visit_action JOIN ($city_areas) USING (city_id)
               WHERE click_product_id > -1 GROUP BY area, click_product_id"""
    estimates = {
        row[:2]: row[2:] for row in rows(approx_area_heavy_products(spark, shop))
    }
    for area, product, clicks, total in run_sql(shop, query):
        estimate = estimates.pop((area, product), None)
        if estimate is None:
            assert clicks <= 0.002 * total
        else:
            assert clicks >= 0.001 * total
            assert estimate == (total, pytest.approx(clicks, abs=0.001 * total))
    assert not estimates


def test_abuse_candidates_match_exact_results(spark, shop):
    query = """SELECT user_id, click_day, ad_id, count(*) FROM ($parsed_clicks)
               GROUP BY ALL HAVING count(*) >= 100"""
    assert rows(approx_abuse_candidates(spark, shop)) == run_sql(shop, query) != []


def test_blacklist_screen_has_no_false_negatives_and_few_false_positives(spark, shop):
    query = """SELECT user_id, count(*), user_id IN (FROM ad_blacklist) FROM ($parsed_clicks)
               GROUP BY user_id"""
    users = run_sql(shop, query)
    blacklisted = {
        (user, clicks) for user, clicks, is_blacklisted in users if is_blacklisted
    }
    flagged = set(rows(approx_blacklist_screen(spark, shop)))
    assert blacklisted <= flagged <= {row[:2] for row in users}
    assert len(flagged - blacklisted) <= max(2, 0.01 * (len(users) - len(blacklisted)))


def test_million_user_bloom_filter_uses_under_two_bytes_per_user(spark, tmp_path):
    def make_users(start: int, end: int):
        return spark.range(start, end).select(
            F.col("id").cast("string").alias("user_id")
        )

    build_blacklist_bloom_filter(make_users(0, 10**6)).write.parquet(
        str(tmp_path / "summary")
    )
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 2 * 10**6
    bloom_filter = spark.read.parquet(str(tmp_path / "summary"))
    assert probe_bloom_filter(make_users(0, 10**6), bloom_filter).count() == 10**6
    assert probe_bloom_filter(make_users(-100_000, 0), bloom_filter).count() < 1200


def test_heavy_hitters_reject_threshold_below_sketch_precision(spark, awkward_shop):
    with pytest.raises(ValueError, match="no sketch"):
        heavy_hitter_products(
            *(read_table(spark, awkward_shop, name) for name in (ACTIONS, CITIES)), 1e-7
        )


def test_scripted_sessions_have_high_recall_and_no_false_positives(spark, data_root):
    shop = f"{data_root}/sf0.01"
    query = """
        WITH sets AS (SELECT session_id, list(DISTINCT click_product_id) AS items
                      FROM user_visit_action WHERE click_product_id > -1
                      GROUP BY ALL HAVING len(items) >= 10)
        SELECT a.session_id, b.session_id, len(list_intersect(a.items, b.items)) AS shared,
               shared / (len(a.items) + len(b.items) - shared) AS similarity
        FROM sets a JOIN sets b ON a.session_id < b.session_id WHERE similarity >= 0.7"""
    actual = rows(approx_scripted_sessions(spark, shop))
    expected = run_sql(shop, query)
    assert set(actual) <= set(expected)
    assert len(set(actual)) == len(actual) >= 0.9 * len(expected) > 0


def test_stratified_sample_takes_exact_fraction_per_hour(spark, data_root):
    shop = f"{data_root}/sf0.1"
    query = """SELECT session_id, date_trunc('hour', started_at) AS hour,
                      count(*) OVER (PARTITION BY hour), action_count, minute(started_at) < 30
               FROM ($session_summary)"""
    is_early = {row[:4]: row[4] for row in run_sql(shop, query)}
    sample = rows(session_sample_by_hour(spark, shop))
    assert len(set(sample)) == len(sample) and set(sample) <= set(is_early)
    quotas = {hour: math.ceil(size / 10) for _, hour, size, _ in is_early}
    assert Counter(hour for _, hour, *_ in sample) == quotas
    for predicate in (is_early.get, lambda session: session[3] == 1):
        population_rate = sum(map(predicate, is_early)) / len(is_early)
        assert sum(map(predicate, sample)) / len(sample) == pytest.approx(
            population_rate, abs=0.03
        )


def test_sample_depends_on_seed_but_not_row_order(spark, tmp_path, sliced):
    records = [make_action(f"s{i}", i) for i in range(200)] + [make_action(None)]
    actions = read_table(
        spark, write_shop(tmp_path, user_visit_action=records), ACTIONS
    )
    sample = rows(sample_sessions(actions, 0.07, seed=1))
    assert len(sample) == 14
    assert sample == rows(
        sample_sessions(actions.orderBy(F.desc("action_id")), 0.07, seed=1)
    )
    assert sample != rows(sample_sessions(actions, 0.07, seed=2))

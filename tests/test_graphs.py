"""Tests for the graph and pattern-mining jobs on skewed and edge-case inputs."""

from __future__ import annotations

import random

from cartwake.plans.behaviour.baskets import frequent_category_sequences
from cartwake.plans.behaviour.navigation import funnel_progress
from cartwake.plans.graphs.fraud import click_fraud_rings
from cartwake.plans.graphs.products import product_click_distance, product_click_rank
from cartwake.sources.tables import ACTIONS, read_table
from tests.shop import make_action, click, write_shop
from tests.support import assert_matches_specification, sort_rows, rows


def test_fraud_ring_is_detected_among_more_active_users(spark, tmp_path):
    # Each time slot the pair shares also contains a different, more active, unrelated user.
    log = [
        click(user, second)
        for second in range(3)
        for user in ("a", "b", f"busy {second}")
    ]
    for i in range(3):
        for second in range(100 * i + 10, 100 * i + 15):
            slot_users = [f"busy {i}", *(f"{second}/{j}" for j in range(4))]
            log += [click(user, second) for user in slot_users]
    shop = write_shop(tmp_path, ads_log=log, ad_blacklist=[("b",)])
    assert rows(click_fraud_rings(spark, shop)) == [("a", "a", 2, 1), ("b", "a", 2, 1)]


def test_fraud_rings_avoid_pairwise_comparison_of_large_groups(spark, tmp_path):
    # Comparing all pairs in either group would take hundreds of millions of comparisons.
    size = 20_000
    log = [click(f"bot {i}", second) for i in range(size) for second in range(3)]
    log += [click(f"fan {i}", second) for i in range(size) for second in (7, 8)]
    rings_df = click_fraud_rings(spark, write_shop(tmp_path, ads_log=log))
    assert rows(rings_df.groupBy("ring_id", "ring_size").count()) == [
        ("bot 0", size, size)
    ]


def test_click_distance_has_no_depth_limit(spark, tmp_path):
    log = [
        make_action(session, step, click_product_id=step)
        for session in "ab"
        for step in range(16)
    ]
    log.append(make_action("a", 99, click_product_id=99))
    result_df = product_click_distance(
        spark, write_shop(tmp_path, user_visit_action=log)
    )
    expected_chain = ((step, step, step - 1) for step in range(1, 16))
    assert rows(result_df) == sort_rows((0, 0, None), *expected_chain, (99, None, None))


def test_click_rank_handles_hub_and_dangling_nodes(spark, tmp_path):
    log = [
        make_action(str(i), step, click_product_id=product)
        for i in range(1, 12_000)
        for step, product in enumerate([0, i, i % 7][: 2 + i % 2])
    ]
    shop = write_shop(tmp_path, user_visit_action=log)
    assert_matches_specification(
        product_click_rank(spark, shop), "product_click_rank", shop
    )


def test_category_sequences_retain_rare_patterns_in_long_sessions(
    spark, tmp_path, sliced
):
    rng = random.Random(6)
    log = [
        make_action(str(session), step, click_category_id=int(rng.expovariate(0.7)))
        for session in range(9)
        for step in range(150)
    ]
    shop = write_shop(tmp_path, user_visit_action=log)
    result_df = frequent_category_sequences(spark, shop)
    assert_matches_specification(result_df, "frequent_category_sequences", shop)


def test_funnel_progress_handles_repeated_pages_across_slices(spark, tmp_path, sliced):
    rng, funnel = random.Random(7), [2, 1, 3, 3, 2, 4]
    visits = {
        str(session): rng.choices(range(1, 5), [40, 1, 1, 1], k=150)
        for session in range(6)
    }
    expected = dict.fromkeys(visits, 0)
    log = []
    for session, pages in visits.items():
        for second, page in enumerate(pages):
            log.append(make_action(session, second, page))
            expected[session] += [page] == funnel[expected[session] :][:1]
    actions_df = read_table(spark, write_shop(tmp_path, user_visit_action=log), ACTIONS)
    assert dict(rows(funnel_progress(actions_df, funnel))) == expected
    assert len(set(expected.values())) > 2

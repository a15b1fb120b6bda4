"""Tests that evaluate models on held-out data and check for data leakage."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from cartwake.operators.frames import create_literal_df
from cartwake.plans.graphs.products import product_communities
from cartwake.plans.models.clickers import (
    abusive_clicker_scores,
    build_clicker_features,
    unusual_clicker_detection,
)
from cartwake.plans.models.forecast import ad_click_forecast
from cartwake.plans.models.interests import assign_clusters, user_interest_clusters
from cartwake.plans.models.keywords import keyword_category_prediction
from cartwake.plans.models.next_page import next_page_prediction
from cartwake.plans.models.orders import session_order_propensity
from cartwake.plans.models.product_vectors import similar_product_vectors
from cartwake.plans.models.recommendations import product_recommendations
from cartwake.plans.models.uplift import ad_order_uplift
from cartwake.sources.clicks import read_clicks
from tests.shop import DAY, make_action, click, write_shop
from tests.support import sort_rows, rows, settings, run_sql

LATER = 5 * DAY
CLICKERS_SQL = """SELECT user_id, count(*), user_id IN (FROM ad_blacklist) FROM ($parsed_clicks)
              GROUP BY user_id"""


@pytest.fixture(params=["awkward", "sample"])
def shop(request, awkward_shop, data_root):
    return awkward_shop if request.param == "awkward" else f"{data_root}/sf0.01"


@pytest.fixture
def has_signal(shop, awkward_shop):
    """Return whether to check accuracy; `awkward_shop` is noise, so only validity is checked."""
    return shop != awkward_shop


def area_under_roc(labels, scores) -> float:
    labels = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def quality(spark, output_dir, model_name: str) -> dict:
    return spark.read.parquet(f"{output_dir}/{model_name}_quality").first().asDict()


def test_order_propensity(spark, shop, has_signal, tmp_path):
    result = rows(session_order_propensity(spark, shop, destination=str(tmp_path)))
    query = """SELECT session_id, count(*) FILTER (kind = 'order' AND row_no > 3) > 0
               FROM (SELECT *, row_number() OVER ($session_order) AS row_no FROM ($session_rows))
               GROUP BY ALL HAVING count(*) >= 3 AND min(action_time) >= '2019-03-25'"""
    assert [row[:2] for row in result] == run_sql(shop, query)
    _, labels, scores = zip(*result, strict=True)
    assert all(0 <= score <= 1 for score in scores)
    auc = area_under_roc(labels, scores)
    assert quality(spark, tmp_path, "order_propensity")[
        "area_under_roc"
    ] == pytest.approx(auc)
    assert auc >= 0.7 or not has_signal


def test_order_propensity_uses_only_first_three_actions(spark, tmp_path):
    def make_session(session_id, start, page, category_ids):
        first_actions = [
            make_action(session_id, start + step, page) for step in range(3)
        ]
        return [
            *first_actions,
            make_action(session_id, start + 9, order_category_ids=category_ids),
        ]

    log = make_session("buyer", LATER, 1, "1") + make_session("idler", LATER, 1, None)
    log += make_session("elsewhere", LATER, 50, "1")
    for i in range(20):
        log += make_session(f"a{i}", 0, 1, "1") + make_session(f"b{i}", 0, 50, None)
    result_df = session_order_propensity(
        spark, write_shop(tmp_path, user_visit_action=log)
    )
    scores = dict(rows(result_df.select("session_id", "score")))
    assert scores["buyer"] == scores["idler"] > 0.5 > scores["elsewhere"]


def test_abusive_clicker_scores(spark, shop, has_signal):
    result = rows(abusive_clicker_scores(spark, shop))
    assert [row[:3] for row in result] == run_sql(shop, CLICKERS_SQL)
    *_, labels, scores = zip(*result, strict=True)
    assert all(0 <= score <= 1 for score in scores)
    assert area_under_roc(labels, scores) >= 0.85 or not has_signal


def test_unusual_clickers_include_known_abusers(spark, shop, has_signal):
    result = rows(unusual_clicker_detection(spark, shop))
    users, ranks, counts, scores, _ = zip(*result, strict=True)
    expected = run_sql(shop, CLICKERS_SQL)
    assert list(zip(users, counts, strict=True)) == [row[:2] for row in expected]
    by_rank = sorted(zip(ranks, scores, strict=True))
    assert by_rank == list(enumerate(sorted(scores, reverse=True), start=1))
    assert area_under_roc([row[2] for row in expected], scores) >= 0.8 or not has_signal


def test_next_page(spark, shop, has_signal):
    result = rows(next_page_prediction(spark, shop))
    query = """SELECT action_id, page_id, next_page_id FROM ($page_visits)
               WHERE action_time >= '2019-03-25' AND next_page_id IS NOT NULL"""
    assert [row[:3] for row in result] == run_sql(shop, query)
    assert all(row[3] is not None and 0 <= row[4] <= 1 for row in result)
    assert np.mean([row[2] == row[3] for row in result]) >= 0.3 or not has_signal


def test_next_page_training_excludes_transitions_across_cutoff(spark, tmp_path):
    log = [make_action(page=1), make_action(second=LATER, page=2)]
    log += [make_action("t", LATER + step, page) for step, page in enumerate([1, 2, 3])]
    result_df = next_page_prediction(spark, write_shop(tmp_path, user_visit_action=log))
    assert rows(result_df.select("page_id", "predicted_page_id")) == [(1, 1), (2, 1)]


def test_keyword_categories(spark, shop, has_signal):
    result = rows(keyword_category_prediction(spark, shop))
    query = """SELECT action_id, search_keyword,
                      nullif(lead(click_category_id) OVER ($session_order), -1) AS clicked
               FROM ($session_rows)
               QUALIFY clicked IS NOT NULL AND kind IS DISTINCT FROM 'click'
                   AND trim(search_keyword, ' ') <> '' AND action_time >= '2019-03-25'"""
    assert [row[:3] for row in result] == run_sql(shop, query)
    assert all(row[3] is not None for row in result)
    assert np.mean([row[2] == row[3] for row in result]) >= 0.6 or not has_signal


def test_keyword_categories_handle_case_typos_and_unseen_text(spark, tmp_path):
    expected = {
        "  GREEN Tea ": 1,
        "greem tae": 1,
        "x " * 500 + "tea": 1,
        "\t": 2,
        "锤": 2,
    }
    searches = [("green tea", 0, 1)] * 2 + [("hammer", 0, 2)] * 3
    searches += [(text, LATER, 9) for text in expected]
    log = []
    for i, (text, second, category) in enumerate(searches):
        log.append(make_action(str(i), second, search_keyword=text))
        log.append(make_action(str(i), second + 1, click_category_id=category))
    result_df = keyword_category_prediction(
        spark, write_shop(tmp_path, user_visit_action=log)
    )
    assert (
        dict(rows(result_df.select("search_keyword", "predicted_category_id")))
        == expected
    )


def test_recommendations(spark, shop, has_signal, tmp_path):
    query = """SELECT DISTINCT action_time < '2019-03-25', user_id, click_product_id
                FROM ($utc_actions)
                WHERE click_product_id > -1 AND user_id IS NOT NULL AND action_time IS NOT NULL"""
    train_clicks = defaultdict(set)
    holdout_clicks = defaultdict(set)
    for is_training, user, product in run_sql(shop, query):
        (train_clicks if is_training else holdout_clicks)[user].add(product)
    popularity = Counter(
        product for products in train_clicks.values() for product in products
    )
    popular_products = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )

    recommendations = defaultdict(list)
    result_df = product_recommendations(spark, shop, destination=str(tmp_path))
    for user, *entry in sorted(rows(result_df)):
        recommendations[user].append(entry)
    assert set(recommendations) <= set(train_clicks)
    hits = popularity_hits = 0
    for user, seen_products in train_clicks.items():
        candidates = [
            product for product in popular_products if product not in seen_products
        ]
        products = {product for _, product, _ in recommendations[user]}
        scores = [score for *_, score in recommendations[user]]
        assert [rank for rank, *_ in recommendations[user]] == list(
            range(1, len(products) + 1)
        )
        assert len(products) == len(candidates[:10]) and products <= set(candidates)
        assert scores == sorted(scores, reverse=True)
        hits += len(products & holdout_clicks[user])
        popularity_hits += len(holdout_clicks[user].intersection(candidates[:10]))
    metrics = quality(spark, tmp_path, "product_recommendations")
    assert metrics == {"hits": hits, "popularity_hits": popularity_hits}
    assert hits >= 1.5 * popularity_hits or not has_signal


def test_interest_clusters(spark, shop, has_signal, tmp_path):
    query = """SELECT user_id, click_category_id, count(DISTINCT action_id) FROM user_visit_action
                WHERE user_id IS NOT NULL AND click_category_id <> -1 GROUP BY ALL"""
    counts = (
        pd.DataFrame(run_sql(shop, query)).pivot(index=0, columns=1, values=2).fillna(0)
    )
    counts = counts[counts.sum(axis=1) >= 5]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    result = (
        user_interest_clusters(spark, shop, destination=str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    result = result.set_index("user_id").sort_index()
    assert result["click_count"].to_dict() == counts.sum(axis=1).to_dict()
    clusters = profiles.groupby(result["cluster_id"])
    distances = ((profiles - clusters.transform("mean")) ** 2).sum(axis=1)
    np.testing.assert_allclose(result["squared_distance"], distances, atol=1e-12)
    centroids = clusters.mean()
    for cluster, category, share in rows(
        spark.read.parquet(f"{tmp_path}/interest_group_profiles")
    ):
        assert share == pytest.approx(centroids.loc[cluster, category])
    assert set(result["cluster_id"]) == set(range(8))
    single_cluster_distances = ((profiles - profiles.mean()) ** 2).sum(axis=1)
    assert distances.sum() <= 0.85 * single_cluster_distances.sum() or not has_signal


@pytest.mark.parametrize("tastes", [1, 2])
def test_interest_clusters_with_fewer_distinct_profiles_than_clusters(
    spark, tmp_path, tastes
):
    log = [
        make_action(user_id=user, click_category_id=user % tastes) for user in range(4)
    ] * 5
    result = rows(
        user_interest_clusters(spark, write_shop(tmp_path, user_visit_action=log))
    )
    assert [distance for *_, distance in result] == [0.0] * 4
    assert len({cluster for _, _, cluster, _ in result}) == tastes


def test_predictions_without_training_data(spark, tmp_path):
    log = [make_action(second=LATER, search_keyword="tea")]
    log += [make_action(second=LATER + step, click_category_id=4) for step in (1, 2)]
    shop = write_shop(tmp_path, user_visit_action=log)
    assert rows(session_order_propensity(spark, shop)) == [("s", False, 0.0)]
    assert rows(keyword_category_prediction(spark, shop)) == [(1, "tea", 4, None)]
    assert rows(next_page_prediction(spark, shop)) == [
        (1, 1, 1, None, 0.0),
        (2, 1, 1, None, 0.0),
    ]


def test_forecast(spark, shop, has_signal, tmp_path):
    result = rows(ad_click_forecast(spark, shop, destination=str(tmp_path)))
    query = """WITH clicks AS ($parsed_clicks)
               SELECT ads.ad_id, hour, count(ts)
               FROM (SELECT DISTINCT ad_id FROM clicks WHERE ts < '2019-03-25') ads
               JOIN range(DATE '2019-03-25', DATE '2019-03-31', INTERVAL 1 HOUR) hours(hour) ON true
               LEFT JOIN clicks ON clicks.ad_id = ads.ad_id AND date_trunc('hour', ts) = hour
               GROUP BY ALL"""
    assert [row[:3] for row in result] == run_sql(shop, query)
    actual, forecast = np.array([row[2:] for row in result]).T
    assert np.isfinite(forecast).all() and forecast.min() >= 0
    errors = quality(spark, tmp_path, "ad_click_forecast")
    rmse = errors.pop("error")
    assert rmse == pytest.approx(np.sqrt(np.mean((actual - forecast) ** 2)))
    assert rmse < min(errors.values()) or not has_signal


def test_forecast_follows_daily_seasonality_and_ignores_future_data(spark, tmp_path):
    log = [click(str(user), day * DAY) for day in range(-10, 4) for user in range(4)]
    log += [click(str(user), LATER, ad) for user in range(50) for ad in ("1", "new")]
    result = rows(ad_click_forecast(spark, write_shop(tmp_path, ads_log=log)))
    assert len(result) == 144
    for _, hour, _, forecast in result:
        assert forecast == pytest.approx(4 if hour.hour == 12 else 0)


def check_product_vectors(spark, shop) -> dict[int, int]:
    result = rows(similar_product_vectors(spark, shop))
    products, counts, vectors, neighbours = zip(*result, strict=True)
    query = """SELECT click_product_id, count(*) FROM ($session_rows) WHERE click_product_id > -1
               GROUP BY ALL HAVING count(*) >= 20"""
    assert list(zip(products, counts, strict=True)) == run_sql(shop, query)
    vectors = np.array(vectors)
    assert vectors.shape[1] == 32
    np.testing.assert_allclose((vectors**2).sum(axis=1), 1)
    similarities = np.einsum("ik,jk->ij", vectors, vectors) - 3 * np.eye(len(vectors))
    for row, neighbour in zip(similarities, neighbours, strict=True):
        assert len(products) == 1 or row[products.index(neighbour)] >= row.max() - 0.05
    return dict(zip(products, neighbours, strict=True))


def test_similar_products_share_category(spark, data_root):
    shop = f"{data_root}/sf0.1"
    query = "SELECT click_product_id, mode(click_category_id) FROM user_visit_action GROUP BY ALL"
    categories = dict(run_sql(shop, query))
    neighbours = check_product_vectors(spark, shop)
    assert (
        np.mean([categories[a] == categories[b] for a, b in neighbours.items()]) >= 0.5
    )


def test_product_vectors_handle_edge_case_rows(spark, awkward_shop, sliced):
    check_product_vectors(spark, awkward_shop)


def test_single_product_has_vector_but_no_neighbour(spark, tmp_path):
    shop = write_shop(
        tmp_path, user_visit_action=[make_action(click_product_id=0)] * 20
    )
    assert check_product_vectors(spark, shop) == {0: None}


def test_product_communities(spark, shop, has_signal):
    edges = run_sql(shop, "SELECT product_id, next_product_id FROM ($product_moves)")
    result = rows(product_communities(spark, shop))
    degrees = Counter(product for edge in edges for product in edge)
    assert [row[:2] for row in result] == sort_rows(*degrees.items())
    community = {product: label for product, _, label in result}
    assert all(
        community[label] == label <= product for product, label in community.items()
    )

    volumes = Counter(community[product] for edge in edges for product in edge)
    coverage = np.mean([community[a] == community[b] for a, b in edges])
    modularity = coverage - sum(
        (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
    )
    if has_signal:
        assert modularity >= 0.25
    else:
        with settings(spark, {"spark.sql.shuffle.partitions": "5"}):
            assert rows(product_communities(spark, shop)) == result


def test_uplift_separates_treatment_effect_from_selection_bias(spark, tmp_path):
    rng = random.Random(8)
    actions, clicks = [], []
    for user in range(1500):
        is_heavy_buyer = user % 3 == 0
        is_treated = rng.random() < 0.3
        if is_treated:
            clicks.append(click(str(user), ad="effective"))
        if rng.random() < (0.7 if is_heavy_buyer else 0.05):
            clicks.append(click(str(user), ad="flattered"))
        n_before = 5 * is_heavy_buyer
        n_after = 3 * is_heavy_buyer + is_treated + rng.randrange(2)
        for second in [-10 * DAY] * n_before + [DAY] * n_after:
            actions.append(
                make_action(second=second, user_id=user, order_category_ids="1")
            )
    users = [(user, 30, None, user % 2) for user in range(1500)]
    shop = write_shop(
        tmp_path, user_visit_action=actions, ads_log=clicks, user_info=users
    )
    result = {row["ad_id"]: row for row in ad_order_uplift(spark, shop).collect()}
    assert result["effective"]["uplift_per_clicker"] == pytest.approx(1, abs=0.1)
    assert result["flattered"]["uplift_per_clicker"] == pytest.approx(0, abs=0.15)
    assert (
        abs(result["flattered"]["extra_orders"])
        < 3 * result["flattered"]["standard_error"]
    )


def test_uplift_handles_edge_case_rows(spark, awkward_shop):
    query = """SELECT ad_id, count(DISTINCT (user_id, date_trunc('week', click_day)))
                             FILTER (user_id IN (SELECT user_id::VARCHAR FROM user_info))
               FROM ($parsed_clicks) GROUP BY ALL"""
    result_df = ad_order_uplift(spark, awkward_shop)
    assert [row[:2] for row in rows(result_df)] == run_sql(awkward_shop, query)


def test_uplift_derives_weeks_from_log(spark, tmp_path):
    next_year = 365 * DAY
    shop = write_shop(
        tmp_path,
        ads_log=[click("1", next_year), click("stranger", next_year + 30 * DAY, "2")],
        user_visit_action=[
            make_action(second=next_year + DAY, user_id=1, order_category_ids="1")
        ],
        user_info=[(user, 30, None, 0) for user in (1, 2)],
    )
    assert rows(ad_order_uplift(spark, shop)) == [
        ("1", 1, 1, 1, 0.0, 1.0, 1.0, 1.0),
        ("2", 0, 0, 0, 0.0, 0.0, 0.0, None),
    ]


def test_clicker_features_count_all_distinct_ads_and_cities(spark, tmp_path):
    log = [click(ad=str(i), city=str(i % 100)) for i in range(150)] * 2
    features = build_clicker_features(
        read_clicks(spark, write_shop(tmp_path, ads_log=log))
    ).first()
    assert np.exp([features.clicks_per_ad, features.cities]) == pytest.approx([2, 100])


def test_clustering_separates_profiles_differing_only_in_rare_categories(spark):
    common = [(user, category, 0.001) for user in range(40) for category in range(292)]
    rare = [(user, 292 + user % 8, 0.708) for user in range(40)]
    profiles_df = create_literal_df(
        spark, common + rare, "user_id BIGINT, category_id BIGINT, share DOUBLE"
    )
    result = {
        (user % 8, cluster)
        for user, cluster in rows(assign_clusters(profiles_df, 8, 0))
    }
    assert len(result) == len({cluster for _, cluster in result}) == 8


def test_forecast_has_no_lookback_limit(spark, tmp_path):
    log = [click(str(user), day * DAY) for day in range(-70, -28) for user in range(4)]
    for _, hour, _, forecast in rows(
        ad_click_forecast(spark, write_shop(tmp_path, ads_log=log))
    ):
        assert forecast == pytest.approx(4 if hour.hour == 12 else 0)

"""Tests for the reusable operators against brute-force reference implementations."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwake.operators.adjacency import adjacency
from cartwake.operators import neighbours
from cartwake.operators.classifier import (
    fit_numeric_classifier,
    evaluate_auc,
    with_score,
)
from cartwake.operators.communities import louvain_communities
from cartwake.operators.frames import create_literal_df
from cartwake.operators.graph import connected_components
from cartwake.operators.joins import lookup_join
from cartwake.operators.markov import FAILURE, START, SUCCESS, AbsorbingChain
from cartwake.operators.neighbours import nearest_neighbours
from cartwake.operators.overlap import similar_sets
from cartwake.operators.ranking import (
    exact_medians,
    number_rows,
    top_n_per_group,
    top_n_per_group_with_ties,
)
from cartwake.operators.spreading import replicate_rows, tiled_join
from tests.support import assert_same_rows, get_executed_plan, sort_rows, rows, settings


def test_top_n_keeps_ties_and_null_groups(spark):
    scores = [
        ("a", 5),
        ("a", 4),
        ("a", 4),
        ("a", 3),
        (None, 1),
        (None, 1),
        (None, 1),
        (None, 1),
    ]
    df = create_literal_df(spark, scores, "key STRING, score BIGINT")
    assert rows(top_n_per_group_with_ties(df, ["key"], "score", 3)) == sort_rows(
        ("a", 5, 1), ("a", 4, 2), ("a", 4, 2), *[(None, 1, 1)] * 4
    )


def test_top_n_per_group_limits_before_shuffle(spark):
    df = spark.range(1000).withColumn("key", F.col("id") % 3)
    assert "Partial" in get_executed_plan(top_n_per_group(df, ["key"], ["id"], 2))


def test_row_numbers_are_consecutive_across_slices(spark, sliced):
    result_df = number_rows(
        spark.range(500).select((F.col("id") * 7 % 500).alias("n")), [], ["n"]
    )
    assert rows(result_df) == sort_rows(*((i, i + 1) for i in range(500)))


def test_medians_are_exact_across_slices(spark, sliced):
    rng = random.Random(1)
    counts = [("many", value / 4, rng.randint(1, 5)) for value in range(300)]
    counts += [("even", 1.0, 2), ("even", 4.0, 1), ("even", 9.0, 1), ("one", 7.0, 1)]
    df = create_literal_df(spark, counts, "key STRING, value DOUBLE, times BIGINT")
    expanded_values = [
        value for key, value, count in counts if key == "many" for _ in range(count)
    ]
    expected = {"many": np.median(expanded_values), "even": 2.5, "one": 7.0}
    assert dict(rows(exact_medians(df, ["key"], "value", "times"))) == expected


def test_lookup_join_enables_aqe_skew_join_against_aggregate(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000).alias("key")
    df = spark.range(0, 120_000, numPartitions=8).select(
        key, F.sha1(F.bin("id")).alias("load")
    )
    totals_df = df.groupBy("key").count()
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" not in get_executed_plan(df.join(totals_df, "key"))
        assert "skew=true" in get_executed_plan(lookup_join(df, totals_df, ["key"]))


def test_replicate_rows_numbers_copies_across_blocks(spark):
    df = create_literal_df(
        spark, [("a", 0), ("b", 1), ("c", 140_000)], "key STRING, n BIGINT"
    )
    grouped = replicate_rows(df, F.col("n"), "i").groupBy("key")
    result_df = grouped.agg(F.count("*"), F.count_distinct("i"), F.min("i"), F.max("i"))
    assert rows(result_df) == [("b", 1, 1, 1, 1), ("c", 140_000, 140_000, 1, 140_000)]


def test_tiled_join_emits_each_pair_once(spark):
    left = spark.range(40).select(
        "id", (F.col("id") % 2).alias("key"), F.lit(20).alias("size")
    )
    right = left.withColumnRenamed("id", "other")
    pairs = tiled_join(left, right, ["key"], "size", "other", tile_size=3).select(
        "id", "other"
    )
    assert rows(pairs) == sort_rows(
        *((a, b) for a in range(40) for b in range(a % 2, 40, 2))
    )


def test_adjacency_shards_hub_without_changing_join_result(spark):
    src = F.when(F.col("id") < 200, 0).otherwise(F.col("id") % 50).alias("src")
    edges_df = spark.range(400).select(src, F.col("id").alias("dst"))
    values_df = spark.range(45).select(
        F.col("id").alias("src"), (F.col("id") * 2).alias("value")
    )
    with adjacency(edges_df, "src", min_shard=10) as outgoing:
        assert outgoing.hubs.count() == 1
        assert rows(outgoing.with_values(values_df)) == rows(
            edges_df.join(values_df, "src")
        )


def test_connected_components_on_long_shuffled_chain(spark):
    chain = random.Random(5).sample(range(10, 310), 300)
    edges = [*pairwise(chain), (1, 2), (2, 1), (3, 2), (5, 5)]
    result_df = connected_components(
        create_literal_df(spark, edges, "src BIGINT, dst BIGINT")
    )
    assert rows(result_df) == sort_rows(
        (1, 1), (2, 1), (3, 1), *((node, 10) for node in chain)
    )


def test_louvain_detects_loosely_connected_cliques(spark):
    cliques = [range(start, start + 6) for start in (0, 10, 20)]
    edges = [(a, b, 3) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(0, 10, 1), (11, 20, 1), (31, 30, 2)]
    df = create_literal_df(spark, edges, "src BIGINT, dst BIGINT, weight BIGINT")
    result = rows(louvain_communities(df))
    assert len(result) == 20
    assert all(community == node // 10 * 10 for node, _, community in result)


def test_long_random_walk_matches_gamblers_ruin_probabilities(spark):
    size = 1500
    states = [FAILURE, *map(str, range(1, size)), SUCCESS]
    transitions = [
        (START, "1"),
        *((states[i], states[i + step]) for i in range(1, size) for step in (-1, 1)),
    ]
    chain = AbsorbingChain(
        create_literal_df(spark, transitions, "state STRING, next_state STRING")
    )
    success_probabilities = {
        START: 1 / size,
        **{str(i): i / size for i in range(1, size)},
    }
    assert dict(rows(chain.success_chances())) == pytest.approx(
        success_probabilities, rel=1e-8
    )
    visit_probabilities = {START: 1, **{str(i): 1 / i for i in range(1, size)}}
    assert dict(rows(chain.visit_chances())) == pytest.approx(
        visit_probabilities, rel=1e-8
    )


def test_louvain_merges_communities_while_modularity_increases(spark):
    ring = [(node, (node + 1) % 256, 1) for node in range(256)]
    result = rows(
        louvain_communities(
            create_literal_df(spark, ring, "src BIGINT, dst BIGINT, weight INT")
        )
    )
    sizes = np.unique([community for *_, community in result], return_counts=True)[1]
    # The optimal partition of this ring has 16 contiguous communities and modularity 0.875.
    assert 1 - len(sizes) / 256 - ((sizes / 256) ** 2).sum() > 0.86


@pytest.mark.parametrize("tile_states", [512, 2])
def test_absorbing_chain_handles_cycle(spark, tile_states):
    transitions = [(START, "a"), (START, "c"), ("c", FAILURE), ("a", "b"), ("b", "a")]
    transitions += [("a", FAILURE)] * 99 + [("b", SUCCESS)] * 99
    chain = AbsorbingChain(
        create_literal_df(spark, transitions, "state STRING, next_state STRING"),
        tile_states,
    )
    prob_a = 0.01 * 0.99 / (1 - 0.01 * 0.01)
    assert_same_rows(
        rows(chain.success_chances()),
        sort_rows(
            (START, prob_a / 2), ("a", prob_a), ("b", 0.99 + 0.01 * prob_a), ("c", 0.0)
        ),
    )
    assert_same_rows(
        rows(chain.visit_chances()),
        sort_rows((START, 1.0), ("a", 0.5), ("b", 0.005), ("c", 0.5)),
    )


def test_similar_sets_match_brute_force(spark):
    rng = random.Random(9)
    sets = {"huge": set(range(3000)), "tiny": {1, 2}, "tiny too": {1, 2}}
    for group in range(8):
        base = rng.sample(range(500), 14)
        for variant in range(6):
            sets[f"{group}-{variant}"] = {
                *base[rng.choice([0, 0, 1, 3]) :],
                *range(variant // 3),
            }
    expected = {
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(
            sorted(name for name in sets if len(sets[name]) >= 10), 2
        )
    }
    expected = {pair for pair in expected if pair[3] >= 0.7}
    elements = [
        (name, element) for name, members in sets.items() for element in members
    ]
    df = create_literal_df(spark, elements, "owner STRING, element BIGINT")
    result = rows(similar_sets(df, 10, 0.7))
    assert len(result) == len(set(result)) >= 0.95 * len(expected)
    assert {pair for pair in expected if pair[3] == 1} <= set(result) <= expected


@pytest.mark.parametrize("tolerance", [0.0, 0.1])
def test_nearest_neighbours_are_within_tolerance(spark, tolerance):
    points = np.random.default_rng(2).normal(size=(150, 5))
    points[:50] = points[0]
    points /= np.sqrt((points**2).sum(axis=1, keepdims=True))
    df = create_literal_df(
        spark, enumerate(points.tolist()), "node BIGINT, vector ARRAY<DOUBLE>"
    )
    result = dict(rows(nearest_neighbours(df, tolerance, tile_rows=24)))
    similarities = np.einsum("ik,jk->ij", points, points) - 3 * np.eye(len(points))
    for node, row in enumerate(similarities):
        assert row[result[node]] >= row.max() - tolerance - 1e-7


def test_nearest_neighbour_comparisons_scale_subquadratically(spark, monkeypatch):
    compare_tiles = neighbours._compare_tiles
    pair_counts = []

    def compare_tiles_spy(queries, members):
        pair_counts.append(queries.join(members, list(neighbours._TILE_KEYS)).count())
        return compare_tiles(queries, members)

    def measure_comparison_ratio(size: int) -> float:
        points = np.random.default_rng(4).normal(size=(size, 6))
        points /= np.sqrt((points**2).sum(axis=1, keepdims=True))
        schema = "node BIGINT, vector ARRAY<DOUBLE>"
        pair_counts.clear()
        nearest_neighbours(
            create_literal_df(spark, enumerate(points.tolist()), schema), 0.04
        )
        return sum(pair_counts) / size**2

    monkeypatch.setattr(neighbours, "_compare_tiles", compare_tiles_spy)
    assert measure_comparison_ratio(4000) < measure_comparison_ratio(250) / 3


def test_area_under_roc_counts_ties_as_half(spark):
    predictions = [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1)]
    df = create_literal_df(spark, predictions, "label BOOLEAN, score DOUBLE")
    assert rows(evaluate_auc(df, "label")) == [(4, 2, 0.875)]


@pytest.mark.parametrize("label", [False, True])
def test_classifier_is_constant_with_one_class(spark, label):
    train_df = spark.range(5).withColumn("label", F.lit(label))
    scored_df = with_score(train_df, fit_numeric_classifier(train_df, ["id"], "label"))
    assert {score for *_, score in rows(scored_df)} == {float(label)}


def test_classifier_raises_when_fit_does_not_converge(spark, monkeypatch):
    train_df = spark.range(200).selectExpr(
        "id", "id % 7 AS noise", "id + id % 50 > 120 AS label"
    )
    model = fit_numeric_classifier(train_df, ["id", "noise"], "label").stages[-1]
    monkeypatch.setattr("cartwake.operators.classifier.ITERATION_LIMIT", 2)
    assert 2 < model.summary.totalIterations < 100
    with pytest.raises(ArithmeticError, match="did not converge"):
        fit_numeric_classifier(train_df, ["id", "noise"], "label")

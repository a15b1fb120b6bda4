from __future__ import annotations

from math import inf, nan, sumprod
from random import Random

import pytest
from pyspark.sql import functions as F

from cartwake.llm import top_k
from cartwake.llm.jobs import nearest_embeddings
from cartwake.llm.top_k import quantize, top_inner_products
from cartwake.operators.frames import create_literal_df
from tests.llm.corpus import get_spec_rows, with_extra_columns


def make_vectors_df(spark, rows):
    return create_literal_df(spark, rows, "vec_id BIGINT, vector ARRAY<BIGINT>")


def listed(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def brute_force_top_k(queries, corpus, k):
    expected = []
    for query_id, query in queries:
        candidates = sorted(
            (-sumprod(query, vector), vec_id)
            for vec_id, vector in corpus
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(candidates[:k], 1)
        ]
    return sorted(expected)


@pytest.mark.parametrize("division", [{}, {"block_values": 500, "fan_in": 4}])
def test_matches_brute_force_with_many_ties(spark, division):
    rng = Random(1)
    corpus = [
        (vec_id, [rng.randint(-4, 4) for _ in range(4)])
        for vec_id in range(-2500, 2500)
    ]
    queries = corpus[::33]
    actual = top_inner_products(
        make_vectors_df(spark, queries), make_vectors_df(spark, corpus), 5, **division
    )
    assert listed(actual) == brute_force_top_k(queries, corpus, 5)


def test_scores_beyond_double_precision_are_exact(spark):
    corpus = [(1, [2**30, 1]), (2, [2**30, 1]), (3, [2**30, 2]), (4, [-(2**62), 0])]
    actual = top_inner_products(
        make_vectors_df(spark, corpus[:1]), make_vectors_df(spark, corpus), 5
    )
    assert listed(actual) == [
        (1, 1, 3, 2**60 + 2),
        (1, 2, 2, 2**60 + 1),
        (1, 3, 4, 1 - 2**63),
    ]


def test_quantize_floors_values_and_rejects_non_finite_vectors(spark):
    vectors = [[0.5, -0.001, 0.0039], [], None, [1.0, None], [nan], [-inf]]
    df = create_literal_df(
        spark, [(vector,) for vector in vectors], "embedding ARRAY<FLOAT>"
    )
    actual = [row[0] for row in df.select(quantize(F.col("embedding"), 256)).collect()]
    assert actual == [[128, -1, 0], [], None, None, None, None]


def test_handles_edge_case_rows(spark):
    rows = [(1, [1, 2]), (1, [1, 2]), (2, [3]), (2, [3]), (3, []), (4, [-1, 0, 9])]
    rows += [(None, [9, 9]), (5, None), (6, [9, None])]
    corpus = with_extra_columns(make_vectors_df(spark, rows), "id", "score", "shard")
    actual = top_inner_products(corpus.where("vec_id IN (1, 5, 6)"), corpus, 5)
    assert listed(actual) == [(1, 1, 2, 3), (1, 2, 2, 3), (1, 3, 3, 0), (1, 4, 4, -1)]
    assert listed(top_inner_products(corpus, make_vectors_df(spark, []), 5)) == []
    assert listed(top_inner_products(make_vectors_df(spark, []), corpus, 5)) == []


def test_report_on_sample_data(spark, sample):
    actual = nearest_embeddings(spark, sample)
    assert (
        actual.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:bigint>"
    )
    assert listed(actual) == get_spec_rows("nearest_embeddings", sample, "embeddings")


def test_heavily_duplicated_row_does_not_cause_shard_skew(spark, monkeypatch):
    original_search_shard = top_k._search_shard

    def search_with_size_limit(block, shard, *args):
        if len(shard) > 200:
            raise MemoryError(f"a shard has {len(shard)} rows")
        return original_search_shard(block, shard, *args)

    monkeypatch.setattr(top_k, "_search_shard", search_with_size_limit)
    corpus = spark.range(3000).selectExpr(
        "least(id, 100) AS vec_id", "array(vec_id) AS vector"
    )
    actual = top_inner_products(corpus.where("vec_id = 2"), corpus, 3, block_values=100)
    assert sorted(map(tuple, actual.collect())) == [
        (2, rank, 100, 200) for rank in (1, 2, 3)
    ]

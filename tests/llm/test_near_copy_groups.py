"""Tests for near-duplicate clusters that are too large for a single task."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from cartwake.llm import near_duplicates
from cartwake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    link_near_duplicates,
)
from tests.llm.corpus import documents, records, words

SMALL_BLOCKS = SimilarityConfig(block_tokens=4000)


def expected_representative_ids(texts: list[list[str]]) -> list[int]:
    shingle_sets = [
        {tuple(text[pos : pos + 5]) for pos in range(len(text) - 4)} for text in texts
    ]
    clusters: list[set[int]] = []
    for doc_id, shingles in enumerate(shingle_sets):
        similar_ids = {
            i
            for i in range(doc_id)
            if 4 * len(shingles & shingle_sets[i])
            >= 3 * len(shingles | shingle_sets[i])
        }
        merged = {doc_id}.union(
            *(cluster for cluster in clusters if cluster & similar_ids)
        )
        clusters = [
            *(cluster for cluster in clusters if not cluster & similar_ids),
            merged,
        ]
    return sorted(map(min, clusters))


def kept(spark, texts: list[list[str]]) -> list[int]:
    docs = documents(spark, enumerate(map(" ".join, texts)))
    return sorted(
        row["doc_id"] for row in records(drop_near_duplicates(docs, SMALL_BLOCKS))
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_clusters_near_duplicates_transitively(spark, seed):
    rng = Random(seed)
    texts = [words(rng, 120)]
    for _ in range(200):
        text = list(rng.choice(texts))
        for pos in rng.sample(range(len(text)), rng.choice([0, 1, 2, 3, 4])):
            text[pos] = f"edit{len(texts)}"
        texts.append(text)
    rng.shuffle(texts)
    expected = expected_representative_ids(texts)
    assert 3 < len(expected) < 100
    assert kept(spark, texts) == expected


@pytest.fixture
def moved(monkeypatch) -> list[int]:
    """Record the number of texts sent to tiles in each call to ``_join_tiles``."""
    original_join_tiles = near_duplicates._join_tiles
    counts = []

    def join_tiles_spy(assigned_df, *args):
        counts.append(assigned_df.select(F.explode("others")).count())
        return original_join_tiles(assigned_df, *args)

    monkeypatch.setattr(near_duplicates, "_join_tiles", join_tiles_spy)
    return counts


def test_deduplicates_dense_cluster_without_pairwise_comparison(spark, moved):
    original = words(Random(3), 120)
    texts = [[*original, f"copy{i}"] for i in range(600)]
    assert kept(spark, texts) == [0]
    assert sum(moved) < 2 * len(texts)


def test_duplicates_with_null_ids_are_sent_to_tile_once(spark, moved):
    text = " ".join(words(Random(4), 120))
    docs = documents(spark, [*[(None, text)] * 3000, (7, f"{text} more")])
    rows = records(link_near_duplicates(docs, SMALL_BLOCKS).drop("text"))
    assert [(row["n_links"], row["component_id"]) for row in rows] == [(3000, 7)] * 3001
    assert sum(moved) == 2


def test_counts_links_in_dense_cluster_without_pairwise_comparison(spark, moved):
    text = " ".join(words(Random(5), 120))
    docs = documents(spark, [(doc_id, f"{text} copy{doc_id}") for doc_id in range(600)])
    rows = records(link_near_duplicates(docs, SMALL_BLOCKS))
    assert [(row["n_links"], row["component_id"]) for row in rows] == [(599, 0)] * 600
    assert sum(moved) < 2 * 600


def test_link_counts_are_exact_for_dense_clusters_with_outliers(spark):
    rng = Random(6)
    texts = [words(rng, 200)]
    for i in range(300):
        text = list(rng.choice(texts[:5]))
        for pos in rng.sample(
            range(200), 4 if i < 4 else rng.choice([0, 1, 1, 1, 3, 9])
        ):
            text[pos] = f"edit{i}"
        texts.append(text)
    shingle_sets = [
        {tuple(text[pos : pos + 5]) for pos in range(196)} for text in texts
    ]
    expected_link_counts = [
        sum(4 * len(a & b) >= 3 * len(a | b) for b in shingle_sets) - 1
        for a in shingle_sets
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    rows = records(
        link_near_duplicates(docs, SimilarityConfig(block_tokens=20_000)).orderBy(
            "doc_id"
        )
    )
    assert [row["n_links"] for row in rows] == expected_link_counts
    assert sorted({row["component_id"] for row in rows}) == expected_representative_ids(
        texts
    )

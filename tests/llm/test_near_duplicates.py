from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest

from cartwake.llm.jobs import near_duplicate_groups
from cartwake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    link_near_duplicates,
)
from cartwake.llm.shingles import JaccardThreshold
from cartwake.llm.skip_join import TokenSets, find_similar_sets
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    records,
    get_spec_rows,
    with_extra_columns,
    words,
)


def find_similar_pairs(sets: list[set], percent: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]


def brute_force_clusters(
    texts: list[str], shingle_size: int, percent: int
) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        tokens = text.encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingle_sets.append(
            {tuple(tokens[start : start + shingle_size]) for start in starts}
        )
    link_counts, component_ids = [0] * len(texts), list(range(len(texts)))
    for a, b in find_similar_pairs(shingle_sets, percent):
        link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
        min_id, max_id = sorted((component_ids[a], component_ids[b]))
        if min_id != max_id:
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    return list(
        zip(
            range(len(texts)),
            map(len, shingle_sets),
            component_ids,
            link_counts,
            strict=True,
        )
    )


def summary(df) -> list[tuple]:
    rows = df.select("doc_id", "n_shingles", "component_id", "n_links").collect()
    return sorted(map(tuple, rows), key=lambda row: (row[0] is None, row))


def make_near_duplicate_texts() -> list[str]:
    """Generate edit chains, large near- and exact-duplicate clusters, and a common passage."""
    rng = Random(1)
    shared_passage, texts = words(rng, 25), []
    for size in (3, 6, 9, 14, 30, 60, 120, 300) * 2:
        text = words(rng, size)
        for _ in range(10):
            texts.append(text + shared_passage * (rng.random() < 0.4))
            pos = rng.randrange(len(text))
            text = (
                text[:pos]
                + words(rng, rng.randint(1, 2))
                + text[pos + rng.randint(0, 2) :]
            )
    base_text = words(rng, 70)
    for _ in range(150):
        pos = rng.randrange(len(base_text))
        texts.append(
            base_text[:pos]
            + words(rng, rng.randint(0, 1))
            + base_text[pos:]
            + words(rng, rng.randint(0, 12))
        )
    texts += [texts[45]] * 60
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize("percent", [40, 75, 100])
def test_local_similarity_join_finds_each_pair_once(percent):
    rng = Random(percent)
    sets = [set(rng.sample(range(14), rng.randint(1, 14))) for _ in range(250)]
    tokens = np.concatenate([sorted(token_set) for token_set in sets])
    matches = find_similar_sets(
        TokenSets(tokens, np.array(list(map(len, sets)))),
        JaccardThreshold(percent),
        lambda _: np.True_,
    )
    actual = [
        tuple(sorted((set_id, match_id)))
        for set_id, match_ids in matches
        for match_id in match_ids
    ]
    assert sorted(actual) == find_similar_pairs(sets, percent)


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(block_tokens=6000, bucket_entries=3000),
        SimilarityConfig(2, 50),
    ],
)
def test_matches_brute_force_regardless_of_partitioning(spark, similarity):
    texts = make_near_duplicate_texts()
    linked_df = link_near_duplicates(documents(spark, enumerate(texts)), similarity)
    assert summary(linked_df) == brute_force_clusters(
        texts, similarity.words, similarity.percent
    )


LONG_DOC_WORDS = words(Random(2), 60_000)
EDGE_CASE_DOCS = [
    *[(1, None), (2, ""), (3, " \t\n"), (4, " \t\n")],
    *[
        (5, "Two\x0bWORDS"),
        (5, "Two\x0bWORDS"),
        (None, " two words "),
        (6, "É"),
        (7, "é"),
    ],
    *[
        (8, "a b c d e f g"),
        (9, "a b c d e f g h"),
        (10, "p q r s t u"),
        (11, "p q r s t u v"),
    ],
    *[
        (12, " ".join(LONG_DOC_WORDS)),
        (13, " ".join(LONG_DOC_WORDS[:45_001])),
        (14, " ".join(LONG_DOC_WORDS[15_000:])),
    ],
]


def test_handles_edge_cases_and_threshold_boundary(spark):
    extra_columns = ("id", "key", "digest", "size", "links", "component")
    linked_df = link_near_duplicates(
        with_extra_columns(documents(spark, EDGE_CASE_DOCS), *extra_columns, "n_links")
    )
    assert summary(linked_df) == [
        *[(1, 0, 1, 0), (2, 0, 2, 0), (3, 0, 3, 0), (4, 0, 4, 0)],
        *[(5, 1, 5, 2), (5, 1, 5, 2), (6, 1, 6, 0), (7, 1, 7, 0)],
        *[(8, 3, 8, 1), (9, 4, 8, 1), (10, 2, 10, 0), (11, 3, 11, 0)],
        *[
            (12, 59_996, 12, 1),
            (13, 44_997, 12, 1),
            (14, 44_996, 14, 0),
            (None, 1, 5, 2),
        ],
    ]
    assert_extra_columns_preserved(records(linked_df), *extra_columns)


def test_keeps_one_row_per_cluster(spark):
    deduplicated = records(
        drop_near_duplicates(
            with_extra_columns(documents(spark, EDGE_CASE_DOCS), "copy")
        )
    )
    assert sorted(row["doc_id"] for row in deduplicated) == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        10,
        11,
        12,
        14,
    ]
    assert_extra_columns_preserved(deduplicated, "copy")


def test_handles_empty_table(spark):
    assert summary(link_near_duplicates(documents(spark, []))) == []


def test_report_matches_sql_spec_on_sample_data(spark, sample):
    expected = get_spec_rows("near_duplicate_groups", sample, "documents")
    assert summary(near_duplicate_groups(spark, sample)) == expected

from __future__ import annotations

from random import Random

import numpy as np

from cartwake.llm.decontamination import find_leaks
from cartwake.llm.edit_index import find_closest_passage
from cartwake.llm.jobs import report_benchmark_leaks, read_corpus_table
from cartwake.operators.frames import create_literal_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    random_text,
    records,
    with_extra_columns,
    words,
)


def make_benchmark_df(spark, items):
    return create_literal_df(spark, items, "item_id BIGINT, text STRING")


def reference_edit_distance(item: list, text: list) -> tuple[int, int]:
    """Return the edit distance and end offset of the best match anywhere in ``text``, using DP."""
    positions = np.arange(len(text) + 1)
    text = np.array(text)
    row = np.zeros(len(positions), int)
    for word in item:
        row = np.minimum(row + 1, np.append(row[0] + 1, row[:-1] + (text != word)))
        row = np.minimum.accumulate(row - positions) + positions
    return row.min(), row.argmin()


def test_bit_vector_edit_distance_matches_reference():
    rng = Random(1)
    for _ in range(500):
        item, text = (rng.choices(range(4), k=rng.randint(1, 90)) for _ in range(2))
        assert find_closest_passage(item, text) == reference_edit_distance(item, text)


def test_find_leaks_has_high_recall_and_no_false_positives(spark):
    rng = Random(2)
    items = [
        words(rng, size) for size in (3, 7, 10, 13, 17, 21, 26, 32, 39, 47, 59, 80, 250)
    ]
    texts = []
    for item in items * 25:
        # Generate synthetic leaks by editing up to a quarter of each item's words.
        edited = list(item)
        for _ in range(
            rng.choice((0, 1, len(item) // 5, len(item) // 5, len(item) // 4))
        ):
            pos = rng.randrange(len(edited))
            num_deleted, num_inserted = rng.choice(((1, 1), (1, 0), (0, 1)))
            edited[pos : pos + num_deleted] = words(rng, num_inserted)
        texts.append(
            words(rng, rng.choice((0, 40))) + edited + words(rng, rng.choice((0, 9)))
        )
    expected = {
        (doc_id, item_id, *best_match)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (best_match := reference_edit_distance(item, text))[0] <= len(item) // 5
    }
    docs = documents(spark, enumerate(map(" ".join, texts)))
    rows = records(
        find_leaks(docs, make_benchmark_df(spark, enumerate(map(" ".join, items))))
    )
    actual = {(row["doc_id"], *leak.values()) for row in rows for leak in row["leaks"]}
    assert actual <= expected
    assert actual >= {leak for leak in expected if leak[2] == 0}
    assert len(actual) >= 0.97 * len(expected)


def test_handles_edge_cases_with_sharded_benchmark(spark):
    rng = Random(3)
    item = random_text(rng, 20)
    other_item = random_text(rng, 30)
    midpoint = item.index(" ", len(item) // 2)
    items = [
        (1, item),
        (1, item),
        (2, f"{item}?"),
        (None, other_item),
        (3, None),
        (4, " ... "),
    ]
    docs = [
        *[(1, None), (2, ""), (3, item[:midpoint]), (4, item[midpoint:])],
        *[(5, f"“{item.upper().replace(' ', ',\n')}”")] * 2,
        (None, f"{random_text(rng, 400_000)} {other_item}"),
    ]
    df = with_extra_columns(documents(spark, docs), "item_id", "leaks")
    rows = records(
        find_leaks(df, make_benchmark_df(spark, items), shard_bytes=300).orderBy(
            "doc_id"
        )
    )
    leaked_item_ids = [[leak["item_id"] for leak in row["leaks"]] for row in rows]
    assert leaked_item_ids == [[None], [], [], [], [], [1, 2], [1, 2]]
    assert [row["contaminated"] for row in rows] == list(map(bool, leaked_item_ids))
    assert_extra_columns_preserved(rows, "item_id")


def test_handles_empty_tables(spark):
    assert (
        records(
            find_leaks(documents(spark, []), make_benchmark_df(spark, [(1, "a b")]))
        )
        == []
    )
    assert (
        not find_leaks(documents(spark, [(1, "a b")]), make_benchmark_df(spark, []))
        .first()
        .contaminated
    )


def test_report_includes_exact_matches_in_sample_data(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    items = read_corpus_table(spark, data_dir, "benchmark").collect()
    docs = read_corpus_table(spark, data_dir, "documents")
    rows = records(report_benchmark_leaks(spark, data_dir).join(docs, "doc_id"))
    assert 0 < sum(row["contaminated"] for row in rows) < len(rows) / 20
    for row in rows:
        exact_match_ids = {
            str(item_id) for item_id, text in items if text in row["text"]
        }
        assert exact_match_ids <= set(row["item_ids"].split(","))

from __future__ import annotations

import hashlib
import re
from random import Random

import numpy as np
import pytest

from cartwake.llm.jobs import read_corpus_table, report_repeated_substrings
from cartwake.llm.repeats import remove_repeated_substrings
from cartwake.llm.suffix_sort import multikey_quicksort
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    random_text,
    records,
    with_extra_columns,
)


def brute_force_remove_repeats(
    docs: list[tuple], length: int
) -> dict[int, tuple[bytes, list[tuple[int, int]]]]:
    seen, expected = set(), {}
    for doc_id, text in sorted(docs, key=lambda doc: doc[0]):
        data = (text or "").encode()
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                repeat_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        kept_bytes = bytes(
            byte
            for byte, is_repeat in zip(data, repeat_mask, strict=True)
            if not is_repeat
        )
        expected[doc_id] = kept_bytes, [
            match.span() for match in re.finditer(b"x+", repeat_mask)
        ]
    return expected


def collect_results(df) -> dict:
    return {
        row["doc_id"]: (
            row["kept"],
            [(span["start"], span["end"]) for span in row["removed"]],
        )
        for row in records(df)
    }


@pytest.mark.parametrize("count", [0, 1, 2, 3000])
def test_multikey_quicksort_sorts_rows_with_long_common_prefixes(count):
    keys = (np.random.default_rng(1).random((count, 24)) < 0.1).astype(np.uint8) * 200
    order = multikey_quicksort(keys)
    assert sorted(order) == list(range(count))
    assert list(map(bytes, keys[order])) == sorted(map(bytes, keys))


def make_overlapping_corpus() -> list[tuple]:
    rng = Random(1)
    passages = [random_text(rng, rng.randint(8, 60)) for _ in range(12)]
    texts = [
        "a" * 700,
        "ab" * 300,
        "é" * 90 + "a" * 130,
        "".join(rng.choices("01", k=4000)),
    ]
    for _ in range(250):
        parts = [
            rng.choice(passages)[rng.randint(0, 20) :],
            random_text(rng, 3),
            passages[0],
        ]
        texts.append(" ".join(rng.sample(parts, rng.randint(1, 3))))
    texts += [texts[9]] * 80 + [random_text(rng, 15_000) * 2]
    return list(zip(rng.sample(range(-200, 200), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("length", "bucket_bytes"), [(100, 1500), (20, 5000), (100, 10**7)]
)
def test_matches_brute_force_regardless_of_suffix_partitioning(
    spark, length, bucket_bytes
):
    docs = make_overlapping_corpus()
    deduplicated = remove_repeated_substrings(
        documents(spark, docs), length, bucket_bytes=bucket_bytes
    )
    assert collect_results(deduplicated) == brute_force_remove_repeats(docs, length)


def test_ranges_are_subdivided_when_max_ranges_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr("cartwake.llm.repeats.MAX_RANGES", 8)
    docs = make_overlapping_corpus()
    assert collect_results(
        remove_repeated_substrings(documents(spark, docs), bucket_bytes=5000)
    ) == brute_force_remove_repeats(docs, 100)


def test_removes_only_repeats_of_at_least_100_bytes(spark):
    shared = random_text(Random(2), 40)[:100]
    docs = [
        (1, shared),
        (2, f"<{shared[:99]}>"),
        (3, f"[{shared}]"),
        (4, shared[:50]),
        (5, shared[50:]),
    ]
    actual = collect_results(remove_repeated_substrings(documents(spark, docs)))
    assert {doc_id: result for doc_id, result in actual.items() if result[1]} == {
        3: (b"[]", [(1, 101)])
    }


def test_handles_edge_case_rows(spark):
    text = random_text(Random(3), 40)
    other_text = random_text(Random(4), 40)
    docs = [(1, None), (2, ""), (3, text), (3, text), (3, other_text), (None, text)]
    extra_columns = ("doc", "variant", "spans", "cut", "a.b")
    actual = records(
        remove_repeated_substrings(
            with_extra_columns(documents(spark, docs), *extra_columns, "kept")
        )
    )
    expected = [(1, ""), (2, ""), (3, text), (3, text), (3, other_text), (None, "")]
    assert sorted(
        ((row["doc_id"], row["kept_text"]) for row in actual), key=str
    ) == sorted(expected, key=str)
    assert_extra_columns_preserved(actual, *extra_columns)
    assert records(remove_repeated_substrings(documents(spark, []))) == []


def test_report_on_sample_data(spark, sample):
    docs = (
        read_corpus_table(spark, sample, "documents").select("doc_id", "text").collect()
    )
    expected = []
    for doc_id, (kept_bytes, spans) in brute_force_remove_repeats(docs, 100).items():
        num_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + num_removed,
                num_removed,
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert (
        sorted(map(tuple, report_repeated_substrings(spark, sample).collect()))
        == expected
    )

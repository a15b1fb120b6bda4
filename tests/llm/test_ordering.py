"""Tests for source mixing and sharding."""

from __future__ import annotations

import zlib
from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pyarrow.parquet as pq
import pytest

from cartwake.llm.jobs import read_corpus_table, source_mixture, training_shards
from cartwake.llm.mixing import mix_sources, compute_temperature_weights
from cartwake.llm.sharding import assign_shards, write_shards
from cartwake.operators.frames import create_literal_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    records,
    with_extra_columns,
)
from tests.support import get_executed_plan, settings

EDGE_CASE_DOCS = [
    (1, None, None),
    (1, None, None),
    (None, "", ""),
    (2, "x" * 10**6, "a"),
    (3, "y", "b"),
]
EXTRA_COLUMNS = ("rank", "bucket", "weight", "draw", "id", "before", "position")


def make_corpus_df(spark, **source_sizes: int):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return documents(
        spark,
        [(doc_id, f"text {doc_id}", source) for doc_id, source in enumerate(sources)],
    )


def make_weights_df(spark, weights: dict):
    return create_literal_df(spark, weights.items(), "source STRING, weight DOUBLE")


def earliest_deadline_first(weights: dict[str, int], num_slots: int) -> list[str]:
    shares = {
        name: Fraction(weight, sum(weights.values()))
        for name, weight in weights.items()
    }
    slot_counts, schedule = Counter(), []
    for slot in range(num_slots):
        eligible = [
            name for name in shares if floor(slot_counts[name] / shares[name]) <= slot
        ]
        schedule.append(
            min(
                eligible,
                key=lambda name: (ceil((slot_counts[name] + 1) / shares[name]), name),
            )
        )
        slot_counts[schedule[-1]] += 1
    return schedule


def test_mixture_follows_schedule_and_stays_within_one_block_of_target(spark):
    # Sorting by deadline alone would put the highest-weight source three blocks ahead of target.
    weights = {"a": 13, "b": 1, "c": 1, "d": 1, "e": 1, "f": 2}
    docs = make_corpus_df(spark, a=400, b=40, c=40, d=20, e=40, f=90)
    rows = records(mix_sources(docs, make_weights_df(spark, weights), block_rows=2))
    assert len({(row["slot"], row["block_offset"]) for row in rows}) == 630
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)

    mixture = sorted({(row["slot"], row["source"]) for row in rows if row["in_mix"]})
    schedule = earliest_deadline_first(weights, len(mixture) + 1)
    assert mixture == list(enumerate(schedule[:-1]))
    assert (schedule[-1], schedule.count("d")) == ("d", 11)
    for num_slots in range(len(mixture)):
        slot_counts = Counter(source for _, source in mixture[:num_slots])
        assert all(
            abs(slot_counts[name] - Fraction(num_slots * weights[name], 19)) < 1
            for name in weights
        )


def test_equal_weight_sources_follow_earliest_deadline_first(spark):
    tiers = {"a": (1, 40), "b": (37, 1), "c": (3, 11), "d": (8, 2)}
    weights = {
        f"{name}{i:02}": weight
        for name, (weight, size) in tiers.items()
        for i in range(size)
    }
    docs = make_corpus_df(
        spark, **{name: 2 * weight for name, weight in weights.items()}
    )
    rows = records(
        mix_sources(docs, make_weights_df(spark, weights), block_rows=1).orderBy("slot")
    )
    assert [row["source"] for row in rows] == earliest_deadline_first(
        weights, len(rows)
    )
    assert all(row["in_mix"] for row in rows)


def test_mixing_handles_high_cardinality_sources(spark):
    source_expr = "IF(id % 3 = 0, 'hot', concat('site', id)) AS source"
    docs = spark.range(180_000).selectExpr("id AS doc_id", "'' AS text", source_expr)
    mixed = mix_sources(
        docs, compute_temperature_weights(docs), block_rows=1, max_dry_share=1
    ).toPandas()
    assert len(mixed) == 180_000 and mixed["slot"].is_unique
    assert (
        mixed["slot"]
        .between(mixed["release"], mixed["deadline"], inclusive="left")
        .all()
    )
    first_period = mixed[mixed["slot"] < 120_100]
    assert (
        len(first_period) == 120_100 and (first_period["source"] == "hot").sum() == 100
    )


def test_exhausted_small_source_does_not_end_mixture(spark):
    docs = make_corpus_df(spark, big=1000, tiny=1)
    weights = make_weights_df(spark, {"big": 199, "tiny": 1})
    assert mix_sources(docs, weights, block_rows=1).where("in_mix").count() == 1001
    assert (
        mix_sources(docs, weights, block_rows=1, max_dry_share=0)
        .where("in_mix")
        .count()
        == 399
    )


def test_exhausted_small_source_with_high_weight_ends_mixture(spark):
    docs = make_corpus_df(spark, rare=5, web=1000)
    weights = make_weights_df(spark, {"rare": 1, "web": 1})
    assert mix_sources(docs, weights, block_rows=1).where("in_mix").count() == 10


def test_temperature_weights_scale_with_sqrt_of_source_size(spark):
    assert dict(
        compute_temperature_weights(make_corpus_df(spark, a=900, b=100)).collect()
    ) == {"a": 750, "b": 250}


def test_mixing_handles_edge_cases(spark):
    docs = with_extra_columns(documents(spark, EDGE_CASE_DOCS), *EXTRA_COLUMNS, "slot")
    rows = records(
        mix_sources(
            docs, make_weights_df(spark, {None: 3, "a": 1, "b": 0}), block_rows=1
        )
    )
    assert sorted(row["slot"] for row in rows if row["in_mix"]) == [0, 1, 2, 3]
    assert [(row["source"], row["slot"]) for row in rows if not row["in_mix"]] == [
        ("b", None)
    ]
    assert_extra_columns_preserved(rows, *EXTRA_COLUMNS)
    empty_df = documents(spark, [])
    assert records(mix_sources(empty_df, compute_temperature_weights(empty_df))) == []
    with pytest.raises(ValueError, match="whole numbers"):
        mix_sources(docs, make_weights_df(spark, {"a": 0.5}))


def test_shards_are_stratified_by_source_regardless_of_partitioning(spark):
    source_sizes = {"hot": 700, "a": 211, "b": 211, "c": 36, "d": 3}
    docs = make_corpus_df(spark, **source_sizes)
    rows = records(assign_shards(docs, 7).orderBy("doc_id"))
    for shard in range(7):
        shard_rows = [row for row in rows if row["shard"] == shard]
        assert len(shard_rows) in (165, 166)
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        counts = Counter(row["source"] for row in shard_rows)
        assert all(
            abs(counts[source] - size / 7) < 2 for source, size in source_sizes.items()
        )
    with settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        assert records(assign_shards(docs.repartition(5), 7).orderBy("doc_id")) == rows
    assert records(assign_shards(docs, 7, seed=5).orderBy("doc_id")) != rows


def test_sharding_handles_edge_cases(spark):
    docs = with_extra_columns(documents(spark, EDGE_CASE_DOCS), *EXTRA_COLUMNS, "shard")
    rows = records(assign_shards(docs, 8))
    assert sorted((row["shard"], row["slot"]) for row in rows) == [
        (n, 0) for n in (0, 1, 3, 4, 6)
    ]
    assert_extra_columns_preserved(rows, *EXTRA_COLUMNS)
    assert records(assign_shards(documents(spark, []), 8)) == []


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(make_corpus_df(spark, a=50, b=10), 3), str(tmp_path / "shards")
    )
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(20))


def test_shard_manifest_matches_sample_data(spark, sample):
    texts = dict(
        read_corpus_table(spark, sample, "documents").select("doc_id", "text").collect()
    )
    manifest = records(training_shards(spark, sample))
    assert {row["doc_id"]: (row["size"], row["text_crc32"]) for row in manifest} == {
        doc_id: (len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert Counter(row["shard"] for row in manifest) == dict.fromkeys(
        range(40), len(texts) // 40
    )


@pytest.mark.parametrize("job", [source_mixture, training_shards])
def test_plan_has_no_python_udfs_or_cartesian_products(spark, sample, job):
    plan = get_executed_plan(job(spark, sample))
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Cartesian"))

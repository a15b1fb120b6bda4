from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartwake.llm.jobs import read_corpus_table
from cartwake.operators.frames import create_literal_df
from cartwake.workspace import materialize
from corpus_pipeline import STAGES, run
from tests.llm.corpus import assert_extra_columns_preserved, records, with_extra_columns

EXTRA_COLUMNS = (
    "score",
    "predicted",
    "key",
    "leaks",
    "contaminated",
    "block",
    "in_mix",
    "rank",
)


def test_shards_contain_only_clean_deduplicated_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    sharded = run(spark, data_dir)
    assert sharded.columns == [
        *read_corpus_table(spark, data_dir, "documents").columns,
        "shard",
        "slot",
    ]
    actual = records(
        sharded.join(read_corpus_table(spark, data_dir, "labels"), "doc_id", "left")
    )
    assert len({row["text"] for row in actual}) == len(actual) > 500
    assert sum(row["quality"] == 0 for row in actual) <= 2
    benchmark_texts = [
        row.text for row in read_corpus_table(spark, data_dir, "benchmark").collect()
    ]
    assert not any(text in row["text"] for text in benchmark_texts for row in actual)
    shard_sizes = Counter(row["shard"] for row in actual)
    assert (
        len(shard_sizes) == 40
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_mixing_downsamples_dominant_source(spark, sample):
    source = F.when(F.col("doc_id") % 10 == 0, "small").otherwise("large")
    docs = read_corpus_table(spark, sample, "documents").withColumn("source", source)
    counts = dict(
        dict(STAGES)["mixing"](spark, docs, sample).groupBy("source").count().collect()
    )
    assert counts["small"] == 20 and 60 <= counts["large"] <= 72


@pytest.mark.parametrize("tail", [21, 5000])
def test_mixing_does_not_downsample_balanced_sources_with_long_tail(
    spark, sample, tail
):
    source = "IF(id < 100000, concat('large', id % 20), concat('site', id)) AS source"
    docs = spark.range(100_000 + tail).selectExpr("id AS doc_id", "'' AS text", source)
    assert dict(STAGES)["mixing"](spark, docs, sample).count() == 100_000 + tail


def test_long_tail_does_not_affect_dominant_source_sampling_rate(spark, sample):
    source = "IF(id < 90000, 'large', IF(id < 100000, 'small', concat('site/', id))) AS source"
    docs = spark.range(103_000).selectExpr("id AS doc_id", "'' AS text", source)
    mixed = dict(STAGES)["mixing"](spark, docs, sample)
    counts = dict(mixed.groupBy(F.substring_index("source", "/", 1)).count().collect())
    assert counts == {
        "large": pytest.approx(30_000, rel=0.02),
        "small": 10_000,
        "site": 3000,
    }


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, sample, name, stage):
    docs = read_corpus_table(spark, sample, "documents")
    edge_cases = [
        (None,) * 5,
        (-1, "", "", "", 0),
        (-2, "word " * 200_000, None, None, None),
    ]
    docs = docs.union(
        create_literal_df(spark, [*edge_cases, *edge_cases, docs.first()], docs.schema)
    )
    docs = materialize(with_extra_columns(docs, *EXTRA_COLUMNS))
    result = stage(spark, docs, sample)
    assert result.columns == docs.columns + ["shard", "slot"] * (name == "sharding")
    assert_extra_columns_preserved(records(result), *EXTRA_COLUMNS)
    assert records(stage(spark, materialize(docs.limit(0)), sample)) == []

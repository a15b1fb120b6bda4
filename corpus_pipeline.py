"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing
``labels`` and ``benchmark``. All stages but the last preserve the input columns, regardless of
their names. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.llm.columns import with_working_columns
from cartwake.llm.decontamination import find_leaks
from cartwake.llm.jobs import NUM_SHARDS, read_corpus_table, train_quality_model
from cartwake.llm.mixing import mix_sources, compute_temperature_weights
from cartwake.llm.near_duplicates import drop_near_duplicates
from cartwake.llm.quality import score_quality
from cartwake.llm.sharding import assign_shards
from cartwake.workspace import LoopState


def _protect_input_columns(
    docs: DataFrame,
) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """Prevent columns added by an operator from overwriting input columns of the same name."""
    return with_working_columns(
        docs, **{name: F.col(name) for name in ("doc_id", "text", "source")}
    )


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or blank text.

    If no documents are labelled, the classifier has no training data and rejects everything.
    """
    working_df, restore_columns = _protect_input_columns(docs)
    return restore_columns(
        score_quality(working_df, train_quality_model(spark, docs, sf_dir)).where(
            "predicted = 1"
        )
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per cluster.

    Null IDs sort last. Documents with no words are not clustered and are always retained.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are retained."""
    working_df, restore_columns = _protect_input_columns(docs)
    flagged_df = find_leaks(working_df, read_corpus_table(spark, sf_dir, "benchmark"))
    return restore_columns(flagged_df.where("NOT contaminated"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select the largest mixture that weights the main sources by the square root of their size.

    This downsamples the largest sources. Sources with under 1% of the rows contribute until they
    are exhausted and never limit the mixture's size. Null sources are treated as a single source.
    """
    working_df, restore_columns = _protect_input_columns(docs)
    return restore_columns(
        mix_sources(working_df, compute_temperature_weights(docs)).where("in_mix")
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, overwriting any columns with those names."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply :data:`STAGES` to ``documents``, checkpointing each result to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    state = LoopState()
    for _, stage in STAGES:
        docs = state.save(stage(spark, docs, sf_dir))
    return docs

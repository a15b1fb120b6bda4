"""Seeded per-source row shuffling that distributes even the largest source across all tasks."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwake.llm.columns import null_to_empty, get_shuffle_partitions
from cartwake.workspace import materialize

_BUCKETS_PER_PARTITION = 8


class ShuffleResult(NamedTuple):
    """``rows`` with a zero-based ``rank`` out of ``source_rows``, plus per-source ``sizes``."""

    rows: DataFrame
    sizes: DataFrame


def shuffle_columns(
    seed: int, id_column: str, source_column: str, text_column: str
) -> dict:
    """Build the columns :func:`shuffle_sources` requires. Null sources become empty strings."""
    seeded_hash = F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column))
    return {
        "source": null_to_empty(source_column),
        "id": F.col(id_column),
        "draw": seeded_hash,
    }


def bucket_bits(df: DataFrame) -> int:
    """Return log2 of the number of ranking buckets. The bucket count does not affect ranks."""
    return (get_shuffle_partitions(df) * _BUCKETS_PER_PARTITION - 1).bit_length()


def global_row_number(bucket_columns: list[str], *order_by: Column | str) -> Column:
    """Return a zero-based row number, using the ``before`` column as each bucket's offset."""
    return (
        F.col("before")
        + F.row_number().over(Window.partitionBy(*bucket_columns).orderBy(*order_by))
        - 1
    )


def shuffle_sources(df: DataFrame) -> ShuffleResult:
    """Rank rows within each ``source`` by the seeded hash in ``draw``.

    Each source is bucketed by the high bits of the hash. Bucket sizes are computed first, so each
    bucket can be sorted independently.
    """
    keys = ["source", "bucket"]
    df = df.withColumn("bucket", F.shiftright("draw", 64 - bucket_bits(df)))
    source_window = Window.partitionBy("source")
    bucket_offsets = materialize(
        df.groupBy(*keys)
        .count()
        .select(
            *keys,
            (
                F.sum("count").over(source_window.orderBy("bucket")) - F.col("count")
            ).alias("before"),
            F.sum("count").over(source_window).alias("source_rows"),
        )
    )
    ranked_df = df.join(bucket_offsets, keys).withColumn(
        "rank", global_row_number(keys, "draw", "id")
    )
    source_sizes = bucket_offsets.where("before = 0").select("source", "source_rows")
    return ShuffleResult(ranked_df.drop("bucket", "before"), source_sizes)

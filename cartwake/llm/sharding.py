"""Split a corpus into stratified shards that each preserve the overall source mixture."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.llm.columns import int_div, with_working_columns
from cartwake.llm.shuffling import (
    bucket_bits,
    global_row_number,
    shuffle_columns,
    shuffle_sources,
)


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    seed: int = 1,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, numbered consecutively from 0.

    Rows are shuffled within each source and sorted by fractional rank, ``(rank + 1/2) /
    source_rows``. This interleaves the sources evenly, so splitting the order into contiguous
    ranges whose sizes differ by at most one row gives each shard a proportional share of every
    source. The result depends only on the rows and the seed, not on input partitioning.

    Null and empty source names count as one source. Null ids and texts are shuffled normally, and
    duplicate rows each get a slot. Ties in fractional rank are broken by the seeded hash. With
    fewer rows than shards, some shards are empty. Empty input returns an empty result.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    working_df, restore = with_working_columns(
        docs, **shuffle_columns(seed, id_column, source_column, text_column)
    )
    shuffled = shuffle_sources(working_df)
    ((total_rows,),) = shuffled.sizes.agg(
        F.coalesce(F.sum("source_rows"), F.lit(1))
    ).collect()

    num_strata = 1 << bucket_bits(working_df)
    rank_numerator = 2 * F.col("rank") + 1
    rank_denominator = 2 * F.col("source_rows")
    positioned_df = (
        shuffled.rows.withColumn(
            "stratum", int_div(rank_numerator * num_strata, rank_denominator)
        )
        .join(_compute_stratum_offsets(shuffled.sizes, num_strata), "stratum")
        .withColumn(
            "position",
            global_row_number(
                ["stratum"], rank_numerator / rank_denominator, "draw", "source"
            ),
        )
    )
    shard = int_div(F.col("position") * num_shards, total_rows)
    shard_offset = int_div(shard * total_rows + num_shards - 1, num_shards)
    return restore(
        positioned_df, shard=shard.cast("int"), slot=F.col("position") - shard_offset
    )


def _compute_stratum_offsets(source_sizes: DataFrame, num_strata: int) -> DataFrame:
    """Count rows with a fractional rank below ``stratum / num_strata``, using only source sizes."""
    stratum = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_strata - 1)))
    preceding_rows = int_div(
        2 * F.col("source_rows") * F.col("stratum") + num_strata - 1, 2 * num_strata
    )
    return (
        source_sizes.groupBy("source_rows")
        .count()
        .withColumn("stratum", stratum)
        .groupBy("stratum")
        .agg(F.sum(preceding_rows * F.col("count")).alias("before"))
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading files in name order yields rows in slot order.

    Large shards are written by multiple tasks. ``path`` must not already exist.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)

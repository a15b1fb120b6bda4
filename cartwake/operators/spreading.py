"""High fan-out operators, whose output is much larger than their input.

Adaptive query execution (AQE) sizes tasks by input bytes, so it would coalesce this work into a few
tasks. These operators repartition explicitly to preserve parallelism.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_NUMBERS_PER_BLOCK = 65_536


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Hash-partition ``df`` across all shuffle partitions, regardless of its size."""
    return df.repartition(shuffle_partitions(df.sparkSession), *partition_cols)


def replicate_rows(df: DataFrame, num_copies: Column, index_col: str) -> DataFrame:
    """Replicate each row ``num_copies`` times, numbering the copies from 1 in ``index_col``.

    Large counts are split into blocks and distributed across tasks.
    """
    num_copies = num_copies.cast("long")
    block_start = F.col("_block_start")
    blocks = df.where(num_copies > 0).withColumn(
        "_block_start",
        F.explode(F.sequence(F.lit(1), num_copies, F.lit(_NUMBERS_PER_BLOCK))),
    )
    indices = F.sequence(
        block_start, F.least(block_start + (_NUMBERS_PER_BLOCK - 1), num_copies)
    )
    return spread(blocks, *blocks.columns).select(
        *df.columns, F.explode(indices).alias(index_col)
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    right_count_col: str,
    right_id_col: str,
    tile_size: int = 256,
) -> DataFrame:
    """Perform a salted inner join for ``keys`` that are skewed on both sides.

    Both sides must contain ``right_count_col``, the key's row count in ``right``. Right rows are
    hashed into tiles by ``right_id_col`` and left rows are replicated to each tile, so tiles can be
    joined in separate tasks.
    """
    num_tiles = F.ceil(F.col(right_count_col) / tile_size)
    join_keys = [*keys, right_count_col, "_tile"]
    replicated_left = left.withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    salted_right = right.withColumn(
        "_tile", F.pmod(F.xxhash64(right_id_col), num_tiles)
    )
    # Force a sort-merge join: Spark underestimates the replicated side and might broadcast it.
    return spread(replicated_left, *join_keys).join(
        salted_right.hint("merge"), join_keys
    )

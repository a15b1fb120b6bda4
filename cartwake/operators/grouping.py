"""Aggregation for high-cardinality keys with few rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DIGEST_COLUMN = "_digest"


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``df.groupBy(*keys).agg(*aggregates)`` for keys with a bounded number of rows.

    Spark uses sort-based aggregation for strings, sorting both before and after the shuffle.
    Repartitioning first skips the map-side sort, which would combine very few rows. A leading hash
    column lets the remaining sort distinguish keys without comparing strings with common prefixes.
    """
    shuffled = df.repartition(*keys).withColumn(_DIGEST_COLUMN, F.xxhash64(*keys))
    return shuffled.groupBy(_DIGEST_COLUMN, *keys).agg(*aggregates).drop(_DIGEST_COLUMN)

"""Skew-tolerant many-to-one joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EXTRA_KEY = "_extra_key"


def non_foldable_zero(column: str) -> Column:
    """Return an always-zero column that, unlike a literal, isn't optimized away as a join key."""
    return F.hash(column) % 1


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Compute ``facts.join(lookup, keys, how)`` so that Spark can always split skewed partitions.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle and nothing downstream relies on the join's partitioning. A ``lookup`` that was
    just aggregated on ``keys`` violates the first condition, and a later aggregation on ``keys``
    violates the second. An extra always-zero join key gives the join its own partitioning without
    changing the result. A small ``lookup`` is still broadcast as usual.
    """
    zero = non_foldable_zero(keys[0])
    return (
        facts.withColumn(_EXTRA_KEY, zero)
        .join(lookup.withColumn(_EXTRA_KEY, zero), [*keys, _EXTRA_KEY], how)
        .drop(_EXTRA_KEY)
    )


def with_membership_flag(
    facts: DataFrame, members: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean column flagging rows whose key is in ``members``, whose keys must be unique."""
    flagged_members = members.select(*keys, F.lit(True).alias(flag_column))
    return lookup_join(facts, flagged_members, keys, "left").withColumn(
        flag_column, F.col(flag_column).isNotNull()
    )

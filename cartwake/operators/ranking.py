"""Skew-resistant rankings, top-n and medians that avoid shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwake.operators.joins import lookup_join, non_foldable_zero
from cartwake.operators.timeline import Timeline

RANK = "rank_no"


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows, numbered from 1 in ``rank_no``.

    Each task computes a local top ``n``; the ``row_number`` window runs only on the final ``n``.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).withColumn(RANK, row_number.cast("long"))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_no``.

    Ties are broken arbitrarily. Spark also applies the limit before the shuffle, so each task
    writes at most ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn(RANK, row_number)
        .where(F.col(RANK) <= n)
        .withColumn(RANK, F.col(RANK).cast("long"))
    )


def top_n_per_group_with_ties(
    df: DataFrame, keys: Sequence[str], metric_col: str, n: int, ascending: bool = False
) -> DataFrame:
    """Return each group's rows whose SQL ``rank()`` by ``metric_col`` is at most ``n``, with ties.

    Most rows in a group can tie, for example at one click, and a ranking window would send them all
    to one task. Ranks are therefore computed on distinct ``metric_col`` values and joined back.
    """
    join_key = F.struct(*keys, metric_col).alias("_level")
    order_by = [F.asc(metric_col) if ascending else F.desc(metric_col)]
    tie_counts = df.groupBy(*keys, metric_col).agg(F.count("*").alias("_tied"))
    cumulative_count = F.sum("_tied").over(Window.partitionBy(*keys).orderBy(*order_by))
    ranks = (
        top_n_per_group(tie_counts, keys, order_by, n)
        .select(join_key, (cumulative_count - F.col("_tied") + 1).alias(RANK))
        .where(F.col(RANK) <= n)
    )
    return df.select("*", join_key).join(ranks, "_level").drop("_level")


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Number each group's rows from 1 in ``rank_no`` by ascending ``order_by``, assuming no ties."""
    timeline = Timeline.of(
        df.withColumn("_all", non_foldable_zero(order_by[0])), ["_all", *keys], order_by
    )
    numbered = timeline.with_sum_before(RANK, F.lit(1)).frame()
    return numbered.withColumn(RANK, F.col(RANK) + 1).select(*df.columns, RANK)


def exact_medians(
    counts: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute each group's exact ``median`` from a frequency table.

    ``counts`` has one row per group and distinct ``value_col``, with its frequency in
    ``weight_col``. If the midpoint falls between two values, the median is their mean.
    """
    totals = counts.groupBy(*keys).agg(F.sum(weight_col).alias("_total"))
    cumulative_counts = (
        Timeline.of(counts, keys, [value_col])
        .with_sum_before("_below", F.col(weight_col))
        .frame()
    )
    count_below = F.col("_below")
    return (
        lookup_join(cumulative_counts, totals, keys)
        .where(
            F.col("_total").between(
                2 * count_below, 2 * (count_below + F.col(weight_col))
            )
        )
        .groupBy(*keys)
        .agg(F.avg(value_col).alias("median"))
    )

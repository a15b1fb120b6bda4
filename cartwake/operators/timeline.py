"""Window operations over ordered rows, for skewed keys that may be too large for one task.

``Window.partitionBy("session_id")`` sorts a crawler's very long session in a single task. A
:class:`Timeline` first takes a small sample to detect hot keys, then range-partitions them at
sampled boundary rows into slices of roughly equal size; every other key remains a single slice.
Windows run per slice, and cross-slice state is joined from a table with one row per slice.

Boundaries are based on row counts rather than time intervals, so bursts and repeated timestamps are
split as evenly as steady traffic. The sample affects only partitioning, never the results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cartwake.operators.spreading import shuffle_partitions
from cartwake.workspace import cached

SAMPLE_RATE_SETTING = "spark.cartwake.timeline.sampleRate"
DEFAULT_SAMPLE_RATE = 0.002
SAMPLES_PER_SLICE = 16
SLICES_PER_PARTITION = 8
# Limits the size of the boundary and per-slice tables, the only data collected or broadcast.
MAX_BOUNDARIES = 32_768

# Slices of split keys are numbered in order from 1. Unsplit keys use a negative hash as their slice
# ID, which lets the sort distinguish keys without comparing the key columns.
_SLICE = "_slice"


class _SliceBoundaries(NamedTuple):
    """One row per split key, with its first slice ID and its sorted boundary rows in ``_cuts``."""

    per_key: DataFrame
    most_per_key: int

    def rows(self) -> DataFrame:
        """Return the boundary rows. Each is the first row of its slice."""
        return self.per_key.select(F.inline("_cuts"))


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted by ``order``.

    Create an instance with :meth:`of` and get the resulting DataFrame with :meth:`frame`.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    has_cuts: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        look_ahead: Sequence[str] = (),
    ) -> Timeline:
        """Partition and sort ``df`` with a single shuffle. Sampling runs eagerly.

        ``keys`` and ``order_by`` columns must be non-null, and rows are deduplicated on their
        combination. If ``look_ahead`` lists columns, each row gets a ``next`` struct with their
        values from the following row; it is null for a key's last row.
        """
        boundaries = _sample_boundaries(df, keys, order_by)
        if boundaries is None:
            sliced = df.withColumn(_SLICE, _unsplit_key_slice_id(keys))
        else:
            sliced = _assign_slices(df, boundaries, keys, order_by)
        timeline = cls(sliced, tuple(keys), tuple(order_by), boundaries is not None)
        return timeline._distinct_with_next(look_ahead, boundaries)

    def frame(self) -> DataFrame:
        return self.rows.drop(_SLICE)

    def where(self, condition: Column) -> Timeline:
        return replace(self, rows=self.rows.where(condition))

    def with_columns(self, **values: Column) -> Timeline:
        return replace(self, rows=self.rows.withColumns(values))

    def in_slice(self, *extra_keys: str) -> WindowSpec:
        """Return a window partitioned by slice and any ``extra_keys``. It requires no shuffle."""
        return Window.partitionBy(_SLICE, *self.keys, *extra_keys).orderBy(*self.order)

    def summarize_slices(self, output_col: str, agg_expr: Column) -> DataFrame:
        """Return one row per key with an ordered array of the per-slice ``agg_expr`` results."""
        slice_aggs = self.rows.groupBy(_SLICE, *self.keys).agg(
            agg_expr.alias(output_col)
        )
        if not self.has_cuts:
            return slice_aggs.select(*self.keys, F.array(output_col).alias(output_col))
        sorted_aggs = F.sort_array(F.collect_list(F.struct(_SLICE, output_col)))
        return slice_aggs.groupBy(*self.keys).agg(
            sorted_aggs[output_col].alias(output_col)
        )

    def rejoined(self) -> Timeline:
        """Merge each key's slices into one. Use after filtering has made the hot keys small."""
        df = self.rows.withColumn(_SLICE, _unsplit_key_slice_id(self.keys))
        return replace(self, rows=df, has_cuts=False)

    def with_sum_before(self, output_col: str, value: Column) -> Timeline:
        """Add the running sum of ``value`` over the key's preceding rows, or 0 if there are none."""
        return self._with_running(
            output_col,
            value,
            F.sum,
            lambda local_sum, offset: F.zeroifnull(local_sum) + F.zeroifnull(offset),
        )

    def with_max_before(self, output_col: str, value: Column) -> Timeline:
        """Add the running max of ``value`` over the key's preceding rows, or null if none is set."""
        return self._with_running(output_col, value, F.max, F.greatest)

    def with_following(self, output_col: str, value_col: str, count: int) -> Timeline:
        """Add an array of the non-null ``value_col`` from up to ``count`` following rows per key."""
        leads = {
            f"_lead_{offset}": F.lead(value_col, offset).over(self.in_slice())
            for offset in range(1, count + 1)
        }
        non_null_count = sum(F.col(lead).isNotNull().cast("int") for lead in leads)
        df = self.rows.withColumns(leads)
        next_values = F.slice(F.array(*leads), 1, non_null_count)
        if self.has_cuts:
            head_values = F.sort_array(F.collect_list(F.struct("_number", value_col)))[
                value_col
            ]
            slice_heads = (
                self._cut_rows()
                .withColumn("_number", F.row_number().over(self.in_slice()))
                .where(F.col("_number") <= count)
                .groupBy(_SLICE, *self.keys)
                .agg(head_values.alias("_head"))
            )
            next_heads = F.collect_list("_head").over(
                self._over_slices().rowsBetween(1, count)
            )
            df = _join_slice_value(df, slice_heads, F.flatten(next_heads))
            next_values = F.coalesce(
                F.slice(F.concat(next_values, "_carried"), 1, count), next_values
            )
        return replace(
            self, rows=df.select(*self.rows.columns, next_values.alias(output_col))
        )

    def _cut_rows(self) -> DataFrame:
        """Select the rows of split keys while preventing predicate pushdown below the shuffle.

        A plain filter would be pushed down, causing a separate shuffle and a second input scan.
        """
        row_array = F.array(F.struct(*self.rows.columns))
        return self.rows.select(F.inline(F.when(F.col(_SLICE) > 0, row_array)))

    def _over_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE)

    def _distinct_with_next(
        self, look_ahead: Sequence[str], boundaries: _SliceBoundaries | None
    ) -> Timeline:
        """Deduplicate rows, keeping the last duplicate so its ``lead`` is the next distinct row."""
        leads = {column: f"_next_{column}" for column in (*self.order, *look_ahead)}
        is_duplicate = reduce(
            and_, (F.col(name).eqNullSafe(F.col(leads[name])) for name in self.order)
        )
        df = self.rows.withColumns(
            {
                lead: F.lead(column).over(self.in_slice())
                for column, lead in leads.items()
            }
        ).where(~is_duplicate)
        if not look_ahead:
            return replace(self, rows=df.select(*self.rows.columns))
        next_row = F.when(
            F.col(leads[self.order[0]]).isNotNull(),
            F.struct(*(F.col(leads[column]).alias(column) for column in look_ahead)),
        )
        if boundaries is not None:
            next_boundaries = boundaries.rows().withColumn(_SLICE, F.col(_SLICE) - 1)
            df = _join_slice_value(df, next_boundaries, F.struct(*look_ahead))
            next_row = next_row.otherwise(F.col("_carried"))
        return replace(self, rows=df.select(*self.rows.columns, next_row.alias("next")))

    def _with_running(
        self,
        output_col: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> Timeline:
        preceding = (Window.unboundedPreceding, -1)
        local_agg = aggregate(value).over(self.in_slice().rowsBetween(*preceding))
        df = self.rows.withColumn(output_col, local_agg)
        carry_over = F.lit(None)
        if self.has_cuts:
            slices = self._cut_rows().groupBy(_SLICE, *self.keys)
            slice_totals = slices.agg(aggregate(value).alias("_total"))
            prefix_agg = aggregate(F.col("_total")).over(
                self._over_slices().rowsBetween(*preceding)
            )
            df = _join_slice_value(df, slice_totals, prefix_agg)
            carry_over = F.col("_carried")
        running_agg = combine(F.col(output_col), carry_over).alias(output_col)
        return replace(self, rows=df.select(*self.rows.columns, running_agg))


def _unsplit_key_slice_id(keys: Sequence[str]) -> Column:
    return F.bitwise_not(F.shiftrightunsigned(F.hash(*keys), 1))


def _join_slice_value(df: DataFrame, per_slice: DataFrame, value: Column) -> DataFrame:
    """Broadcast-join ``value`` from ``per_slice`` onto ``df`` by slice ID, as ``_carried``."""
    return df.join(
        F.broadcast(per_slice.select(_SLICE, value.alias("_carried"))), _SLICE, "left"
    )


def _sample_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> _SliceBoundaries | None:
    """Select every ``SAMPLES_PER_SLICE``-th row per key of a bounded sample as a slice boundary."""
    spark = df.sparkSession
    sample_rate = float(spark.conf.get(SAMPLE_RATE_SETTING, str(DEFAULT_SAMPLE_RATE)))
    target_size = SAMPLES_PER_SLICE * min(
        SLICES_PER_PARTITION * shuffle_partitions(spark), MAX_BOUNDARIES
    )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    # Reserve one extra ID per key for the slice before its first boundary.
    slice_id = F.row_number().over(
        Window.orderBy(*keys, *order_by)
    ) + F.dense_rank().over(Window.orderBy(*keys))
    with cached(df.sample(sample_rate, seed=1)) as sample:
        sample_size = sample.count()
        if sample_size < SAMPLES_PER_SLICE:
            return None
        per_key = (
            sample.sample(min(1.0, target_size / sample_size), seed=2)
            .repartition(1)
            .withColumn(_SLICE, row_number)
            .where(F.col(_SLICE) % SAMPLES_PER_SLICE == 0)
            .dropDuplicates([*keys, *order_by])
            .withColumn(_SLICE, slice_id)
            .groupBy(*keys)
            .agg(
                (F.min(_SLICE) - 1).alias("_first_slice"),
                F.sort_array(F.collect_list(F.struct(_SLICE, *df.columns))).alias(
                    "_cuts"
                ),
            )
        )
        # Collect to the driver so the boundaries stay fixed even if the sample is recomputed.
        arrow_table = per_key.toArrow()
    if arrow_table.num_rows == 0:
        return None
    max_per_key = pc.max(pc.list_value_length(arrow_table["_cuts"])).as_py()
    return _SliceBoundaries(
        spark.createDataFrame(arrow_table, per_key.schema), max_per_key
    )


def _assign_slices(
    df: DataFrame,
    boundaries: _SliceBoundaries,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Assign each row to the slice that starts at the nearest preceding boundary.

    Each boundary row replaces all of its duplicates. A row duplicated often enough to overload a
    task is almost certain to be sampled as a boundary, so its duplicates never reach the shuffle.
    """
    sort_keys = F.transform(
        "_cuts", lambda row: F.struct(*(row[name].alias(name) for name in order_by))
    )
    boundary_lookup = boundaries.per_key.select(
        *keys, "_first_slice", sort_keys.alias("_marks")
    )
    slice_offset = F.col("_passed")
    row_sort_key = F.col("_position")
    search_df = df.join(F.broadcast(boundary_lookup), list(keys), "left").withColumns(
        {"_passed": F.lit(0), "_position": F.struct(*order_by)}
    )
    # Binary search, unrolled because higher-order array functions would disable whole-stage codegen.
    for power in reversed(range(boundaries.most_per_key.bit_length())):
        step = 1 << power
        is_after_boundary = F.get("_marks", slice_offset + (step - 1)) < row_sort_key
        search_df = search_df.withColumn(
            "_passed", slice_offset + F.when(is_after_boundary, step).otherwise(0)
        )
    # Drop rows by exploding a null array. Spark would push a filter down through the search,
    # doubling the size of the predicate at every step.
    slice_id = F.coalesce(
        F.col("_first_slice") + slice_offset, _unsplit_key_slice_id(keys)
    )
    slice_id_array = F.when(
        F.get("_marks", slice_offset) == row_sort_key, None
    ).otherwise(F.array(slice_id))
    non_boundary_rows = search_df.select(
        *df.columns, F.explode(slice_id_array).alias(_SLICE)
    )
    return non_boundary_rows.unionByName(boundaries.rows())

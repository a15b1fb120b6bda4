"""Gap-based sessionization of time intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwake.functions.utc import shift_time


def sessionize_intervals(
    intervals: DataFrame, keys: Sequence[str], gap_seconds: int, session_column: str
) -> DataFrame:
    """Number each key's sessions from 1, splitting on inactivity longer than ``gap_seconds``.

    Intervals go from ``started_at`` to ``ended_at`` and may overlap. A key's intervals are sorted
    in a single task, so pre-aggregate events to one interval per ``gap_seconds`` time bucket. The
    interval count is then bounded by the time range rather than the event volume.
    """
    window = Window.partitionBy(*keys).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.col("started_at") <= shift_time(max_previous_end, gap_seconds)
    with_start_flags = intervals.withColumn(
        session_column, F.when(is_same_session, 0).otherwise(1)
    )
    return with_start_flags.withColumn(
        session_column, F.sum(session_column).over(window)
    )

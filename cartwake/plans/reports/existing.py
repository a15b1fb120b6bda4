"""Write reports to existing tables, preserving the target schemas."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from cartwake.plans.reports.categories import (
    CATEGORY_TABLE,
    SESSION_TABLE,
    with_task_id,
    top_categories,
    top_sessions,
)
from cartwake.plans.reports.pages import CONVERSION_TABLE, page_conversion
from cartwake.sinks.destinations import Destination
from cartwake.workspace import materialize


class TargetTable(NamedTuple):
    """An existing table and the report columns to write to it, in target column order."""

    table: str
    columns: Sequence[str]


CATEGORIES = TargetTable(
    CATEGORY_TABLE,
    ("task_id", "category_id", "click_count", "order_count", "pay_count"),
)
SESSIONS = TargetTable(
    SESSION_TABLE, ("task_id", "category_id", "session_id", "click_count")
)
CONVERSION = TargetTable(CONVERSION_TABLE, ("task_id", "flow", "rate_text"))


def overwrite_existing_tables(
    actions: DataFrame,
    path_text: str,
    task_id: str,
    destination: Destination,
    categories: TargetTable = CATEGORIES,
    sessions: TargetTable = SESSIONS,
    conversion: TargetTable = CONVERSION,
) -> list[DataFrame]:
    """Overwrite the three tables, matching columns by position, and return them as stored.

    Column names, types and order are preserved. ``path_text`` is split on commas, and invalid page
    ids match nothing. No table is written until all three reports are computed and validated
    against their target schemas.
    """
    ranked_categories = materialize(top_categories(actions))
    reports = (
        (categories, ranked_categories),
        (sessions, top_sessions(actions, ranked_categories)),
        (conversion, page_conversion(actions, path_text.split(","))),
    )
    pending_writes = []
    for (table, columns), report in reports:
        output_df = with_task_id(report, task_id).select(*columns)
        pending_writes.append(
            (table, materialize(destination.fitted_by_position(table, output_df)))
        )
    return [destination.replace(table, df) for table, df in pending_writes]

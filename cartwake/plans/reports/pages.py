"""Single-step page-to-page conversion rates."""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.functions.actions import is_valid_session_action
from cartwake.functions.text import concat_as_strings, format_percent
from cartwake.operators.timeline import Timeline
from cartwake.plans.facts import SESSION_ORDER, session_rows
from cartwake.plans.reports import DEFAULT_RUN_ID, PURCHASE_PATH
from cartwake.plans.reports.categories import with_task_id
from cartwake.sinks.destinations import Destination, open_destination
from cartwake.sources.tables import ACTIONS, read_table

CONVERSION_TABLE = "page_conversion_rate"

PagePath = Sequence[int | str]
_PAGE_ID_PATTERN = re.compile("0|-?[1-9][0-9]{0,18}")
_INVALID_PAGE_ID = 2**63


def flow_label() -> Column:
    """Format a page transition as a label, such as ``1->2``."""
    return concat_as_strings("->", "from_page", "to_page").alias("flow")


def path_steps(path: PagePath) -> list[tuple[int, int]]:
    """Return the distinct pairs of adjacent pages in ``path``.

    An element that isn't a canonical decimal page id keeps its position but matches no page.
    """
    page_ids = (
        int(page) if _PAGE_ID_PATTERN.fullmatch(str(page)) else _INVALID_PAGE_ID
        for page in path
    )
    pairs = (
        pair
        for pair in pairwise(page_ids)
        if -_INVALID_PAGE_ID <= min(pair) <= max(pair) < _INVALID_PAGE_ID
    )
    return list(dict.fromkeys(pairs))


def page_transitions(
    actions: DataFrame, group_cols: Sequence[str] = (), with_reloads: bool = True
) -> DataFrame:
    """Count transitions between consecutive rows of a session, per group and page pair.

    ``rate`` is the transition count divided by all visits to the source page, including session
    exits and rows outside any session. A row with a null page breaks the sequence.
    Self-transitions are excluded unless ``with_reloads`` is set.
    """
    step_counts = (
        Timeline.of(
            session_rows(actions, *group_cols, "page_id"),
            [*group_cols, "session_id"],
            SESSION_ORDER,
            ["page_id"],
        )
        .frame()
        .groupBy(
            *group_cols,
            F.col("page_id").alias("from_page"),
            F.col("next.page_id").alias("to_page"),
        )
        .agg(F.count("*").alias("jump_count"))
    )
    visits = actions.groupBy(*group_cols, F.col("page_id").alias("from_page")).agg(
        F.count("*").alias("visit_count"),
        F.count_if(is_valid_session_action()).alias("session_rows"),
    )
    if with_reloads:
        transitions = _add_duplicate_self_transitions(step_counts, visits, group_cols)
    else:
        transitions = step_counts.where(F.col("from_page") != F.col("to_page"))
    return transitions.join(visits, [*group_cols, "from_page"]).select(
        *group_cols,
        "from_page",
        "to_page",
        "jump_count",
        "visit_count",
        (F.col("jump_count") / F.col("visit_count")).alias("rate"),
    )


def _add_duplicate_self_transitions(
    step_counts: DataFrame, visits: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add the duplicate rows dropped by the timeline back as self-transitions.

    Each distinct row yields one step, so a page's duplicate count is its session rows minus steps.
    """
    reload_cols = [*group_cols, "from_page", F.col("from_page").alias("to_page")]
    return (
        step_counts.unionByName(
            visits.select(*reload_cols, F.col("session_rows").alias("jump_count"))
        )
        .unionByName(
            step_counts.select(*reload_cols, (-F.col("jump_count")).alias("jump_count"))
        )
        .groupBy(*group_cols, "from_page", "to_page")
        # A filter on to_page would be pushed down into only one of the step_counts branches,
        # causing Spark to compute step_counts twice.
        .agg(
            F.sum(F.when(F.col("to_page").isNotNull(), F.col("jump_count"))).alias(
                "jump_count"
            )
        )
        .where(F.col("jump_count") > 0)
    )


def page_conversion(actions: DataFrame, path: PagePath = PURCHASE_PATH) -> DataFrame:
    """Compute the conversion rate independently for each observed step of ``path``."""
    steps = path_steps(path)
    on_path = reduce(
        operator.or_,
        (
            (F.col("from_page") == source) & (F.col("to_page") == target)
            for source, target in steps
        ),
        F.lit(False),
    )
    has_reload = any(source == target for source, target in steps)
    return (
        page_transitions(actions, with_reloads=has_reload)
        .where(on_path)
        .select(flow_label(), "jump_count", "visit_count", "rate")
        .withColumn("rate_text", format_percent(F.col("rate")))
    )


def page_conversion_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    path: PagePath = PURCHASE_PATH,
    task_id: str = DEFAULT_RUN_ID,
    destination: Destination | str | None = None,
) -> DataFrame:
    """Compute conversion rates along a page path and overwrite the report table."""
    report = page_conversion(read_table(spark, data_dir, ACTIONS), path)
    return open_destination(spark, destination).replace(
        CONVERSION_TABLE, with_task_id(report, task_id)
    )


def page_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and rates for all page transitions, on or off the purchase path."""
    return page_transitions(read_table(spark, data_dir, ACTIONS))

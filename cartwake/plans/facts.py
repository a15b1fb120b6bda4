"""Shared base views of the action log for downstream jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.functions.actions import (
    ACTION_TYPES,
    action_categories,
    action_type,
    is_valid_session_action,
    is_order,
    is_product_click,
)
from cartwake.operators.timeline import Timeline

SESSION_ORDER = ("action_time", "action_id")
KIND_COUNTS = tuple(f"{kind}_count" for kind in ACTION_TYPES)


def category_occurrences(actions: DataFrame) -> DataFrame:
    """Explode actions into one row per clicked, ordered or paid category.

    Each row keeps the action's columns and adds ``kind`` and ``category_id``.
    """
    return actions.select(
        "*",
        action_type().alias("kind"),
        F.explode(action_categories()).alias("category_id"),
    )


def kind_counts() -> list[Column]:
    """Build the ``KIND_COUNTS`` aggregate expressions, which require a ``kind`` column."""
    return [
        F.count_if(F.col("kind") == kind).alias(f"{kind}_count")
        for kind in ACTION_TYPES
    ]


def category_counts(
    actions: DataFrame, group_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Count clicks, orders and payments per group and category."""
    return (
        category_occurrences(actions)
        .groupBy(*group_by, "category_id")
        .agg(*kind_counts())
    )


def category_ranking_order() -> list[Column]:
    """Return the category sort order: clicks, orders and payments descending, then ID ascending."""
    return [*(F.desc(count_col) for count_col in KIND_COUNTS), F.asc("category_id")]


def session_rows(actions: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the session ID, sort keys and ``columns`` from valid session actions."""
    return actions.where(is_valid_session_action()).select(
        "session_id", *SESSION_ORDER, *columns
    )


def session_timeline(
    actions: DataFrame, *columns: Column | str, look_ahead: Sequence[str] = ()
) -> Timeline:
    """Build a deduplicated timeline of :func:`session_rows`, ordered within each session."""
    return Timeline.of(
        session_rows(actions, *columns), ["session_id"], SESSION_ORDER, look_ahead
    )


def page_timeline(
    actions: DataFrame, *columns: Column | str, look_ahead: Sequence[str] = ()
) -> Timeline:
    """Build a :func:`session_timeline` from actions with a non-null ``page_id``."""
    page_actions = actions.where(F.col("page_id").isNotNull())
    return session_timeline(page_actions, "page_id", *columns, look_ahead=look_ahead)


def product_clicks(actions: DataFrame) -> DataFrame:
    """Filter to product clicks and rename ``click_product_id`` to ``product_id``."""
    return actions.where(is_product_click()).withColumnRenamed(
        "click_product_id", "product_id"
    )


def product_click_transitions(actions: DataFrame) -> DataFrame:
    """Pair each deduplicated product click with its session's ``next_product_id``, null if last."""
    return (
        session_timeline(
            product_clicks(actions), "product_id", look_ahead=["product_id"]
        )
        .frame()
        .select(
            "session_id",
            "product_id",
            F.col("next.product_id").alias("next_product_id"),
        )
    )


def product_moves(actions: DataFrame) -> DataFrame:
    """Return one row per direct transition between two different products within a session."""
    return product_click_transitions(actions).where(
        F.col("product_id") != F.col("next_product_id")
    )


def placed_orders(actions: DataFrame) -> DataFrame:
    """Return order actions with a non-null ``user_id`` and ``action_time``."""
    return actions.where(is_order()).dropna(subset=["user_id", "action_time"])

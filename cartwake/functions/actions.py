"""Column expressions that classify rows of the action log.

Each row has at most one action type, with precedence click, order, payment. For example, a click
that also has an order list counts only as a click.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwake.functions.text import split_list

NO_CLICK_ID = -1
ACTION_TYPES = ("click", "order", "pay")


def is_click() -> Column:
    category_id = F.col("click_category_id")
    return category_id.isNotNull() & (category_id != NO_CLICK_ID)


def is_order() -> Column:
    return ~is_click() & F.col("order_category_ids").isNotNull()


def is_payment() -> Column:
    has_only_pay_list = (
        F.col("order_category_ids").isNull() & F.col("pay_category_ids").isNotNull()
    )
    return ~is_click() & has_only_pay_list


def is_product_click() -> Column:
    """Return whether the row has a clicked product ID, regardless of its action type."""
    return F.col("click_product_id") > NO_CLICK_ID


def is_valid_session_action() -> Column:
    """Return whether the row has the session ID and timestamp needed to order it in a session."""
    return F.col("session_id").isNotNull() & F.col("action_time").isNotNull()


def action_type() -> Column:
    """Return the row's action type: one of ``ACTION_TYPES``, or null."""
    return (
        F.when(is_click(), "click")
        .when(F.col("order_category_ids").isNotNull(), "order")
        .when(F.col("pay_category_ids").isNotNull(), "pay")
    )


def action_categories() -> Column:
    """Return the IDs of the categories clicked, ordered or paid for, as an array of strings."""
    category_ids = split_list(F.coalesce("order_category_ids", "pay_category_ids"))
    return F.when(
        is_click(), F.array(F.col("click_category_id").cast("string"))
    ).otherwise(category_ids)

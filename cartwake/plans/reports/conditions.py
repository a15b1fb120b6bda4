"""Filter conditions that select the actions included in a report.

Bounds are inclusive. List values are combined with OR, and conditions with AND. A missing bound or
an empty list disables that filter, and null values are rejected only by active filters.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.functions.actions import is_click
from cartwake.functions.utc import DAY, day_start, shift_time
from cartwake.sources.tables import ACTIONS, USERS, read_table

DATE_FILTERS = ("start_date", "end_date")
NUMERIC_FILTERS = ("start_age", "end_age", "gender")
LIST_FILTERS = ("professionals", "cities", "keywords", "category_ids")

# Filter values by name: literals for a single run, or task table columns for a batch of tasks.
Filters = Mapping[str, Column]


@dataclass(frozen=True)
class Conditions:
    """Filters for one report run. List values compare as untrimmed, case-sensitive strings."""

    start_date: date
    end_date: date
    start_age: int | None = None
    end_age: int | None = None
    gender: int | None = None
    professionals: Sequence[str] = ()
    cities: Sequence[str | int] = ()
    keywords: Sequence[str] = ()
    category_ids: Sequence[str | int] = ()

    def __post_init__(self) -> None:
        if self.start_date is None or self.end_date is None:
            raise ValueError("conditions need both a start date and an end date")
        if self.start_date > self.end_date:
            raise ValueError(
                f"start date {self.start_date} is after end date {self.end_date}"
            )

    @property
    def concern_users(self) -> bool:
        numeric_values = (getattr(self, name) for name in NUMERIC_FILTERS)
        return bool(self.professionals) or any(
            value is not None for value in numeric_values
        )

    def limits(self) -> Filters:
        filters = {name: F.lit(getattr(self, name)) for name in DATE_FILTERS}
        filters |= {
            name: F.lit(getattr(self, name)).cast("int") for name in NUMERIC_FILTERS
        }
        for name in LIST_FILTERS:
            values = [str(value) for value in getattr(self, name)]
            filters[name] = F.lit([value for value in values if value]).cast(
                "array<string>"
            )
        return filters


SAMPLE_CONDITIONS = Conditions(
    date(2019, 3, 20), date(2019, 3, 24), start_age=20, end_age=50
)


def _optional_list_filter(allowed: Column, predicate: Column) -> Column:
    return allowed.isNull() | (F.size(allowed) == 0) | predicate


def _listed(allowed: Column, column: str) -> Column:
    return _optional_list_filter(
        allowed, F.array_contains(allowed, F.col(column).cast("string"))
    )


def matches_user_filters(filters: Filters) -> Column:
    """Return whether ``age``, ``gender`` and ``professional`` match the filters."""
    return (
        (filters["start_age"].isNull() | (F.col("age") >= filters["start_age"]))
        & (filters["end_age"].isNull() | (F.col("age") <= filters["end_age"]))
        & (filters["gender"].isNull() | (F.col("gender") == filters["gender"]))
        & _listed(filters["professionals"], "professional")
    )


def matches_action_filters(filters: Filters) -> Column:
    """Return whether the action's city, keyword and at least one category match the filters."""
    category_ids = filters["category_ids"]
    matches_category = (
        (
            is_click()
            & F.array_contains(category_ids, F.col("click_category_id").cast("string"))
        )
        | F.arrays_overlap(category_ids, F.split("order_category_ids", ","))
        | F.arrays_overlap(category_ids, F.split("pay_category_ids", ","))
    )
    return (
        _listed(filters["cities"], "city_id")
        & _listed(filters["keywords"], "search_keyword")
        & _optional_list_filter(category_ids, matches_category)
    )


def actions_between(actions: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Filter actions to an inclusive UTC date range, pruning ``action_day`` partitions if present."""
    if "action_day" in actions.columns:
        actions = actions.where(F.col("action_day").between(start_date, end_date))
    start = day_start(F.lit(start_date))
    end = shift_time(day_start(F.lit(end_date)), DAY)
    return actions.where((F.col("action_time") >= start) & (F.col("action_time") < end))


def select_actions(
    actions: DataFrame, users: DataFrame, conditions: Conditions
) -> DataFrame:
    """Return actions matching ``conditions``. ``users`` is read only if a user filter is set."""
    filters = conditions.limits()
    actions_in_range = actions_between(
        actions, conditions.start_date, conditions.end_date
    )
    filtered_actions = actions_in_range.where(matches_action_filters(filters))
    if not conditions.concern_users:
        return filtered_actions
    filtered_users = users.where(matches_user_filters(filters))
    return filtered_actions.join(filtered_users, "user_id", "left_semi").select(
        *actions.columns
    )


def select_actions_with_users(
    actions: DataFrame, users: DataFrame, conditions: Conditions
) -> DataFrame:
    """Return actions matching ``conditions``, enriched with user attributes."""
    filters = conditions.limits()
    return (
        actions_between(actions, conditions.start_date, conditions.end_date)
        .join(users, "user_id", "left")
        .where(matches_action_filters(filters) & matches_user_filters(filters))
    )


def actions_of_dates_and_ages(
    spark: SparkSession, data_dir: str, *, conditions: Conditions = SAMPLE_CONDITIONS
) -> DataFrame:
    """Return actions filtered by date and age range, enriched with user attributes."""
    filtered_actions = select_actions_with_users(
        read_table(spark, data_dir, ACTIONS),
        read_table(spark, data_dir, USERS),
        conditions,
    )
    return filtered_actions.select(
        "action_id",
        "user_id",
        "session_id",
        "page_id",
        "action_time",
        "city_id",
        "age",
        "professional",
        "gender",
    )

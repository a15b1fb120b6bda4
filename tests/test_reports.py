"""Tests for the standard reports, using an action log small enough to verify by hand."""

from __future__ import annotations

from datetime import date

import pytest

from cartwake.operators.frames import create_literal_df
from cartwake.plans.reports.areas import area_top_products, register_sql
from cartwake.plans.reports.categories import (
    category_top10,
    category_top_sessions,
    top_categories,
)
from cartwake.plans.reports.conditions import Conditions, select_actions
from cartwake.plans.reports.existing import TargetTable, overwrite_existing_tables
from cartwake.plans.reports.pages import page_conversion_rate
from cartwake.plans.reports.run import offline_report_run
from cartwake.plans.reports.tasks import (
    stored_task,
    task_action_selection,
    tasks_category_top10,
)
from cartwake.sinks.destinations import FolderDestination, open_destination
from cartwake.sources.tables import (
    ACTIONS,
    CITIES,
    TASKS,
    USERS,
    SchemaError,
    read_table,
)
from tests.shop import make_action, write_shop
from tests.support import (
    assert_matches_specification,
    new_derby_url,
    get_executed_plan,
    sort_rows,
    rows,
    run_sql,
    list_parquet_files,
)

TODAY = date(2019, 3, 21)
COLUMNS = (
    "session_id",
    "page_id",
    "click_category_id",
    "click_product_id",
    "order_category_ids",
    "pay_category_ids",
    "city_id",
)
ACTION_ROWS = [
    ("s1", 1, 1, 10, None, None, 1),
    ("s1", 2, 1, 11, None, None, 1),
    ("s1", 9, -1, -1, "1,2,", None, 1),
    ("s1", 3, -1, -1, None, "2", 1),
    ("s2", 1, 2, 10, "3", None, 2),
    ("s2", 2, 2, 10, None, None, 3),
    ("s2", 3, -1, -1, "2,2", "1", 3),
    ("s3", 1, 1, 12, None, None, 1),
    ("s4", 4, 2, 12, None, None, 4),
    ("s4", 4, -1, -1, None, "3", 4),
]


def write_small_shop(folder, **tables) -> str:
    return write_shop(
        folder,
        user_visit_action=[
            make_action(second=second, **dict(zip(COLUMNS, row, strict=True)))
            for second, row in enumerate(ACTION_ROWS)
        ],
        city_info=[
            (1, "A", "north"),
            (2, "B", "north"),
            (3, "C", "north"),
            (4, "D", "south"),
        ],
        product_info=[(10, "pen"), (11, "pen"), (12, "ink")],
        **tables,
    )


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_small_shop(tmp_path_factory.mktemp("shop"))


def test_category_counts_use_one_action_type_per_row_and_all_list_elements(spark, shop):
    assert rows(category_top10(spark, shop, task_id="t")) == sort_rows(
        ("t", "2", 3, 3, 1, 1), ("t", "1", 3, 1, 0, 2), ("t", "3", 0, 0, 1, 3)
    )


def test_top_sessions_excludes_categories_without_clicks(spark, shop):
    assert rows(category_top_sessions(spark, shop).drop("task_id")) == sort_rows(
        ("1", "s1", 2, 1), ("1", "s3", 1, 2), ("2", "s2", 2, 1), ("2", "s4", 1, 2)
    )


@pytest.mark.parametrize(
    ("path", "expected"),
    [
        ([1, 2, 3, 4], [("1->2", "66.67%"), ("2->3", "50.00%")]),
        ([1, 2, 1, 2], [("1->2", "66.67%")]),
        ([4, 4], [("4->4", "50.00%")]),
        ([1], []),
    ],
)
def test_conversion_counts_only_adjacent_rows(spark, shop, path, expected):
    report = page_conversion_rate(spark, shop, path=path)
    assert rows(report.select("flow", "rate_text")) == expected


def test_area_report_groups_by_product_name_and_always_includes_other_share(
    spark, shop
):
    assert rows(area_top_products(spark, shop)) == sort_rows(
        ("north", "pen", 4, "A50.0%,B25.0%,其他25.0%", 1),
        ("north", "ink", 1, "A100.0%,其他0.0%", 2),
        ("south", "ink", 1, "D100.0%,其他0.0%", 1),
    )


def test_city_remark_supports_arbitrary_sql_grouping(spark, shop):
    register_sql(spark, shop, ACTIONS, CITIES)
    query = """
        SELECT page_id, city_remark(collect_list(struct(city_name, clicks)))
        FROM (SELECT page_id, city_name, count(*) AS clicks
              FROM user_visit_action JOIN city_info USING (city_id) GROUP BY ALL)
        GROUP BY page_id"""
    assert dict(rows(spark.sql(query)))[1] == "A66.7%,B33.3%,其他0.0%"


def test_category_ranking_prunes_columns_and_avoids_full_sort(spark, shop):
    plan = get_executed_plan(top_categories(read_table(spark, shop, ACTIONS)))
    assert "TakeOrderedAndProject" in plan
    assert "session_id" not in plan


@pytest.mark.parametrize(
    "dates", [(None, TODAY), (TODAY, None), (TODAY, date(2019, 3, 20))]
)
def test_conditions_reject_missing_or_reversed_dates(dates):
    with pytest.raises(ValueError, match="date"):
        Conditions(*dates)


def test_select_actions_matches_stored_task_row_counts(spark, awkward_shop):
    actions, users = (
        read_table(spark, awkward_shop, name) for name in (ACTIONS, USERS)
    )
    query = """SELECT row_count, start_date, end_date, start_age, end_age, gender,
                      [professionals, cities, keywords, category_ids]
               FROM analysis_task JOIN ($task_action_selection) USING (task_id) WHERE is_valid"""
    for row_count, *scalar_filters, csv_filters in run_sql(awkward_shop, query):
        list_filters = [
            [item for item in (text or "").split(",") if item] for text in csv_filters
        ]
        assert (
            select_actions(
                actions, users, Conditions(*scalar_filters, *list_filters)
            ).count()
            == row_count
        )


def test_date_filters_are_pushed_down(spark, shop):
    actions, users = (read_table(spark, shop, name) for name in (ACTIONS, USERS))
    plan = get_executed_plan(select_actions(actions, users, Conditions(TODAY, TODAY)))
    assert "GreaterThanOrEqual(action_time" in plan
    assert "Join" not in plan


def test_report_run_writes_to_jdbc_destination(spark, awkward_shop):
    result_df = offline_report_run(spark, awkward_shop, destination=new_derby_url())
    assert_matches_specification(result_df, "offline_report_run", awkward_shop)


class FailingDestination(FolderDestination):
    def recreate(self, name, df):
        raise OSError("disk full")


def test_rerun_after_failure_keeps_only_rerun_rows(spark, shop, tmp_path):
    def run_reports(task_id, destination):
        conditions = Conditions(TODAY, TODAY)
        return offline_report_run(
            spark, shop, conditions=conditions, task_id=task_id, destination=destination
        )

    with pytest.raises(OSError, match="disk full"):
        run_reports("failed", FailingDestination(spark, str(tmp_path)))
    assert rows(run_reports("rerun", str(tmp_path)).groupBy("task_id").count()) == [
        ("rerun", 12)
    ]


def test_task_rerun_overwrites_only_its_partition(spark, tmp_path):
    def make_task(task_id, day):
        return {"task_id": task_id, "start_date": day, "end_date": day}

    output_dir = tmp_path / "tables"
    first_shop = write_small_shop(
        tmp_path / "first", analysis_task=[make_task("a", TODAY), make_task("b", TODAY)]
    )
    tasks_category_top10(spark, first_shop, destination=str(output_dir))
    task_b_files = {path for path in list_parquet_files(output_dir) if "task=b" in path}

    second_shop = write_small_shop(
        tmp_path / "second", analysis_task=[make_task("a", None), make_task("b", None)]
    )
    result_df = tasks_category_top10(
        spark, second_shop, task_ids=["a"], destination=str(output_dir)
    )
    assert rows(result_df.groupBy("task_id").count()) == [("b", 3)]
    assert task_b_files and task_b_files <= list_parquet_files(output_dir)


def test_missing_action_column_raises_schema_error(spark, awkward_shop, tmp_path):
    actions = read_table(spark, awkward_shop, ACTIONS).drop("click_category_id")
    actions.write.parquet(f"{tmp_path}/{ACTIONS}.parquet")
    with pytest.raises(SchemaError, match="click_category_id"):
        category_top10(spark, str(tmp_path))


def test_malformed_ids_in_stored_page_flow_match_no_page(spark, tmp_path):
    task = {
        "start_date": TODAY,
        "end_date": TODAY,
        "target_page_flow": "1,1,2,x,3,4, 5,6,,7",
    }
    actions = [
        make_action(second=step, page=page)
        for step, page in enumerate([1, 1, 2, 3, 4, 5, 6, 7])
    ]
    shop = write_shop(
        tmp_path, user_visit_action=actions, analysis_task=[{"task_id": "t", **task}]
    )
    _, path = stored_task(read_table(spark, shop, TASKS), "t")
    flows = page_conversion_rate(spark, shop, path=path).select("flow")
    assert rows(flows) == [("1->1",), ("1->2",), ("3->4",)]


def test_report_run_preserves_standalone_area_report_with_different_schema(
    spark, awkward_shop, tmp_path
):
    standalone_rows = rows(
        area_top_products(spark, awkward_shop, destination=str(tmp_path))
    )
    offline_report_run(spark, awkward_shop, destination=str(tmp_path))
    assert rows(spark.read.parquet(f"{tmp_path}/area_top_products")) == standalone_rows


def test_task_selection_matches_spec_above_broadcast_threshold(
    spark, awkward_shop, monkeypatch
):
    monkeypatch.setattr("cartwake.plans.reports.tasks.MAX_BROADCAST_BYTES", 0)
    result_df = task_action_selection(spark, awkward_shop)
    assert_matches_specification(result_df, "task_action_selection", awkward_shop)


@pytest.mark.parametrize("in_database", [False, True])
def test_overwrite_existing_tables_maps_columns_by_position(
    spark, tmp_path, in_database
):
    destination = open_destination(
        spark, new_derby_url() if in_database else f"{tmp_path}/out"
    )
    targets = [
        TargetTable("best", ["category_id", "click_count"]),
        TargetTable("busiest", ["session_id", "click_count"]),
        TargetTable("steps", ["flow", "jump_count"]),
    ]
    for target in targets:
        destination.append(
            target.table,
            create_literal_df(spark, [("old", 9)], "what STRING, amount INT"),
        )
    shop = write_shop(tmp_path, user_visit_action=[make_action(click_category_id=5)])
    actions = read_table(spark, shop, ACTIONS)
    with pytest.raises(SchemaError, match="steps has 2 columns"):
        overwrite_existing_tables(
            actions,
            "1,x",
            "run",
            destination,
            *targets[:2],
            TargetTable("steps", ["flow"]),
        )
    assert rows(destination.read("best")) == [("old", 9)]
    result_dfs = overwrite_existing_tables(actions, "1,x", "run", destination, *targets)
    assert list(map(rows, result_dfs)) == [[("5", 1)], [("s", 1)], []]
    assert all(
        df.dtypes == [("what", "string"), ("amount", "int")] for df in result_dfs
    )

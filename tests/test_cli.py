"""End-to-end CLI tests, from argument parsing to output tables."""

from __future__ import annotations

import pytest

from cartwake.cli import main
from cartwake.sinks.stores import FolderStore
from cartwake.sources.tables import AD_LOG, BAN_LIFTS, BLACKLIST, read_table, table_path
from tests.shop import DAY, make_action, at, click, write_shop
from tests.support import assert_matches_specification, rows, run_sql


def test_report_reads_output_of_load_command(spark, tmp_path, capsys):
    duplicate = make_action(action_id=9, click_category_id=5, city_id=1)
    other_actions = [
        make_action(click_category_id=6, city_id=2),
        make_action(second=DAY, click_category_id=7),
    ]
    data_dir = write_shop(
        tmp_path / "shop", user_visit_action=[*other_actions, duplicate, duplicate]
    )
    main(f"load --data {data_dir} --destination {tmp_path}/warehouse".split(), spark)
    command = f"""report --data {data_dir} --actions {tmp_path}/warehouse/actions_by_day
                 --start-date 2019-03-21 --end-date 2019-03-21 --cities 1,3
                 --run-id nightly --destination {tmp_path}/reports"""
    main(command.split(), spark)
    actual = spark.read.parquet(f"{tmp_path}/reports/category_top10")
    assert rows(actual) == [("nightly", "5", 1, 0, 0, 1)]
    assert "nightly" in capsys.readouterr().out


def test_report_uses_filters_from_stored_task(spark, awkward_shop, tmp_path):
    main(
        f"report --data {awkward_shop} --task words --destination {tmp_path}".split(),
        spark,
    )
    expected = run_sql(
        awkward_shop, "FROM ($tasks_category_top10) WHERE task_id = 'words'"
    )
    assert rows(spark.read.parquet(f"{tmp_path}/category_top10")) == expected != []


def test_report_without_end_date_exits_without_writing(spark, awkward_shop, tmp_path):
    command = (
        f"report --data {awkward_shop} --start-date 2019-03-21 --destination {tmp_path}"
    )
    with pytest.raises(SystemExit):
        main(command.split(), spark)
    assert not any(tmp_path.iterdir())


def test_realtime_app_processes_file_source_backlog(spark, awkward_shop, tmp_path):
    read_table(spark, awkward_shop, AD_LOG).write.parquet(f"{tmp_path}/topic")
    command = f"""realtime --folder {tmp_path}/topic --store {tmp_path}/store --catch-up
                   --restart-folder {tmp_path}/app
                   --blacklist {table_path(awkward_shop, BLACKLIST)}"""
    main(command.split(), spark)
    actual = FolderStore(spark, f"{tmp_path}/store").read()
    assert_matches_specification(actual, "realtime_app_run", awkward_shop)


@pytest.mark.parametrize(
    ("option", "fields"),
    [
        (
            "--lifts {folder}/ad_ban_lift",
            ["u:2019-03-22:1", "v:2019-03-21:1", "v:2019-03-22:1"],
        ),
        ("--retention 12", ["v:2019-03-22:1"]),
    ],
)
def test_realtime_app_applies_ban_lifts_or_retention(spark, tmp_path, option, fields):
    data_dir = write_shop(
        tmp_path / "shop",
        ads_log=[click(user, second) for user in "uv" for second in (0, DAY)],
        ad_blacklist=[("u",)],
        ad_ban_lift=[(1, at(60), "u")],
    )
    for table in (AD_LOG, BAN_LIFTS):
        read_table(spark, data_dir, table).write.parquet(f"{tmp_path}/{table}")
    command = f"""realtime --folder {tmp_path}/{AD_LOG} --store {tmp_path}/store --catch-up
                   --restart-folder {tmp_path}/app --blacklist {table_path(data_dir, BLACKLIST)}
                   {option.format(folder=tmp_path)}"""
    main(command.split(), spark)
    actual = rows(FolderStore(spark, f"{tmp_path}/store").read())
    assert [field for key, field, _ in actual if key == "user:day:adsclick"] == fields

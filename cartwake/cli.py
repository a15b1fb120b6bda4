"""Command-line interface: ``python -m cartwake {load,report,realtime} ...``."""

from __future__ import annotations

import argparse
import logging
import os
import uuid
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import fields
from datetime import date, timedelta

from pyspark.sql import SparkSession

from cartwake.operators.frames import create_empty_df
from cartwake.operators.ranking import RANK
from cartwake.plans.ads.abuse import DAILY_CLICK_LIMIT
from cartwake.plans.reports import PURCHASE_PATH
from cartwake.plans.reports.conditions import LIST_FILTERS, NUMERIC_FILTERS, Conditions
from cartwake.plans.reports.run import run_reports
from cartwake.plans.reports.tasks import stored_task
from cartwake.plans.warehouse.loading import action_log_load
from cartwake.session import build_session
from cartwake.sinks.destinations import open_destination
from cartwake.sinks.stores import open_store
from cartwake.sources.blacklist import OperatorBlacklist
from cartwake.sources.tables import (
    ACTIONS,
    AD_LOG,
    BAN_LIFTS,
    BLACKLIST,
    SCHEMAS,
    TASKS,
    make_catalog_reader,
    make_parquet_reader,
)
from cartwake.sources.topics import FolderTopic, KafkaTopic
from cartwake.streaming.app import start_realtime_app
from cartwake.streaming.blacklist import BlacklistReader
from cartwake.streaming.job import DEFAULT_TRIGGER, RunningJob
from cartwake.streaming.lifting import RevocableBanApp, union_unban_requests
from cartwake.streaming.retention import ArchivingApp

# Read credentials from environment variables to keep them out of process listings.
JDBC_ENV_VARS = {"user": "CARTWAKE_JDBC_USER", "password": "CARTWAKE_JDBC_PASSWORD"}
MAX_DISPLAY_ROWS = 200


def _parse_list(value: str) -> list[str]:
    return [element for element in value.split(",") if element]


def _parse_pages(value: str) -> list[str]:
    return value.split(",")


def _parse_setting(value: str) -> tuple[str, str]:
    name, setting = value.split("=", 1)
    return name, setting


def _parse_hours(value: str) -> timedelta:
    return timedelta(hours=float(value))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cartwake", description="Web-shop analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    load = subparsers.add_parser(
        "load", help="validate the action log and load it by day"
    )
    load.set_defaults(run=_run_load)
    load.add_argument("--data", required=True, help="folder of the input tables")
    load.add_argument(
        "--destination", required=True, help="folder of the loaded tables"
    )

    report = subparsers.add_parser(
        "report", help="compute and store the four standing reports"
    )
    report.set_defaults(run=_run_report)
    input_group = report.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--data", help="folder of the input tables")
    input_group.add_argument("--database", help="catalog database of the input tables")
    report.add_argument(
        "--actions", help="path of the action log, if it is not in --data"
    )
    report.add_argument("--destination", required=True, help="JDBC URL or folder")
    report.add_argument("--run-id", help="default: the task's id, or else a new UUID")
    report.add_argument(
        "--task", help="use this stored task instead of the options below"
    )
    report.add_argument(
        "--path", type=_parse_pages, default=PURCHASE_PATH, help="pages, like 1,2,3"
    )
    report.add_argument(
        "--start-date", type=date.fromisoformat, help="needed without a task"
    )
    report.add_argument(
        "--end-date", type=date.fromisoformat, help="needed without a task"
    )
    for name in NUMERIC_FILTERS:
        report.add_argument(f"--{name.replace('_', '-')}", type=int)
    for name in LIST_FILTERS:
        report.add_argument(
            f"--{name.replace('_', '-')}", type=_parse_list, default=(), help="a,b,c"
        )

    realtime = subparsers.add_parser("realtime", help="run the live ad-click app")
    realtime.set_defaults(run=_run_realtime)
    source_group = realtime.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    source_group.add_argument(
        "--folder", help="folder in which Parquet files of records appear"
    )
    realtime.add_argument(
        "--topic", default=AD_LOG, help="Kafka topic (default: %(default)s)"
    )
    realtime.add_argument(
        "--start",
        choices=["earliest", "latest"],
        help="where a first start begins (default: latest for Kafka, earliest for a folder)",
    )
    realtime.add_argument("--store", required=True, help="Redis URL or folder")
    realtime.add_argument(
        "--restart-folder", required=True, help="folder for progress and state"
    )
    realtime.add_argument(
        "--blacklist", help="Parquet table of the users banned by operators"
    )
    realtime.add_argument(
        "--limit", type=int, default=DAILY_CLICK_LIMIT, help="daily click limit"
    )
    realtime.add_argument(
        "--option",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a consumer setting, such as maxOffsetsPerTrigger or, for a folder, "
        "maxFilesPerTrigger; may be repeated",
    )
    mode_group = realtime.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--lifts", help="folder in which Parquet files of ban lifts appear"
    )
    mode_group.add_argument(
        "--retention",
        type=_parse_hours,
        metavar="HOURS",
        help="move a day from the store to the restart folder's archive so long after its end",
    )
    realtime.add_argument(
        "--trigger", default=DEFAULT_TRIGGER, help="default: %(default)s"
    )
    realtime.add_argument(
        "--catch-up", action="store_true", help="stop when no record is waiting"
    )
    return parser


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    counts_df = action_log_load(spark, args.data, destination=args.destination)
    counts_df.groupBy("status").sum("row_count").toDF("status", "row_count").orderBy(
        "status"
    ).show()


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.database:
        read_table = make_catalog_reader(spark, args.database)
    else:
        read_table = make_parquet_reader(spark, args.data, {ACTIONS: args.actions})
    if args.task:
        conditions, page_path = stored_task(read_table(TASKS), args.task)
    else:
        conditions = Conditions(
            *(getattr(args, field.name) for field in fields(Conditions))
        )
        page_path = args.path
    run_id = args.run_id or args.task or str(uuid.uuid4())
    credentials = {
        key: os.environ[name]
        for key, name in JDBC_ENV_VARS.items()
        if name in os.environ
    }
    destination = open_destination(spark, args.destination, credentials)
    reports = run_reports(read_table, conditions, page_path, run_id, destination)
    for report_df in (
        reports.categories.orderBy(RANK),
        reports.sessions.orderBy("category_id", RANK),
        reports.conversion.orderBy("flow"),
        reports.areas.orderBy("area", RANK),
    ):
        report_df.show(MAX_DISPLAY_ROWS, truncate=False)


def _make_blacklist_loader(spark: SparkSession, path: str | None) -> BlacklistReader:
    if path:
        return OperatorBlacklist(spark, path).read
    return lambda: create_empty_df(spark, SCHEMAS[BLACKLIST])


def _start_app(spark: SparkSession, args: argparse.Namespace) -> RunningJob:
    start_kwargs = {"start": args.start} if args.start else {}
    if args.kafka:
        source = KafkaTopic(
            args.kafka, args.topic, options=dict(args.option), **start_kwargs
        )
    else:
        source = FolderTopic(args.folder, options=dict(args.option), **start_kwargs)
    store = open_store(spark, args.store)
    load_blacklist = _make_blacklist_loader(spark, args.blacklist)
    checkpoint_dir = args.restart_folder
    if args.lifts:
        unbans_df = spark.readStream.schema(SCHEMAS[BAN_LIFTS]).parquet(args.lifts)
        app = RevocableBanApp(
            spark, store, load_blacklist(), checkpoint_dir, args.limit
        )
        return app.start(
            union_unban_requests(source.stream(spark, checkpoint_dir), unbans_df),
            trigger=args.trigger,
        )
    if args.retention is not None:
        app = ArchivingApp(
            spark, store, load_blacklist, checkpoint_dir, args.limit, args.retention
        )
        return app.start(source.stream(spark, checkpoint_dir), trigger=args.trigger)
    return start_realtime_app(
        spark, source, store, checkpoint_dir, load_blacklist, args.trigger, args.limit
    )


def _run_realtime(spark: SparkSession, args: argparse.Namespace) -> None:
    with _start_app(spark, args) as job:
        if args.catch_up:
            job.catch_up()
        else:
            job.wait()


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cartwake").setLevel(logging.INFO)
    with (
        nullcontext(spark) if spark else build_session(f"cartwake {args.command}")
    ) as session:
        try:
            args.run(session, args)
        except ValueError as error:
            parser.error(str(error))

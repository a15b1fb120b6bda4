"""Tests for report tables, batch tables, key-value stores and the shared working directory."""

from __future__ import annotations

import json
import uuid
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cartwake.operators.frames import create_literal_df
from cartwake.sinks.batch_tables import (
    BatchTable,
    CheckpointedNumber,
    TotalsTable,
    UpsertTable,
)
from cartwake.sinks.destinations import JdbcDestination, open_destination
from cartwake.sinks.stores import ENTRY_SCHEMA, FolderStore, RedisStore
from cartwake.sources.tables import SchemaError
from cartwake.workspace import LoopState, materialize, get_shared_folder
from tests.support import new_derby_url, sort_rows, rows, settings

SCHEMA = "name STRING, total BIGINT"


@pytest.fixture(params=["folder", "database"])
def destination(spark, tmp_path, request):
    target = str(tmp_path) if request.param == "folder" else new_derby_url()
    return open_destination(spark, target)


@pytest.fixture
def totals(spark):
    return lambda *values: create_literal_df(spark, values, SCHEMA)


def test_create_append_and_replace(destination, totals):
    destination.create("report", SCHEMA)
    assert rows(destination.append("report", totals(("a", 1)))) == [("a", 1)]
    destination.create("report", SCHEMA)
    assert rows(destination.append("report", totals((None, 2)))) == sort_rows(
        ("a", 1), (None, 2)
    )
    assert rows(destination.replace("report", totals(("其他", 3)))) == [("其他", 3)]
    assert rows(destination.replace("report", totals())) == []


def test_replace_preserves_schema_and_recreate_overwrites_it(destination, totals):
    destination.create("report", f"note STRING, {SCHEMA}")
    assert rows(destination.replace("report", totals(("a", 1)))) == [(None, "a", 1)]
    assert destination.recreate("report", totals(("a", 1))).columns == ["name", "total"]


def test_schema_mismatch_leaves_table_unchanged(destination, totals):
    destination.replace("report", totals(("a", 1)))
    with pytest.raises(SchemaError, match="amount"):
        destination.replace(
            "report", totals(("b", 2)).withColumnRenamed("total", "amount")
        )
    assert rows(destination.read("report")) == [("a", 1)]


def test_query_failure_leaves_table_unchanged(spark, destination, totals):
    destination.replace("report", totals(("a", 1)))
    with pytest.raises((Py4JJavaError, PySparkException)):
        destination.replace(
            "report", spark.range(1).selectExpr("'b' AS name", "1 div id AS total")
        )
    assert rows(destination.read("report")) == [("a", 1)]


# These unsafe table names are synthetic test inputs.
@pytest.mark.parametrize("name", ["", "..", "a/b", "t; SELECT 1"])
def test_rejects_invalid_table_names(destination, totals, name):
    with pytest.raises(ValueError, match="not a table name"):
        destination.recreate(name, totals())


def test_non_table_directory_is_not_overwritten(spark, tmp_path, totals):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "plan.txt").touch()
    with pytest.raises(FileExistsError):
        open_destination(spark, str(tmp_path)).recreate("notes", totals())
    assert (tmp_path / "notes" / "plan.txt").exists()


def test_jdbc_replace_preserves_column_types(spark, totals):
    url = new_derby_url()
    JdbcDestination(spark, url, {"createTableColumnTypes": "name VARCHAR(2)"}).create(
        "t", SCHEMA
    )
    assert rows(JdbcDestination(spark, url).replace("t", totals(("ab", 1)))) == [
        ("ab", 1)
    ]
    with pytest.raises((Py4JJavaError, PySparkException), match="truncation"):
        JdbcDestination(spark, url).replace("t", totals(("too long", 1)))


def test_batch_writes_are_idempotent(spark, tmp_path, totals):
    table = TotalsTable(spark, str(tmp_path), SCHEMA, ["name"])
    for batch_id in (0, 1, 1):
        table.write(totals(("a", 1), (None, 2)), batch_id)
    assert rows(table.read()) == sort_rows(("a", 2), (None, 4))
    assert rows(table.read(before=1)) == sort_rows(("a", 1), (None, 2))


def test_batches_commit_when_success_markers_are_disabled(spark, tmp_path, totals):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    with settings(spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}):
        table.write(totals(("a", 1)), 0)
    assert rows(table.read()) == [("a", 1)]


def test_rejects_table_written_with_different_checkpoint(spark, tmp_path, totals):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    table.write(totals(), 5)
    with pytest.raises(RuntimeError, match="another restart folder"):
        table.write(totals(), 0)


def test_failed_write_is_not_visible_to_readers(spark, tmp_path, totals):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    table.write(totals(("a", 1)), 0)
    failing_df = spark.range(1).select(
        F.lit("b").alias("name"), (1 / F.col("id")).alias("total")
    )
    with pytest.raises((Py4JJavaError, PySparkException)):
        table.replace(failing_df, 1)
    assert (rows(table.read()), table.last_batch()) == ([("a", 1)], 0)
    table.replace(totals(("c", 3)), 1)
    assert rows(table.read()) == [("c", 3)]


def test_compaction_preserves_updates_and_deletes(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["name"])
    expected = {}
    for batch_id in range(34):
        previous_snapshot = dict(expected)
        changes = [(f"k{batch_id % 5}", batch_id, False)]
        expected[f"k{batch_id % 5}"] = batch_id
        if batch_id in (3, 20):
            changes.append(("short-lived", 0, batch_id == 20))
        table.write(
            create_literal_df(spark, changes, f"{SCHEMA}, removed BOOLEAN"), batch_id
        )
        if batch_id == 31:
            reopened = UpsertTable(spark, str(tmp_path), SCHEMA, ["name"])
            assert dict(rows(reopened.read(before=31))) == previous_snapshot
            assert rows(reopened.changed_in(31)) == [("k1", 31)]
    assert dict(rows(table.read())) == expected
    assert len(list(tmp_path.iterdir())) == 4


def test_partition_read_file_count_stays_bounded_as_history_grows(
    spark, tmp_path, totals
):
    table = TotalsTable(
        spark, str(tmp_path), SCHEMA, ["name"], F.col("name").cast("long")
    )
    file_counts = []
    # The skipped batch IDs include the compaction boundaries 15, 31 and 47.
    for batch_id in range(0, 64, 4):
        table.write(totals((str(batch_id), 1)), batch_id)
        file_counts.append(len(table.read(divisions=[batch_id]).inputFiles()))
    assert max(file_counts) == 4
    assert rows(table.read(narrow=lambda df: df.where("name = 8"), divisions=[8])) == [
        ("8", 1)
    ]
    assert table.read().count() == 16


def test_full_compaction_purges_tombstones(spark, tmp_path, totals):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["name"])
    table.write(totals(("a", 1), ("b", 1)), 0)
    table.write(totals(("a", 1)).withColumn("removed", F.lit(True)), 15)
    assert spark.read.parquet(*table.read().inputFiles()).count() == 1


def test_checkpointed_number_survives_retries_and_restarts(spark, tmp_path):
    clock = CheckpointedNumber(spark, str(tmp_path))
    assert [
        clock.raise_to(value, batch_id) for batch_id, value in enumerate([-5, 9, 7, 8])
    ] == [-5, 9, 9, 9]
    reopened = CheckpointedNumber(spark, str(tmp_path))
    assert (reopened.before(3), reopened.settle(100, 3)) == (9, 9)


def test_directories_from_previous_run_are_not_deleted(spark, tmp_path, totals):
    BatchTable(spark, str(tmp_path), SCHEMA).write(totals(("old", 1)), 0)
    (previous_run_dir,) = tmp_path.iterdir()
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    for batch_id in range(1, 5):
        table.replace(totals(("new", batch_id)), batch_id)
    assert previous_run_dir.exists()
    assert rows(table.read()) == [("new", 4)]


ENTRIES = [
    ("counts", "a", "1", False),
    ("banned", "u", None, False),
    ("counts", "b", "", True),
]
ENTRIES += [("banned", "v", None, True)]


def test_folder_store_upserts_and_deletes(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path))
    schema = f"{ENTRY_SCHEMA}, removed BOOLEAN"
    store.publish(
        create_literal_df(
            spark, [("counts", key, "0", False) for key in "abc"], schema
        ),
        0,
    )
    store.publish(create_literal_df(spark, ENTRIES, schema), 1)
    assert rows(store.read()) == [
        ("banned", "u", None),
        ("counts", "a", "1"),
        ("counts", "c", "0"),
    ]


class RecordingRedis:
    """Fake Redis client that writes each executed pipeline to a file."""

    def __init__(self, folder: Path):
        self._folder = folder
        self._commands = []

    def __getattr__(self, command: str):
        return lambda *args: self._commands.append([command, *args])

    def pipeline(self, transaction: bool):
        return RecordingRedis(self._folder)

    def execute(self) -> list:
        """Record the commands and stub SMISMEMBER: a set contains any value prefixed by its key."""
        (self._folder / uuid.uuid4().hex).write_text(json.dumps(self._commands))
        lookups = (
            command[1:] for command in self._commands if command[0] == "smismember"
        )
        return [
            [int(member.startswith(key)) for member in members]
            for key, members in lookups
        ]


def test_redis_store_sends_hash_and_set_commands(spark, tmp_path):
    store = RedisStore(partial(RecordingRedis, tmp_path), connections=2)
    store.publish(
        create_literal_df(spark, ENTRIES, f"{ENTRY_SCHEMA}, removed BOOLEAN"), 0
    )
    commands = [
        command
        for path in tmp_path.iterdir()
        for command in json.loads(path.read_text())
    ]
    assert sorted(commands) == [
        ["hdel", "counts", "b"],
        ["hset", "counts", "a", "1"],
        ["sadd", "banned", "u"],
        ["srem", "banned", "v"],
    ]


def test_redis_store_looks_up_only_requested_members(spark, tmp_path):
    store = RedisStore(partial(RecordingRedis, tmp_path), connections=2)
    users = spark.range(2500).select(F.col("id").cast("string"))
    expected = sort_rows(("249",), *((f"249{digit}",) for digit in range(10)))
    assert rows(store.members_among("249", users)) == expected


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_loop_state_keeps_only_latest_checkpoint(spark):
    state = LoopState()
    first_df = state.save(spark.range(3))
    second_df = state.save(first_df.select((F.col("id") + 1).alias("id")))
    assert rows(second_df) == [(1,), (2,), (3,)]
    assert not any(
        Path(path.removeprefix("file://")).exists() for path in first_df.inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))

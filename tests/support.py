"""Helpers for running jobs and comparing their results against reference SQL in DuckDB."""

from __future__ import annotations

import importlib
import io
import math
import pkgutil
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from inspect import getmembers, isfunction, signature
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cartwake import plans, streaming
from cartwake.specs import expand_spec_references, load_spec


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions whose only required parameters are ``spark`` and ``data_dir``."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in getmembers(
                importlib.import_module(module.name), isfunction
            ):
                parameters = signature(function).parameters.values()
                required = [
                    param.name for param in parameters if param.default is param.empty
                ]
                is_public = function.__module__ == module.name and not name.startswith(
                    "_"
                )
                if is_public and required == ["spark", "data_dir"]:
                    jobs[name] = function
    return jobs


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration within a ``with`` block."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def new_derby_url() -> str:
    """Return the JDBC URL of a new in-memory Derby database in the test JVM. No port is opened."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def get_executed_plan(frame: DataFrame) -> str:
    """Execute ``frame`` and return the final physical plan after adaptive query execution."""
    frame.toArrow()
    with redirect_stdout(io.StringIO()) as output:
        frame.explain()
    return output.getvalue()


def list_parquet_files(directory: Path) -> set[str]:
    return {str(path) for path in directory.rglob("*.parquet")}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for every table in ``data_dir``."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {table.stem} AS FROM read_parquet('{table}')")
    return connection


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sorted(zip(*columns, strict=True), key=_sort_key)


def rows(frame: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps as naive UTC datetimes."""
    return _to_sorted_tuples(frame.toArrow())


def sort_rows(*expected: tuple) -> list[tuple]:
    """Sort expected rows in the same order as :func:`rows`."""
    return sorted(expected, key=_sort_key)


def run_sql(data_dir: str, query: str) -> list[tuple]:
    """Run a query in DuckDB and return sorted rows. ``$name`` expands to the named SQL spec."""
    return _to_sorted_tuples(
        connect_duckdb(data_dir).sql(expand_spec_references(query)).to_arrow_table()
    )


def _same(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(_same, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def assert_matches_specification(
    result: DataFrame | pa.Table, spec_name: str, data_dir: str
) -> None:
    """Assert that a result's column names, types and rows match the SQL spec ``spec_name``."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = connect_duckdb(data_dir).sql(load_spec(spec_name)).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_same_rows(_to_sorted_tuples(actual), _to_sorted_tuples(expected))

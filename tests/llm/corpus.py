"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.operators.frames import create_literal_df
from cartwake.sources.tables import table_path
from cartwake.specs import load_spec

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()


def words(rng: Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_text(rng: Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    return create_literal_df(
        spark, padded_rows, "doc_id BIGINT, text STRING, source STRING"
    )


def with_extra_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add literal columns, each with its column name as the value."""
    return df.select("*", *(F.lit(name).alias(name) for name in column_names))


def assert_extra_columns_preserved(rows: list[dict], *column_names: str) -> None:
    assert rows
    assert all(row[name] == name for row in rows for name in column_names)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_spec_rows(spec_name: str, data_dir: str, table: str) -> list[tuple]:
    """Run the named SQL spec in DuckDB and return the sorted rows."""
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'")
    return sorted(connection.sql(load_spec(spec_name)).fetchall())

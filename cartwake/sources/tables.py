"""Source table schemas, and readers for Parquet directories and catalogs."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ACTIONS = "user_visit_action"
AD_LOG = "ads_log"
BLACKLIST = "ad_blacklist"
BAN_LIFTS = "ad_ban_lift"
USERS = "user_info"
PRODUCTS = "product_info"
CITIES = "city_info"
TASKS = "analysis_task"

SCHEMAS = {
    ACTIONS: """
        action_id BIGINT, log_date DATE, user_id BIGINT, session_id STRING, page_id BIGINT,
        action_time TIMESTAMP, search_keyword STRING, click_category_id BIGINT,
        click_product_id BIGINT, order_category_ids STRING, pay_category_ids STRING, city_id BIGINT
    """,
    AD_LOG: "record_id BIGINT, arrived_at TIMESTAMP, value STRING",
    BLACKLIST: "user_id STRING",
    BAN_LIFTS: "lift_id BIGINT, lifted_at TIMESTAMP, user_id STRING",
    USERS: "user_id BIGINT, age INT, professional STRING, gender INT",
    PRODUCTS: "product_id BIGINT, product_name STRING",
    CITIES: "city_id BIGINT, city_name STRING, area STRING",
    TASKS: """
        task_id STRING, start_date DATE, end_date DATE, start_age INT, end_age INT,
        professionals STRING, cities STRING, gender INT, keywords STRING, category_ids STRING,
        target_page_flow STRING
    """,
}

TableReader = Callable[[str], DataFrame]


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def check_columns(table_name: str, found: StructType, expected: StructType) -> None:
    """Raise a :class:`SchemaError` listing any missing columns and type mismatches in ``found``."""
    actual_types = {field.name: field.dataType.simpleString() for field in found}
    errors = []
    for field in expected:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"table {table_name}: {'; '.join(errors)}")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema, after validating its columns."""
    return make_parquet_reader(spark, data_dir)(name)


def make_parquet_reader(
    spark: SparkSession, data_dir: str, path_overrides: Mapping[str, str] | None = None
) -> TableReader:
    """Return a Parquet table reader that validates the stored schema.

    Without validation, Spark would read a missing column as nulls. ``path_overrides`` gives the
    location of tables that are not in ``data_dir``.
    """

    def read(name: str) -> DataFrame:
        path = (path_overrides or {}).get(name) or table_path(data_dir, name)
        df = spark.read.schema(SCHEMAS[name]).parquet(path)
        check_columns(name, spark.read.parquet(path).schema, df.schema)
        return df

    return read


def make_catalog_reader(spark: SparkSession, database: str) -> TableReader:
    """Return a schema-validating table reader for a catalog database, such as one in Hive."""

    def read(name: str) -> DataFrame:
        df = spark.table(f"{database}.{name}")
        check_columns(name, df.schema, StructType.fromDDL(SCHEMAS[name]))
        return df

    return read

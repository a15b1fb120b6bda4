"""Report tables in a relational database or in a directory of Parquet tables.

Every write returns the contents of the table after the write.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwake.files import HadoopPath
from cartwake.operators.frames import create_empty_df
from cartwake.sources.tables import SchemaError, check_columns
from cartwake.workspace import materialize, new_scratch_path

_TABLE_NAME = re.compile(r"[A-Za-z]\w*(\.[A-Za-z]\w*)?", re.ASCII)
_TABLE_FILE = re.compile(r"part-.*\.parquet")


def _validate_table_name(name: str) -> str:
    if not _TABLE_NAME.fullmatch(name):
        raise ValueError(f"{name!r} is not a table name")
    return name


class Destination(ABC):
    """Base class for sinks that store named result tables."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def create(self, name: str, schema: StructType | str) -> None:
        """Create an empty table if it does not exist."""

    @abstractmethod
    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows without modifying existing ones."""

    @abstractmethod
    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite all rows, preserving the table definition. Fail on a schema mismatch."""

    @abstractmethod
    def recreate(self, name: str, rows: DataFrame) -> DataFrame:
        """Drop the table and recreate it with the schema and data of ``rows``."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Return the contents of the table."""

    def fitted_by_position(self, name: str, rows: DataFrame) -> DataFrame:
        """Cast and rename the columns of ``rows`` by position to match an existing table."""
        target_schema = self.read(name).schema
        if len(target_schema) != len(rows.columns):
            raise SchemaError(
                f"table {name} has {len(target_schema)} columns, not {len(rows.columns)}"
            )
        cast_columns = (
            rows[i].cast(field.dataType) for i, field in enumerate(target_schema)
        )
        return rows.select(*cast_columns).toDF(*target_schema.names)


class JdbcDestination(Destination):
    """Tables in a database such as MySQL. Executors write in parallel, one transaction per task."""

    # Limit concurrent connections and the number of rows per JDBC batch.
    DEFAULT_OPTIONS = {"numPartitions": "8", "batchsize": "5000"}

    def __init__(
        self, spark: SparkSession, url: str, options: Mapping[str, str] | None = None
    ):
        super().__init__(spark)
        self._options = {**self.DEFAULT_OPTIONS, **(options or {}), "url": url}

    def create(self, name: str, schema: StructType | str) -> None:
        self._write(name, create_empty_df(self.spark, schema), "ignore")

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        return self._write(name, rows, "append")

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        # Spark truncates the table before resolving columns, so validate them first.
        self.create(name, rows.schema)
        table_columns = {column.lower() for column in self.read(name).columns}
        unknown_columns = [
            column for column in rows.columns if column.lower() not in table_columns
        ]
        if unknown_columns:
            raise SchemaError(
                f"table {name} has no column {', '.join(unknown_columns)}"
            )
        return self._write(name, rows, "overwrite", truncate="true")

    def recreate(self, name: str, rows: DataFrame) -> DataFrame:
        return self._write(name, rows, "overwrite", truncate="false")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.load(
            format="jdbc", dbtable=_validate_table_name(name), **self._options
        )

    def _write(
        self, name: str, rows: DataFrame, mode: str, **options: str
    ) -> DataFrame:
        options = {**self._options, **options, "dbtable": _validate_table_name(name)}
        if mode == "overwrite":
            # Materialize first so the table is not empty while the query runs, or if it fails.
            rows = materialize(rows)
        rows.write.save(format="jdbc", mode=mode, **options)
        return self.read(name)


class FolderDestination(Destination):
    """One Parquet table per subdirectory of ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark)
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{_validate_table_name(name)}"

    def exists(self, name: str) -> bool:
        return any(HadoopPath(self.spark, self.path(name)).names())

    def create(self, name: str, schema: StructType | str) -> None:
        if not self.exists(name):
            self._write(name, create_empty_df(self.spark, schema), "append")

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        return self._write(name, self._fitted(name, rows), "append")

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        return self._write(name, self._fitted(name, rows), "overwrite")

    def recreate(self, name: str, rows: DataFrame) -> DataFrame:
        return self._write(name, rows, "overwrite")

    def append_new(
        self,
        name: str,
        rows: DataFrame,
        key_columns: Sequence[str],
        filed_by: str,
        partitioned_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append only rows whose key is not already in the table, making reruns idempotent.

        Rows that match on ``key_columns`` must also match on the ``filed_by`` column, such as a
        load date. Only existing rows within that column's min/max range in ``rows`` are compared.
        """
        if self.exists(name):
            min_value, max_value = (
                rows.agg(agg_fn(filed_by)).scalar() for agg_fn in (F.min, F.max)
            )
            existing_df = self.read(name, rows.schema).where(
                F.col(filed_by).between(min_value, max_value)
            )
            rows = rows.join(existing_df, list(key_columns), "left_anti").select(
                *rows.columns
            )
        rows.hint("rebalance", *partitioned_by).write.parquet(
            self.path(name), mode="append", partitionBy=list(partitioned_by)
        )
        return self.read(name, rows.schema)

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        *columns: str,
        partitions: DataFrame | None = None,
    ) -> DataFrame:
        """Overwrite selected partitions of a table partitioned by ``columns``, keeping the rest.

        Targets ``partitions`` (which must be distinct) if given, otherwise those present in
        ``rows``. Dynamic overwrite only replaces partitions that receive data, so an empty
        partition gets one all-null placeholder row, which :meth:`read` filters out when given
        ``partitioned_by``.
        """
        output_df = rows
        if partitions is not None:
            output_df = partitions.select(*columns).join(rows, list(columns), "left")
        (
            output_df.hint("rebalance", *columns)
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self.path(name), mode="overwrite", partitionBy=list(columns))
        )
        return self.read(name, rows.schema, partitioned_by=columns)

    def read(
        self,
        name: str,
        schema: StructType | None = None,
        partitioned_by: Sequence[str] = (),
    ) -> DataFrame:
        if schema is None:
            df = self.spark.read.parquet(self.path(name))
        else:
            df = (
                self.spark.read.schema(schema)
                .parquet(self.path(name))
                .select(*schema.names)
            )
        if not partitioned_by:
            return df
        data_columns = [column for column in df.columns if column not in partitioned_by]
        return df.dropna(how="all", subset=data_columns)

    def _fitted(self, name: str, rows: DataFrame) -> DataFrame:
        if not self.exists(name):
            return rows
        target_schema = self.read(name).schema
        check_columns(name, found=target_schema, expected=rows.schema)
        return rows.to(target_schema)

    def _write(self, name: str, rows: DataFrame, mode: str) -> DataFrame:
        if not all(
            map(_TABLE_FILE.fullmatch, HadoopPath(self.spark, self.path(name)).names())
        ):
            raise FileExistsError(
                f"{self.path(name)} holds something other than a result table"
            )
        if mode == "overwrite" and self.exists(name):
            # Spark clears the directory first, so materialize to avoid data loss if the query fails.
            rows = materialize(rows)
        rows.write.parquet(self.path(name), mode=mode)
        return self.read(name, rows.schema)


def open_folder(spark: SparkSession, folder: str | None = None) -> FolderDestination:
    """Return a destination at ``folder``, defaulting to a new shared scratch directory."""
    return FolderDestination(spark, folder or new_scratch_path(spark, "results"))


def open_destination(
    spark: SparkSession,
    target: Destination | str | None = None,
    jdbc_options: Mapping[str, str] | None = None,
) -> Destination:
    """Resolve a JDBC URL or directory path to a destination, defaulting to a new directory."""
    if isinstance(target, Destination):
        return target
    if target and target.startswith("jdbc:"):
        return JdbcDestination(spark, target, jdbc_options)
    return open_folder(spark, target)

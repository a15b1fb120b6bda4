"""Scratch storage in the cluster's shared directory.

Intermediate results are materialized as Parquet. Unlike cached blocks, the files survive executor
loss and give Spark accurate size statistics for choosing a join strategy.
"""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any
from zipfile import ZipFile

from pyspark.sql import Column, DataFrame, SparkSession

from cartwake.files import HadoopPath
from cartwake.session import is_local

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"
# Iterations between checkpoints, for loops that read their state only once per iteration.
CHECKPOINT_INTERVAL = 5

_ARCHIVE = "cartwake-modules.zip"
_DISTRIBUTION_LOCK = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartwake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to Python workers so they don't need it installed. Idempotent."""
    package_dir = Path(__file__).parent
    with _DISTRIBUTION_LOCK:
        is_distributed = any(
            path.endswith(_ARCHIVE) for path in spark.sparkContext.listFiles
        )
        # If the package isn't a directory, it came from an archive the launcher already shipped.
        if is_distributed or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        staging_dir = HadoopPath(spark, new_scratch_path(spark, "library"))
        spark.sparkContext.addPyFile(staging_dir.add_file(_ARCHIVE, buffer.getvalue()))
        staging_dir.remove_on_exit()


def _write_scratch(rows: DataFrame) -> tuple[DataFrame, HadoopPath]:
    spark = rows.sparkSession
    scratch_dir = HadoopPath(spark, new_scratch_path(spark, "scratch"))
    rows.write.parquet(scratch_dir.path)
    scratch_dir.remove_on_exit()
    return spark.read.schema(rows.schema).parquet(scratch_dir.path), scratch_dir


def _collect_metrics(
    df: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    (metrics_row,) = df.agg(
        *(metric.alias(name) for name, metric in metrics.items())
    ).collect()
    return df, metrics_row.asDict()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to truncate lineage. The result is valid until the application exits."""
    return _write_scratch(rows)[0]


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return the values of the ``metrics`` aggregates."""
    return _collect_metrics(materialize(rows), metrics)


class LoopState:
    """Checkpointed state of an iterative job. Each save deletes the previous checkpoint."""

    def __init__(self) -> None:
        self._folder: HadoopPath | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        prev_dir = self._folder
        materialized_df, self._folder = _write_scratch(rows)
        if prev_dir is not None:
            prev_dir.remove()
        return materialized_df

    def save_measured(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like :meth:`save`, but also return the values of the ``metrics`` aggregates."""
        return _collect_metrics(self.save(rows), metrics)

    def discard(self) -> None:
        """Delete the latest checkpoint. DataFrames returned by :meth:`save` become unreadable."""
        if self._folder is not None:
            self._folder.remove()
            self._folder = None


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

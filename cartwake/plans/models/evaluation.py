"""Shared utilities for model evaluation."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from cartwake.functions.utc import parse_timestamp
from cartwake.sinks.destinations import Destination

# Train/test split: train on data before this timestamp and evaluate on data at or after it.
DEFAULT_CUTOFF = parse_timestamp("2019-03-25")

_log = logging.getLogger(__name__)


def report_quality(sink: Destination, model_name: str, metrics: DataFrame) -> None:
    """Write the single row of ``metrics`` to the ``<model_name>_quality`` table and log it."""
    metrics_row = sink.recreate(f"{model_name}_quality", metrics).first()
    _log.info("quality of %s: %s", model_name, metrics_row.asDict())

"""Replay an archived log through a streaming job to backfill results or simulate an outage."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import deque
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.files import HadoopPath
from cartwake.functions.utc import day_start
from cartwake.operators.spreading import shuffle_partitions
from cartwake.sources.tables import ACTIONS, AD_LOG, read_table
from cartwake.workspace import new_scratch_path

MIN_DELIVERIES_SETTING = "spark.cartwake.replay.minDeliveries"
DEFAULT_MIN_DELIVERIES = 3
MAX_DELIVERIES = 720
ROWS_PER_PARTITION = 2_000_000
MIN_ROWS_PER_FILE = 10_000

_DELIVERY = "delivery"


class Replay:
    """Splits a log into time-ordered chunks (deliveries) and feeds them to a file stream source.

    The log is staged once, unchanged, in parallel and without a shuffle. Deliveries have roughly
    equal row counts, and rows from the same second stay together. Each is released by renaming its
    directory, so a running stream sees it all at once on file systems with atomic renames.
    """

    def __init__(
        self, log_df: DataFrame, timestamp: Column, pauses: Sequence[datetime] = ()
    ):
        """``pauses`` are whole-second values of ``timestamp`` at which the replay can be paused."""
        self._spark = log_df.sparkSession
        self._schema = log_df.schema
        epoch_seconds = F.unix_seconds(timestamp)
        self._pauses = {pause: int(pause.timestamp()) for pause in pauses}
        row_count, boundaries = _delivery_boundaries(log_df, epoch_seconds)
        self._cuts = sorted({*boundaries, *self._pauses.values()})

        root = HadoopPath(self._spark, new_scratch_path(self._spark, "replay"))
        self._staged = root / "staged"
        self._topic = root / "topic"
        self._topic.create()
        root.remove_on_exit()
        bucketed_df = log_df.withColumn(
            _DELIVERY, _bisect_boundaries(epoch_seconds, self._cuts)
        )
        # Write enough files per delivery to give every task in a micro-batch some input.
        rows_per_file = (
            row_count // (len(boundaries) + 1) // shuffle_partitions(self._spark)
        )
        bucketed_df.write.option(
            "maxRecordsPerFile", max(rows_per_file, MIN_ROWS_PER_FILE)
        ).parquet(self._staged.path, partitionBy=_DELIVERY)
        self._waiting = deque(
            sorted(int(name.split("=")[1]) for name in self._staged.names())
        )

    @classmethod
    def of_ad_log(
        cls, spark: SparkSession, data_dir: str, pauses: Sequence[datetime] = ()
    ) -> Replay:
        """Create a replay of the ad log, ordered by ``arrived_at``."""
        return cls(read_table(spark, data_dir, AD_LOG), F.col("arrived_at"), pauses)

    @classmethod
    def of_actions(cls, spark: SparkSession, data_dir: str) -> Replay:
        """Create a replay of the action log, ordered by ``log_date``."""
        return cls(read_table(spark, data_dir, ACTIONS), day_start("log_date"))

    @property
    def topic_path(self) -> str:
        return self._topic.path

    def stream(self) -> DataFrame:
        reader = self._spark.readStream.schema(self._schema)
        return reader.parquet(self.topic_path, recursiveFileLookup=True)

    def waiting(self, until: datetime | None = None) -> int:
        """Count pending deliveries, optionally only those before the pause ``until``."""
        if until is None:
            return len(self._waiting)
        first_id_after_pause = bisect_right(self._cuts, self._pauses[until])
        return sum(delivery_id < first_id_after_pause for delivery_id in self._waiting)

    def release(self, count: int = 1) -> None:
        """Move the next ``count`` deliveries into the stream's source directory."""
        for _ in range(count):
            delivery_id = self._waiting.popleft()
            (self._staged / f"{_DELIVERY}={delivery_id}").move_to(
                self._topic / f"{delivery_id:04}"
            )


def _delivery_boundaries(
    log_df: DataFrame, epoch_seconds: Column
) -> tuple[int, list[int]]:
    """Return the row count and the epoch seconds that split the log into batch-sized deliveries."""
    spark = log_df.sparkSession
    fractions_sql = ", ".join(f"{i} / {MAX_DELIVERIES}" for i in range(MAX_DELIVERIES))
    fractions = F.expr(f"array({fractions_sql})")
    row_count, quantiles = log_df.agg(
        F.count("*"), F.percentile_approx(epoch_seconds, fractions, 2000)
    ).first()
    if row_count == 0:
        return 0, []
    rows_per_batch = ROWS_PER_PARTITION * shuffle_partitions(spark)
    min_deliveries = int(
        spark.conf.get(MIN_DELIVERIES_SETTING, str(DEFAULT_MIN_DELIVERIES))
    )
    num_deliveries = min(
        MAX_DELIVERIES, max(min_deliveries, math.ceil(row_count / rows_per_batch))
    )
    upper_bounds = (
        quantiles[i * MAX_DELIVERIES // num_deliveries]
        for i in range(1, num_deliveries)
    )
    return row_count, [bound + 1 for bound in upper_bounds]


def _bisect_boundaries(
    epoch_seconds: Column, boundaries: Sequence[int], offset: int = 0
) -> Column:
    """Build a binary search that counts sorted ``boundaries`` at or before ``epoch_seconds``."""
    if not boundaries:
        return F.lit(offset)
    mid = len(boundaries) // 2
    left = _bisect_boundaries(epoch_seconds, boundaries[:mid], offset)
    right = _bisect_boundaries(epoch_seconds, boundaries[mid + 1 :], offset + mid + 1)
    return F.when(epoch_seconds < boundaries[mid], left).otherwise(right)

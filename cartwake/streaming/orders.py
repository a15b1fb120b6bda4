"""Streaming order jobs: click-to-order attribution and unpaid order alerts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.functions.actions import is_valid_session_action, is_order, is_payment
from cartwake.functions.utc import (
    DAY,
    HOUR,
    MINUTE,
    millis_between,
    shift_time,
    time_bucket,
    utc_day,
)
from cartwake.operators.frames import union_with_missing_columns
from cartwake.operators.joins import lookup_join
from cartwake.operators.spreading import shuffle_partitions, spread
from cartwake.plans.facts import placed_orders
from cartwake.sinks.batch_tables import (
    TOMBSTONE_COLUMN,
    SEED_BATCH,
    BatchTable,
    CheckpointedNumber,
    UpsertTable,
)
from cartwake.sources.replay import Replay
from cartwake.streaming.ingest import CLOCK_TOLERANCE, plausible_clicks
from cartwake.streaming.job import (
    BatchedJob,
    multiplex_streams,
    measure,
    extract_stream,
)

# Maximum lateness of a row relative to earlier rows in its stream, in hour buckets. Click times can
# deviate from arrival by the clock tolerance in either direction; orders are logged the same day.
CLICK_LAG_HOURS = 2 * CLOCK_TOLERANCE // HOUR
ORDER_LAG_HOURS = DAY // HOUR
ORDERS_PER_SALT_BUCKET = 256

_MIN_TIME = -(2**62)


class ClickOrderJoin(BatchedJob):
    """Appends every pair of an ad click and an order that the same user placed within an hour.

    Each batch is joined with itself and with the rows buffered in ``waiting``, and only rows that
    can still match are retained. Spark's stream-stream join would first load an entire backlog
    into its state store. Expired rows are evicted whenever either stream advances to a new hour.

    A skewed (user, hour) key is salted into at most ``salts`` buckets. Its clicks are replicated to
    every bucket, so the default scales with the square root of the shuffle partition count. The
    value is fixed on the first run.
    """

    SCHEMA = "record_id BIGINT, action_id BIGINT, user_id BIGINT, ad_id STRING, lag_ms BIGINT"

    def __init__(
        self, spark: SparkSession, folder: str | None = None, salts: int | None = None
    ):
        super().__init__(spark, folder)
        salts = salts or 2 * math.isqrt(shuffle_partitions(spark))
        self.salts = CheckpointedNumber(spark, self.path("salts")).settle(
            salts, SEED_BATCH
        )
        self._pairs = BatchTable(spark, self.path("pairs"), self.SCHEMA)
        self.waiting = BatchTable(
            spark,
            self.path("waiting"),
            """clicker STRING, hour BIGINT, record_id BIGINT, ts TIMESTAMP, ad_id STRING,
               action_id BIGINT, action_time TIMESTAMP, user_id BIGINT""",
        )
        # Watermarks: the earliest hours for which clicks and orders can still arrive.
        self._clicks_from = CheckpointedNumber(spark, self.path("clicks_from"))
        self._orders_from = CheckpointedNumber(spark, self.path("orders_from"))

    def plan(self, records: DataFrame, actions: DataFrame) -> DataFrame:
        user_key = F.col("user_id").cast("string").alias("clicker")
        clicks = plausible_clicks(records).select(user_key, "record_id", "ts", "ad_id")
        orders = (
            placed_orders(actions)
            .where(utc_day("action_time") == F.col("log_date"))
            .select(user_key, "action_id", "action_time", "user_id")
        )
        hour = time_bucket(F.coalesce("ts", "action_time"), HOUR)
        return union_with_missing_columns([clicks, orders]).withColumn("hour", hour)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        hour = F.col("hour")
        is_click = F.col("ts").isNotNull()
        min_hour, click_watermark, order_watermark = (
            _MIN_TIME if value is None else value
            for value in measure(
                batch,
                first=F.min(hour),
                clicks_from=F.max(F.when(is_click, hour)) - CLICK_LAG_HOURS,
                orders_from=F.max(F.when(~is_click, hour)) - ORDER_LAG_HOURS,
            )
        )
        prev_watermarks = (
            self._clicks_from.before(batch_id),
            self._orders_from.before(batch_id),
        )
        click_watermark = self._clicks_from.raise_to(click_watermark, batch_id)
        order_watermark = self._orders_from.raise_to(order_watermark, batch_id)
        if None not in prev_watermarks:
            # An order behind both watermarks could be a duplicate of one that was already evicted.
            batch = batch.where(is_click | (hour >= min(prev_watermarks)))

        buffered = self.waiting.read(before=batch_id)
        events = batch.withColumn("is_new", F.lit(True)).unionByName(
            buffered.where(hour >= min_hour - 1).withColumn("is_new", F.lit(False))
        )
        pairs = _join_new_pairs(
            events.where(is_click), events.where(~is_click), self.salts
        )
        self._pairs.write(pairs, batch_id)

        # Orders are also retained for deduplication while a duplicate can still arrive.
        should_retain = hour >= F.when(is_click, order_watermark - 1).otherwise(
            min(click_watermark, order_watermark)
        )
        if prev_watermarks == (click_watermark, order_watermark):
            self.waiting.write(batch.where(should_retain), batch_id)
        else:
            self.waiting.replace(
                batch.unionByName(buffered).where(should_retain), batch_id
            )

    def pairs(self) -> DataFrame:
        return self._pairs.read()


def _join_new_pairs(clicks: DataFrame, orders: DataFrame, max_salts: int) -> DataFrame:
    """Join clicks to deduplicated orders, keeping pairs where at least one side ``is_new``.

    Only (user, hour) keys with many orders are salted. Their clicks are replicated to every salt
    bucket to distribute the join across tasks.
    """
    join_keys = ["clicker", "hour"]
    hour = F.col("hour")
    orders = (
        orders.groupBy(*join_keys, "action_id", "action_time", "user_id")
        .agg(F.min("is_new").alias("is_new_order"))
        .withColumn("hour", F.explode(F.array(hour - 1, hour)))
    )
    salt_counts = orders.groupBy(*join_keys).agg(
        F.ceil(F.count("*") / ORDERS_PER_SALT_BUCKET).alias("tiles")
    )
    # Small enough to broadcast: at most two rows per full salt bucket of orders in the batch.
    skewed_keys = F.broadcast(salt_counts.where("tiles > 1"))
    num_salts = F.least(F.coalesce("tiles", F.lit(1)), F.lit(max_salts))
    salted_orders = orders.join(skewed_keys, join_keys, "left").select(
        *orders.columns, F.pmod(F.xxhash64("action_id"), num_salts).alias("tile")
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("tile")
    replicated_clicks = clicks.join(skewed_keys, join_keys, "left").select(
        *join_keys, "record_id", "ts", "ad_id", "is_new", all_salts
    )
    return (
        spread(replicated_clicks, *join_keys, "tile")
        .join(salted_orders.hint("merge"), [*join_keys, "tile"])
        .where(F.col("is_new") | F.col("is_new_order"))
        .where(F.col("action_time").between(F.col("ts"), shift_time("ts", HOUR)))
        .withColumn("lag_ms", millis_between("ts", "action_time"))
    )


class UnpaidOrderAlerts(BatchedJob):
    """Maintains an alert for each order that has no payment within ``deadline`` seconds.

    Events are grouped into time buckets (``span``) as long as the deadline. An order is paid if
    the last payment in its bucket is at or after the order, or the first payment in the next bucket
    meets the deadline. The state store therefore needs only two timestamps per session, category
    list and bucket, regardless of arrival order. A batch reads only the affected buckets' alerts.
    """

    _KEY = ("session_id", "order_category_ids", "span")

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        deadline: int = 30 * MINUTE,
    ):
        super().__init__(spark, folder)
        self._deadline = deadline
        self.alerts = UpsertTable(
            spark,
            self.path("alerts"),
            """action_id BIGINT, session_id STRING, user_id BIGINT, action_time TIMESTAMP,
               order_category_ids STRING""",
            ["action_id"],
            time_bucket("action_time", deadline),
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        actions = stream.where(is_valid_session_action() & (is_order() | is_payment()))
        bucket_offsets = F.when(is_payment(), F.lit([0, 1])).otherwise(F.lit([0]))
        paid_at = F.when(is_payment(), F.col("action_time"))
        offset = F.col("spans_back")
        # Include orders with a null payment time so the batch also emits their buckets' state.
        payment_bounds = (
            actions.withColumn("spans_back", F.explode(bucket_offsets))
            .groupBy(
                "session_id",
                F.coalesce("order_category_ids", "pay_category_ids").alias(
                    "order_category_ids"
                ),
                (time_bucket("action_time", self._deadline) - offset).alias("span"),
            )
            .agg(
                F.max(F.when(offset == 0, paid_at)).alias("paid_until"),
                F.min(F.when(offset == 1, shift_time(paid_at, -self._deadline))).alias(
                    "paid_from"
                ),
            )
        )
        orders = actions.where(is_order()).select(*self.alerts.schema.names)
        return multiplex_streams(orders=orders, cover=payment_bounds)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        order_time = F.col("action_time")
        payment_bounds = extract_stream(batch, "cover")
        is_paid = (order_time <= F.col("paid_until")) | (
            order_time >= F.col("paid_from")
        )

        def with_paid_flag(orders: DataFrame) -> DataFrame:
            bucketed = orders.withColumn(
                "span", time_bucket(order_time, self._deadline)
            )
            joined = lookup_join(bucketed, payment_bounds, self._KEY)
            return joined.select(
                *orders.columns, is_paid.eqNullSafe(True).alias("is_paid")
            )

        new_alerts = with_paid_flag(extract_stream(batch, "orders").distinct()).where(
            ~F.col("is_paid")
        )
        (affected_buckets,) = measure(payment_bounds, spans=F.collect_set("span"))
        resolved_alerts = self.alerts.read(
            batch_id, lambda df: with_paid_flag(df).where("is_paid"), affected_buckets
        )
        changes = new_alerts.withColumnRenamed("is_paid", TOMBSTONE_COLUMN).unionByName(
            resolved_alerts.withColumn(TOMBSTONE_COLUMN, F.lit(True))
        )
        self.alerts.write(changes, batch_id)


def stream_click_order_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the click and order streams to find orders placed within an hour after a click."""
    job = ClickOrderJoin(spark)
    job.play(Replay.of_ad_log(spark, data_dir), Replay.of_actions(spark, data_dir))
    return job.pairs()


def stream_unpaid_order_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on orders not paid within 30 minutes, retracting if a qualifying payment arrives."""
    job = UnpaidOrderAlerts(spark)
    job.play(Replay.of_actions(spark, data_dir))
    return job.alerts.read()

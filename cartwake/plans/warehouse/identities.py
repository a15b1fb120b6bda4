"""Identity stitching: attribute anonymous actions to a signed-in user from the same session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.functions.actions import is_valid_session_action
from cartwake.operators.joins import lookup_join
from cartwake.operators.timeline import Timeline
from cartwake.plans.facts import SESSION_ORDER
from cartwake.sinks.destinations import open_folder
from cartwake.sources.tables import ACTIONS, read_table
from cartwake.workspace import materialize

RESOLVED_TABLE = "resolved_actions"


def resolve_users(actions: DataFrame) -> DataFrame:
    """Fill null user ids within each session and record their origin in ``user_source``.

    Existing ids are kept (``own``). Null ids are forward-filled (``earlier``) where possible and
    otherwise backward-filled (``later``). Unresolved rows are marked ``guest``.
    """
    events = actions.where(
        is_valid_session_action() & (F.col("session_id") != "")
    ).select(
        "session_id",
        *SESSION_ORDER,
        "user_id",
        F.xxhash64("session_id").alias("digest"),
    )
    # Only sessions with both signed-in and anonymous rows need sorting. Hashing the session ids
    # keeps the lookup small; a collision only causes an extra session to be sorted.
    is_mixed = F.count("user_id").between(1, F.count("*") - 1).alias("is_mixed")
    mixed_sessions = materialize(
        events.groupBy("digest").agg(is_mixed).where("is_mixed").select("digest")
    )
    events = materialize(
        lookup_join(events, mixed_sessions, ["digest"], "left_semi").drop("digest")
    )

    # XOR with -1 complements both sort keys, reversing the order for the backward fill.
    order_mask = F.col("flip")
    bidirectional_events = events.withColumn(
        "flip", F.explode(F.lit([0, -1]))
    ).withColumns(
        {
            "time": F.unix_micros("action_time").bitwiseXOR(order_mask),
            "tie": F.col("action_id").bitwiseXOR(order_mask),
        }
    )
    signed_in_event = F.when(
        F.col("user_id").isNotNull(), F.struct("time", "tie", "user_id")
    )
    inferred_users = (
        Timeline.of(bidirectional_events, ["session_id", "flip"], ["time", "tie"])
        .with_max_before("nearest", signed_in_event)
        .frame()
        .where(F.col("user_id").isNull() & F.col("nearest").isNotNull())
        .groupBy("action_id")
        .agg(
            F.max_by("nearest.user_id", order_mask).alias("lender"),
            F.max(order_mask).alias("flip"),
        )
    )
    source = (
        F.when(order_mask == 0, "earlier")
        .when(order_mask == -1, "later")
        .otherwise("guest")
    )
    # Rows that already have a user id, which are most of the log, are not shuffled.
    identified = actions.where(F.col("user_id").isNotNull()).withColumn(
        "user_source", F.lit("own")
    )
    anonymous = lookup_join(
        actions.where(F.col("user_id").isNull()), inferred_users, ["action_id"], "left"
    )
    anonymous = anonymous.withColumns(
        {"user_source": source, "user_id": F.col("lender")}
    )
    columns = [*actions.drop("user_source").columns, "user_source"]
    return identified.select(*columns).union(anonymous.select(*columns))


def action_identity_stitching(
    spark: SparkSession, data_dir: str, *, destination: str | None = None
) -> DataFrame:
    """Write the log with resolved user ids so reports filtered by user keep anonymous actions."""
    resolved = resolve_users(read_table(spark, data_dir, ACTIONS))
    stored = open_folder(spark, destination).replace(RESOLVED_TABLE, resolved)
    resolved_user_id = F.col("user_id").alias("resolved_user_id")
    return stored.select(
        "action_id", "session_id", "action_time", resolved_user_id, "user_source"
    )

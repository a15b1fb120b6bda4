"""Graph-based click fraud detection using relationships between users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.operators.adjacency import adjacency
from cartwake.operators.graph import connected_components
from cartwake.operators.joins import lookup_join, with_membership_flag
from cartwake.operators.overlap import intersection_sizes, set_size_struct
from cartwake.operators.ranking import top_n_per_group
from cartwake.operators.spreading import tiled_join
from cartwake.plans.ads.counts import click_counts, roll_up_counts
from cartwake.sources.clicks import read_clicks
from cartwake.sources.tables import BLACKLIST, read_table
from cartwake.workspace import (
    CHECKPOINT_INTERVAL,
    LoopState,
    materialize,
    materialize_with_metrics,
)


def _shared_slots(clicks: DataFrame) -> DataFrame:
    """Return user (``owner``) and slot (``element``) pairs for slots with at least two users.

    ``crowd`` is the number of distinct users in the slot.
    """
    slot = F.struct("ad_id", "city", F.unix_seconds("ts").alias("second"))
    user_slots = clicks.select(
        F.col("user_id").alias("owner"), slot.alias("element")
    ).distinct()
    slot_sizes = (
        user_slots.groupBy("element")
        .agg(F.count("*").alias("crowd"))
        .where(F.col("crowd") > 1)
    )
    return materialize(lookup_join(user_slots, slot_sizes, ["element"]))


def _prefix_filter_slots(user_slots: DataFrame, min_slots: int) -> DataFrame:
    """Apply a prefix filter that drops each user's ``min_slots - 1`` largest slots.

    Two users who share ``min_slots`` slots still match on the smallest of them, so the largest
    slots never need to generate candidate pairs.
    """
    largest_slots = top_n_per_group(
        user_slots, ["owner"], [F.desc("crowd"), "element"], min_slots - 1
    )
    set_sizes = user_slots.groupBy("owner").agg(F.count("*").alias("size"))
    prefix_slots = user_slots.join(largest_slots, ["owner", "element"], "left_anti")
    return materialize(
        lookup_join(prefix_slots, set_sizes, ["owner"]).select(
            "element", set_size_struct().alias("user")
        )
    )


def _build_user_edges(
    pairs: DataFrame, user_slots: DataFrame, min_slots: int
) -> DataFrame:
    overlaps = intersection_sizes(pairs, user_slots.select("owner", "element"))
    linked_pairs = overlaps.where(F.col("shared_count") >= min_slots)
    return linked_pairs.select(
        F.col("a.owner").alias("src"), F.col("b.owner").alias("dst")
    )


def _pairs_between_rings(slots: DataFrame, rings: DataFrame) -> DataFrame:
    """Return pairs of users who share a slot but are currently in different rings.

    Every such pair has at least one user outside the slot's largest ring, so the left side of the
    join is limited to those users.
    """
    user_id = F.col("user.owner")
    slot_members = slots.join(rings, user_id == F.col("node"), "left").select(
        "element", "user", F.coalesce("component", user_id).alias("ring")
    )
    slot_stats = (
        slot_members.groupBy("element", "ring")
        .count()
        .groupBy("element")
        .agg(
            F.max_by("ring", F.struct("count", "ring")).alias("largest"),
            F.sum("count").alias("crowd"),
        )
        # A slot with two users has only one pair, which was checked in the first pass.
        .where(F.col("crowd") > 2)
    )
    candidates = lookup_join(slot_members, slot_stats, ["element"])
    outside_largest_ring = candidates.where(F.col("ring") != F.col("largest"))
    return tiled_join(
        outside_largest_ring.select(
            "element", "crowd", F.col("user").alias("a"), "ring"
        ),
        candidates.select(
            "element", "crowd", F.col("user").alias("b"), F.col("ring").alias("other")
        ),
        ["element"],
        "crowd",
        "b",
    ).where(F.col("ring") != F.col("other"))


def fraud_rings(
    clicks: DataFrame, blacklist: DataFrame, min_slots: int = 3
) -> DataFrame:
    """Find fraud rings as connected components of users with synchronized clicks.

    A slot is an (ad, city, second) tuple; two users are linked if they share at least ``min_slots``
    slots. The first pass compares each user only with one representative per slot, which connects a
    botnet of any size in linear time. The second pass checks all pairs still in different rings.
    """
    user_slots = _shared_slots(clicks)
    prefix_slots = _prefix_filter_slots(user_slots, min_slots)
    representatives = prefix_slots.groupBy("element").agg(F.max("user").alias("b"))
    pairs = lookup_join(
        prefix_slots.withColumnRenamed("user", "a"), representatives, ["element"]
    )
    rings = connected_components(
        _build_user_edges(pairs.where("a <> b"), user_slots, min_slots)
    )
    missed_edges, metrics = materialize_with_metrics(
        _build_user_edges(
            _pairs_between_rings(prefix_slots, rings), user_slots, min_slots
        ),
        links=F.count("*"),
    )
    if metrics["links"]:
        rings = connected_components(missed_edges.union(rings))

    members = with_membership_flag(
        rings.toDF("user_id", "ring_id"), blacklist, ["user_id"], "is_listed"
    )
    ring_stats = members.groupBy("ring_id").agg(
        F.count("*").alias("ring_size"), F.count_if("is_listed").alias("listed_count")
    )
    return lookup_join(
        rings.toDF("user_id", "ring_id"), ring_stats, ["ring_id"]
    ).select("user_id", "ring_id", "ring_size", "listed_count")


def propagated_risk(
    clicks: DataFrame, blacklist: DataFrame, iterations: int = 10
) -> DataFrame:
    """Propagate risk from blacklisted users to other users who click the same placements.

    A placement is an (ad, city) pair. Blacklisted users have a fixed risk of 1. Each iteration sets
    a placement's risk to the click-weighted mean over its users, then every other user's risk to
    the click-weighted mean over their placements.
    """
    counts = click_counts(
        clicks, ["user_id", F.concat_ws(",", "ad_id", "city").alias("placement")]
    )
    edges = materialize(
        with_membership_flag(counts, blacklist, ["user_id"], "is_listed")
    )
    user_keys = ["user_id", "is_listed"]
    mean_risk = F.sum(F.col("risk") * F.col("click_count")) / F.sum("click_count")

    state = LoopState()
    users = roll_up_counts(edges, user_keys).withColumn(
        "risk", F.col("is_listed").cast("double")
    )
    with adjacency(edges, "user_id") as by_user, adjacency(
        edges, "placement"
    ) as by_placement:
        for iteration in range(1, iterations + 1):
            placements = (
                by_user.with_values(users.select("user_id", "risk"))
                .groupBy("placement")
                .agg(mean_risk.alias("risk"))
            )
            users = (
                by_placement.with_values(placements)
                .groupBy(*user_keys)
                .agg(
                    F.sum("click_count").alias("click_count"),
                    F.when(F.col("is_listed"), 1.0).otherwise(mean_risk).alias("risk"),
                )
            )
            if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                users = state.save(users)
    return users


def click_fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rings of accounts with synchronized clicks, which the per-user limit misses."""
    return fraud_rings(
        read_clicks(spark, data_dir), read_table(spark, data_dir, BLACKLIST)
    )


def abuse_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk scores from blacklisted users to users with similar click patterns."""
    return propagated_risk(
        read_clicks(spark, data_dir), read_table(spark, data_dir, BLACKLIST)
    )

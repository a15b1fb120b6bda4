"""Low-cost screening for click abuse and scripted sessions."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.operators.overlap import similar_sets
from cartwake.plans.ads.abuse import DAILY_CLICK_LIMIT
from cartwake.plans.ads.counts import USER_DAY_AD, click_counts
from cartwake.plans.facts import product_clicks
from cartwake.sinks.destinations import open_folder
from cartwake.sources.clicks import parse_clicks, read_clicks
from cartwake.sources.tables import ACTIONS, AD_LOG, BLACKLIST, read_table
from cartwake.workspace import materialize

FILTER_TABLE = "ad_blacklist_filter"
# Each user sets five bits of one 64-bit word. At five users per word (under 13 bits per user),
# the false positive rate is about 0.8%.
USERS_PER_WORD = 5
BITS_PER_USER = 5
WORDS_PER_ROW = 4096


def abuse_candidates(
    clicks: DataFrame, expected_clicks: int, limit: int = DAILY_CLICK_LIMIT
) -> DataFrame:
    """Return the (user, day, ad) keys with at least ``limit`` clicks.

    To avoid shuffling a count for every key, keys are hashed into buckets sized to average a third
    of the limit. A bucket's count is an upper bound on the count of each of its keys, so only keys
    in the few buckets that reach the limit need to be counted individually.
    """
    num_buckets = max(1, 3 * expected_clicks // limit)
    bucketed = clicks.withColumn(
        "counter", F.pmod(F.xxhash64(*USER_DAY_AD), F.lit(num_buckets))
    )
    reaches_limit = F.col("click_count") >= limit
    candidate_buckets = materialize(
        click_counts(bucketed, ["counter"]).where(reaches_limit)
    )
    return (
        click_counts(
            bucketed.join(candidate_buckets, "counter", "left_semi"), USER_DAY_AD
        )
        .where(reaches_limit)
        .withColumnRenamed("click_count", "click_estimate")
    )


def _word_index(word_count: int) -> Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(word_count)).alias("word_no")


def _user_bit_mask() -> Column:
    # shiftleft uses only the lowest six bits of the shift amount.
    bits = (
        F.expr(f"shiftleft(1L, hash({seed}, user_id))") for seed in range(BITS_PER_USER)
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


def build_blacklist_bloom_filter(blacklist: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter, split into rows of ``words`` so no node needs all of it."""
    word_count = max(1, math.ceil(blacklist.count() / USERS_PER_WORD))
    zero_words = blacklist.sparkSession.range(word_count).withColumn("bits", F.lit(0))
    sorted_words = F.sort_array(F.collect_list(F.struct("word_no", "bits")))
    return (
        blacklist.select(_word_index(word_count), _user_bit_mask().alias("bits"))
        .union(zero_words)
        .groupBy("word_no")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy(
            (F.col("word_no") - F.col("word_no") % WORDS_PER_ROW).alias("first_word")
        )
        .agg(
            sorted_words["bits"].alias("words"),
            F.lit(word_count).cast("long").alias("word_count"),
        )
    )


def probe_bloom_filter(users: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return ``users`` rows matching a :func:`build_blacklist_bloom_filter`; no false negatives."""
    metadata = bloom_filter.select("word_count").first()
    indexed_users = users.select(
        "*", _word_index(metadata["word_count"] if metadata else 1)
    )
    words = bloom_filter.select(
        "first_word", F.posexplode("words").alias("place", "bits")
    ).select((F.col("first_word") + F.col("place")).alias("word_no"), "bits")
    return (
        indexed_users.join(words, "word_no")
        .where(F.col("bits").bitwiseAND(_user_bit_mask()) == _user_bit_mask())
        .select(*users.columns)
    )


def scripted_sessions(
    actions: DataFrame, min_products: int = 10, min_similarity: float = 0.7
) -> DataFrame:
    """Return pairs of sessions with near-duplicate sets of clicked products."""
    products = (
        product_clicks(actions).select("session_id", "product_id").dropna().distinct()
    )
    elements = materialize(products.toDF("owner", "element"))
    pairs = similar_sets(elements, min_products, min_similarity)
    return pairs.withColumnsRenamed({"owner_a": "session_a", "owner_b": "session_b"})


def approx_abuse_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who reached the daily click limit, prefiltering by hash bucket counts."""
    records = read_table(spark, data_dir, AD_LOG)
    return abuse_candidates(parse_clicks(records), expected_clicks=records.count())


def approx_blacklist_screen(
    spark: SparkSession, data_dir: str, *, destination: str | None = None
) -> DataFrame:
    """Write a Bloom filter of the blacklist and flag clicking users using only that filter."""
    bloom_filter = build_blacklist_bloom_filter(read_table(spark, data_dir, BLACKLIST))
    stored = open_folder(spark, destination).replace(FILTER_TABLE, bloom_filter)
    return probe_bloom_filter(
        click_counts(read_clicks(spark, data_dir), ["user_id"]), stored
    )


def approx_scripted_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions that click nearly the same products, a sign of scripts gaming the rankings."""
    return scripted_sessions(read_table(spark, data_dir, ACTIONS))

"""Supervised and unsupervised abuse scoring based on users' ad click behaviour."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.concurrency import run_in_parallel
from cartwake.functions.utc import HOUR, MINUTE, time_bucket
from cartwake.operators.classifier import (
    SCORE_DECIMALS,
    fit_numeric_classifier,
    evaluate_auc,
    with_score,
)
from cartwake.operators.frames import union_all
from cartwake.operators.joins import with_membership_flag
from cartwake.operators.ranking import RANK, number_rows
from cartwake.plans.models.evaluation import report_quality
from cartwake.sinks.destinations import open_folder
from cartwake.sources.clicks import read_clicks
from cartwake.sources.tables import BLACKLIST, read_table
from cartwake.workspace import materialize, materialize_with_metrics

MODEL = "abusive_clickers"
NIGHT_END_HOUR = 6
FEATURES = (
    "volume",
    "busiest_hour",
    "clicks_per_hour",
    "clicks_per_minute",
    "clicks_per_ad",
    "cities",
    "night_clicks",
    "clockwork",
)


def _bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with one bit set, selected by the lowest six bits of ``position``."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))


def build_clicker_features(clicks: DataFrame) -> DataFrame:
    """Compute each user's ``click_count`` and log-scaled ``FEATURES``; higher is more suspicious.

    Second-of-minute and minute-of-hour each have 60 possible values, so their distinct values are
    tracked in 64-bit bitmaps.
    """
    time_parts = {
        "seconds": F.unix_seconds("ts") % 60,
        "minutes": time_bucket("ts", MINUTE) % 60,
    }
    hourly_stats = clicks.groupBy("user_id", time_bucket("ts", HOUR).alias("hour")).agg(
        F.count("*").alias("clicks"),
        *(F.bit_or(_bit_mask(value)).alias(name) for name, value in time_parts.items()),
    )
    total_clicks = F.sum("clicks")
    night_clicks = F.sum(
        F.when(F.col("hour") % 24 < NIGHT_END_HOUR, F.col("clicks")).otherwise(0)
    )
    expected_distinct_seconds = 60 * (1 - F.pow(F.lit(59 / 60), total_clicks))
    feature_exprs = (
        total_clicks,
        F.max("clicks"),
        total_clicks / F.count("hour"),
        total_clicks / F.sum(F.bit_count("minutes")),
        total_clicks / F.max("ads"),
        F.max("places"),
        1 + night_clicks,
        expected_distinct_seconds / F.bit_count(F.bit_or("seconds")),
    )
    distinct_counts = clicks.groupBy("user_id").agg(
        F.count_distinct("ad_id").alias("ads"), F.count_distinct("city").alias("places")
    )
    combined_stats = hourly_stats.unionByName(distinct_counts, allowMissingColumns=True)
    return combined_stats.groupBy("user_id").agg(
        total_clicks.alias("click_count"),
        *(
            F.log(expr).alias(name)
            for name, expr in zip(FEATURES, feature_exprs, strict=True)
        ),
    )


def abuse_scores(
    clicks: DataFrame, blacklist: DataFrame, num_folds: int = 3
) -> DataFrame:
    """Predict each user's out-of-fold probability of being blacklisted."""
    features = build_clicker_features(clicks)
    users = materialize(
        with_membership_flag(features, blacklist, ["user_id"], "is_listed")
    )

    def score_fold(fold: int) -> DataFrame:
        is_held_out = F.pmod(F.xxhash64("user_id"), F.lit(num_folds)) == fold
        model = fit_numeric_classifier(users.where(~is_held_out), FEATURES, "is_listed")
        return with_score(users.where(is_held_out), model)

    fold_scores = run_in_parallel(
        clicks.sparkSession, *(partial(score_fold, fold) for fold in range(num_folds))
    )
    return union_all(fold_scores).select("user_id", "click_count", "is_listed", "score")


def rank_anomalous_clickers(clicks: DataFrame) -> DataFrame:
    """Rank all users by their feature z-scores, with negative z-scores clipped to zero.

    ``score`` is the Euclidean norm of the clipped z-scores, and ``main_trait`` names the feature
    with the largest one.
    """
    users, feature_stats = materialize_with_metrics(
        build_clicker_features(clicks),
        **{f"mean_{feature}": F.avg(feature) for feature in FEATURES},
        **{
            f"spread_{feature}": F.round(F.stddev_pop(feature), 9)
            for feature in FEATURES
        },
    )
    z_scores = {
        feature: F.greatest(
            F.try_divide(
                F.col(feature) - feature_stats[f"mean_{feature}"],
                F.lit(feature_stats[f"spread_{feature}"]),
            ),
            F.lit(0.0),
        )
        for feature in FEATURES
    }
    score = F.round(
        F.sqrt(sum(z_score**2 for z_score in z_scores.values())), SCORE_DECIMALS
    )
    top_feature = F.greatest(
        *(
            F.struct(z_score.alias("excess"), F.lit(feature).alias("trait"))
            for feature, z_score in z_scores.items()
        )
    )
    scored = users.withColumn("score", score).select(
        "user_id",
        "click_count",
        "score",
        F.when(F.col("score") > 0, top_feature["trait"]).alias("main_trait"),
        (-F.col("score")).alias("usualness"),
    )
    return number_rows(scored, [], ["usualness", "user_id"]).select(
        "user_id", RANK, "click_count", "score", "main_trait"
    )


def abusive_clicker_scores(
    spark: SparkSession, data_dir: str, *, destination: str | None = None
) -> DataFrame:
    """Train a classifier on blacklist labels to detect abusers who stay under the daily limit."""
    scored = abuse_scores(
        read_clicks(spark, data_dir), read_table(spark, data_dir, BLACKLIST)
    )
    report_quality(
        open_folder(spark, destination), MODEL, evaluate_auc(scored, "is_listed")
    )
    return scored


def unusual_clicker_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by anomalies in their click timing, cities and ads, to surface new abuse."""
    return rank_anomalous_clickers(read_clicks(spark, data_dir))

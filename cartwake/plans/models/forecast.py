"""Hourly click forecasts for each ad.

The forecast is the typical site-wide traffic for the weekday and hour, multiplied by the ad's
recent traffic share. Both are based on distinct users per hour, so that a burst from one abuser
does not inflate the forecast. The full history is used, with exponentially decaying weights.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwake.functions.utc import HOUR, floor_div, time_bucket
from cartwake.plans.models.evaluation import DEFAULT_CUTOFF, report_quality
from cartwake.sinks.destinations import open_folder
from cartwake.sources.clicks import read_clicks
from cartwake.workspace import materialize

MODEL = "ad_click_forecast"
DAY_HOURS = 24
WEEK_HOURS = 7 * DAY_HOURS
TRAFFIC_HALF_LIFE_HOURS = 4 * WEEK_HOURS
SHARE_HALF_LIFE_HOURS = WEEK_HOURS


def hourly_clicks(clicks: DataFrame) -> DataFrame:
    """Count clicks and distinct users per ad and ``hour`` (hours since the Unix epoch)."""
    return clicks.groupBy("ad_id", time_bucket("ts", HOUR).alias("hour")).agg(
        F.count("*").alias("clicks"), F.count_distinct("user_id").alias("users")
    )


def _total(df: DataFrame, agg_expr: Column) -> Column:
    return df.agg(agg_expr).scalar()


def _rmse(prediction: Column) -> Column:
    return F.sqrt(F.avg((F.col("actual_count") - prediction) ** 2))


def _decay(half_life: int) -> Column:
    return F.pow(F.lit(0.5), F.col("age") / half_life)


def _recency_weighted_median(value: Column | str) -> Column:
    """Return the median weighted by recency. Weights are scaled because Spark requires integers."""
    return F.percentile(value, 0.5, F.ceil(_decay(TRAFFIC_HALF_LIFE_HOURS) * 1_000_000))


def _expected_traffic(history: DataFrame, first_hour: int, hours: int) -> DataFrame:
    """Estimate total ``traffic`` across all ads for each ``hour`` in the forecast horizon."""
    hour = F.col("hour")
    hour_of_day = (hour % DAY_HOURS).alias("hour_of_day")
    day = floor_div(hour, DAY_HOURS)
    weekday = (day % 7).alias("weekday")
    # Aggregate to one row per hour, so all downstream DataFrames are small.
    sum_exprs = (F.sum(name).alias(name) for name in ("users", "clicks"))
    hourly_totals = materialize(history.groupBy("hour", "age").agg(*sum_exprs))
    daily_totals = hourly_totals.groupBy(day, weekday).agg(
        F.sum("users").alias("users"), F.min("age").alias("age")
    )
    weekday_medians = daily_totals.groupBy("weekday").agg(
        _recency_weighted_median("users").alias("users")
    )
    intraday_profile = (
        hourly_totals.groupBy(hour_of_day)
        .agg(F.sum(F.col("users") * _decay(TRAFFIC_HALF_LIFE_HOURS)).alias("users"))
        .withColumn("share", F.col("users") / F.sum("users").over(Window.partitionBy()))
        .drop("users")
    )
    traffic = (
        F.coalesce("users", _total(daily_totals, _recency_weighted_median("users")))
        * F.col("share")
        * _total(
            hourly_totals, _recency_weighted_median(F.col("clicks") / F.col("users"))
        )
    )
    forecast_hours = hourly_totals.sparkSession.range(
        first_hour, first_hour + hours, numPartitions=1
    ).toDF("hour")
    return (
        forecast_hours.select("hour", hour_of_day, weekday)
        .join(weekday_medians, "weekday", "left")
        .join(intraday_profile, "hour_of_day")
        .select("hour", traffic.alias("traffic"))
    )


def forecast_clicks(hourly: DataFrame, first_hour: int, hours: int) -> DataFrame:
    """Forecast clicks for ``hours`` hours from ``first_hour``, for each ad with earlier clicks."""
    history = hourly.where(F.col("hour") < first_hour)
    # Measure age from the last hour with clicks, so a long gap can't underflow all weights to 0.
    ((last_hour,),) = history.agg(F.zeroifnull(F.max("hour"))).collect()
    history = history.withColumn("age", last_hour - F.col("hour"))
    weight = F.col("users") * _decay(SHARE_HALF_LIFE_HOURS)
    ad_weights = history.groupBy("ad_id").agg(F.sum(weight).alias("weight"))
    forecast_hours = F.sequence(
        F.lit(first_hour).cast("long"), F.lit(first_hour + hours - 1)
    )
    return (
        ad_weights.select(
            "ad_id",
            (F.col("weight") / _total(ad_weights, F.sum("weight"))).alias("share"),
        )
        .withColumn("hour", F.explode(forecast_hours))
        .join(_expected_traffic(history, first_hour, hours), "hour", "left")
        .select(
            "ad_id",
            "hour",
            F.zeroifnull(F.col("share") * F.col("traffic")).alias("forecast"),
        )
    )


def ad_click_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = DEFAULT_CUTOFF,
    hours: int = 6 * DAY_HOURS,
    destination: str | None = None,
) -> DataFrame:
    """Forecast each ad's hourly clicks starting at the hour of ``cutoff``, for budget pacing.

    The quality report compares the forecast's RMSE with two baselines: always predicting zero, and
    a seasonal naive forecast that repeats the previous week.
    """
    join_keys = ["ad_id", "hour"]
    hourly = materialize(hourly_clicks(read_clicks(spark, data_dir)))
    previous_week = hourly.select(
        "ad_id",
        (F.col("hour") + WEEK_HOURS).alias("hour"),
        F.col("clicks").alias("week_before"),
    )
    forecast_with_actuals = materialize(
        forecast_clicks(hourly, int(cutoff.timestamp()) // HOUR, hours)
        .join(
            hourly.select(*join_keys, F.col("clicks").alias("actual_count")),
            join_keys,
            "left",
        )
        .join(previous_week, join_keys, "left")
        .fillna(0)
    )
    rmse_exprs = (
        _rmse(F.col("forecast")).alias("error"),
        _rmse(F.lit(0)).alias("zero_error"),
        _rmse(F.col("week_before")).alias("week_before_error"),
    )
    report_quality(
        open_folder(spark, destination), MODEL, forecast_with_actuals.agg(*rmse_exprs)
    )
    click_hour = F.timestamp_seconds(F.col("hour") * HOUR).alias("click_hour")
    return forecast_with_actuals.select("ad_id", click_hour, "actual_count", "forecast")

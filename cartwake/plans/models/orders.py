"""Order propensity scoring from the first actions of a session."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.functions.actions import action_type, is_order
from cartwake.functions.users import age_band, known_gender
from cartwake.operators.classifier import (
    fit_categorical_classifier,
    evaluate_auc,
    with_score,
)
from cartwake.operators.ranking import RANK, top_n_per_group
from cartwake.plans.facts import SESSION_ORDER, session_rows
from cartwake.plans.models.evaluation import DEFAULT_CUTOFF, report_quality
from cartwake.plans.reports import PURCHASE_PATH
from cartwake.sinks.destinations import open_folder
from cartwake.sources.tables import ACTIONS, USERS, read_table
from cartwake.workspace import materialize

MODEL = "order_propensity"
OPENING_ROWS = 3

_NON_FEATURE_COLUMNS = ("session_id", "started_at", "ordered_later")


def build_session_features(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Build categorical features from each session's first three actions and user demographics.

    The ``ordered_later`` label indicates whether an order follows those actions.
    """
    search_or_view = F.when(F.col("search_keyword").isNotNull(), "search").otherwise(
        "view"
    )
    activity = F.coalesce(action_type(), search_or_view).alias("activity")
    session_actions = session_rows(actions, "user_id", "page_id", activity).distinct()
    sort_key = F.struct(*SESSION_ORDER)
    positions = range(1, OPENING_ROWS + 1)
    session_features = {
        f"{column}_{position}": F.max(F.when(F.col(RANK) == position, F.col(column)))
        for column in ("page_id", "activity")
        for position in positions
    } | {
        "clicks": F.count_if(F.col("activity") == "click"),
        "views": F.count_if(F.col("activity") == "view"),
        "on_path": F.count_if(F.col("page_id").isin(*PURCHASE_PATH)),
    }
    session_prefixes = (
        top_n_per_group(session_actions, ["session_id"], SESSION_ORDER, OPENING_ROWS)
        .groupBy("session_id")
        .agg(
            F.min("action_time").alias("started_at"),
            F.max(F.when(F.col(RANK) == OPENING_ROWS, sort_key)).alias("opening_end"),
            F.max_by(
                "user_id", F.when(F.col("user_id").isNotNull(), F.col(RANK))
            ).alias("user_id"),
            *(feature.alias(name) for name, feature in session_features.items()),
        )
        .where(F.col("opening_end").isNotNull())
    )
    last_orders = (
        session_rows(actions.where(is_order()))
        .groupBy("session_id")
        .agg(F.max(sort_key).alias("last_order"))
    )
    all_features = {name: F.col(name) for name in session_features} | {
        "age_band": age_band(),
        "gender": known_gender(),
    }
    return (
        session_prefixes.join(last_orders, "session_id", "left")
        .join(users, "user_id", "left")
        .select(
            "session_id",
            "started_at",
            (F.col("last_order") > F.col("opening_end"))
            .eqNullSafe(True)
            .alias("ordered_later"),
            *(
                F.ifnull(feature.cast("string"), F.lit("")).alias(name)
                for name, feature in all_features.items()
            ),
        )
    )


def session_order_propensity(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = DEFAULT_CUTOFF,
    destination: str | None = None,
) -> DataFrame:
    """Train on sessions started before ``cutoff`` and predict order probability for the rest."""
    sink = open_folder(spark, destination)
    sessions = materialize(
        build_session_features(
            read_table(spark, data_dir, ACTIONS), read_table(spark, data_dir, USERS)
        )
    )
    feature_columns = [
        column for column in sessions.columns if column not in _NON_FEATURE_COLUMNS
    ]
    is_training = F.col("started_at") < cutoff
    model = fit_categorical_classifier(
        sessions.where(is_training), feature_columns, "ordered_later"
    )
    model.write().overwrite().save(sink.path(MODEL))

    scored = with_score(
        sessions.where(~is_training), PipelineModel.load(sink.path(MODEL))
    )
    report_quality(sink, MODEL, evaluate_auc(scored, "ordered_later"))
    return scored.select("session_id", "ordered_later", "score")

"""Category prediction for search queries, trained on the clicks that follow searches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.functions.actions import is_click
from cartwake.operators.joins import lookup_join
from cartwake.plans.behaviour.search import normalized_keyword
from cartwake.plans.facts import session_timeline
from cartwake.plans.models.evaluation import DEFAULT_CUTOFF, report_quality
from cartwake.sinks.destinations import open_folder
from cartwake.sources.tables import ACTIONS, read_table
from cartwake.workspace import materialize

MODEL = "keyword_category_model"
# Voting weight per feature type. Character trigrams ("triple") match misspelt words, and the bias
# feature ("any"), present in every query, is the fallback when no other feature matches.
FEATURE_WEIGHTS = {"text": 1_000_000, "word": 1_000_000, "triple": 50_000, "any": 1_000}


def search_examples(actions: DataFrame) -> DataFrame:
    """Return searches immediately followed by a click, labelled with the clicked category."""
    keyword = F.when(~is_click(), F.col("search_keyword")).alias("search_keyword")
    category = F.when(is_click(), F.col("click_category_id")).alias("category")
    return (
        session_timeline(actions, keyword, category, look_ahead=["category"])
        .frame()
        .where((F.trim("search_keyword") != "") & F.col("next.category").isNotNull())
        .withColumn("clicked_category_id", F.col("next.category"))
        .select("action_id", "action_time", "search_keyword", "clicked_category_id")
    )


def _explode_text_features(queries: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per distinct feature type (``kind``) and value (``clue``)."""
    text = F.col("text")
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    features = {
        "text": F.array(text),
        "word": F.regexp_extract_all(text, F.lit(r"([\p{L}\p{M}\p{N}]+)")),
        "triple": F.regexp_extract_all(padded, F.lit(r"(?=(.\S.))")),
        "any": F.array(F.lit("")),
    }
    return (
        queries.withColumns({f"_{kind}": expr for kind, expr in features.items()})
        .unpivot(
            queries.columns,
            [F.col(f"_{kind}").alias(kind) for kind in features],
            "kind",
            "clues",
        )
        .select(
            *queries.columns, "kind", F.explode(F.array_distinct("clues")).alias("clue")
        )
    )


def fit_keyword_model(examples: DataFrame) -> DataFrame:
    """Compute the weight (``votes``) of each observed feature and category pair.

    Weights are proportional to the square of the category's smoothed share, which downweights
    ambiguous and rare features. They are integers, so sums don't depend on row order.
    """
    feature_keys = ["kind", "clue"]
    query_counts = examples.groupBy(
        normalized_keyword().alias("text"),
        F.col("clicked_category_id").alias("category_id"),
    ).count()
    counts = materialize(
        _explode_text_features(query_counts)
        .groupBy(*feature_keys, "category_id")
        .agg(F.sum("count").alias("count"))
    )
    totals = counts.groupBy(*feature_keys).agg(F.sum("count").alias("total"))
    feature_weight = F.coalesce(
        *(
            F.when(F.col("kind") == kind, weight)
            for kind, weight in FEATURE_WEIGHTS.items()
        )
    )
    votes = F.ceil(feature_weight * (F.col("count") / (F.col("total") + 1)) ** 2)
    return lookup_join(counts, totals, feature_keys).select(
        *feature_keys, "category_id", votes.alias("votes")
    )


def predict_categories(searches: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_category_id``, scoring each distinct normalized ``search_keyword`` once."""
    with_text = searches.withColumn("text", normalized_keyword())
    top_category = F.min_by("category_id", F.struct(-F.col("votes"), "category_id"))
    predictions = (
        lookup_join(
            _explode_text_features(with_text.select("text").distinct()),
            model,
            ["kind", "clue"],
        )
        .groupBy("text", "category_id")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("text")
        .agg(top_category.alias("predicted_category_id"))
    )
    return lookup_join(with_text, predictions, ["text"], "left").drop("text")


def keyword_category_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = DEFAULT_CUTOFF,
    destination: str | None = None,
) -> DataFrame:
    """Train on searches before ``cutoff`` and predict the clicked category for the rest."""
    sink = open_folder(spark, destination)
    examples = materialize(search_examples(read_table(spark, data_dir, ACTIONS)))
    is_training = F.col("action_time") < cutoff
    model = sink.recreate(MODEL, fit_keyword_model(examples.where(is_training)))
    held_out = examples.where(~is_training).drop("action_time")
    predictions = materialize(predict_categories(held_out, model))
    is_correct = F.col("predicted_category_id") == F.col("clicked_category_id")
    report_quality(
        sink, MODEL, predictions.agg(F.avg(is_correct.cast("int")).alias("accuracy"))
    )
    return predictions

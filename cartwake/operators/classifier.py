"""Binary classifiers that handle degenerate training data, with ROC AUC evaluation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwake.workspace import cached

NUM_HASHED_FEATURES = 1 << 13
# Convergence threshold for relative loss improvement. The iteration limit only ensures termination.
TOLERANCE = 1e-6
ITERATION_LIMIT = 10_000
# Floating-point sums depend on the order in which tasks finish; rounding hides that noise.
SCORE_DECIMALS = 5


def fit_categorical_classifier(
    df: DataFrame,
    feature_columns: Sequence[str],
    label_column: str,
    l2_penalty: float = 10.0,
) -> PipelineModel:
    """Fit logistic regression on hashed features. ``l2_penalty`` shrinks rare values' weights."""
    encoder = FeatureHasher(
        inputCols=list(feature_columns),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    return _fit(
        df.select(*feature_columns, label_column),
        encoder,
        label_column,
        l2_penalty,
        standardization=False,
    )


def fit_numeric_classifier(
    df: DataFrame,
    feature_columns: Sequence[str],
    label_column: str,
    l2_penalty: float = 2.0,
) -> PipelineModel:
    """Fit logistic regression on numeric features, standardizing them during training."""
    encoder = VectorAssembler(inputCols=list(feature_columns), outputCol="features")
    return _fit(
        df.select(*feature_columns, label_column),
        encoder,
        label_column,
        l2_penalty,
        standardization=True,
    )


def _fit(
    df: DataFrame,
    encoder: Transformer,
    label_column: str,
    l2_penalty: float,
    standardization: bool,
) -> PipelineModel:
    """Fit logistic regression, falling back to a constant model if either class is missing."""
    with cached(
        df.withColumn(label_column, F.col(label_column).cast("double"))
    ) as training_df:
        row_count, positive_count = training_df.agg(
            F.count("*"), F.count_if(F.col(label_column) == 1)
        ).first()
        if positive_count in (0, row_count):
            constant_sql = (
                f"SELECT *, double({int(positive_count > 0)}) AS score FROM __THIS__"
            )
            return PipelineModel([SQLTransformer(statement=constant_sql)])
        estimator = LogisticRegression(
            labelCol=label_column,
            regParam=l2_penalty / row_count,
            standardization=standardization,
            tol=TOLERANCE,
            maxIter=ITERATION_LIMIT,
        )
        model = estimator.fit(encoder.transform(training_df))
        if model.summary.totalIterations >= ITERATION_LIMIT:
            raise ArithmeticError(
                f"the fit did not converge in {ITERATION_LIMIT} iterations"
            )
        return PipelineModel([encoder, model])


def with_score(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the predicted probability of the positive class as ``score``."""
    predictions = model.transform(df)
    score = (
        F.col("score")
        if "score" in predictions.columns
        else vector_to_array("probability")[1]
    )
    return predictions.select(
        *df.columns, F.round(score, SCORE_DECIMALS).alias("score")
    )


def evaluate_auc(predictions: DataFrame, label_column: str) -> DataFrame:
    """Return one row with the row count, positive count and area under the ROC curve.

    Only the distinct rounded scores are sorted. The AUC is null if either class is missing.
    """
    positives, negatives = F.col("yes"), F.col("no")
    negatives_below = F.sum(negatives).over(Window.orderBy("score")) - negatives / 2
    return (
        predictions.groupBy(F.round("score", SCORE_DECIMALS).alias("score"))
        .agg(
            F.count_if(label_column).alias("yes"),
            F.count_if(~F.col(label_column)).alias("no"),
        )
        .withColumn("beaten", negatives_below)
        .agg(
            F.zeroifnull(F.sum(positives + negatives)).alias("row_count"),
            F.zeroifnull(F.sum(positives)).alias("positive_count"),
            F.try_divide(
                F.try_divide(F.sum(positives * F.col("beaten")), F.sum(positives)),
                F.sum(negatives),
            ).alias("area_under_roc"),
        )
    )

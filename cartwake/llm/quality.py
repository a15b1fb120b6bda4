"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training needs
only aggregates whose size is independent of the row count. Every labelled row is used.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.llm.calibration import IsotonicCalibrator
from cartwake.llm.columns import null_to_empty, with_working_columns
from cartwake.llm.exchange import sum_over_batches
from cartwake.llm.text_statistics import STATISTICS, compute_text_statistics
from cartwake.operators.joins import lookup_join
from cartwake.workspace import materialize_with_metrics, distribute_package

NUM_FEATURES = 384
NUM_FOLDS = 4
MIN_SCORE = 0.7
# Bins per unit and clipping bounds used to aggregate raw scores for calibration.
_STEPS, _LOWEST, _HIGHEST = 500, -1.0, 2.0
# Clip z-scores to this magnitude; more extreme values add no information.
_MAX_Z_SCORE = 6.0
_MIN_STDDEV = 0.02


class RandomFourierFeatures(NamedTuple):
    """Maps statistics to features whose inner products approximate a Gaussian kernel."""

    centre: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = ((statistics - self.centre) / self.spread).clip(
            -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        angles = z_scores @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


class QualityModel(NamedTuple):
    """A fitted classifier, a few kilobytes in size.

    It has no intercept, so out-of-distribution texts score low.
    """

    features: RandomFourierFeatures
    weights: np.ndarray
    calibration: IsotonicCalibrator

    def scores(self, texts: pa.Array) -> np.ndarray:
        statistics = compute_text_statistics(texts)
        has_words = statistics[:, STATISTICS.index("log_words")] > 0
        return self.calibration(self.features(statistics) @ self.weights) * has_words


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    features: int = NUM_FEATURES,
    bandwidth: float = 4.0,
    ridge: float = 0.01,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Train on the documents whose id is labelled 0 (low quality) or 1 (high quality).

    The normal equations are summed per partition and per fold. Out-of-fold scores then calibrate
    the model fitted on all folds. Identical texts are assigned to the same fold.
    ``bandwidth`` is the kernel width in standard deviations of the statistics.

    Null ids and other label values are ignored, and multiple labels for one id are averaged. Null
    text is treated as empty. With no labelled documents, the model predicts 0.5.
    """
    distribute_package(docs.sparkSession)
    label = F.col(label_column).cast("double")
    labels_by_id = labels.where(label.isin(0, 1)).groupBy(F.col(id_column).alias("id"))
    statistics = F.arrow_udf(_compute_statistics_array, "array<double>")(
        null_to_empty(text_column)
    )
    doc_stats = docs.select(
        F.col(id_column).alias("id"), statistics.alias("statistics")
    )
    stat_columns = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    examples, moments = materialize_with_metrics(
        lookup_join(
            doc_stats, labels_by_id.agg(F.avg(label).alias("label")), ["id"]
        ).select(
            "statistics",
            "label",
            F.pmod(F.hash("statistics"), F.lit(NUM_FOLDS)).alias("fold"),
        ),
        centre=F.array(*(F.zeroifnull(F.avg(column)) for column in stat_columns)),
        spread=F.array(
            *(
                F.greatest(F.stddev_pop(column), F.lit(_MIN_STDDEV))
                for column in stat_columns
            )
        ),
    )
    frequencies = np.random.default_rng(seed).normal(
        0, 1 / bandwidth, (len(stat_columns), features // 2)
    )
    feature_map = RandomFourierFeatures(
        np.array(moments["centre"]), np.array(moments["spread"]), frequencies
    )

    fold_equations = _build_normal_equations(examples, feature_map)
    total_equations = fold_equations.sum(axis=0)
    out_of_fold_weights = np.array(
        [_solve_ridge(total_equations - fold, ridge) for fold in fold_equations]
    )
    return QualityModel(
        feature_map,
        _solve_ridge(total_equations, ridge),
        _calibrate(examples, feature_map, out_of_fold_weights),
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = MIN_SCORE,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score`` (probability of high quality) and ``predicted`` (1 if at least ``min_score``).

    Scores depend only on the text, which is never truncated. Null, empty or blank texts score 0.
    Identical texts get identical scores, and empty input returns an empty result. No shuffle is
    required.
    """

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts).round(6))

    distribute_package(docs.sparkSession)
    rows, restore = with_working_columns(
        docs, score=score_texts(null_to_empty(text_column))
    )
    return restore(
        rows, score=F.col("score"), predicted=(F.col("score") >= min_score).cast("int")
    )


def _compute_statistics_array(texts: pa.Array) -> pa.Array:
    values = compute_text_statistics(texts)
    offsets = np.arange(0, values.size + 1, len(STATISTICS), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, values.ravel())


def _to_statistics_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _build_normal_equations(
    examples: DataFrame, feature_map: RandomFourierFeatures
) -> np.ndarray:
    """Return the augmented matrix ``[Z'Z | Z'y]`` for each fold."""
    num_features = 2 * feature_map.frequencies.shape[1]

    def compute_partial_sums(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        rows = np.column_stack(
            [
                feature_map(_to_statistics_matrix(batch["statistics"])),
                batch["label"].to_numpy(),
            ]
        )
        folds = (rows[batch["fold"].to_numpy() == fold] for fold in range(NUM_FOLDS))
        yield np.array([fold[:, :-1].T @ fold for fold in folds])

    return sum_over_batches(
        examples, compute_partial_sums, (NUM_FOLDS, num_features, num_features + 1)
    )


def _solve_ridge(equations: np.ndarray, ridge: float) -> np.ndarray:
    """Solve for the ridge weights by Gauss-Jordan elimination.

    The matrix is positive definite, so no pivoting is needed. LAPACK's solver is avoided because
    its thread pool can deadlock after a fork.
    """
    augmented = equations + ridge * np.eye(*equations.shape)
    for i in range(len(augmented)):
        pivot_row = augmented[i, i:] / augmented[i, i]
        augmented[:, i:] -= np.outer(augmented[:, i], pivot_row)
        augmented[i, i:] = pivot_row
    return augmented[:, -1]


def _calibrate(
    examples: DataFrame, feature_map: RandomFourierFeatures, weights: np.ndarray
) -> IsotonicCalibrator:
    @F.arrow_udf("double")
    def compute_raw_scores(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        scores = np.einsum(
            "ij,ij->i",
            feature_map(_to_statistics_matrix(statistics)),
            weights[folds.to_numpy()],
        )
        return pa.array(np.round(scores.clip(_LOWEST, _HIGHEST) * _STEPS) / _STEPS)

    scored = examples.select(
        compute_raw_scores("statistics", "fold").alias("score"), "label"
    )
    return IsotonicCalibrator.fit(
        scored.groupBy("score").agg(F.sum("label"), F.count("*")).collect()
    )

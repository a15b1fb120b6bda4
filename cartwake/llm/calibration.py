"""Probability calibration of raw model scores using isotonic regression."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np


class IsotonicCalibrator(NamedTuple):
    """A non-decreasing, piecewise-linear mapping from scores to probabilities."""

    scores: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls, score_counts: Iterable[tuple[float, float, float]]
    ) -> IsotonicCalibrator:
        """Fit with the pool adjacent violators algorithm (PAVA).

        ``score_counts`` has one ``(score, positives, total)`` tuple per distinct score. If it is
        empty, every score maps to 0.5.
        """
        blocks: list[tuple[float, float, float, float]] = []
        for score, positives, total in sorted(score_counts):
            min_score = score
            while blocks and blocks[-1][2] * total >= positives * blocks[-1][3]:
                min_score, _, prev_positives, prev_total = blocks.pop()
                positives = positives + prev_positives
                total = total + prev_total
            blocks.append((min_score, score, positives, total))
        table = np.array(blocks or [(0, 0, 1, 2)], float)
        return cls(table[:, :2].ravel(), np.repeat(table[:, 2] / table[:, 3], 2))

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities)

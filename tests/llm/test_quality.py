from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cartwake.llm.calibration import IsotonicCalibrator
from cartwake.llm.jobs import read_corpus_table, report_quality_scores
from cartwake.llm.quality import RandomFourierFeatures, fit_quality_model, score_quality
from cartwake.llm.text_statistics import STATISTICS, compute_text_statistics
from cartwake.operators.frames import create_literal_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    random_text,
    records,
    with_extra_columns,
)

LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def test_computes_statistics_for_short_text():
    stats = compute_text_statistics(pa.array(["", "go go No\n\n#1\n#1"]))
    assert np.isfinite(stats).all()
    actual = dict(zip(STATISTICS, stats[1], strict=True))
    expected = {
        "capitals": 1 / 15,
        "symbols": 2 / 15,
        "distinct_words": 3 / 5,
        "commonest_word": 2 / 5,
        "stuttered_words": 2 / 5,
        "repeated_lines": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    features = RandomFourierFeatures(
        np.zeros(3), np.ones(3), rng.normal(0, 1 / 2, (3, 5000))
    )(points)
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 2**2))
    assert np.abs(features @ features.T - kernel).max() < 0.05


def test_isotonic_regression_pools_violators_by_weight():
    calibrator = IsotonicCalibrator.fit([(3, 1, 3), (1, 0, 2), (2, 1, 1), (4, 2, 2)])
    assert calibrator(np.array([0, 1, 1.5, 2, 3, 4, 9])).tolist() == [
        0,
        0,
        0.25,
        0.5,
        0.5,
        1,
        1,
    ]


def test_handles_edge_case_rows(spark):
    rng = Random(1)
    # Low-quality examples are synthetic: prose with its spaces replaced by symbols.
    texts = [random_text(rng, rng.randint(20, 4000)) for _ in range(120)]
    rows = [
        (doc_id, text if doc_id % 2 else text.replace(" ", " ### "))
        for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(120)] + [
        (1, 1),
        (None, 0),
        (3, None),
        (5, 7),
        (999, 0),
    ]
    model = fit_quality_model(
        documents(spark, [*rows, (None, None)]),
        create_literal_df(spark, labels, LABEL_SCHEMA),
    )

    clean_text = random_text(rng, 900)
    text_with_noisy_suffix = clean_text + " ### x" * 200_000
    docs = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, clean_text),
        (4, clean_text),
        (None, clean_text),
        (5, text_with_noisy_suffix),
    ]
    actual = records(
        score_quality(
            with_extra_columns(documents(spark, docs), "label", "score"), model
        )
    )
    assert [row["predicted"] for row in actual] == [0, 0, 0, 1, 1, 1, 0]
    assert [row["score"] for row in actual[:3]] == [0, 0, 0]
    assert_extra_columns_preserved(actual, "label")
    assert records(score_quality(documents(spark, []), model)) == []


def test_score_defaults_to_one_half_without_labels(spark):
    model = fit_quality_model(
        documents(spark, []), create_literal_df(spark, [], LABEL_SCHEMA)
    )
    assert (
        score_quality(documents(spark, [(1, "some text")]), model).first().score == 0.5
    )


def test_held_out_accuracy_and_calibration(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    scores = report_quality_scores(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    held_out = records(scores.where("held_out"))
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row["predicted"] == label
                    for row in held_out
                    if row["quality"] == label
                ]
            )
            > 0.9
        )
    assert np.mean([(row["score"] - row["quality"]) ** 2 for row in held_out]) < 0.03

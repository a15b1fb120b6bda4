"""PII detection and redaction.

Four strict formats are always redacted. For other PII, permissive patterns generate overlapping
candidate spans, boosted trees score them on format and context, and calibrated thresholds select
which to redact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.llm.arrays import iter_text_slices
from cartwake.llm.boosting import BoostedTrees
from cartwake.llm.calibration import IsotonicCalibrator
from cartwake.llm.columns import sanitize_utf8, with_working_columns
from cartwake.llm.pii_candidates import (
    STRICT_TRIGGER_PATTERN,
    FEATURE_COUNT,
    CANDIDATE_GENERATORS,
    PII_KINDS,
    Span,
    find_strict_spans,
    generate_candidates,
)
from cartwake.llm.pii_examples import SPANS_ARROW_TYPE
from cartwake.workspace import distribute_package

MAX_EXAMPLES = 200_000
TARGET_PRECISION = 0.97
_SPANS_SCHEMA = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
_ANY_TRIGGER_PATTERN = "|".join(
    [STRICT_TRIGGER_PATTERN, *(generator.trigger for generator in CANDIDATE_GENERATORS)]
)


class SpanModel(NamedTuple):
    """Span classifier. A candidate is redacted if its probability meets its kind's threshold."""

    trees: BoostedTrees
    calibration: IsotonicCalibrator
    thresholds: dict[str, float]


def fit_span_model(
    annotated: DataFrame,
    *,
    precision: float = TARGET_PRECISION,
    max_examples: int = MAX_EXAMPLES,
) -> SpanModel:
    """Train on rows of ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``).

    Candidates are generated and aggregated by feature vector on the executors. A random sample of
    at most ``max_examples`` aggregated rows is collected for training. A quarter of the texts is
    held out to calibrate the scores and to pick, per kind, the lowest threshold of at least 0.5
    that meets the target ``precision``. A kind with no held-out examples is never selected.
    """

    def label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            true_spans = [
                {Span(**span) for span in spans or ()}
                for spans in batch["spans"].to_pylist()
            ]
            held_out = batch["held_out"].to_pylist()
            examples = [
                (span.kind, features, held_out[row], span in true_spans[row])
                for row, span, features in _iter_candidates(batch["text"])
            ]
            if examples:
                names = ["kind", "features", "held_out", "is_true"]
                yield pa.record_batch(
                    list(map(list, zip(*examples, strict=True))), names
                )

    distribute_package(annotated.sparkSession)
    text = sanitize_utf8("text")
    texts = annotated.select(
        text, F.array_compact("spans"), F.pmod(F.hash(text), F.lit(4)) == 0
    )
    label_counts = (
        texts.toDF("text", "spans", "held_out")
        .mapInArrow(
            label_candidates,
            "kind STRING, features BINARY, held_out BOOLEAN, is_true BOOLEAN",
        )
        .groupBy("kind", "features", "held_out")
        .agg(F.count_if("is_true").alias("positives"), F.count("*").alias("count"))
        .orderBy(F.xxhash64("features", "held_out"))
        .limit(max_examples)
        .toArrow()
    )
    kinds, features, held_out, positives, counts = (
        column.to_numpy() for column in label_counts.columns
    )
    feature_matrix = _to_feature_matrix(features)
    trees = BoostedTrees.fit(
        feature_matrix[~held_out], positives[~held_out], counts[~held_out]
    )

    kinds, positives, counts = kinds[held_out], positives[held_out], counts[held_out]
    scores, score_index = np.unique(
        trees(feature_matrix[held_out]), return_inverse=True
    )
    counts_by_score = zip(
        scores,
        np.bincount(score_index, positives),
        np.bincount(score_index, counts),
        strict=True,
    )
    calibration = IsotonicCalibrator.fit(counts_by_score)
    holdout_stats = np.column_stack(
        [calibration(scores)[score_index], positives, counts]
    )
    thresholds = {
        kind: _select_threshold(holdout_stats[kinds == kind], precision)
        for kind in PII_KINDS
    }
    return SpanModel(trees, calibration, thresholds)


def find_pii(
    docs: DataFrame, model: SpanModel, *, text_column: str = "text"
) -> DataFrame:
    """Add PII ``spans`` and the ``redacted`` text, with each span replaced by a tag.

    Spans have a ``kind``, a ``start`` and an exclusive ``end`` in code points, and are sorted by
    start, then kind. Every valid email, ip, card and phone match is included, and these may
    overlap. The model adds non-overlapping spans of other kinds, highest probability first.

    Texts are never truncated, and null text is treated as empty. Duplicate rows get the same spans,
    and empty input returns an empty result. No shuffle is required.
    """

    @F.arrow_udf(_SPANS_SCHEMA)
    def detect_spans(texts: pa.Array) -> pa.Array:
        spans = [[] for _ in range(len(texts))]
        for chunk in iter_text_slices(texts):
            row_indices = chunk.start + _find_matching_rows(
                texts[chunk], _ANY_TRIGGER_PATTERN
            )
            for row, row_spans in zip(
                row_indices, _select_spans(texts.take(row_indices), model), strict=True
            ):
                spans[row] = row_spans
        return pa.array(spans, SPANS_ARROW_TYPE)

    distribute_package(docs.sparkSession)
    text = sanitize_utf8(text_column)
    rows, restore = with_working_columns(docs, text=text, spans=detect_spans(text))
    redacted = F.arrow_udf(_redact, "string")("text", "spans")
    return restore(rows, spans=F.col("spans"), redacted=redacted)


def _find_matching_rows(texts: pa.Array, pattern: str) -> np.ndarray:
    return np.flatnonzero(
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    )


def _iter_candidates(texts: pa.Array) -> Iterator[tuple[int, Span, bytes]]:
    for index, generator in enumerate(CANDIDATE_GENERATORS):
        for row in _find_matching_rows(texts, generator.trigger).tolist():
            yield from (
                (row, *candidate)
                for candidate in generate_candidates(texts[row].as_py(), index)
            )


def _to_feature_matrix(features: Iterator[bytes] | np.ndarray) -> np.ndarray:
    return np.frombuffer(b"".join(features), np.uint8).reshape(-1, FEATURE_COUNT)


def _select_threshold(holdout_stats: np.ndarray, precision: float) -> float:
    probabilities, positives, counts = holdout_stats.T
    for threshold in (0.5, *np.unique(probabilities[probabilities > 0.5])):
        is_selected = probabilities >= threshold
        if (
            is_selected.any()
            and positives[is_selected].sum() >= precision * counts[is_selected].sum()
        ):
            return float(threshold)
    return np.inf


def _select_spans(texts: pa.Array, model: SpanModel) -> list[list[Span]]:
    strings = texts.to_pylist()
    selected = [list(find_strict_spans(text)) for text in strings]
    coverage_masks = [np.zeros(len(text), bool) for text in strings]
    for covered, spans in zip(coverage_masks, selected, strict=True):
        for _, start, end in spans:
            covered[start:end] = True

    candidates = list(_iter_candidates(texts))
    probabilities = model.calibration(
        model.trees(_to_feature_matrix(features for _, _, features in candidates))
    )
    lengths = np.array([span.end - span.start for _, span, _ in candidates])
    for index in np.lexsort((-lengths, -probabilities)):
        row, span, _ = candidates[index]
        covered = coverage_masks[row][span.start : span.end]
        if probabilities[index] >= model.thresholds[span.kind] and not covered.any():
            covered[:] = True
            selected[row].append(span)
    return [
        sorted(spans, key=lambda span: (span.start, PII_KINDS.index(span.kind)))
        for spans in selected
    ]


def _redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def redact_text(text: pa.Scalar, spans: pa.Scalar) -> str:
        original, parts, offset = text.as_py(), [], 0
        for span in spans.as_py():
            if span["start"] >= offset:
                parts += [original[offset : span["start"]], f"[{span['kind'].upper()}]"]
            offset = max(offset, span["end"])
        return "".join([*parts, original[offset:]])

    return pa.array(map(redact_text, texts, spans), pa.string(), size=len(texts))

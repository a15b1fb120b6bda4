"""All addresses, numbers and credentials in these tests are synthetic."""

from __future__ import annotations

import hashlib
import re
from random import Random

import numpy as np
import pytest

from cartwake.llm.boosting import BoostedTrees
from cartwake.llm.jobs import read_corpus_table, report_pii_spans
from cartwake.llm.pii import find_pii, fit_span_model
from cartwake.llm.pii_candidates import find_strict_spans
from cartwake.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    records,
    with_extra_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        return 14 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_pii_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def test_linear_time_patterns_match_reference_patterns():
    rng = Random(1)
    tokens = [
        "a",
        "_",
        "@",
        "b.c",
        ".",
        ".",
        "1",
        "0255",
        "256",
        "4111",
        "1.2.",
        "+1",
        " ",
        "-",
        "(",
        "é",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(tokens, [rng.random() ** 3 for _ in tokens], k=16))
        assert list(find_strict_spans(text)) == reference_pii_spans(text), text


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).integers(0, 10, (2000, 4))
    labels = (features[:, 0] > 6) ^ (features[:, 2] > 3)
    trees = BoostedTrees.fit(features[:1500], labels[:1500], np.ones(1500))
    assert ((trees(features[1500:]) > 0) == labels[1500:]).all()


def test_precision_and_recall_on_unseen_examples(spark, model):
    examples = generate_synthetic_examples(spark, 3000, seed=7).withColumnRenamed(
        "spans", "truth"
    )
    rows = records(find_pii(examples, model))
    predicted, labels = (
        np.array([bool(row[name]) for row in rows]) for name in ("spans", "truth")
    )
    assert labels[predicted].mean() > 0.95
    assert predicted[labels].mean() > 0.95


def test_redacts_based_on_format_and_context(spark, model):
    redactions = {
        "😀 write to jo.doe@mail.example or +1 (202) 555-0100.": "😀 write to [EMAIL] or [PHONE].",
        "paid with 4111 1111 1111 1111 from 10.0.0.255": "paid with [CARD] from [IP]",
        "she is jdoe [at] example [dot] org these days": "she is [MAILBOX] these days",
        "please call 2025550143 tonight": "please call [TELEPHONE] tonight",
        "try (202) 555-0143 instead": "try [TELEPHONE] instead",
        "his SSN is 900-12-3456, sadly": "his SSN is [IDENTITY], sadly",
        "she was born on 12 March 1984 in town": "she was born on [BIRTHDAY] in town",
        "send it to DE89 3704 0044 0532 0130 00 today": "send it to [ACCOUNT] today",
        "login with password=0a1b2c3d4e5f6a7b8c and go": "login with password=[SECRET] and go",
        "it reads 10.0.0.1@host.example here": "it reads [EMAIL] here",
    }
    non_pii_texts = [
        "your order 2025550143 has shipped",
        "the report was published 12 March 1984 in town",
        "see commit 0a1b2c3d4e5f6a7b8c9d0a1b2c3d4e5f6a7b8c9d for more",
        "we met at noon. It ran 1939-1945, at 10:30:15, under version 4.0 and 1.2.3.400",
    ]
    expected = redactions | {text: text for text in non_pii_texts}
    actual = records(find_pii(documents(spark, enumerate(expected)), model))
    assert {row["text"]: row["redacted"] for row in actual} == expected


def test_handles_edge_case_rows(spark, model):
    long_text = "a" * 300_000 + " @ " + "1" * 300_000 + ".1.1.1 x@y.example"
    docs = documents(
        spark, [(1, None), (2, ""), (None, "a@b.c"), (None, "a@b.c"), (3, long_text)]
    )
    actual = records(find_pii(with_extra_columns(docs, "kind", "spans"), model))
    assert [row["redacted"] for row in actual] == [
        "",
        "",
        "[EMAIL]",
        "[EMAIL]",
        long_text[:-11] + "[EMAIL]",
    ]
    assert_extra_columns_preserved(actual, "kind")
    assert records(find_pii(documents(spark, []), model)) == []


def test_untrained_model_adds_no_spans(spark):
    untrained_model = fit_span_model(generate_synthetic_examples(spark, 0))
    docs = documents(spark, [(1, "call (202) 555-0143 or a@b.c")])
    assert (
        find_pii(docs, untrained_model).first().redacted
        == "call (202) 555-0143 or [EMAIL]"
    )


def test_report_on_sample_data(spark, sample):
    docs = read_corpus_table(spark, sample, "documents")
    actual = records(report_pii_spans(spark, sample).join(docs, "doc_id"))
    assert any(row["n_email"] for row in actual)
    for row in actual:
        spans = sorted(reference_pii_spans(row["text"]), key=lambda span: span[1])
        serialized = ["{}:{}:{}".format(*span) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert [
            span for span in row["spans"].split(",") if span and "secret" not in span
        ] == serialized
        for kind in REFERENCE_PATTERNS:
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)

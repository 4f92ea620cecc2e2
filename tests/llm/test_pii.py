"""Tests for PII detection. All names, addresses, numbers and keys are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from cartlake.llm import pii
from cartlake.llm.weak_labels import fit_vote_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    generate_text,
    uses_python_workers,
)


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    weighted = (
        digit * (i % 2 + 1) for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return sum(sum(divmod(product, 10)) for product in weighted) % 10 == 0


BASELINE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        "[0-9]([ -]?[0-9])+",
        lambda v: 13 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_baseline_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASELINE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_base_spans_match_regex_baseline(spark):
    rng = random.Random(3)
    parts = [
        *"😀é@._-+() \n",
        "a",
        "x@y.z",
        "1.2",
        "255",
        "0256",
        "007",
        "4111 1111",
        "1111",
        "+44",
    ]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(400)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "0.00.000.0255",
        "4111111111111111",
    ]
    texts += ["😀 me@home.example +1 (202) 555-0143\n" * 1500]
    result_df = pii.find_personal_data(documents(spark, list(enumerate(texts))))
    for doc_id, spans in result_df.collect():
        assert [span[:3] for span in spans if span.is_base] == find_baseline_spans(
            texts[doc_id]
        )
    assert {
        span[0] for text in texts[:400] for span in find_baseline_spans(text)
    } == set(BASELINE_RULES)


def test_labelers_add_spans_without_false_positives(spark):
    expected = {
        "Please call (202) 555-0143 today.": [("phone", "(202) 555-0143")],
        "Dial +1 (202) 555-0143 today.": [("phone", "+1 (202) 555-0143")],
        "SSN: 078-05-1120": [("national_id", "078-05-1120")],
        "Pay to GB82 WEST 1234 5698 7654 32.": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        'token = "0123456789abcdef01234567"': [("secret", "0123456789abcdef01234567")],
        "Dear Maria Example, and Mr Zork Blip.": [
            ("name", "Maria Example"),
            ("name", "Zork Blip"),
        ],
        "ann [at] post [dot] example": [("email", "ann [at] post [dot] example")],
        "They live at 12 Invented Street now.": [("address", "12 Invented Street")],
        "my visa card 4111 1111 1111 1112": [("card", "4111 1111 1111 1112")],
        "See commit 0123456789abcdef01234567.": [],
        "Your order 1234567890123 and ISBN 978-3-16-148410-0.": [],
        "The General Public License, version 3.400.1.2, of 2007-06-29.": [],
        "Anna Anna Anna went to the Marie Curie Institute.": [],
        generate_text(0, 200).title(): [],
    }
    texts = list(expected)
    result_rows = pii.find_personal_data(
        documents(spark, list(enumerate(texts)))
    ).collect()
    assert {
        texts[n]: [(span.kind, texts[n][span.start : span.end]) for span in spans]
        for n, spans in result_rows
    } == expected


def test_vote_model_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.8, 0.6, 0.6, 0.6])
    labels = rng.choice([-1, 1], (40_000, 1))
    votes = np.where(rng.random((len(labels), 5)) < accuracies, labels, -labels)
    votes *= rng.random(votes.shape) < 0.7
    feature = rng.random(labels.shape) < np.where(labels > 0, 0.8, 0.2)
    patterns, counts = np.unique(
        np.hstack([votes, feature]), axis=0, return_counts=True
    )
    model = fit_vote_model(
        patterns[:, :5], patterns[:, 5:], np.zeros(len(counts), bool), counts
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.03)
    predicted = np.sign(
        np.hstack([votes, feature, np.ones(labels.shape)]) @ model.weights
    )
    majority = np.where(votes.sum(axis=1) > 0, 1, -1)
    assert (predicted == labels[:, 0]).mean() > (majority == labels[:, 0]).mean() + 0.05


def test_handles_edge_case_rows_and_pathological_regex_inputs(spark):
    pathological_texts = [
        "a" * 200_000 + " @",
        "1 " * 100_000,
        "7" * 200_000,
        "Aa " * 20_000,
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(pathological_texts),
        (10, "a@b" + ".c" * 100_000),
    ]
    corpus_df = documents(spark, rows)
    result_df = pii.find_personal_data(corpus_df)
    span_counts = Counter((row.doc_id, len(row.spans)) for row in result_df.collect())
    assert span_counts == Counter((doc_id, int(doc_id == 10)) for doc_id, _ in rows)
    for df in (pii.propose_spans(corpus_df), result_df):
        assert not uses_python_workers(df) and "Exchange" not in get_physical_plan(df)


def test_handles_empty_input(spark):
    assert pii.find_personal_data(documents(spark, [])).collect() == []

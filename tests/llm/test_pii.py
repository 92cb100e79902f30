"""Tests for PII detection. All names, numbers, addresses and keys are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.brute_force import find_base_spans
from tests.llm.corpus import (
    create_documents_df,
    uses_python_worker,
    with_edge_case_rows,
)
from tiercast.llm.pii.detect import find_personal_data, train_span_classifiers
from tiercast.llm.pii.kinds import LEARNED_KINDS
from tiercast.llm.pii.labelers import LABELERS, FEATURE_PATTERNS
from tiercast.llm.pii.model import estimate_reliabilities, fit_span_classifier

PII_CASES = [
    ("secret", 'set token = "%s" first', "0a1b2c3d" * 5),
    ("local_phone", "😀 call me on %s.", "(202) 555-0143"),
    ("account_number", "my amex: %s", "3782 822463 10005"),
    ("iban", "pay to %s today", "DE89 3704 0044 0532 0130 00"),
    ("national_id", "SSN %s", "123-45-6789"),
    ("birth_date", "born on %s in town", "1980-02-29"),
    ("address", "they moved to %s last year", "12 Maple Street"),
    ("spelled_email", "write to %s please", "jo.doe at example dot com"),
    ("person", "Dear %s, thank you", "Jane Quibble"),
    ("person", "we met %s there", "Carlos García"),
]
NON_PII_TEXTS = [
    "fixed in commit " + "9f8e7d6c" * 5,
    "order 1234567890123 was released 2020-01-01",
    "under the General Public License, version 3",
    "Green Valley lies by the Long River",
]
EDGE_CASE_TEXTS = [
    "a@b.c@d.e a@b.c+x@y.z x@y. é@a.b",
    "1.2.3.4.5.6.7.8 256.1.1.1 0001.002.3.0255 99999999999999999999.1.1.1",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 and 4111111111111111 1 and +1 (202) 555-0143.",
    "+1234567 +12345678 +1234567890123456",
]


@pytest.fixture(scope="module")
def found(spark):
    rng = random.Random(1)
    fragments = [*"0123456789.. -+@()a\n😀", "4111111111111111", "10.0.", "b.c"]
    fuzz_texts = ["".join(rng.choices(fragments, k=80)) for _ in range(300)]
    texts = [
        *(form % value for _, form, value in PII_CASES),
        *NON_PII_TEXTS,
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
    ]
    docs_df = create_documents_df(spark, with_edge_case_rows(texts))
    result = find_personal_data(docs_df, train_span_classifiers(docs_df))
    assert result.columns == docs_df.columns and not uses_python_worker(result)
    rows = result.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        with_edge_case_rows(texts)
    )
    return {row.text: row.spans for row in rows}


def test_base_spans_match_brute_force(found):
    for text, spans in found.items():
        assert [
            (s.kind, s.start, s.end) for s in spans if not s.learned
        ] == find_base_spans(text), text


@pytest.mark.parametrize(("kind", "form", "value"), PII_CASES)
def test_classifier_detects_learned_kinds(found, kind, form, value):
    text = form % value
    assert [(s.kind, text[s.start : s.end]) for s in found[text]] == [(kind, value)]


def test_classifier_ignores_non_pii_and_base_span_substrings(found):
    assert [
        s
        for text in NON_PII_TEXTS + EDGE_CASE_TEXTS[2:3]
        for s in found[text]
        if s.learned
    ] == []


def test_handles_long_character_runs_and_many_spans(spark):
    texts = ["7" * 200_000, "a" * 200_000 + " @", "1 " * 100_000, "é a@b.cd " * 20_000]
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    rows = (
        find_personal_data(docs_df, train_span_classifiers(docs_df))
        .orderBy("doc_id")
        .collect()
    )
    assert [len(row.spans) for row in rows] == [0, 0, 0, 20_000]
    assert rows[3].spans[-1].end == len(texts[3]) - 1


def test_handles_empty_input(spark):
    docs_df = create_documents_df(spark, [])
    assert find_personal_data(docs_df, train_span_classifiers(docs_df)).count() == 0


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.75, 0.65])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(
        rng.random((50_000, 4)) < true_reliabilities, true_labels, -true_labels
    )
    votes *= rng.random(votes.shape) < 0.6
    estimated = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(estimated, true_reliabilities, atol=0.02)


def test_classifier_learns_features_not_used_by_labelers():
    feature_names = [*LABELERS, *FEATURE_PATTERNS]
    rows = [
        {"usual_form": 1, "cue": 1, "quoted": 1},
        {"harmless_cue": -1, "starts_line": 1},
    ]
    patterns = np.array(
        [[row.get(name, 0) for name in feature_names] for row in rows], float
    )
    classifier = fit_span_classifier(patterns, np.array([500.0, 500.0]), prior=0.25)
    weights = dict(zip(feature_names, classifier.weights))
    assert weights["quoted"] > weights["long"] == 0 > weights["starts_line"]


def test_gazetteer_extends_builtin_word_lists(spark):
    entries = [("person", "first", "ZORVA")] * 2 + [("person", "last", "quibblé")]
    entries += [
        ("address", "first", "green"),
        ("person", "last", None),
        (None, None, "valley"),
    ]
    gazetteer = spark.createDataFrame(entries, "kind string, place string, word string")
    names = ["Zorva Quibblé", "Carlos Quibblé", "Carlos García"]
    texts = [
        f"we met {name} there" for name in [*names, "Quibblé Zorva", "Green Valley"]
    ]
    docs_df = create_documents_df(spark, with_edge_case_rows(texts))
    classifiers = train_span_classifiers(docs_df, gazetteer)
    result = find_personal_data(docs_df, classifiers, gazetteer=gazetteer)
    assert result.columns == docs_df.columns and not uses_python_worker(result)
    rows = result.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        with_edge_case_rows(texts)
    )
    assert sorted(
        row.text[s.start : s.end] for row in rows for s in row.spans
    ) == sorted(names)


def test_trained_classifier_detects_name_missed_with_default_reliabilities(spark):
    training_texts = ['guest = "Carlos García"', "we saw Green Valley there"] * 200
    docs_df = create_documents_df(
        spark, list(enumerate(['guest = "Carlos Quibble"', *training_texts]))
    )
    trained = train_span_classifiers(docs_df)
    empty_training_data = np.zeros(
        (0, len(LABELERS) + len(FEATURE_PATTERNS))
    ), np.zeros(0)
    untrained = {
        kind.name: fit_span_classifier(*empty_training_data, kind.prior)
        for kind in LEARNED_KINDS
    }
    ambiguous_df = docs_df.filter("doc_id = 0")
    predictions = [
        find_personal_data(ambiguous_df, models).first().spans
        for models in (trained, untrained)
    ]
    assert [[s.kind for s in spans] for spans in predictions] == [["person"], []]

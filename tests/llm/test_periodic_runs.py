"""Test detection and collapsing of periodic word runs against a brute-force reference."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    random_text,
    with_edge_case_rows,
    random_words,
)
from tiercast.llm import periodic_runs
from tiercast.llm.periodic_runs import collapse_runs, find_runs, find_runs_in_batch


def repeated_words_strategy(units):
    segment_lists = st.lists(
        st.tuples(units, st.integers(1, 150)), min_size=1, max_size=3
    )
    return segment_lists.map(
        lambda segments: [word for unit, n in segments for word in (unit * n)[:n]]
    )


SHORT_TEXTS = st.lists(st.sampled_from("abc"), min_size=1, max_size=4)
NESTED_REPEATS = st.recursive(SHORT_TEXTS, repeated_words_strategy, max_leaves=8)


def collect_runs(word_lists, min_words=12):
    runs_per_text = find_runs_in_batch(
        pa.array(map(" ".join, word_lists), pa.string()), min_words
    )
    return [[tuple(run.values()) for run in runs] for runs in runs_per_text.to_pylist()]


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(NESTED_REPEATS, min_size=1, max_size=3), st.sampled_from([2, 12]))
def test_nested_repeats_match_brute_force(texts, min_words):
    assert collect_runs(texts, min_words) == [
        brute_force.find_periodic_runs(t, min_words) for t in texts
    ]


def test_fibonacci_and_thue_morse_runs_match_brute_force():
    previous, fibonacci = "a", "ab"
    while len(fibonacci) < 900:
        previous, fibonacci = fibonacci, fibonacci + previous
    texts = [list(fibonacci), ["ab"[k.bit_count() % 2] for k in range(1024)]]
    assert collect_runs(texts) == [
        brute_force.find_periodic_runs(text, 12) for text in texts
    ]


def test_detects_runs_of_exactly_two_periods():
    units = [[f"w{k}" for k in range(period)] for period in range(6, 200)]
    assert collect_runs(["x", *unit, *unit] for unit in units) == [
        [(1, 2 * len(unit), len(unit))] for unit in units
    ]
    assert not any(collect_runs(unit + unit[:-1] for unit in units))


def test_detects_runs_spanning_two_highly_periodic_regions():
    words = (["a", "b"] * 100 + ["a"]) * 2
    (runs,) = collect_runs([words])
    assert runs == brute_force.find_periodic_runs(words, 12) and (0, 402, 201) in runs


def test_synchronising_position_density_decreases_with_scale(monkeypatch):
    original_fn = periodic_runs.synchronising_positions
    densities = {}

    def record_density(substring_ids, level, periodic):
        positions = original_fn(substring_ids, level, periodic)
        densities[2**level] = len(positions) / len(substring_ids[0])
        return positions

    monkeypatch.setattr(periodic_runs, "synchronising_positions", record_density)
    assert collect_runs([random_words(1, 20_000) * 2]) == [[(0, 40_000, 20_000)]]
    assert all(1 / scale < densities[scale] < 3 / scale for scale in (2, 8, 32, 128))


def test_collapse_keeps_one_period_and_surrounding_whitespace(spark):
    repetitive_text = "  Start\n" + "again and\tagain, " * 5 + "end.\n"
    overlapping_text = " ".join((["x"] * 13 + ["y"]) * 3)
    rows = with_edge_case_rows([repetitive_text, overlapping_text, "No no " * 5 + "no"])
    docs_df = create_documents_df(spark, rows).selectExpr("*", "1 AS runs")
    result_df = collapse_runs(docs_df)
    assert result_df.columns == docs_df.columns

    first, second, *others = result_df.collect()
    assert (first.text, first.runs) == (
        "  Start\nagain and\tagain, end.\n",
        [(1, 15, 3)],
    )
    assert (second.text, len(second.runs)) == ("x y", 4)
    assert [(row.doc_id, row.text) for row in others] == rows[2:]
    assert not any(row.runs for row in others)


def test_long_text_is_searched_without_truncation(spark):
    text = " ".join(
        [random_text(1, 200_000), *[random_text(2, 30_000)] * 3, *["ha"] * 100_000]
    )
    (row,) = find_runs(create_documents_df(spark, [(1, text)])).collect()
    assert (
        row.runs == [(200_000, 90_000, 30_000), (290_000, 100_000, 1)]
        and row.text == text
    )


@pytest.mark.parametrize("operator", [find_runs, collapse_runs])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(create_documents_df(spark, [])).collect() == []

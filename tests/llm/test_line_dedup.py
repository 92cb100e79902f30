"""Test suffix array construction and line deduplication against brute-force references."""

import random
from collections import Counter

import pytest

from tests.llm.brute_force import common_prefix_length, remove_repeated_runs
from tests.llm.corpus import create_documents_df, random_text, with_edge_case_rows
from tiercast.llm.line_dedup import dedup_lines
from tiercast.llm.suffix_array import find_longest_earlier_matches, build_suffix_array
from tiercast.runtime import step_materializer


def test_suffix_order_lcp_and_earlier_matches_agree_with_brute_force(spark):
    rng = random.Random(0)
    sequences = [rng.choices(range(3), k=rng.randint(1, 25)) for _ in range(30)]
    sequences += [[1] * 40 + [0], [1] * 37 + [2], sequences[0], [0, 1] * 12]
    suffixes = {
        100 * n + k: s[k:] for n, s in enumerate(sequences) for k in range(len(s))
    }
    rows = [
        (suffix_id, len(suffix), suffix[0]) for suffix_id, suffix in suffixes.items()
    ]

    with step_materializer(spark, "test") as materialize_step:
        elements_df = spark.createDataFrame(
            rows, "suffix long, remaining int, symbol long"
        )
        suffix_array_df = materialize_step(
            build_suffix_array(elements_df, materialize_step)
        )
        actual = [
            (row.suffix, row.lcp)
            for row in suffix_array_df.orderBy("position").collect()
        ]
        matches = dict(
            find_longest_earlier_matches(
                suffix_array_df, materialize_step, block_size=7
            ).collect()
        )

    sorted_ids = sorted(
        suffixes, key=lambda suffix_id: (suffixes[suffix_id], suffix_id)
    )
    lcp_lengths = [
        common_prefix_length(suffixes[a], suffixes[b])
        for a, b in zip(sorted_ids, sorted_ids[1:])
    ]
    assert actual == list(zip(sorted_ids, [0, *lcp_lengths]))
    for suffix_id, suffix in suffixes.items():
        earlier_lcps = (
            common_prefix_length(suffix, s)
            for a, s in suffixes.items()
            if a < suffix_id
        )
        assert matches.get(suffix_id, 0) == max(earlier_lcps, default=0)


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 50), (3, 1)])
def test_removes_duplicate_runs_and_keeps_first_occurrence(spark, min_lines, min_chars):
    rng = random.Random(min_lines)
    line_pool = ["", "ok", "Ünï 😀\r", *(random_text(k, 1 + 2 * k) for k in range(7))]

    def random_line():
        return rng.choice(line_pool) if rng.random() < 0.9 else str(rng.random())

    texts = [
        "\n".join(random_line() for _ in range(rng.randint(1, 14))) for _ in range(80)
    ]
    long_text = "\n".join(f"line {k}" for k in range(20_000))
    rows = with_edge_case_rows([*texts, *[texts[3]] * 40, long_text, long_text])
    docs_df = create_documents_df(spark, rows[::-1]).repartition(3)

    result_df = dedup_lines(docs_df, min_lines, min_chars)
    assert result_df.columns == [*docs_df.columns, "removed"]
    expected = remove_repeated_runs(
        [t if t != long_text else "" for _, t in rows], min_lines, min_chars
    )
    expected[120] = long_text
    actual = result_df.collect()
    assert Counter((r.doc_id, r.text) for r in actual) == Counter(
        zip((i for i, _ in rows), expected)
    )
    assert [r.removed for r in actual if r.doc_id == 121] == [[(0, 20_000)]]


def run_line_dedup(spark, rows, **options):
    result_df = dedup_lines(create_documents_df(spark, rows), **options)
    return sorted((row.doc_id, row.text) for row in result_df.collect())


# The footers are synthetic test data.
@pytest.mark.parametrize(
    ("footer", "min_lines"), [("All rights reserved.", 1), ("Home\n首页", 2)]
)
def test_keeps_short_boilerplate_footer_only_in_first_document(
    spark, footer, min_lines
):
    rows = [(k, f"{random_text(k, 12)}\n{footer}") for k in range(200)]
    expected = [rows[0], *((k, random_text(k, 12)) for k in range(1, 200))]
    assert run_line_dedup(spark, rows, min_lines=min_lines) == expected


def test_preserves_trivial_and_infrequent_short_lines(spark):
    rows = [(k, f"a{k}\n\nb{k}\n}}\nc{k}" + "\nSee you." * (k < 2)) for k in range(100)]
    rows += [rows[1]] * 10
    assert run_line_dedup(spark, rows) == sorted(rows)


@pytest.mark.parametrize("rows", [[], [(1, "nothing\nrepeats"), (2, None)]])
def test_input_without_duplicates_is_unchanged(spark, rows):
    actual = dedup_lines(create_documents_df(spark, rows)).collect()
    assert sorted((r.doc_id, r.text, r.removed) for r in actual) == [
        (*row, []) for row in rows
    ]

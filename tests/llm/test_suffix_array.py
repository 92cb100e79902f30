"""Tests that suffix array construction never loads the full suffix table into a single task."""

from tests.builders import create_df, get_physical_plan
from tiercast.llm.suffix_array import build_suffix_array
from tiercast.runtime import step_materializer


def test_levels_are_not_broadcast_even_when_files_are_small(spark):
    rows = [(k, 6 - k, ord(char)) for k, char in enumerate("banana")]
    elements_df = create_df(spark, rows, "suffix long, remaining int, symbol long")
    with step_materializer(spark, "suffixes") as materialize_step:
        suffix_array_df = build_suffix_array(
            materialize_step(elements_df), materialize_step
        )
        actual = [(row.suffix, row.lcp) for row in sorted(suffix_array_df.collect())]
        assert actual == [(5, 0), (3, 1), (1, 3), (0, 0), (4, 0), (2, 2)]
        assert "Broadcast" not in get_physical_plan(suffix_array_df)
